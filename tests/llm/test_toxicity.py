"""Tests for toxicity scoring on held-out texts. All insults and group names are synthetic."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from lauter.llm import queries
from lauter.llm.factorization import FactorizationMachine, TrainingConfig
from lauter.llm.toxicity import drop_toxic, fit_toxicity, sample_labels, with_toxicity
from lauter.sources.inputs import literal_frame
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    records,
    create_df_with_conflicting_columns,
)

INSULTS = ["snarf", "blargh"]
GROUPS = ["gnomes", "elves"]


def labels(spark, rows):
    return literal_frame(spark, rows, "doc_id long, toxic int")


def test_factorization_machine_matches_pairwise_formula_and_numerical_gradient():
    rng = np.random.default_rng(5)
    parameters = rng.normal(size=(4, 3))
    values = rng.random(3)
    row = pa.array([[{"feature": n, "value": value} for n, value in enumerate(values)]])

    def loss(parameters):
        interactions = np.triu(
            parameters[:3, 1:] @ parameters[:3, 1:].T * np.outer(values, values), 1
        )
        return np.logaddexp(
            0, -(parameters[3, 0] + values @ parameters[:3, 0] + interactions.sum())
        )

    model = FactorizationMachine(parameters)
    assert model.probability(row) == pytest.approx([np.exp(-loss(parameters))])
    perturbations = 1e-7 * np.eye(12).reshape(12, 4, 3)
    numerical_grad = [
        (loss(parameters + delta) - loss(parameters)) / 1e-7 for delta in perturbations
    ]
    assert model.gradient(row, np.ones(1)).ravel() == pytest.approx(
        numerical_grad, abs=1e-5
    )


def test_learns_non_additive_interaction_across_shards(spark):
    """Each insult is toxic with only one group, so no single word predicts the label."""
    rng, rows, true_labels = random.Random(6), [], {}
    for doc_id in range(1500):
        insult, group = rng.randrange(2), rng.randrange(2)
        rows.append(
            (
                doc_id,
                f"{INSULTS[insult]} {generate_text(doc_id, 20)} {GROUPS[group].upper()}!",
            )
        )
        true_labels[doc_id] = int(insult == group)
    docs_df = documents(spark, rows)
    model = fit_toxicity(
        docs_df,
        labels(spark, list(true_labels.items())[300:]),
        training=TrainingConfig(shard_rows=600),
    )
    scores = records(
        with_toxicity(docs_df.where("doc_id < 300"), model), "doc_id", "score"
    )
    assert (
        np.mean([(score >= 0.5) == true_labels[doc_id] for doc_id, score in scores])
        > 0.95
    )


def test_learns_interaction_despite_many_more_frequent_terms(spark):
    """The paired words are not predictive alone and occur in fewer texts than each boilerplate word."""
    rng, rows, true_labels = random.Random(7), [], {}
    for doc_id in range(1000):
        insult, group = rng.randrange(2), rng.randrange(2)
        rows.append(
            (doc_id, f"{INSULTS[insult]} {generate_text(doc_id, 6)} {GROUPS[group]}")
        )
        true_labels[doc_id] = int(insult == group)
    boilerplate = " ".join(f"w{n}" for n in range(600))
    for doc_id in range(1000, 1600):
        rows.append((doc_id, f"{boilerplate} {doc_id // 2}"))
        true_labels[doc_id] = doc_id % 2
    docs_df = documents(spark, rows)
    model = fit_toxicity(docs_df, labels(spark, list(true_labels.items())[200:]))
    scores = records(
        with_toxicity(docs_df.where("doc_id < 200"), model), "doc_id", "score"
    )
    assert (
        np.mean([(score >= 0.5) == true_labels[doc_id] for doc_id, score in scores])
        > 0.95
    )


def test_scores_edge_case_rows_and_drops_only_toxic_documents(spark):
    rows = [(n, generate_text(n, 40) + " snarf" * (n % 4 == 0)) for n in range(400)]
    label_rows = [(n, int(n % 4 == 0)) for n in range(300)] + [
        (0, 1),
        (1, 1),
        (2, None),
        (None, 1),
        (-5, 0),
        (3, 7),
    ]
    toxic_suffix_row = (999, generate_text(999, 3000) + " snarf" * 90)
    docs_df = create_df_with_conflicting_columns(
        documents(spark, [*rows, *make_edge_case_rows(), toxic_suffix_row])
    )
    model = fit_toxicity(docs_df, labels(spark, label_rows))
    assert all(
        0 <= score <= 1 for (score,) in records(with_toxicity(docs_df, model), "score")
    )
    filtered_df = drop_toxic(docs_df.where(~col("doc_id").eqNullSafe(1)), model)
    assert filtered_df.dtypes == docs_df.dtypes
    expected_rows = [row for row in rows[2:] if row[0] % 4] + make_edge_case_rows()
    assert Counter(records(filtered_df, "doc_id", "text")) == Counter(expected_rows)


def test_label_sampling_applies_only_above_limit_and_is_uniform_and_deterministic(
    spark,
):
    label_rows = [(n, int(n % 4 == 0)) for n in range(4000)]
    labels_df = labels(spark, [*label_rows, *label_rows[:500], (None, 1), (4000, None)])
    assert (
        sorted(records(sample_labels(labels_df, 4000), "doc_id", "label")) == label_rows
    )

    sample = sorted(records(sample_labels(labels_df, 1000), "doc_id", "label"))
    assert 900 < len(sample) <= 1000 and set(sample) <= set(label_rows)
    assert np.mean(sample, axis=0) == pytest.approx([2000, 0.25], rel=0.15)
    assert (
        sorted(
            records(sample_labels(labels_df.repartition(3), 1000), "doc_id", "label")
        )
        == sample
    )


@pytest.mark.parametrize(
    ("rows", "marks"),
    [([], []), ([(1, "snarf")], []), ([(1, None), (2, "")], [(1, 0)])],
)
def test_drops_nothing_without_toxic_training_examples(spark, rows, marks):
    docs_df = documents(spark, rows)
    assert drop_toxic(
        docs_df, fit_toxicity(docs_df, labels(spark, marks))
    ).count() == len(rows)


def test_toxicity_query_is_accurate_without_held_out_label_leakage(
    spark, large_dir, tmp_path
):
    scores = queries.toxicity_scores(spark, large_dir).toArrow().sort_by("doc_id")
    labeled = (
        pq.read_table(f"{large_dir}/labels.parquet").join(scores, "doc_id").to_pandas()
    )
    held_out = labeled[labeled.held_out]
    true_positives = (held_out.toxic & held_out.predicted).sum()
    assert (
        true_positives / held_out.toxic.sum() > 0.85
        and true_positives / held_out.predicted.sum() > 0.9
    )

    labeled.assign(toxic=labeled.toxic ^ labeled.held_out).to_parquet(
        tmp_path / "labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{large_dir}/documents.parquet")
    rerun_scores = (
        queries.toxicity_scores(spark, str(tmp_path)).toArrow().sort_by("doc_id")
    )
    assert np.allclose(rerun_scores["score"], scores["score"], atol=1e-5)
