"""Test that raked sampling probabilities and the resulting sample match all target marginals."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from lauter.llm.mixing import (
    SmoothedTarget,
    rake,
    sample_mixture,
    with_mixture,
    with_text_profile,
)
from lauter.sources.inputs import literal_frame
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    records,
    create_df_with_conflicting_columns,
    split_words,
)

SCHEMA = (
    "doc_id long, text string, source string, lang string, topic int, n_tokens long"
)
GRID = [np.array([0, 0, 1, 1]), np.array([0, 1, 0, 1])]


def test_raking_matches_marginals_and_preserves_odds_ratio():
    available = np.array([800.0, 100, 60, 40])
    probabilities = rake(available, GRID, [np.array([1.0, 1]), np.array([3.0, 1])], 40)
    allocated = (available * probabilities).reshape(2, 2)
    assert [*allocated.sum(axis=1), *allocated.sum(axis=0)] == pytest.approx(
        [20, 20, 30, 10]
    )
    assert allocated[0, 0] * allocated[1, 1] / allocated[0, 1] / allocated[
        1, 0
    ] == pytest.approx(800 * 40 / 100 / 60)


def test_undersized_level_is_fully_sampled():
    available = np.array([800.0, 400, 6, 4])
    allocated = available * rake(available, GRID, [np.ones(2), np.ones(2)], 100)
    assert allocated == pytest.approx([44, 46, 6, 4])


def test_conflicting_targets_are_logged(caplog):
    levels = np.array([0, 1])
    probabilities = rake(
        np.array([50.0, 50]),
        [levels, levels],
        [np.array([9.0, 1]), np.array([1.0, 9])],
        20,
    )
    assert (
        (0 <= probabilities) & (probabilities <= 1)
    ).all() and "conflict" in caplog.text


def test_sample_matches_source_language_and_topic_marginals(spark):
    rng, rows = random.Random(9), []
    for doc_id in range(20_000):
        source = rng.choices(["web", "books", "forum", "spam"], [70, 10, 15, 5])[0]
        lang = rng.choices(["en", "de", None], [8 if source == "web" else 2, 2, 1])[0]
        rows.append(
            (doc_id, "", source, lang, rng.choice([0, 0, 0, 0, 1]), rng.randint(1, 200))
        )
    docs_df = literal_frame(spark, rows, SCHEMA)
    shares = {
        "source": {"web": 0.5, "books": 0.2, "forum": 0.3},
        "lang": {"en": 0.5, "de": 0.4, None: 0.1},
    }
    targets = {**shares, "topic": SmoothedTarget(0.5)}
    mixture_pdf = (
        with_mixture(docs_df, targets, fraction=0.25)
        .toPandas()
        .fillna({"lang": "None"})
    )

    budget = mixture_pdf.n_tokens.sum() / 4
    topic_weights = mixture_pdf.groupby("topic").n_tokens.sum() ** 0.5
    for column, target_shares in {
        **shares,
        "topic": dict(topic_weights / topic_weights.sum()),
    }.items():
        for value, share in target_shares.items():
            level_pdf = mixture_pdf[mixture_pdf[column].astype(str) == str(value)]
            assert level_pdf.n_tokens @ level_pdf.probability == pytest.approx(
                share * budget
            )
            assert level_pdf.n_tokens @ level_pdf.selected == pytest.approx(
                share * budget, rel=0.1
            )
    assert not mixture_pdf[mixture_pdf.source == "spam"].probability.any()
    resampled_df = with_mixture(docs_df.repartition(3), targets, fraction=0.25).where(
        "selected"
    )
    assert {doc_id for (doc_id,) in records(resampled_df, "doc_id")} == set(
        mixture_pdf.doc_id[mixture_pdf.selected]
    )


@pytest.mark.parametrize("where", [{}, {"local_bytes": 0}], ids=["local", "cluster"])
def test_targets_include_small_levels_and_exclude_levels_without_tokens(spark, where):
    token_counts = {"a": 900, "b": 60, "c": 40, "d": None, "e": -5}
    docs_df = literal_frame(
        spark,
        [(1, "", name, None, None, n) for name, n in token_counts.items()],
        SCHEMA,
    )
    mixture_df = with_mixture(
        docs_df, {"source": SmoothedTarget(0.5)}, fraction=0.2, **where
    )
    scale = 200 / sum(token_counts[name] ** 0.5 for name in "abc")
    expected = {
        **{name: scale / token_counts[name] ** 0.5 for name in "abc"},
        "d": 0,
        "e": 0,
    }
    assert dict(records(mixture_df, "source", "probability")) == pytest.approx(expected)


@pytest.mark.parametrize("where", [{}, {"local_bytes": 0}], ids=["local", "cluster"])
def test_many_equal_sized_sources_get_equal_probabilities(spark, where):
    docs_df = literal_frame(
        spark, [(n, "", f"site {n}", None, None, 10) for n in range(1000)], SCHEMA
    )
    mixture_df = with_mixture(
        docs_df, {"source": SmoothedTarget()}, fraction=0.5, **where
    )
    assert [prob for (prob,) in records(mixture_df, "probability")] == pytest.approx(
        [0.5] * 1000
    )


def test_distributed_raking_matches_local_raking(spark):
    token_counts = {
        "web": (900, 800, 50),
        None: (400, 380, 9),
        "forum": (200, 170, 0),
        "tiny": (1, 0, 3),
    }
    rows = [
        (0, "", source, lang, None, n_tokens)
        for source, lang_counts in token_counts.items()
        for lang, n_tokens in zip(["en", None, "unwanted"], lang_counts)
    ]
    docs_df = literal_frame(spark, rows, SCHEMA)

    def compute_probabilities(**options):
        targets = {"source": SmoothedTarget(), "lang": {"en": 3, None: 2, "absent": 1}}
        mixture_df = with_mixture(docs_df, targets, fraction=0.2, **options)
        return {
            row[:2]: row[2]
            for row in records(mixture_df, "source", "lang", "probability")
        }

    actual = compute_probabilities(local_bytes=0)
    assert actual == pytest.approx(compute_probabilities(), abs=1e-9)
    assert actual["tiny", "en"] == pytest.approx(1) and actual["web", "unwanted"] == 0


def test_text_profile_counts_words_and_derives_topic_from_most_frequent_long_word(
    spark,
):
    rows = [
        (1, "Brewing, barley and BREWING"),
        (2, "the the the brewing"),
        *make_edge_case_rows(),
    ]
    profiles = records(
        with_text_profile(documents(spark, rows), topics=1000),
        "text",
        "n_tokens",
        "topic",
    )
    assert [n_tokens for _, n_tokens, _ in profiles] == [
        len(split_words(text)) for _, text in rows
    ]
    topics = {text: topic for text, _, topic in profiles}
    assert topics[rows[0][1]] == topics[rows[1][1]] is not None and topics[None] is None


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_full_sample_preserves_all_rows_containing_words(spark, rows):
    docs_df = create_df_with_conflicting_columns(documents(spark, rows))
    docs_df = docs_df.withColumn("source", lit(None).cast("string"))
    sample_df = sample_mixture(
        docs_df, {"source": SmoothedTarget(), "topic": SmoothedTarget()}, fraction=1
    )
    assert_same_rows(sample_df, docs_df.where(col("text").rlike("[a-z]")))
