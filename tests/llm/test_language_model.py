"""Test the hidden Markov model against state path enumeration and scores against unigram counts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import coalesce, col, lit

from lauter.llm import language_model
from lauter.llm.hidden_markov import (
    SYMBOL_DTYPE,
    HiddenMarkovModel,
    expected_counts,
    log10_likelihood,
    train,
)
from lauter.sources.inputs import literal_frame
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    records,
    create_df_with_conflicting_columns,
)

_RNG = np.random.default_rng(3)
MODEL = HiddenMarkovModel(
    _RNG.dirichlet([1] * 3), _RNG.dirichlet([1] * 3, 3), _RNG.dirichlet([1] * 4, 3).T
)
SEQUENCES = [[2], [0, 1, 3, 3, 2], [1, 1], [3, 0, 0, 2, 1, 1], [2, 3]]
ENCODED_SEQUENCES = [np.array(symbols, SYMBOL_DTYPE).tobytes() for symbols in SEQUENCES]


def enumerate_state_paths(symbols):
    """Yield every hidden state path and its joint probability with the observed symbols."""
    for path in product(range(3), repeat=len(symbols)):
        transition_prob = math.prod(
            MODEL.transition[step] for step in zip(path, path[1:])
        )
        yield path, MODEL.start[path[0]] * transition_prob * MODEL.emission[
            symbols, path
        ].prod()


def tokenize(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return [*re.findall(r"[^ \t-\r]+", lowercased), None]


def test_expected_counts_match_path_enumeration():
    expected = np.zeros((8, 3))
    for symbols in SEQUENCES:
        likelihood = sum(prob for _, prob in enumerate_state_paths(symbols))
        for path, prob in enumerate_state_paths(symbols):
            events = [
                0,
                *(1 + state for state in path[:-1]),
                *(4 + symbol for symbol in symbols),
            ]
            np.add.at(expected, (events, path + path), prob / likelihood)
    assert expected_counts(MODEL, pa.array(ENCODED_SEQUENCES)) == pytest.approx(
        expected
    )


def test_likelihood_equals_sum_over_all_paths(spark):
    sequences_df = literal_frame(spark, zip(ENCODED_SEQUENCES), "symbols binary")
    actual = [
        value
        for (value,) in records(
            sequences_df.select(log10_likelihood(MODEL, col("symbols")))
        )
    ]
    assert actual == pytest.approx(
        [
            math.log10(sum(p for _, p in enumerate_state_paths(symbols)))
            for symbols in SEQUENCES
        ]
    )


def test_training_is_independent_of_partitioning(spark):
    sequences_df = literal_frame(spark, zip(ENCODED_SEQUENCES), "symbols binary")
    single_partition_model, multi_partition_model = (
        train(sequences_df.repartition(n), np.ones(4), np.ones(4), 3, 2, seed=0)
        for n in (1, 3)
    )
    assert all(map(np.allclose, single_partition_model, multi_partition_model))


def test_single_state_model_matches_unigram_with_small_head_vocabulary(spark):
    rows = (
        [(n, generate_text(n, 60).title()) for n in range(20)]
        + make_edge_case_rows()
        + [(21, "É é\xa0É\x1cx\vy")]
    )
    docs_df = create_df_with_conflicting_columns(documents(spark, rows))
    is_training = coalesce(col("doc_id") % 3 != 0, lit(True))
    vocabulary = language_model.count_tokens(
        docs_df.filter(is_training), max_symbols=10, max_head=40
    )
    assert vocabulary.symbols == 10 < len(vocabulary.head) <= 40
    encoded_df = language_model.encode(
        docs_df.withColumns({"own": col("text"), "used": is_training}), vocabulary
    )
    model = language_model.fit(
        encoded_df.filter("document.used"), vocabulary, states=1, passes=1
    )
    scores = language_model.score(encoded_df, vocabulary, model).collect()

    train_counts = Counter(
        token
        for doc_id, text in rows
        if doc_id is None or doc_id % 3
        for token in tokenize(text)
    )
    smoothed_total = train_counts.total() + len(train_counts) + 1
    assert Counter((row.doc_id, row.own) for row in scores) == Counter(rows)
    for row in scores:
        token_counts = [train_counts[token] for token in tokenize(row.own)]
        unigram_score = sum(
            math.log10((count + 1) / smoothed_total) for count in token_counts
        )
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        assert (row.train_tokens, row.base_score, row.score) == pytest.approx(
            (train_counts.total(), unigram_score, unigram_score)
        )


def test_hmm_outperforms_unigram_on_held_out_text_and_penalizes_mixed_languages(spark):
    rng = random.Random(4)
    languages = [[f"{name}{number}" for number in range(40)] for name in "abc"]
    rows = [(n, " ".join(rng.choices(languages[n % 3], k=80))) for n in range(150)]
    mixed_language_row = (0, " ".join(rng.choices(sum(languages, []), k=80)))
    scored_df = language_model.score_corpus(
        documents(spark, [mixed_language_row, *rows[1:]]), col("doc_id") < 20
    )
    gains = dict(
        records(
            scored_df.filter("held_out").selectExpr(
                "doc_id", "(score - base_score) / n_tokens"
            )
        )
    )
    assert gains.pop(0) < 0 and len(gains) == 19
    assert min(gains.values()) > 0.8 * math.log10(3)


@pytest.mark.parametrize(
    "rows", [[(1, "two words"), (2, None)], []], ids=["untrained", "empty"]
)
def test_handles_empty_training_set(spark, rows):
    scored_df = language_model.score_corpus(documents(spark, rows), lit(True), passes=1)
    expected = [
        (doc_id, True, len(tokenize(text)), 0, 0, 0, pytest.approx(0))
        for doc_id, text in rows
    ]
    assert sorted(records(scored_df)) == expected
