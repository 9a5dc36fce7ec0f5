"""Test prefix token counts against the `tokenizers` library."""

from __future__ import annotations

import json
import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col
from tokenizers import Tokenizer

from lauter.llm import queries, tokens
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    records,
    create_df_with_conflicting_columns,
)

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
TOKENIZER_PATH = TOKENIZER_DIR / queries.TOKENIZER_FILE
REFERENCE_TOKENIZER = Tokenizer.from_file(str(TOKENIZER_PATH))
PREFIX_COUNTER = tokens.PrefixCounter(
    json.loads(TOKENIZER_PATH.read_text(encoding="utf-8"))
)

TEXT_FRAGMENTS = [
    "a",
    "the",
    "ing",
    " ",
    "  ",
    "\n",
    "\t",
    "\x1c",
    "\x85",
    "\xa0",
    "\u2003",
    "'",
    "'s",
    "'re",
    "'ll",
    "'S",
    "l",
    "e",
    "1",
    "²",
    "!",
    "é",
    "東",
    "😀",
    "<|endoftext|>",
    "<|",
    "a" * 30,
    "=" * 30,
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3), max_size=9
).map("".join)


def count(text):
    return len(REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False))


@given(st.lists(TEXT_STRATEGY, min_size=1))
@settings(max_examples=200)
def test_prefix_counts_match_reference_tokenizer(texts):
    expected = [
        [count(text[:n_chars]) for n_chars in range(len(text) + 1)] for text in texts
    ]
    assert PREFIX_COUNTER.prefix_counts(pa.array(texts)).to_pylist() == expected


def test_query_matches_reference_tokenizer(spark, small_dir):
    docs = pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    doc_counts = (
        (doc["doc_id"], len(doc["text"].encode()), count(doc["text"])) for doc in docs
    )
    expected = [(*row, row[2] > 1024) for row in doc_counts]
    assert sorted(records(queries.token_counts(spark, small_dir))) == sorted(expected)


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [*make_edge_case_rows(), (1, "ab" * 50_000), (2, " " * 50_000 + "x")]
    counts_df = tokens.with_prefix_tokens(
        create_df_with_conflicting_columns(documents(spark, rows)), str(TOKENIZER_PATH)
    )
    actual = records(
        counts_df.select("text", tokens.total_tokens(col("prefix_tokens")))
    )
    assert [total for _, total in actual] == [count(text) for _, text in rows]
    assert (
        tokens.with_prefix_tokens(documents(spark, []), str(TOKENIZER_PATH)).collect()
        == []
    )


def test_token_budget_lookup_handles_non_monotonic_prefix_counts(spark):
    text = "An extraordinarily international 😀 conference"
    counts = [count(text[:n_chars]) for n_chars in range(len(text) + 1)]
    assert counts != sorted(counts)
    prefix_tokens = col("prefix_tokens")
    budgets = range(counts[-1] + 3)
    result_df = tokens.with_prefix_tokens(
        documents(spark, [(1, text)]), str(TOKENIZER_PATH)
    ).select(
        array(
            *(tokens.chars_within_budget(prefix_tokens, budget) for budget in budgets)
        ),
        tokens.tokens_in_prefix(prefix_tokens, 9),
        tokens.tokens_in_prefix(prefix_tokens, 999),
    )
    max_prefix_lengths = [
        max(n for n, n_tokens in enumerate(counts) if n_tokens <= budget)
        for budget in budgets
    ]
    assert records(result_df) == [(max_prefix_lengths, counts[9], counts[-1])]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        tokens.PrefixCounter(
            json.loads(
                (TOKENIZER_DIR / "word_bpe_49k.json").read_text(encoding="utf-8")
            )
        )
