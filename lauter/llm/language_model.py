"""Score the likelihood of each text under a hidden Markov language model of the corpus.

Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end-of-text token.
Training token counts are exact. The most frequent tokens each get their own HMM symbol. All others
share a pooled symbol, whose probability is split in proportion to their add-one smoothed counts,
with one pseudo-count reserved for unseen tokens. The model is therefore a distribution over whole
texts, and with a single state it reduces to the add-one unigram baseline.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    size,
    struct,
)

from lauter.llm.arrays import (
    binary_array,
    flat_bytes,
    list_array,
    lengths_to_offsets,
    struct_array,
    text_slices,
)
from lauter.llm.frames import make_text_udf, text_or_empty
from lauter.llm.hidden_markov import (
    SYMBOL_DTYPE,
    HiddenMarkovModel,
    log10_likelihood,
    train,
)
from lauter.llm.words import marked_runs
from lauter.operators.joins import join_lookup
from lauter.sources.scratch import materialize

_SLICE_LIMITS = {"size": 2**21, "rows": 2**16}

# `head_log` sums log10(count + 1) over a text's head tokens, `symbol_log` over its unpooled tokens.
_ENCODED_SCHEMA = (
    "symbols binary, n_tokens long, n_pooled long, head_log double, symbol_log double, "
    "tail array<binary>"
)


class Vocabulary(NamedTuple):
    """Counts of all training tokens, plus a size-bounded head sorted by descending frequency.

    The first `symbols` head tokens each have their own symbol; all others share the next symbol.
    """

    counts: DataFrame
    total: int
    distinct: int
    head: pa.Array
    head_counts: np.ndarray
    symbols: int


def score_corpus(
    docs: DataFrame, held_out: Column, states: int = 8, passes: int = 5
) -> DataFrame:
    """Train on the rows that are not `held_out` and score all rows; see `score`."""
    flagged = docs.select(
        "doc_id", "text", coalesce(held_out, lit(True)).alias("held_out")
    )
    vocabulary = count_tokens(flagged.filter("NOT held_out"))
    encoded = encode(flagged, vocabulary)
    model = fit(encoded.filter("NOT document.held_out"), vocabulary, states, passes)
    return score(encoded, vocabulary, model)


def count_tokens(
    docs: DataFrame, max_symbols: int = 2**15, max_head: int = 2**18
) -> Vocabulary:
    """Count all tokens. At most `max_head` counts are sent to each task; the rest need a join."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_slices(batch[0], **_SLICE_LIMITS):
                token_counts = pc.value_counts(_tokens(batch[0][row_slice])[0])
                yield pa.record_batch(token_counts.flatten(), ["token", "n"])

    partial_counts = docs.select(text_or_empty()).mapInArrow(
        count_partition, "token binary, n long"
    )
    counts = materialize(partial_counts.groupBy("token").agg(F.sum("n").alias("n")))
    total, distinct = counts.agg(F.sum("n"), count("*")).first()

    # Select the head by frequency cutoff to avoid a global sort. Ties are included only if all fit.
    histogram = counts.groupBy("n").count().orderBy(desc("n")).limit(max_head).toArrow()
    head_freqs = histogram["n"].to_numpy()[
        np.cumsum(histogram["count"].to_numpy()) <= max_head
    ]
    head = counts.filter(col("n") >= int(head_freqs.min(initial=2**62))).toArrow()
    head = head.sort_by([("n", "descending"), ("token", "ascending")])
    tokens = head["token"].combine_chunks()
    head_counts = head["n"].to_numpy()
    # Tokens seen once stay pooled so that each state can estimate the rate of unseen tokens.
    num_symbols = min(
        max_symbols, np.iinfo(SYMBOL_DTYPE).max, int((head_counts > 1).sum())
    )
    return Vocabulary(counts, total or 0, distinct, tokens, head_counts, num_symbols)


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Materialize texts as symbols for `fit` and `score`, nesting other columns in `document`."""
    head = vocabulary.head
    pooled_symbol = vocabulary.symbols
    log_counts = np.log10(np.append(vocabulary.head_counts, 0) + 1)

    def to_symbols(texts: pa.Array) -> pa.Array:
        tokens, offsets = _tokens(texts)
        ranks = pc.index_in(tokens, head).fill_null(len(head)).to_numpy()
        tail_indices = np.flatnonzero(ranks == len(head))
        is_pooled = ranks >= pooled_symbol
        token_log_counts = log_counts[ranks]
        return struct_array(
            symbols=binary_array(
                np.minimum(ranks, pooled_symbol).astype(SYMBOL_DTYPE), offsets
            ),
            n_tokens=np.diff(offsets),
            n_pooled=np.add.reduceat(is_pooled, offsets[:-1], dtype=np.int64),
            head_log=np.add.reduceat(token_log_counts, offsets[:-1]),
            symbol_log=np.add.reduceat(token_log_counts * ~is_pooled, offsets[:-1]),
            tail=list_array(
                tokens.take(tail_indices), np.searchsorted(tail_indices, offsets)
            ),
        )

    encoded = make_text_udf(to_symbols, _ENCODED_SCHEMA, *_SLICE_LIMITS.values())(
        text_or_empty()
    )
    document = struct("*").dropFields("text")
    df = docs.select(document.alias("document"), encoded.alias("encoded"))
    # Row ids are materialized before use, so task retries cannot make them inconsistent.
    row_id = monotonically_increasing_id().alias("row")
    return materialize(df.select("document", "encoded.*", row_id))


def fit(
    encoded: DataFrame,
    vocabulary: Vocabulary,
    states: int = 8,
    passes: int = 5,
    seed: int = 0,
) -> HiddenMarkovModel:
    """Train the HMM on the encoded texts that the vocabulary was built from."""
    unpooled_counts = vocabulary.head_counts[: vocabulary.symbols]
    symbol_counts = np.append(unpooled_counts, vocabulary.total - unpooled_counts.sum())
    prior = np.append(
        np.ones(len(unpooled_counts)), vocabulary.distinct - len(unpooled_counts) + 1
    )
    return train(encoded, prior, symbol_counts, states, passes, seed)


def score(
    encoded: DataFrame, vocabulary: Vocabulary, model: HiddenMarkovModel
) -> DataFrame:
    """Return each document's original columns, except `text`, with token counts and scores.

    Adds `n_tokens`, `n_known` (tokens seen in training), `train_tokens`, and the text's log10
    probability under the add-one unigram baseline (`base_score`) and the HMM (`score`).

    A null or empty text has only the end-of-text token. Rows are counted and scored independently,
    even with null or duplicate ids. With no training rows, all tokens are unseen and both scores
    are 0.
    """
    tail_tokens = encoded.select("row", explode("tail").alias("token"))
    tail_stats = (
        join_lookup(tail_tokens, vocabulary.counts, ["token"])
        .groupBy("row")
        .agg(
            count("*").alias("tail_known"), F.sum(log10(col("n") + 1)).alias("tail_log")
        )
    )
    smoothed_total = vocabulary.total + vocabulary.distinct + 1
    pooled_total = smoothed_total - int(
        (vocabulary.head_counts[: vocabulary.symbols] + 1).sum()
    )
    log_count_sum = col("head_log") + coalesce("tail_log", lit(0.0))
    pooled_log_prob = (
        log_count_sum - col("symbol_log") - col("n_pooled") * math.log10(pooled_total)
    )
    output_cols = {
        "n_tokens": col("n_tokens"),
        "n_known": col("n_head") + coalesce("tail_known", lit(0)),
        "train_tokens": lit(vocabulary.total).cast("long"),
        "base_score": log_count_sum - col("n_tokens") * math.log10(smoothed_total),
        "score": col("symbols_score") + pooled_log_prob,
    }
    document = col("document")
    for name, value in output_cols.items():
        document = document.withField(name, value)
    return (
        encoded.withColumn("symbols_score", log10_likelihood(model, col("symbols")))
        .withColumn("n_head", col("n_tokens") - size("tail"))
        .join(tail_stats, "row", "left")
        .select(document.alias("document"))
        .select("document.*")
    )


def _tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize texts and return the flattened tokens with per-text offsets.

    The end-of-text token is the empty string, which cannot collide with a word.
    """
    data, offsets = flat_bytes(pc.ascii_lower(texts))
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    _, lengths, offsets = marked_runs(in_word, offsets)
    lengths = np.insert(lengths, offsets[1:], 0)
    return binary_array(
        data[in_word], lengths_to_offsets(lengths)
    ), offsets + np.arange(len(offsets))
