"""Queries that run each corpus operator on a table in a data directory, one row per input row."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    array_position,
    coalesce,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    try_element_at,
)

from lauter.llm.decontamination import with_leaks
from lauter.llm.embedding_duplicates import embedding_components
from lauter.llm.frames import text_or_empty
from lauter.llm.inputs import read_table
from lauter.llm.language_model import score_corpus
from lauter.llm.lines import drop_common_lines
from lauter.llm.mixing import SmoothedTarget, with_mixture, with_text_profile
from lauter.llm.near_duplicates import near_duplicate_classes
from lauter.llm.repeats import remove_repeats
from lauter.llm.tokens import total_tokens, with_prefix_tokens
from lauter.llm.toxicity import fit_toxicity, with_toxicity

# Downweight large sources and topics with square-root smoothing; smooth languages slightly less.
BALANCED_MIX = {
    "source": SmoothedTarget(0.5),
    "lang": SmoothedTarget(0.7),
    "topic": SmoothedTarget(0.5),
}

TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024


def _fold_id(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a fifth of the labels for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _fold_id(5) == 0
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    scored = with_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under models trained on 6/7 of the corpus."""
    return score_corpus(
        read_table(spark, data_dir, "documents"), held_out=_fold_id(7) == 2
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with the match count and best-matching item."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    similarity = array_max("leaks.similarity")
    best_match = try_element_at(
        "leaks", array_position("leaks.similarity", similarity).cast("int")
    )
    return with_leaks(docs, benchmark).select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").cast("long").alias("n_items"),
        best_match["item_id"].alias("best_item"),
        coalesce(similarity, lit(0.0)).alias("similarity"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each vector's matches at cosine similarity >= 0.9 and its connected component."""
    return embedding_components(read_table(spark, data_dir, "embeddings"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability and selection flag for a balanced 50% token sample."""
    mixed = with_mixture(
        with_text_profile(read_table(spark, data_dir, "documents")), BALANCED_MIX
    )
    return mixed.select("doc_id", *BALANCED_MIX, "n_tokens", "probability", "selected")


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document. `tokenizer_dir` defaults to `$TOKENIZER_DIR`."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    num_tokens = total_tokens(col("prefix_tokens")).cast("long")
    return with_prefix_tokens(
        read_table(spark, data_dir, "documents"), tokenizer_path
    ).select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        num_tokens.alias("n_tokens"),
        (num_tokens > CONTEXT_TOKENS).alias("over_limit"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact and near duplicates into classes and flag the document to keep in each."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document stats after removing 50-byte substrings found in earlier documents."""
    num_bytes = octet_length(text_or_empty()).cast("long")
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        num_bytes.alias("n_bytes"),
        (num_bytes - length("kept_bytes")).alias("n_removed"),
        size("repeated_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document stats after dropping long lines shared by three or more documents."""
    return drop_common_lines(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_lines",
        size("dropped_lines").cast("long").alias("n_dropped"),
        sha2(text_or_empty(), 256).alias("kept_sha256"),
    )
