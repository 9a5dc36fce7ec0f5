"""Group near-duplicate documents into classes by probability Jaccard similarity of shingles.

Documents whose ProbMinHash signatures match in a band share an LSH bucket, and each is verified
against its bucket's first document. This resolves duplicate groups of any size in linear time.

Buckets that still span multiple classes are not truncated or compared all-pairs. Their documents
are re-bucketed by their rarest shingles, as in the prefix filter of Xiao et al., "Efficient
Similarity Joins for Near Duplicate Detection" (2008), which loses no matches but separates
documents that only share a template. Each round then compares them with a growing number of pivots
per bucket, until no bucket can produce a new match.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    count_if,
    desc_nulls_last,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    row_number,
    struct,
    to_json,
    when,
    xxhash64,
)

from lauter.llm.arrays import (
    SLICE_BYTES,
    bounded_slices,
    flat_bytes,
    list_array,
    lengths_to_offsets,
    struct_array,
)
from lauter.llm.frames import (
    fingerprint,
    make_text_udf,
    row_keys,
    unique_column_name,
    valid_utf8_text,
    text_or_empty,
)
from lauter.llm.probminhash import band_keys, probability_jaccard, compute_signatures
from lauter.llm.words import shingle_bags
from lauter.operators.components import connected_components
from lauter.operators.joins import (
    join_lookup,
    broadcast_if_small,
    materialize_lookup,
    with_prefix,
)
from lauter.sources.scratch import materialize, materialize_counting

# 256-bit parity bitmap: each distinct shingle in a document toggles one bit.
_PARITY_COLUMNS = tuple(f"parity_{word}" for word in range(4))
_MEMBER_COLUMNS = (
    "bucket",
    "doc_id",
    "class_id",
    "total",
    "kinds",
    "rest",
    "repeats",
    *_PARITY_COLUMNS,
)
_PIVOT_GROWTH = 64
_EPSILON = 1e-9


def near_duplicate_classes(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    bands: int = 32,
    band_size: int = 6,
) -> DataFrame:
    """Return `doc_id`, `class_id` (the class's minimum id) and `kept` (true for that id) per row.

    Documents match if their texts are identical or their count-weighted shingles have a similarity
    of at least `threshold`. Case and punctuation are ignored. With the default bands, the false
    negative rate at similarity 0.8 is 1 in 16,000; pairs below the threshold never match directly.

    Null text is treated as empty. A text with fewer than `shingle_words` words is a single shingle,
    and a text with no words matches only exact duplicates. Rows with the same id share a class
    regardless of text. Rows with a null id are not compared, get a null class and are kept.
    """
    roots = _find_component_roots(docs, threshold, shingle_words, bands, band_size)
    classes = docs.select("doc_id").join(roots, col("doc_id") == col("node"), "left")
    class_id = coalesce("root", "doc_id").alias("class_id")
    return classes.select("doc_id", class_id, col("root").isNull().alias("kept"))


def drop_near_duplicates(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """Return the documents marked `kept` in `classes`, deduplicated by id and text."""
    duplicate_ids = materialize_lookup(
        classes.groupBy("doc_id", "kept")
        .count()
        .filter(~col("kept") | (col("count") > 1))
    )
    temp_col = unique_column_name(docs, "other")
    same_id = col("doc_id").eqNullSafe(col(temp_col))
    unique_docs = docs.join(
        duplicate_ids.select(col("doc_id").alias(temp_col)), same_id, "left_anti"
    )

    repeated_ids = duplicate_ids.filter("kept").select(col("doc_id").alias(temp_col))
    dedup_window = Window.partitionBy("doc_id", fingerprint(text_or_empty())).orderBy(
        col(temp_col)
    )
    ranked_docs = (
        docs.join(repeated_ids, same_id, "left_semi")
        .withColumn(temp_col, to_json(struct("*")))
        .withColumn(temp_col, row_number().over(dedup_window))
    )
    return unique_docs.union(ranked_docs.filter(col(temp_col) == 1).drop(temp_col))


def _find_component_roots(
    docs: DataFrame, threshold: float, shingle_words: int, bands: int, band_size: int
) -> DataFrame:
    """Return the `root` of every `node` that is not the minimum id of its class."""

    def compute_buckets(texts: pa.Array) -> pa.Array:
        bags = shingle_bags(texts, shingle_words)
        has_words = np.diff(bags.offsets) > 0
        keys = band_keys(compute_signatures(bags, bands * band_size)[has_words], bands)
        return list_array(keys.ravel(), lengths_to_offsets(has_words * bands))

    texts = docs.select("doc_id", valid_utf8_text().alias("text")).filter(
        col("doc_id").isNotNull()
    )
    content_hash = fingerprint(col("text")).alias("content")
    sketch = make_text_udf(compute_buckets, "array<long>")(col("text")).alias("buckets")
    sketches = materialize(texts.select("doc_id", content_hash, sketch))

    # Deduplicate identical texts first, so only the minimum id of each is bucketed.
    canonical = materialize(
        sketches.groupBy("content", "buckets").agg(F.min("doc_id").alias("root"))
    )
    exact_edges = join_lookup(sketches, canonical, ["content"]).select(
        col("doc_id").alias("node"), "root"
    )
    # A band match gives no similarity bound, so model each member as a single shared shingle.
    members = canonical.selectExpr(
        "explode(buckets) AS bucket", "root AS doc_id", "root AS class_id"
    )
    one_cols = ("total", "kinds", "rest")
    zero_cols = ("repeats", *_PARITY_COLUMNS)
    members = members.withColumns(
        dict.fromkeys(one_cols, lit(1)) | dict.fromkeys(zero_cols, lit(0))
    )

    members, num_members = materialize_counting(
        _filter_unresolved_buckets(members, math.inf, threshold)
    )
    candidate_ids = materialize_lookup(members.select("doc_id").distinct())
    texts = materialize(texts.join(candidate_ids, "doc_id", "left_semi").distinct())
    members, edges = _compare_with_pivots(
        members, num_members, 1, texts, threshold, shingle_words
    )
    roots = connected_components(exact_edges.union(edges), "node", "root")
    members = _merged(members, "class_id", roots)

    unresolved = (
        _filter_unresolved_buckets(members, num_members, threshold)
        .select("doc_id", "class_id")
        .distinct()
    )
    texts = materialize_lookup(
        texts.join(_broadcast_if_small(unresolved, num_members), "doc_id")
    )
    members, num_members = materialize_counting(
        _prefix_buckets(texts, threshold, shingle_words)
    )
    num_pivots = 1
    while True:
        members, num_members = materialize_counting(
            _filter_unresolved_buckets(members, num_members, threshold)
        )
        if not num_members:
            return roots
        num_pivots *= _PIVOT_GROWTH
        members, edges = _compare_with_pivots(
            members, num_members, num_pivots, texts, threshold, shingle_words
        )
        merges = connected_components(edges, "node", "root")
        members = _merged(members, "class_id", merges)
        roots = _merged(roots, "root", merges).union(merges)


def _merged(rows: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    """Remap the class ids in `column` using `merges`, leaving unmerged ids unchanged."""
    joined = join_lookup(rows, merges.toDF(column, "merged"), [column], "left")
    return joined.withColumn(column, coalesce("merged", column)).drop("merged")


def _broadcast_if_small(rows: DataFrame, max_rows: float) -> DataFrame:
    """Broadcast `rows` if small enough, given `max_rows` as an upper bound on its row count."""
    return broadcast_if_small(rows, 128 * max_rows)


def _compare_with_pivots(
    members: DataFrame,
    num_members: int,
    num_pivots: int,
    texts: DataFrame,
    threshold: float,
    shingle_words: int,
) -> tuple[DataFrame, DataFrame]:
    """Compare members with about `num_pivots` sampled pivots per bucket.

    Return the non-pivot members and the edges between matching classes.
    """
    uniform = pmod(xxhash64("doc_id", lit(num_pivots)), 2**30) / 2**30
    is_pivot = (col("doc_id") == col("first")) | (
        uniform * col("peers") < num_pivots - 1
    )
    pivots = with_prefix(
        members.filter(is_pivot).select(*_MEMBER_COLUMNS), "other_", keep=["bucket"]
    )
    pairs = (
        join_lookup(members, _broadcast_if_small(pivots, num_members), ["bucket"])
        .filter((col("class_id") != col("other_class_id")) & _could_link(threshold))
        .select(
            *_order_pair("doc_id", "later", "earlier"),
            *_order_pair("class_id", "node", "root"),
        )
        .distinct()
    )
    edges = _filter_similar_pairs(
        pairs, texts.select("doc_id", "text"), threshold, shingle_words
    )
    return members.filter(~is_pivot), edges


def _order_pair(column: str, max_alias: str, min_alias: str) -> tuple[Column, Column]:
    pair_cols = column, f"other_{column}"
    return greatest(*pair_cols).alias(max_alias), least(*pair_cols).alias(min_alias)


def _could_link(threshold: float) -> Column:
    """Check whether a member and an `other_` member of its bucket could reach the threshold.

    `total` is a member's shingle weight and `kinds` its distinct shingle count. At most `rest` of
    these shingles can be shared, with `repeats` additional occurrences. Each differing parity bit
    implies a shingle present in only one member. If shared shingles make up 1/a and 1/b of the two
    members' weights, their similarity is at most 1 / (a + b - 1).
    """
    hamming_distance = sum(
        expr(f"bit_count({name} ^ other_{name})") for name in _PARITY_COLUMNS
    )
    max_overlap = least(
        "rest", "other_rest", (expr("kinds + other_kinds") - hamming_distance) / 2
    )
    return _passes_similarity_bound(max_overlap, threshold)


def _passes_similarity_bound(max_overlap: Column, threshold: float) -> Column:
    a, b = (
        col(f"{prefix}total") / (max_overlap + col(f"{prefix}repeats"))
        for prefix in ("", "other_")
    )
    return a + b - 1 <= 1 / threshold + _EPSILON


def _filter_unresolved_buckets(
    members: DataFrame, num_members: float, threshold: float
) -> DataFrame:
    """Keep members that could match another class, adding the bucket's minimum id as `first`.

    Class roots and other members are sampled as pivots separately; `peers` is the population size
    for each. In a bucket skewed by one huge class, a few singletons thus all become pivots at once.
    """
    members = members.select(*_MEMBER_COLUMNS)
    bound_aggs = {"total": F.min, "repeats": F.max}
    bucket_stats = (
        members.groupBy("bucket")
        .agg(
            count("*").alias("size"),
            F.min("doc_id").alias("first"),
            F.min("class_id").alias("oldest"),
            F.max("class_id").alias("newest"),
            count_if(col("doc_id") == col("class_id")).alias("classes"),
            *(
                agg_fn(name).alias(f"other_{name}")
                for name, agg_fn in bound_aggs.items()
            ),
        )
        .filter("oldest < newest")
    )
    candidates = join_lookup(
        members, _broadcast_if_small(bucket_stats, num_members), ["bucket"]
    )
    candidates = candidates.filter(_passes_similarity_bound(col("rest"), threshold))
    return candidates.selectExpr(
        *_MEMBER_COLUMNS, "first", "if(doc_id = class_id, classes, size) AS peers"
    )


def _filter_similar_pairs(
    pairs: DataFrame, texts: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    """Keep the pairs whose exact similarity is at least `threshold`."""

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets = (
                flat_bytes(batch["later_text"])[1]
                + flat_bytes(batch["earlier_text"])[1]
            )
            for row_slice in bounded_slices(offsets, SLICE_BYTES):
                chunk = batch[row_slice]
                left = shingle_bags(chunk["later_text"], shingle_words)
                right = shingle_bags(chunk["earlier_text"], shingle_words)
                scores = [
                    probability_jaccard(left.row(i), right.row(i))
                    for i in range(len(chunk))
                ]
                yield chunk.select(["node", "root"]).filter(
                    np.array(scores) >= threshold
                )

    for side in ("later", "earlier"):
        pairs = join_lookup(pairs, texts.toDF(side, f"{side}_text"), [side])
    return pairs.mapInArrow(verify_pairs, pairs.select("node", "root").schema)


def _prefix_buckets(
    texts: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    """Bucket each text by every shingle that could be the rarest one shared with a match."""

    def count_shingles(texts: pa.Array) -> pa.Array:
        bags = shingle_bags(texts, shingle_words)
        return list_array(
            struct_array(bucket=bags.terms, weight=bags.counts), bags.offsets
        )

    shingle_counts = make_text_udf(
        count_shingles, "array<struct<bucket: long, weight: long>>"
    )(col("text"))
    keys = row_keys()
    shingles = materialize(
        texts.withColumns(keys).select(*keys, "class_id", inline(shingle_counts))
    )
    # A shingle found in only one class cannot produce a new edge, regardless of its frequency.
    doc_frequency = when(F.min("class_id") < F.max("class_id"), count("*")).alias(
        "holders"
    )
    shared_shingles = (
        shingles.groupBy("bucket").agg(doc_frequency).filter("holders IS NOT NULL")
    )

    doc_window = Window.partitionBy(*keys)
    frequency_window = doc_window.orderBy(desc_nulls_last("holders"), "bucket")
    suffix_size = row_number().over(frequency_window)
    suffix_weight = F.sum("weight").over(frequency_window)
    stats = {"rest": suffix_size, "repeats": suffix_weight - suffix_size}
    stats |= {
        "total": F.sum("weight").over(doc_window),
        "kinds": count("*").over(doc_window),
    }
    for word, name in enumerate(_PARITY_COLUMNS):
        bitmask_sql = f"if(bucket DIV 64 % {len(_PARITY_COLUMNS)} = {word}, shiftleft(1L, int(bucket % 64)), 0L)"
        stats[name] = bit_xor(expr(bitmask_sql)).over(doc_window)
    return (
        join_lookup(shingles, shared_shingles, ["bucket"], "left")
        .withColumns(stats)
        .filter(expr("(rest + repeats) / total") >= threshold - _EPSILON)
        .filter("holders IS NOT NULL")
        .select(*_MEMBER_COLUMNS)
    )
