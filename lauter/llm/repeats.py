"""Exact substring deduplication: remove passages that already occur in an earlier document.

A suffix array of the whole corpus would not fit on one machine, so `anchors` partitions candidate
windows into small groups such that matches never cross groups. Groups are packed into blocks, and
each block's Burrows-Wheeler transform gives the first document containing each window. Passages are
deduplicated beforehand, so even one that appears in a third of all documents is indexed only once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    inline,
    length,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    zip_with,
)

from lauter.llm.anchors import HOT_ANCHOR_GROUP, find_candidate_spans
from lauter.llm.arrays import bounded_slices, flat_bytes, concat_ranges, run_offsets
from lauter.llm.burrows_wheeler import min_label_per_window
from lauter.llm.frames import (
    fingerprint,
    row_keys,
    short_lived_shuffles,
    text_or_empty,
    with_lookup,
)
from lauter.operators.joins import join_lookup, materialize_lookup
from lauter.sources.scratch import materialize

# Bytes `start` to `stop` of a passage are covered by windows first seen at a doc_id <= `earliest`.
_FIRST_OCCURRENCES_SCHEMA = (
    "passage struct<high: long, low: long>, start int, stop int, earliest long"
)

# Groups are packed into blocks of this size so that each block's arrays fit in the CPU cache.
_BLOCK_BYTES = 2**17


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 50,
    anchor_bytes: int = 24,
    group_bytes: int = 2**20,
) -> DataFrame:
    """Add `repeated_spans` (maximal repeated byte ranges in `text`) and `kept_bytes` (the rest).

    A byte is repeated if it lies in a window of `min_bytes` UTF-8 bytes that also occurs in a
    document with a smaller ID. Windows are matched against the original input. Spans are zero-based
    `start` and `stop` offsets and may split a multibyte character. The other two parameters only
    affect performance: a larger `anchor_bytes` prunes more text but shuffles more data, and
    `group_bytes` limits how much a task indexes at a time.

    All rows are preserved, and null text is treated as empty. Rows with the same ID are not compared
    with each other, and rows with a null ID are excluded from matching. `docs` is scanned several
    times and must return the same rows in the same order, as a stored table does.
    """
    if not 0 < anchor_bytes <= min_bytes:
        raise ValueError("anchor_bytes must be from 1 to min_bytes")
    with short_lived_shuffles(docs.sparkSession):
        repeated_spans = _find_repeated_spans(
            docs, min_bytes, anchor_bytes, group_bytes
        )
    return _with_kept_bytes(with_lookup(docs, repeated_spans, row_keys()))


def _find_repeated_spans(
    docs: DataFrame, min_bytes: int, anchor_bytes: int, group_bytes: int
) -> DataFrame:
    """Return `repeated_spans` for each document that contains repeated text."""
    keys = row_keys()
    texts = (
        docs.select(col("doc_id").cast("long"), "text")
        .filter(col("doc_id").isNotNull())
        .withColumns({**keys, "data": text_or_empty().cast("binary")})
        .drop("text")
    )
    candidate_spans = find_candidate_spans(
        texts, min_bytes, anchor_bytes, crowd=group_bytes // (2 * min_bytes)
    )
    content = substring("data", col("start") + 1, col("windows") + (min_bytes - 1))
    occurrences = materialize(
        texts.join(materialize(candidate_spans).hint("shuffle_hash"), "doc_id")
        .select(*keys, "data", inline("spans"))
        .select(*keys, col("start").alias("offset"), "group", content.alias("content"))
        .filter(length("content") >= min_bytes)
    )
    passage_hash = fingerprint(col("content")).alias("passage")
    passages = occurrences.groupBy("group", "content").agg(
        F.min("doc_id").alias("first")
    )
    first_occurrences = _find_first_occurrences(
        materialize(passages).select("*", passage_hash), min_bytes, group_bytes
    )

    doc_span = struct(
        *((col("offset") + col(bound)).alias(bound) for bound in ("start", "stop"))
    )
    repeated = (
        join_lookup(
            occurrences.select(*keys, "offset", passage_hash),
            first_occurrences,
            ["passage"],
        )
        .filter(col("earliest") < col("doc_id"))
        .groupBy(*keys)
        .agg(collect_set(doc_span).alias("spans"))
    )
    return materialize_lookup(_merge_spans(repeated), 24 + 32 * size("repeated_spans"))


def _find_first_occurrences(
    passages: DataFrame, window_bytes: int, group_bytes: int
) -> DataFrame:
    """Find where each window of the distinct passages first occurs, as `_FIRST_OCCURRENCES_SCHEMA`."""
    is_oversized = (col("bytes") > group_bytes) | (col("group") == HOT_ANCHOR_GROUP)
    group_sizes = passages.groupBy("group").agg(F.sum(length("content")).alias("bytes"))
    oversized_groups = materialize_lookup(
        group_sizes.filter(is_oversized).select("group")
    )

    def index_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_index_block(block, window_bytes) for block in _iter_blocks(batches))

    indexed = (
        passages.join(oversized_groups, "group", "left_anti")
        .repartition("group")
        .sortWithinPartitions("group")
        .mapInArrow(index_blocks, _FIRST_OCCURRENCES_SCHEMA)
    )
    return indexed.unionByName(
        _find_first_occurrences_by_window(
            passages.join(oversized_groups, "group", "left_semi"), window_bytes
        )
    )


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch passages into blocks without splitting a group. Input must be sorted by group."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        group_offsets = run_offsets(batch["group"].to_numpy())
        group_slices = bounded_slices(
            flat_bytes(batch["content"])[1][group_offsets], _BLOCK_BYTES
        )
        blocks = [
            batch[group_offsets[group_slice.start] : group_offsets[group_slice.stop]]
            for group_slice in group_slices
        ]
        yield from blocks[:-1]
        pending = blocks[-1:]
    yield from pending


def _index_block(block: pa.RecordBatch, window_bytes: int) -> pa.RecordBatch:
    data, offsets = flat_bytes(block["content"])
    window_counts = np.diff(offsets) - (window_bytes - 1)
    row_indices = np.repeat(np.arange(len(block)), window_counts)
    positions = concat_ranges(offsets[:-1], window_counts)
    # Windows that cross a passage boundary belong to no document, so they keep the sentinel label.
    labels = np.full(len(data), np.iinfo(np.int64).max)
    labels[positions] = block["first"].to_numpy()[row_indices]
    earliest = min_label_per_window(data, labels, window_bytes)[positions]

    run_bounds = run_offsets(row_indices, earliest)
    row_indices = row_indices[run_bounds[:-1]]
    earliest = earliest[run_bounds[:-1]]
    starts = (positions[run_bounds[:-1]] - offsets[row_indices]).astype(np.int32)
    stops = (starts + np.diff(run_bounds) + (window_bytes - 1)).astype(np.int32)
    columns = [block["passage"].take(row_indices), starts, stops, earliest]
    return pa.record_batch(columns, ["passage", "start", "stop", "earliest"])


def _find_first_occurrences_by_window(
    passages: DataFrame, window_bytes: int
) -> DataFrame:
    """Compute `_FIRST_OCCURRENCES_SCHEMA` rows for oversized groups by exploding them into windows."""
    starts = explode(sequence(lit(0), length("content") - window_bytes)).alias("start")
    windows = (
        passages.select("passage", "first", "content", starts)
        .withColumn(
            "window", fingerprint(substring("content", col("start") + 1, window_bytes))
        )
        .select("passage", "first", "start", "window.high", "window.low")
    )
    shared_windows = (
        windows.groupBy("high", "low")
        .agg(F.min("first").alias("earliest"), F.max("first").alias("latest"))
        .filter(col("earliest") < col("latest"))
    )
    span = struct("start", (col("start") + window_bytes).alias("stop"))
    repeated_spans = (
        join_lookup(windows, materialize_lookup(shared_windows), ["high", "low"])
        .filter(col("earliest") < col("first"))
        .groupBy("passage")
        .agg(collect_set(span).alias("spans"), F.max("earliest").alias("earliest"))
        .transform(_merge_spans)
        .select("passage", inline("repeated_spans"), "earliest")
    )
    return repeated_spans.union(
        passages.select("passage", lit(0), length("content"), "first")
    )


def _merge_spans(repeated: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent `spans` into `repeated_spans` and drop the original column.

    With starts and stops sorted independently, a merged span ends wherever a stop is less than the
    next start.
    """
    starts, stops = col("starts"), col("stops")

    def is_gap(stop: Column, start: Column) -> Column:
        return coalesce(stop < start, lit(True))

    merged_spans = zip_with(
        F.filter(starts, lambda start, i: is_gap(get(stops, i - 1), start)),
        F.filter(stops, lambda stop, i: is_gap(stop, get(starts, i + 1))),
        lambda start, stop: struct(start.alias("start"), stop.alias("stop")),
    )
    sorted_bounds = {
        "starts": sort_array("spans.start"),
        "stops": sort_array("spans.stop"),
    }
    return (
        repeated.withColumns(sorted_bounds)
        .withColumn("repeated_spans", merged_spans)
        .drop("spans", *sorted_bounds)
    )


def _with_kept_bytes(docs: DataFrame) -> DataFrame:
    """Add `kept_bytes`, the text outside `repeated_spans`. Null spans become an empty array."""
    spans = col("repeated_spans")
    data = col("kept_bytes")
    # Slice as binary, then cast to string because `array_join` only supports strings.
    kept_segments = zip_with(
        array_prepend(spans["stop"], 0),
        array_append(spans["start"], length(data)),
        lambda start, stop: substring(data, start + 1, stop - start).cast("string"),
    )
    return (
        docs.withColumn("repeated_spans", coalesce(spans, array()))
        .withColumn("kept_bytes", text_or_empty().cast("binary"))
        .withColumn("kept_bytes", array_join(kept_segments, "").cast("binary"))
    )
