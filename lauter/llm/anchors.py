"""Partition the byte windows of a corpus into small groups so that equal windows share a group.

A window's anchor (its minimizer) is the minimum hash of its fixed-length substrings, so equal
windows have equal anchors, and adjacent windows usually do. A window whose anchor occurs in no
other document cannot be a duplicate and is dropped. The rest are grouped by the location of the
anchor's first occurrence in the corpus, which keeps the windows of a copied passage together.

There is roughly one anchor per 14 bytes. Anchors are shuffled as packed arrays, one per task and
shard, which is much cheaper than shuffling one row per anchor.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from lauter.llm.arrays import (
    GOLDEN_GAMMA,
    uint64_windows,
    flat_bytes,
    list_array,
    mix64,
    concat_ranges,
    run_offsets,
    struct_array,
    text_slices,
)

# Group for all windows with a hot anchor, i.e. one too frequent to process in a single task.
HOT_ANCHOR_GROUP = 0

# A run of consecutive windows. The key initially holds their anchor and later their group.
# A record with zero windows is a marker that flags its anchor as hot.
_RECORD_DTYPE = np.dtype(
    [("key", "<u8"), ("doc_id", "<i8"), ("start", "<i4"), ("windows", "u1")]
)
_MAX_WINDOWS = 255
_PACKED_SCHEMA = "shard long, records binary"
_SPANS_SCHEMA = (
    "doc_id long, spans array<struct<start: int, windows: int, group: long>>"
)

_SHARD_BYTES = 2**23
_HASHED_BYTES = 2**16
_HELD_RECORDS = 2**20
_STRETCH_BYTES = 512


def find_candidate_spans(
    texts: DataFrame, width: int, anchor_bytes: int, crowd: int
) -> DataFrame:
    """Return each document's `spans` of candidate duplicate windows, with the group of each span.

    `texts` must have non-null `doc_id` and binary `data` columns. Documents without candidates are
    omitted. An anchor is hot if it has more than `crowd` runs or occurs in more than `crowd // 16`
    documents of one batch. The task that detects a hot anchor partitions its runs by document and
    sends only a marker to the anchor's shard.
    """
    total_bytes = texts.agg(F.sum(octet_length("data"))).first()[0] or 0
    num_shards = total_bytes // _SHARD_BYTES + 1

    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch["data"], _SHARD_BYTES, len(batch)):
                chunk = batch[rows]
                slices = text_slices(chunk["data"], _HASHED_BYTES)
                runs = [
                    _anchor_runs(chunk[row_slice], width, anchor_bytes)
                    for row_slice in slices
                ]
                records, hot_runs = _split_hot_anchors(
                    np.concatenate(runs), crowd, crowd // 16
                )
                yield _pack(records, "key", num_shards)
                yield _pack(hot_runs, "doc_id", num_shards)

    def assign_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, num_received = [], 0
        for records in _unpack(batches):
            buffer.append(records)
            if (num_received := num_received + len(records)) > _HELD_RECORDS:
                records, hot_runs = _split_hot_anchors(
                    np.concatenate(buffer), crowd, crowd
                )
                buffer, num_received = [records], 0
                yield _pack(hot_runs, "doc_id", num_shards)
        records, hot_runs = _split_hot_anchors(np.concatenate(buffer), crowd, crowd)
        yield _pack(
            np.concatenate([_filter_shared_runs(records), hot_runs]),
            "doc_id",
            num_shards,
        )

    def merge_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _merge_adjacent_runs(np.concatenate(list(_unpack(batches))))

    anchors = texts.select("doc_id", "data").mapInArrow(find_anchors, _PACKED_SCHEMA)
    grouped = anchors.groupBy("shard").applyInArrow(assign_groups, _PACKED_SCHEMA)
    return grouped.groupBy("shard").applyInArrow(merge_runs, _SPANS_SCHEMA)


def _window_anchors(data: np.ndarray, width: int, anchor_bytes: int) -> np.ndarray:
    """Compute the anchor of every full window of `width` bytes."""
    words = uint64_windows(data) & np.uint64(2 ** (8 * min(anchor_bytes, 8)) - 1)
    words *= GOLDEN_GAMMA
    words ^= words >> 32
    hashes = np.zeros(len(data) - anchor_bytes + 1, np.uint64)
    for offset in (*range(0, anchor_bytes - 8, 8), max(anchor_bytes - 8, 0)):
        hashes += words[offset : offset + len(hashes)]
        hashes *= GOLDEN_GAMMA
    covered = 1
    hashes_per_window = width - anchor_bytes + 1
    while covered < hashes_per_window:
        step = min(covered, hashes_per_window - covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered = covered + step
    return hashes


def _anchor_runs(batch: pa.RecordBatch, width: int, anchor_bytes: int) -> np.ndarray:
    """Run-length encode windows by anchor, covering every window of every text exactly once."""
    data, offsets = flat_bytes(batch["data"])
    if len(data) < width:
        return np.empty(0, _RECORD_DTYPE)
    anchors = _window_anchors(data, width, anchor_bytes)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1 : len(anchors)] = anchors[1:] != anchors[:-1]
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    rows = np.repeat(np.arange(len(batch)), np.diff(np.searchsorted(bounds, offsets)))
    stops = np.minimum(bounds[1:], offsets[rows + 1] - width + 1)

    records_per_run = (
        np.maximum(stops - bounds[:-1] + _MAX_WINDOWS - 1, 0) // _MAX_WINDOWS
    )
    run_ids = np.repeat(np.arange(len(records_per_run)), records_per_run)
    starts = bounds[run_ids] + _MAX_WINDOWS * concat_ranges(0, records_per_run)
    rows = rows[run_ids]
    records = np.empty(len(run_ids), _RECORD_DTYPE)
    records["key"] = anchors[starts] | 1
    records["doc_id"] = batch["doc_id"].to_numpy()[rows]
    records["start"] = starts - offsets[rows]
    records["windows"] = np.minimum(stops[run_ids] - starts, _MAX_WINDOWS)
    return records


def _split_hot_anchors(
    records: np.ndarray, max_runs: int, documents: int
) -> tuple[np.ndarray, np.ndarray]:
    """Separate out the runs of hot anchors.

    Return the remaining records, sorted by anchor with one marker per hot anchor, and the hot runs.
    """
    records = records.take(np.argsort(records["key"], kind="stable"))
    offsets = run_offsets(records["key"])
    first_indices = offsets[:-1]
    sizes = np.diff(offsets)
    in_hot_group = records["key"][first_indices] == HOT_ANCHOR_GROUP
    doc_counts = np.diff(
        np.searchsorted(run_offsets(records["key"], records["doc_id"]), offsets)
    )
    has_marker = np.minimum.reduceat(records["windows"], first_indices) == 0
    is_hot = (sizes > max_runs) | (doc_counts > documents) | has_marker
    remove_mask = np.repeat(is_hot | in_hot_group, sizes)
    hot_runs = records.compress(remove_mask & (records["windows"] > 0))
    hot_runs["key"] = HOT_ANCHOR_GROUP
    marker_indices = first_indices[is_hot & ~in_hot_group]
    records["windows"][marker_indices], remove_mask[marker_indices] = 0, False
    return records.compress(~remove_mask), hot_runs


def _filter_shared_runs(records: np.ndarray) -> np.ndarray:
    """Keep runs whose anchor occurs in multiple documents and rekey them by group.

    `records` must be sorted by anchor.
    """
    offsets = run_offsets(records["key"])
    first_indices = offsets[:-1]
    sizes = np.diff(offsets)
    min_doc_ids = np.minimum.reduceat(records["doc_id"], first_indices)
    in_other_doc = records["doc_id"] != np.repeat(min_doc_ids, sizes)
    is_shared = np.logical_or.reduceat(in_other_doc, first_indices)
    starts = np.minimum.reduceat(
        np.where(in_other_doc, 2**31 - 1, records["start"]), first_indices
    )
    groups = (
        mix64(
            mix64(min_doc_ids.view(np.uint64))
            + (starts // _STRETCH_BYTES).astype(np.uint64)
        )
        | 1
    )
    shared = records.compress(np.repeat(is_shared, sizes))
    shared["key"] = np.repeat(groups[is_shared], sizes[is_shared])
    return shared


def _merge_adjacent_runs(records: np.ndarray) -> pa.RecordBatch:
    """Merge adjacent runs with the same document and group into spans.

    Hot-anchor runs are kept short so that their spans are more likely to be identical.
    """
    records = records.take(np.lexsort((records["start"], records["doc_id"])))
    doc_ids = records["doc_id"]
    starts = records["start"]
    groups = records["key"].view(np.int64)
    stops = starts + records["windows"]
    is_span_start = (groups == HOT_ANCHOR_GROUP) & (np.diff(starts, prepend=-1) != 0)
    is_span_start[run_offsets(doc_ids, groups)[:-1]] = True
    is_span_start[1:] |= starts[1:] > stops[:-1]
    first_indices = np.flatnonzero(is_span_start)
    windows = np.maximum.reduceat(stops, first_indices) - starts[first_indices]
    spans = struct_array(
        start=starts[first_indices], windows=windows, group=groups[first_indices]
    )
    offsets = run_offsets(doc_ids[first_indices])
    unique_doc_ids = doc_ids[first_indices[offsets[:-1]]]
    return pa.record_batch(
        {"doc_id": unique_doc_ids, "spans": list_array(spans, offsets)}
    )


def _pack(records: np.ndarray, field: str, num_shards: int) -> pa.RecordBatch:
    """Hash-partition records by `field` and serialize them into one binary value per shard.

    The bytes are transposed (byte shuffling), which improves compression.
    """
    shard = (mix64(records[field].view(np.uint64)) % num_shards).astype(
        np.min_scalar_type(num_shards)
    )
    order = np.argsort(shard, kind="stable")
    offsets = run_offsets(shard := shard[order])
    byte_matrix = records.take(order).view(np.uint8).reshape(-1, _RECORD_DTYPE.itemsize)
    values = [
        byte_matrix[start:stop].T.tobytes() for start, stop in zip(offsets, offsets[1:])
    ]
    columns = [shard[offsets[:-1]].astype(np.int64), pa.array(values, pa.binary())]
    return pa.record_batch(columns, ["shard", "records"])


def _unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        for value in batch["records"]:
            byte_matrix = np.frombuffer(value.as_buffer(), np.uint8).reshape(
                _RECORD_DTYPE.itemsize, -1
            )
            yield byte_matrix.T.ravel().view(_RECORD_DTYPE)
