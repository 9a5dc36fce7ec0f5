"""Detect benchmark items in documents, tolerating case and punctuation changes and small edits.

For each distinct item length, a window of that length slides over the document word by word. Its
SimHash is looked up among the items of that length, and every candidate is verified using the exact
cosine similarity of the weighted shingles, which SimHash approximates. Shingles that occur in more
items get lower weights, so boilerplate such as an instruction repeated in every item counts little.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    array_prepend,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_distinct,
    explode,
    expr,
    inline,
    pmod,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from lauter.llm.arrays import list_array, lengths_to_offsets, concat_ranges, row_numbers
from lauter.llm.frames import (
    fingerprint,
    make_text_udf,
    row_keys,
    unique_column_name,
    valid_utf8_text,
    with_lookup,
)
from lauter.llm.simhash import (
    HammingIndex,
    window_fingerprints,
    min_hamming_radius,
    cumulative_votes,
)
from lauter.llm.words import Words
from lauter.operators.joins import (
    BROADCAST_BYTES,
    join_lookup,
    materialize_lookup,
    union_all,
)
from lauter.sources.scratch import materialize

_LEAKS_SCHEMA = "array<struct<item_id: long, similarity: double, first_word: long>>"
_LEAK_ARROW_TYPE = pa.struct(
    {"item_id": pa.int64(), "similarity": pa.float64(), "first_word": pa.int64()}
)

# Weight of a shingle that occurs in at most one item.
_FULL_WEIGHT = 8

# Target false negative rate of the Hamming radius search for windows exactly at the threshold.
_MISS_RATE = 1e-6

_FILTER_BITS = 21
_WINDOW_BATCH_SIZE = 2**15
_PAIR_BATCH_SIZE = 2**22


class MatchConfig(NamedTuple):
    """Leak matching criteria and the per-task size budget for the benchmark index.

    Word-for-word copies are always detected. By default, the Hamming `radius` is derived from
    `threshold` so that about one in a million windows with exactly that similarity is missed.

    A line of at least `line_words` words that is unique to one item is also matched on its own,
    since a page may contain the question without the answers or have lost lines to deduplication.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    radius: int | None = None
    line_words: int = 10
    index_bytes: int = BROADCAST_BYTES


def with_leaks(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add a `leaks` column of the `benchmark` items (`item_id`, `text`) found in each row's `text`.

    Leaks are sorted by ascending `item_id` and include the `similarity` and zero-based `first_word`
    of the best window. A text shorter than an item is compared in full. With a single index, the
    documents are scanned once and not shuffled. A larger benchmark is sharded by its measured size;
    each extra shard needs another scan, whose matches are joined back to the rows. Sharding does
    not affect the result.

    All rows are preserved, including those with null or duplicate ids. Null and empty texts have no
    matches. Items shorter than one shingle are skipped because they would match by chance.
    """
    annotated = _with_matches(docs, benchmark, matching, "leaks")
    return annotated.withColumn("leaks", _best_leak_per_item(col("leaks")))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop rows in which `with_leaks` finds a match, leaving the rest unchanged."""
    leaks_col = unique_column_name(docs, "leaks")
    return (
        _with_matches(docs, benchmark, matching, leaks_col)
        .filter(size(leaks_col) == 0)
        .drop(leaks_col)
    )


def _with_matches(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig, leaks_col: str
) -> DataFrame:
    """Add an unsorted `_LEAKS_SCHEMA` column. An item can match once in full and once per line."""
    if matching.radius is None:
        matching = matching._replace(
            radius=min_hamming_radius(matching.threshold, _MISS_RATE)
        )
    items, index_bytes = _weighted_items(benchmark, matching)
    num_shards = index_bytes // matching.index_bytes + 1
    shared = items.select(inline("shingles")).filter(col("weight") < _FULL_WEIGHT)
    shared = shared.distinct().toArrow()

    def match_shard(shard: int) -> Column:
        shard_items = items.filter(
            pmod(xxhash64("item"), num_shards) == shard
        ).toArrow()
        return make_text_udf(
            _BenchmarkIndex(shard_items, shared, matching).leaks, _LEAKS_SCHEMA
        )(valid_utf8_text())

    if num_shards == 1:
        return docs.withColumn(leaks_col, match_shard(0))
    join_keys = row_keys()
    texts = docs.select("doc_id", "text").withColumns(join_keys)
    extra_leaks = union_all(
        materialize(texts.select(*join_keys, explode(match_shard(shard)).alias("leak")))
        for shard in range(1, num_shards)
    )
    extra_leaks = extra_leaks.groupBy(*join_keys).agg(
        collect_set("leak").alias(leaks_col)
    )
    joined = with_lookup(
        docs, materialize_lookup(extra_leaks, 24 + 40 * size(leaks_col)), join_keys
    )
    return joined.withColumn(
        leaks_col, concat(match_shard(0), coalesce(leaks_col, array()))
    )


def _best_leak_per_item(leaks: Column) -> Column:
    """Keep the most similar leak per item, sorted by id. Ties go to the earliest window."""

    def with_sort_key(leak: Column) -> Column:
        return struct(
            leak["item_id"].alias("id"), -leak["similarity"], leak.alias("leak")
        )

    def keep_if_first(current: Column, previous: Column) -> Column:
        return when(
            previous.isNull() | ~current["id"].eqNullSafe(previous["id"]),
            current["leak"],
        )

    ranked = sort_array(transform(leaks, with_sort_key))
    return array_compact(zip_with(ranked, array_prepend(ranked, None), keep_if_first))


def _shingles(width: int) -> Column:
    def hash_shingles(texts: pa.Array) -> pa.Array:
        words = Words(texts)
        hashes, offsets = words.shingles(width)
        counts = np.diff(offsets) * (np.diff(words.offsets) >= width)
        return list_array(
            hashes[concat_ranges(offsets[:-1], counts)].view(np.int64),
            lengths_to_offsets(counts),
        )

    return make_text_udf(hash_shingles, "array<long>")(col("text"))


def _weighted_items(
    benchmark: DataFrame, matching: MatchConfig
) -> tuple[DataFrame, int]:
    """Return distinct items with weighted `shingles`, and their estimated index size in bytes."""
    text = col("text")
    shingles = (
        benchmark.select(col("item_id").cast("long"), valid_utf8_text().alias("text"))
        .withColumn("whole", fingerprint(text))
        .withColumn("text", explode(array_union(array(text), split(text, "\n"))))
        .withColumn("item", struct("item_id", "whole", fingerprint(text).alias("part")))
        .select("item", _shingles(matching.shingle_words).alias("shingles"))
        .distinct()
        .select("item", explode("shingles").alias("shingle"))
    )
    weight = ceil(_FULL_WEIGHT / sqrt(count_distinct("item.whole"))).alias("weight")
    is_long = size("shingles") > matching.line_words - matching.shingle_words
    is_unique = array_min("shingles.weight") == _FULL_WEIGHT
    items = (
        join_lookup(shingles, shingles.groupBy("shingle").agg(weight), ["shingle"])
        .groupBy("item")
        .agg(collect_list(struct("shingle", "weight")).alias("shingles"))
        .filter(expr("item.part = item.whole") | is_long & is_unique)
        .withColumn("item_id", col("item.item_id"))
    )
    observation = Observation()
    items = materialize(
        items.observe(observation, F.sum(2048 + 32 * size("shingles")).alias("bytes"))
    )
    return items, observation.get["bytes"] or 0


class _BenchmarkIndex:
    """SimHash index over one shard of benchmark items, grouped by item length.

    `shared` holds the `shingle` and `weight` of every down-weighted shingle in the full benchmark,
    so that a window is weighted identically in every shard.
    """

    def __init__(self, items: pa.Table, shared: pa.Table, matching: MatchConfig):
        self._matching = matching
        self._ids = items["item_id"].to_pylist()
        shingle_lists = items["shingles"].combine_chunks()
        shingles, self._weights = (
            field.to_numpy() for field in shingle_lists.flatten().flatten()
        )
        self._shingles = shingles.view(np.uint64)
        lengths = shingle_lists.value_lengths().to_numpy()
        self._offsets = lengths_to_offsets(lengths)

        known_shingles = np.append(shingles, shared["shingle"].to_numpy()).view(
            np.uint64
        )
        self._known, first_indices = np.unique(known_shingles, return_index=True)
        self._known_weights = np.append(self._weights, shared["weight"].to_numpy())[
            first_indices
        ]
        self._places = np.searchsorted(self._known, self._shingles).astype(np.int32)
        self._maybe_known = np.zeros(2**_FILTER_BITS, bool)
        self._maybe_known[self._known >> (64 - _FILTER_BITS)] = True

        self._by_length = {}
        for length in np.unique(lengths).tolist():
            item_indices = np.flatnonzero(lengths == length)
            simhashes = [
                window_fingerprints(cumulative_votes(*self._item(i)), [0], [length])
                for i in item_indices
            ]
            self._by_length[length] = item_indices, HammingIndex(
                np.concatenate(simhashes), matching.radius
            )

    def leaks(self, texts: pa.Array) -> pa.Array:
        """Return the best-matching window for each item found in each text."""
        shingles, offsets = Words(texts).shingles(self._matching.shingle_words)
        known_weights = self._weights_of(shingles)
        rows = row_numbers(offsets)
        candidate_rows = np.unique(rows[known_weights > 0])
        indices = concat_ranges(
            offsets[candidate_rows], np.diff(offsets)[candidate_rows]
        )
        shingles = shingles[indices]
        known_weights = known_weights[indices]
        rows = rows[indices]
        weights = np.where(known_weights > 0, known_weights, _FULL_WEIGHT)
        positions = indices - offsets[rows]
        remaining = offsets[rows + 1] - indices

        best_by_row: list[dict[int, tuple]] = [{} for _ in range(len(texts))]
        for item, start, stop in self._candidates(
            shingles, weights, known_weights, positions, remaining
        ):
            similarity = _cosine_similarity(
                (shingles[start:stop], weights[start:stop]), self._item(item)
            )
            best = best_by_row[rows[start]]
            if (
                similarity >= self._matching.threshold
                and similarity > best.get(item, (0, 0))[1]
            ):
                best[item] = (self._ids[item], similarity, positions[start])
        return pa.array(
            [list(best.values()) for best in best_by_row], pa.list_(_LEAK_ARROW_TYPE)
        )

    def _candidates(
        self,
        shingles: np.ndarray,
        weights: np.ndarray,
        known_weights: np.ndarray,
        positions: np.ndarray,
        remaining: np.ndarray,
    ) -> Iterator[tuple[int, int, int]]:
        """Yield `(item, start, stop)` for each window within the Hamming radius of an item.

        `positions` is each shingle's index within its text. `remaining` is the number of shingles
        from that index (inclusive) to the end of the text.
        """
        cum_weight = lengths_to_offsets(known_weights)
        cum_unknown = lengths_to_offsets(known_weights == 0)
        # A large radius admits false positives. Items with no shingle in common have similarity 0.
        first_hit, last_hit = self._extents(shingles, known_weights)
        for batch_start in range(0, len(shingles), _WINDOW_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _WINDOW_BATCH_SIZE)
            extended_batch = slice(
                batch_start, batch.stop + max(self._by_length, default=0)
            )
            votes = cumulative_votes(shingles[extended_batch], weights[extended_batch])
            for length, (item_indices, index) in self._by_length.items():
                if last_hit[item_indices].max() < batch_start:
                    continue
                starts = batch_start + np.flatnonzero(
                    (remaining[batch] >= length) | (positions[batch] == 0)
                )
                stops = starts + np.minimum(remaining[starts], length)
                # Unknown shingles only increase a window's norm, which bounds its similarity.
                # Skip fingerprinting windows whose upper bound is below the threshold.
                max_known_sq = np.square(cum_weight[stops] - cum_weight[starts])
                unknown_sq = (
                    cum_unknown[stops] - cum_unknown[starts]
                ) * _FULL_WEIGHT**2
                can_match = max_known_sq + 0.5 >= self._matching.threshold**2 * (
                    max_known_sq + unknown_sq
                )
                starts = starts[can_match]
                stops = stops[can_match]
                simhashes = window_fingerprints(
                    votes, starts - batch_start, stops - batch_start
                )
                step = _PAIR_BATCH_SIZE // len(item_indices) + 1
                for offset in range(0, len(simhashes), step):
                    window, matches = index.within_radius(
                        simhashes[offset : offset + step]
                    )
                    item = item_indices[matches]
                    window = window + offset
                    start, stop = starts[window], stops[window]
                    overlaps = (start <= last_hit[item]) & (stop > first_hit[item])
                    yield from zip(item[overlaps], start[overlaps], stop[overlaps])

    def _extents(
        self, shingles: np.ndarray, known_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """For each item, return the first and last index in `shingles` of any of its shingles."""
        hit_indices = np.flatnonzero(known_weights)
        vocab_indices = np.searchsorted(self._known, shingles[hit_indices])

        def reduce_per_item(reducer: np.ufunc, fill_value: int) -> np.ndarray:
            per_shingle = np.full(len(self._known), fill_value)
            reducer.at(per_shingle, vocab_indices, hit_indices)
            return reducer.reduceat(per_shingle[self._places], self._offsets[:-1])

        return reduce_per_item(np.minimum, len(shingles)), reduce_per_item(
            np.maximum, -1
        )

    def _item(self, item_index: int) -> tuple[np.ndarray, np.ndarray]:
        item_slice = slice(self._offsets[item_index], self._offsets[item_index + 1])
        return self._shingles[item_slice], self._weights[item_slice]

    def _weights_of(self, shingles: np.ndarray) -> np.ndarray:
        """Return each shingle's weight, or 0 if it is neither shared nor in this shard's items."""
        candidates = np.flatnonzero(
            self._maybe_known[(shingles >> (64 - _FILTER_BITS)).view(np.int64)]
        )
        vocab_indices = np.searchsorted(self._known, shingles[candidates], "right") - 1
        weights = np.zeros(len(shingles), np.int64)
        weights[candidates] = self._known_weights[vocab_indices] * (
            self._known[vocab_indices] == shingles[candidates]
        )
        return weights


def _cosine_similarity(
    window: tuple[np.ndarray, np.ndarray], item: tuple[np.ndarray, np.ndarray]
) -> float:
    """Compute the cosine similarity of two shingle sequences, summing the weights of repeats."""
    left, right = Counter(), Counter()
    for vector, (shingles, weights) in ((left, window), (right, item)):
        for shingle, weight in zip(shingles.tolist(), weights.tolist()):
            vector[shingle] += weight
    norm_product_sq = math.prod(
        sum(weight**2 for weight in vector.values()) for vector in (left, right)
    )
    dot_product = sum(left[shingle] * right[shingle] for shingle in left.keys() & right)
    return dot_product / math.sqrt(norm_product_sq)
