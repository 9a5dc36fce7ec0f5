"""Test benchmark decontamination against a brute-force window scan. All items are synthetic."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from lauter.llm.decontamination import MatchConfig, drop_contaminated, with_leaks
from lauter.llm.simhash import HammingIndex, window_fingerprints, cumulative_votes
from lauter.sources.inputs import literal_frame
from tests.llm.corpus import (
    documents,
    edited,
    make_edge_case_rows,
    generate_text,
    records,
    count_shingles,
    create_df_with_conflicting_columns,
    split_words,
)

INSTRUCTION = (
    "answer the following question with the letter of the one option that fits best"
)
BENCHMARK_ITEMS = [(n, generate_text(n, 12 + 9 * n)) for n in range(8)] + [
    (n, f"{INSTRUCTION} {generate_text(n, 4)}") for n in range(8, 24)
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return literal_frame(spark, items, "item_id long, text string")


def compute_max_window_similarities(text):
    """Yield each overlapping item's ID and maximum cosine similarity to any window of its length."""
    bags = {
        item_id: count_shingles(split_words(item_text))
        for item_id, item_text in BENCHMARK_ITEMS
    }
    doc_freq = Counter(shingle for bag in bags.values() for shingle in bag)

    def to_unit_vector(bag):
        vector = {
            shingle: n * math.ceil(8 / math.sqrt(doc_freq[shingle] or 1))
            for shingle, n in bag.items()
        }
        return {
            shingle: weight / math.hypot(*vector.values())
            for shingle, weight in vector.items()
        }

    words = split_words(text)
    for item_id, bag in bags.items():
        if bag.keys() & count_shingles(words):
            window_size, item_vector = bag.total() + 4, to_unit_vector(bag)
            starts = range(max(len(words) - window_size, 0) + 1)
            windows = (
                to_unit_vector(count_shingles(words[start : start + window_size]))
                for start in starts
            )
            cosines = (
                sum(
                    item_vector[shingle] * window.get(shingle, 0)
                    for shingle in item_vector
                )
                for window in windows
            )
            yield item_id, max(cosines)


@pytest.mark.parametrize("radius", [0, 5, 6, 17, 20])
def test_hamming_radius_search_matches_brute_force(radius):
    rng = random.Random(radius)
    fingerprints = [rng.getrandbits(64) for _ in range(300)]
    # Bit flips spread evenly across the index blocks are the worst case for the lookup.
    worst_case_mask = sum(1 << (64 * n // radius) for n in range(radius))
    random_masks = [
        sum(1 << bit for bit in rng.sample(range(64), radius + n % 2))
        for n in range(299)
    ]
    queries = [
        value ^ mask
        for value, mask in zip(fingerprints, [worst_case_mask, *random_masks])
    ]
    matches = HammingIndex(np.array(fingerprints, "u8"), radius).within_radius(
        np.array(queries, "u8")
    )
    assert list(zip(*matches)) == [
        (i, j)
        for i, j in np.ndindex(300, 300)
        if (queries[i] ^ fingerprints[j]).bit_count() <= radius
    ]


def test_fingerprint_bits_follow_weighted_majority_vote():
    hashes = np.array([0b1111, 0b0011, 0b0101, 0b1000, 0b1111], "u8")
    votes = cumulative_votes(hashes, np.array([8, 2, 2, 3, 8]))
    assert window_fingerprints(votes, np.array([1, 2]), np.array([4, 4])).tolist() == [
        0b0001,
        0b1000,
    ]


@pytest.mark.parametrize(
    "matching", [MatchConfig(), MatchConfig(radius=64, index_bytes=30_000)]
)
def test_leaks_match_brute_force_window_scan(spark, matching):
    texts = [f"{INSTRUCTION} {generate_text(99, 30)}", generate_text(98, 200)]
    for item_index, (_, item) in enumerate(BENCHMARK_ITEMS[:10]):
        words = item.split()
        variants = [
            item,
            item.upper().replace(" ", ",\n"),
            edited(item, [0]),
            edited(item, [6]),
        ]
        variants += [
            " ".join(words[: len(words) // 2]),
            " ".join([*words[:8], "extra", *words[8:]]),
        ]
        texts += [
            f"{generate_text(500 + item_index, 30)} {variant} {generate_text(600 + item_index, n)}"
            for n, variant in enumerate(variants)
        ]
        texts += [" ".join(words[1:])]
    expected = {
        (doc_id, item_id): similarity
        for doc_id, text in enumerate(texts)
        for item_id, similarity in compute_max_window_similarities(text)
    }

    leaks_df = with_leaks(
        documents(spark, enumerate(texts)), benchmark(spark), matching
    )
    rows = records(leaks_df.selectExpr("doc_id", "inline(leaks)"))
    actual = {(doc_id, item_id): similarity for doc_id, item_id, similarity, _ in rows}
    assert (2, 0, 1.0, 30) in rows and not [row for row in rows if row[0] < 2]
    assert all(
        0.8 <= similarity <= expected[key] + 1e-9 for key, similarity in actual.items()
    )
    above_threshold = {
        key: similarity
        for key, similarity in expected.items()
        if similarity >= 0.8 + 1e-9
    }
    assert {key: actual.get(key) for key in above_threshold} == pytest.approx(
        above_threshold
    )


def test_detects_all_leaks_at_similarity_threshold(spark):
    """Editing one word in the middle of a 29- to 33-word item gives a similarity of 0.80 to 0.83."""
    items = [(n, " ".join(f"w{n}x{k}" for k in range(29 + n % 5))) for n in range(500)]
    rows = [
        (n, f"{generate_text(n, 10)} {edited(item, [14])} {generate_text(n + 1, 10)}")
        for n, item in items
    ]
    leaks_df = with_leaks(documents(spark, rows), benchmark(spark, items))
    actual = records(
        leaks_df.selectExpr("doc_id", "inline(leaks)"), "doc_id", "item_id"
    )
    assert len(actual) == 500 and set(actual) == {(n, n) for n in range(500)}


def test_similarities_are_independent_of_benchmark_sharding(spark):
    """Each leak ends in an edited word, producing a shingle shared by two other benchmark items."""
    items = [(n, generate_text(n, 20)) for n in range(8)]
    rows = [(n, edited(item, [19])) for n, item in items]
    for n, text in rows:
        last_shingle = " ".join(text.split()[-5:])
        items += [
            (item_id, f"{last_shingle} {generate_text(item_id, 20)}")
            for item_id in (100 + n, 200 + n)
        ]

    def collect_leaks(config):
        leaks_df = with_leaks(documents(spark, rows), benchmark(spark, items), config)
        return sorted(records(leaks_df.selectExpr("doc_id", "inline(leaks)")))

    unsharded_leaks = collect_leaks(MatchConfig())
    assert (
        len(unsharded_leaks) == 8
        and collect_leaks(MatchConfig(index_bytes=12_000)) == unsharded_leaks
    )


def test_flags_unique_long_item_lines_but_not_shared_or_short_lines(spark):
    items = [
        (
            n,
            f"{INSTRUCTION}\n{generate_text(n, 12)}\n{generate_text(n + 10, 9)}\n{generate_text(n + 20, 40)}",
        )
        for n in (1, 2)
    ]
    excerpts = [items[0][1], generate_text(2, 12), generate_text(12, 9), INSTRUCTION]
    docs_df = documents(
        spark,
        [
            (n, f"{generate_text(99, 7)} {excerpt} {generate_text(98, 50)}")
            for n, excerpt in enumerate(excerpts)
        ],
    )
    leaks_df = with_leaks(docs_df, benchmark(spark, items)).selectExpr(
        "doc_id", "inline(leaks)"
    )
    assert sorted(records(leaks_df)) == [(0, 1, 1.0, 7), (1, 2, 1.0, 7)]


@pytest.mark.parametrize("matching", [MatchConfig(), MatchConfig(index_bytes=6_000)])
def test_reports_only_best_window_per_item_id(spark, matching):
    first, second, third = (generate_text(n, 40) for n in range(3))
    items = [(7, first), (7, second), (None, f"{third}\n{generate_text(3, 12)}")]
    text = f"{edited(first, [0])} {second} {third} {generate_text(3, 12)}"
    docs_df = create_df_with_conflicting_columns(
        documents(spark, [(1, text), (1, text), (None, text), (1, None)])
    )
    rows = (
        with_leaks(docs_df, benchmark(spark, items), matching).select("leaks").collect()
    )
    actual = sorted(([tuple(leak) for leak in row.leaks] for row in rows), key=len)
    assert actual == [[], *3 * [[(None, 1.0, 80), (7, 1.0, 40)]]]


@pytest.mark.parametrize("operator", [with_leaks, drop_contaminated])
def test_plan_evaluates_udf_once_without_join_or_shuffle(spark, tmp_path, operator):
    documents(spark, BENCHMARK_ITEMS).write.parquet(path := str(tmp_path / "documents"))
    plan = (
        operator(spark.read.parquet(path), benchmark(spark))
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert [
        plan.toString().count(node) for node in ("ArrowEvalPython", "Exchange")
    ] == [1, 0]


def test_handles_edge_case_documents_and_benchmark_items(spark):
    item = BENCHMARK_ITEMS[3][1]
    contaminated_rows = [
        (None, item),
        (907, item),
        (1, f"{generate_text(1, 40_000)} {item}"),
        (2, generate_text(77, 900)),
    ]
    partial_rows = [(3, item[: len(item) // 2]), (4, item[len(item) // 2 :])]
    docs_df = create_df_with_conflicting_columns(
        documents(spark, make_edge_case_rows() + contaminated_rows + partial_rows)
    )
    items = [
        (1, item),
        (1, item),
        (2, None),
        (3, ""),
        (4, "ba"),
        (None, generate_text(77, 900)),
    ]
    clean_df = drop_contaminated(docs_df, benchmark(spark, items))
    assert clean_df.dtypes == docs_df.dtypes
    assert Counter(records(clean_df, "doc_id", "text")) == Counter(
        make_edge_case_rows() + partial_rows
    )


@pytest.mark.parametrize(
    ("rows", "items"),
    [([], BENCHMARK_ITEMS), (BENCHMARK_ITEMS, [])],
    ids=["documents", "items"],
)
def test_handles_empty_input(spark, rows, items):
    assert drop_contaminated(
        documents(spark, rows), benchmark(spark, items)
    ).count() == len(rows)
