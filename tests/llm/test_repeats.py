"""Test repeated passage removal against a brute-force window scan."""

from __future__ import annotations

import os.path
import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lauter.llm import anchors, queries, repeats
from lauter.llm.burrows_wheeler import compute_lcp_array, suffix_array
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    records,
    limit_arrow_batch_size,
    create_df_with_conflicting_columns,
)


def remove_repeats_brute_force(rows, window_size=50):
    """Yield the document ID, removed byte spans and remaining bytes for each row."""
    rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, data in sorted(row for row in rows if row[0] is not None):
        for start in range(len(data) - window_size + 1):
            first_doc_by_window.setdefault(data[start : start + window_size], doc_id)
    for doc_id, data in rows:
        repeat_mask = np.zeros(len(data), bool)
        for start in range(len(data) - window_size + 1 if doc_id is not None else 0):
            if first_doc_by_window[data[start : start + window_size]] < doc_id:
                repeat_mask[start : start + window_size] = True
        boundaries = np.flatnonzero(
            np.diff(repeat_mask, prepend=False, append=False)
        ).tolist()
        kept_bytes = np.frombuffer(data, np.uint8)[~repeat_mask].tobytes()
        yield doc_id, tuple(zip(boundaries[::2], boundaries[1::2])), kept_bytes


def removed(docs_df, **options):
    rows = records(
        repeats.remove_repeats(docs_df, **options),
        "doc_id",
        "repeated_spans",
        "kept_bytes",
    )
    return Counter(
        (doc_id, tuple(tuple(span.values()) for span in spans), kept_bytes)
        for doc_id, spans, kept_bytes in rows
    )


def generate_texts_with_repeats():
    """Build rows from slices of a few source texts, with repeat lengths around the threshold."""
    rng = random.Random(1)
    sources = [generate_text(seed, 150) for seed in range(4)]
    rows = []
    banner = "A banner on most of these pages."
    for doc_id in rng.sample(range(-20, 200), 80):
        fragments = []
        for _ in range(rng.randint(0, 5)):
            start = rng.randrange(600)
            fragments += [
                rng.choice(sources)[start : start + rng.choice([30, 45, 50, 55, 300])]
            ]
            fragments += [rng.choice(["", "|", generate_text(rng.random(), 4), banner])]
        rows.append((doc_id, "".join(fragments)))
    line = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
    return rows + [
        (300, line[:30]),
        (301, line[30:]),
        (302, line),
        (303, line[:49]),
        (304, line[5:55]),
        (310, "é" + line[::-1]),
        (311, "ĩ" + line[::-1]),
        (312, line[::-1] * 2),
        (320, "-" * 3000),
        (321, "x" + "-" * 50),
        (322, "ab" * 900),
        (323, "ba" * 25),
        (324, "\0" * 60),
    ]


@given(
    st.lists(st.sampled_from([0, 1, 255]), min_size=1, max_size=90), st.integers(1, 70)
)
def test_lcp_array_matches_common_prefixes_of_sorted_rotations(values, limit):
    data = np.array(values, np.uint8)
    order = suffix_array(data, limit)
    rotations = [np.resize(np.roll(data, -start), limit).tobytes() for start in order]
    assert rotations == sorted(rotations)
    expected = [
        len(os.path.commonprefix(pair)) for pair in zip(rotations, rotations[1:])
    ]
    assert compute_lcp_array(data[order - 1], limit).tolist() == [0, *expected]


@pytest.mark.parametrize(
    "group_bytes", [2**20, 3200, 1], ids=["indexed", "mixed", "crowded"]
)
def test_repeats_match_brute_force_regardless_of_partitioning(
    spark, monkeypatch, group_bytes
):
    monkeypatch.setattr(anchors, "_SHARD_BYTES", 4000)
    monkeypatch.setattr(anchors, "_HELD_RECORDS", 50)
    monkeypatch.setattr(repeats, "_BLOCK_BYTES", 1000)
    rows = generate_texts_with_repeats() + make_edge_case_rows(long_words=500)
    with limit_arrow_batch_size(spark):
        actual = removed(
            create_df_with_conflicting_columns(documents(spark, rows)),
            group_bytes=group_bytes,
        )
    assert actual == Counter(remove_repeats_brute_force(rows))


def test_handles_long_text_with_custom_repeat_and_anchor_lengths(spark):
    long_text = generate_text(1, 40_000)
    rows = [(1, long_text), (2, long_text.replace("bade", "BADE")), (3, "short")]
    actual = removed(documents(spark, rows), min_bytes=21, anchor_bytes=13)
    assert actual == Counter(remove_repeats_brute_force(rows, 21))


def test_handles_empty_input(spark):
    assert not removed(documents(spark, []))


def test_query_matches_brute_force(spark, small_dir):
    docs = pq.read_table(f"{small_dir}/documents.parquet").to_pydict()
    expected = []
    for doc_id, spans, kept_bytes in remove_repeats_brute_force(
        zip(docs["doc_id"], docs["text"])
    ):
        n_removed = sum(stop - start for start, stop in spans)
        expected.append(
            (
                doc_id,
                len(kept_bytes) + n_removed,
                n_removed,
                len(spans),
                sha256(kept_bytes).hexdigest(),
            )
        )
    assert sorted(records(queries.repeated_passages(spark, small_dir))) == sorted(
        expected
    )
