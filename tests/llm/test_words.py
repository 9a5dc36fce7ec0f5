"""Tests that word and shingle hashes are equal if and only if the unhashed values are equal."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from lauter.llm.arrays import bounded_slices, lengths_to_offsets
from lauter.llm.words import Words, shingle_bags
from tests.llm.corpus import count_shingles, split_words

TEXT_FRAGMENTS = [
    "a",
    "B",
    "é",
    "É",
    "7",
    "東",
    "😀",
    " ",
    "\n",
    "—",
    ",",
    "\0",
    "abcdefgh",
    "́",
]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join), max_size=5
)


@given(TEXTS_STRATEGY)
def test_words_map_one_to_one_to_hashes(texts):
    tokenized = Words(pa.array(["cut off", *texts])[1:])
    expected_words = [split_words(text) for text in texts]
    assert np.diff(tokenized.offsets).tolist() == [
        len(words) for words in expected_words
    ]
    words = sum(expected_words, [])
    hashes = tokenized.hashes().tolist()
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))


@given(TEXTS_STRATEGY)
def test_shingle_bags_count_shingles_within_text_boundaries(texts):
    bags = shingle_bags(pa.array(texts, pa.string()), 2)
    for index, text in enumerate(texts):
        terms, counts = bags.row(index)
        assert sorted(counts) == sorted(count_shingles(split_words(text), 2).values())
        assert terms.tolist() == shingle_bags(pa.array([text]), 2).terms.tolist()


def test_bounded_slices_respect_limits_and_keep_oversized_rows():
    slices = bounded_slices(
        lengths_to_offsets(np.array([4, 4, 30, 0, 0, 0, 0, 9])), size=10, rows=3
    )
    assert [(batch.start, batch.stop) for batch in slices] == [
        (0, 2),
        (2, 3),
        (3, 6),
        (6, 8),
    ]
