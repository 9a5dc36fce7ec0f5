"""Vectorized word tokenization and shingling into 64-bit hashes."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lauter.llm.arrays import (
    GOLDEN_GAMMA,
    SLICE_ROWS,
    uint64_windows,
    flat_bytes,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    row_numbers,
    run_offsets,
)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)

# Hash bits kept per term when counting. The remaining bits hold the row index within a slice.
TERM_BITS = 64 - (SLICE_ROWS - 1).bit_length()


class CharacterClassifier:
    """Maps each byte of valid UTF-8 to its character's class, caching the result per character."""

    def __init__(self, classify: Callable[[str], int]):
        self._classify = classify
        self._ascii = bytes(classify(chr(code)) for code in range(128)).ljust(
            256, b"\0"
        )
        self._known: dict[int, int] = {}

    def of(self, data: np.ndarray) -> np.ndarray:
        """Return the character class of each byte."""
        classes = np.frombuffer(bytearray(data).translate(self._ascii), np.uint8)
        lead_idx = np.flatnonzero(data >= 0xC0)
        widths = 2 + (data[lead_idx] >= 0xE0) + (data[lead_idx] >= 0xF0)
        encoded = pc.dictionary_encode(
            uint64_windows(data)[lead_idx] & _LOW_BYTE_MASKS[widths]
        )
        class_lookup = np.array(
            [self._class(code) for code in encoded.dictionary.to_pylist()], np.uint8
        )
        classes[concat_ranges(lead_idx, widths)] = np.repeat(
            class_lookup[encoded.indices.to_numpy()], widths
        )
        return classes

    def _class(self, code: int) -> int:
        if code not in self._known:
            self._known[code] = self._classify(
                code.to_bytes(4, "little").rstrip(b"\0").decode()
            )
        return self._known[code]


_WORD_CHARACTERS = CharacterClassifier(
    lambda character: unicodedata.category(character)[0] in "LMN"
)


def marked_runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the starts and lengths of True runs within each text, and per-text run offsets."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    lengths = np.flatnonzero(mask & ~continues_run[1:]) + 1 - starts
    return starts, lengths, np.searchsorted(starts, offsets)


class Words:
    """Texts tokenized into lowercase runs of letters, marks and digits, split on anything else."""

    def __init__(self, texts: pa.Array):
        data, text_offsets = flat_bytes(pc.utf8_lower(texts))
        in_word = _WORD_CHARACTERS.of(data).view(bool)
        self._starts, self.lengths, self.offsets = marked_runs(in_word, text_offsets)
        self._loads = uint64_windows(data)

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Hash each word, or only its first `max_bytes` bytes if given."""
        lengths = (
            self.lengths if max_bytes is None else np.minimum(self.lengths, max_bytes)
        )
        hashes = mix64(self._load(self._starts, lengths))
        long_word_idx = np.flatnonzero(lengths > 8)
        extra_chunk_counts = (lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, extra_chunk_counts)
        chunk_offsets = 8 * concat_ranges(1, extra_chunk_counts)
        chunks = self._load(
            self._starts[word_idx] + chunk_offsets, lengths[word_idx] - chunk_offsets
        )
        np.add.at(
            hashes,
            word_idx,
            mix64(chunks + chunk_offsets.view(np.uint64) * GOLDEN_GAMMA),
        )
        return hashes

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of each `width`-word shingle, and per-text offsets.

        A text shorter than `width` yields one shingle of all its words, or none if it has no words.
        """
        word_counts = np.diff(self.offsets)
        padded_offsets = lengths_to_offsets(word_counts + width)
        padded = np.zeros(padded_offsets[-1] + width, np.uint64)
        padded[concat_ranges(padded_offsets[:-1], word_counts)] = self.hashes()
        combined = np.zeros(padded_offsets[-1], np.uint64)
        for pos in range(width):
            combined *= GOLDEN_GAMMA
            combined += padded[pos : pos + len(combined)]
        counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
        return mix64(
            combined[concat_ranges(padded_offsets[:-1], counts)]
        ), lengths_to_offsets(counts)

    def _load(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return self._loads[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]


class TermBags(NamedTuple):
    """Term frequencies in CSR layout, with each row's distinct terms in ascending order."""

    terms: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray

    def row(self, index: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the terms and counts of the row at `index`."""
        row_slice = slice(self.offsets[index], self.offsets[index + 1])
        return self.terms[row_slice], self.counts[row_slice]


def count_terms(row_idx: np.ndarray, terms: np.ndarray, row_count: int) -> TermBags:
    """Count the terms in each row of a slice, truncating their hashes to `TERM_BITS` bits."""
    if row_count > SLICE_ROWS:
        raise ValueError(f"A slice has at most {SLICE_ROWS} rows, not {row_count}")
    mask = np.uint64(2**TERM_BITS - 1)
    keys = np.sort(
        row_idx.astype(np.uint64) << TERM_BITS | terms.astype(np.uint64) & mask
    )
    runs = run_offsets(keys)
    keys = keys[runs[:-1]]
    offsets = np.searchsorted(
        (keys >> TERM_BITS).view(np.int64), np.arange(row_count + 1)
    )
    return TermBags((keys & mask).view(np.int64), np.diff(runs), offsets)


def shingle_bags(texts: pa.Array, width: int) -> TermBags:
    """Return each text's word shingles with their frequencies."""
    shingles, offsets = Words(texts).shingles(width)
    return count_terms(row_numbers(offsets), shingles, len(texts))
