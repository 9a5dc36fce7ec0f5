"""Exact byte-level BPE token counts for every prefix of a text.

Dropping the last token of a BPE encoding leaves the encoding of the shorter text, so one pass that
finds the last token of each prefix yields all counts: `count[i] = count[i - len(last[i])] + 1`. The
counts are stored in an array column, which the column functions here use for token budget lookups.
Counts are not monotonic: one more letter can complete a word and lower the count.
"""

from __future__ import annotations

import json
import re
from itertools import permutations
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    element_at,
    get,
    least,
    lit,
    nullif,
    reverse,
    size,
    transform,
)
from tokenizers.pre_tokenizers import ByteLevel

from lauter.llm.arrays import (
    binary_array,
    flat_bytes,
    list_array,
    lengths_to_offsets,
    concat_ranges,
)
from lauter.llm.frames import make_text_udf, valid_utf8_text
from lauter.llm.words import CharacterClassifier

_LETTER, _NUMBER, _OTHER, _SPACE = range(4)

# English contractions that the byte-level pre-tokenizer splits into separate pre-tokens.
_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")

# Pre-tokens up to this many bytes take the vectorized path. The few longer ones use a scalar loop.
_SHORT_PIECE = 48


def with_prefix_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add `prefix_tokens`, whose element i is the token count of the first i characters of `text`.

    Each count matches the `tokenizers` library's result for that prefix alone. No special tokens
    are added, but any that appear in the text count as one token each. The tokenizer file is read
    on the driver. Rows are processed independently, with no shuffle. Null or empty text gives `[0]`.
    """
    counter = PrefixCounter(
        json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
    )
    count_udf = make_text_udf(
        counter.prefix_counts, "array<int>", slice_bytes=2**21, slice_rows=2**14
    )
    return docs.withColumn("prefix_tokens", count_udf(valid_utf8_text()))


def total_tokens(prefix_tokens: Column) -> Column:
    """Return the token count of the full text."""
    return element_at(prefix_tokens, -1)


def tokens_in_prefix(prefix_tokens: Column, max_chars: Column | int) -> Column:
    """Return the token count of the text truncated to at most `max_chars` characters."""
    return get(
        prefix_tokens, least(lit(max_chars), size(prefix_tokens) - 1).cast("int")
    )


def chars_within_budget(prefix_tokens: Column, budget: Column | int) -> Column:
    """Return the length of the longest prefix that fits a non-negative token `budget`."""
    within_budget = transform(prefix_tokens, lambda count: count <= budget)
    return size(prefix_tokens) - nullif(
        array_position(reverse(within_budget), True), lit(0)
    )


class PrefixCounter:
    """A minimal byte-level BPE tokenizer that only counts tokens."""

    def __init__(self, config: dict):
        _require_plain_byte_bpe(config)
        self._merges = _MergeRules(config["model"]["merges"])
        self._classes = CharacterClassifier(_character_class)
        special_patterns = [
            re.escape(token["content"].encode()) for token in config["added_tokens"]
        ]
        self._special = re.compile(b"|".join(special_patterns) or rb"\A(?!)")

    def prefix_counts(self, texts: pa.Array) -> pa.Array:
        """Return the token counts of each text's prefixes of 0, 1, 2, ... characters."""
        data, offsets = flat_bytes(texts)
        raw_bytes = data.tobytes()
        text_spans = zip(offsets.tolist(), offsets[1:].tolist())
        special_spans = [
            match.span()
            for span in text_spans
            for match in self._special.finditer(raw_bytes, *span)
        ]
        special_starts, special_stops = (
            np.array(special_spans, np.int64).reshape(-1, 2).T
        )

        # A partial special token is encoded as ordinary text; a complete one counts as one token.
        running_counts = self._running_counts(data, np.union1d(offsets, special_stops))
        if special_spans:
            overcounts = np.zeros_like(running_counts)
            overcounts[special_stops] = (
                running_counts[special_stops] - running_counts[special_starts] - 1
            )
            running_counts -= np.cumsum(overcounts, dtype=np.int32)

        continuation_idx = np.flatnonzero(data & 0xC0 == 0x80)
        running_counts = np.delete(running_counts, continuation_idx)
        offsets = offsets - np.searchsorted(continuation_idx, offsets)
        counts = running_counts[1:] - np.repeat(
            running_counts[offsets[:-1]], np.diff(offsets)
        )
        return list_array(
            np.insert(counts, offsets[:-1], 0), offsets + np.arange(len(offsets))
        )

    def _running_counts(
        self, data: np.ndarray, segment_offsets: np.ndarray
    ) -> np.ndarray:
        """Return the cumulative token count at each byte offset, encoding segments separately."""
        offsets, space_spans, contraction_starts = _pretokenize(
            data, self._classes.of(data), segment_offsets
        )
        lengths = np.diff(offsets)
        counts, starts = self._merges.prefix_counts(binary_array(data, offsets))
        preceding_counts = lengths_to_offsets(counts[starts + lengths - 1])[:-1].astype(
            np.int32
        )
        running_counts = np.zeros(len(data) + 1, np.int32)
        running_counts[1:] = counts[concat_ranges(starts, lengths)] + np.repeat(
            preceding_counts, lengths
        )

        # Two kinds of prefix pre-tokenize differently from the full text: a truncated contraction
        # (such as 'r of 're) is two tokens, and a trailing whitespace run is not split.
        running_counts[contraction_starts + 2] = running_counts[contraction_starts] + 2
        lengths = space_spans[1] - space_spans[0]
        space_runs = binary_array(
            data[concat_ranges(space_spans[0], lengths)], lengths_to_offsets(lengths)
        )
        counts, starts = self._merges.prefix_counts(space_runs)
        running_counts[space_spans[1]] = (
            running_counts[space_spans[0]] + counts[starts + lengths - 1]
        )
        return running_counts


def _pretokenize(
    data: np.ndarray, classes: np.ndarray, segment_offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Split text into pre-tokens, the units within which BPE merges apply.

    Returns the pre-token offsets, the starts and stops of whitespace runs that were split in two,
    and the starts of two-letter contractions.
    """
    is_segment_boundary = np.zeros(len(data) + 1, bool)
    is_segment_boundary[segment_offsets] = True
    is_split = is_segment_boundary.copy()
    is_split[1:-1] |= classes[1:] != classes[:-1]

    # Split the last character off whitespace that precedes text. A plain space attaches to the text.
    runs = np.flatnonzero(is_split)
    space_run_idx = np.flatnonzero(
        (classes[runs[:-1]] == _SPACE) & ~is_segment_boundary[runs[1:]]
    )
    space_spans = np.stack([runs[space_run_idx], runs[space_run_idx + 1]])
    last_char_idx = space_spans[1] - 1
    while (is_continuation := data[last_char_idx] & 0xC0 == 0x80).any():
        last_char_idx -= is_continuation
    is_split[last_char_idx] = True
    is_split[space_spans[1]] = data[last_char_idx] != ord(" ")

    apostrophe_idx = np.flatnonzero(is_split[:-1] & (data == ord("'")))
    contraction_starts = []
    for contraction in _CONTRACTIONS:
        starts = apostrophe_idx
        for pos in range(1, len(contraction)):
            starts = starts[~is_segment_boundary[starts + pos]]
            starts = starts[data[starts + pos] == contraction[pos]]
        is_split[starts + 1], is_split[starts + len(contraction)] = False, True
        if len(contraction) == 3:
            contraction_starts.append(starts)
    return (
        np.flatnonzero(is_split),
        space_spans[:, last_char_idx > space_spans[0]],
        np.concatenate(contraction_starts),
    )


class _MergeRules:
    """BPE merge rules. Token ids 0 to 255 are bytes; higher ids are assigned in merge order.

    A prefix's last token starts as its last byte and is extended by merging leftwards. The left
    candidates are the last token of the preceding prefix and, recursively, its right child. The
    earliest candidate is chosen whose rule applies before another merge consumes that candidate.
    """

    def __init__(self, rules: list):
        vocab = {symbol: byte for byte, symbol in enumerate(_byte_symbols())}
        pairs = [rule.split(" ") if isinstance(rule, str) else rule for rule in rules]
        self._size = 256 + len(pairs)
        self._merged: dict[int, int] = {}
        self._right, self._length = [-1] * 256, [1] * 256
        for left, right in pairs:
            if left not in vocab or right not in vocab or left + right in vocab:
                raise ValueError(
                    "Each merge must make a new token out of two earlier ones"
                )
            vocab[left + right] = len(vocab)
            self._merged[vocab[left] * self._size + vocab[right]] = vocab[left + right]
            self._right.append(vocab[right])
            self._length.append(len(left + right))
        self._arrays = (
            pd.Index(list(self._merged)),
            np.array(self._right),
            np.array(self._length),
        )

    def prefix_counts(self, pretokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return per-byte prefix counts of distinct pre-tokens and each input's offset into them."""
        encoded = pretokens.dictionary_encode()
        data, offsets = flat_bytes(encoded.dictionary)
        starts, stops = offsets[:-1], offsets[1:]
        is_short = stops - starts <= _SHORT_PIECE
        counts = self._count_together(data, starts[is_short], stops[is_short])
        for start, stop in zip(starts[~is_short], stops[~is_short]):
            counts[start:stop] = self._count_alone(data[start:stop].tolist())
        return counts, starts[encoded.indices.to_numpy()]

    def _count_alone(self, pretoken: list[int]) -> list[int]:
        last_tokens, counts = [-1], [0]
        for stop, candidate in enumerate(pretoken, 1):
            while candidate >= 0:
                token, candidate = candidate, -1
                left_token = last_tokens[stop - self._length[token]]
                rank_limit = self._size
                while left_token >= 0:
                    merged = self._merged.get(
                        left_token * self._size + token, rank_limit
                    )
                    if merged < rank_limit:
                        candidate = merged
                    left_token, rank_limit = self._right[left_token], left_token
            last_tokens.append(token)
            counts.append(counts[stop - self._length[token]] + 1)
        return counts[1:]

    def _count_together(
        self, data: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        token_lengths = self._arrays[2]
        last_tokens = data.astype(np.int64)
        counts = np.ones(len(data), np.int32)
        for pos in range(1, (stops - starts).max(initial=0)):
            in_bounds = starts + pos < stops
            starts = starts[in_bounds]
            stops = stops[in_bounds]
            active_idx = starts + pos
            while active_idx.size:
                tokens = last_tokens[active_idx]
                left_idx = active_idx - token_lengths[tokens]
                counts[active_idx] = counts[left_idx] + 1
                merged = self._grow(last_tokens[left_idx], tokens)
                active_idx = active_idx[merged >= 0]
                merged = merged[merged >= 0]
                last_tokens[active_idx], counts[active_idx] = merged, 1
                active_idx = active_idx[token_lengths[merged] <= pos]
        return counts

    def _grow(self, left_tokens: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return the result of each token's next leftward merge, or -1 if no rule applies."""
        rules, right_children, _ = self._arrays
        pair_idx, unique_pairs = pd.factorize(left_tokens * self._size + tokens)
        left_tokens, tokens = np.divmod(unique_pairs, self._size)
        results = np.full(len(unique_pairs), -1)
        pending = np.arange(len(unique_pairs))
        rank_limit = self._size
        while pending.size:
            merged = rules.get_indexer(left_tokens * self._size + tokens[pending]) + 256
            can_merge = (merged >= 256) & (merged < rank_limit)
            results[pending[can_merge]] = merged[can_merge]
            pending = pending[left_tokens >= 256]
            rank_limit = left_tokens[left_tokens >= 256]
            left_tokens = right_children[rank_limit]
        return results[pair_idx]


def _byte_symbols() -> list[str]:
    """Return each byte's vocabulary symbol: visible Latin-1 as is, the rest mapped from U+0100 up."""
    substitutes = map(chr, range(256, 512))
    characters = map(chr, range(256))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in characters
    ]


def _character_class(character: str) -> int:
    """Classify a character using `tokenizers`, whose Unicode version may differ from Python's."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for char_class, example in ((_LETTER, "a"), (_NUMBER, "1"), (_OTHER, "!")):
        if len(pre_tokenizer.pre_tokenize_str(example + character)) == 1:
            return char_class
    return _SPACE


def _require_plain_byte_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config["added_tokens"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
        or any(
            token["single_word"] or token["lstrip"] or token["rstrip"]
            for token in added_tokens
        )
        or any(
            token["content"] in other["content"]
            for token, other in permutations(added_tokens, 2)
        )
    ):
        raise ValueError(
            "Prefix counts need a plain byte-level BPE tokenizer without a normalizer"
        )
