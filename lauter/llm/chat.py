"""Render conversations as training text that is verified to parse back to the same turns.

    conversation = { turn }
    turn         = "### " role ": " text "</turn>" newline

Within a role or text, a backslash escapes a following backslash or delimiter. Each conversation is
first rendered without escaping and parsed back. Only turns that fail this round trip are escaped,
one level at a time, so ordinary text reaches the model unchanged.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, floor, lit, lower
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lauter.llm.arrays import SLICE_BYTES, SLICE_ROWS, text_slices
from lauter.llm.frames import valid_utf8_text
from lauter.operators.joins import join_lookup, materialize_lookup

OPEN, SAYS, CLOSE, ESCAPE = "### ", ": ", "</turn>", "\\"

PARTS_SCHEMA = (
    "conv_id long, section long, part long, is_whole boolean, n_turns long, text string, "
    "loss_spans array<struct<start: long, stop: long>>"
)
_DIGEST_SCHEMA = "n_turns long, turns_sha256 binary, loss_chars long, loss_sha256 binary, formatted_chars long"


class Turn(NamedTuple):
    """A single conversation message and the role of its author."""

    role: str
    text: str


class _FieldFormat:
    """Escapes and parses a role or text field, given its reserved delimiters and terminator."""

    def __init__(self, delimiters: Sequence[str], terminator: str):
        delimiter_pattern = "|".join(map(re.escape, delimiters))
        escapable_pattern = f"{re.escape(ESCAPE)}|{delimiter_pattern}"
        self._end = terminator
        self._levels = [
            None,
            re.compile(delimiter_pattern),
            re.compile(escapable_pattern),
        ]
        self._escaped = re.compile(f"{re.escape(ESCAPE)}({escapable_pattern})")
        self._tokens = re.compile(f"{self._escaped.pattern}|{delimiter_pattern}")

    def write(self, content: str, level: int) -> str:
        """Escape `content` at the given level.

        Level 0 escapes nothing and level 1 escapes delimiters. Level 2 also escapes backslashes
        and always round-trips.
        """
        pattern = self._levels[level]
        return (
            pattern.sub(lambda match: ESCAPE + match[0], content)
            if pattern
            else content
        )

    def unescape(self, escaped: str) -> str:
        """Return the original content of an escaped field."""
        return self._escaped.sub(r"\1", escaped)

    def read(self, rendered: str, start: int) -> tuple[str, int]:
        """Return the content of the field at `start` and the position after its terminator."""
        stops = (
            token.start()
            for token in self._tokens.finditer(rendered, start)
            if not token[1]
        )
        stop = next(stops, len(rendered))
        if not rendered.startswith(self._end, stop):
            raise ValueError(f"Expected {self._end!r} at character {stop}")
        return self.unescape(rendered[start:stop]), stop + len(self._end)


_ROLE = _FieldFormat([OPEN, SAYS, CLOSE], SAYS)
_TEXT = _FieldFormat([OPEN, CLOSE], CLOSE + "\n")


def parse(rendered: str) -> Iterator[Turn]:
    """Parse a rendered conversation into turns, raising `ValueError` on malformed input."""
    position = 0
    while position < len(rendered):
        if not rendered.startswith(OPEN, position):
            raise ValueError(f"Expected {OPEN!r} at character {position}")
        role, position = _ROLE.read(rendered, position + len(OPEN))
        text, position = _TEXT.read(rendered, position)
        yield Turn(role, text)


def render(
    turns: Sequence[Turn], loss_role: str = "assistant"
) -> tuple[str, list[tuple[int, int]]]:
    """Return text that parses back to `turns`, and the character spans of `loss_role` messages."""
    escape_levels = [0] * len(turns)
    while True:
        segments = [
            _render_turn(turn, level) for turn, level in zip(turns, escape_levels)
        ]
        rendered = "".join(map("".join, segments))
        if _round_trips(rendered, turns):
            break
        # Where a turn ends does not depend on later text, so each turn can be checked in isolation.
        for i, turn in enumerate(turns):
            escape_levels[i] += not _round_trips("".join(segments[i]), [turn])

    spans, position = [], 0
    for turn, (prefix, body, suffix) in zip(turns, segments):
        if turn.role == loss_role:
            spans.append((position + len(prefix), position + len(prefix) + len(body)))
        position += len(prefix) + len(body) + len(suffix)
    return rendered, spans


def _render_turn(turn: Turn, level: int) -> tuple[str, str, str]:
    return (
        OPEN + _ROLE.write(turn.role, level) + SAYS,
        _TEXT.write(turn.text, level),
        CLOSE + "\n",
    )


def _round_trips(rendered: str, turns: Sequence[Turn]) -> bool:
    try:
        return list(parse(rendered)) == list(turns)
    except ValueError:
        return False


def format_conversations(
    turns: DataFrame,
    loss_role: str = "assistant",
    section_turns: int = 1024,
    part_chars: int = SLICE_BYTES,
) -> DataFrame:
    """Render rows of `conv_id`, `turn`, `role` and `text` into a DataFrame with `PARTS_SCHEMA`.

    A typical conversation produces one row in section 0 with `is_whole` set. A very large one is
    distributed across tasks in sections of `section_turns` turn numbers, each split at turn
    boundaries into parts of about `part_chars` characters. To reassemble it, concatenate its rows
    ordered by `section` (nulls last) and `part`. `loss_spans` are code point offsets into the text
    of the same row.

    A null role or text is treated as empty. Every row is rendered, including duplicates. Rows with
    a null turn number sort last, and ties are broken by role (nulls last), then text. Rows with a
    null `conv_id` form one conversation. Other columns are ignored.
    """

    def render_parts(rows: Iterator[dict]) -> Iterator[dict]:
        for (conv_id, section), section_rows in groupby(
            rows, itemgetter("conv_id", "section")
        ):
            batches = chain(_batch_rows(section_rows, part_chars), [None])
            for part, (batch, next_batch) in enumerate(pairwise(batches)):
                text, spans = render(
                    [Turn(row["role"], row["text"]) for row in batch], loss_role
                )
                yield {
                    "conv_id": conv_id,
                    "section": section,
                    "part": part,
                    "is_whole": not (batch[0]["spread"] or part or next_batch),
                    "n_turns": len(batch),
                    "text": text,
                    "loss_spans": spans,
                }

    section = floor(col("turn") / section_turns).alias("section")
    sectioned = turns.select(
        col("conv_id").cast("long"), section, "turn", "role", "text"
    )
    overflow = sectioned.where(
        col("turn").isNull() | ~col("turn").between(0, section_turns - 1)
    )
    split_ids = materialize_lookup(
        overflow.select("conv_id", lit(True).alias("spread")).distinct()
    )
    return (
        join_lookup(sectioned, split_ids, ["conv_id"], "left")
        .repartition("conv_id", "section")
        .sortWithinPartitions(
            "conv_id", asc_nulls_last("turn"), asc_nulls_last("role"), "text"
        )
        .withColumns({"role": valid_utf8_text("role"), "text": valid_utf8_text()})
        .drop("turn")
        .transform(_map_rows, render_parts, PARTS_SCHEMA)
    )


def audit_conversations(parts: DataFrame) -> DataFrame:
    """Compute counts and checksums per `conv_id` from only the formatted text and loss spans.

    Each row has `n_turns`, `turns_sha256`, `loss_chars`, `loss_sha256` and `formatted_chars`.
    `turns_sha256` hashes the newline-terminated role and text of each parsed turn. `loss_sha256`
    hashes the unescaped text within the loss spans. Conversations marked `is_whole` are hashed
    map-side to avoid shuffling their text again. SHA-256 digests cannot be merged, so the parts of
    any other conversation are streamed through a single task, with one slice in memory at a time.
    """

    def digest_unsplit(rows: Iterator[dict]) -> Iterator[dict]:
        for part in rows:
            if part["is_whole"]:
                yield {
                    "conv_id": part["conv_id"],
                    "text": "",
                    "digest": _compute_digest([part]),
                }
            else:
                yield part

    def finalize_digests(rows: Iterator[dict]) -> Iterator[dict]:
        for conv_id, group in groupby(rows, itemgetter("conv_id")):
            first = next(group)
            yield {
                "conv_id": conv_id,
                **(first["digest"] or _compute_digest(chain([first], group))),
            }

    return (
        _map_rows(
            parts, digest_unsplit, f"{PARTS_SCHEMA}, digest struct<{_DIGEST_SCHEMA}>"
        )
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", asc_nulls_last("section"), "part")
        .transform(_map_rows, finalize_digests, f"conv_id long, {_DIGEST_SCHEMA}")
        .withColumns(
            {name: lower(F.hex(name)) for name in ("turns_sha256", "loss_sha256")}
        )
    )


def _compute_digest(parts: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for turn in parse(part["text"]):
            turns_hash.update(f"{turn.role}\n{turn.text}\n".encode())
            n_turns += 1
        for span in part["loss_spans"]:
            loss_text = _TEXT.unescape(part["text"][span["start"] : span["stop"]])
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
    return {
        "n_turns": n_turns,
        "turns_sha256": turns_hash.digest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.digest(),
        "formatted_chars": formatted_chars,
    }


def _map_rows(
    rows: DataFrame, function: Callable[[Iterator[dict]], Iterator[dict]], columns: str
) -> DataFrame:
    """Stream each partition through `function`, limiting buffered input and output `text`."""
    schema = StructType.fromDDL(columns)
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for output_rows in _batch_rows(function(_iter_rows(batches)), SLICE_BYTES):
            yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)

    return rows.mapInArrow(map_partition, schema)


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for rows in text_slices(batch["text"]):
            yield from batch[rows].to_pylist()


def _batch_rows(rows: Iterable[dict], target_chars: int) -> Iterator[list[dict]]:
    batch, batch_chars = [], 0
    for row in rows:
        batch.append(row)
        batch_chars += len(row.get("text", ""))
        if batch_chars >= target_chars or len(batch) == SLICE_ROWS:
            yield batch
            batch, batch_chars = [], 0
    if batch:
        yield batch
