"""Small corpora. All texts, insults, chat turns and benchmark items in these tests are synthetic."""

from __future__ import annotations

import random
import unicodedata
from collections import Counter
from collections.abc import Hashable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from lauter.sources.inputs import literal_frame

_SYLLABLES = "ba de fi go ku la me ni po ru sa té vö wu xa zo".split()

# Column names that the operators use for output or intermediate results.
CONFLICTING_COLUMNS = (
    "score",
    "lines",
    "line",
    "version",
    "lookup_doc_id",
    "row",
    "other",
    "fields",
    "leaks",
    "n_lines",
    "dropped_lines",
    "spans",
    "content",
    "data",
    "start",
    "group",
    "n_tokens",
    "topic",
    "probability",
    "selected",
    "label",
    "kept",
    "class_id",
    "node",
    "root",
    "tokens",
    "value_0",
)


def generate_text(seed: int, num_words: int) -> str:
    """Generate seeded random text. Texts with different seeds share words only by chance."""
    rng = random.Random(seed)
    syllables = (rng.choices(_SYLLABLES, k=rng.randint(1, 4)) for _ in range(num_words))
    return " ".join(map("".join, syllables))


def edited(text: str, positions: Iterable[int], suffix: object = "") -> str:
    """Replace the words at the given positions with new words."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"new{position}x{suffix}"
    return " ".join(words)


def make_edge_case_rows(
    long_words: int = 30_000,
) -> list[tuple[int | None, str | None]]:
    """Return edge-case document rows.

    Covers null, empty, blank and very long texts; null, negative and duplicate ids; duplicate rows.
    """
    return [
        (-5, None),
        (901, ""),
        (902, " \t\n\r\n"),
        (903, "?! …"),
        (904, "İstanbul ΣΊΣΥΦΟΣ 東京 😀 a\0b"),
        (905, generate_text(905, long_words)),
        (906, generate_text(906, 40)),
        (906, generate_text(906, 40)),
        (907, generate_text(907, 40)),
        (907, generate_text(908, 40)),
        (None, generate_text(906, 40)),
        (None, None),
    ]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame of `doc_id` and `text` with at most two partitions."""
    return literal_frame(spark, rows, "doc_id long, text string").coalesce(2)


def create_df_with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns with conflicting names and incompatible types, plus a non-comparable map."""
    extra_cols = {name: lit(f"own {name}") for name in CONFLICTING_COLUMNS}
    return df.withColumns({**extra_cols, "meta.data": create_map(lit("a"), lit(1))})


def records(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, in no particular order."""
    table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def split_words(text: str | None) -> list[str]:
    runs = groupby(
        (text or "").lower(), lambda char: unicodedata.category(char)[0] in "LMN"
    )
    return ["".join(chars) for is_word, chars in runs if is_word]


def count_shingles(words: Sequence[str], shingle_size: int = 5) -> Counter:
    starts = range(max(len(words) - shingle_size + 1, min(len(words), 1)))
    return Counter(tuple(words[start : start + shingle_size]) for start in starts)


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def limit_arrow_batch_size(spark: SparkSession, max_records: int = 7):
    """Temporarily limit the Arrow batch size so that groups span batch boundaries."""
    return settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": max_records}
    )
