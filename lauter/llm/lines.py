"""Removing the lines that many documents share, such as menus, banners and licence notices.

Only built-in functions are used. Lines travel as hashes; the texts themselves are shuffled only if
the list of dropped lines is too large to broadcast.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from lauter.llm.frames import (
    fingerprint,
    row_keys,
    unique_column_name,
    text_or_empty,
    with_lookup,
)
from lauter.operators.joins import join_lookup, materialize_lookup
from lauter.sources.scratch import materialize

_ASCII_WHITESPACE = " \t\n\v\f\r"


def drop_common_lines(
    docs: DataFrame, min_documents: int = 3, min_chars: int = 20
) -> DataFrame:
    """Take common lines out of `text`; add `n_lines` (before) and `dropped_lines` (from 0).

    A line's key is the line without outer ASCII white space and with A to Z in lower case. A key
    of at least `min_chars` characters in at least `min_documents` documents is common. Its lines
    stay only in the document with the largest id, so that the corpus still has them.

    Every row comes back. A null or empty text is one empty line and stays as it is; a text that
    loses all lines becomes empty. Rows that share an id count as one document, and each is
    rewritten by itself. Rows without an id are not counted, and lose every common line.
    """
    dropped = _find_lines_to_drop(docs, min_documents, min_chars)
    marked = with_lookup(docs, dropped, row_keys())

    name = unique_column_name(marked, "lines")
    lines = col(name)
    positions = col("dropped_lines")
    kept = array_except(sequence(lit(0), size(lines) - 1), positions)
    rejoined = array_join(transform(kept, lambda position: lines[position]), "\n")
    results = {
        "text": when(positions.isNull(), col("text")).otherwise(rejoined),
        "n_lines": size(lines).cast("long"),
        "dropped_lines": coalesce(positions, array()),
    }
    return marked.withColumn(name, _split_lines()).withColumns(results).drop(name)


def without_common_lines(
    docs: DataFrame, min_documents: int = 3, min_chars: int = 20
) -> DataFrame:
    """The rows with the `text` that `drop_common_lines` leaves, and all else as it was."""
    packed = docs.select("doc_id", "text", struct("*").alias("row"))
    cut = drop_common_lines(packed, min_documents, min_chars)
    return cut.select(col("row").withField("text", col("text")).alias("row")).select(
        "row.*"
    )


def _split_lines() -> Column:
    return split(text_or_empty(), "\n")


def _ascii_lower(line: Column) -> Column:
    # On ASCII text `lower` gives the same as `translate`, many times faster.
    translated = translate(line, ascii_uppercase, ascii_lowercase)
    return when(length(line) == octet_length(line), lower(line)).otherwise(translated)


def _find_lines_to_drop(
    docs: DataFrame, min_documents: int, min_chars: int
) -> DataFrame:
    """The positions of the lines to drop, for each document that has any."""
    keys = row_keys()
    lines = materialize(
        docs.select("doc_id", "text")
        .withColumns(keys)
        .select(*keys, posexplode(_split_lines()).alias("position", "line"))
        .withColumn("line", btrim("line", lit(_ASCII_WHITESPACE)))
        .filter(length("line") >= min_chars)
        .withColumn("line", _ascii_lower(col("line")))
        .withColumn("key", fingerprint(col("line")))
        .select(*keys, "position", "key.high", "key.low")
    )
    # A distinct count first groups by key and document, which spreads a hot line over all tasks.
    common = (
        lines.groupBy("high", "low")
        .agg(
            count_distinct("doc_id").alias("documents"), F.max("doc_id").alias("keeper")
        )
        .filter(col("documents") >= min_documents)
    )
    dropped = (
        join_lookup(lines, materialize_lookup(common), ["high", "low"])
        .filter(~col("doc_id").eqNullSafe(col("keeper")))
        .groupBy(*keys)
        .agg(sort_array(collect_set("position")).alias("dropped_lines"))
    )
    return materialize_lookup(dropped, 24 + 4 * size("dropped_lines"))
