"""Edit-distance similarity self-join that avoids comparing all pairs.

If two strings are at most k edits apart and the shorter is split into k + 1 segments, one segment
appears unchanged in the longer at a nearby offset (Li et al., "Pass-Join", VLDB 2011). Strings are
first assigned to *blocks* by group and length. A block that is large on both sides is split by
segment, and the process repeats on each string's remainder (`rest`) until every block is small on
one side. Candidates are never capped, and a common suffix such as "Brewing Company" does not
produce an oversized block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from lauter.functions.flags import digest
from lauter.operators.joins import join_lookup, union_all, with_prefix
from lauter.operators.summaries import group_count
from lauter.sources.scratch import materialize, materialize_counting

# Target salt bucket size for rows with the same text, so that no task emits all of a group's pairs.
_SLICE_ROWS = 1024


def find_edit_distance_pairs(
    df: DataFrame,
    key: str,
    text_col: str,
    group_cols: Sequence[str],
    max_edits: int,
    max_block_side: int = 32,
) -> DataFrame:
    """Return row pairs (`id_a` < `id_b`) at most `max_edits` apart, with their `edit_distance`.

    Only rows that match on `group_cols` are paired, and `key` must be unique. An edit inserts,
    deletes or substitutes one code point.
    """
    records = materialize(
        df.select(
            col(key).alias("id"),
            digest(*group_cols).alias("scope"),
            col(text_col).alias("text"),
        ).filter("text IS NOT NULL")
    )
    texts = group_count(records, ["scope", "text"], "copies")
    exact_matches = texts.filter("copies > 1").selectExpr(
        "scope",
        "text",
        "text AS other_text",
        "copies AS other_copies",
        "0 AS edit_distance",
    )
    return _expand_to_row_pairs(
        _find_similar_text_pairs(texts, max_edits, max_block_side).unionByName(
            exact_matches
        ),
        records,
    )


def _find_similar_text_pairs(
    texts: DataFrame, max_edits: int, max_block_side: int
) -> DataFrame:
    """Return similar, non-identical string pairs, with the shorter (or lower-sorting) string first.

    Each string gets one entry on the `shorter` side and one for every possible `width` of a shorter
    match. Blocking keys are hashes; collisions only add candidates, which are verified in full.
    """
    length_diff = col("surplus")
    entries = (
        texts.withColumn("surplus", explode(lit(list(range(-1, max_edits + 1)))))
        .withColumn("width", length("text") - greatest(length_diff, lit(0)))
        .filter("width >= 0")
        .selectExpr(
            *texts.columns,
            "surplus < 0 AS shorter",
            "xxhash64(scope, width) AS block",
            "text AS rest",
            "width",
        )
    )
    pair_dfs = []
    while True:
        min_side_count = least(count_if("shorter"), count_if(~col("shorter"))).alias(
            "side"
        )
        blocks = (
            entries.filter(col("width") > max_edits)
            .groupBy("block")
            .agg(min_side_count)
        )
        oversized, num_oversized = materialize_counting(
            blocks.filter(col("side") > max_block_side)
        )
        if not num_oversized:
            return union_all([*pair_dfs, _compare(entries, max_edits)]).distinct()
        pair_dfs.append(
            _compare(join_lookup(entries, oversized, ["block"], "left_anti"), max_edits)
        )
        entries = materialize(
            _split_blocks_by_segment(
                join_lookup(entries, oversized, ["block"], "left_semi"), max_edits
            )
        )


def _split_blocks_by_segment(entries: DataFrame, max_edits: int) -> DataFrame:
    """Assign each entry to one sub-block per segment and candidate offset.

    Segment i can only be the first unchanged segment if at most i edits shift it from the start and
    at most k - i from the end, which limits the offsets to check on the longer side.
    """
    num_segments = max_edits + 1
    segments = entries.selectExpr(
        "*",
        "length(rest) - width AS surplus",
        f"explode(sequence(0, {max_edits})) AS segment",
    )
    segment_offsets = segments.selectExpr(
        "*",
        f"int(width * segment DIV {num_segments}) AS start",
        f"int(width * (segment + 1) DIV {num_segments} - width * segment DIV {num_segments}) AS size",
        f"""explode(if(shorter, array(0), sequence(
                greatest(-segment, surplus - {max_edits} + segment),
                least(segment, surplus + {max_edits} - segment)))) AS shift""",
    )
    return segment_offsets.selectExpr(
        "scope",
        "text",
        "copies",
        "shorter",
        "xxhash64(block, segment, substr(rest, start + shift + 1, size)) AS block",
        "left(rest, start + shift) || substr(rest, start + shift + size + 1) AS rest",
        "width - size AS width",
    ).distinct()


def _compare(entries: DataFrame, max_edits: int) -> DataFrame:
    shorter = entries.filter("shorter").select("block", "scope", "text")
    longer = entries.filter("NOT shorter").select("block", "scope", "text", "copies")
    return (
        shorter.join(
            with_prefix(longer, "other_", ["block", "scope"]), ["block", "scope"]
        )
        .filter("length(text) < length(other_text) OR text < other_text")
        .withColumn("edit_distance", levenshtein("text", "other_text", max_edits))
        .filter("edit_distance > 0")
        .drop("block")
    )


def _expand_to_row_pairs(text_pairs: DataFrame, records: DataFrame) -> DataFrame:
    """Expand string pairs into row ID pairs using a salted join."""
    pair_keys = ["scope", "text", "other_text"]
    num_salts = ceil(col("other_copies") / _SLICE_ROWS)
    other_records = records.toDF("other_id", "scope", "other_text")
    salted_matches = join_lookup(
        other_records, text_pairs, ["scope", "other_text"]
    ).select(
        *pair_keys, "other_id", pmod(xxhash64("other_id"), num_salts).alias("slice")
    )
    return (
        join_lookup(records, text_pairs, ["scope", "text"])
        .withColumn("slice", explode(sequence(lit(0), num_salts - 1)))
        .join(salted_matches, [*pair_keys, "slice"])
        .filter("edit_distance > 0 OR id < other_id")
        .select(least("id", "other_id"), greatest("id", "other_id"), "edit_distance")
        .toDF("id_a", "id_b", "edit_distance")
    )
