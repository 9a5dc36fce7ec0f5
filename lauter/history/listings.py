"""Track changes to individual listings across loads.

Rows are first deduplicated by id and load, so each window partition has at most one row per load,
even for heavily skewed placeholder ids.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    inline,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from lauter.directory import TEXT_COLUMNS
from lauter.functions.flags import concat_true_flags
from lauter.functions.numbers import percent
from lauter.history.loads import LOAD_COLUMN, number_loads, with_load
from lauter.operators.columns import drop_nulls
from lauter.operators.joins import join_lookup
from lauter.operators.ranking import first_per_key
from lauter.operators.records import conform_or_reject, first_row_per_file
from lauter.plans.layers import clean
from lauter.sources.scratch import materialize

TRACKED_COLUMNS = (
    "brewery_name",
    "brewery_type",
    "address_1",
    "city",
    "state_province",
    "website_url",
)


def sightings(staged: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one cleaned row per brewery id and load, excluding null ids."""
    return clean(
        drop_nulls(staged, "brewery_id"), ["brewery_id", *columns], within=[LOAD_COLUMN]
    )


def versions(
    staged: DataFrame, tracked_columns: Sequence[str] = TRACKED_COLUMNS
) -> DataFrame:
    """Build an SCD Type 2 table with a new version whenever a tracked column changes."""
    window = Window.partitionBy("brewery_id").orderBy(LOAD_COLUMN)
    values = struct(*tracked_columns)
    flagged = sightings(staged, tracked_columns).withColumns(
        {
            "starts_version": ~values.eqNullSafe(lag(values).over(window)),
            "sighting_no": row_number().over(window),
            "past_last": count("*").over(Window.partitionBy("brewery_id")) + 1,
        }
    )
    next_start = coalesce(lead("sighting_no").over(window), "past_last")
    return flagged.filter("starts_version").select(
        "brewery_id",
        row_number().over(window).alias("version_no"),
        *tracked_columns,
        col(LOAD_COLUMN).alias("valid_from"),
        lead(LOAD_COLUMN).over(window).alias("valid_to"),
        (next_start - col("sighting_no")).alias("sightings"),
    )


def summarize_presence(raw: DataFrame) -> DataFrame:
    """Return each id's first and last load, and how many loads missed it in between and since."""
    loads, load_count = number_loads(raw)
    id_loads = with_load(
        drop_nulls(raw, "id").select("id", LOAD_COLUMN).distinct(), loads, load_count
    )
    previous_load_no = lag("load_no").over(Window.partitionBy("id").orderBy("load_no"))
    return (
        id_loads.withColumn(
            "gap", coalesce(col("load_no") - previous_load_no - 1, lit(0))
        )
        .groupBy("id")
        .agg(
            F.min(LOAD_COLUMN).alias("first_seen"),
            F.max(LOAD_COLUMN).alias("last_seen"),
            count("*").alias("loads_seen"),
            F.sum("gap").alias("loads_missed"),
            F.max("gap").alias("longest_gap"),
            (load_count - 1 - F.max("load_no")).alias("loads_since"),
        )
    )


def type_transitions(staged: DataFrame) -> DataFrame:
    """Count brewery type transitions per state, ignoring records with a null type."""
    records = drop_nulls(
        sightings(staged, ["brewery_type", "state_province"]), "brewery_type"
    )
    window = Window.partitionBy("brewery_id").orderBy(LOAD_COLUMN)
    return (
        records.withColumn("from_type", lag("brewery_type").over(window))
        .withColumnsRenamed({"state_province": "state", "brewery_type": "to_type"})
        .filter("from_type != to_type")
        .groupBy("state", "from_type", "to_type")
        .agg(
            count("*").alias("transition_count"),
            count_distinct("brewery_id").alias("brewery_count"),
            F.max(LOAD_COLUMN).alias("last_at"),
        )
    )


def field_changes(
    raw: DataFrame, columns: Sequence[str] = TEXT_COLUMNS[1:]
) -> DataFrame:
    """Count listings that changed, lost or gained a value since last seen, per load and column.

    This catches issues that row count and null id checks miss, such as upper-cased values or
    dropped coordinates. Duplicate ids within a load keep the first record in ascending order.
    """

    def change_counts(name: str) -> Column:
        old, new = f"before.`{name}`", f"`{name}`"
        return expr(
            f"""struct('{name}' AS column_name,
                       count(*) AS compared_count,
                       count_if({old} != {new}) AS changed_count,
                       count_if({old} IS NOT NULL AND {new} IS NULL) AS lost_count,
                       count_if({old} IS NULL AND {new} IS NOT NULL) AS gained_count)"""
        )

    records = first_per_key(
        drop_nulls(raw, "id"), ["id", LOAD_COLUMN], [*map(asc_nulls_last, columns)]
    )
    window = Window.partitionBy("id").orderBy(LOAD_COLUMN)
    diff_count = expr("changed_count + lost_count + gained_count")
    return (
        records.withColumn("before", lag(struct(*columns)).over(window))
        .filter("before IS NOT NULL")
        .groupBy(LOAD_COLUMN)
        .agg(array(*map(change_counts, columns)).alias("columns"))
        .select(LOAD_COLUMN, inline("columns"))
        .withColumn("differing_percent", percent(diff_count, "compared_count"))
    )


def diff_snapshots(files: DataFrame, old: date, new: date) -> DataFrame:
    """Return the ids added, removed or changed between two run dates.

    Only feeds with an accepted file on both dates are compared, so a corrupt file is not reported
    as a mass deletion. Duplicate ids within a date keep the first record in ascending order.
    """
    files = files.filter(col("run_date").isin(old, new))
    parsed = materialize(
        conform_or_reject(files, TEXT_COLUMNS, ["feed_id", "run_date"])
    )
    comparable_feeds = (
        first_row_per_file(parsed)
        .filter("reason IS NULL")
        .groupBy("feed_id")
        .agg((F.min("run_date") < F.max("run_date")).alias("has_both"))
        .filter("has_both")
    )
    records = join_lookup(
        drop_nulls(parsed, "id"), comparable_feeds, ["feed_id"], "left_semi"
    )
    value_columns = [name for name in TEXT_COLUMNS if name != "id"]
    deduplicated = first_per_key(
        records, ["id", "run_date"], [*map(asc_nulls_last, value_columns)]
    )
    paired = deduplicated.groupBy("id").agg(
        *(
            F.max(when(col("run_date") == run_date, struct(*value_columns))).alias(side)
            for side, run_date in [("old", old), ("new", new)]
        )
    )
    changed_columns = concat_true_flags(
        {name: expr(f"NOT old.{name} <=> new.{name}") for name in value_columns}
    )
    change_kind = (
        when(isnull("old"), "added").when(isnull("new"), "removed").otherwise("changed")
    )
    return paired.filter("NOT old <=> new").select(
        "id",
        change_kind.alias("change_kind"),
        when(change_kind == "changed", changed_columns).alias("changed_columns"),
        col("old.name").alias("old_name"),
        col("new.name").alias("new_name"),
    )
