"""Layers derived from the raw table: staged, cleaned (one row per brewery) and state summary."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, count_if, lower, unix_micros

from lauter.directory import COUNTED_TYPES, HOME_COUNTRY, TEXT_COLUMNS
from lauter.functions import ColumnOrName
from lauter.functions.flags import all_not_null, digest, non_blank
from lauter.functions.numbers import NUMBER_PATTERN, rounded_percent, safe_double
from lauter.functions.text import WHITE_SPACE, trim_whitespace
from lauter.functions.times import to_utc
from lauter.operators.columns import (
    cast_rename,
    drop_nulls,
    keep_normalized,
    add_query_timestamp,
)
from lauter.operators.ranking import latest_per_key
from lauter.operators.summaries import category_counts
from lauter.sources.catalog import sql_string

RENAMES = {
    "id": "brewery_id",
    "name": "brewery_name",
    "state": "deprecated_state",
    "street": "deprecated_street",
}
CASTS = {"brewery_type": lower, "longitude": safe_double, "latitude": safe_double}

# All rows in a load share a timestamp, so column values break ties among an id's latest rows.
TIE_BREAKERS = tuple(RENAMES.get(name, name) for name in TEXT_COLUMNS if name != "id")

STAGED_COLUMNS = ("brewery_id", *TIE_BREAKERS, "ingestion_timestamp", "loaded_at")
CLEANED_COLUMNS = (*STAGED_COLUMNS, "has_coordinates")

SUMMARY_INPUTS = ("state_province", "brewery_type", "website_url", "has_coordinates")
BREWERY_COUNTS = tuple(
    f"{category}_breweries" for category in ("total", *COUNTED_TYPES)
)
COUNTERS = (*BREWERY_COUNTS, "with_websites", "with_coordinates")
MEASURES = (*BREWERY_COUNTS, "pct_with_websites", "pct_with_coordinates")


def raw_row_hash() -> Column:
    """Return a 32-byte hash of all raw columns, for comparing rows."""
    return digest(*TEXT_COLUMNS, unix_micros("ingestion_timestamp").cast("string"))


def stage(raw: DataFrame, loaded_at: datetime | None = None) -> DataFrame:
    """Cast and rename raw columns and drop rows with a null name. Extra columns pass through."""
    typed = cast_rename(drop_nulls(raw, "name"), CASTS, RENAMES)
    return add_query_timestamp(typed, "loaded_at", loaded_at)


def at_home(staged: DataFrame) -> DataFrame:
    """The rows in the United States, however that is cased or padded. Aliases do not count."""
    return keep_normalized(staged, "country", HOME_COUNTRY)


def standardize(staged: DataFrame) -> DataFrame:
    """Convert staged rows to the cleaned schema: trim `brewery_type` and add `has_coordinates`."""
    return staged.withColumns(
        {
            "brewery_type": trim_whitespace("brewery_type"),
            "has_coordinates": all_not_null("latitude", "longitude"),
        }
    )


def deduplicate(
    staged: DataFrame,
    columns: Sequence[str] = CLEANED_COLUMNS,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return the latest row per id and `within` group, projected to `within` and `columns`.

    Tie-breakers after the last requested column cannot affect the result, so they are pruned to
    avoid reading and shuffling those columns.
    """
    required_columns = {
        "latitude" if name == "has_coordinates" else name for name in columns
    }
    prefix_length = max(
        (i for i, name in enumerate(TIE_BREAKERS, 1) if name in required_columns),
        default=0,
    )
    keys = ["brewery_id", *within]
    latest = latest_per_key(
        staged, keys, "ingestion_timestamp", TIE_BREAKERS[:prefix_length]
    )
    return standardize(latest).select(*within, *columns)


def clean(
    staged: DataFrame,
    columns: Sequence[str] = CLEANED_COLUMNS,
    within: Sequence[str] = (),
) -> DataFrame:
    """Each brewery's newest United States row; see `deduplicate` for the parameters.

    The country is tested first, so an older row at home outlives a newer foreign one.
    """
    return deduplicate(at_home(staged), columns, within)


def filter_non_null_state(df: DataFrame) -> DataFrame:
    """Drop rows with a null `state_province` and rename the column to `state` for reporting."""
    return drop_nulls(df, "state_province").withColumnRenamed("state_province", "state")


def counter_aggregates() -> list[Column]:
    """Return the aggregate expressions for `COUNTERS`. Unlike percentages, these are additive."""
    return [
        count("*").alias("total_breweries"),
        *category_counts("brewery_type", COUNTED_TYPES, "_breweries"),
        count_if(non_blank("website_url")).alias("with_websites"),
        count_if("has_coordinates").alias("with_coordinates"),
    ]


def with_percentages(counts: DataFrame) -> DataFrame:
    """Add website and coordinate coverage percentages, computed from the `COUNTERS` columns."""
    return counts.withColumns(
        {
            "pct_with_websites": rounded_percent("with_websites", "total_breweries"),
            "pct_with_coordinates": rounded_percent(
                "with_coordinates", "total_breweries"
            ),
        }
    )


def summarize(cleaned: DataFrame, within: Sequence[ColumnOrName] = ()) -> DataFrame:
    """Aggregate category counts and website and coordinate coverage by `within` and state."""
    counts = (
        filter_non_null_state(cleaned)
        .groupBy(*within, "state")
        .agg(*counter_aggregates())
    )
    return with_percentages(counts).drop("with_websites", "with_coordinates")


def build_layer_dataframes(
    raw: DataFrame, loaded_at: datetime | None = None
) -> dict[str, DataFrame]:
    """Return the four layer DataFrames keyed by name, without publishing them."""
    staged = stage(raw, loaded_at)
    cleaned = clean(staged)
    return {
        "raw": raw,
        "staged": staged,
        "cleaned": cleaned,
        "summary": summarize(cleaned),
    }


# Catalog views are stored as SQL text, so `stage` and `clean` each have a SQL equivalent built from
# the same constants. Tests verify that both implementations return the same rows.


def staged_view_sql(raw_table: str, loaded_at: datetime | None = None) -> str:
    """Return the SQL equivalent of `stage` for a catalog table."""
    expressions = {"brewery_type": "lower(brewery_type)"} | {
        name: f"if({name} RLIKE {sql_string(NUMBER_PATTERN)}, try_cast({name} AS double), NULL)"
        for name in ("longitude", "latitude")
    }
    columns = (
        f"{expressions.get(name, name)} AS {RENAMES.get(name, name)}"
        for name in TEXT_COLUMNS
    )
    loaded_at_sql = (
        f"TIMESTAMP '{to_utc(loaded_at).isoformat()}'"
        if loaded_at
        else "current_timestamp()"
    )
    return f"""
        SELECT {", ".join(columns)}, ingestion_timestamp, {loaded_at_sql} AS loaded_at
        FROM {raw_table}
        WHERE name IS NOT NULL"""


def cleaned_view_sql(staged_table: str) -> str:
    """Return the SQL equivalent of `clean` for the staged view."""
    whitespace = sql_string(WHITE_SPACE)
    expressions = {"brewery_type": f"btrim(brewery_type, {whitespace}) AS brewery_type"}
    order = ", ".join(
        ["ingestion_timestamp DESC", *(f"{name} NULLS LAST" for name in TIE_BREAKERS)]
    )
    return f"""
        SELECT {", ".join(expressions.get(name, name) for name in STAGED_COLUMNS)},
               isnotnull(latitude) AND isnotnull(longitude) AS has_coordinates
        FROM (
            SELECT *, row_number() OVER newest_first AS place
            FROM {staged_table}
            WHERE lower(btrim(country, {whitespace})) = {sql_string(HOME_COUNTRY)}
            WINDOW newest_first AS (PARTITION BY brewery_id ORDER BY {order})
        )
        WHERE place = 1"""
