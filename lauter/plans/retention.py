"""Retract bad loads and expire old rows from the raw table, archiving the removed rows."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    lit,
    struct,
    unix_micros,
)

from lauter.directory import HOME_COUNTRY, RAW_COLUMNS
from lauter.functions.text import normalized
from lauter.functions.times import clock, to_utc
from lauter.operators.joins import join_lookup, materialize_lookup, union_all
from lauter.plans.build import build_layers
from lauter.plans.layers import TIE_BREAKERS, clean, stage
from lauter.plans.warehouse import Warehouse

_TIMESTAMP_COLUMN = "ingestion_timestamp"


def get_latest_load_time(raw: DataFrame) -> datetime:
    """Return the latest ingestion timestamp, or the Unix epoch if there are no rows."""
    (micros,) = raw.agg(unix_micros(F.max(_TIMESTAMP_COLUMN))).first()
    return datetime.fromisoformat("1970-01-01T00:00Z") + timedelta(
        microseconds=micros or 0
    )


def withdraw_load(warehouse: Warehouse, ingested_at: datetime) -> DataFrame:
    """Move one load to `withdrawn_rows`, rebuild the summary, and return the change log.

    The log is stored in `withdrawal_log`, with one row per brewery whose cleaned row came from the
    load: `removed` if no other record exists, `reverted` if the restored record differs, or
    `same_values` if it matches.
    """
    raw = warehouse.table("raw").read()
    load_time = clock(to_utc(ingested_at))
    retracted = raw.filter(col(_TIMESTAMP_COLUMN) == load_time)
    retained = raw.filter(col(_TIMESTAMP_COLUMN) != load_time)
    log_table = warehouse.table("withdrawal_log")
    changes = _build_retraction_log(retracted, retained)
    if not retracted.isEmpty():
        _move_rows_from_raw(
            warehouse, retained, withdrawn_rows=retracted, withdrawal_log=changes
        )
    build_layers(warehouse)
    changes = log_table.read() if log_table.exists() else changes
    return changes.filter(col(_TIMESTAMP_COLUMN) == load_time).drop(
        _TIMESTAMP_COLUMN, "raw_version"
    )


def expire_rows(warehouse: Warehouse, retention: timedelta) -> DataFrame:
    """Move expired rows to `raw_archive` and return the row counts per load.

    `retention` is measured back from the latest load. An expired row is retained if it could be
    its brewery's cleaned row, so published results do not change.
    """
    raw = warehouse.table("raw")
    archive = warehouse.table("raw_archive")
    rows = raw.read()
    is_expired = col(_TIMESTAMP_COLUMN) < clock(get_latest_load_time(rows) - retention)
    is_eligible = isnotnull("name") & normalized("country").eqNullSafe(HOME_COUNTRY)
    latest_keys = (
        rows.filter(is_eligible)
        .groupBy("id")
        .agg(F.max(_TIMESTAMP_COLUMN).alias(_TIMESTAMP_COLUMN))
    )
    required_keys = materialize_lookup(
        latest_keys.filter(is_expired).withColumn("needed", lit(True))
    )
    expired = join_lookup(
        rows.filter(is_expired), required_keys, ["id", _TIMESTAMP_COLUMN], "left"
    )
    should_retain = is_eligible & isnotnull("needed")
    to_archive = expired.filter(~should_retain).select(*RAW_COLUMNS)
    if not to_archive.isEmpty():
        retained = rows.filter(~is_expired).union(
            expired.filter(should_retain).select(*RAW_COLUMNS)
        )
        _move_rows_from_raw(warehouse, retained, raw_archive=to_archive)

    tables = (table for table in (raw, archive) if table.exists())
    stored = (
        table.read().select(_TIMESTAMP_COLUMN, lit(table is raw).alias("kept"))
        for table in tables
    )
    return (
        union_all(stored)
        .groupBy(_TIMESTAMP_COLUMN, is_expired.alias("is_expired"))
        .agg(
            count("*").alias("raw_rows"),
            count_if("kept").alias("kept_rows"),
            count_if(~col("kept")).alias("archived_rows"),
        )
    )


def _build_retraction_log(retracted: DataFrame, retained: DataFrame) -> DataFrame:
    def get_latest_records(
        raw: DataFrame, timestamp_alias: str, values_alias: str
    ) -> DataFrame:
        cleaned = clean(stage(raw)).select(
            "brewery_id", _TIMESTAMP_COLUMN, struct(*TIE_BREAKERS)
        )
        return cleaned.toDF("brewery_id", timestamp_alias, values_alias)

    latest_retracted = get_latest_records(retracted, _TIMESTAMP_COLUMN, "old")
    latest_retained = get_latest_records(retained, "restored_from", "new")
    joined = join_lookup(latest_retracted, latest_retained, ["brewery_id"], "left")
    return joined.filter(
        f"restored_from IS NULL OR restored_from < {_TIMESTAMP_COLUMN}"
    ).selectExpr(
        "brewery_id",
        "if(new IS NULL, 'removed', if(old = new, 'same_values', 'reverted')) AS effect",
        "old.state_province AS withdrawn_state",
        "old.brewery_type AS withdrawn_type",
        "new.state_province AS restored_state",
        "new.brewery_type AS restored_type",
        "restored_from",
        _TIMESTAMP_COLUMN,
    )


def _move_rows_from_raw(
    warehouse: Warehouse, retained: DataFrame, **rows_by_table: DataFrame
) -> None:
    """Write rows to the named tables before overwriting the raw table with the `retained` rows.

    Moved rows are partitioned by their source raw version, and the next raw version records the
    move. If the job fails between the two writes, the rows are still in the raw table, so the next
    move discards the orphaned partition.
    """
    raw = warehouse.table("raw")
    source_version = raw.version().number
    for name, rows in rows_by_table.items():
        table = warehouse.table(name)
        last_version = table.version().notes.get("raw_version", source_version)
        orphaned_versions = (
            []
            if name in raw.version_at(last_version + 1).notes.get("moved_to", [])
            else [last_version]
        )
        rows = rows.withColumn("raw_version", lit(source_version))
        table.replace_partitions(
            rows, "raw_version", orphaned_versions, raw_version=source_version
        )
    warehouse.publish_table("raw", retained, moved_to=list(rows_by_table))
