"""Incrementally update the cleaned table and the summary from new raw rows.

Deduplicating an id's stored row with its new rows is equivalent to deduplicating its full history.
Merges are therefore idempotent and order-independent, and match a full refresh even with late data.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, lead, lit, row_number, struct, when

from lauter.functions.times import to_utc
from lauter.operators.joins import join_lookup, union_all
from lauter.operators.ranking import latest_first, latest_per_key
from lauter.plans.layers import (
    CLEANED_COLUMNS,
    COUNTERS,
    MEASURES,
    STAGED_COLUMNS,
    SUMMARY_INPUTS,
    TIE_BREAKERS,
    at_home,
    counter_aggregates,
    stage,
    standardize,
    with_percentages,
    filter_non_null_state,
)
from lauter.plans.warehouse import Warehouse
from lauter.sources.keyed_tables import KeyedTable
from lauter.sources.scratch import cached, materialize_counting

_REPLACED_TYPE = (
    "struct<state_province: string, brewery_type: string, website_url: string, "
    "has_coordinates: boolean>"
)


class CleanedTable:
    """The cleaned layer, persisted as the `cleaned_current` table.

    Each row also stores `staged_type`, because ties are broken before the category is trimmed, and
    `replaced`, which holds the summary inputs of the row it superseded.
    """

    def __init__(self, warehouse: Warehouse):
        self.table = KeyedTable(
            warehouse.spark, warehouse.path("cleaned_current"), ["brewery_id"]
        )

    def read(self) -> DataFrame:
        """Return one row per id, with the `merge_action` from the latest merge."""
        in_latest_revision = col("revision") == self.table.version().number
        action = when(in_latest_revision, col("merge_action")).otherwise("unchanged")
        return self.table.read().select(*CLEANED_COLUMNS, action.alias("merge_action"))

    def merge(self, raw: DataFrame, loaded_at: datetime | None = None) -> None:
        """Upsert only the raw rows that are new or supersede the stored row for their id.

        Comparing timestamps is usually enough. Full stored rows are read only to break ties.
        """
        staged = at_home(stage(raw, to_utc(loaded_at))).select(*STAGED_COLUMNS)
        incoming = latest_per_key(
            staged, ["brewery_id"], "ingestion_timestamp", TIE_BREAKERS
        )
        if not self.table.exists():
            self.table.upsert(
                _to_upsert_rows(incoming.withColumn("replaced", lit(None)))
            )
            return
        is_tie = expr("ingestion_timestamp <=> stored_at")
        with cached(incoming):
            incoming, tie_count = materialize_counting(
                self.challengers(incoming), is_tie
            )
        changes = _to_upsert_rows(incoming.filter(~is_tie))
        if tie_count:
            tied = incoming.filter(is_tie).select(
                *STAGED_COLUMNS, lit(True).alias("arrived")
            )
            existing = (
                self.table.lookup(tied, tie_count)
                .withColumn("brewery_type", col("staged_type"))
                .select(*STAGED_COLUMNS, lit(False).alias("arrived"))
            )
            changes = changes.unionByName(
                _select_superseding_rows(existing.unionByName(tied))
            )
        self.table.upsert(changes)

    def challengers(self, incoming: DataFrame) -> DataFrame:
        """Join in the stored timestamp and summary inputs, dropping older incoming rows."""
        existing = self.table.lookup(incoming, incoming.count()).select(
            "brewery_id",
            col("ingestion_timestamp").alias("stored_at"),
            struct(*SUMMARY_INPUTS).alias("replaced"),
        )
        joined = join_lookup(incoming, existing, ["brewery_id"], "left")
        return joined.filter("stored_at IS NULL OR ingestion_timestamp >= stored_at")

    def take_winners(self, updates: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch of staged rows known to be the latest, without a table lookup."""
        version = self.table.version()
        last_batch_id = version.notes.get("batch_id") if version.number else -1
        if batch_id == last_batch_id:
            # The batch is already committed, but must be evaluated to update the streaming state.
            updates.write.format("noop").mode("append").save()
        elif batch_id - 1 == last_batch_id:
            self.table.upsert(_to_upsert_rows(updates), batch_id=batch_id)
        else:
            raise ValueError(f"{self.table.path} was not written by this stream alone")


def _to_upsert_rows(updates: DataFrame) -> DataFrame:
    """Convert deduplicated staged rows to the table schema. `replaced` is null for new ids."""
    return standardize(updates.withColumn("staged_type", col("brewery_type"))).select(
        *CLEANED_COLUMNS,
        "staged_type",
        col("replaced").cast(_REPLACED_TYPE),
        expr("if(replaced IS NULL, 'inserted', 'updated') AS merge_action"),
    )


def _select_superseding_rows(candidates: DataFrame) -> DataFrame:
    """Return incoming rows that outrank their id's stored row. Exact ties keep the stored row."""
    tie_breakers = [
        "staged_type" if name == "brewery_type" else name for name in TIE_BREAKERS
    ]
    order = [*latest_first("ingestion_timestamp", tie_breakers), "arrived"]
    window = Window.partitionBy("brewery_id").orderBy(*order)
    record = struct(*CLEANED_COLUMNS)
    superseded = col("beaten")
    return (
        standardize(candidates.withColumn("staged_type", col("brewery_type")))
        .withColumn("place", row_number().over(window))
        .withColumn("beaten", lead(record).over(window))
        .filter("place = 1 AND arrived")
        .select(
            *CLEANED_COLUMNS,
            "staged_type",
            struct(*(f"beaten.{name}" for name in SUMMARY_INPUTS)).alias("replaced"),
            when(superseded.isNull(), "inserted")
            .when(superseded == record, "unchanged")
            .otherwise("updated")
            .alias("merge_action"),
        )
    )


class IncrementalSummary:
    """The state summary, persisted as `summary_current` and kept in sync with a `CleanedTable`.

    Each version records the cleaned table revision it reflects. A failure between the two writes
    is therefore detected on restart, and no change is counted twice.
    """

    def __init__(self, warehouse: Warehouse):
        self.cleaned = CleanedTable(warehouse)
        self.table = warehouse.table("summary_current")

    def read(self) -> DataFrame:
        """Return one row per state, with the `total_change` from the latest update."""
        return self.table.read().select("state", *MEASURES, "total_change")

    def apply(self, raw: DataFrame, loaded_at: datetime | None = None) -> None:
        """Merge raw rows into the cleaned table and apply the resulting deltas to the summary."""
        self.catch_up()
        self.cleaned.merge(raw, loaded_at)
        self.catch_up()

    def catch_up(self) -> None:
        """Sync with the cleaned table: apply deltas if one revision behind, otherwise recompute."""
        revision = self.cleaned.table.version().number
        applied_revision = self.table.version().notes.get("revision", 0)
        if applied_revision == revision:
            return
        stored = (
            [self.table.read().select("state", *COUNTERS)] if applied_revision else []
        )
        if applied_revision == revision - 1:
            changes = self.cleaned.table.last_changes()
            added, removed = _count(changes), [_count(changes.select("replaced.*"))]
        else:
            added, removed = _count(self.cleaned.table.read()), stored
        signed_counts = [
            *(counts.selectExpr("*", "1 AS sign", "0 AS change") for counts in stored),
            added.selectExpr("*", "1 AS sign", "1 AS change"),
            *(
                counts.selectExpr("*", "-1 AS sign", "-1 AS change")
                for counts in removed
            ),
        ]
        sums = [expr(f"sum(sign * {name}) AS {name}") for name in COUNTERS]
        total_change = expr("sum(change * total_breweries) AS total_change")
        totals = (
            union_all(signed_counts)
            .groupBy("state")
            .agg(*sums, total_change)
            .filter("total_breweries > 0")
        )
        self.table.replace(with_percentages(totals), revision=revision)


def _count(cleaned: DataFrame) -> DataFrame:
    return filter_non_null_state(cleaned).groupBy("state").agg(*counter_aggregates())
