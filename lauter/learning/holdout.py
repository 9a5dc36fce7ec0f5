"""Split labelled rows into training and holdout sets, and evaluate models on the holdout set."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, isnotnull, lit

from lauter.functions import ColumnOrName
from lauter.functions.numbers import deterministic_uniform, safe_ratio
from lauter.plans.warehouse import Warehouse

log = logging.getLogger(__name__)

HOLDOUT_FRACTION = 0.2


def held_out(label_column: str, seed: int, *keys: ColumnOrName) -> Column:
    """Flag a deterministic 20% sample of labelled rows. Equal keys fall in the same split."""
    return isnotnull(label_column) & (
        deterministic_uniform(seed, *keys) < HOLDOUT_FRACTION
    )


def training_rows(df: DataFrame, label_column: str) -> DataFrame:
    """Return the labelled rows that are not `held_out`."""
    return df.filter(isnotnull(label_column) & ~col("held_out"))


def hit_rate(is_hit: Column, among: Column | None = None) -> Column:
    """Aggregate the fraction of rows where `is_hit` is true, optionally filtered by `among`."""
    among = lit(True) if among is None else among
    return safe_ratio(count_if(is_hit & among), count_if(among))


def publish_predictions(
    predictions: DataFrame, warehouse: Warehouse, table_name: str, **metrics: Column
) -> DataFrame:
    """Store and return predictions; log their holdout metrics and write `<table_name>_quality`."""
    stored = warehouse.table(table_name).replace(predictions)
    holdout_metrics = stored.filter("held_out").agg(
        count("*").alias("held_out_rows"),
        *(value.alias(key) for key, value in metrics.items()),
    )
    log.info(
        "%s: %s",
        table_name,
        warehouse.table(f"{table_name}_quality")
        .replace(holdout_metrics)
        .first()
        .asDict(),
    )
    return stored
