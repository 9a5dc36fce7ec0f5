"""Track each brewery's latest record in Spark's state store and emit changes to it.

A micro-batch accesses state only for its own ids, so its cost is independent of the total number
of breweries. Each row is serialized as a JSON array of strings for the shuffle and the state store.
"""

from __future__ import annotations

import json
import math
import sys
from collections.abc import Iterator
from datetime import datetime

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    from_json,
    isnotnull,
    struct,
    timestamp_micros,
    to_json,
    unix_micros,
    when,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from lauter.operators.columns import add_query_timestamp
from lauter.plans.layers import (
    SUMMARY_INPUTS,
    TIE_BREAKERS,
    at_home,
    stage,
    standardize,
)

# Pickle this module by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_VALUE_COLUMNS = ("brewery_id", "micros", *TIE_BREAKERS)
_CHANGE_COLUMNS = pd.Index(["winner", "beaten"])


def stream_latest_record_changes(
    raw_df: DataFrame, loaded_at: datetime | None = None
) -> DataFrame:
    """Emit each id's new latest staged row, with the previous row's summary inputs in `replaced`."""
    staged_df = at_home(stage(raw_df)).withColumn(
        "micros", unix_micros("ingestion_timestamp")
    )
    staged_df = staged_df.select(*_VALUE_COLUMNS)
    row_json = to_json(array(*(col(name).cast("string") for name in _VALUE_COLUMNS)))
    changes_df = (
        staged_df.mapInArrow(_deduplicate_arrow_batches, staged_df.schema)
        .select("brewery_id", row_json.alias("row"))
        .groupBy("brewery_id")
        .applyInPandasWithState(
            _update_latest_record_state,
            outputStructType="winner string, beaten string",
            stateStructType="row string",
            outputMode="update",
            timeoutConf=GroupStateTimeout.NoTimeout,
        )
    )

    def deserialize_rows(df: DataFrame, json_col: str) -> DataFrame:
        indexed_dtypes = enumerate(staged_df.dtypes)
        typed_cols = {
            name: col("texts")[index].cast(dtype)
            for index, (name, dtype) in indexed_dtypes
        }
        return df.withColumn("texts", from_json(json_col, "array<string>")).withColumns(
            typed_cols
        )

    replaced_col = when(isnotnull("beaten"), struct(*SUMMARY_INPUTS)).alias("replaced")
    previous_df = standardize(deserialize_rows(changes_df, "beaten"))
    latest_df = deserialize_rows(previous_df.select("winner", replaced_col), "winner")
    latest_df = latest_df.withColumn("ingestion_timestamp", timestamp_micros("micros"))
    return add_query_timestamp(latest_df, "loaded_at", loaded_at)


def _deduplicate_arrow_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Keep the latest row per id in each Arrow batch.

    Streaming does no map-side combine before the shuffle, so this reduces skew from hot keys.
    """
    sort_keys = [
        ("micros", "descending"),
        *((name, "ascending") for name in TIE_BREAKERS),
    ]
    for batch in batches:
        batch = batch.sort_by(sort_keys)
        encoded_ids = (
            batch["brewery_id"].dictionary_encode(null_encoding="encode").indices
        )
        yield batch.take(np.unique(encoded_ids, return_index=True)[1])


def _update_latest_record_state(
    key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Update the state and emit the new and previous rows when an id's latest record changes.

    This runs once per id, so it avoids the overhead of pandas column lookups and type inference.
    """
    (stored_row,) = state.getOption or (None,)
    latest_row = min(
        (row for batch in batches for _, row in batch.to_numpy().tolist()),
        key=_sort_key,
    )
    if stored_row is None or _sort_key(latest_row) < _sort_key(stored_row):
        state.update((latest_row,))
        change = np.array([[latest_row, stored_row]], dtype=object)
        yield pd.DataFrame(change, columns=_CHANGE_COLUMNS, dtype=change.dtype)


def _sort_key(row: str) -> list:
    """Build a sort key: newest first, then tie-breakers ascending (NaN after numbers, nulls last)."""
    _, micros, *values = json.loads(row)
    key_parts = [math.inf if micros is None else -int(micros)]
    for name, value in zip(TIE_BREAKERS, values):
        if value is not None and name in ("longitude", "latitude"):
            value = (math.inf, 1) if value == "NaN" else (float(value), 0)
        key_parts.append((value is None, value))
    return key_parts
