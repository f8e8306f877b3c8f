"""SCD Type 2 history of an object: each record's values and their validity periods."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from sievehouse.functions.sql import micros, named
from sievehouse.operators.periods import (
    ROWS_PER_TASK,
    VALID_FROM,
    VALID_TO,
    periods,
    is_valid_at,
)
from sievehouse.sources.warehouse import Warehouse
from sievehouse.specs import DEFAULT_SPEC, Run, TableSpec

_BUILD_LOG_SCHEMA = "run_id bigint, object_name string, periods bigint, without_id bigint, without_version bigint"


class RecordHistory:
    """History table with one row per record and validity period, including all business columns."""

    def __init__(
        self, warehouse: Warehouse, object_name: str, spec: TableSpec = DEFAULT_SPEC
    ) -> None:
        self._warehouse = warehouse
        self._name = object_name
        self._spec = spec
        self._table = warehouse.table(f"history/{object_name}")

    def build(
        self, raw_df: DataFrame, run: Run, rows_per_task: int = ROWS_PER_TASK
    ) -> int:
        """Rebuild the history from a raw table and log the counts of dropped rows."""
        with self._warehouse.logged(run, self._name, "History") as counts:
            history_df, dropped_counts = periods(raw_df, self._spec, rows_per_task)
            counts.rows_loaded = self._table.replace(history_df, run)
            entry = {
                "run_id": run.id,
                "object_name": self._name,
                "periods": counts.rows_loaded,
            }
            self._warehouse.journal("history_builds", _BUILD_LOG_SCHEMA).append(
                [entry | dropped_counts]
            )
        return counts.rows_loaded

    def read(self) -> DataFrame:
        return _with_validity_timestamps(self._table.read())

    def as_of(self, timestamp: datetime) -> DataFrame:
        """Return a point-in-time snapshot of active records. The filter is pushed down to the Parquet scan."""
        return _with_validity_timestamps(
            self._table.read().filter(is_valid_at(micros(timestamp)))
        )


def history_builds(warehouse: Warehouse) -> DataFrame:
    """Return each build's period count and the number of raw rows dropped for a missing id or version."""
    return warehouse.journal("history_builds", _BUILD_LOG_SCHEMA).read()


def _with_validity_timestamps(df: DataFrame) -> DataFrame:
    timestamp_columns = named(
        valid_from=f"timestamp_micros({VALID_FROM})",
        valid_to=f"timestamp_micros({VALID_TO})",
    )
    return df.select(*timestamp_columns, "*").drop(VALID_FROM, VALID_TO)
