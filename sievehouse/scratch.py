"""Materialize intermediate results in shared storage and collect metrics during the write.

The results survive executor loss. Metrics are collected in the write stage, where Spark counts
each partition once regardless of task retries.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, Observation
from pyspark.sql.functions import broadcast

from sievehouse.functions.sql import named
from sievehouse.session import new_scratch_path, get_checkpoint_dir
from sievehouse.specs import KEY

# Keys are truncated to a fixed length, so this many take a few tens of megabytes at most.
BROADCAST_KEYS = 500_000

NARROW_ROWS_PER_FILE = 1_000_000


def broadcast_if_small(keys_df: DataFrame, count: int) -> DataFrame:
    """Add a broadcast hint if the key count is at most ``BROADCAST_KEYS``, to avoid a shuffle join."""
    return broadcast(keys_df) if count <= BROADCAST_KEYS else keys_df


def coalesce_for_write(rows: DataFrame, count: int) -> DataFrame:
    """Coalesce roughly ``count`` narrow rows to avoid small files while still using every core."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.coalesce(max(parallelism, math.ceil(count / NARROW_ROWS_PER_FILE)))


@dataclass(frozen=True)
class CountedFrame:
    """A DataFrame that is cheap to re-read, with its row count and other metrics."""

    rows: DataFrame
    count: int
    measures: dict[str, Any] = field(default_factory=dict)

    def keys(self) -> DataFrame:
        return broadcast_if_small(self.rows.select(KEY), self.count)


def observe_metrics(rows: DataFrame, **measures: str) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics that the next action computes without an extra scan."""
    observation = Observation()
    return rows.observe(observation, *named(**measures)), observation


def checkpoint_with_metrics(rows: DataFrame, **measures: str) -> CountedFrame:
    """Checkpoint a DataFrame for reuse and collect its row count and metrics."""
    get_checkpoint_dir(rows.sparkSession)
    rows, observation = observe_metrics(rows, row_count="count(*)", **measures)
    checkpointed_df = rows.checkpoint()
    metrics = observation.get
    return CountedFrame(checkpointed_df, metrics.pop("row_count"), metrics)


def writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that omits the ``_SUCCESS`` marker, since a pointer file or the caller signals completion."""
    return rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )


def written(rows: DataFrame, path: str | None = None, **measures: str) -> CountedFrame:
    """Write rows as Parquet to a new directory (a scratch path by default) and read them back.

    Use this instead of a checkpoint in loops: Spark knows the actual size of a written table, while
    a checkpoint inherits a size estimate that every join multiplies.
    """
    spark = rows.sparkSession
    path = path or new_scratch_path(spark, "step")
    rows, observation = observe_metrics(rows, row_count="count(*)", **measures)
    writer(rows).parquet(path)
    metrics = observation.get
    return CountedFrame(
        spark.read.schema(rows.schema).parquet(path), metrics.pop("row_count"), metrics
    )
