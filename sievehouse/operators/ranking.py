"""Ranking and top-k operators that avoid sorting a large group in a single task."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, row_number, shiftright, spark_partition_id

from sievehouse.functions.sql import to_columns, named
from sievehouse.scratch import checkpoint_with_metrics
from sievehouse.specs import KEY

ROWS_PER_RANGE = 1_000_000
_SLICES = 256

# Each pass resolves up to 13 bits, so a histogram has at most 8192 buckets.
_HISTOGRAM_SHIFTS = (52, 39, 26, 13, 0)

Ordering = Sequence[Column | str]


def top_k(rows: DataFrame, order_by: Ordering, k: int, rank: str) -> DataFrame:
    """Return the top ``k`` rows, numbered from 1 in the ``rank`` column."""
    return _with_row_number(rows.orderBy(*order_by).limit(k), [], order_by, rank)


def top_k_per_group(
    rows: DataFrame, group: Sequence[str], order_by: Ordering, k: int, rank: str
) -> DataFrame:
    """Return the top ``k`` records per group, ranking within salted buckets first to avoid skew."""
    salt = expr(f"pmod(xxhash64({KEY}), {_SLICES})")
    candidates = _with_row_number(
        rows.withColumn("_slice", salt), [*group, "_slice"], order_by, rank
    )
    candidates = candidates.filter(f"{rank} <= {k}").drop("_slice", rank)
    return _with_row_number(candidates, group, order_by, rank).filter(f"{rank} <= {k}")


def rank_within_groups(
    rows: DataFrame, group: Sequence[str], order_by: Ordering, rank: str
) -> DataFrame:
    """Number all rows of each group from 1. Group columns must not be null.

    Large inputs are range-partitioned. A row's rank is then its row number within its partition
    plus the number of rows of its group in earlier partitions.
    """
    checkpoint = checkpoint_with_metrics(rows)
    if checkpoint.count <= ROWS_PER_RANGE:
        return _with_row_number(checkpoint.rows, group, order_by, rank)
    num_partitions = math.ceil(checkpoint.count / ROWS_PER_RANGE)
    partitioned_df = checkpoint.rows.repartitionByRange(
        num_partitions, *group, *order_by
    )
    partitioned_df = checkpoint_with_metrics(
        partitioned_df.withColumn("_range", spark_partition_id())
    ).rows
    partition_keys = [*group, "_range"]
    running_count = F.sum("_rows").over(Window.partitionBy(*group).orderBy("_range"))
    offsets = partitioned_df.groupBy(*partition_keys).agg(*named(_rows="count(*)"))
    offsets = offsets.select(
        *partition_keys, (running_count - col("_rows")).alias("_before")
    )
    return (
        _with_row_number(partitioned_df, partition_keys, order_by, rank)
        .join(offsets, partition_keys)
        .withColumns(to_columns(**{rank: f"CAST({rank} + _before AS INT)"}))
        .select(*rows.columns, rank)
    )


def find_nth_smallest(rows: DataFrame, column: str, n: int, size: int) -> int | None:
    """Return the ``n``-th smallest value of a bigint column, nulls first.

    ``size`` is an upper bound on the row count. Uses radix selection: histograms over increasingly
    long bit prefixes narrow the search until the remaining rows are few enough to sort.
    """
    values = rows.select(column)
    for shift in _HISTOGRAM_SHIFTS:
        if size <= ROWS_PER_RANGE:
            break
        histogram = values.groupBy(shiftright(column, shift)).count().collect()
        for bucket, size in sorted(
            histogram, key=lambda row: (row[0] is not None, row[0])
        ):
            if n <= size:
                break
            n -= size
        if bucket is None or shift == 0:
            return bucket
        values = values.filter(
            col(column).between(bucket << shift, ((bucket + 1) << shift) - 1)
        )
    return values.orderBy(column).limit(n).agg(F.max(column)).first()[0]


def _with_row_number(
    rows: DataFrame, group: Sequence[str], order_by: Ordering, rank: str
) -> DataFrame:
    return rows.withColumn(
        rank, row_number().over(Window.partitionBy(*group).orderBy(*order_by))
    )
