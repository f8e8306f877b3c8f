"""Distributed running totals that avoid sorting all rows in a single task.

Rows are bucketed by a deterministic function of the row itself, so a recomputed task sees the same rows.
A row's running total is the sum of the preceding rows in its bucket plus the sum of all earlier buckets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from sievehouse.llm.columns import unique_column_names
from sievehouse.scratch import coalesce_for_write, written

ROWS_PER_BUCKET = 50_000
MIN_BUCKETS = 512


def bucket_count(num_rows: int) -> int:
    return max(MIN_BUCKETS, math.ceil(num_rows / ROWS_PER_BUCKET))


@dataclass(frozen=True)
class BucketedOrder:
    """Orders the rows of each ``group`` by ``bucket`` and then by ``within``. Null forms its own group.

    There are at most ``buckets`` distinct buckets.
    """

    group: Column
    bucket: Column
    buckets: int
    within: Sequence[Column]

    def offsets(self, df: DataFrame, weight: Column) -> DataFrame:
        """Compute, per ``cell`` (group and bucket), the weight ``before`` it and its group's ``total``."""
        bucket_weights_df = df.groupBy(self._cell().alias("cell")).agg(
            F.sum(weight).alias("weight")
        )
        group_window = Window.partitionBy("cell.group")
        weight_before = F.sum("weight").over(group_window.orderBy("cell.bucket")) - col(
            "weight"
        )
        group_total = F.sum("weight").over(group_window)
        offsets_df = bucket_weights_df.select(
            "cell", weight_before.alias("before"), group_total.alias("total")
        )
        return written(coalesce_for_write(offsets_df, self.buckets)).rows

    def accumulate(
        self,
        df: DataFrame,
        weight: Column,
        offsets_df: DataFrame,
        before_col: str,
        total_col: str,
    ) -> DataFrame:
        """Add the weight of the group's preceding rows as ``before_col``, and of all its rows as ``total_col``."""
        cell_col, local_offset_col = unique_column_names(df, "cell", "inner")
        bucket_window = Window.partitionBy(cell_col).orderBy(*self.within)
        running_total = F.sum(weight).over(
            bucket_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return (
            df.withColumn(cell_col, self._cell())
            .withColumn(local_offset_col, running_total - weight)
            .join(offsets_df.toDF(cell_col, before_col, total_col), cell_col)
            .withColumn(before_col, col(before_col) + col(local_offset_col))
            .drop(cell_col, local_offset_col)
        )

    def _cell(self) -> Column:
        return struct(self.group.alias("group"), self.bucket.alias("bucket"))


def random_order_within_source(
    seed: int, num_buckets: int, ties: Sequence[Column] = ()
) -> BucketedOrder:
    """Return a seeded random order of each source's documents that is independent of their storage layout.

    The hash also distributes a source of any size evenly across all buckets.
    """
    doc_hash = xxhash64(lit(seed), "doc_id")
    return BucketedOrder(
        col("source"),
        pmod(doc_hash, lit(num_buckets)),
        num_buckets,
        [doc_hash, col("doc_id"), *ties],
    )


def collect_in_chunks(df: DataFrame, chunk_bytes: int) -> Iterator[pa.Table]:
    """Collect all rows lazily in one or more chunks. A chunk exceeds ``chunk_bytes`` by at most one row."""
    row_bytes = octet_length(concat_ws(" ", *df.columns)) + 1
    num_rows, total_bytes = df.agg(
        count("*"), coalesce(F.sum(row_bytes), lit(0))
    ).first()
    if total_bytes <= chunk_bytes:
        yield df.toArrow()
        return
    row_hash = xxhash64(*df.columns)
    num_buckets = bucket_count(num_rows)
    order = BucketedOrder(
        lit(0), pmod(row_hash, lit(num_buckets)), num_buckets, [row_hash]
    )
    cumulative_df = written(
        order.accumulate(df, row_bytes, order.offsets(df, row_bytes), "before", "total")
    ).rows
    for start in range(0, total_bytes, chunk_bytes):
        if chunk := cumulative_df.filter(
            col("before").between(start, start + chunk_bytes - 1)
        ).toArrow():
            yield chunk.select(df.columns)
