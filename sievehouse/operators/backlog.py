"""Split unchecked rows into batches by ascending version, with null (unparsed) versions first.

A batch includes every row tied with its last version, because the cursor would otherwise skip them.
"""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from sievehouse.functions.sql import all_of, named
from sievehouse.operators.ranking import find_nth_smallest
from sievehouse.scratch import written
from sievehouse.specs import KEY, VERSION

ROWS_PER_RANGE = 100_000
_MAX_RANGES = 10_000


def oldest(rows: DataFrame, count: int, size: int) -> str:
    """Return a SQL predicate for the oldest ``count`` rows, including ties, out of at most ``size`` rows."""
    return (
        "true"
        if size <= count
        else _at_or_before_version(find_nth_smallest(rows, VERSION, count, size))
    )


class Backlog:
    """Rows range-partitioned by version and materialized once, so each batch scans only its own range."""

    def __init__(self, rows: DataFrame) -> None:
        self.size = rows.count()
        num_partitions = min(max(1, math.ceil(self.size / ROWS_PER_RANGE)), _MAX_RANGES)
        ordered = rows.repartitionByRange(
            num_partitions, VERSION, KEY
        ).sortWithinPartitions(VERSION)
        self.rows = written(ordered.withColumn("_range", spark_partition_id())).rows
        partition_stats = self.rows.groupBy("_range").agg(
            *named(n="count(*)", high=f"max({VERSION})")
        )
        summary = sorted(partition_stats.collect())
        self._reach = list(
            zip(accumulate(r.n for r in summary), (r.high for r in summary))
        )

    def next_batch(
        self, unchecked_filter: str, processed_rows: int, batch_rows: int
    ) -> str:
        """Return a SQL predicate for the batch that follows the first ``processed_rows`` rows."""
        if processed_rows + batch_rows >= self.size:
            return unchecked_filter
        upper_bound = next(
            max_version
            for cum_count, max_version in self._reach
            if cum_count >= processed_rows + batch_rows
        )
        if upper_bound is None:
            return all_of(unchecked_filter, _at_or_before_version(None))
        later_cum_counts = (
            cum_count
            for cum_count, max_version in self._reach
            if max_version is not None and max_version > upper_bound
        )
        candidates = self.rows.filter(
            all_of(unchecked_filter, _at_or_before_version(upper_bound))
        )
        return all_of(
            unchecked_filter,
            oldest(
                candidates,
                batch_rows,
                next(later_cum_counts, self.size) - processed_rows,
            ),
        )


def _at_or_before_version(version: int | None) -> str:
    return f"{VERSION} IS NULL" + (
        "" if version is None else f" OR {VERSION} <= {version}"
    )
