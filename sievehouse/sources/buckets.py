"""Parquet directories in Spark's native bucketed layout, for shuffle-free joins on the bucket key.

Spark reads bucketing metadata only from its catalog. A directory is registered as an external table
just long enough to write it or plan a read, so no persistent metastore is required.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sievehouse.functions.sql import is_in, literal, quoted
from sievehouse.scratch import CountedFrame, observe_metrics, writer

# Skip bucket pruning at this many lookup keys per bucket, since nearly every bucket would match.
_MIN_KEYS_PER_FULL_BUCKET = 3

# Large enough for flags and picklists. IDs and timestamps fall back to plain encoding early, at little cost.
_DICTIONARY_BYTES = 16 * 1024

_FILE_BUCKET_ID = r"int(regexp_extract(_metadata.file_name, r'_(\d+)\.', 1))"


@dataclass(frozen=True)
class BucketSpec:
    """Hash bucketing on ``column`` into ``count`` buckets. Paths must be fully qualified."""

    column: str
    count: int

    @classmethod
    def like_a_shuffle(cls, spark: SparkSession, column: str) -> BucketSpec:
        """Use one bucket per shuffle partition, so rows just grouped by ``column`` are written without reshuffling."""
        limit_keys = (
            "spark.sql.shuffle.partitions",
            "spark.sql.sources.bucketing.maxBuckets",
        )
        return cls(column, min(int(spark.conf.get(key)) for key in limit_keys))

    def write(self, rows: DataFrame, path: str, **measures: str) -> CountedFrame:
        """Write one file per bucket to a new directory and read the result back."""
        spark = rows.sparkSession
        rows, observation = observe_metrics(
            rows.repartition(self.count, self.column), row_count="count(*)", **measures
        )
        df_writer = writer(rows).option(
            "parquet.dictionary.page.size", _DICTIONARY_BYTES
        )
        with _temp_table_name(spark) as table_name:
            df_writer.bucketBy(self.count, self.column).saveAsTable(
                table_name, format="parquet", path=path
            )
        metrics = observation.get
        return CountedFrame(
            self.read(spark, path, rows.schema), metrics.pop("row_count"), metrics
        )

    def read(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        near: CountedFrame | None = None,
    ) -> DataFrame:
        """Read the table. If ``near`` is given and small enough, scan only the bucket files its keys hash to."""
        columns_ddl = ", ".join(
            f"{quoted(field.name)} {field.dataType.simpleString()}" for field in schema
        )
        bucket_clause = (
            f"CLUSTERED BY ({quoted(self.column)}) INTO {self.count} BUCKETS"
        )
        df = _get_cached_scan(
            spark,
            f"({columns_ddl}) USING parquet {bucket_clause} LOCATION {literal(path)}",
        )
        if near is None or near.count >= _MIN_KEYS_PER_FULL_BUCKET * self.count:
            return df
        bucket_ids = near.rows.selectExpr(
            f"pmod(hash({quoted(self.column)}), {self.count})"
        ).collect()
        return df.filter(
            is_in(_FILE_BUCKET_ID, sorted({bucket_id for (bucket_id,) in bucket_ids}))
        )


@lru_cache(maxsize=32)
def _get_cached_scan(spark: SparkSession, definition: str) -> DataFrame:
    """Return a memoized table scan. Written directories are immutable, so the file listing can be reused."""
    with _temp_table_name(spark) as table_name:
        spark.sql(f"CREATE TABLE {table_name} {definition}")
        return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit, leaving its files in place."""
    table_name = f"sievehouse_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
