"""Helpers for creating and collecting small configuration DataFrames, and for unioning DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sievehouse.functions.sql import literal

MAX_CONFIG_ROWS = 100_000


def create_local_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame with exact size statistics. Timestamps may be given in epoch microseconds."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema)), spark_schema
    )


def collect_config_rows(config_df: DataFrame) -> list[Row]:
    """Collect a rules or settings table to the driver. Raises ``ValueError`` if it exceeds ``MAX_CONFIG_ROWS``."""
    rows = config_df.limit(MAX_CONFIG_ROWS + 1).collect()
    if len(rows) > MAX_CONFIG_ROWS:
        raise ValueError(
            f"a configuration table may have at most {MAX_CONFIG_ROWS} rows"
        )
    return rows


def union_all(dfs: Iterable[DataFrame], *, allow_missing: bool = False) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allow_missing), dfs)


def union_objects(dfs_by_object: Mapping[str, DataFrame]) -> DataFrame:
    """Union per-object DataFrames, adding ``object_name`` as the first column."""
    return union_all(
        df.selectExpr(f"{literal(name)} AS object_name", "*")
        for name, df in dfs_by_object.items()
    )
