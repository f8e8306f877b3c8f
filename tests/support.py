"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import gzip
import os
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sievehouse.frames import create_local_df
from sievehouse.session import build_session

TEST_SETTINGS = {
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.driver.memory": "6g",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.leafNodeDefaultParallelism": "2",
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.showConsoleProgress": "false",
}
CAMPAIGN_COLUMNS = (
    "name",
    "status",
    "currencyisocode",
    "isactive",
    "startdate",
    "enddate",
    "amountwonopportunities",
    "amountallopportunities",
)


class SimulatedCrash(BaseException):
    """Simulates a killed process by bypassing the job's ``except Exception`` handlers."""


def local_session() -> SparkSession:
    spark = build_session("local[*]", TEST_SETTINGS)
    spark.sparkContext.setLogLevel("OFF")
    return spark


@contextmanager
def spark_jobs(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the IDs of the Spark jobs started in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    job_ids += sc.statusTracker().getJobIdsForGroup(job_group)


def data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def day(day_of_month: int, month: int = 1) -> datetime:
    return datetime(2026, month, day_of_month, tzinfo=UTC)


def make_record_id(number: int) -> str:
    """Return a valid record ID for the given number."""
    return f"rec{number:015d}"


def version(
    record: int | str | None, day_no: int | str | None, run: int | None = 1, **values
) -> dict:
    """Build a raw row. An integer ``record`` becomes a valid ID; an integer ``day_no``, a date in January 2026."""
    return {
        "id": make_record_id(record) if isinstance(record, int) else record,
        "isdeleted": "false",
        "systemmodstamp": (
            f"2026-01-{day_no:02d}" if isinstance(day_no, int) else day_no
        ),
        "_etl_run_id": run,
        **values,
    }


def make_raw_df(
    spark: SparkSession, rows: list[dict], columns: tuple[str, ...] = ()
) -> DataFrame:
    column_names = [
        "id",
        "isdeleted",
        "systemmodstamp",
        *columns,
        *(name for row in rows for name in row),
    ]
    schema_ddl = "".join(
        f"`{name}` string, "
        for name in dict.fromkeys(column_names)
        if name != "_etl_run_id"
    )
    return create_local_df(spark, rows, schema_ddl + "_etl_run_id bigint")


def export(base_dir: Path, name: str, text: str) -> str:
    """Write a file under ``base_dir/exports`` and return the path of the exports directory."""
    path = base_dir / "exports" / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        gzip.compress(text.encode()) if name.endswith(".gz") else text.encode()
    )
    return str(base_dir / "exports")


def rows_of(frame: DataFrame, *columns: str) -> list:
    """Collect the selected columns as a sorted list of tuples, or of scalars for a single column."""
    rows = [
        row if len(row) > 1 else row[0]
        for row in _to_tuples(frame.selectExpr(*columns or "*").toArrow())
    ]
    return sorted(rows, key=_nulls_first_key)


def _nulls_first_key(row):
    return [
        (value is not None, value)
        for value in (row if isinstance(row, tuple) else (row,))
    ]


def _to_tuples(table: pa.Table) -> list[tuple]:
    utc_timestamp_type = pa.timestamp("us", "UTC")
    columns = (
        c.cast(utc_timestamp_type) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    )
    return list(zip(*(column.to_pylist() for column in columns)))


def connect_duckdb(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in the directory."""
    connection = duckdb.connect()
    for path in Path(tables_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'")
    return connection


def assert_matches_sql(actual_df: DataFrame, sql: str, tables_dir: str) -> int:
    """Assert that the DataFrame and the DuckDB query have identical columns and rows. Return the row count."""
    expected = connect_duckdb(tables_dir).sql(sql).to_arrow_table()
    assert actual_df.columns == expected.column_names
    actual_rows = Counter(_to_tuples(actual_df.toArrow()))
    expected_rows = Counter(_to_tuples(expected))
    extra = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert not extra and not missing, f"extra: {extra[:3]}\nmissing: {missing[:3]}"[
        :2000
    ]
    return actual_rows.total()
