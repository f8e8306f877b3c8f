"""Streaming file discovery for landing folders.

A stream over file contents needs a fixed schema at startup. To support schema evolution, these streams
carry only file paths, and each micro-batch is then read with its actual schema.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

FILES_PER_BATCH = 1000


def stream_file_paths(
    spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the ``path`` of each non-empty file that arrives in a folder or its subfolders."""
    reader = spark.readStream.format("binaryFile")
    reader = reader.schema(
        "path string, modificationTime timestamp, length bigint, content binary"
    )
    reader = reader.options(
        recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
    )
    return reader.load(folder).filter("length > 0").select("path")


def read_parquet_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read Parquet files with schema merging. Columns missing from a file are read as null."""
    return spark.read.option("mergeSchema", True).parquet(*map(verbatim, sorted(paths)))


def verbatim(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
