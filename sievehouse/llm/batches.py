"""Helpers for running NumPy code over a DataFrame's text column in blocks of a few megabytes."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sievehouse.llm.columns import unique_column_names, sanitized_text
from sievehouse.scratch import NARROW_ROWS_PER_FILE, coalesce_for_write

# A task's working memory is a small multiple of this or of the longest text, whichever is larger.
BLOCK_BYTES = 2 * 1024 * 1024

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 * 1024 * 1024
_MIN_DOCUMENTS_PER_TASK = 5000

MeasureFn = Callable[[pa.Array], Mapping[str, Any]]


def iter_text_blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``block_bytes`` each, without splitting any text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    block_starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // block_bytes, prepend=-1)
    )
    for start, stop in pairwise([*block_starts, len(texts)]):
        yield texts[start:stop]
    # Python workers are reused across tasks, and Arrow's pool would otherwise retain this memory.
    pa.default_memory_pool().release_unused()


def iter_row_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a task's record batches into slices with about ``block_bytes`` of ``text`` each."""
    for batch in batches:
        for texts in iter_text_blocks(batch["text"], block_bytes):
            yield batch[: len(texts)]
            batch = batch[len(texts) :]


def annotate(
    docs: DataFrame, schema: str, measure_fn: MeasureFn, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``measure_fn`` to each block of texts.

    Only the text column is sent to Python, and no shuffle is needed.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    broadcast_fn = broadcast_with_code(docs.sparkSession, measure_fn)
    _configure_arrow_batch_size(docs.sparkSession)

    @arrow_udf(spark_schema)
    def measure_udf(texts: pa.Array) -> pa.Array:
        batches = [
            pa.record_batch(broadcast_fn.value(block), arrow_schema)
            for block in iter_text_blocks(texts, block_bytes)
        ]
        return (
            pa.Table.from_batches(batches, arrow_schema)
            .to_struct_array()
            .combine_chunks()
        )

    (result_col,) = unique_column_names(docs, "measured")
    # Mark the UDF nondeterministic so a downstream filter on its output is not pushed down, evaluating it twice.
    result_expr = measure_udf.asNondeterministic()(sanitized_text())
    columns = {name: col(result_col)[name] for name in spark_schema.names}
    return (
        docs.withColumn(result_col, result_expr).withColumns(columns).drop(result_col)
    )


def coalesce_small_partitions(docs: DataFrame) -> DataFrame:
    """Coalesce small partitions so that per-document results are not written as many small files."""
    return coalesce_for_write(
        docs, docs.count() * NARROW_ROWS_PER_FILE // _MIN_DOCUMENTS_PER_TASK
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a batch size suited to rows that contain text."""
    _configure_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(func, schema)


def _configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batch size unless the user has already configured it.

    Spark's default suits narrow rows, and both the JVM and Python hold several batches at once.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, _BATCH_BYTES)


def broadcast_with_code(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast a bounded-size object and its code using cloudpickle. Workers reuse it, and its caches, across tasks."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


class _CloudpickleWrapper:
    def __init__(self, value: Any) -> None:
        self._value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._value),)
