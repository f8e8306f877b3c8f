"""Trains a language model on every token of a corpus, with a result that is independent of partitioning.

Documents are hash-partitioned into fixed-size training shards (the ``lesson`` column) and sorted by hash
within each shard. Each round trains several shards from the same model and averages their updates. The
first round has one shard and each later one four times as many, so a corpus of any size needs few rounds.
Updates are summed as fixed-point integers, so the order of summation does not affect the result.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, pmod, when, xxhash64

from sievehouse.llm.batches import map_batches, broadcast_with_code
from sievehouse.llm.log_bilinear import DIMENSIONS, LogBilinear
from sievehouse.scratch import writer
from sievehouse.session import new_scratch_path

TOKENS_PER_SHARD = 2_000_000

_GROWTH_FACTOR = 4
_SHARDS_PER_TASK = 64
_TEXTS_PER_PAGE = 256
_CODE_BYTES_PER_SHUFFLE = 1 << 20
_FIXED_POINT_SCALE = 1 << 10
_ROWS_PER_SLICE = 1024

# Keeps each task result under half a megabyte. Larger results cause sharp heap growth on the Spark driver.
_SLICES_PER_RESULT = 7


def with_sampling_key(docs: DataFrame, seed: int, is_training: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` and the sampling key ``draw``, which is null for non-training documents."""
    return docs.select(
        "doc_id",
        "text",
        when(is_training, xxhash64(lit(seed), "doc_id", "text")).alias("draw"),
    )


class TrainingShards:
    """Rows with ``codes`` and ``draw``. Files are sorted by shard, so a round skips other shards' Parquet pages."""

    def __init__(self, encoded_df: DataFrame, count: int) -> None:
        spark, self._firsts = encoded_df.sparkSession, [0]
        while self._firsts[-1] < count:
            self._firsts.append(min(count, _GROWTH_FACTOR * self._firsts[-1] + 1))
        sharded_df = encoded_df.withColumn(
            "lesson", pmod("draw", lit(max(count, 1)))
        ).sortWithinPartitions("lesson")
        path = new_scratch_path(spark, "lessons")
        writer(sharded_df).option(
            "parquet.page.row.count.limit", _TEXTS_PER_PAGE
        ).parquet(path)
        self.rows = spark.read.schema(sharded_df.schema).parquet(path)

    def teach(
        self, vocabulary: Broadcast, network: LogBilinear, epochs: int, seed: int
    ) -> None:
        for epoch in range(epochs):
            for start, stop in pairwise(self._firsts):
                round_df = self.rows.filter(col("lesson").between(start, stop - 1))
                _train_round(network, round_df, stop - start, vocabulary, [seed, epoch])


def _train_round(
    network: LogBilinear,
    df: DataFrame,
    num_shards: int,
    vocabulary: Broadcast,
    seed: list[int],
) -> None:
    """Update each parameter row by its mean delta over the shards that changed it."""
    spark = df.sparkSession
    base_model = broadcast_with_code(spark, network)

    def train_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(base_model.value.parameters), DIMENSIONS + 1), np.int32)
        rows = (
            row
            for batch in batches
            for row in zip(batch["lesson"].to_pylist(), batch["codes"].to_pylist())
        )
        for shard_id, shard_rows in groupby(rows, itemgetter(0)):
            local_model = base_model.value.copy()
            rng = np.random.default_rng([*seed, shard_id])
            for codes in _concat_code_blocks(codes for _, codes in shard_rows):
                local_model.learn(vocabulary.value.examples(codes), rng)
            for chunk in _iter_slices(totals):
                deltas = np.rint(
                    _FIXED_POINT_SCALE
                    * (
                        local_model.parameters[chunk]
                        - base_model.value.parameters[chunk]
                    )
                ).astype(np.int32)
                totals[chunk] += np.column_stack([deltas, deltas.any(axis=1)])
        for chunk in _iter_slices(totals):
            if totals[chunk].any():
                yield pa.record_batch(
                    {"first": [chunk.start], "totals": [totals[chunk].tobytes()]}
                )

    def average_deltas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(np.int64)
        for batch in batches:
            for start, totals in zip(
                batch["first"].to_pylist(), batch["totals"].to_pylist()
            ):
                sums[start] = sums[start] + np.frombuffer(totals, np.int32).reshape(
                    -1, DIMENSIONS + 1
                )
        for start, totals in sums.items():
            means = totals[:, :-1] / np.maximum(totals[:, -1:], 1) / _FIXED_POINT_SCALE
            yield pa.record_batch(
                {"first": [start], "means": [means.astype(np.float32).tobytes()]}
            )

    num_tasks = min(
        num_shards,
        max(
            spark.sparkContext.defaultParallelism,
            math.ceil(num_shards / _SHARDS_PER_TASK),
        ),
    )
    partitioned_df = df.repartitionById(
        num_tasks, (col("lesson") % num_tasks).cast("int")
    ).sortWithinPartitions("lesson", "draw")
    deltas_df = map_batches(
        partitioned_df.select("lesson", "codes"),
        train_shards,
        "first bigint, totals binary",
    )
    rows_per_result = _SLICES_PER_RESULT * _ROWS_PER_SLICE
    num_results = math.ceil(len(network.parameters) / rows_per_result)
    shuffled_df = deltas_df.repartitionById(
        num_results, expr(f"int(first DIV {rows_per_result})")
    )
    # Arrow batches are streamed as they arrive; rows would be buffered and copied many times for pickling.
    updates = map_batches(
        shuffled_df, average_deltas, "first bigint, means binary"
    ).toArrow()
    for start, means in zip(updates["first"].to_pylist(), updates["means"]):
        update = np.frombuffer(means.as_py(), np.float32).reshape(-1, DIMENSIONS)
        network.parameters[start : start + _ROWS_PER_SLICE] += update
    base_model.destroy()


def _iter_slices(rows: np.ndarray) -> Iterator[slice]:
    return (
        slice(start, start + _ROWS_PER_SLICE)
        for start in range(0, len(rows), _ROWS_PER_SLICE)
    )


def _concat_code_blocks(encoded_texts: Iterable[bytes]) -> Iterator[np.ndarray]:
    """Concatenate the codes of whole texts into blocks whose boundaries depend only on the text sizes."""
    block = bytearray()
    for codes in encoded_texts:
        block += codes
        if len(block) >= _CODE_BYTES_PER_SHUFFLE:
            yield np.frombuffer(block, np.int32)
            block = bytearray()
    if block:
        yield np.frombuffer(block, np.int32)
