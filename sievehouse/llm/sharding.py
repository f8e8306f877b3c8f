"""Stratified sharding that preserves the corpus's source mixture, using only built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, floor, lit, shiftrightunsigned, xxhash64

from sievehouse.llm.columns import unique_column_names
from sievehouse.llm.ordering import (
    BucketedOrder,
    bucket_count,
    random_order_within_source,
)


def assign_shards(docs: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` and ``slot`` (the row's position in its shard), both zero-based and contiguous.

    Each source is randomly ordered, and the row with rank r out of n gets the fraction (r + u) / n.
    The jitter u is drawn from [0, 1) once per source so that small sources do not cluster in the
    middle. Sorting by fraction interleaves the sources proportionally, and that order is split into
    shards whose row counts differ by at most one. Any contiguous range of a shard therefore matches
    the source mixture.

    Ties are broken by source, nulls first, and null is treated as its own source. Duplicate rows each
    get their own slot. With fewer rows than shards, some shards are empty. The result depends on the
    rows and the seed, not on input partitioning or order.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    tiebreak_col, rank_col, size_col, position_col, total_col = unique_column_names(
        docs, "tie", "rank", "size", "position", "total"
    )
    num_buckets = bucket_count(docs.count())
    unit_weight = lit(1)

    # Bucket sizes for both orderings need only ids and sources, so the text column is read just once.
    ids = docs.select("doc_id", "source")
    id_order = random_order_within_source(seed, num_buckets)
    source_offsets = id_order.offsets(ids, unit_weight)
    jitter = shiftrightunsigned(xxhash64(lit(seed), "source"), 32) / 2**32
    fraction = (col(rank_col) + jitter) / col(size_col)
    interleaved_order = BucketedOrder(
        lit(0), floor(fraction * num_buckets), num_buckets, [fraction, col("source")]
    )
    offsets = interleaved_order.offsets(
        id_order.accumulate(ids, unit_weight, source_offsets, rank_col, size_col),
        unit_weight,
    )

    doc_order = random_order_within_source(seed, num_buckets, ties=[col(tiebreak_col)])
    ranked = doc_order.accumulate(
        docs.withColumn(tiebreak_col, xxhash64("text")),
        unit_weight,
        source_offsets,
        rank_col,
        size_col,
    )
    return (
        interleaved_order.accumulate(
            ranked, unit_weight, offsets, position_col, total_col
        )
        .withColumn(
            "shard", expr(f"CAST({position_col} * {num_shards} DIV {total_col} AS INT)")
        )
        .withColumn(
            "slot",
            expr(
                f"{position_col} - (shard * {total_col} + {num_shards - 1}) DIV {num_shards}"
            ),
        )
        .drop(tiebreak_col, rank_col, size_col, position_col, total_col)
    )


def write_shards(sharded_docs: DataFrame, output_dir: str) -> None:
    """Write Parquet to a new directory, partitioned by ``shard``. Reading files in name order gives slot order."""
    sharded_docs.orderBy("shard", "slot").write.partitionBy("shard").parquet(output_dir)
