"""Column expressions, temporary column names and id sampling shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    transform,
    xxhash64,
)


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string and invalid UTF-8 by U+FFFD."""
    return coalesce(make_valid_utf8("text"), lit("")).alias("text")


def unique_column_names(df: DataFrame, *names: str) -> list[str]:
    """Return temporary column names that do not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    prefix = "_"
    while any(prefix + name in existing_names for name in names):
        prefix += "_"
    return [prefix + name for name in names]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often the body or its lambdas reference it."""
    return transform(array(value), lambda bound: body(bound))[0]


def assign_fold(num_folds: int) -> Column:
    """Return a fold index in ``[0, num_folds)`` determined by ``doc_id`` alone, or null if the id is null."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds


def sample_ids_by_hash(
    ids_df: DataFrame, row_count: int, sample_size: int
) -> DataFrame:
    """Return the ``sample_size`` rows, out of ``row_count``, with the lowest ``doc_id`` hashes.

    A hash threshold first filters the input to about twice the sample size, which bounds the sort in each task.
    """
    id_hash = xxhash64("doc_id")
    threshold = (
        min(2**64 * (2 * sample_size + 100) // max(row_count, 1), 2**64 - 1) - 2**63
    )
    return (
        ids_df.filter(id_hash <= threshold)
        .orderBy(id_hash, "doc_id")
        .limit(sample_size)
    )
