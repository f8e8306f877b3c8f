"""Uniform sampling with an exact sample size, regardless of the table's storage order."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, rand

from sievehouse.operators.latest import current, key_expr
from sievehouse.specs import DEFAULT_SPEC, TableSpec

_HASH_RANGE = 2**62


@dataclass(frozen=True)
class Sample:
    """Sampled rows. ``is_partial`` is true if any input rows were excluded."""

    rows: DataFrame
    is_partial: bool


def sample_rows(df: DataFrame, size: int, total_rows: int, seed: int = 0) -> Sample:
    """Sample ``size`` rows, prefiltering at random so that only slightly more than that are sorted."""
    if total_rows <= size:
        return Sample(df, False)
    # Oversample by ten standard deviations so that, in practice, the prefilter never leaves too few rows.
    fraction = (size + 10 * math.sqrt(size) + 100) / total_rows
    oversampled_df = df.withColumn("_lot", rand(seed)).filter(col("_lot") < fraction)
    return Sample(oversampled_df.orderBy("_lot").limit(size).drop("_lot"), True)


def sample_current(raw: DataFrame, size: int, spec: TableSpec = DEFAULT_SPEC) -> Sample:
    """Sample ``size`` current rows from a raw history table without staging the whole table.

    Selects the keys with the lowest hashes. All versions of a key have the same hash, so rows can be
    filtered before any shuffle. The hash threshold grows until the first key outside the sample is found.
    """
    raw_count = raw.count()
    key_hash = f"pmod(xxhash64({key_expr(raw, spec)}), {_HASH_RANGE})"
    threshold = (
        _HASH_RANGE if raw_count <= size else _HASH_RANGE * size // raw_count + 1
    )
    while threshold < _HASH_RANGE:
        threshold = min(4 * threshold, _HASH_RANGE)
        hashes = current(raw.filter(f"{key_hash} < {threshold}"), spec).selectExpr(
            f"{key_hash} AS lot"
        )
        key_count, cutoff = (
            hashes.orderBy("lot")
            .limit(size + 1)
            .selectExpr("count(*)", "max(lot)")
            .first()
        )
        if key_count > size:
            return Sample(current(raw.filter(f"{key_hash} < {cutoff}"), spec), True)
    return Sample(current(raw, spec), False)
