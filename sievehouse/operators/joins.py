"""Join helpers that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, greatest

from sievehouse.functions.sql import named
from sievehouse.scratch import BROADCAST_KEYS, CountedFrame, checkpoint_with_metrics
from sievehouse.specs import KEY

STORED = "_stored"


def join_lookup(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join rows to a lookup ``table`` that has at most one row per join key ``on``.

    Adaptive query execution splits a hot key across tasks and replicates the matching lookup row,
    but only if both sides come directly from a shuffle. A lookup table usually comes from an
    aggregation on the same key instead, so its key is wrapped in a no-op expression to force a shuffle.
    """
    return rows.join(
        table.withColumns({name: greatest(name, name) for name in on}), list(on), how
    )


def prefilter_by_batch(
    table: DataFrame, value: str, batch: DataFrame, batch_value: str
) -> DataFrame:
    """Return a superset of the ``table`` rows whose ``value`` matches ``batch_value`` in some batch row.

    A small batch is broadcast to filter a large table during the scan, which minimizes the shuffle.
    Only hashes are broadcast, so the size per value is fixed.
    """
    hashes = checkpoint_with_metrics(
        batch.select(*named(_wanted=f"xxhash64({batch_value})")).distinct()
    )
    if hashes.count > BROADCAST_KEYS:
        return table
    return table.join(
        broadcast(hashes.rows), expr(f"_wanted = xxhash64({value})"), "left_semi"
    )


def with_stored_values(
    changes: CountedFrame, stored: DataFrame, **columns: str
) -> DataFrame:
    """Add a ``_stored`` flag and ``columns`` from the matching stored row to each changed record.

    The keys of a small change set are broadcast to avoid shuffling the stored table.
    """
    matched = stored.join(changes.keys(), KEY, "left_semi")
    return changes.rows.join(
        matched.select(KEY, *named(**{STORED: "true"}, **columns)), KEY, "left"
    )
