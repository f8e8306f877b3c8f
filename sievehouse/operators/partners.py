"""Find unchanged records whose rule result depends on a record that changed.

A cross-record rule compares one record's *lookup value* with the *match keys* of other records: a foreign
key with ids, or a code with codes. A result can change only where a match key was added or removed,
so those few keys are joined back to the table instead of rechecking all of it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from sievehouse.frames import union_all
from sievehouse.functions.sql import named
from sievehouse.operators.joins import join_lookup
from sievehouse.scratch import broadcast_if_small, checkpoint_with_metrics
from sievehouse.specs import DELETED, KEY, STAGED_RUN

MATCH_KEY = "_offer"


def get_changed_match_keys(
    history_df: DataFrame, match_key_expr: str, after_run: int
) -> DataFrame:
    """Return the old and new values of every change to ``match_key_expr`` staged after ``after_run``.

    ``history_df`` holds the successive staged rows of the changed records, at most one per record and
    run. A deleted record has no match key. An update that keeps the key produces no output, however
    many records share that key.
    """
    previous_value = f"lag(new) OVER (PARTITION BY {KEY} ORDER BY {STAGED_RUN})"
    return (
        history_df.select(
            KEY, STAGED_RUN, *named(new=f"IF({DELETED}, NULL, {match_key_expr})")
        )
        .select(STAGED_RUN, "new", *named(old=previous_value))
        .filter(f"{STAGED_RUN} > {after_run} AND NOT old <=> new")
        .selectExpr(f"explode(array_compact(array(old, new))) AS {MATCH_KEY}")
    )


def find_affected_records(
    staged_df: DataFrame, changes: Sequence[tuple[str, DataFrame]]
) -> DataFrame | None:
    """Return the keys of staged records that look up a changed match key, or None if no match key changed.

    The result may contain duplicates. ``changes`` pairs each lookup expression with a DataFrame of
    changed match keys. All pairs share one narrow scan. Values are joined by hash, so a collision
    can cause an unnecessary check but never a missed one.
    """
    hashed_dfs = [
        keys_df.selectExpr(f"xxhash64({i}, {MATCH_KEY}) AS _hash")
        for i, (_, keys_df) in enumerate(changes)
    ]
    changed_hashes = (
        checkpoint_with_metrics(union_all(hashed_dfs).distinct()) if changes else None
    )
    if changed_hashes is None or not changed_hashes.count:
        return None
    hash_exprs = ", ".join(
        f"IF({lookup} <> '', xxhash64({i}, {lookup}), NULL)"
        for i, (lookup, _) in enumerate(changes)
    )
    lookups_df = staged_df.selectExpr(
        KEY, f"explode(array({hash_exprs})) AS _hash"
    ).filter("_hash IS NOT NULL")
    return join_lookup(
        lookups_df,
        broadcast_if_small(changed_hashes.rows, changed_hashes.count),
        ["_hash"],
        "inner",
    ).select(KEY)
