"""Resolve parent-child hierarchies of any depth, including wide trees, long chains and cycles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from sievehouse.frames import union_all
from sievehouse.functions.sql import to_columns, first_match, literal, named
from sievehouse.operators.joins import join_lookup
from sievehouse.scratch import written
from sievehouse.specs import KEY

ROOTED = "ROOTED"
ORPHANED = "ORPHANED"
IN_CYCLE = "IN_CYCLE"
BELOW_CYCLE = "BELOW_CYCLE"

_IS_UNRESOLVED = "hierarchy_state IS NULL"
_TRAVERSAL_COLUMNS = ("hierarchy_state", "top_id", "depth", "next_id", "least_id")


def resolve_hierarchy(records: DataFrame, parent_key: str, **amounts: str) -> DataFrame:
    """Find each record's top-level ancestor and roll up amounts over its subtree.

    ``parent_key`` evaluates to the parent's key, or null for a root. Returns ``hierarchy_state``,
    ``top_id`` and ``depth``, plus one column per entry in ``amounts`` with its sum over the record
    and all its descendants. All members of a cycle get the same totals.

    Uses pointer jumping: each iteration doubles the distance covered, so a chain of a million links
    takes twenty iterations. In the same iteration, each record adds its partial sums to the ancestor
    it points to. A resolved record that no other record points to is removed from the working set.
    """
    amount_exprs = {
        name: f"CAST(coalesce({amount}, 0) AS DECIMAL(36, 2))"
        for name, amount in amounts.items()
    }
    initial = records.select(
        KEY,
        *named(
            hierarchy_state=first_match({ROOTED: f"{parent_key} IS NULL"}),
            top_id=KEY,
            depth="CAST(0 AS BIGINT)",
            next_id=parent_key,
            least_id=KEY,
            **amount_exprs,
        ),
    )
    working_set = written(
        initial.withColumns(to_columns(**{f"own_{n}": n for n in amounts}))
    ).rows
    output_columns = [
        KEY,
        "hierarchy_state",
        "top_id",
        "CAST(depth AS INT) AS depth",
        *amounts,
    ]
    resolved_dfs, prev_target_count = [], None
    while True:
        step = written(
            _jump_pointers(working_set, list(amounts)),
            walking=f"count_if({_IS_UNRESOLVED})",
            progress="count_if(progressed)",
            targets=f"count_if({_IS_UNRESOLVED} AND targeted)",
        )
        metrics = step.measures
        # Once no record resolves or finds a smaller key and the target set has stopped shrinking,
        # all remaining paths end in cycles and the targets are exactly the cycle members.
        only_cycles_remain = (
            not metrics["progress"] and metrics["targets"] == prev_target_count
        )
        if only_cycles_remain or not metrics["walking"]:
            break
        resolved_dfs.append(step.rows.filter(f"NOT ({_IS_UNRESOLVED} OR targeted)"))
        working_set = step.rows.filter(f"{_IS_UNRESOLVED} OR targeted")
        prev_target_count = metrics["targets"]
    resolved_dfs.append(step.rows.filter(f"NOT {_IS_UNRESOLVED}"))
    if metrics["walking"]:
        resolved_dfs.append(
            _resolve_cycles(step.rows.filter(_IS_UNRESOLVED), list(amounts))
        )
    return union_all(rows.selectExpr(*output_columns) for rows in resolved_dfs)


def _jump_pointers(working_set: DataFrame, amounts: Sequence[str]) -> DataFrame:
    """Extend each unresolved record's path with the path of the ancestor it points to."""
    sum_columns = [*amounts, *(f"own_{name}" for name in amounts)]
    unresolved = working_set.filter(_IS_UNRESOLVED)
    ancestors = working_set.select(
        *named(next_id=KEY, ahead=f"struct({', '.join(_TRAVERSAL_COLUMNS)})")
    )
    state = f"IF(ahead IS NULL, {literal(ORPHANED)}, ahead.hierarchy_state)"
    advanced = join_lookup(unresolved, ancestors, ["next_id"]).select(
        KEY,
        *named(
            hierarchy_state=state,
            top_id="coalesce(ahead.top_id, top_id)",
            depth="depth + coalesce(ahead.depth + 1, 0)",
            next_id="ahead.next_id",
            least_id="least(least_id, ahead.least_id)",
            progressed=f"{state} IS NOT NULL OR ahead.least_id < least_id",
        ),
        *sum_columns,
    )
    resolved = working_set.filter(f"NOT {_IS_UNRESOLVED}").select(
        KEY, *_TRAVERSAL_COLUMNS, *named(progressed="false"), *sum_columns
    )
    # Sums inside a cycle can overflow, hence the try_ functions. They are recomputed at the end.
    descendant_sums = unresolved.groupBy(*named(**{KEY: "next_id"})).agg(
        *named(
            pointers="count(*)",
            **{f"credit_{name}": f"try_sum({name})" for name in amounts},
        )
    )
    updated_sums = {
        name: f"try_cast(try_add({name}, coalesce(credit_{name}, 0)) AS DECIMAL(36, 2))"
        for name in amounts
    }
    return (
        advanced.unionByName(resolved)
        .join(descendant_sums, KEY, "left")
        .withColumns(to_columns(targeted="pointers IS NOT NULL", **updated_sums))
        .select(KEY, *_TRAVERSAL_COLUMNS, "progressed", "targeted", *sum_columns)
    )


def _resolve_cycles(unresolved: DataFrame, amounts: Sequence[str]) -> DataFrame:
    """Label records in or below a cycle, and give members the totals of the cycle and its descendants."""
    labeled = unresolved.withColumns(
        to_columns(
            hierarchy_state=first_match({IN_CYCLE: "targeted"}, otherwise=BELOW_CYCLE),
            top_id="CAST(NULL AS STRING)",
            depth="CAST(NULL AS BIGINT)",
        )
    )
    if not amounts:
        return labeled
    # A cycle is identified by its smallest key, and every unresolved record now points to a cycle member.
    members = labeled.filter("targeted").withColumnRenamed("least_id", "cycle_id")
    with_cycle_id = join_lookup(
        unresolved, members.selectExpr(f"{KEY} AS next_id", "cycle_id"), ["next_id"]
    )
    totals = with_cycle_id.groupBy("cycle_id").agg(
        *named(**{name: f"CAST(sum(own_{name}) AS DECIMAL(36, 2))" for name in amounts})
    )
    members = join_lookup(members.drop(*amounts), totals, ["cycle_id"])
    return members.unionByName(labeled.filter("NOT targeted"), allowMissingColumns=True)
