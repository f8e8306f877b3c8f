"""Collapse each record's versions into validity periods with unchanged values (SCD Type 2)."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from sievehouse.functions.sql import to_columns, literal, named, quoted
from sievehouse.operators.latest import (
    is_deleted,
    with_key_and_version,
    aggregate_by_key,
    recency_order,
)
from sievehouse.scratch import checkpoint_with_metrics, observe_metrics, written
from sievehouse.specs import DEFAULT_SPEC, KEY, VERSION, TableSpec, business_columns

ROWS_PER_TASK = 1_000_000

# In epoch microseconds, like versions. The end is exclusive, and null for the current period.
VALID_FROM, VALID_TO = "_valid_from", "_valid_to"


def get_tracked_columns(raw_df: DataFrame, spec: TableSpec = DEFAULT_SPEC) -> list[str]:
    """Return the columns tracked for changes: all but the id, deletion flag, audit timestamps and lineage."""
    metadata_columns = {
        name.lower()
        for name in (spec.id_column, spec.deleted_column, *spec.version_columns)
    }
    return [
        name
        for name in business_columns(raw_df.columns)
        if name.lower() not in metadata_columns
    ]


def periods(
    raw_df: DataFrame,
    spec: TableSpec = DEFAULT_SPEC,
    rows_per_task: int = ROWS_PER_TASK,
) -> tuple[DataFrame, dict[str, int]]:
    """Return one row per record and period, plus counts of rows dropped ``without_id`` or ``without_version``.

    Each version is deduplicated to its latest row. A new period starts when the deletion flag or any
    tracked column differs from the previous version, using null-safe equality. Each period has
    ``is_deleted``, its number of ``versions``, the ``changed_columns`` and the tracked values.

    A hot key with more than ``rows_per_task`` rows is range-partitioned by version, and only the periods
    at partition boundaries are merged afterwards. All other keys need a single shuffle.
    """
    keyed_df = with_key_and_version(raw_df, spec)
    columns = get_tracked_columns(raw_df, spec)
    key_counts_df, dropped_counts = observe_metrics(
        aggregate_by_key(keyed_df, size="count(*)", dated=f"count({VERSION})"),
        without_id=f"coalesce(sum(IF({KEY} IS NULL, size, 0)), 0)",
        without_version=f"coalesce(sum(IF({KEY} IS NULL, 0, size - dated)), 0)",
    )
    hot_keys = checkpoint_with_metrics(
        key_counts_df.filter(f"{KEY} IS NOT NULL AND dated > {rows_per_task}"),
        dated="sum(dated)",
    )

    state_expr = f"struct({', '.join([f'({is_deleted(raw_df, spec)}) IS TRUE AS is_deleted', *map(quoted, columns)])})"
    keyed_df = keyed_df.filter(f"{KEY} IS NOT NULL AND {VERSION} IS NOT NULL").select(
        KEY,
        *named(
            **{VALID_FROM: VERSION},
            age=f"struct({', '.join(recency_order(raw_df, spec))})",
            state=state_expr,
        ),
    )
    if not hot_keys.count:
        periods_df = _build_periods_within_groups(
            keyed_df, f"xxhash64({KEY}), {KEY}", columns
        )
    else:
        unskewed_df = _build_periods_within_groups(
            keyed_df.join(hot_keys.keys(), KEY, "left_anti"),
            f"xxhash64({KEY}), {KEY}",
            columns,
        )
        num_ranges = math.ceil(hot_keys.measures["dated"] / rows_per_task)
        periods_df = unskewed_df.unionByName(
            _build_periods_across_ranges(
                keyed_df.join(hot_keys.keys(), KEY, "left_semi"), num_ranges, columns
            ),
            True,
        )
    return (
        periods_df.select(
            KEY, VALID_FROM, VALID_TO, "versions", "changed_columns", "state.*"
        ),
        dropped_counts.get,
    )


def is_valid_at(as_of: int) -> str:
    """Return a SQL predicate for non-deleted periods that contain ``as_of``, given in epoch microseconds."""
    return f"NOT is_deleted AND {VALID_FROM} <= {as_of} AND ({VALID_TO} IS NULL OR {VALID_TO} > {as_of})"


def _build_periods_within_groups(
    df: DataFrame, partition_by: str, columns: Sequence[str]
) -> DataFrame:
    """Build the periods of each window partition, flagging its first in ``is_first``. All windows share one sort."""
    window = f"PARTITION BY {partition_by} ORDER BY {VALID_FROM}, age"
    unbounded_window = (
        f"{window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    version_columns = to_columns(
        before=f"lag(state) OVER ({window})",
        place=f"row_number() OVER ({window})",
        size=f"count(*) OVER ({unbounded_window})",
    )
    period_columns = to_columns(
        **{VALID_TO: f"lead({VALID_FROM}) OVER ({window})"},
        versions=f"coalesce(lead(place) OVER ({window}), size + 1) - place",
    )
    return (
        df.withColumns(to_columns(following=f"lead({VALID_FROM}) OVER ({window})"))
        .filter(f"NOT following <=> {VALID_FROM}")
        .withColumns(version_columns)
        .filter("NOT before <=> state")
        .withColumns(
            to_columns(
                changed_columns=_changed_columns_expr(columns),
                is_first="before IS NULL",
            )
        )
        .withColumns(period_columns)
        .drop("age", "following", "before", "place", "size")
    )


def _build_periods_across_ranges(
    df: DataFrame, num_ranges: int, columns: Sequence[str]
) -> DataFrame:
    # Range partitioning cannot split duplicates of a version, so deduplicate them on the map side first.
    row_number = to_columns(
        place=f"row_number() OVER (PARTITION BY {KEY}, {VALID_FROM} ORDER BY age DESC)"
    )
    versions_df = df.withColumns(row_number).filter("place = 1").drop("place")
    partitioned_df = versions_df.repartitionByRange(
        num_ranges, KEY, VALID_FROM
    ).withColumns(to_columns(part="spark_partition_id()"))
    partial_periods_df = written(
        _build_periods_within_groups(
            written(partitioned_df).rows, f"{KEY}, part", columns
        ).drop("part")
    ).rows

    is_boundary = f"(is_first OR {VALID_TO} IS NULL)"
    window = f"OVER (PARTITION BY {KEY} ORDER BY {VALID_FROM})"
    neighbour_columns = to_columns(
        before=f"lag(state) {window}",
        end=f"coalesce({VALID_TO}, lead({VALID_FROM}) {window})",
    )
    merged_df = (
        partial_periods_df.filter(is_boundary)
        .withColumns(neighbour_columns)
        .withColumns(
            to_columns(period=f"count_if(NOT (is_first AND before <=> state)) {window}")
        )
        .groupBy(KEY, "period")
        .agg(
            *named(
                **{
                    VALID_FROM: f"min({VALID_FROM})",
                    VALID_TO: f"max_by(`end`, {VALID_FROM})",
                },
                versions="sum(versions)",
                changed_columns=f"min_by(IF(is_first, {_changed_columns_expr(columns)}, changed_columns), {VALID_FROM})",
                state="any_value(state)",
            )
        )
    )
    return partial_periods_df.filter(f"NOT {is_boundary}").unionByName(
        merged_df.drop("period"), True
    )


def _changed_columns_expr(columns: Sequence[str]) -> str:
    name_exprs = (
        f"IF(before.{quoted(name)} <=> state.{quoted(name)}, NULL, {literal(name)})"
        for name in sorted(columns)
    )
    return f"IF(before IS NULL, NULL, nullif(concat_ws({', '.join([literal('; '), *name_exprs])}), ''))"
