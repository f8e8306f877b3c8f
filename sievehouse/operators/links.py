"""Referential integrity checks. A foreign key (link) matches every parent row with an equal id, both trimmed."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from sievehouse.frames import union_all
from sievehouse.functions.sql import (
    is_in,
    to_columns,
    first_match,
    literal,
    named,
    quoted,
)
from sievehouse.functions.text import present
from sievehouse.operators.joins import join_lookup
from sievehouse.operators.latest import is_deleted
from sievehouse.scratch import CountedFrame, broadcast_if_small
from sievehouse.specs import DEFAULT_SPEC, KEY, TableSpec

LINK = "_link"
PARENT_DELETED = "_parent_deleted"


def get_parent_ids(parent_df: DataFrame, spec: TableSpec = DEFAULT_SPEC) -> DataFrame:
    """Return the distinct ids of a table, each with a flag for whether any of its rows is a soft delete."""
    return parent_df.groupBy(*named(**{LINK: f"trim({quoted(spec.id_column)})"})).agg(
        *named(**{PARENT_DELETED: f"bool_or({is_deleted(parent_df, spec)})"})
    )


def find_broken_references(
    records_df: DataFrame, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the non-blank foreign keys that reference a missing or deleted parent.

    ``parents`` maps foreign key columns to raw parent tables. All foreign keys are checked in a
    single join, so the records are read once.
    """
    links_df = records_df.unpivot(
        KEY, list(map(quoted, parents)), "link_column", "link_value"
    )
    links_df = links_df.filter(present("link_value")).withColumns(
        to_columns(**{LINK: "trim(link_value)"})
    )
    parent_ids_df = union_all(
        get_parent_ids(parent_df).withColumns(to_columns(link_column=literal(column)))
        for column, parent_df in parents.items()
    )
    problem_expr = first_match(
        {"DELETED_PARENT": PARENT_DELETED}, otherwise="MISSING_PARENT"
    )
    return (
        join_lookup(links_df, parent_ids_df, ["link_column", LINK])
        .filter(f"{PARENT_DELETED} IS NOT FALSE")
        .select(KEY, "link_column", "link_value", *named(problem=problem_expr))
    )


def with_resolutions(
    entries: CountedFrame,
    staged_df: DataFrame,
    parents: Mapping[int, tuple[DataFrame, TableSpec]],
) -> DataFrame:
    """Set the ``resolution`` that applies to each open entry if its reference is no longer broken.

    ``parents`` maps each link rule's id to its parent table and spec; other rules get no resolution.
    A small set of entries is broadcast to filter the scans of the large tables.
    """
    is_link_rule = is_in("rule_id", parents)
    link_expr = "trim(exception_value)"
    link_hashes_df = broadcast_if_small(
        entries.rows.select(*named(_wanted=f"xxhash64({link_expr})")).distinct(),
        entries.count,
    )

    def get_referenced_parent_ids(
        rule_id: int, parent_df: DataFrame, spec: TableSpec
    ) -> DataFrame:
        hashed_df = parent_df.withColumns(
            to_columns(_wanted=f"xxhash64(trim({quoted(spec.id_column)}))")
        )
        ids_df = get_parent_ids(
            hashed_df.join(link_hashes_df, "_wanted", "left_semi"), spec
        )
        return ids_df.withColumns(to_columns(rule_id=f"{rule_id}L"))

    parent_ids_df = union_all(
        get_referenced_parent_ids(rule_id, *parent)
        for rule_id, parent in parents.items()
    )
    linked_df = entries.rows.withColumns(
        to_columns(**{LINK: f"IF({is_link_rule}, {link_expr}, {KEY})"})
    )
    staged_keys_df = staged_df.join(entries.keys(), KEY, "left_semi").select(
        KEY, *named(_is_staged="true")
    )
    reasons = {
        "RECORD_GONE": "_is_staged IS NULL",
        "PARENT_ARRIVED": f"{PARENT_DELETED} IS NOT NULL",
    }
    return (
        join_lookup(linked_df, parent_ids_df, ["rule_id", LINK])
        .join(staged_keys_df, KEY, "left")
        .withColumns(
            to_columns(
                resolution=f"IF({is_link_rule}, {first_match(reasons, 'LINK_CHANGED')}, NULL)"
            )
        )
        .select(*entries.rows.columns)
    )
