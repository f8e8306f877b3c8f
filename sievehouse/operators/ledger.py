"""Exception ledger lifecycle: an entry is opened on failure, updated while it keeps failing, then resolved.

A resolved entry is never reopened. A recurrence creates a new entry, so the ledger keeps the full history.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame

from sievehouse.functions.sql import (
    all_of,
    is_in,
    any_of,
    first_match,
    literal,
    named,
    is_not_true,
)
from sievehouse.operators.joins import STORED
from sievehouse.operators.ranking import top_k_per_group
from sievehouse.operators.rules import FAILURE_SCHEMA, EvaluationResult
from sievehouse.scratch import broadcast_if_small
from sievehouse.specs import KEY, VERSION, Run

OPEN, RESOLVED = "Open", "Resolved"
IS_OPEN = f"resolution_status = {literal(OPEN)}"

# Resolution for entries whose rule reads a column that was dropped from the source.
COLUMN_DROPPED = "COLUMN_DROPPED"

ENTRY_KEY = ("rule_id", KEY, "first_run")
ENTRY_SCHEMA = f"""
    {FAILURE_SCHEMA}, first_run bigint, first_detected_at timestamp, last_detected_at timestamp,
    resolution_status string, resolved_run bigint, resolved_at timestamp, resolved_by string,
    resolution string
"""

_RULE_RECORD_KEY = ["rule_id", KEY]
_FINDING_COLUMNS = (
    "object_name",
    "check_name",
    "severity",
    "exception_value",
    "exception_details",
    "etl_run_id",
)


def limit_failures_per_rule(failures_df: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` failures of each rule by record key, numbered in ``exception_rank``."""
    return top_k_per_group(failures_df, ["rule_id"], [KEY], limit, "exception_rank")


def is_open_at(as_of: datetime) -> str:
    """Return a SQL predicate for entries that were detected but not yet resolved at ``as_of``."""
    return all_of(
        f"first_detected_at <= {literal(as_of)}",
        is_not_true(f"resolved_at <= {literal(as_of)}"),
    )


def get_rechecked_entries(
    open_entries_df: DataFrame,
    evaluation: EvaluationResult,
    scopes: Mapping[int, str] | None,
    staged_df: DataFrame,
) -> DataFrame:
    """Return the open entries that a run re-evaluated.

    A full scan covers all entries of the completed rules, including those whose records no longer
    exist. A scoped run covers the records it checked. A query rule that ran also covers its entries
    for ids that are not staged, because no scope would ever include them.
    """
    if scopes is None:
        return open_entries_df.filter(
            is_in("rule_id", (rule.rule_id for rule in evaluation.completed))
        )
    rule_ids_by_scope = defaultdict(list)
    for rule in evaluation.completed:
        rule_ids_by_scope[scopes[rule.rule_id]].append(rule.rule_id)
    in_scope = any_of(
        *(
            all_of(is_in("rule_id", ids), scope)
            for scope, ids in rule_ids_by_scope.items()
        )
    )
    checked_df = broadcast_if_small(evaluation.checked.rows, evaluation.checked.count)
    entries_df = open_entries_df.join(checked_df, KEY).filter(in_scope).drop(VERSION)
    if query_rule_ids := [
        r.rule.rule_id for r in evaluation.results if r.rule.is_query and r.rows_checked
    ]:
        known_keys_df = staged_df.select(KEY).union(evaluation.checked.rows.select(KEY))
        entries_df = entries_df.unionByName(
            open_entries_df.filter(is_in("rule_id", query_rule_ids)).join(
                known_keys_df, KEY, "left_anti"
            )
        )
    return entries_df


def reconcile(
    entries_df: DataFrame, failures_df: DataFrame, run: Run, resolved_by: str
) -> DataFrame:
    """Return the entries that a run opens, updates or resolves; ``_stored`` flags the latter two.

    ``entries_df`` holds the rechecked open entries. ``failures_df`` must include every failure that
    the run found for them.
    """
    old_df = entries_df.select(*_RULE_RECORD_KEY, *named(old="struct(*)"))
    new_df = failures_df.select(
        *_RULE_RECORD_KEY, *named(new=f"struct({', '.join(_FINDING_COLUMNS)})")
    )
    now = literal(run.at)
    run_id = f"CAST({run.id} AS BIGINT)"
    return old_df.join(new_df, _RULE_RECORD_KEY, "full").select(
        *_RULE_RECORD_KEY,
        *named(
            **{
                name: f"IF(new IS NULL, old.{name}, new.{name})"
                for name in _FINDING_COLUMNS
            },
            first_run=f"coalesce(old.first_run, {run_id})",
            first_detected_at=f"coalesce(old.first_detected_at, {now})",
            last_detected_at=f"IF(new IS NULL, old.last_detected_at, {now})",
            resolution_status=first_match({RESOLVED: "new IS NULL"}, otherwise=OPEN),
            resolved_run=f"IF(new IS NULL, {run_id}, NULL)",
            resolved_at=f"IF(new IS NULL, {now}, NULL)",
            resolved_by=f"IF(new IS NULL, {literal(resolved_by)}, NULL)",
            resolution="IF(new IS NULL, old.resolution, NULL)",
            **{STORED: "old IS NOT NULL"},
        ),
    )
