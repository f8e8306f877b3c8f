"""Jobs that run the user-maintained rule catalog and return its results or exception ledger."""

from __future__ import annotations

import math
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from sievehouse.crm import allocations, contacts, donations, sponsorships
from sievehouse.operators import checks, reports
from sievehouse.operators.rules import get_rule_by_name, select_rules
from sievehouse.operators.sampling import sample_current
from sievehouse.plans.checking import (
    BATCH_ROWS,
    Checker,
    read_all_exceptions,
    register_rules,
    read_result_history,
)
from sievehouse.plans.staging import Staging
from sievehouse.queries.inputs import (
    AUGUST,
    JULY,
    MONTHLY_CUTOFFS,
    CrmTableFolder,
    create_replay_run,
)
from sievehouse.session import run_in_parallel
from sievehouse.sources.catalog import CUSTOM_SQL
from sievehouse.sources.warehouse import Warehouse
from sievehouse.specs import KEY

SAMPLE_ROWS = 100_000
_LEAST_BATCHES = 8
_RUN_NO = "CAST(run_id AS INT) AS run_no"
_ENTRY = (
    "rule_id",
    KEY,
    "first_detected_at",
    "last_detected_at",
    "exception_value",
    "etl_run_id",
    "resolution_status",
    "resolved_at",
)


def run_catalog_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every built-in rule against all current rows. Invalid rules are reported as errors."""
    tables = CrmTableFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    tables.scan_fully(warehouse, tables.rules())
    return read_result_history(warehouse).select(
        "rule_id",
        "object_name",
        "check_name",
        "severity",
        "rows_checked",
        "failed_count",
        "etl_run_id",
        "pass_percentage",
        "check_status",
    )


def run_catalog_incremental(
    spark: SparkSession,
    data_dir: str,
    object_name: str | None = None,
    rule_id: int | None = None,
) -> DataFrame:
    """Return the results of three monthly incremental runs and a fourth run with no new data."""
    tables = CrmTableFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    rules = select_rules(tables.rules(), object_name, rule_id)
    tables.check_incrementally(warehouse, rules, *MONTHLY_CUTOFFS, None)
    return read_result_history(warehouse).selectExpr(
        _RUN_NO,
        "rule_id",
        "rows_checked",
        "coalesce(failed_count, 0) AS failed_count",
        "cursor_at",
        "check_status",
        "rule_state",
    )


def run_custom_sql_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records flagged by custom SQL rules. A failing query does not affect the others."""
    tables = CrmTableFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    tables.scan_fully(warehouse, tables.rules(types=[CUSTOM_SQL]))
    return read_all_exceptions(warehouse).select(
        "rule_id", KEY, "exception_value", "exception_details", "etl_run_id"
    )


def sampled_rule_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rule pass rates on a sample of each object, as a cheap preview of a full run."""
    tables = CrmTableFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    rules = tables.rules(*tables.objects)
    run = warehouse.new_run(AUGUST)

    def check_sample(name: str) -> None:
        runner = Checker(
            warehouse, name, [r for r in rules[name] if not r.is_broken], tables
        )
        runner.try_on_sample(
            sample_current(tables.raw(name), SAMPLE_ROWS), tables.current(name), run
        )

    run_in_parallel(spark, check_sample, rules)
    return read_result_history(warehouse).select(
        "rule_id",
        "rows_checked",
        "sample_is_partial",
        "failed_count",
        "pass_percentage",
    )


def drain_rule_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each sponsorship unit exactly once, in bounded batches, oldest first."""
    tables = CrmTableFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    name = sponsorships.UNIT_OBJECT
    staging = Staging(warehouse, name)
    staged_count = staging.rebuild(
        tables.raw(name), warehouse.new_run(AUGUST)
    ).staged_rows
    batch_size = min(BATCH_ROWS, max(1, math.ceil(staged_count / _LEAST_BATCHES)))
    Checker(warehouse, name, tables.rules(name)[name]).drain(
        staging.read(), batch_size, AUGUST
    )
    return read_result_history(warehouse).select(
        "rule_id",
        "batch_no",
        "rows_checked",
        "failed_count",
        "cursor_at",
        "rows_behind",
        "rule_state",
    )


def ledger_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track contact and donation violations from detection to resolution over three incremental runs."""
    tables = CrmTableFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    rules = tables.rules(contacts.OBJECT, donations.OBJECT)
    tables.check_incrementally(warehouse, rules, *MONTHLY_CUTOFFS)
    return read_all_exceptions(warehouse).select(*_ENTRY)


def ledger_full_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allocation ledger after three full scans, which also resolve entries for removed records."""
    tables = CrmTableFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    name = allocations.OBJECT
    runner = Checker(warehouse, name, tables.rules(name)[name])
    for cutoff in MONTHLY_CUTOFFS:
        runner.full_scan(
            tables.current(name, cutoff), create_replay_run(warehouse, cutoff)
        )
    return runner.exceptions().select(*_ENTRY)


def rule_change_rescan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the effect of relaxing the email rule: it is flagged for review and rescanned only after a reset."""
    tables = CrmTableFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    name = contacts.OBJECT
    (strict_rule,) = register_rules(
        warehouse, [get_rule_by_name(contacts.RULES, "CON-005")]
    )
    Checker(warehouse, name, [strict_rule]).incremental(
        tables.current(name, JULY), warehouse.new_run()
    )

    runner = Checker(
        warehouse,
        name,
        [replace(strict_rule, check=checks.any_required("email", "phone"))],
    )
    runner.incremental(tables.current(name), warehouse.new_run())
    runner.reset(strict_rule.rule_id)
    runner.incremental(tables.current(name), warehouse.new_run())
    return reports.build_rule_timeline(
        read_result_history(warehouse), runner.exceptions()
    ).selectExpr(
        _RUN_NO,
        "rows_checked",
        "failed_count",
        "opened",
        "resolved",
        "open_exceptions",
        "review_pending",
    )
