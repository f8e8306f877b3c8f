"""Queries that evaluate each object's business rules and return the resulting exceptions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sievehouse.crm import (
    allocations,
    campaigns,
    contacts,
    donations,
    funds,
    sponsorships,
)
from sievehouse.frames import create_local_df, union_all
from sievehouse.operators import reports
from sievehouse.operators.evaluation import failures
from sievehouse.operators.ledger import IS_OPEN
from sievehouse.operators.links import find_broken_references
from sievehouse.operators.rules import Rule
from sievehouse.plans.checking import Checker, register_rules
from sievehouse.plans.staging import Staging
from sievehouse.queries.inputs import AUGUST, JULY, CrmTableFolder
from sievehouse.scratch import checkpoint_with_metrics
from sievehouse.sources.warehouse import Warehouse
from sievehouse.specs import KEY

_EXCEPTION = ("check_name", KEY, "severity", "exception_value")
_COMPARED_CHECKS = ("CAM-005", "CAM-008", "CAM-009", "CAM-011")


def stage_and_check(
    tables: CrmTableFolder, warehouse: Warehouse, rules: Sequence[Rule]
) -> tuple[DataFrame, Checker]:
    """Stage a rule pack's object, register the rules and run a full scan of the staged records."""
    object_name = rules[0].object_name
    run = warehouse.new_run(AUGUST)
    staging = Staging(warehouse, object_name)
    staging.rebuild(tables.raw(object_name), run)
    staged_df = staging.read()
    runner = Checker(warehouse, object_name, register_rules(warehouse, rules), tables)
    runner.full_scan(staged_df, run)
    return staged_df, runner


def _get_open_exceptions(
    spark: SparkSession, data_dir: str, rules: Sequence[Rule]
) -> DataFrame:
    _, runner = stage_and_check(
        CrmTableFolder(spark, data_dir), Warehouse.scratch(spark), rules
    )
    return runner.exceptions().filter(IS_OPEN).select(*_EXCEPTION)


def check_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find campaigns with invalid IDs, dates, amounts, parent references or flags."""
    return _get_open_exceptions(spark, data_dir, campaigns.RULES)


def check_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contacts with missing or invalid identifiers, contact details or guardian details."""
    return _get_open_exceptions(spark, data_dir, contacts.RULES)


def check_fund_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find funds with an invalid identifier, status, code, campaign reference or sales flag."""
    return _get_open_exceptions(spark, data_dir, funds.SETUP_RULES)


def check_fund_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fund balances that are missing, unparseable or still positive in an inactive fund."""
    return _get_open_exceptions(spark, data_dir, funds.BALANCE_RULES)


def check_fund_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find funds with empty, untrimmed or duplicate donation type, frequency or stipulation picklist values."""
    return _get_open_exceptions(spark, data_dir, funds.build_picklist_rules())


def check_recurring_donations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recurring donations with invalid amounts, dates or references."""
    return _get_open_exceptions(spark, data_dir, donations.RULES)


def check_sponsorships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sponsorships with missing or inconsistent status, contact or funding fields."""
    return _get_open_exceptions(spark, data_dir, sponsorships.RULES)


def check_sponsorship_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sponsorship units with invalid amounts or dates, or a missing or deleted parent."""
    return _get_open_exceptions(spark, data_dir, sponsorships.UNIT_RULES)


def check_allowed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return violations of the proposed allowed-value lists for status and currency."""
    tables = CrmTableFolder(spark, data_dir)
    return union_all(
        failures(tables.current(module.OBJECT), module.LIST_RULES, AUGUST).select(
            *_EXCEPTION
        )
        for module in (campaigns, donations)
    )


def donation_schedule_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return violations of the proposed rules for recurring donation schedules and totals."""
    staged_df = CrmTableFolder(spark, data_dir).current(donations.OBJECT)
    return failures(staged_df, donations.SCHEDULE_RULES, AUGUST).select(*_EXCEPTION)


def allocation_link_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find allocation foreign keys that reference a missing or deleted record."""
    tables = CrmTableFolder(spark, data_dir)
    parent_dfs = {
        column: tables.raw(name) for column, name in allocations.LOOKUP_FIELDS.items()
    }
    return find_broken_references(tables.current(allocations.OBJECT), parent_dfs)


def run_parity(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Reconcile the July and August failure counts of four campaign rules.

    Records reported by only one of the two runs are stored for inspection.
    """
    tables = CrmTableFolder(spark, data_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    rules = [rule for rule in campaigns.RULES if rule.check_name in _COMPARED_CHECKS]
    baseline_df = failures(tables.current(campaigns.OBJECT, JULY), rules, JULY)
    candidate_df = failures(tables.current(campaigns.OBJECT), rules, AUGUST)
    comparison_df = checkpoint_with_metrics(
        reports.compare_runs(baseline_df, candidate_df)
    ).rows
    warehouse.table("audits/parity").replace(
        comparison_df.filter("side <> 'both'"), warehouse.new_run()
    )
    check_names_df = create_local_df(
        spark, ({"check_name": name} for name in _COMPARED_CHECKS), "check_name string"
    )
    return reports.summarize_run_parity(check_names_df, comparison_df)
