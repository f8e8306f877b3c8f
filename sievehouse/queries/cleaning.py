"""Jobs for clean tables, alerts, fixes, corrections and the campaign dimension."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from sievehouse.crm import campaigns, contacts, funds
from sievehouse.crm.external_ids import ExternalIdFiller
from sievehouse.functions.numbers import as_amount
from sievehouse.functions.sql import to_columns, first_match, literal, named
from sievehouse.functions.text import blank, is_unparseable
from sievehouse.operators import cleaning, corrections, reports
from sievehouse.operators.evaluation import failures
from sievehouse.operators.fixes import FIXED_BY
from sievehouse.operators.ingest import filter_as_of
from sievehouse.operators.rules import get_rule_by_name
from sievehouse.plans.alerts import AlertTable
from sievehouse.plans.cleaning import CleanLayer, QualityGateError
from sievehouse.plans.dimension import SURROGATE_KEY, Dimension
from sievehouse.plans.fixing import FixRunner
from sievehouse.plans.staging import Staging
from sievehouse.queries.inputs import (
    AUGUST,
    JUNE,
    MONTHLY_CUTOFFS,
    CrmTableFolder,
    create_replay_run,
)
from sievehouse.queries.rule_packs import stage_and_check
from sievehouse.scratch import written
from sievehouse.sources.warehouse import Warehouse
from sievehouse.specs import KEY, Run

log = logging.getLogger(__name__)

_IS_OVERRUN = f"check_name = {literal(campaigns.OVERRUN_ALERT.check_name)}"


def read_clean_campaigns(tables: CrmTableFolder, warehouse: Warehouse) -> DataFrame:
    """Return the clean campaigns, or an empty DataFrame if the quality gate has never passed."""
    layer = CleanLayer(warehouse, campaigns.CLEAN)
    if layer.exists:
        return layer.read()
    return layer.rows_for(tables.current(campaigns.OBJECT).limit(0), Run(0, AUGUST))


def with_overrun_flag(clean: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add ``has_alert``, true for campaigns with an overrun alert (won amount exceeds total amount)."""
    layer = CleanLayer(warehouse, campaigns.CLEAN)
    alerted_df = layer.alerts.read().filter(_IS_OVERRUN) if layer.exists else clean
    flags_df = alerted_df.select(KEY, *named(has_alert="true"))
    return clean.join(flags_df, KEY, "left").fillna({"has_alert": False})


def _run_gated_cleaning(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[datetime | None],
    full_rebuild: bool = False,
) -> DataFrame:
    tables = CrmTableFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    staging = Staging(warehouse, campaigns.OBJECT)
    layer = CleanLayer(warehouse, campaigns.CLEAN)
    for cutoff in cutoffs:
        run = create_replay_run(warehouse, cutoff)
        staging.rebuild(filter_as_of(tables.raw(campaigns.OBJECT), cutoff), run)
        staged_df = staging.read()
        critical_count = failures(staged_df, campaigns.GATE_RULES, run.at).count()
        try:
            with warehouse.logged(run, campaigns.OBJECT, "Clean") as counts:
                state = layer.refresh(
                    staged_df,
                    run,
                    critical_open=critical_count,
                    full_rebuild=full_rebuild,
                )
                counts.rows_loaded = state.rows_merged
        except QualityGateError as exc:
            log.warning("run %s cleans nothing: %s", run.id, exc)
    return read_clean_campaigns(tables, warehouse)


def clean_campaign_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return standardised campaigns with review flags, or no rows if any campaign ID is invalid."""
    return _run_gated_cleaning(spark, data_dir, [None], full_rebuild=True).select(
        KEY,
        "status_clean",
        "currency_clean",
        "is_active",
        "start_date",
        "end_date",
        "year_clean",
        "clean_flag",
        "review_reason",
    )


def clean_campaign_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clean campaigns after three monthly merges, skipping any that fail the quality gate."""
    return _run_gated_cleaning(spark, data_dir, MONTHLY_CUTOFFS).select(
        KEY,
        "systemmodstamp",
        "currency_clean",
        "is_active",
        "start_date",
        "created_run",
        "updated_run",
    )


def sync_campaign_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync finance alerts over two runs for campaigns whose won amount exceeds their total amount."""
    tables = CrmTableFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    alerts = AlertTable(warehouse, campaigns.OBJECT, [campaigns.OVERRUN_ALERT])
    staging = Staging(
        warehouse, campaigns.OBJECT, columns=(campaigns.WON, campaigns.ALL)
    )
    for cutoff in (JUNE, None):
        run = create_replay_run(warehouse, cutoff)
        staging.rebuild(filter_as_of(tables.raw(campaigns.OBJECT), cutoff), run)
        alerts.refresh(staging.read(), run)
    return alerts.read().select(
        KEY,
        "check_name",
        "severity",
        "current_value",
        "cleaned",
        "alert_status",
        "raised_run",
    )


def clean_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row summary of the changes that cleaning makes to campaigns."""
    clean_df = _build_clean_campaigns(spark, data_dir)
    summary_df = cleaning.summarize_changes(
        clean_df, campaigns.CLEAN_TEXTS, status_defaulted=blank("status")
    )
    return summary_df.withColumnsRenamed(
        {
            "total_records": "total_campaigns",
            "currencyisocode_fixed": "currency_fixed",
            "year__c_fixed": "year_fixed",
        }
    )


def clean_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every campaign value changed by cleaning, so that all edits can be audited."""
    return cleaning.get_changed_values(
        _build_clean_campaigns(spark, data_dir), campaigns.CLEAN_TEXTS
    )


def _build_clean_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.cleaned(
        CrmTableFolder(spark, data_dir).current(campaigns.OBJECT),
        campaigns.CLEAN,
        AUGUST,
    )


def apply_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply approved corrections and return the clean campaigns with their finance alert status."""
    tables = CrmTableFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    layer = CleanLayer(warehouse, campaigns.CLEAN)
    layer.refresh(
        tables.current(campaigns.OBJECT), warehouse.new_run(), critical_open=0
    )
    proposed_df = tables["campaign_correction"]
    layer.apply_corrections(
        proposed_df, campaigns.CORRECTABLE_COLUMNS, warehouse.new_run()
    )
    correction_counts_df = (
        layer.correction_log().groupBy(KEY).agg(*named(fields="count(*)"))
    )
    alerts_df = layer.alerts.read().filter(_IS_OVERRUN).select(KEY, "alert_status")
    return (
        layer.read()
        .join(correction_counts_df, KEY, "left")
        .join(alerts_df, KEY, "left")
        .selectExpr(
            KEY,
            "name",
            "status",
            "currency_clean",
            "start_date",
            "end_date",
            "amount_won",
            "CAST(coalesce(fields, 0) AS INT) AS fields_corrected",
            "alert_status",
        )
    )


def correction_queue(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Summarise the write-back queue by status. Approved corrections are stored but not sent to the CRM."""
    tables = CrmTableFolder(spark, data_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    proposed_df = tables["campaign_correction"]
    push_ready_table = warehouse.table(f"push_ready/{campaigns.OBJECT}")
    push_ready_table.replace(corrections.approved(proposed_df), warehouse.new_run())
    summary_df = corrections.summarize_queue(
        proposed_df, tables.current(campaigns.OBJECT)
    )
    return summary_df.withColumnRenamed("records", "campaigns")


def alert_summary(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Summarise campaign alerts by check and status, and store those needing manual review as an action list."""
    tables = CrmTableFolder(spark, data_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    alerts = AlertTable(warehouse, campaigns.OBJECT, campaigns.CLEAN.alerts)
    run = warehouse.new_run()
    alerts.refresh(tables.current(campaigns.OBJECT), run)
    approved_df = corrections.get_latest_approved(
        tables["campaign_correction"], campaigns.CORRECTABLE_COLUMNS
    )
    alerts.resolve(approved_df, run)
    warehouse.table(f"action_list/{campaigns.OBJECT}").replace(
        reports.action_list(alerts.read()), run
    )
    return reports.summarize_alerts(alerts.read())


def apply_auto_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contacts after replacing the commas in mobile numbers and cities."""
    tables = CrmTableFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    rules = [get_rule_by_name(contacts.RULES, fix.check_name) for fix in contacts.FIXES]
    staged_df, rule_runner = stage_and_check(tables, warehouse, rules)
    fix_runner = FixRunner(
        warehouse, contacts.OBJECT, contacts.FIXES, rule_runner.completed_checks()
    )
    fix_runner.run(staged_df, warehouse.new_run())
    fix_runner.run(staged_df, warehouse.new_run(), dry_run=False)
    return fix_runner.read().selectExpr(
        KEY, "mobilephone", "mailingcity", f"size({FIXED_BY}) AS fixes_applied"
    )


def regenerate_external_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the proposed external ID for each contact missing one, and whether it could be backfilled."""
    staged_df = CrmTableFolder(spark, data_dir).current(contacts.OBJECT)
    warehouse = Warehouse.scratch(spark)
    return ExternalIdFiller(warehouse).run(
        written(staged_df).rows, warehouse.new_run(), dry_run=False
    )


def fix_exponent_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unparseable fund balance, fixed if it was in exponent notation and otherwise left open."""
    tables = CrmTableFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    rules = [
        get_rule_by_name(funds.RULES, fix.check_name) for fix in funds.EXPONENT_FIXES
    ]
    staged_df, rule_runner = stage_and_check(tables, warehouse, rules)
    fix_runner = FixRunner(
        warehouse, funds.OBJECT, funds.EXPONENT_FIXES, rule_runner.completed_checks()
    )
    fix_runner.run(staged_df, warehouse.new_run(), dry_run=False)
    columns = [fix.column for fix in funds.EXPONENT_FIXES]
    before_df = staged_df.unpivot(KEY, columns, "column_name", "old_value")
    after_df = (
        fix_runner.read()
        .filter(f"size({FIXED_BY}) > 0")
        .unpivot(KEY, columns, "column_name", "new_value")
    )
    return (
        before_df.filter(is_unparseable("old_value", as_amount("old_value")))
        .join(after_df, [KEY, "column_name"], "left")
        .withColumns(to_columns(new_value=as_amount("new_value")))
        .withColumns(
            to_columns(
                outcome=first_match({"OPEN": "new_value IS NULL"}, otherwise="FIXED")
            )
        )
    )


def build_campaign_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the campaign dimension over two runs, with stable surrogate keys."""
    tables = CrmTableFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    dimension = Dimension(warehouse, campaigns.OBJECT)
    for cutoff in (JUNE, None):
        source_df = campaigns.dimension_rows(tables.current(campaigns.OBJECT, cutoff))
        dimension.merge(source_df, create_replay_run(warehouse, cutoff))
    return dimension.read().selectExpr(
        f"{KEY} AS campaign_id",
        f"{SURROGATE_KEY} AS campaign_key",
        "campaign_name",
        "campaign_type",
        "department",
        "owner_id",
        "currency",
        "campaign_year",
        "parent_campaign_id",
        "parent_campaign_name",
        "first_run",
    )
