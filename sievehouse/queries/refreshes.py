"""End-to-end refreshes, from raw rows to clean tables, replayed over the monthly loads."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from sievehouse.crm import campaigns, funds, sponsorships
from sievehouse.crm.objects import CLEAN_SPECS, build_object_plans
from sievehouse.frames import union_all, union_objects
from sievehouse.functions.sql import literal, named
from sievehouse.operators import reports
from sievehouse.operators.ingest import split_into_deliveries
from sievehouse.operators.latest import key_expr
from sievehouse.operators.ledger import IS_OPEN
from sievehouse.operators.rules import get_rule_by_name
from sievehouse.plans.checking import read_all_exceptions, register_rules
from sievehouse.plans.cleaning import CleanLayer
from sievehouse.plans.landing import land_delivery
from sievehouse.plans.objects import ObjectPlan
from sievehouse.plans.refresh import refresh, read_refresh_history, require_success
from sievehouse.queries.cleaning import read_clean_campaigns, with_overrun_flag
from sievehouse.queries.inputs import (
    JULY,
    JUNE,
    MONTHLY_CUTOFFS,
    CrmTableFolder,
    create_replay_run,
)
from sievehouse.sources.folder import PointInTimeTables
from sievehouse.sources.warehouse import Warehouse
from sievehouse.specs import KEY

_CROSS_RECORD_RULES = (
    get_rule_by_name(campaigns.RULES, "CAM-010"),
    get_rule_by_name(funds.RULES, "GAU-013"),
    get_rule_by_name(sponsorships.UNIT_RULES, "SU-009"),
)


def campaign_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three campaign deliveries through landing, staging, checks, the quality gate, cleaning and alerts."""
    tables = CrmTableFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    object_name = campaigns.OBJECT
    plans = build_object_plans([object_name], tables.rules(object_name))
    for cutoff, delivery_df in zip(
        MONTHLY_CUTOFFS, split_into_deliveries(tables.raw(object_name), (JUNE, JULY))
    ):
        refresh(
            warehouse,
            plans,
            create_replay_run(warehouse, cutoff),
            deliveries={object_name: delivery_df},
        )
    open_exceptions_df = read_all_exceptions(warehouse).filter(IS_OPEN)
    return (
        with_overrun_flag(read_clean_campaigns(tables, warehouse), warehouse)
        .join(
            open_exceptions_df.groupBy(KEY).agg(*named(entries="count(*)")), KEY, "left"
        )
        .selectExpr(
            KEY,
            "systemmodstamp",
            "status_clean",
            "clean_flag",
            "created_run",
            "updated_run",
            "coalesce(entries, 0) AS open_exceptions",
            "has_alert",
        )
    )


def refresh_all_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run history of two refreshes that stage and validate every object and clean campaigns."""
    tables = CrmTableFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    plans = [
        ObjectPlan(name, rules, campaigns.CLEAN if name == campaigns.OBJECT else None)
        for name, rules in tables.rules(*tables.objects).items()
    ]
    for cutoff in (JULY, None):
        snapshot_tables = PointInTimeTables(tables, cutoff)
        refresh(
            warehouse,
            plans,
            create_replay_run(warehouse, cutoff),
            tables=snapshot_tables,
            restage=True,
        )
    return read_refresh_history(warehouse).selectExpr(
        "CAST(run_id AS INT) AS run_no",
        "object_name",
        "staged_rows",
        "batch_rows",
        "open_exceptions",
        "open_critical",
        "status",
    )


def clean_other_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status of each current record of the six non-campaign objects after two refreshes.

    A record is CLEAN, flagged for REVIEW, or HELD by the quality gate, with the failed critical rules
    listed as the reason. Held records are loaded into the clean table once those exceptions are
    resolved. Late-arriving rows are included, and deleted records are removed.
    """
    tables = CrmTableFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    object_names = [name for name in CLEAN_SPECS if name != campaigns.OBJECT]
    plans = build_object_plans(object_names, tables.rules(*object_names))
    for cutoff in (JULY, None):
        refresh(
            warehouse,
            plans,
            create_replay_run(warehouse, cutoff),
            tables=PointInTimeTables(tables, cutoff),
        )
    return union_objects(
        {
            name: _get_record_status(CleanLayer(warehouse, CLEAN_SPECS[name]))
            for name in object_names
        }
    )


def recheck_cross_record_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all missing-parent, duplicate-code and deleted-parent exceptions across three deliveries.

    An exception is ``opened_indirectly`` if its record was not in the delivery that opened it, so
    it must have been caused by a change to another record.
    """
    tables = CrmTableFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    plans = []
    for rule in _CROSS_RECORD_RULES:
        rule_with_evidence = replace(
            rule, check=replace(rule.check, evidence=rule.needs.column)
        )
        plans.append(
            ObjectPlan(
                rule.object_name,
                register_rules(warehouse, [rule_with_evidence]),
                by_arrival=True,
            )
        )
    deliveries_by_object = {
        plan.name: split_into_deliveries(tables.raw(plan.name), (JUNE, JULY))
        for plan in plans
    }
    parent_deliveries = split_into_deliveries(
        tables.raw(sponsorships.OBJECT), (JUNE, JULY)
    )
    delivered_key_dfs = []
    for index, cutoff in enumerate(MONTHLY_CUTOFFS):
        run, deliveries = create_replay_run(warehouse, cutoff), {
            name: dfs[index] for name, dfs in deliveries_by_object.items()
        }
        land_delivery(warehouse, sponsorships.OBJECT, parent_deliveries[index], run)
        require_success(refresh(warehouse, plans, run, deliveries=deliveries))
        delivered_key_dfs += [
            df.select(
                *named(
                    object_name=literal(name),
                    record_id=key_expr(df),
                    first_run=f"{run.id}L",
                    own="true",
                )
            )
            for name, df in deliveries.items()
        ]
    exceptions_df = read_all_exceptions(warehouse).join(
        union_all(delivered_key_dfs).distinct(),
        ["object_name", KEY, "first_run"],
        "left",
    )
    return exceptions_df.selectExpr(
        "check_name",
        KEY,
        "CAST(first_run AS INT) AS opened_run",
        "CAST(resolved_run AS INT) AS resolved_run",
        "exception_value",
        "own IS NULL AS opened_indirectly",
    )


def _get_record_status(layer: CleanLayer) -> DataFrame:
    alert_counts_df = (
        reports.action_list(layer.alerts.read())
        .groupBy(KEY)
        .agg(*named(open_alerts="count(*)"))
    )
    clean_df = layer.read().select(
        KEY, "clean_flag", "review_reason", "created_run", "updated_run"
    )
    held_df = layer.held().select(
        KEY, *named(clean_flag="'HELD'", review_reason="held_by")
    )
    status_df = clean_df.join(alert_counts_df, KEY, "left").unionByName(
        held_df, allowMissingColumns=True
    )
    return status_df.fillna({"open_alerts": 0})
