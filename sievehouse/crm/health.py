"""Point-in-time warehouse health report. It does not rerun rules or modify the warehouse."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame

from sievehouse.crm import campaigns, donations, watchlists
from sievehouse.frames import create_local_df, union_objects
from sievehouse.functions.sql import literal
from sievehouse.operators import reports
from sievehouse.plans.alerts import AlertTable
from sievehouse.plans.checking import read_exceptions_open_at
from sievehouse.plans.staging import Staging
from sievehouse.scratch import written
from sievehouse.session import run_in_parallel
from sievehouse.sources.warehouse import Warehouse
from sievehouse.specs import KEY


def write_health_report(
    warehouse: Warehouse,
    as_of: datetime,
    output_dir: str,
    *,
    severities: Mapping[int, str] | None = None,
    run_log: DataFrame | None = None,
) -> DataFrame:
    """Write a per-object ``summary`` and its detail tables as Parquet under ``output_dir``.

    Returns the summary. Exceptions use their rule's current severity, taken from ``severities`` (keyed
    by rule ID) or else the latest one stored in the warehouse. ``run_log`` overrides the warehouse's run
    log when another tool handles ingestion. Alerts and watchlists read the currently stored rows.
    """
    open_exceptions = read_exceptions_open_at(warehouse, as_of, severities)
    open_exceptions = written(
        open_exceptions.select("rule_id", "object_name", "check_name", "severity", KEY)
    ).rows
    runs = (
        warehouse.run_log(since=as_of - reports.RECENT_RUN_WINDOW)
        if run_log is None
        else run_log
    )
    unhealthy_runs = reports.find_unhealthy_runs(
        runs.filter(f"start_time <= {literal(as_of)}"), as_of
    )
    objects = create_local_df(
        warehouse.spark,
        ({"object_name": n} for n in warehouse.objects),
        "object_name string",
    )
    tables = {
        "summary": reports.summarize_health(objects, open_exceptions, unhealthy_runs),
        "exceptions_by_rule": reports.exceptions_by_rule(open_exceptions),
        "exceptions_by_severity": reports.summarize_by_severity(open_exceptions),
        "worst_records": reports.get_top_violating_records(open_exceptions),
        "runs": unhealthy_runs,
        **_build_alert_reports(warehouse),
        **_build_watchlists(warehouse, as_of),
    }
    summary, *_ = run_in_parallel(
        warehouse.spark,
        lambda name: written(tables[name], f"{output_dir}/{name}"),
        tables,
    )
    return summary.rows


def _build_alert_reports(warehouse: Warehouse) -> dict[str, DataFrame]:
    alert_tables = {
        name: AlertTable(warehouse, name, ()) for name in warehouse.names("alerts")
    }
    alert_dfs = {
        name: table.read() for name, table in alert_tables.items() if table.exists
    }
    return (
        {"alerts": reports.action_list(union_objects(alert_dfs))} if alert_dfs else {}
    )


def _build_watchlists(warehouse: Warehouse, as_of: datetime) -> dict[str, DataFrame]:
    watchlist_dfs = {}
    if (staging := Staging(warehouse, donations.OBJECT)).exists:
        watchlist_dfs["failed_payments"] = watchlists.failed_payments(staging.read())
        watchlist_dfs["expired_cards"] = watchlists.expired_cards(staging.read(), as_of)
    if (staging := Staging(warehouse, campaigns.OBJECT)).exists:
        watchlist_dfs["ended_campaigns"] = watchlists.ended_campaigns(
            staging.read(), as_of
        )
    return watchlist_dfs
