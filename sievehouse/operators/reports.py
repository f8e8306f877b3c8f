"""Reports over rule results, exceptions, alerts and run logs."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from sievehouse.functions.sql import (
    all_matches,
    all_of,
    is_in,
    to_columns,
    first_match,
    literal,
    named,
    percentage,
)
from sievehouse.functions.text import equals_any_ignore_case
from sievehouse.operators.ledger import IS_OPEN, OPEN
from sievehouse.operators.ranking import top_k_per_group
from sievehouse.operators.rules import (
    BATCHED,
    CAUGHT_UP,
    CRITICAL,
    DEFERRED,
    ERROR,
    FAIL,
    PASS,
)
from sievehouse.specs import KEY

TOTAL_LABEL = "(all)"

RECENT_RUN_WINDOW = timedelta(hours=48)


def _has_status(status: str, column: str = "check_status") -> str:
    return f"{column} = {literal(status)}"


def sort_worst_first(results: DataFrame) -> DataFrame:
    """Sort rule results with errors first, then by descending failure count."""
    return results.orderBy(
        expr(_has_status(ERROR)).desc(), desc("failed_count"), "rule_id"
    )


def summarize_run(results: DataFrame, failures: DataFrame) -> DataFrame:
    """Build the scorecard for one run, with one row per object and a total row."""
    result_aggs = {
        "rules_run": "count(*)",
        "passed_rules": f"count_if({_has_status(PASS)})",
        "failed_rules": f"count_if({_has_status(FAIL)})",
        "error_rules": f"count_if({_has_status(ERROR)})",
        "total_rows_checked": "sum(rows_checked)",
        "total_failed_rows": "sum(failed_count)",
    }
    failing_counts = failures.groupBy("object_name").agg(
        *named(failing_records=f"count(DISTINCT {KEY})")
    )
    per_object = results.groupBy("object_name").agg(*named(**result_aggs))
    per_object = per_object.join(failing_counts, "object_name", "left")
    total_aggs = {name: f"sum({name})" for name in [*result_aggs, "failing_records"]}
    total = per_object.agg(*named(object_name=literal(TOTAL_LABEL), **total_aggs))
    return per_object.unionByName(total).fillna(0)


def evaluate_critical_gate(
    catalog: DataFrame, results: DataFrame, open_exceptions: DataFrame
) -> DataFrame:
    """Report whether the clean build may start for each object that has a critical rule.

    ``gate_open`` only considers open critical exceptions, so it can be true even if a critical rule
    did not run. ``strict_gate_open`` is false in that case. ``results`` must have at most one row per rule.
    """
    critical_rules = catalog.filter(equals_any_ignore_case("severity", CRITICAL))
    completed_rules = results.filter(is_in("check_status", (PASS, FAIL))).select(
        "rule_id", *named(ran="true")
    )
    rule_counts = (
        critical_rules.join(completed_rules, "rule_id", "left")
        .groupBy("object_name")
        .agg(*named(rules_not_current="count_if(is_active AND ran IS NULL)"))
    )
    blocking_counts = (
        open_exceptions.filter(equals_any_ignore_case("severity", CRITICAL))
        .groupBy("object_name")
        .agg(
            *named(critical_open="count(*)", blocking_records=f"count(DISTINCT {KEY})")
        )
    )
    return (
        rule_counts.join(blocking_counts, "object_name", "left")
        .fillna(0)
        .select(
            "object_name",
            "critical_open",
            "blocking_records",
            *named(
                gate_open="critical_open = 0",
                rules_not_current="rules_not_current",
                strict_gate_open="critical_open = 0 AND rules_not_current = 0",
            ),
        )
    )


def summarize_by_severity(failures: DataFrame) -> DataFrame:
    """Report violations, affected records and share by object and severity, with a total per object."""
    severity_expr = (
        f"explode(array(upper(trim(severity)), {literal(TOTAL_LABEL)})) AS severity"
    )
    counts = (
        failures.selectExpr("object_name", KEY, severity_expr)
        .groupBy("object_name", "severity")
        .agg(*named(violations="count(*)", affected_records=f"count(DISTINCT {KEY})"))
        .withColumns(
            to_columns(total="max(violations) OVER (PARTITION BY object_name)")
        )
    )
    share = to_columns(share_pct=percentage("violations", "total", 4, 1))
    return counts.withColumns(share).drop("total")


def get_top_violating_records(failures: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` records with the most failures per object, with the names of the failed rules."""
    per_record = failures.groupBy("object_name", KEY).agg(
        *named(rules_failed="count(*)", names="collect_list(check_name)")
    )
    top_records = top_k_per_group(
        per_record, ["object_name"], [desc("rules_failed"), KEY], k, "record_rank"
    )
    rule_names = named(failed_rules="array_join(sort_array(names), ', ')")
    return top_records.select(
        "object_name", "record_rank", KEY, "rules_failed", *rule_names
    )


def count_open_exceptions_by_rule(ledger: DataFrame, failures: DataFrame) -> DataFrame:
    """Count open exceptions per rule. Those not in ``failures`` are stale, and a rescan resolves them."""
    failing_keys = failures.select("rule_id", KEY, *named(failing="true"))
    return (
        ledger.filter(IS_OPEN)
        .join(failing_keys, ["rule_id", KEY], "left")
        .groupBy("rule_id", "object_name", "check_name", "severity")
        .agg(
            *named(
                open_exceptions="count(*)", stale_exceptions="count_if(failing IS NULL)"
            )
        )
    )


def build_rule_timeline(results: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add to each result the number of exceptions its run opened and resolved, and the running open count."""
    change_counts = (
        ledger.selectExpr(
            "rule_id",
            "stack(2, first_run, true, resolved_run, false) AS (run_id, opens)",
        )
        .groupBy("rule_id", "run_id")
        .agg(*named(opened="count_if(opens)", resolved="count_if(NOT opens)"))
    )
    running_total = "sum(opened - resolved) OVER (PARTITION BY rule_id ORDER BY run_id)"
    return (
        results.join(change_counts, ["rule_id", "run_id"], "left")
        .fillna(0, subset=["opened", "resolved"])
        .withColumns(to_columns(open_exceptions=running_total))
    )


def build_scorecard_by_run(results: DataFrame) -> DataFrame:
    """Aggregate rule counts by status, rows checked and failures for each stored run and object."""
    return results.groupBy("run_id", "object_name").agg(
        *named(
            rules="count(*)",
            failing_rules=f"count_if({_has_status(FAIL)})",
            broken_rules=f"count_if({_has_status(ERROR)})",
            verdicts="coalesce(sum(rows_checked), 0)",
            failures="coalesce(sum(failed_count), 0)",
        )
    )


def get_latest_rule_results(
    catalog: DataFrame, results: DataFrame, states: DataFrame
) -> DataFrame:
    """Return every rule in the catalog with its latest result and its cursor."""
    latest_results = results.groupBy("rule_id").agg(
        *named(
            last="max_by(struct(run_id, rows_checked, failed_count, check_status), run_id)"
        )
    )
    return (
        catalog.join(latest_results, "rule_id", "left")
        .join(states.select("rule_id", "cursor_at"), "rule_id", "left")
        .select(
            "rule_id",
            "check_name",
            *named(
                last_run="CAST(last.run_id AS INT)",
                rows_checked="last.rows_checked",
                failed_count="coalesce(last.failed_count, 0)",
                last_status="coalesce(last.check_status, 'NOT RUN')",
            ),
            "cursor_at",
        )
    )


def summarize_rule_progress(catalog: DataFrame, states: DataFrame) -> DataFrame:
    """Count each object's active rules by state."""
    conditions = {
        "batched_rules": _has_status(BATCHED, "rule_state"),
        "failing_rules": _has_status(FAIL, "rule_state"),
        "caught_up_rules": _has_status(CAUGHT_UP, "rule_state"),
        "error_rules": _has_status(ERROR, "rule_state"),
        "never_run_rules": f"rule_state IS NULL OR {_has_status(DEFERRED, 'rule_state')}",
        "awaiting_rescan": "review_pending",
    }
    return (
        catalog.filter("is_active")
        .join(
            states.select("rule_id", "rule_state", "review_pending"), "rule_id", "left"
        )
        .groupBy("object_name")
        .agg(
            *named(
                **{
                    name: f"count_if({condition})"
                    for name, condition in conditions.items()
                }
            )
        )
        .withColumns(
            to_columns(need_more_runs="batched_rules + error_rules + never_run_rules")
        )
    )


def summarize_rule_runs(results: DataFrame, states: DataFrame) -> DataFrame:
    """Report each object's first and last run times, result totals and number of rules awaiting a rescan."""
    rescan_counts = states.groupBy("object_name").agg(
        *named(awaiting_rescan="count_if(review_pending)")
    )
    run_stats = results.groupBy("object_name").agg(
        *named(
            rules_run="count(DISTINCT check_name)",
            results="count(*)",
            first_run="min(checked_at)",
            last_run="max(checked_at)",
            span_sec="unix_seconds(max(checked_at)) - unix_seconds(min(checked_at))",
            rows_checked="sum(rows_checked)",
            failed_count="sum(failed_count)",
        )
    )
    return run_stats.join(rescan_counts, "object_name", "left").fillna(0)


def exceptions_by_rule(open_exceptions: DataFrame) -> DataFrame:
    """Count the given exceptions per rule."""
    rule_columns = ("object_name", "rule_id", "check_name", "severity")
    return open_exceptions.groupBy(*rule_columns).agg(
        *named(open_exceptions="count(*)")
    )


def summarize_health(
    objects: DataFrame, open_exceptions: DataFrame, run_findings: DataFrame
) -> DataFrame:
    """Report each object's open exceptions, the record with the most, and recent unsuccessful runs."""
    per_record = open_exceptions.groupBy("object_name", KEY).agg(
        *named(
            entries="count(*)",
            critical=f"count_if({equals_any_ignore_case('severity', CRITICAL)})",
        )
    )
    exception_stats = per_record.groupBy("object_name").agg(
        *named(
            open_exceptions="sum(entries)",
            affected_records="count(*)",
            critical_open="sum(critical)",
            worst_record=f"min_by({KEY}, struct(-entries, {KEY}))",
        )
    )
    run_stats = run_findings.groupBy("object_name").agg(
        *named(unsuccessful_runs="count_if(finding = 'NOT_SUCCESSFUL')")
    )
    return (
        objects.join(exception_stats, "object_name", "left")
        .join(run_stats, "object_name", "left")
        .fillna(0)
        .withColumns(
            to_columns(needs_attention="critical_open > 0 OR unsuccessful_runs > 0")
        )
    )


def summarize_exception_ageing(
    ledger: DataFrame, now: datetime, overdue_after: timedelta = timedelta(30)
) -> DataFrame:
    """Report the age of open exceptions and the mean time to resolution by object and severity."""
    is_overdue = f"{IS_OPEN} AND first_detected_at < {literal(now - overdue_after)}"
    seconds_open = "CAST(unix_seconds(resolved_at) - unix_seconds(first_detected_at) AS DECIMAL(20))"
    return ledger.groupBy("object_name", *named(severity="upper(trim(severity))")).agg(
        *named(
            open_exceptions=f"count_if({IS_OPEN})",
            overdue_exceptions=f"count_if({is_overdue})",
            oldest_open_at=f"min(IF({IS_OPEN}, first_detected_at, NULL))",
            resolved_exceptions="count(resolved_at)",
            mean_days_to_resolve=f"CAST(avg({seconds_open}) / 86400 AS DECIMAL(9, 1))",
        )
    )


def get_open_rules_by_record(exceptions: DataFrame) -> DataFrame:
    """Return each record's ``open_exceptions`` count and the corresponding rule names in ``open_rules``."""
    rule_names = "array_join(sort_array(collect_list(check_name)), '; ')"
    return (
        exceptions.filter(IS_OPEN)
        .groupBy(KEY)
        .agg(*named(open_exceptions="count(*)", open_rules=rule_names))
    )


def find_unhealthy_runs(
    run_log: DataFrame,
    now: datetime,
    lookback: timedelta = RECENT_RUN_WINDOW,
    stuck_after: timedelta = timedelta(hours=3),
) -> DataFrame:
    """Return recent unsuccessful runs and stuck runs of any age. An empty result means healthy."""
    succeeded = equals_any_ignore_case("status", "Success", "Succeeded")
    conditions = {
        "NOT_SUCCESSFUL": all_of(
            f"start_time >= {literal(now - lookback)}", f"NOT {succeeded}"
        ),
        "STUCK": all_of(
            f"start_time < {literal(now - stuck_after)}",
            equals_any_ignore_case("status", "Running"),
        ),
    }
    findings_expr = all_matches(
        (condition, literal(name)) for name, condition in conditions.items()
    )
    return run_log.selectExpr(
        f"explode({findings_expr}) AS finding",
        "run_id AS subject_id",
        "object_name",
        "load_type AS label",
        "start_time",
        "error_message",
    )


def compare_runs(baseline: DataFrame, candidate: DataFrame) -> DataFrame:
    """Return the failures of both runs, with ``side`` set to baseline, candidate or both."""
    join_keys = ["check_name", KEY]
    side_conditions = {
        "baseline": "in_candidate IS NULL",
        "candidate": "in_baseline IS NULL",
    }
    return (
        baseline.select(*join_keys, *named(in_baseline="true"))
        .join(
            candidate.select(*join_keys, *named(in_candidate="true")), join_keys, "full"
        )
        .select(*join_keys, *named(side=first_match(side_conditions, otherwise="both")))
    )


def summarize_run_parity(check_names: DataFrame, comparison: DataFrame) -> DataFrame:
    """Report per rule the failure counts of two compared runs and the number of failures unique to each."""
    counts = comparison.groupBy("check_name").agg(
        *named(
            baseline_count="count_if(side <> 'candidate')",
            candidate_count="count_if(side <> 'baseline')",
            delta="count_if(side = 'candidate') - count_if(side = 'baseline')",
            only_baseline="count_if(side = 'baseline')",
            only_candidate="count_if(side = 'candidate')",
        )
    )
    at_parity = to_columns(at_parity="only_baseline = 0 AND only_candidate = 0")
    return (
        check_names.join(counts, "check_name", "left").fillna(0).withColumns(at_parity)
    )


def summarize_alerts(alerts: DataFrame) -> DataFrame:
    """Count alerts by check, status and severity, separating auto-fixed alerts from those needing manual action."""
    action = first_match({"Auto-fixed": "cleaned"}, otherwise="Needs a person")
    return alerts.groupBy(
        "check_name", "alert_status", "severity", *named(action=action)
    ).agg(*named(alerts="count(*)"))


def action_list(alerts: DataFrame) -> DataFrame:
    """Return the open alerts that need manual action."""
    return alerts.filter(f"NOT cleaned AND alert_status = {literal(OPEN)}")
