"""DuckDB reference queries for the catalog runs. Custom SQL rules and sampled runs cannot be expressed here."""

from sievehouse.queries.common_sql import (
    JULY,
    MONTHLY_CUTOFFS,
    any_blank,
    built_in_rules,
    current,
    incremental_check_results,
    per_run,
    percent,
    count_if,
    verdicts,
)

RUN_CATALOG_FULL = f"""
WITH counts AS (
    SELECT rule_id, count(record_id) AS rows_checked, {count_if("failed")} AS failed_count,
           max(etl_run_id) AS etl_run_id
    FROM {built_in_rules()} r LEFT JOIN {verdicts()} USING (rule_id)
    WHERE r.column_name IS NOT NULL GROUP BY ALL)
SELECT rule_id, object_name, check_name, severity, rows_checked, failed_count, etl_run_id,
       {percent("rows_checked - failed_count", "rows_checked")} AS pass_percentage,
       CASE WHEN column_name IS NULL THEN 'ERROR' WHEN failed_count > 0 THEN 'FAIL'
            ELSE 'PASS' END AS check_status
FROM {built_in_rules()} LEFT JOIN counts USING (rule_id)"""


def build_incremental_results_sql(*cutoffs: str | None) -> str:
    return f"""
    WITH counts AS (
        SELECT run_no, rule_id, count(*) AS n, {count_if("failed")} AS failures, max(version) AS high
        FROM {incremental_check_results(cutoffs)} GROUP BY ALL),
    due AS (SELECT *, unnest(range(1, {len(cutoffs) + 1}))::INT AS run_no FROM {built_in_rules()})
    SELECT run_no, rule_id,
           CASE WHEN column_name IS NOT NULL THEN coalesce(n, 0) END AS rows_checked,
           coalesce(failures, 0) AS failed_count,
           max(high) OVER (PARTITION BY rule_id ORDER BY run_no) AS cursor_at,
           CASE WHEN column_name IS NULL THEN 'ERROR' WHEN failures > 0 THEN 'FAIL'
                ELSE 'PASS' END AS check_status,
           replace(check_status, 'PASS', 'CAUGHT_UP') AS rule_state
    FROM due LEFT JOIN counts USING (run_no, rule_id)"""


RUN_CATALOG_INCREMENTAL = build_incremental_results_sql(*MONTHLY_CUTOFFS, None)


def ledger(check_results_sql: str) -> str:
    """Build the ledger query, with one row per episode: a record's consecutive failures of a rule until it passes."""
    return f"""
    WITH numbered AS (
        SELECT *, (['2026-06-01', '2026-07-01', '2026-08-02'][run_no])::TIMESTAMP AS checked_at,
               {count_if("NOT failed")} OVER (
                   PARTITION BY rule_id, record_id ORDER BY run_no
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS episode
        FROM {check_results_sql})
    SELECT rule_id, record_id, min(checked_at) AS first_detected_at,
           max(checked_at) FILTER (failed) AS last_detected_at,
           last(cell ORDER BY run_no) FILTER (failed) AS exception_value,
           last(etl_run_id ORDER BY run_no) FILTER (failed) AS etl_run_id,
           CASE WHEN bool_and(failed) THEN 'Open' ELSE 'Resolved' END AS resolution_status,
           max(checked_at) FILTER (NOT failed) AS resolved_at
    FROM numbered GROUP BY rule_id, record_id, episode HAVING bool_or(failed)"""


LEDGER_INCREMENTAL = ledger(
    incremental_check_results(MONTHLY_CUTOFFS, ("contact", "recurring_donation"))
)

LEDGER_FULL_SCAN = ledger(f"""(
    WITH found AS MATERIALIZED (
        FROM {per_run(lambda cutoff: verdicts(cutoff, ("item_allocation",)), MONTHLY_CUTOFFS)} WHERE failed)
    SELECT rule_id, record_id, run_no, cell, etl_run_id, failed IS TRUE AS failed
    FROM (SELECT *, unnest([1, 2, 3]) AS run_no FROM (SELECT DISTINCT rule_id, record_id FROM found))
    LEFT JOIN found USING (rule_id, record_id, run_no))""")

RULE_CHANGE_RESCAN = f"""
WITH first_run AS (SELECT record_id, version, {any_blank("email")} AS failed FROM {current("contact", JULY)}),
edited AS (
    SELECT record_id, version, {any_blank("email")} AND {any_blank("phone")} AS failed
    FROM {current("contact")}),
checks AS (
    SELECT 1 AS run_no, * FROM first_run
    UNION ALL SELECT 2, * FROM edited
    WHERE version > (SELECT max(version) FROM first_run)
       OR (SELECT max(version) FROM first_run) IS NULL
    UNION ALL SELECT 3, * FROM edited),
moves AS (
    SELECT *, lag(failed, 1, false) OVER (PARTITION BY record_id ORDER BY run_no) AS was_open
    FROM checks),
runs AS (
    SELECT run_no, count(record_id) AS rows_checked, {count_if("failed")} AS failed_count,
           {count_if("failed AND NOT was_open")} AS opened, {count_if("was_open AND NOT failed")} AS resolved
    FROM (VALUES (1), (2), (3)) numbers (run_no) LEFT JOIN moves USING (run_no) GROUP BY ALL)
SELECT *, (sum(opened - resolved) OVER (ORDER BY run_no))::BIGINT AS open_exceptions,
       run_no = 2 AS review_pending
FROM runs"""

DRAIN_RULE_BACKLOG = f"""
WITH RECURSIVE staged AS MATERIALIZED (
    SELECT record_id, count(*) OVER (ORDER BY version NULLS FIRST) AS reach, count(*) OVER () AS total
    FROM {current("sponsorship_unit")}),
batches AS (
    SELECT 0 AS batch_no, 0::BIGINT AS done_before, 0::BIGINT AS done, max(total) AS total FROM staged
    UNION ALL
    SELECT batch_no + 1, done,
           (SELECT min(reach) FROM staged
            WHERE reach >= least(b.total, b.done + least(100000, (b.total + 7) // 8))),
           total
    FROM batches b WHERE done < total)
SELECT rule_id, batch_no, count(*) AS rows_checked, {count_if("failed")} AS failed_count,
       max(version) AS cursor_at, max(batches.total - done) AS rows_behind,
       CASE WHEN rows_behind > 0 THEN 'BATCHED' WHEN failed_count > 0 THEN 'FAIL'
            ELSE 'CAUGHT_UP' END AS rule_state
FROM {verdicts(objects=("sponsorship_unit",))} JOIN staged USING (record_id)
JOIN batches ON reach > done_before AND reach <= done
GROUP BY rule_id, batch_no"""
