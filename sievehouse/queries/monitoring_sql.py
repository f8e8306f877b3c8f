"""DuckDB SQL for the scorecards, quality gates and audits."""

from sievehouse.queries.catalog_runs_sql import (
    RUN_CATALOG_FULL,
    build_incremental_results_sql,
    ledger,
)
from sievehouse.queries.common_sql import (
    CELL_FAILS_RULE,
    JULY,
    JUNE,
    MONTHLY_CUTOFFS,
    any_blank,
    built_in_rules,
    unpivot_columns,
    columns,
    current,
    history,
    incremental_check_results,
    is_malformed_id,
    union_per_object,
    percent,
    count_if,
    time,
    token,
    trim,
    any_unparseable,
    to_utc_timestamp,
    verdicts,
    word,
)

_FAILURES = f"(FROM {verdicts()} WHERE failed)"
_IS_CRITICAL = word("severity", "critical")

_STRUCTURAL_FAILURES = union_per_object(lambda name: f"""
    UNPIVOT (
        SELECT count(*) AS checked_rows, {count_if(any_blank("id"))} AS ID_NOT_NULL,
               {count_if(is_malformed_id("id"))} AS ID_VALID_FORMAT,
               {count_if(any_blank("systemmodstamp"))} AS WATERMARK_NOT_NULL,
               {count_if(any_unparseable(time, "systemmodstamp"))} AS WATERMARK_VALID,
               {count_if("_etl_run_id IS NULL")} AS ETL_RUN_VALID,
               {count_if(any_unparseable(token, "isdeleted"))} AS DELETED_FLAG_VALID
        FROM raw_{name})
    ON COLUMNS(* EXCLUDE (checked_rows)) INTO NAME rule_code VALUE failed_rows""")

TECHNICAL_CHECKS = f"""
SELECT object_name, rule_code, checked_rows, failed_rows,
       {percent("checked_rows - failed_rows", "checked_rows")} AS pass_percentage,
       CASE WHEN checked_rows = 0 THEN 'WARNING' WHEN failed_rows = 0 THEN 'PASS'
            ELSE 'FAIL' END AS result_status
FROM {_STRUCTURAL_FAILURES}"""

CAPPED_EXCEPTIONS = f"""
SELECT rule_id, record_id,
       row_number() OVER (PARTITION BY rule_id ORDER BY record_id)::INT AS exception_rank,
       cell AS exception_value, etl_run_id, count(*) OVER (PARTITION BY rule_id) AS failed_count
FROM {_FAILURES} QUALIFY exception_rank <= 500"""

CRITICAL_GATE = f"""
WITH rules AS (
    SELECT object_name, {count_if("is_active AND column_name IS NULL")} AS rules_not_current
    FROM rule_catalog LEFT JOIN (SELECT rule_id, column_name FROM {built_in_rules()}) USING (rule_id)
    WHERE {_IS_CRITICAL} GROUP BY ALL)
SELECT object_name, count(record_id) AS critical_open, count(DISTINCT record_id) AS blocking_records,
       critical_open = 0 AS gate_open, rules_not_current,
       critical_open + rules_not_current = 0 AS strict_gate_open
FROM rules LEFT JOIN (FROM {_FAILURES} WHERE {_IS_CRITICAL}) USING (object_name)
GROUP BY object_name, rules_not_current"""

RULE_RUN_SUMMARY = f"""
WITH failing AS (SELECT object_name, count(DISTINCT record_id) AS n FROM {_FAILURES} GROUP BY ALL),
objects AS MATERIALIZED (
    SELECT object_name, count(*) AS rules_run, {count_if("check_status = 'PASS'")} AS passed_rules,
           {count_if("check_status = 'FAIL'")} AS failed_rules,
           {count_if("check_status = 'ERROR'")} AS error_rules,
           coalesce(sum(rows_checked), 0)::BIGINT AS total_rows_checked,
           coalesce(sum(failed_count), 0)::BIGINT AS total_failed_rows,
           coalesce(max(n), 0) AS failing_records
    FROM ({RUN_CATALOG_FULL}) LEFT JOIN failing USING (object_name) GROUP BY ALL)
SELECT * FROM objects
UNION ALL SELECT '(all)', coalesce(sum(COLUMNS(* EXCLUDE (object_name))), 0)::BIGINT FROM objects"""

SEVERITY_SUMMARY = f"""
WITH levels AS (
    SELECT object_name, coalesce(level, '(all)') AS severity, count(*) AS violations,
           count(DISTINCT record_id) AS affected_records
    FROM (SELECT *, upper({trim("severity")}) AS level FROM {_FAILURES})
    GROUP BY GROUPING SETS ((object_name, level), (object_name)))
SELECT levels.*, {percent("levels.violations", "totals.violations", 1, 4)} AS share_pct
FROM levels JOIN levels totals USING (object_name) WHERE totals.severity = '(all)'"""

MOST_VIOLATING_RECORDS = f"""
SELECT object_name,
       row_number() OVER (PARTITION BY object_name ORDER BY count(*) DESC, record_id)::INT
           AS record_rank,
       record_id, count(*) AS rules_failed,
       string_agg(check_name, ', ' ORDER BY check_name) AS failed_rules
FROM {_FAILURES} GROUP BY object_name, record_id QUALIFY record_rank <= 5"""

LATEST_RULE_RESULTS = f"""
SELECT c.rule_id, check_name, run_no AS last_run, rows_checked,
       coalesce(failed_count, 0) AS failed_count, coalesce(check_status, 'NOT RUN') AS last_status,
       cursor_at
FROM rule_catalog c LEFT JOIN ({build_incremental_results_sql(JULY, None)}) r
  ON c.rule_id = r.rule_id
 AND run_no = CASE WHEN object_name IN ('contact', 'item_allocation') THEN 2 ELSE 1 END"""

OPEN_EXCEPTIONS_BY_RULE = f"""
WITH open_entries AS (
    SELECT rule_id, object_name, check_name, severity, record_id
    FROM {incremental_check_results((JULY, None))} GROUP BY ALL HAVING arg_max(failed, run_no))
SELECT rule_id, o.object_name, o.check_name, o.severity, count(*) AS open_exceptions,
       {count_if("failed IS NULL")} AS stale_exceptions
FROM open_entries o LEFT JOIN {_FAILURES} USING (rule_id, record_id) GROUP BY ALL"""

EXCEPTION_AGEING = f"""
SELECT object_name, upper({trim("c.severity")}) AS severity,
       {count_if("resolved_at IS NULL")} AS open_exceptions,
       {count_if("resolved_at IS NULL AND first_detected_at < TIMESTAMP '2026-07-03'")}
           AS overdue_exceptions,
       min(first_detected_at) FILTER (resolved_at IS NULL) AS oldest_open_at,
       count(resolved_at) AS resolved_exceptions,
       {percent("sum(resolved_at::DATE - first_detected_at::DATE)", "100 * count(resolved_at)", 1, 9)}
           AS mean_days_to_resolve
FROM ({ledger(incremental_check_results(MONTHLY_CUTOFFS))}) JOIN rule_catalog c USING (rule_id) GROUP BY 1, 2"""


def _unpivot_raw_by_week(name: str) -> str:
    week_start = (
        f"date_trunc('week', {to_utc_timestamp('_etl_extracted_at_utc')})::DATE"
    )
    return unpivot_columns(f"(SELECT {week_start} AS week, * FROM raw_{name})", "week")


FAILURE_SPIKES = f"""
WITH weeks AS (
    SELECT object_name, rule_id, check_name, week, count(*) AS rows_landed,
           {count_if(CELL_FAILS_RULE)} AS failed_rows
    FROM {built_in_rules()} JOIN {union_per_object(_unpivot_raw_by_week)} USING (object_name, column_name)
    GROUP BY ALL)
SELECT *, {percent("failed_rows", "rows_landed")} AS failure_pct,
       failed_rows >= 5 AND (
           failed_rows * sum(rows_landed) OVER others > 2 * rows_landed * sum(failed_rows) OVER others
       ) IS TRUE AS is_spike
FROM weeks
WINDOW others AS (
    PARTITION BY rule_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)"""

RULE_PROGRESS = f"""
WITH placed AS (
    SELECT *, rank() OVER (PARTITION BY rule_id ORDER BY version NULLS FIRST) <= 100000 AS taken
    FROM {verdicts(JULY)}),
states AS MATERIALIZED (
    SELECT rule_id, max(version) FILTER (taken) AS mark,
           CASE WHEN r.column_name IS NULL THEN 'ERROR' WHEN NOT bool_and(taken) THEN 'BATCHED'
                WHEN bool_or(failed) THEN 'FAIL' ELSE 'CAUGHT_UP' END AS state
    FROM {built_in_rules()} r LEFT JOIN placed USING (rule_id) GROUP BY rule_id, r.column_name),
waiting AS (
    SELECT rule_id, count(record_id) FILTER (mark IS NULL OR version > mark) AS n
    FROM states LEFT JOIN {verdicts()} USING (rule_id) WHERE state <> 'ERROR' GROUP BY ALL)
SELECT object_name, {count_if("state = 'BATCHED'")} AS batched_rules,
       {count_if("state = 'FAIL'")} AS failing_rules, {count_if("state = 'CAUGHT_UP'")} AS caught_up_rules,
       {count_if("state = 'ERROR'")} AS error_rules, {count_if("state IS NULL")} AS never_run_rules,
       batched_rules + error_rules + never_run_rules AS need_more_runs, max(n) AS rows_waiting
FROM rule_catalog LEFT JOIN states USING (rule_id) LEFT JOIN waiting USING (rule_id)
WHERE is_active GROUP BY object_name"""

MONITOR_RUNS = f"""
WITH runs AS (
    SELECT status, run_id AS subject_id, object_name, load_type AS label,
           {to_utc_timestamp("start_time")} AS start_time, error_message
    FROM etl_run_log)
SELECT 'NOT_SUCCESSFUL' AS finding, * EXCLUDE (status) FROM runs
WHERE start_time >= TIMESTAMP '2026-07-30 12:00:00' AND NOT {word("status", "success", "succeeded")}
UNION ALL SELECT 'STUCK', * EXCLUDE (status) FROM runs
WHERE start_time < TIMESTAMP '2026-08-01 09:00:00' AND {word("status", "running")}
UNION ALL SELECT 'RULE_ERROR', rule_id, object_name, check_name, NULL, NULL
FROM {built_in_rules()} WHERE column_name IS NULL"""

_LAYER_COUNTS = union_per_object(lambda name: f"""
    SELECT count(*) AS raw_rows, (SELECT count(*) FROM {columns([name])})::INT AS raw_columns,
           count(DISTINCT record_id) AS distinct_keys,
           (SELECT count(*) FROM {current(name)}) AS staged_rows, max(version) AS cursor_at,
           (SELECT count(*) FROM critical WHERE object_name = '{name}') AS critical_open
    FROM {history(name)}""")

VALIDATE_LAYERS = f"""
WITH critical AS MATERIALIZED (FROM {_FAILURES} WHERE {_IS_CRITICAL})
SELECT *, CASE WHEN raw_rows IS NULL THEN 'ERROR' ELSE 'PASS' END AS validation_status
FROM (SELECT DISTINCT object_name FROM rule_catalog) FULL JOIN {_LAYER_COUNTS} USING (object_name)"""

_DUPLICATE_KEY_COUNTS = union_per_object(
    lambda name: f"SELECT count(*) - count(DISTINCT record_id) AS detail FROM {current(name)}"
)

SMOKE_TESTS = f"""
WITH critical AS MATERIALIZED (FROM {_FAILURES} WHERE {_IS_CRITICAL}),
clean AS (
    SELECT record_id FROM {current("campaign")} UNION SELECT record_id FROM {current("campaign", JUNE)}),
tests AS (
    SELECT 'staging_unique_id' AS test_name, * FROM {_DUPLICATE_KEY_COUNTS}
    UNION ALL SELECT 'dq_zero_critical', object_name, count(record_id)
    FROM (SELECT DISTINCT object_name FROM rule_catalog WHERE {_IS_CRITICAL})
    LEFT JOIN critical USING (object_name) GROUP BY object_name
    UNION ALL SELECT 'clean_unique_id', 'campaign', count(*) - count(DISTINCT record_id) FROM clean
    UNION ALL SELECT 'critical_in_clean', 'campaign', count(*) FROM clean
    WHERE record_id IN (SELECT record_id FROM critical WHERE object_name = 'campaign')
    UNION ALL SELECT 'clean_vs_staging', 'campaign',
                     count(*) - (SELECT count(*) FROM {current("campaign")}) FROM clean)
SELECT *, CASE WHEN detail = 0 THEN 'PASS' WHEN test_name = 'clean_vs_staging' THEN 'WARN'
               ELSE 'FAIL' END AS result
FROM tests"""

RECENT_RULE_RESULTS = f"""
SELECT run_no AS run_id, r.object_name, count(*) AS rules, {count_if("check_status = 'FAIL'")} AS failing_rules,
       {count_if("check_status = 'ERROR'")} AS broken_rules, coalesce(sum(rows_checked), 0)::BIGINT AS verdicts,
       coalesce(sum(failed_count), 0)::BIGINT AS failures
FROM ({build_incremental_results_sql(*MONTHLY_CUTOFFS)}) JOIN rule_catalog r USING (rule_id)
WHERE run_no > 1 GROUP BY ALL"""
