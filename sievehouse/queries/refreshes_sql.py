"""DuckDB SQL equivalents of the end-to-end refresh queries."""

from sievehouse.queries.cleaning_sql import cleaned, build_latest_upserts_sql
from sievehouse.queries.common_sql import (
    JULY,
    JUNE,
    MONTHLY_CUTOFFS,
    current,
    history,
    incremental_check_results,
    union_per_object,
    per_run,
    count_if,
    trim,
    to_utc_timestamp,
    value,
    verdicts,
    word,
)

_IS_CRITICAL = word("severity", "critical")

CAMPAIGN_END_TO_END = f"""
WITH landed AS MATERIALIZED {per_run(lambda cutoff: history("campaign", cutoff), MONTHLY_CUTOFFS)},
staging_cursors AS (SELECT run_no + 1 AS run_no, max(version) AS mark FROM landed GROUP BY ALL),
last_change AS (
    SELECT DISTINCT run_no, record_id,
           max(run_no) FILTER (mark IS NULL OR version > mark)
               OVER (PARTITION BY record_id ORDER BY run_no) AS staged_in
    FROM landed LEFT JOIN staging_cursors USING (run_no)),
staged AS MATERIALIZED (
    SELECT l.run_no, staged_in, c.* EXCLUDE (run_no)
    FROM last_change l JOIN {per_run(cleaned, MONTHLY_CUTOFFS)} c
      ON c.run_no = staged_in AND c.record_id = l.record_id),
check_cursors AS (
    SELECT run_no, max(max(version)) OVER (
        ORDER BY run_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
    FROM staged GROUP BY run_no),
checks AS (
    SELECT s.run_no AS checked_in, rule_id, severity, s.record_id, failed
    FROM staged s JOIN check_cursors USING (run_no)
    JOIN {per_run(lambda cutoff: verdicts(cutoff, ("campaign",)), MONTHLY_CUTOFFS)} v
      ON v.run_no = staged_in AND v.record_id = s.record_id
    WHERE mark IS NULL OR s.version > mark),
open_after AS MATERIALIZED (
    SELECT run_no, rule_id, severity, record_id
    FROM (SELECT *, unnest(range(checked_in, 4)) AS run_no FROM checks)
    GROUP BY ALL HAVING arg_max(failed, checked_in))
SELECT record_id, systemmodstamp, status_clean, clean_flag, created_run, updated_run,
       (SELECT count(*) FROM open_after o WHERE o.run_no = 3 AND o.record_id = clean.record_id)
           AS open_exceptions,
       has_alert
FROM {build_latest_upserts_sql(f"FROM range(1, 4) EXCEPT SELECT run_no FROM open_after WHERE {_IS_CRITICAL}")} clean"""

_STAGED_COUNTS = union_per_object(lambda name: f"""
    WITH earlier AS (SELECT count(*) AS n, max(version) AS mark FROM {current(name, JULY)})
    SELECT 1 AS run_no, n AS staged_rows, n AS batch_rows FROM earlier
    UNION ALL SELECT 2, count(*), {count_if("mark IS NULL OR version > mark")}
    FROM (SELECT version, (SELECT mark FROM earlier) AS mark FROM {current(name)})""")

REFRESH_ALL_OBJECTS = f"""
WITH open_after AS (
    SELECT after_run AS run_no, object_name, rule_id, severity, record_id
    FROM (SELECT *, unnest(range(run_no, 3)) AS after_run FROM {incremental_check_results((JULY, None))}) v
    GROUP BY ALL HAVING arg_max(failed, v.run_no))
SELECT run_no::INT AS run_no, object_name, staged_rows, batch_rows, count(rule_id) AS open_exceptions,
       {count_if(_IS_CRITICAL)} AS open_critical,
       CASE WHEN object_name = 'campaign' AND open_critical > 0 THEN 'Failed' ELSE 'Success' END
           AS status
FROM {_STAGED_COUNTS} LEFT JOIN open_after USING (run_no, object_name)
GROUP BY run_no, object_name, staged_rows, batch_rows"""


def _cross_record_failures(cutoff: str | None) -> str:
    campaigns_sql = current("campaign", cutoff)
    item_code_expr = f"upper({value('donation_item_code__c')})"
    return f"""(
        SELECT 'campaign' AS object_name, 'CAM-010' AS check_name, record_id, parentid AS shown FROM {campaigns_sql}
        WHERE {value("parentid")} NOT IN (SELECT {trim("id")} FROM {campaigns_sql})
        UNION ALL
        SELECT 'item', 'GAU-013', record_id, donation_item_code__c FROM {current("item", cutoff)}
        QUALIFY count({item_code_expr}) OVER (PARTITION BY {item_code_expr}) > 1
        UNION ALL
        SELECT 'sponsorship_unit', 'SU-009', record_id, sponsorship__c FROM {current("sponsorship_unit", cutoff)}
        WHERE {value("sponsorship__c")} IN (SELECT {trim("id")} FROM {history("sponsorship", cutoff)} WHERE deleted))"""


_RECEIVED_RECORDS = f"""
    SELECT left(id, 18) AS record_id,
           CASE WHEN {to_utc_timestamp("_etl_extracted_at_utc")} < TIMESTAMP '{JUNE}' THEN 1
                WHEN {to_utc_timestamp("_etl_extracted_at_utc")} < TIMESTAMP '{JULY}' THEN 2 ELSE 3 END AS run_no
    FROM raw_"""

RECHECK_CROSS_RECORD_RULES = f"""
WITH failures AS (
    SELECT *, run_no - row_number() OVER (PARTITION BY check_name, record_id ORDER BY run_no) AS episode
    FROM {per_run(_cross_record_failures, MONTHLY_CUTOFFS)}),
entries AS (
    SELECT object_name, check_name, record_id, episode, min(run_no) AS opened_run,
           nullif(max(run_no) + 1, 4) AS resolved_run, arg_max(shown, run_no) AS exception_value
    FROM failures GROUP BY ALL)
SELECT check_name, record_id, opened_run, resolved_run, exception_value,
       NOT EXISTS (
           FROM {union_per_object(lambda name: _RECEIVED_RECORDS + name)} r
           WHERE r.object_name = e.object_name AND r.record_id = e.record_id AND r.run_no = e.opened_run
       ) AS opened_indirectly
FROM entries e"""
