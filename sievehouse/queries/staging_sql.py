"""The staging queries in DuckDB SQL."""

from sievehouse.queries.common_sql import (
    IS_LATEST_VERSION,
    JULY,
    MONTHLY_CUTOFFS,
    any_blank,
    unpivot_columns,
    current,
    history,
    newest,
    union_per_object,
    per_run,
    count_if,
    trim,
    word,
)

_CLOSED_WITHOUT_REASON = (
    f"{word('npsp__status__c', 'closed')} AND {any_blank('npsp__closedreason__c')}"
)


def _staged_by_version(*cutoffs: str | None) -> str:
    """Build SQL for each key's latest row as of the last run that detected a change to it."""
    history_sql = per_run(lambda cutoff: history("item_allocation", cutoff), cutoffs)
    latest_sql = per_run(lambda cutoff: newest("item_allocation", cutoff), cutoffs)
    return f"""(
        WITH seen AS MATERIALIZED {history_sql},
        highs AS (SELECT run_no + 1 AS run_no, max(version) AS mark FROM seen GROUP BY ALL),
        last_change AS (
            SELECT record_id, max(run_no) AS run_no FROM seen LEFT JOIN highs USING (run_no)
            WHERE mark IS NULL OR version > mark GROUP BY ALL)
        FROM {latest_sql} JOIN last_change USING (record_id, run_no) WHERE NOT deleted)"""


STAGE_LATEST_ALLOCATIONS = f"""
SELECT record_id, id, systemmodstamp, currencyisocode, npsp__general_accounting_unit__c,
       npsp__amount__c, close_date__c, notes__c, _etl_run_id
FROM {current("item_allocation")}"""

STAGE_CURATED_CONTACTS = f"""
SELECT record_id, name, email, mailingpostalcode, external_id__c, systemmodstamp,
       n > 1 AS staging_is_duplicate, CASE WHEN n > 1 THEN n ELSE 0 END AS staging_duplicate_count
FROM {current("contact")}
JOIN (SELECT record_id, count(*) AS n FROM {history("contact")} GROUP BY ALL) USING (record_id)"""

STAGE_INCREMENTAL_REFRESH = f"""
SELECT record_id, systemmodstamp, npsp__amount__c, _etl_run_id, run_no AS staged_run
FROM {_staged_by_version(*MONTHLY_CUTOFFS)}"""

STAGE_REFRESH_BY_ARRIVAL = f"""
WITH received AS (
    SELECT run_no, record_id, count(*) AS n
    FROM {per_run(lambda cutoff: history("sponsorship_unit", cutoff), MONTHLY_CUTOFFS)}
    WHERE id IS NOT NULL GROUP BY ALL),
keys AS (
    SELECT run_no, NOT deleted AS staged, n > coalesce(lag(n) OVER runs, 0) AS changed,
           NOT lag(deleted) OVER runs AS was_staged
    FROM received
    JOIN {per_run(lambda cutoff: newest("sponsorship_unit", cutoff), MONTHLY_CUTOFFS)}
    USING (run_no, record_id)
    WINDOW runs AS (PARTITION BY record_id ORDER BY run_no))
SELECT run_no, {count_if("changed")} AS changed_keys,
       {count_if("changed AND was_staged")} AS rows_deleted,
       {count_if("changed AND staged")} AS rows_inserted, {count_if("staged")} AS staged_rows
FROM (VALUES (1), (2), (3)) runs (run_no) LEFT JOIN keys USING (run_no) GROUP BY ALL"""

STAGING_DRIFT = f"""
SELECT record_id,
       CASE WHEN s.id IS NULL THEN 'MISSING' WHEN r.id IS NULL THEN 'NOT_REMOVED'
            ELSE 'STALE' END AS drift,
       s.systemmodstamp AS staged_stamp, r.systemmodstamp AS rebuilt_stamp
FROM {_staged_by_version(JULY, None)} s FULL JOIN {current("item_allocation")} r USING (record_id)
WHERE s.id IS DISTINCT FROM r.id OR s.systemmodstamp IS DISTINCT FROM r.systemmodstamp
   OR s._etl_run_id IS DISTINCT FROM r._etl_run_id"""

CHANGED_KEYS = "SELECT * FROM " + union_per_object(lambda name: f"""
    SELECT record_id, new_rows, version AS last_version, deleted AS is_deleted
    FROM {newest(name)} JOIN (
        SELECT record_id, count(*) AS new_rows FROM {history(name)}
        WHERE version > TIMESTAMP '{JULY}' GROUP BY ALL) USING (record_id)""")

HIGH_WATERMARK = "SELECT * FROM " + union_per_object(
    lambda name: f"SELECT max(version) AS cursor_at FROM {history(name)}"
)

_LOAD_COUNTS = union_per_object(lambda name: f"""
    SELECT count(*) AS rows_loaded, (
               SELECT coalesce(sum(l.rows_loaded), 0)::BIGINT FROM etl_run_log l
               WHERE l.object_name = '{name}' AND NOT {word("load_type", "refresh")}) AS expected_rows,
           {count_if("id IS NULL")} AS null_ids,
           (SELECT count(*) FROM (SELECT id FROM raw_{name} GROUP BY id HAVING count(*) > 1))
               AS duplicate_ids
    FROM raw_{name}""")

LOAD_VERIFY = f"""
SELECT object_name, rows_loaded, expected_rows,
       expected_rows > 0 AND 20 * abs(rows_loaded - expected_rows) > expected_rows AS count_warning,
       null_ids, duplicate_ids
FROM {_LOAD_COUNTS}"""

DUPLICATE_SUMMARY = "SELECT * FROM " + union_per_object(lambda name: f"""
    SELECT coalesce(sum(n), 0)::BIGINT AS live_rows, count(*) AS distinct_keys,
           {count_if("n > 1")} AS keys_with_duplicates, coalesce(sum(n - 1), 0)::BIGINT AS surplus_rows,
           coalesce(max(n), 0) AS max_rows_per_key,
           (SELECT count(*) FROM {current(name)}) AS staged_rows
    FROM (SELECT count(*) AS n FROM {history(name)}
          WHERE id IS NOT NULL AND NOT deleted GROUP BY record_id)""")

_LOADS = union_per_object(lambda name: f"""
    SELECT h._etl_run_id AS etl_run_id, count(*) AS rows_landed,
           count(DISTINCT record_id) AS distinct_keys, coalesce(max(c.n), 0) AS rows_current,
           min(version) AS min_version, max(version) AS max_version
    FROM {history(name)} h
    LEFT JOIN (SELECT _etl_run_id, count(*) AS n FROM {current(name)} GROUP BY ALL) c
      ON h._etl_run_id IS NOT DISTINCT FROM c._etl_run_id
    GROUP BY ALL""")

LINEAGE_AUDIT = f"""
SELECT loads.*, load_type, coalesce(status, 'NOT_LOGGED') AS run_status
FROM {_LOADS} loads LEFT JOIN etl_run_log ON run_id = etl_run_id"""

RAW_VS_STAGED = f"""
SELECT record_id, s.npsp__status__c AS staged_status, s.npsp__closedreason__c AS staged_reason,
       r.npsp__status__c AS raw_status, r.npsp__closedreason__c AS raw_reason,
       r.deleted AS raw_deleted,
       staged_status IS NOT DISTINCT FROM raw_status
           AND staged_reason IS NOT DISTINCT FROM raw_reason AS same_in_raw
FROM (FROM {current("recurring_donation", JULY)} WHERE {_CLOSED_WITHOUT_REASON}) s
JOIN {newest("recurring_donation")} r USING (record_id)"""

BACKFILL_CLOSED_REASONS = f"""
WITH reasons AS (
    SELECT record_id, {trim("npsp__closedreason__c")} AS proposed_reason, version AS from_version,
           count(DISTINCT {trim("npsp__closedreason__c")}) OVER (PARTITION BY record_id) AS known
    FROM {history("recurring_donation")}
    WHERE NOT {any_blank("npsp__closedreason__c")} QUALIFY {IS_LATEST_VERSION})
SELECT record_id, proposed_reason, from_version, coalesce(known, 0) AS known_reasons
FROM {current("recurring_donation")} LEFT JOIN reasons USING (record_id)
WHERE {_CLOSED_WITHOUT_REASON}"""


def _compacted_history(name: str) -> str:
    lineage_columns = "_etl_run_id, _etl_extracted_at_utc, _etl_source_object"
    return f"""
        SELECT id, systemmodstamp, last_run AS _etl_run_id, times_landed, first_extracted_at FROM (
            SELECT * EXCLUDE ({lineage_columns}), max(_etl_run_id) AS last_run, count(*) AS times_landed,
                   min(_etl_extracted_at_utc) AS first_extracted_at
            FROM raw_{name} GROUP BY ALL)"""


COMPACT_RAW_HISTORY = f"FROM {union_per_object(_compacted_history)}"


def _validity_periods(name: str) -> str:
    version_window = "OVER (PARTITION BY record_id ORDER BY version)"
    return f"""
    WITH kept AS MATERIALIZED (
        FROM {history(name)} WHERE id IS NOT NULL AND version IS NOT NULL
        QUALIFY {IS_LATEST_VERSION.replace("BY record_id", "BY record_id, version")}),
    edits AS (
        SELECT record_id, version, column_name {unpivot_columns("kept", "record_id", "version", "deleted")}
        WHERE column_name NOT IN ('id', 'isdeleted', 'createddate', 'lastmodifieddate', 'systemmodstamp')
          AND NOT starts_with(column_name, '_etl_')
        QUALIFY cell IS DISTINCT FROM lag(cell, 1, cell) OVER (PARTITION BY record_id, column_name ORDER BY version)),
    changes AS (
        SELECT record_id, version, string_agg(column_name, '; ' ORDER BY column_name) AS changed
        FROM edits GROUP BY ALL),
    marked AS (
        SELECT record_id, version, deleted, changed,
               changed IS NOT NULL OR deleted IS DISTINCT FROM lag(deleted) {version_window} AS starts
        FROM kept LEFT JOIN changes USING (record_id, version)),
    spans AS (
        SELECT record_id, period, deleted, min(version) AS version, count(*) AS versions, max(changed) AS changed
        FROM (SELECT *, {count_if("starts")} {version_window} AS period FROM marked) GROUP BY ALL)
    SELECT record_id, timezone('UTC', version) AS valid_from, timezone('UTC', lead(version) {version_window}) AS valid_to,
           deleted AS is_deleted, versions, changed AS changed_columns
    FROM spans"""


BUILD_RECORD_HISTORY = f"FROM {union_per_object(_validity_periods)}"
