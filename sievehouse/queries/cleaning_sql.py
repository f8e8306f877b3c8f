"""DuckDB SQL for the cleaning queries."""

from __future__ import annotations

from sievehouse.queries.common_sql import (
    DECIMAL_PATTERN,
    JUNE,
    MONTHLY_CUTOFFS,
    amount,
    any_blank,
    unpivot_columns,
    current,
    date,
    is_malformed_id,
    per_run,
    count_if,
    token,
    trim,
    cast_if_matches,
    any_unparseable,
    to_utc_timestamp,
    value,
    word,
)

_WON = amount("amountwonopportunities")
_ALL = amount("amountallopportunities")
_NORMALIZED_STATUS = trim(
    "replace(replace(replace(lower(status), chr(9), ' '), '  ', ' '), '  ', ' ')"
)
_PICKLIST = """MAP {
    'in progress': 'In Progress', 'completed': 'Completed', 'planned': 'Planned', 'aborted': 'Aborted'
}"""


def cleaned(cutoff: str | None = None) -> str:
    """Select current campaigns with their cleaned values and the ``has_alert`` and ``shuts_gate`` flags."""
    return f"""(
    SELECT *, coalesce({_PICKLIST}[{_NORMALIZED_STATUS}], nullif({_NORMALIZED_STATUS}, ''), 'Aborted') AS status_clean,
           upper({value("currencyisocode")}) AS currency_clean, {token("isactive")} AS is_active,
           {date("startdate")} AS start_date, {date("enddate")} AS end_date,
           year(start_date)::INT AS year_clean,
           list_aggregate([
               CASE WHEN {any_blank("name")} THEN 'CAM-003 Name missing' END,
               CASE WHEN (startdate IS NULL) <> (start_date IS NULL) THEN 'invalid StartDate' END,
               CASE WHEN (enddate IS NULL) <> (end_date IS NULL) THEN 'invalid EndDate' END,
               CASE WHEN start_date > end_date THEN 'CAM-005 StartDate after EndDate' END,
               CASE WHEN NOT regexp_full_match(currency_clean, '[A-Z]{{3}}')
                    THEN 'CAM-006 currency not a 3-letter code' END,
               CASE WHEN NOT map_contains({_PICKLIST}, {_NORMALIZED_STATUS})
                    THEN 'CAM-004 status not in standard picklist' END,
               CASE WHEN (isactive IS NULL) <> (is_active IS NULL)
                    THEN 'CAM-017 IsActive not boolean' END
           ], 'string_agg', '; ') AS review_reason,
           CASE WHEN review_reason IS NULL THEN 'CLEAN' ELSE 'REVIEW' END AS clean_flag,
           ({_WON} > {_ALL}) IS TRUE AS has_alert, {any_blank("id")} OR {is_malformed_id("id")} AS shuts_gate
    FROM {current("campaign", cutoff)})"""


def build_latest_upserts_sql(run_numbers_sql: str) -> str:
    """Select the latest ``staged`` row per key among those past the watermark in the given runs."""
    return f"""(
    WITH cursors AS (
        SELECT run_no, lag(max(version) IGNORE NULLS) OVER (ORDER BY run_no) AS mark
        FROM staged WHERE run_no IN ({run_numbers_sql}) GROUP BY run_no)
    SELECT *, min(run_no) OVER (PARTITION BY record_id) AS created_run, run_no AS updated_run
    FROM staged JOIN cursors USING (run_no) WHERE mark IS NULL OR version > mark
    QUALIFY run_no = max(run_no) OVER (PARTITION BY record_id))"""


OPEN_GATE_RUNS = "SELECT run_no FROM staged GROUP BY ALL HAVING NOT bool_or(shuts_gate)"

CLEAN_CAMPAIGN_REBUILD = f"""
SELECT record_id, status_clean, currency_clean, is_active, start_date, end_date, year_clean,
       clean_flag, review_reason
FROM {cleaned()} QUALIFY NOT bool_or(shuts_gate) OVER ()"""

CLEAN_CAMPAIGN_INCREMENTAL = f"""
WITH staged AS MATERIALIZED {per_run(cleaned, MONTHLY_CUTOFFS)}
SELECT record_id, systemmodstamp, currency_clean, is_active, start_date, created_run, updated_run
FROM {build_latest_upserts_sql(OPEN_GATE_RUNS)}"""

SYNC_CAMPAIGN_ALERTS = f"""
WITH staged AS MATERIALIZED {per_run(cleaned, (JUNE, None))}
SELECT record_id, 'CAM-008' AS check_name, 'MEDIUM' AS severity,
       format('Won={{}}; All={{}}; Excess={{}}', amountwonopportunities, amountallopportunities,
              ({_WON}::DECIMAL(28, 2) - {_ALL})::VARCHAR) AS current_value,
       false AS cleaned, 'Open' AS alert_status, updated_run AS raised_run
FROM {build_latest_upserts_sql("1, 2")} WHERE has_alert"""

CLEAN_BEFORE_AFTER = f"""
SELECT * FROM (
    SELECT record_id, unnest(['status', 'currencyisocode', 'isactive', 'year__c']) AS field_name,
           unnest([status, currencyisocode, isactive, year__c]) AS before_value,
           unnest([status_clean, currency_clean, is_active::INT::VARCHAR, year_clean::VARCHAR])
               AS after_value
    FROM {cleaned()})
WHERE coalesce(before_value, '') <> coalesce(after_value, '')"""

CLEAN_CHANGE_SUMMARY = f"""
WITH changes AS MATERIALIZED ({CLEAN_BEFORE_AFTER})
SELECT count(*) AS total_campaigns, {count_if("clean_flag = 'CLEAN'")} AS ready_no_review,
       {count_if("clean_flag = 'REVIEW'")} AS needs_review,
       (SELECT count(*) FROM changes WHERE field_name = 'status') AS status_fixed,
       (SELECT count(*) FROM changes WHERE field_name = 'currencyisocode') AS currency_fixed,
       (SELECT count(*) FROM changes WHERE field_name = 'isactive') AS isactive_fixed,
       (SELECT count(*) FROM changes WHERE field_name = 'year__c') AS year_fixed,
       {count_if(any_blank("status"))} AS status_defaulted
FROM {cleaned()}"""

_CORRECTABLE_FIELDS = (
    "name",
    "status",
    "currencyisocode",
    "startdate",
    "enddate",
    "amountwonopportunities",
)
_LATEST_APPROVED_CORRECTIONS = f"""(
    SELECT record_id, lower({trim("field_name")}) AS field, new_value FROM campaign_correction
    WHERE {word("status", "approved")} AND {word("field_name", *_CORRECTABLE_FIELDS)}
    QUALIFY row_number() OVER (
        PARTITION BY record_id, field ORDER BY decided_at DESC NULLS LAST, correction_id DESC) = 1)"""
_CORRECTED_COLUMNS = ", ".join(
    f"""CASE WHEN bool_or(field = '{name}') THEN max(new_value) FILTER (field = '{name}')
             ELSE max({name}) END AS {name}"""
    for name in _CORRECTABLE_FIELDS
)

APPLY_CORRECTIONS = f"""
WITH edited AS (
    SELECT record_id, {_CORRECTED_COLUMNS}, count(field)::INT AS fields_corrected,
           CASE WHEN NOT has_alert THEN NULL
                WHEN bool_or(field = 'amountwonopportunities') THEN 'Resolved'
                ELSE 'Open' END AS alert_status
    FROM {cleaned()} LEFT JOIN {_LATEST_APPROVED_CORRECTIONS} USING (record_id) GROUP BY record_id, has_alert)
SELECT record_id, name, status, upper({value("currencyisocode")}) AS currency_clean,
       {date("startdate")} AS start_date, {date("enddate")} AS end_date, {_WON} AS amount_won,
       fields_corrected, alert_status
FROM edited"""

CORRECTION_QUEUE = f"""
SELECT coalesce(upper({value("q.status")}), '<NULL/BLANK>') AS queue_status, count(*) AS corrections,
       count(DISTINCT q.record_id) AS campaigns, {count_if("c.id IS NULL")} AS unknown_records,
       {to_utc_timestamp("max(decided_at)")} AS last_decided_at
FROM campaign_correction q LEFT JOIN {current("campaign")} c ON q.record_id = c.record_id
GROUP BY ALL"""

ALERT_SUMMARY = f"""
SELECT *, count(*) AS alerts FROM (
    SELECT 'CAM-008' AS check_name, alert_status, 'MEDIUM' AS severity, 'Needs a person' AS action
    FROM ({APPLY_CORRECTIONS}) WHERE alert_status IS NOT NULL
    UNION ALL SELECT 'CAM-004', 'Resolved', 'HIGH', 'Auto-fixed'
    FROM {current("campaign")} WHERE {any_blank("status")}
    UNION ALL SELECT 'CAM-006', 'Resolved', 'MEDIUM', 'Auto-fixed'
    FROM {cleaned()} WHERE currencyisocode <> currency_clean)
GROUP BY ALL"""

APPLY_AUTO_FIXES = f"""
SELECT record_id, replace(c.mobilephone, ',', ';') AS mobilephone,
       replace(c.mailingcity, ',', ';') AS mailingcity,
       (c.mobilephone LIKE '%,%' IS TRUE)::INT + (c.mailingcity LIKE '%,%' IS TRUE)::INT
           AS fixes_applied
FROM {current("contact")} c"""

_BALANCES = f"""(
    SELECT record_id, total_non_zakat_credit__c, total_zakat_credit__c, npsp__total_allocations__c
    FROM {current("item")})"""

FIX_EXPONENT_AMOUNTS = f"""
SELECT record_id, column_name, cell AS old_value,
       {cast_if_matches("cell", DECIMAL_PATTERN + "[eE][+-]?[0-9]+", "DECIMAL(18, 2)")} AS new_value,
       CASE WHEN new_value IS NULL THEN 'OPEN' ELSE 'FIXED' END AS outcome
FROM ({unpivot_columns(_BALANCES, "record_id")}) WHERE {any_unparseable(amount, "cell")}"""

# Surrogate keys are omitted because their exact values are implementation-defined.
CAMPAIGN_DIMENSION_ATTRIBUTES = f"""
WITH staged AS MATERIALIZED {per_run(cleaned, (JUNE, None))}
SELECT c.record_id AS campaign_id, c.name AS campaign_name, c.type AS campaign_type,
       c.department__c AS department, c.ownerid AS owner_id, c.currency_clean AS currency,
       c.year_clean AS campaign_year, {value("c.parentid")} AS parent_campaign_id,
       p.name AS parent_campaign_name, min(c.run_no) OVER (PARTITION BY c.record_id) AS first_run
FROM staged c LEFT JOIN staged p ON p.run_no = c.run_no AND p.record_id = {value("c.parentid")}
QUALIFY c.run_no = max(c.run_no) OVER (PARTITION BY c.record_id)"""

REGENERATE_EXTERNAL_IDS = f"""
WITH contacts AS MATERIALIZED (
    SELECT record_id, upper({value("external_id__c")}) AS held,
           {value("email")} || '_' || {value("regional_office_code__c")} AS proposed_id
    FROM {current("contact")}),
lacking AS (
    SELECT *, count(*) OVER (PARTITION BY upper(proposed_id)) AS claims,
           (SELECT min(record_id) FROM contacts h WHERE h.held = upper(c.proposed_id)) AS holder_id
    FROM contacts c WHERE held IS NULL)
SELECT record_id, proposed_id,
       CASE WHEN proposed_id IS NULL THEN 'NO_SOURCE' WHEN holder_id IS NOT NULL THEN 'TAKEN'
            WHEN claims > 1 THEN 'CONTESTED' ELSE 'FILLED' END AS outcome,
       holder_id
FROM lacking"""
