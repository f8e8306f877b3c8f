"""The exact profiles and the glossary queries in DuckDB SQL."""

from sievehouse.queries.common_sql import (
    DECIMAL_PATTERN,
    OBJECTS,
    amount,
    any_blank,
    built_in_rules,
    unpivot_columns,
    columns,
    current,
    history,
    is_malformed_id,
    union_per_object,
    percent,
    count_if,
    time,
    token,
    cast_if_matches,
    union,
    value,
)

_IS_BUSINESS_COLUMN = "NOT starts_with(column_name, '_etl_')"
_CELL_VALUE = value("cell")
_UTF16_LENGTH = (
    rf"length(regexp_replace({_CELL_VALUE}, '[^\x00-\x{{FFFF}}]', 'xx', 'g'))::INT"
)
_COMPLETENESS_METRICS = f"""
    count(is_cell) - count(cell) AS null_count, count(cell) - count({_CELL_VALUE}) AS blank_count,
    count({_CELL_VALUE}) AS populated_count"""
_LENGTH_METRICS = (
    f"min({_UTF16_LENGTH}) AS min_length, max({_UTF16_LENGTH}) AS max_length"
)


def _unpivot_objects(objects=OBJECTS, rows="raw_{}".format) -> str:
    """Every cell, and for the columns of an empty table one row whose ``is_cell`` is null."""
    stored = union_per_object(
        lambda name: f"SELECT true AS is_cell, * {unpivot_columns(rows(name))}", objects
    )
    return f"{columns(objects)} LEFT JOIN {stored} USING (object_name, column_name)"


NULL_ANALYSIS = f"""
WITH counts AS (
    SELECT object_name, column_name, ordinal, count(is_cell) AS total_rows,
           count(is_cell) - count({_CELL_VALUE}) AS missing_count, count(DISTINCT cell) AS distinct_values
    FROM {_unpivot_objects()} GROUP BY ALL)
SELECT object_name, c.column_name, c.ordinal, c.total_rows, ids.distinct_values AS distinct_ids,
       c.missing_count, {percent("c.missing_count", "c.total_rows", 2, 7)} AS missing_pct,
       c.distinct_values,
       CASE WHEN missing_pct = 0 THEN 'clean' WHEN missing_pct < 5 THEN 'low'
            WHEN missing_pct < 30 THEN 'medium' ELSE 'high' END AS flag
FROM counts c JOIN counts ids USING (object_name) WHERE ids.column_name = 'id'"""

# The true number of values stands where the query has an estimate.
FIELD_PROFILE_WITH_EXACT_DISTINCT = f"""
SELECT object_name, column_name, {_COMPLETENESS_METRICS},
       {percent(f"count({_CELL_VALUE})", "count(is_cell)")} AS completeness, {_LENGTH_METRICS},
       count(DISTINCT {_CELL_VALUE}) AS approx_distinct,
       CASE WHEN populated_count = 0 THEN 'EMPTY'
            WHEN completeness < 25 THEN 'VERY_LOW_COMPLETENESS'
            WHEN completeness < 50 THEN 'LOW_COMPLETENESS'
            WHEN completeness < 90 THEN 'REVIEW_COMPLETENESS'
            WHEN approx_distinct = 1 THEN 'CONSTANT_VALUE' ELSE 'PROFILED' END AS profile_flag
FROM {_unpivot_objects()} WHERE {_IS_BUSINESS_COLUMN} GROUP BY object_name, column_name"""


def _typed_profile(all_cells: str) -> str:
    double = cast_if_matches("cell", DECIMAL_PATTERN + r"([eE][+-]?\d+)?", "DOUBLE")
    return f"""(
    WITH kinds AS (
        SELECT *, CASE
            WHEN suffix(column_name, 'id') THEN 'id'
            WHEN regexp_matches(column_name, 'date|time|stamp|created|modified') THEN 'date'
            WHEN regexp_matches(
                column_name, 'amount|total|price|balance|quantity|percent|rate|number|count')
                THEN 'number'
            WHEN regexp_matches(column_name, '^is|flag|active|deleted|enabled') THEN 'boolean'
            ELSE 'text' END AS kind
        FROM {all_cells} WHERE {_IS_BUSINESS_COLUMN}),
    parsed AS (
        SELECT *, CASE WHEN kind = 'number' AND isfinite({double}) THEN {double} END AS number,
               CASE WHEN kind = 'date' THEN {time("cell")} END AS moment,
               NOT {any_blank("cell")} AND CASE kind
                   WHEN 'id' THEN NOT {is_malformed_id("cell")} WHEN 'date' THEN moment IS NOT NULL
                   WHEN 'number' THEN number IS NOT NULL
                   WHEN 'boolean' THEN {token("cell")} IS NOT NULL ELSE true END AS fits
        FROM kinds)
    SELECT object_name, column_name, kind, {_COMPLETENESS_METRICS}, {_LENGTH_METRICS}, {count_if("fits")} AS valid_count,
           populated_count - valid_count AS invalid_count,
           CASE WHEN kind = 'number' THEN {count_if("number = 0")} END AS zero_count,
           CASE WHEN kind = 'number' THEN {count_if("number < 0")} END AS negative_count,
           min(number) AS min_number, max(number) AS max_number,
           min(moment) AS min_time, max(moment) AS max_time
    FROM parsed GROUP BY object_name, column_name, kind)"""


TYPED_PROFILE = f"""
SELECT * EXCLUDE (object_name) FROM {_typed_profile(_unpivot_objects(["recurring_donation"]))}"""

PROFILE_FINDINGS = f"""
SELECT object_name, column_name, kind, invalid_count, negative_count,
       {percent("populated_count", "null_count + blank_count + populated_count")} AS completeness,
       CASE WHEN invalid_count > 0 THEN 'INVALID_VALUES'
            WHEN completeness < 50 THEN 'VERY_LOW_COMPLETENESS'
            WHEN completeness < 90 THEN 'REVIEW_COMPLETENESS'
            WHEN negative_count > 0 THEN 'NEGATIVE_VALUES' END AS finding,
       CASE finding WHEN 'REVIEW_COMPLETENESS' THEN 'Medium' WHEN 'NEGATIVE_VALUES' THEN 'Review'
            ELSE 'High' END AS severity
FROM {_typed_profile(_unpivot_objects())} WHERE finding IS NOT NULL"""

_CURRENT_CELLS = _unpivot_objects(rows=current)

SUGGEST_RULES = f"""
WITH profile AS MATERIALIZED {_typed_profile(_CURRENT_CELLS)},
candidates AS (
    SELECT object_name, column_name, 'NOT_NULL' AS check_type,
           null_count + blank_count + populated_count AS rows_judged,
           null_count + blank_count AS would_fail
    FROM profile
    UNION ALL
    SELECT object_name, column_name,
           CASE kind WHEN 'id' THEN 'VALID_RECORD_ID' WHEN 'date' THEN 'VALID_DATETIME'
                ELSE 'VALID_BOOLEAN' END,
           populated_count, invalid_count
    FROM profile WHERE kind IN ('id', 'date', 'boolean'))
SELECT *, {percent("rows_judged - would_fail", "rows_judged")} AS pass_percentage
FROM candidates
ANTI JOIN (SELECT *, upper(kind) AS check_type FROM {built_in_rules()})
USING (object_name, column_name, check_type)
WHERE pass_percentage >= 95"""

_PICKLIST_COLUMNS = {
    "campaign": "status, currencyisocode, region__c",
    "item": """product_type__c, programme_category__c, donation_type__c, donation_frequency__c,
        stipulation__c, regional_office_code__c""",
    "recurring_donation": """npsp__status__c, npe03__installment_period__c, npsp__recurringtype__c,
        npsp__paymentmethod__c, donation_type__c, regional_office_code__c, currencyisocode""",
}

VALUE_DISTRIBUTION = f"""
SELECT object_name, column_name, coalesce({_CELL_VALUE}, '<NULL/BLANK>') AS field_value,
       count(*) AS row_count,
       row_number() OVER (
           PARTITION BY object_name, column_name ORDER BY count(*) DESC, field_value)::INT
           AS value_rank
FROM {union_per_object(lambda n: unpivot_columns(f"(SELECT {_PICKLIST_COLUMNS[n]} FROM {current(n)})"), list(_PICKLIST_COLUMNS))}
GROUP BY object_name, column_name, field_value"""

_EQUIVALENCE_CANDIDATES = {
    "expectedrevenue": ["hierarchyexpectedrevenue"],
    "budgetedcost": ["hierarchybudgetedcost"],
    "actualcost": ["hierarchyactualcost"],
    "amountallopportunities": ["hierarchyamountallopportunities"],
    "amountwonopportunities": ["hierarchyamountwonopportunities"],
    "available_amount__c": ["donation_value__c"],
    "pledged_amount__c": ["remaining_pledge_amount__c", "total_funds_allocated__c"],
}

COLUMN_EQUIVALENCE = "SELECT * FROM " + union(
    f"""
    SELECT '{left}' AS left_column, count(gap) AS comparable_rows, {count_if("gap = 0")} AS equal_rows,
           coalesce({percent("equal_rows", "comparable_rows", 2, 6)}, 0)::DECIMAL(6, 2) AS equal_pct
    FROM (SELECT {" - ".join(amount(name, "DECIMAL(19, 4)") for name in [left, *rights])} AS gap
          FROM {history("campaign")} WHERE NOT deleted)"""
    for left, rights in _EQUIVALENCE_CANDIDATES.items()
)

_SCORED_MAPPINGS = f"""(
    SELECT field_mapping_id, column_name,
           regexp_replace(lower(business_field), '[ _/-]', '', 'g') AS f,
           replace(replace(column_name, '__c', ''), '_', '') AS c,
           CASE WHEN length(column_name) > 3 AND instr(lower(notes), column_name) > 0 THEN 110
                WHEN c = f THEN 100
                WHEN column_name = 'id' AND suffix(f, 'id') THEN 95
                WHEN c = 'is' || f THEN 90
                WHEN length(f) > 3 AND suffix(c, f) THEN 80
                WHEN length(c) > 3 AND suffix(f, c) THEN 70 END AS score
    FROM field_mapping JOIN {columns()} USING (object_name)
    WHERE {any_blank("api_field")} AND {_IS_BUSINESS_COLUMN} AND score IS NOT NULL)"""

SUGGEST_FIELD_MAPPINGS = f"""
SELECT field_mapping_id,
       row_number() OVER (PARTITION BY field_mapping_id ORDER BY score DESC, column_name)::INT
           AS candidate_rank,
       column_name AS suggested_column, score AS match_score,
       CASE WHEN candidate_rank > 1 OR score < 80 THEN 'ALTERNATIVE'
            WHEN score < 100 THEN 'REVIEW_RECOMMENDED' ELSE 'HIGH_CONFIDENCE' END AS suggestion_status
FROM {_SCORED_MAPPINGS} QUALIFY candidate_rank <= 5"""

APPLY_FIELD_MAPPINGS = f"""
WITH winners AS (
    SELECT field_mapping_id, column_name,
           'Automatically suggested from metadata. Score: ' || score || '.' AS remark
    FROM {_SCORED_MAPPINGS} WHERE score >= 100
    QUALIFY count(*) OVER (PARTITION BY field_mapping_id ORDER BY score DESC) = 1)
SELECT field_mapping_id, coalesce(column_name, api_field) AS api_field,
       CASE WHEN remark IS NULL THEN mapping_status ELSE 'System Suggested - Review' END
           AS mapping_status,
       CASE WHEN remark IS NULL THEN notes WHEN {any_blank("notes")} THEN remark
            ELSE notes || ' | ' || remark END AS notes,
       remark IS NOT NULL AS updated
FROM field_mapping LEFT JOIN winners USING (field_mapping_id)"""
