"""DuckDB SQL for the watchlist, duplicate, hierarchy and financial reports."""

from sievehouse.queries.common_sql import (
    amount,
    current,
    date,
    newest,
    count_if,
    time,
    any_unparseable,
    value,
    word,
)

_AMOUNT_COLUMNS = ("amountwonopportunities", "amountallopportunities")
_AMOUNT_DISCREPANCIES = f"""(
    SELECT *, {amount(_AMOUNT_COLUMNS[0])} AS amount_won, {amount(_AMOUNT_COLUMNS[1])} AS amount_all,
           (amount_won::DECIMAL(28, 2) - amount_all)::DECIMAL(19, 2) AS excess
    FROM {current("campaign")})"""

DISCREPANCY_TOP = f"""
SELECT record_id,
       row_number() OVER (ORDER BY excess DESC, version DESC NULLS LAST, record_id)::INT
           AS excess_rank,
       name, amount_won, amount_all, excess
FROM {_AMOUNT_DISCREPANCIES} WHERE excess > 0 QUALIFY excess_rank <= 100"""

DISCREPANCY_SUMMARY = f"""
SELECT count(*) AS issue_rows, {count_if("amount_all < 0")} AS negative_all_rows,
       min(excess) AS min_excess, max(excess) AS max_excess,
       (((2000000 * sum(excess))::HUGEINT + count(*)) // nullif(2 * count(*), 0)
           * 0.000001)::DECIMAL(23, 6) AS mean_excess,
       (SELECT {count_if(any_unparseable(amount, *_AMOUNT_COLUMNS))} FROM {current("campaign")}) AS parse_issue_rows
FROM {_AMOUNT_DISCREPANCIES} WHERE excess > 0"""

VIOLATIONS_BY_YEAR = f"""
SELECT year({time("npsp__startdate__c")})::INT AS start_year, count(*) AS violations
FROM {current("recurring_donation")}
WHERE {time("npsp__startdate__c")} > {time("npsp__enddate__c")} GROUP BY ALL"""

FAILED_PAYMENT_WATCHLIST = f"""
SELECT record_id, {amount("number_of_failed_payments__c", "DECIMAL(18, 4)")} AS failed_payments,
       {amount("npe03__amount__c")} AS amount, {value("npe03__contact__c")} AS contact_id
FROM {current("recurring_donation")}
WHERE {word("npsp__status__c", "active")} AND failed_payments >= 3"""

EXPIRED_CARD_WATCHLIST = f"""
SELECT record_id, npsp__paymentmethod__c AS payment_method, {date("npsp__enddate__c")} AS end_date,
       (DATE '2026-08-01' - end_date)::INT AS days_past
FROM {current("recurring_donation")}
WHERE {word("npsp__status__c", "active")} AND payment_method ILIKE '%card%'
  AND {time("npsp__enddate__c")} < TIMESTAMP '2026-08-01 12:00:00'"""

ENDED_CAMPAIGN_WATCHLIST = f"""
SELECT record_id,
       row_number() OVER (ORDER BY end_date, version DESC NULLS LAST, record_id)::INT AS list_rank,
       name, status, end_date, count(*) OVER () AS total_matches
FROM (SELECT *, {date("enddate")} AS end_date FROM {current("campaign")})
WHERE {word("isactive", "true")} AND end_date < DATE '2026-08-01' QUALIFY list_rank <= 100"""

DUPLICATE_EXTERNAL_IDS = f"""
SELECT record_id, upper({value("external_id__c")}) AS match_value,
       count(*) OVER (PARTITION BY match_value) AS group_size
FROM {current("contact")} WHERE match_value IS NOT NULL QUALIFY group_size > 1"""

DONOR_MATCH_GROUPS = f"""
SELECT *, count(*) OVER donor AS group_size, min(record_id) OVER donor AS group_id
FROM (
    SELECT record_id, CASE WHEN {value("email")} IS NULL THEN 'LASTNAME' ELSE 'EMAIL' END AS match_basis,
           lower(coalesce({value("email")}, {value("lastname")})) AS match_value,
           coalesce(lower({value("regional_office_code__c")}), '') AS office
    FROM {current("contact")})
WHERE match_value IS NOT NULL
WINDOW donor AS (PARTITION BY match_basis, match_value, office) QUALIFY group_size > 1"""

DONOR_DUPLICATE_CLUSTERS = f"""
WITH RECURSIVE holds AS MATERIALIZED (
    SELECT record_id, unnest([
        'email ' || lower({value("email")}), 'external ' || lower({value("external_id__c")})]) AS link
    FROM {current("contact")}),
steps AS MATERIALIZED (
    SELECT DISTINCT a.link, b.link AS next_link FROM holds a JOIN holds b USING (record_id)),
reach AS (
    SELECT link, min(record_id) AS member FROM holds GROUP BY ALL
    UNION SELECT next_link, member FROM reach JOIN steps USING (link))
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM (SELECT record_id, min(member) AS cluster_id FROM holds JOIN reach USING (link) GROUP BY ALL)
QUALIFY cluster_size > 1"""

_ANCESTORS_CTE = f"""
WITH RECURSIVE staged AS MATERIALIZED (
    SELECT *, {value("parentid")} AS parent FROM {current("campaign")}),
walks AS (
    SELECT record_id, record_id AS reached, parent, [record_id] AS path FROM staged
    UNION ALL
    SELECT w.record_id, s.record_id, s.parent, list_append(path, s.record_id)
    FROM walks w JOIN staged s ON s.record_id = w.parent WHERE NOT list_contains(path, s.record_id))"""

CAMPAIGN_HIERARCHY_AUDIT = f"""{_ANCESTORS_CTE}
SELECT record_id,
       CASE WHEN parent IS NULL THEN 'ROOTED' WHEN parent = record_id THEN 'IN_CYCLE'
            WHEN list_contains(path, parent) THEN 'BELOW_CYCLE' ELSE 'ORPHANED' END AS hierarchy_state,
       CASE WHEN hierarchy_state NOT LIKE '%CYCLE' THEN reached END AS top_id,
       CASE WHEN hierarchy_state NOT LIKE '%CYCLE' THEN len(path)::INT - 1 END AS depth
FROM walks QUALIFY len(path) = max(len(path)) OVER (PARTITION BY record_id)"""

CAMPAIGN_HIERARCHY_ROLLUP = f"""{_ANCESTORS_CTE},
families AS (
    SELECT reached AS record_id, count(*) AS family_size,
           coalesce(sum({amount(_AMOUNT_COLUMNS[1])}), 0)::DECIMAL(28, 2) AS total_all,
           coalesce(sum({amount(_AMOUNT_COLUMNS[0])}), 0)::DECIMAL(28, 2) AS total_won
    FROM walks JOIN staged USING (record_id) GROUP BY reached)
SELECT families.*,
       ({amount("hierarchyamountwonopportunities")} - total_won)::DECIMAL(29, 2) AS won_gap
FROM families JOIN staged USING (record_id)"""

_FUND_ID = value("a.npsp__general_accounting_unit__c")

ALLOCATION_FUND_INTEGRITY = f"""
SELECT coalesce({_FUND_ID}, '<NULL/BLANK>') AS fund_id,
       coalesce(upper({value("a.currencyisocode")}), '<NULL/BLANK>') AS currency,
       CASE WHEN {_FUND_ID} IS NULL THEN 'NO_LINK' WHEN f.id IS NULL THEN 'MISSING'
            WHEN f.deleted THEN 'DELETED' WHEN {word("npsp__active__c", "true")} THEN 'ACTIVE'
            ELSE 'INACTIVE' END AS fund_state,
       count(*) AS allocations, count(*) - count({amount("npsp__amount__c")}) AS unparsed_amounts,
       coalesce(sum({amount("npsp__amount__c")}), 0)::DECIMAL(28, 2) AS total_amount
FROM {current("item_allocation")} a LEFT JOIN {newest("item")} f ON f.record_id = {_FUND_ID}
GROUP BY ALL"""

SPONSORSHIP_FUNDING_CONFLICTS = f"""
SELECT s.record_id, {value("recurring_donation__c")} AS donation_id,
       CASE WHEN donation_id IS NULL THEN 'NO_LINK' WHEN d.id IS NULL THEN 'MISSING'
            WHEN d.deleted THEN 'DELETED' WHEN {word("npsp__status__c", "closed")} THEN 'CLOSED'
            WHEN NOT {word("npsp__status__c", "active")} THEN 'NOT_ACTIVE' END AS problem,
       npsp__status__c AS donation_status
FROM {current("sponsorship")} s
LEFT JOIN {newest("recurring_donation")} d ON d.record_id = {value("recurring_donation__c")}
WHERE {word("isactive__c", "true")} AND problem IS NOT NULL"""

_DEFERRED_AMOUNT = amount("deferred_amount_in_gbp__c")

UNITS_ON_ENDED_SPONSORSHIPS = f"""
SELECT s.record_id AS sponsorship_id,
       CASE WHEN s.deleted THEN 'DELETED' ELSE 'ENDED' END AS sponsorship_state, count(*) AS units,
       coalesce(sum({_DEFERRED_AMOUNT}), 0)::DECIMAL(28, 2) AS deferred_gbp,
       {count_if(f"{_DEFERRED_AMOUNT} < 0")} AS negative_units,
       max({date("donation_date__c")}) AS last_donation_date
FROM {current("sponsorship_unit")} JOIN {newest("sponsorship")} s
  ON s.record_id = {value("sponsorship__c")}
WHERE s.deleted OR {word("status__c", "terminated", "closed", "inactive")} GROUP BY ALL"""
