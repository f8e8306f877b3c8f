"""DuckDB SQL equivalents of the rule pack queries."""

from __future__ import annotations

from collections.abc import Mapping

from sievehouse.queries.common_sql import (
    JULY,
    amount,
    any_blank,
    current,
    date,
    history,
    parse_integer,
    is_malformed_id,
    count_if,
    time,
    token,
    trim,
    union,
    any_unparseable,
    value,
    word,
)

RulePack = Mapping[str, tuple[str, str, str]]


def _format_values(*columns: str, **labelled_exprs: str) -> str:
    exprs_by_label = {name: name for name in columns} | labelled_exprs
    return " || ';' || ".join(
        f"'{label}=' || coalesce(({expr})::VARCHAR, 'NULL')"
        for label, expr in exprs_by_label.items()
    )


def _references(column: str, parent_relation: str) -> str:
    parent_ids_sql = (
        f"SELECT {trim('p.id')} FROM {parent_relation} p WHERE p.id IS NOT NULL"
    )
    return f"coalesce({value(column)} IN ({parent_ids_sql}), false)"


def _is_orphaned(column: str, parent: str) -> str:
    return f"NOT {any_blank(column)} AND NOT {_references(column, f'raw_{parent}')}"


def _has_deleted_parent(column: str, parent: str) -> str:
    return _references(column, f"(FROM {history(parent)} WHERE deleted)")


def _id_rules(prefix: str) -> RulePack:
    return {
        f"{prefix}-001": ("CRITICAL", any_blank("id"), "id"),
        f"{prefix}-002": ("CRITICAL", is_malformed_id("id"), "id"),
    }


def _missing(severity: str, *columns: str, when: str = "true") -> tuple[str, str, str]:
    evidence = columns[0] if len(columns) == 1 else _format_values(*columns)
    return severity, f"({when}) AND {any_blank(*columns)}", evidence


def _parse_rule(parser, severity: str, column: str) -> tuple[str, str, str]:
    return severity, any_unparseable(parser, column), column


def exceptions(object_name: str, rule_pack: RulePack, cutoff: str | None = None) -> str:
    """Build SQL that returns one row per rule violation in an object's current records.

    ``rule_pack`` maps each check name to its severity, failure condition and evidence expression.
    """
    violations_sql = union(
        f"""SELECT '{check_name}' AS check_name, record_id, '{severity}' AS severity,
                   {evidence} AS exception_value FROM staged WHERE {condition}"""
        for check_name, (severity, condition, evidence) in rule_pack.items()
    )
    return f"WITH staged AS MATERIALIZED {current(object_name, cutoff)} SELECT * FROM {violations_sql}"


def _campaign_pack(as_of_date: str) -> RulePack:
    is_active = word("isactive", "true")
    won_col = "amountwonopportunities"
    total_col = "amountallopportunities"
    count_col = "numberofopportunities"
    hierarchy_count_col = "hierarchynumberofopportunities"
    url_col = "fundraising_page_url__c"
    casesafe_id_col = "casesafe_campaign_id__c"
    return {
        **_id_rules("CAM"),
        "CAM-003": _missing("HIGH", "name"),
        "CAM-005": (
            "HIGH",
            f"{time('startdate')} > {time('enddate')}",
            _format_values("startdate", "enddate"),
        ),
        "CAM-007": ("MEDIUM", f"{amount('budgetedcost')} < 0", "budgetedcost"),
        "CAM-008": (
            "MEDIUM",
            f"{amount(won_col)} > {amount(total_col)}",
            _format_values(Won=won_col, All=total_col),
        ),
        "CAM-009": (
            "MEDIUM",
            f"{is_active} AND {word('status', 'completed', 'aborted')}",
            _format_values("status", "isactive"),
        ),
        "CAM-010": (
            "HIGH",
            f"NOT {any_blank('parentid')} AND NOT {_references('parentid', 'staged')}",
            "parentid",
        ),
        "CAM-011": (
            "LOW",
            f"{is_active} AND {time('enddate')} < TIMESTAMP '{as_of_date}'",
            "enddate",
        ),
        "CAM-012": (
            "LOW",
            f"""{amount("budgetedcost")} > 0
                AND {amount("actualcost")} > 2 * {amount("budgetedcost")}::DECIMAL(28, 2)""",
            _format_values("actualcost", "budgetedcost"),
        ),
        "CAM-013": (
            "MEDIUM",
            f"{parse_integer(count_col)} > {parse_integer(hierarchy_count_col)}",
            _format_values(count_col, hierarchy_count_col),
        ),
        "CAM-014": (
            "LOW",
            f"upper({value(casesafe_id_col)}) <> upper({value('id')})",
            _format_values(casesafe_id_col, "id"),
        ),
        "CAM-015": (
            "LOW",
            f"{value('year__c')} NOT IN (SELECT range::VARCHAR FROM range(2000, 2028))",
            "year__c",
        ),
        "CAM-016": ("LOW", f"NOT {any_blank('region__c')}", "region__c"),
        "CAM-017": _parse_rule(token, "HIGH", "isdeleted"),
        "CAM-URL-001": (
            "MEDIUM",
            f"NOT regexp_matches(lower({value(url_col)}), '^(https?://|www[.])')",
            url_col,
        ),
    }


CHECK_CAMPAIGNS = exceptions("campaign", _campaign_pack("2026-08-01"))

CHECK_CONTACTS = exceptions(
    "contact",
    {
        **_id_rules("CON"),
        "CON-003": _missing("HIGH", "lastname"),
        "CON-004": _missing(
            "HIGH",
            "mailingstreet",
            "mailingcity",
            "mailingpostalcode",
            "mailingcountry",
        ),
        "CON-005": _missing("HIGH", "email"),
        "CON-006": (
            "MEDIUM",
            f"""contains({trim("email")}, ' ')
                OR NOT regexp_full_match({value("email")}, '(?s).+@.+[.]..+')""",
            "email",
        ),
        "CON-007": (
            "MEDIUM",
            f"lower({value('gift_aid_status__c')}) NOT IN ('yes', 'no')",
            "gift_aid_status__c",
        ),
        "CON-008": _missing("MEDIUM", "external_id__c"),
        "CON-009": _parse_rule(token, "HIGH", "isdeleted"),
        "CON-VR-001": ("LOW", "contains(mobilephone, ',')", "mobilephone"),
        "CON-VR-002": ("LOW", "contains(mailingcity, ',')", "mailingcity"),
        "CON-VR-003": ("LOW", "contains(guardian_id__c, ',')", "guardian_id__c"),
        "CON-VR-004": _missing(
            "MEDIUM",
            "orphan_guardian_first_name__c",
            "oprhan_guardian_last_name__c",
            "orphan_guardian_relationship__c",
            "orphan_mother_not_guardian_reason__c",
            when=word("orphan_mother_is_guardian__c", "no"),
        ),
        "CON-VR-005": _missing(
            "MEDIUM",
            "orphan_mothers_cause_of_death__c",
            "orphan_mothers_date_of_death__c",
            "orphan_mother_death_verification_method__c",
            when=word("orphan_is_mother_alive__c", "no"),
        ),
    },
)

_IS_FUND_ACTIVE = word("npsp__active__c", "true")
_SAME_CODE_COUNT = f"""(
    SELECT count(*) FROM staged other
    WHERE upper({value("other.donation_item_code__c")})
        = upper({value("staged.donation_item_code__c")}))"""


def _is_false_or_null(column: str) -> str:
    return f"({column} IS NULL OR {word(column, 'false')})"


CHECK_FUND_SETUP = exceptions(
    "item",
    {
        **_id_rules("GAU"),
        "GAU-003": _missing("HIGH", "name"),
        "GAU-004": _parse_rule(token, "MEDIUM", "npsp__active__c"),
        "GAU-005": _missing("MEDIUM", "currencyisocode", when=_IS_FUND_ACTIVE),
        "GAU-006": _parse_rule(token, "HIGH", "isdeleted"),
        "GAU-010": _missing(
            "HIGH",
            "country__c",
            when=f"{_IS_FUND_ACTIVE} AND NOT {word('product_type__c', 'pledge')}",
        ),
        "GAU-011": (
            "MEDIUM",
            f"""{_IS_FUND_ACTIVE}
                AND ({any_blank("status__c")} OR {word("status__c", "inactive", "closed", "archived")})""",
            _format_values("npsp__active__c", "status__c"),
        ),
        "GAU-012": ("MEDIUM", _is_orphaned("campaign__c", "campaign"), "campaign__c"),
        "GAU-013": (
            "HIGH",
            f"{_SAME_CODE_COUNT} > 1",
            _format_values(Value="donation_item_code__c", Count=_SAME_CODE_COUNT),
        ),
        "GAU-014": _missing("HIGH", "product_type__c", when=_IS_FUND_ACTIVE),
        "GAU-018": (
            "LOW",
            f"""{_IS_FUND_ACTIVE} AND {word("product_type__c", "sponsorship", "ticket")}
                AND {_is_false_or_null("allow_single__c")} AND {_is_false_or_null("allow_recurring__c")}""",
            _format_values("product_type__c", "allow_single__c", "allow_recurring__c"),
        ),
        "GAU-019": _missing("MEDIUM", "status__c", when=_IS_FUND_ACTIVE),
        "GAU-VR-002": (
            "MEDIUM",
            f"""{word("product_type__c", "ticket")}
                AND {word("gift_aid_eligible__c", "true", "1", "yes")}""",
            _format_values("product_type__c", "gift_aid_eligible__c"),
        ),
    },
)

_NON_ZAKAT = "total_non_zakat_credit__c"
_ZAKAT = "total_zakat_credit__c"
_BALANCE_COLUMNS = (
    _NON_ZAKAT,
    _ZAKAT,
    "total_funds_available_sadaqa__c",
    "total_funds_available_zakat__c",
)

CHECK_FUND_BALANCES = exceptions(
    "item",
    {
        **{
            f"GAU-02{n}": ("HIGH", f"{column} IS NULL", column)
            for n, column in enumerate(_BALANCE_COLUMNS)
        },
        "GAU-024": _parse_rule(amount, "HIGH", _NON_ZAKAT),
        "GAU-025": _parse_rule(amount, "HIGH", _ZAKAT),
        "GAU-026": _parse_rule(amount, "MEDIUM", "npsp__total_allocations__c"),
        "GAU-VR-001": (
            "MEDIUM",
            f"{_is_false_or_null('npsp__active__c')} AND ({amount(_ZAKAT)} > 0 OR {amount(_NON_ZAKAT)} > 0)",
            _format_values(Active="npsp__active__c", Zakat=_ZAKAT, NonZakat=_NON_ZAKAT),
        ),
    },
)

_IS_DONATION_ACTIVE = word("npsp__status__c", "active")
_START = "npsp__startdate__c"
_END = "npsp__enddate__c"
_NEXT = "npe03__next_payment_date__c"
_CAMPAIGN = "npe03__recurring_donation_campaign__c"
_FAILED = "number_of_failed_payments__c"

CHECK_RECURRING_DONATIONS = exceptions(
    "recurring_donation",
    {
        **_id_rules("RD"),
        "RD-003": (
            "HIGH",
            f"{any_blank('npe03__contact__c')} AND {any_blank('npe03__organization__c')}",
            _format_values("npe03__contact__c", "npe03__organization__c"),
        ),
        "RD-004": (
            "HIGH",
            f"{_IS_DONATION_ACTIVE} AND ({amount('npe03__amount__c')} > 0) IS NOT TRUE",
            "npe03__amount__c",
        ),
        "RD-006": (
            "MEDIUM",
            f"{parse_integer('npsp__day_of_month__c')} NOT BETWEEN 1 AND 31",
            "npsp__day_of_month__c",
        ),
        "RD-007": (
            "HIGH",
            f"{time(_START)} > {time(_END)}",
            _format_values(_START, _END),
        ),
        "RD-008": (
            "HIGH",
            _is_orphaned("npe03__contact__c", "contact"),
            "npe03__contact__c",
        ),
        "RD-009": ("MEDIUM", _is_orphaned(_CAMPAIGN, "campaign"), _CAMPAIGN),
        "RD-015": _missing(
            "MEDIUM", "npsp__closedreason__c", when=word("npsp__status__c", "closed")
        ),
        "RD-016": _parse_rule(amount, "HIGH", "npe03__paid_amount__c"),
        "RD-017": _parse_rule(amount, "HIGH", "total_donation_amount__c"),
        "RD-018": _parse_rule(amount, "HIGH", "npe03__amount__c"),
        "RD-019": _parse_rule(amount, "MEDIUM", "npe03__installment_amount__c"),
        "RD-020": (
            "MEDIUM",
            f"NOT {any_blank(_FAILED)} AND ({amount(_FAILED, 'DECIMAL(18, 4)')} >= 0) IS NOT TRUE",
            _FAILED,
        ),
        "RD-022": (
            "MEDIUM",
            any_unparseable(time, _START, _END, _NEXT),
            _format_values(_START, _END, _NEXT),
        ),
        "RD-023": _missing("HIGH", _NEXT, when=_IS_DONATION_ACTIVE),
    },
)

_IS_FLAGGED_ACTIVE = word("isactive__c", "true")
_IS_ENDED = word("status__c", "terminated", "closed", "inactive")

CHECK_SPONSORSHIPS = exceptions(
    "sponsorship",
    {
        **_id_rules("SP"),
        "SP-003": _missing("HIGH", "donor__c", when=_IS_FLAGGED_ACTIVE),
        "SP-004": _missing("HIGH", "orphan__c", when=_IS_FLAGGED_ACTIVE),
        "SP-005": (
            "HIGH",
            f"{word('status__c', 'active')} AND NOT {_IS_FLAGGED_ACTIVE} OR {_IS_ENDED} AND {_IS_FLAGGED_ACTIVE}",
            _format_values("status__c", "isactive__c"),
        ),
        "SP-006": _missing("MEDIUM", "recurring_donation__c", when=_IS_FLAGGED_ACTIVE),
        "SP-007": (
            "HIGH",
            f"{time('start_date_time__c')} > {time('end_date_time__c')}",
            _format_values("start_date_time__c", "end_date_time__c"),
        ),
        "SP-008": _missing(
            "MEDIUM",
            "sponsorship_deactivation_reason__c",
            when=f"{_IS_ENDED} OR NOT {_IS_FLAGGED_ACTIVE}",
        ),
        "SP-009": ("HIGH", _is_orphaned("donor__c", "contact"), "donor__c"),
        "SP-010": (
            "HIGH",
            _is_orphaned("recurring_donation__c", "recurring_donation"),
            "recurring_donation__c",
        ),
    },
)

_LOCAL = "deferred_amount_in_lc__c"
_LOCAL_CURRENCY = "local_currency_of_deferred_funds__c"

CHECK_SPONSORSHIP_UNITS = exceptions(
    "sponsorship_unit",
    {
        **_id_rules("SU"),
        "SU-003": _missing("CRITICAL", "sponsorship__c"),
        "SU-004": (
            "CRITICAL",
            _is_orphaned("sponsorship__c", "sponsorship"),
            "sponsorship__c",
        ),
        "SU-005": (
            "HIGH",
            f"{amount('deferred_amount_in_gbp__c')} < 0",
            "deferred_amount_in_gbp__c",
        ),
        "SU-006": (
            "MEDIUM",
            f"NOT {any_blank(_LOCAL)} AND {any_blank(_LOCAL_CURRENCY)}",
            _format_values(LC=_LOCAL, Currency=_LOCAL_CURRENCY),
        ),
        "SU-007": _parse_rule(time, "MEDIUM", "donation_date__c"),
        "SU-008": (
            "LOW",
            _is_orphaned("gau_allocation__c", "item_allocation"),
            "gau_allocation__c",
        ),
        "SU-009": (
            "MEDIUM",
            _has_deleted_parent("sponsorship__c", "sponsorship"),
            "sponsorship__c",
        ),
    },
)


def _allowed_values_rule(
    severity: str, column: str, *allowed_values: str
) -> tuple[str, str, str]:
    return severity, f"NOT {word(column, *allowed_values)}", column


_CAMPAIGN_PICKLIST_RULES = {
    "CAM-004": _allowed_values_rule(
        "HIGH",
        "status",
        "active",
        "planned",
        "inactive",
        "completed",
        "aborted",
        "in progress",
    ),
    "CAM-006": _allowed_values_rule(
        "MEDIUM", "currencyisocode", "gbp", "usd", "eur", "cad", "aud", "sar"
    ),
}
_DONATION_PICKLIST_RULES = {
    "RD-005": _allowed_values_rule(
        "HIGH", "npsp__status__c", "active", "lapsed", "closed", "paused"
    )
}

CHECK_ALLOWED_VALUES = "SELECT * FROM " + union(
    [
        exceptions("campaign", _CAMPAIGN_PICKLIST_RULES),
        exceptions("recurring_donation", _DONATION_PICKLIST_RULES),
    ]
)

_YEAR = "npsp__cardexpirationyear__c"
_MONTH = "npsp__cardexpirationmonth__c"

DONATION_SCHEDULE_CHECKS = exceptions(
    "recurring_donation",
    {
        "FUTURE_START": (
            "MEDIUM",
            f"{_IS_DONATION_ACTIVE} AND {date(_START)} > DATE '2026-08-01'",
            _START,
        ),
        "NEXT_PAYMENT_FAR": (
            "MEDIUM",
            f"{_IS_DONATION_ACTIVE} AND abs({date(_NEXT)} - DATE '2026-08-01') > 45",
            _NEXT,
        ),
        "OVERPAID": (
            "MEDIUM",
            f"""{word("npsp__recurringtype__c", "fixed")}
                AND {amount("npe03__paid_amount__c")} > {amount("npe03__total__c")}""",
            _format_values("npe03__paid_amount__c", "npe03__total__c"),
        ),
        "CARD_EXPIRED": (
            "MEDIUM",
            f"""{_IS_DONATION_ACTIVE} AND npsp__paymentmethod__c ILIKE '%card%'
                AND {parse_integer(_MONTH)} BETWEEN 1 AND 12
                AND ({parse_integer(_YEAR)} < 2026 OR {parse_integer(_YEAR)} = 2026 AND {parse_integer(_MONTH)} < 8)""",
            _format_values(_YEAR, _MONTH),
        ),
    },
)

_LINK_VIOLATIONS = union(
    f"""SELECT record_id, '{column}' AS link_column, {column} AS link_value,
               CASE WHEN {_is_orphaned(column, parent)} THEN 'MISSING_PARENT'
                    WHEN {_has_deleted_parent(column, parent)} THEN 'DELETED_PARENT' END AS problem
        FROM staged"""
    for column, parent in (
        ("npsp__general_accounting_unit__c", "item"),
        ("npsp__campaign__c", "campaign"),
        ("npsp__recurring_donation__c", "recurring_donation"),
    )
)

ALLOCATION_LINK_CHECKS = f"""
WITH staged AS MATERIALIZED {current("item_allocation")}
SELECT * FROM {_LINK_VIOLATIONS} WHERE problem IS NOT NULL"""

RUN_PARITY = f"""
WITH sides AS (
    SELECT check_name, b.severity IS NOT NULL AS baseline, c.severity IS NOT NULL AS candidate
    FROM ({exceptions("campaign", _campaign_pack(JULY), JULY)}) b
    FULL JOIN ({CHECK_CAMPAIGNS}) c USING (check_name, record_id))
SELECT check_name, {count_if("baseline")} AS baseline_count, {count_if("candidate")} AS candidate_count,
       candidate_count - baseline_count AS delta,
       {count_if("baseline AND NOT candidate")} AS only_baseline,
       {count_if("candidate AND NOT baseline")} AS only_candidate,
       only_baseline + only_candidate = 0 AS at_parity
FROM (VALUES ('CAM-005'), ('CAM-008'), ('CAM-009'), ('CAM-011')) checks (check_name)
LEFT JOIN sides USING (check_name) GROUP BY check_name"""

CHECK_FUND_CHOICES = f"""
WITH fields AS (
    SELECT record_id, unnest(['GAU-CH-001', 'GAU-CH-002', 'GAU-CH-003']) AS check_name,
           unnest([donation_type__c, donation_frequency__c, stipulation__c]) AS listed
    FROM {current("item")}),
choices AS (SELECT *, unnest(string_split(listed, ';')) AS choice FROM fields WHERE NOT {any_blank("listed")})
SELECT check_name, record_id, 'LOW' AS severity, listed AS exception_value
FROM choices GROUP BY check_name, record_id, listed
HAVING bool_or(choice IS DISTINCT FROM {value("choice")}) OR count(DISTINCT lower(choice)) < count(*)"""
