"""Rules, cleaning spec and reporting dimension for fundraising campaigns."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from sievehouse.functions.numbers import as_amount
from sievehouse.functions.sql import is_in, literal, named
from sievehouse.functions.text import (
    as_boolean,
    blank,
    equals_any_ignore_case,
    format_key_values,
    matches,
    trimmed,
    upper_trimmed,
)
from sievehouse.functions.times import TODAY, as_date
from sievehouse.operators import checks
from sievehouse.operators.cleaning import AlertRule, CleanSpec, standardize
from sievehouse.operators.joins import join_lookup
from sievehouse.operators.rules import CRITICAL, HIGH, LOW, MEDIUM, Rule
from sievehouse.specs import KEY

OBJECT = "campaign"
WON = "amountwonopportunities"
ALL = "amountallopportunities"
IS_ACTIVE = equals_any_ignore_case("isactive", "true")

# Canonical statuses in the clean table, and the default for a missing status.
STANDARD_STATUSES = ("In Progress", "Completed", "Planned", "Aborted")
DEFAULT_STATUS = "Aborted"

# Proposed allowlists for statuses and currencies in the CRM.
ALLOWED_STATUSES = (
    "active",
    "planned",
    "inactive",
    "completed",
    "aborted",
    "in progress",
)
ALLOWED_CURRENCIES = ("GBP", "USD", "EUR", "CAD", "AUD", "SAR")

# Report-only rules that list a column's values until an allowlist is approved.
LISTINGS = {"CAM-004": "status", "CAM-006": "currencyisocode", "CAM-016": "region__c"}

CORRECTABLE_COLUMNS = ("name", "status", "currencyisocode", "startdate", "enddate", WON)

# Maps each suspected redundant amount column to the columns whose sum it may duplicate.
SUSPECTED_COPIES = {
    **{
        name: (f"hierarchy{name}",)
        for name in ("expectedrevenue", "budgetedcost", "actualcost", ALL, WON)
    },
    "available_amount__c": ("donation_value__c",),
    "pledged_amount__c": ("remaining_pledge_amount__c", "total_funds_allocated__c"),
}

_rule = partial(Rule, OBJECT)
_WON_ABOVE_ALL = checks.not_greater(WON, ALL).showing(Won=WON, All=ALL)

RULES = (
    _rule("CAM-001", CRITICAL, checks.not_blank("id"), "Id is missing"),
    _rule("CAM-002", CRITICAL, checks.valid_record_id("id"), "Id is malformed"),
    _rule("CAM-003", HIGH, checks.not_blank("name"), "Name is missing"),
    _rule(
        "CAM-005",
        HIGH,
        checks.date_order("startdate", "enddate"),
        "Starts after it ends",
    ),
    _rule("CAM-007", MEDIUM, checks.at_least("budgetedcost"), "Budget is negative"),
    _rule("CAM-008", MEDIUM, _WON_ABOVE_ALL, "Won more than its total"),
    _rule(
        "CAM-009",
        MEDIUM,
        checks.forbidden_combination(
            IS_ACTIVE,
            equals_any_ignore_case("status", "completed", "aborted"),
            show=("status", "isactive"),
        ),
        "Finished but still active",
    ),
    _rule(
        "CAM-010",
        HIGH,
        checks.parent_exists("parentid"),
        "Parent is no current campaign",
    ),
    _rule(
        "CAM-011",
        LOW,
        checks.not_expired("enddate", when=IS_ACTIVE),
        "Ended but still active",
    ),
    _rule(
        "CAM-012",
        LOW,
        checks.not_greater(
            "actualcost",
            "budgetedcost",
            factor=2,
            when=f"{as_amount('budgetedcost')} > 0",
        ),
        "Cost more than twice its budget",
    ),
    _rule(
        "CAM-013",
        MEDIUM,
        checks.not_greater(
            "numberofopportunities", "hierarchynumberofopportunities", integers=True
        ),
        "Has more gifts than its whole hierarchy",
    ),
    _rule(
        "CAM-014",
        LOW,
        checks.columns_equal("casesafe_campaign_id__c", "id"),
        "Case-safe id differs from the id",
    ),
    _rule(
        "CAM-015",
        LOW,
        checks.integer_between("year__c", 2000, f"year({TODAY}) + 1", length=4),
        "Year is not between 2000 and next year",
    ),
    _rule(
        "CAM-016", LOW, checks.report_values("region__c"), "Region is listed for review"
    ),
    _rule(
        "CAM-017",
        HIGH,
        checks.valid_boolean("isdeleted"),
        "Deletion flag is unreadable",
    ),
    _rule(
        "CAM-URL-001",
        MEDIUM,
        checks.pattern(
            "fundraising_page_url__c", like=("https://%", "http://%", "www.%")
        ),
        "Fundraising page is no web address",
    ),
)

LIST_RULES = (
    _rule(
        "CAM-004",
        HIGH,
        checks.allowed_values("status", ALLOWED_STATUSES),
        "Unlisted status",
    ),
    _rule(
        "CAM-006",
        MEDIUM,
        checks.allowed_values("currencyisocode", ALLOWED_CURRENCIES),
        "Unlisted currency",
    ),
)

GATE_RULES = tuple(rule for rule in RULES if rule.is_critical)

OVERRUN_ALERT = AlertRule(
    "CAM-008",
    MEDIUM,
    "The amount won exceeds the amount of all gifts",
    replace(
        _WON_ABOVE_ALL,
        evidence=format_key_values(
            "; ", Won=WON, All=ALL, Excess=f"{as_amount(WON)} - {as_amount(ALL)}"
        ),
    ),
    column=WON,
)


def _normalize_status(status: str) -> str:
    """Build a SQL expression that maps a status to its canonical form.

    Up to four consecutive spaces or tabs collapse to one space. Unknown statuses are left in lowercase.
    """
    normalized = (
        rf"coalesce(trim(regexp_replace(lower({status}), '[ \t]{{1,4}}', ' ')), '')"
    )
    status_mapping = {"": DEFAULT_STATUS} | {
        name.lower(): name for name in STANDARD_STATUSES
    }
    when_clauses = " ".join(
        f"WHEN {literal(raw)} THEN {literal(name)}"
        for raw, name in status_mapping.items()
    )
    return f"CASE {normalized} {when_clauses} ELSE {normalized} END"


CLEAN = CleanSpec(
    OBJECT,
    fields={
        "status_clean": _normalize_status("status"),
        "currency_clean": upper_trimmed("currencyisocode"),
        "is_active": as_boolean("isactive"),
        "start_date": as_date("startdate"),
        "end_date": as_date("enddate"),
        "year_clean": f"year({as_date('startdate')})",
        "amount_won": as_amount(WON),
    },
    reviews={
        "CAM-003 Name missing": blank("name"),
        "invalid StartDate": "startdate IS NOT NULL AND start_date IS NULL",
        "invalid EndDate": "enddate IS NOT NULL AND end_date IS NULL",
        "CAM-005 StartDate after EndDate": "start_date > end_date",
        "CAM-006 currency not a 3-letter code": "NOT "
        + matches("currency_clean", r"^[A-Z]{3}\z"),
        "CAM-004 status not in standard picklist": (
            matches("status", r"^[ \t]*\z")
            + f" OR NOT {is_in('status_clean', STANDARD_STATUSES)}"
        ),
        "CAM-017 IsActive not boolean": "isactive IS NOT NULL AND is_active IS NULL",
    },
    alerts=(
        OVERRUN_ALERT,
        AlertRule(
            "CAM-004",
            HIGH,
            f"A missing status became {DEFAULT_STATUS}",
            checks.not_blank("status"),
            auto_fixed=True,
        ),
        AlertRule(
            "CAM-006",
            MEDIUM,
            "The currency code was tidied",
            checks.forbidden_combination(
                f"currencyisocode <> {upper_trimmed('currencyisocode')}",
                show=("currencyisocode",),
            ),
            auto_fixed=True,
        ),
    ),
    inputs=(
        "name",
        "status",
        "currencyisocode",
        "isactive",
        "startdate",
        "enddate",
        WON,
        ALL,
    ),
)

# Maps each raw column that cleaning rewrites to an expression for its clean value as a string.
CLEAN_TEXTS = {
    "status": "status_clean",
    "currencyisocode": "currency_clean",
    "isactive": "CAST(CAST(is_active AS INT) AS STRING)",
    "year__c": "CAST(year_clean AS STRING)",
}


def dimension_rows(staged: DataFrame) -> DataFrame:
    """Return the campaign dimension attributes, including each campaign's parent name."""
    dimension_df = standardize(staged, CLEAN).select(
        KEY,
        *named(
            campaign_name="name",
            campaign_type="type",
            campaign_status="status_clean",
            is_active="is_active",
            parent_campaign_id=trimmed("parentid"),
            department="department__c",
            source="source__c",
            region="region__c",
            country="country__c",
            currency="currency_clean",
            campaign_year="year_clean",
            campaign_code="code__c",
            owner_id="ownerid",
            record_type="recordtypeid",
        ),
    )
    parents_df = staged.select(
        *named(parent_campaign_id=KEY, parent_campaign_name="name")
    )
    return join_lookup(dimension_df, parents_df, ["parent_campaign_id"])
