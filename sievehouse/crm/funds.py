"""Data quality rules, fixes and cleaning spec for funds (items in the CRM), which gifts are allocated to."""

from __future__ import annotations

from functools import partial

from sievehouse.crm.cleaning import build_alert_rule, get_review_reasons
from sievehouse.functions.numbers import as_amount, exponent_as_amount
from sievehouse.functions.sql import all_of, any_of
from sievehouse.functions.text import (
    as_boolean,
    blank,
    equals_any_ignore_case,
    upper_trimmed,
)
from sievehouse.operators import checks, choices
from sievehouse.operators.cleaning import CleanSpec
from sievehouse.operators.fixes import Fix
from sievehouse.operators.rules import CRITICAL, HIGH, LOW, MEDIUM, Rule

OBJECT = "item"
IS_ACTIVE = equals_any_ignore_case("npsp__active__c", "true")

# Report-only rules that list a column's values until a set of allowed values is approved.
LISTINGS = {
    "GAU-007": "product_type__c",
    "GAU-008": "programme_category__c",
    "GAU-009": "donation_type__c",
    "GAU-015": "donation_frequency__c",
    "GAU-016": "stipulation__c",
    "GAU-017": "regional_office_code__c",
}

# Multi-select picklist fields, keyed by the rule that validates their format.
CHOICE_FIELDS = {
    "GAU-CH-001": "donation_type__c",
    "GAU-CH-002": "donation_frequency__c",
    "GAU-CH-003": "stipulation__c",
}

_NON_ZAKAT = "total_non_zakat_credit__c"
_ZAKAT = "total_zakat_credit__c"
_ALLOCATED = "npsp__total_allocations__c"

_rule = partial(Rule, OBJECT)
_required_if_active = partial(checks.required, when=IS_ACTIVE)


def _is_disabled(flag: str) -> str:
    return any_of(f"{flag} IS NULL", equals_any_ignore_case(flag, "false"))


SETUP_RULES = (
    _rule("GAU-001", CRITICAL, checks.not_blank("id"), "Id is missing"),
    _rule("GAU-002", CRITICAL, checks.valid_record_id("id"), "Id is malformed"),
    _rule("GAU-003", HIGH, checks.not_blank("name"), "Name is missing"),
    _rule(
        "GAU-004",
        MEDIUM,
        checks.valid_boolean("npsp__active__c"),
        "Active flag is unreadable",
    ),
    _rule(
        "GAU-005",
        MEDIUM,
        _required_if_active("currencyisocode"),
        "Active without a currency",
    ),
    _rule(
        "GAU-006",
        HIGH,
        checks.valid_boolean("isdeleted"),
        "Deletion flag is unreadable",
    ),
    _rule(
        "GAU-010",
        HIGH,
        checks.required(
            "country__c",
            when=all_of(
                IS_ACTIVE, f"NOT {equals_any_ignore_case('product_type__c', 'pledge')}"
            ),
        ),
        "Active without a country",
    ),
    _rule(
        "GAU-011",
        MEDIUM,
        checks.forbidden_combination(
            IS_ACTIVE,
            any_of(
                blank("status__c"),
                equals_any_ignore_case("status__c", "inactive", "closed", "archived"),
            ),
            show=("npsp__active__c", "status__c"),
        ),
        "Active flag and status disagree",
    ),
    _rule(
        "GAU-012",
        MEDIUM,
        checks.foreign_key("campaign__c", "raw_campaign"),
        "Unknown campaign",
    ),
    _rule(
        "GAU-013", HIGH, checks.unique("donation_item_code__c"), "Fund code is shared"
    ),
    _rule(
        "GAU-014",
        HIGH,
        _required_if_active("product_type__c"),
        "Active without a product type",
    ),
    _rule(
        "GAU-018",
        LOW,
        checks.forbidden_combination(
            IS_ACTIVE,
            equals_any_ignore_case("product_type__c", "sponsorship", "ticket"),
            _is_disabled("allow_single__c"),
            _is_disabled("allow_recurring__c"),
            show=("product_type__c", "allow_single__c", "allow_recurring__c"),
        ),
        "Takes neither single nor recurring gifts",
    ),
    _rule(
        "GAU-019", MEDIUM, _required_if_active("status__c"), "Active without a status"
    ),
    _rule(
        "GAU-VR-002",
        MEDIUM,
        checks.forbidden_combination(
            equals_any_ignore_case("product_type__c", "ticket"),
            equals_any_ignore_case("gift_aid_eligible__c", "true", "1", "yes"),
            show=("product_type__c", "gift_aid_eligible__c"),
        ),
        "Ticket claims gift aid",
    ),
)

BALANCE_RULES = (
    _rule("GAU-020", HIGH, checks.not_null(_NON_ZAKAT), "Non-zakat credit is missing"),
    _rule("GAU-021", HIGH, checks.not_null(_ZAKAT), "Zakat credit is missing"),
    _rule(
        "GAU-022",
        HIGH,
        checks.not_null("total_funds_available_sadaqa__c"),
        "No sadaqa balance",
    ),
    _rule(
        "GAU-023",
        HIGH,
        checks.not_null("total_funds_available_zakat__c"),
        "No zakat balance",
    ),
    _rule(
        "GAU-024",
        HIGH,
        checks.numeric(_NON_ZAKAT),
        "Non-zakat credit is no plain amount",
    ),
    _rule("GAU-025", HIGH, checks.numeric(_ZAKAT), "Zakat credit is no plain amount"),
    _rule(
        "GAU-026",
        MEDIUM,
        checks.numeric(_ALLOCATED),
        "Total allocated is no plain amount",
    ),
    _rule(
        "GAU-VR-001",
        MEDIUM,
        checks.forbidden_combination(
            _is_disabled("npsp__active__c"),
            any_of(f"{as_amount(_ZAKAT)} > 0", f"{as_amount(_NON_ZAKAT)} > 0"),
            show=("npsp__active__c",),
        ).showing(Active="npsp__active__c", Zakat=_ZAKAT, NonZakat=_NON_ZAKAT),
        "Credit is stranded in an inactive fund",
    ),
)

RULES = SETUP_RULES + BALANCE_RULES

# Large amounts arrive in scientific notation. Other unparseable values are left for manual review.
EXPONENT_FIXES = tuple(
    Fix(
        check_name,
        column,
        f"coalesce(CAST({exponent_as_amount(column)} AS STRING), {column})",
    )
    for check_name, column in (
        ("GAU-024", _NON_ZAKAT),
        ("GAU-025", _ZAKAT),
        ("GAU-026", _ALLOCATED),
    )
)


def _parse_balance(column: str) -> str:
    return f"coalesce({as_amount(column)}, {exponent_as_amount(column)})"


CLEAN = CleanSpec(
    OBJECT,
    fields={
        "currency_clean": upper_trimmed("currencyisocode"),
        "code_clean": upper_trimmed("donation_item_code__c"),
        "is_active": as_boolean("npsp__active__c"),
        "non_zakat_credit": _parse_balance(_NON_ZAKAT),
        "zakat_credit": _parse_balance(_ZAKAT),
        "total_allocated": _parse_balance(_ALLOCATED),
    },
    reviews=get_review_reasons(RULES),
    alerts=(
        build_alert_rule(RULES, "GAU-VR-001", "npsp__active__c"),
        build_alert_rule(RULES, "GAU-VR-002", "gift_aid_eligible__c"),
    ),
    inputs="""
        name currencyisocode product_type__c country__c donation_item_code__c allow_single__c allow_recurring__c
        gift_aid_eligible__c npsp__active__c status__c total_non_zakat_credit__c total_zakat_credit__c
        total_funds_available_sadaqa__c total_funds_available_zakat__c npsp__total_allocations__c
    """.split(),
)


def build_picklist_rules() -> list[Rule]:
    """Build the multi-select picklist rules. Unlike the rules above, these need an active SparkSession."""
    return [
        _rule(
            check_name,
            LOW,
            choices.well_formed_choices(column),
            "A choice is empty, padded or listed twice",
        )
        for check_name, column in CHOICE_FIELDS.items()
    ]
