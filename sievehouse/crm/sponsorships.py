"""Data quality rules, cleaning specs and audits for child sponsorships and their units (one per paid period)."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from sievehouse.crm import donations
from sievehouse.crm.cleaning import build_alert_rule, get_review_reasons
from sievehouse.functions.numbers import as_amount, exact_sum
from sievehouse.functions.sql import any_of, to_columns, first_match, named
from sievehouse.functions.text import (
    as_boolean,
    equals_any_ignore_case,
    present,
    trimmed,
    upper_trimmed,
)
from sievehouse.functions.times import as_date, as_time
from sievehouse.operators import checks
from sievehouse.operators.cleaning import CleanSpec
from sievehouse.operators.joins import join_lookup
from sievehouse.operators.rules import CRITICAL, HIGH, LOW, MEDIUM, Rule
from sievehouse.specs import DELETED, KEY

OBJECT = "sponsorship"
UNIT_OBJECT = "sponsorship_unit"
IS_FLAGGED_ACTIVE = equals_any_ignore_case("isactive__c", "true")
HAS_ENDED = equals_any_ignore_case("status__c", "terminated", "closed", "inactive")

_DEFERRED_GBP = "deferred_amount_in_gbp__c"
_DEFERRED_LOCAL = "deferred_amount_in_lc__c"
_LOCAL_CURRENCY = "local_currency_of_deferred_funds__c"

_rule = partial(Rule, OBJECT)
_unit_rule = partial(Rule, UNIT_OBJECT)
_required_if_active = partial(checks.required, when=IS_FLAGGED_ACTIVE)

RULES = (
    _rule("SP-001", CRITICAL, checks.not_blank("id"), "Id is missing"),
    _rule("SP-002", CRITICAL, checks.valid_record_id("id"), "Id is malformed"),
    _rule("SP-003", HIGH, _required_if_active("donor__c"), "Active without a donor"),
    _rule("SP-004", HIGH, _required_if_active("orphan__c"), "Active without a child"),
    _rule(
        "SP-005",
        HIGH,
        checks.forbidden_combination(
            f"IF({IS_FLAGGED_ACTIVE}, {HAS_ENDED}, {equals_any_ignore_case('status__c', 'active')})",
            show=("status__c", "isactive__c"),
        ),
        "Status and active flag disagree",
    ),
    _rule(
        "SP-006",
        MEDIUM,
        _required_if_active("recurring_donation__c"),
        "Active but not funded",
    ),
    _rule(
        "SP-007",
        HIGH,
        checks.date_order("start_date_time__c", "end_date_time__c"),
        "Starts after it ends",
    ),
    _rule(
        "SP-008",
        MEDIUM,
        checks.required(
            "sponsorship_deactivation_reason__c",
            when=any_of(HAS_ENDED, f"NOT {IS_FLAGGED_ACTIVE}"),
        ),
        "Stopped without a reason",
    ),
    _rule(
        "SP-009", HIGH, checks.foreign_key("donor__c", "raw_contact"), "Unknown donor"
    ),
    _rule(
        "SP-010",
        HIGH,
        checks.foreign_key("recurring_donation__c", "raw_recurring_donation"),
        "Unknown recurring donation",
    ),
)

UNIT_RULES = (
    _unit_rule("SU-001", CRITICAL, checks.not_blank("id"), "Id is missing"),
    _unit_rule("SU-002", CRITICAL, checks.valid_record_id("id"), "Id is malformed"),
    _unit_rule(
        "SU-003", CRITICAL, checks.not_blank("sponsorship__c"), "Has no sponsorship"
    ),
    _unit_rule(
        "SU-004",
        CRITICAL,
        checks.foreign_key("sponsorship__c", "raw_sponsorship"),
        "Unknown sponsorship",
    ),
    _unit_rule(
        "SU-005", HIGH, checks.at_least(_DEFERRED_GBP), "Deferred amount is negative"
    ),
    _unit_rule(
        "SU-006",
        MEDIUM,
        checks.required(_LOCAL_CURRENCY, when=present(_DEFERRED_LOCAL)).showing(
            LC=_DEFERRED_LOCAL, Currency=_LOCAL_CURRENCY
        ),
        "Local amount has no currency",
    ),
    _unit_rule(
        "SU-007", MEDIUM, checks.valid_datetime("donation_date__c"), "Unreadable date"
    ),
    _unit_rule(
        "SU-008",
        LOW,
        checks.foreign_key("gau_allocation__c", "raw_item_allocation"),
        "Unknown allocation",
    ),
    _unit_rule(
        "SU-009",
        MEDIUM,
        checks.parent_not_deleted("sponsorship__c", "raw_sponsorship"),
        "Sponsorship was deleted",
    ),
)

UNIT_REFERENCE_RULES = tuple(rule for rule in UNIT_RULES if rule.check.needs)

CLEAN = CleanSpec(
    OBJECT,
    fields={
        "status_clean": f"initcap({trimmed('status__c')})",
        "is_active": as_boolean("isactive__c"),
        "donor_id": trimmed("donor__c"),
        "child_id": trimmed("orphan__c"),
        "donation_id": trimmed("recurring_donation__c"),
        "started_at": as_time("start_date_time__c"),
        "ended_at": as_time("end_date_time__c"),
    },
    reviews=get_review_reasons(RULES),
    alerts=(
        build_alert_rule(RULES, "SP-003", "donor__c"),
        build_alert_rule(RULES, "SP-004", "orphan__c"),
        build_alert_rule(RULES, "SP-005", "status__c"),
    ),
    inputs="""
        donor__c orphan__c recurring_donation__c status__c isactive__c start_date_time__c end_date_time__c
        sponsorship_deactivation_reason__c
    """.split(),
)

UNIT_CLEAN = CleanSpec(
    UNIT_OBJECT,
    fields={
        "sponsorship_id": trimmed("sponsorship__c"),
        "donation_date": as_date("donation_date__c"),
        "deferred_gbp": as_amount(_DEFERRED_GBP),
        "deferred_local": as_amount(_DEFERRED_LOCAL),
        "local_currency": upper_trimmed(_LOCAL_CURRENCY),
    },
    reviews=get_review_reasons(UNIT_RULES),
    alerts=(build_alert_rule(UNIT_RULES, "SU-005", _DEFERRED_GBP),),
    inputs="""
        sponsorship__c donation_date__c deferred_amount_in_gbp__c deferred_amount_in_lc__c
        local_currency_of_deferred_funds__c
    """.split(),
)


def find_funding_conflicts(
    sponsorships: DataFrame, latest_donations: DataFrame
) -> DataFrame:
    """Return active sponsorships not funded by an active recurring donation, with the reason in ``problem``."""
    active = sponsorships.filter(IS_FLAGGED_ACTIVE)
    active = active.select(KEY, *named(donation_id=trimmed("recurring_donation__c")))
    donation_lookup = latest_donations.select(
        DELETED, *named(donation_id=KEY, status=donations.STATUS)
    )
    problems = {
        "NO_LINK": "donation_id IS NULL",
        "MISSING": f"{DELETED} IS NULL",
        "DELETED": DELETED,
        "CLOSED": equals_any_ignore_case("status", "closed"),
        "NOT_ACTIVE": f"NOT {equals_any_ignore_case('status', 'active')}",
    }
    return (
        join_lookup(active, donation_lookup, ["donation_id"])
        .select(
            KEY,
            "donation_id",
            *named(problem=first_match(problems), donation_status="status"),
        )
        .filter("problem IS NOT NULL")
    )


def sum_deferred_funds_on_ended_sponsorships(
    units: DataFrame, latest_sponsorships: DataFrame
) -> DataFrame:
    """Sum the deferred funds for each ended or deleted sponsorship. Units are aggregated before the join."""
    amounts = units.filter(present("sponsorship__c")).select(
        *named(
            sponsorship_id="trim(sponsorship__c)",
            amount=as_amount(_DEFERRED_GBP),
            donated_on=as_date("donation_date__c"),
        )
    )
    totals = amounts.groupBy("sponsorship_id").agg(
        *named(
            units="count(*)",
            deferred_gbp=exact_sum("amount"),
            negative_units="count_if(amount < 0)",
            last_donation_date="max(donated_on)",
        )
    )
    state_column = to_columns(
        sponsorship_state=first_match({"DELETED": DELETED, "ENDED": HAS_ENDED})
    )
    inactive = latest_sponsorships.withColumns(state_column).filter(
        "sponsorship_state IS NOT NULL"
    )
    inactive = inactive.selectExpr(f"{KEY} AS sponsorship_id", "sponsorship_state")
    return inactive.join(totals, "sponsorship_id")
