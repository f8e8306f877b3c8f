"""Rules and cleaning spec for recurring donations."""

from __future__ import annotations

from functools import partial

from sievehouse.crm.cleaning import build_alert_rule, get_review_reasons
from sievehouse.functions.numbers import as_amount, as_integer
from sievehouse.functions.text import (
    equals_any_ignore_case,
    present,
    trimmed,
    upper_trimmed,
)
from sievehouse.functions.times import TODAY, as_date
from sievehouse.operators import checks
from sievehouse.operators.cleaning import CleanSpec
from sievehouse.operators.rules import CRITICAL, HIGH, MEDIUM, Rule

OBJECT = "recurring_donation"
STATUS = "npsp__status__c"
CLOSED_REASON = "npsp__closedreason__c"
START = "npsp__startdate__c"
END = "npsp__enddate__c"
NEXT_PAYMENT = "npe03__next_payment_date__c"
AMOUNT = "npe03__amount__c"
CONTACT = "npe03__contact__c"
METHOD = "npsp__paymentmethod__c"
FAILED_PAYMENTS = "number_of_failed_payments__c"

IS_ACTIVE = equals_any_ignore_case(STATUS, "active")
PAID_BY_CARD = f"contains(lower({METHOD}), 'card')"
STARTS_AFTER_END = checks.date_order(START, END)
CLOSED_WITHOUT_REASON = checks.required(
    CLOSED_REASON, when=equals_any_ignore_case(STATUS, "closed")
)

# Proposed allowlist for statuses.
ALLOWED_STATUSES = ("active", "lapsed", "closed", "paused")

# Report-only rules that list a column's values until an allowlist is approved.
LISTINGS = {
    "RD-005": STATUS,
    "RD-010": "npe03__installment_period__c",
    "RD-011": "npsp__recurringtype__c",
    "RD-012": METHOD,
    "RD-013": "donation_type__c",
    "RD-014": "regional_office_code__c",
    "RD-021": "currencyisocode",
}

NEXT_PAYMENT_WITHIN_DAYS = 45

_CARD_YEAR = "npsp__cardexpirationyear__c"
_CARD_MONTH = "npsp__cardexpirationmonth__c"
_rule = partial(Rule, OBJECT)

RULES = (
    _rule("RD-001", CRITICAL, checks.not_blank("id"), "Id is missing"),
    _rule("RD-002", CRITICAL, checks.valid_record_id("id"), "Id is malformed"),
    _rule(
        "RD-003",
        HIGH,
        checks.any_required(CONTACT, "npe03__organization__c"),
        "Has no donor",
    ),
    _rule(
        "RD-004",
        HIGH,
        checks.at_least(AMOUNT, strict=True, when=IS_ACTIVE, unparsed_fails=True),
        "Active without a positive amount",
    ),
    _rule(
        "RD-006",
        MEDIUM,
        checks.integer_between("npsp__day_of_month__c", 1, 31, unparsed_fails=False),
        "Day of month does not exist",
    ),
    _rule("RD-007", HIGH, STARTS_AFTER_END, "Starts after it ends"),
    _rule(
        "RD-008", HIGH, checks.foreign_key(CONTACT, "raw_contact"), "Unknown contact"
    ),
    _rule(
        "RD-009",
        MEDIUM,
        checks.foreign_key("npe03__recurring_donation_campaign__c", "raw_campaign"),
        "Unknown campaign",
    ),
    _rule("RD-015", MEDIUM, CLOSED_WITHOUT_REASON, "Closed without a reason"),
    _rule(
        "RD-016",
        HIGH,
        checks.numeric("npe03__paid_amount__c"),
        "Paid amount is unreadable",
    ),
    _rule(
        "RD-017",
        HIGH,
        checks.numeric("total_donation_amount__c"),
        "Total is unreadable",
    ),
    _rule("RD-018", HIGH, checks.numeric(AMOUNT), "Amount is unreadable"),
    _rule(
        "RD-019",
        MEDIUM,
        checks.numeric("npe03__installment_amount__c"),
        "Instalment is unreadable",
    ),
    _rule(
        "RD-020",
        MEDIUM,
        checks.at_least(
            FAILED_PAYMENTS, when=present(FAILED_PAYMENTS), unparsed_fails=True, scale=4
        ),
        "Count of failed payments is unreadable or negative",
    ),
    _rule(
        "RD-022",
        MEDIUM,
        checks.valid_datetime(START, END, NEXT_PAYMENT),
        "Unreadable date",
    ),
    _rule(
        "RD-023",
        HIGH,
        checks.required(NEXT_PAYMENT, when=IS_ACTIVE),
        "Active without a next payment",
    ),
)

LIST_RULES = (
    _rule(
        "RD-005",
        HIGH,
        checks.allowed_values(STATUS, ALLOWED_STATUSES),
        "Unlisted status",
    ),
)

SCHEDULE_RULES = (
    _rule(
        "FUTURE_START",
        MEDIUM,
        checks.forbidden_combination(
            IS_ACTIVE, f"{as_date(START)} > {TODAY}", show=(START,)
        ),
        "Active before it starts",
    ),
    _rule(
        "NEXT_PAYMENT_FAR",
        MEDIUM,
        checks.forbidden_combination(
            IS_ACTIVE,
            f"abs(datediff({as_date(NEXT_PAYMENT)}, {TODAY})) > {NEXT_PAYMENT_WITHIN_DAYS}",
            show=(NEXT_PAYMENT,),
        ),
        "Next payment is long overdue or far away",
    ),
    _rule(
        "OVERPAID",
        MEDIUM,
        checks.not_greater(
            "npe03__paid_amount__c",
            "npe03__total__c",
            when=equals_any_ignore_case("npsp__recurringtype__c", "fixed"),
        ),
        "Has paid more than was pledged",
    ),
    _rule(
        "CARD_EXPIRED",
        MEDIUM,
        checks.forbidden_combination(
            IS_ACTIVE,
            PAID_BY_CARD,
            f"{as_integer(_CARD_MONTH)} BETWEEN 1 AND 12",
            f"{as_integer(_CARD_YEAR)} < "
            f"year({TODAY}) + IF({as_integer(_CARD_MONTH)} < month({TODAY}), 1, 0)",
            show=(_CARD_YEAR, _CARD_MONTH),
        ),
        "Card has expired",
    ),
)

CLEAN = CleanSpec(
    OBJECT,
    fields={
        "status_clean": f"initcap({trimmed(STATUS)})",
        "currency_clean": upper_trimmed("currencyisocode"),
        "contact_id": trimmed(CONTACT),
        "amount": as_amount(AMOUNT),
        "paid_amount": as_amount("npe03__paid_amount__c"),
        "start_date": as_date(START),
        "end_date": as_date(END),
        "next_payment_date": as_date(NEXT_PAYMENT),
    },
    reviews=get_review_reasons(RULES),
    alerts=(
        build_alert_rule(RULES, "RD-004", AMOUNT),
        build_alert_rule(RULES, "RD-007", END),
        build_alert_rule(RULES, "RD-023", NEXT_PAYMENT),
    ),
    inputs="""
        currencyisocode npe03__contact__c npe03__organization__c npe03__amount__c npe03__installment_amount__c
        npe03__paid_amount__c total_donation_amount__c npsp__day_of_month__c npsp__status__c npsp__closedreason__c
        npsp__startdate__c npsp__enddate__c npe03__next_payment_date__c number_of_failed_payments__c
    """.split(),
)
