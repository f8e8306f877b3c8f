"""Rules and cleaning spec for allocations, the share of a gift assigned to one fund. By far the largest table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from sievehouse.crm import funds
from sievehouse.crm.cleaning import build_alert_rule, get_review_reasons
from sievehouse.functions.numbers import as_amount, exact_sum
from sievehouse.functions.sql import first_match, named
from sievehouse.functions.text import or_blank_label, trimmed, upper_trimmed
from sievehouse.functions.times import as_date
from sievehouse.operators import checks
from sievehouse.operators.cleaning import CleanSpec
from sievehouse.operators.rules import CRITICAL, HIGH, MEDIUM, Rule
from sievehouse.specs import DELETED, KEY

OBJECT = "item_allocation"
FUND = "npsp__general_accounting_unit__c"
AMOUNT = "npsp__amount__c"

# Maps each foreign key column to the object it references.
LOOKUP_FIELDS = {
    FUND: "item",
    "npsp__campaign__c": "campaign",
    "npsp__recurring_donation__c": "recurring_donation",
}

_rule = partial(Rule, OBJECT)

RULES = (
    _rule("AL-001", CRITICAL, checks.not_blank("id"), "Id is missing"),
    _rule("AL-002", CRITICAL, checks.valid_record_id("id"), "Id is malformed"),
    _rule("AL-003", HIGH, checks.not_blank(FUND), "Goes to no fund"),
    _rule("AL-004", HIGH, checks.not_blank(AMOUNT), "Amount is missing"),
    _rule("AL-005", HIGH, checks.numeric(AMOUNT), "Amount is unreadable"),
    _rule("AL-006", MEDIUM, checks.valid_datetime("close_date__c"), "Unreadable date"),
)

CLEAN = CleanSpec(
    OBJECT,
    fields={
        "fund_id": trimmed(FUND),
        "gift_id": trimmed("npsp__opportunity__c"),
        "currency_clean": upper_trimmed("currencyisocode"),
        "amount": as_amount(AMOUNT),
        "close_date": as_date("close_date__c"),
    },
    reviews=get_review_reasons(RULES),
    alerts=(
        build_alert_rule(RULES, "AL-003", FUND),
        build_alert_rule(RULES, "AL-005", AMOUNT),
    ),
    inputs="""
        currencyisocode npsp__opportunity__c npsp__general_accounting_unit__c npsp__amount__c close_date__c
    """.split(),
)


def check_fund_integrity(
    allocations_df: DataFrame, latest_funds_df: DataFrame
) -> DataFrame:
    """Return allocation totals per fund and currency, along with each fund's state.

    Allocations are aggregated before the join, so a fund that receives most gifts does not cause join skew.
    """
    amounts_df = allocations_df.select(
        *named(
            link=trimmed(FUND),
            currency=or_blank_label(upper_trimmed("currencyisocode")),
            amount=as_amount(AMOUNT),
        )
    )
    aggregations = {
        "allocations": "count(*)",
        "unparsed_amounts": "count_if(amount IS NULL)",
        "total_amount": exact_sum("amount"),
    }
    state_conditions = {
        "NO_LINK": "link IS NULL",
        "MISSING": f"{DELETED} IS NULL",
        "DELETED": DELETED,
        "ACTIVE": "active",
    }
    return (
        amounts_df.groupBy("link", "currency")
        .agg(*named(**aggregations))
        .join(
            latest_funds_df.select(DELETED, *named(link=KEY, active=funds.IS_ACTIVE)),
            "link",
            "left",
        )
        .select(
            *named(
                fund_id=or_blank_label("link"),
                currency="currency",
                fund_state=first_match(state_conditions, otherwise="INACTIVE"),
            ),
            *aggregations,
        )
    )
