"""Watchlists of records that need manual review as of a given time, built from staged data."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from sievehouse.crm import campaigns, donations
from sievehouse.functions.numbers import as_amount
from sievehouse.functions.sql import all_of, literal, named
from sievehouse.functions.text import trimmed
from sievehouse.functions.times import as_date, as_time, utc_date
from sievehouse.operators import analysis
from sievehouse.specs import KEY, VERSION

AT_RISK_FAILED_PAYMENT_THRESHOLD = 3


def failed_payments(staged_donations: DataFrame) -> DataFrame:
    """Active recurring donations that are at risk after three or more failed payments."""
    active = staged_donations.filter(donations.IS_ACTIVE)
    return active.select(
        KEY,
        *named(
            failed_payments=as_amount(donations.FAILED_PAYMENTS, scale=4),
            amount=as_amount(donations.AMOUNT),
            contact_id=trimmed(donations.CONTACT),
        ),
    ).filter(f"failed_payments >= {AT_RISK_FAILED_PAYMENT_THRESHOLD}")


def expired_cards(staged_donations: DataFrame, as_of: datetime) -> DataFrame:
    """Return card donations that are still active past their end date."""
    has_ended = f"{as_time(donations.END)} < {literal(as_of)}"
    return (
        staged_donations.filter(
            all_of(donations.IS_ACTIVE, donations.PAID_BY_CARD, has_ended)
        )
        .select(
            KEY,
            *named(payment_method=donations.METHOD, end_date=as_date(donations.END)),
        )
        .select(
            "*", *named(days_past=f"datediff({utc_date(literal(as_of))}, end_date)")
        )
    )


def ended_campaigns(staged_campaigns: DataFrame, as_of: datetime) -> DataFrame:
    """Return up to 100 campaigns that have ended but are still marked active, earliest end date first."""
    active = staged_campaigns.filter(campaigns.IS_ACTIVE)
    candidates = active.select(
        KEY, VERSION, "name", "status", *named(end_date=as_date("enddate"))
    )
    order_by = ["end_date", desc(VERSION), KEY]
    watchlist = analysis.build_watchlist(
        candidates.filter(f"end_date < {utc_date(literal(as_of))}"), order_by
    )
    return watchlist.select(
        KEY, "list_rank", "name", "status", "end_date", "total_matches"
    )
