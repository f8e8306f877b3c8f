"""Staging and reconciliation of gifts (opportunities in the CRM) and their payments, both loaded from CSV exports."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from sievehouse.crm import allocations
from sievehouse.frames import union_all
from sievehouse.functions.numbers import as_amount, exact_sum
from sievehouse.functions.sql import first_match, literal, named
from sievehouse.functions.text import (
    as_boolean,
    or_blank_label,
    present,
    trimmed,
    upper_trimmed,
)
from sievehouse.functions.times import as_date, as_time
from sievehouse.operators import checks
from sievehouse.operators.joins import join_lookup
from sievehouse.operators.latest import current
from sievehouse.operators.links import LINK, PARENT_DELETED, get_parent_ids
from sievehouse.operators.rules import CRITICAL, HIGH, MEDIUM, Rule
from sievehouse.plans.staging import Staging
from sievehouse.session import run_in_parallel
from sievehouse.sources.warehouse import Warehouse
from sievehouse.specs import KEY, SOURCE_FILE, VERSION, Run, TableSpec

OBJECT, PAYMENT_OBJECT = "opportunity", "payment"
PAYMENT_AMOUNT = "npe01__payment_amount__c"
COLUMNS = (
    "id",
    "isdeleted",
    "systemmodstamp",
    "name",
    "campaignid",
    "contactid",
    "amount",
    "currencyisocode",
    "iswon",
    "stagename",
    "closedate",
    "description",
)
PAYMENT_COLUMNS = (
    "id",
    "isdeleted",
    "systemmodstamp",
    "npe01__opportunity__c",
    PAYMENT_AMOUNT,
    "currencyisocode",
    "npe01__paid__c",
    "npe01__payment_date__c",
    "bank_notes__c",
)

# An export can contain conflicting rows for the same version, so deduplication must not depend on file order.
SPEC = TableSpec(
    tie_breakers=("isdeleted", "amount", "closedate", "iswon", "campaignid")
)
STAGING_SPECS = {
    OBJECT: TableSpec(tie_breakers=COLUMNS, later_load_wins=False),
    PAYMENT_OBJECT: TableSpec(tie_breakers=PAYMENT_COLUMNS, later_load_wins=False),
    allocations.OBJECT: TableSpec(),
}

_payment_rule = partial(Rule, PAYMENT_OBJECT)

PAYMENT_RULES = (
    _payment_rule("PAY-001", CRITICAL, checks.not_blank("id"), "Id is missing"),
    _payment_rule("PAY-002", CRITICAL, checks.valid_record_id("id"), "Id is malformed"),
    _payment_rule(
        "PAY-003",
        HIGH,
        checks.not_blank("npe01__opportunity__c"),
        "Payment belongs to no gift",
    ),
    _payment_rule(
        "PAY-004", HIGH, checks.numeric(PAYMENT_AMOUNT), "Amount is unreadable"
    ),
    _payment_rule(
        "PAY-005",
        MEDIUM,
        checks.valid_datetime("npe01__payment_date__c"),
        "Payment date is unreadable",
    ),
)


def build_typed_gifts(raw_gifts: DataFrame, raw_campaigns: DataFrame) -> DataFrame:
    """Return one typed row per current gift, with the status of its campaign reference in ``campaign_link``."""
    gifts = current(raw_gifts, SPEC).select(
        KEY,
        *named(
            version_at=f"timestamp_micros({VERSION})",
            amount=as_amount("amount"),
            close_date=as_date("closedate"),
            is_won=as_boolean("iswon"),
            **{LINK: trimmed("campaignid")},
        ),
    )
    link_status = first_match(
        {"NONE": f"{LINK} IS NULL", "DANGLING": f"{PARENT_DELETED} IS NULL"}, "FOUND"
    )
    joined = join_lookup(gifts, get_parent_ids(raw_campaigns), [LINK])
    return joined.select("*", *named(campaign_link=link_status)).drop(
        LINK, PARENT_DELETED
    )


def stage_gifts(warehouse: Warehouse, raw_campaigns: DataFrame, run: Run) -> DataFrame:
    """Rebuild the typed gift staging table from the raw layer and return it."""
    table = warehouse.table(f"typed_staging/{OBJECT}")
    table.replace(build_typed_gifts(warehouse.raw(OBJECT).read(), raw_campaigns), run)
    return table.read()


def build_reconciliation(
    gifts: DataFrame, payments: DataFrame, gift_allocations: DataFrame
) -> DataFrame:
    """Compare paid and allocated totals with the gift amount, and assign a ``finding`` per gift and currency.

    The three staged tables are unioned and aggregated rather than joined, so partial aggregation avoids
    skew from gifts with many payments. Amounts are never converted or summed across currencies.
    """

    def to_entries(df: DataFrame, kind: str, gift_id: str, amount: str) -> DataFrame:
        currency = or_blank_label(upper_trimmed("currencyisocode"))
        return df.select(
            *named(
                gift_id=gift_id,
                currency=currency,
                kind=literal(kind),
                amount=as_amount(amount),
            )
        )

    paid_payments = payments.filter(as_boolean("npe01__paid__c"))
    entry_dfs = [
        to_entries(gifts, "gift", KEY, "amount"),
        to_entries(
            paid_payments, "payment", trimmed("npe01__opportunity__c"), PAYMENT_AMOUNT
        ),
        to_entries(
            gift_allocations,
            "allocation",
            trimmed("npsp__opportunity__c"),
            allocations.AMOUNT,
        ),
    ]
    aggregates = named(
        is_own_currency="bool_or(kind = 'gift')",
        gift_amount="max(IF(kind = 'gift', amount, NULL))",
        payments="count_if(kind = 'payment')",
        paid_total=exact_sum("IF(kind = 'payment', amount, NULL)"),
        allocations="count_if(kind = 'allocation')",
        allocated_total=exact_sum("IF(kind = 'allocation', amount, NULL)"),
    )
    findings = {
        "NO_GIFT": "NOT bool_or(is_own_currency) OVER (PARTITION BY gift_id)",
        "OTHER_CURRENCY": "NOT is_own_currency",
        "NO_AMOUNT": "gift_amount IS NULL",
        "OVER": "greatest(paid_total, allocated_total) > gift_amount",
        "SHORT": "least(paid_total, allocated_total) < gift_amount",
    }
    totals = (
        union_all(entry_dfs)
        .filter("gift_id IS NOT NULL")
        .groupBy("gift_id", "currency")
        .agg(*aggregates)
    )
    return totals.select("*", *named(finding=first_match(findings, "BALANCED"))).drop(
        "is_own_currency"
    )


def reconcile_gifts(
    warehouse: Warehouse, raw_tables: Mapping[str, DataFrame], run: Run
) -> DataFrame:
    """Stage gifts, payments and allocations from their raw tables, then write and return their reconciliation."""

    def stage_object(object_name: str) -> DataFrame:
        staging = Staging(warehouse, object_name, STAGING_SPECS[object_name])
        staging.rebuild(raw_tables[object_name], run)
        return staging.read()

    table = warehouse.table("audits/gift_reconciliation")
    table.replace(
        build_reconciliation(
            *run_in_parallel(warehouse.spark, stage_object, STAGING_SPECS)
        ),
        run,
    )
    return table.read()


def compute_control_totals(raw_payments: DataFrame) -> DataFrame:
    """Return row counts and the exact payment total per export file, for reconciliation with the source."""
    payments = raw_payments.select(
        "*", *named(file_name=SOURCE_FILE, amount=as_amount(PAYMENT_AMOUNT))
    )
    return payments.groupBy("file_name").agg(
        *named(
            rows_landed="count(*)",
            null_ids="count_if(id IS NULL)",
            unparsed_amounts=f"count_if({present(PAYMENT_AMOUNT)} AND amount IS NULL)",
            control_total=exact_sum("amount"),
            max_version=f"max({as_time('systemmodstamp')})",
        )
    )
