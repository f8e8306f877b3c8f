"""Follow-up queries for finance and donor care: watchlists, duplicates, hierarchies and financial reports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from sievehouse.crm import (
    allocations,
    campaigns,
    contacts,
    donations,
    funds,
    sponsorships,
    watchlists,
)
from sievehouse.functions.numbers import as_amount
from sievehouse.functions.sql import named
from sievehouse.functions.text import trimmed, upper_trimmed
from sievehouse.operators import analysis, matching
from sievehouse.operators.hierarchy import resolve_hierarchy
from sievehouse.operators.latest import newest
from sievehouse.queries.inputs import REPORT_TIME, CrmTableFolder
from sievehouse.specs import KEY


def discrepancy_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 campaigns whose won amount exceeds their total amount by the most."""
    campaigns_df = CrmTableFolder(spark, data_dir).current(campaigns.OBJECT)
    return analysis.get_largest_excesses(
        campaigns_df, campaigns.WON, campaigns.ALL
    ).selectExpr(
        KEY,
        "excess_rank",
        "name",
        "part_amount AS amount_won",
        "whole_amount AS amount_all",
        "excess",
    )


def discrepancy_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how far won amounts exceed total amounts, so that finance can set a tolerance."""
    campaigns_df = CrmTableFolder(spark, data_dir).current(campaigns.OBJECT)
    return analysis.summarize_excesses(campaigns_df, campaigns.WON, campaigns.ALL)


def violations_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count recurring donations whose start date is after their end date, by start year."""
    donations_df = CrmTableFolder(spark, data_dir).current(donations.OBJECT)
    yearly_counts_df = analysis.count_violations_by_year(
        donations_df, donations.STARTS_AFTER_END, donations.START
    )
    return yearly_counts_df.withColumnRenamed("year", "start_year")


def failed_payment_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active recurring donations that are at risk after three or more failed payments."""
    return watchlists.failed_payments(
        CrmTableFolder(spark, data_dir).current(donations.OBJECT)
    )


def expired_card_watchlist(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return recurring card donations that are still active after their end date."""
    return watchlists.expired_cards(
        CrmTableFolder(spark, data_dir).current(donations.OBJECT), as_of
    )


def ended_campaign_watchlist(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return the 100 earliest-ended campaigns that are still marked active."""
    return watchlists.ended_campaigns(
        CrmTableFolder(spark, data_dir).current(campaigns.OBJECT), as_of
    )


def duplicate_external_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contacts with a duplicate external ID, an integration key that should be unique."""
    contacts_df = CrmTableFolder(spark, data_dir).current(contacts.OBJECT)
    return matching.find_match_groups(
        contacts_df, match_value=upper_trimmed("external_id__c")
    ).drop("group_id")


def donor_match_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group contacts that the CRM's matching rule would treat as the same donor."""
    contacts_df = CrmTableFolder(spark, data_dir).current(contacts.OBJECT)
    return matching.find_match_groups(contacts_df, **contacts.DONOR_MATCH_KEYS)


def donor_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster contacts linked directly or transitively by a shared email or external ID."""
    contacts_df = CrmTableFolder(spark, data_dir).current(contacts.OBJECT)
    return matching.cluster_records(contacts_df, contacts.DONOR_LINK_KEYS)


def campaign_hierarchy_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traverse each campaign's ancestors to find orphans, cycles and deep hierarchies."""
    return resolve_hierarchy(
        CrmTableFolder(spark, data_dir).current(campaigns.OBJECT), trimmed("parentid")
    )


def campaign_hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up amounts over each campaign and its descendants, and compare with the CRM's reported won total."""
    campaigns_df = CrmTableFolder(spark, data_dir).current(campaigns.OBJECT)
    rollup_df = resolve_hierarchy(
        campaigns_df,
        trimmed("parentid"),
        members="1",
        total_all=as_amount(campaigns.ALL),
        total_won=as_amount(campaigns.WON),
    )
    reported_df = campaigns_df.select(
        KEY, *named(claimed_won=as_amount(f"hierarchy{campaigns.WON}"))
    )
    return rollup_df.join(reported_df, KEY).select(
        KEY,
        *named(
            family_size="CAST(members AS BIGINT)",
            total_all="CAST(total_all AS DECIMAL(28, 2))",
            total_won="CAST(total_won AS DECIMAL(28, 2))",
            won_gap="CAST(claimed_won - total_won AS DECIMAL(29, 2))",
        ),
    )


def allocation_fund_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum allocations per fund and report whether the fund is active, inactive, deleted or missing."""
    tables = CrmTableFolder(spark, data_dir)
    return allocations.check_fund_integrity(
        tables.current(allocations.OBJECT), newest(tables.raw(funds.OBJECT))
    )


def sponsorship_funding_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active sponsorships that are not funded by an active recurring donation."""
    tables = CrmTableFolder(spark, data_dir)
    donations_df = newest(tables.raw(donations.OBJECT))
    return sponsorships.find_funding_conflicts(
        tables.current(sponsorships.OBJECT), donations_df
    )


def units_on_ended_sponsorships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the deferred funds remaining on units of ended or deleted sponsorships."""
    tables = CrmTableFolder(spark, data_dir)
    parent_df = newest(tables.raw(sponsorships.OBJECT))
    return sponsorships.sum_deferred_funds_on_ended_sponsorships(
        tables.current(sponsorships.UNIT_OBJECT), parent_df
    )
