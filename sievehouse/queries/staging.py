"""Queries that build staging tables and report on their raw history tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from sievehouse.crm import allocations, contacts, donations, sponsorships
from sievehouse.frames import collect_config_rows, union_objects
from sievehouse.functions.sql import micros, named
from sievehouse.functions.text import equals_any_ignore_case
from sievehouse.operators import history
from sievehouse.operators.ingest import (
    split_into_deliveries,
    filter_as_of,
    compute_load_counts,
)
from sievehouse.plans.maintenance import compact_history
from sievehouse.plans.record_history import RecordHistory
from sievehouse.plans.staging import Staging
from sievehouse.queries.inputs import JULY, JUNE, MONTHLY_CUTOFFS, CrmTableFolder
from sievehouse.session import run_in_parallel
from sievehouse.sources.warehouse import Warehouse
from sievehouse.specs import KEY, LOAD_RUN, STAGED_RUN

CURATED_CONTACT_COLUMNS = (
    "name",
    "email",
    "mailingpostalcode",
    "external_id__c",
    "systemmodstamp",
)


def stage_latest_allocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate allocations, the largest history, to one row per live record, then verify and publish."""
    warehouse = Warehouse.scratch(spark)
    staging = Staging(warehouse, allocations.OBJECT)
    raw_df = CrmTableFolder(spark, data_dir).raw(allocations.OBJECT)
    staging.rebuild(raw_df, warehouse.new_run(), verify=True)
    return staging.read().select(
        KEY,
        "id",
        "systemmodstamp",
        "currencyisocode",
        allocations.FUND,
        allocations.AMOUNT,
        "close_date__c",
        "notes__c",
        LOAD_RUN,
    )


def stage_curated_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the curated contact columns with each contact's raw duplicate count."""
    warehouse = Warehouse.scratch(spark)
    staging = Staging(
        warehouse, contacts.OBJECT, columns=CURATED_CONTACT_COLUMNS, count_versions=True
    )
    staging.rebuild(
        CrmTableFolder(spark, data_dir).raw(contacts.OBJECT), warehouse.new_run()
    )
    return staging.read().select(
        KEY, *CURATED_CONTACT_COLUMNS, "staging_is_duplicate", "staging_duplicate_count"
    )


def stage_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged allocations after three monthly incremental refreshes of the changed records."""
    warehouse = Warehouse.scratch(spark)
    staging = Staging(warehouse, allocations.OBJECT)
    raw_df = CrmTableFolder(spark, data_dir).raw(allocations.OBJECT)
    for cutoff in MONTHLY_CUTOFFS:
        staging.refresh(filter_as_of(raw_df, cutoff), warehouse.new_run())
    return staging.read().select(
        KEY, "systemmodstamp", allocations.AMOUNT, LOAD_RUN, STAGED_RUN
    )


def stage_refresh_by_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return run metrics for three deliveries staged by arrival, which captures late-arriving rows."""
    warehouse = Warehouse.scratch(spark)
    staging = Staging(warehouse, sponsorships.UNIT_OBJECT)
    raw_df = CrmTableFolder(spark, data_dir).raw(sponsorships.UNIT_OBJECT)
    for delivery_df in split_into_deliveries(raw_df, (JUNE, JULY)):
        staging.absorb(delivery_df, warehouse.new_run())
    return staging.runs().withColumnRenamed("run_id", "run_no")


def staging_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find allocations where late-arriving rows make a version-based refresh differ from a full rebuild."""
    tables = CrmTableFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    staging = Staging(warehouse, allocations.OBJECT, columns=())
    for cutoff in (JULY, None):
        staging.refresh(
            filter_as_of(tables.raw(allocations.OBJECT), cutoff), warehouse.new_run()
        )
    return history.find_staging_drift(
        staging.read(), tables.current(allocations.OBJECT)
    )


def changed_keys(
    spark: SparkSession, data_dir: str, as_of: datetime = JULY
) -> DataFrame:
    """Return each object's keys that changed after ``as_of``, as a change feed for downstream stages."""
    raw_tables = CrmTableFolder(spark, data_dir).all_raw()
    return union_objects(
        {
            name: history.changed_keys(raw_df, micros(as_of))
            for name, raw_df in raw_tables.items()
        }
    )


def high_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each object's high watermark, the version from which incremental extraction can resume."""
    raw_tables = CrmTableFolder(spark, data_dir).all_raw()
    return union_objects(
        {
            name: history.get_high_watermark(raw_df)
            for name, raw_df in raw_tables.items()
        }
    )


def load_verify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each raw table's row count with the ETL run log, and count null and duplicate IDs."""
    tables = CrmTableFolder(spark, data_dir)
    loads_df = tables["etl_run_log"].filter(
        f"NOT {equals_any_ignore_case('load_type', 'Refresh')}"
    )
    expected_counts = dict(
        collect_config_rows(loads_df.groupBy("object_name").sum("rows_loaded"))
    )
    return union_objects(
        {
            name: compute_load_counts(raw_df, expected_counts.get(name) or 0)
            for name, raw_df in tables.all_raw().items()
        }
    ).drop("cursor")


def duplicate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the duplicates that staging removes from each raw table."""
    raw_tables = CrmTableFolder(spark, data_dir).all_raw()
    return union_objects(
        {
            name: history.summarize_duplicates(raw_df)
            for name, raw_df in raw_tables.items()
        }
    )


def compact_raw_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each object's raw history with re-ingested duplicate rows removed."""
    tables = CrmTableFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    run = warehouse.new_run()

    def compact_object(name: str) -> DataFrame:
        compacted_df = compact_history(warehouse, name, run, tables.raw(name))
        return compacted_df.select(
            "id", "systemmodstamp", LOAD_RUN, *history.INGESTION_STATS_COLUMNS
        )

    return union_objects(
        dict(
            zip(tables.objects, run_in_parallel(spark, compact_object, tables.objects))
        )
    )


def lineage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join per-load row counts to the ETL run log to expose rows from failed, hung and unlogged runs."""
    tables = CrmTableFolder(spark, data_dir)
    loads_df = union_objects(
        {
            name: history.count_rows_per_load(raw_df)
            for name, raw_df in tables.all_raw().items()
        }
    )
    run_log_df = tables["etl_run_log"].selectExpr(
        "run_id AS etl_run_id", "load_type", "status"
    )
    return loads_df.join(run_log_df, "etl_run_id", "left").select(
        *loads_df.columns,
        "load_type",
        *named(run_status="coalesce(status, 'NOT_LOGGED')"),
    )


def raw_vs_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether donations staged in July as closed without a reason still have that issue in raw."""
    tables = CrmTableFolder(spark, data_dir)
    flagged_df = tables.current(donations.OBJECT, JULY).filter(
        donations.CLOSED_WITHOUT_REASON.fails
    )
    fields = {"status": donations.STATUS, "reason": donations.CLOSED_REASON}
    return history.compare_raw_to_staged(
        flagged_df, tables.raw(donations.OBJECT), fields
    )


def backfill_closed_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose backfill values for missing closure reasons from each donation's earlier versions."""
    tables = CrmTableFolder(spark, data_dir)
    flagged_df = tables.current(donations.OBJECT).filter(
        donations.CLOSED_WITHOUT_REASON.fails
    )
    last_known_df = history.get_last_known_values(
        flagged_df, tables.raw(donations.OBJECT), donations.CLOSED_REASON
    )
    return last_known_df.toDF(KEY, "proposed_reason", "from_version", "known_reasons")


def build_record_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each object's SCD Type 2 history and return its validity periods and changed columns."""
    tables = CrmTableFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    run = warehouse.new_run()

    def build_object_history(name: str) -> DataFrame:
        record_history = RecordHistory(warehouse, name)
        record_history.build(tables.raw(name), run)
        return record_history.read().select(
            KEY, "valid_from", "valid_to", "is_deleted", "versions", "changed_columns"
        )

    return union_objects(
        dict(
            zip(
                tables.objects,
                run_in_parallel(spark, build_object_history, tables.objects),
            )
        )
    )
