"""Queries over a raw history table: changes, duplicates and staging drift.

Rows are aggregated per key before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from sievehouse.functions.sql import all_of, to_columns, first_match, named, quoted
from sievehouse.functions.text import present, trimmed
from sievehouse.operators.latest import (
    filter_after_cursor,
    recency_expr,
    is_deleted,
    with_key_and_version,
    newest,
    latest_value_expr,
    aggregate_by_key,
    version_expr,
)
from sievehouse.specs import (
    DEFAULT_SPEC,
    DELETED,
    EXTRACTED_AT,
    KEY,
    LOAD_RUN,
    VERSION,
    TableSpec,
    business_columns,
)

INGESTION_STATS_COLUMNS = ("times_landed", "first_extracted_at")


def get_high_watermark(raw: DataFrame, spec: TableSpec = DEFAULT_SPEC) -> DataFrame:
    """Return one row with the maximum version as ``cursor_at``, where the next incremental run starts."""
    return raw.agg(
        *named(cursor_at=f"timestamp_micros(max({version_expr(raw, spec)}))")
    )


def changed_keys(
    raw: DataFrame, cursor: int | None, spec: TableSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return a change feed of the keys with a version after the cursor, including deletes."""
    rows = with_key_and_version(filter_after_cursor(raw, cursor, spec), spec).filter(
        f"{KEY} IS NOT NULL"
    )
    return aggregate_by_key(
        rows,
        new_rows="count(*)",
        last_version=f"timestamp_micros(max({VERSION}))",
        is_deleted=latest_value_expr(is_deleted(raw, spec), raw, spec),
    )


def summarize_duplicates(raw: DataFrame, spec: TableSpec = DEFAULT_SPEC) -> DataFrame:
    """Return one row counting the duplicates that staging must remove, ignoring null keys and deletes."""
    rows = with_key_and_version(raw, spec).filter(f"{KEY} IS NOT NULL")
    rows = rows.withColumns(to_columns(**{DELETED: is_deleted(raw, spec)}))
    per_key = aggregate_by_key(
        rows,
        live=f"count_if(NOT {DELETED})",
        gone=latest_value_expr(DELETED, raw, spec),
    )
    return per_key.agg(
        *named(
            live_rows="coalesce(sum(live), 0)",
            distinct_keys="count_if(live > 0)",
            keys_with_duplicates="count_if(live > 1)",
            surplus_rows="coalesce(sum(live), 0) - count_if(live > 0)",
            max_rows_per_key="coalesce(max(live), 0)",
            staged_rows="count_if(NOT gone)",
        )
    )


def compute_layer_counts(raw: DataFrame, spec: TableSpec = DEFAULT_SPEC) -> DataFrame:
    """Return one row with the counts of rows, keys and current records, and the maximum version."""
    deleted = latest_value_expr(is_deleted(raw, spec), raw, spec)
    return aggregate_by_key(
        with_key_and_version(raw, spec),
        n="count(*)",
        high=f"max({VERSION})",
        gone=deleted,
    ).agg(
        *named(
            raw_rows="coalesce(sum(n), 0)",
            distinct_keys=f"count({KEY})",
            staged_rows=f"count_if({KEY} IS NOT NULL AND NOT gone)",
            cursor_at="timestamp_micros(max(high))",
        )
    )


def count_rows_per_load(raw: DataFrame, spec: TableSpec = DEFAULT_SPEC) -> DataFrame:
    """Count the rows and keys ingested by each load run, and how many are still current."""
    per_key_and_load = aggregate_by_key(
        with_key_and_version(raw, spec),
        LOAD_RUN,
        n="count(*)",
        low=f"min({VERSION})",
        high=f"max({VERSION})",
        best=f"max(struct({recency_expr(raw, spec)} AS age, {is_deleted(raw, spec)} AS gone))",
    )
    # Each key now has at most one row per load, so the window partitions stay small.
    is_latest = f"row_number() OVER (PARTITION BY {KEY} ORDER BY best DESC) = 1"
    return (
        per_key_and_load.withColumns(to_columns(wins=is_latest))
        .groupBy(*named(etl_run_id=LOAD_RUN))
        .agg(
            *named(
                rows_landed="sum(n)",
                distinct_keys=f"count({KEY})",
                rows_current=f"count_if(wins AND NOT best.gone AND {KEY} IS NOT NULL)",
                min_version="timestamp_micros(min(low))",
                max_version="timestamp_micros(max(high))",
            )
        )
    )


def compare_raw_to_staged(
    staged: DataFrame,
    raw: DataFrame,
    fields: Mapping[str, str],
    spec: TableSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Compare staged values with the latest raw row for each key; ``fields`` maps labels to columns."""
    staged_values = staged.select(
        KEY, *named(**{f"staged_{k}": quoted(c) for k, c in fields.items()})
    )
    raw_values = newest(raw, spec).select(
        KEY,
        *named(
            **{f"raw_{k}": quoted(c) for k, c in fields.items()}, raw_deleted=DELETED
        ),
    )
    values_match = all_of(*(f"staged_{label} <=> raw_{label}" for label in fields))
    return staged_values.join(raw_values, KEY, "left").withColumns(
        to_columns(same_in_raw=values_match)
    )


def find_staging_drift(
    staged: DataFrame, rebuilt: DataFrame, spec: TableSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return the records that differ between an incrementally updated staging table and a full rebuild."""
    roles = spec.roles(set(rebuilt.columns) & set(staged.columns))
    identity_columns = [
        quoted(name) for name in (roles.id, roles.version, roles.load_run) if name
    ]
    identity = f"struct({', '.join(identity_columns)})"
    drift = first_match(
        {"MISSING": "staged IS NULL", "NOT_REMOVED": "rebuilt IS NULL"},
        otherwise="STALE",
    )
    return (
        staged.select(KEY, *named(staged=identity))
        .join(rebuilt.select(KEY, *named(rebuilt=identity)), KEY, "full")
        .filter("NOT staged <=> rebuilt")
        .select(
            KEY,
            *named(
                drift=drift,
                staged_stamp=(
                    f"staged.{quoted(roles.version)}" if roles.version else "NULL"
                ),
                rebuilt_stamp=(
                    f"rebuilt.{quoted(roles.version)}" if roles.version else "NULL"
                ),
            ),
        )
    )


def get_last_known_values(
    records: DataFrame, raw: DataFrame, column: str, spec: TableSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return each record's latest non-blank value of ``column`` and its number of distinct values."""
    non_blank = with_key_and_version(raw.filter(present(quoted(column))), spec)
    non_blank = non_blank.withColumns(to_columns(_value=trimmed(quoted(column))))
    per_value = aggregate_by_key(
        non_blank, "_value", age=f"max({recency_expr(raw, spec)})"
    )
    per_record = aggregate_by_key(
        per_value,
        value="max_by(_value, age)",
        version=f"max(age.{VERSION})",
        known="count(*)",
    )
    return (
        records.select(KEY)
        .join(per_record, KEY, "left")
        .select(
            KEY,
            *named(
                last_value="value",
                from_version="timestamp_micros(version)",
                known_values="coalesce(known, 0)",
            ),
        )
    )


def without_relandings(raw: DataFrame) -> DataFrame:
    """Deduplicate rows differing only in lineage, keeping the latest load. Adds ``INGESTION_STATS_COLUMNS``."""
    content = [quoted(name) for name in business_columns(raw.columns)]
    lineage = sorted(
        set(raw.columns) - set(business_columns(raw.columns)),
        key=lambda n: (n != LOAD_RUN, n),
    )
    extracted_at = (
        EXTRACTED_AT if EXTRACTED_AT in lineage else "CAST(NULL AS TIMESTAMP)"
    )
    # Group by the hash first so that the sort rarely has to compare the wide rows themselves.
    deduplicated = raw.groupBy(
        *named(_content=f"xxhash64({', '.join(content)})"), *content
    ).agg(
        *named(
            _last=f"max(struct({', '.join(map(quoted, lineage))}))",
            times_landed="count(*)",
            first_extracted_at=f"min({extracted_at})",
        )
    )
    columns = (
        f"_last.{quoted(name)}" if name in lineage else quoted(name)
        for name in raw.columns
    )
    return deduplicated.selectExpr(*columns, *INGESTION_STATS_COLUMNS)
