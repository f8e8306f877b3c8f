"""Deduplicate an append-only history to one row per record.

A record's key is a prefix of its id. The latest row is chosen by version, then load run, then
tie-breakers. If that row is a soft delete, the record is deleted: an older row is never used instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from sievehouse.functions.sql import to_columns, named, quoted
from sievehouse.functions.text import TRUE_TOKENS, equals_any_ignore_case
from sievehouse.functions.times import as_time, utc_date
from sievehouse.specs import DEFAULT_SPEC, DELETED, KEY, VERSION, TableSpec

# Spark sorts fastest when the first eight bytes differ, but all ids of an object share a prefix.
_KEY_HASH = f"xxhash64({KEY})"

# Skew tolerance: a task with this many extra rows delays its stage by a few seconds at most.
_HARMLESS_EXCESS = 100_000


class DuplicateKeysError(Exception):
    """Raised when a table that requires unique keys contains duplicates."""


def key_expr(raw_df: DataFrame, spec: TableSpec = DEFAULT_SPEC) -> str:
    """Return the SQL expression for the record key. The id is not trimmed, and an empty id is a valid key."""
    column = spec.roles(raw_df.columns).id
    if column is None:
        raise ValueError(f"the table has no {spec.id_column!r} column")
    return f"substring({quoted(column)}, 1, {spec.key_length})"


def version_expr(raw_df: DataFrame, spec: TableSpec = DEFAULT_SPEC) -> str:
    """A row's version in epoch microseconds; null if it is unparsed or the table has none."""
    column = spec.roles(raw_df.columns).version
    if column is None:
        return "CAST(NULL AS BIGINT)"
    is_timestamp = dict(raw_df.dtypes)[column] == "timestamp"
    return f"unix_micros({quoted(column) if is_timestamp else as_time(quoted(column))})"


def is_deleted(raw_df: DataFrame, spec: TableSpec = DEFAULT_SPEC) -> str:
    """Return a SQL predicate for soft-deleted rows. Null and unrecognized flags count as not deleted."""
    column = spec.roles(raw_df.columns).deleted
    return equals_any_ignore_case(quoted(column), *TRUE_TOKENS) if column else "false"


def recency_order(rows: DataFrame, spec: TableSpec = DEFAULT_SPEC) -> list[str]:
    """Return the sort keys that order a record's rows by recency, most significant first. Nulls sort lowest."""
    roles = spec.roles(rows.columns)
    tie_breakers = (*roles.tie_breakers, roles.version, roles.id)
    sort_columns = (
        (roles.load_run, *tie_breakers)
        if spec.later_load_wins
        else (*tie_breakers, roles.load_run)
    )
    sort_keys = [VERSION, *(quoted(column) for column in sort_columns if column)]
    if not (roles.version and roles.load_run):
        # Different rows can tie here, so add a content hash to keep task retries deterministic.
        content_columns = (
            quoted(column) for column in sorted(rows.columns) if column[0] != "_"
        )
        sort_keys.append(f"xxhash64({', '.join(content_columns)})")
    return sort_keys


def recency_expr(rows: DataFrame, spec: TableSpec = DEFAULT_SPEC) -> str:
    """Return a struct expression that compares greater for the more recent of two keyed rows."""
    return f"struct({', '.join(recency_order(rows, spec))})"


def with_key_and_version(
    raw_df: DataFrame, spec: TableSpec = DEFAULT_SPEC
) -> DataFrame:
    """Add the ``record_id`` and ``_version`` columns to a raw table."""
    return raw_df.withColumns(
        to_columns(**{KEY: key_expr(raw_df, spec), VERSION: version_expr(raw_df, spec)})
    )


def newest(
    raw_df: DataFrame,
    spec: TableSpec = DEFAULT_SPEC,
    *,
    keyless: bool = False,
    for_buckets: bool = False,
    dealt_into: int | None = None,
) -> DataFrame:
    """Return the latest row for each key, including soft deletes, which are flagged in ``_deleted``.

    Spark keeps only one row per key on the map side of this window, so a key with millions of
    versions shuffles one row per input split. ``keyless`` also keeps the latest row with a null id,
    because it counts towards the cursor. ``for_buckets`` partitions the result by the key alone,
    so that writing or joining by key needs no second shuffle.

    ``dealt_into`` also avoids that shuffle, by repartitioning all rows into that many buckets before
    sorting. This is faster, but only for a history that passes ``is_evenly_distributed``.
    """
    keyed_df = with_key_and_version(raw_df, spec)
    if not keyless:
        keyed_df = keyed_df.filter(
            f"{quoted(spec.roles(raw_df.columns).id)} IS NOT NULL"
        )
    order_by = ", ".join(f"{sort_key} DESC" for sort_key in recency_order(raw_df, spec))
    if dealt_into:
        keyed_df = keyed_df.repartition(dealt_into, KEY)
    partition_by = KEY if for_buckets and not dealt_into else f"{_KEY_HASH}, {KEY}"
    row_number = expr(
        f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by})"
    )
    latest_df = (
        keyed_df.withColumn("_place", row_number).filter("_place = 1").drop("_place")
    )
    return latest_df.withColumn(DELETED, expr(is_deleted(raw_df, spec)))


def is_evenly_distributed(
    raw_df: DataFrame, buckets: int, spec: TableSpec = DEFAULT_SPEC
) -> bool:
    """Return whether the rows hash into ``buckets`` without significant skew. Reads only the id column."""
    bucket_sizes = (
        raw_df.groupBy(expr(f"pmod(hash({key_expr(raw_df, spec)}), {buckets})"))
        .count()
        .collect()
    )
    mean_size = sum(size for _, size in bucket_sizes) / buckets
    return all(size <= 2 * mean_size + _HARMLESS_EXCESS for _, size in bucket_sizes)


def filter_live_records(latest_df: DataFrame) -> DataFrame:
    """Filter the latest rows to those that have a key and are not deleted."""
    return latest_df.filter(f"{KEY} IS NOT NULL AND NOT {DELETED}").drop(DELETED)


def current(raw_df: DataFrame, spec: TableSpec = DEFAULT_SPEC) -> DataFrame:
    """Return the staging view of a raw table: the latest row of each non-deleted record."""
    return filter_live_records(newest(raw_df, spec))


def aggregate_by_key(
    keyed_df: DataFrame, *group_columns: str, **aggregates: str
) -> DataFrame:
    """Aggregate keyed rows by record key and any additional ``group_columns``."""
    grouped = keyed_df.groupBy(*named(_key_hash=_KEY_HASH), KEY, *group_columns)
    return grouped.agg(*named(**aggregates)).drop("_key_hash")


def latest_value_expr(
    value: str, raw_df: DataFrame, spec: TableSpec = DEFAULT_SPEC, where: str = "true"
) -> str:
    """Return an aggregate expression for ``value`` in the latest keyed row that matches ``where``."""
    return f"max_by({value}, IF({where}, {recency_expr(raw_df, spec)}, NULL))"


def after_cursor_expr(cursor: int | None, position_expr: str = VERSION) -> str:
    """Return a SQL predicate for rows strictly after a cursor.

    Without a cursor it matches every row, including those with an unparseable version.
    """
    return "true" if cursor is None else f"({position_expr} > {cursor})"


def filter_after_cursor(
    raw_df: DataFrame, cursor: int | None, spec: TableSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return the raw rows whose version is after the cursor.

    The result includes the latest row of every key it contains, so incremental processing never
    needs the rest of the history.
    """
    if cursor is None:
        return raw_df
    column = spec.roles(raw_df.columns).version
    if column and dict(raw_df.dtypes)[column] == "string":
        # ISO strings sort chronologically, to within a day of time zone offset. This predicate can
        # be pushed down to Parquet, which avoids parsing or even reading the old rows.
        min_date = (
            f"CAST(date_sub({utc_date(f'timestamp_micros({cursor})')}, 1) AS STRING)"
        )
        raw_df = raw_df.filter(
            f"{quoted(column)} >= {min_date} OR startswith({quoted(column)}, ' ')"
        )
    return raw_df.filter(after_cursor_expr(cursor, version_expr(raw_df, spec)))


def with_version_counts(
    rows: DataFrame, raw_df: DataFrame, spec: TableSpec = DEFAULT_SPEC
) -> DataFrame:
    """Flag each record that has multiple rows in ``raw_df`` and add their count (0 if not duplicated)."""
    counts_df = raw_df.groupBy(*named(**{KEY: key_expr(raw_df, spec)})).agg(
        *named(
            staging_is_duplicate="count(*) > 1",
            staging_duplicate_count="IF(count(*) > 1, count(*), 0)",
        )
    )
    return rows.join(counts_df, KEY, "left")


def compute_key_counts(rows: DataFrame) -> DataFrame:
    """Return a single row with ``row_count`` and ``repeated_keys``, the number of duplicated keys."""
    return (
        rows.groupBy(KEY)
        .agg(*named(copies="count(*)"))
        .agg(
            *named(
                row_count="coalesce(sum(copies), 0)",
                repeated_keys="count_if(copies > 1)",
            )
        )
    )


def require_unique_keys(rows: DataFrame) -> None:
    if duplicate_key_count := compute_key_counts(rows).first().repeated_keys:
        raise DuplicateKeysError(f"{duplicate_key_count} keys occur more than once")
