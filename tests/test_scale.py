"""Tests for physical query plans and for code paths specific to large or skewed tables."""

from __future__ import annotations

import io
from collections import Counter
from contextlib import redirect_stdout

import pytest
from pyspark.sql.functions import desc, expr

from sievehouse.crm import allocations, contacts
from sievehouse.functions.sql import micros
from sievehouse.operators import joins, latest, profiling, ranking
from sievehouse.operators.evaluation import failures
from sievehouse.operators.latest import filter_after_cursor, current
from sievehouse.operators.links import find_broken_references
from sievehouse.operators.sampling import sample_current, sample_rows
from sievehouse.plans.staging import Staging
from sievehouse.queries.inputs import JULY, CrmTableFolder
from sievehouse.sources.buckets import BucketSpec
from tests.support import data_dir, day, rows_of, spark_jobs


def get_query_plan(df, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


@pytest.fixture
def no_broadcasts(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.mark.usefixtures("no_broadcasts")
def test_lookup_join_distributes_skewed_and_null_keys_without_losing_rows(
    spark, configure
):
    configure(
        {
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        }
    )
    join_key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS link"
    df = spark.range(30_000, numPartitions=10).selectExpr(
        "CAST(id AS STRING) AS record_id", join_key_expr
    )
    lookup_df = spark.range(20_000).groupBy(expr("id DIV 2 AS link")).count()
    joined_df = joins.join_lookup(df, lookup_df, ["link"])
    assert rows_of(joined_df) == rows_of(df.join(lookup_df, ["link"], "left"))
    partition_sizes = Counter(
        partition_id
        for partition_id, *_ in rows_of(joined_df, "spark_partition_id()", "*")
    )
    assert max(partition_sizes.values()) < 6000


@pytest.mark.usefixtures("no_broadcasts")
def test_reference_check_deduplicates_records_once(spark):
    tables = CrmTableFolder(spark, data_dir("sf0.001"))
    allocations_df = tables.current(allocations.OBJECT)
    parent_dfs = {
        column: tables.raw(name) for column, name in allocations.LOOKUP_FIELDS.items()
    }
    with spark_jobs(spark) as jobs:
        plan = get_query_plan(find_broken_references(allocations_df, parent_dfs))
    assert not jobs and plan.count("row_number(), 1, Partial") == 1


def test_range_partitioned_ranking_matches_row_number_window(spark, monkeypatch):
    monkeypatch.setattr(ranking, "ROWS_PER_RANGE", 100)
    df = spark.range(900).selectExpr(
        "id AS record_id", "least(id % 7, 2) AS g", "id % 11 AS v"
    )
    order_by = [desc("v"), "record_id"]
    expected_df = df.selectExpr(
        "*", "row_number() OVER (PARTITION BY g ORDER BY v DESC, record_id) AS r"
    )
    assert rows_of(ranking.rank_within_groups(df, ["g"], order_by, "r")) == rows_of(
        expected_df
    )
    assert rows_of(ranking.top_k_per_group(df, ["g"], order_by, 3, "r")) == rows_of(
        expected_df.filter("r <= 3")
    )


@pytest.mark.parametrize("n", [100, 101, 400, 890])
def test_histogram_based_nth_smallest_is_exact(spark, monkeypatch, n):
    monkeypatch.setattr(ranking, "ROWS_PER_RANGE", 50)
    value_expr = "CASE WHEN id < 100 THEN NULL WHEN id % 2 = 0 THEN 12345 ELSE (id - 300) * id * id * id END"
    df = spark.range(900).selectExpr(f"{value_expr} AS v")
    assert ranking.find_nth_smallest(df, "v", n, size=900) == rows_of(df)[n - 1]


def test_row_level_rules_share_one_column_pruned_scan_and_one_shuffle(spark):
    staged_df = CrmTableFolder(spark, data_dir("sf0.001")).current("contact")
    plan = get_query_plan(failures(staged_df, contacts.RULES, JULY))
    assert plan.count("FileScan") == plan.count("Exchange") == 1
    assert "row_number(), 1, Partial" in plan
    assert "Python" not in plan
    assert "description" not in get_query_plan(
        failures(staged_df, contacts.RULES, JULY), "formatted"
    )


@pytest.mark.parametrize(("crowd", "sorts"), [("id", 1), ("7", 2), ("NULL", 2)])
def test_rebuild_sorts_before_shuffle_only_for_skewed_keys(
    warehouse, monkeypatch, crowd, sorts
):
    original_write, plans = BucketSpec.write, []

    def capture_plan_and_write(self, rows, path, **metrics):
        plans.append(get_query_plan(rows.repartition(self.count, self.column)))
        return original_write(self, rows, path, **metrics)

    monkeypatch.setattr(BucketSpec, "write", capture_plan_and_write)
    monkeypatch.setattr(latest, "_HARMLESS_EXCESS", 0)
    history_df = warehouse.spark.range(4000, numPartitions=4).selectExpr(
        f"string(IF(id % 2 = 0, id, {crowd}) DIV 8) AS id",
        "string(date_add(DATE '2026-01-01', int(id % 50))) AS systemmodstamp",
        "string(id % 11 = 0) AS isdeleted",
        "id AS _etl_run_id",
    )
    staging = Staging(warehouse, "gift")
    expected_df = current(history_df)
    staging.rebuild(history_df, warehouse.new_run())
    assert rows_of(staging.read(), *expected_df.columns) == rows_of(expected_df)
    assert (plans[0].count("Sort ["), plans[0].count("Exchange")) == (sorts, 1)


def test_cursor_filter_is_pushed_down_to_parquet_scan(spark):
    raw_df = CrmTableFolder(spark, data_dir("sf0.001")).raw("contact")
    plan = get_query_plan(filter_after_cursor(raw_df, micros(JULY)), "formatted")
    assert "GreaterThanOrEqual(systemmodstamp,2026-06-30)" in plan


def test_samples_have_exact_size_and_are_not_biased_by_row_order(spark):
    sample = sample_rows(spark.range(50_000), 5000, total_rows=50_000)
    sampled_ids = rows_of(sample.rows)
    assert sample.is_partial and len(set(sampled_ids)) == 5000
    assert abs(sum(row_id < 15_000 for row_id in sampled_ids) - 1500) < 200

    # 3000 records with 20 versions each; two thirds are soft-deleted in their latest version.
    history_df = spark.range(60_000).selectExpr(
        "CAST(id DIV 20 AS STRING) AS id",
        "CAST(date_add(DATE '2026-01-01', CAST(id % 20 AS INT)) AS STRING) AS systemmodstamp",
        "CAST(id % 20 = 19 AND id DIV 20 % 3 > 0 AS STRING) AS isdeleted",
    )
    partial_sample = sample_current(history_df, 400)
    full_sample = sample_current(history_df, 1000)
    assert (partial_sample.is_partial, full_sample.is_partial) == (True, False)
    current_rows = rows_of(current(history_df))
    sampled_rows = set(rows_of(partial_sample.rows))
    assert rows_of(full_sample.rows) == current_rows
    assert len(sampled_rows) == 400 and sampled_rows < set(current_rows)
    assert abs(sum(int(row[0]) < 1500 for row in sampled_rows) - 200) < 40


def test_profiles_wide_table_with_529_columns(spark):
    string_exprs = (
        f"IF(id < {n % 5}, ' ', CAST(id % 3 AS STRING)) AS `c.{n}`" for n in range(526)
    )
    typed_exprs = (
        "id",
        "-id / 2 AS share",
        "timestamp_seconds(1767225600 + id) AS seen",
    )
    tables = {"wide": spark.range(4).selectExpr(*typed_exprs, *string_exprs)}
    null_profile = rows_of(
        profiling.profile_nulls(tables), "ordinal", "missing_count", "distinct_ids"
    )
    assert null_profile == [(n + 4, n % 5 if n >= 0 else 0, 4) for n in range(-3, 526)]
    flags = dict(
        rows_of(profiling.field_profile(tables), "column_name", "profile_flag")
    )
    assert (len(flags), flags["c.524"], flags["c.525"]) == (529, "EMPTY", "PROFILED")
    type_profile_df = profiling.profile_types(tables, kinds={"c.0": "boolean"}).filter(
        "kind <> 'text'"
    )
    assert rows_of(
        type_profile_df,
        "column_name",
        "kind",
        "invalid_count",
        "min_number",
        "min_time",
    ) == [
        ("c.0", "boolean", 1, None, None),
        ("id", "id", 4, None, None),
        ("seen", "date", 0, None, day(1)),
        ("share", "number", 0, -1.5, None),
    ]


def test_distinct_count_of_hashed_long_values_is_exact(spark):
    values = "repeat('x', 30000), repeat('x', 30000), repeat('x', 30000) || 'y', repeat(' ', 99), '', NULL"
    df = spark.sql(f"SELECT explode(array({values})) AS id")
    assert rows_of(
        profiling.profile_nulls({"t": df}), "missing_count", "distinct_values"
    ) == [(3, 4)]
