"""Test each built-in query against its reference SQL, either exactly or within its stated tolerance."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import duckdb
import pytest

from sievehouse.cli import discover_queries
from sievehouse.queries import catalog_runs, cleaning, profiles, refreshes
from sievehouse.queries.catalog_runs_sql import RUN_CATALOG_FULL
from sievehouse.queries.cleaning_sql import CAMPAIGN_DIMENSION_ATTRIBUTES
from sievehouse.queries.common_sql import OBJECTS, current, union_per_object
from sievehouse.queries.profiles_sql import FIELD_PROFILE_WITH_EXACT_DISTINCT
from tests.support import assert_matches_sql, connect_duckdb, rows_of

QUERIES = discover_queries()
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}


@pytest.fixture(scope="module")
def comparisons(request, spark, crm_dir):
    """Run the selected comparisons concurrently, since Spark planning dominates the runtime of small queries."""

    def compare(name: str) -> int:
        return assert_matches_sql(
            QUERIES[name](spark, crm_dir), STATEMENTS[name], crm_dir
        )

    selected_tests = [
        test for test in request.session.items if "comparisons" in test.fixturenames
    ]
    query_names = [test.callspec.params["name"] for test in selected_tests]
    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(compare, name) for name in query_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(comparisons, name):
    assert comparisons[name].result() > 0


def test_every_query_without_reference_sql_has_dedicated_test():
    assert {
        f"test_{name}" for name in QUERIES.keys() - STATEMENTS.keys()
    } <= globals().keys()


def test_build_campaign_dimension(spark, crm_dir):
    dimension_df = cleaning.build_campaign_dimension(spark, crm_dir)
    assert_matches_sql(
        dimension_df.drop("campaign_key"), CAMPAIGN_DIMENSION_ATTRIBUTES, crm_dir
    )
    surrogate_keys, first_runs = zip(
        *rows_of(dimension_df, "campaign_key", "first_run")
    )
    assert surrogate_keys[0] > 0 and len(set(surrogate_keys)) == len(surrogate_keys)
    assert list(first_runs) == sorted(first_runs) and set(first_runs) == {1, 2}


def test_field_profile(spark, crm_dir):
    profile_df = profiles.field_profile(spark, crm_dir)
    exact_sql = f"({FIELD_PROFILE_WITH_EXACT_DISTINCT})"
    sql_without_estimate = f"SELECT * EXCLUDE (approx_distinct) FROM {exact_sql}"
    assert_matches_sql(
        profile_df.drop("approx_distinct"), sql_without_estimate, crm_dir
    )
    exact_counts = connect_duckdb(crm_dir).sql(
        f"SELECT object_name, column_name, approx_distinct FROM {exact_sql}"
    )
    estimates = rows_of(profile_df, "object_name", "column_name", "approx_distinct")
    for (*_, estimate), (*_, exact_count) in zip(
        estimates, sorted(exact_counts.fetchall()), strict=True
    ):
        assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_sampled_field_profile(spark, crm_dir):
    full_profile_sql = f"""
        SELECT object_name, column_name, null_count + blank_count + populated_count, completeness
        FROM ({FIELD_PROFILE_WITH_EXACT_DISTINCT})"""
    expected = sorted(connect_duckdb(crm_dir).sql(full_profile_sql).fetchall())
    sampled = sorted(profiles.sampled_field_profile(spark, crm_dir).collect())
    for row, (*_, total, completeness) in zip(sampled, expected, strict=True):
        assert (row.total_rows, row.sampled_rows) == (total, min(total, 5000))
        assert row.sample_is_partial == (total > 5000)
        assert abs(row.completeness - completeness) <= (
            4 if row.sample_is_partial else 0
        )


def test_sampled_rule_run(spark, crm_dir):
    full_run_sql = f"""
        SELECT rule_id, rows_checked, false AS sample_is_partial, failed_count, pass_percentage
        FROM ({RUN_CATALOG_FULL}) WHERE check_status <> 'ERROR'"""
    assert assert_matches_sql(
        catalog_runs.sampled_rule_run(spark, crm_dir), full_run_sql, crm_dir
    )


def test_run_custom_sql_rules(spark, crm_dir):
    connection = connect_duckdb(crm_dir)
    valid_queries = []
    custom_rules_sql = """
        SELECT rule_id, object_name, rule_definition FROM rule_catalog
        WHERE is_active AND upper(trim(check_type)) = 'CUSTOM_SQL' AND rule_definition IS NOT NULL"""
    for rule_id, object_name, query in connection.sql(custom_rules_sql).fetchall():
        exceptions_sql = f"""
            SELECT {rule_id}::BIGINT AS rule_id, coalesce(left(q.record_id, 18), '[NULL_ID]') AS record_id,
                   max(exception_value) AS exception_value,
                   max(exception_details) AS exception_details, max(etl_run_id) AS etl_run_id
            FROM ({query.replace("{{SOURCE_VIEW}}", current(object_name))}) q GROUP BY 2"""
        try:
            connection.sql(exceptions_sql).fetchall()
        except duckdb.Error:
            continue
        valid_queries.append(exceptions_sql)
    result_df = catalog_runs.run_custom_sql_rules(spark, crm_dir)
    assert assert_matches_sql(result_df, " UNION ALL ".join(valid_queries), crm_dir)


def test_clean_other_objects(spark, crm_dir):
    rows = refreshes.clean_other_objects(spark, crm_dir).collect()
    record_keys = {(row.object_name, row.record_id) for row in rows}
    assert len(record_keys) == len(rows)
    active_records_sql = union_per_object(
        lambda name: f"SELECT record_id FROM {current(name)}", OBJECTS[1:]
    )
    assert record_keys == set(
        connect_duckdb(crm_dir).sql(f"FROM {active_records_sql}").fetchall()
    )
    assert {row.clean_flag for row in rows} == {"CLEAN", "REVIEW", "HELD"}
    assert any(row.open_alerts for row in rows) and any(
        row.updated_run == 2 for row in rows
    )
    for row in rows:
        assert (row.review_reason is None) == (row.clean_flag == "CLEAN")
        assert row.record_id.strip() or row.clean_flag == "HELD"


def test_typed_profile_rejects_unknown_table(spark, crm_dir):
    with pytest.raises(KeyError, match="raw_nothing"):
        profiles.typed_profile(spark, crm_dir, "nothing")
