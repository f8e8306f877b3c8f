"""Tests for user-defined queries over tables with a skewed join key."""

from __future__ import annotations

import duckdb
import pytest

from sievehouse.operators.query_inputs import deduplicate_inputs
from sievehouse.operators.stored_queries import SOURCE_VIEW, run_stored_query
from tests.support import rows_of

LINKED = "SELECT {} FROM allocation a WHERE trim(a.fund) = trim(s.id)"

DEDUPLICATED_CASES = {
    f"WHERE NOT EXISTS ({LINKED.format('1')})": ["fund"],
    f"WHERE EXISTS ({LINKED.format('*')} AND a.state = 1)": ["fund", "state"],
    f"WHERE s.id = '19' OR EXISTS ({LINKED.format('a.id')})": ["fund"],
    "WHERE s.id NOT IN (SELECT fund FROM allocation)": ["fund"],
    "WHERE s.id NOT IN (SELECT fund FROM allocation WHERE fund IS NOT NULL)": ["fund"],
    "LEFT JOIN allocation a ON a.fund = s.id WHERE a.fund IS NULL": ["fund"],
    f"JOIN allocation b ON b.fund = s.id WHERE NOT EXISTS ({LINKED.format('1')} AND a.state > b.state)": [
        "fund",
        "state",
    ],
}
FULL_INPUT_CASES = [
    f"WHERE ({LINKED.format('count(*)')}) > 500",
    "WHERE s.id IN (SELECT fund FROM allocation GROUP BY fund HAVING count(*) > 500)",
    "WHERE s.id IN (SELECT fund FROM allocation WHERE fund IS NOT NULL ORDER BY fund LIMIT 5)",
    "WHERE s.id IN (SELECT fund FROM allocation EXCEPT ALL SELECT '7')",
    "WHERE s.id IN (SELECT IF(count(*) OVER (PARTITION BY fund) > 500, fund, NULL) FROM allocation)",
    f"WHERE EXISTS ({LINKED.format('1')}) AND (SELECT count(fund) FROM allocation) > 500",
    f"WHERE EXISTS ({LINKED.format('1')} AND a.share > 0)",
    "JOIN allocation a ON a.fund = s.id",
]


@pytest.fixture(scope="module")
def tables(spark):
    fund_expr = (
        "CAST(CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 10 END AS STRING) AS fund"
    )
    allocation_df = spark.range(3000).selectExpr(
        "string(id) AS id", fund_expr, "id % 2 AS state", "double(id % 5) AS share"
    )
    return {
        "funds": spark.range(20).selectExpr("string(id) AS id"),
        "allocation": allocation_df,
    }


def get_query_inputs(sql_suffix: str, tables: dict) -> dict:
    def build_query(views):
        sql = f"WITH allocation AS (SELECT * FROM {{allocation}}) SELECT s.id FROM {{funds}} s {sql_suffix}"
        return tables["funds"].sparkSession.sql(sql, **views)

    return deduplicate_inputs(build_query, tables, keep="funds")


@pytest.mark.parametrize("rest", [*DEDUPLICATED_CASES, *FULL_INPUT_CASES])
def test_stored_query_matches_duckdb(tables, rest):
    select_list = "s.id AS record_id, s.id AS exception_value, 'x' AS exception_details, 1 AS etl_run_id"
    query = f"SELECT {select_list} FROM {SOURCE_VIEW} s {rest}"
    with duckdb.connect() as connection:
        for name, df in tables.items():
            connection.register(name, df.toArrow())
        expected = sorted(
            set(connection.sql(query.replace(SOURCE_VIEW, "funds")).fetchall())
        )
    assert rows_of(run_stored_query(query, tables["funds"], tables)) == expected


@pytest.mark.parametrize(("rest", "read"), DEDUPLICATED_CASES.items())
def test_skewed_key_is_deduplicated_before_join(tables, rest, read):
    inputs = get_query_inputs(rest, tables)
    assert (
        inputs["funds"] is tables["funds"]
        and inputs["allocation"].dtypes == tables["allocation"].dtypes
    )
    assert rows_of(inputs["allocation"], *read) == rows_of(
        tables["allocation"].select(*read).distinct()
    )


@pytest.mark.parametrize(
    "rest",
    [
        *FULL_INPUT_CASES,
        "WHERE s.id IN (SELECT fund FROM allocation WHERE rand() < 0.01)",
    ],
)
def test_skips_deduplication_when_unsafe_or_unnecessary(tables, rest):
    assert get_query_inputs(rest, tables)["allocation"] is tables["allocation"]
