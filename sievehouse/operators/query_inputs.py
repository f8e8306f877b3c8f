"""Deduplicate the input tables of a user query to reduce join skew.

``NOT EXISTS (SELECT 1 FROM allocations ...)`` sends all allocations of one fund to one task, and
adaptive execution cannot split that side of a semi, anti or outer join. However, a query that only
filters, joins and projects returns the same set of rows regardless of duplicates in its inputs. Each
input can therefore be reduced to the distinct values of the referenced columns, which collapses a hot
join key to one row before any shuffle. The SQL text is never modified; the referenced columns and
operators are taken from Spark's physical plan.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import greatest, lit
from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from sievehouse.functions.sql import quoted
from sievehouse.operators.checks import Tables

# Physical plan nodes whose distinct output is unaffected by duplicate input rows.
_SCAN_NODE = "FileSourceScanExec"
_JOIN_NODES = {
    "BroadcastHashJoinExec",
    "BroadcastNestedLoopJoinExec",
    "ShuffledHashJoinExec",
    "SortMergeJoinExec",
}
_ROW_WISE_NODES = {
    _SCAN_NODE,
    *_JOIN_NODES,
    "FilterExec",
    "GenerateExec",
    "ProjectExec",
    "UnionExec",
}

# Types for which equal values are identical, unlike floats (0.0 and -0.0) or case-insensitive strings.
_EXACT_TYPES = (StringType(), LongType(), IntegerType(), BooleanType(), DateType())


def deduplicate_inputs(
    build_query: Callable[[Tables], DataFrame], tables: Tables, keep: str
) -> Tables:
    """Deduplicate every table except ``keep`` without changing the set of rows the query returns.

    All tables are returned unchanged if the query aggregates, ranks, limits, is nondeterministic,
    or has only inner joins.
    """
    if set(tables) == {keep}:
        return tables
    query_df = build_query(
        {name: _build_placeholder_scan(name, table) for name, table in tables.items()}
    )
    plan = query_df._jdf.queryExecution().sparkPlan()
    nodes = [(node.getClass().getSimpleName(), node) for node in _steps(plan)]
    is_row_wise = (
        all(kind in _ROW_WISE_NODES for kind, _ in nodes)
        and plan.subqueriesAll().isEmpty()
    )
    has_non_inner_join = any(
        kind in _JOIN_NODES and node.joinType().toString() != "Inner"
        for kind, node in nodes
    )
    if not (is_row_wise and has_non_inner_join and plan.deterministic()):
        return tables

    used_columns = defaultdict(set)
    for scan in (node for kind, node in nodes if kind == _SCAN_NODE):
        for field in json.loads(scan.schema().json())["fields"]:
            used_columns[field["metadata"].get("table")].add(field["name"])
    return {
        name: table if name == keep else _select_distinct(table, used_columns[name])
        for name, table in tables.items()
    }


def _build_placeholder_scan(name: str, df: DataFrame) -> DataFrame:
    """Build an empty scan with the schema of ``df`` and the table name in each field's metadata."""
    fields = [
        StructField(field.name, field.dataType, metadata={"table": name})
        for field in df.schema
    ]
    return df.sparkSession.read.schema(StructType(fields)).parquet()


def _steps(plan: JavaObject) -> Iterator[JavaObject]:
    yield plan
    children = plan.children()
    for index in range(children.size()):
        yield from _steps(children.apply(index))


def _select_distinct(df: DataFrame, used_columns: Collection[str]) -> DataFrame:
    """Return the distinct values of ``used_columns``, with all other columns set to null.

    As in ``join_lookup``, the values are wrapped in a no-op expression so that adaptive execution
    can still split skewed partitions on the other side of the join.
    """
    if not used_columns or any(
        df.schema[name].dataType not in _EXACT_TYPES for name in used_columns
    ):
        return df

    def project_field(field: StructField) -> Column:
        name = quoted(field.name)
        return (
            greatest(name, name)
            if field.name in used_columns
            else lit(None).cast(field.dataType)
        )

    distinct_df = df.select(*map(quoted, sorted(used_columns))).distinct()
    return distinct_df.select(
        *(project_field(field).alias(field.name) for field in df.schema)
    )
