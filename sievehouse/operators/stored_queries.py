"""Run user-defined SQL rules. The SQL is trusted configuration, but it may be invalid."""

from __future__ import annotations

import re
import uuid
from contextlib import ExitStack

from pyspark.sql import DataFrame

from sievehouse.functions.numbers import as_integer
from sievehouse.functions.sql import literal, named, quoted
from sievehouse.operators.checks import Tables
from sievehouse.operators.query_inputs import deduplicate_inputs
from sievehouse.specs import DEFAULT_SPEC, KEY, STAGED_RUN, VERSION

SOURCE_VIEW = "{{SOURCE_VIEW}}"
NULL_ID = "[NULL_ID]"

_SOURCE_VIEW = "source_view"
_ANSI_SQL_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.ansi.doubleQuotedIdentifiers": "true",
    "spark.sql.parser.escapedStringLiterals": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variable.substitute": "false",
}


def run_stored_query(query: str, staged: DataFrame, tables: Tables) -> DataFrame:
    """Run a query on an object's current rows and return the maximum of each output column per record."""
    failures = _plan(query, staged.drop(KEY, VERSION, STAGED_RUN), tables)
    key = f"substring(CAST({KEY} AS STRING), 1, {DEFAULT_SPEC.key_length})"
    return failures.groupBy(
        *named(**{KEY: f"coalesce({key}, {literal(NULL_ID)})"})
    ).agg(
        *named(
            exception_value="max(CAST(exception_value AS STRING))",
            exception_details="max(CAST(exception_details AS STRING))",
            etl_run_id=f"max({as_integer('CAST(etl_run_id AS STRING)')})",
        )
    )


def _plan(query: str, source: DataFrame, tables: Tables) -> DataFrame:
    """Resolve a query as ANSI SQL, isolated from the settings and views of the caller's session.

    The query is wrapped in a subquery, so DDL and DML statements fail to parse. Inputs may be
    deduplicated, so the result can contain fewer duplicate rows than the original query would return.
    """
    query = query.strip().rstrip(";")
    if not query:
        raise ValueError("the rule has no query")
    tokens = set(re.findall(r"\w+", query.lower()))
    # Escape backslashes: ANSI SQL treats them as literal characters, even before a closing quote.
    body = query.replace(SOURCE_VIEW, _SOURCE_VIEW).replace("\\", "\\\\")
    inputs = {_SOURCE_VIEW: source} | {
        name: tables[name] for name in tables if name.lower() in tokens
    }
    spark = source.sparkSession
    ansi_session = spark.newSession()
    for setting, value in _ANSI_SQL_CONF.items():
        ansi_session.conf.set(setting, value)

    with ExitStack() as cleanup:

        def register_view(df: DataFrame) -> str:
            view = f"rule_view_{uuid.uuid4().hex}"
            df.createGlobalTempView(view)
            cleanup.callback(spark.catalog.dropGlobalTempView, view)
            return f"global_temp.{view}"

        def build_query(views: Tables) -> DataFrame:
            ctes = [
                f"{quoted(name)} AS (SELECT * FROM {register_view(df)})"
                for name, df in views.items()
            ]
            return ansi_session.sql(
                f"WITH {', '.join(ctes)} SELECT * FROM (\n{body}\n)"
            )

        return spark.table(
            register_view(
                build_query(deduplicate_inputs(build_query, inputs, keep=_SOURCE_VIEW))
            )
        )
