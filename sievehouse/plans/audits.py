"""Audit the warehouse layers and record the history of structural checks and profiles."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from sievehouse.frames import create_local_df, union_objects
from sievehouse.functions.sql import all_of, is_in, to_columns, literal, named
from sievehouse.operators import history, profiling
from sievehouse.operators.evaluation import evaluate_rules
from sievehouse.operators.latest import current, compute_key_counts
from sievehouse.operators.ledger import IS_OPEN
from sievehouse.operators.rules import ERROR, FAIL, PASS, Rule
from sievehouse.operators.technical import run_technical_checks
from sievehouse.plans.checking import read_all_exceptions
from sievehouse.plans.staging import Staging
from sievehouse.plans.upserts import KeyedTable
from sievehouse.session import SPARK_ERRORS, format_error, run_in_parallel
from sievehouse.sources.folder import InputTables, raw_table_name
from sievehouse.sources.warehouse import Warehouse
from sievehouse.specs import DEFAULT_SPEC, KEY, LOAD_RUN, Run, TableSpec

WARN, WARNING = "WARN", "WARNING"

_SMOKE_TEST_SCHEMA = (
    "test_name string, object_name string, detail bigint, result string"
)
_LAYER_SCHEMA = """
    raw_rows bigint, raw_columns int, distinct_keys bigint, staged_rows bigint, cursor_at timestamp,
    critical_open bigint, validation_status string
"""
_STORED_LAYER_SCHEMA = """
    object_name string, raw_rows bigint, raw_columns int, staged_rows bigint, staged_columns int,
    missing_keys bigint, surplus_keys bigint, stale_keys bigint, validation_status string,
    validation_message string
"""
_DRIFT_TYPES = {
    "missing_keys": "MISSING",
    "surplus_keys": "NOT_REMOVED",
    "stale_keys": "STALE",
}


class SmokeTestError(Exception):
    """Raised when at least one smoke test fails."""


@dataclass(frozen=True)
class SmokeReport:
    """Smoke test results: one row per test, and the names of the failed tests."""

    tests: DataFrame
    failed: list[str]

    def raise_if_failed(self) -> None:
        if self.failed:
            raise SmokeTestError(", ".join(self.failed))


def run_smoke_tests(
    warehouse: Warehouse, gated_rules: Mapping[str, Sequence[Rule]]
) -> SmokeReport:
    """Test the stored staging, exception and clean tables. All tests run even if some fail.

    ``gated_rules`` maps each object that must have no critical exceptions to its rules. Like the
    critical gate, the tests use each rule's current severity, not the one stored with the exception.
    """
    critical_rule_ids = (
        rule.rule_id
        for rules in gated_rules.values()
        for rule in rules
        if rule.is_critical
    )
    critical_exceptions = read_all_exceptions(warehouse).filter(
        all_of(IS_OPEN, is_in("rule_id", critical_rule_ids))
    )
    tables = {
        ("staging", name): Staging(warehouse, name)
        for name in warehouse.names("staging")
    }
    tables |= {
        ("clean", name): KeyedTable(warehouse, f"clean/{name}")
        for name in warehouse.names("clean")
    }
    stored_dfs = {
        table_key: table.read() for table_key, table in tables.items() if table.exists
    }
    count_rows = run_in_parallel(
        warehouse.spark, lambda df: compute_key_counts(df).first(), stored_dfs.values()
    )
    counts = dict(zip(stored_dfs, count_rows))
    critical_counts = dict(critical_exceptions.groupBy("object_name").count().collect())

    details = {
        (f"{layer}_unique_id", name): row.repeated_keys
        for (layer, name), row in counts.items()
    }
    details |= {
        ("dq_zero_critical", name): critical_counts.get(name, 0) for name in gated_rules
    }
    for name in (name for layer, name in stored_dfs if layer == "clean"):
        object_exceptions = critical_exceptions.filter(f"object_name = {literal(name)}")
        leaked_keys = (
            stored_dfs["clean", name]
            .join(object_exceptions, KEY, "left_semi")
            .select(KEY)
            .distinct()
        )
        details["critical_in_clean", name] = (
            leaked_keys.count() if critical_counts.get(name) else 0
        )
        if ("staging", name) in counts:
            row_count_diff = (
                counts["clean", name].row_count - counts["staging", name].row_count
            )
            details["clean_vs_staging", name] = row_count_diff

    tests = [
        {
            "test_name": test,
            "object_name": name,
            "detail": detail,
            "result": (
                PASS if detail == 0 else WARN if test == "clean_vs_staging" else FAIL
            ),
        }
        for (test, name), detail in details.items()
    ]
    failed = [
        f"{t['test_name']} of {t['object_name']}" for t in tests if t["result"] == FAIL
    ]
    return SmokeReport(
        create_local_df(warehouse.spark, tests, _SMOKE_TEST_SCHEMA), failed
    )


def audit_stored_layers(
    warehouse: Warehouse,
    expected_objects: Collection[str] = (),
    specs: Mapping[str, TableSpec] | None = None,
) -> DataFrame:
    """Check that each staging table exists and is up to date and complete relative to its raw table.

    Returns one row per object in the warehouse or in ``expected_objects``. The audit is read-only,
    and an error in one object does not stop the others from being audited.
    """

    def audit_object(name: str) -> dict:
        metrics, issues = {"object_name": name}, []
        try:
            issues.extend(
                _find_layer_issues(
                    warehouse, name, (specs or {}).get(name, DEFAULT_SPEC), metrics
                )
            )
        except (*SPARK_ERRORS, ValueError) as error:
            issues.append((ERROR, f"cannot be read: {format_error(error)}"))
        severities = {severity for severity, _ in issues}
        return metrics | {
            "validation_status": (
                ERROR if ERROR in severities else WARNING if severities else PASS
            ),
            "validation_message": "; ".join(message for _, message in issues)
            or "staging matches the raw table",
        }

    audits = run_in_parallel(
        warehouse.spark, audit_object, sorted({*warehouse.objects, *expected_objects})
    )
    return create_local_df(warehouse.spark, audits, _STORED_LAYER_SCHEMA)


def _find_layer_issues(
    warehouse: Warehouse, name: str, spec: TableSpec, metrics: dict
) -> Iterator[tuple[str, str]]:
    """Yield ``(severity, message)`` for each of an object's issues, adding counts to ``metrics`` in place."""
    raw_table = warehouse.raw(name)
    staging = Staging(warehouse, name)
    if not staging.exists:
        yield ERROR, "there is no staging table"
    else:
        metrics["staged_rows"] = staging.read().count()
    if not raw_table.exists:
        yield ERROR, "there is no raw table"
        return
    raw = raw_table.read()
    metrics |= {"raw_rows": raw.count(), "raw_columns": len(raw.columns)}
    roles = spec.roles(raw.columns)
    if not roles.id:
        yield ERROR, f"the raw table has no {spec.id_column}"
    if (roles.version or "").lower() != spec.version_columns[0].lower():
        yield WARNING, f"the raw table has no {spec.version_columns[0]}"
    if not roles.load_run:
        yield WARNING, f"the raw table has no {LOAD_RUN}"
    if not staging.exists:
        return
    staged = staging.read()
    missing_columns = [column for column in raw.columns if column not in staged.columns]
    metrics["staged_columns"] = len(raw.columns) - len(missing_columns)
    if missing_columns:
        yield WARNING, f"staging lacks {', '.join(missing_columns)}"
    if roles.id:
        drift_counts = dict(
            history.find_staging_drift(staged, current(raw, spec), spec)
            .groupBy("drift")
            .count()
            .collect()
        )
        metrics |= {
            metric: drift_counts.get(drift_type, 0)
            for metric, drift_type in _DRIFT_TYPES.items()
        }
        yield from (
            (WARNING, f"{metrics[metric]} {metric.replace('_', ' ')}")
            for metric in _DRIFT_TYPES
            if metrics[metric]
        )


def validate_layers(
    tables: InputTables,
    objects: Collection[str],
    rules: Mapping[str, Sequence[Rule]],
    now: datetime,
    spec: TableSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Compute exact counts for each object's layers. A missing table or ID column is reported as an error."""

    def audit_object(name: str) -> DataFrame:
        raw = tables.get(raw_table_name(name))
        roles = spec.roles([] if raw is None else raw.columns)
        if roles.id is None:
            return create_local_df(
                tables.spark, [{"validation_status": ERROR}], _LAYER_SCHEMA
            )
        critical_rules = [rule for rule in rules.get(name, ()) if rule.is_critical]
        results = evaluate_rules(
            current(raw, spec), critical_rules, now, tables
        ).results
        has_expected_columns = (
            roles.load_run and (roles.version or "").lower() == spec.version_columns[0]
        )
        return history.compute_layer_counts(raw, spec).select(
            *named(
                raw_rows="raw_rows",
                raw_columns=literal(len(raw.columns)),
                distinct_keys="distinct_keys",
                staged_rows="staged_rows",
                cursor_at="cursor_at",
                critical_open=f"CAST({sum(result.failed_count or 0 for result in results)} AS BIGINT)",
                validation_status=literal(PASS if has_expected_columns else WARNING),
            )
        )

    names = sorted(objects)
    return union_objects(
        dict(zip(names, run_in_parallel(tables.spark, audit_object, names)))
    )


def record_technical_checks(
    warehouse: Warehouse, raw_tables: Mapping[str, DataFrame], run: Run
) -> DataFrame:
    """Run structural checks on every table, append the results to the history table and return them."""
    results = union_objects(
        {name: run_technical_checks(raw) for name, raw in raw_tables.items()}
    )
    return _append_to_history(warehouse, "technical_results", results, run)


def record_field_profile(
    warehouse: Warehouse, raw_tables: Mapping[str, DataFrame], run: Run
) -> DataFrame:
    """Profile every table, append the profile and its summary to the history tables and return the profile."""
    profile = _append_to_history(
        warehouse, "field_profile", profiling.field_profile(raw_tables), run
    )
    _append_to_history(
        warehouse, "profile_runs", profiling.summarize_profile(profile), run
    )
    return profile


def _append_to_history(
    warehouse: Warehouse, name: str, df: DataFrame, run: Run
) -> DataFrame:
    table = warehouse.table(f"audits/{name}")
    table.append(
        df.withColumns(to_columns(run_id=literal(run.id), run_at=literal(run.at))),
        run,
        delivery=name,
    )
    return (
        table.read(after=table.pointer.step - 1)
        .filter(f"run_id = {run.id}")
        .drop("run_id", "run_at")
    )
