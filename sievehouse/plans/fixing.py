"""Apply configured fixes to staged records, with dry-run support and an audit log."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame

from sievehouse.functions.sql import literal
from sievehouse.operators.fixes import FIXED_BY, Fix, apply_fixes
from sievehouse.scratch import observe_metrics
from sievehouse.session import SPARK_ERRORS, format_error
from sievehouse.sources.warehouse import Warehouse
from sievehouse.specs import Run

_AUDIT_SCHEMA = """
    run_id bigint, fixed_at timestamp, object_name string, check_name string, column_name string,
    outcome string, rows_affected bigint, message string
"""


class FixRunner:
    """Applies fixes to an object's staged rows and writes the result to a separate table.

    A fix is applied only if it is active and its rule is in ``completed``, which ensures that the
    ledger holds each original value. Each rule has at most one fix.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        object_name: str,
        fixes: Sequence[Fix],
        completed: Collection[str],
    ) -> None:
        self._object_name = object_name
        self._fixes = [
            fix for fix in fixes if fix.active and fix.check_name in completed
        ]
        self._table = warehouse.table(f"fixed/{object_name}")
        self._audit = warehouse.journal("fixes", _AUDIT_SCHEMA)

    def read(self) -> DataFrame:
        return self._table.read()

    def audit(self) -> DataFrame:
        return self._audit.read().filter(f"object_name = {literal(self._object_name)}")

    def run(self, staged: DataFrame, run: Run, *, dry_run: bool = True) -> None:
        """Apply the fixes, or only log them in a dry run. A fix that fails on any row is skipped; the rest apply."""
        if dry_run:
            self._audit.append(
                [self._entry(fix, run, "DRY_RUN") for fix in self._fixes]
            )
            return
        errors: dict[Fix, str] = {}
        try:
            affected_counts = self._write(staged, self._fixes, run)
        except SPARK_ERRORS:
            errors = _find_failing_fixes(staged, self._fixes)
            affected_counts = self._write(
                staged, [fix for fix in self._fixes if fix not in errors], run
            )
        applied = [
            self._entry(fix, run, "APPLIED", rows_affected=count)
            for fix, count in affected_counts.items()
        ]
        failed = [
            self._entry(fix, run, "ERROR", message=message)
            for fix, message in errors.items()
        ]
        self._audit.append(applied + failed)

    def _write(
        self, staged: DataFrame, fixes: Sequence[Fix], run: Run
    ) -> dict[Fix, int]:
        count_exprs = (
            f"count_if(array_contains({FIXED_BY}, {literal(fix.check_name)}))"
            for fix in fixes
        )
        affected_expr = f"CAST(array({', '.join(count_exprs)}) AS ARRAY<BIGINT>)"
        rows, observation = observe_metrics(
            apply_fixes(staged, fixes), affected=affected_expr
        )
        self._table.replace(rows, run)
        return dict(zip(fixes, observation.get["affected"]))

    def _entry(self, fix: Fix, run: Run, outcome: str, **details: str | int) -> dict:
        return {
            "run_id": run.id,
            "fixed_at": run.at,
            "object_name": self._object_name,
            "check_name": fix.check_name,
            "column_name": fix.column,
            "outcome": outcome,
            **details,
        }


def _find_failing_fixes(staged: DataFrame, fixes: Sequence[Fix]) -> dict[Fix, str]:
    """Return the error message of each fix that fails when applied after the preceding valid fixes."""
    valid_fixes, errors = [], {}
    for fix in fixes:
        try:
            apply_fixes(staged, [*valid_fixes, fix]).selectExpr(
                f"max(size({FIXED_BY}))"
            ).first()
            valid_fixes.append(fix)
        except SPARK_ERRORS as error:
            errors[fix] = format_error(error)
    return errors
