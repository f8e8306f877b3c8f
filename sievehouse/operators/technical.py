"""Structural checks that apply to any raw table, even one with no rules configured."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sievehouse.functions.sql import first_match, named, percentage, quoted
from sievehouse.operators import checks
from sievehouse.operators.rules import FAIL, PASS
from sievehouse.specs import DEFAULT_SPEC, TableSpec


def run_technical_checks(raw: DataFrame, spec: TableSpec = DEFAULT_SPEC) -> DataFrame:
    """Run the checks in a single full scan and return one row per check. Skip checks on missing columns."""
    roles = spec.roles(raw.columns)
    checks_by_code = {
        "ID_NOT_NULL": (checks.not_blank, roles.id),
        "ID_VALID_FORMAT": (checks.valid_record_id, roles.id),
        "WATERMARK_NOT_NULL": (checks.not_blank, roles.version),
        "WATERMARK_VALID": (checks.valid_datetime, roles.version),
        "ETL_RUN_VALID": (checks.not_null, roles.load_run),
        "DELETED_FLAG_VALID": (checks.valid_boolean, roles.deleted),
    }
    map_entries = ", ".join(
        f"'{code}', count_if({check(quoted(column)).fails})"
        for code, (check, column) in checks_by_code.items()
        if column
    )
    counts = raw.agg(
        *named(
            checked_rows="count(*)",
            failed=f"CAST(map({map_entries}) AS MAP<STRING, BIGINT>)",
        )
    )
    return counts.selectExpr(
        "checked_rows", "explode(failed) AS (rule_code, failed_rows)"
    ).select(
        "rule_code",
        "checked_rows",
        "failed_rows",
        *named(
            pass_percentage=percentage("checked_rows - failed_rows", "checked_rows"),
            result_status=first_match(
                {"WARNING": "checked_rows = 0", FAIL: "failed_rows > 0"}, PASS
            ),
        ),
    )
