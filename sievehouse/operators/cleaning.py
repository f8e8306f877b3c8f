"""Add standardized columns and review flags to staged rows, and build alerts. No rows are dropped."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame

from sievehouse.functions.formulas import (
    to_expression,
    with_formula_columns,
    drop_formula_columns,
)
from sievehouse.functions.sql import (
    all_matches,
    to_columns,
    first_match,
    literal,
    named,
    quoted,
)
from sievehouse.functions.times import as_of
from sievehouse.operators.checks import Check
from sievehouse.operators.latest import after_cursor_expr
from sievehouse.operators.ledger import OPEN, RESOLVED
from sievehouse.scratch import CountedFrame
from sievehouse.specs import KEY, VERSION

CLEAN, REVIEW = "CLEAN", "REVIEW"

# Flags the records in a change set that must be deleted from the clean table and its alerts.
REMOVAL_FLAG = "_leaves"


@dataclass(frozen=True)
class AlertRule:
    """A rule that raises a business alert. A correction to ``column`` resolves the alert."""

    check_name: str
    severity: str
    issue: str
    check: Check
    column: str | None = None
    auto_fixed: bool = False


@dataclass(frozen=True)
class CleanSpec:
    """Cleaning configuration for one object.

    ``fields`` maps clean columns to expressions over the staged columns. ``reviews`` maps each
    review reason to its condition, which may also reference the clean columns. ``inputs`` lists the
    string columns they read that may be missing from a source; a persisted clean table treats missing
    ones as null. Expressions and conditions are SQL strings or PySpark ``Column``s.
    """

    object_name: str
    fields: Mapping[str, str | Column]
    reviews: Mapping[str, str | Column] = field(default_factory=dict)
    alerts: Sequence[AlertRule] = ()
    inputs: Sequence[str] = ()

    def __post_init__(self) -> None:
        object.__setattr__(
            self,
            "fields",
            {name: to_expression(value) for name, value in self.fields.items()},
        )
        object.__setattr__(
            self,
            "reviews",
            {reason: to_expression(cond) for reason, cond in self.reviews.items()},
        )


def get_changes_since(
    staged: DataFrame, cursor: int | None, position_column: str = VERSION
) -> tuple[CountedFrame, int | None]:
    """Return the staged rows after ``cursor`` and the next cursor (the maximum staged position)."""
    after_cursor = after_cursor_expr(cursor, position_column)
    count, max_position = staged.selectExpr(
        f"count_if({after_cursor})", f"max({position_column})"
    ).first()
    rows = staged.filter(after_cursor).withColumns(
        to_columns(**{REMOVAL_FLAG: "false"})
    )
    return CountedFrame(rows, count), cursor if max_position is None else max_position


def standardize(staged: DataFrame, spec: CleanSpec) -> DataFrame:
    """Add the clean columns defined in ``spec``."""
    rows = with_formula_columns(
        staged, (("true", value) for value in spec.fields.values())
    )
    return drop_formula_columns(rows.withColumns(to_columns(**spec.fields)))


def flag_for_review(
    rows: DataFrame, reviews: Mapping[str, str], now: datetime
) -> DataFrame:
    """Add ``review_reason`` (all matching reasons, in order) and ``clean_flag``."""
    reasons = as_of(
        all_matches((cond, literal(reason)) for reason, cond in reviews.items()), now
    )
    rows = with_formula_columns(
        rows, (("true", cond) for cond in reviews.values()), now
    )
    tagged = rows.withColumns(
        to_columns(review_reason=f"nullif(array_join({reasons}, '; '), '')")
    )
    flag = first_match({CLEAN: "review_reason IS NULL"}, otherwise=REVIEW)
    return drop_formula_columns(tagged).withColumns(to_columns(clean_flag=flag))


def cleaned(staged: DataFrame, spec: CleanSpec, now: datetime) -> DataFrame:
    """Return the staged rows with clean columns and review flags added."""
    return flag_for_review(standardize(staged, spec), spec.reviews, now)


def build_alerts(
    rows: DataFrame, rules: Sequence[AlertRule], now: datetime
) -> DataFrame:
    """Return one row per record and triggered alert. Auto-fixed alerts are created as resolved."""

    def build_alert_struct(rule: AlertRule) -> str:
        fields = {
            "check_name": literal(rule.check_name),
            "severity": literal(rule.severity),
            "issue": literal(rule.issue),
            "column_name": f"CAST({literal(rule.column)} AS STRING)",
            "current_value": f"CAST({rule.check.evidence} AS STRING)",
            "cleaned": literal(rule.auto_fixed),
            "alert_status": literal(RESOLVED if rule.auto_fixed else OPEN),
        }
        return f"struct({', '.join(f'{value} AS {name}' for name, value in fields.items())})"

    rows = with_formula_columns(
        rows, ((rule.check.fails, rule.check.evidence) for rule in rules), now
    )
    alerts_expr = all_matches(
        (rule.check.fails, build_alert_struct(rule)) for rule in rules
    )
    return rows.selectExpr(KEY, as_of(f"inline({alerts_expr})", now))


def _differs(column: str, clean_expr: str) -> str:
    return f"coalesce({quoted(column)}, '') <> coalesce({clean_expr}, '')"


def get_changed_values(clean: DataFrame, clean_exprs: Mapping[str, str]) -> DataFrame:
    """Return each value changed by cleaning; ``clean_exprs`` maps raw columns to clean values as strings."""
    stack_args = ", ".join(
        f"{literal(name)}, {quoted(name)}, {expr}" for name, expr in clean_exprs.items()
    )
    unpivot_expr = f"stack({len(clean_exprs)}, {stack_args}) AS (field_name, before_value, after_value)"
    return clean.selectExpr(KEY, unpivot_expr).filter(
        _differs("before_value", "after_value")
    )


def summarize_changes(
    clean: DataFrame, clean_exprs: Mapping[str, str], **extra_conditions: str
) -> DataFrame:
    """Return one row of record counts by flag, by changed column and for each of ``extra_conditions``."""
    changes = {
        f"{name}_fixed": _differs(name, expr) for name, expr in clean_exprs.items()
    }
    flags = {
        "ready_no_review": f"clean_flag = {literal(CLEAN)}",
        "needs_review": f"clean_flag = {literal(REVIEW)}",
    }
    counts = {
        name: f"count_if({cond})"
        for name, cond in (flags | changes | extra_conditions).items()
    }
    return clean.agg(*named(total_records="count(*)", **counts))
