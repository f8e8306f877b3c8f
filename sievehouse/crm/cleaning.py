"""Derive review reasons and alerts from an object's rules so that they stay in sync with those rules."""

from __future__ import annotations

from collections.abc import Sequence

from sievehouse.operators.cleaning import AlertRule
from sievehouse.operators.rules import Rule, get_rule_by_name


def get_review_reasons(rules: Sequence[Rule]) -> dict[str, str]:
    """Map a review reason to the failure condition of each row-level rule.

    Critical rules are excluded because the quality gate enforces them.
    """
    return {
        f"{rule.check_name} {rule.description}": rule.check.fails
        for rule in rules
        if not rule.is_critical and rule.check.needs is None
    }


def build_alert_rule(
    rules: Sequence[Rule], check_name: str, column: str, *, auto_fixed: bool = False
) -> AlertRule:
    """Build an alert for records that fail the named rule. Correcting ``column`` resolves the alert."""
    rule = get_rule_by_name(rules, check_name)
    return AlertRule(
        check_name, rule.severity, rule.description, rule.check, column, auto_fixed
    )
