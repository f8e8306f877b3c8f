"""Data quality rules and their evaluation results."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from sievehouse.operators.checks import (
    InvalidCheck,
    Check,
    Parent,
    QueryCheck,
    DuplicateLookup,
)
from sievehouse.scratch import CountedFrame

CRITICAL = "CRITICAL"
HIGH = "HIGH"
MEDIUM = "MEDIUM"
LOW = "LOW"
PASS = "PASS"
FAIL = "FAIL"
ERROR = "ERROR"
DEFERRED = "DEFERRED"

# States a rule can be in after a run, in addition to FAIL, ERROR and DEFERRED.
BATCHED, CAUGHT_UP = "BATCHED", "CAUGHT_UP"

FAILURE_SCHEMA = """
    rule_id bigint, object_name string, check_name string, severity string, record_id string,
    exception_value string, exception_details string, etl_run_id bigint
"""


@dataclass(frozen=True)
class Rule:
    """A named check on one object, identified by ``rule_id`` in stored runs."""

    object_name: str
    check_name: str
    severity: str
    check: Check | QueryCheck | InvalidCheck
    description: str | None = None
    rule_id: int | None = None

    @property
    def is_critical(self) -> bool:
        return self.severity.strip(" ").upper() == CRITICAL

    @property
    def is_broken(self) -> bool:
        return isinstance(self.check, InvalidCheck)

    @property
    def is_query(self) -> bool:
        return isinstance(self.check, QueryCheck)

    @property
    def needs(self) -> Parent | DuplicateLookup | None:
        """The parent or duplicate lookup that the check depends on, if any."""
        return self.check.needs if isinstance(self.check, Check) else None

    @property
    def parent_table(self) -> str | None:
        """The table used for the foreign key lookup, unless it is the object's own staging table."""
        return self.needs.table if isinstance(self.needs, Parent) else None

    def given(self, columns: Iterable[str]) -> Rule:
        """Resolve the rule against ``columns``, rebuilding an invalid check if its missing column now exists."""
        matches = [
            name
            for name in columns
            if self.is_broken and name.lower() == self.check.awaits
        ]
        return (
            replace(self, check=self.check.on_arrival(matches[0])) if matches else self
        )

    @property
    def signature(self) -> str:
        """A hash of the pass/fail logic, unaffected by severity, description or evidence."""
        logic = (
            replace(self.check, evidence="")
            if isinstance(self.check, Check)
            else self.check
        )
        return hashlib.sha256(repr((self.object_name, logic)).encode()).hexdigest()


@dataclass(frozen=True)
class RuleResult:
    """Counts for one rule in one run, with the highest record version and ETL run ID processed.

    A ``deferred`` rule was skipped because its parent table has not been loaded yet. If ``error``
    is caused by a missing column, ``missing_column`` holds its lowercase name.
    """

    rule: Rule
    rows_checked: int | None = None
    failed_count: int | None = None
    high_version: int | None = None
    etl_run_id: int | None = None
    error: str | None = None
    deferred: bool = False
    missing_column: str | None = None

    @property
    def is_complete(self) -> bool:
        return not (self.error or self.deferred)

    @property
    def status(self) -> str:
        if not self.is_complete:
            return ERROR if self.error else DEFERRED
        return FAIL if self.failed_count else PASS


@dataclass(frozen=True)
class EvaluationResult:
    """The output of an evaluation: one result per rule, one row per failure and, optionally, the checked records."""

    results: list[RuleResult]
    failures: DataFrame
    checked: CountedFrame | None = None

    @property
    def completed(self) -> list[Rule]:
        return [result.rule for result in self.results if result.is_complete]


def assign_rule_ids(rules: Sequence[Rule]) -> list[Rule]:
    """Assign sequential IDs to rules for an ad hoc run that does not register them."""
    return [replace(rule, rule_id=index) for index, rule in enumerate(rules, 1)]


def get_rule_by_name(rules: Sequence[Rule], check_name: str) -> Rule:
    return {rule.check_name: rule for rule in rules}[check_name]


def select_rules(
    rules_by_object: Mapping[str, Sequence[Rule]],
    object_name: str | None = None,
    rule_id: int | None = None,
) -> dict[str, list[Rule]]:
    """Filter rules by object name and/or rule ID. Raise ``ValueError`` if a given filter matches nothing."""
    selected = {
        name: matching
        for name, rules in rules_by_object.items()
        if object_name in (None, name)
        and (matching := [r for r in rules if rule_id in (None, r.rule_id)])
    }
    if not selected and (object_name, rule_id) != (None, None):
        raise ValueError(
            f"no active rule matches object {object_name!r} and id {rule_id!r}"
        )
    return selected
