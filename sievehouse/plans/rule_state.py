"""Rule state that is persisted between runs."""

from __future__ import annotations

from dataclasses import dataclass, replace

from sievehouse.operators.latest import after_cursor_expr
from sievehouse.operators.rules import BATCHED, CAUGHT_UP, FAIL, RuleResult
from sievehouse.sources.folder import TableOffset
from sievehouse.specs import VERSION, Run


@dataclass(frozen=True)
class RuleState:
    """A rule's incremental progress. ``review_pending`` indicates that its logic changed between runs.

    The rule has processed every row staged up to run ``arrivals_through``, and its parent table
    as of the offset ``parent_mark``.
    """

    signature: str
    cursor_at: int | None = None
    undated_done: bool = False
    rule_state: str | None = None
    review_pending: bool = False
    run_id: int | None = None
    run_count: int = 0
    check_name: str | None = None
    severity: str | None = None
    arrivals_through: int | None = None
    parent_mark: TableOffset | None = None

    @property
    def unchecked(self) -> str:
        if self.cursor_at is None and self.undated_done:
            return f"{VERSION} IS NOT NULL"
        return after_cursor_expr(self.cursor_at)

    @property
    def is_current(self) -> bool:
        return self.rule_state in (CAUGHT_UP, FAIL)

    def no_further_than(self, max_version: int | None) -> RuleState:
        """Return the state with its cursor capped at ``max_version``, since a reload can lower the highest version."""
        return replace(
            self,
            cursor_at=(
                None
                if None in (max_version, self.cursor_at)
                else min(max_version, self.cursor_at)
            ),
        )

    def after(self, result: RuleResult, run: Run, remaining_rows: int) -> RuleState:
        rule_fields = {
            "check_name": result.rule.check_name,
            "severity": result.rule.severity,
        }
        updated_state = replace(
            self, run_id=run.id, run_count=self.run_count + 1, **rule_fields
        )
        if not result.is_complete:
            return replace(updated_state, rule_state=result.status)
        versions = [
            version
            for version in (self.cursor_at, result.high_version)
            if version is not None
        ]
        return replace(
            updated_state,
            cursor_at=max(versions, default=None),
            undated_done=remaining_rows > 0,
            rule_state=(
                BATCHED
                if remaining_rows
                else FAIL if result.failed_count else CAUGHT_UP
            ),
        )
