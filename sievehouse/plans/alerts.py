"""Persistent alerts about data issues that business users need to know about."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from sievehouse.functions.sql import is_in, to_columns, literal, named
from sievehouse.operators.cleaning import (
    REMOVAL_FLAG,
    AlertRule,
    get_changes_since,
    build_alerts,
)
from sievehouse.operators.joins import STORED
from sievehouse.operators.ledger import OPEN, RESOLVED
from sievehouse.plans.upserts import KeyedTable, with_change_type
from sievehouse.scratch import CountedFrame
from sievehouse.sources.warehouse import Warehouse
from sievehouse.specs import KEY, Run


class AlertTable:
    """The alert table for one object. Syncing only modifies alerts raised by the given rules."""

    def __init__(
        self, warehouse: Warehouse, object_name: str, rules: Sequence[AlertRule]
    ) -> None:
        self._rules = rules
        self._table = KeyedTable(
            warehouse, f"alerts/{object_name}", [KEY, "check_name"]
        )
        self._state = warehouse.document(f"alerts/{object_name}")

    @property
    def exists(self) -> bool:
        return self._table.exists

    def read(self) -> DataFrame:
        return self._table.read()

    def refresh(self, staged: DataFrame, run: Run) -> None:
        """Incrementally sync from a staging table with a dedicated cursor, for use without a clean table."""
        cursors = self._state.load()
        cursor_key = " ".join(rule.check_name for rule in self._rules)
        changes, cursor = get_changes_since(staged, cursors.get(cursor_key))
        self.sync(changes, run)
        self._state.save(cursors | {cursor_key: cursor})

    def sync(self, changes: CountedFrame, run: Run, *, complete: bool = False) -> None:
        """Replace the alerts for changed records, or for all records if ``complete`` is true."""
        if not self._rules or (
            self._table.exists and not changes.count and not complete
        ):
            return
        new_alerts = build_alerts(
            changes.rows.filter(f"NOT {REMOVAL_FLAG}"), self._rules, run.at
        )
        new_alerts = new_alerts.withColumns(
            to_columns(raised_run=literal(run.id), raised_at=literal(run.at))
        )
        if not self._table.exists:
            self._table.replace(new_alerts, run)
            return
        existing_alerts = self.read().filter(
            is_in("check_name", (rule.check_name for rule in self._rules))
        )
        if not complete:
            existing_alerts = existing_alerts.join(changes.keys(), KEY, "left_semi")
        join_keys = [KEY, "check_name"]
        joined = new_alerts.join(
            existing_alerts.select(*join_keys, *named(**{STORED: "true"})),
            join_keys,
            "full",
        )
        self._table.merge(
            with_change_type(joined, stored=STORED, delete="raised_run IS NULL").drop(
                STORED
            ),
            run,
        )

    def resolve(self, corrections: DataFrame, run: Run) -> None:
        """Resolve the open alerts on fields updated by the applied ``corrections``."""
        if not self._table.exists:
            return
        corrected_fields = corrections.selectExpr(KEY, "field_name AS column_name")
        open_alerts = self.read().filter(f"alert_status = {literal(OPEN)}")
        resolved_alerts = open_alerts.join(
            corrected_fields, [KEY, "column_name"], "left_semi"
        )
        resolved_alerts = resolved_alerts.withColumns(
            to_columns(alert_status=literal(RESOLVED))
        )
        self._table.merge(with_change_type(resolved_alerts, stored="true"), run)
