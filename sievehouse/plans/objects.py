"""Per-object pipeline configuration, shared by the nightly refresh and streaming jobs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from enum import StrEnum

from sievehouse.operators.checks import Tables
from sievehouse.operators.cleaning import CleanSpec
from sievehouse.operators.rules import Rule
from sievehouse.plans.checking import Checker, QualityGate
from sievehouse.plans.cleaning import CleanLayer, CleanState, QualityGateError
from sievehouse.plans.staging import Staging
from sievehouse.sources.warehouse import Warehouse
from sievehouse.specs import DEFAULT_SPEC, STAGED_RUN, VERSION, Run, TableSpec


class GatePolicy(StrEnum):
    """Controls what an open critical exception blocks."""

    OBJECT = "object"  # Block the entire clean table build
    STRICT = (
        "strict"  # Like OBJECT, but also block if a critical rule has not caught up
    )
    RECORD = "record"  # Hold back only the failing record


@dataclass(frozen=True)
class ObjectPlan:
    """An object's quality rules and clean table spec. Without ``clean``, processing stops after the checks.

    With ``by_arrival``, every stage tracks progress by ingestion order rather than by highest version,
    so late-arriving rows are not missed.
    """

    name: str
    rules: Sequence[Rule] = ()
    clean: CleanSpec | None = None
    gate: GatePolicy = GatePolicy.OBJECT
    sync_deletes: bool = False
    by_arrival: bool = False
    spec: TableSpec = DEFAULT_SPEC

    def check(
        self,
        warehouse: Warehouse,
        staging: Staging,
        tables: Tables,
        run: Run,
        *,
        full_scan: bool = False,
    ) -> QualityGate:
        """Run the rules, including those on newly added columns, and return the quality gate."""
        columns = staging.source_columns().names
        rules = [rule.given(columns) for rule in self.rules]
        runner = Checker(
            warehouse,
            self.name,
            rules,
            tables,
            dropped_columns=staging.state.dropped_columns,
        )
        if full_scan:
            runner.full_scan(staging.read(), run)
        elif self.rules:
            (runner.follow_arrivals if self.by_arrival else runner.follow_versions)(
                staging, run
            )
        return runner.gate()

    def clean_behind(
        self,
        gate: QualityGate,
        warehouse: Warehouse,
        staging: Staging,
        run: Run,
        *,
        full_rebuild: bool = False,
    ) -> CleanState:
        """Refresh the clean table subject to the gate policy. Raises ``QualityGateError`` if the build is blocked."""
        if self.gate == GatePolicy.STRICT and gate.rules_not_current:
            raise QualityGateError(
                self.name, gate.critical_open, gate.rules_not_current
            )
        critical_open, record_gate = (
            (0, gate) if self.gate == GatePolicy.RECORD else (gate.critical_open, None)
        )
        cursor_column = STAGED_RUN if self.by_arrival else VERSION
        layer = CleanLayer(warehouse, self.clean, cursor_column)
        return layer.refresh(
            staging.read(),
            run,
            critical_open=critical_open,
            hold=record_gate,
            full_rebuild=full_rebuild,
            sync_deletes=self.sync_deletes,
            recent=staging.recent(layer.state.cursor, cursor_column),
            reloaded_run=staging.state.reloaded_run,
        )
