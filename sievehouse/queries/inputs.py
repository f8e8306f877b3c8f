"""Input tables and reference dates shared by the built-in jobs."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame

from sievehouse.frames import create_local_df, union_all
from sievehouse.functions.sql import is_in
from sievehouse.operators.evaluation import evaluate_rules
from sievehouse.operators.ingest import filter_as_of
from sievehouse.operators.latest import current
from sievehouse.operators.rules import FAILURE_SCHEMA, Rule, EvaluationResult
from sievehouse.plans.checking import Checker
from sievehouse.session import run_in_parallel
from sievehouse.sources.catalog import (
    BUILT_IN_CHECKS,
    get_active_entries,
    get_confirmed_mappings,
    resolve_rules,
)
from sievehouse.sources.folder import TableFolder
from sievehouse.sources.warehouse import Warehouse
from sievehouse.specs import Run

JUNE = datetime(2026, 6, 1, tzinfo=UTC)
JULY = datetime(2026, 7, 1, tzinfo=UTC)
AUGUST = datetime(2026, 8, 1, tzinfo=UTC)
REPORT_TIME = datetime(2026, 8, 1, 12, tzinfo=UTC)
AFTER_LAST_LOAD = datetime(2026, 8, 2, tzinfo=UTC)

# Cutoffs for three successive runs: rows extracted before June, rows extracted before July, and all rows.
MONTHLY_CUTOFFS = (JUNE, JULY, None)


def create_replay_run(warehouse: Warehouse, cutoff: datetime | None) -> Run:
    """Create a replay run that starts at the cutoff, or after the last load if there is no cutoff."""
    return warehouse.new_run(cutoff or AFTER_LAST_LOAD)


class CrmTableFolder(TableFolder):
    """A folder of raw history tables plus the ``rule_catalog`` and ``field_mapping`` tables."""

    def current(self, object_name: str, cutoff: datetime | None = None) -> DataFrame:
        """Return an object's current records, considering only rows extracted before the cutoff."""
        return current(filter_as_of(self.raw(object_name), cutoff))

    def rules(
        self, *objects: str, types: Collection[str] = BUILT_IN_CHECKS
    ) -> dict[str, list[Rule]]:
        """Return the active rules for the given objects, defaulting to every object in the catalog."""
        available_objects = [
            name for name in self.objects if not objects or name in objects
        ]

        def load_active_entries() -> list:
            catalog_df = self["rule_catalog"]
            filtered_df = (
                catalog_df.filter(is_in("object_name", objects))
                if objects
                else catalog_df
            )
            return get_active_entries(filtered_df, types)

        def load_field_mappings() -> Mapping:
            return (
                get_confirmed_mappings(self["field_mapping"])
                if "field_mapping" in self
                else {}
            )

        tasks = [
            load_active_entries,
            load_field_mappings,
            *(partial(self.raw, name) for name in available_objects),
        ]
        active_entries, mappings, *raw_dfs = run_in_parallel(
            self.spark, lambda task: task(), tasks
        )
        resolved_rules = resolve_rules(
            active_entries, dict(zip(available_objects, raw_dfs)), mappings
        )
        return {name: [] for name in objects} | resolved_rules

    def check_current(self, rules: Mapping[str, Sequence[Rule]]) -> EvaluationResult:
        """Evaluate the rules against each object's current records without persisting the results."""

        def evaluate_object(name: str) -> EvaluationResult:
            return evaluate_rules(
                current(self._history(name)), rules[name], AUGUST, self
            )

        evaluations = run_in_parallel(self.spark, evaluate_object, rules)
        failure_dfs = [
            create_local_df(self.spark, [], FAILURE_SCHEMA),
            *(e.failures for e in evaluations),
        ]
        return EvaluationResult(
            [result for e in evaluations for result in e.results],
            union_all(failure_dfs),
        )

    def for_each_checker(
        self,
        warehouse: Warehouse,
        rules: Mapping[str, Sequence[Rule]],
        callback: Callable[[Checker, DataFrame], object],
        cutoff: datetime | None = None,
    ) -> None:
        """Call ``callback`` with each object's ``Checker`` and its raw history as of the cutoff."""

        def process_object(name: str) -> None:
            callback(
                Checker(warehouse, name, rules[name], self), self._history(name, cutoff)
            )

        run_in_parallel(self.spark, process_object, rules)

    def scan_fully(
        self, warehouse: Warehouse, rules: Mapping[str, Sequence[Rule]]
    ) -> None:
        """Run the rules once over all current records and persist the results."""
        run = warehouse.new_run(AUGUST)
        self.for_each_checker(
            warehouse,
            rules,
            lambda runner, raw_df: runner.full_scan(current(raw_df), run),
        )

    def check_incrementally(
        self,
        warehouse: Warehouse,
        rules: Mapping[str, Sequence[Rule]],
        *cutoffs: datetime | None,
    ) -> None:
        """Run the rules incrementally, once per cutoff, and persist the results."""
        for cutoff in cutoffs:
            run_incremental = partial(
                Checker.follow_history, run=create_replay_run(warehouse, cutoff)
            )
            self.for_each_checker(warehouse, rules, run_incremental, cutoff)

    def _history(self, object_name: str, cutoff: datetime | None = None) -> DataFrame:
        """Return the raw history, or an empty DataFrame if there is no table, so its rules still get a result."""
        if object_name in self.objects:
            return filter_as_of(self.raw(object_name), cutoff)
        return create_local_df(self.spark, [], "id string")
