"""Entry point for the nightly job that stages, checks and cleans every object."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame

from sievehouse.plans.cleaning import QualityGateError
from sievehouse.plans.landing import LoadReport, land_delivery
from sievehouse.plans.objects import ObjectPlan
from sievehouse.plans.staging import Staging
from sievehouse.session import format_error, run_in_parallel
from sievehouse.sources.folder import InputTables, LandedTables
from sievehouse.sources.warehouse import FAILED, SUCCESS, Warehouse
from sievehouse.specs import Run

log = logging.getLogger(__name__)

_OUTCOME_SCHEMA = """
    run_id bigint, object_name string, staged_rows bigint, batch_rows bigint,
    open_exceptions bigint, open_critical bigint, rows_cleaned bigint, status string, error string
"""


@dataclass
class RefreshOutcome:
    """Status and metrics of one object's refresh. ``batch_rows`` counts staged rows not previously checked."""

    run_id: int
    object_name: str
    staged_rows: int | None = None
    batch_rows: int | None = None
    open_exceptions: int | None = None
    open_critical: int | None = None
    rows_cleaned: int | None = None
    status: str = SUCCESS
    error: str | None = None


def refresh(
    warehouse: Warehouse,
    plans: Sequence[ObjectPlan],
    run: Run,
    *,
    deliveries: Mapping[str, DataFrame] | None = None,
    tables: InputTables | None = None,
    only: str | None = None,
    restage: bool = False,
    full_rebuild: bool = False,
) -> list[RefreshOutcome]:
    """Run every stage for all objects, or ``only`` one. Failures are isolated per object.

    ``deliveries`` are ingested first. Raw histories are read from the warehouse unless ``tables`` is
    given. ``restage`` rebuilds staging, which picks up late-arriving rows; ``full_rebuild`` also runs
    a full scan of all rules and rebuilds the clean tables. Neither is needed for new columns, or after
    a full load has overwritten a raw table: every layer then applies the changes incrementally.
    """
    selected_plans = [plan for plan in plans if only in (None, plan.name)]
    if only is not None and not selected_plans:
        raise ValueError(
            f"unknown object {only!r}; choose from {[plan.name for plan in plans]}"
        )
    jobs = [_ObjectRefresh(warehouse, plan, run) for plan in selected_plans]
    # Referential integrity checks read other objects' histories, so ingest everything first.
    run_in_parallel(warehouse.spark, lambda job: job.land(deliveries or {}), jobs)
    sources = LandedTables(warehouse) if tables is None else tables
    run_in_parallel(
        warehouse.spark, lambda job: job.refine(sources, restage, full_rebuild), jobs
    )
    warehouse.journal("refreshes", _OUTCOME_SCHEMA).append(
        [asdict(job.outcome) for job in jobs]
    )
    return [job.outcome for job in jobs]


def require_success(outcomes: Sequence[RefreshOutcome | LoadReport]) -> None:
    """Raise ``RuntimeError`` if any refresh or load recorded an error, for callers that must fail fast."""
    if errors := [
        f"{outcome.object_name}: {outcome.error}"
        for outcome in outcomes
        if outcome.error
    ]:
        raise RuntimeError("; ".join(errors))


def read_refresh_history(warehouse: Warehouse) -> DataFrame:
    """Return the outcome of every refresh for every object."""
    return warehouse.journal("refreshes", _OUTCOME_SCHEMA).read()


class _ObjectRefresh:
    """Refreshes one object in one run. Failures are recorded in ``outcome`` instead of raised."""

    def __init__(self, warehouse: Warehouse, plan: ObjectPlan, run: Run) -> None:
        self.outcome = RefreshOutcome(run.id, plan.name)
        self._warehouse = warehouse
        self._plan = plan
        self._run = run

    def land(self, deliveries: Mapping[str, DataFrame]) -> None:
        if self._plan.name in deliveries:
            with self._noting_failure():
                land_delivery(
                    self._warehouse,
                    self._plan.name,
                    deliveries[self._plan.name],
                    self._run,
                )

    def refine(self, tables: InputTables, restage: bool, full_rebuild: bool) -> None:
        plan, outcome = self._plan, self.outcome
        if outcome.status == FAILED:
            return
        with self._noting_failure(), self._warehouse.logged(
            self._run, plan.name, "Refresh"
        ) as counts:
            staging = Staging(self._warehouse, plan.name, plan.spec)
            staging_state = staging.follow(
                tables,
                self._run,
                by_arrival=plan.by_arrival,
                rebuild=restage or full_rebuild,
            )
            outcome.staged_rows = staging_state.staged_rows
            outcome.batch_rows = (
                staging_state.rows_written
                if plan.by_arrival
                else staging_state.rows_newer
            )
            counts.rows_extracted = outcome.batch_rows

            gate = plan.check(
                self._warehouse, staging, tables, self._run, full_scan=full_rebuild
            )
            outcome.open_exceptions, outcome.open_critical = (
                gate.open_exceptions,
                gate.critical_open,
            )

            if plan.clean:
                clean_state = plan.clean_behind(
                    gate, self._warehouse, staging, self._run, full_rebuild=full_rebuild
                )
                counts.rows_loaded = outcome.rows_cleaned = clean_state.rows_merged

    @contextmanager
    def _noting_failure(self) -> Iterator[None]:
        try:
            yield
        except Exception as error:
            self.outcome.status, self.outcome.error = FAILED, format_error(error)
            is_unexpected = not isinstance(error, QualityGateError)
            log.warning(
                "%s failed: %s",
                self._plan.name,
                self.outcome.error,
                exc_info=is_unexpected,
            )
