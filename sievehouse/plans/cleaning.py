"""Maintain an object's clean table and apply corrections to it."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField

from sievehouse.frames import union_all
from sievehouse.functions.sql import to_columns, literal
from sievehouse.operators import corrections
from sievehouse.operators.cleaning import (
    REMOVAL_FLAG,
    CleanSpec,
    get_changes_since,
    cleaned,
)
from sievehouse.operators.joins import STORED, with_stored_values
from sievehouse.operators.latest import filter_live_records
from sievehouse.plans.alerts import AlertTable
from sievehouse.plans.checking import QualityGate
from sievehouse.plans.holds import HeldRecordsTable
from sievehouse.plans.upserts import DELETES, INSERTS, KeyedTable, with_change_type
from sievehouse.scratch import CountedFrame, checkpoint_with_metrics
from sievehouse.sources.schemas import padded
from sievehouse.sources.warehouse import Warehouse
from sievehouse.specs import DELETED, KEY, STAGED_RUN, VERSION, Run


class QualityGateError(Exception):
    """The quality gate blocked the clean build. Nothing was written and the cursor is unchanged."""

    def __init__(
        self, object_name: str, critical_open: int, rules_not_current: int = 0
    ) -> None:
        suffix = (
            f", {rules_not_current} critical rules not current"
            if rules_not_current
            else ""
        )
        super().__init__(
            f"{object_name} has {critical_open} open critical exceptions{suffix}"
        )
        self.critical_open = critical_open


@dataclass(frozen=True)
class CleanState:
    """State of the clean layer after a run. ``rows_held`` counts the records excluded by the quality gate."""

    run_id: int = 0
    cursor: int | None = None
    rows_merged: int = 0
    rows_held: int = 0


class CleanLayer:
    """Table of raw and cleaned values, with one row per record that has ever passed the quality gate.

    ``cursor_column`` is the staged column used for incremental processing: the version, or the
    staging run if rows can arrive late.
    """

    def __init__(
        self, warehouse: Warehouse, spec: CleanSpec, cursor_column: str = VERSION
    ) -> None:
        name = spec.object_name
        self.alerts = AlertTable(warehouse, name, spec.alerts)
        self._spec = spec
        self._position = cursor_column
        self._table = KeyedTable(warehouse, f"clean/{name}")
        self._held = HeldRecordsTable(warehouse, name)
        self._correction_log = warehouse.table(f"corrections/{name}")
        self._state = warehouse.document(f"clean/{name}/by_{cursor_column.strip('_')}")

    @property
    def exists(self) -> bool:
        return self._table.exists

    @property
    def state(self) -> CleanState:
        return CleanState(**self._state.load())

    def read(self) -> DataFrame:
        return self._table.read()

    def held(self) -> DataFrame:
        return self._held.read()

    def correction_log(self) -> DataFrame:
        return self._correction_log.read()

    def rows_for(self, staged: DataFrame, run: Run) -> DataFrame:
        """Clean the staged rows and add the audit columns for the given run."""
        run_id, now = literal(run.id), literal(run.at)
        audit_columns = to_columns(
            created_run=run_id,
            updated_run=run_id,
            clean_created_at=now,
            clean_updated_at=now,
        )
        return cleaned(staged, self._spec, run.at).withColumns(audit_columns)

    def refresh(
        self,
        staged: DataFrame,
        run: Run,
        *,
        critical_open: int,
        hold: QualityGate | None = None,
        full_rebuild: bool = False,
        sync_deletes: bool = False,
        recent: CountedFrame | None = None,
        reloaded_run: int = 0,
    ) -> CleanState:
        """Upsert the staged rows after the cursor, unless a critical exception is open.

        Records removed from staging are retained unless ``sync_deletes`` is set. Records blocked by the
        ``hold`` gate are excluded until the first run in which they pass. Passing ``recent``, the result of
        ``Staging.recent`` for the cursor, avoids scanning staging for changes and deletions.

        The first run to pass the gate after ``reloaded_run`` diffs the staging and clean tables
        instead of using the cursor, so that the table contains exactly the staged records.
        """
        if critical_open:
            raise QualityGateError(self._spec.object_name, critical_open)
        previous_state = self.state
        if previous_state.run_id == run.id:
            return previous_state
        rebuild = full_rebuild or not self.exists
        reloaded = previous_state.run_id < reloaded_run
        staged = self._with_inputs(staged)
        if reloaded and not rebuild:
            recent, sync_deletes = None, True
            snapshot, new_cursor = get_changes_since(staged, None, self._position)
            changes = checkpoint_with_metrics(self._not_yet_cleaned(snapshot.rows))
        elif rebuild or recent is None:
            changes, new_cursor = get_changes_since(
                staged, None if rebuild else previous_state.cursor, self._position
            )
        else:
            changes = CountedFrame(
                _mark_retained(self._with_inputs(filter_live_records(recent.rows))),
                recent.count,
            )
            new_cursor = recent.measures["high"]
        hold_changes = (
            self._held.moves(hold, run) if hold else self._held.release_all(run)
        )
        blocked = (
            hold.blocking(None if rebuild else changes)
            if hold and hold.critical_open
            else None
        )
        if rebuild:
            rows_merged = self._rebuild(changes, blocked, run)
        else:
            released, keys_to_delete = None, []
            if hold_changes and hold_changes.measures["released"]:
                released = CountedFrame(
                    hold_changes.rows.filter(DELETES), hold_changes.measures["released"]
                )
            if hold_changes and hold_changes.measures["held"]:
                keys_to_delete.append(hold_changes.rows.filter(INSERTS).select(KEY))
            if sync_deletes:
                deleted = (
                    recent.rows.filter(DELETED)
                    if recent
                    else self.read().join(staged, KEY, "left_anti")
                )
                keys_to_delete.append(deleted.select(KEY))
            rows_merged = self._merge(
                _apply_quality_gate(changes, staged, blocked, released, keys_to_delete),
                run,
            )
        # Publish the hold list only after the released records are merged, so an earlier crash loses none.
        if hold_changes:
            self._held.publish(hold_changes)
        state = CleanState(run.id, new_cursor, rows_merged, self._held.size)
        self._state.save(asdict(state))
        return state

    def apply_corrections(
        self, proposed: DataFrame, fields: Sequence[str], run: Run
    ) -> None:
        """Apply approved corrections to the table, re-clean the affected rows and resolve their alerts.

        A new version from the source overwrites a correction, so call this again after a refresh.
        """
        records = self.read()
        approved = corrections.get_latest_approved(proposed, fields)
        approved = checkpoint_with_metrics(
            corrections.with_old_values(approved, records, fields)
        ).rows
        changed = approved.filter("NOT old_value <=> new_value")
        unchanged = approved.filter("old_value <=> new_value")
        if self._correction_log.exists:
            unchanged = unchanged.join(
                self.correction_log(), "correction_id", "left_anti"
            )
        # Write the log first, while the table still holds the old values.
        applied = changed.unionByName(unchanged).withColumns(
            to_columns(applied_at=literal(run.at))
        )
        self._correction_log.append(applied, run, delivery="corrections")
        rows = cleaned(
            corrections.get_corrected_records(records, changed, fields),
            self._spec,
            run.at,
        )
        audit_columns = to_columns(
            updated_run=literal(run.id), clean_updated_at=literal(run.at)
        )
        self._table.merge(
            with_change_type(rows.withColumns(audit_columns), stored="true"), run
        )
        self.alerts.resolve(approved, run)

    def _with_inputs(self, staged: DataFrame) -> DataFrame:
        """Add null columns for those that the source has not delivered yet or has dropped."""
        with_inputs = padded(
            staged, (StructField(name, StringType()) for name in self._spec.inputs)
        )
        return padded(with_inputs, self._table.columns)

    def _not_yet_cleaned(self, staged: DataFrame) -> DataFrame:
        """Return the staged rows that are new or whose staging run differs from the one on their clean row."""
        cleaned_runs = self.read().selectExpr(KEY, f"{STAGED_RUN} AS _cleaned")
        return (
            staged.join(cleaned_runs, KEY, "left")
            .filter(f"NOT _cleaned <=> {STAGED_RUN}")
            .drop("_cleaned")
        )

    def _rebuild(
        self, snapshot: CountedFrame, blocked: DataFrame | None, run: Run
    ) -> int:
        rows = (
            snapshot.rows.join(blocked, KEY, "left_anti") if blocked else snapshot.rows
        )
        self.alerts.sync(replace(snapshot, rows=rows), run, complete=True)
        return self._table.replace(self.rows_for(rows.drop(REMOVAL_FLAG), run), run)

    def _merge(self, changes: CountedFrame, run: Run) -> int:
        """Sync alerts, then merge. Alerts come first because a resumed run may not detect already merged changes."""
        self.alerts.sync(changes, run)
        if not changes.count:
            return 0
        stored = self._table.read(near=changes)
        rows = with_stored_values(
            changes, stored, _first_run="created_run", _first_at="clean_created_at"
        )
        rows = self.rows_for(
            rows.filter(f"{STORED} OR NOT {REMOVAL_FLAG}"), run
        ).withColumns(
            to_columns(
                created_run="coalesce(_first_run, created_run)",
                clean_created_at="coalesce(_first_at, clean_created_at)",
            )
        )
        changeset = with_change_type(rows, stored=STORED, delete=REMOVAL_FLAG)
        return self._table.merge(
            changeset.drop(STORED, REMOVAL_FLAG, "_first_run", "_first_at"), run
        )


def _mark_retained(staged: DataFrame) -> DataFrame:
    return staged.withColumns(to_columns(**{REMOVAL_FLAG: "false"}))


def _apply_quality_gate(
    changes: CountedFrame,
    staged: DataFrame,
    blocked: DataFrame | None,
    released: CountedFrame | None,
    keys_to_delete: Sequence[DataFrame],
) -> CountedFrame:
    """Drop blocked records from the changes, add released ones, and add a tombstone for each key to delete."""
    rows = changes.rows.join(blocked, KEY, "left_anti") if blocked else changes.rows
    if released:
        released_rows = _mark_retained(staged.join(released.keys(), KEY, "left_semi"))
        rows = rows.join(released.keys(), KEY, "left_anti").unionByName(released_rows)
    if keys_to_delete:
        tombstones = (
            union_all(keys_to_delete)
            .distinct()
            .withColumns(to_columns(**{REMOVAL_FLAG: "true"}))
        )
        rows = rows.join(tombstones, KEY, "left_anti").unionByName(
            tombstones, allowMissingColumns=True
        )
    return changes if rows is changes.rows else checkpoint_with_metrics(rows)
