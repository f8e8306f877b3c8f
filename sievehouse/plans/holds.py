"""Tracks records that are excluded from a clean table because of open critical exceptions."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from sievehouse.frames import create_local_df
from sievehouse.functions.sql import is_in, named
from sievehouse.plans.checking import QualityGate
from sievehouse.plans.upserts import DELETES, INSERTS, KeyedTable, with_change_type
from sievehouse.scratch import checkpoint_with_metrics
from sievehouse.sources.tables import PendingCommit
from sievehouse.sources.warehouse import Warehouse
from sievehouse.specs import KEY, Run


class HeldRecordsTable:
    """Held records and their blocking rules (``held_by``), updated incrementally from the exception ledger."""

    def __init__(self, warehouse: Warehouse, object_name: str) -> None:
        self._spark = warehouse.spark
        self._table = KeyedTable(warehouse, f"held/{object_name}")

    @property
    def size(self) -> int:
        return self._table.pointer.note.get("size", 0)

    def read(self) -> DataFrame:
        if self._table.exists:
            return self._table.read()
        return create_local_df(self._spark, [], f"{KEY} string, held_by string")

    def moves(self, gate: QualityGate, run: Run) -> PendingCommit | None:
        """Prepare a commit of records that are newly ``held``, ``released`` or held by different rules.

        Only records with critical ledger entries written since the last call are evaluated, unless
        the set of critical rules has changed. Returns None if nothing can have changed.
        """
        last_offset = self._table.pointer.note.get(
            "ledger", {"step": 0, "rules": gate.critical_rules}
        )
        current_offset = {
            "step": gate.ledger.pointer.step,
            "rules": gate.critical_rules,
        }
        if last_offset == current_offset:
            return None
        if self._table.exists and last_offset["rules"] == current_offset["rules"]:
            entries_df = gate.ledger.read(after=last_offset["step"]).filter(
                is_in("rule_id", gate.critical_rules)
            )
            changed_keys = checkpoint_with_metrics(entries_df.select(KEY))
            if not changed_keys.count:
                self._table.annotate(ledger=current_offset)
                return None
            blocking_df = gate.blocking(changed_keys)
            held_df = self._table.matching(changed_keys)
        else:
            blocking_df = gate.blocking()
            held_df = self.read()
        reasons_df = blocking_df.groupBy(KEY).agg(
            *named(held_by="array_join(sort_array(collect_set(check_name)), '; ')")
        )
        diff_df = reasons_df.join(
            held_df.withColumnRenamed("held_by", "was"), KEY, "full"
        ).filter("NOT held_by <=> was")
        changes_df = with_change_type(
            diff_df, stored="was IS NOT NULL", delete="held_by IS NULL"
        ).drop("was")
        return self._draft(changes_df, current_offset, run)

    def release_all(self, run: Run) -> PendingCommit | None:
        """Prepare a commit that releases all held records, for when the gate no longer blocks individual records."""
        if not self.size:
            return None
        return self._draft(
            with_change_type(self.read(), stored="true", delete="true"),
            {"step": 0, "rules": None},
            run,
        )

    def publish(self, moves: PendingCommit) -> None:
        metrics = moves.measures
        self._table.publish(
            moves,
            ledger=metrics["ledger"],
            size=self.size + metrics["held"] - metrics["released"],
        )

    def _draft(
        self, changes_df: DataFrame, ledger_offset: dict, run: Run
    ) -> PendingCommit:
        commit = self._table.draft(
            changes_df,
            run,
            held=f"count_if({INSERTS})",
            released=f"count_if({DELETES})",
        )
        return replace(commit, measures=commit.measures | {"ledger": ledger_offset})
