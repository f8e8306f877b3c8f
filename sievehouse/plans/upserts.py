"""Merge-on-read upserts by key, on top of immutable files.

Each run appends only its changed rows, and reads anti join all rows against later changes. The first
step (the base data) holds most of the rows and is bucketed by record key, so the join never shuffles
it and small lookups read only a few of its files. ``plans.maintenance`` compacts the changes into the
base data on a schedule chosen by the operator.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructField

from sievehouse.frames import union_all
from sievehouse.functions.sql import all_of, first_match
from sievehouse.scratch import CountedFrame, broadcast_if_small
from sievehouse.sources.buckets import BucketSpec
from sievehouse.sources.tables import STEP, PendingCommit, TablePointer, Table
from sievehouse.sources.warehouse import Warehouse
from sievehouse.specs import KEY, Run

_CHANGE_TYPE = "_change"
INSERTS = f"({_CHANGE_TYPE} = 'insert')"
DELETES = f"({_CHANGE_TYPE} = 'delete')"


def with_change_type(
    rows: DataFrame, *, stored: str, delete: str = "false"
) -> DataFrame:
    """Add the change type column for a merge. ``stored`` must be true for every row whose key is in the table."""
    return rows.withColumn(
        _CHANGE_TYPE, expr(first_match({"delete": delete, "update": stored}, "insert"))
    )


class KeyedTable(Table):
    def __init__(
        self, warehouse: Warehouse, name: str, key: Sequence[str] = (KEY,)
    ) -> None:
        super().__init__(warehouse.spark, warehouse.files, f"{warehouse.root}/{name}")
        self._key = list(key)
        self._record = KEY if KEY in key else key[0]

    @property
    def columns(self) -> list[StructField]:
        return [field for field in self.pointer.columns if field.name != _CHANGE_TYPE]

    def read(self, after: int = 0, near: CountedFrame | None = None) -> DataFrame:
        """Return the current rows, optionally only those written ``after`` a step.

        ``near`` enables bucket pruning: the result covers those records but may include others.
        """
        pointer = self.pointer
        parts, start_step = self._parts(pointer, after, near), max(
            after + 1, pointer.first_step
        )
        if pointer.note["superseded"] and start_step < pointer.step:
            later_df = (
                self._steps(pointer, start_step)
                .filter(f"NOT {INSERTS}")
                .select(*self._key, STEP)
            )
            hinted_df = broadcast_if_small(later_df, pointer.note["superseded"])
            later_df = (
                later_df.hint("shuffle_hash") if hinted_df is later_df else hinted_df
            ).alias("later")
            # Spark only uses bucketing if it covers all equi-join keys, so match the other keys with <= and >=.
            other_keys = (name for name in self._key if name != self._record)
            is_superseded = all_of(
                f"earlier.{self._record} = later.{self._record}",
                *(
                    f"earlier.{name} <= later.{name} AND earlier.{name} >= later.{name}"
                    for name in other_keys
                ),
                f"earlier.{STEP} < later.{STEP}",
            )
            parts = [
                df.alias("earlier").join(later_df, expr(is_superseded), "left_anti")
                for df in parts
            ]
        return union_all(parts).filter(f"NOT {DELETES}").drop(_CHANGE_TYPE, STEP)

    def matching(self, records: CountedFrame) -> DataFrame:
        """Return the current rows for the given records."""
        return self.read(near=records).join(records.keys(), KEY, "left_semi")

    def images(self, records: CountedFrame) -> DataFrame:
        """Return all retained rows for the given records, including superseded ones."""
        df = union_all(self._parts(self.pointer, 0, records))
        return df.join(records.keys(), KEY, "left_semi").drop(_CHANGE_TYPE, STEP)

    def merge(self, changes_df: DataFrame, run: Run) -> int:
        """Apply changes labelled by ``with_change_type``. Expects at most one row per key."""
        return self.publish(self.draft(changes_df, run))

    def draft(
        self, rows: DataFrame, run: Run, *, whole: bool = False, **measures: str
    ) -> PendingCommit:
        changes_df = self._as_whole(rows) if whole else rows
        return super().draft(
            changes_df,
            run,
            whole=whole,
            superseding=f"count_if(NOT {INSERTS})",
            **measures,
        )

    def publish(self, commit: PendingCommit, **note: Any) -> int:
        pointer, superseded_count = commit.pointer, 0
        if not pointer.is_one_step:
            superseded_count = (
                pointer.note["superseded"] + commit.measures["superseding"]
            )
        return super().publish(
            commit, key=self._key, superseded=superseded_count, **note
        )

    def _as_whole(self, rows: DataFrame) -> DataFrame:
        return with_change_type(rows, stored="false")

    def _write(
        self, rows: DataFrame, pointer: TablePointer, **measures: str
    ) -> PendingCommit:
        if not pointer.is_one_step:
            return super()._write(rows, pointer, **measures)
        bucket_spec = BucketSpec.like_a_shuffle(self._spark, self._record)
        result = bucket_spec.write(rows, self._first_path(pointer), **measures)
        pointer = replace(pointer, note=pointer.note | {"buckets": bucket_spec.count})
        return PendingCommit(result.rows, result.count, result.measures, pointer)

    def _parts(
        self, pointer: TablePointer, after: int, near: CountedFrame | None
    ) -> list[DataFrame]:
        """Return the base data and later steps separately, because a union would lose the bucketing."""
        if after >= pointer.first_step or "buckets" not in pointer.note:
            return [self._steps(pointer, after)]
        bucket_spec = BucketSpec(self._record, pointer.note["buckets"])
        base_df = bucket_spec.read(
            self._spark, self._first_path(pointer), pointer.columns, near
        )
        base_df = base_df.withColumn(STEP, lit(pointer.first_step))
        return (
            [base_df]
            if pointer.is_one_step
            else [base_df, self._steps(pointer, pointer.first_step)]
        )

    def _first_path(self, pointer: TablePointer) -> str:
        return self._files.qualified(self._path(pointer, pointer.first_step))
