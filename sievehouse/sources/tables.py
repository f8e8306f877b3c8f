"""Parquet tables with atomic commits, so a job that fails mid-write leaves the table unchanged.

Each write, called a *step*, goes to its own partition folder. A small pointer file lists the committed
steps and stores metadata (``note``) that must be updated atomically with the data, such as a cursor.
A table supports one writer at a time, and files are never deleted. Its schema is the union of the
schemas of its steps, and columns missing from a step are read as null.

    <table>/_published.json
    <table>/run-7-<random>/_step=1/    full write
    <table>/run-7-<random>/_step=2/    later append
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StructType

from sievehouse.functions.sql import is_in, quoted
from sievehouse.scratch import CountedFrame, written
from sievehouse.sources.control import JsonDocument
from sievehouse.sources.files import FileSystem
from sievehouse.sources.schemas import (
    find_schema_conflicts,
    get_missing_fields,
    merge_schemas,
)
from sievehouse.specs import Run

STEP = "_step"


class RunAlreadyAppended(Exception):
    """Raised when a run tries to append a second, different batch, or to append after a later run."""


@dataclass(frozen=True)
class TablePointer:
    """A table's committed state. ``origin`` changes only on overwrite; ``abandoned`` lists uncommitted steps."""

    origin: str = ""
    folder: str = ""
    first_step: int = 0
    step: int = 0
    abandoned: Sequence[int] = ()
    schema: dict[str, Any] = field(default_factory=dict)
    note: dict[str, Any] = field(default_factory=dict)

    @property
    def columns(self) -> StructType:
        return StructType.fromJson(self.schema) if self.schema else StructType()

    @property
    def is_one_step(self) -> bool:
        return self.step == self.first_step


@dataclass(frozen=True)
class PendingCommit(CountedFrame):
    """Written but uncommitted rows, available for validation, and the pointer that would commit them."""

    pointer: TablePointer = field(default_factory=TablePointer)


class Table:
    def __init__(self, spark: SparkSession, files: FileSystem, folder: str) -> None:
        self._spark = spark
        self._files = files
        self._folder = folder
        self._pointer = JsonDocument(files, f"{folder}/_published.json")

    @property
    def pointer(self) -> TablePointer:
        return TablePointer(**self._pointer.load())

    @property
    def exists(self) -> bool:
        return self._pointer.exists

    def read(self, after: int = 0) -> DataFrame:
        """Read all committed rows, or only those from steps later than ``after``."""
        return self._steps(self.pointer, after).drop(STEP)

    def draft(
        self, rows: DataFrame, run: Run, *, whole: bool = False, **measures: str
    ) -> PendingCommit:
        """Write rows without committing them, as an append or, if ``whole`` is set, as an overwrite."""
        current = self.pointer
        step = current.step + 1
        if whole or not current.step:
            folder = _new_folder_name(run)
            pointer = TablePointer(folder, folder, step, step, note=current.note)
        else:
            if conflicts := find_schema_conflicts(current.columns, rows.schema):
                raise ValueError(
                    f"columns differ from those of {self._folder}: {conflicts}"
                )
            while self._files.exists(self._path(current, step)):
                step += 1
            pointer = replace(
                current,
                step=step,
                abandoned=[*current.abandoned, *range(current.step + 1, step)],
            )
        return self._write(rows, pointer, **measures)

    def publish(self, pending: PendingCommit, **note: Any) -> int:
        """Commit a pending write using the schema of its ``rows``, and return its row count.

        The ``drift`` metadata entry records schema drift: new columns in ``added``, missing ones in ``lacked``.
        """
        existing_schema = self.pointer.columns
        incoming_schema = pending.rows.schema
        schema = (
            incoming_schema
            if pending.pointer.is_one_step
            else merge_schemas(existing_schema, incoming_schema)
        )
        drift = {
            "added": [
                field.name
                for field in get_missing_fields(
                    existing_schema or incoming_schema, incoming_schema
                )
            ],
            "lacked": [
                field.name
                for field in get_missing_fields(incoming_schema, existing_schema)
            ],
        }
        note = pending.pointer.note | {"drift": drift} | note
        self._pointer.save(
            asdict(replace(pending.pointer, schema=schema.jsonValue(), note=note))
        )
        return pending.count

    def annotate(self, **note: Any) -> None:
        """Update the table's metadata without changing its data."""
        current = self.pointer
        self._pointer.save(asdict(replace(current, note=current.note | note)))

    def replace(self, rows: DataFrame, run: Run) -> int:
        return self.publish(self.draft(rows, run, whole=True))

    def append(
        self,
        rows: DataFrame,
        run: Run,
        delivery: str | None = None,
        pre_commit: Callable[[PendingCommit], PendingCommit] = lambda pending: pending,
        **note: Any,
    ) -> int:
        """Idempotently append one batch per run, identified by ``delivery`` or else by a content hash.

        A retry appends nothing and returns the original row count. A different batch in the same
        run is rejected. The ``pre_commit`` hook may raise, or restrict what is published.
        """
        digest_measure = {} if delivery else {"content": content_digest(rows.columns)}
        last_append = self.pointer.note.get("appended")
        if last_append and last_append["run_id"] >= run.id:
            delivery = delivery or rows.selectExpr(*digest_measure.values()).first()[0]
            if (last_append["run_id"], last_append["delivery"]) != (run.id, delivery):
                raise RunAlreadyAppended(
                    f"run {last_append['run_id']} has appended other rows to {self._folder}"
                )
            self._repeated()
            return last_append["rows"]
        pending = pre_commit(self.draft(rows, run, **digest_measure))
        append_metadata = {
            "run_id": run.id,
            "delivery": delivery or pending.measures["content"],
            "rows": pending.count,
        }
        return self.publish(pending, appended=append_metadata, **note)

    def rewrite(self, run: Run) -> int:
        """Compact the table into one step, reusing the latest step number so that reader offsets stay valid."""
        current = self.pointer
        pointer = replace(
            current, folder=_new_folder_name(run), first_step=current.step, abandoned=()
        )
        return self.publish(self._write(self._as_whole(self.read()), pointer))

    def unused_folders(self) -> list[str]:
        """List the folders orphaned by overwrites and failed writes, for a retention job to delete."""
        current = self.pointer
        superseded = [
            f"{self._folder}/{name}"
            for name in self._files.names(self._folder)
            if name != current.folder
        ]
        return superseded + [self._path(current, step) for step in current.abandoned]

    def _as_whole(self, rows: DataFrame) -> DataFrame:
        return rows

    def _repeated(self) -> None:
        """Hook called when a resumed run finds that its batch is already committed."""

    def _write(
        self, rows: DataFrame, pointer: TablePointer, **measures: str
    ) -> PendingCommit:
        result = written(rows, self._path(pointer, pointer.step), **measures)
        return PendingCommit(result.rows, result.count, result.measures, pointer)

    def _steps(self, pointer: TablePointer, after: int) -> DataFrame:
        if not pointer.step:
            raise FileNotFoundError(f"no table has been written to {self._folder}")
        folder = f"{self._folder}/{pointer.folder}"
        new_steps = (
            step
            for step in range(after + 1, pointer.step + 1)
            if step not in pointer.abandoned
        )
        paths = (
            [folder]
            if after < pointer.first_step
            else [self._path(pointer, step) for step in new_steps]
        )
        schema = pointer.columns.add(STEP, IntegerType())
        df = self._spark.read.schema(schema).option("basePath", folder).parquet(*paths)
        return df.filter(
            f"{STEP} <= {pointer.step} AND NOT {is_in(STEP, pointer.abandoned)}"
        )

    def _path(self, pointer: TablePointer, step: int) -> str:
        return f"{self._folder}/{pointer.folder}/{STEP}={step}"


def row_digest(columns: Sequence[str]) -> str:
    """Build a SQL row hash. Null flags ensure it changes when a value shifts to an adjacent null column."""
    return f"xxhash64({', '.join(f'{quoted(name)}, {quoted(name)} IS NULL' for name in sorted(columns))})"


def content_digest(columns: Sequence[str]) -> str:
    """Build a SQL aggregate that computes an order-independent checksum of the rows."""
    return f"concat_ws(' ', count(*), sum(CAST({row_digest(columns)} AS DECIMAL(28))))"


def _new_folder_name(run: Run) -> str:
    return f"run-{run.id}-{uuid.uuid4().hex}"
