"""An object's raw history table, which downstream stages consume in batches or as a stream."""

from __future__ import annotations

from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sievehouse.sources.files import FileSystem
from sievehouse.sources.schemas import merge_schemas
from sievehouse.sources.tables import STEP, PendingCommit, Table

# True for quarantined rows, which are written with a load but hidden from readers; null otherwise.
QUARANTINE = "_set_aside"


class RawTable(Table):
    """A table that writes a marker file to ``marker_folder`` on each commit, for streams to consume.

    The ``reloaded`` metadata entry holds the last step that overwrote the table with a full reload.
    """

    def __init__(
        self, spark: SparkSession, files: FileSystem, folder: str, marker_folder: str
    ) -> None:
        super().__init__(spark, files, folder)
        self._notices = marker_folder

    def read(self, after: int = 0, through: int | None = None) -> DataFrame:
        """Read non-quarantined rows, optionally limited to steps in the range (``after``, ``through``]."""
        return (
            self.as_written(f"{QUARANTINE} boolean", after, through)
            .filter(f"{QUARANTINE} IS NULL")
            .drop(QUARANTINE)
        )

    def as_written(
        self, hidden_columns_ddl: str, after: int = 0, through: int | None = None
    ) -> DataFrame:
        """Read rows including quarantined ones, plus the unpublished columns in ``hidden_columns_ddl``."""
        current = self.pointer
        schema = merge_schemas(
            current.columns, StructType.fromDDL(hidden_columns_ddl)
        ).jsonValue()
        step = current.step if through is None else max(through, current.first_step)
        return self._steps(replace(current, step=step, schema=schema), after).drop(STEP)

    def publish(self, pending: PendingCommit, **note: Any) -> int:
        reload_metadata = (
            {}
            if pending.pointer.origin == self.pointer.origin
            else {"reloaded": pending.pointer.step}
        )
        count = super().publish(pending, **(reload_metadata | note))
        self._announce()
        return count

    def steps(self, steps_per_batch: int | None = None) -> DataFrame:
        """Stream the ``step`` number of each published commit. Pending commits are never emitted."""
        self._announce()
        rate_limit = {"maxFilesPerTrigger": steps_per_batch} if steps_per_batch else {}
        return (
            self._spark.readStream.options(**rate_limit)
            .text(self._notices)
            .selectExpr("int(value) AS step")
        )

    def _repeated(self) -> None:
        self._announce()

    def _announce(self) -> None:
        """Write the current step's marker if missing. This also recovers from a crash right after a commit."""
        step = self.pointer.step
        if not self._files.exists(marker_path := f"{self._notices}/{step}"):
            self._files.write_text(marker_path, str(step))
