"""The warehouse: a root folder containing all of a deployment's tables, cursors and logs."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from sievehouse.functions.sql import named
from sievehouse.session import format_error, new_scratch_path
from sievehouse.sources.control import DatePartitionedJournal, JsonDocument, Journal
from sievehouse.sources.files import FileSystem
from sievehouse.sources.raw import RawTable
from sievehouse.sources.tables import Table
from sievehouse.specs import Run

RUNNING = "Running"
SUCCESS = "Success"
FAILED = "Failed"

_RUN_LOG_SCHEMA = """
    run_id bigint, object_name string, load_type string, start_time timestamp, status string,
    rows_extracted bigint, rows_loaded bigint, error_message string, logged_at timestamp
"""
_JOB_KEY = ("run_id", "object_name", "load_type")
_run_allocation_lock = threading.Lock()


@dataclass
class RunCounts:
    """Row counts that a job reports to the run log."""

    rows_extracted: int | None = None
    rows_loaded: int | None = None


class Warehouse:
    """Manages the tables, control files and run IDs under ``root``, on any Hadoop file system."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.files = FileSystem(spark, self.root)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the cluster's shared scratch folder, for ad hoc runs and replays."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    @property
    def objects(self) -> list[str]:
        """Names of the objects with a raw, staging or exceptions table, even if it has no commits yet."""
        return sorted(
            {
                name
                for layer in ("raw", "staging", "exceptions")
                for name in self.names(layer)
            }
        )

    def table(self, name: str) -> Table:
        return Table(self.spark, self.files, f"{self.root}/{name}")

    def raw(self, object_name: str) -> RawTable:
        marker_folder = f"{self.root}/control/landed/{object_name}"
        return RawTable(
            self.spark, self.files, f"{self.root}/raw/{object_name}", marker_folder
        )

    def document(self, name: str) -> JsonDocument:
        return JsonDocument(self.files, f"{self.root}/control/{name}/current.json")

    def journal(self, name: str, schema: str) -> Journal:
        return Journal(self.spark, self.files, f"{self.root}/control/{name}", schema)

    def dated_journal(
        self, name: str, schema: str, date_column: str
    ) -> DatePartitionedJournal:
        return DatePartitionedJournal(
            self.spark, self.files, f"{self.root}/control/{name}", schema, date_column
        )

    def names(self, folder: str) -> list[str]:
        """List the subfolders of a warehouse folder, such as the objects in ``staging``."""
        return self.files.subfolders(f"{self.root}/{folder}")

    def new_run(self, start_time: datetime | None = None) -> Run:
        """Allocate the next run ID. Safe to call concurrently from jobs for different objects."""
        last_run = self.document("last_run")
        start_time = start_time or datetime.now(UTC)
        with _run_allocation_lock:
            run_id = last_run.load().get("run_id", 0) + 1
            while not self.files.claim(
                f"{self.root}/control/runs/{run_id}", start_time.isoformat()
            ):
                run_id += 1
            last_run.save({"run_id": run_id})
        return Run(run_id, start_time)

    def run(self, run_id: int) -> Run:
        """Load a previously allocated run so that it can be resumed."""
        return Run(
            run_id,
            datetime.fromisoformat(
                self.files.read_text(f"{self.root}/control/runs/{run_id}")
            ),
        )

    @contextmanager
    def logged(self, run: Run, object_name: str, load_type: str) -> Iterator[RunCounts]:
        """Log Running on entry, then Success on exit or Failed if the block raises."""
        journal = self._run_journal()
        counts = RunCounts()

        def log_status(status: str, error_message: str | None = None) -> None:
            entry = {
                "run_id": run.id,
                "object_name": object_name,
                "load_type": load_type,
                "start_time": run.at,
                "status": status,
                "error_message": error_message,
                "logged_at": datetime.now(UTC),
            }
            journal.append([entry | asdict(counts)])

        log_status(RUNNING)
        try:
            yield counts
        except Exception as error:
            log_status(FAILED, format_error(error))
            raise
        log_status(SUCCESS)

    def run_log(self, since: datetime | None = None) -> DataFrame:
        """Return the latest status for each run, object and load type.

        Finished runs that started before ``since`` may be omitted. Unfinished runs are always included.
        """
        latest_df = (
            self._run_journal()
            .read(since)
            .groupBy(*_JOB_KEY)
            .agg(*named(entry="max_by(struct(*), logged_at)"))
        )
        end_time = f"IF(entry.status = '{RUNNING}', NULL, entry.logged_at)"
        return latest_df.select("entry.*", *named(end_time=end_time)).drop("logged_at")

    def compact_run_log(self) -> None:
        latest_status = (
            f"max_by(status, logged_at) OVER (PARTITION BY {', '.join(_JOB_KEY)})"
        )
        self._run_journal().compact(pinned=f"{latest_status} = '{RUNNING}'")

    def _run_journal(self) -> DatePartitionedJournal:
        return self.dated_journal("run_log", _RUN_LOG_SCHEMA, "start_time")
