"""Line count reconciliation and quarantine of malformed input for CSV loads."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from sievehouse.functions.sql import is_in, to_columns, literal, named
from sievehouse.session import run_in_parallel
from sievehouse.sources.csv_exports import (
    BROKEN,
    CUT,
    HEADER,
    OK,
    PADDED,
    PARSE_INFO,
    PARSE_INFO_TYPE,
)
from sievehouse.sources.raw import QUARANTINE
from sievehouse.sources.tables import PendingCommit
from sievehouse.sources.warehouse import Warehouse
from sievehouse.specs import Run

_FILE_LOAD_SCHEMA = """
    run_id bigint, object_name string, file_name string, file_lines bigint, lines_read bigint,
    ok bigint, padded bigint, cut bigint, broken bigint
"""


class IncompleteLoadError(Exception):
    """The file, line or row counts of a load do not reconcile with its input."""


class Quarantine:
    """Stores an object's unparseable lines and padded or truncated records, with file, line and original text."""

    def __init__(self, warehouse: Warehouse, object_name: str) -> None:
        self._warehouse = warehouse
        self._name = object_name
        self._table = warehouse.table(f"quarantine/{object_name}")

    @property
    def exists(self) -> bool:
        return self._table.exists

    def read(self) -> DataFrame:
        return self._table.read()

    def review(self, commit: PendingCommit, run: Run, file_count: int) -> PendingCommit:
        """Validate a pending commit of ``ExportFolder.read_files`` output and return the part to publish.

        Each file's header, records and unparseable lines must add up to the line count taken before
        parsing. Malformed input is logged and quarantined, and never fails the load.
        """
        parse_info_df = commit.rows.select(f"{PARSE_INFO}.*")
        outcome_aggs = {
            outcome.lower(): f"count_if(outcome = '{outcome}')"
            for outcome in (OK, PADDED, CUT, BROKEN)
        }
        file_stats_df = parse_info_df.groupBy("file_name").agg(
            *named(
                file_lines="max(file_lines)",
                lines_read="sum(line_count)",
                **outcome_aggs,
            )
        )
        malformed_df = parse_info_df.filter(
            is_in("outcome", (BROKEN, PADDED, CUT))
        ).drop("file_lines")
        malformed_df = malformed_df.withColumns(
            to_columns(run_id=f"{run.id}L", quarantined_at=literal(run.at))
        )
        tasks = [
            file_stats_df.orderBy("file_name").collect,
            lambda: self._table.append(malformed_df, run, "damaged lines"),
        ]
        file_stats, _ = run_in_parallel(
            self._warehouse.spark, lambda task: task(), tasks
        )

        common_fields = {"run_id": run.id, "object_name": self._name}
        self._warehouse.journal("file_loads", _FILE_LOAD_SCHEMA).append(
            [row.asDict() | common_fields for row in file_stats]
        )
        if len(file_stats) != file_count:
            raise IncompleteLoadError(
                f"only {len(file_stats)} of {file_count} files were read"
            )
        for row in file_stats:
            if row.lines_read != row.file_lines:
                raise IncompleteLoadError(
                    f"{row.file_name} has {row.file_lines} lines, but {row.lines_read} were read"
                )
        records_df = commit.rows.filter(f"{QUARANTINE} IS NULL").drop(
            PARSE_INFO, QUARANTINE
        )
        return replace(
            commit,
            rows=records_df,
            count=sum(row.ok + row.padded + row.cut for row in file_stats),
        )


def file_loads(warehouse: Warehouse) -> DataFrame:
    """Return the total lines, lines read and parse outcome counts for each load and file."""
    return warehouse.journal("file_loads", _FILE_LOAD_SCHEMA).read()


def read_lines_with_lineage(warehouse: Warehouse, object_name: str) -> DataFrame:
    """Return the raw rows and unparseable lines from CSV files, with their ``_reading`` parse metadata."""
    df = warehouse.raw(object_name).as_written(f"{PARSE_INFO} {PARSE_INFO_TYPE}")
    return df.filter(f"{PARSE_INFO}.outcome <> '{HEADER}'")
