"""Raw-layer ingestion: full CSV loads, incremental extracts and resumed loads."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame

from sievehouse.functions.sql import micros, quoted
from sievehouse.operators.ingest import (
    compute_load_counts,
    find_missing_records,
    extract_window,
    with_lineage,
)
from sievehouse.plans.quarantine import IncompleteLoadError, Quarantine
from sievehouse.session import format_error, run_in_parallel
from sievehouse.sources.csv_exports import BROKEN, CUT, PADDED, PARSE_INFO, ExportFolder
from sievehouse.sources.raw import QUARANTINE
from sievehouse.sources.schemas import merge_schemas
from sievehouse.sources.warehouse import Warehouse
from sievehouse.specs import DEFAULT_SPEC, SOURCE_FILE, Run, TableSpec, business_columns

log = logging.getLogger(__name__)

INITIAL_CURSOR = micros(datetime(1900, 1, 1, tzinfo=UTC))

_LOAD_REPORT_SCHEMA = """
    run_id bigint, object_name string, file_count bigint, column_count int, rows_loaded bigint,
    expected_rows bigint, count_warning boolean, null_ids bigint, duplicate_ids bigint,
    cursor_at timestamp, padded_records bigint, cut_records bigint, broken_lines bigint, error string
"""
_COLUMN_CHANGE_SCHEMA = (
    "run_id bigint, object_name string, column_name string, change string"
)
_MALFORMED_COUNT_FIELDS = {
    "padded_records": PADDED,
    "cut_records": CUT,
    "broken_lines": BROKEN,
}


@dataclass(frozen=True)
class LoadReport:
    """Metrics from loading one object's exports, or the ``error`` if the load failed."""

    object_name: str
    file_count: int | None = None
    column_count: int | None = None
    rows_loaded: int | None = None
    expected_rows: int | None = None
    count_warning: bool | None = None
    null_ids: int | None = None
    duplicate_ids: int | None = None
    cursor_at: int | None = None
    padded_records: int = 0
    cut_records: int = 0
    broken_lines: int = 0
    error: str | None = None


def load_exports(
    warehouse: Warehouse,
    folder: str,
    run: Run,
    objects: Sequence[str] | None = None,
    expected_rows: Mapping[str, int] | None = None,
) -> list[LoadReport]:
    """Overwrite the raw table of each exported object. Failures are isolated per object.

    Row count mismatches, null or duplicate ids, malformed lines and schema drift are reported but never
    fail a load. The next refresh propagates the new table through every layer.
    """
    exports = ExportFolder(warehouse.spark, folder)

    def try_load(object_name: str) -> LoadReport:
        try:
            return _load_object(
                warehouse,
                exports,
                object_name,
                run,
                (expected_rows or {}).get(object_name, 0),
            )
        except Exception as error:
            log.error("loading %s failed: %s", object_name, format_error(error))
            return LoadReport(object_name, error=format_error(error))

    reports = run_in_parallel(
        warehouse.spark, try_load, exports.objects if objects is None else objects
    )
    warehouse.journal("loads", _LOAD_REPORT_SCHEMA).append(
        [asdict(r) | {"run_id": run.id} for r in reports]
    )
    return reports


def read_load_reports(warehouse: Warehouse) -> DataFrame:
    """Return the reports of all CSV loads."""
    return warehouse.journal("loads", _LOAD_REPORT_SCHEMA).read()


def column_changes(warehouse: Warehouse) -> DataFrame:
    """Return the schema drift log: columns ``ADDED`` to a raw table by a load, or ``MISSING`` from the load."""
    return warehouse.journal("column_changes", _COLUMN_CHANGE_SCHEMA).read()


def land_files(
    warehouse: Warehouse,
    exports: ExportFolder,
    object_name: str,
    paths: Sequence[str],
    run: Run,
) -> int:
    """Append export files to a raw table, with the same line count reconciliation as a full load."""
    with warehouse.logged(run, object_name, "Delivery") as counts:
        df = with_lineage(exports.read_files(object_name, paths), object_name, run)
        validate = partial(
            Quarantine(warehouse, object_name).review, run=run, file_count=len(paths)
        )
        counts.rows_extracted = counts.rows_loaded = warehouse.raw(object_name).append(
            df, run, "export files", validate
        )
        _log_column_changes(warehouse, object_name, run)
    return counts.rows_loaded


def _load_object(
    warehouse: Warehouse,
    exports: ExportFolder,
    object_name: str,
    run: Run,
    expected_rows: int,
) -> LoadReport:
    with warehouse.logged(run, object_name, "CSV_Load") as counts:
        paths = exports.files(object_name)
        table = warehouse.raw(object_name)
        df = with_lineage(
            exports.read_files(object_name, paths).drop(SOURCE_FILE), object_name, run
        )
        malformed_aggs = {
            field: f"count_if({PARSE_INFO}.outcome = '{outcome}')"
            for field, outcome in _MALFORMED_COUNT_FIELDS.items()
        }
        unvalidated_commit = table.draft(df, run, whole=True, **malformed_aggs)
        tasks = [
            partial(
                Quarantine(warehouse, object_name).review,
                unvalidated_commit,
                run,
                len(paths),
            ),
            compute_load_counts(
                unvalidated_commit.rows.filter(f"{QUARANTINE} IS NULL"), expected_rows
            ).first,
        ]
        commit, load_stats = run_in_parallel(
            warehouse.spark, lambda task: task(), tasks
        )
        counts.rows_extracted, counts.rows_loaded = commit.count, load_stats.rows_loaded
        if counts.rows_loaded != counts.rows_extracted:
            raise IncompleteLoadError(
                f"read {counts.rows_extracted}, wrote {counts.rows_loaded}"
            )
        table.publish(commit, cursor=load_stats.cursor)
        _log_column_changes(warehouse, object_name, run)
    metrics = load_stats.asDict() | commit.measures
    column_count = len(business_columns(commit.rows.columns))
    return LoadReport(
        object_name,
        len(exports.exports(object_name)),
        column_count,
        cursor_at=metrics.pop("cursor"),
        **metrics,
    )


def _log_column_changes(warehouse: Warehouse, object_name: str, run: Run) -> None:
    """Log schema drift. It is committed with the rows, so a resumed run logs the same changes."""
    drift = warehouse.raw(object_name).pointer.note["drift"]
    common_fields = {"run_id": run.id, "object_name": object_name}
    changes = [
        common_fields | {"column_name": column, "change": change}
        for change, columns in (("ADDED", drift["added"]), ("MISSING", drift["lacked"]))
        for column in business_columns(columns)
    ]
    warehouse.journal("column_changes", _COLUMN_CHANGE_SCHEMA).append(changes)


def get_landing_cursor(warehouse: Warehouse, object_name: str) -> int:
    """Return the version up to which an object has been extracted, in epoch microseconds.

    The cursor is committed atomically with the rows, so a crash cannot leave the two out of sync.
    """
    cursor = warehouse.raw(object_name).pointer.note.get("cursor")
    return INITIAL_CURSOR if cursor is None else cursor


def extract_and_land(
    warehouse: Warehouse,
    object_name: str,
    source_df: DataFrame,
    run: Run,
    spec: TableSpec = DEFAULT_SPEC,
    *,
    new_columns: bool = False,
) -> int:
    """Append the source rows that changed between the cursor and the run's start time.

    The cursor advances to the start time rather than the highest version found, so the next window
    begins exactly where this one ended. A failed run commits neither rows nor a new cursor.

    The source must have every column of the raw table. Extra columns are ignored unless ``new_columns`` is set.
    """
    with warehouse.logged(run, object_name, "Incremental") as counts:
        cursor = get_landing_cursor(warehouse, object_name)
        next_cursor = max(cursor, micros(run.at))
        changes_df = extract_window(source_df, cursor, run.at, spec)
        df = with_lineage(
            _select_target_columns(warehouse, object_name, changes_df, new_columns),
            object_name,
            run,
        )
        row_count = warehouse.raw(object_name).append(
            df, run, delivery="window", cursor=next_cursor
        )
        _log_column_changes(warehouse, object_name, run)
        counts.rows_extracted = counts.rows_loaded = row_count
    return row_count


def resume_load(
    warehouse: Warehouse,
    object_name: str,
    source_df: DataFrame,
    run: Run,
    spec: TableSpec = DEFAULT_SPEC,
) -> int:
    """Resume an interrupted load by appending the source records missing from the raw table."""
    target = warehouse.raw(object_name)
    with warehouse.logged(run, object_name, "ResumeMissing") as counts:
        source_df = _select_target_columns(warehouse, object_name, source_df)
        missing_df = find_missing_records(
            source_df, target.read() if target.exists else source_df.limit(0), spec
        )
        row_count = target.append(
            with_lineage(missing_df, object_name, run), run, delivery="missing records"
        )
        counts.rows_extracted = counts.rows_loaded = row_count
    return row_count


def land_delivery(
    warehouse: Warehouse,
    object_name: str,
    df: DataFrame,
    run: Run,
    delivery_name: str | None = None,
) -> int:
    """Append rows from another extractor that already have lineage columns.

    A run appends one delivery per object. Replaying it (matched by name, or else by content) is a
    no-op, and a different delivery raises ``RunAlreadyAppended``. Columns are matched by name: new
    ones are added to the table, missing ones are read as null, and both are logged.
    """
    with warehouse.logged(run, object_name, "Delivery") as counts:
        row_count = warehouse.raw(object_name).append(df, run, delivery_name)
        _log_column_changes(warehouse, object_name, run)
        counts.rows_extracted = counts.rows_loaded = row_count
    return row_count


def _select_target_columns(
    warehouse: Warehouse,
    object_name: str,
    source_df: DataFrame,
    merge_schema: bool = False,
) -> DataFrame:
    """Select the raw table's business columns, plus any new ones on the first load or with ``merge_schema``."""
    stored_schema = warehouse.raw(object_name).pointer.columns
    target_schema = (
        merge_schemas(stored_schema, source_df.schema)
        if merge_schema or not stored_schema
        else stored_schema
    )
    return source_df.selectExpr(*map(quoted, business_columns(target_schema.names)))
