"""Persistent staging tables, deduplicated to one live row per record and updated on each run."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from sievehouse.functions.sql import to_columns, literal, named, quoted
from sievehouse.operators.joins import STORED, with_stored_values
from sievehouse.operators.latest import (
    DuplicateKeysError,
    after_cursor_expr,
    filter_after_cursor,
    recency_expr,
    filter_live_records,
    newest,
    require_unique_keys,
    is_evenly_distributed,
    with_version_counts,
)
from sievehouse.plans.upserts import KeyedTable, with_change_type
from sievehouse.scratch import (
    CountedFrame,
    checkpoint_with_metrics,
    observe_metrics,
    written,
)
from sievehouse.sources.buckets import BucketSpec
from sievehouse.sources.folder import InputTables, TableOffset, raw_table_name
from sievehouse.sources.schemas import padded
from sievehouse.sources.tables import PendingCommit, row_digest
from sievehouse.sources.warehouse import Warehouse
from sievehouse.specs import (
    DEFAULT_SPEC,
    DELETED,
    KEY,
    STAGED_RUN,
    VERSION,
    Run,
    TableSpec,
    business_columns,
)


@dataclass(frozen=True)
class StagingState:
    """The state of a staging table after a run, committed together with the data.

    ``cursor`` is the highest version ever seen and ``high`` is the highest version ever live.
    ``rows_deleted`` includes replaced rows, and ``rows_newer`` counts the live rows above the previous
    ``high``. ``earlier`` holds the table's offsets before the run, unless the run rewrote the table.
    ``dropped_columns`` lists the columns removed by a reload and not restored by a later one.

    Downstream stages use the last four fields to decide what they can process incrementally: the last
    runs that rebuilt, reloaded and wrote to the table, and the run since which replaced rows are retained.
    """

    run_id: int = 0
    raw_mark: TableOffset | None = None
    cursor: int | None = None
    high: int | None = None
    changed_keys: int = 0
    rows_deleted: int = 0
    rows_inserted: int = 0
    rows_newer: int = 0
    rows_written: int = 0
    staged_rows: int = 0
    keys_added: int | None = 0
    keys_removed: int | None = 0
    earlier: dict[str, int | None] = field(default_factory=dict)
    dropped_columns: list[str] = field(default_factory=list)
    rebuilt_run: int = 0
    reloaded_run: int = 0
    written_run: int = 0
    images_since: int = 0


_RUN_COUNT_SCHEMA = """
    run_id int, changed_keys bigint, rows_deleted bigint, rows_inserted bigint, staged_rows bigint
"""
_KEY_CHANGE_SCHEMA = "run_id int, keys_added bigint, keys_removed bigint"
_METADATA_COLUMNS = (
    KEY,
    VERSION,
    DELETED,
    STAGED_RUN,
    "staging_is_duplicate",
    "staging_duplicate_count",
)


class Staging:
    """The staging table for one object, shared by nightly batch runs and streaming jobs.

    Deletes are stored as tombstones and filtered out on read, so a late-arriving older version cannot
    restore a deleted record and no run has to rescan a record's history. ``columns`` restricts the
    table to a curated column list, and ``count_versions`` stores the number of raw rows per record.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        object_name: str,
        spec: TableSpec = DEFAULT_SPEC,
        *,
        columns: Sequence[str] | None = None,
        count_versions: bool = False,
    ) -> None:
        self._table = KeyedTable(warehouse, f"staging/{object_name}")
        self._runs = warehouse.journal(f"staging/{object_name}", _RUN_COUNT_SCHEMA)
        self._key_moves = warehouse.journal(
            f"staging/{object_name}", _KEY_CHANGE_SCHEMA
        )
        self._raw_name = raw_table_name(object_name)
        self._spec = spec
        self._columns = columns
        self._count_versions = count_versions

    @property
    def exists(self) -> bool:
        return self._table.exists

    @property
    def state(self) -> StagingState:
        return StagingState(**self._table.pointer.note.get("state", {}))

    def read(self) -> DataFrame:
        return filter_live_records(self._table.read())

    def source_columns(self) -> StructType:
        """Return the schema of the stored columns that came from the raw table."""
        return StructType(
            [
                field
                for field in self._table.columns
                if field.name not in _METADATA_COLUMNS
            ]
        )

    def runs(self) -> DataFrame:
        """Return the row counts for each run."""
        return self._runs.read()

    def key_moves(self) -> DataFrame:
        """Return the number of keys added and removed per run (null when a populated table was rebuilt)."""
        return self._key_moves.read()

    def records(self, keys: CountedFrame) -> DataFrame:
        """Return the live rows for the given keys. Small lookups avoid a full table scan."""
        return filter_live_records(self._table.matching(keys))

    @property
    def images_since(self) -> int:
        """The run since which all replaced rows are retained. Rewriting the table drops them."""
        state = self.state
        return (
            state.written_run if self._table.pointer.is_one_step else state.images_since
        )

    def images_after(self, run_id: int) -> DataFrame | None:
        """Return the before and after images of records changed since a run, or None if none changed."""
        if self.state.written_run <= run_id:
            return None
        changed = self.recent(run_id, STAGED_RUN) or checkpoint_with_metrics(
            self.changed_after(run_id).select(KEY)
        )
        return self._table.images(changed)

    def changed_after(self, run_id: int | None) -> DataFrame:
        """Return the latest row of each record changed since a run, including tombstones."""
        recent = self.recent(run_id, STAGED_RUN)
        return (
            recent.rows
            if recent
            else self._table.read().filter(after_cursor_expr(run_id, STAGED_RUN))
        )

    def recent(self, cursor: int | None, cursor_column: str) -> CountedFrame | None:
        """Return rows and tombstones after a version or staging-run cursor, if the last run wrote them all.

        This lets an up-to-date downstream stage read only the last run's output. The count is an upper
        bound, and the ``high`` metric is that stage's next cursor.
        """
        state = self.state
        previous_cursor = state.earlier.get(cursor_column)
        if cursor is None or previous_cursor is None or cursor < previous_cursor:
            return None
        df = self._table.read(after=state.earlier["step"]).filter(
            after_cursor_expr(cursor, cursor_column)
        )
        high_watermark = state.high if cursor_column == VERSION else state.run_id
        return CountedFrame(
            df, state.rows_written, {"high": max(cursor, high_watermark)}
        )

    def follow(
        self, tables: InputTables, run: Run, *, by_arrival: bool, rebuild: bool = False
    ) -> StagingState:
        """Sync with the object's raw table, using the cheapest load strategy that is correct for its changes.

        A rebuild validates that all keys are unique; a merge validates only the keys it changes.
        """
        name = self._raw_name
        state = self.state
        offset = tables.mark(self._raw_name)
        if self.exists and (
            tables.was_reloaded(name, state.raw_mark)
            or self._is_dated_anew(tables[name])
        ):
            return self.reload(tables[name], run, raw_mark=offset)
        if rebuild or not self.exists or (state.cursor is None and not by_arrival):
            return self.rebuild(tables[name], run, verify=True, raw_mark=offset)
        # If only a stream has populated the table, its cursor does not apply to the raw history.
        merge_fn = self.absorb if by_arrival or state.raw_mark is None else self.refresh
        return merge_fn(tables.since(name, state.raw_mark), run, raw_mark=offset)

    def rebuild(
        self,
        raw_df: DataFrame,
        run: Run,
        *,
        verify: bool = False,
        raw_mark: TableOffset | None = None,
    ) -> StagingState:
        """Rebuild the table from the full history. With ``verify``, duplicate keys abort the commit."""
        before = self.state
        if before.run_id == run.id:
            return self._logged(before)
        buckets = BucketSpec.like_a_shuffle(raw_df.sparkSession, KEY).count
        df, observation = observe_metrics(
            self._newest(
                raw_df,
                raw_df,
                run,
                buckets if is_evenly_distributed(raw_df, buckets, self._spec) else None,
            ),
            cursor=f"max({VERSION})",
            changed_keys=f"count({KEY})",
            rows_inserted=f"count_if({KEY} IS NOT NULL AND NOT {DELETED})",
        )
        commit = self._table.draft(
            df.filter(f"{KEY} IS NOT NULL"),
            run,
            whole=True,
            **_build_progress_aggregates(before),
        )
        if verify:
            require_unique_keys(commit.rows)
        stats = observation.get | {
            "raw_mark": raw_mark,
            "rows_deleted": before.staged_rows,
            "rebuilt_run": run.id,
        }
        added, removed = (
            (None, None) if before.staged_rows else (stats["rows_inserted"], 0)
        )
        return self._publish(
            commit, before, run, keys_added=added, keys_removed=removed, **stats
        )

    def reload(
        self, raw_df: DataFrame, run: Run, *, raw_mark: TableOffset | None = None
    ) -> StagingState:
        """Stage a fully reloaded history and compute the diff for downstream stages.

        The live rows match those of a rebuild, even if a version decreased. A record counts as changed
        only if its values differ; lineage-only changes are ignored. A record missing from the reload
        becomes a tombstone with a null version, which any later row for that key supersedes.
        """
        before = self.state
        if before.run_id == run.id:
            return self._logged(before)
        source_df = self._curated(raw_df)
        dropped = padded(source_df, self.source_columns()).schema[
            len(source_df.columns) :
        ]
        digest = row_digest(business_columns([*source_df.columns, *dropped.names]))
        stored_df = padded(self._table.read(), source_df.schema).select(
            KEY,
            *named(_old_digest=digest, _old_run=STAGED_RUN, _was_live=f"NOT {DELETED}"),
        )
        is_unchanged = f"IF({DELETED} IS NULL, NOT _was_live, {digest} <=> _old_digest)"
        df = padded(self._newest(raw_df, raw_df, run), dropped).join(
            stored_df, KEY, "full"
        )
        df = df.withColumns(
            to_columns(
                **{
                    STAGED_RUN: f"IF({is_unchanged}, _old_run, {run.id})",
                    DELETED: f"{DELETED} IS NOT FALSE",
                }
            )
        )
        is_changed = f"{KEY} IS NOT NULL AND {STAGED_RUN} = {run.id}"
        df, observation = observe_metrics(
            df,
            cursor=f"max({VERSION})",
            changed_keys=f"count_if({is_changed})",
            rows_deleted=f"count_if({is_changed} AND _was_live)",
            rows_inserted=f"count_if({is_changed} AND NOT {DELETED})",
            keys_added=f"count_if({is_changed} AND NOT {DELETED} AND _was_live IS NOT TRUE)",
            keys_removed=f"count_if({is_changed} AND {DELETED} AND _was_live)",
        )
        df = df.filter(f"{KEY} IS NOT NULL").drop(
            "_old_digest", "_old_run", "_was_live", *dropped.names
        )
        commit = self._table.draft(
            df, run, whole=True, **_build_progress_aggregates(StagingState())
        )
        all_dropped = {*before.dropped_columns, *map(str.lower, dropped.names)} - set(
            map(str.lower, source_df.columns)
        )
        stats = observation.get | {
            "raw_mark": raw_mark,
            "reloaded_run": run.id,
            "dropped_columns": sorted(all_dropped),
        }
        change_counts = {
            "rows_written": stats["changed_keys"],
            "rows_newer": stats["rows_inserted"],
        }
        return self._publish(commit, before, run, **stats, **change_counts)

    def refresh(
        self, raw_df: DataFrame, run: Run, *, raw_mark: TableOffset | None = None
    ) -> StagingState:
        """Upsert the records with a version after the cursor. Late-arriving rows are missed.

        Unless versions are counted, ``raw_df`` only needs the rows ingested since the last run.
        """
        cursor = self.state.cursor
        if cursor is None:
            return self.rebuild(raw_df, run, raw_mark=raw_mark)
        return self._merge(
            filter_after_cursor(raw_df, cursor, self._spec), raw_df, run, raw_mark
        )

    def absorb(
        self, incoming_df: DataFrame, run: Run, *, raw_mark: TableOffset | None = None
    ) -> StagingState:
        """Upsert rows of any version. The result matches a rebuild regardless of arrival order.

        Every incoming key counts as changed, but only rows newer than the stored row are written.
        """
        if not self.exists:
            return self.rebuild(incoming_df, run, raw_mark=raw_mark)
        return self._merge(incoming_df, incoming_df, run, raw_mark)

    def _merge(
        self,
        incoming_df: DataFrame,
        raw_df: DataFrame,
        run: Run,
        raw_mark: TableOffset | None,
    ) -> StagingState:
        before = self.state
        if before.run_id == run.id:
            return self._logged(before)
        incoming_df = padded(incoming_df, self.source_columns())
        candidates = written(
            self._newest(incoming_df, raw_df, run),
            cursor=f"greatest(max({VERSION}), {literal(before.cursor)})",
            changed_keys=f"count({KEY})",
        )
        previous_offsets = {
            "step": self._table.pointer.step,
            VERSION: before.high,
            STAGED_RUN: before.run_id,
        }
        stats = {
            "raw_mark": raw_mark or before.raw_mark,
            "earlier": previous_offsets,
            **candidates.measures,
        }
        if not stats["changed_keys"]:
            state = StagingState(run.id, **(self._lasting(before) | stats))
            self._table.annotate(state=asdict(state))
            return self._logged(state)

        recency = recency_expr(self._curated(incoming_df), self._spec)
        stored_df = padded(self._table.read(near=candidates), candidates.rows.schema)
        df = with_stored_values(
            candidates, stored_df, _stored_age=recency, _stored_deleted=DELETED
        )
        is_newer_column = to_columns(
            _wins=f"{STORED} IS NULL OR {recency} > _stored_age"
        )
        df, observation = observe_metrics(
            df.filter(f"{KEY} IS NOT NULL").withColumns(is_newer_column),
            pairs="count(*)",
            rows_deleted="count_if(NOT _stored_deleted)",
            rows_inserted=f"count_if(NOT IF(_wins, {DELETED}, _stored_deleted))",
            keys_added=f"count_if(_wins AND NOT {DELETED} AND _stored_deleted IS NOT FALSE)",
            keys_removed=f"count_if(_wins AND {DELETED} AND NOT _stored_deleted)",
        )
        changes_df = with_change_type(df.filter("_wins"), stored=STORED)
        changes_df = changes_df.drop(STORED, "_stored_age", "_stored_deleted", "_wins")
        commit = self._table.draft(
            changes_df, run, **_build_progress_aggregates(before)
        )
        counts = observation.get
        if duplicate_count := counts.pop("pairs") - stats["changed_keys"]:
            raise DuplicateKeysError(
                f"the changed keys have {duplicate_count} staged rows too many"
            )
        return self._publish(commit, before, run, **stats, **counts)

    def _publish(
        self, commit: PendingCommit, before: StagingState, run: Run, **stats
    ) -> StagingState:
        write_stats = {
            "high": commit.measures["high"],
            "rows_newer": commit.measures["rows_newer"],
            "rows_written": commit.count,
            "staged_rows": before.staged_rows
            + stats["rows_inserted"]
            - stats["rows_deleted"],
            "written_run": run.id,
        }
        state = StagingState(run.id, **(self._lasting(before) | write_stats | stats))
        self._table.publish(commit, state=asdict(state))
        return self._logged(state)

    def _lasting(self, before: StagingState) -> dict[str, object]:
        """Return the state fields that carry over when a run writes nothing."""
        names = (
            "high",
            "staged_rows",
            "dropped_columns",
            "rebuilt_run",
            "reloaded_run",
            "written_run",
        )
        return {name: getattr(before, name) for name in names} | {
            "images_since": self.images_since
        }

    def _is_dated_anew(self, raw_df: DataFrame) -> bool:
        """Return whether a new column has become the version column, invalidating the stored versions."""
        stored_columns = self.source_columns().names
        version_column = self._spec.roles([*raw_df.columns, *stored_columns]).version
        return version_column is not None and version_column not in stored_columns

    def _logged(self, state: StagingState) -> StagingState:
        self._runs.append([asdict(state)])
        return state

    def _newest(
        self,
        df: DataFrame,
        history_df: DataFrame,
        run: Run,
        num_buckets: int | None = None,
    ) -> DataFrame:
        df = newest(
            self._curated(df),
            self._spec,
            keyless=True,
            for_buckets=True,
            dealt_into=num_buckets,
        )
        if self._count_versions:
            df = with_version_counts(df, history_df, self._spec)
        return df.withColumns(to_columns(**{STAGED_RUN: f"CAST({run.id} AS INT)"}))

    def _curated(self, raw_df: DataFrame) -> DataFrame:
        if self._columns is None:
            return raw_df
        selected_columns = [*self._spec.roles(raw_df.columns).columns, *self._columns]
        return raw_df.selectExpr(*map(quoted, dict.fromkeys(selected_columns)))


def _build_progress_aggregates(before: StagingState) -> dict[str, str]:
    return {
        "high": f"greatest(max(IF({DELETED}, NULL, {VERSION})), {literal(before.high)})",
        "rows_newer": f"count_if(NOT {DELETED} AND {after_cursor_expr(before.high)})",
    }
