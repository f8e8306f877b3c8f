"""Compaction jobs that reduce table size and speed up reads. Do not run them alongside other writers."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from sievehouse.functions.sql import quoted
from sievehouse.operators.history import INGESTION_STATS_COLUMNS, without_relandings
from sievehouse.operators.latest import current
from sievehouse.plans.checking import get_result_journal
from sievehouse.plans.upserts import KeyedTable
from sievehouse.session import run_in_parallel
from sievehouse.sources.tables import content_digest, row_digest
from sievehouse.sources.warehouse import Warehouse
from sievehouse.specs import DEFAULT_SPEC, Run, TableSpec


class CompactionMismatchError(Exception):
    """The compacted history would produce different staged rows, so it was not published."""


def compact_tables(
    warehouse: Warehouse, run: Run, object_name: str | None = None, *layers: str
) -> list[str]:
    """Compact each table's append and merge commits into one, and return the names of the rewritten tables.

    Each commit adds files to list and, in a keyed table, superseded rows to join out on every read.
    Compaction can be limited to one object, and to specific ``layers`` such as ``staging``.
    """

    def compact_table(name: str) -> bool:
        table = warehouse.table(name)
        pointer = table.pointer
        if pointer.is_one_step:
            return False
        (
            KeyedTable(warehouse, name, pointer.note["key"])
            if "key" in pointer.note
            else table
        ).rewrite(run)
        return True

    table_names = [
        f"{layer}/{name}"
        for layer in layers or warehouse.names("")
        for name in warehouse.names(layer)
        if object_name in (None, name)
    ]
    return [
        name
        for name, compacted in zip(
            table_names, run_in_parallel(warehouse.spark, compact_table, table_names)
        )
        if compacted
    ]


def compact_logs(warehouse: Warehouse) -> None:
    """Compact the run log and rule results into one file per day, so that reports can skip earlier days."""
    run_in_parallel(
        warehouse.spark,
        lambda task: task(),
        [warehouse.compact_run_log, get_result_journal(warehouse).compact],
    )


def compact_history(
    warehouse: Warehouse,
    object_name: str,
    run: Run,
    raw_df: DataFrame | None = None,
    spec: TableSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Overwrite an object's raw table with its history, dropping re-ingested duplicates.

    Uses the stored history unless ``raw_df`` is given. The table is overwritten only if every current
    row, including lineage, is unchanged. Row counts before and after go to the run log. Returns the
    retained rows with ``times_landed`` and ``first_extracted_at``.
    """
    table = warehouse.raw(object_name)
    raw_df = table.read() if raw_df is None else raw_df
    with warehouse.logged(run, object_name, "Compact") as counts:
        commit = table.draft(
            without_relandings(raw_df),
            run,
            whole=True,
            before="coalesce(sum(times_landed), 0)",
        )
        counts.rows_extracted, counts.rows_loaded = (
            commit.measures["before"],
            commit.count,
        )
        compacted_df = commit.rows.drop(*INGESTION_STATS_COLUMNS)
        digest_before, digest_after = run_in_parallel(
            warehouse.spark,
            lambda df: _compute_current_digest(df, spec),
            [raw_df, compacted_df],
        )
        if digest_before != digest_after:
            raise CompactionMismatchError(
                f"compacting {object_name} would change its current rows"
            )
        table.publish(
            replace(commit, rows=compacted_df),
            reloaded=commit.pointer.note.get("reloaded", 0),
        )
    return commit.rows


def _compute_current_digest(raw_df: DataFrame, spec: TableSpec) -> str:
    """Return a digest of the current rows. Hashing before deduplication limits the shuffle to a few columns."""
    dedup_columns = spec.roles(raw_df.columns).columns
    hashed_df = raw_df.selectExpr(
        *map(quoted, dedup_columns), f"{row_digest(raw_df.columns)} AS row_digest"
    )
    return (
        current(hashed_df, spec).selectExpr(content_digest(["row_digest"])).first()[0]
    )
