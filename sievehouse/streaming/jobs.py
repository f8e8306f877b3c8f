"""Streaming jobs that keep the raw, staging, exception and clean tables up to date.

Each micro-batch maps to one warehouse run. A batch that Spark replays after a restart reuses its
run ID, so the underlying jobs resume that run instead of duplicating work. By default a stream
processes the available data and stops; pass a trigger interval as ``every`` to keep it running.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from sievehouse.operators.checks import Tables
from sievehouse.plans.cleaning import QualityGateError
from sievehouse.plans.landing import land_files
from sievehouse.plans.maintenance import compact_tables
from sievehouse.plans.objects import ObjectPlan
from sievehouse.plans.staging import Staging, StagingState
from sievehouse.sources.csv_exports import ExportFolder
from sievehouse.sources.folder import LandedTables
from sievehouse.sources.inbox import (
    FILES_PER_BATCH,
    stream_file_paths,
    read_parquet_files,
)
from sievehouse.sources.warehouse import Warehouse
from sievehouse.specs import Run

log = logging.getLogger(__name__)


def read_raw_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files under a folder with a fixed schema. Use ``stream_inbox`` for schema evolution."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def stream_exports(
    warehouse: Warehouse,
    folder: str,
    object_name: str,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Append each export file that arrives in ``<folder>/<object>/`` to the raw table, exactly once.

    The stream carries only file paths. Files are read as in a batch load: each is parsed using its
    own header, and large files are split across tasks. Malformed lines are quarantined; only a
    completely unreadable file fails the stream.
    """
    exports = ExportFolder(warehouse.spark, folder)

    def ingest_batch(batch_df: DataFrame, run: Run) -> None:
        if paths := [row.path for row in batch_df.collect()]:
            land_files(warehouse, exports, object_name, paths, run)

    return _start_stream(
        warehouse,
        f"landing/{object_name}",
        exports.arrivals(object_name, files_per_batch),
        ingest_batch,
        every,
    )


def stream_refinement(
    warehouse: Warehouse,
    plan: ObjectPlan,
    stream_df: DataFrame,
    tables: Tables | None = None,
    every: str | None = None,
    rewrite_every: int | None = None,
) -> StreamingQuery:
    """Upsert incoming rows into staging, then validate and clean those that are the latest for their key.

    Foreign keys are looked up in ``tables``, or by default in a per-batch snapshot of the warehouse's
    raw tables. The clean table is not updated while the quality gate fails. Its cursor tracks staging
    runs rather than row versions, so it picks up held and late rows afterwards. A stream with no
    maintenance window can compact its own tables after every ``rewrite_every`` batches with changes.
    """

    def process_batch(batch_df: DataFrame, run: Run) -> None:
        parent_tables = LandedTables(warehouse) if tables is None else tables
        _refine_batch(
            warehouse,
            plan,
            lambda staging: staging.absorb(batch_df, run),
            parent_tables,
            run,
            rewrite_every,
        )

    return _start_stream(
        warehouse, f"refinement/{plan.name}", stream_df, process_batch, every
    )


def stream_inbox(
    warehouse: Warehouse,
    plan: ObjectPlan,
    folder: str,
    tables: Tables | None = None,
    every: str | None = None,
    rewrite_every: int | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Like ``stream_refinement``, but reads Parquet files whose schema may evolve while the stream runs.

    A new column is added to staging with the first file that contains it, which activates the rules that
    depend on it. Missing columns are read as null. A column type change fails the stream before
    anything is committed.
    """

    def process_batch(batch_df: DataFrame, run: Run) -> None:
        if paths := [row.path for row in batch_df.collect()]:
            df = read_parquet_files(warehouse.spark, paths)
            parent_tables = LandedTables(warehouse) if tables is None else tables
            _refine_batch(
                warehouse,
                plan,
                lambda staging: staging.absorb(df, run),
                parent_tables,
                run,
                rewrite_every,
            )

    paths_df = stream_file_paths(
        warehouse.spark, folder, files_per_batch or FILES_PER_BATCH
    )
    return _start_stream(
        warehouse, f"refinement/{plan.name}", paths_df, process_batch, every
    )


def stream_from_raw(
    warehouse: Warehouse,
    plan: ObjectPlan,
    every: str | None = None,
    rewrite_every: int | None = None,
    steps_per_batch: int | None = None,
) -> StreamingQuery:
    """Like ``stream_refinement``, but reads the object's raw table, regardless of which job writes to it.

    The stream's offsets are the table's committed steps, so partial loads are never read. The offset
    is committed atomically with the staged rows, so a restart loses no data and the stream can
    alternate with the nightly refresh. New columns and full reloads are picked up while it runs, and
    it can be started before any data has been ingested.
    """
    raw_table = warehouse.raw(plan.name)

    def process_batch(batch_df: DataFrame, run: Run) -> None:
        steps = [row.step for row in batch_df.collect()]
        offset = Staging(warehouse, plan.name).state.raw_mark
        if offset and offset["origin"] == raw_table.pointer.origin:
            steps.append(offset["reach"])
        if end_step := max(steps, default=0):
            tables = LandedTables(warehouse, {plan.name: end_step})
            update_staging = partial(
                Staging.follow, tables=tables, run=run, by_arrival=True
            )
            _refine_batch(warehouse, plan, update_staging, tables, run, rewrite_every)

    return _start_stream(
        warehouse,
        f"from_raw/{plan.name}",
        raw_table.steps(steps_per_batch),
        process_batch,
        every,
    )


def _refine_batch(
    warehouse: Warehouse,
    plan: ObjectPlan,
    update_staging: Callable[[Staging], StagingState],
    parent_tables: Tables,
    run: Run,
    rewrite_every: int | None,
) -> None:
    plan, staging = replace(plan, by_arrival=True), Staging(
        warehouse, plan.name, plan.spec
    )
    pointer = warehouse.table(f"staging/{plan.name}").pointer
    if rewrite_every and pointer.step - pointer.first_step >= rewrite_every:
        compact_tables(
            warehouse,
            run,
            plan.name,
            "staging",
            "exceptions",
            "clean",
            "alerts",
            "held",
        )
    try:
        with warehouse.logged(run, plan.name, "Stream") as counts:
            counts.rows_extracted = update_staging(staging).changed_keys
            quality_gate = plan.check(warehouse, staging, parent_tables, run)
            if plan.clean:
                counts.rows_loaded = plan.clean_behind(
                    quality_gate, warehouse, staging, run
                ).rows_merged
    except QualityGateError as error:
        log.warning("holding changes back: %s", error)


def _start_stream(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, Run], None],
    every: str | None,
) -> StreamingQuery:
    progress = warehouse.document(f"streams/{name}")

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_batch = progress.load()
        if last_batch.get("batch_id") != batch_id:
            last_batch = {"batch_id": batch_id, "run_id": warehouse.new_run().id}
            progress.save(last_batch)
        process_batch(batch_df, warehouse.run(last_batch["run_id"]))

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", f"{warehouse.root}/checkpoints/{name}")
        .trigger(**trigger)
        .start()
    )
