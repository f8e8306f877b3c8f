"""Check that retrying partially completed tasks does not change results. All failures are simulated."""

from __future__ import annotations

from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context

from pyspark import TaskContext
from pyspark.sql import DataFrame

from sievehouse.llm import queries
from sievehouse.llm.lm_scoring import score_texts, train_language_model
from sievehouse.llm.sharding import assign_shards
from sievehouse.llm.simhash import drop_near_duplicates
from sievehouse.session import build_session, run_in_parallel
from tests.llm.corpora import (
    make_documents,
    make_edge_case_rows,
    generate_text,
    write_tables,
)
from tests.support import TEST_SETTINGS, rows_of

# Retry-sensitive operators: they assign row numbers, collect counts during a write, or write files directly.
OPERATORS = (
    drop_near_duplicates,
    queries.planned_mix,
    lambda docs: assign_shards(docs, 3),
    lambda docs: score_texts(docs, train_language_model(docs)).selectExpr(
        "doc_id", "n_known", "round(score, 2)"
    ),
    lambda docs: queries.write_and_digest_tokens(docs, keep_order=True),
)


def inject_task_failures(docs: DataFrame, num_failures: int) -> DataFrame:
    """Return ``docs`` unchanged, failing each task's first ``num_failures`` attempts after they emit their rows."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() < num_failures:
            raise OSError("the executor is gone")

    return docs.mapInArrow(yield_then_fail, docs.schema)


def results_without_and_with_failures(folder: str) -> list[list]:
    settings = TEST_SETTINGS | {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}
    with build_session("local[4,2]", settings) as spark:
        spark.sparkContext.setLogLevel("OFF")
        docs = queries.table(spark, folder, "documents").select(
            "doc_id", "text", "source"
        )
        return [
            run_in_parallel(
                spark,
                lambda operator: rows_of(
                    operator(inject_task_failures(docs, num_failures))
                ),
                OPERATORS,
            )
            for num_failures in (0, 1)
        ]


def test_task_retries_do_not_change_results(spark, tmp_path):
    rows = make_documents(
        generate_text(n % 50, 60) for n in range(80)
    ) + make_edge_case_rows(long_words=500)
    folder = write_tables(spark, tmp_path, rows, [], [])
    # Use a subprocess: the shared test session never retries tasks, and a process can have only one session.
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        baseline, retried = pool.submit(
            results_without_and_with_failures, folder
        ).result()
    assert all(baseline) and retried == baseline
