"""Select source rows to ingest, add lineage columns and validate completed loads."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame

from sievehouse.functions.sql import (
    all_of,
    to_columns,
    literal,
    micros,
    named,
    quoted,
    is_not_true,
)
from sievehouse.operators.latest import filter_after_cursor, key_expr, version_expr
from sievehouse.specs import (
    DEFAULT_SPEC,
    EXTRACTED_AT,
    LOAD_RUN,
    SOURCE_OBJECT,
    Run,
    TableSpec,
)

COUNT_TOLERANCE_PERCENT = 5


def with_lineage(rows: DataFrame, object_name: str, run: Run) -> DataFrame:
    """Add lineage columns: load run id, extraction timestamp and source object."""
    lineage = {
        LOAD_RUN: f"CAST({run.id} AS BIGINT)",
        EXTRACTED_AT: literal(run.at),
        SOURCE_OBJECT: literal(object_name),
    }
    return rows.withColumns(to_columns(**lineage))


def filter_as_of(raw: DataFrame, moment: datetime | None) -> DataFrame:
    """Return the rows extracted strictly before ``moment``, or all rows if it is None."""
    return raw.filter(_extracted_before(moment)) if moment else raw


def filter_extracted_since(raw: DataFrame, moment: int) -> DataFrame:
    """Return the rows extracted at or after ``moment`` (epoch microseconds) or with no extraction time."""
    return raw.filter(is_not_true(f"{EXTRACTED_AT} < timestamp_micros({moment})"))


def split_into_deliveries(
    raw: DataFrame, cutoffs: Sequence[datetime]
) -> list[DataFrame]:
    """Split a history by extraction time into one batch per cutoff, plus a final batch for the rest."""
    bounds = ["false", *map(_extracted_before, cutoffs), "true"]
    return [
        raw.filter(all_of(before_end, is_not_true(before_start)))
        for before_start, before_end in pairwise(bounds)
    ]


def _extracted_before(moment: datetime) -> str:
    return f"{EXTRACTED_AT} < {literal(moment)}"


def extract_window(
    source: DataFrame, cursor: int, end_time: datetime, spec: TableSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return the rows changed after the cursor and no later than ``end_time``, including deletes."""
    return filter_after_cursor(source, cursor, spec).filter(
        f"{version_expr(source, spec)} <= {micros(end_time)}"
    )


def find_missing_records(
    source: DataFrame, ingested: DataFrame, spec: TableSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return the records of a source snapshot whose key has never been ingested."""
    ingested_keys = ingested.select(*named(_key=key_expr(ingested, spec))).distinct()
    records = source.withColumns(to_columns(_key=key_expr(source, spec))).filter(
        "_key IS NOT NULL"
    )
    return records.join(ingested_keys, "_key", "left_anti").drop("_key")


def compute_load_counts(
    loaded: DataFrame, expected_rows: int = 0, spec: TableSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return one row of load metrics: actual and expected rows, null and duplicate ids, and ``cursor``.

    Ids are compared in full, and null counts as one id. An ``expected_rows`` of 0 means unknown.
    """
    per_id = loaded.groupBy(*named(whole_id=quoted(spec.id_column))).agg(
        *named(n="count(*)", high=f"max({version_expr(loaded, spec)})")
    )
    rows_loaded = "coalesce(sum(n), 0)"
    expected = f"CAST({expected_rows} AS BIGINT)"
    exceeds_tolerance = f"100 * abs({rows_loaded} - {expected}) > {COUNT_TOLERANCE_PERCENT} * {expected}"
    return per_id.agg(
        *named(
            rows_loaded=rows_loaded,
            expected_rows=expected,
            count_warning=f"{expected} > 0 AND {exceeds_tolerance}",
            null_ids="coalesce(sum(IF(whole_id IS NULL, n, 0)), 0)",
            duplicate_ids="count_if(n > 1)",
            cursor="max(high)",
        )
    )
