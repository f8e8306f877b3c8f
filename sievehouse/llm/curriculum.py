"""Mix data sources using weights that vary over the course of training.

A source's cumulative demand for words is its weight integrated over training time. Its shuffled documents
are concatenated, repeating each epoch, and each is scheduled when the demand reaches its midpoint.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    asc_nulls_first,
    broadcast,
    coalesce,
    col,
    explode,
    first,
    floor,
    greatest,
    lit,
    octet_length,
    pmod,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from sievehouse.frames import collect_config_rows, create_local_df
from sievehouse.functions.sql import quoted
from sievehouse.llm.batches import annotate, coalesce_small_partitions
from sievehouse.llm.columns import let, unique_column_names
from sievehouse.llm.ordering import (
    BucketedOrder,
    bucket_count,
    random_order_within_source,
)
from sievehouse.llm.words import count_words
from sievehouse.scratch import broadcast_if_small, coalesce_for_write, written

Source = str | None

# Approximate amount of text that each task sorts when building the mix.
STRETCH_BYTES = 64 * 1024 * 1024

_CURVE = "struct<rates: array<double>, totals: array<double>>"


@dataclass(frozen=True)
class Curriculum:
    """Piecewise-linear weight schedule per source, defined at ``times`` that increase from 0 to 1."""

    weights: Mapping[Source, Sequence[float]]
    times: Sequence[float] = (0.0, 1.0)

    def __post_init__(self) -> None:
        if (
            self.times[0] != 0
            or self.times[-1] != 1
            or np.any(np.diff(self.times) <= 0)
        ):
            raise ValueError("times must rise from 0 to 1")
        if any(
            len(schedule) != len(self.times) or min(schedule) < 0
            for schedule in self.weights.values()
        ):
            raise ValueError(
                "every source needs a weight of at least zero for each time"
            )

    @classmethod
    def sharpening(
        cls, weights: Mapping[Source, float], tilt: float = 0.4
    ) -> Curriculum:
        """Build a curriculum that starts closer to uniform, ends more skewed and averages to ``weights``.

        Each weight shifts by ``tilt`` times its distance from the mean, clamped so it never goes negative.
        """
        mean = sum(weights.values()) / max(1, len(weights))
        deltas = {
            source: min(w, max(-w, tilt * (w - mean))) for source, w in weights.items()
        }
        return cls(
            {
                source: (w - deltas[source], w + deltas[source])
                for source, w in weights.items()
            }
        )

    def integral(self, rates: Sequence[float]) -> np.ndarray:
        """Return the cumulative integral of a schedule at each of ``times``."""
        rates = np.asarray(rates, float)
        return np.cumsum([0, *(np.diff(self.times) * (rates[1:] + rates[:-1]) / 2)])


def collect_source_names(docs: DataFrame) -> list[Source]:
    """Return the distinct sources sorted by code point, null last. Raises if they exceed the config row limit."""
    names = [
        row.source for row in collect_config_rows(docs.select("source").distinct())
    ]
    return sorted(names, key=lambda name: (name is None, name))


def allocate_capped_budget(
    weights: Mapping[Source, float], caps: Mapping[Source, float], budget: float
) -> dict[Source, float]:
    """Allocate a budget in proportion to positive weights, redistributing any excess over a cap to the other sources."""
    sorted_sources = sorted(weights, key=lambda source: caps[source] / weights[source])
    remaining_weights = np.cumsum(
        [weights[source] for source in reversed(sorted_sources)]
    )[::-1]
    allocations = {}
    for source, remaining_weight in zip(sorted_sources, remaining_weights):
        allocations[source] = float(
            min(caps[source], budget * weights[source] / remaining_weight)
        )
        budget -= allocations[source]
    return allocations


def plan_mix(
    docs: DataFrame,
    curriculum: Curriculum,
    budget: float | None = None,
    max_epochs: int = 3,
    seed: int = 0,
    keep_text: bool = True,
) -> DataFrame:
    """Add ``size`` in words, the source's ``source_size`` and ``target``, and ``positions``.

    ``positions`` has one entry for each time the document is sampled: the total word demand at that
    point in training. ``budget`` is the total number of words to sample and defaults to the corpus
    size. No source contributes more than ``max_epochs`` times its size. Documents are never split,
    so a source misses its target by at most half a document.

    A null source is treated like any other. A source with no words, or no weight in the curriculum,
    has target 0 and is not sampled. Duplicate rows count as separate documents. The result depends
    on the rows and the seed, not on their partitioning or order.

    If ``keep_text`` is false, the text is read once, never shuffled, and dropped from the result.
    """
    tiebreak_col, offset_col, total_col, source_col, plan_col = unique_column_names(
        docs, "tie", "before", "total", "name", "plan"
    )
    input_df = docs if keep_text else coalesce_small_partitions(docs)
    sized_df = annotate(
        input_df, "size bigint", lambda texts: {"size": count_words(texts)}
    )
    sized_df = sized_df.withColumn(tiebreak_col, xxhash64("text"))
    if not keep_text:
        sized_df = written(sized_df.drop("text")).rows
    order = random_order_within_source(
        seed, bucket_count(docs.count()), ties=[col(tiebreak_col)]
    )
    offsets = order.offsets(sized_df, col("size"))

    source_sizes = dict(
        collect_config_rows(offsets.select("cell.group", "total").distinct())
    )
    mean_weights = {
        source: curriculum.integral(schedule)[-1]
        for source, schedule in curriculum.weights.items()
    }
    mean_weights = {
        source: weight
        for source, weight in mean_weights.items()
        if weight and source in source_sizes
    }
    caps = {source: max_epochs * size for source, size in source_sizes.items()}
    targets = allocate_capped_budget(
        mean_weights, caps, sum(source_sizes.values()) if budget is None else budget
    )
    rates = {
        s: np.multiply(curriculum.weights[s], target / mean_weights[s])
        for s, target in targets.items()
    }

    def build_curve(schedule: np.ndarray) -> dict:
        return {
            "rates": schedule.tolist(),
            "totals": curriculum.integral(schedule).tolist(),
        }

    overall = build_curve(sum(rates.values(), np.zeros(len(curriculum.times))))
    plans_df = create_local_df(
        docs.sparkSession,
        (
            {
                source_col: s,
                plan_col: {
                    "target": targets[s],
                    "own": build_curve(rates[s]),
                    "overall": overall,
                },
            }
            for s in targets
        ),
        f"{source_col} string, {plan_col} struct<target: double, own: {_CURVE}, overall: {_CURVE}>",
    )
    target = coalesce(col(plan_col).target, lit(0.0))
    midpoint = col(offset_col) + col("size") / 2
    epoch_midpoints = array(
        *(epoch * col(total_col) + midpoint for epoch in range(max_epochs))
    )
    positions = transform(
        F.filter(epoch_midpoints, lambda word: word < target),
        lambda word: _position(
            word, col(plan_col).own, col(plan_col).overall, curriculum.times
        ),
    )
    return (
        order.accumulate(sized_df, col("size"), offsets, offset_col, total_col)
        .join(broadcast(plans_df), col("source").eqNullSafe(col(source_col)), "left")
        .withColumns(
            {"source_size": col(total_col), "target": target, "positions": positions}
        )
        .drop(tiebreak_col, offset_col, total_col, source_col, plan_col)
    )


def to_training_order(plan_df: DataFrame) -> DataFrame:
    """Explode a plan into one row per document occurrence, globally sorted by ``position``."""
    exploded_df = plan_df.withColumn("position", explode("positions")).drop("positions")
    return exploded_df.orderBy("position", "source", "doc_id")


def mix(
    docs: DataFrame,
    curriculum: Curriculum,
    budget: float | None = None,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return the rows of ``docs`` unchanged, repeated as often as ``plan_mix`` samples them and sorted by position.

    Words are counted once, and the plan is built without the text. Training is then split into intervals
    (the ``stretch`` column). Each covers a contiguous range of every source's shuffled order, so the range
    bounds determine a document's partitions, and one shuffle co-locates texts and positions. The text is
    shuffled a second time only if there are too many ranges to broadcast. Edge cases follow ``plan_mix``.
    """
    columns = [col(quoted(name)) for name in docs.columns]
    row_hash = xxhash64(
        *(
            expr
            for column in columns
            for expr in (column.isNull(), column.cast("string"))
        )
    )
    packed_df = docs.select(
        "doc_id",
        "source",
        "text",
        row_hash.alias("content"),
        struct("*").alias("document"),
    )
    sized_df = packed_df.drop("document").withColumn("bytes", octet_length("text"))
    plan_df = plan_mix(sized_df, curriculum, budget, max_epochs, seed, keep_text=False)
    doc_count = docs.count()
    occurrences = plan_df.select(
        "doc_id", "source", "content", "bytes", explode("positions").alias("position")
    )
    occurrences = written(
        coalesce_for_write(occurrences, doc_count),
        last="max(position)",
        bytes="sum(bytes)",
    )

    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    num_intervals = max(
        2 * parallelism, math.ceil((occurrences.measures["bytes"] or 0) / STRETCH_BYTES)
    )
    interval_id = floor(
        col("position") * num_intervals / ((occurrences.measures["last"] or 0) + 1)
    )
    schedule_df = occurrences.rows.withColumn("stretch", interval_id.cast("int")).drop(
        "bytes"
    )
    payload_df = _explode_by_interval(
        packed_df.drop("text"),
        schedule_df,
        random_order_within_source(seed, bucket_count(doc_count)),
    )

    doc_window = Window.partitionBy("stretch", "doc_id", "content").orderBy(
        asc_nulls_first("position")
    )
    document = first("document").over(
        doc_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        payload_df.unionByName(schedule_df, allowMissingColumns=True)
        .repartitionById(num_intervals, "stretch")
        .withColumn("document", document)
        .filter("position IS NOT NULL")
        .sortWithinPartitions("position", "source", "doc_id", "content")
        .select("document.*")
    )


def _explode_by_interval(
    docs: DataFrame, schedule_df: DataFrame, order: BucketedOrder
) -> DataFrame:
    """Return one row per document and interval (``stretch``) in which it is scheduled, with rare false positives."""
    bucket_key = xxhash64(order.group, order.bucket)
    sort_key = order.within[0]
    ranges = schedule_df.groupBy(bucket_key.alias("cell"), "stretch").agg(
        F.min(sort_key).alias("first"), F.max(sort_key).alias("last")
    )
    ranges = written(coalesce_for_write(ranges, order.buckets))
    join_condition = (bucket_key == col("cell")) & sort_key.between(
        col("first"), col("last")
    )
    return docs.join(
        broadcast_if_small(ranges.rows, ranges.count), join_condition
    ).drop("cell", "first", "last")


def rank_by_first_position(plan_df: DataFrame) -> DataFrame:
    """Sort a plan without text by ``first_position`` and add a zero-based ``training_rank``.

    Documents that are never sampled sort last, with null in both columns.
    """
    (total_col,), position = unique_column_names(plan_df, "total"), col(
        "first_position"
    )
    materialized = written(
        plan_df.withColumn("first_position", array_min("positions")),
        last="max(first_position)",
    )
    num_buckets = bucket_count(materialized.count)
    is_sampled = position.isNotNull().cast("int")
    interval_id = floor(
        position * num_buckets / ((materialized.measures["last"] or 0) + 1)
    )
    sort_keys = [position.asc_nulls_last(), col("source"), col("doc_id")]
    order = BucketedOrder(
        lit(0),
        coalesce(interval_id, pmod(xxhash64("doc_id"), lit(num_buckets))),
        num_buckets,
        sort_keys,
    )
    ranked_df = order.accumulate(
        materialized.rows,
        is_sampled,
        order.offsets(materialized.rows, is_sampled),
        "training_rank",
        total_col,
    )
    ranked_df = ranked_df.withColumn(
        "training_rank", when(position.isNotNull(), col("training_rank"))
    )
    return coalesce_for_write(
        ranked_df.drop(total_col).orderBy(*sort_keys), materialized.count
    )


def _position(
    word: Column, own: Column, overall: Column, times: Sequence[float]
) -> Column:
    """Return the overall demand at the time when a source's own demand reaches the offset ``word``.

    Within a phase (the span between two consecutive ``times``), both demands are quadratic in time.
    """
    durations = lit(np.diff(times).astype(float).tolist())

    def position_in_phase(phase: Column) -> Column:
        def slope(curve: Column) -> Column:
            return (curve.rates[phase + 1] - curve.rates[phase]) / durations[phase]

        start_rate = own.rates[phase]
        remaining_words = word - own.totals[phase]
        end_rate = sqrt(
            greatest(
                start_rate * start_rate + 2 * slope(own) * remaining_words, lit(0.0)
            )
        )
        elapsed = coalesce(
            try_divide(2 * remaining_words, start_rate + end_rate), lit(0.0)
        )
        return overall.totals[phase] + elapsed * (
            overall.rates[phase] + elapsed * slope(overall) / 2
        )

    return let(
        F.size(
            F.filter(
                F.slice(own.totals, 2, len(times) - 2), lambda total: total <= word
            )
        ),
        position_in_phase,
    )
