from __future__ import annotations

from bisect import bisect
from collections import Counter
from itertools import cycle

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from sievehouse import scratch
from sievehouse.llm import curriculum as mixing
from sievehouse.llm import queries
from sievehouse.llm.curriculum import (
    Curriculum,
    allocate_capped_budget,
    to_training_order,
    plan_mix,
    collect_source_names,
)
from sievehouse.llm.ordering import MIN_BUCKETS
from tests.llm.corpora import (
    frame,
    make_documents,
    make_edge_case_rows,
    records,
    read_sample_table,
    words_of,
    write_tables,
)
from tests.support import rows_of

TEN_WORDS = "w " * 10


def make_corpus(**doc_counts: int) -> list[dict]:
    return [
        row
        for i, source in enumerate(doc_counts)
        for row in make_documents(
            [TEN_WORDS] * doc_counts[source], 10_000 * i, source=source
        )
    ]


def test_excess_budget_is_redistributed_until_no_cap_is_exceeded():
    allocations = allocate_capped_budget(
        {"a": 5, "b": 2, "c": 1, "d": 2}, {"a": 30, "b": 25, "c": 900, "d": 900}, 100
    )
    assert allocations == pytest.approx({"a": 30, "b": 25, "c": 15, "d": 30})
    assert allocate_capped_budget({"a": 1}, {"a": 7}, 100) == {"a": 7}


def test_training_order_follows_schedules(spark):
    schedules = {
        "early": (1, 0, 0),
        "late": (0, 0, 1),
        "steady": (1, 2, 1),
        "never": (0, 0, 0),
    }
    docs_df = frame(
        spark, make_corpus(early=100, late=400, steady=1500, never=50, unlisted=50)
    )
    plan_df = plan_mix(docs_df, Curriculum(schedules, times=(0, 0.5, 1)), budget=16_000)
    rows = records(to_training_order(plan_df))
    assert Counter(row["source"] for row in rows) == {
        "early": 200,
        "late": 200,
        "steady": 1200,
    }
    assert all(
        abs(row["position"] - 10 * (i + 0.5)) <= 15 for i, row in enumerate(rows)
    )

    quarters = [
        Counter(row["source"] for row in rows[start : start + 400])
        for start in range(0, 1600, 400)
    ]
    assert [quarter["early"] for quarter in quarters] == pytest.approx(
        [150, 50, 0, 0], abs=1
    )
    assert [quarter["late"] for quarter in quarters] == pytest.approx(
        [0, 0, 50, 150], abs=1
    )
    early_ids = [row["doc_id"] for row in rows if row["source"] == "early"]
    assert (
        sorted(early_ids[:100])
        == sorted(early_ids[100:])
        == list(range(100))
        != early_ids[:100]
    )


def test_plan_is_independent_of_row_order_and_partitioning(spark):
    rows = make_corpus(a=20, b=300)
    curriculum = Curriculum.sharpening({"a": 5, "b": 2})
    first, second = (
        rows_of(plan_mix(docs_df, curriculum), "doc_id", "target", "positions")
        for docs_df in (frame(spark, rows), frame(spark, rows[::-1]).repartition(5))
    )
    assert first == second
    assert Counter((target, len(positions)) for _, target, positions in first) == {
        (600, 3): 20,
        (2600, 1): 260,
        (2600, 0): 40,
    }


def test_plan_includes_all_edge_case_rows(spark):
    rows = make_edge_case_rows() + make_documents(["", None], source="Wordless")
    docs_df = frame(spark, rows)
    assert collect_source_names(docs_df) == ["Wordless", "web", None]
    actual = records(queries.planned_mix(docs_df))
    expected_sizes = Counter(
        (row["doc_id"], len(words_of(row["text"]))) for row in rows
    )
    assert Counter((row["doc_id"], row["size"]) for row in actual) == expected_sizes
    total_size = sum(row["size"] for row in actual)
    assert {row["source"]: row["target"] for row in actual} == {
        "Wordless": 0,
        None: 120,
        "web": total_size - 120,
    }
    sample_counts = {row["doc_id"]: len(row["positions"]) for row in actual}
    assert [sample_counts[doc_id] for doc_id in (0, 1, 9101)] == [0, 0, 3]
    assert {row["_cell"] for row in actual} == {"mine"}


def test_accepts_empty_input_and_rejects_invalid_schedules(spark):
    assert records(to_training_order(queries.planned_mix(frame(spark, [])))) == []
    for weights, times in (((1, -1), (0, 1)), ((1,), (0, 1)), ((1, 1), (0, 0.5))):
        with pytest.raises(ValueError):
            Curriculum({"a": weights}, times)


@pytest.mark.parametrize("broadcast_runs", [scratch.BROADCAST_KEYS, 0])
def test_range_partitioned_mix_matches_globally_sorted_plan(
    spark, monkeypatch, configure, broadcast_runs
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(scratch, "BROADCAST_KEYS", broadcast_runs)
    monkeypatch.setattr(mixing, "STRETCH_BYTES", 2000)
    docs_df = frame(
        spark, make_corpus(a=20, b=3000, c=400) + make_edge_case_rows(long_words=50)
    )
    expected = records(
        to_training_order(queries.planned_mix(docs_df)).select(
            "doc_id", "source", "text"
        )
    )
    result_df = queries.build_training_mix(docs_df)
    assert result_df.dtypes == docs_df.dtypes
    assert records(result_df.select("doc_id", "source", "text")) == expected
    assert set(rows_of(result_df)) <= set(rows_of(docs_df))
    assert (
        max(Counter(rows_of(result_df, "spark_partition_id()")).values())
        < len(expected) / 20
    )


def test_mix_uses_one_shuffle_and_preserves_rows_with_same_id_and_text(spark, capsys):
    rows = [(1, "few", "a b", {"n": n}, "mine") for n in (1, 2, 2, None)] + [
        (2, "many", "w " * 900, None, None)
    ]
    schema = "doc_id long, source string, text string, position map<string, int>, content string"
    result_df = queries.build_training_mix(spark.createDataFrame(rows, schema))
    assert Counter(
        rows_of(result_df.filter("doc_id = 1 AND content = 'mine'"), "position.n")
    ) == {1: 3, 2: 6, None: 3}
    result_df.explain()
    physical_plan = capsys.readouterr().out
    assert physical_plan.count("+- Exchange") == 1 and "Python" not in physical_plan
    assert records(queries.build_training_mix(frame(spark, []))) == []


def reference_targets(weights: dict, source_sizes: dict) -> dict:
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        budget_per_weight = (sum(source_sizes.values()) - sum(capped.values())) / sum(
            uncapped.values()
        )
        over_cap = {
            source: 3 * source_sizes[source]
            for source in uncapped
            if uncapped[source] * budget_per_weight > 3 * source_sizes[source]
        }
        if not over_cap:
            return capped | {
                source: weight * budget_per_weight
                for source, weight in uncapped.items()
            }
        capped |= over_cap


def reference_mix(docs: list[dict]) -> list[tuple]:
    """Return ``(doc_id, target, taken, first_position)`` per document, solving for its schedule time by bisection."""
    doc_sizes = {doc["doc_id"]: len(words_of(doc["text"])) for doc in docs}
    source_sizes = Counter()
    for doc in docs:
        source_sizes[doc["source"]] += doc_sizes[doc["doc_id"]]
    weights = dict(zip(sorted(source_sizes), cycle([5, 2, 1])))
    targets = reference_targets(weights, source_sizes)
    schedules = Curriculum.sharpening(weights).weights

    def cumulative_demand(source: str, time: float) -> float:
        start_weight, end_weight = schedules[source]
        return (
            targets[source]
            * time
            * (2 * start_weight + (end_weight - start_weight) * time)
            / (start_weight + end_weight)
        )

    def shuffle_key(doc: dict) -> tuple:
        id_hash = xxh64_intdigest(
            doc["doc_id"].to_bytes(8, "little", signed=True),
            xxh64_intdigest(bytes(4), 42),
        )
        return id_hash % MIN_BUCKETS, id_hash ^ 2**63

    rows, source_offsets = [], Counter()
    for doc_id, source in (
        (doc["doc_id"], doc["source"]) for doc in sorted(docs, key=shuffle_key)
    ):
        midpoint = source_offsets[source] + doc_sizes[doc_id] / 2
        num_epochs = sum(
            epoch * source_sizes[source] + midpoint < targets[source]
            for epoch in range(3)
        )
        schedule_time = (
            bisect(
                range(2**40),
                midpoint,
                key=lambda step: cumulative_demand(source, step / 2**40),
            )
            / 2**40
        )
        position = (
            sum(cumulative_demand(name, schedule_time) for name in source_sizes)
            if num_epochs
            else None
        )
        rows.append((doc_id, targets[source], num_epochs * doc_sizes[doc_id], position))
        source_offsets[source] += doc_sizes[doc_id]
    return sorted(rows)


def test_query_matches_reference_mix_in_training_order(spark, tmp_path):
    docs = read_sample_table("documents") + make_documents(
        ["few words"], first=-1, source="a source that is capped"
    )
    rows = records(
        queries.curriculum_mix(spark, write_tables(spark, tmp_path, docs, [], []))
    )
    actual = sorted(
        (row["doc_id"], row["target"], row["taken"], row["first_position"])
        for row in rows
    )
    assert actual[0][1:3] == (6, 6)
    np.testing.assert_allclose(
        np.array(actual, float),
        np.array(reference_mix(docs), float),
        rtol=1e-7,
        atol=1e-4,
    )
    positions = sorted(position for *_, position in actual if position is not None)
    unsampled = [(None, None)] * (len(rows) - len(positions))
    assert [(row["training_rank"], row["first_position"]) for row in rows] == [
        *enumerate(positions),
        *unsampled,
    ]
