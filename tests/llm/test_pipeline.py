"""Corpus pipeline tests. The injected toxic texts, duplicates and benchmark passages are synthetic."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from sievehouse.llm import queries
from sievehouse.llm.curriculum import to_training_order
from sievehouse.scratch import written
from tests.llm.corpora import (
    frame,
    make_documents,
    make_edge_case_rows,
    generate_text,
    records,
    write_tables,
)
from tests.support import rows_of

PASSAGE = generate_text(900, 25, "bb")


def test_each_stage_removes_only_the_rows_injected_for_it(spark, tmp_path, monkeypatch):
    rows = make_documents(
        (generate_text(100 + n, 80) for n in range(150)), source="web"
    )
    rows += make_documents(
        (generate_text(300 + n, 80) for n in range(10)), first=150, source="books"
    )
    rows += make_documents(
        (f"numpty {generate_text(400 + n, 80)} you numpty" for n in range(20)),
        first=200,
    )
    rows += make_documents(
        [
            rows[0]["text"],
            rows[1]["text"].upper(),
            generate_text(6, 3000),
            generate_text(6, 3001),
        ],
        first=300,
    )
    rows += make_documents(
        [f"{generate_text(500, 80)} {PASSAGE}"], first=400
    ) + make_edge_case_rows(long_words=500)
    labels = [{"doc_id": n, "toxic": int(n >= 200)} for n in range(215)]
    input_dir = write_tables(
        spark, tmp_path, rows, labels, [{"item_id": 1, "text": PASSAGE}]
    )

    stage_outputs = []
    monkeypatch.setattr(
        corpus_pipeline,
        "written",
        lambda df: stage_outputs.append(written(df)) or stage_outputs[-1],
    )
    corpus_pipeline.run(spark, input_dir)

    assert all(
        output.rows.dtypes == frame(spark, []).dtypes for output in stage_outputs[:-1]
    )
    non_toxic, deduplicated, decontaminated, mixed, tokenized = (
        Counter(rows_of(output.rows, "doc_id")) for output in stage_outputs
    )
    assert Counter(row["doc_id"] for row in rows) - non_toxic == Counter(
        range(200, 220)
    )
    assert non_toxic - deduplicated == Counter([300, 301, 303, 9001, 9002, 9100, None])
    assert deduplicated - decontaminated == Counter([400])
    assert set(mixed) < set(decontaminated) and all(
        mixed[doc_id] == 3 for doc_id in range(150, 160)
    )
    assert tokenized == mixed

    expected_df = to_training_order(queries.planned_mix(stage_outputs[2].rows))
    assert records(stage_outputs[-1].rows.orderBy("start").select("doc_id")) == records(
        expected_df.select("doc_id")
    )


def test_empty_tables_pass_through_every_stage(spark, tmp_path):
    assert (
        rows_of(corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [], [])))
        == []
    )


@pytest.fixture(scope="module")
def odd_folder(spark, tmp_path_factory) -> str:
    rows = make_documents(
        f"{'you numpty ' * (n >= 40)}{generate_text(n, 60)}" for n in range(50)
    ) + make_edge_case_rows(long_words=20_000)
    labels = [{"doc_id": n, "toxic": int(n >= 40)} for n in range(50)]
    return write_tables(
        spark,
        tmp_path_factory.mktemp("odd"),
        rows,
        labels,
        [{"item_id": 1, "text": PASSAGE}],
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_edge_case_rows_in_isolation(spark, odd_folder, name):
    docs_df = queries.table(spark, odd_folder, "documents").filter(
        "doc_id IS NULL OR doc_id >= 9000"
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, odd_folder)
    if name == "token_ids":
        token_counts = rows_of(result_df, "doc_id", "n_tokens")
        assert [doc_id for doc_id, _ in token_counts] == rows_of(docs_df, "doc_id")
        assert [doc_id for doc_id, num_tokens in token_counts if num_tokens == 1] == [
            None,
            9000,
            9001,
        ]
        return
    input_counts = Counter(rows_of(docs_df))
    output_counts = Counter(rows_of(result_df))
    assert result_df.dtypes == docs_df.dtypes
    if name == "near_duplicates":
        assert Counter(
            row[0] for row in (input_counts - output_counts).elements()
        ) == Counter([None, 9001, 9002, 9100])
    elif name == "mixing":
        assert output_counts and all(
            count <= 3 * input_counts[row] for row, count in output_counts.items()
        )
    else:
        assert output_counts == input_counts
