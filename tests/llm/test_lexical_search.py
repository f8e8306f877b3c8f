from __future__ import annotations

import math
import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from sievehouse.frames import create_local_df
from sievehouse.llm import lexical_search, queries
from sievehouse.llm.lexical_search import Bm25, TermAutomaton, search
from sievehouse.llm.queries_sql import BENCHMARK_SEARCH
from tests.llm.corpora import (
    ascii_lower,
    frame,
    make_documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_matches_sql, data_dir, rows_of

TERM_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def extract_terms(text: str | None) -> list[str]:
    return TERM_PATTERN.findall(ascii_lower(text))


def reference_search(
    rows: list[dict], items: list[tuple], top_k: int, k1: int = 8, b: int = 90
) -> Counter:
    docs = [
        (row["doc_id"], Counter(terms))
        for row in rows
        if (terms := extract_terms(row["text"]))
    ]
    total_terms = sum(term_freqs.total() for _, term_freqs in docs)
    doc_freqs = Counter(term for _, term_freqs in docs for term in term_freqs)
    results = Counter()
    for item_id, text in items:
        candidates = []
        for doc_id, term_freqs in docs:
            length_norm = 100 - b + b * term_freqs.total() * len(docs) // total_terms
            score = sum(
                math.floor(
                    1000 * math.log((2 * len(docs) + 2) / (2 * doc_freqs[term] + 1))
                )
                * (
                    10**9
                    * term_freqs[term]
                    // (1000 * term_freqs[term] + k1 * length_norm)
                )
                for term in set(extract_terms(text)) & term_freqs.keys()
            )
            candidates += [(-score, doc_id is None, doc_id or 0, doc_id)] * (score > 0)
        top_hits = sorted(candidates, key=lambda hit: hit[:3])[:top_k]
        results.update(
            (item_id, rank, hit[3], -hit[0]) for rank, hit in enumerate(top_hits, 1)
        )
    return results


def make_items_df(spark, items: list[tuple], id_type: str = "bigint"):
    rows = (
        {"item_id": item_id, "text": text, "score": 1, "doc_id": 2}
        for item_id, text in items
    )
    return create_local_df(
        spark, rows, f"item_id {id_type}, text string, score int, doc_id int"
    )


texts = st.lists(st.text("aAb é,\n_1", max_size=12), min_size=1, max_size=6)


@given(texts, texts)
def test_automaton_counts_whole_terms_only(query_texts, doc_texts):
    automaton = TermAutomaton(
        pa.table({"item_id": range(len(query_texts)), "text": query_texts})
    )
    query_terms = list(
        dict.fromkeys(term for text in query_texts for term in extract_terms(text))
    )
    lengths, hits = automaton.scan(pa.array(doc_texts))
    assert lengths.tolist() == [len(extract_terms(text)) for text in doc_texts]
    expected = Counter(
        (doc_index, term)
        for doc_index, text in enumerate(doc_texts)
        for term in extract_terms(text)
        if term in query_terms
    )
    assert {
        (doc_index, query_terms[term_id]): count for doc_index, term_id, count in hits.T
    } == expected


ROWS = [
    *make_documents(generate_text(seed, 5 + seed % 90) for seed in range(150)),
    *make_edge_case_rows(long_words=20_000),
]
ITEMS = [
    *((n, generate_text(500 + n, 3 + n)) for n in range(12)),
    (20, None),
    (21, " ,. "),
    (22, "unheardof"),
    (23, "TWO two two, É\xa0😀"),
    (24, "y" * 200_000),
    (25, "y" * 199_999 + " " + "y" * 256),
    (26, generate_text(2, 40)),
    (26, generate_text(2, 40)),
    (26, "x"),
    (None, generate_text(5, 40)),
]


def test_ranking_matches_reference_for_edge_case_documents_and_queries(spark):
    result_df = search(frame(spark, ROWS).repartition(5), make_items_df(spark, ITEMS))
    assert result_df.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert Counter(rows_of(result_df)) == reference_search(ROWS, ITEMS, 10)


def test_batched_queries_with_custom_parameters_match_reference(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "QUERY_PART_BYTES", 300)
    items = [(f"q{item_id}", text) for item_id, text in ITEMS[:12]]
    result_df = search(
        frame(spark, ROWS[:150]), make_items_df(spark, items, "string"), 3, Bm25(12, 75)
    )
    assert Counter(rows_of(result_df)) == reference_search(ROWS[:150], items, 3, 12, 75)


def test_many_tied_scores_are_ranked_by_doc_id(spark):
    docs_df = spark.range(60_000, numPartitions=2).selectExpr(
        "59999 - id AS doc_id", "IF(id % 2 = 0, 'a b', 'c') AS text"
    )
    result_df = search(docs_df, make_items_df(spark, [(1, "a"), (2, "c")]), top=3)
    assert rows_of(result_df, "item_id", "rank", "doc_id") == [
        (1, 1, 1),
        (1, 2, 3),
        (1, 3, 5),
        (2, 1, 0),
        (2, 2, 2),
        (2, 3, 4),
    ]


@pytest.mark.parametrize(
    "rows, items",
    [([], ITEMS[:2]), (ROWS[:5], []), (make_documents([None, ""]), [(1, None)])],
)
def test_empty_input_returns_no_rows(spark, rows, items):
    assert search(frame(spark, rows), make_items_df(spark, items)).count() == 0


def test_query_matches_reference_sql(spark):
    input_dir = data_dir("sf0.01")
    assert (
        assert_matches_sql(
            queries.benchmark_search(spark, input_dir), BENCHMARK_SEARCH, input_dir
        )
        > 0
    )
