from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from sievehouse.llm import queries
from tests.llm.corpora import make_documents, write_tables
from tests.support import rows_of

QUERIES = (
    queries.secret_scan,
    queries.interleaved_shards,
    queries.simhash_groups,
    queries.document_languages,
    queries.language_model_scores,
    queries.token_files,
    queries.curriculum_mix,
    queries.quality_verdicts,
    queries.benchmark_overlap,
    queries.toxicity_scores,
)


def test_queries_return_one_row_per_document_for_null_inputs(spark, tmp_path):
    labels = [
        {"doc_id": 0, "quality": 1, "toxic": 0},
        {"doc_id": 1, "quality": 0, "toxic": 1},
        {"doc_id": 2},
    ]
    folder = write_tables(
        spark,
        tmp_path,
        make_documents([None] * 6, lang=None, source=None),
        labels,
        [{}],
    )
    with ThreadPoolExecutor(4) as pool:
        results = list(pool.map(lambda query: rows_of(query(spark, folder)), QUERIES))
    assert [[row[0] for row in rows] for rows in results] == [list(range(6))] * len(
        QUERIES
    )
