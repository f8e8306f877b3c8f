from __future__ import annotations

from pyspark.sql.functions import xxhash64

from sievehouse.llm.columns import sample_ids_by_hash
from sievehouse.llm.training import sample_labelled_docs, select_most_frequent
from tests.llm.corpora import frame, make_labels_df, make_documents, generate_text
from tests.support import rows_of


def test_prefiltering_does_not_change_hash_sample(spark):
    ids_df = spark.range(50_000).toDF("doc_id")
    assert rows_of(sample_ids_by_hash(ids_df, 50_000, 40)) == rows_of(
        ids_df.orderBy(xxhash64("doc_id")).limit(40)
    )


def test_sample_respects_limit_with_duplicate_ids(spark):
    docs_df = frame(
        spark, make_documents((generate_text(seed, 30) for seed in range(40)), doc_id=1)
    )
    assert (
        sample_labelled_docs(
            docs_df,
            make_labels_df(spark, "toxic", [(1, 0), (1, 1), (2, 0)]),
            "toxic",
            7,
        ).count()
        == 7
    )


def test_most_frequent_includes_all_ties_or_none(spark):
    counts_df = spark.sql("VALUES (9), (5), (5), (1) AS t(count)")
    assert [rows_of(select_most_frequent(counts_df, limit)) for limit in (0, 2, 3)] == [
        [],
        [9],
        [5, 5, 9],
    ]
