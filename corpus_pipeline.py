"""Convert raw documents to training tokens: filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. All but the last return rows of ``docs`` unchanged.
Every stage processes text without truncation, ignores extra columns regardless of their names,
and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sievehouse.llm import queries
from sievehouse.llm.decontamination import decontaminate
from sievehouse.llm.simhash import drop_near_duplicates
from sievehouse.llm.toxicity import drop_toxic
from sievehouse.scratch import written


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents in ``sf_dir``.

    Classification depends only on the text, so duplicate rows are all kept or all dropped.
    Null text is treated as empty.
    """
    model = queries.fit_toxicity_model(
        queries.table(spark, sf_dir, "documents"), sf_dir
    )
    return drop_toxic(docs, model, queries.TOXICITY_THRESHOLD)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash cluster.

    Null ids sort last, and duplicate rows are reduced to one. Documents whose text is null or
    contains no words form a single cluster.
    """
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage.

    Matching depends only on the text, so duplicate rows are all kept or all dropped.
    Documents whose text is null or contains no words are kept.
    """
    return decontaminate(
        docs, queries.table(spark, sf_dir, "benchmark"), queries.BENCHMARK_WINDOW
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the training mix in training order, with each document sampled zero to three times.

    A null source is treated as its own source, null text has zero weight, and duplicate rows
    count as separate documents.
    """
    return queries.build_training_mix(docs)


def write_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the mix as token ids in training order and return a digest of the data read back.

    Every row is written, including those with null or duplicate ids. Null or empty text is
    encoded as just the end-of-sequence token.
    """
    return queries.write_and_digest_tokens(docs, keep_order=True)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_text),
    ("mixing", mix_sources),
    ("token_ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage."""
    docs = queries.table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir)).rows
    return docs
