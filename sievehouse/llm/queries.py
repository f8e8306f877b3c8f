"""Predefined corpus jobs over a directory of ``documents``, ``labels`` and ``benchmark`` tables.

Each applies one operator to the whole corpus, and all but the search return one row per document. Jobs that
train a model hold out a fixed fraction of the documents, so that its accuracy can be evaluated.
"""

from __future__ import annotations

import os
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from sievehouse.llm.batches import coalesce_small_partitions
from sievehouse.llm.columns import assign_fold, sanitized_text
from sievehouse.llm.curriculum import (
    Curriculum,
    rank_by_first_position,
    mix,
    plan_mix,
    collect_source_names,
)
from sievehouse.llm.decontamination import (
    find_overlaps,
    resolve_matched_items,
    passage_set,
)
from sievehouse.llm.language_id import identify_languages, train_language_models
from sievehouse.llm.lexical_search import Bm25, search
from sievehouse.llm.lm_scoring import train_and_score
from sievehouse.llm.quality import score_quality, train_quality_model
from sievehouse.llm.secret_scan import (
    RANDOM_KIND,
    bootstrap_samples,
    find_secrets,
    train_secret_model,
)
from sievehouse.llm.sharding import assign_shards
from sievehouse.llm.simhash import find_near_duplicate_groups
from sievehouse.llm.substring_dedup import remove_repeats
from sievehouse.llm.token_store import TokenStore
from sievehouse.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from sievehouse.operators.joins import join_lookup
from sievehouse.scratch import coalesce_for_write, written
from sievehouse.session import new_scratch_path

NUM_SHARDS = 8
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
BENCHMARK_WINDOW = 10
SOURCE_WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
TOXICITY_THRESHOLD = 0.5
TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 0
SEARCH_TOP_K = 10
RANKING = Bm25(k1_tenths=8, b_percent=90)
REPEAT_WINDOW = 35


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans, with counts and a digest of the full matches of known patterns."""
    docs = table(spark, data_dir, "documents")
    secrets_df = find_secrets(
        docs, train_secret_model(bootstrap_samples(docs)), whole_matches=True
    )

    def count_secrets(kind: str) -> Column:
        return (
            size(F.filter("secrets", lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return secrets_df.select(
        "doc_id",
        *map(count_secrets, ("assign", "access", "hex")),
        sha2(
            format_spans(F.filter("secrets", lambda span: span.kind != RANDOM_KIND)),
            256,
        ).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def interleaved_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight shards with equal row counts and the same mix of sources."""
    docs = table(spark, data_dir, "documents")
    text_bytes = sanitized_text().cast("binary")
    docs = docs.withColumns(
        {"size": length(text_bytes).cast("bigint") + 1, "text_crc32": crc32(text_bytes)}
    )
    return coalesce_for_write(assign_shards(docs, NUM_SHARDS), docs.count()).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "source",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the minimum id among its near duplicates."""
    groups_df = find_near_duplicate_groups(
        table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with models trained on the ``lang`` of 75% of the documents."""
    docs = table(spark, data_dir, "documents").withColumn(
        "held_out", _is_held_out(4, 2)
    )
    models = train_language_models(docs.filter("NOT held_out"))
    predictions_df = identify_languages(
        docs.select("doc_id", "held_out", "text"), models, keep_text=False
    )
    return predictions_df.selectExpr(
        "doc_id",
        "held_out",
        "lang_pred",
        "lang_score AS score",
        "lang_bits AS code_bits",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under models trained on 90% of the corpus."""
    docs = table(spark, data_dir, "documents")
    held_out = _is_held_out(10, 0)
    model, scores_df = train_and_score(docs, ~held_out)
    return scores_df.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("bigint").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a new token store and return each document's offset, length and checksum as read back from it."""
    return write_and_digest_tokens(table(spark, data_dir, "documents"))


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the training mix takes from each document, ranked by first occurrence."""
    docs = table(spark, data_dir, "documents").select("doc_id", "source", "text")
    ranked_df = rank_by_first_position(
        coalesce_for_write(planned_mix(docs, keep_text=False), docs.count())
    )
    return ranked_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * size(positions) AS taken",
        "first_position",
        "training_rank",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes both the rules and the classifier."""
    docs = table(spark, data_dir, "documents")
    held_out = _is_held_out(5, 0)
    model = train_quality_model(
        docs, table(spark, data_dir, "labels").filter(~held_out)
    )
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return score_quality(docs, model).select(
        "doc_id",
        *metric_cols,
        "base_failed",
        "kept",
        col("quality").alias("probability"),
        held_out.alias("held_out"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark contamination: overlapping word count, matched items and longest match."""
    docs, benchmark = (
        table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    texts_df = coalesce_small_partitions(docs.select("doc_id", "text"))
    overlaps = written(
        find_overlaps(texts_df, benchmark, BENCHMARK_WINDOW).drop("text")
    )
    items_df = resolve_matched_items(
        overlaps.rows, benchmark, BENCHMARK_WINDOW
    ).selectExpr(
        "passage_set",
        "size(item_ids) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS digest",
    )
    return coalesce_for_write(
        join_lookup(
            overlaps.rows.select("*", passage_set()), items_df, ["passage_set"]
        ),
        overlaps.count,
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        expr("coalesce(n_items, 0L) AS n_items"),
        expr("coalesce(digest, sha2('', 256)) AS items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        col("longest_match.length").alias("longest_words"),
        col("longest_match.start").alias("longest_start"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability from a model trained on 80% of the labels."""
    docs = table(spark, data_dir, "documents")
    return score_toxicity(docs, fit_toxicity_model(docs, data_dir)).select(
        "doc_id",
        _is_held_out(5, 0).alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "abuse",
    )


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents for each benchmark item, to detect leaks that are not verbatim."""
    docs, benchmark = (
        table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return search(docs, benchmark, SEARCH_TOP_K, RANKING)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words in duplicated passages and a digest of the remaining text."""
    return remove_repeats(table(spark, data_dir, "documents"), REPEAT_WINDOW).select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def fit_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents that are not held out."""
    return train_toxicity_model(
        docs, table(docs.sparkSession, data_dir, "labels").filter(~_is_held_out(5, 0))
    )


def planned_mix(docs: DataFrame, keep_text: bool = True) -> DataFrame:
    """Plan a corpus-sized mix whose sources, sorted by name, have average weights 5, 2, 1, 5, and so on."""
    return plan_mix(
        docs, _build_curriculum(docs), max_epochs=MAX_EPOCHS, keep_text=keep_text
    )


def build_training_mix(docs: DataFrame) -> DataFrame:
    """Return the documents of ``planned_mix`` in training order, with one row per occurrence."""
    return mix(docs, _build_curriculum(docs), max_epochs=MAX_EPOCHS)


def write_and_digest_tokens(
    docs: DataFrame,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
    keep_order: bool = False,
) -> DataFrame:
    """Write a token store, by default in the shared scratch directory, then read it back and checksum the tokens."""
    store = TokenStore(
        docs.sparkSession, output_dir or new_scratch_path(docs.sparkSession, "tokens")
    )
    write = store.write_in_order if keep_order else store.write
    write(
        docs,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
        EOS_TOKEN_ID,
    )
    return store.read(packed=True).select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def _build_curriculum(docs: DataFrame) -> Curriculum:
    return Curriculum.sharpening(
        dict(zip(collect_source_names(docs), cycle(SOURCE_WEIGHTS)))
    )


def _is_held_out(num_folds: int, holdout_fold: int) -> Column:
    """Check whether a document is in the holdout fold. A document with a null id is never held out."""
    return assign_fold(num_folds).eqNullSafe(holdout_fold)
