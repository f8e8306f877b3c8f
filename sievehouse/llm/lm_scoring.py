"""Scores texts with a neural language model trained on the corpus itself.

Texts are split on ASCII whitespace, with A-Z lower-cased and one end token appended per text.
Every word has a context and a target embedding (see ``lm_vocabulary``), and a small probability mass is
reserved for unseen words. Probabilities therefore sum to 1 over the full vocabulary, whose counts are
stored as a distributed table.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    log10,
    monotonically_increasing_id,
)

from sievehouse.llm.batches import (
    annotate,
    iter_text_blocks,
    coalesce_small_partitions,
    map_batches,
    iter_row_blocks,
    broadcast_with_code,
)
from sievehouse.llm.columns import sanitized_text
from sievehouse.llm.lm_training import (
    TOKENS_PER_SHARD,
    TrainingShards,
    with_sampling_key,
)
from sievehouse.llm.lm_vocabulary import (
    END,
    SHARED_LEAVES,
    SMOOTHING,
    Vocabulary,
    shared_leaf_index,
)
from sievehouse.llm.log_bilinear import LEAF, LogBilinear
from sievehouse.llm.training import select_most_frequent
from sievehouse.llm.words import (
    LOWERCASE_TABLE,
    build_binary_array,
    split_words,
    sum_segments,
    get_utf8_buffers,
)
from sievehouse.operators.joins import join_lookup
from sievehouse.scratch import coalesce_for_write, written

_COUNTING_BLOCK_BYTES = 8 * 1024 * 1024
_SCORING_BLOCK_BYTES = 256 * 1024

# Longer words are hashed regardless of frequency, which bounds the broadcast size.
_MAX_FREQUENT_WORD_LENGTH = 64

# Rough estimate, used only to choose the number of tasks that aggregate the counts.
_PARTIAL_COUNTS_PER_TEXT = 100


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``counts`` holds every training ``word`` with its ``count``; ``types`` includes the end token."""

    counts: DataFrame
    documents: int
    tokens: int
    types: int
    vocabulary: Vocabulary
    network: LogBilinear


def train_language_model(docs_df: DataFrame, **options: int) -> LanguageModel:
    """Train a model on all texts. See ``train_and_score`` for the options."""
    model, _ = _encode_and_train(docs_df, lit(True), **options)
    return model


def train_and_score(
    docs_df: DataFrame, train_filter: Column, **options: int
) -> tuple[LanguageModel, DataFrame]:
    """Train on the rows matching ``train_filter`` and score all rows as in ``score_texts``, encoding texts only once.

    All training words are counted, and the network is trained on every token for ``epochs`` epochs, in shards
    of ``lesson_tokens`` tokens. The model depends on the rows and the ``seed``, not on the storage layout or the
    cluster. At most ``frequent_words`` words are collected and broadcast; the rest are mapped to embeddings
    by hashing. With no training texts, all words are equally likely.
    """
    model, encoded_df = _encode_and_train(docs_df, train_filter, **options)
    return model, _score_encoded(encoded_df, model)


def score_texts(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` and two log10 probabilities of the text for each input row.

    ``score`` comes from the model, and ``unigram_score`` from the smoothed counts alone. A null or empty
    text consists of just the end token. Only rare words are shuffled, to look up their counts.
    """
    return _score_encoded(
        written(
            _encode_documents(docs_df.select("doc_id", "text"), model.vocabulary)
        ).rows,
        model,
    )


def _encode_and_train(
    docs_df: DataFrame,
    train_filter: Column,
    frequent_words: int = 300_000,
    epochs: int = 1,
    seed: int = 0,
    lesson_tokens: int = TOKENS_PER_SHARD,
) -> tuple[LanguageModel, DataFrame]:
    num_docs = docs_df.filter(train_filter).count()
    partial_counts_df = map_batches(
        docs_df.filter(train_filter).select(sanitized_text()),
        _count_words,
        "word binary, count bigint",
    )
    total_counts_df = partial_counts_df.groupBy("word").agg(
        F.sum("count").alias("count")
    )
    materialized = written(
        coalesce_for_write(total_counts_df, _PARTIAL_COUNTS_PER_TEXT * num_docs),
        words="coalesce(sum(count), 0)",
    )
    counts_df = materialized.rows
    leaf_totals = np.zeros((2, SHARED_LEAVES), np.int64)
    for leaf, *totals in (
        counts_df.groupBy(shared_leaf_index("word"))
        .agg(F.sum("count"), count("*"))
        .collect()
    ):
        leaf_totals[:, leaf] = totals
    frequent_words_df = select_most_frequent(
        counts_df.filter(length("word") <= _MAX_FREQUENT_WORD_LENGTH), frequent_words
    )
    vocabulary = Vocabulary(frequent_words_df.toArrow(), *leaf_totals, ends=num_docs)

    num_tokens = materialized.measures["words"] + num_docs
    num_types = materialized.count + bool(num_docs)
    shards = TrainingShards(
        _encode_documents(with_sampling_key(docs_df, seed, train_filter), vocabulary),
        math.ceil(num_tokens / lesson_tokens),
    )
    network = vocabulary.untrained_network(seed)
    vocabulary_broadcast = broadcast_with_code(docs_df.sparkSession, vocabulary)
    shards.teach(vocabulary_broadcast, network, epochs, seed)
    vocabulary_broadcast.destroy()
    return (
        LanguageModel(counts_df, num_docs, num_tokens, num_types, vocabulary, network),
        shards.rows,
    )


def _encode_documents(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace the text with its token ``codes`` and ``rare`` words. The ``row`` ID is stable only once materialized."""

    def encode(texts: pa.Array) -> dict:
        words = split_words(texts, LOWERCASE_TABLE)
        codes, offsets = vocabulary.codes(words)
        rare_positions = np.flatnonzero(codes[codes != END] >= len(vocabulary.counts))
        rare_words = words.vocabulary.take(words.ids[rare_positions]).cast(pa.binary())
        return {
            "codes": build_binary_array(codes, codes.itemsize * offsets).cast(
                pa.binary()
            ),
            "rare": pa.ListArray.from_arrays(
                np.searchsorted(rare_positions, words.bounds), rare_words
            ),
        }

    encoded_df = annotate(
        coalesce_small_partitions(docs_df), "codes binary, rare array<binary>", encode
    )
    return encoded_df.drop("text").withColumn("row", monotonically_increasing_id())


def _score_encoded(encoded_df: DataFrame, model: LanguageModel) -> DataFrame:
    model_broadcast = broadcast_with_code(
        encoded_df.sparkSession, (model.vocabulary, model.network)
    )
    end_token_count = model.documents

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, network = model_broadcast.value
        log_counts = np.log10(np.append(vocabulary.counts, 0) + SMOOTHING)
        for block in iter_row_blocks(batches, _SCORING_BLOCK_BYTES):
            data, offsets = get_utf8_buffers(block["text"])
            codes, offsets = data.view(np.int32), offsets // 4
            examples = vocabulary.examples(codes)
            log_prob_per_count = network.log_probabilities(
                examples
            ) + vocabulary.log_shares.take(examples[:, LEAF])
            metrics = {
                "n_tokens": np.diff(offsets),
                "n_rare": sum_segments(codes >= len(vocabulary.counts), offsets),
                "log_per_count": sum_segments(log_prob_per_count, offsets) / np.log(10),
                "log_counts": sum_segments(
                    log_counts.take(codes, mode="clip"), offsets
                ),
            }
            yield pa.record_batch(
                {"row": block["row"], "doc_id": block["doc_id"], **metrics}
            )

    schema = "row bigint, doc_id bigint, n_tokens bigint, n_rare bigint, log_per_count double, log_counts double"
    scored_df = map_batches(
        encoded_df.selectExpr("row", "bigint(doc_id) AS doc_id", "codes AS text"),
        score_batches,
        schema,
    )

    # Rare words were scored as unseen above; correct those seen in training using their counts.
    rare_words_df = encoded_df.select("row", explode("rare").alias("word"))
    corrections_df = (
        join_lookup(rare_words_df, model.counts, ["word"], "inner")
        .groupBy("row")
        .agg(
            count("*").alias("n_seen"),
            F.sum(log10(col("count") / SMOOTHING + 1)).alias("gain"),
        )
    )
    n_tokens = col("n_tokens")
    log_counts = col("log_counts") + coalesce("gain", lit(0.0))
    log_total = float(np.log10(model.tokens + SMOOTHING * (model.types + 1)))
    return coalesce_for_write(
        scored_df.join(corrections_df, "row", "left"), encoded_df.count()
    ).select(
        "doc_id",
        n_tokens,
        (
            n_tokens
            - int(not end_token_count)
            - col("n_rare")
            + coalesce("n_seen", lit(0))
        ).alias("n_known"),
        (log_counts - n_tokens * log_total).alias("unigram_score"),
        (log_counts + col("log_per_count")).alias("score"),
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in iter_text_blocks(batch["text"], _COUNTING_BLOCK_BYTES):
            words = split_words(texts, LOWERCASE_TABLE)
            yield pa.record_batch(
                {
                    "word": words.vocabulary.cast(pa.binary()),
                    "count": np.bincount(words.ids),
                }
            )
