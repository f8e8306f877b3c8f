"""Model training utilities: bounded sampling, top-k selection by frequency and logistic regression."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    floor,
    log2,
    monotonically_increasing_id,
    size,
    struct,
    xxhash64,
)

from sievehouse.llm.batches import annotate
from sievehouse.llm.columns import sample_ids_by_hash, sanitized_text
from sievehouse.llm.words import to_bytes_array, compute_shingle_hashes
from sievehouse.scratch import written

_SKETCH_SIZE = 8
_SKETCH_WORDS = 5
_BANDS_PER_DOUBLING = 16
_MAX_NEWTON_STEPS = 100


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample at most ``max_rows`` labelled documents as ``text``, a boolean ``label`` and a random ``draw``.

    Ids are sampled first and broadcast-joined to the documents, so no text is shuffled. Null labels
    and ids are ignored, and an id with several labels takes the highest. Exact and near-duplicate
    texts are reduced to roughly one copy, so that a model does not overfit to a frequently copied text.
    """
    labelled = (
        labels.filter(col(label_col).isNotNull())
        .groupBy("doc_id")
        .agg((F.max(label_col).cast("int") > 0).alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    sampled_ids = sample_ids_by_hash(labelled, labelled.count(), max_rows)
    sample = docs.select("doc_id", sanitized_text()).join(
        broadcast(sampled_ids), "doc_id"
    )
    sample = sample.withColumn("draw", xxhash64("doc_id", "text"))
    return _drop_near_duplicates(
        written(sample.withColumn("row", monotonically_increasing_id())).rows, max_rows
    )


def _drop_near_duplicates(sample: DataFrame, max_rows: int) -> DataFrame:
    """Deduplicate texts within each label using bottom-k MinHash sketches.

    A text is kept if, in ``draw`` order, it is the first occurrence of most of its sketch's hashes.
    """

    def compute_sketches(texts: pa.Array) -> dict:
        hashes = (
            compute_shingle_hashes(text, _SKETCH_WORDS).view(np.int64)
            for text in to_bytes_array(texts)
        )
        return {
            "sketch": [
                sorted(set(text_hashes.tolist()))[:_SKETCH_SIZE] or [0]
                for text_hashes in hashes
            ]
        }

    doc_key = struct("draw", "row", size("sketch").alias("size")).alias("holder")
    retained_ids = (
        annotate(sample, "sketch array<bigint>", compute_sketches)
        .select(doc_key, "label", explode("sketch").alias("hash"))
        .groupBy("label", "hash")
        .agg(F.min("holder").alias("holder"))
        .groupBy("holder")
        .count()
        .filter("2 * count > holder.size")
        .orderBy("holder")
        .limit(max_rows)
        .select("holder.row")
    )
    return sample.join(broadcast(written(retained_ids).rows), "row").select(
        "text", "label", "draw"
    )


def select_most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """Return at most ``limit`` rows with the highest ``count``.

    The cutoff comes from a log-scale histogram of at most about 1,000 buckets, which avoids a large
    sort. Rows with equal counts are either all kept or all dropped.
    """
    bucketed = counts.withColumn("band", floor(log2("count") * _BANDS_PER_DOUBLING))
    cumulative_count = F.sum("count").over(Window.orderBy(desc("band")))
    top_buckets = (
        bucketed.groupBy("band")
        .count()
        .withColumn("fits", cumulative_count <= limit)
        .filter("fits")
    )
    return bucketed.join(
        broadcast(top_buckets.select("band")), "band", "left_semi"
    ).drop("band")


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, prior: np.ndarray, strength: float
) -> np.ndarray:
    """Fit a logistic regression on a few dense features with damped Newton steps and return its weights.

    An L2 penalty of the given ``strength`` shrinks the weights towards ``prior``, which is also the
    result for empty input.
    """

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        log_loss = np.sum(np.logaddexp(0, logits) - targets * logits)
        return log_loss + strength / 2 * np.sum((weights - prior) ** 2)

    weights = prior.astype(np.float64)
    for _ in range(_MAX_NEWTON_STEPS):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (probs - targets) + strength * (weights - prior)
        hessian = (features.T * probs * (1 - probs)) @ features + strength * np.eye(
            len(prior)
        )
        step = np.linalg.solve(hessian, gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
        if np.abs(step).max() < 1e-9:
            break
    return weights
