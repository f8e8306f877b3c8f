from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from sievehouse.llm import queries
from sievehouse.llm.lm_scoring import LanguageModel, score_texts, train_language_model
from sievehouse.llm.lm_vocabulary import SHARED_LEAVES
from sievehouse.llm.log_bilinear import (
    CLASS,
    DIMENSIONS,
    LEAF,
    LEAVES_PER_GROUP,
    LogBilinear,
)
from sievehouse.llm.words import split_words
from tests.llm.corpora import (
    ascii_lower,
    frame,
    make_documents,
    make_edge_case_rows,
    generate_text,
    records,
    read_sample_table,
    words_of,
)
from tests.support import data_dir, rows_of

END = object()


def tokenize(text: str | None) -> list:
    return [*words_of(ascii_lower(text)), END]


def reference_unigram_metrics(
    train_rows: list[dict], eval_rows: list[dict]
) -> list[tuple]:
    counts = Counter(token for row in train_rows for token in tokenize(row["text"]))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    metrics = []
    for row in eval_rows:
        token_counts = [counts[token] for token in tokenize(row["text"])]
        score = sum(
            math.log10((count + 0.1) / smoothed_total) for count in token_counts
        )
        metrics.append(
            (
                row["doc_id"],
                len(token_counts),
                sum(map(bool, token_counts)),
                round(score, 4),
            )
        )
    return metrics


def reference_prediction(parameters: np.ndarray, context_ids: list[int]) -> np.ndarray:
    older_embedding = parameters[context_ids[:2]].sum(axis=0)
    newer_embedding = parameters[context_ids[2:]].sum(axis=0)
    return (
        np.concatenate([older_embedding, newer_embedding])
        @ parameters[-2 * DIMENSIONS :]
    )


def reference_score(model: LanguageModel, counts: Counter, text: str | None) -> float:
    """Sum the log10 token probabilities, each factored into class, group, leaf and within-leaf probabilities."""
    vocabulary = model.vocabulary
    parameters = model.network.parameters.astype(float)
    class_mass = np.bincount(vocabulary.group_classes, vocabulary.mass.sum(axis=1))
    output_embeddings = parameters[: -2 * DIMENSIONS][
        -len(class_mass) - vocabulary.mass.size :
    ]
    context_ids, score = [0] * 4, 0.0
    for token in tokenize(text):
        codes, _ = vocabulary.codes(
            split_words(pa.array(["" if token is END else token]))
        )
        token_examples = vocabulary.examples(codes).tolist()
        class_id, (group, leaf_index) = token_examples[0][CLASS], divmod(
            token_examples[0][LEAF], LEAVES_PER_GROUP
        )
        exp_logits = np.exp(
            output_embeddings @ reference_prediction(parameters, context_ids)
        )
        class_weights = class_mass * exp_logits[: len(class_mass)]
        leaf_weights = (
            vocabulary.mass[group]
            * exp_logits[len(class_mass) :].reshape(vocabulary.mass.shape)[group]
        )
        probability = (
            class_weights[class_id]
            / class_weights.sum()
            * vocabulary.mass[group].sum()
            / class_mass[class_id]
        )
        probability *= (
            leaf_weights[leaf_index]
            / leaf_weights.sum()
            * (counts[token] + 0.1)
            / vocabulary.mass[group, leaf_index]
        )
        context_ids = context_ids[2:] + token_examples[-1][2:CLASS]
        score = score + math.log10(probability)
    return score


def test_scores_match_reference_and_probabilities_sum_to_one(spark):
    train_rows = make_documents(generate_text(seed, 200) for seed in range(60))
    counts = Counter(token for row in train_rows for token in tokenize(row["text"]))
    model = train_language_model(frame(spark, train_rows), frequent_words=1500)
    texts = [
        None,
        generate_text(3, 40),
        generate_text(99, 40).upper(),
        generate_text(98, 20, "bb"),
    ]
    scores = [
        score
        for _, score in rows_of(
            score_texts(frame(spark, make_documents(texts)), model), "doc_id", "score"
        )
    ]
    assert scores == pytest.approx(
        [reference_score(model, counts, text) for text in texts], rel=1e-5
    )

    vocabulary = model.vocabulary
    words = [token for token in counts if token is not END]
    token_leaves = vocabulary.examples(
        vocabulary.codes(split_words(pa.array([" ".join(words)])))[0]
    )[:, LEAF]
    leaves = np.concatenate([token_leaves, LEAVES_PER_GROUP + np.arange(SHARED_LEAVES)])
    smoothed_counts = (
        np.array([counts[token] for token in (*words, END)] + [0] * SHARED_LEAVES) + 0.1
    )
    for context_ids in ([0, 0, 0, 0], [5, 900, 7, 33_000]):
        targets = [vocabulary.group_classes[leaves // LEAVES_PER_GROUP], leaves]
        examples = np.column_stack([np.tile(context_ids, (len(leaves), 1)), *targets])
        probability_per_count = np.exp(
            model.network.log_probabilities(examples) + vocabulary.log_shares[leaves]
        )
        assert smoothed_counts @ probability_per_count == pytest.approx(1, rel=1e-5)


def test_nce_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    leaf_priors = np.zeros((2, LEAVES_PER_GROUP))
    leaf_priors[0, 0], leaf_priors[1, :3] = 1, (0.5, 0.3, 0.2)
    initial_parameters = rng.normal(
        0, 0.2, (7 + 5 + leaf_priors.size + 2 * DIMENSIONS, DIMENSIONS)
    )
    candidate_leaves = LEAVES_PER_GROUP + rng.integers(3, size=(2, 4, 3))
    candidate_leaves[0, 0] = 0
    batches = np.dstack(
        [
            rng.integers(7, size=(2, 4, 4)),
            rng.integers(5, size=(2, 4)),
            candidate_leaves[..., 0],
        ]
    )
    noise_classes = rng.integers(5, size=(2, 3))

    def log_likelihood(parameters: np.ndarray) -> float:
        total = 0.0
        for batch, batch_noise, batch_leaves in zip(
            batches.tolist(), noise_classes, candidate_leaves
        ):
            for example, leaves in zip(batch, batch_leaves):
                scores = parameters @ reference_prediction(parameters, example[:CLASS])
                logits = [
                    scores[7 + np.array([example[CLASS], *batch_noise])] - math.log(3)
                ]
                if example[LEAF]:
                    logits.append(
                        scores[12 + leaves] + np.log(leaf_priors.take(leaves) / (2 / 3))
                    )
                total -= sum(
                    np.logaddexp(0, -positive) + np.logaddexp(0, negatives).sum()
                    for positive, *negatives in logits
                )
        return total

    row_indices, gradients = LogBilinear(
        np.full(5, 0.2), leaf_priors, initial_parameters
    ).gradient(batches, noise_classes, candidate_leaves[..., 1:])
    for perturbation in rng.normal(0, 1e-5, (5, *initial_parameters.shape)):
        central_difference = (
            log_likelihood(initial_parameters + perturbation)
            - log_likelihood(initial_parameters - perturbation)
        ) / 2
        assert np.sum(gradients * perturbation[row_indices]) == pytest.approx(
            central_difference, rel=1e-3
        )


def test_training_is_independent_of_partitioning(spark, configure):
    docs_df = frame(
        spark, make_documents(generate_text(seed, 100) for seed in range(200))
    )
    trained_parameters = []
    for num_partitions in (1, 16, 200):
        configure({"spark.sql.execution.arrow.maxRecordsPerBatch": str(num_partitions)})
        trained_parameters.append(
            train_language_model(
                docs_df.repartition(num_partitions), lesson_tokens=1000
            ).network.parameters
        )
    assert all(
        np.array_equal(parameters, trained_parameters[0])
        for parameters in trained_parameters[1:]
    )


def test_weight_updates_are_collected_in_small_arrow_batches(spark, monkeypatch):
    docs_df = frame(
        spark, make_documents(generate_text(seed, 100) for seed in range(50))
    )
    batch_sizes = []
    original_to_arrow = type(docs_df).toArrow

    def spy_to_arrow(df):
        table = original_to_arrow(df)
        batch_sizes.extend(
            batch.nbytes for batch in table.to_batches() if "means" in df.columns
        )
        return table

    monkeypatch.setattr(type(docs_df), "toArrow", spy_to_arrow)
    train_language_model(docs_df, frequent_words=0)
    assert sum(batch_sizes) > 2_000_000 and max(batch_sizes) < 500_000


def test_distinguishes_rare_words_with_same_suffix_as_context_and_target(spark):
    texts = [
        f"{generate_text(seed, 30)} walking dogs {generate_text(-seed, 30)} talking frogs"
        for seed in range(300)
    ]
    model = train_language_model(frame(spark, make_documents(texts)), frequent_words=0)
    bigram_rows = make_documents(
        f"{first} {second}"
        for first in ("walking", "talking")
        for second in ("dogs", "frogs")
    )
    _, scores = zip(
        *rows_of(score_texts(frame(spark, bigram_rows), model), "doc_id", "score")
    )
    assert (scores[0] - scores[1]) + (scores[3] - scores[2]) > 1


def test_model_learns_word_order(spark):
    rng = random.Random(0)
    texts = [
        " ".join(f"w{(start + offset) % 40}" for offset in range(200))
        for start in range(300)
    ]
    model = train_language_model(frame(spark, make_documents(texts)))
    words = texts[7].split()
    eval_df = frame(
        spark, make_documents([texts[7], " ".join(rng.sample(words, len(words)))])
    )
    ordered, shuffled = records(score_texts(eval_df, model).orderBy("doc_id"))
    assert ordered["unigram_score"] == pytest.approx(shuffled["unigram_score"])
    assert shuffled["score"] < shuffled["unigram_score"] < 2 * ordered["score"] < 0


def test_counts_are_exact_for_rare_words_and_edge_case_rows(spark):
    train_rows = make_edge_case_rows() + make_documents(
        generate_text(seed, 50) for seed in range(20)
    )
    model = train_language_model(frame(spark, train_rows), frequent_words=30)
    assert 0 < len(model.vocabulary.words) <= 30
    assert model.vocabulary.mass.sum() == pytest.approx(
        model.tokens + 0.1 * (model.types + SHARED_LEAVES)
    )
    eval_rows = make_edge_case_rows() + make_documents(
        [generate_text(99, 50, "bb"), generate_text(98, 50).upper()]
    )
    rows = records(score_texts(frame(spark, eval_rows), model))
    actual = [
        (r["doc_id"], r["n_tokens"], r["n_known"], round(r["unigram_score"], 4))
        for r in rows
    ]
    assert Counter(actual) == Counter(reference_unigram_metrics(train_rows, eval_rows))
    assert all(-math.inf < row["score"] < 0 for row in rows)


def test_empty_training_set_leaves_all_tokens_out_of_vocabulary(spark):
    model = train_language_model(frame(spark, []))
    (row,) = records(score_texts(frame(spark, make_documents(["a b"])), model))
    assert (row["n_tokens"], row["n_known"], row["unigram_score"]) == (3, 0, 0) and row[
        "score"
    ] < 0
    assert records(score_texts(frame(spark, []), model)) == []


def test_query_has_exact_counts_and_beats_unigram_baseline_on_held_out_documents(spark):
    docs = read_sample_table("documents")
    train_rows = [doc for doc in docs if zlib.crc32(b"%d" % doc["doc_id"]) % 10]
    rows = records(queries.language_model_scores(spark, data_dir("sf0.01")))
    actual = [
        (r["doc_id"], r["n_tokens"], r["n_known"], round(r["base_score"], 4))
        for r in rows
    ]
    assert sorted(actual) == sorted(reference_unigram_metrics(train_rows, docs))
    assert {row["train_tokens"] for row in rows} == {
        sum(len(tokenize(doc["text"])) for doc in train_rows)
    }
    held_out = [row for row in rows if row["held_out"]]
    assert len(held_out) == len(docs) - len(train_rows)
    assert np.mean([row["score"] > row["base_score"] for row in held_out]) > 0.9
    assert (
        10
        ** -(
            sum(row["score"] for row in held_out)
            / sum(row["n_tokens"] for row in held_out)
        )
        < 5000
    )
