from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh32_intdigest

from sievehouse.llm import queries, queries_sql
from sievehouse.llm.quality import QualityModel, score_quality, train_quality_model
from tests.llm.corpora import (
    frame,
    make_labels_df,
    make_documents,
    make_edge_case_rows,
    generate_text,
    records,
    read_sample_table,
    words_of,
)
from tests.support import assert_matches_sql, data_dir, rows_of

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_metrics(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    num_repeated_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 10 or 100 * num_repeated_words > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        base_failed,
    )


def generate_junk_text(seed: int) -> str:
    """Generate synthetic low-quality text."""
    return generate_text(seed, 60).upper().replace(" ", "!! ")


def test_metrics_match_reference_and_probability_is_one_half_without_labels(spark):
    five_words = "a b c d e "
    text_at_threshold = five_words + " ".join(map(str, range(40))) + " " + five_words
    texts = [
        five_words,
        five_words,
        text_at_threshold,
        text_at_threshold.replace(" 39", ""),
        "x " * 6,
    ]
    texts += ["l\nl\r\nl\n \n \n\nL", "<é> #1 & 50%|$*"]
    rows = make_documents(texts) + make_edge_case_rows()
    model = train_quality_model(frame(spark, []), make_labels_df(spark, "quality", []))
    actual = records(score_quality(frame(spark, rows), model))
    assert [tuple(row[name] for name in METRIC_COLUMNS) for row in actual] == [
        reference_metrics(row["text"]) for row in rows
    ]
    assert [row["kept"] for row in actual[2:4]] == [True, False]
    assert all(
        row["quality"] == 0.5
        and row["kept"] != row["base_failed"]
        and row["size"] == "mine"
        for row in actual
    )
    assert records(score_quality(frame(spark, []), model)) == []


def test_probabilities_are_calibrated_to_noisy_labels(spark):
    rng = random.Random(0)
    rows = make_documents(
        generate_junk_text(n) if n % 2 else generate_text(n, 60) for n in range(1200)
    )
    labels = [(n, int(rng.random() < (0.2 if n % 2 else 0.9))) for n in range(1000)]
    labels += [(None, 0), (1001, None), (9000, 0), (9006, 1), (9100, 0), (9100, 1)]
    model = train_quality_model(
        frame(spark, rows + make_edge_case_rows()),
        make_labels_df(spark, "quality", labels),
    )
    predictions = rows_of(
        score_quality(frame(spark, rows[1000:]), model), "doc_id", "quality", "kept"
    )
    assert [kept for _, _, kept in predictions] == [True, False] * 100
    assert np.mean(
        [probability for _, probability, _ in predictions[::2]]
    ) == pytest.approx(0.9, abs=0.06)
    assert np.mean(
        [probability for _, probability, _ in predictions[1::2]]
    ) == pytest.approx(0.2, abs=0.06)


def reference_probability(model: QualityModel, text: str) -> float:
    """Return the sigmoid of the bias plus each n-gram type's mean weight. N-grams at the start of a text are truncated."""
    margin = model.bias
    word_hashes = [xxh32_intdigest(word.encode()) for word in words_of(text)]
    for symbols, length in [
        (word_hashes, 1),
        (word_hashes, 2),
        *(([*map(ord, text)], length) for length in (2, 3, 4)),
    ]:
        for end in range(1, len(symbols) + 1):
            state = max(0, length - end)
            for symbol in symbols[max(0, end - length) : end]:
                ngram_hash = (state + symbol) * 0x9E3779B1 % 2**32
                state = ngram_hash * 0x01000193
            margin += float(model.weights[ngram_hash >> 12]) / len(symbols)
    return 1 / (1 + math.exp(-margin))


def test_probabilities_match_reference(spark):
    model = QualityModel(
        np.random.default_rng(0).normal(size=1 << 20).astype(np.float32), 0.3
    )
    texts = ["", "x", "É 😀", generate_text(1, 50), " ", generate_junk_text(2)]
    _, probabilities = zip(
        *rows_of(
            score_quality(frame(spark, make_documents(texts)), model),
            "doc_id",
            "quality",
        )
    )
    assert probabilities == pytest.approx(
        [reference_probability(model, text) for text in texts], rel=1e-5
    )


def test_trains_on_long_labelled_texts_that_fit_within_max_bytes(spark):
    rows = make_documents(
        [
            *(
                generate_text(n, 30) if n < 30 else generate_text(n, 2000).upper()
                for n in range(36)
            ),
            "x" * 200_000,
        ]
    )
    labels_df = make_labels_df(spark, "quality", [(n, int(n < 30)) for n in range(37)])
    model = train_quality_model(frame(spark, rows), labels_df, max_bytes=100_000)
    eval_df = frame(
        spark, make_documents([generate_text(50, 60), generate_text(51, 60).upper()])
    )
    assert rows_of(score_quality(eval_df, model), "doc_id", "kept") == [
        (0, True),
        (1, False),
    ]


def test_query_has_exact_metrics_and_agrees_with_held_out_labels(spark):
    input_dir = data_dir("sf0.01")
    result_df = queries.quality_verdicts(spark, input_dir)
    assert (
        assert_matches_sql(
            result_df.select("doc_id", *METRIC_COLUMNS),
            queries_sql.QUALITY_MEASURES,
            input_dir,
        )
        > 0
    )
    true_labels = {
        label["doc_id"]: label["quality"] for label in read_sample_table("labels")
    }
    eval_rows = [
        row
        for row in records(result_df.filter("held_out AND NOT base_failed"))
        if row["doc_id"] in true_labels
    ]
    assert (
        np.mean([row["kept"] == true_labels[row["doc_id"]] for row in eval_rows]) > 0.95
    )
    assert not all(row["kept"] for row in eval_rows)
