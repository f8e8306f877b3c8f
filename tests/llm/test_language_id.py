from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from sievehouse.llm import language_id, ppm, queries
from sievehouse.llm.language_id import identify_languages, train_language_models
from tests.llm.corpora import (
    frame,
    make_documents,
    make_edge_case_rows,
    generate_text,
    records,
    read_sample_table,
    write_tables,
)
from tests.support import data_dir, rows_of

LANGUAGES = ("aa", "bb", "cc")
TRAINING_ROWS = [
    row
    for n, lang in enumerate(LANGUAGES)
    for row in make_documents(
        [*(generate_text(seed, 80, lang) for seed in range(10)), "", "a", "ab", None],
        100 * n,
        lang=lang,
    )
]


def reference_code_length(
    training_texts: list[bytes], text: bytes, order: int
) -> float:
    """Compute the code length in bits, byte by byte, using PPM method C with exclusions."""
    counts_by_context = defaultdict(Counter)
    for training_text in training_texts:
        for position, byte in enumerate(training_text):
            for length in range(min(order, position) + 1):
                counts_by_context[training_text[position - length : position]][
                    byte
                ] += 1
    bits = 0.0
    for position, byte in enumerate(text):
        excluded = set()
        for length in range(min(order, position), -1, -1):
            if counts := counts_by_context.get(text[position - length : position]):
                total = len(counts) + sum(
                    count for symbol, count in counts.items() if symbol not in excluded
                )
                bits -= math.log2(counts.get(byte, len(counts)) / total)
                if byte in counts:
                    break
                excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize(
    ("order", "broadcast_costs"), [(0, 10**6), (3, 10**6), (4, 300), (6, 0)]
)
def test_code_lengths_match_reference_for_any_broadcast_limit(
    spark, monkeypatch, order, broadcast_costs
):
    monkeypatch.setattr(ppm, "_BYTES_PER_STEP", 37)
    monkeypatch.setattr(language_id, "_NODES_PER_CUT", 10_000)
    models = train_language_models(frame(spark, TRAINING_ROWS), order, broadcast_costs)
    assert models.frequent.bits.size <= broadcast_costs
    texts = [
        "",
        "k",
        "ka",
        generate_text(0, 30),
        "",
        generate_text(50, 40, "bb"),
        "Zebra 😀\x00\x01 ÿ",
        generate_text(51, 20, "cc") * 2,
    ]
    training_texts = {
        lang: [(r["text"] or "").encode() for r in TRAINING_ROWS if r["lang"] == lang]
        for lang in LANGUAGES
    }
    expected = [
        [
            reference_code_length(training_texts[lang], t.encode(), order)
            for lang in LANGUAGES
        ]
        for t in texts
    ]
    actual = rows_of(
        identify_languages(frame(spark, make_documents(texts)), models),
        "doc_id",
        "code_lengths",
    )
    np.testing.assert_allclose([lengths for _, lengths in actual], expected, atol=1e-8)


def test_classifies_edge_case_rows(spark):
    models = train_language_models(
        frame(spark, TRAINING_ROWS + make_edge_case_rows(long_words=50)),
        broadcast_costs=600,
    )
    rows = make_edge_case_rows() + make_documents(
        ["12 + 3 = 15 😀", generate_text(60, 8, "bb"), generate_text(61, 8, "cc")],
        lang="wrong",
    )
    actual = records(identify_languages(frame(spark, rows), models))
    predictions = {row["doc_id"]: row["lang_pred"] for row in actual}
    assert [predictions[doc_id] for doc_id in (0, 1, 2, 9006)] == [
        "und",
        "bb",
        "cc",
        "aa",
    ]
    assert [row["score"] for row in actual] == ["mine"] * len(rows)
    for row in actual:
        has_letter = any(character.isalpha() for character in row["text"] or "")
        assert row["lang_pred"] in (LANGUAGES if has_letter else ["und"])
        assert 1 / 3 <= row["lang_score"] <= 1 if has_letter else row["lang_score"] == 0


def test_tie_among_many_languages_is_broken_alphabetically(spark):
    docs_df = frame(
        spark,
        [
            row
            for n in range(1250)
            for row in make_documents(["same"], n, lang=f"l{1249 - n}")
        ],
    )
    result_df = identify_languages(docs_df.limit(3), train_language_models(docs_df))
    assert set(rows_of(result_df, "lang_pred", "round(lang_score, 6)")) == {
        ("l0", 0.0008)
    }


def test_empty_training_set_predicts_undetermined(spark):
    models = train_language_models(frame(spark, []))
    assert rows_of(
        identify_languages(frame(spark, make_documents(["text"])), models), "lang_pred"
    ) == ["und"]
    assert records(identify_languages(frame(spark, []), models)) == []


def test_query_is_accurate_on_held_out_documents(spark):
    true_labels = {doc["doc_id"]: doc["lang"] for doc in read_sample_table("documents")}
    rows = records(queries.document_languages(spark, data_dir("sf0.01")))
    assert {r["doc_id"]: r["held_out"] for r in rows} == {
        i: zlib.crc32(b"%d" % i) % 4 == 2 for i in true_labels
    }
    assert (
        np.mean(
            [
                row["lang_pred"] == true_labels[row["doc_id"]]
                for row in rows
                if row["held_out"]
            ]
        )
        > 0.97
    )


def test_query_does_not_leak_held_out_labels(spark, tmp_path):
    rows = [
        row | {"lang": "leak"} if zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2 else row
        for row in TRAINING_ROWS
    ]
    result_df = queries.document_languages(
        spark, write_tables(spark, tmp_path, rows, [], [])
    )
    assert set(rows_of(result_df, "lang_pred")) == {*LANGUAGES, "und"}
