"""Tests for toxicity scoring. All insults in this file are synthetic test data."""

from __future__ import annotations

import math
import random
import re
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sievehouse.llm import queries
from sievehouse.llm.lexicon import Lexicon, get_allowed_edits
from sievehouse.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from tests.llm.corpora import (
    frame,
    make_labels_df,
    make_documents,
    make_edge_case_rows,
    generate_text,
    records,
    read_sample_table,
    write_tables,
)
from tests.support import data_dir, rows_of

INSULTS = ("nincompoop", "dolt", "numpty")
SPELLINGS = st.text("abé", min_size=1, max_size=10)


def prefix_edit_distances(term: str, word: str) -> list[int]:
    rows = [list(range(len(word) + 1))]
    for i, term_char in enumerate(term):
        prev_row, row = rows[-1], [i + 1]
        for j, word_char in enumerate(word):
            costs = [
                row[-1] + 1,
                prev_row[j + 1] + 1,
                prev_row[j] + (term_char != word_char),
            ]
            if i and j and (term[i - 1], term_char) == (word_char, word[j - 1]):
                costs.append(rows[-2][j - 1] + 1)
            row.append(min(costs))
        rows.append(row)
    return rows[-1]


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.builds(str.__add__, SPELLINGS, st.sampled_from(["", "*"])),
        max_size=8,
        unique=True,
    ),
    st.lists(
        st.tuples(st.text("abéz", max_size=11) | st.just("ab" * 40), st.booleans()),
        max_size=20,
    ),
    st.sampled_from([0, 0, 14, 35]),
)
def test_lexicon_search_matches_reference_edit_distance(terms, words, prefix_repeats):
    terms, words = ["ab" * prefix_repeats + term for term in terms], [
        ("ab" * prefix_repeats + word, flag) for word, flag in words
    ]
    expected = set()
    for word_idx, (word, allow_fuzzy) in enumerate(words):
        for term_idx, term in enumerate(terms):
            distances = prefix_edit_distances(term.rstrip("*"), word)
            distance = min(distances) if term.endswith("*") else distances[-1]
            if (
                distance
                <= get_allowed_edits(min(len(word), len(term.rstrip("*"))))
                * allow_fuzzy
            ):
                expected.add((word_idx, term_idx, distance))
    matches = Lexicon(terms).search(
        [word for word, _ in words], np.array([flag for _, flag in words], bool)
    )
    assert sorted(map(tuple, matches.T.tolist())) == sorted(expected)


def generate_text_with_words(seed: int, *insertions: str) -> str:
    words = generate_text(seed, 100).split(" ")
    for i, word in enumerate(insertions):
        words.insert(10 + 20 * i, word)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    toxic = [generate_text_with_words(n, *rng.choices(INSULTS, k=3)) for n in range(40)]
    near_duplicates = [
        generate_text_with_words(40, "dolt", "numpty", "bystander") + f" copy{n}"
        for n in range(30)
    ]
    clean = [generate_text_with_words(100 + n, "bolt") for n in range(300)]
    labels = [(n, int(n < 70)) for n in range(370)] + [
        (None, 1),
        (9000, 0),
        (9006, 0),
        (9100, 0),
        (9100, None),
    ]
    docs = frame(
        spark, make_documents(toxic + near_duplicates + clean) + make_edge_case_rows()
    )
    return train_toxicity_model(docs, make_labels_df(spark, "toxic", labels))


def test_learned_lexicon_excludes_words_seen_only_in_near_duplicates(model):
    assert sorted(model.detector.lexicon.terms) == sorted(INSULTS)
    assert model.detector.ordinary_words.to_pylist() == ["bolt"]


def reference_toxicity(model, text: str) -> float:
    """Word by word, for a text whose only quotations are single words in double quotes."""
    detector = model.detector
    context = model.detector.context
    matches = list(re.finditer(r"\w+", text.lower()))
    word_scores = []
    words = [match[0] for match in matches]
    for i, word in enumerate(words):
        weight = 0.0
        for term, weights in zip(detector.lexicon.terms, detector.weights):
            edits = prefix_edit_distances(term, word)[-1]
            if edits <= get_allowed_edits(min(len(word), len(term))) * (word != "bolt"):
                weight = max(weight, weights[edits])
        cues = words[max(0, i - 4) : i] + words[i + 1 : i + 5]
        cues += ["in double quotes"] * text[: matches[i].start()].endswith('"')
        margin = context.plain + sum(context.weights.get(cue, 0) for cue in cues)
        word_scores.append(
            weight * (1 + math.exp(-context.plain)) / (1 + math.exp(-margin))
        )
    max_window_score = max(
        (sum(word_scores[start : start + 100]) for start in range(len(words))),
        default=0,
    )
    features = (
        math.e - 1,
        sum(word_scores),
        max_window_score,
        100 * sum(word_scores) / max(len(words), 20),
    )
    return 1 / (
        1
        + math.exp(
            -sum(coef * math.log1p(x) for coef, x in zip(model.coefficients, features))
        )
    )


def test_scores_match_reference(spark, model):
    rng = random.Random(4)
    words = [*INSULTS, "Nummpty", "bolt", '"dolt"', "you", "said", *["kato"] * 20]
    texts = [
        " ".join(rng.choices(words, k=size))
        for size in (0, 1, 3, 5, 8, 13, 30, 150, 400)
    ]
    _, scores = zip(
        *rows_of(
            score_toxicity(frame(spark, make_documents(texts)), model),
            "doc_id",
            "toxicity",
        )
    )
    assert scores == pytest.approx(
        [reference_toxicity(model, text) for text in texts], rel=1e-5
    )


def test_learns_benign_contexts_and_long_terms_from_labels(spark):
    long_insult = "supercalifragilisticexpialidociousnincompoop"
    phrase_labels = {
        "a dolt": 1,
        "he said dolt": 1,
        "mark my words, dolt": 1,
        long_insult: 1,
        "glossary entry: dolt": 0,
        "": 0,
    }
    examples = [
        (generate_text_with_words(n, *[phrase] * 3), toxic)
        for n, (phrase, toxic) in enumerate([*phrase_labels.items()] * 25)
    ]
    examples += [
        (generate_text_with_words(1000 + n, "a he said", "mark my words"), 0)
        for n in range(300)
    ]
    labels = make_labels_df(spark, "toxic", enumerate(toxic for _, toxic in examples))
    model = train_toxicity_model(
        frame(spark, make_documents(text for text, _ in examples)), labels
    )
    assert long_insult in model.detector.lexicon.terms

    quote_cases = {
        "\n> what a dolt\n": 0,
        "'he's a dolt'": 0,
        "‘dolt’": 0,
        "`dolt`": 0,
        "it's a dolt, isn't it": 1,
    }
    cases = phrase_labels | quote_cases | {long_insult.replace("x", "ks"): 1}
    docs = frame(
        spark,
        make_documents(
            generate_text_with_words(5000, *[phrase] * 3) for phrase in cases
        ),
    )
    _, predictions = zip(
        *rows_of(score_toxicity(docs, model), "doc_id", "int(toxicity >= 0.5)")
    )
    assert dict(zip(cases, predictions)) == cases


def test_flags_misspelled_insults_but_not_quotations(spark, model):
    cases = {
        "numpty": True,
        "NUMPTY!!": True,
        "n1nc0mpoop": True,
        "nummpty": True,
        "nupmty": True,
        "d*lt": True,
        'he said "stop" and left, but a numpty': True,
        '5" numpty\n': True,
        "bolt": False,
        "bystander": False,
        '"numpty"': False,
        "she called him “a dolt”": False,
    }
    docs = frame(
        spark,
        make_documents(
            generate_text_with_words(500, *[phrase] * 3) for phrase in cases
        ),
    )
    predictions = rows_of(score_toxicity(docs, model), "doc_id", "toxicity >= 0.5")
    assert dict(zip(cases, (is_toxic for _, is_toxic in predictions))) == cases


def test_term_weight_increases_with_context_severity(spark, model):
    texts = [
        'the word "dolt" is rude',
        'a "dolt" is rude',
        "he said dolt today",
        "what a dolt",
        "you are a dolt",
    ]
    weights = [
        weight
        for _, weight in rows_of(
            score_toxicity(frame(spark, make_documents(texts)), model),
            "doc_id",
            "abuse",
        )
    ]
    assert 0 < weights[0] and weights == sorted(set(weights))


def test_keeps_edge_case_rows_and_drops_long_text_with_toxic_ending(spark, model):
    docs = frame(
        spark,
        make_edge_case_rows()
        + make_documents([generate_text(7, 60_000) + " you dolt, you numpty!" * 5]),
    )
    assert records(drop_toxic(docs, model)) == records(docs)[:-1]
    assert all(
        0 < score < 0.5
        for score in rows_of(score_toxicity(docs, model), "toxicity")[:-1]
    )
    assert records(score_toxicity(frame(spark, []), model)) == []


def test_model_without_labels_flags_only_known_terms(spark):
    model = train_toxicity_model(
        frame(spark, []), make_labels_df(spark, "toxic", []), known_terms=["numpt*"]
    )
    docs = frame(spark, make_documents(["you numpties", "you dolt", None]))
    assert rows_of(drop_toxic(docs, model), "doc_id") == [1, 2]


def test_query_is_accurate_on_held_out_labels(spark):
    true_labels = {
        label["doc_id"]: label["toxic"]
        for label in read_sample_table("labels", "sf0.1")
    }
    rows = records(queries.toxicity_scores(spark, data_dir("sf0.1")))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0) for row in rows
    )
    positive_rates = [
        np.mean(
            [
                row["predicted"]
                for row in rows
                if row["held_out"] and true_labels.get(row["doc_id"]) == label
            ]
        )
        for label in (0, 1)
    ]
    assert positive_rates[0] < 0.01 and positive_rates[1] > 0.85


def test_query_does_not_train_on_held_out_labels(spark, tmp_path):
    held_out = [zlib.crc32(b"%d" % n) % 5 == 0 for n in range(150)]
    rows = make_documents(
        generate_text_with_words(n, *["numpty"] * 3 * is_held_out)
        for n, is_held_out in enumerate(held_out)
    )
    labels = [
        {"doc_id": n, "toxic": int(is_held_out)}
        for n, is_held_out in enumerate(held_out)
    ]
    assert set(
        rows_of(
            queries.toxicity_scores(
                spark, write_tables(spark, tmp_path, rows, labels, [])
            ),
            "abuse",
        )
    ) == {0}
