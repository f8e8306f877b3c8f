from __future__ import annotations

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sievehouse.llm import queries, substring_dedup
from sievehouse.llm.columns import sanitized_text
from sievehouse.llm.queries_sql import REPEATED_PASSAGES
from sievehouse.llm.substring_dedup import AnchoredSuffixes, remove_repeats
from sievehouse.llm.suffix_tree import SuffixTree, find_maximal_repeats, runs
from tests.llm.corpora import (
    frame,
    make_documents,
    make_edge_case_rows,
    generate_text,
    records,
    words_of,
)
from tests.support import assert_matches_sql, data_dir


def reference_duplicate_masks(texts: list[str | None], window: int) -> list[list[bool]]:
    docs = [words_of(text) for text in texts]
    ngram_counts = Counter(
        tuple(words[i : i + window])
        for words in docs
        for i in range(len(words) - window + 1)
    )
    masks = [[False] * len(words) for words in docs]
    for words, mask in zip(docs, masks):
        for i in range(len(words) - window + 1):
            if ngram_counts[tuple(words[i : i + window])] > 1:
                mask[i : i + window] = [True] * window
    return masks


def assert_matches_reference(result: list[dict], window: int) -> None:
    for row, mask in zip(
        result, reference_duplicate_masks([row["text"] for row in result], window)
    ):
        words = words_of(row["text"])
        spans = [
            list(positions)
            for is_duplicate, positions in groupby(range(len(words)), mask.__getitem__)
            if is_duplicate
        ]
        assert (row["n_words"], row["n_removed"]) == (len(words), sum(mask))
        assert row["repeats"] == [
            {"start": positions[0], "end": positions[-1] + 1} for positions in spans
        ]
        assert row["kept_text"] == " ".join(
            word for word, is_duplicate in zip(words, mask) if not is_duplicate
        )


def test_internal_nodes_are_suffix_branch_points():
    ids = np.array([ord(char) for char in "banana"], np.int32)
    tree = SuffixTree(runs(ids, np.arange(6), 6 - np.arange(6)))
    leaves_by_prefix = {}
    for depth, _, leaves in tree.internal_nodes(1):
        for leaf in leaves:
            leaves_by_prefix.setdefault("banana"[leaf : leaf + depth], set()).add(leaf)
    assert leaves_by_prefix == {"a": {1, 3, 5}, "na": {2, 4}, "ana": {1, 3}}


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from("abc"), max_size=40).map(" ".join),
        min_size=1,
        max_size=5,
    ),
    st.integers(1, 14),
)
def test_sparse_suffix_tree_finds_every_duplicate_window(texts, window):
    texts = [*texts, texts[0][4:] + " b " + texts[-1]]
    suffixes = AnchoredSuffixes(pa.array(texts), window)
    ids = suffixes.words.ids
    anchors = suffixes.anchors
    preceding = runs(ids[::-1], len(ids) - anchors, anchors - suffixes.firsts)
    removed = np.zeros(len(ids), bool)
    for anchor, left_len, right_len in zip(
        anchors,
        *find_maximal_repeats(
            runs(ids, anchors, suffixes.ends - anchors), preceding, window
        ),
    ):
        removed[anchor - left_len : anchor + right_len] = True
    assert removed.tolist() == [
        is_duplicate
        for mask in reference_duplicate_masks(texts, window)
        for is_duplicate in mask
    ]


def test_handles_edge_case_rows_and_passages_at_length_threshold(spark):
    below_threshold = generate_text(10, 34)
    at_threshold = generate_text(11, 35)
    texts = [
        *(
            f"{generate_text(20 + n, 50)} own{n} {below_threshold} end{n} {generate_text(30 + n, 9)}"
            for n in range(2)
        ),
        f"{at_threshold} tail",
        "head\t" + at_threshold.replace(" ", " \n "),
        at_threshold.upper(),
        " ".join([generate_text(12, 40)] * 2),
        "la " * 36,
        "li " * 35,
    ]
    rows = [*make_documents(texts), *make_edge_case_rows(long_words=20_000)]
    result = records(remove_repeats(frame(spark, rows).repartition(3), 35))
    assert Counter((row["doc_id"], row["text"]) for row in result) == Counter(
        (r["doc_id"], r["text"]) for r in rows
    )
    assert {(row["row"], row["a.b"]) for row in result} == {("mine", "mine")}
    assert_matches_reference(result, 35)
    removed_counts = {row["doc_id"]: row["n_removed"] for row in result}
    assert [removed_counts[n] for n in range(len(texts))] == [
        0,
        0,
        35,
        35,
        0,
        80,
        36,
        0,
    ]


def make_duplicate_heavy_corpus() -> list[str]:
    """Generate exact duplicates, near-duplicates, and texts sharing a line too short to be removed on its own."""
    rng = random.Random(0)
    boilerplate = generate_text(1, 30)
    original = generate_text(2, 80)
    near_duplicates = [
        " ".join(w if rng.random() > 0.02 else f"edit{n}" for w in original.split())
        for n in range(100)
    ]
    with_boilerplate = [
        f"{generate_text(100 + n, 20)} {boilerplate} {generate_text(1000 + n % 590, 8)} {generate_text(2000 + n, 9)}"
        for n in range(600)
    ]
    return [original] * 400 + near_duplicates + with_boilerplate


def test_splitting_skewed_prefixes_preserves_all_repeats(spark):
    result = records(
        remove_repeats(
            frame(spark, make_documents(make_duplicate_heavy_corpus())).repartition(4),
            35,
            group_bytes=50_000,
        )
    )
    assert_matches_reference(result, 35)
    assert sum(row["n_removed"] > 0 for row in result if row["doc_id"] >= 500) == 20


def test_plan_extends_prefixes_until_groups_are_balanced(spark):
    rng = random.Random(1)
    stopword_texts = [
        " ".join(
            rng.choice(["the", "the", word]) for word in generate_text(n, 200).split()
        )
        for n in range(300)
    ]
    texts = make_duplicate_heavy_corpus() + stopword_texts
    plan = substring_dedup._plan_prefix_groups(
        frame(spark, make_documents(texts)).select(sanitized_text()),
        len("".join(texts)),
        35,
        50_000,
    )
    suffixes = AnchoredSuffixes(pa.array(texts), 35)
    groups, is_skewed = plan.assign(
        suffixes.prefixes,
        np.random.default_rng(0).integers(1 << 30, size=len(suffixes.anchors)),
    )
    sizes = np.bincount(
        groups,
        suffixes.byte_places[suffixes.ends] - suffixes.byte_places[suffixes.firsts],
    )
    assert is_skewed.any() and not is_skewed.all()
    assert plan.groups > 40 and sizes.max() < 3 * 50_000


@pytest.mark.parametrize("texts", [[], [None, ""], ["a b", "b c"]])
def test_handles_tiny_corpora_with_single_word_window(spark, texts):
    result = records(remove_repeats(frame(spark, make_documents(texts)), 1))
    assert len(result) == len(texts)
    assert_matches_reference(result, 1)


def test_query_matches_reference_sql(spark):
    folder = data_dir("sf0.01")
    assert (
        assert_matches_sql(
            queries.repeated_passages(spark, folder), REPEATED_PASSAGES, folder
        )
        > 0
    )


def test_matches_reference_with_multiple_groups_per_task(spark, monkeypatch, configure):
    monkeypatch.setattr(substring_dedup, "_MOST_TASKS", 2)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    footer = generate_text(40, 20)
    texts = [
        f"{generate_text(100 + n, 30)} {footer if n % 3 else generate_text(200 + n // 6, 12)} {n}"
        for n in range(90)
    ]
    result = records(
        remove_repeats(
            frame(spark, make_documents(texts)).repartition(3),
            window=12,
            group_bytes=1500,
        )
    )
    assert len(result) == len(texts) and all(
        0 < row["n_removed"] < row["n_words"] for row in result
    )
    assert_matches_reference(result, 12)


@given(st.lists(st.integers(0, 5), max_size=30).map(sorted), st.integers(1, 8))
def test_iter_groups_preserves_groups_across_batch_boundaries(groups, batch_size):
    full_batch = pa.record_batch({"group": pa.array(groups, pa.int32())})
    batches = (
        full_batch[start : start + batch_size]
        for start in range(0, len(groups) + 1, batch_size)
    )
    actual = [
        pa.concat_batches(list(group_batches))["group"].to_pylist()
        for group_batches in substring_dedup._iter_groups(batches)
    ]
    assert actual == [list(members) for _, members in groupby(groups)]
