from __future__ import annotations

import random
from collections import Counter
from itertools import accumulate, combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sievehouse.frames import create_local_df
from sievehouse.llm import spelling
from sievehouse.llm.acceptor import Acceptor, find_one_edit_pairs
from sievehouse.llm.spelling import group_spellings, find_near_words, explode_words
from sievehouse.llm.words import lengths_to_offsets
from sievehouse.scratch import CountedFrame
from tests.llm.corpora import frame, make_documents, make_edge_case_rows, generate_text
from tests.support import rows_of


def is_within_one_edit(word: str, other: str) -> bool:
    shorter, longer = sorted((word, other), key=len)
    if word == other or len(longer) - len(shorter) > 1:
        return False
    prefix_len = next(
        (n for n, (a, b) in enumerate(zip(shorter, longer)) if a != b), len(shorter)
    )
    return (
        shorter[prefix_len + (len(shorter) == len(longer)) :]
        == longer[prefix_len + 1 :]
    )


def reference_groups(counts: dict[str, int]) -> list[tuple]:
    neighbors = {
        word: [other for other in counts if is_within_one_edit(word, other)]
        for word in counts
    }
    top_neighbors = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbors.items()
        if others
    }
    parents = {
        word: neighbor
        for word, neighbor in top_neighbors.items()
        if counts[neighbor] >= 2 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(parents[word]) if word in parents else word

    return sorted(
        (
            w,
            parents.get(w),
            find_root(w),
            n,
            len(neighbors[w]),
            counts.get(parents.get(w)),
        )
        for w, n in counts.items()
    )


def make_acceptor(vocabularies: list[list[str]]) -> Acceptor:
    words = [word for vocabulary in vocabularies for word in vocabulary]
    code_points = np.array([ord(char) for word in words for char in word])
    return Acceptor(
        code_points,
        lengths_to_offsets(list(map(len, words))),
        np.array([0, *accumulate(map(len, vocabularies))][:-1]),
    )


word_lists = st.lists(
    st.sets(st.text("abé", min_size=1, max_size=5), min_size=1).map(sorted),
    min_size=1,
    max_size=4,
)


@settings(deadline=None)
@given(word_lists)
def test_acceptor_has_one_state_per_distinct_suffix_set(vocabularies):
    suffix_sets = {
        frozenset(
            other[prefix_len:] for other in words if other.startswith(word[:prefix_len])
        )
        for words in vocabularies
        for word in words
        for prefix_len in range(len(word) + 1)
    }
    assert len(make_acceptor(vocabularies).final) == len(suffix_sets)


@settings(max_examples=300, deadline=None)
@given(word_lists)
def test_one_edit_pairs_match_brute_force_within_each_vocabulary(vocabularies):
    words = [
        (vocabulary_id, word)
        for vocabulary_id, vocabulary in enumerate(vocabularies)
        for word in vocabulary
    ]
    pairs = [
        tuple(sorted((words[a], words[b])))
        for a, b in find_one_edit_pairs(make_acceptor(vocabularies)).T
    ]
    assert sorted(pairs) == [
        (a, b)
        for a, b in combinations(words, 2)
        if a[0] == b[0] and is_within_one_edit(a[1], b[1])
    ]


def make_vocabulary(spark, words: list[str]) -> CountedFrame:
    return CountedFrame(
        create_local_df(
            spark, ({"word": w, "n": len(w)} for w in words), "word string, n bigint"
        ),
        len(words),
    )


def make_similar_words() -> list[str]:
    """Generate words that mostly share a prefix or suffix, plus two very long words."""
    rng = random.Random(0)
    stems = ["".join(rng.choices("abñ😀", k=rng.randint(1, 5))) for _ in range(900)]
    templates = ["{}", "common{}", "{}ending", "in{}side"]
    return sorted(
        {rng.choice(templates).format(stem) for stem in stems} | {"z" * 100, "z" * 101}
    )


@pytest.mark.parametrize("partition_words", [12, 20_000])
def test_finds_each_pair_once_regardless_of_partition_size(spark, partition_words):
    words = make_similar_words()
    pairs_df = find_near_words(make_vocabulary(spark, words), partition_words)
    assert rows_of(pairs_df) == [
        (word, other, len(other))
        for word in words
        for other in words
        if is_within_one_edit(word, other)
    ]


def test_partitions_respect_size_limit(spark):
    partitioned_df = spelling._partition_vocabulary(
        make_vocabulary(spark, make_similar_words()), 25
    ).rows
    assert max(rows_of(partitioned_df.groupBy("initial").count(), "count")) <= 25


def test_grouping_breaks_ties_and_resolves_canonical_forms_transitively(spark):
    counts = {
        "colour": 48,
        "color": 24,
        "colar": 12,
        "collar": 6,
        "dollar": 3,
        "dolar": 2,
        "four": 9,
        "fours": 4,
    }
    counts |= {"baker": 6, "maker": 6, "taker": 3, "waker": 4, "été×é": 3}
    words = [
        {"word": word, "n": "mine"}
        for word, count in [*counts.items(), (None, 5)]
        for _ in range(count)
    ]
    grouped = rows_of(
        group_spellings(create_local_df(spark, words, "word string, n string"))
    )
    assert grouped == reference_groups(
        {word: n for word, n in counts.items() if n >= 3 and len(word) >= 5}
    )
    assert ("dollar", "collar", "colour", 3, 1, 6) in grouped
    assert ("taker", "baker", "baker", 3, 3, 6) in grouped and (
        "waker",
        None,
        "waker",
        4,
        3,
        None,
    ) in grouped


def test_explode_words_extracts_latin_runs_and_lowercases_only_ascii(spark):
    docs = frame(spark, make_documents(["L'ÉTÉ was_Hot, 2×3ſ Ÿes", None]))
    assert rows_of(explode_words(docs), "word") == sorted(
        ["l", "ÉtÉ", "was", "hot", "×", "es"]
    )


def test_grouping_matches_reference_on_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(long_words=3000),
        *make_documents([generate_text(6, 3000, "cc"), "y" * 200_000, "Y" * 200_000]),
    ]
    words_df = explode_words(frame(spark, rows))
    counts = Counter(rows_of(words_df, "word"))
    expected = reference_groups(
        {word: n for word, n in counts.items() if n >= 3 and len(word) >= 5}
    )
    assert rows_of(group_spellings(words_df)) == expected
    assert ("y" * 200_000, None, "y" * 200_000, 3, 0, None) in expected


@pytest.mark.parametrize("texts", [[], [None, "", "rare words"]])
def test_returns_no_rows_without_frequent_words(spark, texts):
    assert (
        group_spellings(explode_words(frame(spark, make_documents(texts)))).count() == 0
    )
