from __future__ import annotations

import hashlib
import random
import re
from itertools import product, takewhile

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sievehouse.frames import create_local_df
from sievehouse.llm import decontamination, queries, queries_sql
from sievehouse.llm.decontamination import (
    decontaminate,
    find_overlaps,
    find_longest_matches,
    extract_passages,
)
from sievehouse.llm.suffix_array import (
    SEPARATOR_ID,
    SuffixArray,
    compute_match_lengths,
    hash_prefixes,
)
from tests.llm.corpora import (
    ascii_lower,
    frame,
    make_documents,
    make_edge_case_rows,
    generate_text,
    records,
    write_tables,
)
from tests.support import assert_matches_sql, data_dir, rows_of


def reference_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def make_benchmark_df(spark, items: list[tuple]):
    return create_local_df(
        spark,
        ({"item_id": i, "text": text} for i, text in items),
        "item_id bigint, text string",
    )


def random_repetitive_text(rng: random.Random, max_words: int) -> str:
    """Generate text from a vocabulary small enough that n-grams often repeat by chance."""
    return "".join(
        rng.choice("aAbcé") + rng.choice([" ", ", ", "\n", "_"])
        for _ in range(rng.randint(0, max_words))
    )


def reference_hits(text: str | None, items: list[tuple], window: int) -> set[tuple]:
    words, hits = reference_words(text), set()
    for item_id, item_text in items:
        item_words = reference_words(item_text)
        width = min(window, len(item_words))
        ngrams = {
            tuple(item_words[i : i + width]) for i in range(len(item_words) - width + 1)
        }
        starts = (
            i
            for i in range(len(words) - width + 1)
            if tuple(words[i : i + width]) in ngrams
        )
        hits |= {
            (str(-1 if item_id is None else item_id), i + offset)
            for i in starts
            for offset in range(width)
        }
    return hits


def common_prefix_length(left: list, right: list) -> int:
    return len(
        list(
            takewhile(lambda pair: pair[0] == pair[1] != SEPARATOR_ID, zip(left, right))
        )
    )


def reference_longest_match(
    text: str | None, items: list[tuple], window: int
) -> dict | None:
    words, matches = reference_words(text), []
    for item_words in (reference_words(item_text) for _, item_text in items):
        for start in (start for start, word in enumerate(words) if word in item_words):
            length = max(
                common_prefix_length(
                    words[start : start + len(item_words)], item_words[i:]
                )
                for i in range(len(item_words))
            )
            if length >= min(window, len(item_words)):
                matches.append((length, start))
    return dict(zip(("length", "start"), max(matches))) if matches else None


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.integers(SEPARATOR_ID, 1), max_size=40),
    st.lists(st.integers(SEPARATOR_ID, 1), max_size=40),
)
def test_match_lengths_equal_brute_force(text, patterns):
    text, patterns = [*text, SEPARATOR_ID], [*patterns, SEPARATOR_ID]
    expected = [
        max(common_prefix_length(text[i:], patterns[j:]) for j in range(len(patterns)))
        for i in range(len(text))
    ]
    assert (
        compute_match_lengths(np.array(text), np.array(patterns)).tolist() == expected
    )


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.integers(SEPARATOR_ID, 2), max_size=60))
def test_suffixes_are_sorted(ids):
    ids = [*ids, SEPARATOR_ID]
    expected = sorted(
        range(len(ids)), key=lambda i: (ids[i : ids.index(SEPARATOR_ID, i) + 1], i)
    )
    assert SuffixArray(np.array(ids)).suffixes.tolist() == expected


@pytest.mark.parametrize("words", [1, 2, 4])
def test_prefix_filter_has_few_false_positives_and_no_false_negatives(words):
    rng = np.random.default_rng(words)
    text, patterns = (
        np.append(rng.integers(round(9000 ** (1 / words)), size=3000), SEPARATOR_ID)
        for _ in range(2)
    )
    text_ngrams = {tuple(text[i : i + words]) for i in range(len(text))}
    is_present = np.array(
        [tuple(patterns[i : i + words]) in text_ngrams for i in range(len(patterns))]
    )
    is_candidate = SuffixArray(text).may_open_with(
        hash_prefixes(patterns, words), words
    )
    assert (
        0.1 < is_present.mean() < 0.9
        and is_candidate[is_present].all()
        and is_candidate[~is_present].mean() < 0.01
    )


@pytest.mark.parametrize("part_bytes", [1 << 20, 300])
def test_overlaps_match_reference(spark, monkeypatch, part_bytes):
    monkeypatch.setattr(decontamination, "BENCHMARK_PART_BYTES", part_bytes)
    monkeypatch.setattr(decontamination, "SHARD_BYTES", 500)
    rng = random.Random(0)
    items = [(n, "b c " + random_repetitive_text(rng, 12)) for n in range(8)]
    items += [
        (3, "a " * 30),
        (20, None),
        (21, " ?! "),
        (None, "two words"),
        (22, "X"),
        (22, "X"),
    ]
    items += [(23, " ".join(generate_text(1, 60_000).split()[-12:]))]
    rows = (
        make_documents(
            [
                *(random_repetitive_text(rng, 60) for _ in range(80)),
                "a " * 3000,
                "a a a a",
                "a a a",
            ]
        )
        + make_edge_case_rows()
    )
    actual = records(
        find_overlaps(frame(spark, rows), make_benchmark_df(spark, items), window=5)
    )
    item_ids_by_passage = dict(
        rows_of(
            extract_passages(
                make_benchmark_df(spark, items).fillna({"item_id": -1}), window=5
            )
        )
    )
    assert len(actual) == len(rows)
    for row in actual:
        expected = reference_hits(row["text"], items, 5)
        spans = (
            product(
                item_ids_by_passage[overlap["passage"]],
                range(overlap["start"], overlap["end"]),
            )
            for overlap in row["overlaps"]
        )
        assert {hit for span in spans for hit in span} == expected
        assert (row["n_words"], row["n_hit"]) == (
            len(reference_words(row["text"])),
            len({position for _, position in expected}),
        )
        assert row["longest_match"] == reference_longest_match(row["text"], items, 5)


def test_long_run_of_repeated_word_is_matched_in_full(spark):
    docs_df = frame(spark, make_documents(["so " + "la " * 150_000]))
    benchmark_df = make_benchmark_df(spark, [(1, "la " * 100_000)])
    assert rows_of(
        find_overlaps(docs_df, benchmark_df), "n_hit", "longest_match.*"
    ) == [(150_000, 100_000, 50_001)]


def test_template_shared_by_many_items_is_reported_as_one_overlap(spark, tmp_path):
    template = "answer the following question with one of the given options only"
    items = [{"item_id": n, "text": f"{template} q{n}"} for n in range(5000)]
    rows = make_documents(
        f"d{n} {template} q{7 * n}" for n in range(1000)
    ) + make_documents(["clean"], first=1000)
    input_dir = write_tables(spark, tmp_path, rows, [], items)
    result_df = find_overlaps(
        *(queries.table(spark, input_dir, name) for name in ("documents", "benchmark"))
    )
    assert set(rows_of(result_df, "size(overlaps)")) == {0, 1, 2}
    digests = [
        hashlib.sha256(",".join(sorted(map(str, range(n)))).encode()).hexdigest()
        for n in (0, 5000)
    ]
    assert set(
        rows_of(
            queries.benchmark_overlap(spark, input_dir),
            "n_hit",
            "n_items",
            "items_sha256",
        )
    ) == {
        (0, 0, digests[0]),
        (11, 5000, digests[1]),
        (12, 5000, digests[1]),
    }


def test_longest_matches_are_found_across_shards(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "SHARD_BYTES", 200)
    rng = random.Random(1)
    items = [(n, "b " + random_repetitive_text(rng, 25)) for n in range(12)] + [
        (50, "nowhere"),
        (51, None),
    ]
    rows = make_documents(
        [None, "", *(random_repetitive_text(rng, 40) for _ in range(40))]
    )
    corpus = [f" {' '.join(reference_words(row['text']))} " for row in rows]
    matches = rows_of(
        find_longest_matches(frame(spark, rows), make_benchmark_df(spark, items))
    )
    assert sorted(int(item_id) for item_id, *_ in matches) == list(range(12))
    for item_id, length, item_start, doc_id, doc_start in matches:
        item_words, doc_words = reference_words(
            items[int(item_id)][1]
        ), reference_words(rows[doc_id]["text"])
        assert (
            doc_words[doc_start : doc_start + length]
            == item_words[item_start : item_start + length]
        )
        longer_ngrams = (
            f" {' '.join(item_words[i : i + length + 1])} "
            for i in range(len(item_words) - length)
        )
        assert not any(ngram in text for ngram in longer_ngrams for text in corpus)


def test_drops_only_documents_matching_a_full_window(spark):
    passage = "one two three four five six seven eight nine ten"
    rows = make_documents(
        [f"Zero! {passage.upper()}.", passage.removesuffix(" ten"), "ten"]
    ) + make_edge_case_rows(long_words=9)
    docs_df = frame(spark, rows)
    benchmark_df = make_benchmark_df(spark, [(1, f"{passage} eleven")])
    assert records(decontaminate(docs_df, benchmark_df)) == records(docs_df)[1:]
    assert records(decontaminate(docs_df, benchmark_df.limit(0))) == records(docs_df)
    assert records(decontaminate(frame(spark, []), benchmark_df)) == []


def test_query_matches_reference_sql(spark):
    input_dir = data_dir("sf0.001")
    result_df = queries.benchmark_overlap(spark, input_dir)
    assert assert_matches_sql(result_df, queries_sql.BENCHMARK_OVERLAP, input_dir) > 0
    assert not result_df.filter("contaminated").isEmpty()
