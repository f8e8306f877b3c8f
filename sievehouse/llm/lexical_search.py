"""Ranks documents for a set of queries with BM25 by scanning their text, without building an index.

All query terms are added to one Aho-Corasick automaton, padded with spaces so that only whole terms
match. The first corpus scan computes document frequencies. The second computes term frequencies,
adds each term's score to the queries that contain it, and keeps the top-k documents per query.
Neither document text nor per-document term lists are shuffled or materialized.

Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc

from sievehouse.frames import union_all
from sievehouse.llm.batches import map_batches, iter_row_blocks, broadcast_with_code
from sievehouse.llm.columns import sanitized_text
from sievehouse.llm.ordering import collect_in_chunks
from sievehouse.llm.words import (
    build_translation_table,
    offsets_to_row_indices,
    concat_ranges,
    split_words,
    translate_bytes,
    get_utf8_buffers,
)
from sievehouse.operators.ranking import top_k_per_group
from sievehouse.scratch import coalesce_for_write, written
from sievehouse.specs import KEY

# Query bytes per automaton. Larger query sets are split into batches, each needing two corpus scans.
QUERY_PART_BYTES = 4 * 1024 * 1024

_ALPHANUMERIC = (string.ascii_letters + string.digits).encode()
_LETTERS = build_translation_table(
    bytes(byte for byte in range(128) if byte not in _ALPHANUMERIC), fold_case=True
)
_GUARD = " "

# The recursion depth of pyahocorasick grows with term length, so only the prefix of a longer term is
# added. A prefix match is then resolved by looking up the full term.
_DEEPEST_TERM = 256
_LONG_TERM = -1

_GAINS_PER_STEP = 1 << 22
_CANDIDATES_PER_SORT = 1 << 14

# Reserved indices for the two corpus totals that the first scan reports alongside the term IDs.
_DOCUMENTS, _ALL_TERMS = -2, -1


@dataclass(frozen=True)
class Bm25:
    """BM25 in integer arithmetic, so that scores do not depend on summation order."""

    k1_tenths: int = 8
    b_percent: int = 90

    def weights(self, stats: _CorpusStats) -> np.ndarray:
        """Return each term's inverse document frequency, scaled by 1000."""
        ratios = (
            (2 * stats.documents + 2) / (2 * doc_freq + 1)
            for doc_freq in stats.holders.tolist()
        )
        return np.array(
            [math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64
        )

    def norms(self, doc_lengths: np.ndarray, stats: _CorpusStats) -> np.ndarray:
        """Return length norms, where 100 is an average-length document. Uses Python integers to avoid overflow."""
        scale = self.b_percent * stats.documents
        total_terms = max(stats.terms, 1)
        return np.array(
            [
                100 - self.b_percent + scale * n // total_terms
                for n in doc_lengths.tolist()
            ],
            np.int64,
        )

    def saturated(self, counts: np.ndarray, norms: np.ndarray) -> np.ndarray:
        return 10**9 * counts // (1000 * counts + self.k1_tenths * norms)


def search(
    docs_df: DataFrame, queries_df: DataFrame, top: int = 10, bm25: Bm25 = Bm25()
) -> DataFrame:
    """Return the ``top`` documents (``rank``, ``doc_id``, ``score``) for each query (``item_id``, ``text``).

    Query terms are deduplicated. Only positive scores are returned, so a query with no terms or matches
    yields no rows, and the result is empty if either input is. Ties are broken by ascending ``doc_id``,
    nulls last. A null text has no terms, and documents with no terms are excluded from corpus statistics.
    Duplicate rows are separate documents or queries, regardless of their IDs. Other columns are ignored.
    """
    if top < 1:
        raise ValueError("at least one document must be asked for")
    texts_df = docs_df.select(col("doc_id").cast("bigint"), sanitized_text())
    id_type = queries_df.schema["item_id"].dataType.simpleString()
    query_batches = collect_in_chunks(
        queries_df.select("item_id", sanitized_text()), QUERY_PART_BYTES
    )
    return union_all(
        [
            _search_query_batch(texts_df, batch, id_type, top, bm25)
            for batch in query_batches
        ]
    )


@dataclass(frozen=True)
class _CorpusStats:
    """The number of non-empty documents, the total term count, and each query term's document frequency (``holders``)."""

    documents: int
    terms: int
    holders: np.ndarray


class TermAutomaton:
    """Matches query terms in texts and maps each term to the queries that contain it."""

    def __init__(self, queries: pa.Table) -> None:
        words = split_words(queries["text"].combine_chunks(), _LETTERS)
        self.item_ids = queries["item_id"].combine_chunks()
        self.terms = len(words.vocabulary)
        term_query_pairs = np.unique(
            words.ids << 32 | offsets_to_row_indices(words.bounds)
        )
        self._askers = term_query_pairs & 0xFFFFFFFF
        self._first_asker = np.searchsorted(
            term_query_pairs >> 32, np.arange(self.terms + 1)
        )

        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        self._long_terms = {}
        for term_id, term_bytes in enumerate(words.spellings()):
            term = term_bytes.decode("latin-1")
            if len(term) < _DEEPEST_TERM:
                self._automaton.add_word(_GUARD + term + _GUARD, term_id)
            else:
                self._automaton.add_word(_GUARD + term[:_DEEPEST_TERM], _LONG_TERM)
                self._long_terms[term] = term_id
        self._automaton.make_automaton()

    def scan(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's term count and a three-row array of text index, term ID and term frequency, sorted by text."""
        data, offsets = get_utf8_buffers(texts)
        delimited = np.insert(translate_bytes(data, _LETTERS), offsets, ord(_GUARD))
        offsets = offsets + np.arange(len(offsets))
        is_delimiter = delimited == ord(_GUARD)
        doc_lengths = np.diff(
            np.searchsorted(
                np.flatnonzero(is_delimiter[:-1] & ~is_delimiter[1:]), offsets
            )
        )

        haystack = delimited.tobytes().decode("latin-1")
        matches = self._automaton.iter(haystack) if self.terms else ()
        end_positions, term_ids = (
            np.fromiter(chain.from_iterable(matches), np.int64).reshape(-1, 2).T
        )
        for i in np.flatnonzero(term_ids == _LONG_TERM):
            full_term = haystack[
                end_positions[i]
                + 1
                - _DEEPEST_TERM : haystack.index(_GUARD, end_positions[i])
            ]
            term_ids[i] = self._long_terms.get(full_term, _LONG_TERM)
        doc_term_pairs = (np.searchsorted(offsets, end_positions) - 1) << 32 | term_ids
        unique_pairs, counts = np.unique(
            doc_term_pairs[term_ids != _LONG_TERM], return_counts=True
        )
        return doc_lengths, np.stack(
            [unique_pairs >> 32, unique_pairs & 0xFFFFFFFF, counts]
        )

    def scores(
        self, doc_indices: np.ndarray, term_ids: np.ndarray, term_scores: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Sum term scores by document (row) and query (column), yielding each chunk's start index and score matrix."""
        num_queries = len(self.item_ids)
        chunk_size = max(1, _GAINS_PER_STEP // max(len(self._askers), num_queries, 1))
        for start in np.unique(doc_indices // chunk_size) * chunk_size:
            chunk = slice(*np.searchsorted(doc_indices, [start, start + chunk_size]))
            query_offsets = self._first_asker[term_ids[chunk]]
            query_counts = self._first_asker[term_ids[chunk] + 1] - query_offsets
            flat_indices = (
                np.repeat((doc_indices[chunk] - start) * num_queries, query_counts)
                + self._askers[concat_ranges(query_offsets, query_counts)]
            )
            totals = np.zeros(
                (doc_indices[chunk][-1] - start + 1) * num_queries, np.int64
            )
            np.add.at(totals, flat_indices, np.repeat(term_scores[chunk], query_counts))
            yield start, totals.reshape(-1, num_queries)


class _TopKAccumulator:
    """Tracks the top-k documents per query within one task."""

    def __init__(self, num_queries: int, top: int) -> None:
        self._top = top
        self._to_beat = np.ones(num_queries, np.int64)
        self._candidates = [
            pa.record_batch(
                {
                    name: pa.array([], pa.int64())
                    for name in ("query", "doc_id", "score")
                }
            )
        ]
        self._unsorted = 0

    def offer(self, doc_ids: pa.Array, scores: np.ndarray) -> None:
        doc_indices, query_indices = np.nonzero(scores >= self._to_beat)
        if len(doc_indices):
            new_candidates = {
                "query": query_indices,
                "doc_id": doc_ids.take(doc_indices),
                "score": scores[doc_indices, query_indices],
            }
            self._candidates.append(pa.record_batch(new_candidates))
            self._unsorted += len(doc_indices)
        if self._unsorted > max(_CANDIDATES_PER_SORT, self._top * len(self._to_beat)):
            self.best()

    def best(self) -> pa.RecordBatch:
        sort_keys = [
            ("query", "ascending"),
            ("score", "descending"),
            ("doc_id", "ascending"),
        ]
        candidates = pa.concat_batches(self._candidates).sort_by(sort_keys)
        query_indices = candidates["query"].to_numpy()
        ranks = np.arange(len(candidates)) - np.searchsorted(
            query_indices, query_indices
        )
        is_kth = ranks == self._top - 1
        self._to_beat[query_indices[is_kth]] = candidates["score"].to_numpy()[is_kth]
        self._candidates, self._unsorted = [candidates.filter(ranks < self._top)], 0
        return self._candidates[0]


def _search_query_batch(
    texts_df: DataFrame, queries: pa.Table, id_type: str, top: int, bm25: Bm25
) -> DataFrame:
    spark = texts_df.sparkSession
    automaton = TermAutomaton(queries)
    automaton_broadcast = broadcast_with_code(spark, automaton)
    corpus_stats = _compute_corpus_stats(texts_df, automaton_broadcast, automaton.terms)
    stats_broadcast = broadcast_with_code(
        spark, (corpus_stats, bm25.weights(corpus_stats))
    )

    def compute_partition_top_k(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        scanner, (stats, idf) = automaton_broadcast.value, stats_broadcast.value
        accumulator = _TopKAccumulator(len(scanner.item_ids), top)
        for block in iter_row_blocks(batches):
            doc_lengths, (doc_indices, term_ids, counts) = scanner.scan(block["text"])
            term_scores = idf[term_ids] * bm25.saturated(
                counts, bm25.norms(doc_lengths, stats)[doc_indices]
            )
            for start, scores in scanner.scores(doc_indices, term_ids, term_scores):
                accumulator.offer(block["doc_id"][start:], scores)
        top_docs = accumulator.best()
        yield top_docs.append_column(
            "item_id", scanner.item_ids.take(top_docs["query"])
        )

    candidates_df = map_batches(
        texts_df,
        compute_partition_top_k,
        f"query bigint, doc_id bigint, score bigint, item_id {id_type}",
    )
    order_by = [desc("score"), asc_nulls_last("doc_id")]
    ranked_df = top_k_per_group(
        candidates_df.withColumn(KEY, col("doc_id")), ["query"], order_by, top, "rank"
    )
    return written(
        coalesce_for_write(
            ranked_df.select("item_id", "rank", "doc_id", "score"), top * len(queries)
        )
    ).rows


def _compute_corpus_stats(
    texts_df: DataFrame, automaton_broadcast: Broadcast, num_terms: int
) -> _CorpusStats:
    """Compute corpus statistics. Tasks pre-aggregate by term, so shuffle and collect sizes scale with the queries, not the corpus."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(num_terms + 2, np.int64)
        for block in iter_row_blocks(batches):
            doc_lengths, (_, term_ids, _) = automaton_broadcast.value.scan(
                block["text"]
            )
            np.add.at(totals, term_ids, 1)
            totals[[_DOCUMENTS, _ALL_TERMS]] += (
                np.count_nonzero(doc_lengths),
                doc_lengths.sum(),
            )
        nonzero_indices = np.flatnonzero(totals)
        yield pa.record_batch(
            {"term": nonzero_indices, "total": totals[nonzero_indices]}
        )

    partial_counts_df = map_batches(
        texts_df.select("text"), count_partition, "term bigint, total bigint"
    )
    term_totals = (
        partial_counts_df.groupBy("term").agg(F.sum("total").alias("total")).toArrow()
    )
    totals = np.zeros(num_terms + 2, np.int64)
    totals[term_totals["term"].to_numpy()] = term_totals["total"].to_numpy()
    return _CorpusStats(
        int(totals[_DOCUMENTS]), int(totals[_ALL_TERMS]), totals[:num_terms]
    )
