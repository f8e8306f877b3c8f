"""Detect benchmark text in a training corpus with suffix arrays and remove the contaminated documents.

Each task splits its documents into shards of a few megabytes, builds a suffix array per shard and
searches it for every suffix of the benchmark. The corpus is not shuffled, and words are compared exactly.
A prefilter skips the search if no suffix of the shard starts with the same few words, so a large
benchmark costs little more than a small one.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Positions are
zero-based word offsets.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import cached_property
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    greatest,
    lit,
    sha2,
    size,
    sort_array,
    struct,
)

from sievehouse.frames import union_all
from sievehouse.llm.batches import (
    annotate,
    iter_text_blocks,
    map_batches,
    broadcast_with_code,
)
from sievehouse.llm.columns import unique_column_names, sanitized_text
from sievehouse.llm.ordering import collect_in_chunks
from sievehouse.llm.suffix_array import (
    SEPARATOR_ID,
    SuffixArray,
    compute_match_lengths,
    hash_prefixes,
)
from sievehouse.llm.words import (
    build_translation_table,
    lengths_to_offsets,
    build_span_mask,
    offsets_to_row_indices,
    concat_ranges,
    split_words,
)
from sievehouse.operators.joins import join_lookup
from sievehouse.scratch import written

SHARD_BYTES = 4 * 1024 * 1024

# Larger benchmarks are split into chunks of this size, with one pass over the corpus per chunk.
BENCHMARK_PART_BYTES = 16 * 1024 * 1024

_OPENING_WORDS = 4

_ALPHANUMERIC = (string.ascii_letters + string.digits).encode()
_LETTERS = build_translation_table(
    bytes(byte for byte in range(128) if byte not in _ALPHANUMERIC), fold_case=True
)
_OVERLAPS = "array<struct<start: bigint, end: bigint, passage: string>>"
_MATCH = "struct<length: bigint, start: bigint>"


def find_overlaps(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Add ``n_words``, the ``overlaps`` with a benchmark of ``item_id`` and ``text``, and ``n_hit``.

    A window is ``window`` consecutive words of an item, or the whole item if it is shorter. An overlap is
    a maximal span ``[start, end)`` of windows that belong to the same set of items, and ``n_hit`` counts
    the words covered by any overlap. An overlap's ``passage`` is its first window and represents all of
    those items, so a template shared by thousands is listed once; ``resolve_matched_items`` returns their
    ids. Items without words match nothing. Rows with duplicate or null ids are all searched for.

    ``longest_match`` is the ``length`` and ``start`` of the longest exact match with an item that contains
    a full window. Ties go to the last match, and it is null if there is no overlap.
    """
    schema = f"n_words bigint, overlaps {_OVERLAPS}, longest_match {_MATCH}"
    chunks = _parts(benchmark, window)
    result_df = annotate(docs, schema, next(chunks).overlaps, SHARD_BYTES)

    digest_col, extra_overlaps_col, extra_match_col = unique_column_names(
        result_df, "digest", "more", "longer"
    )
    text_digest = sha2(sanitized_text(), 256).alias(digest_col)
    chunk_dfs = (
        annotate(docs.select("text"), schema, chunk.overlaps, SHARD_BYTES)
        for chunk in chunks
    )
    columns = [
        text_digest,
        col("longest_match").alias(extra_match_col),
        explode("overlaps").alias(extra_overlaps_col),
    ]
    hit_dfs = [
        written(chunk_df.select(*columns).distinct()).rows for chunk_df in chunk_dfs
    ]
    if hit_dfs:
        hits_by_digest = (
            union_all(hit_dfs)
            .groupBy(digest_col)
            .agg(
                collect_list(extra_overlaps_col).alias(extra_overlaps_col),
                F.max(extra_match_col).alias(extra_match_col),
            )
        )
        result_df = join_lookup(
            result_df.withColumn(digest_col, text_digest), hits_by_digest, [digest_col]
        )
        merged_overlaps = sort_array(
            concat("overlaps", coalesce(extra_overlaps_col, array()))
        )
        result_df = result_df.withColumns(
            {
                "overlaps": merged_overlaps,
                "longest_match": greatest("longest_match", extra_match_col),
            }
        )
        result_df = result_df.drop(digest_col, extra_overlaps_col, extra_match_col)
    return result_df.withColumn("n_hit", _count_covered_words(col("overlaps")))


def extract_passages(benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Return each distinct benchmark window as a ``passage``, with the ``item_ids`` (as strings) that contain it."""

    def extract_windows(texts: pa.Array) -> dict:
        words = split_words(texts, _LETTERS)
        widths, counts = _get_window_dimensions(np.diff(words.bounds), window)
        passages = _decode_word_ids(
            words.vocabulary,
            words.ids,
            concat_ranges(words.bounds[:-1], counts),
            widths.repeat(counts),
        )
        return {
            "windows": pa.ListArray.from_arrays(lengths_to_offsets(counts), passages)
        }

    windows_df = annotate(
        benchmark.select(col("item_id").cast("string"), "text"),
        "windows array<string>",
        extract_windows,
    )
    by_passage = windows_df.select(
        "item_id", explode("windows").alias("passage")
    ).groupBy("passage")
    return by_passage.agg(collect_set("item_id").alias("item_ids"))


def passage_set() -> Column:
    """Return a hash key that is equal for rows whose ``overlaps`` have the same set of passages."""
    return sha2(
        array_join(sort_array(array_distinct("overlaps.passage")), "\n"), 256
    ).alias("passage_set")


def resolve_matched_items(
    overlaps_df: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return the sorted ``item_ids`` for each distinct ``passage_set`` among the rows with overlaps."""
    keyed_df = overlaps_df.filter(size("overlaps") > 0).select(
        passage_set(), "overlaps"
    )
    passages_df = keyed_df.select(
        "passage_set", explode("overlaps.passage").alias("passage")
    ).distinct()
    items_df = join_lookup(
        passages_df, extract_passages(benchmark, window), ["passage"], "inner"
    ).withColumn("id", explode("item_ids"))
    return items_df.groupBy("passage_set").agg(
        sort_array(collect_set("id")).alias("item_ids")
    )


def decontaminate(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Drop rows whose text contains a benchmark window. All others, including texts without words, are kept unchanged."""
    (row_col,) = unique_column_names(docs, "row")
    overlaps_df = find_overlaps(
        docs.select("doc_id", "text", struct("*").alias(row_col)), benchmark, window
    )
    return overlaps_df.filter(size("overlaps") == 0).select(f"{row_col}.*")


def find_longest_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return the longest exact match anywhere in the corpus for each ``item_id``.

    The match spans ``length`` words from ``item_start``, and ``doc_id`` and ``doc_start`` locate one
    occurrence. Ties go to the earliest match in the item. Items that share no word with the corpus
    are omitted.
    """
    texts_df = docs.select(col("doc_id").cast("bigint"), sanitized_text())

    def search_chunk(chunk: _BenchmarkIndex) -> DataFrame:
        broadcast_chunk = broadcast_with_code(docs.sparkSession, chunk)

        def search_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                doc_ids = batch["doc_id"]
                for shard in iter_text_blocks(batch["text"], SHARD_BYTES):
                    yield broadcast_chunk.value.longest(shard, doc_ids[: len(shard)])
                    doc_ids = doc_ids[len(shard) :]

        schema = "item_id string, length bigint, item_start bigint, doc_id bigint, doc_start bigint"
        return written(
            select_longest_per_item(map_batches(texts_df, search_shards, schema))
        ).rows

    def select_longest_per_item(matches_df: DataFrame) -> DataFrame:
        match = struct(
            (-col("length")).alias("order"),
            "length",
            "item_start",
            "doc_id",
            "doc_start",
        )
        return (
            matches_df.groupBy("item_id")
            .agg(F.min(match).alias("best"))
            .select("item_id", "best.*")
            .drop("order")
        )

    return select_longest_per_item(
        union_all(search_chunk(chunk) for chunk in _parts(benchmark, window=1))
    )


def _parts(benchmark: DataFrame, window: int) -> Iterator[_BenchmarkIndex]:
    """Lazily collect and index the benchmark in chunks of bounded size. Always yields at least one chunk."""
    if window < 1:
        raise ValueError("a window has at least one word")
    items_df = benchmark.select(col("item_id").cast("string"), sanitized_text())
    return (
        _BenchmarkIndex(chunk, window)
        for chunk in collect_in_chunks(items_df, BENCHMARK_PART_BYTES)
    )


def _count_covered_words(overlaps: Column) -> Column:
    def make_accumulator(word_count: Column, max_end: Column) -> Column:
        return struct(
            word_count.cast("bigint").alias("words"),
            max_end.cast("bigint").alias("reach"),
        )

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = greatest(span.end, acc.reach)
        return make_accumulator(
            acc.words + max_end - greatest(span.start, acc.reach), max_end
        )

    return aggregate(
        overlaps, make_accumulator(lit(0), lit(0)), merge_span, lambda acc: acc.words
    )


class _WordIdSequence:
    """Concatenated word ids of several texts, with a separator after each text."""

    def __init__(self, ids: np.ndarray, offsets: np.ndarray) -> None:
        self.ids = np.insert(ids, offsets[1:], SEPARATOR_ID)
        self.lengths = np.diff(offsets)
        self.bounds = offsets + np.arange(len(offsets))

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each position to the index of its text and its offset within that text."""
        text_indices = np.searchsorted(self.bounds, positions, side="right") - 1
        return text_indices, positions - self.bounds[text_indices]


class _BenchmarkIndex:
    """Tokenized benchmark items to match against shards of the training corpus."""

    def __init__(self, items: pa.Table, window: int) -> None:
        words = split_words(items["text"].combine_chunks(), _LETTERS)
        self._item_ids = items["item_id"].combine_chunks()
        self._vocabulary = words.vocabulary
        self._items = _WordIdSequence(words.ids, words.bounds)
        self._window = window

    def overlaps(self, texts: pa.Array) -> dict:
        shard, suffix_array, positions = self._index(texts)
        hit_arrays = [np.zeros((3, 0), np.int64)]
        hit_items = [np.zeros(0, np.int64)]
        item_set_ids = {}
        for length, starts, low, high in suffix_array.narrow(
            self._items.ids, self._possible_starts(suffix_array)
        ):
            items, _ = self._items.locate(starts)
            is_full_window = (
                np.minimum(self._items.lengths[items], self._window) == length
            )
            # Identical windows share a suffix range, so emit it once for all the items that contain them.
            low, high, items = np.unique(
                np.stack([low, high, items])[:, is_full_window], axis=1
            )
            low, first_indices, item_counts = np.unique(
                low, return_index=True, return_counts=True
            )
            group_ids = items[first_indices]
            occurrences = high[first_indices] - low
            for shared_window in np.flatnonzero(item_counts > 1):
                window_items = items[first_indices[shared_window] :][
                    : item_counts[shared_window]
                ]
                group_ids[shared_window] = item_set_ids.setdefault(
                    window_items.tobytes(), -1 - len(item_set_ids)
                )
            hit_starts = positions[
                suffix_array.suffixes[concat_ranges(low, occurrences)]
            ]
            hit_arrays.append(
                np.stack(
                    [np.repeat(group_ids, occurrences), hit_starts, hit_starts + length]
                )
            )
            hit_items.append(items)
            if length == self._window:
                break
        hits = np.hstack(hit_arrays)
        widths, starts, ends = _merge_adjacent_windows(*hits)
        doc_indices, doc_starts = shard.locate(starts)
        spans = [
            doc_starts,
            doc_starts + ends - starts,
            _decode_word_ids(self._vocabulary, shard.ids, starts, widths),
        ]
        spans = pa.StructArray.from_arrays(spans, ["start", "end", "passage"])
        offsets = np.searchsorted(doc_indices, np.arange(len(texts) + 1))
        return {
            "n_words": shard.lengths,
            "overlaps": pa.ListArray.from_arrays(offsets, spans),
            "longest_match": self._longest_per_text(
                shard, np.concatenate(hit_items), *hits[1:]
            ),
        }

    def longest(self, texts: pa.Array, doc_ids: pa.Array) -> pa.RecordBatch:
        shard, suffix_array, positions = self._index(texts)
        lengths, match_starts = np.zeros((2, len(self._items.ids)), np.int64)
        for length, starts, low, _ in suffix_array.narrow(self._items.ids):
            lengths[starts], match_starts[starts] = (
                length,
                positions[suffix_array.suffixes[low]],
            )
        best_starts = np.lexsort(
            (-lengths, offsets_to_row_indices(self._items.bounds))
        )[self._items.bounds[:-1]]
        best_starts = best_starts[lengths[best_starts] > 0]
        (items, item_starts), (doc_indices, doc_starts) = self._items.locate(
            best_starts
        ), shard.locate(match_starts[best_starts])
        columns = [
            self._item_ids.take(items),
            lengths[best_starts],
            item_starts,
            doc_ids.take(doc_indices),
            doc_starts,
        ]
        return pa.record_batch(
            columns, ["item_id", "length", "item_start", "doc_id", "doc_start"]
        )

    def _possible_starts(self, suffix_array: SuffixArray) -> np.ndarray:
        """Return the start positions of candidate windows, excluding those that cannot occur in the shard."""
        starts, prefix_hashes, too_short = self._openings
        return starts[
            too_short
            | suffix_array.may_open_with(
                prefix_hashes, min(_OPENING_WORDS, self._window)
            )
        ]

    @cached_property
    def _openings(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each window's start position, its prefix hash, and whether it is shorter than the prefix."""
        prefix_length, (widths, counts) = min(
            _OPENING_WORDS, self._window
        ), _get_window_dimensions(self._items.lengths, self._window)
        starts = concat_ranges(self._items.bounds[:-1], counts)
        return (
            starts,
            hash_prefixes(self._items.ids, prefix_length)[starts],
            np.repeat(widths < prefix_length, counts),
        )

    def _longest_per_text(
        self,
        shard: _WordIdSequence,
        items: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> pa.Array:
        """Extend the matched windows and return the longest match per text, searching only matched words and items."""
        matched_word_ids, positions = _collapse_breaks(
            np.where(
                build_span_mask(starts, ends, len(shard.ids)), shard.ids, SEPARATOR_ID
            )
        )
        items = np.unique(items)
        patterns = self._items.ids[
            concat_ranges(self._items.bounds[items], self._items.lengths[items] + 1)
        ]
        lengths = compute_match_lengths(matched_word_ids, patterns)[
            np.searchsorted(positions, starts)
        ]
        lengths = np.where(ends - starts < self._window, ends - starts, lengths)
        text_indices, text_starts = shard.locate(starts)
        packed_best = np.zeros(len(shard.lengths), np.int64)
        np.maximum.at(packed_best, text_indices, lengths * len(shard.ids) + text_starts)
        fields = np.divmod(packed_best, len(shard.ids))
        return pa.StructArray.from_arrays(
            fields, ["length", "start"], mask=pa.array(packed_best == 0)
        )

    def _index(
        self, texts: pa.Array
    ) -> tuple[_WordIdSequence, SuffixArray, np.ndarray]:
        """Return the tokenized shard, its suffix array, and the shard position of each indexed word.

        A match cannot include a word outside the benchmark vocabulary, so each run of those becomes one separator.
        """
        words = split_words(texts, _LETTERS)
        benchmark_word_ids = np.fromiter(
            map(self._word_ids.get, words.spellings(), repeat(SEPARATOR_ID)), np.int64
        )
        shard = _WordIdSequence(benchmark_word_ids[words.ids], words.bounds)
        ids, positions = _collapse_breaks(shard.ids)
        return shard, SuffixArray(ids), positions

    @cached_property
    def _word_ids(self) -> dict[bytes, int]:
        return {
            word: word_id for word_id, word in enumerate(self._vocabulary.to_pylist())
        }


def _get_window_dimensions(
    lengths: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window width and window count for items of the given lengths in words."""
    widths = np.minimum(lengths, window)
    return widths, np.where(widths, lengths - widths + 1, 0)


def _collapse_breaks(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keep one separator after each run of words, and return the remaining ids with their original positions."""
    is_word = ids != SEPARATOR_ID
    positions = np.flatnonzero(is_word | np.roll(is_word, 1))
    return ids[positions], positions


def _decode_word_ids(
    vocabulary: pa.Array, ids: np.ndarray, starts: np.ndarray, widths: np.ndarray
) -> pa.Array:
    """Decode spans of word ids into space-separated strings."""
    words = vocabulary.take(ids[concat_ranges(starts, widths)]).cast(pa.string())
    return pc.binary_join(
        pa.ListArray.from_arrays(lengths_to_offsets(widths), words), " "
    )


def _merge_adjacent_windows(
    group_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Merge overlapping or adjacent windows in each group. Return each span's window width, start and end, sorted by start."""
    group_ids, starts, ends = np.stack([group_ids, starts, ends])[
        :, np.lexsort((starts, group_ids))
    ]
    is_boundary = np.ones(len(group_ids) + 1, bool)
    is_boundary[1:-1] = (group_ids[1:] != group_ids[:-1]) | (starts[1:] > ends[:-1])
    spans = np.stack(
        [
            (ends - starts)[is_boundary[:-1]],
            starts[is_boundary[:-1]],
            ends[is_boundary[1:]],
        ]
    )
    return spans[:, np.lexsort((spans[2], spans[1]))]
