"""Exact substring deduplication of a corpus using prefix-partitioned suffix trees.

1. Measure the size of the suffixes under each one-word prefix, two-word prefix, and so on. Prefixes too
   large for one group are extended, and the rest are hash-partitioned into groups of about ``group_bytes``.
2. Each task builds the subtrees for one group at a time. Their deep internal nodes are the repeats.
3. Join the repeated spans back to their documents and remove them.

Tasks have no random access to the corpus, so each suffix must be shuffled with its words. Doing that for
every suffix would shuffle the corpus size times the window length, so the trees are sparse. Each window
selects one *anchor* (a minimizer) based only on its content, so identical windows select the same anchor.
Only suffixes that start at an anchor are indexed, along with the windows that selected it, which totals
about three times the corpus size. No repeats are missed, and the trees compare actual words, not hashes.

Words are split on ASCII whitespace and compared without normalization. Positions are 0-based word offsets.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    get,
    inline,
    isnull,
    lit,
    octet_length,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType
from xxhash import xxh64_intdigest

from sievehouse.llm.batches import map_batches, iter_row_blocks, broadcast_with_code
from sievehouse.llm.columns import let, unique_column_names, sanitized_text
from sievehouse.llm.suffix_tree import to_sort_keys, find_maximal_repeats, runs
from sievehouse.llm.words import (
    build_binary_array,
    lengths_to_offsets,
    concat_ranges,
    split_words,
    get_utf8_buffers,
)
from sievehouse.operators.joins import join_lookup
from sievehouse.scratch import coalesce_for_write, written

GROUP_BYTES = 24 * 1024 * 1024

# Approximate number of times each word is shuffled, and the number of maximum-size prefixes per group.
_COPIES = 3.2
_PREFIXES_PER_GROUP = 4

# A large corpus has far more groups than a stage can have tasks, so a task may process several in sequence.
_MOST_TASKS = 50_000

_BLOCK_BYTES = 4 * 1024 * 1024
_ROLL = np.uint64(0x9E3779B97F4A7C15)
_DIGEST_BYTES = 12
_COMPRESSION_LEVEL = 6

# Metadata shuffled with each suffix: row digest, start position, words before the anchor, word count and skew flag.
_ORIGIN = np.dtype(
    [
        ("row", "<u4", 3),
        ("first", "<i4"),
        ("lead", "<i4"),
        ("words", "<i4"),
        ("crowded", "?"),
    ]
)
_FINDINGS = "row binary, start bigint, end bigint, unless_alone binary"
_CUT = "n_words bigint, n_removed bigint, kept_text string"


def remove_repeats(
    docs: DataFrame, window: int = 50, group_bytes: int = GROUP_BYTES
) -> DataFrame:
    """Remove repeated passages, adding the columns ``n_words``, ``repeats``, ``n_removed`` and ``kept_text``.

    A word is removed if it is part of ``window`` consecutive words that also occur at another position, in
    any document. All occurrences are removed, including the first. ``repeats`` holds the maximal spans as
    half-open ``[start, end)`` ranges, ``n_removed`` counts their words, and ``kept_text`` joins the
    remaining words with single spaces.

    Null, empty and short texts have no repeats. Duplicate rows count as repeats, and ids do not affect
    the result. Neither does ``group_bytes``, the target amount of text that a task indexes at once.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    row_col, spans_col, result_col = unique_column_names(docs, "row", "spans", "cut")
    texts = docs.select(_row_digest().alias("row"), sanitized_text())
    row_count, total_bytes = texts.agg(
        count("*"), coalesce(F.sum(octet_length("text")), lit(0))
    ).first()
    spans_df = _find_repeated_spans(
        texts, _plan_prefix_groups(texts, total_bytes, window, group_bytes)
    )
    spans_df = written(coalesce_for_write(spans_df, row_count)).rows.toDF(
        row_col, spans_col
    )

    result_schema = StructType.fromDDL(_CUT)
    arrow_type = to_arrow_type(result_schema)

    @arrow_udf(result_schema)
    def remove_spans_udf(contents: pa.Array, doc_spans: pa.Array) -> pa.Array:
        return pa.array(
            map(
                _remove_spans,
                contents.cast(pa.large_binary()).to_pylist(),
                doc_spans.to_pylist(),
            ),
            arrow_type,
        )

    return (
        join_lookup(
            docs.withColumn(row_col, _row_digest()),
            spans_df.hint("shuffle_hash"),
            [row_col],
        )
        .withColumn("repeats", coalesce(spans_col, array()))
        .withColumn(
            result_col,
            remove_spans_udf.asNondeterministic()(sanitized_text(), "repeats"),
        )
        .withColumns({name: col(result_col)[name] for name in result_schema.names})
        .drop(row_col, spans_col, result_col)
    )


class AnchoredSuffixes:
    """The sparse set of suffixes indexed for a block of texts.

    A window's anchor is the start of its ``depth``-word n-gram with the smallest hash, leftmost on ties.
    The windows that share an anchor cover ``[firsts, ends)``, as word positions in the block. ``prefixes``
    has one row of hashes for each prefix length up to ``depth``.
    """

    def __init__(self, texts: pa.Array, window: int) -> None:
        words, depth = split_words(texts), window // 6 + 1
        hashes = np.fromiter(map(xxh64_intdigest, words.spellings()), np.uint64)[
            words.ids
        ]
        minimizers = hashes
        for offset in range(1, depth):
            minimizers = minimizers[:-1] * _ROLL + hashes[offset:]
        minimizers = minimizers >> 32 << 32 | np.arange(
            len(minimizers), dtype=np.uint64
        )
        covered = 1
        while step := min(covered, window - depth + 1 - covered):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            covered = covered + step

        window_starts = concat_ranges(
            words.bounds[:-1], np.maximum(np.diff(words.bounds) - window + 1, 0)
        )
        window_anchors = (minimizers[window_starts] & 0xFFFFFFFF).astype(np.int64)
        boundaries = np.flatnonzero(np.diff(window_anchors, prepend=-1, append=-1))
        self.anchors = window_anchors[boundaries[:-1]]
        self.firsts = window_starts[boundaries[:-1]]
        self.ends = window_starts[boundaries[1:] - 1] + window
        prefixes = hashes[self.anchors + np.arange(depth)[:, None]]
        for length in range(1, depth):
            prefixes[length] += prefixes[length - 1] * _ROLL
        self.prefixes = (prefixes >> 2).astype(np.int64)

        self.words = words
        self.byte_places = lengths_to_offsets(
            pc.binary_length(words.vocabulary).to_numpy()[words.ids] + 1
        )

    def spelled(self) -> bytes:
        """Return the block's words, each followed by one space, matching the offsets in ``byte_places``."""
        empty, space = (pa.scalar(value, pa.large_binary()) for value in (b"", b" "))
        spaced_words = pc.binary_join_element_wise(self.words.vocabulary, empty, space)
        return get_utf8_buffers(spaced_words.take(self.words.ids))[0].tobytes()


@dataclass(frozen=True)
class PrefixGroups:
    """Assigns suffixes to groups. Each of the sorted ``heavy`` prefixes is up to ``shares`` times the size limit.

    There are at most a few dozen heavy prefixes per group, under a kilobyte, so they can be broadcast.
    """

    window: int
    groups: int
    heavy: np.ndarray
    shares: np.ndarray

    def assign(
        self, prefixes: np.ndarray, salts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each suffix's group, keyed on its shortest non-heavy prefix, and whether it is skewed.

        A suffix is skewed (``crowded``) if all its prefixes are heavy, as with boilerplate or widely
        copied text. Skewed suffixes are salted across several groups.
        """
        heavy_indices = np.searchsorted(self.heavy, prefixes)
        heavy_lengths = np.logical_and.accumulate(
            self.heavy[heavy_indices] == prefixes
        ).sum(axis=0)
        is_skewed = heavy_lengths == len(prefixes)
        group_ids = (
            prefixes[heavy_lengths - is_skewed, np.arange(len(salts))] % self.groups
        )
        group_ids[is_skewed] += (
            salts[is_skewed] % self.shares[heavy_indices[-1, is_skewed]]
        )
        return group_ids % self.groups, is_skewed


def _plan_prefix_groups(
    texts: DataFrame, size: int, window: int, group_bytes: int
) -> PrefixGroups:
    """Choose the number of groups and find the heavy prefixes by estimating the bytes shuffled for each.

    Each block reports the prefixes that exceed its share of half the limit, and a prefix is heavy if its
    reported total exceeds the other half. This guarantees that no other prefix exceeds the limit.
    """
    min_groups = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_groups = max(min_groups, math.ceil(_COPIES * size / group_bytes))
    limit_per_byte = _COPIES / num_groups / _PREFIXES_PER_GROUP

    def measure_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_row_blocks(batches, _BLOCK_BYTES):
            suffixes = AnchoredSuffixes(block["text"], window)
            suffix_bytes = (
                suffixes.byte_places[suffixes.ends]
                - suffixes.byte_places[suffixes.firsts]
            )
            prefixes, inverse = np.unique(
                suffixes.prefixes.ravel(), return_inverse=True
            )
            prefix_bytes = np.bincount(
                inverse, np.tile(suffix_bytes, len(suffixes.prefixes))
            ).astype(np.int64)
            is_candidate = (
                prefix_bytes
                > limit_per_byte * len(get_utf8_buffers(block["text"])[0]) / 2
            )
            yield pa.record_batch(
                {"prefix": prefixes[is_candidate], "bytes": prefix_bytes[is_candidate]}
            )

    sizes_df = map_batches(
        texts.select("text"), measure_prefixes, "prefix bigint, bytes bigint"
    )
    shares_df = sizes_df.groupBy("prefix").agg(
        ceil(F.sum("bytes") / (limit_per_byte * size) + 0.5).alias("shares")
    )
    heavy = shares_df.where("shares > 1").toArrow().sort_by("prefix")
    sentinel = np.iinfo(np.int64).max
    return PrefixGroups(
        window,
        num_groups,
        np.append(heavy["prefix"].to_numpy(), sentinel),
        heavy["shares"].to_numpy(),
    )


def _find_repeated_spans(texts: DataFrame, plan: PrefixGroups) -> DataFrame:
    """Return the sorted, merged repeated spans for each ``row`` that has any."""
    broadcast_plan = broadcast_with_code(texts.sparkSession, plan)
    window = plan.window

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_row_blocks(batches, _BLOCK_BYTES):
            yield from _pack_suffixes(block, broadcast_plan.value)

    def find_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group_batches in _iter_groups(batches):
            yield from _SuffixGroup(group_batches).findings(window)
            pa.default_memory_pool().release_unused()

    packed_df = map_batches(
        texts, pack_batches, "group int, origins binary, words binary"
    )
    num_tasks = min(plan.groups, _MOST_TASKS)
    partitioned_df = packed_df.repartitionById(
        num_tasks, col("group") % num_tasks
    ).sortWithinPartitions("group")
    matches_df = map_batches(partitioned_df, find_matches, _FINDINGS)
    # Group confirmed matches by row and candidates by window digest. Each salted group emits a window at most once.
    is_confirmed = isnull("unless_alone")
    collected_spans = collect_set(struct("row", "start", "end")).alias("places")
    return (
        matches_df.groupBy("unless_alone", when(is_confirmed, col("row")))
        .agg(count("*").alias("groups"), collected_spans)
        .where(is_confirmed | (col("groups") > 1))
        .select(
            inline(
                when(is_confirmed, _merge_spans(col("places"))).otherwise(col("places"))
            )
        )
        .groupBy("row")
        .agg(collected_spans)
        .select(
            "row",
            transform(_merge_spans(col("places")), lambda span: span.dropFields("row")),
        )
    )


def _merge_spans(row_spans: Column) -> Column:
    """Merge a row's overlapping or adjacent spans. A gap occurs where the n-th sorted end precedes the next start."""

    def merge_sorted(starts: Column, ends: Column) -> Column:
        merged_starts = F.filter(
            starts, lambda start, i: coalesce(start > get(ends, i - 1), lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: coalesce(end < get(starts, i + 1), lit(True))
        )
        row = row_spans[0].row.alias("row")
        return zip_with(
            merged_starts,
            merged_ends,
            lambda start, end: struct(row, start.alias("start"), end.alias("end")),
        )

    sorted_bounds = array(sort_array(row_spans.start), sort_array(row_spans.end))
    return let(sorted_bounds, lambda bounds: merge_sorted(bounds[0], bounds[1]))


def _pack_suffixes(
    block: pa.RecordBatch, plan: PrefixGroups
) -> Iterator[pa.RecordBatch]:
    """Serialize and compress a block's suffixes into one row per group."""
    suffixes = AnchoredSuffixes(block["text"], plan.window)
    if not len(suffixes.anchors):
        return
    doc_indices = (
        np.searchsorted(suffixes.words.bounds, suffixes.anchors, side="right") - 1
    )
    origins = np.zeros(len(doc_indices), _ORIGIN)
    origins["row"] = (
        get_utf8_buffers(block["row"])[0]
        .view("<u4")
        .reshape(len(block), -1)[doc_indices]
    )
    origins["first"] = suffixes.firsts - suffixes.words.bounds[doc_indices]
    origins["lead"], origins["words"] = (
        suffixes.anchors - suffixes.firsts,
        suffixes.ends - suffixes.firsts,
    )
    salts = (
        (origins["row"][:, 0] + origins["first"].astype(np.uint64)) * _ROLL >> 32
    ).astype(np.int64)
    group_ids, origins["crowded"] = plan.assign(suffixes.prefixes, salts)

    order = np.argsort(group_ids, kind="stable")
    distinct_groups, group_starts = np.unique(group_ids[order], return_index=True)
    indices_by_group = np.split(order, group_starts[1:])
    block_text = suffixes.spelled()
    compress = zstandard.ZstdCompressor(_COMPRESSION_LEVEL).compress
    starts = suffixes.byte_places[suffixes.firsts]
    stops = suffixes.byte_places[suffixes.ends]

    def concat_words(indices: np.ndarray) -> bytes:
        return b"".join(
            map(
                block_text.__getitem__,
                map(slice, starts[indices].tolist(), stops[indices].tolist()),
            )
        )

    yield pa.record_batch(
        {
            "group": distinct_groups.astype(np.int32),
            "origins": [
                compress(origins[indices].tobytes()) for indices in indices_by_group
            ],
            "words": [compress(concat_words(indices)) for indices in indices_by_group],
        }
    )


def _iter_groups(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Yield an iterator of batches per group. The input must be sorted by group, and a group may span batches."""

    def split_by_group() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            boundaries = np.flatnonzero(
                np.diff(batch["group"].to_numpy(), prepend=-1, append=-1)
            )
            yield from (batch[start:stop] for start, stop in pairwise(boundaries))

    return (
        group_batches
        for _, group_batches in groupby(
            split_by_group(), lambda chunk: chunk["group"][0].as_py()
        )
    )


class _SuffixGroup:
    """The suffixes of one group, with their words dictionary-encoded."""

    def __init__(self, batches: Iterator[pa.RecordBatch]) -> None:
        decompress = zstandard.ZstdDecompressor().decompress
        origins = []
        words = []
        for batch in batches:
            origins += map(decompress, batch["origins"].to_pylist())
            texts = pa.array(
                [decompress(payload)[:-1] for payload in batch["words"].to_pylist()],
                pa.binary(),
            )
            words.append(pc.split_pattern(texts, b" ").flatten())
        encoded_chunks = pa.chunked_array(words).dictionary_encode().chunks
        self._vocabulary = encoded_chunks[-1].dictionary
        self._ids = np.concatenate(
            [chunk.indices.to_numpy() for chunk in encoded_chunks]
        )
        self._origins = np.frombuffer(b"".join(origins), _ORIGIN)
        self._firsts = lengths_to_offsets(self._origins["words"])[:-1]

    def findings(self, window: int) -> Iterator[pa.RecordBatch]:
        """Yield the confirmed repeats within this group, then the candidate windows that may match in another."""
        anchor_offsets = self._origins["lead"]
        ids = self._ids
        anchors = self._firsts + anchor_offsets
        suffixes = runs(ids, anchors, self._origins["words"] - anchor_offsets)
        left, right = find_maximal_repeats(
            suffixes, runs(ids[::-1], len(ids) - anchors, anchor_offsets), window
        )
        matched = np.flatnonzero(right)
        yield self._placed(
            matched,
            (anchor_offsets - left)[matched],
            (anchor_offsets + right)[matched],
            [None] * len(matched),
        )

        candidates = self._crowded_windows(window)
        suffix_indices, starts = (
            np.array(list(candidates.values()), np.int64).reshape(-1, 2).T
        )
        yield self._placed(suffix_indices, starts, starts + window, list(candidates))

    def _crowded_windows(self, window: int) -> dict[bytes, tuple[int, int]]:
        """Map the digest of each distinct window in the skewed suffixes to one (suffix index, offset) occurrence."""
        skewed_indices = np.flatnonzero(self._origins["crowded"])
        lengths = self._origins["words"]
        rows = runs(self._ids, self._firsts[skewed_indices], lengths[skewed_indices])
        occurrences = {}
        for row_index in np.unique(to_sort_keys(rows), return_index=True)[1]:
            suffix_index = skewed_indices[row_index]
            words = self._vocabulary.take(
                rows[row_index, : lengths[suffix_index]]
            ).to_pylist()
            for start in range(len(words) - window + 1):
                digest = hashlib.sha256(
                    b" ".join(words[start : start + window])
                ).digest()
                occurrences[digest[:_DIGEST_BYTES]] = suffix_index, start
        return occurrences

    def _placed(
        self,
        suffix_indices: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        digests: list,
    ) -> pa.RecordBatch:
        origins = self._origins[suffix_indices]
        row_digests = build_binary_array(
            np.ascontiguousarray(origins["row"]).ravel(),
            _DIGEST_BYTES * np.arange(len(origins) + 1),
        )
        return pa.record_batch(
            {
                "row": row_digests.cast(pa.binary()),
                "start": starts + origins["first"],
                "end": ends + origins["first"],
                "unless_alone": pa.array(digests, pa.binary()),
            }
        )


def _remove_spans(text: bytes, spans: list[dict[str, int]]) -> dict:
    words, kept_words, prev_end = text.split(), [], 0
    for span in spans:
        kept_words += words[prev_end : span["start"]]
        prev_end = span["end"]
    kept_words += words[prev_end:]
    return {
        "n_words": len(words),
        "n_removed": len(words) - len(kept_words),
        "kept_text": b" ".join(kept_words),
    }


def _row_digest() -> Column:
    """Hash the id and text into a join key. Rows that share both have the same repeats, so they can share a key."""
    content = concat(
        coalesce(col("doc_id").cast("string"), lit("")), lit(":"), sanitized_text()
    )
    return substring(unhex(sha2(content, 256)), 1, _DIGEST_BYTES)
