"""Group spelling variants under their most frequent form, using finite-state composition.

Two words are *near* if their edit distance is one: a single inserted, deleted or substituted code point.
These pairs are found by composing the vocabulary's acceptor, a one-edit transducer and the acceptor again.

No task holds the whole vocabulary. Pairs are partitioned by the length of their shorter word, and each
partition is one initial state of a task's acceptor. An oversized partition is split by edit position: words
with an edit in one half are identical in the other, so that half becomes part of the partition key and only
the characters that may still differ go into the acceptor. Splitting repeats until every partition fits.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    struct,
    translate,
    when,
)

from sievehouse.frames import union_all
from sievehouse.llm.acceptor import Acceptor, find_one_edit_pairs
from sievehouse.llm.columns import sanitized_text
from sievehouse.llm.words import lengths_to_offsets
from sievehouse.operators.joins import join_lookup
from sievehouse.scratch import CountedFrame, coalesce_for_write, written

# A sequence of ASCII and Latin-1 letters.
WORD_PATTERN = r"[A-Za-zÀ-ÿ]+"

MAX_PARTITION_WORDS = 20_000

_MIN_PARTITION_LIMIT = 1000
_WORDS_PER_TASK = 500_000

# The acceptor takes one step per character, so partitions of longer words are split regardless of row count.
_MAX_PATH_LENGTH = 64


def explode_words(docs: DataFrame) -> DataFrame:
    """Return one (``doc_id``, ``word``) row per word occurrence, with A-Z lowercased. Null text yields no rows."""
    words = docs.select(
        "doc_id",
        explode(regexp_extract_all(sanitized_text(), lit(WORD_PATTERN), 0)).alias(
            "word"
        ),
    )
    is_ascii = octet_length("word") == length("word")
    ascii_lowercased = translate("word", string.ascii_uppercase, string.ascii_lowercase)
    return words.withColumn(
        "word", when(is_ascii, lower("word")).otherwise(ascii_lowercased)
    )


def group_spellings(
    occurrences: DataFrame,
    min_length: int = 5,
    min_count: int = 3,
    min_frequency_ratio: int = 2,
) -> DataFrame:
    """Return one row per ``word`` with at least ``min_length`` code points and a count ``n`` >= ``min_count``.

    ``n_near`` is the number of its near words in that vocabulary. ``form`` is the most frequent of them (ties
    go to the smallest by code point), provided its count ``form_n`` >= ``min_frequency_ratio`` * ``n``;
    otherwise both are null. ``root`` is the end of the chain of forms, or the word itself if it has no form.

    Every row of ``occurrences`` is counted, including duplicates. Null words and other columns are ignored,
    and empty input gives an empty result.
    """
    if min_length < 1 or min_frequency_ratio < 2:
        raise ValueError(
            "a word needs a letter, and a form must be at least twice as frequent"
        )
    counts = (
        occurrences.filter(length("word") >= min_length)
        .groupBy("word")
        .agg(count("*").alias("n"))
    )
    vocabulary = written(counts.filter(col("n") >= min_count).hint("rebalance"))

    most_frequent = F.min(struct((-col("near_n")).alias("rarity"), "near", "near_n"))
    neighbours = (
        find_near_words(vocabulary)
        .groupBy("word")
        .agg(count("*").alias("n_near"), most_frequent.alias("best"))
    )
    meets_ratio = col("best.near_n") >= min_frequency_ratio * col("n")
    forms = vocabulary.rows.join(neighbours, "word", "left").select(
        "word",
        when(meets_ratio, col("best.near")).alias("form"),
        "n",
        coalesce("n_near", lit(0)).alias("n_near"),
        when(meets_ratio, col("best.near_n")).alias("form_n"),
    )
    forms = written(coalesce_for_write(forms, vocabulary.count))
    with_roots = coalesce_for_write(
        forms.rows.join(_resolve_root_forms(forms), "word", "left"), forms.count
    )
    return with_roots.select(
        "word", "form", coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def find_near_words(
    vocabulary: CountedFrame, max_partition_words: int = MAX_PARTITION_WORDS
) -> DataFrame:
    """Return (``word``, ``near``, ``near_n``) for every ordered pair of words at edit distance one.

    ``vocabulary`` holds each ``word`` once, with its count ``n``. ``max_partition_words`` limits the number
    of words reachable from one initial state and does not affect the result.
    """
    num_tasks = int(
        vocabulary.rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    balanced_limit = max(_MIN_PARTITION_LIMIT, vocabulary.count // num_tasks // 2)
    partitioned = _partition_vocabulary(
        vocabulary, min(max_partition_words, balanced_limit)
    )

    def find_pairs_in_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for words in _rebatch_by_partition(batches, max_partition_words):
            yield _find_near_pairs(words)

    middle = expr("substr(word, low + 1, length(word) - size + high - low)").alias(
        "middle"
    )
    pairs = (
        partitioned.rows.repartition(
            max(num_tasks, math.ceil(partitioned.count / _WORDS_PER_TASK)), "initial"
        )
        .select("initial", middle, "word", "n", "size", "high")
        .sortWithinPartitions("initial", "middle")
        .mapInArrow(
            find_pairs_in_batches,
            "word string, n bigint, size int, high int, other string, other_n bigint",
        )
    )
    # Deduplicate: keep a pair only in the partition for its shorter word's length and first differing position.
    unique_pairs = pairs.filter(
        "length(word) = size AND (high = size OR left(word, high) <> left(other, high))"
    )
    return unique_pairs.selectExpr(
        "stack(2, word, other, other_n, other, word, n) AS (word, near, near_n)"
    )


def _partition_vocabulary(
    vocabulary: CountedFrame, max_partition_words: int
) -> CountedFrame:
    """Assign each word to every partition that may contain one of its near words.

    A partition, keyed by ``initial``, holds the pairs whose shorter word has ``size`` characters, that first
    differ between ``low`` and ``high``, and that share a given prefix and suffix outside that range. Once the
    range narrows to a single position, the partition size is bounded by the alphabet size.
    """
    with_sizes = vocabulary.rows.selectExpr(
        "word", "n", "explode(array(length(word), length(word) - 1)) AS size"
    )
    pending = with_sizes.selectExpr("*", "0 AS low", "size AS high")
    num_pending = 2 * vocabulary.count
    finalized, num_finalized = [], 0
    while num_pending:
        partition_key = (
            "concat_ws(' ', left(word, low), right(word, size - high), size, low, high)"
        )
        pending = pending.withColumn("initial", expr(partition_key))
        partition_stats = pending.groupBy("initial").agg(
            expr("count(*) AS members"), expr("min(length(word) - size) AS extra")
        )
        needs_split = f"high - low > {_MAX_PATH_LENGTH} OR (high - low > 1 AND members > {max_partition_words})"
        pending = join_lookup(
            pending,
            partition_stats.filter("members > 1 AND extra = 0"),
            ["initial"],
            "inner",
        )
        pending = pending.withColumn("halve", expr(needs_split)).drop(
            "members", "extra"
        )
        assigned = written(
            coalesce_for_write(pending, num_pending), halved="count_if(halve)"
        )
        finalized.append(assigned.rows.filter("NOT halve"))
        num_finalized = num_finalized + assigned.count - assigned.measures["halved"]
        num_pending = 2 * assigned.measures["halved"]
        midpoint = "int((low + high) DIV 2)"
        split_ranges = f"inline(array(struct(low, {midpoint} AS high), struct({midpoint} AS low, high)))"
        pending = assigned.rows.filter("halve").selectExpr(
            "word", "n", "size", split_ranges
        )
    return CountedFrame(
        union_all(finalized or [pending.withColumn("initial", lit(""))]), num_finalized
    )


def _rebatch_by_partition(
    batches: Iterator[pa.RecordBatch], target_rows: int
) -> Iterator[pa.RecordBatch]:
    """Regroup sorted rows into batches of about ``target_rows`` that end on partition boundaries."""
    buffered = None
    for batch in batches:
        buffered = batch if buffered is None else pa.concat_batches([buffered, batch])
        if len(buffered) > target_rows and (
            last_start := _find_partition_starts(buffered)[-1]
        ):
            yield buffered[:last_start]
            buffered = buffered[last_start:]
    if buffered:
        yield buffered


def _find_partition_starts(words: pa.RecordBatch) -> np.ndarray:
    return np.flatnonzero(
        np.diff(words["initial"].dictionary_encode().indices.to_numpy(), prepend=-1)
    )


def _find_near_pairs(words: pa.RecordBatch) -> pa.RecordBatch:
    code_points = np.frombuffer(
        "".join(words["middle"].to_pylist()).encode("utf-32-le"), "<u4"
    )
    acceptor = Acceptor(
        code_points,
        lengths_to_offsets(pc.utf8_length(words["middle"]).to_numpy()),
        _find_partition_starts(words),
    )
    left_indices, right_indices = find_one_edit_pairs(acceptor)
    pairs = words.select(["word", "n", "size", "high"]).take(left_indices)
    return pairs.append_column(
        "other", words["word"].take(right_indices)
    ).append_column("other_n", words["n"].take(right_indices))


def _resolve_root_forms(forms: CountedFrame) -> DataFrame:
    """Resolve the ``root`` of each word that has a form, using pointer jumping.

    Chains are short because counts at least double at each link, and every iteration halves their length.
    """
    roots = forms.rows.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    while True:
        joined = join_lookup(roots, roots.toDF("root", "further"), ["root"])
        joined = written(
            coalesce_for_write(joined, forms.count), moved="count(further)"
        )
        roots = joined.rows.selectExpr("word", "coalesce(further, root) AS root")
        if not joined.measures["moved"]:
            return roots
