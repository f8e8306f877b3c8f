"""Identifies the language of a text by choosing the PPM model that would compress it best.

The context trees are unpruned and stored as a distributed table. The costs of the most frequent n-grams
are broadcast, and the cost of any other n-gram is computed in the task that holds its subtree.
Code lengths therefore do not depend on which n-grams are broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    coalesce,
    col,
    explode,
    expr,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    when,
    zip_with,
)

from sievehouse.llm.batches import (
    annotate,
    iter_text_blocks,
    coalesce_small_partitions,
    map_batches,
)
from sievehouse.llm.columns import unique_column_names, sanitized_text
from sievehouse.llm.ppm import MAX_ORDER, compute_ngram_costs, iter_ngram_chunks
from sievehouse.llm.training import select_most_frequent
from sievehouse.llm.words import sum_segments, get_utf8_buffers
from sievehouse.operators.joins import join_lookup
from sievehouse.scratch import CountedFrame, coalesce_for_write, written

UNDETERMINED = "und"

_COUNTING_BYTES = 4 * 1024 * 1024

# The trees are partitioned by the last byte of the context, then bucketed by the preceding byte.
# Each partition gets one extra bucket for every this many nodes in total.
_NODES_PER_CUT = 4_000_000


@dataclass(frozen=True)
class ContextTrees:
    """PPM context trees. ``nodes`` holds the ``count`` of each ``gram`` per ``lang``."""

    languages: Sequence[str]
    nodes: CountedFrame

    def costs(self, ngrams_df: DataFrame) -> DataFrame:
        """For each distinct ``gram``, return the per-language cost in ``bits`` of its last byte given its context.

        Encoding a byte only visits contexts with a common suffix, so the trees are partitioned into subtrees
        by context suffix. The few nodes with a shorter context are replicated to every matching subtree.
        """
        languages = pa.array(self.languages, pa.string())

        def compute_subtree_costs(subtree: pa.Table) -> pa.Table:
            nodes = subtree.drop_null()
            requested_ngrams = np.unique(
                subtree["gram"].filter(subtree["lang"].is_null())
            )
            columns = (
                nodes["gram"],
                pc.index_in(nodes["lang"], languages),
                nodes["count"],
            )
            bits = compute_ngram_costs(
                *(column.to_numpy() for column in columns),
                len(languages),
                requested_ngrams,
            )
            return pa.table({"gram": requested_ngrams, "bits": _to_list_array(bits)})

        num_buckets = min(256, 1 + self.nodes.count // _NODES_PER_CUT)
        last_byte_expr = "(shiftright(gram, 8) & 255)"
        subtree_expr = (
            f"{last_byte_expr} + 256 * ((shiftright(gram, 16) & 255) % {num_buckets})"
        )
        all_subtrees_expr = f"""CASE WHEN gram < 512 THEN sequence(0L, {256 * num_buckets - 1})
            WHEN gram < 131072 THEN sequence({last_byte_expr}, {256 * num_buckets - 1}, 256) ELSE array({subtree_expr}) END"""
        nodes_df = self.nodes.rows.selectExpr(
            "gram", "lang", "count", f"explode({all_subtrees_expr}) AS subtree"
        )
        combined_df = nodes_df.unionByName(
            ngrams_df.distinct().selectExpr("gram", f"{subtree_expr} AS subtree"),
            allowMissingColumns=True,
        )
        return combined_df.groupBy("subtree").applyInArrow(
            compute_subtree_costs, "gram bigint, bits array<double>"
        )


@dataclass(frozen=True)
class FrequentNgramCosts:
    """Costs in bits of the frequent n-grams, with one row per n-gram and one column per language."""

    order: int
    grams: np.ndarray
    bits: np.ndarray

    def measure(self, texts: pa.Array) -> list[pa.Array]:
        """Return, per text, whether it contains a letter, the total cost of its frequent n-grams, and its rare n-gram counts."""
        data, offsets = get_utf8_buffers(texts)
        total_bits, rare_ngrams = np.zeros((len(texts), self.bits.shape[1])), [
            np.zeros((2, 0), np.int64)
        ]
        for start, ngrams in iter_ngram_chunks(data, offsets, self.order):
            indices = self._index.get_indexer(ngrams)
            total_bits += sum_segments(
                self._bits_or_none.take(indices, axis=0),
                np.clip(offsets - start, 0, len(indices)),
            )
            rare_positions = np.flatnonzero(indices < 0)
            rare_ngrams.append(
                [
                    np.searchsorted(offsets, start + rare_positions, side="right") - 1,
                    ngrams[rare_positions],
                ]
            )
        rare_ngrams = pa.table(list(np.hstack(rare_ngrams)), ["text", "gram"]).group_by(
            ["text", "gram"], use_threads=False
        )
        rare_ngrams = rare_ngrams.aggregate([([], "count_all")]).sort_by("text")
        rare_counts = pa.StructArray.from_arrays(
            [rare_ngrams[name].to_numpy() for name in ("gram", "count_all")],
            ["gram", "n"],
        )
        rare_counts_by_text = pa.ListArray.from_arrays(
            np.searchsorted(rare_ngrams["text"], np.arange(len(texts) + 1)), rare_counts
        )
        return [
            pc.match_substring_regex(texts, r"\pL"),
            _to_list_array(total_bits),
            rare_counts_by_text,
        ]

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.grams)

    @cached_property
    def _bits_or_none(self) -> np.ndarray:
        return np.pad(self.bits, ((0, 1), (0, 0)))


@dataclass(frozen=True)
class LanguageModels:
    trees: ContextTrees
    frequent: FrequentNgramCosts


def train_language_models(
    labelled_df: DataFrame, order: int = 4, broadcast_costs: int = 1_600_000
) -> LanguageModels:
    """Train one PPM model per ``lang`` by counting each byte in contexts of up to ``order`` bytes.

    Rows without a ``lang`` or text are ignored. At most ``broadcast_costs`` costs, one per n-gram and
    language, are collected to the driver and broadcast.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be 0 to {MAX_ORDER}")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                for texts in iter_text_blocks(
                    batch["text"].filter(pc.equal(batch["lang"], lang)), _COUNTING_BYTES
                ):
                    chunks = [
                        ngrams
                        for _, ngrams in iter_ngram_chunks(
                            *get_utf8_buffers(texts), order
                        )
                    ]
                    ngrams, counts = (
                        pa.chunked_array(chunks, pa.int64()).value_counts().flatten()
                    )
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(lang, len(ngrams)),
                            "gram": ngrams,
                            "count": counts,
                        }
                    )

    texts_df = labelled_df.where("lang IS NOT NULL").select("lang", sanitized_text())
    longest_ngrams_df = map_batches(
        texts_df, count_ngrams, "lang string, gram bigint, count bigint"
    )
    longest_ngrams_df = longest_ngrams_df.groupBy("lang", "gram").agg(
        F.sum("count").alias("count")
    )
    length_markers = array(
        *(lit(1 << 8 * length).cast("bigint") for length in range(1, order + 2))
    )
    suffixes_df = longest_ngrams_df.withColumn("mark", explode(length_markers)).where(
        "mark <= gram"
    )
    suffixes_df = suffixes_df.selectExpr(
        "lang",
        "gram % mark + mark AS gram",
        "count",
        "IF(gram < 2 * mark, count, 0) AS uses",
    )
    nodes = suffixes_df.groupBy("lang", "gram").agg(
        F.sum("count").alias("count"), F.sum("uses").alias("uses")
    )
    nodes = written(nodes, languages="collect_set(lang)")
    trees = ContextTrees(sorted(nodes.measures["languages"]), nodes)

    usage_counts_df = (
        nodes.rows.where("uses > 0").groupBy("gram").agg(F.sum("uses").alias("count"))
    )
    costs = trees.costs(
        select_most_frequent(
            usage_counts_df, broadcast_costs // max(1, len(trees.languages))
        ).select("gram")
    ).toArrow()
    bits = (
        pc.list_flatten(costs["bits"])
        .to_numpy()
        .reshape(len(costs), len(trees.languages))
    )
    return LanguageModels(
        trees, FrequentNgramCosts(order, costs["gram"].to_numpy(), bits)
    )


def identify_languages(
    docs_df: DataFrame, models: LanguageModels, keep_text: bool = True
) -> DataFrame:
    """Add ``lang_pred``, its probability ``lang_score``, its code length ``lang_bits``, and all ``code_lengths``.

    Only the text column is used. The prior over languages is uniform, and ties are broken by language
    name. A text with no letters gets ``und``, a score of 0 and a null ``lang_bits``, as does every text
    if no language was trained. The rows are materialized and joined once, so pass ``keep_text=False``
    if the text is not needed downstream.
    """
    row_id_col, has_letter_col, bits_col, rare_ngrams_col, rare_bits_col = (
        unique_column_names(docs_df, "row", "lettered", "bits", "rare", "more")
    )
    output_cols = (has_letter_col, bits_col, rare_ngrams_col)
    schema = f"{has_letter_col} boolean, {bits_col} array<double>, {rare_ngrams_col} array<struct<gram: bigint, n: bigint>>"
    frequent_costs = models.frequent
    languages = lit(list(models.trees.languages)).cast("array<string>")
    annotated_df = annotate(
        coalesce_small_partitions(docs_df),
        schema,
        lambda texts: dict(zip(output_cols, frequent_costs.measure(texts))),
    )
    materialized = written(
        (annotated_df if keep_text else annotated_df.drop("text")).withColumn(
            row_id_col, monotonically_increasing_id()
        )
    )

    rare_ngrams_df = materialized.rows.select(row_id_col, inline(rare_ngrams_col))
    rare_bits_df = (
        join_lookup(
            rare_ngrams_df,
            models.trees.costs(rare_ngrams_df.select("gram")),
            ["gram"],
            "inner",
        )
        .select(row_id_col, "n", posexplode("bits"))
        .groupBy(row_id_col, "pos")
        .agg(expr("sum(n * col) AS bits"))
        .groupBy(row_id_col)
        .agg(
            expr("sort_array(collect_list(struct(pos, bits))).bits").alias(
                rare_bits_col
            )
        )
    )
    code_lengths = col("code_lengths")
    min_length = col("lang_bits")
    normalizer = aggregate(
        code_lengths, lit(0.0), lambda acc, length: acc + F.pow(2, min_length - length)
    )
    best_language = get(
        languages, array_position(code_lengths, min_length).cast("int") - 1
    )
    prediction_cols = {
        "lang_pred": coalesce(best_language, lit(UNDETERMINED)),
        "lang_score": when(min_length.isNotNull(), 1 / normalizer).otherwise(0.0),
    }
    joined_df = materialized.rows.drop(rare_ngrams_col).join(
        rare_bits_df, row_id_col, "left"
    )
    return (
        (joined_df if keep_text else coalesce_for_write(joined_df, materialized.count))
        .withColumn(
            "code_lengths",
            coalesce(zip_with(bits_col, rare_bits_col, lambda x, y: x + y), bits_col),
        )
        .withColumn("lang_bits", when(col(has_letter_col), array_min(code_lengths)))
        .withColumns(prediction_cols)
        .drop(row_id_col, has_letter_col, bits_col, rare_bits_col)
    )


def _to_list_array(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(rows) + 1) * rows.shape[1], rows.ravel()
    )
