"""Toxicity scoring based on a lexicon learned from labelled documents.

Words are fuzzy-matched against the lexicon within an edit distance of two, so "id1ot" and "stuipd"
match, while words used in clean texts are never treated as misspellings. Each hit is weighted by its
surrounding words, using weights learned from the same labels (see ``hit_context``). A small logistic
regression maps the total hit weight, the densest window and the hit rate to a probability.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_count,
    bit_or,
    col,
    concat,
    count_if,
    desc,
    explode,
    length,
    lit,
    log,
    when,
)

from sievehouse.llm.batches import annotate
from sievehouse.llm.columns import unique_column_names
from sievehouse.llm.hit_context import ContextScores, extract_cues, fit_context_scores
from sievehouse.llm.lexicon import SUFFIX_WILDCARD, MAX_EDITS, Lexicon
from sievehouse.llm.training import fit_logistic, sample_labelled_docs, sigmoid
from sievehouse.llm.words import (
    TokenizedBatch,
    build_translation_table,
    lengths_to_offsets,
    offsets_to_row_indices,
    split_words,
)
from sievehouse.scratch import coalesce_for_write, written

DENSEST_WINDOW_WORDS = 100

# Treated as masked letters inside a word and as punctuation at either end.
_MASK_CHARS = "*$@!#"
_LETTERS = build_translation_table(
    bytes(
        byte
        for byte in range(128)
        if chr(byte) not in string.ascii_letters + string.digits + _MASK_CHARS
    ),
    fold_case=True,
)
_DOUBLE_QUOTES = "[“”„«»]"
_SINGLE_QUOTES = "[‘’‚‹›]"
_OTHER_PUNCTUATION = "[¡¿\u00a0\u2000-\u200a\u2010-\u2029\u3000-\u3002]"

_STEM_LENGTHS = range(4, 10)
_MIN_PRECISION = 0.6
_WEIGHT_DECAY_PER_EDIT = 0.8

# Limits of the per-worker lookup cache: maximum number of words and maximum bytes per word.
_REMEMBERED_WORDS = 600_000
_REMEMBERED_BYTES = 128

# Rough estimate, used only to choose the number of tasks that aggregate the word counts.
_WORDS_PER_TEXT = 300

# Prior for the intercept and the three feature weights, used as is when there are no labels.
_PRIOR_COEFFICIENTS = np.array([-4.0, 1.0, 1.0, 2.0])


@dataclass(frozen=True)
class AbuseDetector:
    """Finds lexicon hits in texts and weights them by context.

    ``weights`` has one row per lexicon term and one column per edit distance. ``ordinary_words``
    is an allowlist of words from clean texts that would otherwise fuzzy-match a term.
    """

    lexicon: Lexicon
    weights: np.ndarray
    ordinary_words: pa.Array
    context: ContextScores = field(default_factory=ContextScores.assumed)
    _remembered: dict[bytes, float] = field(default_factory=dict, repr=False)

    def measure(self, texts: pa.Array) -> np.ndarray:
        """Return each text's hit weight in total, in its densest window, and per 100 words."""
        words, hits, weights, cues = self._hits(texts)
        text_idx = np.searchsorted(words.bounds, hits, side="right") - 1
        weights = weights * self.context.factors(cues)

        window_ends = np.searchsorted(
            hits, np.minimum(hits + DENSEST_WINDOW_WORDS, words.bounds[text_idx + 1])
        )
        prefix_sums = np.concatenate([[0], np.cumsum(weights)])
        total = np.bincount(text_idx, weights, len(texts))
        densest = np.zeros(len(texts))
        np.maximum.at(
            densest, text_idx, (prefix_sums[window_ends] - prefix_sums[:-1]).round(6)
        )
        return np.stack(
            [total, densest, 100 * total / np.maximum(np.diff(words.bounds), 20)],
            axis=1,
        )

    def cues(self, texts: pa.Array) -> pa.Array:
        """Return the context cues of every hit, grouped by text."""
        words, hits, _, cues = self._hits(texts)
        return pa.ListArray.from_arrays(np.searchsorted(hits, words.bounds), cues)

    def _hits(
        self, texts: pa.Array
    ) -> tuple[TokenizedBatch, np.ndarray, np.ndarray, pa.ListArray]:
        texts = _normalize_punctuation(texts)
        words = split_words(texts, _LETTERS)
        weights = self._word_weights(words)[words.ids]
        hits = np.flatnonzero(weights)
        return (
            words,
            hits,
            weights[hits],
            extract_cues(texts, words, hits, _normalize_words),
        )

    def _word_weights(self, words: TokenizedBatch) -> np.ndarray:
        """Return the weight of the best lexicon match for each word in the batch vocabulary."""
        spellings = words.spellings()
        weights = np.fromiter(
            map(self._remembered.get, spellings, repeat(-1)), np.float64
        )
        uncached = np.flatnonzero(weights < 0)
        normalized = _normalize_words(words.vocabulary.take(uncached)).to_numpy(
            zero_copy_only=False
        )
        allow_fuzzy = ~np.fromiter(map(self._ordinary.__contains__, normalized), bool)
        word_idx, term_idx, edits = self.lexicon.search(normalized, allow_fuzzy)
        weights[uncached] = 0
        np.maximum.at(weights, uncached[word_idx], self.weights[term_idx, edits])
        uncached = uncached[
            pc.binary_length(words.vocabulary).to_numpy()[uncached] <= _REMEMBERED_BYTES
        ]
        free_slots = _REMEMBERED_WORDS - len(self._remembered)
        self._remembered.update(
            islice(zip(spellings[uncached], weights[uncached].tolist()), free_slots)
        )
        return weights

    @cached_property
    def _ordinary(self) -> frozenset[str]:
        return frozenset(self.ordinary_words.to_numpy(zero_copy_only=False))


@dataclass(frozen=True)
class ToxicityModel:
    detector: AbuseDetector
    coefficients: np.ndarray

    def predict(self, texts: pa.Array) -> dict:
        metrics = self.detector.measure(texts)
        return {
            "toxicity": sigmoid(_features(metrics) @ self.coefficients),
            "abuse": metrics[:, 0],
        }


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    known_terms: Sequence[str] = (),
    max_rows: int = 30_000,
) -> ToxicityModel:
    """Train on at most ``max_rows`` documents whose ``toxic`` value in ``labels`` is 1 or 0.

    The lexicon consists of ``known_terms`` (lowercase; ``idiot*`` matches any suffix) plus all words
    and stems that are significantly overrepresented in toxic texts. A term's misspellings are
    down-weighted if they occur in the sample's clean texts. Without labels, only the known terms are
    used. Everything collected or broadcast derives from the sample, so only ``max_rows`` bounds its size.
    """
    sample = sample_labelled_docs(docs, labels, "toxic", max_rows)
    counts = coalesce_for_write(
        _count_words_by_label(sample), _WORDS_PER_TEXT * max_rows
    )
    materialized = written(
        counts, toxic="coalesce(sum(toxic), 0)", clean="coalesce(sum(clean), 0)"
    )
    counts = materialized.rows
    totals = materialized.measures
    base_rate = (totals["toxic"] + 1) / (totals["toxic"] + totals["clean"] + 2)

    terms = _select_toxic_terms(
        counts, base_rate, math.log(materialized.count + 1)
    ) | dict.fromkeys(known_terms, 1.0)
    lexicon = Lexicon(terms)
    is_allowlisted = col("clean") > 1
    weights = _compute_match_weights(
        lexicon, terms, counts.filter(~is_allowlisted), base_rate
    )
    base_detector = AbuseDetector(
        lexicon, weights, _find_fuzzy_matches(lexicon, counts.filter(is_allowlisted))
    )
    with_cues = annotate(
        sample,
        "hits array<array<string>>",
        lambda texts: {"hits": base_detector.cues(texts)},
    )
    detector = replace(
        base_detector,
        context=fit_context_scores(coalesce_for_write(with_cues, max_rows)),
    )

    metric_names = ["total", "densest", "share"]
    schema = ", ".join(f"{name} double" for name in metric_names)
    with_metrics = annotate(
        sample, schema, lambda texts: dict(zip(metric_names, detector.measure(texts).T))
    )
    rows = with_metrics.select("draw", "label", *metric_names).toArrow().sort_by("draw")
    features = _features(
        np.stack([rows[name].to_numpy() for name in metric_names], axis=1)
    )
    return ToxicityModel(
        detector,
        fit_logistic(
            features, rows["label"].to_numpy(), _PRIOR_COEFFICIENTS, strength=1.0
        ),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add the columns ``toxicity`` (a probability) and ``abuse`` (the context-weighted sum of hits).

    Reads only the text column and needs no shuffle. Null or empty texts score the same as texts with no hits.
    """
    return annotate(docs, "toxicity double, abuse double", model.predict)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows whose toxicity is below ``threshold``, with their columns unchanged."""
    (score_col,) = unique_column_names(docs, "toxicity")
    scored = annotate(
        docs,
        f"{score_col} double",
        lambda texts: {score_col: model.predict(texts)["toxicity"]},
    )
    return scored.filter(col(score_col) < threshold).drop(score_col)


def _count_words_by_label(sample: DataFrame) -> DataFrame:
    """Count the ``toxic`` and ``clean`` texts containing each ``word``, with a hashed bitmask of the toxic ones."""

    def extract_distinct_words(texts: pa.Array) -> dict:
        words = split_words(_normalize_punctuation(texts), _LETTERS)
        normalized = _normalize_words(words.vocabulary).dictionary_encode()
        packed_pairs = (
            pa.array(
                offsets_to_row_indices(words.bounds) << 32
                | normalized.indices.to_numpy()[words.ids]
            )
            .unique()
            .to_numpy()
        )
        spellings = normalized.dictionary.take(packed_pairs & 0xFFFFFFFF).cast(
            pa.string()
        )
        return {
            "words": pa.ListArray.from_arrays(
                lengths_to_offsets(
                    np.bincount(packed_pairs >> 32, minlength=len(texts))
                ),
                spellings,
            )
        }

    return (
        annotate(sample, "words array<string>", extract_distinct_words)
        .selectExpr(
            "label",
            "IF(label, shiftleft(1L, int(draw & 63)), 0L) AS witness",
            "explode(words) AS word",
        )
        .groupBy("word")
        .agg(
            count_if("label").alias("toxic"),
            count_if(~col("label")).alias("clean"),
            bit_or("witness").alias("witnesses"),
        )
        .filter("word <> ''")
    )


def _select_toxic_terms(
    counts: DataFrame, base_rate: float, min_evidence: float
) -> dict[str, float]:
    """Select toxic words and stems and map each to its precision, the fraction of its uses in toxic texts.

    ``base_rate`` is that fraction over all words. A term's evidence is its log-likelihood ratio
    against the base rate, and must come from more than one text.
    """
    word = col("word")
    stems = [
        when(length(word) >= n, concat(word.substr(1, n), lit(SUFFIX_WILDCARD)))
        for n in _STEM_LENGTHS
    ]
    toxic, clean = F.sum("toxic"), F.sum("clean")
    precision = (toxic + base_rate) / (toxic + clean + 1)
    evidence = toxic * log(precision / base_rate) + clean * log(
        (1 - precision) / (1 - base_rate)
    )
    candidates = (
        counts.withColumn("term", explode(array_compact(array(word, *stems))))
        .groupBy("term")
        .agg(
            toxic.alias("toxic"),
            precision.alias("precision"),
            evidence.alias("evidence"),
            bit_count(bit_or("witnesses")).alias("texts"),
        )
        .filter((col("evidence") >= min_evidence) & (col("texts") > 1))
        .filter(col("precision") >= base_rate + _MIN_PRECISION * (1 - base_rate))
        .orderBy(desc("evidence"), "term")
        .collect()
    )

    # Drop a stem if one longer term covers nearly all of its toxic uses; it would only risk false positives.
    max_longer_counts: dict[str, int] = {}
    for row in candidates:
        for stem in {row.term[:n] + SUFFIX_WILDCARD for n in _STEM_LENGTHS} - {
            row.term
        }:
            max_longer_counts[stem] = max(max_longer_counts.get(stem, 0), row.toxic)
    return {
        row.term: row.precision
        for row in candidates
        if max_longer_counts.get(row.term, 0) < 0.9 * row.toxic
    }


def _compute_match_weights(
    lexicon: Lexicon,
    terms: Mapping[str, float],
    candidate_counts: DataFrame,
    base_rate: float,
) -> np.ndarray:
    """Compute a weight in [0, 1] per term and edit distance: how far its precision exceeds the base rate.

    A fuzzy match's prior is a decayed fraction of the term's weight, counted as one observation. It
    is then updated with the counts of the words in ``candidate_counts`` that have no exact match.
    """

    def emit_fuzzy_match_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matches = lexicon.search(
                batch["word"].to_numpy(zero_copy_only=False), np.ones(len(batch), bool)
            )
            word_idx, term_idx, edits = matches[
                :, ~np.isin(matches[0], matches[0, matches[2] == 0])
            ]
            label_counts = batch.select(["toxic", "clean"]).take(word_idx)
            yield label_counts.append_column("term", pa.array(term_idx)).append_column(
                "edits", pa.array(edits)
            )

    exact_weights = (np.array(list(terms.values())) - base_rate) / (1 - base_rate)
    weights = np.outer(
        exact_weights, _WEIGHT_DECAY_PER_EDIT ** np.arange(MAX_EDITS + 1)
    )
    fuzzy_counts = candidate_counts.mapInArrow(
        emit_fuzzy_match_counts, "toxic bigint, clean bigint, term bigint, edits bigint"
    )
    for term_idx, edits, toxic, clean in (
        fuzzy_counts.groupBy("term", "edits").sum("toxic", "clean").collect()
    ):
        excess = toxic - clean * base_rate / (1 - base_rate)
        weights[term_idx, edits] = np.clip(
            (weights[term_idx, edits] + excess) / (toxic + clean + 1),
            0,
            exact_weights[term_idx],
        )
    return np.where(weights >= _MIN_PRECISION / 2, weights, 0)


def _find_fuzzy_matches(lexicon: Lexicon, words: DataFrame) -> pa.Array:
    """Return the words that match a lexicon term with at least one edit."""

    def filter_fuzzy_matches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word_idx, _, edits = lexicon.search(
                batch["word"].to_numpy(zero_copy_only=False), np.ones(len(batch), bool)
            )
            yield batch.take(np.unique(word_idx[edits > 0]))

    return (
        words.select("word")
        .mapInArrow(filter_fuzzy_matches, "word string")
        .toArrow()["word"]
        .combine_chunks()
    )


def _features(metrics: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(metrics)), np.log1p(metrics)])


def _normalize_punctuation(texts: pa.Array) -> pa.Array:
    texts = pc.replace_substring_regex(
        pc.replace_substring_regex(texts, _DOUBLE_QUOTES, '"'), _SINGLE_QUOTES, "'"
    )
    return pc.replace_substring_regex(texts, _OTHER_PUNCTUATION, " ")


def _normalize_words(words: pa.Array) -> pa.Array:
    return pc.utf8_lower(pc.ascii_trim(words.view(pa.large_string()), _MASK_CHARS))
