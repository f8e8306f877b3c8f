"""Weights abusive-word hits by context: lower when quoted, higher when directed at someone.

A hit's *cues* are its context features: the words in a window around it and the quote types that enclose it.
A logistic regression on the cues gives the probability that the hit is in a toxic text, relative to a hit with
no cues. Weights start from priors for a few known cues and are fitted to the labels, which can add any other word.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count_distinct,
    explode,
    log,
    sort_array,
)

from sievehouse.llm.training import sigmoid
from sievehouse.llm.words import (
    TokenizedBatch,
    lengths_to_offsets,
    offsets_to_row_indices,
    get_utf8_buffers,
)
from sievehouse.scratch import written

CONTEXT_WORDS = 4

# No pattern matches across lines, and an apostrophe inside a word is not a quote delimiter.
QUOTE_PATTERNS = {
    "in double quotes": re.compile(rb'"[^"\n]*"'),
    "in single quotes": re.compile(
        rb"(?<![\w\x80-\xff])'(?:[^'\n]|(?<=\w)'(?=\w))*+'(?![\w\x80-\xff])"
    ),
    "in a block quote": re.compile(rb"(?m)^[ \t]*+>.*"),
    "in backticks": re.compile(rb"`[^`\n]*`"),
}

# Words that address someone, and words that report or discuss speech, in English, German, French
# and Spanish.
SECOND_PERSON_WORDS = "you your youre yourself ur bist dich dir dein deine tu toi vous eres tú usted".split()
REPORTED_SPEECH_WORDS = """
called calling said says wrote quote quoted word term slur insult nannte genannt sagte wort begriff
appelé traité dit mot terme insulte llamó llamado dijo palabra término insulto
""".split()

# Priors: the multipliers for quoted and reported hits, and the log-odds added for a second-person word.
_QUOTED, _REPORTED, _AIMED = 0.2, 0.3, 2.0

_MIN_TEXTS_PER_CUE = 3
_TRAINING_STEPS = 300


@dataclass(frozen=True)
class ContextScores:
    """Logistic regression on cues. The intercept ``plain`` is the log-odds that a hit with no cues is in a toxic text."""

    plain: float
    weights: Mapping[str, float]

    @classmethod
    def assumed(cls, intercept: float = 0.0) -> ContextScores:
        def multiplier_to_weight(multiplier: float) -> float:
            prob = multiplier * sigmoid(intercept)
            return math.log(prob / (1 - prob)) - intercept

        discounts = dict.fromkeys(
            QUOTE_PATTERNS, multiplier_to_weight(_QUOTED)
        ) | dict.fromkeys(REPORTED_SPEECH_WORDS, multiplier_to_weight(_REPORTED))
        return cls(intercept, discounts | dict.fromkeys(SECOND_PERSON_WORDS, _AIMED))

    def factors(self, cues: pa.ListArray) -> np.ndarray:
        weights = np.array([*self.weights.values(), 0])[self._numbers(cues)]
        logits = self.plain + np.bincount(
            offsets_to_row_indices(cues.offsets.to_numpy()), weights, len(cues)
        )
        return np.exp(np.logaddexp(0, -self.plain) - np.logaddexp(0, -logits))

    def fitted(
        self, cues: pa.ListArray, toxic_counts: np.ndarray, clean_counts: np.ndarray
    ) -> ContextScores:
        """Fit to the toxic and clean counts of each cue set, with L2 regularization towards the current weights.

        Step sizes come from an upper bound on the curvature, so every step decreases the loss.
        """
        prior = np.array([*self.weights.values()])
        rows = offsets_to_row_indices(cues.offsets.to_numpy())
        columns = self._numbers(cues)
        curvature = 1 + np.bincount(
            columns,
            ((toxic_counts + clean_counts) * np.diff(cues.offsets) / 4)[rows],
            len(prior),
        )
        weights = prior.copy()
        for _ in range(_TRAINING_STEPS):
            probs = sigmoid(self.plain + np.bincount(rows, weights[columns], len(cues)))
            gradient = np.bincount(
                columns,
                (toxic_counts - (toxic_counts + clean_counts) * probs)[rows],
                len(prior),
            )
            weights += (gradient + prior - weights) / curvature
        return ContextScores(self.plain, dict(zip(self.weights, weights.tolist())))

    def _numbers(self, cues: pa.ListArray) -> np.ndarray:
        return (
            pc.index_in(cues.flatten(), pa.array(self.weights))
            .fill_null(len(self.weights))
            .to_numpy()
        )


def extract_cues(
    texts: pa.Array,
    words: TokenizedBatch,
    hits: np.ndarray,
    normalize: Callable[[pa.Array], pa.Array],
) -> pa.ListArray:
    """Return the cues for each token index in ``hits``. ``normalize`` converts the context tokens to text."""
    text_indices = np.searchsorted(words.bounds, hits, side="right") - 1
    window = hits[:, None] + np.delete(
        np.arange(-CONTEXT_WORDS, CONTEXT_WORDS + 1), CONTEXT_WORDS
    )
    in_bounds = (window >= words.bounds[text_indices, None]) & (
        window < words.bounds[text_indices + 1, None]
    )
    context_word_ids, cue_indices = np.unique(
        words.ids.take(window, mode="clip"), return_inverse=True
    )

    data, offsets = get_utf8_buffers(texts)
    is_quoted = np.zeros((len(hits), len(QUOTE_PATTERNS)), bool)
    texts_by_offset = {
        start: data[start:stop].tobytes()
        for start, stop in sorted(
            {*zip(offsets[text_indices], offsets[text_indices + 1])}
        )
    }
    for pattern_index, pattern in enumerate(QUOTE_PATTERNS.values()):
        quote_boundaries = [
            start + pos
            for start, text in texts_by_offset.items()
            for match in pattern.finditer(text)
            for pos in match.span()
        ]
        is_quoted[:, pattern_index] = (
            np.searchsorted(quote_boundaries, words.starts[hits], side="right") % 2
        )

    cue_names = pa.concat_arrays(
        [
            pa.array(QUOTE_PATTERNS),
            normalize(words.vocabulary.take(context_word_ids)).cast(pa.string()),
        ]
    )
    cue_indices = np.hstack(
        [
            np.indices(is_quoted.shape)[1],
            len(QUOTE_PATTERNS) + cue_indices.reshape(window.shape),
        ]
    )
    cue_mask = np.hstack([is_quoted, in_bounds])
    return pa.ListArray.from_arrays(
        lengths_to_offsets(cue_mask.sum(axis=1)), cue_names.take(cue_indices[cue_mask])
    )


def fit_context_scores(sample_df: DataFrame) -> ContextScores:
    """Fit cue weights on a bounded sample of texts, each with its ``label`` and the cues of all its ``hits``.

    Each text has a total weight of 1, regardless of its number of hits. A word is selected as a cue if
    nearby hits are in toxic texts significantly more or less often than the base rate.
    """
    weight_exprs = (
        "int(label) / size(hits) AS toxic",
        "int(NOT label) / size(hits) AS clean",
    )
    hits = sample_df.filter("size(hits) > 0").selectExpr("draw", *weight_exprs, "hits")
    total_exprs = {name: f"coalesce(sum({name}), 0)" for name in ("toxic", "clean")}
    hits = written(
        hits.selectExpr("draw", "toxic", "clean", "explode(hits) AS cues"),
        **total_exprs,
    )
    toxic_sum = F.sum("toxic")
    clean_sum = F.sum("clean")
    base_rate = (hits.measures["toxic"] + 1) / (sum(hits.measures.values()) + 2)
    precision = (toxic_sum + base_rate) / (toxic_sum + clean_sum + 1)
    log_likelihood_ratio = toxic_sum * log(precision / base_rate) + clean_sum * log(
        (1 - precision) / (1 - base_rate)
    )
    significant_cues_df = (
        hits.rows.withColumn("cue", explode(array_distinct("cues")))
        .groupBy("cue")
        .agg(
            log_likelihood_ratio.alias("evidence"),
            count_distinct("draw").alias("texts"),
        )
        .filter(
            (col("evidence") >= math.log(2 * CONTEXT_WORDS * hits.count + 1))
            & (col("texts") >= _MIN_TEXTS_PER_CUE)
        )
    )
    selected_cues = dict.fromkeys(
        sorted(row.cue for row in significant_cues_df.collect()), 0.0
    )

    known_cues = sort_array(
        F.filter(
            "cues",
            lambda cue: cue.isin(*selected_cues, *ContextScores.assumed().weights),
        )
    )
    cue_set_counts = (
        hits.rows.withColumn("cues", known_cues)
        .groupBy("cues")
        .agg(toxic_sum, clean_sum)
        .orderBy("cues")
        .toArrow()
    )
    cues = cue_set_counts["cues"].combine_chunks()
    toxic_counts = cue_set_counts[1].to_numpy()
    clean_counts = cue_set_counts[2].to_numpy()
    has_no_cues = np.diff(cues.offsets) == 0
    prior = ContextScores.assumed(
        math.log(
            (toxic_counts[has_no_cues].sum() + 1)
            / (clean_counts[has_no_cues].sum() + 1)
        )
    )
    return ContextScores(prior.plain, selected_cues | prior.weights).fitted(
        cues, toxic_counts, clean_counts
    )
