"""Detect credentials in text using only built-in Spark functions.

Three regexes match well-known secret formats. Other keys are detected with two character-level
Markov chains, one trained on random strings and one on ordinary identifiers: a long token is
flagged as a secret if it is much more likely under the first than under the second.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    broadcast,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    elt,
    exists,
    explode,
    get,
    greatest,
    initcap,
    length,
    lit,
    log2,
    lower,
    pmod,
    posexplode,
    position,
    regexp_extract,
    regexp_extract_all,
    sequence,
    sha1,
    size,
    sort_array,
    split,
    stack,
    struct,
    substring,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from sievehouse.llm.columns import (
    sample_ids_by_hash,
    let,
    unique_column_names,
    sanitized_text,
)

# (kind, regex, capture group holding the secret, minimum secret length). The group must end the match.
SECRET_PATTERNS = (
    (
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", "[0-9a-f]{24,}", 0, 24),
)
RANDOM_KIND = "random"
SECRET_KINDS = (*(kind for kind, *_ in SECRET_PATTERNS), RANDOM_KIND)

# Words that are common in source code identifiers but may be missing from a prose corpus.
CODE_WORDS = """
abstract account adapter address application array async authentication batch buffer builder cache
callback check class client column config connection context controller copy count create custom
database default delete dispatch display element error event exception execute export factory field
file filter format function get group handler helper http image import index input instance interface
item job json key layout length list listener load lock manager map max message method model module
name network node null number object offset option output package page parse path policy pool process
project property provider proxy public query queue read request resource response result row schema
select server service session set size source state status stream string system table task test thread
type update user util validate value version view window worker write
""".split()

_ALPHABET = string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/_-"
_TOKEN_CHARACTER = "[A-Za-z0-9+/_-]"

# State 0 is the start of a token, or a byte outside the alphabet.
_NUM_STATES = len(_ALPHABET) + 1

# Mix each chain with a uniform distribution so that no single transition dominates the score.
_UNIFORM_SMOOTHING_WEIGHT = 0.05


@dataclass(frozen=True)
class SecretModel:
    """Log-likelihood ratios, log2(P(random) / P(ordinary)), for each character transition."""

    log_ratios: Sequence[float]

    def bits(self, token: Column) -> Column:
        """Return the log-likelihood ratio of a non-empty token; positive if it looks random."""
        # Encode the ratios (in hundredths of a bit) as one fixed-width literal for direct lookup by offset.
        lookup_table = lit(
            "".join(f"{round(100 * ratio):5d}" for ratio in self.log_ratios).encode()
        )

        def sum_log_ratios(padded: Column) -> Column:
            def add_log_ratio(acc: Column, pos: Column) -> Column:
                return acc + substring(
                    lookup_table, 5 * _step(padded, pos) + 1, 5
                ).cast("string").cast("int")

            return aggregate(
                _byte_positions(padded), lit(0).cast("bigint"), add_log_ratio
            )

        return let(_pad_token(token), sum_log_ratios) / 100


def train_secret_model(samples: DataFrame) -> SecretModel:
    """Fit both Markov chains on rows of ``token`` and ``is_secret``. Rows with a null are ignored.

    Only the fixed-size table of transition counts is collected to the driver. With no samples,
    no token is classified as random.
    """
    padded = col("padded")
    transition_counts = (
        samples.filter("token <> ''")
        .select("is_secret", _pad_token(col("token")).alias("padded"))
        .withColumn("place", explode(_byte_positions(padded)))
        .groupBy(_step(padded, col("place")))
        .agg(count_if("is_secret"), count_if(~col("is_secret")))
        .collect()
    )
    random_probs, ordinary_probs = (
        _compute_transition_probabilities({row[0]: row[i] for row in transition_counts})
        for i in (1, 2)
    )
    return SecretModel([math.log2(p / q) for p, q in zip(random_probs, ordinary_probs)])


def bootstrap_samples(
    docs: DataFrame, max_documents: int = 300, max_words: int = 10_000
) -> DataFrame:
    """Generate labelled training samples from an unlabelled corpus.

    Samples at most ``max_words`` words from ``max_documents`` documents. Negative examples are
    identifiers that combine those words with ``CODE_WORDS`` in common naming styles. Positive
    examples are an equal number of hash digests in the encodings typically used for keys.
    """
    sampled_ids = sample_ids_by_hash(docs.select("doc_id"), docs.count(), max_documents)
    words = regexp_extract_all(sanitized_text(), lit(r"\b[A-Za-z][a-z]{1,19}\b"), 0)
    phrases = (
        docs.join(broadcast(sampled_ids), "doc_id", "left_semi")
        .select("doc_id", posexplode(words).alias("place", "word"))
        .select(lower("word").alias("word"), xxhash64("doc_id", "place").alias("draw"))
        .orderBy("draw", "word")
        .limit(max_words)
    )

    def choose_by_hash(choices: Sequence[Column], salt: int) -> Column:
        return elt(pmod(F.hash("draw", lit(salt)), lit(len(choices))) + 1, *choices)

    def choose_code_word(salt: int) -> Column:
        index = pmod(F.hash("draw", lit(salt)), lit(len(CODE_WORDS)))
        return get(split(lit(" ".join(CODE_WORDS)), " "), index)

    number = pmod("draw", lit(2100)).cast("string")
    suffix = choose_by_hash(
        [choose_code_word(2), choose_code_word(3), col("word"), number], 4
    )
    phrases = phrases.select(
        "draw",
        concat_ws(" ", choose_code_word(1), "word", suffix).alias("phrase"),
        sha1(col("draw").cast("string").cast("binary")).alias("digest"),
    )
    phrase = col("phrase")
    base64 = translate(F.base64(unhex("digest")), "=", "")
    styles = [
        (phrase, "_"),
        (phrase, "-"),
        (phrase, "/"),
        (phrase, ""),
        (upper(phrase), "_"),
    ]
    styles += [(initcap(phrase), "")] * 3
    identifier = choose_by_hash(
        [translate(cased, " ", separator) for cased, separator in styles], 5
    )
    base62 = translate(base64, "+/", "")
    encodings = [col("digest"), upper("digest"), base64, translate(base64, "+/", "-_")]
    key = choose_by_hash([*encodings, base62, upper(base62), lower(base62)], 6)
    labelled_tokens = stack(lit(2), identifier, lit(False), key, lit(True))
    return phrases.select(labelled_tokens.alias("token", "is_secret"))


def find_secrets(
    docs: DataFrame,
    model: SecretModel,
    min_length: int = 16,
    min_bits_per_character: float = 0.6,
    *,
    whole_matches: bool = False,
) -> DataFrame:
    """Add a ``secrets`` array of (``start``, ``end``, ``kind``) spans, sorted by start, then ``SECRET_KINDS`` order.

    Offsets are zero-based code points and ``end`` is exclusive. A span covers only the secret, not the
    name it is assigned to; with ``whole_matches`` it starts at that name. Spans of the same kind never
    overlap. A ``random`` token contained in a regex-detected span is not reported again, and plain numbers
    are never flagged as ``random``. Null or empty text has no spans. Does not trigger a shuffle.
    """
    text_col, pattern_spans_col = unique_column_names(docs, "text", "known")

    def keep_if_random(token: Column) -> Column:
        threshold = min_bits_per_character * length(token)
        return when(token.rlike("[A-Za-z]") & (model.bits(token) >= threshold), token)

    def extract_if_long_enough(
        pattern: str, group: int, min_secret_length: int, match: Column
    ) -> Column:
        secret = regexp_extract(match, pattern, group)
        return when(
            length(secret) >= min_secret_length, match if whole_matches else secret
        )

    pattern_spans = [
        _find_spans(
            col(text_col),
            kind,
            pattern,
            partial(extract_if_long_enough, pattern, group, min_secret_length),
        )
        for kind, pattern, group, min_secret_length in SECRET_PATTERNS
    ]
    random_spans = _find_spans(
        col(text_col),
        RANDOM_KIND,
        f"{_TOKEN_CHARACTER}{{{min_length},}}",
        keep_if_random,
    )
    spans = transform(
        let(sort_array(concat(pattern_spans_col, random_spans)), _deduplicate_spans),
        lambda span: struct(
            span.start.alias("start"), span.end.alias("end"), span.kind.alias("kind")
        ),
    )
    return (
        docs.withColumn(text_col, sanitized_text())
        .withColumn(pattern_spans_col, concat(*pattern_spans))
        .withColumn("secrets", spans)
        .drop(text_col, pattern_spans_col)
    )


def _find_spans(
    text: Column, kind: str, pattern: str, extract_secret: Callable[[Column], Column]
) -> Column:
    """Return the span of the secret in each leftmost, non-overlapping match of ``pattern``.

    ``extract_secret`` must return a suffix of the match, or null to skip it. Only texts that
    contain a secret are scanned a second time.
    """

    def build_span(match: Column, end: Column) -> Column:
        def build_struct(start: Column) -> Column:
            fields = {
                "start": start,
                "rank": lit(SECRET_KINDS.index(kind)),
                "end": end,
                "kind": lit(kind),
            }
            return when(
                start.isNotNull(),
                struct(*(value.alias(name) for name, value in fields.items())),
            )

        return let(end - length(extract_secret(match)), build_struct)

    def matches_to_spans(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        segment_lengths = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        spans = zip_with(
            matches, _prefix_scan(segment_lengths, lambda a, b: a + b), build_span
        )
        has_secret = exists(matches, lambda match: extract_secret(match).isNotNull())
        return when(has_secret, array_compact(spans)).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), matches_to_spans)


def _deduplicate_spans(spans: Column) -> Column:
    """Drop ``random`` spans that are contained in an earlier span. The input must be sorted."""
    running_max_ends = _prefix_scan(transform(spans, lambda span: span.end), greatest)

    def should_keep(span: Column, prev_max_end: Column) -> Column:
        return (span.kind != RANDOM_KIND) | (span.end > coalesce(prev_max_end, lit(0)))

    return let(
        running_max_ends,
        lambda ends: F.filter(
            spans, lambda span, i: should_keep(span, get(ends, i - 1))
        ),
    )


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of non-negative integers, doubling the stride on each pass."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = call_function("shiftleft", lit(1), exponent)
        return transform(
            acc, lambda value, i: combine(value, coalesce(get(acc, i - stride), lit(0)))
        )

    def scan(items: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(items) + 1).cast("int")), items, scan_step
        )

    return let(values, scan)


def _pad_token(token: Column) -> Column:
    """Prepend a start-of-token marker and cast to binary, which allows direct indexing by position."""
    return concat(lit(" "), token).cast("binary")


def _byte_positions(padded: Column) -> Column:
    return sequence(lit(1), length(padded) - 1)


def _step(padded: Column, pos: Column) -> Column:
    """Encode the state transition from ``pos`` to ``pos + 1`` as a single index."""
    current_char, next_char = (
        substring(padded, i, 1).cast("string") for i in (pos, pos + 1)
    )
    return position(current_char, lit(_ALPHABET)) * _NUM_STATES + position(
        next_char, lit(_ALPHABET)
    )


def _compute_transition_probabilities(counts: dict[int, int]) -> list[float]:
    """Return the smoothed probability of each transition, conditioned on its source state."""
    probabilities = []
    for state in range(_NUM_STATES):
        row = [
            counts.get(state * _NUM_STATES + next_state, 0) + 0.1
            for next_state in range(_NUM_STATES)
        ]
        total = sum(row)
        probabilities += [
            (1 - _UNIFORM_SMOOTHING_WEIGHT) * count / total
            + _UNIFORM_SMOOTHING_WEIGHT / _NUM_STATES
            for count in row
        ]
    return probabilities
