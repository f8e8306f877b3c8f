"""Tests for secret scanning. All credentials in this file are fake."""

from __future__ import annotations

import hashlib
import math
import random
import re
import string
from collections import Counter
from itertools import pairwise

import pytest

from sievehouse.frames import create_local_df
from sievehouse.llm import queries
from sievehouse.llm.secret_scan import (
    CODE_WORDS,
    bootstrap_samples,
    find_secrets,
    train_secret_model,
)
from tests.llm.corpora import (
    frame,
    make_documents,
    make_edge_case_rows,
    generate_text,
    records,
    read_sample_table,
    write_tables,
)
from tests.support import data_dir, rows_of

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def find_known_secret_spans(
    text: str | None, whole_matches: bool = False
) -> list[tuple[str, int, int]]:
    text = text or ""
    matches = [
        ("assign", m)
        for m in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
        if len(m[2]) >= 6
    ]
    matches += [
        ("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20
    ]
    matches += [("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    match_spans = (
        (kind, *match.span(0 if whole_matches else match.lastindex or 0))
        for kind, match in matches
    )
    return sorted(match_spans, key=lambda span: span[1])


def spans(row: dict, *kinds: str) -> list[tuple[str, int, int]]:
    return [
        (s["kind"], s["start"], s["end"]) for s in row["secrets"] if s["kind"] in kinds
    ]


@pytest.fixture(scope="module")
def model(spark):
    return train_secret_model(
        bootstrap_samples(queries.table(spark, data_dir("sf0.001"), "documents"))
    )


def test_known_patterns_are_reported_with_code_point_offsets(spark, model):
    texts = [
        '😀é PassWord = \'hunter2!\' and api_key:abc and APIKEY":"a.b-c_d="',
        "secret:token:abcdefg toKen=abcdefg",
        "token=" + "0a" * 12 + " " + "f" * 23,
        "AKIA" + "A" * 15 + " xAKIAAKIA" + "7" * 24,
        "é" + ("deadbeef" * 3 + " 😀 ") * 3000,
    ]
    rows = make_documents(texts) + make_edge_case_rows()
    scanned_df = find_secrets(frame(spark, rows), model)
    results = records(scanned_df)
    assert len(results) == len(rows) and results[0]["_text"] == "mine"
    assert spans(results[0], "assign")[0] == ("assign", 15, 22)
    for row in results:
        assert spans(row, "assign", "access", "hex") == find_known_secret_spans(
            row["text"]
        )


def test_markov_model_distinguishes_unseen_keys_from_identifiers(spark, model):
    rng = random.Random(7)
    alphabets = (
        string.ascii_letters + string.digits,
        "0123456789ABCDEF",
        string.ascii_uppercase + "234567",
    )
    keys = [
        "".join(rng.choices(alphabet, k=rng.randint(24, 48)))
        for alphabet in alphabets * 40
    ]
    identifiers = """
        getUserAccountBalanceById DEFAULT_CONNECTION_TIMEOUT_MS internationalization max_retry_count_per_host
        AbstractSingletonProxyFactoryBean src/main/resources/templates XMLHttpRequestUpload 4111111111111111
        content-security-policy-report-only Donaudampfschifffahrtsgesellschaft annual_report_2024_final
    """.split()
    texts = [f"see {token} here" for token in keys + identifiers]
    detected = [
        spans(row, "random")
        for row in records(find_secrets(frame(spark, make_documents(texts)), model))
    ]
    assert sum(
        doc_spans == [("random", 4, 4 + len(key))]
        for key, doc_spans in zip(keys, detected)
    ) >= 0.95 * len(keys)
    assert [
        identifier
        for identifier, doc_spans in zip(identifiers, detected[len(keys) :])
        if doc_spans
    ] == []


def reference_log_likelihood(examples: list[str], token: str) -> float:
    """Return the log2 likelihood under a smoothed first-order Markov chain, mixed 5% with a 67-state uniform."""
    transition_counts = Counter(
        bigram for example in examples for bigram in pairwise(" " + example)
    )
    state_counts = Counter(prev for prev, _ in transition_counts.elements())
    probs = (
        (transition_counts[prev, curr] + 0.1) / (state_counts[prev] + 6.7)
        for prev, curr in pairwise(" " + token)
    )
    return sum(math.log2(0.95 * prob + 0.05 / 67) for prob in probs)


def test_likelihood_ratio_matches_reference_markov_chains(spark):
    rng = random.Random(1)
    keys = [
        "".join(rng.choices(string.ascii_letters + string.digits + "+/", k=30))
        for _ in range(200)
    ]
    identifiers = ["_".join(rng.sample(CODE_WORDS, 3)) for _ in range(200)]
    rows = [
        {"token": token, "is_secret": token in keys}
        for token in keys[3:] + identifiers[3:]
    ]
    model = train_secret_model(
        create_local_df(spark, rows, "token string, is_secret boolean")
    )
    held_out_df = create_local_df(
        spark,
        ({"token": token} for token in [*keys[:3], *identifiers[:3], "-"]),
        "token string",
    )
    for token, bits in rows_of(
        held_out_df.withColumn("bits", model.bits(held_out_df.token))
    ):
        log_ratio = reference_log_likelihood(
            keys[3:], token
        ) - reference_log_likelihood(identifiers[3:], token)
        assert bits == pytest.approx(log_ratio, abs=0.005 * len(token))


def test_query_detects_random_key_without_known_pattern(spark, tmp_path):
    rows = make_documents(
        [
            *(generate_text(seed, 200) for seed in range(30)),
            "use Zq8Xv2Lk9Pw4Rj7Ty1Bn6Md3 there",
        ]
    )
    result_df = queries.secret_scan(spark, write_tables(spark, tmp_path, rows, [], []))
    assert rows_of(
        result_df.filter("spans <> ''"),
        "doc_id",
        "spans",
        "n_assign + n_access + n_hex",
    ) == [(30, "random:4:28", 0)]


def test_query_assignment_span_starts_at_key_name(spark, tmp_path):
    non_ascii = "".join(map(chr, [*range(0x80, 0xD800), *range(0xE000, 0x110000, 7)]))
    texts = [
        "😀 Token = '" + "0a" * 12 + "' passwd:short",
        non_ascii + "apikey:AKIA" + "7" * 16,
    ]
    offset = len(non_ascii)
    expected_spans = [
        "assign:2:35,hex:11:35",
        f"assign:{offset}:{offset + 27},access:{offset + 7}:{offset + 27}",
    ]
    result_df = queries.secret_scan(
        spark, write_tables(spark, tmp_path, make_documents(texts), [], [])
    )
    assert rows_of(
        result_df, "doc_id", "n_assign", "n_access", "n_hex", "spans", "base_sha256"
    ) == [
        (
            doc_id,
            1,
            doc_id,
            1 - doc_id,
            doc_spans,
            hashlib.sha256(doc_spans.encode()).hexdigest(),
        )
        for doc_id, doc_spans in enumerate(expected_spans)
    ]


def test_random_key_inside_known_pattern_is_reported_once(spark, model):
    (row,) = records(
        find_secrets(
            frame(spark, make_documents(["token=Zq8Xv2Lk9Pw4Rj7Ty1Bn6Md3"])), model
        )
    )
    assert spans(row, "assign", "random") == [("assign", 6, 30)]


def test_model_without_valid_samples_has_zero_log_ratios(spark):
    invalid_rows = [
        {"is_secret": True},
        {"token": "abé"},
        {"token": "", "is_secret": False},
    ]
    samples = create_local_df(spark, invalid_rows, "token string, is_secret boolean")
    model = train_secret_model(samples.union(bootstrap_samples(frame(spark, []))))
    assert not any(model.log_ratios)
    assert records(find_secrets(frame(spark, []), model)) == []


def test_query_matches_reference_regexes_without_python_udf_or_shuffle(spark, capsys):
    result_df = queries.secret_scan(spark, data_dir("sf0.01"))
    result_df.explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)
    rows_by_id = {row["doc_id"]: row for row in records(result_df)}
    assert sum(row["n_assign"] for row in rows_by_id.values()) > 0
    for doc in read_sample_table("documents"):
        row, expected = rows_by_id[doc["doc_id"]], find_known_secret_spans(
            doc["text"], whole_matches=True
        )
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in expected
        )
        assert (
            row["base_sha256"] == hashlib.sha256(serialized_spans.encode()).hexdigest()
        )
        assert row["n_assign"] + row["n_access"] + row["n_hex"] == len(expected)
        assert row["spans"] == serialized_spans
