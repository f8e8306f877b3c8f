from __future__ import annotations

import os
import zlib
from collections import Counter
from itertools import accumulate, batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sievehouse.frames import create_local_df
from sievehouse.llm import queries, token_store
from sievehouse.llm.seekable import CorruptFileError, SeekableReader, SeekableWriter
from sievehouse.llm.token_encoder import TokenEncoder
from sievehouse.llm.token_store import TokenStore
from tests.llm.corpora import (
    frame,
    make_documents,
    make_edge_case_rows,
    generate_text,
    records,
    read_sample_table,
)
from tests.support import data_dir, rows_of

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
BYTE_LEVEL_TOKENIZER_PATH = str(TOKENIZER_DIR / queries.TOKENIZER_FILE)
TOKENIZER = Tokenizer.from_file(BYTE_LEVEL_TOKENIZER_PATH)
ENCODER = TokenEncoder(Path(BYTE_LEVEL_TOKENIZER_PATH).read_text(encoding="utf-8"))
FRAGMENTS = [*" \n\t\r\x00\x1f\x85\xa0\u2003\u3000.,!?'-\"$(7aZé😀"]
FRAGMENTS += ["  ", "\n\n", "\r\n", "'s", "'ll", "the", " of", "...", "<|endoftext|>"]


def reference_token_ids(text: str | None) -> list[int]:
    return TOKENIZER.encode(text or "", add_special_tokens=False).ids


def encode_to_lists(encoder: TokenEncoder, texts: list[str]) -> list[list[int]]:
    return [
        np.frombuffer(ids, encoder.dtype).tolist()
        for ids in encoder.encode(pa.array(texts)).to_pylist()
    ]


def make_seekable_file(documents: list[list[int]]) -> bytes:
    stream = pa.BufferOutputStream()
    writer = SeekableWriter(stream, id_bytes=4)
    for doc_id, ids in enumerate(documents):
        writer.add(doc_id, np.array(ids, "<u4").tobytes())
    writer.finish()
    return stream.getvalue().to_pybytes()


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=5,
    )
)
@example(["a\n\n<|endoftext|>", "a\n\n", "a\n\nb"])
def test_cached_encoding_matches_full_text_tokenization(texts):
    assert encode_to_lists(ENCODER, texts) == [
        reference_token_ids(text) for text in texts
    ]


def test_other_tokenizers_fall_back_to_full_text_encoding():
    tokenizer_json = (TOKENIZER_DIR / "word_bpe_49k.json").read_text(encoding="utf-8")
    texts = ["Hello,  World.\n", ""]
    tokenizer = Tokenizer.from_str(tokenizer_json)
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert encode_to_lists(TokenEncoder(tokenizer_json), texts) == expected


def test_standard_zstd_decoder_reads_seekable_file_as_one_stream():
    stream = zstandard.ZstdDecompressor().stream_reader(
        make_seekable_file([[1, 2], [70_000]]), read_across_frames=True
    )
    assert np.frombuffer(stream.read(), "<u4").tolist() == [1, 2, 70_000]


def test_corruption_is_detected_and_isolated_to_its_frame():
    # Simulate corruption with bit flips and truncation.
    data = make_seekable_file([[1, 2, 3], [4, 5], [6]])
    for offset in (12, len(data) - 9 - 3 * 12 - 1):
        reader = SeekableReader(
            pa.BufferReader(
                data[:offset] + bytes([data[offset] ^ 1]) + data[offset + 1 :]
            )
        )
        assert reader.read(1).tolist() == [4, 5]
        with pytest.raises(CorruptFileError):
            reader.read(0)
    for truncated in (data[:-1], b""):
        with pytest.raises(CorruptFileError):
            SeekableReader(pa.BufferReader(truncated))


def test_edge_case_rows_round_trip_in_order_across_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_store, "FRAMES_PER_FILE", 4)
    rows = make_edge_case_rows() + make_documents(
        generate_text(seed, 20) for seed in range(15)
    )
    store = TokenStore(spark, str(tmp_path / "a store"))
    store.write(frame(spark, rows), BYTE_LEVEL_TOKENIZER_PATH, end_id=50256)
    (tmp_path / "a store" / "tokens-00000000-00000-of-a-lost-task.zst").write_bytes(
        b"half a frame"
    )

    actual = records(store.read().orderBy("start"))
    assert Counter((r["doc_id"], *r["token_ids"]) for r in actual) == Counter(
        (row["doc_id"], *reference_token_ids(row["text"]), 50256) for row in rows
    )
    assert [row["doc_id"] for row in actual] == rows_of(frame(spark, rows), "doc_id")
    assert [row["start"] for row in actual] == [
        0,
        *accumulate(row["n_tokens"] for row in actual[:-1]),
    ]

    lookup_df = create_local_df(
        spark, ({"doc_id": i} for i in (3, 3, 9100, 77, None)), "doc_id bigint"
    )
    assert records(store.read(lookup_df).orderBy("start")) == [
        row for row in actual if row["doc_id"] in (3, 9100)
    ]
    with pytest.raises(FileExistsError):
        store.write(frame(spark, rows), BYTE_LEVEL_TOKENIZER_PATH)


@pytest.mark.parametrize("split_bytes", ["128m", "3k"])
def test_write_in_order_preserves_file_order_regardless_of_split_size(
    spark, tmp_path, configure, split_bytes
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": split_bytes,
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    rows = [
        {"doc_id": 37 * n % 50, "text": generate_text(n, 5 * n) or None}
        for n in range(70)
    ]
    (tmp_path / "mix").mkdir()
    # Spark reads the largest file first, and here that is the last one.
    for part_number, batch in enumerate(batched(rows, 10), 99_997):
        path = tmp_path / "mix" / f"part-{part_number} of a mix.parquet"
        pq.write_table(pa.Table.from_pylist(list(batch)), path, row_group_size=3)
    store = TokenStore(spark, str(tmp_path / "store"))
    store.write_in_order(
        spark.read.parquet(str(tmp_path / "mix")), BYTE_LEVEL_TOKENIZER_PATH
    )
    actual = [
        (row["doc_id"], row["token_ids"])
        for row in records(store.read().orderBy("start"))
    ]
    assert actual == [
        (row["doc_id"], [*reference_token_ids(row["text"]), 0]) for row in rows
    ]


def test_preserves_order_of_sorted_join(spark):
    docs, labels = (
        queries.table(spark, data_dir("sf0.001"), name)
        for name in ("documents", "labels")
    )
    sorted_df = docs.join(labels, "doc_id").orderBy("doc_id", ascending=False)
    stored_df = queries.write_and_digest_tokens(sorted_df, keep_order=True).orderBy(
        "start"
    )
    assert records(stored_df.select("doc_id")) == records(sorted_df.select("doc_id"))


@pytest.mark.parametrize("keep_order", [False, True])
def test_empty_store_returns_no_rows(spark, keep_order):
    assert (
        records(
            queries.write_and_digest_tokens(frame(spark, []), keep_order=keep_order)
        )
        == []
    )


def test_query_round_trip(spark):
    expected, start = [], 0
    for doc in sorted(
        read_sample_table("documents", "sf0.001"), key=lambda doc: doc["doc_id"]
    ):
        ids = np.array([*reference_token_ids(doc["text"]), 0], "<u4")
        expected.append((doc["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert rows_of(queries.token_files(spark, data_dir("sf0.001"))) == expected
