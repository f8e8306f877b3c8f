from __future__ import annotations

import zlib
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from xxhash import xxh64_intdigest

from sievehouse.llm import queries
from sievehouse.llm.ordering import MIN_BUCKETS
from sievehouse.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import (
    frame,
    make_documents,
    make_edge_case_rows,
    records,
    read_sample_table,
)
from tests.support import data_dir, rows_of

SOURCE_SIZES = {"hot": 1200, "mid": 500, "small": 90, None: 10}
ROWS = [
    row
    for n, (source, size) in enumerate(SOURCE_SIZES.items())
    for row in make_documents(["same"] * size, 2000 * n, source=source)
]


def reference_order(rows: list[dict]) -> list[int]:
    """Return document IDs sorted by fractional rank within their shuffled source, using seed 0."""
    seed = xxh64_intdigest(bytes(4), 42)
    fractional_ranks = {}
    for source in {row["source"] for row in rows}:
        ids = (row["doc_id"] for row in rows if row["source"] == source)
        hashes = {
            doc_id: xxh64_intdigest(doc_id.to_bytes(8, "little"), seed)
            for doc_id in ids
        }
        offset = (
            (seed if source is None else xxh64_intdigest(source.encode(), seed)) >> 32
        ) / 2**32
        shuffled = sorted(
            hashes,
            key=lambda doc_id: (hashes[doc_id] % MIN_BUCKETS, hashes[doc_id] ^ 2**63),
        )
        fractional_ranks |= {
            doc_id: (rank + offset) / len(hashes)
            for rank, doc_id in enumerate(shuffled)
        }
    return sorted(fractional_ranks, key=fractional_ranks.get)


def assert_balanced_and_contiguous(rows: list[dict], num_shards: int) -> None:
    slots = [
        sorted(row["slot"] for row in rows if row["shard"] == shard)
        for shard in range(num_shards)
    ]
    assert all(shard_slots == list(range(len(shard_slots))) for shard_slots in slots)
    assert (
        sum(map(len, slots)) == len(rows)
        and max(map(len, slots)) - min(map(len, slots)) <= 1
    )


def test_shards_preserve_source_proportions_in_each_window(spark, tmp_path):
    write_shards(assign_shards(frame(spark, ROWS), 7), str(tmp_path / "shards"))
    files = sorted(Path(tmp_path).glob("shards/shard=*/*.parquet"))
    rows = [
        row | {"shard": int(f.parent.name[6:])}
        for f in files
        for row in pq.ParquetFile(f).read().to_pylist()
    ]
    assert rows == sorted(rows, key=lambda row: (row["shard"], row["slot"]))
    assert sorted(row["doc_id"] for row in rows) == [row["doc_id"] for row in ROWS]
    assert_balanced_and_contiguous(rows, 7)
    assert [row["doc_id"] for row in rows] == reference_order(ROWS)
    for start in range(0, len(rows), 90):
        source_counts = Counter(row["source"] for row in rows[start : start + 90])
        assert all(
            abs(source_counts[source] - size / 20) <= 2
            for source, size in SOURCE_SIZES.items()
        )
    hot_ids = [row["doc_id"] for row in rows if row["source"] == "hot"]
    assert 0.4 < sum(a < b for a, b in zip(hot_ids, hot_ids[1:])) / len(hot_ids) < 0.6


def test_assignment_depends_on_seed_not_input_order_or_partitioning(spark):
    def collect_assignments(docs, seed):
        return rows_of(assign_shards(docs, 4, seed), "doc_id", "shard", "slot")

    baseline = collect_assignments(frame(spark, ROWS), 1)
    assert baseline == collect_assignments(frame(spark, ROWS[::-1]).repartition(5), 1)
    assert baseline != collect_assignments(frame(spark, ROWS), 2)


def test_single_document_sources_do_not_skew_partitions_or_shards(spark, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    docs = spark.range(8000).selectExpr(
        "id AS doc_id", "'' AS text", "IF(id < 4000, string(id), 'large') AS source"
    )
    singleton_rows = rows_of(
        assign_shards(docs, 8).filter("doc_id < 4000"), "spark_partition_id()", "shard"
    )
    assert all(max(Counter(column).values()) < 800 for column in zip(*singleton_rows))


def test_every_edge_case_row_is_assigned_a_slot(spark):
    docs = frame(spark, make_edge_case_rows())
    sharded_df = assign_shards(docs, 20)
    assert sharded_df.columns == [*docs.columns, "shard", "slot"]
    rows = records(sharded_df)
    assert Counter((r["doc_id"], r["text"]) for r in rows) == Counter(
        (r["doc_id"], r["text"]) for r in make_edge_case_rows()
    )
    assert {row["_rank"] for row in rows} == {"mine"}
    assert_balanced_and_contiguous(rows, 20)


def test_handles_empty_input_and_rejects_zero_shards(spark):
    assert records(assign_shards(frame(spark, []), 8)) == []
    with pytest.raises(ValueError):
        assign_shards(frame(spark, []), 0)


def test_query_assigns_every_document_to_a_shard(spark):
    rows = records(queries.interleaved_shards(spark, data_dir("sf0.001")))
    texts = {
        doc["doc_id"]: doc["text"].encode()
        for doc in read_sample_table("documents", "sf0.001")
    }
    assert {
        row["doc_id"]: (row["size"], row["text_crc32"], row["law"], row["grown_shard"])
        for row in rows
    } == {
        doc_id: (len(text) + 1, zlib.crc32(text), "rows", None)
        for doc_id, text in texts.items()
    }
    assert_balanced_and_contiguous(rows, 8)
