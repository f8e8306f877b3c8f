"""Stores a corpus as compressed token ids, with random access to individual documents.

A store is a folder of seekable zstandard files and a Parquet ``index`` with one row per document.
Each task attempt writes uniquely named files, and Spark commits only the index rows of the successful
attempt. Readers only open files listed in the index, so orphaned files from lost executors are never read.
The folder must be accessible to both Spark and ``pyarrow.fs``, e.g. on HDFS, S3 or a shared mount.
"""

from __future__ import annotations

import math
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    format_string,
    input_file_block_start,
    input_file_name,
    lit,
    lpad,
    regexp_extract,
    regexp_replace,
    substring_index,
    when,
    xxhash64,
)

from sievehouse.llm.batches import iter_text_blocks, map_batches, broadcast_with_code
from sievehouse.llm.columns import sanitized_text
from sievehouse.llm.seekable import SeekableReader, SeekableWriter
from sievehouse.llm.token_encoder import TokenEncoder
from sievehouse.llm.words import to_bytes_array, build_binary_array, lengths_to_offsets
from sievehouse.scratch import written
from sievehouse.sources.files import FileSystem

FILE_BYTES = 128 * 1024 * 1024
FRAMES_PER_FILE = 200_000

_TOKENS_PER_TASK = 1 << 26
_TOKENS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class TokenStore:
    spark: SparkSession
    folder: str

    def write(self, docs: DataFrame, tokenizer_file: str, end_id: int = 0) -> None:
        """Write each text's token ids, followed by ``end_id``, to a new store in ascending ``doc_id`` order.

        A null or empty text is stored as just ``end_id``. Null ids sort first, ties are broken by text hash,
        and duplicate rows are preserved. Other columns are ignored. Texts are shuffled once.
        """
        sorted_df = _select_id_and_text(docs).orderBy("doc_id", xxhash64("text"))
        self._fill(sorted_df.withColumn("stretch", lit("")), tokenizer_file, end_id)

    def write_in_order(
        self, docs: DataFrame, tokenizer_file: str, end_id: int = 0
    ) -> None:
        """Like ``write``, but preserve the input row order (e.g. of a data mix) without a shuffle.

        File-based input is ordered by part number, file name and offset within the file, regardless of
        how Spark assigns input splits to tasks. Any other input is ordered by partition.
        """
        rows = _select_id_and_text(docs)
        file_name = regexp_replace(
            substring_index(input_file_name(), "/", -1), r"[^\w.-]", "_"
        )
        part_number = lpad(regexp_extract(file_name, r"^part-(\d+)", 1), 10, "0")
        split_key = format_string(
            "%s-%s-%015d-", part_number, file_name, input_file_block_start()
        )
        try:
            rows = rows.withColumn(
                "stretch", when(input_file_block_start() >= 0, split_key).otherwise("")
            )
        except AnalysisException:
            # Rows from a multi-table join have no single input file.
            rows = rows.withColumn("stretch", lit(""))
        self._fill(rows, tokenizer_file, end_id)

    def index(self) -> DataFrame:
        """Return the ``doc_id``, ``file``, ``frame`` and ``n_tokens`` of each stored document."""
        return self.spark.read.parquet(self._index_path)

    def read(
        self, doc_ids_df: DataFrame | None = None, packed: bool = False
    ) -> DataFrame:
        """Read documents as ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``token_ids``.

        If ``doc_ids_df`` is given, only the matching frames are fetched and decompressed; null or unknown
        ids produce no rows. With ``packed``, token ids are returned as little-endian uint32 bytes instead
        of an array. A checksum mismatch in any frame fails the read.
        """
        index_df, folder = self.index(), self.folder
        file_sizes_df = index_df.groupBy("file").agg(F.sum("n_tokens").alias("tokens"))
        start_offset = F.sum("tokens").over(Window.orderBy("file")) - col("tokens")
        file_offsets = written(
            file_sizes_df.withColumn("start", start_offset),
            tokens="coalesce(sum(tokens), 0)",
        )
        files_df = file_offsets.rows.select("file", "start")
        if doc_ids_df is not None:
            frames_df = index_df.join(
                doc_ids_df.select("doc_id").distinct(), "doc_id", "left_semi"
            )
            files_df = files_df.join(
                frames_df.groupBy("file").agg(collect_list("frame").alias("frames")),
                "file",
            )

        def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for file in batch.to_pylist():
                    yield from _read_file(
                        f"{folder}/{file['file']}",
                        file["start"],
                        file.get("frames"),
                        packed,
                    )

        parallelism = self.spark.sparkContext.defaultParallelism
        num_tasks = max(
            parallelism, math.ceil(file_offsets.measures["tokens"] / _TOKENS_PER_TASK)
        )
        schema = f"doc_id bigint, start bigint, n_tokens bigint, token_ids {'binary' if packed else 'array<int>'}"
        return files_df.repartition(num_tasks).mapInArrow(read_files, schema)

    def _fill(self, rows: DataFrame, tokenizer_file: str, end_id: int) -> None:
        """Tokenize and write rows, ordered by input split key (``stretch``), then partition, then input order."""
        if FileSystem(self.spark, self.folder).exists(self._index_path):
            raise FileExistsError(f"{self.folder} holds a token store already")
        encoder = TokenEncoder(Path(tokenizer_file).read_text(encoding="utf-8"))
        end_token = np.array([end_id], encoder.dtype).tobytes()
        broadcast_encoder = broadcast_with_code(self.spark, encoder)
        folder = self.folder
        limits = (FILE_BYTES, FRAMES_PER_FILE)

        def encode_rows(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tuple[str, int | None, bytes]]:
            for batch in batches:
                ids = (
                    to_bytes_array(broadcast_encoder.value.encode(texts))
                    for texts in iter_text_blocks(batch["text"])
                )
                yield from zip(
                    batch["stretch"].to_pylist(),
                    batch["doc_id"].to_pylist(),
                    chain.from_iterable(ids),
                )

        def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for split_key, split_rows in groupby(encode_rows(batches), itemgetter(0)):
                documents = ((doc_id, ids + end_token) for _, doc_id, ids in split_rows)
                prefix = f"tokens-{split_key}{TaskContext.get().partitionId():08d}"
                yield from _write_files(
                    documents, folder, prefix, len(end_token), *limits
                )

        index_df = map_batches(
            rows,
            write_files,
            "doc_id bigint, file string, frame bigint, n_tokens bigint",
        )
        index_df.write.parquet(self._index_path)

    @property
    def _index_path(self) -> str:
        return f"{self.folder}/index"


def _select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(col("doc_id").cast("bigint"), sanitized_text())


def _write_files(
    documents: Iterator[tuple[int | None, bytes]],
    folder: str,
    prefix: str,
    id_bytes: int,
    max_bytes: int,
    max_frames: int,
) -> Iterator[pa.RecordBatch]:
    """Write documents to sequentially numbered files whose names sort in write order, and yield the index rows."""
    for file_number, first_document in enumerate(documents):
        file_name = f"{prefix}-{file_number:05d}-{uuid.uuid4().hex}.zst"
        filesystem, path = _resolve_filesystem(folder)
        filesystem.create_dir(path)
        with filesystem.open_output_stream(
            f"{path}/{file_name}", compression=None, buffer_size=1 << 20
        ) as stream:
            writer = SeekableWriter(stream, id_bytes)
            for doc_id, ids in chain([first_document], documents):
                writer.add(doc_id, ids)
                if writer.size >= max_bytes or len(writer.doc_ids) >= max_frames:
                    break
            writer.finish()
        doc_count = len(writer.doc_ids)
        columns = [
            pa.array(writer.doc_ids, pa.int64()),
            [file_name] * doc_count,
            np.arange(doc_count),
            writer.token_counts,
        ]
        yield pa.record_batch(columns, ["doc_id", "file", "frame", "n_tokens"])


def _read_file(
    uri: str, start: int, frames: list[int] | None, packed: bool
) -> Iterator[pa.RecordBatch]:
    filesystem, path = _resolve_filesystem(uri)
    with filesystem.open_input_file(path) as file:
        reader = SeekableReader(file if frames else pa.BufferReader(file.read_buffer()))
        frames = np.sort(frames) if frames else np.arange(len(reader.doc_ids))
        doc_ids = pa.array(reader.doc_ids, pa.int64())
        token_counts = np.diff(reader.token_bounds)
        batch_numbers = np.cumsum(token_counts[frames]) // _TOKENS_PER_BATCH
        for batch_frames in np.split(
            frames, np.flatnonzero(np.diff(batch_numbers)) + 1
        ):
            ids, offsets = np.concatenate(
                [reader.read(frame) for frame in batch_frames], dtype="<u4"
            ), lengths_to_offsets(token_counts[batch_frames])
            if packed:
                token_ids = build_binary_array(ids, offsets * ids.itemsize).cast(
                    pa.binary()
                )
            else:
                token_ids = pa.ListArray.from_arrays(offsets, ids.view("<i4"))
            columns = [
                doc_ids.take(batch_frames),
                start + reader.token_bounds[batch_frames],
                token_counts[batch_frames],
                token_ids,
            ]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "token_ids"])


def _resolve_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return the PyArrow filesystem and path for a Spark-style URI."""
    if uri.startswith("file:") or "://" not in uri:
        return pyarrow.fs.LocalFileSystem(), re.sub("^file:/+", "/", uri)
    return pyarrow.fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
