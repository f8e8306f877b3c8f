"""Read and write token files in the Zstandard seekable format, with one frame per document.

    frame 0 | frame 1 | ... | skippable frame: id width and doc ids | skippable frame: seek table

The seek table stores each frame's compressed size, uncompressed size and checksum (the low 32 bits of
its XXH64), and ends with the frame count and a magic number. A reader can therefore locate any document
from the end of the file, while any Zstandard decoder can still read it as a single stream of token ids.
"""

from __future__ import annotations

import json
import struct

import numpy as np
import pyarrow as pa
import zstandard
from xxhash import xxh64_intdigest

from sievehouse.llm.words import lengths_to_offsets

# Magic numbers for the skippable frames and the seek table footer, plus the footer's checksum flag.
_CONTENTS_FRAME_MAGIC = 0x184D2A50
_SEEK_TABLE_FRAME_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80

_HEADER, _ENTRY, _FOOTER = "<II", "<III", "<IBI"
_HEADER_BYTES, _ENTRY_BYTES, _FOOTER_BYTES = map(
    struct.calcsize, (_HEADER, _ENTRY, _FOOTER)
)


class CorruptFileError(OSError):
    """Raised when a token file is truncated or a frame fails checksum validation."""


class SeekableWriter:
    def __init__(self, stream: pa.NativeFile, id_bytes: int, level: int = 1) -> None:
        self._stream = stream
        self._id_bytes = id_bytes
        self._compressor = zstandard.ZstdCompressor(level, write_checksum=True)
        self._entries = bytearray()
        self.doc_ids: list[int | None] = []
        self.token_counts: list[int] = []
        self.size = 0

    def add(self, doc_id: int | None, token_ids: bytes) -> None:
        self._write(self._compressor.compress(token_ids), token_ids)
        self.doc_ids.append(doc_id)
        self.token_counts.append(len(token_ids) // self._id_bytes)

    def finish(self) -> None:
        metadata = json.dumps(
            {"id_bytes": self._id_bytes, "doc_ids": self.doc_ids}
        ).encode()
        self._write(
            _build_skippable_frame(
                _CONTENTS_FRAME_MAGIC, self._compressor.compress(metadata)
            ),
            b"",
        )
        footer = struct.pack(
            _FOOTER, len(self.doc_ids) + 1, _CHECKSUM_FLAG, _SEEKABLE_MAGIC
        )
        self._stream.write(
            _build_skippable_frame(_SEEK_TABLE_FRAME_MAGIC, self._entries + footer)
        )

    def _write(self, frame: bytes, uncompressed: bytes) -> None:
        self.size += self._stream.write(frame)
        self._entries += struct.pack(
            _ENTRY, len(frame), len(uncompressed), _checksum(uncompressed)
        )


class SeekableReader:
    """Loads the seek table and metadata up front, then reads frames on demand."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        footer_offset = file.size() - _FOOTER_BYTES
        footer = (
            file.read_at(_FOOTER_BYTES, footer_offset)
            if footer_offset >= 0
            else bytes(_FOOTER_BYTES)
        )
        num_frames, flags, magic = struct.unpack(_FOOTER, footer)
        if (flags, magic) != (
            _CHECKSUM_FLAG,
            _SEEKABLE_MAGIC,
        ) or not 0 < num_frames * _ENTRY_BYTES <= footer_offset:
            raise CorruptFileError("the file does not end with a seek table")
        seek_table = file.read_at(
            num_frames * _ENTRY_BYTES, footer_offset - num_frames * _ENTRY_BYTES
        )
        compressed_sizes, uncompressed_sizes, self._checksums = (
            np.frombuffer(seek_table, "<u4").reshape(num_frames, 3).T
        )
        self._offsets = lengths_to_offsets(compressed_sizes).tolist()
        self._decompressor = zstandard.ZstdDecompressor()
        metadata = json.loads(self._decompress(num_frames - 1, skip=_HEADER_BYTES))
        self._dtype = np.dtype(f"<u{metadata['id_bytes']}")
        self.doc_ids: list[int | None] = metadata["doc_ids"]
        self.token_bounds = (
            lengths_to_offsets(uncompressed_sizes[:-1]) // self._dtype.itemsize
        )

    def read(self, frame_index: int) -> np.ndarray:
        """Return the token ids of the document stored in the given frame."""
        uncompressed = self._decompress(frame_index)
        if _checksum(uncompressed) != self._checksums[frame_index]:
            raise CorruptFileError(
                f"frame {frame_index} does not match the seek table's checksum"
            )
        return np.frombuffer(uncompressed, self._dtype)

    def _decompress(self, frame_index: int, skip: int = 0) -> bytes:
        start = self._offsets[frame_index] + skip
        end = self._offsets[frame_index + 1]
        try:
            return self._decompressor.decompress(self._file.read_at(end - start, start))
        except zstandard.ZstdError as error:
            raise CorruptFileError(
                f"frame {frame_index} is damaged: {error}"
            ) from error


def _build_skippable_frame(magic: int, payload: bytes) -> bytes:
    return struct.pack(_HEADER, magic, len(payload)) + payload


def _checksum(data: bytes) -> int:
    return xxh64_intdigest(data) & 0xFFFFFFFF
