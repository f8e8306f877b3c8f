"""Directory listing and small text file I/O on the Hadoop file system that Spark is configured for."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import closing

from py4j.java_gateway import is_instance_of
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

MAX_FIRST_LINE_BYTES = 1024 * 1024

# File systems with atomic rename. Object stores lack it, but only expose a file once it is fully written.
_ATOMIC_RENAME_SCHEMES = ("file", "hdfs", "viewfs", "webhdfs", "abfs", "abfss")


class FileSystem:
    """Wrapper around the Hadoop file system that contains ``root``.

    Listings skip names that start with a dot or an underscore, as Spark's readers do.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._gateway = spark.sparkContext._gateway
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = self._java("org.apache.hadoop.fs.Path")
        self._fs = self._path(root).getFileSystem(self._settings)
        # Bypass checksums: a file and its checksum file cannot be replaced together atomically.
        if is_instance_of(
            self._gateway, self._fs, "org.apache.hadoop.fs.ChecksumFileSystem"
        ):
            self._fs = self._fs.getRawFileSystem()
        self._renames = self._fs.getUri().getScheme() in _ATOMIC_RENAME_SCHEMES

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including scheme and host."""
        return self._fs.makeQualified(self._path(path)).toString()

    def absolute(self, path: str) -> str:
        """Return the absolute path, without scheme or host."""
        return self._fs.makeQualified(self._path(path)).toUri().getPath()

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in a folder, or an empty list if it does not exist."""
        return sorted(name for name, _ in self._entries(folder))

    def subfolders(self, folder: str) -> list[str]:
        return sorted(
            name for name, status in self._entries(folder) if status.isDirectory()
        )

    def file_sizes(self, folder: str) -> dict[str, int]:
        """Recursively list the files in a folder, mapping each path to its size in bytes."""
        sizes = {}
        for name, status in self._entries(folder):
            if status.isDirectory():
                sizes.update(self.file_sizes(f"{folder}/{name}"))
            else:
                sizes[f"{folder}/{name}"] = status.getLen()
        return sizes

    def first_line(self, path: str) -> bytes:
        """Read the first line of a possibly compressed file, including its LF, CRLF or CR terminator."""
        stream = self._fs.open(self._path(path))
        codec_factory = self._java(
            "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )(self._settings)
        if codec := codec_factory.getCodec(self._path(path)):
            stream = codec.createInputStream(stream)
        buffer = b""
        with closing(stream):
            while not re.search(rb"(?s)[\r\n].", buffer) and (
                chunk := stream.readNBytes(4096)
            ):
                buffer += chunk
                if len(buffer) > MAX_FIRST_LINE_BYTES:
                    raise ValueError(f"the first line of {path} does not end")
        return re.match(rb"[^\r\n]*\r?\n?", buffer)[0]

    def read_text(self, path: str) -> str:
        with closing(self._fs.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, path: str, text: str) -> None:
        """Write a file atomically, so readers see either the old or the new content in full."""
        target = self._path(path)
        write_path = (
            self._path(target.getParent(), f"_{uuid.uuid4().hex}")
            if self._renames
            else target
        )
        with closing(self._fs.create(write_path, True)) as stream:
            stream.write(text.encode())
        if self._renames and not self._fs.rename(write_path, target):
            rename_enum = self._java("org.apache.hadoop.fs.Options$Rename")
            rename_options = self._gateway.new_array(rename_enum, 1)
            rename_options[0] = rename_enum.OVERWRITE
            file_context = self._java("org.apache.hadoop.fs.FileContext")
            file_context.getFileContext(self._fs.getUri(), self._settings).rename(
                write_path, target, rename_options
            )

    def claim(self, path: str, text: str) -> bool:
        """Create a file if it does not exist. Return whether it was created."""
        try:
            stream = self._fs.create(self._path(path), False)
        except Py4JJavaError:
            if self.exists(path):
                return False
            raise
        with closing(stream):
            stream.write(text.encode())
        return True

    def _entries(self, folder: str) -> Iterator[tuple[str, object]]:
        for status in (
            self._fs.listStatus(self._path(folder)) if self.exists(folder) else ()
        ):
            name = status.getPath().getName()
            if not name.startswith((".", "_")):
                yield name, status

    def _java(self, class_name: str):
        return getattr(self._gateway.jvm, class_name)
