"""Control data stored as JSON files: cursors, rule state, results and run logs.

Its size scales with the number of objects, rules and runs rather than the number of records, so
writing it needs no Spark job.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, timestamp_micros
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from sievehouse.frames import create_local_df, union_all
from sievehouse.functions.sql import literal, micros
from sievehouse.functions.times import utc_date
from sievehouse.scratch import writer
from sievehouse.sources.files import FileSystem

_DAY = "_day"
_EVERY_DAY = "DATE '9999-12-31'"


def _to_json(value: Any) -> str:
    return json.dumps(value, sort_keys=True, default=micros)


class JsonDocument:
    """A single JSON file that is replaced atomically on each save."""

    def __init__(self, files: FileSystem, path: str) -> None:
        self._files = files
        self._path = path

    @property
    def exists(self) -> bool:
        return self._files.exists(self._path)

    def load(self) -> dict[str, Any]:
        return json.loads(self._files.read_text(self._path)) if self.exists else {}

    def save(self, value: Mapping[str, Any]) -> None:
        self._files.write_text(self._path, _to_json(value))


class Journal:
    """An append-only JSON Lines table. Appends are idempotent: an identical batch is written only once."""

    def __init__(
        self, spark: SparkSession, files: FileSystem, folder: str, schema: str
    ) -> None:
        self._spark = spark
        self._files = files
        self._folder = folder
        self._schema = schema

    def append(self, rows: Sequence[Mapping[str, Any]]) -> None:
        json_lines = "".join(_to_json(row) + "\n" for row in rows)
        path = f"{self._folder}/{hashlib.sha256(json_lines.encode()).hexdigest()}.json"
        if rows and not self._files.exists(path):
            self._files.write_text(path, json_lines)

    def read(self) -> DataFrame:
        if not self._files.exists(self._folder):
            return create_local_df(self._spark, [], self._schema)
        fields = StructType.fromDDL(self._schema).fields
        timestamp_columns = {
            field.name for field in fields if field.dataType == TimestampType()
        }
        storage_fields = [
            StructField(f.name, LongType()) if f.name in timestamp_columns else f
            for f in fields
        ]
        df = self._spark.read.schema(StructType(storage_fields)).json(self._folder)
        return df.withColumns(
            {name: timestamp_micros(name) for name in timestamp_columns}
        )


class DatePartitionedJournal:
    """A journal that grows with every run. ``compact`` rewrites its entries into one Parquet file per day.

        <folder>/_journal.json           manifest of the directories to read
        <folder>/recent-3/<hash>.json    entries appended since the last compaction
        <folder>/days-<random>/_day=2026-07-01/

    ``dated_by`` is the timestamp that determines an entry's date partition. Identical entries are deduplicated.
    """

    def __init__(
        self,
        spark: SparkSession,
        files: FileSystem,
        folder: str,
        schema: str,
        dated_by: str,
    ) -> None:
        self._spark = spark
        self._files = files
        self._folder = folder
        self._schema = schema
        self._dated_by = dated_by
        self._pointer = JsonDocument(files, f"{folder}/_journal.json")

    def append(self, rows: Sequence[Mapping[str, Any]]) -> None:
        """Append rows, writing them again to the next segment if a concurrent compaction may have missed them."""
        written_segment = None
        while written_segment != (latest_segment := self._layout()["newest"]):
            self._recent(written_segment := latest_segment).append(rows)

    def read(self, since: datetime | None = None) -> DataFrame:
        """Read the journal, pruning date partitions before ``since``. Pinned and uncompacted entries are always read."""
        manifest = self._layout()
        return self._entries(manifest, manifest["newest"], since)

    def compact(self, pinned: str = "false") -> None:
        """Compact into date partitions, allowing concurrent appends. Entries matching ``pinned`` are never pruned."""
        manifest = self._layout()
        compacted_dir = f"days-{uuid.uuid4().hex}"
        last_segment = manifest["newest"]
        self._pointer.save(manifest | {"newest": last_segment + 1})
        partition_date = expr(f"IF({pinned}, {_EVERY_DAY}, {utc_date(self._dated_by)})")
        entries_df = self._entries(manifest, last_segment, None).withColumn(
            _DAY, partition_date
        )
        writer(entries_df.repartition(_DAY)).partitionBy(_DAY).parquet(
            f"{self._folder}/{compacted_dir}"
        )
        self._pointer.save(
            {
                "days": compacted_dir,
                "oldest": last_segment + 1,
                "newest": last_segment + 1,
            }
        )

    def _layout(self) -> dict[str, Any]:
        return self._pointer.load() or {"days": None, "oldest": 0, "newest": 0}

    def _recent(self, number: int) -> Journal:
        folder = f"{self._folder}/recent-{number}" if number else self._folder
        return Journal(self._spark, self._files, folder, self._schema)

    def _entries(
        self, manifest: Mapping[str, Any], last: int, since: datetime | None
    ) -> DataFrame:
        dfs = [
            self._recent(segment).read()
            for segment in range(manifest["oldest"], last + 1)
        ]
        if manifest["days"]:
            df = self._spark.read.schema(f"{self._schema}, {_DAY} date").parquet(
                f"{self._folder}/{manifest['days']}"
            )
            dfs.append(
                df.filter(
                    f"{_DAY} >= {utc_date(literal(since))}" if since else "true"
                ).drop(_DAY)
            )
        return union_all(dfs).distinct() if len(dfs) > 1 else dfs[0]
