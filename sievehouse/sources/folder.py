"""Look up input tables by name in a folder of Parquet tables or in the warehouse's raw layer."""

from __future__ import annotations

import uuid
from abc import abstractmethod
from collections.abc import Iterator, Mapping
from dataclasses import replace
from datetime import datetime
from typing import TypedDict

from pyspark.sql import DataFrame, SparkSession

from sievehouse.functions.sql import micros
from sievehouse.operators.ingest import filter_extracted_since, filter_as_of
from sievehouse.session import run_in_parallel
from sievehouse.sources.files import FileSystem
from sievehouse.sources.warehouse import Warehouse

RAW_PREFIX = "raw_"
_SUFFIX = ".parquet"


class TableOffset(TypedDict):
    """A position for incremental reads. A table is append-only between offsets with the same ``origin``."""

    origin: str
    reach: int | None


def raw_table_name(object_name: str) -> str:
    """Return the table name that rules use to reference an object's raw history."""
    return RAW_PREFIX + object_name


class InputTables(Mapping[str, DataFrame]):
    """A mapping of table names to lazily loaded DataFrames."""

    def __init__(self, spark: SparkSession, names: list[str]) -> None:
        self.spark = spark
        self._names = names
        self._opened: dict[str, DataFrame] = {}
        self._origin = uuid.uuid4().hex

    @abstractmethod
    def _open(self, name: str) -> DataFrame: ...

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self:
            raise KeyError(f"there is no table {name!r}")
        if name not in self._opened:
            self._opened[name] = self._open(name)
        return self._opened[name]

    def __contains__(self, name: object) -> bool:
        return name in self._names

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)

    @property
    def objects(self) -> list[str]:
        """Names of the objects that have a raw table."""
        return [
            name.removeprefix(RAW_PREFIX)
            for name in self
            if name.startswith(RAW_PREFIX)
        ]

    def raw(self, object_name: str) -> DataFrame:
        return self[raw_table_name(object_name)]

    def mark(self, name: str) -> TableOffset:
        """Return a table's current offset. By default, each instance has a new origin, forcing a full read."""
        return TableOffset(origin=self._origin, reach=None)

    def since(self, name: str, offset: TableOffset | None) -> DataFrame:
        """Return the rows ingested since ``offset``. The result may also include earlier rows."""
        if (
            offset
            and offset["reach"] is not None
            and offset["origin"] == self.mark(name)["origin"]
        ):
            return self._beyond(name, offset["reach"])
        return self[name]

    def was_reloaded(self, name: str, offset: TableOffset | None) -> bool:
        """Return whether a full load is known to have overwritten the table since ``offset``."""
        return False

    def _beyond(self, name: str, position: int) -> DataFrame:
        return self[name]

    def all_raw(self) -> dict[str, DataFrame]:
        return dict(
            zip(self.objects, run_in_parallel(self.spark, self.raw, self.objects))
        )


class TableFolder(InputTables):
    """Input tables stored in a folder as ``<name>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._folder = str(folder).rstrip("/")
        entries = FileSystem(spark, self._folder).names(self._folder)
        names = [
            entry.removesuffix(_SUFFIX) for entry in entries if entry.endswith(_SUFFIX)
        ]
        if not names:
            raise FileNotFoundError(f"there are no Parquet tables in {self._folder}")
        super().__init__(spark, names)

    def _open(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self._folder}/{name}{_SUFFIX}")


class LandedTables(InputTables):
    """A snapshot of a warehouse's raw tables. ``through`` optionally sets the last step to read per object."""

    def __init__(
        self, warehouse: Warehouse, through: Mapping[str, int] | None = None
    ) -> None:
        self._tables = {
            raw_table_name(name): warehouse.raw(name) for name in warehouse.names("raw")
        }
        self._pointers = {name: table.pointer for name, table in self._tables.items()}
        for object_name, step in (through or {}).items():
            current = self._pointers[raw_table_name(object_name)]
            self._pointers[raw_table_name(object_name)] = replace(
                current, step=max(step, current.first_step)
            )
        super().__init__(
            warehouse.spark,
            [name for name, pointer in self._pointers.items() if pointer.step],
        )

    def mark(self, name: str) -> TableOffset:
        pointer = self._pointers.get(name)
        return (
            TableOffset(origin=pointer.origin, reach=pointer.step)
            if pointer
            else super().mark(name)
        )

    def was_reloaded(self, name: str, offset: TableOffset | None) -> bool:
        last_reload_step = (
            self._pointers[name].note.get("reloaded", 0) if name in self else 0
        )
        return bool(offset and offset["reach"]) and offset["reach"] < last_reload_step

    def _open(self, name: str) -> DataFrame:
        return self._beyond(name, 0)

    def _beyond(self, name: str, position: int) -> DataFrame:
        return self._tables[name].read(
            after=position, through=self._pointers[name].step
        )


class PointInTimeTables(InputTables):
    """A view of raw tables as of just before ``moment``, used to replay or backfill a run."""

    def __init__(self, tables: InputTables, moment: datetime | None) -> None:
        self._tables = tables
        self._moment = moment
        super().__init__(
            tables.spark, [raw_table_name(name) for name in tables.objects]
        )

    def mark(self, name: str) -> TableOffset:
        origin = "{origin} {reach}".format_map(self._tables.mark(name))
        return TableOffset(origin=origin, reach=self._moment and micros(self._moment))

    def _open(self, name: str) -> DataFrame:
        return filter_as_of(self._tables[name], self._moment)

    def _beyond(self, name: str, position: int) -> DataFrame:
        return filter_extracted_since(self[name], position)
