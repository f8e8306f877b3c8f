"""Definitions shared by all layers: column roles, lineage columns and runs."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field
from datetime import datetime

KEY = "record_id"
DELETED = "_deleted"
STAGED_RUN = "staged_run"

# Row version in microseconds since the epoch. Stored as an integer so that cursor filters can be pushed
# down to Parquet row-group statistics, which Spark's default timestamp encoding does not provide.
VERSION = "_version"

LINEAGE_PREFIX = "_etl_"
LOAD_RUN = "_etl_run_id"
EXTRACTED_AT = "_etl_extracted_at_utc"
SOURCE_OBJECT = "_etl_source_object"
SOURCE_FILE = "_etl_source_file"


@dataclass(frozen=True)
class Run:
    """A pipeline run. IDs increase monotonically, and retrying an interrupted run resumes it."""

    id: int
    at: datetime


@dataclass(frozen=True)
class ColumnRoles:
    """The columns of one table that play each role; None where the table has no such column."""

    id: str | None
    version: str | None
    deleted: str | None
    load_run: str | None
    tie_breakers: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        names = (self.id, self.version, self.deleted, self.load_run, *self.tie_breakers)
        return list(dict.fromkeys(filter(None, names)))


@dataclass(frozen=True)
class TableSpec:
    """Column configuration for a raw table. Names are case-insensitive; the first version column found is used.

    ``tie_breakers`` order rows with the same key, version and load run. If files can arrive out of
    order, disable ``later_load_wins`` so that the tie-breakers apply regardless of load run.
    """

    id_column: str = "id"
    version_columns: tuple[str, ...] = (
        "systemmodstamp",
        "lastmodifieddate",
        "createddate",
    )
    deleted_column: str = "isdeleted"
    tie_breakers: tuple[str, ...] = ()
    key_length: int = 18
    later_load_wins: bool = field(default=True, repr=False)

    def roles(self, columns: Iterable[str]) -> ColumnRoles:
        columns_by_lower = {name.lower(): name for name in columns}

        def resolve_column(*candidates: str) -> str | None:
            return next(
                (
                    columns_by_lower[n.lower()]
                    for n in candidates
                    if n.lower() in columns_by_lower
                ),
                None,
            )

        return ColumnRoles(
            id=resolve_column(self.id_column),
            version=resolve_column(*self.version_columns),
            deleted=resolve_column(self.deleted_column),
            load_run=resolve_column(LOAD_RUN),
            tie_breakers=tuple(filter(None, map(resolve_column, self.tie_breakers))),
        )


DEFAULT_SPEC = TableSpec()


def business_columns(columns: Iterable[str]) -> list[str]:
    """Return the source system columns, excluding lineage columns."""
    return [name for name in columns if not name.startswith(LINEAGE_PREFIX)]
