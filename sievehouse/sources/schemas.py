"""Schema evolution helpers. Column names are case-insensitive, and type changes are not allowed."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructField, StructType


def get_missing_fields(
    schema: Iterable[StructField], fields: Iterable[StructField]
) -> list[StructField]:
    """Return the ``fields`` that are not in ``schema``."""
    names = {field.name.lower() for field in schema}
    return [field for field in fields if field.name.lower() not in names]


def merge_schemas(existing: StructType, incoming: StructType) -> StructType:
    """Append new columns to the existing schema, preserving its column order and casing."""
    return StructType([*existing, *get_missing_fields(existing, incoming)])


def padded(df: DataFrame, fields: Iterable[StructField]) -> DataFrame:
    """Add a typed null column for each of the ``fields`` missing from ``df``."""
    null_columns = {
        field.name: lit(None).cast(field.dataType)
        for field in get_missing_fields(df.schema, fields)
    }
    return df.withColumns(null_columns) if null_columns else df


def find_schema_conflicts(existing: StructType, incoming: StructType) -> list[str]:
    """Return the incoming columns with a type mismatch, or all of them if the schemas share no columns."""
    existing_types = {
        field.name.lower(): field.dataType.simpleString() for field in existing
    }
    shared = [field for field in incoming if field.name.lower() in existing_types]
    mismatched = [
        field
        for field in shared
        if field.dataType.simpleString() != existing_types[field.name.lower()]
    ]
    return [field.simpleString() for field in (mismatched if shared else incoming)]
