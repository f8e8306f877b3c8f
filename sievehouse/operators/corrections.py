"""Select approved field-level manual corrections and apply them to records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from sievehouse.functions.sql import to_columns, literal, named, quoted
from sievehouse.functions.text import (
    equals_any_ignore_case,
    lower_trimmed,
    or_blank_label,
    upper_trimmed,
)
from sievehouse.specs import KEY


def approved(corrections: DataFrame) -> DataFrame:
    return corrections.filter(equals_any_ignore_case("status", "Approved"))


def get_latest_approved(corrections: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return the latest approved correction per record for each of the correctable ``fields``."""
    window_spec = (
        f"PARTITION BY {KEY}, field_name ORDER BY decided_at DESC, correction_id DESC"
    )
    return (
        approved(corrections)
        .filter(
            f"{KEY} IS NOT NULL AND {equals_any_ignore_case('field_name', *fields)}"
        )
        .withColumns(to_columns(field_name=lower_trimmed("field_name")))
        .withColumns(to_columns(_place=f"row_number() OVER ({window_spec})"))
        .filter("_place = 1")
        .select(
            KEY, "field_name", "correction_id", "new_value", "approver", "decided_at"
        )
    )


def with_old_values(
    latest_corrections: DataFrame, records: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Return the corrections that match a record, with the record's actual value as ``old_value``."""
    map_args = ", ".join(f"{literal(name.lower())}, {quoted(name)}" for name in fields)
    current_values = records.select(KEY, *named(_held=f"map({map_args})"))
    matched = latest_corrections.join(current_values, KEY)
    return matched.withColumns(to_columns(old_value="_held[field_name]")).drop("_held")


def get_corrected_records(
    records: DataFrame, latest_corrections: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Return only the records that have corrections, with new values applied. Null clears the field."""
    edits = latest_corrections.groupBy(KEY).agg(
        *named(_edits="map_from_entries(collect_list(struct(field_name, new_value)))")
    )
    replacements = {}
    for name in fields:
        map_key = literal(name.lower())
        replacements[name] = (
            f"IF(map_contains_key(_edits, {map_key}), _edits[{map_key}], {quoted(name)})"
        )
    return (
        records.join(edits, KEY).withColumns(to_columns(**replacements)).drop("_edits")
    )


def summarize_queue(corrections: DataFrame, records: DataFrame) -> DataFrame:
    """Summarize the correction queue by status, including a count of corrections with no matching record."""
    per_record = corrections.groupBy(
        KEY, *named(queue_status=or_blank_label(upper_trimmed("status")))
    ).agg(*named(n="count(*)", decided_at="max(decided_at)"))
    return (
        per_record.join(records.select(KEY, *named(known="true")), KEY, "left")
        .groupBy("queue_status")
        .agg(
            *named(
                corrections="sum(n)",
                records=f"count({KEY})",
                unknown_records="sum(IF(known, 0, n))",
                last_decided_at="max(decided_at)",
            )
        )
    )
