"""Map the business field names in a glossary to physical columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from sievehouse.frames import create_local_df
from sievehouse.functions.sql import to_columns, first_match, literal, named
from sievehouse.functions.text import blank, equals_any_ignore_case
from sievehouse.specs import DEFAULT_SPEC, TableSpec, business_columns

SUGGESTED_STATUS = "System Suggested - Review"
HIGH_CONFIDENCE_SCORE = 100
REVIEW_SCORE = 80

_FIELD_ID = "field_mapping_id"

# Match scores and their conditions, strongest first.
_SCORE_CONDITIONS = {
    110: "length(column_name) >= 4 AND contains(lower(notes), lower(column_name))",
    100: "column_word = field_word",
    95: "is_key AND endswith(field_word, 'id')",
    90: "column_word = concat('is', field_word)",
    80: "length(field_word) >= 4 AND endswith(column_word, field_word)",
    70: "length(column_word) >= 4 AND endswith(field_word, column_word)",
}


def build_column_catalog(
    tables: Mapping[str, DataFrame], spec: TableSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return one row per business column, with ``object_name``, ``column_name`` and ``is_key``."""
    catalog_rows = [
        {
            "object_name": name,
            "column_name": column,
            "is_key": column.lower() == spec.id_column,
        }
        for name, df in tables.items()
        for column in business_columns(df.columns)
    ]
    spark = next(iter(tables.values())).sparkSession
    return create_local_df(
        spark, catalog_rows, "object_name string, column_name string, is_key boolean"
    )


def suggest_mappings(
    glossary_df: DataFrame, catalog_df: DataFrame, k: int = 5
) -> DataFrame:
    """Return the top ``k`` candidate columns for each unmapped field, taken from the field's own table."""
    unmapped_df = glossary_df.filter(blank("api_field")).withColumns(
        to_columns(field_word="translate(lower(business_field), ' _-/', '')")
    )
    catalog_df = catalog_df.withColumns(
        to_columns(
            column_word="translate(replace(lower(column_name), '__c', ''), '_-', '')"
        )
    )
    rank_expr = f"row_number() OVER (PARTITION BY {_FIELD_ID} ORDER BY match_score DESC, column_name)"
    status_conditions = {
        "HIGH_CONFIDENCE": f"candidate_rank = 1 AND match_score >= {HIGH_CONFIDENCE_SCORE}",
        "REVIEW_RECOMMENDED": f"candidate_rank = 1 AND match_score >= {REVIEW_SCORE}",
    }
    return (
        unmapped_df.join(catalog_df, "object_name")
        .withColumns(to_columns(match_score=first_match(_SCORE_CONDITIONS)))
        .filter("match_score IS NOT NULL")
        .withColumns(to_columns(candidate_rank=rank_expr))
        .filter(f"candidate_rank <= {k}")
        .select(
            _FIELD_ID,
            "candidate_rank",
            *named(
                suggested_column="column_name",
                match_score="match_score",
                suggestion_status=first_match(
                    status_conditions, otherwise="ALTERNATIVE"
                ),
            ),
        )
    )


def apply_mappings(glossary_df: DataFrame, suggestions_df: DataFrame) -> DataFrame:
    """Apply each high-confidence suggestion that is not tied with another, and mark it for review."""
    runner_up_score = "coalesce(max(IF(candidate_rank = 2, match_score, NULL)), 0)"
    best_matches_df = (
        suggestions_df.groupBy(_FIELD_ID)
        .agg(
            *named(
                winner="min_by(suggested_column, candidate_rank)",
                score="max(match_score)",
                runner_up=runner_up_score,
            )
        )
        .filter(f"score >= {HIGH_CONFIDENCE_SCORE} AND score > runner_up")
    )
    suggestion_note = (
        "concat('Automatically suggested from metadata. Score: ', score, '.')"
    )
    updated_notes = (
        f"concat_ws(' | ', IF({blank('notes')}, NULL, notes), {suggestion_note})"
    )
    return (
        glossary_df.join(best_matches_df, _FIELD_ID, "left")
        .withColumns(
            to_columns(
                api_field="coalesce(winner, api_field)",
                mapping_status=f"IF(winner IS NULL, mapping_status, {literal(SUGGESTED_STATUS)})",
                notes=f"IF(winner IS NULL, notes, {updated_notes})",
                updated="winner IS NOT NULL",
            )
        )
        .drop("winner", "score", "runner_up")
    )


def summarize_mapping_progress(glossary_df: DataFrame) -> DataFrame:
    """Return a single row counting the fields just ``updated``, ``waiting`` for review, and ``unresolved``."""
    return glossary_df.agg(
        *named(
            updated="count_if(updated)",
            waiting=f"count_if({equals_any_ignore_case('mapping_status', SUGGESTED_STATUS)})",
            unresolved=f"count_if({blank('api_field')})",
        )
    )
