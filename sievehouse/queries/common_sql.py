"""DuckDB SQL fragments shared by the reference queries.

They follow the query definitions directly, favoring clarity over performance, and share no code with
the Spark implementation, so a bug in either one shows up when their results are compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

OBJECTS = (
    "campaign",
    "contact",
    "item",
    "recurring_donation",
    "sponsorship",
    "sponsorship_unit",
    "item_allocation",
)
JUNE, JULY = "2026-06-01", "2026-07-01"
MONTHLY_CUTOFFS = (JUNE, JULY, None)

DECIMAL_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)"
_TIME_PATTERN = r"[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?"
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"


def trim(column: str) -> str:
    return f"trim({column}, ' ')"


def value(column: str) -> str:
    return f"nullif({trim(column)}, '')"


def any_blank(*columns: str) -> str:
    return "(" + " OR ".join(f"{value(column)} IS NULL" for column in columns) + ")"


def word(column: str, *accepted_values: str) -> str:
    return f"coalesce(lower({trim(column)}) IN {list(accepted_values)}, false)"


def token(column: str) -> str:
    return (
        f"(CASE WHEN {word(column, 'true', '1', 'yes', 'y')} THEN true"
        f" WHEN {word(column, 'false', '0', 'no', 'n')} THEN false END)"
    )


def matches_pattern(column: str, pattern: str) -> str:
    return f"regexp_full_match({trim(column)}, '{pattern}')"


def is_malformed_id(column: str) -> str:
    return f"(NOT {any_blank(column)} AND NOT {matches_pattern(column, '[A-Za-z0-9]{15}|[A-Za-z0-9]{18}')})"


def cast_if_matches(column: str, pattern: str, data_type: str) -> str:
    return f"(CASE WHEN {matches_pattern(column, pattern)} THEN try_cast({trim(column)} AS {data_type}) END)"


def amount(column: str, data_type: str = "DECIMAL(18, 2)") -> str:
    return cast_if_matches(column, DECIMAL_PATTERN, data_type)


def parse_integer(column: str) -> str:
    return cast_if_matches(column, r"[+-]?\d+", "BIGINT")


def time(column: str) -> str:
    trimmed = trim(column)
    with_timezone = f"""CASE WHEN {trimmed} LIKE '0000%' THEN NULL
        WHEN {matches_pattern(column, _DATE_PATTERN)} THEN {trimmed} || ' 00:00:00Z'
        WHEN {matches_pattern(column, _DATE_PATTERN + _TIME_PATTERN)} THEN {trimmed} || 'Z'
        WHEN {matches_pattern(column, _DATE_PATTERN + _TIME_PATTERN + r"(Z|[+-]\d\d:\d\d)")} THEN {trimmed} END"""
    return f"make_timestamp(epoch_us(try_cast({with_timezone} AS TIMESTAMPTZ)))"


def date(column: str) -> str:
    return f"{time(column)}::DATE"


def any_unparseable(parser: Callable[[str], str], *columns: str) -> str:
    return (
        "("
        + " OR ".join(f"NOT {any_blank(c)} AND {parser(c)} IS NULL" for c in columns)
        + ")"
    )


def to_utc_timestamp(timestamp_expr: str) -> str:
    return f"make_timestamp(epoch_us({timestamp_expr}))"


def count_if(condition: str) -> str:
    return f"count(*) FILTER ({condition})"


def percent(
    numerator: str, denominator: str, scale: int = 4, precision: int = 12
) -> str:
    """Compute a percentage using integer arithmetic so that half-up rounding is exact."""
    factor = 10**scale
    unscaled_value = f"({200 * factor} * ({numerator})::HUGEINT + ({denominator})) // nullif(2 * ({denominator}), 0)"
    return f"(({unscaled_value})::DECIMAL(18, 0) * {1 / factor:.{scale}f})::DECIMAL({precision}, {scale})"


def union(queries: Iterable[str]) -> str:
    return "(" + " UNION ALL BY NAME ".join(f"({query})" for query in queries) + ")"


def union_per_object(
    build_query: Callable[[str], str], objects: Sequence[str] = OBJECTS
) -> str:
    return union(
        f"SELECT '{name}' AS object_name, * FROM ({build_query(name)})"
        for name in objects
    )


def per_run(
    build_query: Callable[[str | None], str], cutoffs: Sequence[str | None]
) -> str:
    runs = enumerate(cutoffs, 1)
    return union(
        f"SELECT {run_no} AS run_no, * FROM {build_query(cutoff)}"
        for run_no, cutoff in runs
    )


def history(name: str, cutoff: str | None = None) -> str:
    """Select an object's raw rows, adding ``record_id``, ``version`` and ``deleted``."""
    cutoff_filter = (
        f"{to_utc_timestamp('_etl_extracted_at_utc')} < TIMESTAMP '{cutoff}'"
        if cutoff
        else "true"
    )
    return f"""(
        SELECT left(id, 18) AS record_id, {time("systemmodstamp")} AS version,
               {token("isdeleted")} IS TRUE AS deleted, *
        FROM raw_{name} WHERE {cutoff_filter})"""


IS_LATEST_VERSION = """row_number() OVER (
    PARTITION BY record_id
    ORDER BY version DESC NULLS LAST, _etl_run_id DESC NULLS LAST,
             systemmodstamp DESC NULLS LAST, id DESC) = 1"""


def newest(name: str, cutoff: str | None = None) -> str:
    return f"(FROM {history(name, cutoff)} WHERE id IS NOT NULL QUALIFY {IS_LATEST_VERSION})"


def current(name: str, cutoff: str | None = None) -> str:
    return f"(FROM {newest(name, cutoff)} WHERE NOT deleted)"


def unpivot_columns(relation: str, *id_columns: str) -> str:
    """Unpivot all columns except ``id_columns`` into ``column_name`` and ``cell`` pairs."""
    value_columns = (
        f"COLUMNS(* EXCLUDE ({', '.join(id_columns)}))" if id_columns else "COLUMNS(*)"
    )
    return f"""FROM (SELECT {"".join(name + ", " for name in id_columns)}{value_columns}::VARCHAR FROM {relation})
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN ({value_columns}))"""


def columns(objects: Sequence[str] = OBJECTS) -> str:
    query_template = "SELECT column_name, row_number() OVER ()::INT AS ordinal FROM (DESCRIBE raw_{})"
    return union_per_object(query_template.format, objects)


def built_in_rules(objects: Sequence[str] = OBJECTS) -> str:
    """Select the catalog's active built-in rules. ``column_name`` is null for rules that cannot run."""
    check_types = ("not_null", "valid_record_id", "valid_datetime", "valid_boolean")
    return f"""(
        SELECT r.rule_id, r.object_name, r.check_name, r.severity, c.column_name,
               lower({trim("r.check_type")}) AS kind
        FROM rule_catalog r
        LEFT JOIN field_mapping m
          ON m.object_name = r.object_name AND m.business_field = r.target_column
         AND {word("m.mapping_status", "confirmed")} AND NOT {any_blank("m.api_field")}
        LEFT JOIN {columns(objects)} c
          ON c.object_name = r.object_name
         AND c.column_name = lower({trim("coalesce(m.api_field, r.target_column)")})
        WHERE r.is_active AND {word("r.check_type", *check_types)})"""


CELL_FAILS_RULE = f"""
    CASE kind WHEN 'not_null' THEN {any_blank("cell")}
              WHEN 'valid_record_id' THEN {is_malformed_id("cell")}
              WHEN 'valid_datetime' THEN {any_unparseable(time, "cell")}
              ELSE {any_unparseable(token, "cell")} END"""


def verdicts(cutoff: str | None = None, objects: Sequence[str] = OBJECTS) -> str:
    """Select one check result per runnable rule and current record, with a ``failed`` flag."""

    def unpivot_current_records(name: str) -> str:
        relation = f"(SELECT _etl_run_id AS etl_run_id, * FROM {current(name, cutoff)})"
        return unpivot_columns(relation, "record_id", "version", "etl_run_id")

    return f"""(
        SELECT *, {CELL_FAILS_RULE} AS failed
        FROM {built_in_rules(objects)}
        JOIN {union_per_object(unpivot_current_records, objects)} USING (object_name, column_name))"""


def incremental_check_results(
    cutoffs: Sequence[str | None], objects: Sequence[str] = OBJECTS
) -> str:
    """Select each run's check results for versions past the high watermark of all earlier runs."""
    return f"""(
        WITH seen AS MATERIALIZED {per_run(lambda cutoff: verdicts(cutoff, objects), cutoffs)},
        highs AS (SELECT rule_id, run_no, max(version) AS high FROM seen GROUP BY ALL),
        cursors AS (
            SELECT rule_id, run_no, max(high) OVER (
                PARTITION BY rule_id ORDER BY run_no
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
            FROM highs)
        FROM seen JOIN cursors USING (rule_id, run_no) WHERE mark IS NULL OR version > mark)"""
