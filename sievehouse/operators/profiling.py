"""Column profiling for tables of any width.

Tables are unpivoted into (field, value) rows and aggregated by field. The query plan is then the same
for 5 columns as for 500, and each task emits one row per field.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import batched, groupby

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    NumericType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from sievehouse.frames import create_local_df, union_all
from sievehouse.functions.numbers import as_double
from sievehouse.functions.sql import (
    is_in,
    to_columns,
    first_match,
    literal,
    named,
    percentage,
    quoted,
)
from sievehouse.functions.text import as_boolean, blank, malformed_id, utf16_length
from sievehouse.functions.times import as_time
from sievehouse.operators.sampling import sample_rows
from sievehouse.session import run_in_parallel
from sievehouse.specs import DEFAULT_SPEC, LINEAGE_PREFIX, TableSpec

ID = "id"
DATE = "date"
NUMBER = "number"
BOOLEAN = "boolean"
TEXT = "text"

# Column name substrings used to infer a column's kind.
_DATE_KEYWORDS = ("date", "time", "stamp", "created", "modified")
_NUMBER_KEYWORDS = (
    "amount",
    "total",
    "price",
    "balance",
    "quantity",
    "percent",
    "rate",
    "number",
    "count",
)
_BOOLEAN_KEYWORDS = ("flag", "active", "deleted", "enabled")

# Below Spark's limits for code generation (100 columns) and for in-memory sketches (128 groups).
# Parquet is columnar, so splitting a table into several scans reads no data twice.
_COLUMNS_PER_SCAN = 64

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14

_COMPLETENESS_AGGREGATES = {
    "null_count": "count_if(value IS NULL)",
    "blank_count": "count(value) - count(content)",
    "populated_count": "count(content)",
}
_LENGTH_AGGREGATES = {"min_length": "min(size)", "max_length": "max(size)"}


@dataclass(frozen=True)
class _Field:
    number: int
    object_name: str
    ordinal: int
    column: StructField

    @property
    def text(self) -> str:
        name = quoted(self.column.name)
        data_type = self.column.dataType
        if isinstance(data_type, TimestampType):
            utc_timestamp = f"timestampadd(MICROSECOND, unix_micros({name}), TIMESTAMP_NTZ '1970-01-01')"
            return f"CAST({utc_timestamp} AS STRING)"
        return (
            f"hex({name})"
            if isinstance(data_type, BinaryType)
            else f"CAST({name} AS STRING)"
        )


class _UnpivotedTables:
    """A set of tables unpivoted into rows of ``field`` and ``value``."""

    def __init__(
        self, tables: Mapping[str, DataFrame], every_column: bool = False
    ) -> None:
        self._spark = next(iter(tables.values())).sparkSession
        selected_columns = [
            (name, ordinal, column)
            for name, df in tables.items()
            for ordinal, column in enumerate(df.schema, 1)
            if every_column or _is_business_column(column)
        ]
        self.fields = [
            _Field(index, *column_info)
            for index, column_info in enumerate(selected_columns)
        ]
        self.rows = union_all(
            tables[name]
            .selectExpr(
                f"posexplode(array({', '.join(field.text for field in batch)}))"
            )
            .select(*named(field=f"pos + {batch[0].number}", value="col"))
            for name, fields in groupby(self.fields, lambda field: field.object_name)
            for batch in batched(fields, _COLUMNS_PER_SCAN)
        )

    def with_content(self) -> DataFrame:
        """Add ``content``, the trimmed value (null if blank), and its length as ``size``."""
        df = self.rows.withColumns(to_columns(content="nullif(trim(value), '')"))
        return df.withColumns(to_columns(size=utf16_length("content")))

    def label(self, metrics_df: DataFrame, count_columns: Sequence[str]) -> DataFrame:
        """Join field metadata to the metrics. Empty tables have no metrics, so their ``count_columns`` become 0."""
        field_metadata = [
            {
                "field": field.number,
                "object_name": field.object_name,
                "column_name": field.column.name,
                "ordinal": field.ordinal,
            }
            for field in self.fields
        ]
        schema = "field int, object_name string, column_name string, ordinal int"
        labelled_df = create_local_df(self._spark, field_metadata, schema).join(
            metrics_df, "field", "left"
        )
        return labelled_df.fillna(0, subset=list(count_columns))


def _is_business_column(column: StructField) -> bool:
    return (
        not column.name.startswith(LINEAGE_PREFIX) and column.dataType != BinaryType()
    )


def profile_nulls(
    tables: Mapping[str, DataFrame],
    spec: TableSpec = DEFAULT_SPEC,
    *,
    fold_case: bool = False,
) -> DataFrame:
    """Compute exact missing and distinct counts for every column, including lineage columns."""
    unpivoted = _UnpivotedTables(tables, every_column=True)
    # Replace values of 32 bytes or more with their SHA-256 digest to avoid shuffling long strings.
    value_expr = "lower(value)" if fold_case else "value"
    value_or_digest = f"IF(octet_length({value_expr}) < 32, CAST({value_expr} AS BINARY), unhex(sha2({value_expr}, 256)))"
    grouped_by_value = unpivoted.rows.groupBy(
        "field", *named(is_missing=blank("value"), short=value_or_digest)
    )
    count_aggs = {
        "total_rows": "sum(n)",
        "missing_count": "sum(IF(is_missing, n, 0))",
        "distinct_values": "count(short)",
    }
    metrics_df = (
        grouped_by_value.agg(*named(n="count(*)"))
        .groupBy("field")
        .agg(*named(**count_aggs))
    )
    distinct_id_count = f"IF(lower(column_name) = {literal(spec.id_column.lower())}, distinct_values, NULL)"
    missing_pct = percentage("missing_count", "total_rows", 7, 2)
    flag_conditions = {
        "clean": f"{missing_pct} = 0",
        "low": f"{missing_pct} < 5",
        "medium": f"{missing_pct} < 30",
    }
    return unpivoted.label(metrics_df, list(count_aggs)).select(
        "object_name",
        "column_name",
        "ordinal",
        "total_rows",
        *named(
            distinct_ids=f"max({distinct_id_count}) OVER (PARTITION BY object_name)",
            missing_count="missing_count",
            missing_pct=missing_pct,
            distinct_values="distinct_values",
            flag=first_match(flag_conditions, otherwise="high"),
        ),
    )


def field_profile(tables: Mapping[str, DataFrame], *, exact: bool = False) -> DataFrame:
    """Compute completeness, lengths, cardinality and a quality flag for every business column.

    The cardinality is approximate unless ``exact`` is set, which shuffles every distinct value.
    """
    unpivoted = _UnpivotedTables(tables)
    hll_estimate = f"hll_sketch_estimate(hll_sketch_agg(digest, {_SKETCH_BITS}))"
    metrics_df = (
        unpivoted.with_content()
        .withColumns(to_columns(digest="IF(content IS NULL, NULL, xxhash64(content))"))
        .groupBy("field")
        .agg(
            *named(
                **_COMPLETENESS_AGGREGATES,
                **_LENGTH_AGGREGATES,
                completeness=percentage("count(content)", "count(*)"),
                approx_distinct="count(DISTINCT content)" if exact else hll_estimate,
                constant="min(digest) = max(digest)",
            )
        )
    )
    flag_conditions = {
        "EMPTY": "populated_count = 0",
        "VERY_LOW_COMPLETENESS": "completeness < 25",
        "LOW_COMPLETENESS": "completeness < 50",
        "REVIEW_COMPLETENESS": "completeness < 90",
        "CONSTANT_VALUE": "constant",
    }
    return unpivoted.label(
        metrics_df, [*_COMPLETENESS_AGGREGATES, "approx_distinct"]
    ).select(
        "object_name",
        "column_name",
        *_COMPLETENESS_AGGREGATES,
        "completeness",
        *_LENGTH_AGGREGATES,
        "approx_distinct",
        *named(profile_flag=first_match(flag_conditions, otherwise="PROFILED")),
    )


def summarize_profile(profile_df: DataFrame) -> DataFrame:
    """Summarize a field profile in a single row."""
    return profile_df.agg(
        *named(
            objects="count(DISTINCT object_name)",
            fields="count(*)",
            empty_fields="count_if(populated_count = 0)",
            low_completeness_fields="count_if(populated_count > 0 AND completeness < 50)",
        )
    )


def estimate_completeness(
    tables: Mapping[str, DataFrame], sample_size: int = 5000
) -> DataFrame:
    """Estimate completeness from a random sample of ``sample_size`` rows per table."""
    spark = next(iter(tables.values())).sparkSession
    row_counts = dict(
        zip(tables, run_in_parallel(spark, DataFrame.count, tables.values()))
    )
    unpivoted = _UnpivotedTables(
        {
            name: sample_rows(tables[name], sample_size, n).rows
            for name, n in row_counts.items()
        }
    )
    count_aggs = {"sampled_rows": "count(*)", "populated_count": "count(content)"}
    metrics_df = unpivoted.with_content().groupBy("field").agg(*named(**count_aggs))
    map_entries = ", ".join(
        f"{literal(name)}, {row_count}L" for name, row_count in row_counts.items()
    )
    total_rows = f"map({map_entries})[object_name]"
    return unpivoted.label(metrics_df, list(count_aggs)).select(
        "object_name",
        "column_name",
        *named(
            total_rows=total_rows,
            sampled_rows="sampled_rows",
            sample_is_partial=f"sampled_rows < {total_rows}",
            populated_count="populated_count",
            completeness=percentage("populated_count", "sampled_rows"),
        ),
    )


def infer_kind(column: StructField) -> str:
    """Infer a column's kind (its semantic type) from its declared data type and name heuristics."""
    name = column.name.lower()
    heuristics = (
        (ID, name.endswith("id")),
        (NUMBER, isinstance(column.dataType, NumericType)),
        (
            DATE,
            isinstance(column.dataType, DateType | TimestampType | TimestampNTZType),
        ),
        (BOOLEAN, isinstance(column.dataType, BooleanType)),
        (DATE, any(keyword in name for keyword in _DATE_KEYWORDS)),
        (NUMBER, any(keyword in name for keyword in _NUMBER_KEYWORDS)),
        (
            BOOLEAN,
            name.startswith("is")
            or any(keyword in name for keyword in _BOOLEAN_KEYWORDS),
        ),
    )
    return next((kind for kind, matches in heuristics if matches), TEXT)


def profile_types(
    tables: Mapping[str, DataFrame], kinds: Mapping[str, str] | None = None
) -> DataFrame:
    """Profile how well each business column conforms to its kind. ``kinds`` overrides inference by column name."""
    unpivoted = _UnpivotedTables(tables)
    field_kinds = [
        (kinds or {}).get(f.column.name) or infer_kind(f.column)
        for f in unpivoted.fields
    ]

    def is_kind(kind: str) -> str:
        return is_in(
            "field",
            (
                index
                for index, field_kind in enumerate(field_kinds)
                if field_kind == kind
            ),
        )

    is_valid = (
        f"CASE WHEN {is_kind(ID)} THEN NOT {malformed_id('content')} "
        f"WHEN {is_kind(DATE)} THEN moment IS NOT NULL "
        f"WHEN {is_kind(NUMBER)} THEN number IS NOT NULL "
        f"WHEN {is_kind(BOOLEAN)} THEN {as_boolean('content')} IS NOT NULL ELSE true END"
    )
    parsed_columns = to_columns(
        number=f"IF({is_kind(NUMBER)}, {as_double('content')}, NULL)",
        moment=f"IF({is_kind(DATE)}, {as_time('content')}, NULL)",
    )
    validity_aggs = {
        "valid_count": "count_if(valid)",
        "invalid_count": "count(content) - count_if(valid)",
    }
    sign_aggs = {
        "zero_count": "count_if(number = 0)",
        "negative_count": "count_if(number < 0)",
    }
    min_max_aggs = {
        "min_number": "min(number)",
        "max_number": "max(number)",
        "min_time": "min(moment)",
        "max_time": "max(moment)",
    }
    metrics_df = (
        unpivoted.with_content()
        .withColumns(parsed_columns)
        .withColumns(to_columns(valid=f"content IS NOT NULL AND {is_valid}"))
        .groupBy("field")
        .agg(
            *named(
                **_COMPLETENESS_AGGREGATES,
                **_LENGTH_AGGREGATES,
                **validity_aggs,
                **sign_aggs,
                **min_max_aggs,
            )
        )
    )
    return unpivoted.label(
        metrics_df, [*_COMPLETENESS_AGGREGATES, *validity_aggs, *sign_aggs]
    ).select(
        "object_name",
        "column_name",
        *named(
            kind=first_match({kind: is_kind(kind) for kind in sorted(set(field_kinds))})
        ),
        *_COMPLETENESS_AGGREGATES,
        *_LENGTH_AGGREGATES,
        *validity_aggs,
        *named(**{name: f"IF({is_kind(NUMBER)}, {name}, NULL)" for name in sign_aggs}),
        *min_max_aggs,
    )


def get_profile_findings(profile_df: DataFrame) -> DataFrame:
    """Return the columns of a type profile that have quality issues, each with its most severe finding."""
    finding_conditions = {
        "INVALID_VALUES": "invalid_count > 0",
        "VERY_LOW_COMPLETENESS": "completeness < 50",
        "REVIEW_COMPLETENESS": "completeness < 90",
        "NEGATIVE_VALUES": "negative_count > 0",
    }
    severity_conditions = {
        "Medium": "finding = 'REVIEW_COMPLETENESS'",
        "Review": "finding = 'NEGATIVE_VALUES'",
    }
    return (
        profile_df.select(
            "object_name",
            "column_name",
            "kind",
            "invalid_count",
            "negative_count",
            *named(
                completeness=percentage(
                    "populated_count", " + ".join(_COMPLETENESS_AGGREGATES)
                )
            ),
        )
        .withColumns(to_columns(finding=first_match(finding_conditions)))
        .filter("finding IS NOT NULL")
        .withColumns(
            to_columns(severity=first_match(severity_conditions, otherwise="High"))
        )
    )


def candidate_rules(profile_df: DataFrame, min_pass_percentage: int = 95) -> DataFrame:
    """Suggest the built-in rules that nearly all rows already pass, based on a type profile.

    Such a rule likely reflects an intended business constraint, so its few failures are worth reviewing.
    """
    format_rule = first_match(
        {
            "VALID_RECORD_ID": f"kind = {literal(ID)}",
            "VALID_DATETIME": f"kind = {literal(DATE)}",
            "VALID_BOOLEAN": f"kind = {literal(BOOLEAN)}",
        }
    )
    candidates_expr = (
        f"stack(2, 'NOT_NULL', {' + '.join(_COMPLETENESS_AGGREGATES)}, null_count + blank_count, "
        f"{format_rule}, populated_count, invalid_count) AS (check_type, rows_judged, would_fail)"
    )
    return (
        profile_df.selectExpr("object_name", "column_name", candidates_expr)
        .withColumns(
            to_columns(
                pass_percentage=percentage("rows_judged - would_fail", "rows_judged")
            )
        )
        .filter(f"check_type IS NOT NULL AND pass_percentage >= {min_pass_percentage}")
    )
