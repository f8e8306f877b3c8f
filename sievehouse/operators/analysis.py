"""Exploratory table analysis: value distributions, redundant columns, discrepancies and watchlists."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from sievehouse.frames import union_objects
from sievehouse.functions.formulas import with_formula_columns
from sievehouse.functions.numbers import as_amount
from sievehouse.functions.sql import (
    all_matches,
    any_of,
    to_columns,
    literal,
    named,
    percentage,
    quoted,
)
from sievehouse.functions.text import (
    lower_trimmed,
    or_blank_label,
    trimmed,
    is_unparseable,
)
from sievehouse.functions.times import as_date, utc_date
from sievehouse.operators.checks import Check
from sievehouse.operators.ranking import Ordering, rank_within_groups, top_k
from sievehouse.operators.rules import Rule
from sievehouse.scratch import checkpoint_with_metrics
from sievehouse.specs import EXTRACTED_AT, KEY, VERSION


def compute_value_distribution(
    tables: Mapping[str, DataFrame], *, fold_case: bool = False
) -> DataFrame:
    """Count each column's distinct values and rank them by frequency. All blanks are grouped as one value."""
    display_value = or_blank_label((lower_trimmed if fold_case else trimmed)("value"))
    unpivoted = union_objects(
        {
            name: table.unpivot([], None, "column_name", "value")
            for name, table in tables.items()
        }
    )
    group_cols = ["object_name", "column_name"]
    counts = unpivoted.groupBy(*group_cols, *named(field_value=display_value)).agg(
        *named(row_count="count(*)")
    )
    return rank_within_groups(
        counts, group_cols, [desc("row_count"), "field_value"], "value_rank"
    )


def measure_column_equivalence(
    df: DataFrame, equivalences: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Measure how often each amount column equals the sum of the columns it maps to in ``equivalences``."""
    amount_cols = dict.fromkeys(
        name for left, addends in equivalences.items() for name in (left, *addends)
    )
    amounts = df.select(
        *named(**{name: as_amount(quoted(name), 19, 4) for name in amount_cols})
    )
    comparisons = []
    for left, addends in equivalences.items():
        is_equal = f"{quoted(left)} = {' + '.join(map(quoted, addends))}"
        comparisons.append(
            f"struct({literal(left)}, count({is_equal}), count_if({is_equal}))"
        )
    equal_pct = percentage("equal_rows", "greatest(comparable_rows, 1)", 6, 2)
    return (
        amounts.agg(*named(tests=f"array({', '.join(comparisons)})"))
        .selectExpr("inline(tests) AS (left_column, comparable_rows, equal_rows)")
        .withColumns(to_columns(equal_pct=equal_pct))
    )


def get_largest_excesses(
    records: DataFrame, part_col: str, total_col: str, k: int = 100
) -> DataFrame:
    """Return the ``k`` records where ``part_col`` most exceeds ``total_col``, newest first on ties."""
    exceeding = _with_excess(records, part_col, total_col).filter("excess > 0")
    return top_k(exceeding, [desc("excess"), desc(VERSION), KEY], k, "excess_rank")


def summarize_excesses(records: DataFrame, part_col: str, total_col: str) -> DataFrame:
    """Return a one-row summary of records where ``part_col`` exceeds ``total_col``, to help set a tolerance."""
    excess = "IF(excess > 0, excess, NULL)"
    has_parse_error = any_of(
        is_unparseable(part_col, "part_amount"),
        is_unparseable(total_col, "whole_amount"),
    )
    return _with_excess(records, part_col, total_col).agg(
        *named(
            issue_rows=f"count({excess})",
            negative_all_rows="count_if(excess > 0 AND whole_amount < 0)",
            min_excess=f"min({excess})",
            max_excess=f"max({excess})",
            mean_excess=f"avg({excess})",
            parse_issue_rows=f"count_if({has_parse_error})",
        )
    )


def _with_excess(records: DataFrame, part_col: str, total_col: str) -> DataFrame:
    amounts = to_columns(
        part_amount=as_amount(part_col), whole_amount=as_amount(total_col)
    )
    return records.withColumns(amounts).withColumns(
        to_columns(excess="part_amount - whole_amount")
    )


def count_violations_by_year(
    records: DataFrame, check: Check, date_column: str
) -> DataFrame:
    """Count failing records per calendar year, to distinguish legacy migration issues from ongoing errors."""
    failing = with_formula_columns(records, [("true", check.fails)]).filter(check.fails)
    return failing.groupBy(*named(year=f"year({as_date(date_column)})")).agg(
        *named(violations="count(*)")
    )


def compute_weekly_failure_rates(
    raw: DataFrame, rules: Sequence[Rule], min_failures: int = 5
) -> DataFrame:
    """Compute the failure rate of each row-level rule per week of ingested rows.

    A week is flagged as a spike if it has at least ``min_failures`` failures and more than twice the
    failure rate of the other weeks. This suggests a change in the source or the extract rather than
    a problem with individual records.
    """
    day = utc_date(EXTRACTED_AT)
    raw = with_formula_columns(raw, (("true", rule.check.fails) for rule in rules))
    failed_rules = all_matches(
        (rule.check.fails, str(index)) for index, rule in enumerate(rules)
    )
    row_failures = raw.select(
        *named(week=f"date_sub({day}, weekday({day}))", failed=failed_rules)
    )
    per_rule = ", ".join(
        f"struct({rule.rule_id}L, {literal(rule.check_name)}, count_if(array_contains(failed, {index})))"
        for index, rule in enumerate(rules)
    )
    count_type = "STRUCT<rule_id BIGINT, check_name STRING, failed_rows BIGINT>"
    aggregations = named(
        rows_landed="count(*)", counts=f"CAST(array({per_rule}) AS ARRAY<{count_type}>)"
    )
    weekly_counts = (
        row_failures.groupBy("week")
        .agg(*aggregations)
        .selectExpr("inline(counts)", "week", "rows_landed")
    )

    def sum_other_weeks(count_col: str) -> str:
        return f"CAST(sum({count_col}) OVER (PARTITION BY rule_id) - {count_col} AS DECIMAL(18))"

    exceeds_double_rate = f"failed_rows * {sum_other_weeks('rows_landed')} > 2 * rows_landed * {sum_other_weeks('failed_rows')}"
    return weekly_counts.select(
        "rule_id",
        "check_name",
        "week",
        "rows_landed",
        "failed_rows",
        *named(
            failure_pct=percentage("failed_rows", "rows_landed"),
            is_spike=f"failed_rows >= {min_failures} AND {exceeds_double_rate}",
        ),
    )


def build_watchlist(matches: DataFrame, order: Ordering, k: int = 100) -> DataFrame:
    """Return the top ``k`` matches with their ``list_rank`` and the ``total_matches`` count."""
    checkpoint = checkpoint_with_metrics(matches)
    top_matches = top_k(checkpoint.rows, order, k, "list_rank")
    return top_matches.withColumns(
        to_columns(total_matches=f"CAST({checkpoint.count} AS BIGINT)")
    )
