"""Reassemble CSV records, including multiline records, from lines read in parallel splits.

A quote opens a field only as its first character, so ``5" disk`` is plain text. A record is malformed
(``broken``) if a quoted field never closes, or if text follows its closing quote. Only its first line is
quarantined and parsing resumes on the next line, so a stray quote invalidates just one line.

Spark's multiline CSV reader assigns a whole file to one task, because a split cannot tell whether it
starts inside a quoted field. This module summarizes each split in one row during the scan, then uses a
file's summaries to derive the quote state before and after each split. Tasks process splits rather than
whole files, and only the lines of a well-formed record are ever grouped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, spark_partition_id

from sievehouse.functions.sql import to_columns, literal, named
from sievehouse.functions.text import matches

# RFC 4180: a quote inside a quoted field is doubled, and a backslash is plain text.
_OPENED = '"[^"]*+(?:""[^"]*+)*+'
QUOTED_FIELD = f'(?<![^,]){_OPENED}"(?![^,])'
WHOLE_RECORD = f'(?:[^"]*+(?:{QUOTED_FIELD}|(?<=[^,])"))*+[^"]*+'

# Parser state at the end of a line, parsed as either the start of a record or a quoted field's continuation.
_WHOLE, _OPEN, _BROKEN = 0, 1, 2

# Whether a line ends inside quotes, per initial state. A malformed continuation is reparsed as a new record.
_OPEN_AFTER = {
    "from_closed": f"int(as_start = {_OPEN})",
    "from_open": f"int(as_rest = {_OPEN} OR (as_rest = {_BROKEN} AND as_start = {_OPEN}))",
}
_FLIPS = "from_closed > from_open"
_SETS = "from_closed = from_open"

_LINES = "PARTITION BY task, file, split ORDER BY line"
_SPLITS = "PARTITION BY file ORDER BY split"


def records(files: DataFrame, line_end: str) -> DataFrame:
    """Return one row per record or ``broken`` line, with ``file``, ``line_no``, ``line_count`` and ``text``.

    A file's first line also has ``file_lines``, the line count from a separate scan before lines are merged.
    """
    df = _classify_lines(files)
    # Repartition by partition ID: splits are few and large, so hash partitioning would cause skew.
    by_task_df = df.withColumn("task", spark_partition_id()).repartitionById(
        files.rdd.getNumPartitions() or 1, "task"
    )
    df = by_task_df.join(broadcast(_summarize_splits(df)), ["file", "split"])
    df = _with_prior_quote_state(
        df.withColumns(to_columns(**_OPEN_AFTER)), _LINES, "starts_open"
    )
    df = df.withColumns(to_columns(line_no="earlier + place"))
    resolution = f"coalesce(lead({_encode_quote_resolution('line_no')}) IGNORE NULLS OVER ({_LINES}), verdict_ahead)"
    last_line = f"""CASE WHEN was_open = 1 AND as_rest = {_WHOLE} THEN line_no
        WHEN IF(was_open = 1, from_open, from_closed) = 1 AND verdict % 2 = 1 THEN verdict DIV 2 END"""
    df = df.withColumns(to_columns(verdict=resolution)).withColumns(
        to_columns(last_line=last_line)
    )

    single_line_df = df.filter("last_line IS NULL").select(
        "file",
        "line_no",
        "text",
        *named(
            line_count="1L",
            broken=f"as_start <> {_WHOLE}",
            file_lines="IF(line_no = 1, file_lines, NULL)",
        ),
    )
    merged_text = f"array_join(sort_array(collect_list(struct(line_no, text))).text, {literal(line_end)})"
    multiline_df = (
        df.filter("last_line IS NOT NULL")
        .groupBy("file", "last_line")
        .agg(
            *named(
                line_no="min(line_no)",
                text=merged_text,
                line_count="count(*)",
                broken="false",
            )
        )
    )
    records_df = single_line_df.unionByName(
        multiline_df.drop("last_line"), allowMissingColumns=True
    )
    return records_df.withColumns(to_columns(text=_strip_trailing_cr("text")))


def _strip_trailing_cr(line: str) -> str:
    return rf"IF(endswith({line}, '\r'), left({line}, length({line}) - 1), {line})"


def _classify_lines(files: DataFrame) -> DataFrame:
    def build_end_state_expr(line: str, state_without_quotes: int) -> str:
        is_complete, is_unclosed = (
            matches(line, rf"\A{WHOLE_RECORD}{suffix}\z") for suffix in ("", _OPENED)
        )
        return f"""CASE WHEN NOT contains(value, '"') THEN {state_without_quotes}
            WHEN {is_complete} THEN {_WHOLE} WHEN {is_unclosed} THEN {_OPEN} ELSE {_BROKEN} END"""

    return files.select(
        *named(
            text="IF(is_valid_utf8(value), value, raise_error(_metadata.file_name || ' is not UTF-8'))",
            file="_metadata.file_path",
            split="_metadata.file_block_start",
            line="monotonically_increasing_id()",
            as_start=build_end_state_expr(_strip_trailing_cr("value"), _WHOLE),
            as_rest=build_end_state_expr(
                f"""concat('"', {_strip_trailing_cr("value")})""", _OPEN
            ),
        )
    )


def _encode_quote_resolution(line: str) -> str:
    """Encode a line that resolves an open quote as ``2 * line``, plus 1 if it ends a well-formed record."""
    return f"IF(as_rest = {_OPEN}, NULL, 2 * {line} + int(as_rest = {_WHOLE}))"


def _summarize_splits(lines: DataFrame) -> DataFrame:
    """Return each split's initial quote state, its line offset in the file and the first quote resolution after it."""
    splits = lines.withColumns(to_columns(**_OPEN_AFTER)).groupBy("file", "split")
    splits = splits.agg(
        *named(
            lines="count(*)",
            verdict=f"min({_encode_quote_resolution('line')}) - 2 * (min(line) - 1)",
            last_set=f"max(IF({_SETS}, 2 * line + from_closed, NULL))",
            flipping=f"collect_list(IF({_FLIPS}, line, NULL))",
        )
    )
    toggles = "size(filter(flipping, line -> last_set IS NULL OR 2 * line > last_set))"
    end_states = {
        name: f"int((coalesce(last_set, {start}) + {toggles}) % 2)"
        for start, name in enumerate(_OPEN_AFTER)
    }
    splits = _with_prior_quote_state(
        splits.select("file", "split", "lines", "verdict", *named(**end_states)),
        _SPLITS,
        "0",
    )
    return splits.withColumns(
        to_columns(earlier=f"sum(lines) OVER ({_SPLITS}) - lines")
    ).select(
        "file",
        "split",
        "earlier",
        *named(
            starts_open="was_open",
            verdict_ahead=f"lead(2 * earlier + verdict) IGNORE NULLS OVER ({_SPLITS})",
            file_lines=f"sum(lines) OVER ({_SPLITS} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)",
        ),
    )


def _with_prior_quote_state(
    parts: DataFrame, window_spec: str, start: str
) -> DataFrame:
    """Add the row number (``place``) and prior quote state (``was_open``) to lines or splits.

    Each line or split preserves, toggles or sets the quote state.
    """
    counters = to_columns(
        place=f"row_number() OVER ({window_spec})",
        flips=f"count_if({_FLIPS}) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) - int({_FLIPS})",
    )
    preceding_window = f"{window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    last_set = (
        f"last(IF({_SETS}, from_closed + flips, NULL), true) OVER ({preceding_window})"
    )
    return parts.withColumns(counters).withColumns(
        to_columns(was_open=f"(coalesce({last_set}, {start}) + flips) % 2")
    )
