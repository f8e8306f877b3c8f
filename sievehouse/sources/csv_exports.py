"""Read CSV exports as tables of string columns.

Exports are stored in ``<folder>/<object>/``. An export is a UTF-8 file, or a directory of part files
from a parallel exporter. Every file starts with a header, which determines its column names and
its line separator (CR, or LF/CRLF).

Values are preserved exactly. Empty and missing trailing fields become null, extra fields are dropped,
and an empty line becomes an all-null record. See ``csv_lines`` for how malformed quoting is handled.
"""

from __future__ import annotations

import csv
import re
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, from_csv

from sievehouse.frames import union_all
from sievehouse.functions.sql import (
    is_in,
    to_columns,
    first_match,
    literal,
    named,
    quoted,
)
from sievehouse.session import run_in_parallel
from sievehouse.sources import csv_lines
from sievehouse.sources.files import FileSystem
from sievehouse.sources.inbox import FILES_PER_BATCH, stream_file_paths, verbatim
from sievehouse.sources.raw import QUARANTINE
from sievehouse.specs import SOURCE_FILE

HEADER = "HEADER"
OK = "OK"
PADDED = "PADDED"
CUT = "CUT"
BROKEN = "BROKEN"

# A row's source location and parse outcome. The original ``text`` is kept unless the outcome is OK.
PARSE_INFO = "_reading"
PARSE_INFO_TYPE = """struct<
    file_name string, line_no bigint, line_count bigint, field_count int, outcome string, text string,
    file_lines bigint>"""

_CSV_OPTIONS = {"quote": '"', "escape": '"', "mode": "PERMISSIVE"}


class ExportFolder:
    """A directory of CSV exports for several objects. Batch and streaming loads share its read logic."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder.rstrip("/")
        self._files = FileSystem(spark, self._folder)

    @property
    def objects(self) -> list[str]:
        return self._files.subfolders(self._folder)

    def exports(self, object_name: str) -> list[str]:
        return self._files.names(f"{self._folder}/{object_name}")

    def files(self, object_name: str) -> list[str]:
        """Return the paths of an object's non-empty files."""
        sizes = self._files.file_sizes(f"{self._folder}/{object_name}")
        if not any(sizes.values()):
            raise FileNotFoundError(f"{self._folder} has no export of {object_name!r}")
        return [path for path, size in sizes.items() if size]

    def read(self, object_name: str) -> DataFrame:
        """Read an object's records, excluding headers and malformed lines."""
        df = self.read_files(object_name, self.files(object_name))
        return df.filter(f"{QUARANTINE} IS NULL").drop(
            SOURCE_FILE, PARSE_INFO, QUARANTINE
        )

    def read_files(self, object_name: str, paths: Sequence[str]) -> DataFrame:
        """Read all rows from the given files, adding the export name and ``_reading`` parse metadata.

        Headers and malformed lines become all-null rows, quarantined via ``_set_aside``. Files may differ
        in their columns and column order. An invalid header raises immediately, while invalid UTF-8 in the
        data raises only when the rows are evaluated.
        """
        paths = sorted(paths)
        paths_by_layout = defaultdict(list)
        for path, layout in zip(
            paths, run_in_parallel(self._spark, self._layout, paths)
        ):
            paths_by_layout[layout].append(verbatim(path))
        path_prefix = literal(
            self._files.absolute(f"{self._folder}/{object_name}") + "/"
        )
        file_name = to_columns(
            file_name=f"substring_index(url_decode(replace(file, '+', '%2B')), {path_prefix}, -1)"
        )
        parsed_dfs = []
        for (columns, line_end), layout_paths in paths_by_layout.items():
            records_df = csv_lines.records(
                self._spark.read.text(layout_paths, lineSep=line_end), line_end
            )
            parsed_dfs.append(
                _parse_records(records_df.withColumns(file_name), columns)
            )
        return union_all(parsed_dfs, allow_missing=True)

    def arrivals(
        self, object_name: str, files_per_batch: int = FILES_PER_BATCH
    ) -> DataFrame:
        """Stream the ``path`` of each of an object's files as they arrive."""
        return stream_file_paths(
            self._spark, f"{self._folder}/{object_name}", files_per_batch
        )

    def _layout(self, path: str) -> tuple[tuple[str, ...], str]:
        line = self._files.first_line(path).decode("utf-8-sig")
        header = line.rstrip("\r\n")
        if "\0" in header or not re.fullmatch(
            csv_lines.WHOLE_RECORD, re.sub(r'" +(?![^,])', '"', header)
        ):
            raise ValueError(f"{path} does not start with a header")
        columns = tuple(
            name.strip() for name in next(csv.reader([header], skipinitialspace=True))
        )
        if (
            not columns
            or not all(columns)
            or len({name.lower() for name in columns}) < len(columns)
        ):
            raise ValueError(
                f"the header of {path} has an empty or repeated column name"
            )
        return columns, "\r" if line.endswith("\r") else "\n"


def _parse_records(records_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    unquoted = f"""IF(contains(text, '"'), regexp_replace(text, {literal(csv_lines.QUOTED_FIELD)}, ''), text)"""
    delimiter_count = "octet_length(unquoted) - octet_length(replace(unquoted, ','))"
    outcome_conditions = {
        HEADER: "line_no = 1",
        BROKEN: "broken",
        PADDED: f"field_count < {len(columns)}",
        CUT: f"field_count > {len(columns)}",
    }
    records_df = (
        records_df.withColumns(to_columns(unquoted=unquoted))
        .withColumns(to_columns(field_count=f"IF(broken, NULL, {delimiter_count} + 1)"))
        .withColumns(to_columns(outcome=first_match(outcome_conditions, otherwise=OK)))
    )
    # Pad or truncate each record to the column count. ``from_csv`` fails on thousands of extra fields,
    # and may return the previous row for null input.
    field_pattern = f"(?>{csv_lines.QUOTED_FIELD}|[^,]*+)"
    prefix_pattern = literal(
        rf"\A{field_pattern}(?:,{field_pattern}){{{len(columns) - 1}}}+"
    )
    normalized_text = f"""CASE outcome WHEN '{OK}' THEN text WHEN '{CUT}' THEN regexp_extract(text, {prefix_pattern}, 0)
        WHEN '{PADDED}' THEN text || repeat(',', {len(columns)} - field_count)
        ELSE repeat(',', {len(columns) - 1}) END"""
    fields = from_csv(
        expr(normalized_text),
        ", ".join(f"{quoted(name)} string" for name in columns),
        _CSV_OPTIONS,
    )
    original_text = f"IF(outcome = '{OK}', NULL, text) AS text"
    metadata_exprs = {
        SOURCE_FILE: "substring_index(file_name, '/', 1)",
        PARSE_INFO: f"struct(file_name, line_no, line_count, field_count, outcome, {original_text}, file_lines)",
        QUARANTINE: f"nullif({is_in('outcome', (HEADER, BROKEN))}, false)",
    }
    return records_df.select(fields.alias("fields"), *named(**metadata_exprs)).select(
        "fields.*", *metadata_exprs
    )
