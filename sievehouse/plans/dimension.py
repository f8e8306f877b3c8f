"""Reporting dimensions with stable surrogate keys."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sievehouse.functions.sql import to_columns, literal, named, quoted
from sievehouse.plans.upserts import KeyedTable, with_change_type
from sievehouse.sources.warehouse import Warehouse
from sievehouse.specs import KEY, Run

SURROGATE_KEY = "surrogate_key"

# New records are numbered independently within this many hash buckets, whose keys interleave.
_KEY_BUCKETS = 4096


class Dimension:
    """Dimension table with one row per record ever merged, including the run that first inserted it."""

    def __init__(self, warehouse: Warehouse, name: str) -> None:
        self._table = KeyedTable(warehouse, f"mart/{name}")

    def read(self) -> DataFrame:
        return self._table.read()

    def merge(self, records: DataFrame, run: Run) -> None:
        """Upsert records by key. Rows missing from the input are retained, and unchanged rows are not rewritten.

        New surrogate keys are greater than all existing ones and may have gaps, which avoids a global sort.
        """
        audit_exprs = {"first_run": literal(run.id), "created_at": literal(run.at)}
        if not self._table.exists:
            self._table.replace(
                records.withColumns(
                    to_columns(**{SURROGATE_KEY: _surrogate_key_expr(0)}, **audit_exprs)
                ),
                run,
            )
            return
        stored = self.read()
        max_key = stored.selectExpr(f"coalesce(max({SURROGATE_KEY}), 0)").first()[0]
        insert_exprs = {SURROGATE_KEY: _surrogate_key_expr(max_key), **audit_exprs}
        attributes = f"struct({', '.join(map(quoted, records.columns))})"
        changes = (
            records.join(
                stored.select(KEY, *insert_exprs, *named(_was=attributes)), KEY, "left"
            )
            .filter(f"NOT _was <=> {attributes}")
            .withColumns(
                to_columns(
                    **{
                        name: f"coalesce({name}, {expr})"
                        for name, expr in insert_exprs.items()
                    }
                )
            )
        )
        self._table.merge(
            with_change_type(changes, stored="_was IS NOT NULL").drop("_was"), run
        )


def _surrogate_key_expr(max_key: int) -> str:
    bucket = f"pmod(xxhash64({KEY}), {_KEY_BUCKETS})"
    row_number = (
        f"CAST(row_number() OVER (PARTITION BY {bucket} ORDER BY {KEY}) AS BIGINT)"
    )
    return f"{max_key + 1} + {bucket} + {_KEY_BUCKETS} * ({row_number} - 1)"
