"""Data quality checks and incremental processing of CRM extracts on Spark."""

from sievehouse.sources.warehouse import Warehouse
from sievehouse.specs import Run, TableSpec

__all__ = ["Run", "TableSpec", "Warehouse"]
