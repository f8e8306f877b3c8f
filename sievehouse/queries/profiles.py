"""Raw table profiling and business glossary mapping queries."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from sievehouse.crm import campaigns, donations, funds
from sievehouse.frames import create_local_df
from sievehouse.operators import analysis, mapping, profiling
from sievehouse.operators.latest import is_deleted
from sievehouse.plans import audits
from sievehouse.queries.inputs import CrmTableFolder
from sievehouse.sources import catalog
from sievehouse.sources.warehouse import Warehouse
from sievehouse.specs import KEY, VERSION

log = logging.getLogger(__name__)


def null_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact counts of missing and distinct values for every column of every raw table."""
    return profiling.profile_nulls(CrmTableFolder(spark, data_dir).all_raw())


def field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile completeness, lengths and cardinality of every business column and flag low-quality ones."""
    warehouse = Warehouse.scratch(spark)
    raw_tables = CrmTableFolder(spark, data_dir).all_raw()
    return audits.record_field_profile(warehouse, raw_tables, warehouse.new_run())


def sampled_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's completeness from a random sample of 5,000 rows per table."""
    return profiling.estimate_completeness(CrmTableFolder(spark, data_dir).all_raw())


def typed_profile(
    spark: SparkSession, data_dir: str, object_name: str = donations.OBJECT
) -> DataFrame:
    """Profile each column of one object against the type inferred from the column name."""
    raw_df = CrmTableFolder(spark, data_dir).raw(object_name)
    return profiling.profile_types({object_name: raw_df}).drop("object_name")


def profile_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw table columns that have data quality issues, with a severity for each."""
    return profiling.get_profile_findings(
        profiling.profile_types(CrmTableFolder(spark, data_dir).all_raw())
    )


def suggest_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest built-in rules that are not in the catalog and that at least 95% of current rows pass."""
    tables = CrmTableFolder(spark, data_dir)
    rules = tables.rules(*tables.objects)
    raw_tables = tables.all_raw()
    staged_tables = {
        name: tables.current(name).drop(KEY, VERSION) for name in raw_tables
    }
    covered_checks = [
        {"object_name": name, "column_name": column, "check_type": check_type}
        for name, raw_df in raw_tables.items()
        for column, check_type in catalog.get_covered_checks(
            rules[name], raw_df.columns
        )
    ]
    covered_df = create_local_df(
        spark,
        covered_checks,
        "object_name string, column_name string, check_type string",
    )
    return profiling.candidate_rules(profiling.profile_types(staged_tables)).join(
        covered_df, covered_df.columns, "left_anti"
    )


def value_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for each picklist field, as a basis for approving allowed-value lists."""
    tables = CrmTableFolder(spark, data_dir)
    crm_modules = (campaigns, funds, donations)
    return analysis.compute_value_distribution(
        {
            module.OBJECT: tables.current(module.OBJECT).select(
                *module.LISTINGS.values()
            )
            for module in crm_modules
        }
    )


def column_equivalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare campaign amount columns to identify redundant ones."""
    raw_df = CrmTableFolder(spark, data_dir).raw(campaigns.OBJECT)
    return analysis.measure_column_equivalence(
        raw_df.filter(f"NOT {is_deleted(raw_df)}"), campaigns.SUSPECTED_COPIES
    )


def suggest_field_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top candidate columns for each unmapped business field."""
    return _build_mapping_suggestions(CrmTableFolder(spark, data_dir))


def apply_field_mappings(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Apply unambiguous mapping suggestions, mark them for review and return the updated glossary."""
    tables = CrmTableFolder(spark, data_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    glossary = warehouse.table("glossary")
    run = warehouse.new_run()
    glossary.replace(
        mapping.apply_mappings(
            tables["field_mapping"], _build_mapping_suggestions(tables)
        ),
        run,
    )
    progress = mapping.summarize_mapping_progress(glossary.read()).first().asDict()
    warehouse.document("glossary").save(progress | {"run_id": run.id})
    log.info(
        "fields: %(updated)s updated, %(waiting)s waiting, %(unresolved)s unresolved",
        progress,
    )
    return glossary.read().select(
        "field_mapping_id", "api_field", "mapping_status", "notes", "updated"
    )


def _build_mapping_suggestions(tables: CrmTableFolder) -> DataFrame:
    return mapping.suggest_mappings(
        tables["field_mapping"], mapping.build_column_catalog(tables.all_raw())
    )
