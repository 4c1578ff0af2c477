"""Queries that import files from other tools and export data for the dashboard."""

from pyspark.sql import DataFrame, SparkSession

from stintwise.plans import lap_facts
from stintwise.plans.old_exports import import_exports
from stintwise.plans.star_schema import StarSchema
from stintwise.sources.export_lines import audit_files
from stintwise.sources.tables import Tables
from stintwise.workspace import create_scratch_folder


def read_lap_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read legacy CSV exports into one typed lap table, handling schema drift and malformed lines."""
    return import_exports(
        Tables(spark, data_dir).export_lines, create_scratch_folder(spark, "import")
    ).laps


def export_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each legacy export's header status and number of loadable lines."""
    return audit_files(Tables(spark, data_dir).export_lines)


def export_lap_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lap fact table as CSV for the dashboard and read it back."""
    exported, _ = lap_facts.export_lap_facts(
        Tables(spark, data_dir).lap_facts, create_scratch_folder(spark, "export")
    )
    return exported


def export_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined lines from the legacy exports, with the rejection reason."""
    return import_exports(
        Tables(spark, data_dir).export_lines, create_scratch_folder(spark, "import")
    ).quarantine


def dashboard_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load laps into a fact table with driver, team and event dimensions, and return the denormalised view."""
    tables = Tables(spark, data_dir)
    star_schema = StarSchema(spark, create_scratch_folder(spark, "dashboard"))
    star_schema.load(tables.lap_facts, tables.event_schedule)
    return star_schema.read()
