"""Report jobs that build the dashboard's input files from the lap fact table."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stintwise.analytics.reports import driver_clusters, driver_reports
from stintwise.analytics.scorecard import REPORT_ORDER
from stintwise.analytics.teams import pace_cube
from stintwise.laps.feed_audits import field_sketches
from stintwise.laps.selections import complete_laps
from stintwise.operators.profiling import top_null_columns, value_counts
from stintwise.schemas import SEASON_KEYS
from stintwise.session import run_concurrently
from stintwise.sources.csv_files import scan_lap_facts, write_csv
from stintwise.workspace import collect_small, stage, write_table

log = logging.getLogger(__name__)

METRICS_FOLDER = "driver_metrics"
CLUSTERS_FOLDER = "driver_clusters"

# Maps each season to {name: count}, ordered by descending count.
SeasonCounts = dict[int, dict[str | None, int]]


@dataclass(frozen=True)
class ReportResult:
    """The written report, its row count, and its data quality counts keyed by title."""

    report: DataFrame
    rows: int
    tallies: dict[str, SeasonCounts]


def _collect_counts(title: str, ranked_df: DataFrame) -> dict[str, SeasonCounts]:
    """Collect and log a DataFrame of (season, rank, name, count) rows."""
    season_counts: SeasonCounts = {}
    for season, _, name, count, *_ in sorted(collect_small(ranked_df)):
        season_counts.setdefault(season, {})[name] = count
    for season, counts in season_counts.items():
        log.info("%d %s: %s", season, title, counts)
    return {title: season_counts}


def _count_cluster_labels(clusters_df: DataFrame) -> dict[str, SeasonCounts]:
    return _collect_counts(
        "drivers per cluster", value_counts(clusters_df, SEASON_KEYS, "cluster_label")
    )


def _write(report_df: DataFrame, report_dir: str, sort_keys: tuple[str, ...]) -> int:
    row_count = write_csv(report_df, report_dir, order_by=sort_keys)
    log.info(
        "Wrote %d rows of %d columns to %s",
        row_count,
        len(report_df.columns),
        report_dir,
    )
    return row_count


def _write_clusters(clusters_df: DataFrame, output_dir: str) -> int:
    return _write(
        clusters_df, f"{output_dir}/{CLUSTERS_FOLDER}", ("cluster_id", *REPORT_ORDER)
    )


def write_cluster_report(facts_df: DataFrame, output_dir: str) -> ReportResult:
    """Cluster each season's drivers and write the cluster report to `output_dir` as CSV."""
    clusters_df = driver_clusters(complete_laps(facts_df))
    return ReportResult(
        clusters_df,
        _write_clusters(clusters_df, output_dir),
        _count_cluster_labels(clusters_df),
    )


def write_driver_reports(facts_df: DataFrame, output_dir: str) -> ReportResult:
    """Write the driver metrics and the cluster report to `output_dir` as CSV. Return the metrics."""
    metrics_df, clusters_df = driver_reports(complete_laps(facts_df))
    row_count, _, null_counts, specialist_counts, label_counts = run_concurrently(
        facts_df.sparkSession,
        lambda: _write(metrics_df, f"{output_dir}/{METRICS_FOLDER}", REPORT_ORDER),
        lambda: _write_clusters(clusters_df, output_dir),
        lambda: _collect_counts(
            "columns with most nulls", top_null_columns(metrics_df, SEASON_KEYS)
        ),
        lambda: _collect_counts(
            "specialists per track type",
            value_counts(metrics_df, SEASON_KEYS, "specialist_track_type"),
        ),
        lambda: _count_cluster_labels(clusters_df),
    )
    return ReportResult(
        metrics_df, row_count, null_counts | specialist_counts | label_counts
    )


def write_reports_from_csv(
    spark: SparkSession, paths: str | list[str], output_dir: str
) -> ReportResult:
    """Run `write_driver_reports` on CSV fact files, with or without IDs. The files are parsed and validated once."""
    return write_driver_reports(stage(scan_lap_facts(spark, paths)), output_dir)


def write_pace_cube(facts_df: DataFrame, output_dir: str) -> DataFrame:
    """Write the dashboard's pace cube to `output_dir`, overwriting any existing table."""
    return write_table(
        pace_cube(complete_laps(facts_df)), f"{output_dir}/pace_cube.parquet"
    )


def write_field_sketches(landed_df: DataFrame, output_dir: str) -> DataFrame:
    """Write per-round driver and team sketches to `output_dir`, for distinct counts over any period."""
    return write_table(
        field_sketches(landed_df), f"{output_dir}/field_sketches.parquet"
    )
