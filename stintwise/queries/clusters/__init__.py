"""Queries for driver features, clustering and cluster reports."""

from pyspark.sql import DataFrame, SparkSession

from stintwise.analytics import profiles, segments, stability
from stintwise.analytics.cluster_model import ClusterModel
from stintwise.operators.points import Points
from stintwise.plans.reports import write_cluster_report, write_driver_reports
from stintwise.plans.season import run_season
from stintwise.sources.tables import Tables
from stintwise.workspace import materialise, create_scratch_folder


def driver_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's four raw features, with nulls where a feature is undefined."""
    return profiles.driver_features(Tables(spark, data_dir).complete_laps)


def _load_driver_points(spark: SparkSession, data_dir: str) -> Points:
    return profiles.driver_points(driver_features(spark, data_dir))


def driver_clusters_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each season's drivers into four named clusters, and write the cluster report."""
    return write_cluster_report(
        Tables(spark, data_dir).lap_facts, create_scratch_folder(spark, "reports")
    ).report


def driver_metrics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full driver report with its clusters, and summarise its data quality."""
    return write_driver_reports(
        Tables(spark, data_dir).lap_facts, create_scratch_folder(spark, "reports")
    ).report


def season_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every stage from the landed feed to the driver reports, and return the metrics."""
    return run_season(
        Tables(spark, data_dir), create_scratch_folder(spark, "season")
    ).metrics


def cluster_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's four features, imputed with the season median and standardised."""
    return profiles.cluster_features(driver_features(spark, data_dir))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations between pace, consistency, tyre degradation and race-day form across drivers."""
    return profiles.feature_correlations(driver_features(spark, data_dir))


def similar_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's five nearest neighbours in feature space."""
    return profiles.similar_drivers(_load_driver_points(spark, data_dir))


def driver_style_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each driver's features onto two dimensions."""
    return profiles.style_components(_load_driver_points(spark, data_dir))


def repeatable_driver_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster drivers into four segments with deterministic initialisation, reproducible on any machine."""
    return segments.deterministic_clusters(_load_driver_points(spark, data_dir))


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's name, size, centroid, score and compactness."""
    points = _load_driver_points(spark, data_dir)
    return segments.cluster_profiles(points, segments.fit_kmeans_by_season(points))


def cluster_count_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate models with two to eight clusters to validate the choice of four."""
    return segments.evaluate_cluster_counts(_load_driver_points(spark, data_dir))


def assign_new_season_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model on the earliest season, save and reload it, then assign clusters to drivers in all seasons."""
    features = materialise(driver_features(spark, data_dir))
    model_dir = create_scratch_folder(spark, "model")
    ClusterModel.fit(features).save(spark, model_dir)
    return ClusterModel.load(spark, model_dir).label(features)


def cluster_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each driver stays in their cluster when the season's races are resampled."""
    return stability.cluster_stability(Tables(spark, data_dir).complete_laps)
