"""Build the driver metrics report and the cluster report, which includes the clustering features."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintwise.analytics.pace import driver_pace
from stintwise.analytics.profiles import FEATURES, driver_features, driver_points
from stintwise.analytics.scorecard import DRIVER_METRICS_SCHEMA, unrounded_scorecard
from stintwise.analytics.segments import fit_kmeans_by_season, label_clusters
from stintwise.operators.groups import Groups, apply_per_group
from stintwise.operators.shaping import assemble_features, round_for_report
from stintwise.schemas import DRIVER_KEYS, SEASON_KEYS
from stintwise.workspace import materialise, materialise_and_count

RANKED_FEATURES = {
    "pace_rank": "avg_normalized_pace",
    "consistency_rank": "consistency_std_sec",
    "tire_management_rank": "avg_degradation_slope_sec_per_lap",
}
CLUSTER_COLUMNS = ("cluster_id", "cluster_label")
CLUSTER_REPORT_COLUMNS = (
    *DRIVER_KEYS,
    "team",
    *CLUSTER_COLUMNS,
    *FEATURES,
    *RANKED_FEATURES,
)


class DriverReports(NamedTuple):
    """The metrics and cluster reports, built from the same clustering run."""

    metrics: DataFrame
    clusters: DataFrame


def _cluster_drivers(drivers: DataFrame) -> DataFrame:
    points = driver_points(drivers)
    return materialise(label_clusters(points, fit_kmeans_by_season(points)))


def driver_clusters(laps: DataFrame) -> DataFrame:
    """Build only the cluster report. Its features are imputed, but neither scaled nor rounded."""

    def with_ranks(drivers: DataFrame, seasons: Groups) -> DataFrame:
        for rank_col, feature in RANKED_FEATURES.items():
            drivers = seasons.with_rank(drivers, feature, rank_col)
        return drivers

    drivers = assemble_features(
        DRIVER_KEYS,
        driver_features(laps),
        driver_pace(laps).select(*DRIVER_KEYS, "team"),
    )
    return _cluster_drivers(
        apply_per_group(materialise_and_count(drivers), SEASON_KEYS, with_ranks)
    ).select(*CLUSTER_REPORT_COLUMNS)


def driver_reports(laps: DataFrame) -> DriverReports:
    """Build the metrics and cluster reports. In the metrics, doubles are rounded and nulls are not imputed."""
    drivers = _cluster_drivers(
        unrounded_scorecard(laps).withColumn("unfilled", F.struct(*FEATURES))
    )
    unimputed = drivers.drop(*FEATURES).select("*", "unfilled.*")
    return DriverReports(
        round_for_report(unimputed.select(*DRIVER_METRICS_SCHEMA.names)),
        drivers.select(*CLUSTER_REPORT_COLUMNS),
    )
