"""The driver scorecard: all pace, tyre and track metrics in one row per driver and season."""

from pyspark.sql import DataFrame

from stintwise.analytics import pace, tracks, tyres
from stintwise.operators.groups import Groups, apply_per_group
from stintwise.operators.shaping import (
    assemble_features,
    conform_columns,
    leaderboard,
    round_for_report,
)
from stintwise.schemas import (
    BIGINT,
    BOOLEAN,
    DOUBLE,
    DRIVER_KEYS,
    INT,
    SEASON_KEYS,
    STRING,
    schema,
)
from stintwise.workspace import materialise_and_count

# The columns of the driver report, in the order in which dashboards expect them.
DRIVER_METRICS_SCHEMA = schema(
    season=INT,
    driver=STRING,
    team=STRING,
    avg_normalized_pace=DOUBLE,
    total_laps=BIGINT,
    pace_rank=BIGINT,
    team_avg_normalized_pace=DOUBLE,
    delta_to_team_avg=DOUBLE,
    consistency_std_sec=DOUBLE,
    consistency_rank=BIGINT,
    pace_consistency_quadrant=STRING,
    quali_avg_normalized_pace=DOUBLE,
    race_avg_normalized_pace=DOUBLE,
    race_minus_quali_delta=DOUBLE,
    sunday_overperformer=BOOLEAN,
    avg_degradation_slope_sec_per_lap=DOUBLE,
    median_degradation_slope_sec_per_lap=DOUBLE,
    stints_used_for_degradation=BIGINT,
    tire_management_rank=BIGINT,
    avg_norm_pace_hard=DOUBLE,
    avg_norm_pace_medium=DOUBLE,
    avg_norm_pace_soft=DOUBLE,
    hard_laps=BIGINT,
    medium_laps=BIGINT,
    soft_laps=BIGINT,
    best_dry_compound=STRING,
    avg_norm_pace_high_speed=DOUBLE,
    avg_norm_pace_mixed=DOUBLE,
    avg_norm_pace_street=DOUBLE,
    avg_norm_pace_technical=DOUBLE,
    consistency_std_high_speed=DOUBLE,
    consistency_std_mixed=DOUBLE,
    consistency_std_street=DOUBLE,
    consistency_std_technical=DOUBLE,
    laps_high_speed=BIGINT,
    laps_mixed=BIGINT,
    laps_street=BIGINT,
    laps_technical=BIGINT,
    specialist_track_type=STRING,
    delta_to_team_high_speed=DOUBLE,
    delta_to_team_mixed=DOUBLE,
    delta_to_team_street=DOUBLE,
    delta_to_team_technical=DOUBLE,
    avg_abs_track_type_team_delta=DOUBLE,
    cluster_id=BIGINT,
    cluster_label=STRING,
    team_mate_delta=DOUBLE,
)
SCORECARD_SCHEMA = schema(
    *(field for field in DRIVER_METRICS_SCHEMA if not field.name.startswith("cluster_"))
)
REPORT_ORDER = ("pace_rank", "driver")


def driver_measures(laps: DataFrame) -> DataFrame:
    """Compute the scorecard metrics that don't require a season-wide comparison of drivers.

    The laps are aggregated three times: by driver, by driver with team and track type, and by stint.
    """
    by_driver = pace.aggregate_by_driver(
        laps,
        *pace.consistency_measures(),
        *pace.session_measures(),
        *tyres.compound_measures(),
        *tracks.track_measures(),
    )
    track_totals = tracks.track_pace_totals(laps)
    overall_pace = pace.pace_from_team_totals(
        pace.merge_totals(track_totals.frame, [*DRIVER_KEYS, "team"])
    )
    feature_dfs = (
        overall_pace,
        tracks.driver_effect_by_track(track_totals),
        tyres.driver_degradation(laps),
    )
    best_category_cols = {
        "best_dry_compound": tyres.best_dry_compound(),
        "specialist_track_type": tracks.specialist_track_type(),
    }
    return assemble_features(
        DRIVER_KEYS,
        pace.with_session_delta(by_driver).withColumns(best_category_cols),
        *feature_dfs,
    )


def _with_standings(drivers: DataFrame, seasons: Groups) -> DataFrame:
    ranked = seasons.with_rank(
        drivers, "avg_degradation_slope_sec_per_lap", "tire_management_rank"
    )
    return pace.with_pace_standing(
        pace.with_consistency_standing(ranked, seasons), seasons
    )


def unrounded_scorecard(laps: DataFrame) -> DataFrame:
    """Return the unsorted, full-precision scorecard for downstream analysis."""
    drivers = apply_per_group(
        materialise_and_count(driver_measures(laps)), SEASON_KEYS, _with_standings
    )
    return conform_columns(
        drivers, SCORECARD_SCHEMA, aliases={"team_mate_delta": "delta_to_team_avg"}
    )


def driver_scorecard(laps: DataFrame) -> DataFrame:
    """Return the scorecard rounded for display and sorted with each season's fastest driver first."""
    return leaderboard(
        round_for_report(unrounded_scorecard(laps)), [*SEASON_KEYS, *REPORT_ORDER]
    )
