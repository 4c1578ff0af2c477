"""Test scorecard metrics against hand-calculated expected values."""

import pytest
from pytest import approx

from stintwise.analytics import pace, scorecard, tracks, tyres
from stintwise.operators.shaping import conform_columns
from stintwise.schemas import BIGINT, DOUBLE, schema
from stintwise.sources.tables import Tables
from tests.builders import make_fact, make_laps_df, stint, table, values


def test_main_team_is_most_frequent_with_lexicographic_tiebreak(spark):
    laps_df = make_laps_df(
        spark, [make_fact(team=team) for team in ["b", "Z", "b", "Z", "A"]]
    )
    assert pace.driver_pace(laps_df).first().team == "Z"


def test_ties_share_min_rank_and_nulls_are_unranked(spark):
    times_by_driver = {"A": [90, 91, 92], "B": [82, 81, 80], "C": [90, 94], "D": [90]}
    laps_df = make_laps_df(
        spark,
        [
            make_fact(time, driver=driver)
            for driver, times in times_by_driver.items()
            for time in times
        ],
    )
    assert values(pace.consistency_quadrants(laps_df), "consistency_rank") == {
        "A": 1,
        "B": 1,
        "C": 3,
        "D": None,
    }


def test_fast_and_consistent_thresholds_are_inclusive(spark):
    laps_df = make_laps_df(
        spark,
        [
            make_fact(time, 1.03, driver=driver)
            for driver in "ABCDEFG"
            for time in (90.1, 90.4, 91.3)
        ],
    )
    assert set(
        values(
            pace.consistency_quadrants(laps_df), "pace_consistency_quadrant"
        ).values()
    ) == {"Fast-Consistent"}


def test_team_average_is_driver_weighted_and_track_baseline_is_lap_weighted(spark):
    laps_df = make_laps_df(
        spark,
        [
            make_fact(pace=1.0, driver="A"),
            *(make_fact(pace=1.04, driver="B") for _ in range(3)),
        ],
    )
    track_delta_df = tracks.team_track_delta(tracks.track_pace_totals(laps_df))
    assert values(pace.pace_ranking(laps_df), "delta_to_team_avg") == approx(
        {"A": -0.02, "B": 0.02}
    )
    assert values(track_delta_df, "delta_to_team_by_track_type") == approx(
        {"A": -0.03, "B": 0.01}
    )


def test_track_type_delta_is_lap_weighted_across_teams(spark):
    team_x_laps = [
        make_fact(pace=1.00, team="X"),
        make_fact(pace=1.04, team="X", driver="B"),
    ]
    team_y_laps = [
        make_fact(pace=1.04, team="Y"),
        make_fact(pace=1.00, team="Y", driver="C"),
    ] * 3
    totals_df = tracks.track_pace_totals(make_laps_df(spark, team_x_laps + team_y_laps))
    effect = tracks.driver_effect_by_track(totals_df).filter("driver = 'AAA'").first()
    assert (effect.delta_to_team_mixed, effect.avg_abs_track_type_team_delta) == approx(
        (0.01, 0.02)
    )
    assert effect.delta_to_team_street is None


def test_missing_qualifying_gives_null_delta_and_false_flag(spark):
    row = pace.with_session_delta(
        pace.session_pace(make_laps_df(spark, [make_fact()]))
    ).first()
    assert (row.race_minus_quali_delta, row.sunday_overperformer) == (None, False)


def test_slopes_exclude_short_stints_and_constant_lap_in_stint(spark):
    laps = (
        stint([90, 90.5, 91], stint=1)
        + stint([90, 91], stint=2)
        + stint([90, 91, 92], stint=3, lap_in_stint=7)
    )
    slopes_df = tyres.stint_slopes(make_laps_df(spark, laps))
    assert values(slopes_df, "degradation_slope_sec_per_lap", by="stint") == {
        1: approx(0.5)
    }


def test_degradation_weights_stints_equally(spark):
    slopes = {1: 0.1, 2: 0.2, 3: 0.6}
    laps = [
        lap
        for stint_number, slope in slopes.items()
        for lap in stint(
            [90 + slope * n for n in range(2 + stint_number)], stint=stint_number
        )
    ]
    assert tyres.tyre_degradation(make_laps_df(spark, laps)).first()[2:] == approx(
        (0.3, 0.2, 3, 1)
    )


def test_unused_compound_is_null_and_ties_resolve_to_softer_compound(spark):
    row = tyres.compound_profile(
        make_laps_df(
            spark, [make_fact(compound=name) for name in ("hard", "Medium", " SOFT")]
        )
    ).first()
    assert (row.soft_laps, row.hard_laps, row.best_dry_compound) == (None, 1, "MEDIUM")


def test_track_type_tie_resolves_to_street(spark):
    laps_df = make_laps_df(
        spark,
        [
            make_fact(track_type=track_type)
            for track_type in ("Mixed", "High-Speed", "Street", "Technical")
        ],
    )
    assert tracks.track_type_profile(laps_df).first().specialist_track_type == "Street"


def test_detects_synthetic_tyre_cliff(spark):
    times = [90 + 0.1 * lap for lap in range(5)] + [92 + 0.8 * lap for lap in range(4)]
    assert tyres.tyre_cliffs(make_laps_df(spark, stint(times))).first()[4:] == approx(
        (9, 6, 0.1, 0.8)
    )


def test_wear_and_fuel_effects_are_identifiable_only_with_tyre_changes(spark):
    def make_lap(driver, offset, lap_number, lap_in_stint, race):
        return make_fact(
            offset + 0.2 * lap_in_stint - 0.05 * lap_number,
            driver=driver,
            lap_number=lap_number,
            lap_in_stint=lap_in_stint,
            race_name=race,
        )

    with_stops = [
        make_lap(driver, offset, n, 1 + n % 4, "Stops")
        for driver, offset in [("A", 90), ("B", 95)]
        for n in range(9)
    ]
    without_stops = [make_lap("A", 90, n + 3, n, "No stops") for n in range(1, 8)]
    fitted_df = tyres.fuel_corrected_degradation(
        make_laps_df(spark, with_stops + without_stops)
    )
    assert values(fitted_df, "wear_sec_per_lap", by="race_name") == {
        "Stops": approx(0.2),
        "No stops": None,
    }
    assert values(fitted_df, "fuel_sec_per_lap", by="race_name") == {
        "Stops": approx(-0.05),
        "No stops": None,
    }


def test_conform_columns_casts_copies_and_fills_missing_with_null(spark):
    conformed_df = conform_columns(
        table(spark, [(1, 2)], "a int, b int"),
        schema(c=DOUBLE, a=BIGINT, d=DOUBLE),
        {"d": "b"},
    )
    assert conformed_df.dtypes == [("c", "double"), ("a", "bigint"), ("d", "double")]
    assert conformed_df.first() == (None, 1, 2.0)


@pytest.fixture(scope="module")
def full_scorecard(spark, medium_dir):
    return scorecard.driver_scorecard(Tables(spark, medium_dir).complete_laps).collect()


def test_scorecard_is_sorted(full_scorecard):
    sort_keys = [(row.season, row.pace_rank, row.driver) for row in full_scorecard]
    assert sort_keys == sorted(sort_keys)


def test_season_scorecard_is_independent_of_row_order_and_other_seasons(
    spark, medium_dir, full_scorecard
):
    season = full_scorecard[-1].season
    repartitioned_df = (
        Tables(spark, medium_dir)
        .complete_laps.filter(f"season = {season}")
        .repartition(5, "lap_time_sec")
    )
    assert scorecard.driver_scorecard(repartitioned_df).collect() == [
        row for row in full_scorecard if row.season == season
    ]
