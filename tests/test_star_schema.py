"""The star schema keeps surrogate keys stable across season loads and detects key integrity violations."""

import pytest

from stintwise.plans.star_schema import StarSchema
from tests.builders import event, make_fact, frame


def test_surrogate_keys_are_stable_across_incremental_loads_and_reloads(
    spark, tmp_path
):
    laps = [
        make_fact(season=2023, driver="M"),
        make_fact(season=2023, driver=None, team=None, race_name=None),
        make_fact(driver="A", team="Birch"),
        make_fact(driver="M", race_name="Wild Grand Prix"),
    ]
    facts_df = frame(spark, "lap_facts", laps)
    schedule_df = frame(spark, "event_schedule", [event(7)])
    star = StarSchema(spark, str(tmp_path))

    def load_and_collect(season):
        star.load_season(facts_df, schedule_df, season)
        columns = [
            "driver_key",
            "team_key",
            "event_key",
            "driver_first_season",
            "season",
            "round_number",
        ]
        return star.read().orderBy("row_id").select(columns).collect()

    expected = [
        (1, 1, 1, 2023, 2023, None),
        (0, 0, 0, None, 2023, None),
        (2, 2, 2, 2024, 2024, 7),
        (1, 1, 3, 2023, 2024, None),
    ]
    assert load_and_collect(2023) == expected[:2]
    assert load_and_collect(2024) == expected
    assert load_and_collect(2023) == expected

    driver_dim = star.dimensions[0].table
    driver_dim.merge(driver_dim.version + 1, driver_dim.read().filter("driver_key = 2"))
    with pytest.raises(ValueError, match="driver_key 2"):
        star.check()
