"""Tests for ingestion rules, using hand-built feed records."""

import re

import numpy as np
import pytest

from stintwise.analytics import races
from stintwise.laps import feed
from stintwise.plans.exploration import driver_lap_trend, explore, race_lap_table
from stintwise.plans.ingest import ingest
from stintwise.sources.csv_files import scan_raw_laps
from stintwise.sources.tables import Tables
from tests.builders import at, event, frame, make_record, write_data_folder
from tests.compare import assert_same_rows


def test_quick_laps_excludes_lap_equal_to_cutoff(spark):
    records = [
        make_record(1, 100, is_accurate="False", driver=None),
        make_record(2, 106.999999),
        make_record(3, 107),
        make_record(4, lap_time="NaT"),
    ]
    quick_laps_df = feed.quick_laps(frame(spark, "landed_laps", records))
    assert sorted(lap.lap_number for lap in quick_laps_df.collect()) == ["1", "2"]


def test_quick_laps_is_empty_when_fastest_lap_time_is_zero(spark):
    assert feed.quick_laps(
        frame(spark, "landed_laps", [make_record(1, 0), make_record(2, 90)])
    ).isEmpty()


def test_deduplicates_by_latest_timestamp_then_highest_record_id(spark):
    records = [
        make_record("7", 91, record_id=9, sent_ts=at(1)),
        make_record("7.0", 92, record_id=2, sent_ts=at(2)),
        make_record("7", 93, record_id=3, sent_ts=at(2)),
        make_record("P7", 94),
    ]
    (lap,) = feed.current_laps(frame(spark, "landed_laps", records)).collect()
    assert (lap.record_id, lap.lap_number, lap.lap_micros) == (3, 7, 93_000_000)


def test_ingest_reports_skipped_sessions_and_loads_valid_ones(
    spark, tmp_path, caplog, plans
):
    schedule = [
        event(0, "Test"),
        event(1, "Sound"),
        event(2, "Absent"),
        event(3, "Corrupt"),
    ]
    records = [make_record(round_number=number) for number in (0, 1, 1, 3, 9)] + [
        make_record(round_number=3, stint="two")
    ]
    source = Tables(
        spark,
        write_data_folder(
            tmp_path / "in", event_schedule=schedule, landed_laps=records
        ),
    )
    result = ingest(source, str(tmp_path), "Race")
    skip_reasons = {
        session["race_name"]: session["reason"] for session in result.skipped
    }
    assert skip_reasons == {"Absent": "missing", "Corrupt": "corrupt"}
    assert "Absent" in caplog.text
    assert result.rows == len(result.laps.collect()) == 2
    assert (
        len(re.findall(r"FileScan parquet \S*round_number\S*lap_time", "".join(plans)))
        == 2
    ), "scans of the feed"
    assert [
        lap.race_name
        for lap in scan_raw_laps(spark, str(tmp_path / "race_laps")).collect()
    ] == ["Sound"] * 2


def test_ingesting_one_season_overwrites_only_that_season(spark, tmp_path):
    def ingest_and_read(records, seasons):
        schedule = [event(season=2023), event(season=2024)]
        source = Tables(
            spark,
            write_data_folder(
                tmp_path / "in", event_schedule=schedule, landed_laps=records
            ),
        )
        ingest(source, str(tmp_path), "Race", seasons)
        return sorted(
            (lap.season, lap.lap_number)
            for lap in scan_raw_laps(spark, str(tmp_path / "race_laps")).collect()
        )

    assert ingest_and_read([make_record(1, season=2023), make_record(1)], None) == [
        (2023, 1),
        (2024, 1),
    ]
    assert ingest_and_read([make_record(2, season=2023), make_record(2)], [2024]) == [
        (2023, 1),
        (2024, 2),
    ]
    assert ingest_and_read([], [2024]) == [(2023, 1)]


@pytest.mark.parametrize(
    ("name", "found"),
    [("velmora", 2), ("ASKEL", 5), ("zéph", 1), ("%", None), ("Winter", None)],
)
def test_find_round_returns_first_championship_round_matching_partial_name(
    spark, name, found
):
    schedule = [
        event(0, "Winter Test", country="Velmora"),
        event(1, "ZÉPHORIA Grand Prix"),
        event(2, "Tessary Grand Prix", country="Velmora"),
        event(5, "Velmora Grand Prix", event_location="Port Askelune"),
    ]
    assert (
        feed.find_round(frame(spark, "event_schedule", schedule), 2024, name) == found
    )


def test_explore_sorts_by_lap_time_variability_with_nulls_last(spark, tmp_path):
    times_by_driver = {"ONE": [90], "WILD": [90, 95, 120], "CALM": [92, 91], None: [90]}
    records = [
        make_record(lap, time, driver=driver)
        for driver, times in times_by_driver.items()
        for lap, time in enumerate(times, 1)
    ]
    source = Tables(
        spark,
        write_data_folder(
            tmp_path, event_schedule=[event()], landed_laps=records[::-1]
        ),
    )
    drivers_df, quick_lap_count = explore(source, 2024, "velm")
    assert [row.driver for row in drivers_df.collect()] == ["CALM", "WILD", "ONE"]
    assert quick_lap_count == 6
    assert [
        row.lap_time_sec
        for row in driver_lap_trend(source, 2024, "velm", "CALM").collect()
    ] == [92, 91]
    assert explore(source, 2024, "nowhere").drivers.isEmpty()


def test_race_lap_table_numbers_quick_laps_within_stints(spark, tmp_path):
    duplicate = make_record(5, sector2_time="00:00:31.5")
    records = [
        make_record(None),
        duplicate,
        duplicate,
        make_record(3, 120),
        make_record(2),
        make_record(7, stint="2"),
        make_record(9, driver=None),
    ]
    source = Tables(
        spark,
        write_data_folder(tmp_path, event_schedule=[event()], landed_laps=records),
    )
    laps_df = race_lap_table(source, 2024, "velm").select(
        "lap_number", "lap_in_stint", "sector2_time_sec"
    )
    expected = [
        (2, 1, None),
        (5, 2, 31.5),
        (5, 3, 31.5),
        (None, 4, None),
        (7, 1, None),
        (9, None, None),
    ]
    assert_same_rows(laps_df.collect(), expected)


def test_pit_stop_loss_is_in_and_out_lap_time_minus_twice_the_median(spark):
    laps = [
        (1, 90, "1", "True"),
        (2, 92, "1", "True"),
        (3, 100, "1", "False"),
        (4, 105, "2", "False"),
        (6, 94, "3", "True"),
    ]
    records = [
        make_record(lap, time, stint=stint, is_accurate=accurate)
        for lap, time, stint, accurate in laps
    ]
    (pit_stop,) = races.pit_stops(frame(spark, "landed_laps", records)).collect()
    assert (pit_stop.lap_number, pit_stop.loss_sec) == (
        4,
        205 - 2 * np.median([90, 92, 94]),
    )


def test_missing_lap_ends_lead_streak_but_position_changes_still_count(spark):
    positions = {1: 3, 2: 1, 3: 1, 5: 1, 6: 4, 8: 2}
    records = [
        make_record(lap, race_position=str(position))
        for lap, position in positions.items()
    ]
    (row,) = races.position_changes(frame(spark, "landed_laps", records)).collect()
    assert row[3:] == (3, 2, 4, 3, 3, 2)
