"""Streaming and upserted tables reach the same state regardless of batching, ordering, duplicates or restarts."""

import os
import random
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from stintwise.plans.latest_laps import LatestLaps
from stintwise.session import MAX_GROUP_ROWS
from stintwise.sources.tables import Tables
from stintwise.streaming.drivers import DriverPace, DriverRuns, StintDegradation
from stintwise.streaming.ingest import LapIngest
from stintwise.streaming.live import read_feed_stream
from stintwise.streaming.sessions import (
    FastestLapHistory,
    SessionLeaderboard,
    TrackWindows,
)
from tests.builders import (
    make_arrow_table,
    at,
    frame,
    make_record,
    settings,
    values,
    write_data_folder,
)
from tests.compare import assert_matches_sql

SQL_NAME_BY_TABLE = {
    LapIngest: "stream_lap_ingest",
    SessionLeaderboard: "stream_session_leaderboard",
    FastestLapHistory: "stream_fastest_lap_history",
    TrackWindows: "stream_track_windows",
    DriverPace: "stream_driver_pace",
    StintDegradation: "stream_stint_degradation",
    DriverRuns: "stream_driver_runs",
}


@pytest.fixture(scope="module")
def deliveries(awkward_dir):
    """Split the edge-case feed into three overlapping batches of randomly ordered records."""
    records = pq.read_table(Path(awkward_dir, "landed_laps.parquet")).to_pylist()
    random.Random(0).shuffle(records)
    batch_size = len(records) // 3
    return [
        records[: batch_size + 50],
        records[2 * batch_size - 50 :],
        records[batch_size : 2 * batch_size],
    ]


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes batches to the landing folder and restarts the stream, one file per micro-batch."""
    landing_dir = tmp_path / "landing [1]"
    landing_dir.mkdir()

    def run_stream(table_cls, *batches):
        for records in batches:
            pq.write_table(
                make_arrow_table("landed_laps", records),
                landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet",
            )
        return table_cls(spark, str(tmp_path / "live")).catch_up(
            read_feed_stream(spark, str(landing_dir), max_files=1)
        )

    return run_stream


def generate_uniform_feed():
    """Generate 40 equal-sized batches, five per race: two laps for 20 drivers, with a late and a duplicate record."""
    rng = random.Random(0)
    batches = [
        [
            make_record(
                lap,
                rng.uniform(90, 95),
                driver=f"D{driver}",
                round_number=race,
                lap_start_ts=at(95 * lap),
            )
            for lap in (first_lap, first_lap + 1)
            for driver in range(20)
        ]
        for race in range(1, 9)
        for first_lap in range(1, 11, 2)
    ]
    late_records = [batch.pop() for batch in batches]
    return [
        [*batch, late_records[i - 1], batches[i // 2][0]]
        for i, batch in enumerate(batches)
    ]


def test_malformed_record_is_quarantined_once_with_field_name(spark, deliver, tmp_path):
    malformed = make_record(stint="two", is_accurate="??")
    assert deliver(LapIngest, [malformed, make_record()], [malformed]).count() == 1
    (quarantined,) = (
        LapIngest(spark, str(tmp_path / "live")).quarantine.read().collect()
    )
    assert (quarantined.stint, quarantined.unreadable_field) == ("two", "stint")


def test_corrections_can_retract_best_lap_and_empty_session(deliver):
    def make_retraction(lap, driver):
        return make_record(lap, driver=driver, is_accurate="False", sent_ts=at(999))

    laps = [
        make_record(1, 88, driver="A"),
        make_record(2, 91, driver="A"),
        make_record(1, 90, driver="B"),
    ]
    assert values(deliver(SessionLeaderboard, laps), "place") == {"A": 1, "B": 2}
    assert values(
        deliver(SessionLeaderboard, [make_retraction(1, "A")]), "gap_sec"
    ) == {"A": 1, "B": 0}
    assert (
        deliver(
            SessionLeaderboard, [make_retraction(2, "A"), make_retraction(1, "B")]
        ).collect()
        == []
    )


def test_leaderboard_shuffles_batch_once_before_write(spark, tmp_path):
    folder = write_data_folder(
        tmp_path / "feed", landed_laps=[make_record(1), make_record(2)]
    )
    feed_df = read_feed_stream(spark, f"{folder}/landed_laps.parquet")
    query = SessionLeaderboard(spark, str(tmp_path / "live")).start(feed_df)
    query.awaitTermination()
    assert [state.operatorName for state in query.lastProgress.stateOperators] == [
        "dedupe"
    ]


def test_leaderboard_deduplicates_laps_and_ignores_invalid_records(deliver):
    def update_standings(records):
        return {
            row.driver: (row.laps, row.best_lap_sec)
            for row in deliver(SessionLeaderboard, records).collect()
        }

    laps = [
        make_record(1, 90),
        make_record(2, 91),
        make_record(3, 85),
        make_record(3, 92),
        make_record(1, 95, driver=""),
    ]
    invalid = [
        make_record(4, 80, driver=None),
        make_record(None, 80),
        make_record("x", 80),
        make_record(5, lap_time=None),
        make_record(6, 0),
    ]
    assert update_standings([*laps, *invalid, laps[0]]) == {"AAA": (3, 90), "": (1, 95)}
    outdated = make_record(1, 70, sent_ts=at(1))
    correction = make_record(5, 89)
    assert update_standings(
        [*laps, outdated, correction, make_record(2, 96, driver="")]
    ) == {"AAA": (4, 89), "": (2, 95)}
    assert update_standings([]) == {"AAA": (4, 89), "": (2, 95)}


def test_only_oversized_stints_are_aggregated_before_shuffle(spark, deliver, plans):
    laps = [
        make_record(lap, 90 + lap, driver=driver)
        for driver, count in [("A", 3), ("B", 9)]
        for lap in range(count)
    ]
    with settings(spark, {MAX_GROUP_ROWS: "6"}):
        assert values(deliver(StintDegradation, laps), "stint_laps") == {"A": 3, "B": 9}
    exchange_pattern = re.compile(r"Exchange hashpartitioning.*\), (\w+), .*\n(.*)")
    plan_exchanges = [
        exchange_pattern.findall(plan) for plan in plans if "partial_sum" in plan
    ]
    partial_sum_flags = [
        [(origin, "partial_sum" in child) for origin, child in exchanges]
        for exchanges in plan_exchanges
    ]
    assert partial_sum_flags == [
        [("ENSURE_REQUIREMENTS", True)],
        [("REPARTITION_BY_COL", False)],
    ]


def test_stints_accumulate_across_batches_with_duplicate_and_invalid_records(
    spark, deliver
):
    extreme_laps = [
        make_record(999_999_999 - lap, driver="", lap_time=f"999 days 23:59:{59 - lap}")
        for lap in range(12)
    ]
    laps = [make_record(2, 91), make_record(4, 92), *extreme_laps[:2]]
    invalid = [
        make_record(3, driver=None),
        make_record(3, stint=None),
        make_record(None),
        make_record(3, lap_time=None),
    ]
    with settings(spark, {MAX_GROUP_ROWS: "6"}):
        stints = deliver(
            StintDegradation,
            [*laps, *invalid, laps[0]],
            invalid,
            [*laps, make_record(8, 94), *extreme_laps],
        ).collect()
    assert {stint.driver: stint[-4:] for stint in stints} == {
        "AAA": (3, 2, 8, 0.5),
        "": (12, 999_999_988, 999_999_999, 1),
    }


def test_new_fastest_lap_updates_normalized_pace_for_all_drivers(deliver):
    assert values(
        deliver(DriverPace, [make_record(1, 100)]), "avg_normalized_pace"
    ) == {"AAA": 1}
    assert values(
        deliver(DriverPace, [make_record(1, 80, driver=None)]), "avg_normalized_pace"
    ) == {"AAA": 1.25}


def test_late_arriving_lap_merges_two_runs(deliver):
    assert (
        deliver(
            DriverRuns,
            [make_record(lap_start_ts=at(0)), make_record(lap_start_ts=at(600))],
        ).count()
        == 2
    )
    assert [
        run.laps
        for run in deliver(DriverRuns, [make_record(lap_start_ts=at(300))]).collect()
    ] == [3]


def test_late_arriving_lap_removes_superseded_fastest_laps(deliver):
    laps = [
        make_record(seconds=time, lap_start_ts=at(start))
        for start, time in [(0, 95), (200, 93), (400, 90)]
    ]
    assert values(deliver(FastestLapHistory, laps), "gain_sec", by="lap_time_sec") == {
        95: None,
        93: 2,
        90: 3,
    }
    late_record = make_record(seconds=92, lap_start_ts=at(100))
    assert values(
        deliver(FastestLapHistory, [late_record]), "gain_sec", by="lap_time_sec"
    ) == {95: None, 92: 3, 90: 2}


def test_upsert_is_idempotent_and_independent_of_batch_order(
    spark, deliveries, awkward_dir, tmp_path
):
    latest = LatestLaps(spark, str(tmp_path))
    for records in reversed(deliveries):
        latest.merge(frame(spark, "landed_laps", records))
    assert latest.merge(frame(spark, "landed_laps", deliveries[1])).isEmpty()
    assert_matches_sql(latest.laps.read(), "upsert_latest_laps", awkward_dir)

    quarantined_ids = [row.record_id for row in latest.unidentified.read().collect()]
    null_driver_ids = {
        row.record_id
        for row in Tables(spark, awkward_dir)
        .landed_laps.filter("driver IS NULL")
        .collect()
    }
    assert len(quarantined_ids) == len(set(quarantined_ids))
    assert null_driver_ids < set(quarantined_ids)
