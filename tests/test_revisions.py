"""Test correction history and the recovery of missing lap and sector times on hand-built feeds."""

from stintwise.plans.revisions import (
    read_laps_as_of,
    write_correction_history,
    write_repaired_laps,
)
from tests.builders import at, format_duration, frame, make_record


def test_history_tracks_versions_and_supports_as_of_reads(spark, tmp_path):
    original = make_record(1, 90, sent_ts=at(10))
    corrections = [
        make_record("1.0", 91, sent_ts=at(20), compound=None),
        make_record(1, 91, sent_ts=at(20), compound=None),
    ]
    records_df = frame(
        spark,
        "landed_laps",
        [
            *corrections,
            original,
            original,
            make_record(2, 95, sent_ts=at(15)),
            make_record(driver=None),
        ],
    )
    write_correction_history(records_df.limit(1), str(tmp_path))
    history = (
        write_correction_history(records_df, str(tmp_path))
        .filter("lap_number = 1")
        .orderBy("version_no")
        .toArrow()
    )
    assert history.select(["version_no", "valid_to", "changed_fields"]).to_pydict() == {
        "version_no": [1, 2, 3],
        "valid_to": [at(20), at(20), None],
        "changed_fields": [None, "lap_time_sec,compound", ""],
    }
    for as_of_sec, expected_times in {9: [], 10: [90], 20: [91, 95]}.items():
        assert (
            sorted(
                row.lap_time_sec
                for row in read_laps_as_of(
                    spark, str(tmp_path), at(as_of_sec)
                ).collect()
            )
            == expected_times
        )


def test_recovers_missing_times_from_sectors_or_next_lap(spark, tmp_path):
    def make_lap(lap_number, start_sec, *times, stint="1"):
        time_columns = ["lap_time", "sector1_time", "sector2_time", "sector3_time"]
        durations = {
            name: "NaT" if time is None else format_duration(time)
            for name, time in zip(time_columns, times, strict=True)
        }
        return make_record(
            lap_number, lap_start_ts=at(start_sec), stint=stint, **durations
        )

    records = [
        make_lap(1, 0, 90.3, 30.1, None, 30.1),
        make_lap(2, 90, None, 30, 31, 32),
        make_lap(3, 200, None, None, 30, 30),
        make_lap(4, 295, None, None, None, 30),
        make_lap(5, 400, 0.3, 0.1, 0.2, None, stint="2"),
    ]
    repairs = write_repaired_laps(frame(spark, "landed_laps", records), str(tmp_path))
    assert [row[6:] for row in repairs.laps.orderBy("lap_number").collect()] == [
        (90.3, 30.1, 30.1, 30.1, "feed", 2),
        (93, 30, 31, 32, "sectors", None),
        (95, 35, 30, 30, "next_lap", 1),
        (None, None, None, 30, "missing", None),
        (0.3, 0.1, 0.2, None, "feed", None),
    ]
    assert (repairs.by_source, repairs.recovered_sectors) == (
        {"feed": 2, "missing": 1, "next_lap": 1, "sectors": 1},
        2,
    )
