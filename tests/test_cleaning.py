"""Tests for lap cleaning and incremental refresh, using hand-built exports."""

import pytest

from stintwise.laps.cleaning import LapTimes, lap_facts
from stintwise.laps.cleaning_audits import lap_facts_audit, validation_audit
from stintwise.plans.refresh import StoredFacts, exclude_latest_round
from stintwise.sources.tables import Tables
from tests.builders import frame, raw_lap, values
from tests.compare import assert_same_rows


@pytest.fixture
def track_types(spark, tmp_path):
    return Tables(spark, str(tmp_path)).track_types


@pytest.fixture
def cleaned(spark, track_types):
    """Return a function that cleans laps, adding one outlier per session type so that no test lap is trimmed."""
    return lambda laps: lap_facts(
        frame(
            spark,
            "race_laps",
            [*laps, raw_lap(999), raw_lap(999, session_type="Qualifying")],
        ),
        track_types,
    )


def test_validation_counts_each_row_under_first_failed_check(spark):
    invalid_laps = [
        raw_lap(is_accurate=False, lap_time=None),
        raw_lap(is_accurate=None),
        raw_lap(lap_time="NaT"),
    ]
    raw_df = frame(
        spark, "race_laps", [*map(raw_lap, [90, 91, 92, 100]), *invalid_laps]
    )
    assert validation_audit(LapTimes.of(raw_df)).first() == (
        2024,
        "Race",
        7,
        2,
        1,
        1,
        4,
        3,
        pytest.approx(99.76),
    )


def test_identical_lap_times_are_all_trimmed(spark, track_types):
    assert lap_facts(
        frame(spark, "race_laps", map(raw_lap, [90, 90, 90])), track_types
    ).isEmpty()


def test_lap_in_stint_is_numbered_consecutively(cleaned):
    laps = [
        raw_lap(lap_number=number, row_id=-index)
        for index, number in enumerate([None, 9, 5, 6, 6], 1)
    ]
    assert values(cleaned(laps), "lap_in_stint", by="row_id") == {
        -3: 1,
        -5: 2,
        -4: 3,
        -2: 4,
        -1: 5,
    }


def test_lap_in_stint_is_null_outside_race_stints(cleaned):
    laps = [
        raw_lap(stint=None),
        raw_lap(driver=None),
        raw_lap(race_name=None),
        raw_lap(session_type="Qualifying"),
    ]
    assert [lap.lap_in_stint for lap in cleaned(laps).collect()] == [None] * 4


def test_pace_is_normalized_to_fastest_clean_lap(cleaned):
    laps = [
        raw_lap(70, is_accurate=False),
        raw_lap(80),
        raw_lap(84),
        raw_lap(85, race_name=None),
        raw_lap(0, race_name="Zero"),
    ]
    assert values(cleaned(laps), "normalized_pace", by="lap_time_sec") == {
        80: 1.0,
        84: 1.05,
        85: None,
        0: None,
    }


def test_track_type_lookup_requires_exact_name_match(cleaned):
    expected = {
        "Monaco Grand Prix": "Street",
        "monaco grand prix": "Mixed",
        None: "Mixed",
    }
    assert (
        values(
            cleaned([raw_lap(circuit=name) for name in expected]),
            "track_type",
            by="circuit",
        )
        == expected
    )


def test_newly_built_facts_pass_audit(spark, awkward_dir):
    tables = Tables(spark, awkward_dir)
    for row in lap_facts_audit(
        lap_facts(tables.raw_laps, tables.track_types), tables.track_types
    ).collect():
        assert (
            row.pace_mismatches,
            row.misnumbered_stints,
            row.track_type_mismatches,
        ) == (0, 0, 0)


def test_refresh_matches_full_rebuild_and_is_idempotent(spark, awkward_dir, tmp_path):
    tables = Tables(spark, awkward_dir)
    stored = StoredFacts(spark, str(tmp_path))
    stored.rebuild(
        exclude_latest_round(tables.raw_laps, tables.event_schedule), tables.track_types
    )
    assert not stored.refresh(tables.raw_laps, tables.track_types).isEmpty()
    assert_same_rows(
        stored.table.read().collect(),
        lap_facts(tables.raw_laps, tables.track_types).collect(),
    )
    version = stored.table.version
    assert stored.refresh(tables.raw_laps, tables.track_types).isEmpty()
    assert stored.table.version == version


def test_refresh_inserts_and_deletes_earlier_lap_when_trim_cutoff_changes(
    spark, track_types, tmp_path
):
    initial_laps = [
        raw_lap(95, row_id=1, lap_number=1),
        raw_lap(90, row_id=2, lap_number=2),
    ]
    slower_round_laps = [raw_lap(120, row_id=3, race_name="Long Grand Prix")]
    stored = StoredFacts(spark, str(tmp_path))

    def run_refresh(laps):
        return values(
            stored.refresh(frame(spark, "race_laps", laps), track_types),
            "change_type",
            by="row_id",
        )

    assert run_refresh(initial_laps) == {2: "insert"}
    assert run_refresh(initial_laps + slower_round_laps) == {1: "insert", 2: "update"}
    assert run_refresh(initial_laps) == {1: "delete", 2: "update"}
    assert values(stored.table.read(), "lap_in_stint", by="row_id") == {2: 1}
