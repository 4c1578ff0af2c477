"""Test named queries on small synthetic datasets against hand-calculated results."""

import math

import pytest

from stintwise.queries import catalogue
from stintwise.sources.export_lines import EXPECTED_HEADER
from tests.builders import (
    RACE_NAME,
    at,
    format_duration,
    event,
    make_fact,
    raw_lap,
    make_record,
    stint,
    write_data_folder,
)
from tests.compare import assert_same_rows

QUERIES = catalogue()
SCHEDULE = [
    event(0, "Test"),
    *(event(round_number, f"R{round_number}") for round_number in range(1, 6)),
]
QUALI = {"session_type": "Qualifying"}


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that runs a query on the given tables and checks its rows, optionally on a subset of columns."""

    def assert_query_result(name, expected, columns=None, **tables):
        result = QUERIES[name](spark, write_data_folder(tmp_path, **tables)).toArrow()
        rows = (result.select(columns.split()) if columns else result).to_pylist()
        assert_same_rows([tuple(row.values()) for row in rows], expected)

    return assert_query_result


def export_lines():
    """Build the lines of three export files: one valid, one with schema drift and malformed lines, one with no header."""
    header = ",".join(EXPECTED_HEADER)
    valid_line = 'AAA,"Alder, ""A""",7.0,0 days 00:01:30.5,00:00:30,NaT,,nan,1,2,14,TRUE,2018,R,C,L,K,Race'
    files = {
        "usual": [header, valid_line, "", header],
        "drifted": [
            "LapTime,Extra,Driver,Stint",
            "00:01:31,x, BBB,",
            "00:01:32,x,BBB",
            '00:01:33,"x,B,1',
            ",,B,1.5",
        ],
        "headless": [valid_line, valid_line],
    }
    return [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]


def test_read_lap_exports(check):
    lap = (
        "AAA",
        'Alder, "A"',
        7,
        90.5,
        30.0,
        None,
        None,
        "nan",
        1,
        2,
        "14",
        True,
        2018,
        "R",
        "C",
        "L",
        "K",
        "Race",
    )
    expected = [
        ("usual", 2, *lap),
        ("drifted", 2, " BBB", None, None, 91.0, *[None] * 14),
    ]
    check("read_lap_exports", expected, export_lines=export_lines())


def test_export_file_audit(check):
    expected = [
        ("usual", "expected", 0, 3, 2, 0, 1),
        ("drifted", "drifted", 15, 4, 0, 3, 1),
        ("headless", "unusable", 18, 1, 0, 1, 0),
    ]
    check("export_file_audit", expected, export_lines=export_lines())


def test_export_quarantine(check):
    expected = [
        ("drifted", 3),
        ("drifted", 4),
        ("drifted", 5),
        ("headless", 1),
        ("headless", 2),
    ]
    check(
        "export_quarantine", expected, "file_name line_no", export_lines=export_lines()
    )


def make_varied_lap_times():
    timed_laps = [
        make_record(1, 100),
        make_record(2, 104),
        make_record(1, 107, driver="B"),
        make_record(1, 110, driver=None),
    ]
    return [*timed_laps, make_record(lap_time="")]


def test_quick_lap_cutoffs(check):
    expected = [
        (2024, 1, "Race", 4, 100.0, 107.0, 2, 2, 1),
        (2024, 0, "Race", 0, None, None, 0, 1, 1),
    ]
    check(
        "quick_lap_cutoffs",
        expected,
        landed_laps=[
            *make_varied_lap_times(),
            make_record(round_number=0, lap_time=None),
        ],
    )


def test_quick_lap_threshold_sweep(check):
    threshold_stats = [
        (103, 1, 1, 1.0),
        (105, 2, 1, 1.02),
        (107, 2, 1, 1.02),
        (110, 3, 2, 3.11 / 3),
        (120, 4, 2, 1.0525),
    ]
    expected = [
        (2024, "Race", percent, 4, *metrics) for percent, *metrics in threshold_stats
    ]
    check(
        "quick_lap_threshold_sweep",
        expected,
        landed_laps=[*make_varied_lap_times(), make_record(session_type="Sprint")],
    )


def test_stage_row_counts(check):
    dropped_per_stage = [
        make_record(round_number=9),
        make_record(round_number=2, stint="two"),
        make_record(1, 120),
        make_record(is_accurate="false"),
        make_record(1, 95),
        make_record(team=""),
    ]
    expected = [(2024, "Race", 7, 6, 5, 4, 3, 2, 1)]
    check(
        "stage_row_counts",
        expected,
        landed_laps=[*dropped_per_stage, make_record()],
        event_schedule=SCHEDULE,
    )


def test_feed_quality_audit(check):
    sectors = dict.fromkeys(
        ["sector1_time", "sector2_time", "sector3_time"], format_duration(30)
    )
    first_lap = make_record(1, 90, sent_ts=at(690), **sectors)
    records = [
        first_lap,
        first_lap,
        make_record("1.0", 91, sent_ts=at(692), **sectors),
        make_record("P2"),
        make_record(3, lap_time="NaT"),
    ]
    check(
        "feed_quality_audit",
        [(2024, 1, "Race", 5, 1, 1, 1, 1, 1, 1)],
        landed_laps=records,
    )


def test_missing_lap_ranges(check):
    expected = [(2024, 1, "Race", "AAA", 1, 2, 2), (2024, 1, "Race", "AAA", 5, 5, 1)]
    check(
        "missing_lap_ranges",
        expected,
        landed_laps=[make_record(lap) for lap in (3, "3.0", 4, "5.5", 6)],
    )


def make_two_race_laps():
    short_circuit_laps = [
        raw_lap(80, driver="FIRST", lap_number=4),
        raw_lap(80),
        raw_lap(82),
        raw_lap(70, is_accurate=False),
    ]
    return [
        *short_circuit_laps,
        raw_lap(100, race_name="Long"),
        raw_lap(110, race_name="Long"),
    ]


def test_session_fastest_laps(check):
    expected = [
        (2024, RACE_NAME, "Race", 3, 80.0, "FIRST", "Alder", 4, "SOFT", 70.0),
        (2024, "Long", "Race", 1, 100.0, "AAA", "Alder", 1, "SOFT", 100.0),
    ]
    check("session_fastest_laps", expected, race_laps=make_two_race_laps())


def test_trim_bias_by_race(check):
    expected = [
        (2024, "Race", RACE_NAME, 3, 109.6, 81.96, 0, 1),
        (2024, "Race", "Long", 2, 109.6, 109.9, 1, 1),
    ]
    check("trim_bias_by_race", expected, race_laps=make_two_race_laps())


def test_track_type_coverage(check):
    expected = [
        (2024, "Port", 2, True, "Street", None),
        (2024, " PORT", 1, False, "Mixed", "Port"),
        (2024, None, 1, False, "Mixed", None),
    ]
    laps = [raw_lap(circuit=name) for name in ("Port", "Port", " PORT", None)]
    check(
        "track_type_coverage",
        expected,
        race_laps=laps,
        track_types=[{"circuit": "Port", "track_type": "Street"}],
    )


def test_circuit_adjusted_consistency(check):
    laps = [
        *stint([79, 81]),
        *stint([99, 101], race_name="Long"),
        *stint([80, 84], driver="B"),
        make_fact(driver="C"),
    ]
    expected = [
        (2024, "AAA", 2, 4, math.sqrt(404 / 3), math.sqrt(2), 1),
        (2024, "B", 1, 2, math.sqrt(8), math.sqrt(8), 2),
        (2024, "C", 1, 1, None, None, None),
    ]
    check(
        "circuit_adjusted_consistency",
        expected,
        lap_facts=[*laps, make_fact(60, **QUALI)],
    )


def test_specialist_counts(check):
    paces = [
        ("A", "Mixed", 1.0),
        ("A", "Street", 1.0),
        ("B", "Street", 1.2),
        ("B", "Mixed", 1.1),
        ("C", "Street", 1.3),
    ]
    laps = [
        make_fact(driver=driver, track_type=track_type, pace=pace)
        for driver, track_type, pace in [*paces, ("D", "Oval", 1.0)]
    ]
    check(
        "specialist_counts",
        [(2024, 1, "Street", 2), (2024, 2, "Mixed", 1), (2024, 3, None, 1)],
        lap_facts=laps,
    )


def test_degradation_curves(check):
    stints = [[90, 91, 92], [80, 79, 84], [70, 76, 70], [60, 99]]
    laps = [
        lap
        for stint_number, times in enumerate(stints)
        for lap in stint(times, stint=stint_number, compound="soft")
    ]
    expected = [
        (2024, "SOFT", "Mixed", *row)
        for row in [(1, 3, 0.0, 0.0), (2, 3, 2.0, 1.0), (3, 3, 2.0, 2.0)]
    ]
    check(
        "degradation_curves",
        expected,
        lap_facts=[*laps, *stint([90, 95, 99], stint=9, compound="WET")],
    )


def test_anomalous_laps(check):
    laps = [
        *stint([89, 90, 91, 92, 101]),
        *stint([90, 90, 90, 90, 120], stint=2),
        *stint([90, 91, 92, 150], stint=3),
    ]
    check(
        "anomalous_laps",
        [(laps[4]["row_id"], 2024, RACE_NAME, "AAA", 1, 101.0, 91.0, 1.0, 6.745)],
        lap_facts=laps,
    )


def test_feature_correlations(check):
    # For three lap times increasing by a constant step, the standard deviation and the slope both equal that step.
    pace_and_step_by_driver = {"A": (1.0, 1), "B": (1.1, 2), "C": (1.2, 6)}
    laps = [
        lap
        for driver, (pace, step) in pace_and_step_by_driver.items()
        for lap in stint(
            [90, 90 + step, 90 + 2 * step], driver=driver, normalized_pace=pace
        )
    ]
    expected = [
        *[(3, 5 / math.sqrt(28), 1.0)] * 2,
        (3, 1.0, 1.0),
        *[(0, None, None)] * 3,
    ]
    check("feature_correlations", expected, "drivers pearson spearman", lap_facts=laps)


def test_team_scorecard(check):
    laps = [
        make_fact(pace=1.0, **QUALI),
        make_fact(pace=1.2),
        make_fact(pace=1.1, driver="B"),
        make_fact(pace=1.7, driver="B"),
    ]
    expected = [
        (2024, "Alder", 2, 4, 1.25, 1.15, 1 / 3, 2, "AAA", 0.3),
        (2024, "Birch", 1, 1, 1.05, 1.05, None, 1, "B", 0.0),
    ]
    check(
        "team_scorecard",
        expected,
        lap_facts=[*laps, make_fact(pace=1.05, driver="B", team="Birch")],
    )


def test_teammate_head_to_head(check):
    lap_times = [
        ("A", 90, "R1"),
        ("A", 99, "R1"),
        ("B", 90, "R1"),
        ("C", 93, "R1"),
        ("A", 80, "R2"),
        ("B", 84, "R2"),
    ]
    laps = [
        make_fact(time, driver=driver, race_name=race)
        for driver, time, race in [*lap_times, ("C", 70, "R3")]
    ]
    expected = [
        (2024, "A", "Race", 2, 2, 0, 1, -2.0),
        (2024, "B", "Race", 2, 1, 1, 1, 2.0),
        (2024, "C", "Race", 1, 0, 2, 0, 3.0),
    ]
    check(
        "teammate_head_to_head",
        expected,
        lap_facts=[*laps, make_fact(driver="D", team="Birch", race_name="R1")],
    )


def test_dashboard_pace_cube(check):
    laps = [
        make_fact(pace=1.0, compound="soft"),
        make_fact(pace=1.2),
        make_fact(pace=1.4, compound=None, driver="B"),
    ]
    by_compound = [("SOFT", 2, 1, 1.1, math.sqrt(0.02)), (None, 1, 1, 1.4, None)]
    overall = [(None, 3, 2, 1.2, 0.2)]
    dimension_value_by_bit = {8: "Alder", 4: "Race", 2: "Mixed"}
    expected = [
        (
            2024,
            grouping_id,
            *(
                None if grouping_id & bit else value
                for bit, value in dimension_value_by_bit.items()
            ),
            *row,
        )
        for grouping_id in range(16)
        for row in (overall if grouping_id % 2 else by_compound)
    ]
    check("dashboard_pace_cube", expected, lap_facts=laps)


def test_standings_by_round(check):
    paces = [
        ("A", "R1", 1.25),
        ("B", "R1", 1.0),
        ("B", "R3", 1.5),
        ("C", "R3", 1.5),
        ("A", "Test", 9),
        ("A", "?", 9),
    ]
    expected = [
        (2024, 1, "A", 1, 1, 1.25, 2),
        (2024, 1, "B", 1, 1, 1.0, 1),
        (2024, 3, "A", 0, 1, 1.25, 1),
        (2024, 3, "B", 1, 2, 1.25, 1),
        (2024, 3, "C", 1, 1, 1.5, 3),
    ]
    laps = [
        make_fact(driver=driver, race_name=race, pace=pace)
        for driver, race, pace in paces
    ]
    check("standings_by_round", expected, lap_facts=laps, event_schedule=SCHEDULE)


def test_rolling_driver_form(check):
    laps = [
        make_fact(race_name=f"R{race}", pace=pace)
        for race, pace in [(1, 1.0), (1, 1.2), (2, 1.4), (4, 1.2), (5, 1.3)]
    ]
    rounds = [
        (1, 2, 1.1, 1.1, None),
        (2, 1, 1.4, 1.2, 0.3),
        (4, 1, 1.2, 1.2, -0.2),
        (5, 1, 1.3, 1.3, 0.1),
    ]
    tables = {
        "lap_facts": [*laps, make_fact(race_name="R3", **QUALI)],
        "event_schedule": SCHEDULE,
    }
    check("rolling_driver_form", [(2024, "AAA", *row) for row in rounds], **tables)


def test_season_over_season(check):
    expected = [
        (2021, "A", "Alder", 1.0, 1, None, None, None, "new"),
        (2021, "B", "Birch", 1.5, 2, None, None, None, "new"),
        (2022, "A", "Alder", 1.3, 2, "Alder", 0.3, 1, "stayed"),
        (2022, "B", "Alder", 1.1, 1, "Birch", -0.4, -1, "moved"),
        (2024, "A", "Alder", 1.2, 1, None, None, None, "new"),
    ]
    laps = [
        make_fact(season=season, driver=driver, team=team, pace=pace)
        for season, driver, team, pace, *_ in expected
    ]
    check("season_over_season", expected, lap_facts=laps)


def test_driver_team_spells(check):
    team_assignments = [
        (2023, 9, "Alder"),
        (2024, 2, "Birch"),
        (2024, 2, "Alder"),
        (2024, 3, "Birch"),
        (2024, 5, "Alder"),
    ]
    records = [
        make_record(season=season, round_number=round_number, team=team)
        for season, round_number, team in team_assignments
    ]
    expected = [
        ("AAA", 1, "Alder", 2023, 9, 2024, 2, 2, False),
        ("AAA", 2, "Birch", 2024, 3, 2024, 3, 1, False),
        ("AAA", 3, "Alder", 2024, 5, 2024, 5, 1, True),
    ]
    check("driver_team_spells", expected, landed_laps=[*records, records[1]])


def test_career_summary(check):
    archive = [
        make_fact(season=2020, pace=1.2, team="Birch"),
        make_fact(season=2020, pace=1.3, race_name=None),
        make_fact(pace=9),
    ]
    exports = [raw_lap(80), raw_lap(88), raw_lap(200)]
    check(
        "career_summary",
        [("AAA", 2020, 2024, 2, 2, 2, 4, 1.15, 2024)],
        lap_facts=archive,
        race_laps=exports,
    )


def test_ideal_laps(check):
    def make_lap(driver, time, *sectors):
        return make_fact(
            time,
            driver=driver,
            **dict(zip(["sector1_sec", "sector2_sec", "sector3_sec"], sectors)),
        )

    laps = [
        make_lap("A", 91, 30, 30, 31),
        make_lap("A", 92, 32, 31, 29),
        make_lap("B", 95, 28, 0, math.nan),
    ]
    expected_metrics = [
        ("A", 91.0, 89.0, 2.0, 2.0, 0.0, 0.0),
        ("B", 95.0, None, None, 0.0, None, None),
    ]
    check(
        "ideal_laps",
        [(2024, RACE_NAME, "Race", *row) for row in expected_metrics],
        lap_facts=laps,
    )


def test_team_top_laps(check):
    laps = [
        make_record(lap, time) for lap, time in enumerate([81, 88, 84, 84, 96, 100], 1)
    ]
    records = [
        *laps,
        make_record(1, 92, sent_ts=at(999)),
        make_record(1, 80, driver="B", team=None),
    ]
    expected = [(1, 3, 1.05), (2, 4, 1.05), (3, 2, 1.1), (4, 1, 1.15), (5, 5, 1.2)]
    check(
        "team_top_laps",
        expected,
        "place lap_number normalized_pace",
        landed_laps=records,
    )


def test_tyre_strategies(check):
    laps_by_driver = {
        "A": [
            ("1", "soft", "4"),
            ("1", "SOFT", "4"),
            ("1", "WET", "4"),
            ("2", "MEDIUM", "2"),
            ("2", "HARD", None),
        ],
        "B": [("9", "SOFT", "1"), ("10", "HARD", "5")],
        "C": [("1", "", None), (None, "HARD", "1")],
    }
    records = [
        make_record(
            lap,
            driver=driver,
            stint=stint_number,
            compound=compound,
            race_position=position,
        )
        for driver, driver_laps in laps_by_driver.items()
        for lap, (stint_number, compound, position) in enumerate(driver_laps, 1)
    ]
    expected = [(2024, 1, "SOFT>HARD", 2, 3.5, 2), (2024, 1, "UNKNOWN", 1, None, None)]
    check("tyre_strategies", expected, landed_laps=records)


def test_pit_stop_losses(check):
    def make_pit_stop_laps(driver, team, out_lap_time):
        laps = [(90, "1", "True"), (100, "1", "False"), (out_lap_time, "2", "False")]
        return [
            make_record(
                lap,
                time,
                driver=driver,
                team=team,
                stint=stint_number,
                is_accurate=is_accurate,
            )
            for lap, (time, stint_number, is_accurate) in enumerate(laps, 1)
        ]

    records = [
        *make_pit_stop_laps("A", "Alder", 100),
        *make_pit_stop_laps("B", "Alder", 110),
        *make_pit_stop_laps("C", "Birch", 102),
    ]
    expected = [(2024, "Alder", 2, 25.0, 20.0, 2), (2024, "Birch", 1, 22.0, 22.0, 1)]
    check("pit_stop_losses", expected, landed_laps=records)


def test_track_status_impact(check):
    laps = [(80, "1"), (100, "1"), (135, "124"), (108, "67"), (99, "11")]
    status_stats = [
        ("clear", 2, 0.4, 90.0, 1.0),
        ("safety_car", 1, 0.2, 135.0, 1.5),
        ("virtual_safety_car", 1, 0.2, 108.0, 1.2),
        ("unknown", 1, 0.2, 99.0, 1.1),
    ]
    records = [
        make_record(lap, time, track_status=status)
        for lap, (time, status) in enumerate(laps, 1)
    ]
    check(
        "track_status_impact",
        [(2024, 1, *row) for row in status_stats],
        landed_laps=records,
    )


def test_stream_stint_degradation(check):
    laps = [make_record(1, 90), make_record(2, 90.5), make_record(5, 92)]
    records = [
        *laps,
        laps[2],
        make_record(3, 120, is_accurate="False"),
        make_record(6, stint="2"),
        make_record(7, stint="2"),
    ]
    check(
        "stream_stint_degradation",
        [(2024, 1, "AAA", 1, 3, 1, 5, 0.5)],
        landed_laps=records,
    )


def test_stream_track_windows(check):
    first_lap = make_record(1, 90, lap_start_ts=at(299))
    flagged_lap = make_record(lap_start_ts=at(600), track_status="12", is_accurate=None)
    windows = [
        (-300, 1, 0, 90.0, 90.0),
        (0, 2, 0, 90.0, 92.0),
        (300, 2, 1, 94.0, 94.0),
        (600, 1, 1, None, None),
    ]
    expected = [(2024, 1, "Race", at(start), *metrics) for start, *metrics in windows]
    check(
        "stream_track_windows",
        expected,
        landed_laps=[
            first_lap,
            first_lap,
            make_record(2, 94, lap_start_ts=at(300)),
            flagged_lap,
        ],
    )


@pytest.mark.parametrize(
    ("name", "columns", "expected"),
    [
        (
            "track_stats",
            None,
            [(2024, "AAA", "Mixed", 1.2, 2.0, 3), (2024, "AAA", "Oval", 1.5, None, 1)],
        ),
        ("compound_pace", None, [(2024, "AAA", "SOFT", 1.1, 2)]),
        ("dry_laps", "row_id compound", [(6, "SOFT"), (5, "SOFT")]),
        ("table_shape", None, [(2023, 1, 18), (2024, 5, 18)]),
        ("preview", "row_id", [(9,), (2,), (3,), (4,), (5,)]),
    ],
)
def test_basic_fact_table_queries(check, name, columns, expected):
    laps = [
        make_fact(90, 1.0, row_id=6),
        make_fact(92, 1.2, row_id=5, compound="soft"),
        make_fact(94, 1.4, row_id=4, compound="WET"),
        make_fact(99, 1.5, row_id=3, compound=" SOFT", track_type="Oval"),
        make_fact(math.nan, row_id=2),
        make_fact(row_id=9, season=2023, team=None),
    ]
    check(name, expected, columns, lap_facts=laps)
