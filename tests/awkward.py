"""Generates a small championship dataset with many nulls, ties, duplicates and malformed strings.

All data is synthetic, and the malformed values are intentional.
"""

import csv
import io
import random

from stintwise.schemas import RAW_COLUMNS
from stintwise.sources.export_lines import EXPECTED_HEADER
from tests.builders import at, format_duration, event, make_fact, raw_lap, make_record

EVENTS = {
    0: "Winter Test",
    1: "Velmora Grand Prix",
    2: "Zéphoria Grand Prix",
    3: " quillane grand prix",
}
DRIVERS = ["AAA", "aaa", "BBB", "Ünal", "𝒵ed", "～", "", " ", "nan"]
TEAMS = [
    "Privateer",
    "Privateer",
    "Alder",
    "Alder ",
    'Birch, "B" & Co',
    "Line\nBreak",
    "レーシング",
    "back\\slash",
    "",
]
COMPOUNDS = ["SOFT", "soft", "MEDIUM", "Hard", "HARD", "WET", " SOFT", "", "nan"]
EDGE_CASE_DURATIONS = [
    "NaT",
    "",
    "00:01:30",
    "1 day 00:00:00.5",
    "0 days 00:01:3",
    "-1 days +23:59:59",
    "00:01:30\n",
    "24:00:00",
]
EDGE_CASE_NUMBERS = ["7.5", "P3", "-1.0", "", " 1", "٣", "1234567890"]


def _random_lap_time(rng: random.Random) -> float:
    if rng.random() < 0.35:
        return rng.choice([100, 100, 106.999999, 107, 130])
    return 100 + rng.randrange(6000) / 1000


def _laps(rng: random.Random, seasons: tuple[int, int]) -> list[dict]:
    """Generate laps whose times often tie or fall exactly on the quick-lap threshold."""
    laps = []
    sessions = [
        (season, round_number, session_type)
        for season in seasons
        for round_number in (*EVENTS, 9)
        for session_type in ("Race", "Qualifying", "Sprint")
    ]
    for season, round_number, session_type in sessions:
        for driver in rng.sample(DRIVERS, 5):
            team = rng.choice(TEAMS)
            stint = 1
            compound = rng.choice(COMPOUNDS)
            elapsed_sec = 0
            for lap_number in range(
                1, rng.choice([2, 9, 15] if session_type == "Race" else [2, 3])
            ):
                if rng.random() < 0.12:
                    stint, compound = stint + 1, rng.choice(COMPOUNDS)
                elapsed_sec += rng.choice([90, 90, 90, 0, 300, 301])
                event_name = EVENTS.get(round_number, "Unscheduled")
                laps.append(
                    {
                        "seconds": _random_lap_time(rng),
                        "season": season,
                        "round_number": round_number,
                        "race_name": event_name,
                        "circuit": event_name,
                        "session_type": session_type,
                        "driver": driver,
                        "team": team,
                        "lap_number": lap_number,
                        "stint": stint,
                        "compound": compound,
                        "race_position": rng.choice([1, 1, 2, 5]),
                        "track_status": rng.choice(
                            ["1", "1", "1", "12", "45", "671", "4", "", "01"]
                        ),
                        "lap_start_ts": at(elapsed_sec),
                        "sent_ts": at(
                            elapsed_sec + rng.choice([100, 100, 700, 701, 90_000])
                        ),
                    }
                )
    return [lap for lap in laps if rng.random() > 0.08]


def _inject_nulls(rng: random.Random, row: dict, non_nullable: set[str]) -> dict:
    return {
        name: value if name in non_nullable or rng.random() > 0.025 else None
        for name, value in row.items()
    }


def _with_durations(rng: random.Random, row: dict, seconds: float) -> dict:
    row = row | {
        "sector1_time": format_duration(30),
        "sector2_time": format_duration(40),
        "sector3_time": format_duration(seconds - 70),
    }
    for name in ("lap_time", "sector2_time"):
        if rng.random() < 0.04:
            row[name] = rng.choice(EDGE_CASE_DURATIONS).replace("00:01:30", "00:01:43")
    return row


def _generate_feed(rng: random.Random) -> list[dict]:
    records = []
    for lap in _laps(rng, (2023, 2024)):
        for correction in range(rng.choice([1, 1, 1, 1, 2])):
            numeric_fields = {
                name: f"{lap[name]}{rng.choice(['', '.0'])}"
                for name in ("lap_number", "stint", "race_position")
            }
            accuracy_field = {
                "is_accurate": rng.choice(["True", "TRUE", "true", "true", "False"])
            }
            row = make_record(
                **(
                    lap
                    | numeric_fields
                    | accuracy_field
                    | {"seconds": lap["seconds"] + correction}
                )
            )
            row = _with_durations(rng, row, lap["seconds"])
            if (row["season"], row["round_number"]) == (2023, 2) and rng.random() < 0.2:
                row[rng.choice([*numeric_fields, *accuracy_field])] = rng.choice(
                    EDGE_CASE_NUMBERS
                )
            row = _inject_nulls(
                rng,
                row,
                {"record_id", "season", "round_number", "session_type", "sent_ts"},
            )
            records += [row] * rng.choice([1, 1, 1, 1, 3])
    records += [make_record(2, 101.5)] * 40
    records += [
        make_record(0, 0.0, round_number=3),
        make_record(999_999_999, 101, round_number=2, stint="7"),
    ]
    rng.shuffle(records)
    return records


def _generate_export(rng: random.Random, session_type: str) -> list[dict]:
    laps = [
        lap for lap in _laps(rng, (2020, 2021)) if lap["session_type"] == session_type
    ]
    laps += (
        rng.sample(laps, 10)
        + laps[:1] * 30
        + [laps[-1] | {"seconds": 200 + offset} for offset in range(4)]
    )
    rows = (
        _with_durations(
            rng, raw_lap(**lap, is_accurate=rng.random() > 0.1), lap["seconds"]
        )
        for lap in laps
    )
    return [
        *(
            _inject_nulls(rng, row, {"row_id", "season", "session_type"})
            for row in rows
        ),
        raw_lap(0.0, season=2021, session_type=session_type),
        raw_lap(95.0, season=2019, session_type=session_type),
        raw_lap(95.0, season=2018, session_type=session_type, is_accurate=None),
    ]


def _generate_facts(rng: random.Random) -> list[dict]:
    rows, stint_lap_counts = [], {}
    laps = _laps(rng, (2019, 2020))
    for lap in laps + rng.sample(laps, 20) + laps[:1] * 30:
        stint_key = tuple(
            lap[name]
            for name in ("season", "race_name", "session_type", "driver", "stint")
        )
        stint_lap_counts[stint_key] = stint_lap_counts.get(stint_key, 0) + (
            rng.random() > 0.05
        )
        row = make_fact(
            **lap, pace=lap["seconds"] / 100, lap_in_stint=stint_lap_counts[stint_key]
        )
        row["track_type"] = rng.choice(
            ["Street", "Mixed", "Technical", "High-Speed", "street"]
        )
        row |= {
            f"sector{sector}_sec": rng.choice([30.0, 31.5, 33.25, 0.0, -1.0])
            for sector in (1, 2, 3)
        }
        if rng.random() < 0.1:
            row[rng.choice(["lap_time_sec", "normalized_pace", "sector1_sec"])] = float(
                "nan"
            )
        rows.append(_inject_nulls(rng, row, {"row_id", "season"}))
    cloned_driver_rows = [
        make_fact(**row | {"row_id": -row["row_id"], "driver": "TWIN"})
        for row in rows
        if row["driver"] == "BBB"
    ]
    return [
        *rows,
        *reversed(cloned_driver_rows),
        make_fact(season=2017, driver="SOLO", track_type="Oval"),
        make_fact(season=2020, driver="ONCE"),
    ]


def _to_csv_line(fields: list) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(fields)
    return buffer.getvalue().replace("\n", " ")


def _generate_export_lines(rng: random.Random) -> list[dict]:
    headers = {
        "usual.csv": EXPECTED_HEADER,
        "reversed.csv": EXPECTED_HEADER[::-1],
        "short.csv": ["LapTime", "Extra", "Driver", "Driver", "Stint"],
        "driverless.csv": ["driver", *EXPECTED_HEADER[1:]],
    }
    files = {
        "only_header.csv": [_to_csv_line(EXPECTED_HEADER)],
        "blank.csv": ["", "a,b"],
        "broken.csv": ['Driver,"LapTime', "a,b"],
    }
    for file_name, header in headers.items():
        files[file_name] = [_to_csv_line(header)]
        for row in rng.sample(_generate_export(rng, "Race"), 40):
            fields = dict(
                zip(
                    EXPECTED_HEADER,
                    (row.get(column) for column in RAW_COLUMNS.names),
                    strict=True,
                )
            )
            if rng.random() < 0.2:
                fields[rng.choice(["Stint", "Season", "IsAccurate"])] = rng.choice(
                    EDGE_CASE_NUMBERS
                )
            line = _to_csv_line([fields.pop(column, "other") for column in header])
            malformed_lines = [
                "",
                _to_csv_line(header),
                line[: len(line) // 2],
                f"{line},",
                f'x"{line}',
                f'"a"{line}',
                line * 200,
            ]
            files[file_name].append(
                rng.choice(malformed_lines) if rng.random() < 0.3 else line
            )
    numbered_lines = (
        (file_name, line_no, text)
        for file_name, lines in files.items()
        for line_no, text in enumerate(lines, 3)
    )
    return [
        {"file_name": file_name, "line_no": line_no, "line_text": text}
        for file_name, line_no, text in numbered_lines
    ][::-1]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    rounds = [*EVENTS.items(), (0, "Velmora Shakedown"), (4, "Cancelled Grand Prix")]
    track_types = {
        "Velmora Grand Prix": "Street",
        "Quillane Grand Prix": "Technical",
        "QUILLANE GRAND PRIX": "Street",
    }
    return {
        "event_schedule": [
            event(round_number, name, season=season)
            for season in range(2019, 2025)
            for round_number, name in rounds
        ],
        "track_types": [
            {"circuit": circuit, "track_type": track_type}
            for circuit, track_type in track_types.items()
        ],
        "landed_laps": _generate_feed(rng),
        "race_laps": _generate_export(rng, "Race"),
        "quali_laps": _generate_export(rng, "Qualifying"),
        "lap_facts": _generate_facts(rng),
        "export_lines": _generate_export_lines(rng),
    }
