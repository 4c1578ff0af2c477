"""Builders for small test tables. All names and times are synthetic."""

import itertools
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stintwise import schemas
from stintwise.laps.selections import complete_laps
from stintwise.workspace import literal_table

START = datetime(2024, 3, 3, 14, tzinfo=UTC)
RACE_NAME = "Velmora Grand Prix"

TABLE_SCHEMAS = {
    "event_schedule": schemas.EVENT_SCHEDULE,
    "track_types": schemas.TRACK_TYPES,
    "landed_laps": schemas.LANDED_LAPS,
    "race_laps": schemas.RAW_LAPS,
    "quali_laps": schemas.RAW_LAPS,
    "lap_facts": schemas.LAP_FACTS,
    "export_lines": schemas.EXPORT_LINES,
}

_ids = itertools.count(1)


def format_duration(seconds: float) -> str:
    """Format seconds as a timing feed duration string."""
    minutes, micros = divmod(round(seconds * 1e6), 60_000_000)
    return f"0 days 00:{minutes:02d}:{micros // 1_000_000:02d}.{micros % 1_000_000:06d}"


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after the session start."""
    return START + timedelta(seconds=seconds)


def event(round_number: int = 1, event_name: str = RACE_NAME, **columns) -> dict:
    return {
        "season": 2024,
        "round_number": round_number,
        "event_name": event_name,
        "event_date": date(2024, 3, 3),
    } | columns


def make_record(lap: int | str | None = 1, seconds: float = 90.0, **columns) -> dict:
    """Build a valid timing feed record."""
    return {
        "record_id": next(_ids),
        "season": 2024,
        "round_number": 1,
        "session_type": "Race",
        "driver": "AAA",
        "team": "Alder",
        "lap_number": None if lap is None else str(lap),
        "lap_time": format_duration(seconds),
        "compound": "SOFT",
        "stint": "1",
        "race_position": "1",
        "track_status": "1",
        "is_accurate": "True",
        "lap_start_ts": START,
        "sent_ts": at(100),
    } | columns


def _make_base_lap() -> dict:
    return {
        "row_id": next(_ids),
        "season": 2024,
        "race_name": RACE_NAME,
        "circuit": RACE_NAME,
        "session_type": "Race",
        "driver": "AAA",
        "team": "Alder",
        "lap_number": 1,
        "compound": "SOFT",
        "stint": 1,
    }


def raw_lap(seconds: float = 90.0, **columns) -> dict:
    """Build a valid raw export row."""
    return (
        _make_base_lap()
        | {"lap_time": format_duration(seconds), "is_accurate": True}
        | columns
    )


def make_fact(seconds: float = 90.0, pace: float = 1.0, **columns) -> dict:
    """Build a complete row of the lap fact table."""
    measures = {
        "lap_time_sec": float(seconds),
        "normalized_pace": float(pace),
        "lap_in_stint": 1,
        "track_type": "Mixed",
    }
    return _make_base_lap() | measures | columns


def stint(lap_times: Iterable[float], **columns) -> list[dict]:
    """Build the lap fact rows for one stint with the given lap times."""
    return [
        make_fact(
            lap_time,
            **({"lap_in_stint": lap_number, "lap_number": lap_number} | columns),
        )
        for lap_number, lap_time in enumerate(lap_times, 1)
    ]


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table_name]))


def frame(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the named input table's schema. Columns missing from a row are null."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def make_laps_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return complete_laps(frame(spark, "lap_facts", rows))


def table(spark: SparkSession, rows: Iterable[Sequence], columns: str) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    return literal_table(spark, rows, StructType.fromDDL(columns))


def write_data_folder(folder: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables to ``folder`` and return its path. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for table_name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, ())),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def values(result: DataFrame, column: str, by: str = "driver") -> dict:
    """Collect one column into a dict keyed by the ``by`` column."""
    return {row[by]: row[column] for row in result.collect()}


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
