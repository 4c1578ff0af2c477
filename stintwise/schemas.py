"""Schemas and grouping keys for the library's input tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
HUGEINT = DecimalType(38, 0)
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampType()


def schema(*base_fields: StructField, **columns: DataType) -> StructType:
    """Build a schema from `base_fields`, followed by a nullable field for each of `columns`."""
    return StructType(
        [
            *base_fields,
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


# The feed identifies an event by round number; exports and lap facts identify it by race name.
EVENT_KEYS = ("season", "round_number")
FEED_SESSION_KEYS = (*EVENT_KEYS, "session_type")
ENTRANT_KEYS = (*FEED_SESSION_KEYS, "driver")
FEED_LAP_KEYS = (*ENTRANT_KEYS, "lap_number")
EXPORT_KEYS = ("season", "session_type")
SESSION_KEYS = ("season", "race_name", "session_type")
STINT_KEYS = ("season", "race_name", "driver", "stint")
SEASON_KEYS = ("season",)
DRIVER_KEYS = ("season", "driver")
TEAM_KEYS = ("season", "team")

EVENT_SCHEDULE = schema(
    season=INT,
    round_number=INT,
    event_name=STRING,
    event_location=STRING,
    country=STRING,
    event_date=DATE,
)

TRACK_TYPES = schema(circuit=STRING, track_type=STRING)

LANDED_LAPS = schema(
    record_id=BIGINT,
    season=INT,
    round_number=INT,
    session_type=STRING,
    driver=STRING,
    team=STRING,
    lap_number=STRING,
    lap_time=STRING,
    sector1_time=STRING,
    sector2_time=STRING,
    sector3_time=STRING,
    compound=STRING,
    stint=STRING,
    race_position=STRING,
    track_status=STRING,
    is_accurate=STRING,
    lap_start_ts=TIMESTAMP,
    sent_ts=TIMESTAMP,
    steward_note=STRING,
)

# Non-key lap attributes of a typed feed record.
LAP_DETAILS = schema(
    team=STRING,
    lap_time_sec=DOUBLE,
    sector1_sec=DOUBLE,
    sector2_sec=DOUBLE,
    sector3_sec=DOUBLE,
    compound=STRING,
    stint=INT,
    race_position=INT,
    track_status=STRING,
    is_accurate=BOOLEAN,
    lap_start_ts=TIMESTAMP,
    sent_ts=TIMESTAMP,
)

RAW_COLUMNS = schema(
    driver=STRING,
    team=STRING,
    lap_number=INT,
    lap_time=STRING,
    sector1_time=STRING,
    sector2_time=STRING,
    sector3_time=STRING,
    compound=STRING,
    stint=INT,
    race_position=INT,
    track_status=STRING,
    is_accurate=BOOLEAN,
    season=INT,
    race_name=STRING,
    circuit=STRING,
    event_location=STRING,
    country=STRING,
    session_type=STRING,
)
INGESTED_LAPS = schema(StructField("record_id", BIGINT), *RAW_COLUMNS)
RAW_LAPS = schema(StructField("row_id", BIGINT), *RAW_COLUMNS)

LAP_FACTS = schema(
    row_id=BIGINT,
    season=INT,
    race_name=STRING,
    circuit=STRING,
    session_type=STRING,
    driver=STRING,
    team=STRING,
    lap_number=INT,
    lap_in_stint=INT,
    compound=STRING,
    stint=INT,
    lap_time_sec=DOUBLE,
    normalized_pace=DOUBLE,
    sector1_sec=DOUBLE,
    sector2_sec=DOUBLE,
    sector3_sec=DOUBLE,
    race_position=INT,
    track_status=STRING,
    track_type=STRING,
)

EXPORT_LINES = schema(file_name=STRING, line_no=BIGINT, line_text=STRING)
