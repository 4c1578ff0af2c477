"""Transform the timing feed into a raw season export by validating sessions and filtering their laps."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stintwise.functions.racing import (
    QUICK_LAP_PERCENT,
    SCORED_SESSIONS,
    is_championship_round,
    is_quick,
    is_race,
)
from stintwise.functions.text import duration_micros, is_integer
from stintwise.laps.fields import typed_columns, unreadable_field, with_lap_micros
from stintwise.operators.groups import Groups, apply_per_group, top_n_per_group
from stintwise.operators.joins import Lookup, join_summary
from stintwise.schemas import (
    ENTRANT_KEYS,
    EVENT_KEYS,
    FEED_LAP_KEYS,
    FEED_SESSION_KEYS,
    INGESTED_LAPS,
)
from stintwise.session import max_group_rows

MISSING = "missing"
CORRUPT = "corrupt"


def filter_championship_rounds(df: DataFrame) -> DataFrame:
    """Filter events or laps to championship rounds, excluding pre-season tests."""
    return df.filter(is_championship_round())


def filter_championship_races(landed: DataFrame) -> DataFrame:
    """Filter feed records to championship races."""
    return filter_championship_rounds(landed).filter(is_race())


def expected_sessions(
    schedule: DataFrame, session_types: Sequence[str] = SCORED_SESSIONS
) -> DataFrame:
    """Return one row per scheduled championship round and session type."""
    return filter_championship_rounds(schedule).select(
        *EVENT_KEYS,
        F.col("event_name").alias("race_name"),
        F.explode(F.lit(list(session_types))).alias("session_type"),
        F.col("event_name").alias("circuit"),
        "event_location",
        "country",
    )


def session_report(
    landed: DataFrame,
    schedule: DataFrame,
    session_types: Sequence[str] = SCORED_SESSIONS,
    seasons: Sequence[int] | None = None,
) -> DataFrame:
    """Return each expected session with its row counts, fastest time and skip ``reason``, if any.

    An entire session is skipped if it has no rows, or if any row has a malformed number or boolean.
    `seasons` defaults to all seasons present in the feed.
    """
    is_expected = is_championship_round() & F.col("session_type").isin(
        list(session_types)
    )
    if seasons is not None:
        season_filter = F.col("season").isin(list(seasons))
        schedule = schedule.filter(season_filter)
        landed = landed.filter(season_filter & is_expected)
    # Other sessions are counted but not validated, so the same scan finds which seasons are present.
    session_stats = landed.groupBy(*FEED_SESSION_KEYS).agg(
        F.count("*").alias("landed_rows"),
        F.count(F.when(is_expected, unreadable_field())).alias("bad_rows"),
        F.min(F.when(is_expected, duration_micros(F.col("lap_time")))).alias(
            "fastest_micros"
        ),
    )
    season_has_data = F.count("landed_rows").over(Window.partitionBy("season")) > 0
    return (
        expected_sessions(schedule, session_types)
        .join(session_stats, list(FEED_SESSION_KEYS), "full")
        .withColumn("is_wanted", season_has_data if seasons is None else F.lit(True))
        .filter(F.col("is_wanted") & F.isnotnull("race_name"))
        .drop("is_wanted")
        .fillna(0, ["landed_rows", "bad_rows"])
        .withColumn(
            "reason",
            F.when(F.col("landed_rows") == 0, MISSING).when(
                F.col("bad_rows") > 0, CORRUPT
            ),
        )
    )


def skipped_sessions(sessions: DataFrame) -> DataFrame:
    """Return the missing or corrupt sessions from a `session_report`."""
    return sessions.filter(F.isnotnull("reason")).select(
        *EVENT_KEYS, "race_name", "session_type", "reason", "landed_rows", "bad_rows"
    )


def attach_event(landed: DataFrame, sessions: Lookup) -> DataFrame:
    """Join records to the valid sessions of a `session_report`, adding event details and the session's fastest time."""
    joined = sessions.join_to(
        filter_championship_rounds(landed), FEED_SESSION_KEYS, "inner"
    )
    return joined.filter(F.isnull("reason")).drop("reason", "landed_rows", "bad_rows")


def to_raw_export(laps: DataFrame) -> DataFrame:
    """Convert records enriched with event details to the raw export schema. Durations remain strings."""
    return laps.withColumns(typed_columns()).select(*INGESTED_LAPS.names)


def raw_laps(landed: DataFrame, sessions: Lookup) -> DataFrame:
    """Build the raw export of quick laps, with event details, for the valid sessions of a `session_report`.

    Redeliveries and corrections are not deduplicated, and inaccurate laps may set the session's fastest time.
    """
    return to_raw_export(
        with_lap_micros(attach_event(landed, sessions)).filter(is_quick())
    )


def with_fastest_micros(
    laps: DataFrame, keys: Sequence[str] = FEED_SESSION_KEYS
) -> DataFrame:
    """Add each session's minimum ``lap_micros`` to its laps as ``fastest_micros``."""
    return join_summary(
        laps, laps.groupBy(*keys).agg(F.min("lap_micros").alias("fastest_micros")), keys
    )


def quick_laps(landed: DataFrame, percent: int = QUICK_LAP_PERCENT) -> DataFrame:
    """Keep records strictly below `percent` of their session's fastest time, which drops pit and flagged laps."""
    return with_fastest_micros(with_lap_micros(landed)).filter(
        is_quick(percent=percent)
    )


def find_round(schedule: DataFrame, season: int, event: str) -> int | None:
    """Find the season's first championship round whose name, location or country contains `event`, ignoring case."""
    search_fields = F.array("event_name", "event_location", "country")
    is_match = F.exists(
        search_fields, lambda text: F.lower(text).contains(F.lower(F.lit(event)))
    )
    matches = filter_championship_rounds(schedule).filter(
        (F.col("season") == season) & is_match
    )
    first_match = matches.select("round_number").orderBy("round_number").first()
    return first_match.round_number if first_match else None


def select_session(
    landed: DataFrame, schedule: DataFrame, season: int, event: str, session_type: str
) -> DataFrame:
    """Return one session's records by partial event name, or an empty DataFrame if no event matches.

    The round is resolved first so that predicate pushdown can skip all other sessions in the feed.
    """
    return landed.filter(
        (F.col("season") == season)
        & (F.col("round_number") == find_round(schedule, season, event))
        & (F.col("session_type") == session_type)
    )


def parse_records(landed: DataFrame) -> DataFrame:
    """Parse the feed's numeric and boolean fields and add ``lap_micros``. Malformed values become null."""
    return with_lap_micros(landed).withColumns(typed_columns())


def split_by_key_validity(landed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split records into (valid, invalid) by whether they have a non-null driver and an integer lap number."""
    has_valid_key = F.isnotnull("driver") & is_integer(F.col("lap_number")).eqNullSafe(
        True
    )
    return landed.filter(has_valid_key), landed.filter(~has_valid_key)


def get_latest_versions(records: DataFrame) -> DataFrame:
    """Return the latest parsed record for each lap by ``sent_ts``, breaking ties by highest ``record_id``."""
    return top_n_per_group(
        records, FEED_LAP_KEYS, [F.desc("sent_ts"), F.desc("record_id")]
    )


def current_laps(landed: DataFrame) -> DataFrame:
    """Return one parsed row per lap, deduplicating redeliveries and applying corrections."""
    valid_records, _ = split_by_key_validity(landed)
    parsed_columns = typed_columns() | {
        "lap_micros": duration_micros(F.col("lap_time"))
    }
    return get_latest_versions(valid_records.withColumns(parsed_columns))


def apply_per_driver_session(
    laps: DataFrame, landed: DataFrame, func: Callable[[DataFrame, Groups], DataFrame]
) -> DataFrame:
    """Run `apply_per_group` by driver and session. `laps` must have one row per lap number in each group.

    Regardless of duplicates in `landed`, such a group can be oversized only if its lap numbers are very high,
    so group sizes are checked using only the records whose lap numbers have enough digits.
    """
    min_digits = len(str(max_group_rows(landed.sparkSession)))
    return apply_per_group(
        laps,
        ENTRANT_KEYS,
        func,
        sized_by=landed.filter(F.octet_length("lap_number") >= min_digits),
    )
