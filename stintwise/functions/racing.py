"""Racing domain constants and row-level rules."""

from pyspark.sql import Column
from pyspark.sql import functions as F

RACE = "Race"
QUALIFYING = "Qualifying"
SCORED_SESSIONS = (RACE, QUALIFYING)

# A lap is quick if its time is below this percentage of the session's fastest.
QUICK_LAP_PERCENT = 107

# Compounds and track types, listed in the tie-break order used to pick a driver's best.
DRY_COMPOUNDS = ("SOFT", "MEDIUM", "HARD")
COMPOUNDS = (*DRY_COMPOUNDS, "INTERMEDIATE", "WET")
TRACK_TYPES = ("Street", "Technical", "High-Speed", "Mixed")
DEFAULT_TRACK_TYPE = "Mixed"

# Track types for the Formula 1 calendar, used as a fallback when the input has no lookup table.
KNOWN_CIRCUITS = {
    "Monaco Grand Prix": "Street",
    "Singapore Grand Prix": "Street",
    "Las Vegas Grand Prix": "Street",
    "Azerbaijan Grand Prix": "Street",
    "Italian Grand Prix": "High-Speed",
    "Saudi Arabian Grand Prix": "High-Speed",
    "Belgian Grand Prix": "High-Speed",
    "Hungarian Grand Prix": "Technical",
    "Japanese Grand Prix": "Technical",
    "British Grand Prix": "Technical",
    "Dutch Grand Prix": "Technical",
}

# Track status digits for each state, in descending order of severity.
FLAG_DIGITS = {"red": "5", "safety_car": "4", "virtual_safety_car": "67", "yellow": "2"}
CLEAR_STATUS = "1"


def is_race() -> Column:
    """Return whether the row belongs to a race."""
    return F.col("session_type") == RACE


def is_qualifying() -> Column:
    """Return whether the row belongs to a qualifying session."""
    return F.col("session_type") == QUALIFYING


def is_scored_session() -> Column:
    """Return whether the row belongs to a session type used in reports."""
    return F.col("session_type").isin(*SCORED_SESSIONS)


def is_championship_round() -> Column:
    """Return whether the row belongs to a championship round. Pre-season tests have round number 0."""
    return F.col("round_number") > 0


def is_valid_lap() -> Column:
    """Return whether the lap is flagged accurate and has a positive time."""
    return F.col("is_accurate") & (F.col("lap_micros") > 0)


def is_quick(
    micros_col: str = "lap_micros", percent: Column | int = QUICK_LAP_PERCENT
) -> Column:
    """Return whether a time is strictly below `percent` of ``fastest_micros``, using exact integer arithmetic."""
    return F.col(micros_col) * 100 < F.col("fastest_micros") * percent


def is_flagged(status: Column) -> Column:
    """Return whether any flag or safety car was active during the lap."""
    return status.rlike(f"[{''.join(FLAG_DIGITS.values())}]")


def track_state(status: Column) -> Column:
    """Map a lap's track status to its most severe flag state, ``clear`` or ``unknown``."""
    flag_states = (
        F.when(status.rlike(f"[{digits}]"), state)
        for state, digits in FLAG_DIGITS.items()
    )
    return F.coalesce(
        F.when(status == CLEAR_STATUS, "clear"), *flag_states, F.lit("unknown")
    )
