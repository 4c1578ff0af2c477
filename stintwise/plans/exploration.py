"""Exploratory analysis of a single session, read directly from the feed."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintwise.analytics.races import lap_table, lap_trends, quick_lap_consistency
from stintwise.functions.racing import RACE
from stintwise.laps.feed import select_session
from stintwise.laps.selections import filter_not_null
from stintwise.operators.shaping import leaderboard, preview
from stintwise.sources.tables import Tables
from stintwise.workspace import materialise, observe_metrics, materialise_and_count

log = logging.getLogger(__name__)


class ExplorationResult(NamedTuple):
    """A session's drivers, most consistent first, and its quick lap count, including laps with a null driver."""

    drivers: DataFrame
    quick_laps: int


def explore(
    source: Tables, season: int, event: str, session_type: str = RACE
) -> ExplorationResult:
    """Find a session by approximate event name and measure its drivers' consistency. Laps are not validated."""
    session_df = select_session(
        source.landed_laps, source.event_schedule, season, event, session_type
    )
    drivers_df, observation = observe_metrics(
        quick_lap_consistency(session_df), laps=F.zeroifnull(F.sum("quick_laps"))
    )
    drivers_df = materialise(drivers_df)
    lap_count = observation.get["laps"]
    log.info("%d quick laps in %d %s (%s)", lap_count, season, event, session_type)
    return ExplorationResult(
        leaderboard(
            filter_not_null(drivers_df, "driver"), ["consistency_std_sec", "driver"]
        ),
        lap_count,
    )


def race_lap_table(
    source: Tables, season: int, event: str, session_type: str = RACE
) -> DataFrame:
    """Find a session by approximate event name and return its quick laps. Log the table's shape and first rows."""
    laps_df, row_count = materialise_and_count(
        lap_table(
            select_session(
                source.landed_laps, source.event_schedule, season, event, session_type
            )
        )
    )
    log.info(
        "%d rows of %d columns in %d %s (%s)",
        row_count,
        len(laps_df.columns),
        season,
        event,
        session_type,
    )
    for row in preview(laps_df, ["driver", "lap_number", "record_id"]).collect():
        log.info("%s", row)
    return laps_df


def driver_lap_trend(
    source: Tables, season: int, event: str, driver: str, session_type: str = RACE
) -> DataFrame:
    """Return a driver's quick laps in one session, sorted for plotting."""
    session_df = select_session(
        source.landed_laps, source.event_schedule, season, event, session_type
    )
    return lap_trends(session_df, driver).orderBy("point_no")
