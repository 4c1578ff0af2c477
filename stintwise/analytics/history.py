"""Driver performance across rounds, seasons and careers.

Every window in this module covers one driver's rounds or seasons, so its size is bounded by the race calendar.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stintwise.analytics.pace import (
    PACE_TOTALS,
    driver_pace,
    merge_totals,
    mean_pace_from_totals,
    pace_totals,
    pooled_pace,
)
from stintwise.functions.numeric import mean_from_sums, most_frequent
from stintwise.functions.racing import is_race
from stintwise.laps.cleaning import LapTimes, clean_laps
from stintwise.laps.feed import filter_championship_races
from stintwise.laps.selections import filter_not_null, with_round_number
from stintwise.operators.groups import competition_rank
from stintwise.operators.joins import join_summary
from stintwise.operators.shaping import union_sessions
from stintwise.schemas import DRIVER_KEYS, EVENT_KEYS, SEASON_KEYS
from stintwise.workspace import materialise


def standings_by_round(laps: DataFrame, schedule: DataFrame) -> DataFrame:
    """Rank season-to-date pace after each round with laps, forward-filling drivers through rounds they miss."""
    round_totals = materialise(
        pace_totals(with_round_number(laps, schedule), [*DRIVER_KEYS, "round_number"])
    )
    calendar = round_totals.groupBy("season").agg(
        F.collect_set("round_number").alias("calendar")
    )
    round_window = Window.partitionBy(*DRIVER_KEYS).orderBy("round_number")
    running_totals = round_totals.withColumns(
        {
            "total_laps": F.sum("laps").over(round_window),
            "avg_normalized_pace": mean_from_sums(
                *(F.sum(name).over(round_window) for name in PACE_TOTALS)
            ),
            "next_entry": F.lead("round_number").over(round_window),
        }
    ).withColumnRenamed("round_number", "entry")
    entry = F.col("entry")
    next_entry = F.col("next_entry")
    rounds_to_fill = F.filter(
        "calendar", lambda x: (x >= entry) & (next_entry.isNull() | (x < next_entry))
    )
    standings = (
        join_summary(running_totals, calendar, SEASON_KEYS)
        .withColumn("round_number", F.explode(rounds_to_fill))
        .withColumn(
            "round_laps",
            F.when(F.col("round_number") == entry, F.col("laps")).otherwise(0),
        )
        .select(
            *EVENT_KEYS, "driver", "round_laps", "total_laps", "avg_normalized_pace"
        )
    )
    return competition_rank(standings, EVENT_KEYS, "avg_normalized_pace", "pace_rank")


def rolling_form(
    laps: DataFrame, schedule: DataFrame, window_size: int = 3
) -> DataFrame:
    """Return each driver's pace per race, rolling mean over `window_size` races and change from their previous race."""
    round_window = Window.partitionBy(*DRIVER_KEYS).orderBy("round_number")
    rolling_window = round_window.rowsBetween(1 - window_size, 0)
    pace = mean_pace_from_totals()
    return pace_totals(
        with_round_number(laps.filter(is_race()), schedule),
        [*DRIVER_KEYS, "round_number"],
    ).select(
        *DRIVER_KEYS,
        "round_number",
        "laps",
        pace.alias("race_pace"),
        mean_from_sums(
            *(F.sum(name).over(rolling_window) for name in PACE_TOTALS)
        ).alias("form_pace"),
        (pace - F.lag(pace).over(round_window)).alias("pace_change"),
    )


def season_over_season(laps: DataFrame) -> DataFrame:
    """Compare each driver's pace, rank and team with the previous season. Negative changes are improvements."""
    ranked = competition_rank(
        driver_pace(laps).drop("total_laps"),
        SEASON_KEYS,
        "avg_normalized_pace",
        "pace_rank",
    )
    lagged_row = F.lag(F.struct(*ranked.columns)).over(
        Window.partitionBy("driver").orderBy("season")
    )
    previous = F.col("previous")
    movement = (
        F.when(previous.isNull(), "new")
        .when(previous.team == F.col("team"), "stayed")
        .otherwise("moved")
    )
    return (
        ranked.withColumn("previous", lagged_row)
        .withColumn(
            "previous", F.when(previous.season == F.col("season") - 1, previous)
        )
        .select(
            *ranked.columns,
            previous.team.alias("previous_team"),
            (F.col("avg_normalized_pace") - previous.avg_normalized_pace).alias(
                "pace_change"
            ),
            (F.col("pace_rank") - previous.pace_rank).alias("rank_change"),
            movement.alias("movement"),
        )
    )


def team_tenures(feed: DataFrame) -> DataFrame:
    """Group each driver's consecutive race entries for the same team into tenures, using the timing feed.

    Missed rounds and off-seasons don't end a tenure; returning to a former team starts a new one.
    """
    entries = (
        filter_not_null(filter_championship_races(feed), "driver", "team")
        .groupBy("driver", *EVENT_KEYS, "team")
        .agg(F.count_distinct("record_id").alias("records"))
        .groupBy("driver", *EVENT_KEYS)
        .agg(most_frequent("team", F.col("records")).alias("team"))
    )
    career_window = Window.partitionBy("driver").orderBy(*EVENT_KEYS)
    first_event = F.min(F.struct(*EVENT_KEYS))
    last_event = F.max(F.struct(*EVENT_KEYS))
    return (
        entries.withColumn(
            "is_move", ~F.col("team").eqNullSafe(F.lag("team").over(career_window))
        )
        .withColumns(
            {
                "spell_no": F.count_if("is_move").over(career_window).cast("int"),
                "next": F.lead("team").over(career_window),
            }
        )
        .groupBy("driver", "spell_no", "team")
        .agg(
            first_event.season.alias("first_season"),
            first_event.round_number.alias("first_round"),
            last_event.season.alias("last_season"),
            last_event.round_number.alias("last_round"),
            F.count("*").alias("rounds"),
            F.bool_or(F.isnull("next")).alias("is_current"),
        )
    )


def combine_seasons(
    archive: DataFrame, raw: DataFrame, track_types: DataFrame
) -> DataFrame:
    """Union the cleaned laps from the raw exports with archived facts for the seasons they don't cover."""
    lap_times = LapTimes.of(raw)
    rebuilt_seasons = lap_times.cutoffs.filter(F.col("kept_laps") > 0).select("season")
    return union_sessions(
        join_summary(archive, rebuilt_seasons, SEASON_KEYS, "anti"),
        clean_laps(raw, track_types, lap_times),
    )


def career_summary(laps: DataFrame) -> DataFrame:
    """Return one row per driver across all seasons. The best season has the lowest mean pace (earliest on ties)."""
    event_totals = materialise(
        pace_totals(laps, ["driver", "season", "race_name", "team"])
    )
    team_counts = event_totals.groupBy("driver").agg(
        F.count_distinct("team").alias("teams")
    )
    season_totals = merge_totals(
        event_totals, DRIVER_KEYS, F.count_distinct("race_name").alias("events")
    )
    return (
        season_totals.withColumn("pace", mean_pace_from_totals())
        .join(team_counts, "driver")
        .groupBy("driver")
        .agg(
            F.min("season").alias("first_season"),
            F.max("season").alias("last_season"),
            F.count("*").alias("seasons"),
            F.max("teams").alias("teams"),
            F.sum("events").alias("event_count"),
            F.sum("laps").alias("total_laps"),
            pooled_pace().alias("avg_normalized_pace"),
            F.min_by("season", F.struct("pace", "season")).alias("best_season"),
        )
    )
