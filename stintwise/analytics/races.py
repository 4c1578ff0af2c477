"""Session-level analytics: lap trends, tyre strategies, pit stops, flags and positions.

Functions that take `feed` use the landed timing feed, because cleaning removes the pit and flagged laps
they need.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stintwise.analytics.pace import consistency_measures
from stintwise.functions.numeric import most_frequent
from stintwise.functions.racing import is_valid_lap, is_scored_session, track_state
from stintwise.functions.text import empty_to_null, normalise_label, seconds
from stintwise.laps.feed import (
    filter_championship_races,
    filter_championship_rounds,
    current_laps,
    apply_per_driver_session,
    quick_laps,
    split_by_key_validity,
    with_fastest_micros,
)
from stintwise.laps.fields import SECTORS, duration_columns, typed_columns
from stintwise.laps.selections import filter_not_null
from stintwise.operators.groups import (
    Groups,
    competition_rank,
    apply_per_group,
    quantile_summary,
    top_n_per_group,
)
from stintwise.schemas import (
    ENTRANT_KEYS,
    EVENT_KEYS,
    SEASON_KEYS,
    SESSION_KEYS,
    TEAM_KEYS,
)
from stintwise.workspace import materialise, materialise_and_count

ENTRY_KEYS = (*EVENT_KEYS, "driver")
UNKNOWN_COMPOUND = "UNKNOWN"


def quick_lap_consistency(session_feed: DataFrame) -> DataFrame:
    """Return the count and standard deviation of each driver's quick laps from one session's timing feed."""
    laps = quick_laps(session_feed).withColumn("lap_time_sec", seconds("lap_micros"))
    return laps.groupBy("round_number", "driver").agg(
        F.count("*").alias("quick_laps"), *consistency_measures()
    )


def lap_trends(feed: DataFrame, driver: str | None = None) -> DataFrame:
    """Return the series of quick laps for a trend chart, optionally filtered to one driver.

    `feed` must contain complete sessions of a single type, because the quick-lap threshold depends on all drivers.
    """

    def with_row_numbers(df: DataFrame, entry_groups: Groups) -> DataFrame:
        numbered = entry_groups.with_row_number(
            df, ["lap_number", "record_id"], "point_no"
        )
        return entry_groups.by("stint").with_row_number(
            numbered, ["point_no"], "lap_in_stint"
        )

    valid_laps, _ = split_by_key_validity(quick_laps(feed))
    if driver is not None:
        valid_laps = valid_laps.filter(F.col("driver") == driver)
    laps = valid_laps.withColumns(typed_columns()).select(
        *ENTRY_KEYS, "record_id", "lap_number", "stint", "lap_micros"
    )
    return apply_per_group(
        laps, ENTRY_KEYS, with_row_numbers, sized_by=filter_not_null(feed, "driver")
    ).select(
        *ENTRY_KEYS,
        F.col("point_no").cast("int"),
        "lap_number",
        "stint",
        F.when(F.isnotnull("stint"), F.col("lap_in_stint").cast("int")).alias(
            "lap_in_stint"
        ),
        seconds("lap_micros").alias("lap_time_sec"),
    )


def lap_table(session_feed: DataFrame) -> DataFrame:
    """Return the quick laps from one session's timing feed, numbered within each stint and with times in seconds."""

    def with_row_numbers(df: DataFrame, stint_groups: Groups) -> DataFrame:
        return stint_groups.with_row_number(
            df, [F.asc_nulls_last("lap_number"), "record_id"], "place"
        )

    time_columns = {"lap_time_sec": seconds("lap_micros")} | duration_columns(
        {name: f"{name}_sec" for name in SECTORS}
    )
    id_columns = ["record_id", "round_number", "driver", "team", "lap_number", "stint"]
    detail_columns = [
        "compound",
        *time_columns,
        "race_position",
        "track_status",
        "is_accurate",
    ]
    laps = materialise_and_count(
        quick_laps(session_feed)
        .withColumns(typed_columns() | time_columns)
        .select(*id_columns, *detail_columns)
    )
    lap_in_stint = F.when(
        F.isnotnull("driver") & F.isnotnull("stint"), F.col("place").cast("int")
    )
    return apply_per_group(laps, ["driver", "stint"], with_row_numbers).select(
        *id_columns, lap_in_stint.alias("lap_in_stint"), *detail_columns
    )


def ideal_laps(laps: DataFrame) -> DataFrame:
    """Return the sum of each driver's best sector times per session, and each sector's gap to the session best."""
    sectors = list(SECTORS.values())
    driver_bests = (
        filter_not_null(laps, "race_name")
        .groupBy(*SESSION_KEYS, "driver")
        .agg(
            F.min("lap_time_sec").alias("best_lap_sec"),
            *(
                F.min(F.when(F.col(sector) > 0, F.col(sector))).alias(sector)
                for sector in sectors
            ),
        )
    )

    def with_session_bests(df: DataFrame, session_groups: Groups) -> DataFrame:
        return session_groups.with_aggregates(
            df, **{f"best_{sector}": F.min(sector) for sector in sectors}
        )

    ideal_time = sum(map(F.col, sectors), F.lit(0.0))
    sector_gaps = (
        (F.col(sector) - F.col(f"best_{sector}")).alias(
            sector.replace("_sec", "_gap_sec")
        )
        for sector in sectors
    )
    return apply_per_group(
        materialise_and_count(driver_bests), SESSION_KEYS, with_session_bests
    ).select(
        *SESSION_KEYS,
        "driver",
        "best_lap_sec",
        ideal_time.alias("ideal_lap_sec"),
        (F.col("best_lap_sec") - ideal_time).alias("unused_sec"),
        *sector_gaps,
    )


def team_top_laps(feed: DataFrame, n: int = 5) -> DataFrame:
    """Return each team's top `n` laps per season, ranked by lap time relative to the session's fastest lap."""
    id_columns = ["record_id", "round_number", "session_type", "driver", "lap_number"]
    scored_laps = current_laps(
        filter_championship_rounds(feed).filter(is_scored_session())
    )
    valid_laps = materialise(
        scored_laps.filter(is_valid_lap()).select(*TEAM_KEYS, *id_columns, "lap_micros")
    )
    laps_with_pace = filter_not_null(
        with_fastest_micros(valid_laps), "team"
    ).withColumns(
        {
            "lap_time_sec": seconds("lap_micros"),
            "normalized_pace": F.col("lap_micros") / F.col("fastest_micros"),
        }
    )
    top_laps = top_n_per_group(
        laps_with_pace, TEAM_KEYS, ["normalized_pace", "record_id"], n, "place"
    )
    return top_laps.select(
        *TEAM_KEYS, "place", *id_columns, "lap_time_sec", "normalized_pace"
    )


def tyre_strategies(feed: DataFrame) -> DataFrame:
    """Summarise driver counts and last recorded positions per race and compound sequence, such as ``SOFT>HARD``."""
    compound = empty_to_null(normalise_label(F.col("compound"))).alias("compound")
    lap_with_position = F.when(F.isnotnull("race_position"), F.col("lap_number")).alias(
        "placed_lap"
    )
    last_position_aggs = (
        F.max("placed_lap").alias("placed_lap"),
        F.max_by("race_position", "placed_lap").alias("race_position"),
    )
    sorted_stints = F.sort_array(F.collect_list(F.struct("stint", "compound")))
    driver_strategies = (
        filter_not_null(current_laps(filter_championship_races(feed)), "stint")
        .select(*ENTRY_KEYS, "stint", compound, lap_with_position, "race_position")
        .groupBy(*ENTRY_KEYS, "stint", "compound")
        .agg(F.count("compound").alias("laps"), *last_position_aggs)
        # Repartition by race and driver so the next two aggregations share one shuffle.
        .repartition(*ENTRY_KEYS)
        .groupBy(*ENTRY_KEYS, "stint")
        .agg(
            most_frequent("compound", F.col("laps")).alias("compound"),
            *last_position_aggs,
        )
        .fillna({"compound": UNKNOWN_COMPOUND})
        .groupBy(*ENTRY_KEYS)
        .agg(
            F.array_join(sorted_stints.compound, ">").alias("strategy"),
            *last_position_aggs,
        )
    )
    return driver_strategies.groupBy(*EVENT_KEYS, "strategy").agg(
        F.count("*").alias("drivers"),
        F.avg("race_position").alias("avg_last_position"),
        F.min("race_position").alias("best_last_position"),
    )


def pit_stops(feed: DataFrame) -> DataFrame:
    """Return the time lost per tyre change: in-lap plus out-lap, minus twice the driver's median lap time."""
    lap_time = F.col("lap_micros")
    in_lap = F.col("in_lap")

    def with_in_lap_and_median(df: DataFrame, entrant_groups: Groups) -> DataFrame:
        lagged = entrant_groups.with_previous(
            df, ["lap_number"], in_lap=F.struct("lap_number", "stint", lap_time)
        )
        return entrant_groups.with_medians(
            lagged, usual=F.when(F.col("is_accurate"), lap_time)
        )

    races = filter_championship_races(feed)
    laps = current_laps(races).select(
        *ENTRANT_KEYS, "lap_number", "team", "stint", "is_accurate", lap_time
    )
    is_tyre_change = (in_lap.lap_number == F.col("lap_number") - 1) & (
        in_lap.stint < F.col("stint")
    )
    time_loss = seconds(in_lap.lap_micros + lap_time - 2 * F.col("usual"))
    stops = apply_per_driver_session(laps, races, with_in_lap_and_median).filter(
        is_tyre_change & time_loss.isNotNull()
    )
    return stops.select(*ENTRY_KEYS, "lap_number", "team", time_loss.alias("loss_sec"))


def pit_stop_losses(feed: DataFrame) -> DataFrame:
    """Rank teams by the median time lost in their `pit_stops`."""

    def summarise_losses(df: DataFrame, team_groups: Groups) -> DataFrame:
        return team_groups.summarise(
            df,
            {"median": F.col("loss_sec")},
            stops=F.count("*"),
            best_loss_sec=F.min("loss_sec"),
        )

    stops = materialise_and_count(
        filter_not_null(pit_stops(feed), "team").select(*TEAM_KEYS, "loss_sec")
    )
    team_losses = apply_per_group(stops, TEAM_KEYS, summarise_losses).select(
        *TEAM_KEYS,
        "stops",
        F.round("median", 9).alias("median_loss_sec"),
        "best_loss_sec",
    )
    return competition_rank(team_losses, SEASON_KEYS, "median_loss_sec", "loss_rank")


def track_status_impact(feed: DataFrame) -> DataFrame:
    """Return the lap count and slowdown relative to clear laps for each race and track state."""
    laps = current_laps(filter_championship_races(feed)).filter(F.col("lap_micros") > 0)
    laps_with_state = laps.withColumn("track_state", track_state(F.col("track_status")))
    race_window = Window.partitionBy(*EVENT_KEYS)
    num_laps = F.col("rows")
    median = F.col("quantile")
    clear_median = F.max(F.when(F.col("track_state") == "clear", median)).over(
        race_window
    )
    return quantile_summary(
        laps_with_state, [*EVENT_KEYS, "track_state"], F.col("lap_micros"), 50
    ).select(
        *EVENT_KEYS,
        "track_state",
        num_laps.alias("laps"),
        (num_laps / F.sum(num_laps).over(race_window)).alias("lap_share"),
        seconds(median).alias("median_lap_sec"),
        (median / clear_median).alias("slowdown"),
    )


def position_changes(feed: DataFrame) -> DataFrame:
    """Return positions gained, positions lost and laps led for each driver and race."""
    lap_number = F.col("lap_number")
    position = F.col("race_position")
    position_gain = F.col("previous") - position
    is_leading = position == 1

    def with_position_history(df: DataFrame, entrant_groups: Groups) -> DataFrame:
        df = entrant_groups.with_previous(df, [lap_number], previous=position)
        df = entrant_groups.with_running_totals(
            df, [lap_number], led_so_far=is_leading.cast("int")
        )
        # Gaps and islands: the count of laps not led is constant within a leading streak, so it is the group key.
        df = df.withColumn("not_led", lap_number - F.col("led_so_far"))
        return entrant_groups.by("not_led").with_aggregates(
            df, lead=F.count_if(is_leading)
        )

    races = filter_championship_races(feed)
    lap_positions = filter_not_null(current_laps(races), "race_position").select(
        *ENTRANT_KEYS, lap_number, position
    )
    return (
        apply_per_driver_session(lap_positions, races, with_position_history)
        .groupBy(*ENTRANT_KEYS)
        .agg(
            F.min_by(position, lap_number).alias("first_position"),
            F.max_by(position, lap_number).alias("last_position"),
            F.sum(F.greatest(position_gain, F.lit(0))).alias("places_gained"),
            F.sum(F.greatest(-position_gain, F.lit(0))).alias("places_lost"),
            F.count_if(is_leading).alias("laps_led"),
            F.max("lead").alias("longest_lead"),
        )
        .drop("session_type")
    )
