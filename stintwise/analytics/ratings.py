"""Separate driver performance from car performance using teammates and team changes across all seasons."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stintwise.analytics.pace import mean_pace_from_totals, pace_totals
from stintwise.analytics.teams import TEAM_SESSION_KEYS, session_best_times
from stintwise.functions.numeric import stable_mean
from stintwise.operators.components import connected_components
from stintwise.operators.joins import join_summary
from stintwise.operators.pairwise import LinkLoss, fit_pairwise
from stintwise.schemas import DRIVER_KEYS, SEASON_KEYS, TEAM_KEYS
from stintwise.workspace import materialise


def driver_car_effects(laps: DataFrame, tolerance: float = 5e-7) -> DataFrame:
    """Decompose each driver's season-relative pace in each car into a driver effect and a car effect.

    A driver has one effect for all seasons; a car is a team in one season. Effects are fitted by ridge
    regression, which shrinks those with little data towards zero. Negative means faster.
    """
    totals = pace_totals(laps, [*DRIVER_KEYS, "team"])
    pace_df = materialise(
        totals.select(
            *DRIVER_KEYS, "team", "laps", mean_pace_from_totals().alias("pace")
        )
    )
    season_means = pace_df.groupBy("season").agg(
        stable_mean(F.col("pace")).alias("level")
    )
    pace_df = join_summary(pace_df, season_means, SEASON_KEYS).withColumns(
        {
            "relative_pace": F.col("pace") - F.col("level"),
            "a": F.concat(F.lit("driver "), "driver"),
            "b": F.concat_ws(" ", *TEAM_KEYS),
        }
    )
    # The solver fits differences, so a car node's value is the negative of its effect.
    residual = F.col("gap") - F.col("relative_pace")
    squared_loss = LinkLoss(
        loss=residual * residual / 2, slope=residual, stiffness=F.lit(1.0)
    )
    effects = fit_pairwise(
        pace_df.select("a", "b", "relative_pace"), squared_loss, tolerance
    )
    car_effects = effects.select(
        F.col("node").alias("b"), (0.0 - F.col("value")).alias("car_effect")
    )
    return (
        join_summary(pace_df, car_effects, ["b"], "inner")
        .join(effects.toDF("a", "driver_effect"), "a")
        .select(
            *DRIVER_KEYS, "team", "laps", "relative_pace", "driver_effect", "car_effect"
        )
    )


def teammate_networks(laps: DataFrame) -> DataFrame:
    """Find the connected components of the teammate graph, each labelled with its smallest driver ID.

    Drivers are linked to one representative per team and season, so the edge count is linear in team size.
    """
    team_drivers = materialise(laps.select(*TEAM_KEYS, "driver").distinct())
    representatives = team_drivers.groupBy(*TEAM_KEYS).agg(
        F.min("driver").alias("first_driver")
    )
    edges = materialise(
        join_summary(team_drivers, representatives, TEAM_KEYS).select(
            "driver", "first_driver"
        )
    )
    # Attribute each car to its representative driver so that it is counted once per component.
    drivers = (
        edges.groupBy("driver")
        .agg(F.count_if(F.col("driver") == F.col("first_driver")).alias("cars"))
        .join(connected_components(edges).toDF("driver", "component"), "driver", "left")
        .select("driver", F.coalesce("component", "driver").alias("network"), "cars")
    )
    sizes = drivers.groupBy("network").agg(
        F.count("*").alias("network_drivers"), F.sum("cars").alias("network_cars")
    )
    return join_summary(drivers.drop("cars"), sizes, ["network"])


def teammate_head_to_heads(laps: DataFrame) -> DataFrame:
    """Return the ``winner`` and ``loser`` per session for teams with exactly two drivers, excluding ties."""
    driver_time = F.struct("mark", "driver")
    team_sessions = (
        session_best_times(laps)
        .groupBy(*TEAM_SESSION_KEYS)
        .agg(
            F.count("*").alias("drivers"),
            F.min(driver_time).alias("best"),
            F.max(driver_time).alias("worst"),
        )
    )
    decided = team_sessions.filter(
        (F.col("drivers") == 2) & (F.col("best.mark") < F.col("worst.mark"))
    )
    return decided.select(
        F.col("best.driver").alias("winner"), F.col("worst.driver").alias("loser")
    )


def _softplus(value: Column) -> Column:
    """Compute ``ln(1 + exp(value))`` in a numerically stable form that avoids overflow."""
    return F.greatest(value, F.lit(0.0)) + F.log1p(F.exp(-F.abs(value)))


def bradley_terry_ratings(laps: DataFrame, tolerance: float = 5e-4) -> DataFrame:
    """Fit Bradley-Terry ratings to `teammate_head_to_heads` with a standard normal prior. Higher is better."""
    driver_a = F.least("winner", "loser")
    pairs = materialise(
        teammate_head_to_heads(laps)
        .groupBy(driver_a.alias("a"), F.greatest("winner", "loser").alias("b"))
        .agg(
            F.count("*").alias("duels"),
            F.count_if(F.col("winner") == driver_a).alias("wins"),
        )
    )
    gap = F.col("gap")
    duels = F.col("duels")
    wins = F.col("wins")
    logistic_loss = LinkLoss(
        loss=duels * _softplus(gap) - wins * gap,
        slope=duels / (1 + F.exp(-gap)) - wins,
        stiffness=duels / 4,
    )
    ratings = fit_pairwise(pairs, logistic_loss, tolerance).toDF("driver", "rating")
    # The exact solution sums to zero. Centring shifts the fitted ratings by less than the tolerance.
    (mean_rating,) = ratings.agg(F.zeroifnull(F.avg("rating"))).first()
    records = pairs.select(F.col("a").alias("driver"), duels, wins).union(
        pairs.select("b", duels, duels - wins)
    )
    return (
        records.groupBy("driver")
        .agg(F.sum(duels).alias("duels"), F.sum(wins).alias("wins"))
        .join(ratings.withColumn("rating", F.col("rating") - mean_rating), "driver")
    )
