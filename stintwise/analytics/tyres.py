"""Tyre degradation within race stints, and pace by compound."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stintwise.analytics.pace import lap_count, mean_pace, aggregate_by_driver
from stintwise.functions.numeric import (
    round_float_noise,
    label_of_smallest,
    round_half_even,
    has_multiple_values,
)
from stintwise.functions.racing import DRY_COMPOUNDS
from stintwise.laps.selections import (
    dry_laps,
    filter_not_null,
    race_laps,
    race_stint_laps,
)
from stintwise.operators.groups import (
    Groups,
    competition_rank,
    apply_per_group,
    quantile_summary,
)
from stintwise.schemas import DRIVER_KEYS, SEASON_KEYS, STINT_KEYS
from stintwise.workspace import materialise_and_count

MIN_STINT_LAPS = 3

# Scales a median absolute deviation to the standard deviation of a normal distribution.
_MAD_TO_SIGMA = 0.6745
_MAX_SQUARED_CORRELATION = 0.999999


def stint_slopes(laps: DataFrame, min_laps: int = MIN_STINT_LAPS) -> DataFrame:
    """Fit each race stint's degradation slope, in seconds per lap, by least squares.

    Stints that are too short or have a constant ``lap_in_stint`` are dropped. Negative slopes are kept
    because a car gets lighter as it burns fuel.
    """
    stints = (
        race_stint_laps(laps)
        .groupBy(*STINT_KEYS)
        .agg(
            F.regr_slope("lap_time_sec", "lap_in_stint").alias(
                "degradation_slope_sec_per_lap"
            ),
            F.count("*").alias("stint_laps"),
            has_multiple_values("lap_in_stint").alias("advances"),
        )
    )
    return stints.filter(F.col("advances") & (F.col("stint_laps") >= min_laps)).drop(
        "advances"
    )


def mean_degradation() -> Column:
    """Return an aggregate expression for the unweighted mean of `stint_slopes`."""
    return round_float_noise(F.avg("degradation_slope_sec_per_lap"))


def driver_degradation(laps: DataFrame) -> DataFrame:
    """Compute the mean, median and count of each driver's `stint_slopes`."""

    def summarise_slopes(slopes: DataFrame, drivers: Groups) -> DataFrame:
        return drivers.summarise(
            slopes,
            {"median": F.col("degradation_slope_sec_per_lap")},
            avg_degradation_slope_sec_per_lap=mean_degradation(),
            stints_used_for_degradation=F.count("*"),
        )

    return apply_per_group(
        materialise_and_count(stint_slopes(laps).drop("race_name")),
        DRIVER_KEYS,
        summarise_slopes,
    ).select(
        *DRIVER_KEYS,
        "avg_degradation_slope_sec_per_lap",
        round_float_noise(F.col("median")).alias(
            "median_degradation_slope_sec_per_lap"
        ),
        "stints_used_for_degradation",
    )


def tyre_degradation(laps: DataFrame) -> DataFrame:
    """Rank drivers within each season by mean degradation slope, lowest first."""
    return competition_rank(
        driver_degradation(laps),
        SEASON_KEYS,
        "avg_degradation_slope_sec_per_lap",
        "tire_management_rank",
    )


def compound_pace(laps: DataFrame) -> DataFrame:
    """Compute mean pace and lap count per driver and dry compound."""
    return (
        dry_laps(laps)
        .groupBy(*DRIVER_KEYS, "compound")
        .agg(
            mean_pace().alias("avg_compound_normalized_pace"),
            F.count("*").alias("compound_laps"),
        )
    )


def compound_measures() -> list[Column]:
    """Return aggregate expressions for `compound_pace` pivoted on every dry compound, null if it wasn't used."""
    conditions = {
        compound.lower(): F.col("compound") == compound
        for compound in sorted(DRY_COMPOUNDS)
    }
    return [
        *(
            mean_pace(condition).alias(f"avg_norm_pace_{name}")
            for name, condition in conditions.items()
        ),
        *(
            lap_count(condition).alias(f"{name}_laps")
            for name, condition in conditions.items()
        ),
    ]


def best_dry_compound() -> Column:
    """Return the compound with the lowest mean pace in `compound_measures`. Ties go to the softer compound."""
    return label_of_smallest(
        {
            compound: F.col(f"avg_norm_pace_{compound.lower()}")
            for compound in DRY_COMPOUNDS
        }
    )


def compound_pivot(laps: DataFrame) -> DataFrame:
    """Compute `compound_measures` for each driver with at least one dry lap."""
    return aggregate_by_driver(dry_laps(laps), *compound_measures())


def compound_profile(laps: DataFrame) -> DataFrame:
    """Return each driver's pace and lap count per dry compound, plus their fastest compound."""
    return compound_pivot(laps).withColumn("best_dry_compound", best_dry_compound())


def degradation_curves(laps: DataFrame, min_laps: int = MIN_STINT_LAPS) -> DataFrame:
    """Summarise time loss relative to a stint's first lap, per dry compound, track type and lap of the stint."""
    curve_keys = ["season", "compound", "track_type", "lap_in_stint"]
    lap_time = F.col("lap_time_sec")

    def compute_time_loss(df: DataFrame, stints: Groups) -> DataFrame:
        first_lap_time = F.min(F.when(F.col("lap_in_stint") == 1, lap_time))
        with_baseline = stints.with_aggregates(
            df, baseline=first_lap_time, stint_laps=F.count("*")
        )
        return with_baseline.filter(F.col("stint_laps") >= min_laps).select(
            *curve_keys, (lap_time - F.col("baseline")).alias("loss")
        )

    stint_laps = race_stint_laps(laps).select(
        *STINT_KEYS, "compound", "track_type", "lap_in_stint", lap_time
    )
    # Round off floating-point noise so that equal losses are pre-aggregated before the shuffle.
    summary = quantile_summary(
        dry_laps(apply_per_group(stint_laps, STINT_KEYS, compute_time_loss)),
        curve_keys,
        round_float_noise(F.col("loss")),
        50,
    )
    return summary.select(
        *curve_keys,
        F.col("rows").alias("laps"),
        F.col("mean").alias("avg_loss_sec"),
        F.col("quantile").alias("median_loss_sec"),
    )


def fuel_corrected_degradation(laps: DataFrame) -> DataFrame:
    """Estimate each race's per-lap tyre degradation separately from the per-lap effect of fuel burn.

    This is a least-squares fit with driver fixed effects. Computing co-moments within each driver eliminates
    those effects, leaving two normal equations per race. Both coefficients are null when the predictors are
    collinear, for example when nobody changes tyres.
    """
    variables = {"w": "lap_in_stint", "f": "lap_number", "t": "lap_time_sec"}
    pairs = ("ww", "ff", "wf", "wt", "ft")

    def co_moment(a: str, b: str) -> Column:
        return F.when(
            has_multiple_values(a) & has_multiple_values(b),
            F.covar_pop(a, b) * F.count("*"),
        ).otherwise(0.0)

    by_driver = (
        filter_not_null(race_laps(laps), "lap_number", "lap_in_stint")
        .groupBy("season", "race_name", "driver")
        .agg(
            F.count("*").alias("laps"),
            *(co_moment(variables[a], variables[b]).alias(a + b) for a, b in pairs),
        )
    )
    ww, ff, wf, wt, ft = map(F.sum, pairs)
    is_identifiable = F.try_divide(wf * wf, ww * ff) <= _MAX_SQUARED_CORRELATION
    determinant = F.when(is_identifiable, ww * ff - wf * wf)
    return by_driver.groupBy("season", "race_name").agg(
        F.sum("laps").alias("laps"),
        F.count("*").alias("drivers"),
        F.try_divide(wt * ff - ft * wf, determinant).alias("wear_sec_per_lap"),
        F.try_divide(ft * ww - wt * wf, determinant).alias("fuel_sec_per_lap"),
    )


def _regression_terms(segment: str, x: Column) -> dict[str, Column]:
    """Return one stint position's contribution to the sums needed for a least-squares fit."""
    n = F.col("laps")
    y = F.col("laps") * (F.col("time") - F.col("best_time"))
    terms = {
        "places": F.lit(1),
        "n": n,
        "x": n * x,
        "xx": n * x * x,
        "y": y,
        "xy": x * y,
    }
    return {f"{segment}_{name}": term for name, term in terms.items()}


def _fit_line(segment: str) -> tuple[Column, Column]:
    """Return the slope and uncentred explained sum of squares from a segment's summed `_regression_terms`."""
    n, x, xx, y, xy = (
        F.col(f"{segment}_{name}") for name in ("n", "x", "xx", "y", "xy")
    )
    co_moment = xy - x * y / n
    slope = F.try_divide(co_moment, xx - x * x / n)
    return slope, y * y / n + slope * co_moment


def tyre_cliffs(laps: DataFrame, min_segment_size: int = 3) -> DataFrame:
    """Fit a two-segment piecewise regression to each long stint and return the best breakpoint and both slopes.

    Running sums from both ends of the stint give the fits for every candidate breakpoint at once.
    """
    lap_in_stint = F.col("lap_in_stint")

    def with_segment_sums(df: DataFrame, stints: Groups) -> DataFrame:
        stint_aggs = {
            "places": F.count("*"),
            "first": F.min(lap_in_stint),
            "last": F.max(lap_in_stint),
            "best_time": F.min("time"),
        }
        df = stints.with_aggregates(df, **stint_aggs).filter(
            F.col("places") >= 2 * min_segment_size
        )
        # Measure x from each segment's own end of the stint to preserve precision in short segments of long stints.
        before_terms = _regression_terms(
            "before", lap_in_stint.cast("double") - F.col("first")
        )
        after_terms = _regression_terms(
            "after", lap_in_stint.cast("double") - F.col("last")
        )
        df = stints.with_running_totals(df, [lap_in_stint], **before_terms)
        df = stints.with_running_totals(df, [lap_in_stint.desc()], **after_terms)
        return df.withColumns(
            {name: F.col(name) - term for name, term in before_terms.items()}
        )

    stint_laps = race_stint_laps(laps)
    lap_stats = stint_laps.groupBy(*STINT_KEYS, lap_in_stint).agg(
        F.count("*").alias("laps"), F.avg("lap_time_sec").alias("time")
    )
    (slope_before, explained_ss_before), (slope_after, explained_ss_after) = _fit_line(
        "before"
    ), _fit_line("after")
    split = F.struct(
        (F.col("before_n") + F.col("after_n")).alias("stint_laps"),
        lap_in_stint.alias("split_lap_in_stint"),
        slope_before.alias("slope_before"),
        slope_after.alias("slope_after"),
    )
    split_cost = round_half_even(-(explained_ss_before + explained_ss_after), 10)
    return (
        apply_per_group(lap_stats, STINT_KEYS, with_segment_sums, sized_by=stint_laps)
        .filter(
            (F.col("before_places") >= min_segment_size)
            & (F.col("after_places") >= min_segment_size)
        )
        .groupBy(*STINT_KEYS)
        .agg(
            F.min_by(split, F.struct(split_cost.alias("misfit"), lap_in_stint)).alias(
                "best"
            )
        )
        .select(*STINT_KEYS, "best.*")
    )


def anomalous_laps(
    laps: DataFrame, min_laps: int = 5, threshold: float = 3.5
) -> DataFrame:
    """Detect outlier laps by modified z-score, using each stint's median and median absolute deviation (MAD)."""
    deviation = F.col("lap_time_sec") - F.col("stint_median_sec")

    def with_median_and_mad(df: DataFrame, stints: Groups) -> DataFrame:
        with_counts = stints.with_aggregates(df, stint_laps=F.count("*"))
        eligible_laps = with_counts.filter(F.col("stint_laps") >= min_laps).drop(
            "stint_laps"
        )
        with_median = stints.with_medians(
            eligible_laps, stint_median_sec=F.col("lap_time_sec")
        )
        return stints.with_medians(with_median, stint_mad_sec=F.abs(deviation))

    return (
        apply_per_group(
            race_stint_laps(laps).select("row_id", *STINT_KEYS, "lap_time_sec"),
            STINT_KEYS,
            with_median_and_mad,
        )
        .withColumn(
            "score", F.try_divide(_MAD_TO_SIGMA * deviation, F.col("stint_mad_sec"))
        )
        .filter(F.abs("score") > threshold)
    )
