"""Models trained on earlier seasons and evaluated on the latest season."""

from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stintwise.analytics.pace import (
    mean_pace,
    mean_pace_from_totals,
    pace_totals,
    pooled_pace,
)
from stintwise.functions.numeric import (
    round_float_noise,
    dot_product,
    label_of_smallest,
)
from stintwise.functions.racing import COMPOUNDS, DRY_COMPOUNDS, is_qualifying, is_race
from stintwise.laps.selections import race_stint_laps
from stintwise.operators.groups import Groups, apply_per_group
from stintwise.operators.joins import join_summary
from stintwise.schemas import DRIVER_KEYS, SEASON_KEYS, STINT_KEYS
from stintwise.workspace import collect_small, materialise, materialise_and_count

_TOLERANCE = 1e-5


class Forecast(NamedTuple):
    """Predictions for the latest season, and a single-row score comparing the model with a naive ``baseline``."""

    predictions: DataFrame
    score: DataFrame


def _log_scale(counter: Column | str) -> Column:
    """Scale a lap count with asinh: nearly linear over a race distance, and logarithmic far beyond it.

    Distinct counts stay distinct, but a few invalid outliers can't dominate the fit.
    """
    return F.asinh(F.try_divide(counter, F.lit(25)))


def _to_numeric_features(*features: Column) -> list[Column]:
    return [F.zeroifnull(feature.cast("double")) for feature in features]


def qualifying_form(laps: DataFrame) -> DataFrame:
    """Return each driver's qualifying pace minus the season mean, shrunk with a prior of one average lap."""
    driver_totals = materialise(pace_totals(laps.filter(is_qualifying()), DRIVER_KEYS))
    season_means = driver_totals.groupBy("season").agg(
        pooled_pace().alias("season_pace")
    )
    form = (
        (mean_pace_from_totals() - F.col("season_pace"))
        * F.col("laps")
        / (F.col("laps") + 1)
    )
    return join_summary(driver_totals, season_means, SEASON_KEYS).select(
        *DRIVER_KEYS, form.alias("form")
    )


def _lap_features() -> list[Column]:
    """Build features using only information available before a race lap starts."""
    tyre_age = _log_scale("lap_in_stint")
    compound = F.col("compound")
    return _to_numeric_features(
        F.col("form"),
        _log_scale("lap_number"),
        _log_scale("stint"),
        tyre_age,
        *map(F.isnull, ("form", "lap_number", "lap_in_stint")),
        *(compound == name for name in COMPOUNDS),
        *(F.when(compound == name, tyre_age) for name in DRY_COMPOUNDS),
    )


def _fit_pace_model(train_df: DataFrame) -> Column:
    """Fit a ridge regression of pace on `_lap_features` in one pass, and return the prediction as a Column."""
    features = _lap_features()
    examples = train_df.select(
        array_to_vector(F.array(*features)).alias("features"), "normalized_pace"
    )
    model = LinearRegression(
        labelCol="normalized_pace", regParam=1e-5, solver="normal"
    ).fit(examples)
    weights = model.coefficients.toArray().tolist()
    return sum(
        (feature * weight for feature, weight in zip(features, weights, strict=True)),
        F.lit(model.intercept),
    )


def _evaluate_pace_forecast(
    test_df: DataFrame, prediction: Column, training_mean: float | None
) -> Forecast:
    pace = F.col("normalized_pace")
    predictions = test_df.select(
        "row_id", "race_name", "driver", pace, prediction.alias("predicted_pace")
    )
    score = predictions.agg(
        F.sqrt(F.avg((F.col("predicted_pace") - pace) ** 2)).alias("model"),
        F.sqrt(F.avg((F.lit(training_mean) - pace) ** 2)).alias("baseline"),
    )
    return Forecast(predictions, score)


def race_pace_forecast(laps: DataFrame) -> Forecast:
    """Predict the pace of each race lap in the latest season from qualifying form, tyres and race distance.

    The score is the root mean squared error (RMSE). Predictions are empty with fewer than two seasons.
    """
    race_laps = laps.filter(is_race())
    season_stats = sorted(
        collect_small(
            pace_totals(race_laps, SEASON_KEYS).select(
                "season", "laps", mean_pace_from_totals().alias("pace")
            )
        )
    )
    if len(season_stats) < 2:
        return _evaluate_pace_forecast(
            race_laps.limit(0), F.lit(None).cast("double"), None
        )

    *train_stats, test_stats = season_stats
    training_mean = sum(row.laps * row.pace for row in train_stats) / sum(
        row.laps for row in train_stats
    )
    laps_with_form = join_summary(race_laps, qualifying_form(laps), DRIVER_KEYS)
    is_test = F.col("season") == test_stats.season
    return _evaluate_pace_forecast(
        laps_with_form.filter(is_test),
        _fit_pace_model(laps_with_form.filter(~is_test)),
        training_mean,
    )


def stint_summaries(laps: DataFrame) -> DataFrame:
    """Return each race stint's recorded compound and a ``features`` array built without compound data."""

    def with_race_aggregates(df: DataFrame, race_groups: Groups) -> DataFrame:
        race_means = {f"usual_{name}": F.avg(name) for name in ("pace", "best_pace")}
        return race_groups.with_aggregates(df, last_stint=F.max("stint"), **race_means)

    pace = F.col("normalized_pace")
    lap_number = F.col("lap_number").cast("long")
    negated_counts = {
        name: -F.sum(F.when(F.col("compound") == name, 1)) for name in sorted(COMPOUNDS)
    }
    stints = (
        race_stint_laps(laps)
        .groupBy(*STINT_KEYS)
        .agg(
            F.count("*").alias("stint_laps"),
            label_of_smallest(negated_counts).alias("recorded_compound"),
            F.min(lap_number).alias("first_lap"),
            (F.max(lap_number) - F.min(lap_number)).alias("span"),
            mean_pace().alias("pace"),
            F.min(pace).alias("best_pace"),
            # Shrink the slope towards zero, since a fit on two or three laps is mostly noise.
            round_float_noise(
                F.regr_sxy(pace, lap_number) / (F.regr_sxx(pace, lap_number) + 5)
            ).alias("wear"),
        )
    )
    features = _to_numeric_features(
        *map(_log_scale, ("stint_laps", "first_lap", "span")),
        F.col("wear"),
        F.col("stint") == 1,
        F.col("stint") == F.col("last_stint"),
        *map(_log_scale, ("stint", "last_stint")),
        *(
            round_float_noise(F.col(name) - F.col(f"usual_{name}"))
            for name in ("pace", "best_pace")
        ),
    )
    stint_features = apply_per_group(
        materialise_and_count(stints), [*DRIVER_KEYS, "race_name"], with_race_aggregates
    ).withColumn("features", F.array(*features))
    return stint_features.select(
        *STINT_KEYS, "stint_laps", "span", "wear", "recorded_compound", "features"
    )


def _fit_compound_classifier(
    train_df: DataFrame, labels: list[str], max_iterations: int
) -> Column:
    """Fit a multinomial logistic regression of compound on ``features``, and return the prediction as a Column.

    Avoids ``model.transform``: with two classes it serialises the SparkSession into tasks, which can fail.
    """
    if len(labels) == 1:
        return F.lit(labels[0])
    label_index = F.array_position(F.lit(labels), F.col("recorded_compound")) - 1
    examples = train_df.select(
        array_to_vector(F.col("features")).alias("features"), label_index.alias("label")
    )
    estimator = LogisticRegression(
        family="multinomial", regParam=1e-3, tol=_TOLERANCE, maxIter=max_iterations
    )
    model = estimator.fit(examples)
    if model.summary.totalIterations >= max_iterations:
        raise RuntimeError(
            f"The compound classifier did not converge in {max_iterations} iterations"
        )
    class_params = zip(
        labels,
        model.coefficientMatrix.toArray().tolist(),
        model.interceptVector.toArray(),
        strict=True,
    )
    margins = (
        F.struct(
            (dot_product("features", weights) + intercept).alias("margin"),
            F.lit(name).alias("label"),
        )
        for name, weights, intercept in class_params
    )
    return F.greatest(*margins)["label"]


def infer_stint_compounds(laps: DataFrame, max_iterations: int = 2_000) -> Forecast:
    """Predict the compound of each stint in the latest season from its length, timing and lap times.

    The score is the accuracy on labelled stints. Predictions are empty if earlier seasons have no labels.
    Raises `RuntimeError` if training does not converge within `max_iterations`.
    """
    stints = materialise(stint_summaries(laps))
    recorded_compound = F.col("recorded_compound")
    (latest_season,) = stints.agg(F.max("season")).first()
    train_df = stints.filter(
        (F.col("season") < latest_season) & recorded_compound.isNotNull()
    )
    class_counts = dict(
        sorted(collect_small(train_df.groupBy(recorded_compound).count()))
    )
    if class_counts:
        test_df = stints.filter(F.col("season") == latest_season)
        prediction = _fit_compound_classifier(
            train_df, list(class_counts), max_iterations
        )
    else:
        test_df = stints.limit(0)
        prediction = F.lit(None).cast("string")
    predictions = test_df.select(
        *STINT_KEYS,
        "stint_laps",
        recorded_compound,
        prediction.alias("predicted_compound"),
    )
    majority_class = max(class_counts, key=class_counts.get, default=None)
    score = predictions.agg(
        F.avg((recorded_compound == F.col("predicted_compound")).cast("int")).alias(
            "model"
        ),
        F.avg((recorded_compound == majority_class).cast("int")).alias("baseline"),
    )
    return Forecast(predictions, score)
