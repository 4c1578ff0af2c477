"""A clustering model fitted on one season and persisted, so labels stay consistent in later seasons."""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType

from stintwise.analytics.profiles import FEATURES, Z_SCORE_BY_FEATURE, Z_SCORE_COLUMNS
from stintwise.analytics.segments import cluster_profiles, fit_kmeans_by_season
from stintwise.operators.points import Points, nearest_centre, squared_distance
from stintwise.operators.scaling import (
    STATISTICS,
    fill_nulls_with_median,
    impute_and_standardise,
    add_z_scores,
)
from stintwise.schemas import DOUBLE, DRIVER_KEYS, INT, SEASON_KEYS, STRING, schema
from stintwise.workspace import (
    collect_small,
    literal_table,
    materialise,
    materialise_and_count,
    write_table,
)

_MODEL_SCHEMA = schema(
    season=INT,
    statistics=MapType(STRING, DOUBLE),
    labels=ArrayType(STRING),
    means=ArrayType(ArrayType(DOUBLE)),
)
_STATISTIC_NAMES = [
    f"{feature}_{statistic}" for feature in FEATURES for statistic in STATISTICS
]


@dataclass(frozen=True)
class ClusterModel:
    """The training season's imputation and scaling statistics, and its centroids ordered from best to worst."""

    season: int | None
    statistics: dict[str, float | None]
    labels: list[str]
    means: list[list[float]]

    @classmethod
    def fit(cls, drivers: DataFrame, season: int | None = None) -> "ClusterModel":
        """Fit the model on one season of `driver_features` (the earliest by default), ignoring all other seasons."""
        if season is None:
            (season,) = drivers.agg(F.min("season")).first()
        scaled = materialise(
            impute_and_standardise(
                materialise_and_count(drivers.filter(F.col("season") == season)),
                SEASON_KEYS,
                Z_SCORE_BY_FEATURE,
            )
        )
        points = Points(scaled, SEASON_KEYS, "driver", Z_SCORE_COLUMNS)
        clusters = sorted(
            collect_small(cluster_profiles(points, fit_kmeans_by_season(points)))
        )
        statistics = scaled.select(*_STATISTIC_NAMES).first()
        return cls(
            season,
            statistics.asDict() if statistics else dict.fromkeys(_STATISTIC_NAMES),
            [cluster.cluster_label for cluster in clusters],
            [[cluster[column] for column in Z_SCORE_COLUMNS] for cluster in clusters],
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Write the model to `model_dir`, overwriting any existing model."""
        write_table(
            literal_table(spark, [asdict(self).values()], _MODEL_SCHEMA),
            f"{model_dir}/cluster_model.parquet",
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "ClusterModel":
        """Load a model written by `save`."""
        return cls(
            **spark.read.schema(_MODEL_SCHEMA)
            .parquet(f"{model_dir}/cluster_model.parquet")
            .first()
            .asDict()
        )

    def label(self, drivers: DataFrame) -> DataFrame:
        """Return the nearest cluster's label and centroid distance for `driver_features` rows from any season."""
        statistics = {
            name: F.lit(value).cast(DOUBLE) for name, value in self.statistics.items()
        }
        scaled = add_z_scores(
            fill_nulls_with_median(drivers.withColumns(statistics), FEATURES),
            Z_SCORE_BY_FEATURE,
        )
        labels, centroids = (
            F.lit(getattr(self, name)).cast(_MODEL_SCHEMA[name].dataType)
            for name in ("labels", "means")
        )
        return scaled.withColumn(
            "nearest", nearest_centre(Z_SCORE_COLUMNS, centroids)
        ).select(
            *DRIVER_KEYS,
            (F.col("season") == self.season).alias("is_training"),
            *Z_SCORE_COLUMNS,
            F.get(labels, "nearest").alias("cluster_label"),
            F.sqrt(
                squared_distance(Z_SCORE_COLUMNS, F.get(centroids, "nearest"))
            ).alias("distance"),
        )
