"""The dashboard's star schema: lap facts that reference driver, team and event dimensions by surrogate key.

Seasons are loaded one at a time. Dimensions are append-only and written before the facts, so existing
keys never change and an interrupted load leaves no orphaned fact rows.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stintwise.laps.selections import filter_not_null, replace_nan_with_null
from stintwise.operators.groups import Groups, apply_per_group
from stintwise.operators.joins import join_summary
from stintwise.schemas import BIGINT, DATE, INT, LAP_FACTS, SEASON_KEYS, STRING, schema
from stintwise.session import run_concurrently
from stintwise.sources.stored_table import StoredTable
from stintwise.workspace import collect_small, literal_table, materialise_and_count

UNKNOWN_KEY = 0

_EVENT_SCHEMA = schema(
    season=INT,
    race_name=STRING,
    round_number=INT,
    event_date=DATE,
    event_location=STRING,
    country=STRING,
)
_MEASURES = [
    field
    for field in LAP_FACTS
    if field.name not in ("row_id", "season", "race_name", "driver", "team")
]


class Dimension:
    """A dimension table with surrogate keys assigned from 1 in load order, plus an unknown member with null attributes."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        natural_key: Sequence[str],
        attributes: StructType,
    ):
        self.key = f"{name}_key"
        self.identity = list(natural_key)
        self.attributes = attributes.names
        self._numbering = schema(**{self.key: BIGINT}, loaded_with=INT)
        table_schema = schema(*self._numbering, *attributes)
        self.table = StoredTable(
            spark, f"{folder}/{name}s", table_schema, partition_by=["loaded_with"]
        )

    def extend(self, members: DataFrame, season: int) -> None:
        """Append a season's new members with the next surrogate keys. `members` must already be deduplicated."""

        def add_row_numbers(df: DataFrame, groups: Groups) -> DataFrame:
            return groups.with_row_number(df, self.identity, self.key)

        existing = self.table.read()
        version = self.table.version + 1
        unmatched = filter_not_null(members, *self.identity).join(
            existing, self.identity, "anti"
        )
        new_members = materialise_and_count(
            unmatched.withColumn("loaded_with", F.lit(season))
        )
        if version and not new_members.rows:
            return
        (max_key,) = (
            existing.agg(F.max(self.key)).first() if version else (UNKNOWN_KEY,)
        )
        keyed = apply_per_group(
            new_members, ["loaded_with"], add_row_numbers
        ).withColumn(self.key, F.col(self.key) + max_key)
        unknown_member = literal_table(
            members.sparkSession,
            [] if version else [(UNKNOWN_KEY, season)],
            self._numbering,
        )
        self.table.merge(
            version, keyed.unionByName(unknown_member, allowMissingColumns=True)
        )

    def with_key(self, laps: DataFrame) -> DataFrame:
        """Add this dimension's surrogate key to each lap, using `UNKNOWN_KEY` for unmatched laps."""
        members = (
            self.table.read()
            .filter(F.col(self.key) != UNKNOWN_KEY)
            .select(self.key, *self.identity)
        )
        return join_summary(laps, members, self.identity).fillna(UNKNOWN_KEY, self.key)

    def check(self, facts: DataFrame) -> None:
        """Raise ValueError unless every foreign key to this dimension matches exactly one row."""
        unique_keys = (
            self.table.read().groupBy(self.key).count().filter(F.col("count") == 1)
        )
        if (
            invalid_row := facts.select(self.key)
            .distinct()
            .join(unique_keys, self.key, "anti")
            .first()
        ):
            raise ValueError(
                f"The {self.key} {invalid_row[0]} doesn't have exactly one member"
            )


class StarSchema:
    """The fact table and its three dimensions, stored under one folder."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, folder = spark, f"{folder}/star"
        self.dimensions = (
            Dimension(
                spark,
                folder,
                "driver",
                ["driver"],
                schema(driver=STRING, driver_first_season=INT),
            ),
            Dimension(
                spark,
                folder,
                "team",
                ["team"],
                schema(team=STRING, team_first_season=INT),
            ),
            Dimension(spark, folder, "event", ["season", "race_name"], _EVENT_SCHEMA),
        )
        self._keys = {dimension.key: BIGINT for dimension in self.dimensions}
        fact_schema = schema(
            *schema(row_id=BIGINT, season=INT, **self._keys), *_MEASURES
        )
        self.facts = StoredTable(
            spark, f"{folder}/laps", fact_schema, partition_by=SEASON_KEYS
        )

    def load_season(self, facts: DataFrame, schedule: DataFrame, season: int) -> None:
        """Load one season's laps, overwriting its fact partition. Load new seasons in ascending order."""
        laps = replace_nan_with_null(facts.filter(F.col("season") == season))
        events = laps.select("season", "race_name").distinct()
        members = (
            laps.select(
                "driver", F.col("season").alias("driver_first_season")
            ).distinct(),
            laps.select("team", F.col("season").alias("team_first_season")).distinct(),
            events.join(
                schedule.withColumnRenamed("event_name", "race_name"),
                events.columns,
                "left",
            ),
        )
        run_concurrently(
            self.spark,
            *(
                partial(dim.extend, df, season)
                for dim, df in zip(self.dimensions, members)
            ),
        )
        for dimension in self.dimensions:
            laps = dimension.with_key(laps)
        self.facts.replace(self.facts.version + 1, laps, {(season,)})

    def load(self, facts: DataFrame, schedule: DataFrame) -> None:
        """Load every season of a lap fact table in ascending order, then validate referential integrity."""
        for (season,) in sorted(collect_small(facts.select("season").distinct())):
            self.load_season(facts, schedule, season)
        self.check()

    def check(self) -> None:
        """Raise unless every foreign key in the stored fact table matches exactly one dimension row."""
        run_concurrently(
            self.spark,
            *(
                partial(dimension.check, self.facts.read())
                for dimension in self.dimensions
            ),
        )

    def read(self) -> DataFrame:
        """Return the stored facts joined to their dimension attributes. Laps with an unknown event keep their season."""
        laps = self.facts.read()
        for dimension in self.dimensions:
            laps = join_summary(
                laps,
                dimension.table.read().drop("loaded_with", "season"),
                [dimension.key],
            )
        attributes = (
            name for dimension in self.dimensions for name in dimension.attributes
        )
        return laps.select(
            "row_id", *self._keys, *attributes, *(field.name for field in _MEASURES)
        )
