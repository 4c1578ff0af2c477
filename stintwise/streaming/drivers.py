"""Live driver tables: season pace, tyre degradation and on-track runs.

Records are deduplicated by ID, so a correction counts as an additional lap. Times are summed as integer
microseconds, so the sums are exact and independent of micro-batch boundaries.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stintwise.functions.racing import is_valid_lap, is_scored_session
from stintwise.functions.text import MICROS_PER_SECOND, seconds
from stintwise.laps.feed import (
    filter_championship_races,
    filter_championship_rounds,
    parse_records,
)
from stintwise.laps.selections import filter_not_null
from stintwise.operators.groups import split_by_size
from stintwise.operators.joins import join_summary
from stintwise.schemas import (
    BIGINT,
    DOUBLE,
    DRIVER_KEYS,
    ENTRANT_KEYS,
    EVENT_KEYS,
    FEED_SESSION_KEYS,
    HUGEINT,
    INT,
    SEASON_KEYS,
    STRING,
    TIMESTAMP,
    schema,
)
from stintwise.sources.merges import merge_aggregates
from stintwise.streaming.live import (
    RECORD_COLUMNS,
    SESSION_COLUMNS,
    LiveTable,
    deduplicate_records,
)
from stintwise.workspace import materialise

RUN_GAP_SECONDS = 300


def _to_hugeint(name: str) -> Column:
    return F.col(name).cast(HUGEINT)


class DriverPace(LiveTable):
    """Each driver's season pace and consistency.

    Each batch updates running sums per driver. A new fastest lap lowers the session baseline, which changes the
    normalised pace of every earlier lap in that session. Since sum(time / baseline) = sum(time) / baseline, the
    adjustment can be computed from each driver's total for that session alone.
    """

    _TOTALS = schema(*SESSION_COLUMNS, driver=STRING, total=HUGEINT)
    _BASELINES = schema(*SESSION_COLUMNS, baseline=BIGINT, previous=BIGINT)
    _PACE = schema(
        season=INT,
        driver=STRING,
        total_laps=BIGINT,
        pace=DOUBLE,
        total=HUGEINT,
        squares=HUGEINT,
    )

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.baselines = self._table(
            "baselines", self._BASELINES, FEED_SESSION_KEYS, SEASON_KEYS
        )
        self.totals = self._table(
            "session_totals", self._TOTALS, partition_by=FEED_SESSION_KEYS
        )
        self.pace = self._table("pace", self._PACE, DRIVER_KEYS, SEASON_KEYS)

    def prepare(self, feed: DataFrame) -> DataFrame:
        scored_laps = parse_records(
            filter_championship_rounds(feed).filter(is_scored_session())
        )
        return deduplicate_records(
            scored_laps.filter(is_valid_lap()).select(
                "record_id", *ENTRANT_KEYS, "lap_micros"
            )
        )

    def update(self, batch: DataFrame, batch_id: int) -> None:
        lap_time = _to_hugeint("lap_micros")
        total = F.col("total").cast(DOUBLE)
        summary = materialise(
            batch.groupBy(*ENTRANT_KEYS).agg(
                F.count("*").alias("total_laps"),
                F.sum(lap_time).alias("total"),
                F.sum(lap_time * lap_time).alias("squares"),
                F.min("lap_micros").alias("best"),
            )
        )
        lowered = filter_not_null(self._lower_baselines(summary, batch_id), "previous")
        summary = filter_not_null(summary, "driver")
        pace = total / F.col("baseline")
        changes = (
            join_summary(summary, self.baselines.read(), FEED_SESSION_KEYS)
            .withColumn("pace", pace)
            .select(*self._PACE.names)
        )
        if not lowered.isEmpty():
            old_totals = join_summary(
                self.totals.read_matching(lowered, FEED_SESSION_KEYS),
                lowered,
                FEED_SESSION_KEYS,
            )
            adjustments = old_totals.select(
                *DRIVER_KEYS, (pace - total / F.col("previous")).alias("pace")
            )
            changes = changes.unionByName(adjustments, allowMissingColumns=True)
        merge_aggregates(
            self.pace,
            batch_id,
            changes,
            dict.fromkeys(("total_laps", "pace", "total", "squares"), F.sum),
        )
        # Commit the totals last, so a replayed batch doesn't treat its own laps as previously processed.
        self.totals.merge(batch_id, summary)

    def _lower_baselines(self, summary: DataFrame, batch_id: int) -> DataFrame:
        """Upsert and return a batch's new or lowered session baselines, each with its ``previous`` value."""
        existing = self.baselines.read().select(
            *FEED_SESSION_KEYS, F.col("baseline").alias("previous")
        )
        candidates = summary.groupBy(*FEED_SESSION_KEYS).agg(
            F.min("best").alias("baseline")
        )
        is_lower = F.isnull("previous") | (F.col("baseline") < F.col("previous"))
        self.baselines.merge(
            batch_id,
            candidates.join(existing, list(FEED_SESSION_KEYS), "left").filter(is_lower),
        )
        return self.baselines.changed_rows(batch_id)

    def read(self) -> DataFrame:
        lap_count = F.col("total_laps")
        total = F.col("total")
        variance_numerator = (lap_count * F.col("squares") - total * total).cast(DOUBLE)
        return self.pace.read().select(
            *DRIVER_KEYS,
            lap_count,
            F.greatest(F.col("pace") / lap_count, F.lit(1.0)).alias(
                "avg_normalized_pace"
            ),
            seconds(
                F.sqrt(F.try_divide(variance_numerator / lap_count, lap_count - 1))
            ).alias("consistency_std_sec"),
        )


class StintDegradation(LiveTable):
    """Tyre degradation rate per race stint, regressed on actual lap numbers so that excluded laps leave gaps."""

    _STINT = (*EVENT_KEYS, "driver", "stint")
    _KEY_COLUMNS = schema(season=INT, round_number=INT, driver=STRING, stint=INT)
    _LAPS = schema(*_KEY_COLUMNS, record_id=BIGINT, lap_number=INT, lap_micros=BIGINT)
    _SUMS = schema(
        *_KEY_COLUMNS,
        stint_laps=BIGINT,
        first_lap=INT,
        last_lap=INT,
        x=HUGEINT,
        y=HUGEINT,
        xx=HUGEINT,
        xy=HUGEINT,
    )
    _MERGES = {"first_lap": F.min, "last_lap": F.max} | dict.fromkeys(
        ("stint_laps", "x", "y", "xx", "xy"), F.sum
    )

    def __init__(self, spark: SparkSession, folder: str, min_laps: int = 3) -> None:
        super().__init__(spark, folder)
        self.min_laps = min_laps
        self.stints = self._table("stints", self._SUMS, self._STINT)

    def prepare(self, feed: DataFrame) -> DataFrame:
        accurate_laps = parse_records(filter_championship_races(feed)).filter(
            F.col("is_accurate")
        )
        return deduplicate_records(
            filter_not_null(accurate_laps, *self._LAPS.names).select(*self._LAPS.names)
        )

    def update(self, batch: DataFrame, batch_id: int) -> None:
        # Laps are partitioned by record ID, so partial aggregation would emit nearly as many rows, and much wider ones.
        # Only skewed stints benefit from aggregating before the shuffle.
        unskewed, skewed = split_by_size(batch, self._STINT)
        summary = self._sums(unskewed.repartition(*self._STINT))
        if skewed is not None:
            summary = summary.union(materialise(self._sums(skewed.frame)))
        if self.stints.version < 0:
            self.stints.merge(batch_id, summary)
        else:
            merge_aggregates(self.stints, batch_id, materialise(summary), self._MERGES)

    def _sums(self, laps: DataFrame) -> DataFrame:
        x = _to_hugeint("lap_number")
        y = _to_hugeint("lap_micros")
        terms = {"stint_laps": F.lit(1), "x": x, "y": y, "xx": x * x, "xy": x * y}
        return laps.groupBy(*self._STINT).agg(
            F.min("lap_number").alias("first_lap"),
            F.max("lap_number").alias("last_lap"),
            *(F.sum(term).alias(name) for name, term in terms.items()),
        )

    def read(self) -> DataFrame:
        n, x, y, xx, xy = map(F.col, ("stint_laps", "x", "y", "xx", "xy"))
        slope = seconds(
            F.try_divide((n * xy - x * y).cast(DOUBLE), (n * xx - x * x).cast(DOUBLE))
        )
        valid_stints = self.stints.read().filter(
            (n >= self.min_laps) & (F.col("first_lap") < F.col("last_lap"))
        )
        return valid_stints.select(
            *self._STINT, n, "first_lap", "last_lap", slope.alias("slope_sec_per_lap")
        )


def _merge_spans(spans: DataFrame, group_id: Column) -> DataFrame:
    """Merge each driver's spans within a session into one span per `group_id`."""
    merged = spans.groupBy(*ENTRANT_KEYS, group_id.alias("number")).agg(
        F.min("first_lap_ts").alias("first_lap_ts"),
        F.max("last_lap_ts").alias("last_lap_ts"),
        F.sum("laps").alias("laps"),
        F.min("best_lap_sec").alias("best_lap_sec"),
    )
    return merged.drop("number")


def sessionise_laps(
    runs: DataFrame, laps: DataFrame, gap_seconds: int = RUN_GAP_SECONDS
) -> DataFrame:
    """Merge new laps with existing runs. Laps that start at most `gap_seconds` apart belong to the same run.

    Laps in the same `gap_seconds` time bucket always share a run, so they are pre-aggregated. The size of a
    driver's window partition then depends on the number of buckets, not the number of records.
    """
    start = F.col("lap_start_ts")
    lap_spans = laps.withColumns(
        {"first_lap_ts": start, "last_lap_ts": start, "laps": F.lit(1)}
    )
    spans = runs.unionByName(
        _merge_spans(lap_spans, F.floor(F.unix_seconds(start) / gap_seconds))
    )
    window = Window.partitionBy(*ENTRANT_KEYS).orderBy("first_lap_ts", "last_lap_ts")
    previous_end = F.max("last_lap_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_run = (
        F.unix_micros("first_lap_ts") - F.unix_micros(previous_end)
        > gap_seconds * MICROS_PER_SECOND
    )
    numbered_spans = spans.withColumn("waited", is_new_run).withColumn(
        "run", F.count_if("waited").over(window)
    )
    return _merge_spans(numbered_spans, F.col("run"))


class DriverRuns(LiveTable):
    """Each driver's on-track runs, including those in progress. A late-arriving record can merge two runs."""

    _LAPS = schema(
        *RECORD_COLUMNS, driver=STRING, lap_start_ts=TIMESTAMP, best_lap_sec=DOUBLE
    )
    _RUNS = schema(
        *SESSION_COLUMNS,
        driver=STRING,
        first_lap_ts=TIMESTAMP,
        last_lap_ts=TIMESTAMP,
        laps=BIGINT,
        best_lap_sec=DOUBLE,
    )

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.runs = self._table(
            "runs", self._RUNS, [*ENTRANT_KEYS, "first_lap_ts"], FEED_SESSION_KEYS
        )

    def prepare(self, feed: DataFrame) -> DataFrame:
        laps = parse_records(filter_not_null(feed, "driver", "lap_start_ts"))
        valid_lap_time = F.when(is_valid_lap(), seconds("lap_micros"))
        return deduplicate_records(
            laps.withColumn("best_lap_sec", valid_lap_time).select(*self._LAPS.names)
        )

    def update(self, batch: DataFrame, batch_id: int) -> None:
        existing_runs = materialise(self.runs.read_matching(batch, ENTRANT_KEYS))
        self.runs.merge(
            batch_id, sessionise_laps(existing_runs, batch), deleting=existing_runs
        )

    def read(self) -> DataFrame:
        return self.runs.read()
