"""Streaming tables for each session: leaderboard, fastest lap history and windowed track activity."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from stintwise.functions.racing import is_valid_lap, is_flagged, is_quick
from stintwise.functions.text import seconds
from stintwise.laps.feed import split_by_key_validity, parse_records
from stintwise.laps.selections import filter_not_null
from stintwise.operators.groups import Groups, apply_per_group, top_n_per_group
from stintwise.operators.joins import join_summary, materialise_lookup
from stintwise.schemas import (
    BIGINT,
    BOOLEAN,
    DOUBLE,
    ENTRANT_KEYS,
    FEED_LAP_KEYS,
    FEED_SESSION_KEYS,
    HUGEINT,
    INT,
    STRING,
    TIMESTAMP,
    schema,
)
from stintwise.sources.merges import upsert_newer
from stintwise.streaming.live import (
    RECORD_COLUMNS,
    SESSION_COLUMNS,
    LiveTable,
    deduplicate_records,
)
from stintwise.workspace import materialise_and_count


class SessionLeaderboard(LiveTable):
    """Ranks each session's drivers by best lap time. A correction can update or invalidate that lap.

    Each batch is upserted into the stored laps, shuffling only laps with multiple versions. New laps update their
    session's standings incrementally. A driver is fully recomputed only when one of their stored laps is replaced.
    """

    _RECORDS = schema(
        *RECORD_COLUMNS,
        sent_ts=TIMESTAMP,
        driver=STRING,
        lap_number=INT,
        lap_micros=BIGINT,
    )
    _LAPS = schema(*_RECORDS, is_replacement=BOOLEAN)
    _BESTS = schema(
        *SESSION_COLUMNS,
        driver=STRING,
        laps=BIGINT,
        best_micros=BIGINT,
        best_lap_number=INT,
    )
    _BOARD = schema(*_BESTS, place=BIGINT, gap_sec=DOUBLE, within_107=BOOLEAN)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.laps = self._table(
            "current_laps", self._LAPS, FEED_LAP_KEYS, FEED_SESSION_KEYS
        )
        self.board = self._table(
            "leaderboard", self._BOARD, ENTRANT_KEYS, FEED_SESSION_KEYS
        )

    def prepare(self, feed: DataFrame) -> DataFrame:
        valid_records, _ = split_by_key_validity(feed)
        records = parse_records(valid_records).withColumn(
            "lap_micros", F.when(is_valid_lap(), F.col("lap_micros"))
        )
        return deduplicate_records(records.select(*self._RECORDS.names))

    def update(self, batch: DataFrame, batch_id: int) -> None:
        def to_best_lap_candidates(laps: DataFrame) -> DataFrame:
            return filter_not_null(laps, "lap_micros").select(
                *ENTRANT_KEYS, F.lit(1), "lap_micros", "lap_number"
            )

        changed_laps = upsert_newer(self.laps, batch_id, batch)
        changed_partitions = self.laps.changed_partitions(batch_id)
        candidates = (
            self.board.read(changed_partitions)
            .select(*self._BESTS.names)
            .union(to_best_lap_candidates(changed_laps))
        )
        corrected_entrants = materialise_lookup(
            changed_laps.filter("is_replacement").select(*ENTRANT_KEYS).distinct()
        )
        if corrected_entrants.rows:
            stored_laps = self.laps.read_matching(
                corrected_entrants.frame, ENTRANT_KEYS
            )
            candidates = corrected_entrants.join_to(
                candidates, ENTRANT_KEYS, "anti"
            ).union(to_best_lap_candidates(stored_laps))
        best_lap = F.min(F.struct("best_micros", "best_lap_number")).alias("best")
        best_laps = (
            candidates.groupBy(*ENTRANT_KEYS)
            .agg(F.sum("laps").alias("laps"), best_lap)
            .select(*ENTRANT_KEYS, "laps", "best.*")
        )
        self.board.replace(
            batch_id,
            apply_per_group(
                materialise_and_count(best_laps), FEED_SESSION_KEYS, self._classify
            ),
            changed_partitions,
        )

    @staticmethod
    def _classify(best_laps: DataFrame, sessions: Groups) -> DataFrame:
        with_fastest = sessions.with_aggregates(
            best_laps, fastest_micros=F.min("best_micros")
        )
        return sessions.with_rank(with_fastest, "best_micros", "place").withColumns(
            {
                "gap_sec": seconds(F.col("best_micros") - F.col("fastest_micros")),
                "within_107": is_quick("best_micros"),
            }
        )

    def read(self) -> DataFrame:
        leaderboard = self.board.read().withColumn(
            "best_micros", seconds("best_micros")
        )
        return leaderboard.withColumnRenamed("best_micros", "best_lap_sec")


def find_record_breaking_laps(laps: DataFrame) -> DataFrame:
    """Return the laps faster than every lap completed earlier in their session, with the time gained.

    Nearly all laps are slower than the best lap from earlier one-second buckets. They are filtered out before
    the shuffle, so only the few remaining candidates need sorting.
    """
    lap_time = F.col("lap_micros")

    def preceding_rows_window(order_col: str) -> WindowSpec:
        return (
            Window.partitionBy(*FEED_SESSION_KEYS)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    def beats_previous_best(value: Column) -> Column:
        return F.isnull("bar") | (value < F.col("bar"))

    bucketed_laps = laps.withColumn("second", F.unix_seconds("set_ts"))
    record_breaking_buckets = (
        bucketed_laps.groupBy(*FEED_SESSION_KEYS, "second")
        .agg(F.min(lap_time).alias("best"))
        .withColumn("bar", F.min("best").over(preceding_rows_window("second")))
        .filter(beats_previous_best(F.col("best")))
    )
    candidates = join_summary(
        bucketed_laps, record_breaking_buckets, [*FEED_SESSION_KEYS, "second"], "inner"
    ).filter(beats_previous_best(lap_time))
    return (
        top_n_per_group(
            candidates, [*FEED_SESSION_KEYS, "set_ts"], [lap_time, "record_id"]
        )
        .withColumn("bar", F.min(lap_time).over(preceding_rows_window("set_ts")))
        .filter(beats_previous_best(lap_time))
        .select(*laps.columns, seconds(F.col("bar") - lap_time).alias("gain_sec"))
    )


class FastestLapHistory(LiveTable):
    """Tracks the laps that were their session's fastest when set. Late-arriving records can remove entries.

    New records can never make a beaten lap qualify again, so the history is the only state required.
    """

    _LAPS = schema(*RECORD_COLUMNS, driver=STRING, set_ts=TIMESTAMP, lap_micros=BIGINT)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        history_schema = schema(*self._LAPS, gain_sec=DOUBLE)
        self.history = self._table(
            "history", history_schema, [*FEED_SESSION_KEYS, "record_id"]
        )

    def prepare(self, feed: DataFrame) -> DataFrame:
        lap_end_ts = F.timestamp_micros(
            F.unix_micros("lap_start_ts") + F.col("lap_micros")
        )
        laps = parse_records(filter_not_null(feed, "lap_start_ts")).filter(
            is_valid_lap()
        )
        return laps.withColumn("set_ts", lap_end_ts).select(*self._LAPS.names)

    def update(self, batch: DataFrame, batch_id: int) -> None:
        existing_history = self.history.read_matching(batch, FEED_SESSION_KEYS).drop(
            "gain_sec"
        )
        self.history.merge(
            batch_id,
            find_record_breaking_laps(existing_history.unionByName(batch)),
            deleting=existing_history,
        )

    def read(self) -> DataFrame:
        history = self.history.read().withColumn("lap_micros", seconds("lap_micros"))
        return history.withColumnRenamed("lap_micros", "lap_time_sec")


class TrackWindows(LiveTable):
    """Aggregates lap counts, flags and pace per session over ten-minute windows that slide every five minutes."""

    _KEYS = (*FEED_SESSION_KEYS, "window_start")
    _LAPS = schema(
        *RECORD_COLUMNS, lap_start_ts=TIMESTAMP, is_flagged=BOOLEAN, lap_micros=BIGINT
    )
    _WINDOWS = schema(
        *SESSION_COLUMNS,
        window_start=TIMESTAMP,
        laps=BIGINT,
        flagged_laps=BIGINT,
        timed_laps=BIGINT,
        total_micros=HUGEINT,
        fastest_micros=BIGINT,
    )

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.windows = self._table("windows", self._WINDOWS, self._KEYS)

    def prepare(self, feed: DataFrame) -> DataFrame:
        measures = {
            "is_flagged": is_flagged(F.col("track_status")),
            "lap_micros": F.when(is_valid_lap(), F.col("lap_micros")),
        }
        laps = (
            parse_records(filter_not_null(feed, "lap_start_ts"))
            .withColumns(measures)
            .select(*self._LAPS.names)
        )
        lap_time = F.col("lap_micros")
        return (
            deduplicate_records(laps)
            .groupBy(
                *FEED_SESSION_KEYS, F.window("lap_start_ts", "10 minutes", "5 minutes")
            )
            .agg(
                F.count("*").alias("laps"),
                F.count_if("is_flagged").alias("flagged_laps"),
                F.count(lap_time).alias("timed_laps"),
                F.sum(lap_time.cast(HUGEINT)).alias("total_micros"),
                F.min(lap_time).alias("fastest_micros"),
            )
            .withColumn("window_start", F.col("window.start"))
        )

    def update(self, batch: DataFrame, batch_id: int) -> None:
        self.windows.merge(batch_id, batch)

    def read(self) -> DataFrame:
        return self.windows.read().select(
            *self._KEYS,
            "laps",
            "flagged_laps",
            seconds("fastest_micros").alias("fastest_sec"),
            F.try_divide(seconds("total_micros"), "timed_laps").alias("avg_lap_sec"),
        )
