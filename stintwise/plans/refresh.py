"""Incrementally refresh a stored fact table so that it matches a full rebuild, with minimal recomputation.

A new round is not append-only. It shifts the season's percentile, so older laps can enter or leave the
table, and their stints are renumbered.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintwise.laps.cleaning import LapTimes, clean_laps, lap_facts
from stintwise.operators.joins import join_summary, materialise_lookup
from stintwise.schemas import EXPORT_KEYS, LAP_FACTS, SEASON_KEYS, SESSION_KEYS
from stintwise.sources.stored_table import StoredTable
from stintwise.workspace import materialise, materialise_and_count

_LAP_KEYS = (*EXPORT_KEYS, "row_id")


def exclude_latest_round(raw_df: DataFrame, schedule_df: DataFrame) -> DataFrame:
    """Remove each season's latest round from the exports. Laps that match no scheduled event are kept."""
    events_df = schedule_df.select(
        "season", F.col("event_name").alias("race_name"), "round_number"
    )
    exported_rounds_df = materialise(
        raw_df.select("season", "race_name")
        .distinct()
        .join(events_df, ["season", "race_name"])
    )
    latest_rounds_df = exported_rounds_df.groupBy("season").agg(
        F.max("round_number").alias("round_number")
    )
    return join_summary(
        raw_df,
        exported_rounds_df.join(latest_rounds_df, ["season", "round_number"]),
        ["season", "race_name"],
        "anti",
    )


def _find_stale_sessions(stored_df: DataFrame, clean_df: DataFrame) -> DataFrame:
    """Find sessions whose stored laps differ from their clean laps, using a checksum instead of a join."""
    # xxhash64 skips nulls, so hash the null flags too. A lap present on both sides cancels out under XOR.
    checksum = F.bit_xor(
        F.xxhash64(*clean_df.columns, *map(F.isnull, clean_df.columns))
    )
    sessions_df = (
        clean_df.union(stored_df.select(*clean_df.columns))
        .groupBy(*SESSION_KEYS)
        .agg(checksum.alias("digest"))
    )
    return sessions_df.filter(F.col("digest") != 0).drop("digest")


def _diff_laps(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return the changed laps with their full rows as ``old`` and ``new`` structs, null where the lap is absent."""
    old_df = before_df.select(*_LAP_KEYS, F.struct(*LAP_FACTS.names).alias("old"))
    new_df = after_df.select(*_LAP_KEYS, F.struct(*LAP_FACTS.names).alias("new"))
    return old_df.join(new_df, list(_LAP_KEYS), "full").filter(
        ~F.col("old").eqNullSafe(F.col("new"))
    )


class StoredFacts:
    """A lap fact table updated through atomic commits."""

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self.table = StoredTable(
            spark,
            f"{base_dir}/stored_facts",
            LAP_FACTS,
            _LAP_KEYS,
            partition_by=SEASON_KEYS,
        )

    def rebuild(self, raw_df: DataFrame, track_types_df: DataFrame) -> None:
        """Overwrite the whole table with facts built from the given exports."""
        self.table.replace(self.table.version + 1, lap_facts(raw_df, track_types_df))

    def refresh(self, raw_df: DataFrame, track_types_df: DataFrame) -> DataFrame:
        """Sync the table with the given exports and return a change log of inserts, updates and deletes.

        Only sessions that changed are shuffled, and only changed rows are written.
        """
        lap_times = LapTimes.of(raw_df)
        stored_df = self.table.read()
        stale_sessions = materialise_lookup(
            _find_stale_sessions(
                stored_df, clean_laps(raw_df, track_types_df, lap_times)
            )
        )
        rebuilt_df = lap_facts(
            stale_sessions.join_to(raw_df, SESSION_KEYS, "semi"),
            track_types_df,
            lap_times,
        )
        changes_df, change_count = materialise_and_count(
            _diff_laps(
                stale_sessions.join_to(stored_df, SESSION_KEYS, "semi"), rebuilt_df
            )
        )

        old, new = F.col("old"), F.col("new")
        if change_count:
            upserts_df = changes_df.filter(new.isNotNull()).select("new.*")
            self.table.merge(
                self.table.version + 1,
                upserts_df,
                deleting=changes_df.filter(new.isNull()),
            )
        return changes_df.select(
            "session_type",
            "row_id",
            F.when(old.isNull(), "insert")
            .when(new.isNull(), "delete")
            .otherwise("update")
            .alias("change_type"),
            "season",
            *(
                F.coalesce(new, old)[name].alias(name)
                for name in ("race_name", "driver")
            ),
            *(
                F.col(side)[name].alias(f"{side}_{name}")
                for name in ("lap_in_stint", "normalized_pace")
                for side in ("old", "new")
            ),
        )
