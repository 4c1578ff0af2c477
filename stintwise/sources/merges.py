"""Strategies for merging a batch of feed records into a stored table.

Each commits `version` only if the table doesn't already have it, so replaying a batch is idempotent.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stintwise.laps.feed import get_latest_versions
from stintwise.operators.sieve import sieve_repeats
from stintwise.schemas import FEED_LAP_KEYS
from stintwise.sources.stored_table import StoredTable
from stintwise.workspace import stage


def append_new_records(
    table: StoredTable, version: int, records: DataFrame
) -> DataFrame:
    """Append and return the distinct records whose ``record_id`` is not already in the table."""
    if version > table.version:
        if table.version >= 0:
            records = stage(records)
        existing_ids = table.read_matching(records, ["record_id"]).select("record_id")
        table.merge(version, records.distinct().join(existing_ids, "record_id", "anti"))
    return table.changed_rows(version)


def upsert_newer(table: StoredTable, version: int, records: DataFrame) -> DataFrame:
    """Upsert each lap's latest record unless the table has the same or a newer one, and return the upserted rows.

    Most laps have only one record, which skips the comparison and is written as is.
    If the table has an ``is_replacement`` column, it flags records that replaced an existing row.
    """
    if version > table.version:
        recency = F.struct("sent_ts", "record_id")
        matching = table.read_matching(
            table.in_known_partitions(records), FEED_LAP_KEYS
        )
        existing = matching.select(*FEED_LAP_KEYS, recency.alias("stored"))
        if table.version >= 0:
            existing = stage(existing)
        possible_duplicates, unique_records = sieve_repeats(
            records, existing, FEED_LAP_KEYS
        )
        joined = get_latest_versions(possible_duplicates).join(
            existing, list(FEED_LAP_KEYS), "left"
        )
        newer_records = joined.filter(F.isnull("stored") | (recency > F.col("stored")))
        upserts = unique_records.unionByName(newer_records, allowMissingColumns=True)
        table.merge(
            version,
            upserts.withColumn("is_replacement", F.isnotnull("stored")),
            sort=False,
        )
    return table.changed_rows(version)


def merge_aggregates(
    table: StoredTable,
    version: int,
    summary: DataFrame,
    agg_funcs: Mapping[str, Callable[[str], Column]],
) -> None:
    """Merge a batch's aggregates into the stored rows by key, using each column's function in `agg_funcs`."""
    if version > table.version:
        combined = table.read_matching(summary, table.keys).unionByName(summary)
        agg_exprs = (agg_func(name).alias(name) for name, agg_func in agg_funcs.items())
        table.merge(version, combined.groupBy(*table.keys).agg(*agg_exprs))
