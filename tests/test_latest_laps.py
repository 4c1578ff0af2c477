"""Upserts shuffle only laps with multiple versions and scan the source of an incremental batch once."""

import pytest

from stintwise.plans.latest_laps import LatestLaps
from stintwise.schemas import FEED_LAP_KEYS
from stintwise.session import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS
from stintwise.sources.stored_table import StoredTable
from stintwise.sources.tables import Tables
from tests.builders import at, frame, make_record, settings, values, write_data_folder


def shuffled_bytes(rows):
    def sum_shuffle_bytes(node):
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return sum_shuffle_bytes(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return sum_shuffle_bytes(node.plan())
        node_bytes = (
            node.metrics().apply("dataSize").value()
            if node_type == "ShuffleExchangeExec"
            else 0
        )
        return node_bytes + sum(
            sum_shuffle_bytes(node.children().apply(i))
            for i in range(node.children().size())
        )

    rows.collect()
    return sum_shuffle_bytes(rows._jdf.queryExecution().executedPlan())


def override_broadcast_limits(spark, broadcast_bytes):
    overrides = {MAX_GROUP_ROWS: "100", MAX_BROADCAST_BYTES: str(broadcast_bytes)}
    return settings(spark, overrides | {"spark.sql.autoBroadcastJoinThreshold": "-1"})


def test_single_version_laps_are_written_and_read_without_shuffle(
    spark, tmp_path, monkeypatch
):
    laps = [make_record(lap, team="x" * 2_000) for lap in range(1_000)]
    corrections = [make_record(lap, 80, sent_ts=at(999)) for lap in range(20)]
    latest = LatestLaps(spark, str(tmp_path))
    written_dfs = []
    original_write = StoredTable._write
    monkeypatch.setattr(
        StoredTable,
        "_write",
        lambda *args: written_dfs.append(args[2]) or original_write(*args),
    )
    with override_broadcast_limits(spark, 1_024):
        latest.merge(frame(spark, "landed_laps", laps + laps[-5:]))
        corrected_df = latest.merge(frame(spark, "landed_laps", corrections))
        shuffle_sizes = [
            *map(
                shuffled_bytes,
                [
                    *written_dfs,
                    latest.laps.read(),
                    latest.laps.read_matching(corrected_df, FEED_LAP_KEYS),
                ],
            )
        ]
    assert 0 < max(shuffle_sizes) < 2_000 * len(laps) / 10, shuffle_sizes


@pytest.mark.parametrize(
    "broadcast_bytes", [0, 128], ids=["no_broadcast", "crowded_filter"]
)
def test_upsert_keeps_latest_record_under_low_broadcast_limits(
    spark, tmp_path, broadcast_bytes
):
    laps = [make_record(lap) for lap in range(200)]
    tied = [make_record(lap, 85) for lap in range(60)]
    newer = [make_record(lap, lap_time=None, sent_ts=at(999)) for lap in range(40, 80)]
    older = [make_record(lap, 70, sent_ts=at(1)) for lap in range(180, 220)]
    latest = LatestLaps(spark, str(tmp_path))
    with override_broadcast_limits(spark, broadcast_bytes):
        latest.merge(frame(spark, "landed_laps", laps + tied + laps[90:110]))
        assert (
            latest.merge(
                frame(spark, "landed_laps", newer + older + laps[:10] + older[-5:])
            ).count()
            == 60
        )
        current_df = latest.laps.read()
        assert current_df.count() == 220
        times = values(current_df, "lap_time_sec", by="lap_number")
    assert times == dict(enumerate([85] * 40 + [None] * 40 + [90] * 120 + [70] * 20))


def test_incremental_batch_source_is_scanned_once(spark, tmp_path, plans):
    latest = LatestLaps(spark, str(tmp_path / "table"))
    latest.merge(
        frame(spark, "landed_laps", [make_record(1), make_record(driver=None)])
    )
    folder = write_data_folder(
        tmp_path / "late",
        landed_laps=[make_record(1, 80), make_record(2), make_record(driver=None)],
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        assert latest.merge(Tables(spark, folder).landed_laps).count() == 2
    assert sum(plan.count("late/landed_laps.parquet") for plan in plans) == 1


def test_upsert_handles_empty_batches_duplicates_and_invalid_records(spark, tmp_path):
    first_batch = [make_record(1), make_record(2), make_record(driver=None)]
    invalid_key_records = [make_record(None), make_record("x")]
    null_update = make_record(2, lap_time=None, team=None, lap_start_ts=None)
    latest = LatestLaps(spark, str(tmp_path))
    latest.merge(frame(spark, "landed_laps", first_batch))
    assert latest.merge(frame(spark, "landed_laps", [])).isEmpty()
    assert (
        latest.merge(
            frame(
                spark,
                "landed_laps",
                [*first_batch, *invalid_key_records, null_update] * 2,
            )
        ).count()
        == 1
    )
    current_rows = sorted(
        latest.laps.read().select("lap_number", "lap_time_sec", "team").collect()
    )
    assert current_rows == [(1, 90, "Alder"), (2, None, None)]
    quarantined_ids = sorted(
        row.record_id for row in latest.unidentified.read().collect()
    )
    assert quarantined_ids == [
        row["record_id"] for row in (first_batch[2], *invalid_key_records)
    ]
