"""Test CSV round trips, stored tables and the shared workspace."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from stintwise.files import Journal, Location
from stintwise.schemas import DOUBLE, INT, STRING, schema
from stintwise.sources.csv_files import read_csv, scan_raw_laps, write_csv
from stintwise.sources.export_lines import EXPECTED_HEADER
from stintwise.sources.stored_table import StoredTable
from stintwise.workspace import (
    LoopState,
    collect_small,
    literal_table,
    create_scratch_folder,
    get_checkpoint_dir,
)
from tests.compare import assert_same_rows

NOTES_SCHEMA = schema(
    note=STRING, season=INT, lap_number=INT, lap_time_sec=DOUBLE, team=STRING
)
KEY_VALUE_SCHEMA = schema(season=INT, key=STRING, value=INT)
# Synthetic strings designed to expose CSV escaping and parsing bugs.
EDGE_CASE_TEXTS = [
    " a ",
    "\r",
    "a\r\nb",
    "\n",
    '"',
    '""',
    '\\"',
    "a\\",
    "#x",
    "\ufeffx",
    "\0",
    "nan",
    "null",
    ",",
    "\t",
    "",
]
SPARK_JOB_ERRORS = (PySparkException, Py4JJavaError)


@settings(max_examples=8, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.text() | st.text(alphabet=' ,"\r\n\\a'), st.floats(allow_infinity=False)
        ),
        max_size=50,
    )
)
@example([(text, 0.1 + 0.2) for text in EDGE_CASE_TEXTS])
def test_csv_round_trip_preserves_values(spark, cells):
    rows = [(text, 2024, i, time, text) for i, (text, time) in enumerate(cells)]
    folder = f"{create_scratch_folder(spark, 'test')}/notes"
    assert write_csv(literal_table(spark, rows, NOTES_SCHEMA), folder) == len(rows)
    expected = [
        tuple(None if cell == "" or cell != cell else cell for cell in row)
        for row in rows
    ]
    assert (
        sorted(
            read_csv(spark, folder, NOTES_SCHEMA).collect(),
            key=lambda row: row.lap_number,
        )
        == expected
    )


def test_csv_sort_order_is_preserved_across_files(spark, tmp_path):
    rows = [(None, 2023 + i % 2, i * 37 % 101, None, "x") for i in range(101)]
    write_csv(
        literal_table(spark, rows, NOTES_SCHEMA),
        str(tmp_path / "notes"),
        order_by=["lap_number"],
    )
    files = [
        file.read_text().splitlines()
        for file in sorted((tmp_path / "notes" / "year=2024").glob("*.csv"))
    ]
    assert {lines[0] for lines in files} == {"Note,Season,LapNumber,LapTimeSec,Team"}
    expected = [
        f",2024,{lap},,x" for lap in sorted(row[2] for row in rows if row[1] == 2024)
    ]
    assert [line for lines in files for line in lines[1:]] == expected


def test_read_csv_rejects_mismatched_header(spark, tmp_path):
    (tmp_path / "swapped.csv").write_text(
        "Note,LapNumber,Season,LapTimeSec,Team\nx,1,2024,90.0,y\n"
    )
    with pytest.raises(SPARK_JOB_ERRORS):
        read_csv(spark, str(tmp_path), NOTES_SCHEMA).select("team").collect()


def test_external_exports_get_row_ids_in_file_order(spark, tmp_path):
    lines = [
        f"AAA,Alder,{lap}.0,0 days 00:01:30,,,,SOFT,1.0,,01,True,2024,V,V,P,C,Race"
        for lap in (3, 1, 2)
    ]
    (tmp_path / "race.csv").write_bytes(
        "\r\n".join([",".join(EXPECTED_HEADER), *lines]).encode()
    )
    laps = scan_raw_laps(spark, str(tmp_path / "race.csv")).orderBy("row_id").collect()
    assert [lap.lap_number for lap in laps] == [3, 1, 2]
    assert {(lap.track_status, lap.is_accurate, lap.session_type) for lap in laps} == {
        ("01", True, "Race")
    }


def test_row_ids_follow_file_name_order_regardless_of_file_size(spark, tmp_path):
    for name, laps in {
        "a b.csv": range(2),
        "b%.csv": range(2, 900),
        "c é.csv": range(900, 950),
    }.items():
        lines = (f"AAA,Alder,{lap},,,,,,,,,,2024,,,,,Race" for lap in laps)
        (tmp_path / name).write_text("\n".join([",".join(EXPECTED_HEADER), *lines]))
    laps = scan_raw_laps(spark, str(tmp_path)).collect()
    assert [lap.lap_number for lap in sorted(laps, key=lambda lap: lap.row_id)] == list(
        range(950)
    )


def test_read_csv_rejects_fractional_value_in_integer_column(spark, tmp_path):
    (tmp_path / "laps.csv").write_text(
        "Note,Season,LapNumber,LapTimeSec,Team\nx,2024.0,7.5,90.5,y\n"
    )
    with pytest.raises(
        SPARK_JOB_ERRORS, match="LapNumber must be a whole number, but is 7.5"
    ):
        read_csv(spark, str(tmp_path), NOTES_SCHEMA).collect()


@pytest.fixture
def stored(spark, tmp_path):
    return StoredTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], ["season"], max_layers=3
    )


@pytest.fixture
def keyed(spark):
    return lambda *rows: literal_table(spark, rows, KEY_VALUE_SCHEMA)


def test_merge_inserts_updates_and_deletes(stored, keyed):
    assert stored.read().collect() == []
    stored.merge(0, keyed((1, "a", 1), (1, "b", 2), (1, None, 3), (2, "a", 4)))
    stored.merge(
        1,
        keyed((1, "a", 5), (1, None, 6), (3, "c", 7)),
        deleting=keyed((1, "a", 0), (1, "b", 0)),
    )
    assert_same_rows(
        stored.read().collect(), [(1, "a", 5), (1, None, 6), (2, "a", 4), (3, "c", 7)]
    )
    assert_same_rows(
        stored.changed_rows(1).collect(), [(1, "a", 5), (1, None, 6), (3, "c", 7)]
    )
    assert stored.changed_partitions(1) == {(1,), (3,)}


def test_rows_in_new_partitions_skip_lookup(stored, keyed):
    df = keyed((1, None, 1), (1, None, 1), (2, "a", 2))
    assert stored.in_known_partitions(df).collect() == []
    stored.merge(0, keyed((1, "a", 0)))
    assert stored.in_known_partitions(df).collect() == [(1, None, 1)] * 2


def test_replaying_committed_version_is_noop(stored, keyed):
    stored.merge(0, keyed((1, "a", 1)))
    stored.merge(0, keyed((1, "a", 2)))
    stored.replace(0, keyed())
    assert stored.read().collect() == [(1, "a", 1)]


def test_replace_overwrites_or_clears_only_target_partitions(stored, keyed):
    stored.merge(0, keyed((1, "a", 1), (2, "a", 2), (3, "a", 3)))
    stored.replace(1, keyed((1, "b", 4)), {(1,), (2,)})
    assert_same_rows(stored.read().collect(), [(1, "b", 4), (3, "a", 3)])


def test_failed_merge_preserves_previous_version(stored, keyed):
    stored.merge(0, keyed((1, "a", 1)))
    failing_df = (
        keyed((1, "a", 2), (1, "b", 0))
        .repartition(2)
        .withColumn("value", F.expr("2 div value"))
    )
    with pytest.raises(SPARK_JOB_ERRORS):
        stored.merge(1, failing_df)
    assert (stored.version, stored.read().collect()) == (0, [(1, "a", 1)])
    stored.merge(1, keyed((1, "a", 3)))
    assert stored.read().collect() == [(1, "a", 3)]


def test_compaction_merges_small_layers_and_skips_large_ones(stored, keyed):
    large_batch = [(1, f"old{i}", 0) for i in range(50)]
    stored.merge(0, keyed((2, "other", 0), (1, "k0", 0), *large_batch))
    (base_layer_dir,) = {Path(file).parent for file in stored.read().inputFiles()}
    for version in range(1, 6):
        stored.merge(
            version,
            keyed((1, "a", version), (1, f"k{version}", 0)),
            deleting=keyed((1, f"k{version - 1}", 0)),
        )
    assert_same_rows(
        stored.read().collect(),
        [(1, "a", 5), (1, "k5", 0), (2, "other", 0), *large_batch],
    )
    assert len(stored.unused_folders()) == 4
    assert base_layer_dir in {
        Path(file).parent for file in stored.read({(1,)}).inputFiles()
    }
    matching_df = stored.read_matching(keyed((2, "other", 9)), ["key"])
    assert matching_df.collect() == [(2, "other", 0)]
    assert len({Path(file).parent for file in matching_df.inputFiles()}) == 1


def test_journal_entry_cannot_be_overwritten(spark, tmp_path):
    journal = Journal(Location(spark, str(tmp_path)))
    journal.add(0, {"writer": "first"})
    with pytest.raises(FileExistsError):
        journal.add(0, {"writer": "second"})
    assert journal.read(journal.newest()) == {"writer": "first"}


def test_journal_finds_latest_entry_and_rejects_gaps(spark, tmp_path):
    journal = Journal(Location(spark, str(tmp_path)))
    for version in range(10):
        assert journal.newest() == version - 1
        journal.add(version, {})
    with pytest.raises(ValueError, match="gap"):
        journal.add(11, {})


def test_cluster_requires_explicit_checkpoint_dir():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_spark)
    mock_spark.conf.get.return_value = "hdfs:///shared"
    assert get_checkpoint_dir(mock_spark) == "hdfs:///shared"


def test_loop_state_keeps_only_latest_checkpoint(spark):
    loop_state = LoopState()
    first_df = loop_state.stage(spark.range(3))
    files = first_df.inputFiles()
    assert sorted(loop_state.stage(first_df.selectExpr("id + 1")).collect()) == [
        (1,),
        (2,),
        (3,),
    ]
    assert not any(Location(spark, file).exists() for file in files)


def test_collect_small_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="at most 3"):
        collect_small(spark.range(4), limit=3)
