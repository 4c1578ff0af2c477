"""End-to-end tests for job outputs, run summaries and recovery after a failure."""

import logging
from pathlib import Path

import pandas as pd
import pytest

from stintwise.analytics.reports import CLUSTER_COLUMNS
from stintwise.cli import main
from stintwise.plans import season
from stintwise.plans.lap_facts import build_lap_facts, export_lap_facts
from stintwise.plans.reports import (
    write_cluster_report,
    write_driver_reports,
    write_reports_from_csv,
)
from stintwise.schemas import LAP_FACTS
from stintwise.sources.csv_files import header_name
from stintwise.sources.tables import Tables
from tests.builders import event, make_fact, make_record, write_data_folder
from tests.compare import assert_matches_sql, assert_same_rows, connect

STAGES = ["race_laps", "quali_laps", "lap_facts", "reports"]


def read_season(folder: Path, year: int) -> pd.DataFrame:
    files = sorted((folder / f"year={year}").glob("*.csv"))
    return pd.concat(map(pd.read_csv, files), ignore_index=True)


def write_minimal_season(folder: Path, laps: int = 5) -> str:
    records = [
        make_record(lap, 90 + lap / 10, session_type=session_type)
        for lap in range(laps)
        for session_type in ("Race", "Qualifying")
    ]
    return write_data_folder(
        folder,
        event_schedule=[event(), event(2, "Absent Grand Prix")],
        landed_laps=records,
    )


def test_reports_are_sorted_and_share_cluster_assignments(spark, medium_dir, tmp_path):
    facts_df = Tables(spark, medium_dir).lap_facts
    standalone_result = write_cluster_report(facts_df, str(tmp_path))
    standalone_clusters = read_season(tmp_path / "driver_clusters", 2020)
    result = write_driver_reports(facts_df, str(tmp_path))
    assert_matches_sql(
        result.report.drop(*CLUSTER_COLUMNS), "driver_scorecard", medium_dir
    )

    metrics, clusters = (
        read_season(tmp_path / name, 2020)
        for name in ("driver_metrics", "driver_clusters")
    )
    pd.testing.assert_frame_equal(clusters, standalone_clusters)
    assert (metrics.shape[1], clusters.shape[1]) == (47, 12)
    assert list(metrics.Driver) == list(
        metrics.sort_values(["PaceRank", "Driver"]).Driver
    )
    assert list(clusters.Driver) == list(
        clusters.sort_values(["ClusterId", "PaceRank", "Driver"]).Driver
    )
    shared_columns = [
        "Driver",
        "ClusterId",
        "ClusterLabel",
        "PaceRank",
        "TireManagementRank",
    ]
    assert_same_rows(
        metrics[shared_columns].values.tolist(),
        clusters[shared_columns].values.tolist(),
    )
    assert metrics.RaceMinusQualiDelta.hasnans
    assert not clusters.RaceMinusQualiDelta.hasnans

    assert result.rows == standalone_result.rows == result.report.count()
    assert (
        result.tallies["drivers per cluster"][2020]
        == clusters.ClusterLabel.value_counts().to_dict()
    )
    assert list(result.tallies["columns with most nulls"][2020].values()) == list(
        metrics.isna().sum().nlargest(15)
    )


def test_builds_reports_from_csv_without_row_ids(spark, tmp_path):
    header = ",".join(map(header_name, LAP_FACTS.names[1:]))
    lines = [
        f'2024,V,V,Race,nan,"Alder, A ",{lap}.0,{lap}.0,SOFT,1.0,{90 + lap},1.5,,,,,1,Mixed'
        for lap in (1, 2, 2)
    ]
    (tmp_path / "facts.csv").write_text("\n".join([header, *lines]))
    row = write_reports_from_csv(
        spark, str(tmp_path / "facts.csv"), str(tmp_path)
    ).report.first()
    assert (
        row.driver,
        row.team,
        row.total_laps,
        row.avg_degradation_slope_sec_per_lap,
    ) == ("nan", "Alder, A ", 3, 1)
    assert len(read_season(tmp_path / "driver_clusters", 2024)) == 1


def test_restart_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    source = Tables(spark, write_minimal_season(tmp_path / "in"))
    output = tmp_path / "out"

    def fail_after_partial_export(facts, folder):
        export_lap_facts(facts.limit(2), folder)
        raise OSError("stopped on purpose")

    with monkeypatch.context() as patched, pytest.raises(
        OSError, match="stopped on purpose"
    ):
        patched.setattr(
            "stintwise.plans.lap_facts.export_lap_facts", fail_after_partial_export
        )
        season.run_season(source, str(output))

    resumed = season.run_season(source, str(output))
    assert resumed.executed == ["lap_facts", "reports"]
    assert [resumed.summaries[stage]["rows"] for stage in STAGES] == [5, 5, 8, 1]
    assert [
        race["race_name"] for race in resumed.summaries["race_laps"]["skipped"]
    ] == ["Absent Grand Prix"]
    assert (
        resumed.metrics.first().total_laps
        == len(read_season(output / "lap_facts", 2024))
        == 8
    )
    assert season.run_season(source, str(output)).executed == []

    next((output / "driver_clusters").rglob("part-*.csv")).write_text("")
    assert season.run_season(source, str(output)).executed == ["reports"]

    write_minimal_season(tmp_path / "in", laps=7)
    rerun = season.run_season(source, str(output))
    assert (rerun.executed, rerun.metrics.first().total_laps) == (STAGES, 12)


def test_job_does_not_overwrite_externally_written_archive(spark, tmp_path):
    tables = Tables(spark, write_data_folder(tmp_path, lap_facts=[make_fact()]))
    with pytest.raises(FileExistsError, match="lap_facts.parquet"):
        build_lap_facts(tables.raw_laps, tables.track_types, tables.folder)
    assert tables.lap_facts.count() == 1


def test_cli_commands_chain_through_shared_folder(spark, tmp_path, caplog, capsys):
    source = write_minimal_season(tmp_path / "in")
    output = str(tmp_path / "out")
    with caplog.at_level(logging.INFO, "stintwise"):
        main(["ingest", "--input", source, "--output", output, "--seasons", "2024"])
        main(["clean", "--input", output, "--output", output])
        main(
            [
                "clusters",
                "--input",
                output,
                "--output",
                output,
                "--csv",
                f"{output}/lap_facts",
            ]
        )
    assert "Validation removed 1 of 5 rows (2024 Race)" in caplog.text
    assert list(
        read_season(tmp_path / "out" / "driver_clusters", 2024).ClusterLabel
    ) == ["Elite All-Rounders"]

    main(["query", "stint_slopes", "--input", output])
    main(["explore", "--input", source, "--season", "2024", "--event", "velmora"])
    stdout = capsys.readouterr().out
    assert "degradation_slope_sec_per_lap" in stdout
    assert "consistency_std_sec" in stdout


@pytest.mark.parametrize(
    ("command", "written"),
    [
        (["dashboard"], "pace_cube.parquet"),
        (["star"], "star/laps"),
        (["history"], "lap_history.parquet"),
        (["repair"], "repaired_laps.parquet"),
        (["import"], "imported_lines.parquet"),
        (["upsert"], "current_laps"),
        (["refresh"], "stored_facts"),
        (["live", "fastest-laps"], "fastest-laps/history"),
        (["query", "pit_stops"], "pit_stops.parquet"),
    ],
)
def test_cli_command_writes_output_table(spark, small_dir, tmp_path, command, written):
    main([*command, "--input", small_dir, "--output", str(tmp_path)])
    assert (
        sum(
            len(pd.read_parquet(file))
            for file in (tmp_path / written).rglob("part-*.parquet")
        )
        > 0
    )


def test_trained_model_labels_all_seasons(spark, small_dir, tmp_path):
    io_args = ["--input", small_dir, "--output", str(tmp_path)]
    main(["train", *io_args, "--season", "2020"])
    main(["label", *io_args, "--model", str(tmp_path)])
    labels = pd.read_parquet(tmp_path / "driver_labels.parquet")
    assert labels.groupby("season").is_training.all().to_dict() == {
        2019: False,
        2020: True,
    }
