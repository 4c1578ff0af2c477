"""Resumable end-to-end pipeline: ingestion, cleaning and reporting."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache, partial
from itertools import dropwhile

from pyspark.sql import DataFrame

from stintwise.analytics.scorecard import DRIVER_METRICS_SCHEMA
from stintwise.files import Journal, Location
from stintwise.plans.ingest import (
    EXPORT_FOLDERS,
    STORED_FOLDER,
    ingest,
    read_ingested_laps,
    judge_sessions,
    log_skipped_sessions,
)
from stintwise.plans.lap_facts import FACTS_FOLDER, build_lap_facts
from stintwise.plans.reports import (
    CLUSTERS_FOLDER,
    METRICS_FOLDER,
    write_driver_reports,
)
from stintwise.session import run_concurrently
from stintwise.sources.csv_files import read_csv
from stintwise.sources.tables import Tables

log = logging.getLogger(__name__)

_INPUT_TABLES = ("landed_laps", "event_schedule", "track_types")


@dataclass(frozen=True)
class SeasonRun:
    """Pipeline result: the stored driver metrics, per-stage summaries and the stages executed in this run."""

    metrics: DataFrame
    summaries: dict[str, dict]
    executed: list[str]


@dataclass(frozen=True)
class _Stage:
    name: str
    outputs: tuple[str, ...]
    run: Callable[[], dict]


def _build_stages(
    source: Tables, output_dir: str, seasons: Sequence[int] | None
) -> list[_Stage]:
    output_tables = Tables(source.spark, output_dir)
    get_sessions = cache(partial(judge_sessions, source, seasons=seasons))

    def run_ingest(session_type: str) -> dict:
        ingested = ingest(source, output_dir, session_type, seasons, get_sessions())
        return {"rows": ingested.rows, "skipped": ingested.skipped}

    def run_cleaning() -> dict:
        return {
            "rows": build_lap_facts(
                read_ingested_laps(source.spark, output_dir),
                source.track_types,
                output_dir,
            ).rows
        }

    def run_reports() -> dict:
        return {"rows": write_driver_reports(output_tables.lap_facts, output_dir).rows}

    exports = EXPORT_FOLDERS.items()
    return [
        *(
            _Stage(
                name,
                (name, f"{STORED_FOLDER}/{name}"),
                partial(run_ingest, session_type),
            )
            for session_type, name in exports
        ),
        _Stage("lap_facts", (FACTS_FOLDER, "lap_facts.parquet"), run_cleaning),
        _Stage("reports", (METRICS_FOLDER, CLUSTERS_FOLDER), run_reports),
    ]


class _Progress:
    """Checkpoint of the stages completed for the given inputs, persisted in the output folder's journal."""

    def __init__(self, folder: Location, inputs: dict) -> None:
        self._folder, self._inputs = folder, inputs
        self._journal = Journal(folder / "_progress")
        checkpoint = self._journal.read(self._journal.newest())
        self.finished: dict[str, dict] = (
            checkpoint["finished"] if checkpoint.get("inputs") == inputs else {}
        )

    def is_finished(self, stage: _Stage) -> bool:
        """Return whether the stage completed and its output sizes still match the checkpoint."""
        return stage.name in self.finished and self.finished[stage.name][
            "bytes"
        ] == self._sizes(stage)

    def withdraw(self, stages: Sequence[_Stage]) -> None:
        """Mark stages as incomplete. Must be called before any of their output is modified."""
        for stage in stages:
            self.finished.pop(stage.name, None)
        self._record()

    def finish(self, stage: _Stage, summary: dict) -> None:
        """Mark a stage as complete once its output is fully written."""
        self.finished[stage.name] = summary | {"bytes": self._sizes(stage)}
        self._record()

    def _sizes(self, stage: _Stage) -> list[int | None]:
        return [(self._folder / name).size() for name in stage.outputs]

    def _record(self) -> None:
        self._journal.add(
            self._journal.newest() + 1,
            {"inputs": self._inputs, "finished": self.finished},
        )


def run_season(
    source: Tables, output_dir: str, seasons: Sequence[int] | None = None
) -> SeasonRun:
    """Run all stages in order. Each writes its output under `output_dir`, where the next one reads it.

    A restart resumes after the last completed stage, unless the input files or `seasons` have changed.
    `seasons` only filters ingestion; downstream stages process every season exported to `output_dir`.
    """
    fingerprints = run_concurrently(
        source.spark, *(source.location(name).fingerprint for name in _INPUT_TABLES)
    )
    inputs = {
        "tables": dict(zip(_INPUT_TABLES, fingerprints, strict=True)),
        "seasons": None if seasons is None else sorted(set(seasons)),
    }
    progress = _Progress(Location(source.spark, output_dir), inputs)
    pending_stages = list(
        dropwhile(progress.is_finished, _build_stages(source, output_dir, seasons))
    )
    progress.withdraw(pending_stages)
    for name, summary in progress.finished.items():
        log_skipped_sessions(summary.get("skipped", []))
        log.info("Stage %s was already finished, with %d rows", name, summary["rows"])

    for stage in pending_stages:
        summary = stage.run()
        progress.finish(stage, summary)
        log.info("Stage %s finished with %d rows", stage.name, summary["rows"])

    metrics = read_csv(
        source.spark, f"{output_dir}/{METRICS_FOLDER}", DRIVER_METRICS_SCHEMA
    )
    return SeasonRun(
        metrics, progress.finished, [stage.name for stage in pending_stages]
    )
