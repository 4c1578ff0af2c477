"""The command line: one subcommand per job."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from stintwise.analytics.cluster_model import ClusterModel
from stintwise.analytics.profiles import driver_features
from stintwise.functions.racing import RACE, SCORED_SESSIONS
from stintwise.plans.exploration import driver_lap_trend, explore, race_lap_table
from stintwise.plans.ingest import ingest, read_ingested_laps, judge_sessions
from stintwise.plans.lap_facts import build_lap_facts, export_lap_facts
from stintwise.plans.latest_laps import LatestLaps
from stintwise.plans.old_exports import import_exports
from stintwise.plans.refresh import StoredFacts
from stintwise.plans.reports import (
    write_cluster_report,
    write_driver_reports,
    write_pace_cube,
    write_reports_from_csv,
)
from stintwise.plans.revisions import (
    read_laps_as_of,
    write_correction_history,
    write_repaired_laps,
)
from stintwise.plans.season import run_season
from stintwise.plans.star_schema import StarSchema
from stintwise.queries import catalogue
from stintwise.session import session_builder
from stintwise.sources.csv_files import scan_lap_facts, scan_raw_laps
from stintwise.sources.tables import Tables
from stintwise.streaming.drivers import DriverPace, DriverRuns, StintDegradation
from stintwise.streaming.ingest import LapIngest
from stintwise.streaming.live import read_feed_stream
from stintwise.streaming.sessions import (
    FastestLapHistory,
    SessionLeaderboard,
    TrackWindows,
)
from stintwise.workspace import stage, write_table

log = logging.getLogger(__name__)

LIVE_TABLES = {
    "laps": LapIngest,
    "leaderboard": SessionLeaderboard,
    "fastest-laps": FastestLapHistory,
    "track-windows": TrackWindows,
    "driver-pace": DriverPace,
    "stint-degradation": StintDegradation,
    "driver-runs": DriverRuns,
}


def _ingest(source: Tables, options: argparse.Namespace) -> None:
    """Export the feed's quick race and qualifying laps as CSV."""
    sessions = judge_sessions(source, options.sessions, options.seasons)
    for session_type in options.sessions:
        ingest(source, options.output, session_type, options.seasons, sessions)


def _clean(source: Tables, options: argparse.Namespace) -> None:
    """Build the lap fact table from raw exports in Parquet or CSV."""
    if options.csv:
        raw = stage(scan_raw_laps(source.spark, options.csv))
    else:
        raw = (
            source.raw_laps
            if source.location("race_laps").exists()
            else read_ingested_laps(source.spark, source.folder)
        )
    build_lap_facts(raw, source.track_types, options.output)


def _reports(source: Tables, options: argparse.Namespace) -> None:
    """Write the driver metrics and the cluster report from the lap fact table."""
    if options.csv:
        write_reports_from_csv(source.spark, options.csv, options.output)
    else:
        write_driver_reports(source.lap_facts, options.output)


def _clusters(source: Tables, options: argparse.Namespace) -> None:
    """Write only the cluster report."""
    facts = (
        stage(scan_lap_facts(source.spark, options.csv))
        if options.csv
        else source.lap_facts
    )
    write_cluster_report(facts, options.output)


def _season(source: Tables, options: argparse.Namespace) -> None:
    """Run ingest, clean and reports in order, going on after the last finished stage."""
    run_season(source, options.output, options.seasons)


def _explore(source: Tables, options: argparse.Namespace) -> None:
    """Show the consistency table of one session, its laps, or one driver's lap trend in it."""
    if options.driver:
        table = driver_lap_trend(
            source, options.season, options.event, options.driver, options.session
        )
    elif options.laps:
        table = race_lap_table(source, options.season, options.event, options.session)
    else:
        table = explore(source, options.season, options.event, options.session).drivers
    table.show(options.rows, truncate=False)


def _dashboard(source: Tables, options: argparse.Namespace) -> None:
    """Write the lap facts as CSV, and the pace cube."""
    export_lap_facts(source.lap_facts, options.output)
    write_pace_cube(source.lap_facts, options.output)


def _star(source: Tables, options: argparse.Namespace) -> None:
    """Load the lap facts into the dashboard's star schema, season by season."""
    StarSchema(source.spark, options.output).load(
        source.lap_facts, source.event_schedule
    )


def _history(source: Tables, options: argparse.Namespace) -> None:
    """Store every version of every lap."""
    write_correction_history(source.landed_laps, options.output)


def _recall(source: Tables, options: argparse.Namespace) -> None:
    """Show the laps as they stood at a moment, from a stored history."""
    read_laps_as_of(source.spark, source.folder, options.moment).show(options.rows)


def _repair(source: Tables, options: argparse.Namespace) -> None:
    """Store the current laps with their lost times restored."""
    write_repaired_laps(source.landed_laps, options.output)


def _import(source: Tables, options: argparse.Namespace) -> None:
    """Load old CSV exports, and quarantine their damaged lines."""
    import_exports(source.export_lines, options.output)


def _upsert(source: Tables, options: argparse.Namespace) -> None:
    """Merge a delivery of landed laps into the stored table of current laps."""
    changed = LatestLaps(source.spark, options.output).merge(source.landed_laps)
    log.info("Inserted or replaced %d laps", changed.count())


def _refresh(source: Tables, options: argparse.Namespace) -> None:
    """Bring a stored fact table in line with the raw exports."""
    changes = StoredFacts(source.spark, options.output).refresh(
        source.raw_laps, source.track_types
    )
    changes.groupBy("season", "change_type").count().show()


def _train(source: Tables, options: argparse.Namespace) -> None:
    """Save the cluster model of one season."""
    ClusterModel.fit(driver_features(source.complete_laps), options.season).save(
        source.spark, options.output
    )


def _label(source: Tables, options: argparse.Namespace) -> None:
    """Label every season's drivers with a saved cluster model."""
    labelled = ClusterModel.load(source.spark, options.model).label(
        driver_features(source.complete_laps)
    )
    write_table(labelled, f"{options.output}/driver_labels.parquet")


def _live(source: Tables, options: argparse.Namespace) -> None:
    """Keep a live table up to date with the landed feed."""
    table = LIVE_TABLES[options.table](
        source.spark, f"{options.output}/{options.table}"
    )
    feed = read_feed_stream(
        source.spark, source.location("landed_laps").path, options.max_files
    )
    table.start(feed, options.every).awaitTermination()


def _query(source: Tables, options: argparse.Namespace) -> None:
    """Run a named query, and show its first rows or store all of them."""
    result = catalogue()[options.name](source.spark, source.folder)
    if options.output:
        write_table(result, f"{options.output}/{options.name}.parquet")
    else:
        result.show(options.rows)


def parser() -> argparse.ArgumentParser:
    """The parser of all subcommands."""
    root = argparse.ArgumentParser(
        prog="stintwise", description="Lap-timing analytics on Apache Spark."
    )
    commands = root.add_subparsers(required=True, metavar="command")

    def command(run: Callable, writes: bool = True) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        sub.set_defaults(run=run)
        sub.add_argument(
            "--input", required=True, help="the folder that holds the input tables"
        )
        if writes:
            sub.add_argument("--output", required=True, help="the folder to write into")
        else:
            sub.add_argument(
                "--rows", type=int, default=40, help="how many rows to show"
            )
        return sub

    ingesting = command(_ingest)
    whole_season = command(_season)
    ingesting.add_argument(
        "--sessions", nargs="+", choices=SCORED_SESSIONS, default=SCORED_SESSIONS
    )
    for sub in (ingesting, whole_season):
        sub.add_argument(
            "--seasons", nargs="+", type=int, help="default: every season in the feed"
        )
    for sub in map(command, (_clean, _reports, _clusters)):
        sub.add_argument(
            "--csv",
            nargs="+",
            help="CSV files to read the laps from, instead of the input folder",
        )
    for run in (_dashboard, _star, _history, _repair, _import, _upsert, _refresh):
        command(run)
    command(_recall, writes=False).add_argument(
        "moment", type=datetime.fromisoformat, help="such as 2024-03-03T15:00Z"
    )
    command(_train).add_argument("--season", type=int, help="default: the earliest")
    command(_label).add_argument(
        "--model", required=True, help="the output folder of the train command"
    )

    exploring = command(_explore, writes=False)
    exploring.add_argument("--season", type=int, required=True)
    exploring.add_argument(
        "--event", required=True, help="part of the event's name, location or country"
    )
    exploring.add_argument("--session", default=RACE)
    exploring.add_argument("--driver", help="show this driver's laps instead")
    exploring.add_argument(
        "--laps", action="store_true", help="show all quick laps instead"
    )

    live = command(_live)
    live.add_argument("table", choices=LIVE_TABLES)
    live.add_argument(
        "--every", help="such as '30 seconds'; default: catch up, then stop"
    )
    live.add_argument("--max-files", type=int, help="the most files per micro-batch")

    query = command(_query, writes=False)
    query.add_argument(
        "name", choices=sorted(catalogue()), metavar="name", help="one of: %(choices)s"
    )
    query.add_argument("--output", help="store the result in this folder as Parquet")
    return root


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one subcommand."""
    options = parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("stintwise").setLevel(logging.INFO)
    options.run(Tables(session_builder().getOrCreate(), options.input), options)
