"""The command line: ``python -m gantrywatch COMMAND``, or the same through ``spark-submit``."""

import argparse
import datetime
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gantrywatch import queries, schemas
from gantrywatch.functions.lines import filter_accepted
from gantrywatch.operators.tracks import cohort_tracks
from gantrywatch.plans import adhoc, loading, maintenance
from gantrywatch.plans.analyses import ANALYSES
from gantrywatch.plans.runner import run_task
from gantrywatch.plans.tasks import TaskError, load_task
from gantrywatch.session import build_session
from gantrywatch.sources.compaction import (
    DEFAULT_FILE_BYTES,
    Compacted,
    compact_small_files,
)
from gantrywatch.sources.database import Database
from gantrywatch.sources.results import ResultStore
from gantrywatch.sources.text import read_tsv
from gantrywatch.sources.warehouse import Warehouse
from gantrywatch.streaming import alerts, boards, ingest, journeys, speed
from gantrywatch.streaming.feed import open_feed
from gantrywatch.streaming.job import DEFAULT_INTERVAL

logger = logging.getLogger(__name__)

LIVE_JOBS = {
    "road": speed.LiveRoad,
    "event-time-speed": speed.EventTimeSpeed,
    "alerts": alerts.WatchlistAlerts,
    "edited-alerts": alerts.EditedWatchlistAlerts,
    "warehouse": ingest.WarehouseIngest,
    "ingest": ingest.PassageIngest,
    "deduplicate": ingest.Deduplicate,
    "last-seen": ingest.CarLastSeen,
    "presence": ingest.PresenceIndex,
    "silent-cameras": boards.SilentCameras,
    "top-roads": boards.AreaTopRoads,
    "trips": journeys.Trips,
    "route-counts": journeys.RouteCounts,
    "area-overlap": journeys.AreaOverlap,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if a task is unknown or unusable."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("gantrywatch").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"gantrywatch {args.command}"
    )
    database = Database.from_settings(spark) if args.jdbc else None
    try:
        args.run(Warehouse(spark, args.warehouse, args.catalog, database), args)
    except TaskError as error:
        logger.error("%s", error)
        return 1
    return 0


def get_predefined_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The functions of ``gantrywatch.queries`` that take a session and a folder, by name."""
    found = pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
    modules = (importlib.import_module(info.name) for info in found)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "folder"]
    }


def _task(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Run a task and store its results under its id."""
    store = ResultStore(warehouse.spark, args.results, warehouse.database)
    for name, rows in run_task(warehouse, store, args.task_id, args.analysis).items():
        print(name)
        adhoc.preview(rows)


def _load(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Replace the passage and registry tables by tab-separated files."""
    loading.load_warehouse(warehouse, args.passages, args.registry, args.quarantine)


def _merge(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Upsert late and corrected passage files into the passage table."""
    maintenance.merge_late_uploads(warehouse, args.uploads, args.quarantine)


def _expire(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Erase the passages before a day, except those of watched cars, and keep their totals."""
    maintenance.expire_passages(warehouse, args.first_kept_day)


def _compact(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Merge each day's small passage files, and report the files and bytes before and after."""
    table = warehouse.partitioned_passages()
    for row in (Compacted._fields, *compact_small_files(table, args.file_bytes)):
        print(*row, sep="\t")
    if args.settle:
        table.settle()


def _index(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Merge passage files into a task's buckets of the presence index in the configured database."""
    database = Database.from_settings(warehouse.spark)
    lines = read_tsv(warehouse.spark, args.passages)
    task = load_task(database.read(schemas.TASKS), args.task_id)
    loading.quarantine_lines(lines, args.passages, args.quarantine)
    maintenance.extend_database_index(database, filter_accepted(lines), task)


def _normalize(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Write the passages as a typed table, and the unusable ones to a quarantine."""
    loading.store_normalized(warehouse.passages(), args.folder)


def _export(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Write the passages and the registry as tab-separated files."""
    loading.export_text_files(warehouse, args.folder)


def _publish(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Append daily totals per area to a table of the configured database."""
    loading.publish_area_flow(
        warehouse.passages(args.days),
        Database.from_settings(warehouse.spark),
        args.table,
    )


def _tracks(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """List the tracks of the cars that passed a monitor."""
    days = (args.first_day, args.last_day)
    if args.files:
        passage_files, quarantine = args.files
        _write_or_preview(
            loading.cohort_tracks_from_files(
                warehouse.spark, passage_files, args.monitor, days, quarantine
            ),
            args,
        )
    else:
        _write_or_preview(cohort_tracks(warehouse.passages(days), args.monitor), args)


def _query(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Run a ready-made query over the warehouse folder."""
    _write_or_preview(
        get_predefined_queries()[args.name](warehouse.spark, warehouse.folder), args
    )


def _sql(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Run SQL over the named tables and intermediate results."""
    _write_or_preview(adhoc.run_sql(warehouse, args.statement, dict(args.bind)), args)


def _stream(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Start or resume a live job."""
    spark, kind = warehouse.spark, LIVE_JOBS[args.job]
    stored_list = partial(warehouse.table, schemas.WATCHLIST)
    inputs = {
        "watchlist": (
            partial(alerts.read_watchlist, spark, args.watchlist)
            if args.watchlist
            else stored_list
        ),
        "edits": partial(warehouse.table, schemas.WATCHLIST_EDITS),
        "registry": warehouse.registry,
        "areas": warehouse.areas,
        "warehouse": warehouse,
        "route": args.route,
        "file_bytes": args.file_bytes,
        "echo": args.echo,
    }
    needed = inputs.keys() & inspect.signature(kind).parameters
    job = kind(spark, args.folder, **{name: inputs[name] for name in needed})
    feed = open_feed(spark, args.source, **dict(args.option))
    if args.catch_up:
        adhoc.preview(job.catch_up(feed))
    else:
        job.run(feed, args.interval)


def _write_or_preview(rows: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        rows.write.parquet(args.output)
    else:
        adhoc.preview(rows, args.rows, keep_order=args.command == "sql")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="gantrywatch", description="Analytics for road checkpoint cameras."
    )
    parser.add_argument(
        "--warehouse",
        default=".",
        metavar="FOLDER",
        help="where the tables lie, as NAME.parquet",
    )
    parser.add_argument(
        "--catalog",
        metavar="DATABASE",
        help="the catalog database of the passages and the registry",
    )
    parser.add_argument(
        "--jdbc",
        action="store_true",
        help="use the database for tasks, areas and results",
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def command(
        run: Callable, *positionals: str, returns_rows: bool = False
    ) -> argparse.ArgumentParser:
        options = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        options.set_defaults(run=run)
        for positional in positionals:
            options.add_argument(positional)
        if returns_rows:
            options.add_argument(
                "--output",
                metavar="FOLDER",
                help="write all rows to this new Parquet folder",
            )
            options.add_argument(
                "--rows", type=int, default=20, help="otherwise print this many"
            )
        return options

    pair = {"nargs": 2, "action": "append", "default": [], "metavar": ("NAME", "VALUE")}
    file_bytes = {
        "type": int,
        "default": DEFAULT_FILE_BYTES,
        "help": "up to what size small files are merged",
    }

    task = command(_task)
    task.add_argument("task_id", type=int)
    task.add_argument("results", help="the folder of the result tables")
    task.add_argument(
        "--analysis", choices=ANALYSES, help="run this instead of the task's own type"
    )

    command(_load, "passages", "registry", "quarantine")
    command(_merge, "uploads", "quarantine")
    command(_expire).add_argument("first_kept_day", type=datetime.date.fromisoformat)
    compact = command(_compact)
    compact.add_argument("--file-bytes", **file_bytes)
    compact.add_argument(
        "--settle",
        action="store_true",
        help="also bring all rows into the plain folders",
    )
    command(_index, "passages", "quarantine").add_argument("task_id", type=int)
    command(_normalize, "folder")
    command(_export, "folder")
    command(_publish, "table").add_argument(
        "--days", nargs=2, metavar=("FIRST", "LAST")
    )

    tracks = command(_tracks, "monitor", "first_day", "last_day", returns_rows=True)
    tracks.add_argument(
        "--files",
        nargs=2,
        metavar=("PASSAGES", "QUARANTINE"),
        help="read text files instead",
    )

    names = sorted(get_predefined_queries())
    command(_query, returns_rows=True).add_argument(
        "name", choices=names, metavar="name", help=", ".join(names)
    )
    command(_sql, "statement", returns_rows=True).add_argument(
        "--bind", help="a value for :NAME", **pair
    )

    stream = command(_stream)
    stream.add_argument("job", choices=LIVE_JOBS)
    stream.add_argument(
        "source",
        help="kafka://BROKERS/TOPICS, lines:FOLDER, or a path of Parquet messages",
    )
    stream.add_argument("folder", help="where the job keeps its tables and checkpoints")
    stream.add_argument(
        "--watchlist",
        metavar="FILE",
        help="a text file of plates, instead of the warehouse's list",
    )
    stream.add_argument(
        "--route", nargs="+", default=queries.MAIN_ROUTE, metavar="MONITOR"
    )
    stream.add_argument(
        "--interval", default=DEFAULT_INTERVAL, help="the time between batches"
    )
    stream.add_argument("--file-bytes", **file_bytes)
    stream.add_argument(
        "--echo",
        action="store_true",
        help="print the first speeds or alerts of every batch",
    )
    stream.add_argument(
        "--catch-up",
        action="store_true",
        help="stop at the end of the feed and print the result",
    )
    stream.add_argument("--option", help="an option for Spark's stream reader", **pair)
    return parser
