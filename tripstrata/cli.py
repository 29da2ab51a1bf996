"""Command-line interface. Commands exit with code 1 if a task or check fails, so a scheduler can alert on it."""

from __future__ import annotations

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tripstrata.operators.outliers import EXACT, RANK_ERROR
from tripstrata.operators.validation import ValidationError, require_row_counts
from tripstrata.plans.bronze import DEFAULT_SOURCE, land_data_folder
from tripstrata.plans.consistency import check_consistency
from tripstrata.plans.dashboard import build_dashboard_panels
from tripstrata.plans.gold import refresh_outliers
from tripstrata.plans.medallion import (
    TaskFailed,
    check_row_counts,
    medallion_tasks,
    run_medallion,
    run_summary,
)
from tripstrata.plans.quality_report import build_quality_report, render_markdown
from tripstrata.plans.repairs import correct_trips, reload_month, withdraw_trips
from tripstrata.plans.trip_tables import TripTables
from tripstrata.queries import (
    cleaning,
    fares,
    incremental,
    marts,
    medallion,
    profiling,
    streams,
    transit,
    upkeep,
)
from tripstrata.session import build_session
from tripstrata.sources.lakehouse import Lakehouse
from tripstrata.sources.landing import LINEAGE_COLUMNS
from tripstrata.streaming.transit_feeds import TransitMedallion
from tripstrata.streaming.trip_changes import dedup_job, upsert_job
from tripstrata.streaming.trip_layers import medallion_job
from tripstrata.streaming.trip_metrics import (
    closed_windows_job,
    demand_by_window_job,
    trips_by_window_job,
)
from tripstrata.trips.cleaning import PER_FILE_DEDUP_IGNORE_COLUMNS

logger = logging.getLogger(__name__)

Command = Callable[[SparkSession, Namespace], None]

STREAMS = {
    "trips": medallion_job,
    "trips-once": dedup_job,
    "trip-updates": upsert_job,
    "trips-by-window": trips_by_window_job,
    "demand-by-window": demand_by_window_job,
    "closed-windows": closed_windows_job,
    "transit": TransitMedallion,
}


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of `tripstrata.queries`, keyed by name."""
    return {
        name: function
        for module in (
            medallion,
            profiling,
            cleaning,
            marts,
            fares,
            incremental,
            streams,
            transit,
            upkeep,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _open_tables(spark: SparkSession, args: Namespace) -> TripTables:
    return TripTables(Lakehouse.open(spark, args.root, args.name))


def _read_counts(path: str) -> dict[str, int]:
    return json.loads(Path(path).read_text())


def _land(spark: SparkSession, args: Namespace) -> None:
    """Copy trips and zones from a data folder into the landing area."""
    land_data_folder(_open_tables(spark, args), args.data_dir)


def _run(spark: SparkSession, args: Namespace) -> None:
    """Build bronze, silver and gold from the landed files, and optionally validate them."""
    tables = _open_tables(spark, args)
    settings = {
        name: getattr(args, name)
        for name in ("source", "rank_error", "ignore", "validate", "expected")
    }
    run_medallion(tables, medallion_tasks(tables, **settings), args.resume)
    run_summary(tables).show()


def _validate(spark: SparkSession, args: Namespace) -> None:
    """Check the saved tables against expected row counts, or against each other."""
    tables = _open_tables(spark, args)
    if args.expected:
        require_row_counts(check_row_counts(tables, args.expected))
    else:
        require_row_counts(check_consistency(tables, ignore=args.ignore))


def _reload(spark: SparkSession, args: Namespace) -> None:
    """Load one new or republished month through all layers."""
    tables = _open_tables(spark, args)
    reload_month(tables, args.month, args.source)
    refresh_outliers(tables, args.rank_error)


def _correct(spark: SparkSession, args: Namespace) -> None:
    """Load new and corrected trips through all layers."""
    tables = _open_tables(spark, args)
    correct_trips(tables, args.updates)
    refresh_outliers(tables, args.rank_error)


def _withdraw(spark: SparkSession, args: Namespace) -> None:
    """Permanently delete withdrawn trips from silver and gold."""
    tables = _open_tables(spark, args)
    withdraw_trips(tables, args.withdrawals)
    refresh_outliers(tables, args.rank_error)


def _report(spark: SparkSession, args: Namespace) -> None:
    """Print the data quality report for the raw table as Markdown."""
    print(render_markdown(build_quality_report(_open_tables(spark, args).raw.read())))


def _dashboard(spark: SparkSession, args: Namespace) -> None:
    """Write the dashboard panels to the gold table `dashboard`."""
    tables = _open_tables(spark, args)
    tables.lake.table("gold", "dashboard").overwrite(build_dashboard_panels(tables))


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Process newly landed files with a streaming job."""
    job = STREAMS[args.job](Lakehouse.open(spark, args.root, args.name))
    if args.every:
        job.start(args.every)
        spark.streams.awaitAnyTermination()
    else:
        job.drain()


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.out:
        df.write.parquet(args.out)
    else:
        df.show(args.rows, truncate=False)


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run a Spark SQL statement over the saved tables."""
    Lakehouse.open(spark, args.root, args.name).register_tables()
    _write_or_show(spark.sql(args.statement), args)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query over a data folder."""
    _write_or_show(get_named_queries()[args.query](spark, args.data_dir), args)


def _parser() -> ArgumentParser:
    parser = ArgumentParser(
        "tripstrata",
        description="Bronze, silver and gold tables for trips and transit feeds.",
    )
    parser.add_argument(
        "--master", help="such as 'local[8]'; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    lake, source, quartiles, checks, output = (
        ArgumentParser(add_help=False) for _ in range(5)
    )
    lake.add_argument(
        "root", help="the lakehouse's folder, on storage that every executor can reach"
    )
    lake.add_argument(
        "--name",
        default="cabs",
        help="the prefix of its three schemas (default: %(default)s)",
    )
    source.add_argument(
        "--source",
        default=DEFAULT_SOURCE,
        help="the label that raw rows carry in _source",
    )
    quartiles.add_argument(
        "--exact",
        dest="rank_error",
        action="store_const",
        const=EXACT,
        default=RANK_ERROR,
        help="use exact quartiles",
    )
    checks.add_argument(
        "--expect",
        dest="expected",
        type=_read_counts,
        help="a JSON file of row counts by table name",
    )
    checks.add_argument(
        "--per-file",
        dest="ignore",
        action="store_const",
        const=PER_FILE_DEDUP_IGNORE_COLUMNS,
        default=LINEAGE_COLUMNS,
        help="for sources without file_month: count a trip once in each landed file that holds it",
    )
    output.add_argument(
        "--out", help="save the whole result as Parquet in this new folder"
    )
    output.add_argument(
        "--rows", type=int, default=100, help="how many rows to print without --out"
    )

    def add_command(
        name: str, action: Command, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__, parents=parents
        )
        subparser.set_defaults(action=action)
        return subparser

    land = add_command("land", _land, lake)
    land.add_argument("data_dir", help="a folder with trips.parquet and zones.parquet")
    run = add_command("run", _run, lake, source, quartiles, checks)
    run.add_argument(
        "--resume",
        action="store_true",
        help="skip the tasks that are done and still have their tables",
    )
    run.add_argument(
        "--validate", action="store_true", help="end by checking that the layers agree"
    )
    add_command("validate", _validate, lake, checks)
    reload = add_command("reload", _reload, lake, source, quartiles)
    reload.add_argument(
        "month",
        type=date.fromisoformat,
        help="the month's first day, such as 2024-02-01",
    )
    correct = add_command("correct", _correct, lake, quartiles)
    correct.add_argument("updates", help="Parquet files of trip updates")
    withdraw = add_command("withdraw", _withdraw, lake, quartiles)
    withdraw.add_argument(
        "withdrawals", help="Parquet files of messages that withdraw trips"
    )
    add_command("report", _report, lake)
    add_command("dashboard", _dashboard, lake)
    stream = add_command("stream", _stream, lake)
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument(
        "--every",
        help="keep running, and look for files at an interval such as '1 minute'",
    )
    sql = add_command("sql", _sql, lake, output)
    sql.add_argument(
        "statement", help="such as 'SELECT * FROM cabs_gold.trips_by_hour'"
    )
    query = add_command("query", _query, output)
    query.add_argument(
        "query",
        choices=sorted(get_named_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    query.add_argument("data_dir", help="a folder with one <input>.parquet per input")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tripstrata").setLevel(logging.INFO)
    try:
        args.action(build_session(master=args.master), args)
    except TaskFailed as exc:
        logger.error("%s; outcomes: %s", exc, exc.outcomes, exc_info=exc.__cause__)
        return 1
    except ValidationError as exc:
        logger.error("%s", exc)
        return 1
    return 0
