"""The command line: run a batch job, a streaming job or a named query from paths to an output folder.

The exit status is 0 on success, 2 for a bad argument and 3 when a data gate stopped the run.
"""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from rainfare.fleet.trips import get_valid_trips
from rainfare.operators.gates import GateError
from rainfare.plans.archive import EventArchive
from rainfare.plans.backfill import EnrichedTripTable
from rainfare.plans.current_trips import CurrentTrips
from rainfare.plans.evolving_trips import EvolvingTripTable
from rainfare.plans.monthly import run_month
from rainfare.plans.outboxes import CommandOutbox, ReceiptRecovery
from rainfare.plans.quarantine import TripStore
from rainfare.plans.receipt_store import ReceiptStore
from rainfare.plans.reporting import REVENUE_INPUTS, publish_city_revenue
from rainfare.policy import DEFAULT_LIMITS, DEFAULT_PERIOD, Limits, Period, TripPolicy
from rainfare.registry import named_queries
from rainfare.session import build_session
from rainfare.sinks.datasets import Dataset
from rainfare.sinks.tables import NothingWrittenError
from rainfare.sources.catalog import read_table
from rainfare.streaming.catalog import STREAM_JOBS

EXIT_QUALITY_GATE_FAILED = 3
_MAX_DISPLAY_ROWS = 100

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]


def monthly(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Validate a month of trips and weather, quarantine what fails, enrich the rest and report."""
    return run_month(spark, args.trips, args.weather, args.output, args.policy).report


def backfill(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Store the period's accepted trips by date with one weather series, leaving other dates untouched."""
    trips = read_table(spark, args.data, "taxi_trips")
    exports = read_table(spark, args.data, "weather_files")
    table = EnrichedTripTable(spark, args.output)
    table.store(trips, exports, args.series, args.policy)
    return table.daily_summary()


def load_trips(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Split a trip file into a new accepted table and a quarantine that can be replayed."""
    store = TripStore(spark, args.output)
    store.load(spark.read.parquet(args.trips), args.policy)
    return store.census()


def load_deliveries(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load a folder of trip files whose schemas drift into one validated table, and show how its schema changed."""
    table = EvolvingTripTable(spark, args.output, dict(args.rename), args.policy)
    table.load_folder(args.trips)
    return table.history().filter("size(changes) > 0").orderBy("entry_number")


def replay_quarantine(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Judge the quarantine of load-trips under another policy, and release the trips that now pass."""
    store = TripStore(spark, args.output)
    store.replay(args.policy)
    return store.census()


def archive_events(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Add a piece of the fleet's log to the archive, and compact that by region and event date."""
    archive = EventArchive(spark, args.output)
    archive.archive(read_table(spark, args.data, "fleet_events"))
    archive.compact(read_table(spark, args.data, "cities"))
    return archive.inventory()


def merge_trips(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge a piece of the fleet's log into the table of current trips."""
    trips = CurrentTrips(spark, args.output)
    trips.apply(read_table(spark, args.data, "fleet_events"))
    return trips.table.read()


def issue_receipts(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Add missing and corrected receipts to the receipt store, each with one delivery task."""
    store = ReceiptStore(spark, args.output)
    store.start_from(read_table(spark, args.data, "receipts"))
    store.issue(get_valid_trips(read_table(spark, args.data, "fleet_events")))
    return store.outbox.read()


def recover_receipts(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Queue undelivered receipts again under their first key, and dead-letter those that were refused."""
    inputs = (read_table(spark, args.data, table) for table in ReceiptRecovery.inputs)
    return ReceiptRecovery(spark, args.output).run(*inputs)


def resend_commands(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Queue unacknowledged vehicle commands again, at doubling intervals, until they expire."""
    inputs = (read_table(spark, args.data, table) for table in CommandOutbox.inputs)
    return CommandOutbox(spark, args.output).run(*inputs)


def publish_revenue(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Replace the reporting table of daily revenue and refunds per city, in dollars."""
    return publish_city_revenue(
        *(read_table(spark, args.data, table) for table in REVENUE_INPUTS), args.output
    )


def stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Start or resume a streaming job on a folder of arriving Parquet files."""
    job = STREAM_JOBS[args.job].from_data_folder(spark, args.data, args.output)
    job.start(args.inbox, args.every).awaitTermination()
    try:
        return job.result()
    except NothingWrittenError as empty:
        print(f"no files have arrived yet, so {empty}", file=sys.stderr)
        return None


def query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a named query and store its result, under its name, in the output folder."""
    stored = Dataset(spark, args.output, args.name)
    stored.replace(named_queries()[args.name](spark, args.data))
    return stored.read()


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and show the first rows of its result. A session that was already open stays open."""
    args = parse_arguments(argv)
    if args.command == "list":
        for name, function in named_queries().items():
            print(f"{name:32}{inspect.getdoc(function).splitlines()[0]}")
        return 0

    callers_session = SparkSession.getActiveSession()
    spark = callers_session or build_session(f"rainfare {args.command}")
    try:
        if (result := args.run(spark, args)) is not None:
            result.show(_MAX_DISPLAY_ROWS, truncate=False)
    except GateError as stop:
        print(f"stopped by {stop}", file=sys.stderr)
        return EXIT_QUALITY_GATE_FAILED
    finally:
        if callers_session is None:
            spark.stop()
    return 0


def parse_arguments(argv: Sequence[str] | None) -> argparse.Namespace:
    """The command's arguments, with a checked ``policy`` if it takes one. This needs no session."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if "start_date" in args:
        try:
            period = Period(args.start_date, args.end_date, args.time_zone)
            limits = Limits(
                args.max_distance_miles, args.max_duration_hours, args.max_speed_mph
            )
        except ValueError as error:
            parser.error(str(error))
        args.policy = TripPolicy(period, limits)
    return args


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rainfare", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    data = _build_path_parser(
        "--data", "folder with the input tables, each called <table>.parquet"
    )
    trips = _build_path_parser("--trips", "Parquet file or folder of trips")
    weather = _build_path_parser(
        "--weather", "CSV export of one location, or a folder or glob of them"
    )
    inbox = _build_path_parser("--inbox", "folder in which Parquet files arrive")
    output = _build_path_parser("--output", "folder for the job's datasets")
    policy = _build_policy_parser()

    def add(run: Command, *options: argparse.ArgumentParser) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        command = commands.add_parser(
            name, help=run.__doc__, description=run.__doc__, parents=[*options, output]
        )
        command.set_defaults(run=run)
        return command

    add(monthly, trips, weather, policy)
    add(backfill, data, policy).add_argument(
        "--series", required=True, help="weather series to attach"
    )
    add(load_trips, trips, policy)
    add(load_deliveries, trips, policy).add_argument(
        "--rename",
        nargs=2,
        action="append",
        default=[],
        metavar=("OLD", "NEW"),
        help="a column that changed its name",
    )
    add(replay_quarantine, policy)
    add(archive_events, data)
    add(merge_trips, data)
    add(issue_receipts, data)
    add(recover_receipts, data)
    add(resend_commands, data)
    add(publish_revenue, data)
    streaming = add(stream, inbox, data)
    streaming.add_argument("job", choices=STREAM_JOBS)
    streaming.add_argument(
        "--every",
        help="keep running and look for files this often, for example '1 minute'",
    )
    add(query, data).add_argument(
        "name", choices=named_queries(), metavar="NAME", help="see the command list"
    )
    commands.add_parser("list", help="List the named queries.")
    return parser


def _build_path_parser(flag: str, meaning: str) -> argparse.ArgumentParser:
    option = argparse.ArgumentParser(add_help=False)
    option.add_argument(flag, required=True, metavar="PATH", help=meaning)
    return option


def _build_policy_parser() -> argparse.ArgumentParser:
    options = argparse.ArgumentParser(add_help=False)
    group = options.add_argument_group("trip policy")
    group.add_argument(
        "--start-date",
        default=DEFAULT_PERIOD.start_date,
        help="first date (%(default)s)",
    )
    group.add_argument(
        "--end-date",
        default=DEFAULT_PERIOD.end_date,
        help="first date after it (%(default)s)",
    )
    group.add_argument(
        "--time-zone",
        default=DEFAULT_PERIOD.time_zone,
        help="of the trips' clocks (%(default)s)",
    )
    for name, default in vars(DEFAULT_LIMITS).items():
        group.add_argument(
            f"--{name.replace('_', '-')}",
            type=float,
            default=default,
            help="(%(default)s)",
        )
    return options
