"""The command line: `python -m tillwind --help`.

`query` runs any ready-made query once. The other commands are the jobs to schedule: they keep
their tables under `--output` from run to run, or with `--database` in the database that the
environment names.
"""

import argparse
import logging
import os
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tillwind.catalog import QUERIES
from tillwind.plans import pull
from tillwind.plans.bakery import audit, jobs
from tillwind.plans.customers.live_view import publish_live_view
from tillwind.plans.customers.star import Star
from tillwind.plans.customers.stretches import CLOSING_WEEK
from tillwind.plans.customers.view import publish_customer_360
from tillwind.plans.deaths.assembly import assemble_register
from tillwind.plans.deaths.yearly import load_yearly
from tillwind.plans.weather import loads, resume
from tillwind.plans.weather.database import WeatherDatabase, location_table
from tillwind.plans.weather.readings import FEEDS
from tillwind.session import build_session
from tillwind.sinks.compaction import TARGET_FILE_BYTES, compact_files
from tillwind.sinks.database import Connection, DatabaseTable, GuardedTable
from tillwind.sinks.table import Table
from tillwind.sources.tables import read_table, table_path
from tillwind.streaming.jobs import STREAM_JOBS, start_job
from tillwind.streaming.runner import await_termination

Command = Callable[[SparkSession, argparse.Namespace], DataFrame]


def _connection_from_env() -> Connection:
    """The database named by TILLWIND_JDBC_URL, so that no login shows among a process's arguments."""
    if "TILLWIND_JDBC_URL" not in os.environ:
        raise SystemExit(
            "set TILLWIND_JDBC_URL, and if need be TILLWIND_JDBC_USER and TILLWIND_JDBC_PASSWORD"
        )
    login = {
        name: os.environ.get(f"TILLWIND_JDBC_{name.upper()}")
        for name in ("user", "password", "driver")
    }
    return Connection(
        os.environ["TILLWIND_JDBC_URL"],
        {name: value for name, value in login.items() if value},
    )


def query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a ready-made query and store its result."""
    table = Table(spark, f"{args.output}/{args.name}")
    table.replace(QUERIES[args.name](spark, args.data))
    return table.read()


def bakery_report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Replace the ten tables of the bakery analysis."""
    return jobs.run_report(spark, table_path(args.data, "bakery_sales"), args.output)


def bakery_audit(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Audit the till lines and store the offending ones."""
    return audit.run_audit(read_table(spark, args.data, "bakery_sales"), args.output)


def bakery_clean(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish the sound till lines and quarantine the rest."""
    return audit.publish_clean(
        read_table(spark, args.data, "bakery_sales"), args.output
    )


def customer_360(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rebuild and publish the view customer360.customer360."""
    star = Star.read(spark, args.data)
    return publish_customer_360(
        star, f"{args.output}/customer360", args.closing_week, args.whole_orders
    )


def customer_360_live(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish the view customer360.customer360_live, which follows the tables of the data folder."""
    return publish_live_view(spark, args.data, args.closing_week)


def load_deaths(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Replace the yearly table of deaths."""
    name = "yearly_deaths"
    quarantine = Table(spark, f"{args.output}/deaths_quarantine")
    table = (
        DatabaseTable(spark, _connection_from_env(), name)
        if args.database
        else Table(spark, f"{args.output}/{name}")
    )
    return load_yearly(
        read_table(spark, args.data, "death_responses"), table, quarantine, args.strict
    )


def assemble_deaths(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Assemble one copy of the register and list the pages that must be requested again."""
    return assemble_register(
        read_table(spark, args.data, "death_responses"), args.output, strict=args.strict
    )


def load_locations(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Replace the database's table of locations."""
    table = GuardedTable(
        location_table(spark, _connection_from_env()),
        Table(spark, f"{args.output}/overlong_locations"),
    )
    table.replace(read_table(spark, args.data, "postal_locations"))
    return table.read()


def load_feed(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Append all landed answers of one weather feed to its table."""
    (feed,) = [feed for feed in FEEDS if feed.name == args.feed]
    responses = read_table(spark, args.data, feed.responses)
    if args.database:
        database = WeatherDatabase(spark, _connection_from_env(), args.output)
        database.load(responses, feed, args.strict)
        return database.table(feed).read()
    table = Table(spark, f"{args.output}/{feed.table}")
    quarantine = Table(spark, f"{args.output}/{feed.name}_rejects")
    loads.load_feed(responses, feed, table, quarantine, args.strict)
    return table.read()


def collect_weather(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Poll the weather services for the database's locations and append the readings there."""
    configured = pull.live_services()
    services = {
        feed: configured[feed.name] for feed in FEEDS if feed.name in configured
    }
    if not services:
        raise SystemExit("no weather service is configured")
    database = WeatherDatabase(spark, _connection_from_env(), args.output)
    database.collect(services, dict.fromkeys(services, datetime.now(UTC)))
    return database.read(services)


def compact(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge the small files of a stored table."""
    table = Table(spark, f"{args.output}/{args.table}")
    compact_files(table, args.file_bytes)
    return table.read()


def load_weather(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load the polls of all weather feeds that earlier runs haven't finished."""
    responses = {feed: read_table(spark, args.data, feed.responses) for feed in FEEDS}
    return resume.load_all_feeds(spark, responses, args.output, args.max_polls)


def ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Read a folder of line-delimited JSON answers into a table split by poll date."""
    return loads.ingest_landed_files(spark, args.data, args.output)


def pull_live(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Pull the web services named in the environment and land their answers."""
    if args.database:
        locations = location_table(spark, _connection_from_env()).read()
    else:
        locations = read_table(spark, args.data, "postal_locations")
    return pull.pull_sources(locations, pull.live_services(), args.output)


def stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a streaming job on the files that arrive in the tables' folders."""
    job = STREAM_JOBS[args.job]
    await_termination(start_job(job, spark, args.data, args.output, args.every))
    return job.result(spark, args.output)


def build_parser() -> argparse.ArgumentParser:
    """The parser of all commands."""
    parser = argparse.ArgumentParser(prog="tillwind")
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the ready-made queries.")

    folders = {
        "--data": "the folder with the input",
        "--output": "the folder under which the tables are kept",
    }

    def add(
        command: Command, needs: Sequence[str] = tuple(folders)
    ) -> argparse.ArgumentParser:
        options = commands.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        for folder in needs:
            options.add_argument(folder, required=True, help=folders[folder])
        options.set_defaults(run=command)
        return options

    strict = {
        "action": "store_true",
        "help": "fail on unusable input instead of quarantining it",
    }
    database = {
        "action": "store_true",
        "help": "use the table in the database that TILLWIND_JDBC_URL names",
    }
    closing_week = {
        "default": CLOSING_WEEK,
        "help": "the week before which open conversions end",
    }
    add(query).add_argument("name", choices=QUERIES, metavar="NAME")
    for command in (bakery_report, bakery_audit, bakery_clean, ingest, load_locations):
        add(command)
    options = add(customer_360)
    options.add_argument("--closing-week", **closing_week)
    options.add_argument(
        "--whole-orders", action="store_true", help="sum a first order's lines into one"
    )
    add(customer_360_live, ["--data"]).add_argument("--closing-week", **closing_week)
    add(assemble_deaths).add_argument(
        "--strict", action="store_true", help="fail if a stretch is missing"
    )
    add(collect_weather, ["--output"])
    locations = add(pull_live, ["--output"]).add_mutually_exclusive_group(required=True)
    locations.add_argument("--data", help="the folder with the locations")
    locations.add_argument("--database", **database)
    add(load_weather).add_argument(
        "--max-polls", type=int, help="stop after this many polls of each feed"
    )
    for options in (add(load_deaths), add(load_feed)):
        options.add_argument("--strict", **strict)
        options.add_argument("--database", **database)
    options.add_argument("feed", choices=[feed.name for feed in FEEDS])
    options = add(compact, ["--output"])
    options.add_argument("table", help="its name under the output folder")
    options.add_argument(
        "--file-bytes",
        type=int,
        default=TARGET_FILE_BYTES,
        help="the size that files should have",
    )
    options = add(stream)
    options.add_argument("job", choices=STREAM_JOBS)
    options.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    return parser


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run one command and show the start of its result."""
    args = build_parser().parse_args(arguments)
    if args.command == "list":
        for name, function in QUERIES.items():
            print(f"{name:34}{function.__doc__.splitlines()[0]}")
        return
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tillwind").setLevel(logging.INFO)
    args.run(spark or build_session(), args).show()
