"""The commands and their options."""

import argparse
import json
import logging
import math
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date

from hazeline import __version__
from hazeline.cli import commands
from hazeline.cli.analyses import ANALYSES
from hazeline.cli.context import Context, UsageError
from hazeline.schema import FETCH_ZONE, LOCAL_ZONE
from hazeline.session import build_session
from hazeline.sources.table import SITE_BUCKETS

# The exit status when some day was not ready or was refused; a crash gives 1, bad options give 2.
EXIT_DAYS_SKIPPED = 3


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command, print a JSON line for each day that it reports on, and return the status."""
    parser = build_parser()
    options = parser.parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    try:
        outcomes = options.run(
            Context(build_session(f"hazeline {options.command}"), options)
        )
    except UsageError as error:
        parser.error(str(error))
    for outcome in outcomes or ():
        print(json.dumps(asdict(outcome), default=str))
    return (
        EXIT_DAYS_SKIPPED if any(outcome.reasons for outcome in outcomes or ()) else 0
    )


def build_parser() -> argparse.ArgumentParser:
    """The parser of all commands."""
    parser = argparse.ArgumentParser(
        prog="hazeline", description="Air-quality readings on Spark."
    )
    parser.add_argument("--version", action="version", version=__version__)
    choices = parser.add_subparsers(dest="command", required=True)

    def command(run: Callable, *option_groups: Callable) -> Callable:
        summary = run.__doc__.splitlines()[0]
        chosen = choices.add_parser(run.__name__, help=summary, description=summary)
        chosen.set_defaults(run=run)
        for add_options in (_lake_options, *option_groups):
            add_options(chosen.add_argument)
        return chosen.add_argument

    command(commands.ingest, _day_options, _site_options, _service_options)
    command(commands.clean, _day_options, _run_options)
    option = command(commands.load, _day_options, _database_options)
    option(
        "--replace",
        choices=commands.LOAD_MODES,
        default="days",
        help="default: %(default)s",
    )
    chained = (_day_options, _run_options, _database_options, _replace_options)
    option = command(commands.run, *chained, _site_options, _service_options)
    option(
        "--catch-up",
        action="store_true",
        help="skip loaded days and fetch no landed day",
    )
    command(commands.withdraw, _day_options, _run_options)
    command(commands.backfill, *chained)
    option = command(commands.ready, _day_options)
    option("layer", choices=("raw", "processed"))
    command(commands.refill, _day_options, _service_options)
    command(commands.salvage, _day_options)
    option = command(commands.mirror, _day_options, _database_options)
    option(
        "--from-database",
        action="store_true",
        help="make the lake equal to the database",
    )
    command(commands.compact, _day_options)
    command(commands.reclean)
    option = command(commands.summarise, _day_options)
    option("summary", choices=("site_days", "distinct_counts"))
    option = command(commands.follow, _run_options, _database_options)
    option("stream", choices=commands.STREAMS)
    option(
        "--interval",
        help='keep running, with a micro-batch every "5 minutes" or the like',
    )
    option("--max-bytes", type=int, help="about how much input one micro-batch takes")
    option = command(commands.analyse, _day_options, _site_options)
    option("analysis", choices=ANALYSES, metavar="ANALYSIS", help="one of: %(choices)s")
    option("--output", required=True, help="a new folder for the result, as Parquet")
    option(
        "--bands", help="a Parquet or CSV table of pollutant, aqi_level and lower_ugm3"
    )
    option("--recorded", help="a Parquet table of exchanges; default: the lake's own")
    return parser


def _lake_options(option: Callable) -> None:
    option("--lake", required=True, help="the folder or bucket that holds the layers")
    option("--table-name", help="declare the keyed table as SCHEMA.TABLE")
    option(
        "--zone", default=LOCAL_ZONE, help="the clock of stored readings (%(default)s)"
    )
    option(
        "--window-zone",
        default=FETCH_ZONE,
        help="the clock of fetched days (%(default)s)",
    )
    option(
        "--whole-files", action="store_true", help="each raw file is one JSON document"
    )
    option(
        "--site-buckets",
        type=int,
        default=SITE_BUCKETS,
        help="for a new table (%(default)s)",
    )


def _day_options(option: Callable) -> None:
    option(
        "--day",
        type=date.fromisoformat,
        required=True,
        help="the day, or the first of a range",
    )
    option("--last-day", type=date.fromisoformat, help="the last day of a range")


def _run_options(option: Callable) -> None:
    option(
        "--run-tag", help="names the cleaned output; default: each day's scheduled time"
    )


def _replace_options(option: Callable) -> None:
    option(
        "--replace",
        choices=commands.REPLACE_MODES,
        default="days",
        help="default: %(default)s",
    )


def _site_options(option: Callable) -> None:
    option("--locations", help="a Parquet or CSV table with lat and lon")
    option("--site", nargs=2, type=float, action="append", metavar=("LAT", "LON"))


def _service_options(option: Callable) -> None:
    option(
        "--endpoint",
        help="the history service's URL; the key comes from HAZELINE_API_KEY",
    )
    option("--recorded", help="replay this Parquet table of exchanges instead")
    option("--connections", type=int, default=8, help="requests at once (%(default)s)")
    option("--rate", type=float, default=math.inf, help="requests per second at most")
    option(
        "--retry-pause",
        type=float,
        default=60,
        help="seconds between attempts (%(default)s)",
    )


def _database_options(option: Callable) -> None:
    option(
        "--jdbc-url",
        help="load this database, as HAZELINE_DB_USER with HAZELINE_DB_PASSWORD",
    )
