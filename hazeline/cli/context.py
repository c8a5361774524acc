"""Resolve CLI options to the lake layers, tables and services that a command uses."""

import os
from argparse import Namespace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, LongType

from hazeline.lineage import create_local_dataframe
from hazeline.operators.calendar import days_between
from hazeline.plans.targets import FetchWindowTarget, DayTarget, KeyedTable
from hazeline.schema import TEXT_READING_SCHEMA, struct_of
from hazeline.sources.database import DEFAULT_NAME, SqlTable
from hazeline.sources.journal import Journal
from hazeline.sources.lake import Lake
from hazeline.sources.service import HttpTransport, RecordedTransport, Transport
from hazeline.sources.snapshot import TABLES

_SITE_LIST_SCHEMA = struct_of(
    location_id=LongType(), lat=DoubleType(), lon=DoubleType()
)
_CREDENTIAL_ENV_VARS = {"user": "HAZELINE_DB_USER", "password": "HAZELINE_DB_PASSWORD"}


class UsageError(Exception):
    """Raised when CLI options are missing or incompatible."""


class Context:
    """Provide a command's sources and targets based on its options.

    Secrets are read from the environment to keep them out of process lists and job names.
    """

    def __init__(self, spark: SparkSession, options: Namespace):
        self.spark = spark
        self.options = options
        table_args = options.table_name, options.site_buckets
        self.lake = Lake(
            spark, options.lake, *table_args, whole_files=options.whole_files
        )

    def span(self) -> tuple[date, date]:
        """Return the inclusive start and end of the requested date range."""
        start_date = self.options.day
        end_date = self.options.last_day or self.options.day
        if end_date < start_date:
            raise UsageError("--last-day lies before --day")
        return start_date, end_date

    def days(self) -> list[date]:
        """Return every date in the requested range."""
        return days_between(*self.span())

    def target(self) -> KeyedTable:
        """Return the JDBC table if configured, otherwise the lake's warehouse table."""
        if not self.options.jdbc_url:
            return self.lake.warehouse
        credentials = {
            key: os.environ[env_var]
            for key, env_var in _CREDENTIAL_ENV_VARS.items()
            if env_var in os.environ
        }
        table_name = self.options.table_name or DEFAULT_NAME
        return SqlTable(self.spark, self.options.jdbc_url, table_name, credentials)

    def day_target(self) -> DayTarget:
        """Return a target that overwrites by date, fetch window or batch, per ``--replace``."""
        if self.options.replace == "days":
            return self.target()
        if self.options.replace == "windows":
            return self.window_target()
        if self.options.jdbc_url:
            raise UsageError(
                "replace by batch in the lake, and then mirror it to the database"
            )
        return self.journal()

    def window_target(self) -> DayTarget:
        """Return a target that overwrites each day's fetch window."""
        return FetchWindowTarget(
            self.target(), self.options.window_zone, self.options.zone
        )

    def journal(self) -> Journal:
        """Return the warehouse table wrapped in a journal so loads can be rolled back."""
        return Journal(self.lake.warehouse, spare_neighbours=True)

    def transport(self) -> Transport:
        """Return a replay transport if ``--recorded`` is set, otherwise an HTTP transport."""
        if self.options.recorded:
            return RecordedTransport(self.responses())
        api_key = os.environ.get("HAZELINE_API_KEY")
        if not (self.options.endpoint and api_key):
            raise UsageError(
                "give --endpoint and set HAZELINE_API_KEY, or give --recorded"
            )
        limits = {
            "connections": self.options.connections,
            "requests_per_second": self.options.rate,
        }
        return HttpTransport(self.options.endpoint, api_key, **limits)

    def locations(self) -> DataFrame:
        """Return the ``--site`` coordinates if given, otherwise the ``--locations`` table."""
        if not self.options.site:
            return self._table("locations", "locations")
        site_rows = [
            (location_id, *site)
            for location_id, site in enumerate(self.options.site, 1)
        ]
        return create_local_dataframe(self.spark, site_rows, _SITE_LIST_SCHEMA)

    def responses(self) -> DataFrame:
        """Read API responses from ``--recorded`` if set, or from the lake for the date range."""
        if not self.options.recorded:
            return self.lake.exchanges.read(self.days())
        return self._table("recorded", "api_responses")

    def bands(self) -> DataFrame:
        """Read the lookup table of pollutant concentration bands."""
        return self._table("bands", "pollutant_bands")

    def documents(self) -> DataFrame:
        """Read raw documents for the requested batch dates."""
        return self.lake.raw.read(self.days())

    def runs(self) -> DataFrame:
        """Read processed rows for the requested batch dates."""
        return self.lake.processed.read(self.days())

    def run_texts(self) -> DataFrame:
        """Read processed rows for the requested batch dates as strings, before any cast."""
        return self.lake.processed.read(self.days(), TEXT_READING_SCHEMA)

    def readings(self, days_before: int = 0) -> DataFrame:
        """Read warehouse rows for the date range plus a lookback of ``days_before`` days."""
        start_date, end_date = self.span()
        return self.lake.warehouse.read_dates(
            days_between(start_date - timedelta(days_before), end_date)
        )

    def whole_months(self) -> DataFrame:
        """Read warehouse rows for every calendar month that overlaps the date range."""
        start_date, end_date = self.span()
        next_month = (end_date.replace(day=28) + timedelta(4)).replace(day=1)
        return self.lake.warehouse.read_dates(
            days_between(start_date.replace(day=1), next_month)[:-1]
        )

    def whole_table(self) -> DataFrame:
        """Read the entire warehouse table."""
        return self.lake.warehouse.read_partitioned()

    def history(self) -> DataFrame:
        """Read warehouse rows up to and including the end date."""
        return self.whole_table().filter(
            F.col("ts_local").cast("date") <= self.span()[1]
        )

    def _table(self, option_name: str, snapshot_table: str) -> DataFrame:
        """Read a Parquet table, or a CSV file with a header cast to a snapshot table's types."""
        path = getattr(self.options, option_name)
        if not path:
            raise UsageError(f"this command needs --{option_name}")
        if not path.endswith(".csv"):
            return self.spark.read.parquet(path)
        csv_df = self.spark.read.csv(path, header=True)
        schema = DataType.fromDDL(TABLES[snapshot_table])
        fields = [field for field in schema if field.name in csv_df.columns]
        return csv_df.select(
            *[F.col(field.name).try_cast(field.dataType) for field in fields]
        )
