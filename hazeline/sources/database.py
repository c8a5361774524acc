"""JDBC source and sink for the keyed readings table."""

import math
import re
import sys
import uuid
from collections.abc import Collection, Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.operators.calendar import days_between
from hazeline.operators.conform import conform_to_schema
from hazeline.operators.dedup import get_latest_per_key
from hazeline.operators.spans import Span, date_spans
from hazeline.schema import (
    KEY,
    POLLUTANTS,
    READING_SCHEMA,
    READING_COLUMNS,
    RUN_SCHEMA,
    SITE,
    TEXT_WIDTHS,
    struct_of,
)

DEFAULT_NAME = "ods.air_quality"

_IDENTIFIER = re.compile(r"[A-Za-z][0-9A-Za-z_]*")
_DOUBLES = [*SITE, *POLLUTANTS]
_TIME_FIELDS = ("year", "month", "day", "hour", "minute", "second")

# Some databases reject null strings from Spark's JDBC writer, so staging uses this sentinel.
# It is longer than any string the target table accepts.
_NULL_SENTINEL = "?" * 40


@dataclass(frozen=True)
class Dialect:
    """Database-specific SQL and type handling. Defaults are standard SQL, as in PostgreSQL."""

    delete_keys: str = (
        "DELETE FROM {table} t WHERE EXISTS (SELECT 1 FROM {stage} s WHERE {match})"
    )
    time_from_text: str = "CAST({} AS TIMESTAMP)"
    time_field: str = "CAST(EXTRACT({} FROM ts_local) AS DOUBLE PRECISION)"
    units_per_character: int = 1
    stand_ins: Mapping[float, float] = field(default_factory=dict)


# Derby measures strings in UTF-16 code units, casts timestamps through the JVM time zone and
# supports neither NaN nor infinity. Non-finite values are encoded with magnitudes just below the
# largest finite double, because the data already uses that value as a sentinel.
DERBY = Dialect(
    delete_keys="MERGE INTO {table} t USING {stage} s ON {match} WHEN MATCHED THEN DELETE",
    time_from_text="TIMESTAMP({})",
    time_field="{}(ts_local)",
    units_per_character=2,
    stand_ins={
        -math.inf: -math.nextafter(sys.float_info.max, 0),
        math.inf: math.nextafter(math.nextafter(sys.float_info.max, 0), 0),
        math.nan: math.nextafter(sys.float_info.max, 0),
    },
)


class SqlTable:
    """A database table of readings with column length limits and a primary key.

    Executors write to a staging table in parallel, then the database replaces the target rows in
    one transaction. ``properties`` are JDBC connection properties such as user and password.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        name: str = DEFAULT_NAME,
        properties: Mapping[str, str] | None = None,
        connections: int = 8,
    ):
        self.schema, _, self.table = name.partition(".")
        if not (
            _IDENTIFIER.fullmatch(self.schema) and _IDENTIFIER.fullmatch(self.table)
        ):
            raise ValueError(f"expected a plain schema.table name but got {name!r}")
        self.spark = spark
        self.url = url
        self.name = name
        self.properties = dict(properties or {})
        self.connections = connections
        self.dialect = DERBY if url.startswith("jdbc:derby:") else Dialect()

    def ensure(self) -> None:
        """Create the schema and table if they do not exist."""
        with self._transaction() as connection:
            catalog = connection.getMetaData()
            normalize_case = (
                str.upper if catalog.storesUpperCaseIdentifiers() else str.lower
            )
            schema = normalize_case(self.schema)
            table = normalize_case(self.table)
            if schema not in _fetch_column(catalog.getSchemas(), "TABLE_SCHEM"):
                _execute(connection, f"CREATE SCHEMA {self.schema}")
            if table not in _fetch_column(
                catalog.getTables(None, schema, table, None), "TABLE_NAME"
            ):
                for statement in self.creating_statements():
                    _execute(connection, statement)

    def replace_days(
        self,
        df: DataFrame,
        days: Collection[date],
        affected_dates: Collection[date] | None = None,
    ) -> None:
        """Atomically delete the given days and upsert the latest incoming row for each key."""
        self._replace(df, days=days)

    def replace_spans(
        self,
        df: DataFrame,
        spans: list[Span],
        affected_dates: Collection[date] | None = None,
    ) -> None:
        """Like ``replace_days``, but for ``ts_local`` ranges; the primary key avoids a scan."""
        self._replace(df, spans=spans)

    def copy_dates(self, readings: DataFrame, dates: Collection[date]) -> None:
        """Overwrite the given dates with readings from another keyed table."""
        self.replace_spans(readings, date_spans(dates))

    def creating_statements(self) -> list[str]:
        """Return DDL for the table and the index that avoids a full scan when deleting a day."""
        column_defs = _column_list(self._column_types())
        primary_key = ", ".join(KEY)
        return [
            f"CREATE TABLE {self.name} ({column_defs}, PRIMARY KEY ({primary_key}))",
            f"CREATE INDEX {self.table}_by_day ON {self.name} (day_local)",
        ]

    def staging_statement(self, stage: str) -> str:
        """Return DDL for a staging table. Timestamps are strings to avoid time zone conversion."""
        string_types = dict.fromkeys([*TEXT_WIDTHS, "ts_local"], "VARCHAR(80)")
        return f"CREATE TABLE {stage} ({_column_list(self._column_types() | string_types)})"

    def swapping_statements(
        self, stage: str, days: Collection[date] = (), spans: Collection[Span] = ()
    ) -> list[str]:
        """Return SQL that deletes the days, spans and staged keys, then inserts the staged rows."""
        day_list = ", ".join(f"'{day.isoformat()}'" for day in days)
        conditions = [
            *map(self._within, spans),
            *([f"day_local IN ({day_list})"] if days else []),
        ]
        staged_ts = self.dialect.time_from_text.format("s.ts_local")
        join_condition = f"t.ts_local = {staged_ts} AND t.lat = s.lat AND t.lon = s.lon"
        decode_exprs = {
            name: f"NULLIF({name}, '{_NULL_SENTINEL}')" for name in TEXT_WIDTHS
        }
        decode_exprs["ts_local"] = staged_ts
        select_list = ", ".join(
            decode_exprs.get(name, name) for name in READING_COLUMNS
        )
        return [
            *(f"DELETE FROM {self.name} WHERE {condition}" for condition in conditions),
            self.dialect.delete_keys.format(
                table=self.name, stage=stage, match=join_condition
            ),
            # Deduplicate, because a task retried after its commit stages its rows twice.
            f"INSERT INTO {self.name} ({', '.join(READING_COLUMNS)})"
            f" SELECT DISTINCT {select_list} FROM {stage} s",
        ]

    def reading_statement(self) -> str:
        """Return a query for the reading columns plus the numeric components of ``ts_local``."""
        fields = [
            f"{self.dialect.time_field.format(name)} AS ts_{name}"
            for name in _TIME_FIELDS
        ]
        return f"SELECT {', '.join([*READING_COLUMNS, *fields])} FROM {self.name}"

    def read(self) -> DataFrame:
        """Read the entire table."""
        bounds = []
        with self._transaction() as connection, closing(
            connection.createStatement()
        ) as statement:
            for agg_fn in ("MIN", "MAX"):
                query = (
                    f"SELECT CAST({agg_fn}(ts_local) AS DATE) AS edge FROM {self.name}"
                )
                bounds += _fetch_column(statement.executeQuery(query), "edge")
        return self.read_dates(
            [] if None in bounds else days_between(*map(date.fromisoformat, bounds))
        )

    def read_dates(self, dates: Collection[date]) -> DataFrame:
        """Read rows whose ``ts_local`` falls on the given dates, in parallel by date."""
        df = self.spark.read.jdbc(
            self.url,
            f"({self.reading_statement()}) t",
            predicates=[self._within(*date_spans([day])) for day in set(dates)]
            or ["1 = 0"],
            properties={"fetchsize": "10000", **self.properties},
        )
        ts_local = F.make_timestamp_ntz(*[F.col(f"ts_{name}") for name in _TIME_FIELDS])
        with_timestamp = df.coalesce(self.connections).withColumn("ts_local", ts_local)
        readings = with_timestamp.select(*READING_COLUMNS).toDF(*READING_COLUMNS)
        decode_map = {
            sentinel: value for value, sentinel in self.dialect.stand_ins.items()
        }
        return readings.replace(decode_map, subset=_DOUBLES) if decode_map else readings

    def _replace(self, df: DataFrame, **delete_filters: Collection) -> None:
        latest = get_latest_per_key(
            conform_to_schema(df, struct_of(RUN_SCHEMA, READING_SCHEMA), keep=())
        )
        with self._staged(latest) as stage, self._transaction() as connection:
            for statement in self.swapping_statements(stage, **delete_filters):
                _execute(connection, statement)

    def _within(self, span: Span) -> str:
        start, end = (
            self.dialect.time_from_text.format(f"'{bound}'") for bound in span
        )
        return f"ts_local >= {start} AND ts_local < {end}"

    def _column_types(self) -> dict[str, str]:
        units = self.dialect.units_per_character
        return {
            **{
                name: f"VARCHAR({width * units})" for name, width in TEXT_WIDTHS.items()
            },
            **dict.fromkeys(_DOUBLES, "DOUBLE PRECISION"),
            "ts_local": "TIMESTAMP",
            "aqi": "INTEGER",
        }

    def _unreserved(self, name: str) -> Column:
        """Return the column, failing the load on values reserved as NaN or infinity sentinels."""
        is_reserved = F.col(name).isin(*self.dialect.stand_ins.values())
        error = F.raise_error(f"{name} holds a number that this database reserves")
        return F.when(is_reserved, error).otherwise(F.col(name))

    @contextmanager
    def _staged(self, df: DataFrame) -> Iterator[str]:
        """Write ``df`` to a unique staging table, yield its name and drop it on exit."""
        stage = f"{self.schema}.stage_{uuid.uuid4().hex}"
        staged = (
            df.select(*READING_COLUMNS)
            .withColumn("ts_local", F.col("ts_local").cast("string"))
            .fillna(_NULL_SENTINEL, list(TEXT_WIDTHS))
        )
        if self.dialect.stand_ins:
            staged = staged.withColumns(
                {name: self._unreserved(name) for name in _DOUBLES}
            )
            staged = staged.replace(dict(self.dialect.stand_ins), subset=_DOUBLES)
        with self._transaction() as connection:
            _execute(connection, self.staging_statement(stage))
        try:
            writer = staged.repartition(self.connections, *KEY).write.option(
                "batchsize", 10000
            )
            writer.jdbc(self.url, stage, "append", self.properties)
            yield stage
        finally:
            with self._transaction() as connection:
                _execute(connection, f"DROP TABLE {stage}")

    @contextmanager
    def _transaction(self) -> Iterator:
        with closing(_connect(self.spark, self.url, self.properties)) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection
                connection.commit()
            except BaseException:
                connection.rollback()
                raise


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[str]:
    """Create an in-memory Derby database, yield its JDBC URL and drop it on exit.

    The database is visible only to the driver JVM, so it works only in local mode.
    """
    url = f"jdbc:derby:memory:hazeline{uuid.uuid4().hex}"
    _connect(spark, f"{url};create=true", {}).close()
    try:
        yield url
    finally:
        try:
            _connect(spark, f"{url};drop=true", {})
        except Py4JJavaError as exc:
            # Derby reports a successful drop as an exception with this SQLState.
            if exc.java_exception.getSQLState() != "08006":
                raise


def _connect(spark: SparkSession, url: str, properties: Mapping[str, str]):
    java_properties = spark._jvm.java.util.Properties()
    for name, value in properties.items():
        java_properties.setProperty(name, value)
    return spark._jvm.java.sql.DriverManager.getConnection(url, java_properties)


def _execute(connection, sql: str) -> None:
    with closing(connection.createStatement()) as statement:
        statement.executeUpdate(sql)


def _fetch_column(result_set, name: str) -> list[str | None]:
    values = []
    with closing(result_set):
        while result_set.next():
            values.append(result_set.getString(name))
    return values


def _column_list(types: Mapping[str, str]) -> str:
    return ", ".join(
        f"{name} {types[name]}{' NOT NULL' if name in KEY else ''}"
        for name in READING_COLUMNS
    )
