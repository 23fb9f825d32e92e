"""A readings store backed by a SQL table, accessed over JDBC.

Spark tasks commit independently and may run twice, so they never write to a live table. They load a staging
table, and a single database transaction then applies the deletes and inserts. A failure at any point leaves the
existing rows unchanged.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime, time, timedelta
from functools import cached_property
from itertools import pairwise
from math import ceil
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from duskline.functions.times import DAY_SECONDS
from duskline.operators.columns import empty_dataframe
from duskline.operators.joins import anti_join
from duskline.operators.readings import TIME_FIRST_KEY
from duskline.ranges import TimeRange
from duskline.schemas import LAMP, READING_COLUMNS, STORED_READINGS_SCHEMA, TIME_COLUMNS
from duskline.scratch import materialized

_FILL_ATTEMPTS = 5


class SqlStore:
    """Readings stored in ``table`` at the JDBC ``url``, using at most ``connections`` concurrent connections.

    ``properties`` holds JDBC options such as ``user`` and ``password``. ``column_names`` optionally maps reading
    columns to database column names. Zones and names are always compared in Spark, because database collations
    often ignore case or trailing spaces.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        table: str,
        properties: Mapping[str, str] | None = None,
        connections: int = 8,
        column_names: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.url = url
        self.table = table
        self.properties = dict(properties or {})
        self.connections = connections
        self.column_names = {
            name: (column_names or {}).get(name, name) for name in READING_COLUMNS
        }

    def create(self, readings: DataFrame | None = None) -> None:
        """Create the table with the storage schema and optionally load initial readings. Fails if it exists."""
        self._write(
            empty_dataframe(self.spark, STORED_READINGS_SCHEMA),
            self.table,
            "errorifexists",
        )
        if readings is not None:
            self._fill(self.table, readings)

    def add_time_index(self) -> None:
        """Index ``event_time`` for range queries. Indexing after a bulk load is much faster than before it."""
        self._transact(
            f"CREATE INDEX by_time_{uuid4().hex[:12]} ON {self.table} ({self._quoted('event_time')})"
        )

    def widen(self, columns: Sequence[StructField]) -> None:
        """Always raise ``ValueError``, since schema changes are left to the database owner."""
        raise ValueError(
            f"Only a Parquet store can be widened by {', '.join(column.name for column in columns)}"
        )

    def read(
        self, time_range: TimeRange | None = None, rows_per_query: int = 50_000
    ) -> DataFrame:
        """Read the inclusive time range, or the whole table if no range is given, using parallel queries.

        Each day is split into ``ceil(row_count / rows_per_query)`` roughly equal intervals, with one query each.
        """
        in_range = self._within(time_range) if time_range else "1 = 1"
        day = f"CAST({self._quoted('event_time')} AS DATE)"
        count_sql = f"SELECT {day} AS event_date, COUNT(*) AS readings FROM {self.table} WHERE {in_range} GROUP BY {day}"
        predicates = [
            f"{self._within(interval)} AND {in_range}"
            for event_date, row_count in self._select(count_sql)
            for interval in _split_day(event_date, ceil(row_count / rows_per_query))
        ]
        options = {
            "fetchsize": "10000",
            **self.properties,
            "preferTimestampNTZ": "true",
            "pushDownPredicate": "false",
        }
        df = self.spark.read.jdbc(
            self.url,
            self.table,
            predicates=predicates or [in_range],
            properties=options,
        )
        readings = (
            df.select(*self.column_names.values())
            .toDF(*READING_COLUMNS)
            .to(STORED_READINGS_SCHEMA)
        )
        return self._shift_times(
            readings.coalesce(self.connections), "UTC", self._jvm_zone
        )

    def append(self, readings: DataFrame) -> None:
        """Insert the readings atomically, leaving existing rows unchanged."""
        with self._staged(readings) as insert_sql:
            self._transact(insert_sql)

    def replace_range(self, readings: DataFrame, time_range: TimeRange) -> None:
        """Delete the inclusive time range and insert its new readings, which may be derived from the old ones."""
        with self._staged(readings.filter(time_range.closed())) as insert_sql:
            self._transact(
                f"DELETE FROM {self.table} WHERE {self._within(time_range)}", insert_sql
            )

    def merge(self, readings: DataFrame, time_range: TimeRange | None = None) -> None:
        """Insert readings whose key is not yet stored. If given, ``time_range`` must cover all input readings."""
        with materialized(self.read(time_range)) as existing_df:
            new_df = anti_join(
                readings.select(*READING_COLUMNS), existing_df, TIME_FIRST_KEY
            )
            if time_range:
                self.replace_range(existing_df.unionByName(new_df), time_range)
            else:
                self.append(new_df)

    @contextmanager
    def _staged(self, readings: DataFrame) -> Iterator[str]:
        """Load a staging table, yield the INSERT statement that copies it to the store, and drop it on exit."""
        staging_table = f"{self.table}_{uuid4().hex[:12]}"
        columns = self._quoted(*READING_COLUMNS)
        self._write(
            empty_dataframe(self.spark, STORED_READINGS_SCHEMA),
            staging_table,
            "errorifexists",
        )
        try:
            self._fill(staging_table, readings)
            yield f"INSERT INTO {self.table} ({columns}) SELECT {columns} FROM {staging_table}"
        finally:
            self._transact(f"DROP TABLE {staging_table}")

    def _fill(self, new_table: str, readings: DataFrame) -> None:
        """Load each reading exactly once into a newly created table.

        A task lost just after committing is retried and writes duplicates, which the row count check detects.
        """
        with materialized(
            self._shift_times(readings.select(*READING_COLUMNS), self._jvm_zone, "UTC")
        ) as df:
            expected_count = df.count()
            for _ in range(_FILL_ATTEMPTS):
                self._write(df, new_table, "append")
                if (
                    self._select(f"SELECT COUNT(*) AS written FROM {new_table}")[0][0]
                    == expected_count
                ):
                    return
                self._transact(f"DELETE FROM {new_table}")
        raise RuntimeError(
            f"Repeated tasks kept doubling the rows of {new_table}; is speculation on?"
        )

    def _write(self, df: DataFrame, table: str, mode: str) -> None:
        text_types = ", ".join(
            f"`{self.column_names[name]}` VARCHAR(4000)" for name in LAMP
        )
        options = {
            "createTableColumnTypes": text_types,
            "numPartitions": str(self.connections),
            **self.properties,
        }
        df.withColumnsRenamed(self.column_names).write.jdbc(
            self.url, table, mode, options
        )

    def _select(self, statement: str) -> list[Row]:
        return self.spark.read.jdbc(
            self.url, f"({statement}) answer", properties=self.properties
        ).collect()

    @staticmethod
    def _shift_times(df: DataFrame, source_tz: str, target_tz: str) -> DataFrame:
        """Convert time zones, since Spark passes wall-clock times as UTC but JDBC reads them in the JVM time zone."""
        converted = {
            name: F.convert_timezone(F.lit(source_tz), F.lit(target_tz), name)
            for name in TIME_COLUMNS
        }
        return df.withColumns(converted)

    @cached_property
    def _jvm_zone(self) -> str:
        return self.spark._jvm.java.time.ZoneId.systemDefault().getId()

    def _within(self, time_range: TimeRange) -> str:
        return f"{self._quoted('event_time')} BETWEEN '{time_range.start}' AND '{time_range.end}'"

    def _quoted(self, *columns: str) -> str:
        return ", ".join(
            f"{self._quote}{self.column_names[name]}{self._quote}" for name in columns
        )

    @cached_property
    def _quote(self) -> str:
        with self._connection() as connection:
            return connection.getMetaData().getIdentifierQuoteString()

    def _transact(self, *statements: str) -> None:
        with self._connection() as connection:
            for statement in statements:
                connection.createStatement().executeUpdate(statement)
            connection.commit()

    @contextmanager
    def _connection(self) -> Iterator[JavaObject]:
        """Yield a JDBC connection that rolls back uncommitted changes on exit."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.update(self.properties)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection
        finally:
            connection.rollback()
            connection.close()


def _split_day(day: date, num_intervals: int) -> list[TimeRange]:
    """Split a day into inclusive ranges of roughly equal length that cover each second exactly once."""
    midnight = datetime.combine(day, time.min)
    boundaries = [
        *range(0, DAY_SECONDS, ceil(DAY_SECONDS / num_intervals)),
        DAY_SECONDS,
    ]
    return [
        TimeRange(
            midnight + timedelta(seconds=start), midnight + timedelta(seconds=end - 1)
        )
        for start, end in pairwise(boundaries)
    ]
