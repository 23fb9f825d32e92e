"""The default readings store: a Parquet table partitioned by event date."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructField, StructType

from duskline.folders import Folder
from duskline.operators.joins import anti_join
from duskline.operators.readings import TIME_FIRST_KEY
from duskline.ranges import TimeRange
from duskline.schemas import TIMESTAMPED_READINGS_SCHEMA, STORED_READINGS_SCHEMA
from duskline.stores.partitioned import DailyTable

_STAMPED = "_stamped"
# One empty marker file per added column, named <position>-<name>-<type>, so a crash cannot corrupt the column list.
_ADDED_COLUMNS = "_columns"


class ParquetStore:
    """Readings stored as plain Parquet. A load lists, reads and writes only the date partitions it affects."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.table = self._table(stamped=_STAMPED in Folder(spark, path).names())

    def create(self, readings: DataFrame, stamped: bool = False) -> None:
        """Create the store from readings already cast to the storage types. Fails if the store exists.

        ``stamped`` is persisted with the store and adds ``added_at``, the timestamp of the load that inserted a row.
        The column is null for the initial readings and for rows from imports, rebuilds and streams.
        """
        table = self._table(stamped)
        table.create(readings.to(table.schema))
        if stamped:
            table.folder.write_text(_STAMPED, "")
        self.table = table

    def widen(self, columns: Iterable[StructField]) -> None:
        """Add any missing columns to the schema without rewriting files. They read as null for existing rows."""
        for column in columns:
            existing_types = {field.name: field.dataType for field in self.table.schema}
            if column.name not in existing_types:
                marker_name = f"{len(existing_types):04}-{column.name}-{column.dataType.simpleString()}"
                self.table.folder.write_text(f"{_ADDED_COLUMNS}/{marker_name}", "")
                self.table.schema = StructType([*self.table.schema, column])
            elif existing_types[column.name] != column.dataType:
                raise ValueError(
                    f"The store already has {column.name} as {existing_types[column.name].simpleString()}"
                )

    def read(self, time_range: TimeRange | None = None) -> DataFrame:
        """Return the readings in the inclusive time range, or all readings if no range is given."""
        return self.table.read_range(time_range) if time_range else self.table.read()

    def append(self, readings: DataFrame) -> None:
        """Append readings without modifying existing files. The caller must ensure their keys are new."""
        self.table.append(readings.to(self.table.schema))

    def merge(self, readings: DataFrame, time_range: TimeRange | None = None) -> None:
        """Insert readings whose key is not yet stored. If given, ``time_range`` must cover all input readings.

        The insert is atomic and appends files to the date partitions, so existing rows are not rewritten.
        """
        with self.table.turn():
            if time_range:
                self.append(anti_join(readings, self.read(time_range), self.table.key))
            else:
                self.append(self.table.absent(readings))

    def replace_range(self, readings: DataFrame, time_range: TimeRange) -> None:
        """Overwrite the inclusive time range with the readings that fall in it, preserving rows outside it."""
        with self.rewriting():
            self.table.replace_range(readings.to(self.table.schema), time_range)

    def compact(self, time_range: TimeRange) -> None:
        """Compact the small files left by appends in the range's date partitions, without changing the data."""
        with self.rewriting():
            self.table.overwrite(self.table.read(self.table.days(time_range)))

    @contextmanager
    def rewriting(self) -> Iterator[None]:
        """Open a rewrite transaction, refreshing the schema to include columns added since the store was opened."""
        with self.table.turn():
            self.table.schema = self._table(
                stamped="added_at" in self.table.schema.names
            ).schema
            yield

    def _table(self, stamped: bool) -> DailyTable:
        markers = (
            entry.split("-")
            for entry in sorted(Folder(self.spark, self.path).names(_ADDED_COLUMNS))
        )
        added_fields = [
            StructField(name, DataType.fromDDL(type_ddl))
            for _, name, type_ddl in markers
        ]
        schema = StructType(
            [
                *(TIMESTAMPED_READINGS_SCHEMA if stamped else STORED_READINGS_SCHEMA),
                *added_fields,
            ]
        )
        return DailyTable(self.spark, self.path, schema, TIME_FIRST_KEY, "event_time")
