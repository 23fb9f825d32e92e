"""Partitioned file-based tables. Each change writes its rows once and is committed atomically."""

from collections.abc import Callable, Collection, Sequence
from contextlib import AbstractContextManager
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from duskline.folders import Folder
from duskline.functions.times import HOUR_SECONDS, epoch_seconds
from duskline.operators.columns import empty_dataframe
from duskline.operators.joins import anti_join
from duskline.ranges import TimeRange
from duskline.scratch import materialized
from duskline.stores.publishing import TableCommitter

_RECEIPTS = "_receipts"


class PartitionedTable:
    """A Parquet table with one row per ``key``, stored in ``<partition_column>=<partition_value>`` directories.

    The partition value must be derived from the key. Partition values are collected to the driver as strings, so
    they should have low cardinality, such as dates, hours or batch IDs.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        partition_column: str,
        partition_value: Column,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.publisher = TableCommitter(spark, self.folder)
        self.schema = schema
        self.key = list(key)
        self.partition_column = partition_column
        self.partition_value = partition_value

    def partitions(self) -> set[str]:
        """Return the values of all existing partitions."""
        entries = (entry for _, entries in self.publisher.places() for entry in entries)
        return set(map(self._partition_in, entries)) - {None}

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values of the input rows."""
        values_df = df.select(self.partition_value.alias("value")).distinct()
        return {
            row.value
            for row in values_df.select(F.col("value").cast("string")).collect()
        }

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions, or all by default. Files in other partitions are not listed."""
        requested = self.partitions() if partitions is None else set(partitions)
        scans = []
        for folder, entries in self.publisher.places():
            if matching_entries := sorted(
                entry for entry in entries if self._partition_in(entry) in requested
            ):
                scans.append(
                    self._scan(folder, matching_entries).select(*self.schema.names)
                )
        return (
            reduce(DataFrame.union, scans)
            if scans
            else empty_dataframe(self.spark, self.schema)
        )

    def turn(self) -> AbstractContextManager[None]:
        """Open an optimistic read-modify-write transaction. Its commit fails if another writer commits first."""
        return self.publisher.turn()

    def create(self, df: DataFrame) -> None:
        """Create the table with its initial rows. Fails if the table directory exists."""
        self._partition_writer(df).save(self.folder.path)

    def absent(self, df: DataFrame) -> DataFrame:
        """Return rows whose key is not in the table. Eagerly scans ``df`` once for partition pruning."""
        return anti_join(df, self.read(self.partitions_of(df)), self.key)

    def append(self, df: DataFrame, receipt: str | None = None) -> None:
        """Append rows as new files, at a cost independent of table size. Their keys must be new; see ``absent``.

        ``receipt`` is an optional idempotency key committed with the rows. Later appends that reuse it are no-ops.
        """
        with self.turn():
            if not (receipt and self.folder.exists(f"{_RECEIPTS}/{receipt}")):
                self._change(df, lambda _: (), receipt)

    def insert_absent(self, df: DataFrame) -> None:
        """Insert rows with new keys, fully rewriting each affected partition in sorted order."""
        with self.turn(), materialized(
            self.absent(df).select(*self.schema.names)
        ) as new_df:
            self.overwrite(self.read(self.partitions_of(new_df)).union(new_df))

    def upsert(self, df: DataFrame) -> None:
        """Insert the rows, replacing any existing row with the same key."""
        with self.turn(), materialized(df.select(*self.schema.names)) as updates_df:
            self.overwrite(
                anti_join(
                    self.read(self.partitions_of(updates_df)), updates_df, self.key
                ).union(updates_df)
            )

    def overwrite(self, df: DataFrame, also: Collection[str] = ()) -> None:
        """Overwrite the partitions present in ``df``, plus those in ``also`` even if they receive no rows."""
        with self.turn():
            self._change(df, lambda written_partitions: {*written_partitions, *also})

    def _change(
        self,
        df: DataFrame,
        get_replaced_partitions: Callable[[set[str]], Collection[str]],
        receipt: str | None = None,
    ) -> None:
        staging = self.publisher.new_staging()
        try:
            self._partition_writer(df).mode("append").save(staging.path)
        except Exception:
            staging.remove()
            raise
        if receipt:
            staging.write_text(f"{_RECEIPTS}/{receipt}", "")
        written_partitions = set(map(self._partition_in, staging.names())) - {None}
        replaced_partitions = get_replaced_partitions(written_partitions)
        if written_partitions or replaced_partitions or receipt:
            entries = [
                name
                for name in self.folder.names()
                if self._partition_in(name) in replaced_partitions
            ]
            self.publisher.publish(staging, entries)
        else:
            staging.remove()

    def _partition_writer(self, df: DataFrame) -> DataFrameWriter:
        output_df = df.select(*self.schema.names).withColumn(
            self.partition_column, self.partition_value
        )
        return self._writer(self._arrange(output_df)).partitionBy(self.partition_column)

    def _partition_in(self, entry: str) -> str | None:
        """Parse the partition value from a directory entry name, or return None if it is not a partition."""
        column, _, value = entry.partition("=")
        return value if column == self.partition_column else None

    def _arrange(self, df: DataFrame) -> DataFrame:
        """Rebalance and sort for writing, so large partitions are split across tasks and files are sorted by key."""
        rebalanced_df = df.hint("rebalance", self.partition_column)
        return rebalanced_df.sortWithinPartitions(self.partition_column, *self.key)

    def _scan(self, folder: Folder, entries: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*map(folder.child, entries))

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format("parquet")


class DailyTable(PartitionedTable):
    """A table partitioned by the date of the key column ``time``. ``day`` names the partition column."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        time: str,
        day: str = "event_date",
    ):
        super().__init__(spark, path, schema, key, day, F.col(time).cast("date"))
        self.time = time

    def days(self, time_range: TimeRange) -> list[str]:
        """Return the existing date partitions that overlap the inclusive time range."""
        return time_range.dates_among(self.partitions())

    def read_range(self, time_range: TimeRange) -> DataFrame:
        """Read the rows in the inclusive time range, scanning only the overlapping date partitions."""
        return self.read(self.days(time_range)).filter(time_range.closed(self.time))

    def replace_range(self, df: DataFrame, time_range: TimeRange) -> None:
        """Overwrite the inclusive time range with the input rows that fall in it, preserving rows outside it."""
        in_range = time_range.closed(self.time)
        with self.turn():
            days = self.days(time_range)
            self.overwrite(
                self.read(days)
                .filter(~in_range)
                .union(df.filter(in_range).select(self.schema.names)),
                days,
            )

    def hours_where(self, condition: Column) -> Column:
        """Return an aggregate that collects the epoch hours of matching rows, to pass to ``absent`` as ``hours``."""
        return F.collect_set(F.when(condition, self._hour()))

    def absent(
        self,
        df: DataFrame,
        also_from: "DailyTable | None" = None,
        hours: Collection[int] | None = None,
    ) -> DataFrame:
        """Return rows whose key is in neither this table nor ``also_from``, an optional table with the same key.

        Only the input's date partitions are scanned, and only existing keys in the input's hours are shuffled.
        Eagerly scans ``df`` once to find those ``hours``, unless the caller supplies them from ``hours_where``.
        """
        hour_col = self._hour().alias("_hour")
        if hours is None:
            hours = [
                epoch_hour for (epoch_hour,) in df.select(hour_col).distinct().collect()
            ]
        if not hours:
            return df.limit(0)
        days = {
            str(date(1970, 1, 1) + timedelta(days=epoch_hour // 24))
            for epoch_hour in hours
        }
        key_dfs = (
            table.read(days).select(*self.key, hour_col)
            for table in (self, also_from)
            if table
        )
        existing_keys_df = reduce(DataFrame.union, key_dfs).filter(
            f"_hour IN ({', '.join(map(str, hours))})"
        )
        return anti_join(df, existing_keys_df, self.key)

    def _hour(self) -> Column:
        return F.floor(epoch_seconds(F.col(self.time)) / HOUR_SECONDS)
