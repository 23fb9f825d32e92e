"""The CSV store: standard-format files grouped into segments named by time range.

A segment is written as a directory, ``segment=lamps-<start>-<end>.csv``, so multiple tasks can write a large
segment in parallel. Each file has a header, and rows are sorted by key across files in file name order.
Single-file segments written by other tools are also part of the store.
"""

import re
from functools import reduce

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from duskline.folders import Folder
from duskline.functions.segment_names import (
    PREFIX,
    daily_segment,
    hourly_segment,
    segment_name,
    segment_pattern,
)
from duskline.functions.times import time_literal
from duskline.operators.columns import empty_dataframe
from duskline.operators.readings import TIME_FIRST_KEY
from duskline.ranges import TimeRange
from duskline.schemas import READING_COLUMNS, WORKING_READINGS_SCHEMA
from duskline.sources.csv_files import read_folder_lines, read_segments
from duskline.stores.csv_format import build_csv_writer, read_written_csv, sort_readings
from duskline.stores.partitioned import PartitionedTable

_SEGMENT_SCHEMA = StructType(
    [StructField("segment", StringType()), *WORKING_READINGS_SCHEMA]
)
_FOLDER_SCHEMA = StructType([StructField("folder", StringType()), *_SEGMENT_SCHEMA])

_OPEN_COST_KEY = "spark.sql.files.openCostInBytes"
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
# These limit a default 128 MB read task to about 1,000 files and assign 100 stores to each listing task.
_CSV_OPEN_COST = "128k"
_STORES_PER_LISTING_TASK = 100


class SegmentStore(PartitionedTable):
    """Unrounded readings in CSV segments. A key is unique within a segment, but segments may overlap."""

    def __init__(self, spark: SparkSession, path: str, prefix: str = PREFIX):
        super().__init__(
            spark, path, _SEGMENT_SCHEMA, TIME_FIRST_KEY, "segment", F.col("segment")
        )
        self.prefix = prefix
        self._name = re.compile(segment_pattern(prefix))

    def read_overlapping(self, window: TimeRange) -> DataFrame:
        """Read all rows of each segment whose time range, parsed from its name, overlaps the window."""
        window_start, window_end = window.label.split("-")
        bounds = {
            name: self._name.fullmatch(name).groups() for name in self.partitions()
        }
        return self.read(
            [
                name
                for name, (start, end) in bounds.items()
                if end > window_start and start < window_end
            ]
        )

    def write_hourly(self, readings: DataFrame, window: TimeRange) -> None:
        """Overwrite the segment for each hour in the half-open window that has input readings."""
        self.overwrite(
            assign_hourly_segments(readings.filter(window.half_open()), self.prefix)
        )

    def write_range(self, readings: DataFrame, time_range: TimeRange) -> None:
        """Write all readings to a single segment named after the time range, overwriting it if it exists."""
        name = segment_name(
            time_literal(time_range.start), time_literal(time_range.end), self.prefix
        )
        self.overwrite(readings.withColumn("segment", name))

    def _arrange(self, df: DataFrame) -> DataFrame:
        return sort_readings(df, "segment")

    def _partition_in(self, entry: str) -> str | None:
        name = entry.removeprefix("segment=")
        return name if self._name.fullmatch(name) else None

    def _scan(self, folder: Folder, entries: list[str]) -> DataFrame:
        scans = []
        if partition_paths := [
            folder.child(entry) for entry in entries if "=" in entry
        ]:
            scans.append(
                read_written_csv(self.spark, folder.path, self.schema, partition_paths)
            )
        if file_names := [entry for entry in entries if "=" not in entry]:
            valid_df = read_segments(
                read_folder_lines(self.spark, folder.path, entries=file_names),
                prefix=self.prefix,
            )
            scans.append(
                valid_df.select(F.col("file_name").alias("segment"), *READING_COLUMNS)
            )
        return reduce(DataFrame.unionByName, scans)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return build_csv_writer(df)


def assign_hourly_segments(readings: DataFrame, prefix: str = PREFIX) -> DataFrame:
    """Add a ``segment`` column with the hourly segment name for each reading's event time."""
    return readings.withColumn("segment", hourly_segment(F.col("event_time"), prefix))


def write_daily_stores(readings: DataFrame, path: str) -> None:
    """Write one CSV store of daily segments per ``folder`` value. ``path`` must not already exist."""
    output_df = readings.select(
        # Folder names come from the data, so URL-encode them to be safe on any file system and in any locale.
        F.url_encode("folder").alias("folder"),
        daily_segment(F.col("event_time")).alias("segment"),
        *READING_COLUMNS,
    )
    build_csv_writer(sort_readings(output_df, "folder", "segment")).partitionBy(
        "folder", "segment"
    ).save(path)


def read_daily_stores(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``write_daily_stores``, including the ``folder`` and ``segment`` columns."""
    scan_df = read_written_csv(
        _create_small_file_session(spark, path), path, _FOLDER_SCHEMA, [path]
    )
    # A union uses the session of its first DataFrame, while the scan keeps its own session's config.
    df = empty_dataframe(spark, _FOLDER_SCHEMA).unionByName(scan_df)
    return df.withColumn("folder", F.coalesce(F.url_decode("folder"), F.lit("")))


def _create_small_file_session(spark: SparkSession, path: str) -> SparkSession:
    """Clone the session and tune it to read the many small stores under ``path`` with fewer tasks.

    By default Spark lists each directory in a separate task and adds a 4 MB open cost per file, so task startup
    can cost more than reading the segments. An open cost explicitly set by the caller is preserved.
    """
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    session.conf.set(_OPEN_COST_KEY, spark.conf.get(_OPEN_COST_KEY, _CSV_OPEN_COST))
    num_stores = len(Folder(spark, path).names())
    session.conf.set(
        _LISTING_PARALLELISM_KEY,
        max(
            num_stores // _STORES_PER_LISTING_TASK,
            spark.sparkContext.defaultParallelism,
        ),
    )
    return session
