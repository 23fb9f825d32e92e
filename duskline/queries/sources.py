"""Queries that read source data from server responses and CSV stores."""

from pyspark.sql import DataFrame, SparkSession

from duskline.operators import storage_types
from duskline.operators.filters import DEVICE_COLUMNS, filter_category
from duskline.queries.workspace import JANUARY_BACKFILL, SCHEDULED_LOAD, Workspace
from duskline.sources import csv_files, log_service, replies
from duskline.sources.tables import read_table, read_tables


def read_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse devices from the raw JSON listings and quarantine malformed listings."""
    listings = read_table(spark, data_dir, "device_listings")
    Workspace(spark).quarantine.report(
        "unreadable_listings", "read", replies.unreadable_listings(listings)
    )
    return replies.read_devices(listings).select("listing_id", *DEVICE_COLUMNS)


def latest_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each device in the raw JSON listings."""
    return replies.get_latest_devices(read_table(spark, data_dir, "device_listings"))


def read_log_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse typed log rows from the raw JSON responses and quarantine failed or malformed responses."""
    responses = read_table(spark, data_dir, "log_responses")
    Workspace(spark).quarantine.report(
        "failed_replies", "read", replies.failed_replies(responses)
    )
    log_values = replies.read_log_values(responses)
    return log_values.select(
        "response_id",
        "device_id",
        "event_time",
        "update_time",
        "metric",
        "amount",
        "status",
    )


def fetch_log_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch ten days of streetlight measures from the log archive, by device batch and day slice."""
    logs, devices = read_tables(spark, data_dir, "log_values", "devices")
    transport = log_service.make_archive_transport(logs)
    return log_service.fetch_log_values(
        filter_category(devices), JANUARY_BACKFILL.span, transport
    )


def read_readings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid rows from all standard CSV files and quarantine invalid lines with their source file name."""
    lines = _read_segment_lines(spark, data_dir, "folder", "file_name")
    Workspace(spark).quarantine.report("bad_lines", "read", csv_files.bad_lines(lines))
    return csv_files.read_readings_csv(lines)


def read_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid rows from segments whose time range, parsed from the file name, overlaps the scheduled load."""
    return csv_files.read_segments(
        _read_segment_lines(spark, data_dir, "folder", "file_name"), SCHEDULED_LOAD.span
    )


def union_csv_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union valid rows from all CSV files by column name, including archives with missing or reordered columns."""
    return csv_files.union_by_header(
        _read_segment_lines(spark, data_dir, "folder", "file_name")
    )


def cast_storage_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast CSV readings to the storage types and flag the first column in each row that a store would reject."""
    raw_readings = csv_files.read_readings_csv(
        _read_segment_lines(spark, data_dir, "file_id"), measure_type="string"
    )
    return storage_types.cast_storage_types(raw_readings).drop("as_given")


def _read_segment_lines(
    spark: SparkSession, data_dir: str, *identity: str
) -> DataFrame:
    return csv_files.split_body_into_lines(
        read_table(spark, data_dir, "segment_files").select(*identity, "body")
    )
