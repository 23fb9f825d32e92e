"""Planning queries over recorded load requests and log service requests."""

from pyspark.sql import DataFrame, SparkSession

from duskline.plans import requests
from duskline.sources.tables import read_table, read_tables


def resolve_load_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each load request and resolve its mode, time range and segment name."""
    return requests.resolve_load_ranges(
        read_table(spark, data_dir, "load_requests")
    ).drop("account_id")


def day_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each load request's time range into the one-day slices used to fetch logs."""
    return requests.build_request_slices(read_table(spark, data_dir, "load_requests"))


def load_range_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored readings and days that each load request would rewrite."""
    return requests.compute_load_range_sizes(
        *read_tables(spark, data_dir, "load_requests", "readings")
    )


def account_load_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each account's requested time ranges into contiguous intervals. Gaps between them need a backfill."""
    return requests.compute_account_load_coverage(
        read_table(spark, data_dir, "load_requests")
    )


def refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's requested time ranges that no successful response covers."""
    return requests.build_refetch_plan(read_table(spark, data_dir, "log_responses"))


def service_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the log service's failed requests, returned entries and new samples per hour."""
    return requests.compute_service_reliability(
        read_table(spark, data_dir, "log_responses")
    )
