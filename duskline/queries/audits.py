"""Audit queries for the device log, the device registry and the loads."""

from pyspark.sql import DataFrame, SparkSession

from duskline.operators import ordering
from duskline.plans import audits
from duskline.queries.workspace import JANUARY_BACKFILL, Workspace
from duskline.sources.tables import read_table, read_tables


def log_reject_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all log rows by device and outcome (usable or a rejection reason), and quarantine the rejected rows."""
    logs, devices = read_tables(spark, data_dir, "log_values", "devices")
    return audits.audit_log_rejections(logs, devices, Workspace(spark).quarantine)


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts for a dry run of a ten-day backfill."""
    logs, devices, readings = read_tables(
        spark, data_dir, "log_values", "devices", "readings"
    )
    return audits.audit_load(logs, devices, readings, JANUARY_BACKFILL.span)


def store_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the store with the log by zone and day to show where a backfill is needed."""
    return audits.reconcile_store(
        *read_tables(spark, data_dir, "log_values", "devices", "readings")
    )


def rebuild_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings that a full rebuild of the store from the log would add, remove or change."""
    return audits.preview_rebuild(
        *read_tables(spark, data_dir, "log_values", "devices", "readings")
    )


def discarded_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find corrections and late metrics lost because deduplication keeps only a reading's first delivery."""
    return audits.find_discarded_corrections(
        *read_tables(spark, data_dir, "log_values", "devices")
    )


def late_arrival_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each device's arrival delays and how many values arrive too late for any scheduled load."""
    return audits.audit_late_arrivals(read_table(spark, data_dir, "log_values"))


def look_back_catch_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each zone's readings that hourly loads would capture with look-backs of 1-168 hours."""
    return audits.compute_look_back_coverage(
        *read_tables(spark, data_dir, "log_values", "devices")
    )


def lamp_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streetlights that the store merges because they share a zone and name."""
    return audits.find_lamp_name_collisions(
        *read_tables(spark, data_dir, "log_values", "devices")
    )


def device_log_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join the log and the device registry to show devices with no logs and logs from unknown devices."""
    return audits.compute_device_log_coverage(
        *read_tables(spark, data_dir, "log_values", "devices")
    )


def metric_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which catalog metrics have values and which logged metrics are missing from the catalog."""
    return audits.compute_metric_coverage(
        *read_tables(spark, data_dir, "log_values", "metric_catalog")
    )


def sort_log_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign global row numbers to the log, ordered by event time, device and metric."""
    return ordering.sort_log_values(
        read_table(spark, data_dir, "log_values").drop("event_date")
    )
