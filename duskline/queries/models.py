"""Model queries. Predictive models are trained on the 2015 readings."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from duskline.models import failure_risk, power, unusual, voltage_clusters
from duskline.queries.workspace import NEW_YEAR
from duskline.ranges import TimeRange
from duskline.sources.tables import read_table, read_tables

JANUARY = TimeRange(NEW_YEAR, datetime(2016, 2, 1))

_log = logging.getLogger(__name__)


def estimate_metered_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate metered power for each reading and log the mean absolute error on the holdout set."""
    estimates = power.estimate_metered_power(
        read_table(spark, data_dir, "readings"), NEW_YEAR
    )
    _log.info(
        "Over %d held-out readings the mean absolute error is %s W",
        *power.held_out_error(estimates).first()
    )
    return estimates


def voltage_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster lamps into four groups by the shape of their daily voltage profile."""
    return voltage_clusters.voltage_profile_clusters(
        read_table(spark, data_dir, "readings")
    )


def lamp_failure_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each streetlight's predicted lamp failure probability and actual label for January 2016."""
    readings, devices, logs = read_tables(
        spark, data_dir, "readings", "devices", "log_values"
    )
    return failure_risk.lamp_failure_risk(readings, devices, logs, JANUARY)


def unusual_lamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each lamp's anomaly score within its zone from temperature, voltage, current and power jointly."""
    return unusual.unusual_lamps(read_table(spark, data_dir, "readings"))
