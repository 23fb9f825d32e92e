"""Queries on the failure and alarm flags in the device log."""

from pyspark.sql import DataFrame, SparkSession

from duskline.plans import alarms
from duskline.sources.tables import read_tables


def alarm_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each device's failure and alarm flags into episodes with start and end times."""
    return alarms.build_alarm_episodes(
        *read_tables(spark, data_dir, "log_values", "metric_catalog")
    )


def alarm_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each alarm episode with its device's latest measurements from the 24 hours before it started."""
    return alarms.get_alarm_conditions(
        *read_tables(spark, data_dir, "log_values", "metric_catalog")
    )


def alarm_repair_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the episode count and time to clear for each zone and alarm."""
    return alarms.compute_alarm_repair_times(
        *read_tables(spark, data_dir, "log_values", "metric_catalog", "devices")
    )
