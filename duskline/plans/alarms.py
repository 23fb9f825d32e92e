"""Device alarm episodes: start times, conditions at onset and durations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duskline.functions.times import DAY_SECONDS, seconds_between
from duskline.operators.filters import (
    filter_metric_kind,
    filter_metrics,
    restrict_to_devices,
)
from duskline.operators.medians import exact_median
from duskline.operators.readings import (
    build_max_aggregates,
    filter_numeric_values,
    union_batches,
)
from duskline.operators.timelines import forward_fill, find_flagged_runs
from duskline.schemas import GAUGE_COLUMNS, METRIC_COLUMNS
from duskline.scratch import materialize

_GAUGE_METRIC_COLUMNS = {
    metric: column
    for metric, column in METRIC_COLUMNS.items()
    if column in GAUGE_COLUMNS
}


def build_alarm_episodes(logs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build episodes per device and alarm, from when the alarm was raised until it was next cleared, if ever.

    An alarm reported as both raised and clear at the same timestamp is treated as raised.
    """
    alarm_states = (
        filter_metric_kind(logs, catalog, "alarm")
        .filter("event_time IS NOT NULL AND raw_value IN ('true', 'false')")
        .groupBy("device_id", "metric", F.col("event_time").alias("instant"))
        .agg(F.bool_or(F.col("raw_value") == "true").alias("raised"))
    )
    return find_flagged_runs(
        alarm_states, ["device_id", "metric"], "raised"
    ).withColumnsRenamed(
        {
            "run_start": "started_at",
            "run_end": "cleared_at",
            "run_weight": "raised_count",
        }
    )


def get_alarm_conditions(
    logs: DataFrame, catalog: DataFrame, max_age_seconds: int = DAY_SECONDS
) -> DataFrame:
    """Return each episode with its device's gauge values as of its start, as context for repair crews.

    Each gauge takes the maximum value at its own latest timestamp, or null if that is older than ``max_age_seconds``.
    """
    episodes = materialize(build_alarm_episodes(logs, catalog))
    gauge_values = (
        filter_numeric_values(filter_metrics(logs, _GAUGE_METRIC_COLUMNS))
        .groupBy("device_id", F.col("event_time").alias("instant"))
        .agg(*build_max_aggregates(_GAUGE_METRIC_COLUMNS))
    )
    episode_starts = episodes.withColumn("instant", F.col("started_at"))
    timeline = materialize(
        union_batches(episode_starts, restrict_to_devices(gauge_values, episodes))
    )
    filled = forward_fill(timeline, ["device_id"], GAUGE_COLUMNS, max_age_seconds)
    return filled.filter("started_at IS NOT NULL").drop("instant")


def compute_alarm_repair_times(
    logs: DataFrame, catalog: DataFrame, devices: DataFrame
) -> DataFrame:
    """Compute total and open episode counts, and max and median seconds to clear, per zone and alarm.

    Includes every registered device that has a zone, regardless of its category or whether it has a name.
    """
    group_cols = ["zone_path", "metric"]
    duration_counts = materialize(
        build_alarm_episodes(logs, catalog)
        .join(devices.filter("zone_path IS NOT NULL"), "device_id")
        .groupBy(
            *group_cols,
            seconds_between(F.col("started_at"), F.col("cleared_at")).alias("seconds")
        )
        .count()
    )
    totals = duration_counts.groupBy(*group_cols).agg(
        F.sum("count").alias("episode_count"),
        F.expr("sum(IF(seconds IS NULL, count, 0)) AS open_count"),
        F.max("seconds").alias("max_seconds"),
    )
    medians = exact_median(
        duration_counts.filter("seconds IS NOT NULL"), group_cols, "seconds", "count"
    )
    return totals.join(
        medians.withColumnRenamed("median", "median_seconds"), group_cols, "left"
    )
