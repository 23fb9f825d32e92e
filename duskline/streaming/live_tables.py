"""Streaming aggregates over readings and log rows. Input may arrive in any order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duskline.functions.times import DAY_SECONDS, seconds_between
from duskline.operators.averages import (
    merge_partial_sums,
    averages_from_sums,
    partial_sums,
)
from duskline.operators.columns import empty_dataframe
from duskline.operators.filters import all_not_null
from duskline.schemas import MEASURE_COLUMNS, STORED_READINGS_SCHEMA
from duskline.streaming.live import LiveTable


class ZoneHourlyAverages(LiveTable):
    """Record count and averages of all seven measures per zone and hour, from a stream of stored readings."""

    key = ("zone_path", "hour_start")
    summary_schema = (
        "zone_path string, hour_start timestamp_ntz, record_count bigint, "
        + ", ".join(
            f"steps_{name} double, count_{name} bigint" for name in MEASURE_COLUMNS
        )
    )

    def summarize(self, df: DataFrame) -> DataFrame:
        return partial_sums(df.to(STORED_READINGS_SCHEMA), self.key)

    def combine(self, summaries: DataFrame) -> DataFrame:
        return merge_partial_sums(summaries, self.key)

    def read(self) -> DataFrame:
        return averages_from_sums(
            super().read(),
            empty_dataframe(self.summaries.spark, STORED_READINGS_SCHEMA),
        )


class LatestValues(LiveTable):
    """Latest value per device and metric, from a stream of log rows.

    Samples dated over a day after arrival are dropped as clock errors, since they could remain the latest for years.
    """

    key = ("device_id", "metric")
    summary_schema = "device_id bigint, metric string, event_time timestamp_ntz, update_time timestamp_ntz, raw_value string"

    def summarize(self, df: DataFrame) -> DataFrame:
        has_valid_event_time = (
            seconds_between(F.col("update_time"), F.col("event_time")) <= DAY_SECONDS
        )
        return df.filter(all_not_null("metric", "raw_value") & has_valid_event_time)

    def combine(self, summaries: DataFrame) -> DataFrame:
        latest_sample = F.max(F.struct("event_time", "update_time", "raw_value")).alias(
            "newest"
        )
        return (
            summaries.groupBy(*self.key)
            .agg(latest_sample)
            .select(*self.key, "newest.*")
        )
