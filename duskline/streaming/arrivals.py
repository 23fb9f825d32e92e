"""Streaming server arrival metrics for detecting a stalled or lagging feed in real time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duskline.functions.times import HOUR_SECONDS, floor_hour, seconds_between
from duskline.operators.filters import all_not_null
from duskline.ranges import LOOK_BACK_SECONDS
from duskline.streaming.live import LiveTable


class HourlyArrivals(LiveTable):
    """Log row count, late row count (delayed beyond the look-back) and maximum delay per metric and arrival hour.

    Every row with an ``update_time`` is counted immediately, even if received long after its hour. ``is_final`` is
    true once the server clock is a full hour past the end of that hour, when no more rows are expected.
    """

    key = ("metric", "hour_start")
    summary_schema = "metric string, hour_start timestamp_ntz, row_count bigint, late_count bigint, max_delay bigint"

    def summarize(self, df: DataFrame) -> DataFrame:
        delay = seconds_between(F.col("event_time"), F.col("update_time"))
        return df.filter(all_not_null("update_time")).select(
            "metric",
            floor_hour(F.col("update_time")).alias("hour_start"),
            F.lit(1).alias("row_count"),
            F.when(delay > LOOK_BACK_SECONDS, 1).otherwise(0).alias("late_count"),
            delay.alias("max_delay"),
        )

    def combine(self, summaries: DataFrame) -> DataFrame:
        count_aggs = [F.sum(name).alias(name) for name in ("row_count", "late_count")]
        return summaries.groupBy(*self.key).agg(
            *count_aggs, F.max("max_delay").alias("max_delay")
        )

    def read(self) -> DataFrame:
        latest_hour = self.summaries.read().select(F.max("hour_start")).scalar()
        is_final = seconds_between(F.col("hour_start"), latest_hour) >= 2 * HOUR_SECONDS
        return super().read().withColumn("is_final", is_final)
