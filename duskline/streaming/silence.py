"""Inactivity alerts for streetlights that have not reported to the server for more than a day."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from duskline.functions.times import DAY_SECONDS, epoch_seconds
from duskline.operators.filters import filter_category, restrict_to_devices
from duskline.operators.timelines import compute_activity_spans, find_inactivity_gaps
from duskline.scratch import materialized
from duskline.stores.partitioned import DailyTable
from duskline.streaming.live import LiveTable
from duskline.streaming.running import StreamRunConfig

_LAST_SEEN_SCHEMA = "device_id bigint, last_heard timestamp_ntz"
_ALERTS_SCHEMA = f"{_LAST_SEEN_SCHEMA}, heard_again timestamp_ntz"

# Every batch reads the entire last-seen table, so compact it regularly to limit its partition count.
_BATCHES_BETWEEN_COMPACTIONS = 24


class DeviceLastSeen(LiveTable):
    """Last-seen timestamp per device, derived from its activity spans."""

    key = ("device_id",)
    summary_schema = _LAST_SEEN_SCHEMA

    def summarize(self, df: DataFrame) -> DataFrame:
        return df.select("device_id", F.col("last_seen").alias("last_heard"))

    def combine(self, summaries: DataFrame) -> DataFrame:
        return summaries.groupBy("device_id").agg(
            F.max("last_heard").alias("last_heard")
        )


class SilenceMonitor:
    """Maintains two tables under ``path``: the last-seen state per device (``heard``) and the ``alerts``.

    An alert has a null ``heard_again`` while its device is inactive and is closed when the device reports again.
    The current time is the maximum ``update_time`` across all devices. Each batch is aggregated to one row per
    device and day before it is joined with the state, so a device that floods the log does not cause skew.
    """

    def __init__(
        self, spark: SparkSession, path: str, limit_seconds: int = DAY_SECONDS
    ):
        self.limit_seconds = limit_seconds
        self.heard = DeviceLastSeen(spark, f"{path}/heard")
        self.alerts = DailyTable(
            spark,
            f"{path}/alerts",
            StructType.fromDDL(_ALERTS_SCHEMA),
            ["device_id", "last_heard"],
            "last_heard",
        )

    def watch(
        self, logs: DataFrame, devices: DataFrame, run: StreamRunConfig
    ) -> StreamingQuery:
        """Start monitoring a log stream. Rows must arrive in ``update_time`` order."""
        return run.for_each_batch(
            logs, lambda batch_df, batch_id: self.advance(batch_df, batch_id, devices)
        )

    def advance(self, logs: DataFrame, batch_id: int, devices: DataFrame) -> None:
        """Process one micro-batch. Alerts are written before the state, so retrying after an interruption is safe."""
        with self.heard.summaries.turn():
            state_df = self.heard.read()
            last_heard = F.col("last_heard")
            with materialized(self._new_spans(logs, state_df)) as new_spans:
                spans = new_spans.union(
                    state_df.select("device_id", last_heard, last_heard)
                )
                gaps = find_inactivity_gaps(
                    spans, ["device_id"], self.limit_seconds
                ).toDF(*self.alerts.schema.names)
                alert_updates = gaps.filter(
                    F.col("heard_again").isNotNull()
                    | self._newly_overdue(state_df, new_spans)
                )
                self.alerts.upsert(
                    restrict_to_devices(alert_updates, filter_category(devices))
                )
                self.heard.add(new_spans, batch_id)
            if len(self.heard.summaries.partitions()) > _BATCHES_BETWEEN_COMPACTIONS:
                self.heard.compact()

    def _new_spans(self, logs: DataFrame, state_df: DataFrame) -> DataFrame:
        spans = compute_activity_spans(
            logs.filter("update_time IS NOT NULL"),
            ["device_id"],
            "update_time",
            self.limit_seconds,
        )
        new_spans = spans.join(state_df, "device_id", "left").filter(
            "last_heard IS NULL OR last_seen > last_heard"
        )
        return new_spans.drop("last_heard")

    def _newly_overdue(self, state_df: DataFrame, new_spans: DataFrame) -> Column:
        """Return a predicate that is true if the timeout after ``last_heard`` expires during this batch."""
        deadline = epoch_seconds(F.col("last_heard")) + self.limit_seconds
        previous_time = state_df.agg(F.max(epoch_seconds(F.col("last_heard")))).first()[
            0
        ]
        current_time = new_spans.agg(F.max(epoch_seconds(F.col("last_seen")))).first()[
            0
        ]
        return (deadline < current_time) & (
            F.lit(previous_time is None) | (deadline >= previous_time)
        )
