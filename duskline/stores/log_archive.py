"""Raw log archive, partitioned by event date so that a load scans only the dates it needs."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from duskline.ranges import TimeRange
from duskline.sources.tables import TABLE_SCHEMAS
from duskline.stores.partitioned import DailyTable


class LogArchive:
    """Unmodified log rows in Parquet, partitioned by ``event_date``. Null event times get their own partition.

    An archive at ``<data>/log_values.parquet`` acts as the log input table for all jobs.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = StructType.fromDDL(TABLE_SCHEMAS["log_values"])
        self.table = DailyTable(
            spark, path, schema, ["metric", "device_id", "event_time"], "event_time"
        )

    def land(self, delivery_id: str, logs: DataFrame) -> None:
        """Append a delivery's rows to their date partitions. Idempotent: a previously ingested ID is skipped."""
        if not re.fullmatch(r"\w[\w.-]*", delivery_id):
            raise ValueError(
                f"A delivery's name consists of letters, digits, '_', '.' and '-', unlike {delivery_id!r}"
            )
        self.table.append(logs, receipt=delivery_id)

    def read(self, time_range: TimeRange | None = None) -> DataFrame:
        """Read log rows with their ``event_date``, optionally filtered to the inclusive ``time_range``."""
        logs = self.table.read_range(time_range) if time_range else self.table.read()
        return logs.select(F.col("event_time").cast("date").alias("event_date"), "*")
