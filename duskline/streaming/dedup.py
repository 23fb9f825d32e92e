"""Streaming deduplication of delivered samples.

``withWatermark`` with ``dropDuplicates`` would send every row through the state store and skew a burst of duplicates
onto one task. Instead, a map-side aggregate removes duplicates, and the latest output rows serve as the state.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from duskline.functions.times import seconds_between
from duskline.operators.filters import all_not_null
from duskline.operators.joins import anti_join
from duskline.ranges import LOOK_BACK_SECONDS, TimeRange
from duskline.schemas import SAMPLE_KEY
from duskline.sources.tables import TABLE_SCHEMAS
from duskline.stores.partitioned import DailyTable
from duskline.streaming.running import StreamRunConfig

# Timestamps come first so that sorting by this key rarely needs to compare the remaining columns.
_TIME_FIRST_KEY = ["event_time", "update_time", "device_id", "metric"]


def deduplicate_samples(
    logs: DataFrame, look_back_seconds: int = LOOK_BACK_SECONDS
) -> DataFrame:
    """Return one row per sample, dropping samples whose delay in reaching the server exceeds the look-back."""
    is_on_time = (
        seconds_between(F.col("event_time"), F.col("update_time")) <= look_back_seconds
    )
    return logs.filter(all_not_null(*SAMPLE_KEY) & is_on_time).dropDuplicates(
        _TIME_FIRST_KEY
    )


def get_samples_table(spark: SparkSession, path: str) -> DailyTable:
    """Return the table that stores the output of ``deduplicate_samples``, partitioned by arrival date."""
    schema = StructType.fromDDL(TABLE_SCHEMAS["log_values"])
    return DailyTable(
        spark, path, schema, _TIME_FIRST_KEY, "update_time", "update_date"
    )


def stream_dedup(
    logs: DataFrame, table: DailyTable, run: StreamRunConfig
) -> StreamingQuery:
    """Apply ``deduplicate_samples`` to a stream and append to a table from ``get_samples_table``, exactly once.

    A duplicate has the same ``update_time`` as its original, so each batch is compared only with existing rows in
    its own ``update_time`` range. Deduplication state therefore expires as the server clock advances, and a lamp
    with clock skew cannot cause other lamps' samples to be dropped.
    """

    def append_batch(batch_df: DataFrame, _: int) -> None:
        min_update_time, max_update_time = batch_df.agg(
            F.min("update_time"), F.max("update_time")
        ).first()
        if min_update_time is None:
            return
        with table.turn():
            existing_df = table.read_range(TimeRange(min_update_time, max_update_time))
            table.append(
                anti_join(deduplicate_samples(batch_df), existing_df, table.key)
            )

    return run.for_each_batch(logs, append_batch)
