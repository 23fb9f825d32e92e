"""Streaming ingestion into readings stores.

The store itself serves as the state, so no watermark is needed. Late data is never dropped, and a lamp whose
clock is years ahead cannot cause other lamps' rows to be discarded.
"""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from duskline.operators.joins import with_merge_join_hint
from duskline.operators.readings import (
    TIME_FIRST_KEY,
    build_readings,
    dedup_readings,
    pivot_metrics,
    select_valid_samples,
)
from duskline.operators.storage_types import cast_storage_types, split_valid_invalid
from duskline.schemas import WORKING_READINGS_SCHEMA
from duskline.scratch import materialized
from duskline.sources.replies import failed_replies, read_log_entries
from duskline.stores.parquet import ParquetStore
from duskline.stores.partitioned import DailyTable
from duskline.stores.quarantine import Quarantine
from duskline.stores.segments import SegmentStore, assign_hourly_segments
from duskline.streaming.running import StreamRunConfig

_REJECTED_SCHEMA = StructType(
    [*WORKING_READINGS_SCHEMA, StructField("misfit", StringType())]
)
_RESPONSE_ORDER = ("requested_at", "response_id")


def get_rejected_readings_table(spark: SparkSession, path: str) -> DailyTable:
    """Return the table of unrounded readings rejected by ``stream_ingest``. ``misfit`` names the invalid column."""
    return DailyTable(spark, path, _REJECTED_SCHEMA, TIME_FIRST_KEY, "event_time")


def stream_ingest(
    logs: DataFrame,
    devices: DataFrame,
    store: ParquetStore,
    misfits: DailyTable,
    run: StreamRunConfig,
) -> StreamingQuery:
    """Merge a stream of log rows into the store, producing the same result as a batch load of the whole log.

    Rows must arrive in ``update_time`` order, with equal times in the same batch. ``misfits`` records rejected rows
    and also serves as state: if a key's first delivery is rejected, its deliveries in later batches are skipped.
    Each batch is anti-joined with the existing keys for its event hours and appended; see ``ParquetStore.compact``.
    """
    is_valid = F.isnull("misfit")

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        # Collect the hours to look up while the readings are materialized, to avoid an extra pass over the data.
        observation = Observation()
        readings = cast_storage_types(build_readings(batch_df, devices)).observe(
            observation,
            store.table.hours_where(is_valid).alias("fitting"),
            misfits.hours_where(~is_valid).alias("rejected"),
        )
        with materialized(readings) as checked_df, store.table.turn(), misfits.turn():
            valid_df, rejected_df = split_valid_invalid(checked_df)
            # A key is in at most one of the two tables, so a crash between these appends is safe.
            misfits.append(
                misfits.absent(
                    rejected_df,
                    also_from=store.table,
                    hours=observation.get["rejected"],
                )
            )
            store.append(
                store.table.absent(
                    valid_df, also_from=misfits, hours=observation.get["fitting"]
                )
            )

    return run.for_each_batch(logs, merge_batch)


def stream_hourly_segments(
    responses: DataFrame,
    devices: DataFrame,
    store: SegmentStore,
    quarantine: Quarantine,
    run: StreamRunConfig,
) -> StreamingQuery:
    """Update hourly CSV segments from a stream of raw log responses arriving in request order.

    Each reading is taken from the first response that contains its key. Responses mostly duplicate existing data,
    so only segments that receive a new reading are rewritten.
    """

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        quarantine.report(
            "failed_replies", f"batch-{batch_id}", failed_replies(batch_df)
        )
        pivoted_df = pivot_metrics(
            select_valid_samples(
                with_merge_join_hint(read_log_entries(batch_df)), devices
            ),
            by=_RESPONSE_ORDER,
        )
        readings = assign_hourly_segments(
            dedup_readings(pivoted_df, prefer=_RESPONSE_ORDER), store.prefix
        )
        with materialized(readings) as readings:
            store.insert_absent(readings)

    return run.for_each_batch(responses, merge_batch)
