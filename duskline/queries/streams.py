"""Streaming queries. Each replays its input table in micro-batches, resuming from its checkpoint for each batch."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from duskline.queries.workspace import Workspace
from duskline.schemas import SAMPLE_KEY, TIME_COLUMNS
from duskline.sources.tables import read_table, read_tables
from duskline.stores.segments import SegmentStore
from duskline.streaming import arrivals, dedup, ingest, live_tables
from duskline.streaming.live import LiveTable
from duskline.streaming.running import replay
from duskline.streaming.silence import SilenceMonitor

BATCHES = 3


def stream_ingest(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Stream the full log into a Parquet store in arrival order and return the stored readings."""
    logs, devices, readings = read_tables(
        spark, data_dir, "log_values", "devices", "readings"
    )
    workspace = Workspace(spark)
    store = workspace.parquet_store(readings)
    rejected_table = ingest.get_rejected_readings_table(
        spark, workspace.path("misfits")
    )
    job = partial(
        ingest.stream_ingest, devices=devices, store=store, misfits=rejected_table
    )
    replay(logs, "update_time", batches, workspace.path("stream"), job)
    return store.read()


def stream_hourly_segments(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Stream raw log responses into hourly CSV segments and return the stored readings."""
    responses, devices = read_tables(spark, data_dir, "log_responses", "devices")
    workspace = Workspace(spark)
    store = SegmentStore(spark, workspace.path("segments"))
    job = partial(
        ingest.stream_hourly_segments,
        devices=devices,
        store=store,
        quarantine=workspace.quarantine,
    )
    replay(responses, "requested_at", batches, workspace.path("stream"), job)
    return store.read()


def stream_dedup(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Deduplicate streamed log samples, dropping late arrivals outside the lookback window."""
    logs = read_table(spark, data_dir, "log_values")
    workspace = Workspace(spark)
    table = dedup.get_samples_table(spark, workspace.path("samples"))
    replay(
        logs,
        "update_time",
        batches,
        workspace.path("stream"),
        partial(dedup.stream_dedup, table=table),
    )
    return table.read().select(*SAMPLE_KEY, "raw_value", "status")


def stream_zone_hourly_averages(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Stream all readings and return the live table of hourly averages per zone."""
    return _run_stream_and_read(
        live_tables.ZoneHourlyAverages, read_table(spark, data_dir, "readings"), batches
    )


def stream_latest_values(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Stream the full log and return the live table of latest values per device and metric."""
    return _run_stream_and_read(
        live_tables.LatestValues, read_table(spark, data_dir, "log_values"), batches
    )


def stream_silence_alerts(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Stream the log and return alerts for streetlights that sent no data for more than 24 hours."""
    logs, devices = read_tables(spark, data_dir, "log_values", "devices")
    workspace = Workspace(spark)
    monitor = SilenceMonitor(spark, workspace.path("silence"))
    job = partial(monitor.watch, devices=devices)
    replay(
        logs.select("device_id", "update_time"),
        "update_time",
        batches,
        workspace.path("stream"),
        job,
    )
    return monitor.alerts.read()


def stream_hourly_arrivals(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> DataFrame:
    """Stream the log and return row counts and latency statistics per metric and hour of arrival at the server."""
    logs = read_table(spark, data_dir, "log_values").select("metric", *TIME_COLUMNS)
    return _run_stream_and_read(arrivals.HourlyArrivals, logs, batches)


def _run_stream_and_read(
    kind: type[LiveTable], rows: DataFrame, batches: int
) -> DataFrame:
    workspace = Workspace(rows.sparkSession)
    table = kind(rows.sparkSession, workspace.path("live"))
    replay(rows, "update_time", batches, workspace.path("stream"), table.follow)
    return table.read()
