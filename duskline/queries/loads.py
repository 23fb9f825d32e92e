"""Queries that load the device log and landed files into the readings table."""

from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duskline.folders import Folder
from duskline.functions.times import time_literal
from duskline.operators import readings as reading_steps
from duskline.plans import loads, renames, sheets, summaries
from duskline.queries.workspace import (
    AS_OF_TIME,
    JANUARY_BACKFILL,
    NEW_YEAR,
    SCHEDULED_LOAD,
    Workspace,
)
from duskline.ranges import LoadRequest, TimeRange, resolve_load_request
from duskline.schemas import METRICS, resolve_measures
from duskline.sources.csv_files import split_body_into_lines
from duskline.sources.log_service import make_archive_transport
from duskline.sources.tables import read_table, read_tables
from duskline.stores.log_archive import LogArchive
from duskline.stores.parquet import ParquetStore
from duskline.stores.publishing import TableCommitter


def build_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the full long-format log into wide, unrounded readings, one per lamp and event time."""
    return reading_steps.build_readings(
        *read_tables(spark, data_dir, "log_values", "devices")
    )


def pivot_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the full long-format log to wide format, keeping later deliveries of a reading as separate rows."""
    logs, devices = read_tables(spark, data_dir, "log_values", "devices")
    return reading_steps.pivot_metrics(
        reading_steps.select_valid_samples(logs, devices)
    )


def zone_averages_from_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overview of hourly zone averages from the raw logs in a single query plan."""
    return sheets.all_averages(build_readings(spark, data_dir), period=None)


def load_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled load of the last 24 complete hours and return the stored readings."""
    return _run_loads_and_read(spark, data_dir, SCHEDULED_LOAD)


def load_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill ten days to fill the gaps left by missed loads and return the stored readings."""
    return _run_loads_and_read(spark, data_dir, JANUARY_BACKFILL)


def load_open_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one backfill with only an end date and one with only a start date, and return the stored readings."""
    end_only_request = resolve_load_request(AS_OF_TIME, to_text="2016/01/01 00:00:00")
    start_only_request = resolve_load_request(
        AS_OF_TIME, from_text="2016/01/10 00:00:00"
    )
    return _run_loads_and_read(spark, data_dir, end_only_request, start_only_request)


def load_sql_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 18:05 scheduled load against a SQL table and return the stored readings."""
    logs, devices, readings = read_tables(
        spark, data_dir, "log_values", "devices", "readings"
    )
    workspace = Workspace(spark)
    store = workspace.sql_store()
    store.create(readings)
    store.add_time_index()
    loads.run_load(
        logs,
        devices,
        store,
        workspace.quarantine,
        resolve_load_request(datetime(2016, 1, 15, 18, 5)),
    )
    return store.read()


def load_hourly_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the 12:00, 13:00 and post-outage 18:00 loads and return the stored readings with their load times."""
    logs, devices, readings = read_tables(
        spark, data_dir, "log_values", "devices", "readings"
    )
    workspace = Workspace(spark)
    path = workspace.parquet_store(readings, stamped=True).path
    for hour in (12, 13, 18):
        request = resolve_load_request(datetime(2016, 1, 15, hour))
        loads.replay_load(
            logs, devices, ParquetStore(spark, path), workspace.quarantine, request
        )
    return ParquetStore(spark, path).read()


def load_backfill_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a mid-write failure in a one-month backfill, rerun it and return the stored readings."""
    logs, devices, readings = read_tables(
        spark, data_dir, "log_values", "devices", "readings"
    )
    workspace = Workspace(spark)
    request = resolve_load_request(
        AS_OF_TIME, "2015/12/22 00:00:00", "2016/01/21 00:00:00"
    )
    failing_store = workspace.parquet_store(readings)
    failing_store.table.publisher = _FailingPublisher(spark, failing_store.table.folder)
    with suppress(_SimulatedFailure):
        loads.run_load(logs, devices, failing_store, workspace.quarantine, request)

    reopened_store = ParquetStore(spark, failing_store.path)
    loads.run_load(logs, devices, reopened_store, workspace.quarantine, request)
    return reopened_store.read()


def load_from_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill ten days, fetching logs through an archive-backed transport, and return the stored readings."""
    logs, devices, readings = read_tables(
        spark, data_dir, "log_values", "devices", "readings"
    )
    workspace = Workspace(spark)
    store = workspace.parquet_store(readings)
    loads.fetch_and_load(
        make_archive_transport(logs),
        devices,
        store,
        workspace.quarantine,
        JANUARY_BACKFILL,
    )
    return store.read()


def load_from_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover streetlights from account profiles and fresh listings, load one week and return the stored readings."""
    profiles, zones, listings = read_tables(
        spark, data_dir, "profiles", "zones", "device_listings"
    )
    logs, readings = read_tables(spark, data_dir, "log_values", "readings")
    client = loads.ServiceClient(
        profiles=lambda: profiles,
        listings=lambda requested_zones: listings.join(
            requested_zones, "zone_id", "left_semi"
        ),
        logs=make_archive_transport(logs),
    )
    workspace = Workspace(spark)
    store = workspace.parquet_store(readings)
    request = resolve_load_request(
        AS_OF_TIME, "2016/01/14 00:00:00", "2016/01/21 00:00:00"
    )
    loads.discover_and_load(client, zones, store, workspace.quarantine, request)
    return store.read()


def load_chosen_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill twelve metrics, adding five new columns to the schema, and return the stored readings."""
    logs, devices, readings = read_tables(
        spark, data_dir, "log_values", "devices", "readings"
    )
    workspace = Workspace(spark)
    store = workspace.parquet_store(readings)
    measures = resolve_measures(
        [*METRICS, "RSSI", "CycleCount", "LuxLevel"],
        texts=["LampSwitch", "LampFailure"],
    )
    loads.run_load(
        logs, devices, store, workspace.quarantine, JANUARY_BACKFILL, measures
    )
    return ParquetStore(spark, store.path).read()


def land_log_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the raw log by event date in two deliveries, landing the second twice, and return the archived rows."""
    logs = read_table(spark, data_dir, "log_values")
    before_cutoff = (
        F.col("update_time") < time_literal(datetime(2016, 1, 15, 12))
    ).eqNullSafe(True)
    archive = LogArchive(spark, Workspace(spark).path("archive"))
    for delivery_id, predicate in (
        ("first", before_cutoff),
        ("second", ~before_cutoff),
        ("second", ~before_cutoff),
    ):
        archive.land(delivery_id, logs.filter(predicate))
    return archive.read()


def follow_lamp_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rekey each renamed or relocated lamp's history to its current zone and name, and return the stored readings."""
    readings, devices, listings = read_tables(
        spark, data_dir, "readings", "devices", "device_listings"
    )
    workspace = Workspace(spark)
    store = workspace.parquet_store(readings)
    renames.follow_renames(store, devices, listings, workspace.quarantine, "renames")
    return store.read()


def load_from_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed JSON device listings and overlapping log responses, and return the stored readings."""
    listings, responses, readings = read_tables(
        spark, data_dir, "device_listings", "log_responses", "readings"
    )
    workspace = Workspace(spark)
    store = workspace.parquet_store(readings)
    loads.load_replies(listings, responses, store, workspace.quarantine)
    return store.read()


def import_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the CSV segment rows that are missing from the store and return the stored readings."""
    files, readings = read_tables(spark, data_dir, "segment_files", "readings")
    workspace = Workspace(spark)
    store = workspace.parquet_store(readings)
    loads.import_segments(split_body_into_lines(files), store, workspace.quarantine)
    return store.read()


def replace_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the last days of 2015 with rows rebuilt from the log and return the stored readings."""
    logs, devices, readings = read_tables(
        spark, data_dir, "log_values", "devices", "readings"
    )
    workspace = Workspace(spark)
    store = workspace.parquet_store(readings)
    time_range = TimeRange(datetime(2015, 12, 20, 12), NEW_YEAR)
    loads.rebuild_range(logs, devices, store, workspace.quarantine, time_range)
    return store.read()


def load_and_refresh_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled load and return the materialized hourly zone averages, refreshing only the loaded hours."""
    logs, devices, readings = read_tables(
        spark, data_dir, "log_values", "devices", "readings"
    )
    workspace = Workspace(spark)
    store = workspace.parquet_store(readings)
    averages_table = summaries.get_averages_table(spark, workspace.path("averages"))
    averages_table.create(summaries.compute_hourly_zone_averages(readings))
    loads.run_load(logs, devices, store, workspace.quarantine, SCHEDULED_LOAD)
    summaries.refresh_averages(averages_table, store, SCHEDULED_LOAD.span)
    return averages_table.read()


def _run_loads_and_read(
    spark: SparkSession, data_dir: str, *calls: LoadRequest
) -> DataFrame:
    logs, devices, readings = read_tables(
        spark, data_dir, "log_values", "devices", "readings"
    )
    workspace = Workspace(spark)
    store = workspace.parquet_store(readings)
    for request in calls:
        loads.run_load(logs, devices, store, workspace.quarantine, request)
    return store.read()


class _SimulatedFailure(Exception):
    """Injected failure used to test restarting a backfill."""


class _FailingPublisher(TableCommitter):
    """Committer that fails after moving in the first date partition's files, leaving a partial commit."""

    def _move_in(self, staging_folder: Folder, subfolder: str) -> None:
        super()._move_in(staging_folder, subfolder)
        raise _SimulatedFailure
