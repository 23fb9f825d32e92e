"""Tests for streaming jobs: intermediate results after each micro-batch, and behavior when a batch is retried."""

from functools import partial
from pathlib import Path
from unittest.mock import patch
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from duskline.queries import streams
from duskline.sources.tables import stream_table
from duskline.stores.parquet import ParquetStore
from duskline.stores.publishing import TableCommitter
from duskline.stores.segments import SegmentStore
from duskline.streaming import arrivals, dedup, ingest, live_tables
from duskline.streaming.running import StreamRunConfig, replay
from duskline.streaming.silence import SilenceMonitor
from tests.rows import (
    make_arrow_table,
    at,
    get_data_file_mtimes,
    make_device,
    make_df,
    log,
    make_reading,
    collect_sorted_rows,
)


class StreamHarness:
    """Writes input files for a streaming job and restarts the job from its checkpoint after each write."""

    def __init__(self, spark: SparkSession, folder: Path, table: str, job):
        self.spark = spark
        self.table = table
        self.job = job
        self.inbox = folder / "inbox"
        self.checkpoint = folder / "checkpoint"
        self.inbox.mkdir()

    def send(self, *rows) -> StreamingQuery:
        pq.write_table(
            make_arrow_table(self.table, list(rows)),
            self.inbox / f"{len(list(self.inbox.iterdir()))}.parquet",
        )
        return self._run()

    def repeat_last_batch(self) -> None:
        """Restart as if the job had crashed after writing its last batch but before committing the checkpoint."""
        last_batch_id = max(
            int(path.name)
            for path in (self.checkpoint / "commits").iterdir()
            if path.name.isdigit()
        )
        for commit_file in (self.checkpoint / "commits").glob(f"*{last_batch_id}*"):
            commit_file.unlink()
        self._run()

    def _run(self) -> StreamingQuery:
        query = self.job(
            stream_table(self.spark, str(self.inbox), self.table),
            run=StreamRunConfig(str(self.checkpoint)),
        )
        query.awaitTermination()
        return query


@pytest.fixture
def devices(spark):
    return make_df(
        spark,
        "devices",
        [
            make_device(1, "01"),
            make_device(2, "02"),
            make_device(3, "gate", category="controller"),
        ],
    )


def make_response(response_id: int, *samples: tuple[str, str, float]) -> dict:
    """Build a successful response from (event time, update time, value) energy samples for device 1."""
    entries = [
        f'{{"deviceId":1,"eventTime":"{at(event_time)}","updateTime":"{at(update_time)}","name":"Energy","value":{value}}}'
        for event_time, update_time, value in samples
    ]
    body = f"[{','.join(entries)}]"
    return {
        "response_id": response_id,
        "requested_at": at("23:00"),
        "http_status": 200,
        "body": body,
    }


def test_rejected_reading_stays_excluded_in_later_batches(spark, devices, tmp_path):
    store = ParquetStore(spark, str(tmp_path / "store"))
    rejected_table = ingest.get_rejected_readings_table(
        spark, str(tmp_path / "misfits")
    )
    job = partial(
        ingest.stream_ingest, devices=devices, store=store, misfits=rejected_table
    )
    harness = StreamHarness(spark, tmp_path, "log_values", job)
    harness.send(
        log(1, "10:00", "10:05", "Temperature", "65535"),
        log(1, "2037-01-01", "10:05", "Temperature", "1"),
    )
    harness.send(
        log(1, "10:00", "13:00", "Temperature", "30"),
        log(1, "2000-01-01", "13:00", "Temperature", "2"),
    )
    harness.repeat_last_batch()
    assert collect_sorted_rows(store.read(), "event_time", "temperature") == [
        (at("2000-01-01"), 2),
        (at("2037-01-01"), 1),
    ]
    assert collect_sorted_rows(
        rejected_table.read(), "event_time", "temperature", "misfit"
    ) == [(at("10:00"), 65535, "temperature")]


def test_ingest_skips_partitions_of_invalid_old_rows(spark, devices, tmp_path):
    # Add a corrupt file that would fail any batch that read its date partition.
    (tmp_path / "store" / "event_date=2020-01-01").mkdir(parents=True)
    (tmp_path / "store" / "event_date=2020-01-01" / "part-damaged.parquet").write_text(
        "not Parquet"
    )
    store = ParquetStore(spark, str(tmp_path / "store"))
    rejected_table = ingest.get_rejected_readings_table(
        spark, str(tmp_path / "misfits")
    )
    job = partial(
        ingest.stream_ingest, devices=devices, store=store, misfits=rejected_table
    )
    invalid_rows = [
        log(1, "2020-01-01", "10:05", "Energy", "junk"),
        log(3, "2020-01-01", "10:05", "Energy", "1"),
    ]
    StreamHarness(spark, tmp_path, "log_values", job).send(
        log(1, "10:00", "10:05", "Energy", "1"), *invalid_rows
    )
    assert store.table.read(["2024-01-01"]).count() == 1


def test_ingest_finds_affected_hours_without_rescanning_batch(spark, devices, tmp_path):
    store = ParquetStore(spark, str(tmp_path / "store"))
    rejected_table = ingest.get_rejected_readings_table(
        spark, str(tmp_path / "misfits")
    )
    job = partial(
        ingest.stream_ingest, devices=devices, store=store, misfits=rejected_table
    )
    rows = [
        log(1, "10:00", "11:05", "Temperature", "30"),
        log(1, "11:00", "11:05", "Temperature", "65535"),
    ]
    with patch.object(
        type(devices), "collect", autospec=True, side_effect=type(devices).collect
    ) as mock_collect:
        StreamHarness(spark, tmp_path, "log_values", job).send(*rows)
    assert mock_collect.call_count == 0
    assert collect_sorted_rows(store.read(), "event_time") == [(at("10:00"),)]
    assert collect_sorted_rows(rejected_table.read(), "event_time") == [(at("11:00"),)]


def test_ingest_handles_empty_invalid_duplicate_and_fully_rejected_batches(
    spark, devices, tmp_path
):
    store = ParquetStore(spark, str(tmp_path / "store"))
    store.create(
        make_df(
            spark, "readings", [make_reading("01", "1969-12-31 23:30", temperature=5)]
        )
    )
    rejected_table = ingest.get_rejected_readings_table(
        spark, str(tmp_path / "misfits")
    )
    job = partial(
        ingest.stream_ingest, devices=devices, store=store, misfits=rejected_table
    )
    harness = StreamHarness(spark, tmp_path, "log_values", job)
    harness.send()
    harness.send(
        log(1, None, "10:05", "Energy", "1"),
        log(1, "10:00", None, "Energy", "1"),
        (None,) * 6,
    )
    harness.send(
        *[
            log(1, time, "10:06", "Temperature", "65535")
            for time in ("1969-12-31 23:30", "10:00")
        ]
        * 2
    )
    harness.send(
        *[
            log(1, time, "11:05", "Temperature", "7")
            for time in ("1969-12-31 23:30", "10:00", "11:00")
        ]
        * 2
    )
    assert collect_sorted_rows(store.read(), "event_time", "temperature") == [
        (at("1969-12-31 23:30"), 5),
        (at("11:00"), 7),
    ]
    assert collect_sorted_rows(rejected_table.read(), "event_time", "temperature") == [
        (at("10:00"), 65535)
    ]


def test_late_row_rewrites_only_its_hourly_segment(
    spark, devices, quarantine, tmp_path
):
    store = SegmentStore(spark, str(tmp_path / "store"))
    job = partial(
        ingest.stream_hourly_segments,
        devices=devices,
        store=store,
        quarantine=quarantine,
    )
    harness = StreamHarness(spark, tmp_path, "log_responses", job)
    harness.send(make_response(1, ("10:00", "10:05", 1), ("11:00", "11:05", 2)))
    unaffected_segment = (
        tmp_path / "store" / "segment=lamps-20240101110000-20240101120000.csv"
    )
    mtimes_before = get_data_file_mtimes(unaffected_segment)

    harness.send(
        make_response(2, ("10:30", "22:00", 3), ("11:00", "11:01", 9)),
        {**make_response(3), "http_status": 502},
    )
    harness.repeat_last_batch()
    assert mtimes_before and get_data_file_mtimes(unaffected_segment) == mtimes_before
    assert collect_sorted_rows(store.read(), "event_time", "energy") == [
        (at("10:00"), 1),
        (at("10:30"), 3),
        (at("11:00"), 2),
    ]
    assert collect_sorted_rows(quarantine.read("failed_replies"), "response_id") == [
        (3,)
    ]


def test_dedup_state_spans_batches_and_expires_after_look_back_window(spark, tmp_path):
    table = dedup.get_samples_table(spark, str(tmp_path / "samples"))
    harness = StreamHarness(
        spark, tmp_path, "log_values", partial(dedup.stream_dedup, table=table)
    )
    sample = log(1, "10:00", "10:05", "Energy", "repeated")
    harness.send(sample, sample, log(2, "2037-01-01", "10:05", "Energy", "wrong clock"))
    harness.send(sample, log(1, "10:00", "2024-01-02 10:00", "Energy", "just in time"))

    # Add a corrupt file to the old partition, which would fail any batch that still read it.
    corrupt_file = (
        tmp_path / "samples" / "update_date=2024-01-01" / "part-damaged.parquet"
    )
    corrupt_file.write_text("not Parquet")
    late_sample = log(1, "10:00", "2024-01-02 10:00:01", "Energy", "late")
    harness.send(late_sample, log(1, "2024-01-09", "2024-01-09", "Energy", "new"))
    harness.repeat_last_batch()
    corrupt_file.unlink()
    output_rows = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "samples")), "raw_value"
    )
    assert output_rows == [("just in time",), ("new",), ("repeated",), ("wrong clock",)]


def test_partially_committed_batch_completes_on_restart(spark, devices, tmp_path):
    store = ParquetStore(spark, str(tmp_path / "store"))
    rejected_table = ingest.get_rejected_readings_table(
        spark, str(tmp_path / "misfits")
    )
    job = partial(
        ingest.stream_ingest, devices=devices, store=store, misfits=rejected_table
    )
    harness = StreamHarness(spark, tmp_path, "log_values", job)
    original_move_in = TableCommitter._move_in

    def move_then_fail(committer, staged, subfolder):
        original_move_in(committer, staged, subfolder)
        raise OSError("stopped for the test")

    days = ["2024-01-01", "2024-01-02", "2024-01-03"]
    with patch.object(TableCommitter, "_move_in", move_then_fail), pytest.raises(
        StreamingQueryException
    ):
        harness.send(*(log(1, day, "2024-01-04", "Energy", "1") for day in days))
    first_partition_mtimes = get_data_file_mtimes(
        tmp_path / "store" / "event_date=2024-01-01"
    )
    assert store.read().count() == 3

    harness.send()
    assert collect_sorted_rows(store.read(), "event_time") == [
        (at(day),) for day in days
    ]
    assert first_partition_mtimes and first_partition_mtimes == get_data_file_mtimes(
        tmp_path / "store" / "event_date=2024-01-01"
    )


def test_live_averages_are_idempotent_on_batch_retry(spark, tmp_path):
    table = live_tables.ZoneHourlyAverages(spark, str(tmp_path / "averages"))
    harness = StreamHarness(spark, tmp_path, "readings", table.follow)
    harness.send(
        make_reading("01", "10:00", energy=1), make_reading("01", "2025-01-01")
    )
    harness.send(make_reading("02", "10:59:59", energy=2))
    harness.repeat_last_batch()
    assert collect_sorted_rows(
        table.read(), "hour_start", "record_count", "mean_energy"
    ) == [
        (at("10:00"), 2, 1.5),
        (at("2025-01-01"), 1, None),
    ]


def test_batch_writes_only_affected_hours_and_is_stateless(spark, tmp_path):
    table = live_tables.ZoneHourlyAverages(spark, str(tmp_path / "averages"))
    harness = StreamHarness(spark, tmp_path, "readings", table.follow)
    harness.send(
        *(make_reading("01", f"{hour}:00", energy=1) for hour in range(10, 20))
    )
    mtimes_before = get_data_file_mtimes(tmp_path / "averages")
    query = harness.send(
        make_reading("02", "10:00", energy=2), make_reading("03", "10:00", energy=6)
    )
    assert mtimes_before.items() < get_data_file_mtimes(tmp_path / "averages").items()
    assert table.summaries.read(["1"]).count() == 1
    assert not query.lastProgress.stateOperators

    rows_before_compaction = collect_sorted_rows(table.read())
    table.compact()
    compacted_mtimes = get_data_file_mtimes(tmp_path / "averages")
    harness.repeat_last_batch()
    assert get_data_file_mtimes(tmp_path / "averages") == compacted_mtimes
    assert collect_sorted_rows(
        table.read()
    ) == rows_before_compaction and table.summaries.read().count() == len(
        rows_before_compaction
    )
    with pytest.raises(ValueError, match="another checkpoint"):
        table.add(make_df(spark, "readings", []), 0)


def test_latest_values_ignore_older_and_future_dated_samples(spark, tmp_path):
    table = live_tables.LatestValues(spark, str(tmp_path / "latest"))
    harness = StreamHarness(spark, tmp_path, "log_values", table.follow)
    harness.send(
        log(1, "11:00", "11:05", "Energy", "newest"),
        log(2, "11:00", "11:05", "Energy", "10"),
    )
    older_sample = log(1, "10:00", "23:00", "Energy", "older")
    future_sample = log(1, "2037-01-01", "23:00", "Energy", "misdated")
    harness.send(older_sample, future_sample, log(2, "11:00", "11:05", "Energy", "9"))
    assert collect_sorted_rows(table.read(), "device_id", "raw_value") == [
        (1, "newest"),
        (2, "9"),
    ]


def test_alert_opens_while_device_is_silent_and_closes_when_it_reports(
    spark, devices, tmp_path
):
    def make_heartbeat(device_id: int, time: str) -> tuple:
        return log(device_id, None, time, "RSSI", None)

    monitor = SilenceMonitor(spark, str(tmp_path / "silence"))
    harness = StreamHarness(
        spark, tmp_path, "log_values", partial(monitor.watch, devices=devices)
    )
    harness.send(
        make_heartbeat(1, "10:00"),
        make_heartbeat(3, "09:00"),
        make_heartbeat(9, "2024-01-02 10:00"),
    )
    assert collect_sorted_rows(monitor.alerts.read()) == []
    harness.send(make_heartbeat(9, "2024-01-02 10:00:01"))
    assert collect_sorted_rows(monitor.alerts.read()) == [(1, at("10:00"), None)]
    harness.send(make_heartbeat(1, "2024-01-05"))
    harness.repeat_last_batch()
    assert collect_sorted_rows(monitor.alerts.read()) == [
        (1, at("10:00"), at("2024-01-05"))
    ]
    assert collect_sorted_rows(monitor.heard.summaries.read(["2"]), "device_id") == [
        (1,)
    ]


def test_hourly_arrivals_include_open_hours_and_late_rows(spark, tmp_path):
    table = arrivals.HourlyArrivals(spark, str(tmp_path / "arrivals"))
    harness = StreamHarness(spark, tmp_path, "log_values", table.follow)
    harness.send(
        log(1, "10:00", "10:05", "Energy", "1"),
        log(2, "2037-01-01", "11:59:59", "Energy", "1"),
    )
    assert collect_sorted_rows(table.read(), "hour_start", "is_final") == [
        (at("10:00"), False),
        (at("11:00"), False),
    ]
    harness.send(log(1, "13:00", "13:00", "Energy", "1"))
    harness.send(log(1, "2023-12-30 10:30", "10:30", "Energy", "1"))
    assert collect_sorted_rows(
        table.read(), "hour_start", "row_count", "late_count", "is_final"
    ) == [
        (at("10:00"), 2, 1, True),
        (at("11:00"), 1, 0, True),
        (at("13:00"), 1, 0, False),
    ]


def count_rows_per_landed_file(run: StreamRunConfig) -> list[int]:
    """Return the row count of each file that ``replay`` has written so far for this run."""
    files = Path(urlparse(run.checkpoint).path).parent.glob("landing-*/**/part-*")
    return [pq.read_metadata(file).num_rows for file in files]


def test_replay_caps_rows_per_file(spark, tmp_path):
    total_rows = 150_000 * spark.sparkContext.defaultParallelism
    df = spark.range(total_rows).selectExpr(
        "TIMESTAMP_NTZ '2024-01-01 10:00:00' AS update_time"
    )
    file_row_counts = []

    def job(stream_df, run):
        file_row_counts.extend(count_rows_per_landed_file(run))
        return run.for_each_batch(stream_df, lambda *_: None)

    replay(df, "update_time", 1, str(tmp_path), job)
    assert sum(file_row_counts) == total_rows
    assert max(file_row_counts) == 100_000


@pytest.mark.parametrize(
    "query",
    [
        streams.stream_dedup,
        streams.stream_ingest,
        streams.stream_latest_values,
        streams.stream_hourly_arrivals,
    ],
)
def test_replay_writes_log_one_batch_at_a_time(spark, tmp_path, query):
    """Writing all batches at once would force every task to sort its entire partition of the log."""
    logs = [
        log(1, time, time, metric, "1")
        for time, metric in (("10:00", "Energy"), ("11:00", "Current"))
    ]
    for name, rows in {
        "log_values": logs,
        "devices": [make_device(1, "01")],
        "readings": [],
    }.items():
        pq.write_table(make_arrow_table(name, rows), tmp_path / f"{name}.parquet")
    original_for_each_batch = StreamRunConfig.for_each_batch
    landed_row_counts = []

    def count_and_start(run, stream_df, handler):
        landed_row_counts.append(sum(count_rows_per_landed_file(run)))
        return original_for_each_batch(run, stream_df, handler)

    with patch.object(StreamRunConfig, "for_each_batch", count_and_start):
        assert query(spark, str(tmp_path), batches=2).count() == 2
    assert landed_row_counts == [1, 2]


def test_latest_values_writes_are_distributed_across_tasks(spread_out, tmp_path):
    def count_rows_per_file(batch_id: int) -> list[int]:
        return [
            pq.read_metadata(file).num_rows
            for file in tmp_path.glob(f"batch={batch_id}/part-*")
        ]

    table = live_tables.LatestValues(spread_out, str(tmp_path))
    for batch_id, time in enumerate(["10:00", "11:00"]):
        logs = [log(device_id, time, time, "Energy", time) for device_id in range(400)]
        table.add(make_df(spread_out, "log_values", logs), batch_id)
        assert sum(count_rows_per_file(batch_id)) == 400
        assert max(count_rows_per_file(batch_id)) < 100

    table.compact()
    assert sum(count_rows_per_file(1)) == 400
    assert max(count_rows_per_file(1)) < 100
    assert collect_sorted_rows(table.read(), "device_id", "raw_value") == [
        (device_id, "11:00") for device_id in range(400)
    ]
