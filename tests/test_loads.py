"""Tests for load guarantees: existing rows take precedence, reruns are idempotent, and crashes lose no data."""

import json
from datetime import timedelta
from decimal import Decimal
from unittest.mock import patch

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from duskline.folders import Folder, OwnedFolder
from duskline.plans.loads import (
    LoadCounts,
    fetch_and_load,
    import_segments,
    rebuild_range,
    run_load,
)
from duskline.plans.renames import follow_renames
from duskline.plans.summaries import (
    get_averages_table,
    compute_hourly_zone_averages,
    refresh_averages,
)
from duskline.queries.workspace import Workspace
from duskline.ranges import TimeRange, resolve_load_request
from duskline.schemas import STANDARD_HEADER, resolve_measures
from duskline.sources.csv_files import split_body_into_lines
from duskline.sources.log_service import make_remote_transport
from duskline.stores.log_archive import LogArchive
from duskline.stores.parquet import ParquetStore
from duskline.stores.publishing import ConcurrentWriteError, TableCommitter
from tests.rows import (
    ZONE,
    at,
    get_data_file_mtimes,
    make_device,
    make_df,
    log,
    make_reading,
    collect_sorted_rows,
)

BACKFILL = resolve_load_request(
    at("14:00"), "2024/01/01 10:00:00", "2024/01/01 12:00:00"
)
DEVICES = [
    make_device(1, "01"),
    make_device(2, "east"),
    make_device(3, "gate", category="controller"),
    make_device(4, "east "),
]
LOGS = [
    log(1, "10:00", "10:05", "Temperature", "30"),
    log(1, "10:00", "10:05", "Current", "0.125"),
    log(1, "10:00", "10:05", "Current", "0.125"),
    log(1, "10:00", "13:00", "Current", "9"),
    log(1, "10:30", "10:35", "Temperature", "65535"),
    log(1, "12:00", "12:05", "Current", "9"),
    log(2, "11:00", "11:05", "Current", "9"),
    log(2, "11:30", None, "Current", "9"),
    log(3, "10:00", "10:05", "Current", "9"),
    log(4, "11:00", "11:05", "Current", "0.5"),
    log(9, "10:00", "10:05", "Current", "9"),
]
STORED_AMPS = {
    "2023-12-31 23:00": "0.2",
    "09:59:59": "0.3",
    "11:00": "0.4",
    "12:00": "0.7",
}
ROWS_BEFORE_LOAD = [
    ("east", at(time), Decimal(amps)) for time, amps in STORED_AMPS.items()
]
ROWS_AFTER_LOAD = [
    ("01", at("10:00"), Decimal("0.13")),
    *ROWS_BEFORE_LOAD,
    ("east ", at("11:00"), Decimal("0.5")),
]


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


def read_stored_rows(store) -> list[tuple]:
    return collect_sorted_rows(store.read(), "lamp_name", "event_time", "current_amps")


@pytest.fixture
def inputs(spark):
    return make_df(spark, "log_values", LOGS), make_df(spark, "devices", DEVICES)


@pytest.fixture
def stored(spark):
    return make_df(
        spark,
        "readings",
        [
            make_reading("east", time, current_amps=amps)
            for time, amps in STORED_AMPS.items()
        ],
    )


@pytest.fixture
def parquet_store(spark, stored, tmp_path):
    store = ParquetStore(spark, str(tmp_path / "store"))
    store.create(stored)
    return store


@pytest.fixture
def sql_store(spark, stored):
    store = Workspace(spark).sql_store()
    store.create(stored)
    return store


@pytest.fixture(params=["parquet_store", "sql_store"])
def store(request):
    return request.getfixturevalue(request.param)


def test_load_inserts_only_new_keys_and_is_idempotent(inputs, store, quarantine):
    for _ in range(2):
        assert run_load(*inputs, store, quarantine, BACKFILL) == LoadCounts(
            readings=4, misfits=1
        )
        assert read_stored_rows(store) == ROWS_AFTER_LOAD
    assert collect_sorted_rows(quarantine.read("misfits"), "temperature", "misfit") == [
        (65535, "temperature")
    ]


def test_rebuild_replaces_only_its_inclusive_range(inputs, store, quarantine):
    rebuild_range(*inputs, store, quarantine, TimeRange(at("2023-12-30"), at("10:00")))
    assert read_stored_rows(store) == [ROWS_AFTER_LOAD[0], *ROWS_BEFORE_LOAD[2:]]
    rebuild_range(*inputs, store, quarantine, TimeRange(at("11:00:01"), at("11:59:59")))
    assert read_stored_rows(store) == [ROWS_AFTER_LOAD[0], *ROWS_BEFORE_LOAD[2:]]


def test_load_writes_only_new_rows(inputs, parquet_store, quarantine, tmp_path):
    initial_mtimes = get_data_file_mtimes(tmp_path)
    assert run_load(
        *inputs, parquet_store, quarantine, resolve_load_request(at("2025-01-01"))
    ) == LoadCounts(0, 0)
    assert get_data_file_mtimes(tmp_path) == initial_mtimes

    mtimes_before = get_data_file_mtimes(tmp_path / "store")
    run_load(*inputs, parquet_store, quarantine, BACKFILL)
    mtimes_after = get_data_file_mtimes(tmp_path / "store")
    run_load(*inputs, parquet_store, quarantine, BACKFILL)
    assert get_data_file_mtimes(tmp_path / "store") == mtimes_after
    assert mtimes_before.items() < mtimes_after.items()
    new_files = [
        str(tmp_path / "store" / name) for name in mtimes_after.keys() - mtimes_before
    ]
    assert parquet_store.spark.read.parquet(*new_files).count() == len(
        ROWS_AFTER_LOAD
    ) - len(ROWS_BEFORE_LOAD)


def test_merge_without_range_appends_files_that_can_be_compacted(
    spark, parquet_store, tmp_path
):
    partition_dir = tmp_path / "store" / "event_date=2024-01-01"
    initial_mtimes = get_data_file_mtimes(partition_dir)
    new_df = make_df(
        spark,
        "readings",
        [make_reading("east", "11:00", current_amps=9), make_reading("west", "11:00")],
    )
    for _ in range(2):
        parquet_store.merge(new_df)
    assert initial_mtimes.items() < get_data_file_mtimes(partition_dir).items()
    assert len(get_data_file_mtimes(partition_dir)) == 2

    parquet_store.compact(BACKFILL.span)
    assert len(get_data_file_mtimes(partition_dir)) == 1
    assert read_stored_rows(parquet_store) == [
        *ROWS_BEFORE_LOAD,
        ("west", at("11:00"), None),
    ]


def test_reopened_store_keeps_ingestion_timestamps(
    spark, inputs, stored, quarantine, tmp_path
):
    path = str(tmp_path / "store")
    ParquetStore(spark, path).create(stored, stamped=True)
    run_load(*inputs, ParquetStore(spark, path), quarantine, BACKFILL)
    ParquetStore(spark, path).compact(BACKFILL.span)
    assert collect_sorted_rows(
        ParquetStore(spark, path).read().groupBy("added_at").count()
    ) == [(None, 4), (BACKFILL.as_of, 2)]


def test_jobs_without_as_of_time_write_null_ingestion_timestamps(
    spark, inputs, stored, quarantine, tmp_path
):
    store = ParquetStore(spark, str(tmp_path / "store"))
    store.create(stored, stamped=True)
    rebuild_range(*inputs, store, quarantine, TimeRange(at("10:00"), at("10:00")))
    store.merge(make_df(spark, "readings", [make_reading("west", "11:00")]))
    assert collect_sorted_rows(store.read().groupBy("added_at").count()) == [(None, 6)]


def stop_inside_the_note(folder, name, text, write_text=Folder.write_text):
    write_text(folder, name, text[:-1])
    if text:
        raise SimulatedCrash


def stop_before_moving_in(_publisher, _staged, _subfolder):
    raise SimulatedCrash


def stop_after_moving_in_one(
    publisher, staged, subfolder, move_in=TableCommitter._move_in
):
    move_in(publisher, staged, subfolder)
    raise SimulatedCrash


def stop_before_tidying_up(_folder):
    raise SimulatedCrash


CRASH_POINTS = pytest.mark.parametrize(
    ("owner", "step", "stop", "committed"),
    [
        (Folder, "write_text", stop_inside_the_note, False),
        (TableCommitter, "_move_in", stop_before_moving_in, True),
        (TableCommitter, "_move_in", stop_after_moving_in_one, True),
        (OwnedFolder, "remove", stop_before_tidying_up, True),
    ],
)


@CRASH_POINTS
def test_interrupted_load_is_atomic(
    spark, inputs, parquet_store, quarantine, owner, step, stop, committed
):
    with patch.object(owner, step, stop), pytest.raises(SimulatedCrash):
        run_load(*inputs, parquet_store, quarantine, BACKFILL)
    reopened_store = ParquetStore(spark, parquet_store.path)
    assert read_stored_rows(reopened_store) == (
        ROWS_AFTER_LOAD if committed else ROWS_BEFORE_LOAD
    )
    run_load(*inputs, reopened_store, quarantine, BACKFILL)
    assert (
        collect_sorted_rows(
            spark.read.parquet(parquet_store.path),
            "lamp_name",
            "event_time",
            "current_amps",
        )
        == ROWS_AFTER_LOAD
    )


@CRASH_POINTS
def test_interrupted_replace_range_is_atomic(
    spark, parquet_store, owner, step, stop, committed
):
    new_df = make_df(
        spark,
        "readings",
        [make_reading("new", "2023-12-30"), make_reading("new", "11:00")],
    )
    with patch.object(owner, step, stop), pytest.raises(SimulatedCrash):
        parquet_store.replace_range(new_df, TimeRange(at("2023-12-30"), at("11:00")))
    expected = (
        [
            ROWS_BEFORE_LOAD[-1],
            *collect_sorted_rows(new_df, "lamp_name", "event_time", "current_amps"),
        ]
        if committed
        else ROWS_BEFORE_LOAD
    )
    assert read_stored_rows(ParquetStore(spark, parquet_store.path)) == expected

    ParquetStore(spark, parquet_store.path).merge(
        make_df(spark, "readings", [make_reading("west", "11:00")])
    )
    stored_rows = collect_sorted_rows(
        spark.read.parquet(parquet_store.path),
        "lamp_name",
        "event_time",
        "current_amps",
    )
    assert stored_rows == [*expected, ("west", at("11:00"), None)]


def test_second_concurrent_commit_is_rejected(spark, inputs, parquet_store, quarantine):
    with parquet_store.table.turn():
        run_load(*inputs, ParquetStore(spark, parquet_store.path), quarantine, BACKFILL)
        with pytest.raises(ConcurrentWriteError):
            parquet_store.replace_range(make_df(spark, "readings", []), BACKFILL.span)
    assert read_stored_rows(parquet_store) == ROWS_AFTER_LOAD
    parquet_store.compact(BACKFILL.span)
    assert read_stored_rows(parquet_store) == ROWS_AFTER_LOAD


def test_failed_request_leaves_store_unchanged(
    inputs, parquet_store, quarantine, tmp_path
):
    # Fake service that succeeds for the later day and fails for the earlier one.
    def fake_send(device_ids, metrics, start, end):
        entry = {
            "deviceId": 1,
            "eventTime": str(end),
            "updateTime": str(end),
            "name": "Energy",
            "value": 1,
        }
        return 200 if end.day == 2 else 503, json.dumps([entry])

    initial_mtimes = get_data_file_mtimes(tmp_path)
    load_request = resolve_load_request(
        at("14:00"), "2024/01/01 00:00:00", "2024/01/03 00:00:00"
    )
    with pytest.raises((PySparkException, Py4JJavaError), match="503"):
        fetch_and_load(
            make_remote_transport(fake_send),
            inputs[1],
            parquet_store,
            quarantine,
            load_request,
        )
    assert get_data_file_mtimes(tmp_path) == initial_mtimes


def test_import_keeps_numerically_smallest_duplicate_and_rounds_exactly(
    spark, quarantine, tmp_path
):
    lines = [
        f"Z,01,2024-01-01 10:00:00,,,,,{amps},,,"
        for amps in ("02", "1.00499999999999999999")
    ]
    file = (
        1,
        "",
        "lamps-20240101100000-20240101110000.csv",
        "\n".join([STANDARD_HEADER, *lines]),
    )
    store = ParquetStore(spark, str(tmp_path / "store"))
    import_segments(
        split_body_into_lines(make_df(spark, "segment_files", [file])),
        store,
        quarantine,
    )
    assert collect_sorted_rows(store.read(), "current_amps") == [(Decimal("1.00"),)]


def test_custom_metrics_evolve_schema_across_store_instances(
    spark, inputs, parquet_store, quarantine
):
    extra_logs = [
        log(1, "10:00", "10:01", "LampSwitch", "on"),
        log(2, "11:00", "11:05", "LampSwitch", "off"),
    ]
    logs = make_df(spark, "log_values", LOGS + extra_logs)
    measures = resolve_measures(["Current", "NeverLogged"], texts=["LampSwitch"])
    run_load(
        logs,
        inputs[1],
        ParquetStore(spark, parquet_store.path),
        quarantine,
        BACKFILL,
        measures,
    )
    run_load(logs, inputs[1], parquet_store, quarantine, BACKFILL)
    parquet_store.compact(BACKFILL.span)
    stored_df = ParquetStore(spark, parquet_store.path).read(
        TimeRange(at("10:00"), at("11:00"))
    )
    assert collect_sorted_rows(
        stored_df, "lamp_name", "current_amps", "never_logged", "lamp_switch"
    ) == [
        ("01", None, None, "on"),
        ("east", Decimal("0.4"), None, None),
        ("east ", Decimal("0.5"), None, None),
    ]


@pytest.mark.parametrize(
    "metrics", [[], ["RSSI", "Rssi"], ["EventTime"], ["energy"], ["it's"]]
)
def test_rejects_metrics_without_valid_unique_column_names(metrics):
    with pytest.raises(ValueError):
        resolve_measures(metrics)


@CRASH_POINTS
def test_retry_archives_interrupted_batch_exactly_once(
    spark, tmp_path, owner, step, stop, committed
):
    logs = make_df(
        spark,
        "log_values",
        [
            *LOGS,
            log(1, None, None, "Energy", ""),
            log(1, "2037-01-01", None, "x", None),
        ],
    )
    archive = LogArchive(spark, str(tmp_path))
    archive.land("first", logs)
    with patch.object(owner, step, stop), pytest.raises(SimulatedCrash):
        archive.land("second", logs)
    archive.land("second", logs)
    assert collect_sorted_rows(
        archive.read().drop("event_date")
    ) == collect_sorted_rows(logs.union(logs))
    assert {
        path.split("/")[-2] for path in archive.read(BACKFILL.span).inputFiles()
    } == {"event_date=2024-01-01"}


def test_renames_apply_once_and_unrenamed_rows_win_key_conflicts(
    spark, quarantine, tmp_path
):
    renames = {
        "a": "b",
        "b": "a",
        "c": "fixed",
        "fixed": "fixed",
        "long": "n" * 46,
        "shared": "elsewhere",
    }
    devices = make_df(
        spark,
        "devices",
        [
            *(make_device(*entry) for entry in enumerate(renames)),
            make_device(9, "shared"),
        ],
    )
    listed_devices = [
        {"id": device_id, "geoZoneNamesPath": ZONE, "name": name}
        for device_id, name in enumerate(renames.values())
    ]
    listings = make_df(
        spark, "device_listings", [(1, 1, at("09:00"), json.dumps(listed_devices))]
    )
    store = ParquetStore(spark, str(tmp_path / "store"))
    initial_rows = [
        make_reading("fixed", "2020-01-01"),
        *(make_reading(name, "10:00") for name in renames),
    ]
    store.create(make_df(spark, "readings", initial_rows))
    initial_mtimes = get_data_file_mtimes(tmp_path / "store" / "event_date=2020-01-01")
    for run_id in ("first", "second"):
        follow_renames(store, devices, listings, quarantine, run_id)
        former_names = dict(
            collect_sorted_rows(store.read(), "lamp_name", "former_lamp_name")
        )
        assert former_names == {
            "a": "b",
            "b": "a",
            "fixed": None,
            "long": None,
            "shared": None,
        }
    assert (
        get_data_file_mtimes(tmp_path / "store" / "event_date=2020-01-01")
        == initial_mtimes
    )
    assert collect_sorted_rows(
        quarantine.read("displaced_readings"), "former_lamp_name"
    ) == [("c",)]
    skipped_renames = collect_sorted_rows(
        quarantine.read("unfollowed_lamps", "first"), "lamp_name", "problem"
    )
    assert skipped_renames == [("long", "unstorable"), ("shared", "shared")]


def test_failed_insert_rolls_back_delete(inputs, sql_store, quarantine):
    sql_store._transact(f'ALTER TABLE {sql_store.table} ADD CHECK ("temperature" < 0)')
    with pytest.raises(Py4JJavaError, match="check constraint"):
        run_load(*inputs, sql_store, quarantine, BACKFILL)
    assert read_stored_rows(sql_store) == ROWS_BEFORE_LOAD


def test_task_retries_do_not_duplicate_appended_rows(spark, sql_store):
    original_write, repeats = sql_store._write, [2]

    def duplicate_first_append(df, table, mode):
        for _ in range(repeats.pop() if repeats and mode == "append" else 1):
            original_write(df, table, mode)

    with patch.object(sql_store, "_write", duplicate_first_append):
        sql_store.append(make_df(spark, "readings", [make_reading("west", "10:00")]))
    assert read_stored_rows(sql_store) == [
        *ROWS_BEFORE_LOAD,
        ("west", at("10:00"), None),
    ]


def test_sql_read_splits_large_day_into_partitions(spark):
    times = [
        at("00:00") + timedelta(seconds=second)
        for second in [*range(0, 86_400, 400), 28_799, 86_399]
    ]
    store = Workspace(spark).sql_store()
    store.create(
        make_df(spark, "readings", [make_reading("01", str(time)) for time in times])
    )
    partitioned_df = store.read(rows_per_query=100)
    assert collect_sorted_rows(partitioned_df, "event_time") == [
        (time,) for time in sorted(times)
    ]
    assert collect_sorted_rows(
        partitioned_df.groupBy(F.spark_partition_id()).count(), "count"
    ) == [(72,), (73,), (73,)]


def test_refresh_averages_handles_changed_and_emptied_hours(
    spark, inputs, parquet_store, quarantine, tmp_path
):
    table = get_averages_table(spark, str(tmp_path / "averages"))
    table.create(compute_hourly_zone_averages(parquet_store.read()))
    time_range = TimeRange(at("2023-12-31 22:30"), at("10:15"))
    rebuild_range(*inputs, parquet_store, quarantine, time_range)
    refresh_averages(table, parquet_store, time_range)
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        compute_hourly_zone_averages(parquet_store.read())
    )
