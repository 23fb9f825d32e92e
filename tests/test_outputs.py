"""The files that jobs leave: CSV segments, extracts, account tables and the workbook."""

import csv
from decimal import Decimal
from itertools import product
from pathlib import Path
from unittest.mock import patch

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from duskline.operators.filters import MeasureRange
from duskline.plans import accounts, sheets, workbook
from duskline.plans.csv_stores import compact_segments, load_in_place, run_csv_load
from duskline.queries.workspace import SCHEDULED_LOAD
from duskline.ranges import TimeRange, resolve_load_request
from duskline.schemas import READING_KEY, STANDARD_HEADER
from duskline.sources.csv_files import split_body_into_lines, read_folder_lines
from duskline.sources.tables import read_table, read_tables
from duskline.stores import extracts
from duskline.stores.segments import SegmentStore, read_daily_stores
from tests.comparing import assert_same_table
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


def read_csv_records(folder: Path) -> list[list[str]]:
    """The records of a folder's standard files in name order, as Python's own CSV reader sees them."""
    records = []
    for path in sorted(folder.glob("part-*")):
        with path.open(encoding="utf-8", newline="") as file:
            assert file.readline() == STANDARD_HEADER + "\n"
            records += csv.reader(file)
    return records


def test_a_scheduled_csv_load_overwrites_its_hours_and_leaves_others(spark, tmp_path):
    devices = make_df(spark, "devices", [make_device(1, ' 01, "a" ')])
    store = SegmentStore(spark, str(tmp_path))
    first = [
        log(1, "10:59:59", "11:05", "Energy", "1.25"),
        log(1, "11:00", "11:05", "Energy", "2"),
    ]
    run_csv_load(
        make_df(spark, "log_values", first),
        devices,
        store,
        resolve_load_request(at("12:34")),
    )
    ten, eleven = (
        tmp_path / f"segment=lamps-20240101{hour}0000-20240101{hour + 1}0000.csv"
        for hour in (10, 11)
    )
    untouched = get_data_file_mtimes(ten)

    second = [
        log(1, "11:00", "11:01", "Energy", "0"),
        log(1, "11:30", "11:35", "Energy", "3"),
    ]
    run_csv_load(
        make_df(spark, "log_values", second),
        devices,
        store,
        resolve_load_request(at("2024-01-02 11:10")),
    )
    assert get_data_file_mtimes(ten) == untouched
    assert [record[1:7] for record in read_csv_records(eleven)] == [
        [' 01, "a" ', "2024-01-01 11:00:00", "2024-01-01 11:05:00", "", "", "2.0"],
        [' 01, "a" ', "2024-01-01 11:30:00", "2024-01-01 11:35:00", "", "", "3.0"],
    ]


def test_a_plain_segment_in_the_stores_own_folder_wins_and_is_superseded(
    spark, tmp_path
):
    plain = tmp_path / "city-east-20240101100000-20240101110000.csv"
    plain.write_text(f"{STANDARD_HEADER}\n{ZONE},01,2024-01-01 10:00:00,,,,7,,,,\n")
    logs = make_df(
        spark,
        "log_values",
        [log(1, time, "11:05", "Energy", "1") for time in ("10:00", "10:30")],
    )
    store = SegmentStore(spark, str(tmp_path), prefix="city-east")
    for _ in range(2):
        run_csv_load(
            logs,
            make_df(spark, "devices", [make_device(1, "01")]),
            store,
            resolve_load_request(at("12:34")),
        )
        assert collect_sorted_rows(store.read(), "segment", "energy") == [
            (plain.name, 1),
            (plain.name, 7),
        ]


def test_directories_are_updated_in_place_with_their_own_lamps_only(spark, tmp_path):
    ten, eleven = (
        f"lamps-20240101{hour}0000-20240101{hour + 1}0000.csv" for hour in (10, 11)
    )
    texts = {
        f"a b/{ten}": f"{STANDARD_HEADER}\n{ZONE},01,2024-01-01 10:30:00,,,,7,,,,\n",
        "a b/notes.txt": "to be kept",
        f"silent/{ten}": f"{STANDARD_HEADER}\r\n{ZONE},03,2024-01-01 11:00:00,,,,7,,,,\r\n",
    }
    for name, text in texts.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(text.encode())
    logs = [
        log(lamp, time, "11:05", "Energy", "1")
        for lamp in (1, 2)
        for time in ("10:00", "10:30", "11:00")
    ]
    inputs = make_df(spark, "log_values", logs), make_df(
        spark, "devices", [make_device(1, "01"), make_device(2, "02")]
    )

    new = f"{STANDARD_HEADER}\n{ZONE},01,2024-01-01 {{}}:00:00,2024-01-01 11:05:00,,,1.0,,,,\n"
    texts[f"a b/{ten}"] = f"{new.format(10)}{ZONE},01,2024-01-01 10:30:00,,,,7.0,,,,\n"
    texts[f"a b/{eleven}"] = new.format(11)
    for _ in range(2):
        load_in_place(*inputs, str(tmp_path), resolve_load_request(at("12:34")).span)
        assert {
            str(path.relative_to(tmp_path)): path.read_bytes().decode()
            for path in tmp_path.glob("*/*")
        } == texts


def test_a_backfill_segment_is_sorted_across_its_files(
    spread_out, sample_dir, tmp_path
):
    call = resolve_load_request(
        at("12:00"), "2016/01/01 00:00:00", "2016/01/20 00:00:00"
    )
    logs, devices = read_tables(spread_out, sample_dir, "log_values", "devices")
    built = run_csv_load(logs, devices, SegmentStore(spread_out, str(tmp_path)), call)
    segment = tmp_path / "segment=lamps-20160101000000-20160120000000.csv"
    keys = [record[:3] for record in read_csv_records(segment)]
    assert len(get_data_file_mtimes(segment)) > 1
    assert len(keys) == built
    assert keys == sorted(keys)


def test_compacted_segments_are_sorted_and_compact_to_themselves(
    spark, sample_dir, tmp_path
):
    once = str(tmp_path / "once")
    twice = str(tmp_path / "twice")
    odd_folders = F.expr(
        "element_at(array('', '01', 'a/b=c é%+'), int(pmod(file_id, 3)) + 1)"
    )
    compact_segments(
        split_body_into_lines(
            read_table(spark, sample_dir, "segment_files").withColumn(
                "folder", odd_folders
            )
        ),
        once,
    )
    segments = list(Path(once).glob("folder=*/segment=*"))
    assert segments
    for segment in segments:
        keys = [record[:3] for record in read_csv_records(segment)]
        assert keys == sorted(keys)
    compact_segments(read_folder_lines(spark, once), twice)
    assert collect_sorted_rows(read_daily_stores(spark, once)) == collect_sorted_rows(
        read_daily_stores(spark, twice)
    )


def test_small_daily_segments_share_tasks_without_changing_the_callers_session(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    session.conf.set("spark.sql.files.maxPartitionBytes", "2m")
    settings = session.conf.getAll
    name = "lamps-20240101100000-20240101110000.csv"
    body = f"{STANDARD_HEADER}\n{ZONE},01,{at('10:00')},,,,7,,,,\n"
    files = make_df(
        session,
        "segment_files",
        [(number, f"store {number}", name, body) for number in range(40)],
    )
    compact_segments(split_body_into_lines(files), str(tmp_path / "daily"))

    rows = read_daily_stores(session, str(tmp_path / "daily"))
    assert len(rows.inputFiles()) == 40
    assert rows.select(F.spark_partition_id()).distinct().count() == 3
    assert session.conf.getAll == settings
    rows.createTempView("daily")
    assert session.table("daily").count() == 40


def test_compaction_takes_repeated_odd_and_empty_files(spark, tmp_path):
    # Made-up files: one listed twice, one without a folder, one cut off, and some without a name or lines.
    name = "lamps-20240101100000-20240101110000.csv"
    body = f"{STANDARD_HEADER}\n{ZONE},01,{at('10:00')},,,,7,,,,\n"
    filled = [(1, "007", name, body), (1, "007", name, body), (2, None, name, body)]
    useless = [
        (3, "a", name, body[:-9]),
        (4, "a", None, body),
        (5, "a", name, None),
        (6, "a", name, ""),
    ]

    def compacted(files: list[tuple], place: str) -> list[tuple]:
        compact_segments(
            split_body_into_lines(make_df(spark, "segment_files", files)),
            str(tmp_path / place),
        )
        return collect_sorted_rows(read_daily_stores(spark, str(tmp_path / place)))

    row = (
        "lamps-20240101000000-20240102000000.csv",
        ZONE,
        "01",
        at("10:00"),
        *[None] * 3,
        7,
        *[None] * 4,
    )
    assert compacted(filled + useless, "some") == [("", *row), ("007", *row)]
    assert compacted(useless, "none") == []


def test_an_export_replaces_the_last_and_is_sorted_across_its_files(
    spread_out, sample_dir, tmp_path
):
    readings = read_table(spread_out, sample_dir, "readings")
    extracts.export_sorted(
        make_df(spread_out, "readings", [make_reading("older", "10:00")]), str(tmp_path)
    )
    extracts.export_sorted(readings, str(tmp_path))
    keys = [tuple(record[:3]) for record in read_csv_records(tmp_path)]
    assert len(get_data_file_mtimes(tmp_path)) > 1
    assert keys == collect_sorted_rows(
        readings.selectExpr("zone_path", "lamp_name", "string(event_time)")
    )
    numbered = extracts.read_export(spread_out, str(tmp_path))
    assert collect_sorted_rows(
        numbered.selectExpr("row_no", "zone_path", "lamp_name", "string(event_time)")
    ) == [(number, *key) for number, key in enumerate(keys, start=1)]


def test_odd_names_are_read_back_unchanged_wherever_the_read_buffer_ends(
    spark, tmp_path
):
    # Made-up names, full of the characters that matter to a CSV parser.
    names = ["".join(letters) for letters in product('a", \\é\r', repeat=5)]
    readings = make_df(
        spark,
        "readings",
        [make_reading(name * 4, "10:00", zone_path=name * 9) for name in names],
    )
    extracts.export_sorted(readings, str(tmp_path))
    assert collect_sorted_rows(
        extracts.read_export(spark, str(tmp_path)), *READING_KEY
    ) == collect_sorted_rows(readings, *READING_KEY)


@pytest.mark.parametrize(
    "line",
    ["Z,01,2024-01-01 10:00:00,,hot,,,,,,", "Z,01,soon,,,,,,,,", "Z,01,2024-01-01"],
)
def test_a_damaged_export_fails_the_read(spark, tmp_path, line):
    # The damage is made up for the test.
    (tmp_path / "part-00000.csv").write_text(f"{STANDARD_HEADER}\n{line}\n")
    with pytest.raises((PySparkException, Py4JJavaError), match="Damaged|Malformed"):
        extracts.read_export(spark, str(tmp_path))


@pytest.mark.parametrize("write", [extracts.write_snapshot, extracts.export_sorted])
def test_a_folder_with_other_files_is_not_replaced(spark, tmp_path, write):
    (tmp_path / "thesis.txt").write_text("the only copy")
    with pytest.raises(FileExistsError, match="thesis.txt"):
        write(make_df(spark, "readings", [make_reading("01", "10:00")]), str(tmp_path))
    assert (tmp_path / "thesis.txt").exists()


def test_an_account_can_be_read_alone_also_after_a_rerun(
    spark, sample_dir, quarantine, tmp_path
):
    inputs = read_tables(
        spark, sample_dir, "profiles", "zones", "devices", "log_values"
    )
    path = str(tmp_path / "out")
    runs = []
    for _ in range(2):
        accounts.load_accounts(*inputs, path, quarantine, SCHEDULED_LOAD.span)
        runs.append(collect_sorted_rows(accounts.read_account_readings(spark, path)))
    account = runs[0][0][0]
    assert runs[0] == runs[1]
    alone = accounts.read_account_readings(spark, path, account)
    assert collect_sorted_rows(alone) == [row for row in runs[0] if row[0] == account]
    without_root = accounts.resolve_root_zones(*inputs[:2]).filter("outcome != 'ok'")
    assert collect_sorted_rows(
        quarantine.read("accounts_without_root").drop("run")
    ) == collect_sorted_rows(without_root)


def test_a_refresh_writes_each_sheet_for_the_chosen_zones(spark, sample_dir, tmp_path):
    readings = read_table(spark, sample_dir, "readings")
    zones = ["Fleet/Northwest"]
    readings.write.parquet(str(tmp_path / "all_averages"))
    counts = dict(
        collect_sorted_rows(workbook.refresh_workbook(readings, str(tmp_path), zones))
    )
    for sheet in workbook.SHEETS:
        table = spark.read.parquet(str(tmp_path / sheet.__name__)).toArrow()
        assert_same_table(sheet(readings, zones), table)
        assert table["zone_path"].unique().to_pylist() == zones
        assert counts[sheet.__name__] == table.num_rows


def test_a_refresh_takes_other_filters_and_ranks_the_lit_lamps_once(spark, tmp_path):
    times = {"10:00": 0.5, "10:20": 5, "10:40": 6}
    rows = [
        make_reading("01", time, current_amps=amps, temperature=30)
        for time, amps in times.items()
    ]
    large = MeasureRange("current_amps", Decimal(3), Decimal(9))
    filters = sheets.Filters(TimeRange(at("10:00"), at("10:20"))).within(large)
    with patch.object(sheets, "voltage_ranks", wraps=sheets.voltage_ranks) as ranking:
        workbook.refresh_workbook(
            make_df(spark, "readings", rows), str(tmp_path), filters=filters
        )
    assert ranking.call_count == 1
    overview = dict(
        collect_sorted_rows(
            spark.read.parquet(str(tmp_path / "all_averages")), "measure", "amount"
        )
    )
    assert (overview["record_count"], overview["current_amps"]) == (2, 2.75)
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "temp_vs_current")), "current_amps"
    ) == [(5,), (6,)]


@pytest.mark.parametrize("period", [TimeRange(at("10:10"), at("11:10")), None])
def test_a_refresh_keeps_odd_rows_and_the_hours_that_its_period_cuts(
    spark, tmp_path, period
):
    volts = {"10:00": 220, "10:10": 230, "11:10": 240, "11:10:00.5": 250}
    rows = [
        make_reading("01", time, main_voltage=value, power_factor=0.9, energy=1)
        for time, value in volts.items()
    ]
    odd = [
        rows[0],
        make_reading("", "10:30"),
        *({**rows[1], name: None} for name in READING_KEY),
    ]
    readings = make_df(spark, "readings", rows + odd)
    workbook.refresh_workbook(readings, str(tmp_path), filters=sheets.Filters(period))

    def written(sheet) -> list[tuple]:
        return collect_sorted_rows(spark.read.parquet(str(tmp_path / sheet.__name__)))

    assert (ZONE, "01", at("11:00"), 245) in written(sheets.voltage_by_lamp_over_time)
    assert written(sheets.all_averages) == collect_sorted_rows(
        sheets.all_averages(readings, period=period)
    )
    for sheet in (
        sheets.voltage_by_lamp_over_time,
        sheets.voltage_by_lamp_by_hour,
        sheets.temperature_by_hour_of_day,
    ):
        assert written(sheet) == collect_sorted_rows(sheet(readings))
