"""End-to-end CLI tests, from the initial load of an empty store through export."""

import json
import re
import shlex
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from duskline.cli import main
from duskline.queries.catalog import all_queries
from duskline.queries.workspace import Workspace
from duskline.schemas import STANDARD_HEADER
from duskline.stores.extracts import read_export
from duskline.stores.parquet import ParquetStore
from tests.awkward_tables import write_tables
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

LOGS = [
    log(1, "10:00", "10:05", "Energy", "1"),
    log(1, "2023-06-01", "2023-06-01", "Energy", "2"),
]


def fake_log_service():
    """Return a fake log service that reports one entry per device at the start of the requested range."""

    def send(device_ids, metrics, start_time, end_time):
        entry = {
            "eventTime": str(start_time),
            "updateTime": str(end_time),
            "name": metrics[0],
            "value": 1,
        }
        return 200, json.dumps(
            [{"deviceId": device_id, **entry} for device_id in device_ids]
        )

    return send


def fake_listing_service():
    """Return a fake service that lists one streetlight per zone, using the zone id as its id and name."""
    return lambda zone_id: (
        200,
        f'[{{"id":{zone_id},"geoZoneNamesPath":"Z","categoryStrId":"streetlight","name":"{zone_id}"}}]',
    )


def made_up_profiles():
    return [(1, '[{"key":"geoZoneRootId","value":"20"}]'), (2, "[]")]


SERVICE = fake_log_service()
LISTINGS = fake_listing_service()


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``@`` to a temporary directory containing the input tables."""
    write_tables(
        tmp_path,
        {
            "log_values": LOGS,
            "devices": [make_device(1, "01")],
            "zones": [(10,), (20, 10), (30, 20)],
        },
    )
    return lambda command: main(
        [arg.replace("@", str(tmp_path)) for arg in shlex.split(command)]
    )


def test_scheduled_load_backfill_and_export(spark, run, tmp_path):
    run(
        "load --data @ --store @/store --quarantine @/bad --as-of '2024/01/01 11:30:00' --averages @/hours"
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/hours"), "hour_start", "mean_energy"
    ) == [(at("10:00"), 1)]
    run("load --data @ --store @/store --quarantine @/bad --to '2024/01/01 00:00:00'")
    run("export --store @/store --output @/export")
    assert collect_sorted_rows(
        read_export(spark, f"{tmp_path}/export"), "row_no", "energy"
    ) == [(1, 2), (2, 1)]


def test_fetch_requests_lookback_window_from_configured_sender(spark, run, tmp_path):
    args = "--data @ --store @/store --quarantine @/bad --as-of '2024/01/03 00:30:00' --look-back 48"
    run(f"fetch --sender {__name__}:SERVICE --connections 2 {args}")
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/store"), "event_time"
    ) == [(at("00:00"),), (at("23:59:59"),)]


def test_fetch_discovers_unregistered_lamps(spark, run, tmp_path):
    service_args = f"--sender {__name__}:SERVICE --profiles {__name__}:made_up_profiles --lister {__name__}:LISTINGS"
    run(
        f"fetch {service_args} --data @ --store @/store --quarantine @/bad --as-of '2024/01/03 00:30:00' --metric RSSI"
    )
    assert collect_sorted_rows(
        ParquetStore(spark, f"{tmp_path}/store").read(), "lamp_name", "rssi"
    ) == [("20", 1), ("30", 1)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/bad/accounts_without_root"), "account_id"
    ) == [(2,)]


def test_load_reads_landed_archive(spark, run, tmp_path):
    make_df(spark, "devices", [make_device(1, "01")]).write.parquet(
        f"{tmp_path}/lake/devices.parquet"
    )
    for _ in range(2):
        run("land-log --rows @/log_values.parquet --delivery monday --data @/lake")
    run(
        "load --data @/lake --store @/store --quarantine @/bad --as-of '2024/01/01 11:30:00'"
    )
    assert (
        spark.read.parquet(
            f"{tmp_path}/lake/log_values.parquet/event_date=2023-06-01"
        ).count()
        == 1
    )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/store"), "energy") == [
        (1,)
    ]


def test_reports_accept_period_and_bounds(spark, run, tmp_path):
    measurements = {"10:00": (0.5, 40), "11:00": (0.6, 55), "12:00": (0.95, 90)}
    readings = [
        make_reading("01", time, power_factor=factor, metered_power=watts)
        for time, (factor, watts) in measurements.items()
    ]
    ParquetStore(spark, f"{tmp_path}/lake/readings.parquet").create(
        make_df(spark, "readings", readings)
    )
    store_args = "--store @/lake/readings.parquet"
    bounds_args = "--within power_factor 0.5 0.6"
    run(
        f"workbook {store_args} --output @/workbook --period '2024/01/01 11:00:00' '' {bounds_args}"
    )
    assert spark.read.parquet(f"{tmp_path}/workbook/all_averages").count() == 2 * 8
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/workbook/power_by_lamp"), "mean"
    ) == [(47.5,)]

    run(
        f"query zone_overview --data @/lake --period '' '' {bounds_args} --save @/dashboard"
    )
    power_df = spark.read.parquet(f"{tmp_path}/dashboard").filter(
        "item IN ('mean', 'metered_power')"
    )
    assert collect_sorted_rows(power_df, "amount") == [(40,), (47.5,), (55,), (90,)]

    run(
        f"compare {store_args} --earlier '' '2024/01/01 10:00:00' --later '2024/01/01 11:00:00' '' {bounds_args} --save @/drift"
    )
    assert (
        dict(
            collect_sorted_rows(
                spark.read.parquet(f"{tmp_path}/drift"), "measure", "mean_change"
            )
        )["metered_power"]
        == 15
    )


@pytest.mark.parametrize(
    "options",
    [
        "--within power_factor 1 0",
        "--within power_factor low 1",
        "--within energy 0 1",
        "--period '2024/01/02 00:00:00' '2024/01/01 00:00:00'",
    ],
)
def test_rejects_invalid_periods_and_bounds(run, options):
    with pytest.raises(SystemExit, match="2"):
        run(f"workbook --store @/store --output @/workbook {options}")


def test_rebuild_dry_run_reports_change_counts_without_writing(
    spark, run, tmp_path, capsys
):
    readings = [
        make_reading("01", "10:00", energy=9),
        make_reading("gone", "10:00"),
        make_reading("also gone", "10:00"),
    ]
    ParquetStore(spark, f"{tmp_path}/store").create(
        make_df(spark, "readings", readings)
    )
    mtimes_before = get_data_file_mtimes(tmp_path)
    args = "--store @/store --from '2023/01/01 00:00:00' --to '2024/01/01 10:00:00'"
    run(f"rebuild --data @ --quarantine @/bad {args} --dry-run")
    reported_counts = dict(re.findall(r"(\w+)\| *(\d+)", capsys.readouterr().out))
    assert reported_counts == {"added": "1", "changed": "1", "removed": "2"}
    assert get_data_file_mtimes(tmp_path) == mtimes_before

    run(f"rebuild --data @ --quarantine @/bad {args}")
    run(f"compact-store {args}")
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/store"), "lamp_name", "energy"
    ) == [("01", 1), ("01", 2)]


def test_imports_csv_store(spark, run, tmp_path):
    run("load-csv --data @ --output @/segments --as-of '2024/01/01 11:30:00'")
    run("import-segments --files @/segments --store @/store --quarantine @/bad")
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/store"), "event_time", "energy"
    ) == [(at("10:00"), 1)]


def test_supports_existing_file_table_and_column_names(spark, run, tmp_path):
    (tmp_path / "old").mkdir()
    for prefix in ("city", "lamps"):
        segment_path = tmp_path / "old" / f"{prefix}-20240101090000-20240101100000.csv"
        segment_path.write_text(
            f"{STANDARD_HEADER}\nZ,{prefix},2024-01-01 09:00:00,,,,7,,,,\nZ,made up and cut off"
        )
    url = Workspace(spark).sql_store().url
    store_args = f"--store '{url}' --table history --header-names"
    run(f"create-store --data @ {store_args}")
    run(f"import-segments --files @/old --prefix city {store_args} --quarantine @/bad")
    run(f"load --data @ {store_args} --quarantine @/bad --as-of '2024/01/01 11:30:00'")
    history_df = spark.read.jdbc(url, "history")
    assert history_df.columns == STANDARD_HEADER.split(",")
    assert collect_sorted_rows(history_df, "name", "Energy") == [("01", 1), ("city", 7)]
    quarantined_rows = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/bad/bad_lines"), "file_name", "problem"
    )
    assert quarantined_rows == [
        ("city-20240101090000-20240101100000.csv", "wrong_cell_count")
    ]


def test_stream_stops_after_processing_available_input(spark, run, tmp_path):
    (tmp_path / "inbox").mkdir()
    pq.write_table(
        make_arrow_table("log_values", LOGS), tmp_path / "inbox" / "first.parquet"
    )
    run(
        "stream-ingest --inbox @/inbox --data @ --output @/store --quarantine @/bad --checkpoint @/checkpoint"
    )
    assert spark.read.parquet(f"{tmp_path}/store").count() == 2


def test_snapshot_of_missing_store_fails_without_writing(run, tmp_path):
    with pytest.raises(FileNotFoundError):
        run("snapshot --store @/mistyped --output @/snapshot")
    assert not (tmp_path / "snapshot").exists()


def test_saves_query_result(spark, run, tmp_path):
    run("query build_readings --data @ --save @/result")
    assert spark.read.parquet(f"{tmp_path}/result").count() == 2


def test_dashboard_filters_by_zone(spark, run, tmp_path):
    readings = [make_reading("01", "2015-12-01", zone_path=zone) for zone in "ABC"]
    ParquetStore(spark, f"{tmp_path}/lake/readings.parquet").create(
        make_df(spark, "readings", readings)
    )
    run("query zone_overview --data @/lake --zone A --zone C --save @/result")
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/result").groupBy("zone_path").count()
    ) == [("A", 8), ("C", 8)]
    with pytest.raises(SystemExit, match="2"):
        run("query yearly_totals --data @/lake --zone A")


@pytest.mark.parametrize(
    "command",
    [
        "load --from yesterday",
        "load --from '2024/01/02 00:00:00' --to '2024/01/01 00:00:00'",
        "rebuild --from '2024/01/01 00:00:00'",
    ],
)
def test_rejects_invalid_dates_before_writing(run, tmp_path, command):
    with pytest.raises(SystemExit, match="2"):
        run(f"{command} --data @ --store @/store --quarantine @/bad")
    assert not (tmp_path / "store").exists()


def test_every_query_is_listed_with_description(capsys):
    main(["list"])
    listed_queries = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert listed_queries.keys() == all_queries().keys()
    assert "None" not in listed_queries.values()


def test_query_docs_match_docstrings():
    markdown = (Path(__file__).parent.parent / "docs" / "queries.md").read_text()
    documented_queries = dict(
        re.findall(r"^\| `(\w+)` \| (.*?) \|", markdown, re.MULTILINE)
    )
    assert documented_queries == {
        name: query.__doc__ for name, query in all_queries().items()
    }
