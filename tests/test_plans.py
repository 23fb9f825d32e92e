"""Tests for the physical plan properties that determine whether a job scales."""

from unittest.mock import Mock, patch

import pytest

from duskline.operators.ordering import rank_by_mean
from duskline.operators.readings import build_readings
from duskline.plans import workbook
from duskline.plans.accounts import build_root_zone_readings
from duskline.plans.loads import load_replies, run_load
from duskline.plans.renames import detect_lamp_moves
from duskline.plans.sheets import Filters, voltage_by_lamp
from duskline.queries import alarms, audits, history, loads, requests, sheets, sources
from duskline.queries.workspace import SCHEDULED_LOAD, Workspace
from duskline.scratch import materialize, materialized, get_checkpoint_root
from duskline.sources.log_service import fetch_log_values, make_remote_transport
from duskline.sources.tables import read_table, read_tables
from duskline.stores.csv_format import sort_readings
from duskline.stores.parquet import ParquetStore
from duskline.streaming.ingest import stream_hourly_segments
from tests.rows import make_device, make_df, log, make_reading, collect_sorted_rows


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def verbose(spark):
    """Return a session with untruncated plan output and automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def test_build_readings_pushes_down_filters_and_prunes_columns(verbose, sample_dir):
    plan = get_executed_plan(loads.build_readings(verbose, sample_dir))
    assert "In(metric" in plan
    assert "EqualTo(category,streetlight)" in plan
    assert "status" not in plan


def test_sheet_scans_only_required_zones_and_columns(verbose, sample_dir):
    plan = get_executed_plan(
        sheets.driver_temp_by_lamp(verbose, sample_dir, ["A", "B"])
    )
    assert "In(zone_path, [A,B])" in plan
    assert "GreaterThanOrEqual(temperature,19.6)" in plan
    assert (
        "ReadSchema: struct<zone_path:string,lamp_name:string,temperature:decimal(4,1)>"
        in plan
    )


def test_refresh_builds_over_time_sheets_without_extra_shuffle(verbose, sample_dir):
    builders = workbook._mean_sheets(
        read_table(verbose, sample_dir, "readings"), Filters(), materialize
    )
    over_time_dfs = [
        build()
        for sheet, build in builders.items()
        if sheet.__name__.endswith("_over_time")
    ]
    assert len(over_time_dfs) == 5
    for df in over_time_dfs:
        assert "Exchange" not in get_executed_plan(df)


def test_ranking_does_not_recompute_box_plots(spark):
    voltages = [
        ("01", 240),
        ("01", 240),
        ("01", 210),
        ("02", 229),
        ("03", None),
        (None, 235),
    ]
    rows = [
        make_reading(name, "10:00", main_voltage=value, power_factor=0.9)
        for name, value in voltages
    ]
    with patch("duskline.plans.sheets.rank_by_mean", wraps=rank_by_mean) as mock_rank:
        box_plots_df = voltage_by_lamp(make_df(spark, "readings", rows))
    assert collect_sorted_rows(box_plots_df, "lamp_rank", "lamp_name") == [
        (1, "03"),
        (2, "02"),
        (3, "01"),
        (4, None),
    ]
    assert "Exchange" not in get_executed_plan(mock_rank.call_args.args[0])


@pytest.mark.parametrize(
    "query",
    [
        loads.zone_averages_from_logs,
        audits.store_reconciliation,
        audits.lamp_name_collisions,
        alarms.alarm_episodes,
        alarms.alarm_conditions,
        history.filled_readings,
        history.daily_energy_and_hours,
        requests.account_load_coverage,
        requests.refetch_plan,
        sources.union_csv_by_header,
    ],
)
def test_plan_has_no_broadcast_cross_join_single_partition_or_python_udf(
    verbose, sample_dir, query
):
    plan = get_executed_plan(query(verbose, sample_dir))
    for operator in ("Broadcast", "Cartesian", "SinglePartition", "Python", "Arrow"):
        assert operator not in plan


@pytest.mark.parametrize(
    ("query", "parser"),
    [
        (sources.read_log_values, "from_json("),
        (sources.read_devices, "from_json("),
        (sources.read_segments, "split(body"),
    ],
)
def test_text_is_parsed_once(verbose, sample_dir, query, parser):
    assert get_executed_plan(query(verbose, sample_dir)).count(parser) == 1


def test_rows_exploded_from_responses_are_never_broadcast(spark, quarantine):
    # These synthetic responses are tiny, and Spark estimates the rows exploded from them to be even smaller.
    listings_df = make_df(
        spark, "device_listings", [{"listing_id": 1, "body": '[{"id":1}]'}]
    )
    responses_df = make_df(
        spark,
        "log_responses",
        [{"response_id": 1, "http_status": 200, "body": '[{"deviceId":1}]'}],
    )
    devices_df = make_df(spark, "devices", [make_device(1, "01")])

    with patch(
        "duskline.plans.loads.merge_into", lambda store, readings_df, *_: readings_df
    ):
        loaded_df = load_replies(listings_df, responses_df, Mock(), quarantine)
    with patch("duskline.streaming.ingest.materialized") as mock_materialized:
        single_batch_run = Mock(for_each_batch=lambda df, handler: handler(df, 0))
        stream_hourly_segments(
            responses_df, devices_df, Mock(prefix="lamps"), quarantine, single_batch_run
        )
    fetched_df = fetch_log_values(
        devices_df, SCHEDULED_LOAD.span, make_remote_transport(lambda *_: (200, "[]"))
    )

    for joined_df in (
        loaded_df,
        *mock_materialized.call_args.args,
        build_readings(fetched_df, devices_df),
        detect_lamp_moves(devices_df, listings_df),
    ):
        assert "SortMergeJoin [device_id" in get_executed_plan(joined_df)
        assert "Broadcast" not in get_executed_plan(joined_df)


def test_log_is_aggregated_before_root_zone_fan_out(verbose, sample_dir):
    zone_closure_df = make_df(
        verbose, "root_zone_id bigint, zone_id bigint", [(1, 1), (1, 2), (2, 2)]
    )
    plan = get_executed_plan(
        build_root_zone_readings(
            *read_tables(verbose, sample_dir, "log_values", "devices"), zone_closure_df
        )
    )
    above_join, below_join = plan.split("Join [zone_id")
    assert "metric" not in above_join
    assert below_join.index("Aggregate") < below_join.index("Join [device_id")


@pytest.mark.parametrize(
    "setting", ["shuffle.partitions", "adaptive.coalescePartitions.initialPartitionNum"]
)
def test_sort_caps_partition_count_to_fit_file_name_digits(spark, sample_dir, setting):
    session = spark.newSession()
    session.conf.set(f"spark.sql.{setting}", "400000")
    plan = get_executed_plan(sort_readings(read_table(session, sample_dir, "readings")))
    assert ", 100000)" in plan
    assert ", 400000)" not in plan


def test_store_range_read_prunes_date_partitions(spark, sample_dir):
    store = Workspace(spark).parquet_store(read_table(spark, sample_dir, "readings"))
    partitions = {
        path.split("/")[-2] for path in store.read(SCHEDULED_LOAD.span).inputFiles()
    }
    assert partitions == {"event_date=2016-01-14", "event_date=2016-01-15"}


def test_load_prunes_log_date_partitions(spark, quarantine, tmp_path):
    rows = [
        log(1, "2016-01-15 10:00", "2016-01-15 10:05", "Energy", "1"),
        log(1, "10:00", "10:05", "Energy", "2"),
    ]
    dated_df = make_df(spark, "log_values", rows).selectExpr(
        "*", "date(event_time) AS event_date"
    )
    dated_df.write.partitionBy("event_date").parquet(
        str(tmp_path / "log_values.parquet")
    )
    # Add a corrupt file that would fail any job that read it.
    (
        tmp_path
        / "log_values.parquet"
        / "event_date=2024-01-01"
        / "part-damaged.parquet"
    ).write_text("not Parquet")

    logs_df = read_table(spark, str(tmp_path), "log_values")
    store = ParquetStore(spark, str(tmp_path / "store"))
    run_load(
        logs_df,
        make_df(spark, "devices", [make_device(1, "01")]),
        store,
        quarantine,
        SCHEDULED_LOAD,
    )
    assert collect_sorted_rows(store.read(), "energy") == [(1,)]


def test_intermediate_tables_are_materialized_in_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    with materialized(session.range(3)) as df:
        assert all(str(tmp_path) in path for path in df.inputFiles())
    assert not list(tmp_path.iterdir())


def test_cluster_requires_checkpoint_dir():
    cluster_session = Mock()
    cluster_session.sparkContext.master = "yarn"
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(cluster_session)
