"""Tests that compare operators with hand-calculated or brute-force results."""

from collections import Counter
from datetime import timedelta
from decimal import Decimal
from itertools import accumulate, groupby
from random import Random
from statistics import median

import pytest
from pyspark.sql import functions as F

from duskline.operators.boxes import (
    BOX_COLUMNS,
    box_points,
    box_summary,
    remove_outliers_iteratively,
)
from duskline.operators.filters import filter_zone_subtree, filter_zones
from duskline.operators.hierarchy import descendants
from duskline.operators.joins import fan_out, join_lookup
from duskline.operators.medians import exact_median
from duskline.operators.ordering import add_row_numbers, rank_by_mean
from duskline.operators.readings import build_readings, dedup_readings, merge_readings
from duskline.operators.slices import explode_day_slices
from duskline.operators.storage_types import cast_storage_types, split_valid_invalid
from duskline.operators.timelines import (
    forward_fill,
    find_flagged_runs,
    compute_running_totals,
)
from duskline.operators.trends import (
    fit_lines,
    compute_linear_trend,
    add_confidence_band,
)
from duskline.schemas import MEASURE_COLUMNS, WORKING_READINGS_SCHEMA
from duskline.scratch import materialize
from tests.rows import at, make_device, make_df, log, make_reading, collect_sorted_rows


def make_lamp_values_df(spark, **values_by_lamp):
    rows = [
        (lamp, value) for lamp, values in values_by_lamp.items() for value in values
    ]
    return make_df(spark, "lamp string, volts decimal(7,1)", rows)


def test_build_readings_keeps_earliest_valid_update_per_key(spark):
    devices = make_df(
        spark,
        "devices",
        [
            make_device(1, "01"),
            make_device(2, "01"),
            make_device(3, "1"),
            make_device(4, None),
        ],
    )
    logs = [
        log(1, "10:00", "10:05", "Current", "0.4"),
        log(2, "10:00", "10:05", "Current", "0.5"),
        log(1, "10:00", "13:00", "Energy", "5.5"),
        log(1, "10:00", "10:01", "Energy", "junk"),
        log(3, "10:00", "13:00", "Energy", "7"),
        log(4, "10:00", "10:05", "Energy", "8"),
    ]
    readings = build_readings(make_df(spark, "log_values", logs), devices)
    assert collect_sorted_rows(
        readings, "lamp_name", "update_time", "current_amps", "energy"
    ) == [
        ("01", at("10:05"), 0.5, None),
        ("1", at("13:00"), None, 7.0),
    ]


def test_build_readings_supports_custom_metrics(spark):
    rows = [
        log(1, "10:00", "10:05", "RSSI", "-70"),
        log(1, "11:00", "11:05", "Energy", "1"),
    ]
    logs = make_df(spark, "log_values", rows)
    readings = build_readings(
        logs, make_df(spark, "devices", [make_device(1, "01")]), {"RSSI": "signal"}
    )
    assert collect_sorted_rows(readings, "event_time", "signal") == [
        (at("10:00"), -70.0)
    ]


def test_deduplication_keeps_whole_rows_and_orders_nulls_last(spark):
    duplicates = [
        make_reading("01", "10:00", temperature=1.0),
        make_reading("01", "10:00", update_time=at("10:05"), energy=1.0),
        make_reading("01", "10:00", update_time=at("10:05"), temperature=9.0),
        make_reading("01", "10:00", update_time=at("10:06"), temperature=2.0),
    ]
    assert collect_sorted_rows(
        dedup_readings(make_df(spark, WORKING_READINGS_SCHEMA, duplicates)),
        "temperature",
        "energy",
    ) == [(9.0, None)]
    existing_df, new_df = (
        make_df(spark, WORKING_READINGS_SCHEMA, rows)
        for rows in (duplicates[:1], duplicates[1:])
    )
    assert collect_sorted_rows(
        merge_readings(existing_df, new_df), "update_time", "temperature"
    ) == [(None, 1.0)]


def test_storage_cast_rounds_half_away_from_zero_and_reports_first_invalid_column(
    spark,
):
    rows = [
        make_reading(
            "fits", "10:00", current_amps=1.005, running_hours=12.5, temperature=-0.05
        ),
        make_reading("tips over", "10:00", temperature=999.95, energy=1e300),
        make_reading("n" * 46, "10:00", running_hours=2_147_483_647.5),
    ]
    valid_df, invalid_df = split_valid_invalid(
        cast_storage_types(make_df(spark, WORKING_READINGS_SCHEMA, rows))
    )
    assert collect_sorted_rows(
        valid_df, "current_amps", "running_hours", "temperature"
    ) == [(Decimal("1.01"), 13, Decimal("-0.1"))]
    assert collect_sorted_rows(invalid_df, "lamp_name", "temperature", "misfit") == [
        ("n" * 46, None, "lamp_name"),
        ("tips over", 999.95, "temperature"),
    ]


def test_storage_cast_parses_strings_at_full_precision(spark):
    string_columns = dict.fromkeys(MEASURE_COLUMNS, F.lit("0e50")) | {
        "current_amps": F.lit("1.00499999999999999999999")
    }
    cast_df = cast_storage_types(
        make_df(
            spark, WORKING_READINGS_SCHEMA, [make_reading("01", "10:00")]
        ).withColumns(string_columns)
    )
    assert collect_sorted_rows(cast_df, "current_amps", "energy", "misfit") == [
        (Decimal("1.00"), 0, None)
    ]


def test_box_summary_uses_distinct_values_for_quartiles_and_all_rows_for_mean(spark):
    volts = make_lamp_values_df(
        spark, many=[20, 20, 20, 21, 22, 23, 24, 60], none=[None], one=[5]
    )
    many_stats, null_stats, single_stats = collect_sorted_rows(
        box_summary(volts, ["lamp"], "volts"),
        "lamp",
        "n_points",
        *BOX_COLUMNS,
        "mean",
        "stddev",
    )
    assert many_stats[1:] == pytest.approx((6, 20, 21, 22.5, 24, 24, 26.25, 13.719121))
    assert null_stats[1:] == (0, *[None] * 7)
    assert single_stats[1:] == (1, 5, 5, 5, 5, 5, 5, None)
    all_rows_summary = box_summary(
        volts.filter("lamp = 'many'"), ["lamp"], "volts", distinct=False
    )
    assert collect_sorted_rows(all_rows_summary, "n_points", *BOX_COLUMNS) == [
        (8, 20, 20, 21.5, 23.5, 24)
    ]


def test_value_on_iqr_fence_is_not_an_outlier(spark):
    volts = make_lamp_values_df(
        spark, on=[0, 0.1, 0.2, 0.3, 0.6], past=[0, 0.1, 0.2, 0.3, 0.7]
    )
    assert collect_sorted_rows(
        box_points(volts, ["lamp"], "volts").filter("is_outlier"), "lamp"
    ) == [("past",)]


def test_outlier_removal_iterates_until_none_remain(spark):
    volts = make_lamp_values_df(spark, layered=[1, 2, 3, 4, 5, 12, 100], single=[7, 7])
    assert collect_sorted_rows(
        remove_outliers_iteratively(volts, ["lamp"], "volts")
    ) == [("layered", 2, 5, 2, 1, 5), ("single", 0, 1, 0, 7, 7)]


def test_outlier_removal_matches_brute_force(spark):
    def compute_expected_stats(values: list[int]) -> tuple:
        points, passes = sorted(set(values)), 0
        while True:
            half = (len(points) + 1) // 2
            q1, q3 = median(points[:half]), median(points[-half:])
            inliers = [
                point for point in points if abs(point - (q1 + q3) / 2) <= 2 * (q3 - q1)
            ]
            if inliers == points:
                return (
                    passes,
                    len(inliers),
                    len(set(values)) - len(inliers),
                    inliers[0],
                    inliers[-1],
                )
            points, passes = inliers, passes + 1

    rng = Random(5)
    values_by_lamp = {
        f"of {size}": [
            rng.choice([-1, 1, 1]) * int(10 ** rng.uniform(0, 5.9)) for _ in range(size)
        ]
        for size in [*range(1, 40), 100_000]
    }
    expected = sorted(
        (lamp, *compute_expected_stats(values))
        for lamp, values in values_by_lamp.items()
    )
    assert (
        collect_sorted_rows(
            remove_outliers_iteratively(
                make_lamp_values_df(spark, **values_by_lamp), ["lamp"], "volts"
            )
        )
        == expected
    )


def test_linear_trends_and_confidence_bands(spark):
    points_by_lamp = {
        "five": [(1, 2), (2, 4), (3, 5), (4, 4), (5, 5)],
        "level": [(1, 3), (2, 3)],
        "upright": [(1, 1), (1, 2)],
    }
    points_by_lamp["perfect"] = [(0.1, 0.3), (0.2, 0.6), (0.7, 2.1)]
    rows = [
        (lamp, *point) for lamp, points in points_by_lamp.items() for point in points
    ]
    points_df = make_df(
        spark, "lamp string, heat decimal(4,1), watts decimal(5,1)", rows
    )

    trends = {
        lamp: stats
        for lamp, *stats in collect_sorted_rows(
            compute_linear_trend(points_df, ["lamp"], "heat", "watts")
        )
    }
    assert trends.pop("five") == pytest.approx([5, 0.6, 2.2, 0.6])
    assert trends == {
        "level": [2, 0, 3, 1],
        "upright": [2, None, None, None],
        "perfect": [3, 3, 0, 1],
    }

    fitted_df = fit_lines(points_df, ["lamp"], "heat", "watts")
    band_df = add_confidence_band(points_df, fitted_df, ["lamp"], "heat").selectExpr(
        "lamp", "double(heat)", "band_high - fit"
    )
    margins = {
        (lamp, temperature): margin
        for lamp, temperature, margin in collect_sorted_rows(band_df)
    }
    assert [margins["five", temperature] for temperature in (1, 3, 5)] == pytest.approx(
        [2.204863, 1.272979, 2.204863]
    )
    assert (margins["level", 1], margins["upright", 1], margins["perfect", 0.7]) == (
        None,
        None,
        0,
    )


def test_day_slices_start_from_range_end_and_share_endpoints(spark):
    rows = [
        (at("00:00"), at(end))
        for end in ("2024-01-03 12:00", "2024-01-01 00:00:01", "2023-12-01")
    ]
    ranges = make_df(spark, "range_start timestamp_ntz, range_end timestamp_ntz", rows)
    assert collect_sorted_rows(
        explode_day_slices(ranges), "slice_no", "slice_start", "slice_end"
    ) == [
        (1, at("2024-01-02 11:59:59"), at("2024-01-03 11:59:59")),
        (2, at("2024-01-01 11:59:59"), at("2024-01-02 11:59:59")),
        (3, at("2024-01-01 00:00:00"), at("2024-01-01 11:59:59")),
    ]


def test_zone_filters_match_exactly(spark):
    zones = make_df(
        spark,
        "zone_path string",
        [("A/N_",), ("A/N_/x",), ("A/N_west",), ("A/No/x",), ("a/n_",), (None,)],
    )
    assert collect_sorted_rows(filter_zone_subtree(zones, "A/N_")) == [
        ("A/N_",),
        ("A/N_/x",),
    ]
    assert collect_sorted_rows(filter_zones(zones, ["A/N_"])) == [("A/N_",)]
    assert collect_sorted_rows(filter_zones(zones, [])) == []


def test_group_row_numbers_are_consecutive_across_partitions(spread_out):
    rng = Random(1)
    rows = [(rng.choice("aaaabc"), value) for value in rng.sample(range(10**6), 3_000)]
    groups = groupby(sorted(rows), lambda row: row[0])
    expected = [
        (*row, row_number)
        for _, group in groups
        for row_number, row in enumerate(group, start=1)
    ]
    df = make_df(spread_out, "lamp string, value int", rows)
    assert (
        collect_sorted_rows(add_row_numbers(df, ["value"], "place", by=["lamp"]))
        == expected
    )


def test_rank_by_mean_handles_zones_spanning_partitions(spread_out):
    lamps = [
        ("A", "2", 1.0),
        ("A", "10", 1.0),
        ("A", "dark", None),
        ("A", "low", 0.5),
        ("B", "2", 9.0),
    ]
    df = make_df(spread_out, "zone_path string, lamp_name string, mean double", lamps)
    ranked_df = rank_by_mean(df, "mean", ["zone_path"])
    assert ranked_df.dtypes[-1] == ("lamp_rank", "bigint")
    assert collect_sorted_rows(ranked_df, "zone_path", "lamp_rank", "lamp_name") == [
        ("A", 1, "dark"),
        ("A", 2, "low"),
        ("A", 3, "10"),
        ("A", 4, "2"),
        ("B", 1, "2"),
    ]


def test_medians_are_exact_within_and_across_buckets(spread_out):
    rng = Random(2)
    groups = [
        rng.choices(range(-width, width), k=size)
        for width in (3, 10**5, 10**9)
        for size in range(1, 30)
    ]
    counts = [
        (lamp, *value_count)
        for lamp, values in enumerate(groups)
        for value_count in Counter(values).items()
    ]
    df = make_df(spread_out, "lamp int, value bigint, weight bigint", counts)
    assert collect_sorted_rows(exact_median(df, ["lamp"], "value", "weight")) == list(
        enumerate(map(median, groups))
    )


@pytest.mark.parametrize("share_flagged", [0.5, 0.97])
def test_flagged_runs_and_running_totals_span_day_boundaries(spread_out, share_flagged):
    rng = Random(3)
    times = [
        at("00:00") + timedelta(hours=hour)
        for hour in sorted(rng.sample(range(2_000), 500))
    ]
    flags = [int(rng.random() < share_flagged) for _ in times]
    df = make_df(
        spread_out,
        "lamp int, instant timestamp_ntz, up int",
        [(1, *row) for row in zip(times, flags)],
    )

    runs = [
        list(indices)
        for flag, indices in groupby(range(len(flags)), flags.__getitem__)
        if flag
    ]
    expected = [
        (1, times[run[0]], [*times, None][run[-1] + 1], len(run)) for run in runs
    ]
    assert collect_sorted_rows(find_flagged_runs(df, ["lamp"], "up = 1")) == expected
    totals = compute_running_totals(df, ["lamp"], ["up"])
    assert collect_sorted_rows(totals, "instant", "total_up") == list(
        zip(times, accumulate(flags))
    )


def test_forward_fill_spans_days_up_to_max_age(spread_out):
    samples = [
        ("23:00", 1),
        ("23:00", None),
        ("2024-01-02", None),
        ("2024-01-04 23:00", None),
    ]
    samples += [("2024-01-04 23:00:01", None), ("2024-01-09", 2), ("22:59:59", None)]
    rows = [(1, at(time), value) for time, value in samples] + [(2, at("23:30"), None)]
    df = make_df(spread_out, "lamp int, instant timestamp_ntz, watts int", rows)
    filled_df = forward_fill(df, ["lamp"], ["watts"], max_age_seconds=3 * 86_400)
    assert [watts for _, _, watts in collect_sorted_rows(filled_df)] == [
        None,
        1,
        1,
        1,
        1,
        None,
        2,
        None,
    ]


def test_descendants_handles_deep_hierarchies_and_cycles(spark):
    edges = [(zone, zone - 1 if zone else None) for zone in range(300)]
    edges += [(500, 502), (501, 500), (502, 501), (503, 502)]
    roots = make_df(spark, "root_zone_id bigint", [(0,), (0,), (298,), (501,)])
    expected = [(0, zone, zone) for zone in range(300)] + [(298, 298, 0), (298, 299, 1)]
    expected += [(501, 500, 2), (501, 501, 0), (501, 502, 1), (501, 503, 2)]
    assert (
        collect_sorted_rows(descendants(make_df(spark, "zones", edges), roots))
        == expected
    )


def test_skewed_key_is_split_when_joined_to_its_own_aggregate(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    skewed_df = session.range(0, 100_000, numPartitions=8).selectExpr(
        "IF(id % 10 > 0, 0, id) AS zone", "id"
    )
    joined_df = join_lookup(skewed_df, skewed_df.groupBy("zone").count(), ["zone"])
    rows_per_task = Counter(
        joined_df.select("id", F.spark_partition_id().alias("task"))
        .toArrow()["task"]
        .to_pylist()
    )
    assert rows_per_task.total() == 100_000
    assert max(rows_per_task.values()) < rows_per_task.total() / 3


def test_fan_out_distributes_hot_key_across_partitions(spark):
    lamps = spark.range(900).selectExpr("1 AS root", "id AS lamp")
    accounts = spark.range(50).selectExpr("1 AS root", "id AS account")
    joined_df = fan_out(materialize(lamps), materialize(accounts), "root", ["lamp"])
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == joined_df.distinct().count() == 900 * 50
    assert max(partition_sizes) < sum(partition_sizes) / 3
