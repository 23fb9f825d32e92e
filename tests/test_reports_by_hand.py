"""Tests for the health, alarm and service reports, using synthetic data small enough to verify by hand."""

import json
from datetime import timedelta

from duskline.plans import alarms, audits, health, history, requests
from duskline.plans.comparison import compare_periods
from duskline.ranges import TimeRange
from duskline.sources.replies import get_current_devices, get_latest_devices
from tests.rows import (
    ZONE,
    at,
    make_device,
    make_df,
    log,
    make_reading,
    collect_sorted_rows,
)

CATALOG = [("LampFailure", "alarm"), ("Current", "gauge")]


def make_time_series(
    lamp: str, measure: str, values: list, minutes: int = 1
) -> list[dict]:
    """Build readings for one lamp, starting at midnight and spaced ``minutes`` apart."""
    times = (
        at("00:00") + timedelta(minutes=minutes * index) for index in range(len(values))
    )
    return [
        make_reading(lamp, str(time), **{measure: value})
        for time, value in zip(times, values)
    ]


def make_fleet_readings(time: str, lit: range, dark: range) -> list[dict]:
    return [
        make_reading(str(lamp), time, metered_power=100 * (lamp in lit))
        for lamp in (*lit, *dark)
    ]


def test_sensor_health_is_based_on_latest_readings(spark):
    values_by_lamp = {
        "froze": [31] + [30] * 499,
        "died": [31, 30] + [None] * 498,
        "recovered": [30] * 499 + [31],
        "sparse": [30, *[None] * 30, 31, *[None] * 30],
        "never": [None] * 20,
        "new": [30] * 19,
        "resting": [31] + [0] * 600,
    }
    rows = [
        row
        for lamp, values in values_by_lamp.items()
        for row in make_time_series(lamp, "temperature", values)
    ]
    rows += make_time_series("dead", "temperature", [31] + [0] * 30, minutes=60)
    health_df = health.check_sensor_health(make_df(spark, "readings", rows)).filter(
        "measure = 'temperature'"
    )
    assert collect_sorted_rows(health_df, "lamp_name", "verdict", "since") == [
        ("dead", "stuck", at("01:00")),
        ("died", "absent", at("00:02")),
        ("froze", "stuck", at("00:01")),
        ("never", "absent", at("00:00")),
        ("new", "unproven", None),
        ("recovered", "ok", None),
        ("resting", "ok", None),
        ("sparse", "ok", None),
    ]


def test_switching_faults_exclude_lamp_from_own_baseline_and_ignore_dusk(spark):
    rows = make_fleet_readings(
        "12:00", lit=range(1), dark=range(1, 9)
    ) + make_fleet_readings("18:00", lit=range(4), dark=range(4, 9))
    rows += make_fleet_readings("03:00", lit=range(0), dark=range(1))
    assert collect_sorted_rows(
        health.detect_switching_faults(make_df(spark, "readings", rows))
    ) == [(ZONE, "0", at("00:00").date(), 1, 0)]


def test_switching_faults_include_large_outages(spark):
    rows = make_fleet_readings("23:00", lit=range(15, 100), dark=range(15))
    for day in range(11, 18):
        rows += make_fleet_readings(
            f"2024-01-{day} 23:00",
            *((range(0), range(10)) if day == 14 else (range(10), range(0))),
        )
    faults_df = health.detect_switching_faults(make_df(spark, "readings", rows))
    daily_df = faults_df.groupBy("event_date").sum(
        "hours_dark_at_night", "hours_lit_by_day"
    )
    assert collect_sorted_rows(daily_df) == [
        (at("2024-01-01").date(), 15, 0),
        (at("2024-01-14").date(), 10, 0),
    ]


def test_timetable_compliance_uses_latest_valid_entry_and_skips_switching_grace_period(
    spark,
):
    entries = [
        (1, ZONE, at("01:00"), at("02:00")),
        (2, ZONE, at("06:00"), at("18:00")),
        (3, ZONE, at("19:00"), None),
    ]
    power_by_time = {
        "05:44": 0,
        "05:45": 0,
        "06:15": 99,
        "06:16": 99,
        "12:00": 0,
        "13:00": None,
        "23:00": 99,
        "2024-01-02": 0,
    }
    readings_df = make_df(
        spark,
        "readings",
        [
            make_reading("01", time, metered_power=power)
            for time, power in power_by_time.items()
        ],
    )
    compliance_df = health.check_timetable_compliance(
        readings_df, make_df(spark, "switching_times", entries)
    )
    assert collect_sorted_rows(
        compliance_df, "off_at", *compliance_df.columns[-3:]
    ) == [(None, 0, 0, 0), (at("06:00"), 4, 1, 1)]


def test_voltage_excursion_ends_at_next_reading_within_tolerance(spark):
    rows = make_time_series(
        "01", "main_voltage", [207, 206.9, None, 253.1, 253, 0], minutes=600
    )
    assert collect_sorted_rows(
        health.detect_voltage_excursions(make_df(spark, "readings", rows))
    ) == [
        (ZONE, "01", at("10:00"), at("2024-01-02 16:00"), 2),
        (ZONE, "01", at("2024-01-03 02:00"), None, 1),
    ]


def test_repair_times_count_all_episodes_for_devices_with_a_zone(spark):
    other_devices = [
        make_device(2, None),
        make_device(3, "gate", category="controller"),
        make_device(4, "lost", zone_path=None),
    ]
    raised = [
        log(device_id, "10:00", None, "LampFailure", "true")
        for device_id in range(1, 6)
    ]
    cleared = [
        log(1, "10:01", None, "LampFailure", "false"),
        log(2, "10:03", None, "LampFailure", "false"),
    ]
    inputs = make_df(spark, "log_values", raised + cleared), make_df(
        spark, "metric_catalog", CATALOG
    )
    repair_times_df = alarms.compute_alarm_repair_times(
        *inputs, make_df(spark, "devices", [make_device(1, "01"), *other_devices])
    )
    assert collect_sorted_rows(repair_times_df) == [
        (ZONE, "LampFailure", 3, 1, 180, 120)
    ]
    assert alarms.build_alarm_episodes(*inputs).filter("device_id <= 3").count() == 3


def test_alarm_conditions_use_latest_values_from_preceding_24_hours(spark):
    rows = [
        log(1, "2023-12-31 09:59:59", "10:05", "Temperature", "30"),
        log(1, "2023-12-31 10:00", "10:05", "MainVoltage", "230"),
        *(
            log(1, time, "10:05", "Current", amps)
            for time, amps in (("09:00", "9"), ("10:00", "2"), ("10:01", "7"))
        ),
        log(1, "10:00", "10:05", "LampFailure", "true"),
    ]
    conditions_df = alarms.get_alarm_conditions(
        make_df(spark, "log_values", rows), make_df(spark, "metric_catalog", CATALOG)
    )
    assert collect_sorted_rows(
        conditions_df, "temperature", "main_voltage", "current_amps"
    ) == [(None, 230, 2)]


def test_gauge_is_forward_filled_per_lamp_for_up_to_one_hour(spark):
    rows = make_time_series("01", "temperature", [30, None, None, None], minutes=30) + [
        make_reading("02", "00:30")
    ]
    filled_df = history.forward_fill_readings(make_df(spark, "readings", rows))
    assert [
        row[2:]
        for row in collect_sorted_rows(
            filled_df, "lamp_name", "event_time", "temperature", "filled"
        )
    ] == [
        (30, 0),
        (30, 1),
        (30, 1),
        (None, 0),
        (None, 0),
    ]


def test_device_attributes_all_come_from_latest_entry(spark):
    bodies = [
        [{"id": 1, "name": "old", "categoryStrId": "meter"}, {"id": 2, "name": "gone"}],
        [{"id": 1, "name": "first"}, {"id": 1, "name": "last"}],
        "unreadable",
    ]
    listings_df = make_df(
        spark,
        "device_listings",
        [
            (listing_id, 1, at("10:00"), json.dumps(body))
            for listing_id, body in enumerate(bodies)
        ],
    )
    assert collect_sorted_rows(
        get_latest_devices(listings_df), "lamp_name", "category"
    ) == [("gone", None), ("last", None)]
    assert collect_sorted_rows(get_current_devices(listings_df), "lamp_name") == [
        ("last",)
    ]


def test_mean_change_is_zero_for_equal_means_and_negated_for_swapped_periods(spark):
    rows = make_time_series(
        "same", "current_amps", [0.1, 0.2, 0.15]
    ) + make_time_series("up", "current_amps", [0.25, 0.25, 0.75])
    periods = [TimeRange(at("00:00"), at("00:01")), TimeRange(at("00:02"), at("00:02"))]
    for sign in (1, -1):
        changes_df = compare_periods(
            make_df(spark, "readings", rows), *periods[::sign]
        ).filter("mean_change IS NOT NULL")
        assert collect_sorted_rows(changes_df, "lamp_name", "mean_change") == [
            ("same", 0),
            ("up", sign * 0.5),
        ]


def test_sample_counts_as_new_only_in_first_seen_hour(spark):
    first_body, second_body = (
        json.dumps([{"deviceId": device_id} for device_id in range(size)])
        for size in (2, 3)
    )
    responses = [
        ("10:00", 200, first_body),
        ("10:30", 500, second_body),
        ("11:00", 200, second_body),
        ("11:59", 200, second_body[:-1]),
    ]
    rows = [
        {"requested_at": at(time), "http_status": status, "body": body}
        for time, status, body in responses
    ]
    reliability_df = requests.compute_service_reliability(
        make_df(spark, "log_responses", rows)
    )
    assert collect_sorted_rows(reliability_df) == [
        (at("10:00"), 2, 1, 0, 2, 2),
        (at("11:00"), 2, 0, 1, 3, 1),
    ]


def test_look_back_coverage_counts_readings_first_delivered_by_last_covering_load(
    spark,
):
    deliveries = [
        ("10:59", "11:00"),
        ("10:59", "23:00"),
        ("10:58", "11:00:01"),
        ("10:00", "13:00:01"),
    ]
    logs_df = make_df(
        spark,
        "log_values",
        [
            log(1, event_time, update_time, "Energy", "1")
            for event_time, update_time in deliveries
        ],
    )
    coverage_df = audits.compute_look_back_coverage(
        logs_df, make_df(spark, "devices", [make_device(1, "01")]), (1, 3, 6)
    )
    assert collect_sorted_rows(
        coverage_df, "look_back_hours", "caught_count", "reading_count"
    ) == [(1, 1, 3), (3, 2, 3), (6, 3, 3)]
