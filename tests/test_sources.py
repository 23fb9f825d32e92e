"""Tests for landed files, strict reads and the remote service. All responses and corrupt files are synthetic."""

import json

import pytest
from pyspark.errors import PySparkException

from duskline.ranges import TimeRange
from duskline.schemas import STANDARD_HEADER
from duskline.sources import csv_files, replies
from duskline.sources.landed import read_landed_responses
from duskline.sources.log_service import (
    make_archive_transport,
    fetch_log_values,
    plan_requests,
    make_remote_transport,
)
from tests.rows import at, make_device, make_df, log, collect_sorted_rows

THREE_DAYS = TimeRange(at("2024-01-01"), at("2024-01-03 12:00"))
VALID_RESPONSE = {
    "response_id": 1,
    "http_status": 200,
    "body": '[{"deviceId": 7, "name": "Current", "value": 0.5}]',
}
MALFORMED_BODIES = [
    "[{",
    '[{"id":1,"name":"a\\u12"},{"id":2}]',
    '[{"id":1}],null] <html>',
    '[{"id":1}],[{}]]} <html>',
    '[{"id":1}],[{}]],"more":[[]',
    '[{"id":1,"name":"raw\ttab"}]',
    '[{"id":1,"other":"\\x"}]',
    '[{"id":01}]',
    '[{"id":1,"name":{"a":}}]',
]


def test_response_is_either_parsed_or_reported(spark):
    valid_body = '[{"id":1,"deviceId":1,"name":"a\\u00e9\\n","value":-1.5e3,"x":[{"y":null}]},{"id":"2","status":true}]'
    mutated_bodies = [
        valid_body[:index] + replacement + valid_body[index + 1 :]
        for index in range(len(valid_body))
        for replacement in ("", *'"\\]},0')
    ]
    bodies = list(enumerate([valid_body, *MALFORMED_BODIES, *mutated_bodies]))

    def is_json_object_array(body: str) -> bool:
        try:
            return isinstance(items := json.loads(body), list) and all(
                isinstance(item, dict) for item in items
            )
        except ValueError:
            return False

    responses_df = spark.createDataFrame(bodies, "number long, body string").selectExpr(
        "*", "200 AS http_status"
    )
    readers = {
        replies.read_devices: replies.unreadable_listings,
        replies.read_log_values: replies.failed_replies,
    }
    for read_valid, read_rejected in readers.items():
        assert set(collect_sorted_rows(read_valid(responses_df), "number")) == {
            (number,) for number, body in bodies if is_json_object_array(body)
        }
        assert collect_sorted_rows(read_rejected(responses_df), "number") == [
            (number,) for number, body in bodies if not is_json_object_array(body)
        ]


def test_reads_responses_from_landed_files(spark, tmp_path):
    (tmp_path / "a b+c.json").write_text('[\n{"id": 1, "name": "01"},\n{"id": 2}\n]')
    (tmp_path / "cut.json").write_text('[{"id": 3, "name": "03"}, {"id"')
    landed_df = read_landed_responses(spark, str(tmp_path))
    assert collect_sorted_rows(
        replies.read_devices(landed_df), "file_name", "device_id", "lamp_name"
    ) == [
        ("a b+c.json", 1, "01"),
        ("a b+c.json", 2, None),
    ]
    assert collect_sorted_rows(replies.unreadable_listings(landed_df), "file_name") == [
        ("cut.json",)
    ]


@pytest.mark.parametrize(
    ("status", "body", "problem"),
    [
        (500, "[]", "bad_status"),
        (None, "[]", "bad_status"),
        *((200, body, "unreadable") for body in MALFORMED_BODIES[:3]),
    ],
)
def test_failed_response_is_reported_or_raises_in_strict_mode(
    spark, status, body, problem
):
    responses_df = make_df(
        spark,
        "log_responses",
        [VALID_RESPONSE, {"response_id": 2, "http_status": status, "body": body}],
    )
    assert collect_sorted_rows(
        replies.read_log_values(responses_df), "device_id", "amount"
    ) == [(7, 0.5)]
    assert collect_sorted_rows(
        replies.failed_replies(responses_df), "response_id", "problem"
    ) == [(2, problem)]
    assert (
        replies.read_log_values(
            responses_df.filter("response_id = 1"), strict=True
        ).count()
        == 1
    )
    with pytest.raises(PySparkException, match='"response_id":2'):
        replies.read_log_values(responses_df, strict=True).count()


def test_segments_are_selected_by_file_name_and_read_in_full(spark, tmp_path):
    time_ranges = {
        "before": ("0900", "1000"),
        "into": ("0900", "1030"),
        "in": ("1000", "1100"),
        "after": ("1200", "1300"),
    }
    file_names = {
        lamp: f"lamps-20240101{start}00-20240101{end}00.csv"
        for lamp, (start, end) in time_ranges.items()
    }
    for lamp, file_name in {**file_names, "other": "notes.csv"}.items():
        (tmp_path / file_name).write_bytes(
            f"{STANDARD_HEADER}\r\nZ,{lamp},2024-01-01 09:15:00,,,,,,,,\r\n".encode()
        )
    selected_df = csv_files.read_segments(
        csv_files.read_folder_lines(spark, str(tmp_path)),
        TimeRange(at("10:00"), at("12:00")),
    )
    assert collect_sorted_rows(selected_df, "lamp_name", "file_name") == [
        ("in", file_names["in"]),
        ("into", file_names["into"]),
    ]

    # Add a corrupt archive that would fail any job that read it.
    (tmp_path / "archive.csv.gz").write_text("not compressed")
    lines_df = csv_files.read_folder_lines(
        spark, str(tmp_path), csv_files.is_segment(TimeRange(at("10:00"), at("12:00")))
    )
    assert collect_sorted_rows(
        csv_files.read_readings_csv(lines_df)
    ) == collect_sorted_rows(selected_df)


def test_file_header_applies_to_all_input_splits(spark, tmp_path):
    lines = [f"{number},2024-01-01 10:00:00,{number},Z" for number in range(2_000)]
    (tmp_path / "archive.csv").write_text(
        "\n".join(["Energy,eventTime,name,geoZoneNamesPath", *lines])
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    readings_df = csv_files.union_by_header(
        csv_files.read_folder_lines(session, str(tmp_path))
    )
    assert collect_sorted_rows(readings_df, "energy", "lamp_name") == [
        (number, str(number)) for number in range(2_000)
    ]


def test_bad_lines_report_first_validation_error(spark):
    expected = {
        '"Z,01,2024-01-01 10:00:00,,,,,,,,': "bad_quoting",
        "Z,01,2024-01-01 10:00:00": "wrong_cell_count",
        'Z,"",2024-01-01 10:00:00,,,,,,,,': "incomplete_key",
        "Z,01,2024-01-01 10:00:00,soon,hot,,,,,,": "bad_update_time",
        "Z,01,2024-01-01 10:00:00,,,,NaN,,,,": "bad_energy",
    }
    body = "\n".join(
        [
            STANDARD_HEADER,
            "Z,01,2024-01-01 10:00:00,,,,,,,,",
            "",
            STANDARD_HEADER,
            *expected,
        ]
    )
    lines_df = csv_files.split_body_into_lines(
        make_df(spark, "segment_files", [(1, "site", "a.csv", body)])
    )
    assert (
        dict(collect_sorted_rows(csv_files.bad_lines(lines_df), "line", "problem"))
        == expected
    )
    assert csv_files.read_readings_csv(lines_df).count() == 1


def test_requests_are_bounded_by_device_count_and_duration(spark):
    devices_df = make_df(
        spark, "devices", [make_device(device_id, "01") for device_id in range(5)]
    )
    requests = plan_requests(
        devices_df, THREE_DAYS, ["Current"], devices_per_request=2
    ).collect()
    assert (
        sorted(request.device_ids for request in requests)
        == [[0, 1]] * 3 + [[2, 3]] * 3 + [[4]] * 3
    )
    assert (
        max(
            (request.slice_end - request.slice_start).total_seconds()
            for request in requests
        )
        == 86_400
    )


@pytest.mark.parametrize("devices_per_request", [1, 100])
def test_remote_fetch_matches_archive_fetch(spark, devices_per_request):
    source_rows = [
        log(1, "2024-01-02 11:59:59", None, "Current", "on two slices"),
        log(2, "2024-01-01 00:00:00", "00:05", "Energy", " 1.50 "),
        log(2, "2024-01-03 12:00:00", None, "Energy", "too late"),
        log(2, "10:00", None, "RSSI", "other metric"),
        log(3, "10:00", None, "Energy", "other device"),
    ]

    def send(device_ids, metrics, start, end):
        fields = ("deviceId", "eventTime", "updateTime", "name", "value", "status")
        matching_rows = [
            row
            for row in source_rows
            if row[0] in device_ids and row[3] in metrics and start <= row[1] <= end
        ]
        return 200, json.dumps(
            [dict(zip(fields, row)) for row in matching_rows], default=str
        )

    devices_df = make_df(spark, "devices", [make_device(1, "01"), make_device(2, "02")])
    remote_rows, archive_rows = (
        collect_sorted_rows(
            fetch_log_values(
                devices_df,
                THREE_DAYS,
                transport,
                devices_per_request=devices_per_request,
            )
        )
        for transport in (
            make_remote_transport(send, 2),
            make_archive_transport(make_df(spark, "log_values", source_rows)),
        )
    )
    assert remote_rows == archive_rows
    assert sorted(row[5] for row in remote_rows) == [
        " 1.50 ",
        "on two slices",
        "on two slices",
    ]


def test_fetch_raises_if_any_request_fails(spark):
    transport = make_remote_transport(
        lambda _ids, _metrics, _start, end: (503 if end.day == 2 else 200, "[]"), 2
    )
    with pytest.raises(PySparkException, match="503"):
        fetch_log_values(
            make_df(spark, "devices", [make_device(1, "01")]), THREE_DAYS, transport
        ).collect()


def test_fetch_raises_on_malformed_response(spark):
    transport = make_remote_transport(
        lambda _ids, _metrics, _start, _end: (200, "<html>"), 2
    )
    with pytest.raises(PySparkException, match="unreadable"):
        fetch_log_values(
            make_df(spark, "devices", [make_device(1, "01")]), THREE_DAYS, transport
        ).collect()


def test_each_request_is_sent_once_across_multiple_actions(spark, tmp_path):
    def send(device_ids, _metrics, _start, end):
        (tmp_path / f"{device_ids[0]} on {end.day}").touch(exist_ok=False)
        return 200, "[{}]"

    devices_df = make_df(spark, "devices", [make_device(1, "01"), make_device(2, "02")])
    transport = make_remote_transport(send, connections=2, requests_per_task=1)
    fetched_df = fetch_log_values(
        devices_df, THREE_DAYS, transport, devices_per_request=1
    )
    assert (
        fetched_df.count() == fetched_df.count() == len(list(tmp_path.iterdir())) == 6
    )
    assert fetch_log_values(devices_df.limit(0), THREE_DAYS, transport).count() == 0
