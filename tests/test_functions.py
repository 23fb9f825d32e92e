"""Known-answer tests for column expressions and load date range resolution."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from duskline.functions.csv_cells import split_cells
from duskline.functions.json_arrays import first_entry, json_integer, parse_json_objects
from duskline.functions.numbers import format_measure, parse_number
from duskline.functions.segment_names import (
    daily_segment,
    hourly_segment,
    parse_segment_range,
)
from duskline.functions.student_t import t_critical
from duskline.functions.times import epoch_seconds, floor_hour, parse_time
from duskline.ranges import HISTORY_START, TimeRange, resolve_load_request
from tests.rows import at, make_df

CLOCK = at("2016-01-15 12:34:56")


def evaluate(spark, data_type, expression, inputs) -> dict:
    """Map each input to the result of ``expression``, which reads its input from the ``given`` column."""
    input_df = make_df(spark, f"given {data_type}", [(value,) for value in inputs])
    return dict(input_df.select("given", expression).collect())


def test_parse_number_accepts_only_plain_finite_decimals(spark):
    expected = {" 1.5 ": 1.5, "+.5": 0.5, "5.": 5.0, "-2E-1": -0.2, "1e-999": 0.0}
    expected |= dict.fromkeys(
        [
            None,
            "",
            ".",
            "NaN",
            "Infinity",
            "1e999",
            "231,4",
            "12.5 V",
            "12d",
            "0x1p3",
            "1\n",
        ]
    )
    assert evaluate(spark, "string", parse_number("given"), expected) == expected


def test_format_measure_rounds_half_away_from_zero(spark):
    expected = {
        0.0625: "0.063",
        -0.0625: "-0.063",
        1234.5: "1,234.500",
        -0.0004: "0.000",
        1.0005: "1.001",
        None: None,
    }
    assert evaluate(spark, "double", format_measure("given"), expected) == expected


def test_parse_time_requires_valid_timestamp_in_exact_format(spark):
    expected = {"2016-02-29 23:59:59": datetime(2016, 2, 29, 23, 59, 59)}
    expected |= dict.fromkeys(
        [
            "2015-02-29 00:00:00",
            "2016-01-01 24:00:00",
            "2016-1-01 00:00:00",
            "2016-01-01",
        ]
    )
    expected |= dict.fromkeys(
        [" 2016-01-01 00:00:00", "2016-01-01 00:00:00\n", "2016/01/01 00:00:00"]
    )
    assert evaluate(spark, "string", parse_time("given"), expected) == expected


def test_timestamp_in_dst_gap_is_not_shifted(spark):
    input_col = F.col("given")
    gap_time = at("2016-03-13 02:30:00")
    time_fields = F.struct(
        floor_hour(input_col),
        epoch_seconds(input_col),
        hourly_segment(input_col),
        daily_segment(input_col),
    )
    assert evaluate(spark, "timestamp_ntz", time_fields, [gap_time])[gap_time] == (
        at("2016-03-13 02:00:00"),
        1_457_836_200,
        "lamps-20160313020000-20160313030000.csv",
        "lamps-20160313000000-20160314000000.csv",
    )


def test_parse_segment_range_requires_exact_name_format(spark):
    name = "lamps-20240101110000-20240101100000.csv"
    invalid_names = [
        f"Copy of {name}",
        f"{name}.tmp",
        name.upper(),
        "lamps-20240101100000-20240230100000.csv",
        "notes.csv",
    ]
    expected = {
        name: (at("11:00"), at("10:00")),
        **dict.fromkeys(invalid_names, (None, None)),
    }
    assert (
        evaluate(spark, "string", F.struct(*parse_segment_range("given")), expected)
        == expected
    )


def test_split_cells_unquotes_values_and_rejects_malformed_quoting(spark):
    long_cell = '"' * 50_000
    expected = {
        "a,, b ,": ["a", "", " b ", ""],
        '"a,b","""old"" side","",\\': ["a,b", '"old" side', "", "\\"],
        f'"{long_cell * 2}"': [long_cell],
        **dict.fromkeys(['"open', 'a"b', '"a"b', ' "a"', '"""']),
    }
    assert evaluate(spark, "string", split_cells(F.col("given")), expected) == expected


def test_parse_json_objects_requires_single_array_of_objects(spark):
    expected = {
        " [] ": [],
        '[{"id": 1, "more": [2]}, {}, {"id": "3"}, {"id": 4.0}]': [1, None, None, None],
    }
    # Synthetic malformed response bodies.
    expected |= dict.fromkeys(
        [
            None,
            "",
            "null",
            '{"id": 1}',
            "[1]",
            "[null]",
            '[{"id": 1}',
            "[{}] x",
            "[],[]",
            "[]]",
        ]
    )
    ids = F.transform(
        parse_json_objects(F.col("given"), "id variant")["id"], json_integer
    )
    assert evaluate(spark, "string", ids, expected) == expected


def test_first_entry_returns_first_match_even_without_value(spark):
    body = '[{"key": "b", "value": "1"}, {"key": "a"}, {"key": "a", "value": "2"}]'
    entry = first_entry(
        parse_json_objects(F.col("given"), "key string, value string"), "a"
    )
    assert evaluate(spark, "string", entry, [body, "[]"]) == {
        body: ("a", None),
        "[]": None,
    }


def test_t_critical_matches_published_tables(spark):
    expected = {
        1: 12.706205,
        2: 4.302653,
        3: 3.182446,
        10: 2.228139,
        100: 1.983972,
        101: 1.983731,
        1000: 1.962339,
    }
    assert evaluate(
        spark, "bigint", t_critical(F.col("given")), expected
    ) == pytest.approx(expected, abs=1e-6)
    assert evaluate(spark, "bigint", t_critical(F.col("given"), 0.99), [5])[
        5
    ] == pytest.approx(4.032143, abs=1e-6)
    assert evaluate(spark, "bigint", t_critical(F.col("given")), [0, -1]) == {
        0: None,
        -1: None,
    }


@pytest.mark.parametrize(
    ("from_text", "to_text", "start", "end"),
    [
        (None, "", at("2016-01-14 12:00"), at("2016-01-15 12:00")),
        ("2016/01/10 00:00:00", None, at("2016-01-10"), at("2016-01-15 12:00")),
        (None, "2016/01/01 00:00:00", HISTORY_START, at("2016-01-01")),
        (
            "2016/01/10 00:00:00",
            "2016/01/10 00:00:00",
            at("2016-01-10"),
            at("2016-01-10"),
        ),
        ("2017/01/01 00:00:00", None, at("2017-01-01"), at("2017-01-01")),
    ],
)
def test_load_request_applies_defaults_for_missing_dates(
    from_text, to_text, start, end
):
    load_request = resolve_load_request(CLOCK, from_text, to_text)
    assert (load_request.span, load_request.scheduled) == (
        TimeRange(start, end),
        not (from_text or to_text),
    )


@pytest.mark.parametrize(
    ("from_text", "to_text"),
    [
        (" ", None),
        ("2016-01-10 00:00:00", None),
        ("2016/1/10 00:00:00", None),
        (None, "2016/02/30 00:00:00"),
        ("2016/01/10 00:00:01", "2016/01/10 00:00:00"),
    ],
)
def test_load_request_rejects_invalid_dates(from_text, to_text):
    with pytest.raises(ValueError):
        resolve_load_request(CLOCK, from_text, to_text)
