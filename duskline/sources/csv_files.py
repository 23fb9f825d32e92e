"""CSV readers with line-level validation of readings.

The readers take a *lines* DataFrame: file identity columns, the file's first line as ``header`` and one data
line as ``line``. ``split_body_into_lines`` builds it from a table of file contents, and
``read_folder_lines`` from files in storage.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duskline.functions.csv_cells import split_cells
from duskline.functions.numbers import is_numeric
from duskline.functions.segment_names import PREFIX, parse_segment_range
from duskline.functions.times import parse_time
from duskline.operators.columns import with_columns_once
from duskline.operators.filters import all_not_null
from duskline.operators.joins import join_lookup
from duskline.ranges import TimeRange
from duskline.schemas import (
    CSV_NAMES,
    READING_KEY,
    LAMP,
    MEASURE_COLUMNS,
    STANDARD_HEADER,
    TIME_COLUMNS,
)
from duskline.sources.landed import get_file_identity_columns


def split_body_into_lines(files: DataFrame) -> DataFrame:
    """Explode each file's ``body`` into one row per data line, with the file's ``header``."""
    identity_columns = [name for name in files.columns if name != "body"]
    with_header = with_columns_once(
        files, {"header": _strip_carriage_return(F.substring_index("body", "\n", 1))}
    )
    lines = with_header.select(
        *identity_columns,
        "header",
        F.posexplode(F.split("body", "\n")).alias("number", "text"),
    )
    return lines.filter(F.col("number") > 0).select(
        *identity_columns, "header", _strip_carriage_return(F.col("text")).alias("line")
    )


def read_folder_lines(
    spark: SparkSession,
    path: str,
    file_filter: Column | str = "true",
    entries: Sequence[str] = ("",),
    decode_folders: bool = True,
) -> DataFrame:
    """Recursively read lines and file identity columns from ``path``, optionally limited to the given ``entries``.

    ``file_filter`` is a predicate on ``folder`` and ``file_name``, such as ``is_segment``. Files that do not match
    are never opened. Large files are split across tasks like any other text file.
    """
    raw_lines = (
        spark.read.text(
            [f"{path}/{entry}" for entry in entries],
            lineSep="\n",
            recursiveFileLookup=True,
        )
        .select(
            *get_file_identity_columns(spark, path, decode_folders),
            "_metadata.file_path",
            F.col("_metadata.file_block_start").alias("offset"),
            _strip_carriage_return(F.col("value")).alias("line"),
        )
        .filter(file_filter)
    )
    file_key = ["folder", "file_name", "file_path"]
    headers = (
        raw_lines.filter(F.col("offset") == 0)
        .withColumn("read_at", F.monotonically_increasing_id())
        .groupBy(*file_key)
        .agg(F.min_by("line", "read_at").alias("header"))
    )
    lines = join_lookup(raw_lines, headers, file_key).select(
        "folder", "file_name", "header", "line"
    )
    return lines.filter(F.col("line") != F.col("header"))


def read_readings_csv(lines: DataFrame, measure_type: str = "double") -> DataFrame:
    """Parse the valid lines of standard-header files into typed readings, keeping the file identity columns.

    A valid line has correct quoting, the expected cell count, a complete key, valid timestamps and numeric measures.
    With ``measure_type="string"``, measures keep their original formatting.
    """
    return _parse_valid_lines(
        _validate_standard_lines(lines), _get_identity_columns(lines), measure_type
    )


def bad_lines(lines: DataFrame) -> DataFrame:
    """Return the invalid lines of standard-header files with their ``problem``, ignoring blank and header lines."""
    is_invalid = F.col("problem").isNotNull() & ~F.col("line").isin("", STANDARD_HEADER)
    return (
        _validate_standard_lines(lines)
        .filter(is_invalid)
        .select(*_get_identity_columns(lines), "line", "problem")
    )


def is_segment(time_range: TimeRange | None = None, prefix: str = PREFIX) -> Column:
    """Check whether ``file_name`` is a segment name and, if ``time_range`` is given, encodes an overlapping range."""
    start, end = parse_segment_range("file_name", prefix)
    return time_range.overlaps(start, end) if time_range else start.isNotNull()


def read_segments(
    lines: DataFrame, time_range: TimeRange | None = None, prefix: str = PREFIX
) -> DataFrame:
    """Parse the valid lines of files matching ``is_segment``. Files are selected by name only and read in full."""
    return read_readings_csv(lines.filter(is_segment(time_range, prefix)))


def union_by_header(lines: DataFrame) -> DataFrame:
    """Union the valid lines of all files whose header has the key columns and no duplicates, in any column order.

    Cells are mapped to columns using each file's own header. Missing columns are null, and columns outside
    the readings schema are ignored.
    """
    has_unique_columns = "size(array_distinct(_names)) = size(_names)"
    is_valid_header = " AND ".join(
        [
            has_unique_columns,
            *(
                f"array_contains(_names, '{CSV_NAMES[column]}')"
                for column in READING_KEY
            ),
        ]
    )
    with_valid_header = with_columns_once(
        lines, {"_names": split_cells(F.col("header"))}
    ).filter(is_valid_header)
    column_indexes = {
        column: f"int(array_position(_names, '{name}')) - 1"
        for column, name in CSV_NAMES.items()
    }
    return _parse_valid_lines(
        _validate_lines(with_valid_header, column_indexes, "size(_names)"),
        _get_identity_columns(lines),
        "double",
    )


def _validate_standard_lines(lines: DataFrame) -> DataFrame:
    column_indexes = {column: index for index, column in enumerate(CSV_NAMES)}
    return _validate_lines(
        lines.filter(F.col("header") == STANDARD_HEADER),
        column_indexes,
        len(column_indexes),
    )


def _validate_lines(
    lines: DataFrame, column_indexes: Mapping[str, str | int], num_columns: str | int
) -> DataFrame:
    """Extract cells into string columns (null if empty) and record the first failed check, if any, in ``problem``."""
    with_cells = with_columns_once(lines, {"_cells": split_cells(F.col("line"))})
    raw_values = with_cells.selectExpr(
        "*",
        *(
            f"nullif(get(_cells, {index}), '') AS {name}"
            for name, index in column_indexes.items()
        ),
    )
    error_conditions = {
        "bad_quoting": F.isnull("_cells"),
        "wrong_cell_count": F.expr(f"size(_cells) != {num_columns}"),
        "incomplete_key": ~all_not_null(*READING_KEY),
        **{
            f"bad_{name}": all_not_null(name) & F.isnull(parse_time(name))
            for name in TIME_COLUMNS
        },
        **{f"bad_{name}": ~is_numeric(name) for name in MEASURE_COLUMNS},
    }
    first_error = F.coalesce(
        *(
            F.when(condition, error_code)
            for error_code, condition in error_conditions.items()
        )
    )
    return with_columns_once(raw_values, {"problem": first_error})


def _parse_valid_lines(
    validated_lines: DataFrame, identity_columns: list[str], measure_type: str
) -> DataFrame:
    return validated_lines.filter("problem IS NULL").selectExpr(
        *identity_columns,
        *LAMP,
        *(f"try_cast({name} AS TIMESTAMP_NTZ) AS {name}" for name in TIME_COLUMNS),
        *(f"try_cast({name} AS {measure_type}) AS {name}" for name in MEASURE_COLUMNS),
    )


def _get_identity_columns(lines: DataFrame) -> list[str]:
    return [name for name in lines.columns if name not in ("header", "line")]


def _strip_carriage_return(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)
