"""Build and parse segment names, ``<prefix>-<start>-<end>.csv``, which encode a CSV file's time range."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from duskline.functions.times import (
    DAY_SECONDS,
    HOUR_SECONDS,
    add_seconds,
    floor_day,
    floor_hour,
    parse_time,
)

# Default prefix for segment file names.
PREFIX = "lamps"


def segment_name(start: Column, end: Column, prefix: str = PREFIX) -> Column:
    """Build the segment name for ``[start, end)``, with both bounds formatted as ``yyyyMMddHHmmss``."""
    start_text, end_text = (
        F.translate(time.cast("string"), "-: ", "") for time in (start, end)
    )
    return F.concat(
        F.lit(f"{prefix}-"), start_text, F.lit("-"), end_text, F.lit(".csv")
    )


def hourly_segment(time: Column, prefix: str = PREFIX) -> Column:
    """Build the segment name for the hour containing ``time``."""
    return segment_name(
        floor_hour(time), add_seconds(floor_hour(time), HOUR_SECONDS), prefix
    )


def daily_segment(time: Column) -> Column:
    """Build the segment name for the calendar day containing ``time``."""
    return segment_name(floor_day(time), add_seconds(floor_day(time), DAY_SECONDS))


def segment_pattern(prefix: str) -> str:
    """Return the regex for a segment name, with the start and end timestamps as capture groups."""
    if not re.fullmatch(r"[\w-]+", prefix):
        raise ValueError(
            f"A segment prefix consists of letters, digits, '_' and '-', unlike {prefix!r}"
        )
    return rf"{prefix}-([0-9]{{14}})-([0-9]{{14}})\.csv"


def parse_segment_range(column: str, prefix: str = PREFIX) -> tuple[Column, Column]:
    """Parse the start and end timestamps from a file name. Both are null unless it is a valid segment name."""
    pattern = rf"\A{segment_pattern(prefix)}\z"
    start, end = (
        _parse_timestamp(f"regexp_extract({column}, r'{pattern}', {group})")
        for group in (1, 2)
    )
    return F.when(end.isNotNull(), start), F.when(start.isNotNull(), end)


def _parse_timestamp(sql_expr: str) -> Column:
    return parse_time(
        f"regexp_replace({sql_expr}, '(....)(..)(..)(..)(..)(..)', '$1-$2-$3 $4:$5:$6')"
    )
