"""Expressions for wall-clock timestamps without a time zone (``timestamp_ntz``).

``date_trunc``, ``date_format`` and ``timestampdiff`` convert through the session time zone and shift timestamps that
fall in a daylight-saving gap. The expressions here are independent of the session time zone.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400


def time_literal(value: datetime) -> Column:
    """Convert a datetime to a ``timestamp_ntz`` literal; ``F.lit`` would interpret it in the system time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def time_pattern(date_separator: str) -> str:
    """Return the regex for ``yyyy-MM-dd HH:mm:ss`` with the given date separator."""
    date_pattern = date_separator.join(["(?!0000)[0-9]{4}", "[0-9]{2}", "[0-9]{2}"])
    return date_pattern + " [0-9]{2}:[0-9]{2}:[0-9]{2}"


def parse_time(sql_expr: str, date_separator: str = "-") -> Column:
    """Parse a string column or SQL expression strictly as ``yyyy-MM-dd HH:mm:ss``. Return null if invalid."""
    well_formed = rf"{sql_expr} RLIKE r'\A{time_pattern(date_separator)}\z'"
    normalized = (
        sql_expr
        if date_separator == "-"
        else f"replace({sql_expr}, '{date_separator}', '-')"
    )
    return F.expr(
        f"CASE WHEN {well_formed} THEN try_cast({normalized} AS TIMESTAMP_NTZ) END"
    )


def floor_day(time: Column) -> Column:
    """Truncate a timestamp to the start of its day."""
    return time.cast("date").cast("timestamp_ntz")


def floor_hour(time: Column) -> Column:
    """Truncate a timestamp to the start of its hour."""
    return floor_day(time) + F.hour(time).cast("interval hour")


def add_seconds(time: Column, seconds: Column | int) -> Column:
    """Add ``seconds``, which may be negative, to a timestamp."""
    return time + F.lit(seconds).cast("interval second")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return (end - start).cast("bigint")


def epoch_seconds(time: Column) -> Column:
    """Return the seconds since 1970-01-01 00:00:00, without time zone conversion."""
    return seconds_between(time_literal(datetime(1970, 1, 1)), time)


# Calendar dimensions that reports group by, keyed by column name.
TIME_PARTS: dict[str, Callable[[Column], Column]] = {
    "event_year": F.year,
    "event_month": F.month,
    "event_date": F.to_date,
    "hour_start": floor_hour,
    "hour_of_day": F.hour,
}
