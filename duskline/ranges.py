"""Time ranges and the logic that resolves one from a load's arguments and run time."""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from duskline.functions.times import time_literal, time_pattern

# Lookback window for scheduled loads, so that late-arriving samples are still picked up.
LOOK_BACK = timedelta(hours=24)
LOOK_BACK_SECONDS = int(LOOK_BACK.total_seconds())

# Default start for a backfill that specifies only an end time.
HISTORY_START = datetime(2015, 1, 1)


@dataclass(frozen=True)
class TimeRange:
    """A wall-clock time range with ``start <= end``. The caller decides whether the end is inclusive."""

    start: datetime
    end: datetime

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"The range ends at {self.end}, before its start at {self.start}"
            )

    @property
    def label(self) -> str:
        """The range formatted for use in a file name."""
        return f"{self.start:%Y%m%d%H%M%S}-{self.end:%Y%m%d%H%M%S}"

    def closed(self, column: str = "event_time") -> Column:
        """Return the predicate ``start <= column <= end``, used by stores and reports."""
        return F.col(column).between(time_literal(self.start), time_literal(self.end))

    def half_open(self, column: str = "event_time") -> Column:
        """Return the predicate ``start <= column < end``, used when loading logs."""
        return (F.col(column) >= time_literal(self.start)) & (
            F.col(column) < time_literal(self.end)
        )

    def dates_among(self, dates: Iterable[str]) -> list[str]:
        """Filter ``yyyy-MM-dd`` dates to those that overlap the closed range."""
        start_date = self.start.date().isoformat()
        end_date = self.end.date().isoformat()
        return [date for date in dates if start_date <= date <= end_date]

    def overlaps(self, start: Column, end: Column) -> Column:
        """Check whether another range overlaps this one. Sharing only a boundary does not count."""
        return (end > time_literal(self.start)) & (start < time_literal(self.end))


@dataclass(frozen=True)
class LoadRequest:
    """Parameters of a single load: its run time, its time range, and whether it is scheduled or a backfill."""

    as_of: datetime
    span: TimeRange
    scheduled: bool


def resolve_load_request(
    as_of: datetime,
    from_text: str | None = None,
    to_text: str | None = None,
    look_back: timedelta = LOOK_BACK,
) -> LoadRequest:
    """Validate a load's time bounds and fill in missing ones based on the run time ``as_of``.

    With no bounds, the load is scheduled and covers the ``look_back`` before the last full hour. With only an end,
    it starts at ``HISTORY_START``; with only a start, it ends at the last full hour. If that default would invert
    the range, the range is empty. Malformed timestamps or reversed explicit bounds raise ``ValueError``.
    """
    last_hour = as_of.replace(minute=0, second=0, microsecond=0)
    start, end = (
        parse_timestamp_argument(text) if text else None
        for text in (from_text, to_text)
    )
    if start and end:
        time_range = TimeRange(start, end)
    elif start:
        time_range = TimeRange(start, max(start, last_hour))
    elif end:
        time_range = TimeRange(min(HISTORY_START, end), end)
    else:
        time_range = TimeRange(last_hour - look_back, last_hour)
    return LoadRequest(as_of, time_range, scheduled=not (start or end))


def parse_timestamp_argument(text: str) -> datetime:
    """Parse a timestamp that must match ``yyyy/MM/dd HH:mm:ss`` exactly."""
    if not re.fullmatch(time_pattern("/"), text):
        raise ValueError(f"{text!r} is not written as yyyy/MM/dd HH:mm:ss")
    try:
        return datetime.strptime(text, "%Y/%m/%d %H:%M:%S")
    except ValueError as error:
        raise ValueError(f"{text!r} is not a real date and time") from error
