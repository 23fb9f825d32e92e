"""Lamp history: daily usage, reporting gaps, forward-filled readings and device attribute changes."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from duskline.functions.times import HOUR_SECONDS, seconds_between
from duskline.operators.columns import stack
from duskline.operators.filters import all_not_null
from duskline.operators.ordering import add_row_numbers
from duskline.operators.timelines import (
    compute_activity_spans,
    forward_fill,
    find_inactivity_gaps,
)
from duskline.ranges import LOOK_BACK_SECONDS
from duskline.schemas import GAUGE_COLUMNS, READING_KEY, LAMP, READING_COLUMNS
from duskline.sources.replies import read_devices

_COUNTERS = ("energy", "hours")

# Contribution of one reading's counter deltas to the daily totals.
_COUNTER_DELTA_EXPRS = {
    "energy_used": "greatest(energy_step, 0)",
    "hours_run": "greatest(hours_step, 0)",
    "restart_count": "IF(energy_step < 0, 1, 0) + IF(hours_step < 0, 1, 0)",
    "stepping_readings": "IF(energy_step IS NULL AND hours_step IS NULL, 0, 1)",
}

_TRACKED_ATTRIBUTES = ("zone_path", "lamp_name", "category")


def compute_daily_energy_and_hours(readings: DataFrame) -> DataFrame:
    """Compute each lamp's daily energy use and running hours from the deltas of its two cumulative counters.

    A delta is attributed to the date of the later reading. A negative delta is a counter reset and adds no usage.
    Deltas are computed within each day first; only the delta across midnight needs the lamp's other days.
    """
    intraday_window = Window.partitionBy(*LAMP, "event_date").orderBy("event_time")
    cross_day_window = Window.partitionBy(*LAMP).orderBy("event_date")
    first_last_exprs = [
        F.expr(
            f"{agg_func}({counter}, event_time) FILTER (WHERE {counter} IS NOT NULL) AS {prefix}_{counter}"
        )
        for counter in _COUNTERS
        for prefix, agg_func in (("first", "min_by"), ("last", "max_by"))
    ]
    daily_totals = (
        readings.filter("energy IS NOT NULL OR running_hours IS NOT NULL")
        .selectExpr(
            *READING_KEY,
            "date(event_time) AS event_date",
            "energy",
            "bigint(running_hours) AS hours",
        )
        .withColumns(
            {
                f"{counter}_step": _step(counter, counter, intraday_window)
                for counter in _COUNTERS
            }
        )
        .groupBy(*LAMP, "event_date")
        .agg(
            *first_last_exprs,
            *(
                F.expr(f"sum({expr}) AS {name}")
                for name, expr in _COUNTER_DELTA_EXPRS.items()
            ),
        )
    )
    overnight_deltas = {
        f"{counter}_step": _step(
            f"first_{counter}", f"last_{counter}", cross_day_window
        )
        for counter in _COUNTERS
    }
    return (
        daily_totals.withColumns(overnight_deltas)
        .selectExpr(
            *LAMP,
            "event_date",
            *(
                f"{name} + {expr} AS {name}"
                for name, expr in _COUNTER_DELTA_EXPRS.items()
            ),
        )
        .filter("stepping_readings > 0")
        .drop("stepping_readings")
        .withColumn("energy_used", F.col("energy_used").cast("decimal(18,1)"))
    )


def _step(current_col: str, previous_col: str, window: WindowSpec) -> Column:
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return F.col(current_col) - F.last(previous_col, ignorenulls=True).over(
        preceding_window
    )


def find_reporting_gaps(
    readings: DataFrame, threshold_seconds: int = LOOK_BACK_SECONDS
) -> DataFrame:
    """Find gaps between a lamp's readings longer than ``threshold_seconds``, by default the load look-back window."""
    gaps = find_inactivity_gaps(
        compute_activity_spans(readings, LAMP, "event_time", threshold_seconds),
        LAMP,
        threshold_seconds,
    )
    start = F.col("last_seen")
    end = F.col("seen_again")
    return gaps.filter(end.isNotNull()).select(
        *LAMP,
        start.alias("gap_start"),
        end.alias("gap_end"),
        seconds_between(start, end).alias("gap_seconds"),
    )


def forward_fill_readings(
    readings: DataFrame, max_age_seconds: int = HOUR_SECONDS
) -> DataFrame:
    """Forward-fill each lamp's missing gauge values, recording the number filled per row in ``filled``.

    Lamps report their measures at different times, so few stored readings have both values that a scatter sheet
    needs. This output can be used instead. Counters are not filled, since a stale count would be incorrect.
    """
    non_null_count = F.expr(
        " + ".join(f"int({name} IS NOT NULL)" for name in GAUGE_COLUMNS)
    )
    timeline = readings.withColumns(
        {"instant": F.col("event_time"), "measured": non_null_count}
    )
    filled = forward_fill(timeline, LAMP, GAUGE_COLUMNS, max_age_seconds)
    return filled.select(
        *READING_COLUMNS, (non_null_count - F.col("measured")).alias("filled")
    )


def detect_device_changes(listings: DataFrame) -> DataFrame:
    """Detect name, zone and category changes between consecutive listings of each device.

    Readings are keyed by zone and name, so every such change splits or ends a lamp's stored history.
    """
    snapshots = (
        read_devices(listings)
        .filter(all_not_null("device_id"))
        .groupBy("device_id", "fetched_at", "listing_id")
        .agg(F.max_by(F.struct(*_TRACKED_ATTRIBUTES), "position").alias("new"))
    )
    numbered = add_row_numbers(
        snapshots, ["device_id", "fetched_at", "listing_id"], "place"
    )
    previous = numbered.selectExpr("device_id", "place + 1 AS place", "new AS old")
    attribute_exprs = [
        (f"'{name}'", f"old.{name}", f"new.{name}") for name in _TRACKED_ATTRIBUTES
    ]
    return (
        numbered.join(previous, ["device_id", "place"])
        .select("*", stack(["attribute", "old_value", "new_value"], attribute_exprs))
        .filter("old_value IS DISTINCT FROM new_value")
        .select(
            "device_id",
            "listing_id",
            "attribute",
            "fetched_at",
            "old_value",
            "new_value",
        )
    )
