"""Source tables for the sixteen sheets of the reporting workbook.

Every sheet takes stored or unrounded readings and an optional selection of exact zone paths. Sheets with a
row filter also accept custom bounds.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame

from duskline.operators.averages import averages, stack_measures
from duskline.operators.boxes import box_summary, distinct_points
from duskline.operators.filters import MeasureRange, filter_time_range, filter_zones
from duskline.operators.joins import join_lookup
from duskline.operators.ordering import rank_by_mean
from duskline.operators.trends import fit_lines, add_confidence_band
from duskline.ranges import TimeRange
from duskline.schemas import LAMP
from duskline.scratch import materialize

Zones = Collection[str] | None

LAMP_HOUR = (*LAMP, "hour_start")

# Default sheet filters, which exclude unlit lamps and faulty sensors.
REPORT_PERIOD = TimeRange(datetime(2015, 3, 22), datetime(2016, 1, 5, 23, 59, 59))
WORKING_TEMPERATURE = MeasureRange("temperature", Decimal("19.6"), Decimal("62.0"))
WORKING_POWER_FACTOR = MeasureRange(
    "power_factor", Decimal("0.896"), Decimal("0.99985")
)
LIT_CURRENT = MeasureRange("current_amps", Decimal("0.2"), Decimal("2.75"))
ANY_CURRENT = MeasureRange("current_amps", Decimal("0"), Decimal("2.75"))

# Display order of the overview rows, top to bottom.
OVERVIEW_ORDER = (
    "record_count",
    "main_voltage",
    "current_amps",
    "power_factor",
    "metered_power",
    "temperature",
    "energy",
    "running_hours",
)


@dataclass(frozen=True)
class Filters:
    """Row filters for all sheets. A ``period`` of None disables the time filter."""

    period: TimeRange | None = REPORT_PERIOD
    temperature: MeasureRange = WORKING_TEMPERATURE
    power_factor: MeasureRange = WORKING_POWER_FACTOR
    lit_current: MeasureRange = LIT_CURRENT
    any_current: MeasureRange = ANY_CURRENT

    def within(self, bounds: MeasureRange) -> "Filters":
        """Return a copy with every filter on ``bounds.measure`` replaced by ``bounds``."""
        field_names = [
            name
            for name, value in vars(self).items()
            if getattr(value, "measure", None) == bounds.measure
        ]
        if not field_names:
            raise ValueError(f"No sheet filters on {bounds.measure}")
        return replace(self, **dict.fromkeys(field_names, bounds))


def all_averages(
    readings: DataFrame, zones: Zones = None, period: TimeRange | None = REPORT_PERIOD
) -> DataFrame:
    """Return the record count and all seven means per zone and hour of the inclusive ``period``, unpivoted in order."""
    filtered_df = filter_zones(
        filter_time_range(readings, period, closed=True) if period else readings, zones
    )
    return unpivot_overview(averages(filtered_df, ["zone_path", "hour_start"]))


def unpivot_overview(hours: DataFrame) -> DataFrame:
    """Unpivot the ``averages`` per zone and hour into overview rows."""
    renamed_df = hours.toDF(*(name.removeprefix("mean_") for name in hours.columns))
    return stack_measures(renamed_df, ["zone_path", "hour_start"], OVERVIEW_ORDER)


def current_by_lamp_over_time(readings: DataFrame, zones: Zones = None) -> DataFrame:
    """Compute mean current per lamp and calendar hour."""
    return _build_mean_sheet(readings, zones, LAMP_HOUR, "current_amps")


def power_factor_by_lamp_over_time(
    readings: DataFrame, zones: Zones = None
) -> DataFrame:
    """Compute mean power factor per lamp and calendar hour."""
    return _build_mean_sheet(readings, zones, LAMP_HOUR, "power_factor")


def power_by_lamp_over_time(readings: DataFrame, zones: Zones = None) -> DataFrame:
    """Compute mean metered power per lamp and calendar hour."""
    return _build_mean_sheet(readings, zones, LAMP_HOUR, "metered_power")


def temperature_by_lamp_over_time(
    readings: DataFrame, zones: Zones = None
) -> DataFrame:
    """Compute mean temperature per lamp and calendar hour."""
    return _build_mean_sheet(readings, zones, LAMP_HOUR, "temperature")


def voltage_by_lamp_over_time(readings: DataFrame, zones: Zones = None) -> DataFrame:
    """Compute mean mains voltage per lamp and calendar hour."""
    return _build_mean_sheet(readings, zones, LAMP_HOUR, "main_voltage")


def temperature_by_hour_of_day(readings: DataFrame, zones: Zones = None) -> DataFrame:
    """Compute mean temperature per zone and hour of day, weighting all readings equally."""
    return _build_mean_sheet(
        readings, zones, ["zone_path", "hour_of_day"], "temperature"
    )


def voltage_by_lamp_by_hour(readings: DataFrame, zones: Zones = None) -> DataFrame:
    """Compute mean mains voltage per lamp and hour of day."""
    return _build_mean_sheet(readings, zones, [*LAMP, "hour_of_day"], "main_voltage")


def driver_temp_by_lamp(
    readings: DataFrame, zones: Zones = None, within: MeasureRange = WORKING_TEMPERATURE
) -> DataFrame:
    """Compute box plot statistics for each lamp's driver (control gear) temperature."""
    return box_summary(
        _filter_readings(readings, zones, within), LAMP, "temperature"
    ).drop("mean", "stddev")


def power_factor_by_lamp(
    readings: DataFrame,
    zones: Zones = None,
    within: MeasureRange = WORKING_POWER_FACTOR,
) -> DataFrame:
    """Summarize each lamp's power factor (box plot, mean, stddev), ranked by mean per zone."""
    return _rank_box_summaries(
        _filter_readings(readings, zones, within), "power_factor"
    )


def power_by_lamp(
    readings: DataFrame,
    zones: Zones = None,
    within: MeasureRange = WORKING_POWER_FACTOR,
) -> DataFrame:
    """Summarize each lamp's power (box plot, mean, stddev) at a normal power factor, ranked by mean per zone."""
    return _rank_box_summaries(
        _filter_readings(readings, zones, within), "metered_power"
    )


def voltage_by_lamp(
    readings: DataFrame,
    zones: Zones = None,
    within: MeasureRange = WORKING_POWER_FACTOR,
) -> DataFrame:
    """Summarize each lamp's voltage (box plot, mean, stddev) at a normal power factor, ranked by mean per zone."""
    return _rank_box_summaries(
        _filter_readings(readings, zones, within), "main_voltage"
    )


def temp_vs_current(
    readings: DataFrame, zones: Zones = None, within: MeasureRange = LIT_CURRENT
) -> DataFrame:
    """Return current vs. temperature for lit lamps, with lamps ranked by mean voltage per zone."""
    lit = _filter_readings(readings, zones, within)
    return ranked_points(lit, voltage_ranks(lit), "current_amps")


def temp_vs_power(
    readings: DataFrame, zones: Zones = None, within: MeasureRange = LIT_CURRENT
) -> DataFrame:
    """Return power vs. temperature for lit lamps, each with its voltage rank, trend line and 95% confidence band."""
    lit = _filter_readings(readings, zones, within)
    return ranked_power_trends(lit, voltage_ranks(lit))


def temp_vs_voltage(
    readings: DataFrame, zones: Zones = None, within: MeasureRange = LIT_CURRENT
) -> DataFrame:
    """Return mains voltage vs. temperature for lit lamps, with lamps ranked by mean voltage per zone."""
    lit = _filter_readings(readings, zones, within)
    return ranked_points(lit, voltage_ranks(lit), "main_voltage")


def voltage_vs_current(
    readings: DataFrame, zones: Zones = None, within: MeasureRange = ANY_CURRENT
) -> DataFrame:
    """Return mains voltage vs. current for every lamp, lit or not."""
    return distinct_points(
        _filter_readings(readings, zones, within),
        LAMP,
        ["current_amps", "main_voltage"],
    )


def voltage_ranks(readings: DataFrame) -> DataFrame:
    """Rank lamps by mean voltage per zone. Lamps with no scatter points still occupy a rank."""
    ranks = rank_by_mean(
        averages(readings, LAMP, ["main_voltage"]),
        "mean_main_voltage",
        by=["zone_path"],
    )
    return ranks.select(*LAMP, "lamp_rank")


def ranked_points(lit: DataFrame, ranks: DataFrame, measure: str) -> DataFrame:
    """Return the distinct points of ``measure`` vs. temperature, joined to ``voltage_ranks``."""
    return join_lookup(
        distinct_points(lit, LAMP, ["temperature", measure]), ranks, LAMP
    )


def ranked_power_trends(lit: DataFrame, ranks: DataFrame) -> DataFrame:
    """Return power vs. temperature points with their lamps' ``voltage_ranks``, trend lines and confidence bands."""
    axes = ("temperature", "metered_power")
    points = distinct_points(lit, LAMP, axes)
    # Join the trend lines to the ranks first: AQE can split a skewed lamp key in one join, but not in two in a row.
    trend_lines = fit_lines(points, LAMP, *axes).join(ranks, list(LAMP))
    points_with_bands = add_confidence_band(points, trend_lines, LAMP, "temperature")
    return points_with_bands.select(
        *LAMP, *axes, "lamp_rank", "fit", "band_low", "band_high"
    )


def _filter_readings(
    readings: DataFrame, zones: Zones, within: MeasureRange
) -> DataFrame:
    return filter_zones(readings, zones).filter(within.closed())


def _build_mean_sheet(
    readings: DataFrame, zones: Zones, by: Sequence[str], measure: str
) -> DataFrame:
    return averages(filter_zones(readings, zones), by, [measure]).drop("record_count")


def _rank_box_summaries(readings: DataFrame, measure: str) -> DataFrame:
    # Ranking scans its input twice, first to sample it. Materialize one row per lamp to avoid rescanning all points.
    return rank_by_mean(
        materialize(box_summary(readings, LAMP, measure)), "mean", by=["zone_path"]
    )
