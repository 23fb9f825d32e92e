"""The workbook as a whole: its dashboard, its controls and labels, and refreshing all its sheets."""

from collections.abc import Callable
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duskline.concurrency import run_concurrently
from duskline.folders import Folder
from duskline.functions.numbers import format_measure
from duskline.operators.averages import (
    merge_partial_sums,
    averages,
    averages_from_sums,
    partial_sums,
    stack_measures,
)
from duskline.operators.boxes import (
    BOX_COLUMNS,
    box_points,
    box_summary,
    distinct_points,
    remove_outliers_iteratively,
)
from duskline.operators.filters import all_not_null, filter_zones
from duskline.operators.ordering import rank_by_mean
from duskline.operators.readings import union_batches
from duskline.operators.trends import compute_linear_trend
from duskline.plans import sheets
from duskline.plans.sheets import Filters
from duskline.schemas import GAUGE_COLUMNS, LAMP
from duskline.scratch import materialized

Sheet = Callable[[DataFrame], DataFrame]

# The sheets of one measure per lamp and hour.
_TIME_SERIES_SHEETS = {
    sheets.current_by_lamp_over_time: "current_amps",
    sheets.power_factor_by_lamp_over_time: "power_factor",
    sheets.power_by_lamp_over_time: "metered_power",
    sheets.temperature_by_lamp_over_time: "temperature",
    sheets.voltage_by_lamp_over_time: "main_voltage",
}

SHEETS: tuple[Sheet, ...] = (
    sheets.all_averages,
    *_TIME_SERIES_SHEETS,
    sheets.temperature_by_hour_of_day,
    sheets.voltage_by_lamp_by_hour,
    sheets.driver_temp_by_lamp,
    sheets.power_factor_by_lamp,
    sheets.power_by_lamp,
    sheets.voltage_by_lamp,
    sheets.temp_vs_current,
    sheets.temp_vs_power,
    sheets.temp_vs_voltage,
    sheets.voltage_vs_current,
)

# The row filter of the box plot sheet of each measure.
_BOX_FILTERS = {
    "temperature": sheets.WORKING_TEMPERATURE,
    "power_factor": sheets.WORKING_POWER_FACTOR,
    "metered_power": sheets.WORKING_POWER_FACTOR,
    "main_voltage": sheets.WORKING_POWER_FACTOR,
}


def refresh_workbook(
    readings: DataFrame,
    path: str,
    zones: sheets.Zones = None,
    filters: Filters = Filters(),
) -> DataFrame:
    """Replace the table ``<path>/<sheet>`` of every sheet, and return each ``sheet`` with its ``row_count``.

    All sheets see one state of the store: readings from files keep to the files that they were opened with, and
    any others are copied first. The seven sheets of one gauge's means come from one table of sums per lamp and hour,
    and the scatter sheets of lit lamps share their readings and ranks.
    """
    spark = readings.sparkSession
    for sheet in SHEETS:
        Folder(spark, f"{path}/{sheet.__name__}").check_replaceable()

    with ExitStack() as scratch:

        def kept(rows: DataFrame) -> DataFrame:
            return scratch.enter_context(materialized(rows))

        def refresh(sheet: Sheet) -> DataFrame:
            name, table = sheet.__name__, plans[sheet]()
            table.write.mode("overwrite").parquet(f"{path}/{name}")
            stored = spark.read.schema(table.schema).parquet(f"{path}/{name}")
            return stored.selectExpr(f"'{name}' AS sheet", "count(*) AS row_count")

        chosen = filter_zones(readings, zones)
        frozen = chosen if readings.inputFiles() else kept(chosen)
        groups = run_concurrently(
            spark,
            lambda group: group(frozen, filters, kept),
            (_mean_sheets, _point_sheets),
        )
        plans = groups[0] | groups[1]
        return union_batches(*run_concurrently(spark, refresh, SHEETS))


def _mean_sheets(
    readings: DataFrame, filters: Filters, kept: Sheet
) -> dict[Sheet, Callable[[], DataFrame]]:
    hourly = kept(
        merge_partial_sums(
            partial_sums(readings, sheets.LAMP_HOUR, GAUGE_COLUMNS), sheets.LAMP_HOUR
        )
    )

    def over_time(measure: str) -> DataFrame:
        return averages_from_sums(hourly, readings).select(
            *sheets.LAMP_HOUR, f"mean_{measure}"
        )

    def daily_curve(measure: str, *groups: str) -> DataFrame:
        by = [*groups, "hour_of_day"]
        sums = merge_partial_sums(
            hourly.withColumn("hour_of_day", F.hour("hour_start")), by
        )
        return averages_from_sums(sums, readings).select(*by, f"mean_{measure}")

    def overview() -> DataFrame:
        # The period may begin or end inside an hour, so the sums of whole hours do not serve here.
        by = ["zone_path", "hour_start"]
        in_period = (
            readings.filter(filters.period.closed()) if filters.period else readings
        )
        return sheets.unpivot_overview(
            averages_from_sums(
                merge_partial_sums(partial_sums(in_period, by), by), readings
            )
        )

    return {
        sheets.all_averages: overview,
        **{
            sheet: partial(over_time, measure)
            for sheet, measure in _TIME_SERIES_SHEETS.items()
        },
        sheets.temperature_by_hour_of_day: partial(
            daily_curve, "temperature", "zone_path"
        ),
        sheets.voltage_by_lamp_by_hour: partial(daily_curve, "main_voltage", *LAMP),
    }


def _point_sheets(
    readings: DataFrame, filters: Filters, kept: Sheet
) -> dict[Sheet, Callable[[], DataFrame]]:
    plotted = ("temperature", "current_amps", "metered_power", "main_voltage")
    lit = kept(readings.filter(filters.lit_current.closed()).select(*LAMP, *plotted))
    ranks = kept(sheets.voltage_ranks(lit))
    bounds = {
        sheets.driver_temp_by_lamp: filters.temperature,
        sheets.power_factor_by_lamp: filters.power_factor,
        sheets.power_by_lamp: filters.power_factor,
        sheets.voltage_by_lamp: filters.power_factor,
        sheets.voltage_vs_current: filters.any_current,
    }
    return {
        **{
            sheet: partial(sheet, readings, within=within)
            for sheet, within in bounds.items()
        },
        sheets.temp_vs_current: partial(
            sheets.ranked_points, lit, ranks, "current_amps"
        ),
        sheets.temp_vs_power: partial(sheets.ranked_power_trends, lit, ranks),
        sheets.temp_vs_voltage: partial(
            sheets.ranked_points, lit, ranks, "main_voltage"
        ),
    }


def zone_overview(
    readings: DataFrame, zones: sheets.Zones = None, filters: Filters = Filters()
) -> DataFrame:
    """The dashboard's panels 'averages', 'power' and 'scatter' in one long table, for one zone selection.

    The dashboard labels lamps by name alone, so lamps of one name in several chosen zones are drawn as one.
    """
    chosen = filter_zones(readings, zones)
    metered = chosen.filter(
        filters.power_factor.closed() & all_not_null("metered_power")
    )
    boxes = rank_by_mean(box_summary(metered, ["lamp_name"], "metered_power"), "mean")
    items = ["mean", "stddev", "rank", *BOX_COLUMNS]
    points = distinct_points(
        chosen.filter(filters.any_current.closed()),
        ["lamp_name"],
        ["current_amps", "main_voltage"],
    )
    panels = {
        "averages": sheets.all_averages(chosen, period=filters.period),
        "power": stack_measures(
            boxes.withColumnRenamed("lamp_rank", "rank"), ["lamp_name"], items
        ),
        "scatter": points.selectExpr(
            "lamp_name",
            "'point' AS measure",
            "double(current_amps) AS x",
            "double(main_voltage) AS amount",
        ),
    }
    marks = union_batches(
        *(rows.withColumn("panel", F.lit(name)) for name, rows in panels.items())
    )
    item = F.col("measure").alias("item")
    return marks.select(
        "panel", "zone_path", "hour_start", "lamp_name", item, "x", "amount"
    )


def get_box_plot_points(readings: DataFrame) -> DataFrame:
    """The points under the boxes of all four box plot sheets, with those beyond the whiskers marked."""
    points = [
        F.when(within.closed(), F.col(measure).cast("decimal(12,6)")).alias(measure)
        for measure, within in _BOX_FILTERS.items()
    ]
    return box_points(
        readings.unpivot(list(LAMP), points, "measure", "point"),
        [*LAMP, "measure"],
        "point",
    )


def compute_lamp_voltage_band(readings: DataFrame) -> DataFrame:
    """Each lamp's normal voltage band: its points on the voltage sheet, with outliers removed until none is left."""
    return remove_outliers_iteratively(
        readings.filter(sheets.WORKING_POWER_FACTOR.closed()), LAMP, "main_voltage"
    )


def compute_power_trends(readings: DataFrame) -> DataFrame:
    """The coefficients of the lines that the sheet of power against temperature draws."""
    axes = ("temperature", "metered_power")
    return compute_linear_trend(
        distinct_points(readings.filter(sheets.LIT_CURRENT.closed()), LAMP, axes),
        LAMP,
        *axes,
    )


def rank_lamps(readings: DataFrame, measure: str = "main_voltage") -> DataFrame:
    """All lamp names of the fleet in order of a measure's mean. Equal names in different zones are one."""
    means = averages(readings, ["lamp_name"], [measure]).drop("record_count")
    return rank_by_mean(means, f"mean_{measure}")


def get_zone_filter_options(readings: DataFrame) -> DataFrame:
    """The zones that a sheet's zone control offers: those with a reading that passes its other filter."""
    filters = {
        "none": F.lit(True),
        "time": sheets.REPORT_PERIOD.closed(),
        "temperature": sheets.WORKING_TEMPERATURE.closed(),
        "power_factor": sheets.WORKING_POWER_FACTOR.closed(),
        "current_lit": sheets.LIT_CURRENT.closed(),
        "current_any": sheets.ANY_CURRENT.closed(),
    }
    zones = readings.groupBy("zone_path").agg(
        *(F.bool_or(test).alias(name) for name, test in filters.items())
    )
    offers = zones.unpivot("zone_path", list(filters), "filter_name", "offered")
    return offers.filter("offered").select("filter_name", "zone_path")


def format_hourly_means(readings: DataFrame) -> DataFrame:
    """The overview's labels: mean current and power factor per zone and hour, as text with three decimals."""
    return averages(
        readings, ["zone_path", "hour_start"], ["current_amps", "power_factor"]
    ).select(
        "zone_path",
        "hour_start",
        format_measure("mean_current_amps").alias("current_label"),
        format_measure("mean_power_factor").alias("power_factor_label"),
    )
