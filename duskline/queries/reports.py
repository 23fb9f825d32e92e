"""Report queries over the stored readings: dashboard, rollups and column statistics."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from duskline.operators import readings as reading_steps
from duskline.operators.filters import MeasureRange
from duskline.plans import comparison, profiles, summaries, workbook
from duskline.plans.sheets import REPORT_PERIOD, Filters, Zones
from duskline.queries.workspace import Workspace
from duskline.ranges import TimeRange
from duskline.sources.tables import read_table

DASHBOARD_ZONES = ("Fleet/North/Pilot", "Fleet/Northwest")


def zone_overview(
    spark: SparkSession,
    data_dir: str,
    zones: Zones = DASHBOARD_ZONES,
    filters: Filters = Filters(),
) -> DataFrame:
    """Build the dashboard for the selected zones: hourly averages, power by lamp and voltage vs. current."""
    return workbook.zone_overview(
        read_table(spark, data_dir, "readings"), zones, filters
    )


def refresh_workbook(
    spark: SparkSession,
    data_dir: str,
    zones: Zones = None,
    filters: Filters = Filters(),
) -> DataFrame:
    """Write all sixteen sheet tables from one snapshot of the store and return their row counts."""
    path = Workspace(spark).path("workbook")
    return workbook.refresh_workbook(
        read_table(spark, data_dir, "readings"), path, zones, filters
    )


def compare_periods(
    spark: SparkSession, data_dir: str, zones: Zones = None
) -> DataFrame:
    """Compare each lit lamp's mean gauge values during and after the report period."""
    later_period = TimeRange(datetime(2016, 1, 6), datetime.max)
    lit_range = MeasureRange("power_factor", Decimal("0.896"), Decimal(1))
    return comparison.compare_periods(
        read_table(spark, data_dir, "readings"),
        REPORT_PERIOD,
        later_period,
        lit_range,
        zones=zones,
    )


def box_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data points for all four box plot sheets, with outliers flagged."""
    return workbook.get_box_plot_points(read_table(spark, data_dir, "readings"))


def linear_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress power on temperature for each lamp and return the slope, intercept and R-squared."""
    return workbook.compute_power_trends(read_table(spark, data_dir, "readings"))


def lamp_voltage_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each lamp's normal voltage band by iteratively removing outliers until none remain."""
    return workbook.compute_lamp_voltage_band(read_table(spark, data_dir, "readings"))


def rank_lamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank lamp names across the fleet by mean voltage."""
    return workbook.rank_lamps(read_table(spark, data_dir, "readings"))


def relevant_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the options for each sheet's zone filter."""
    return workbook.get_zone_filter_options(read_table(spark, data_dir, "readings"))


def format_hourly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format hourly mean current and power factor as labels for the overview."""
    return workbook.format_hourly_means(read_table(spark, data_dir, "readings"))


def monthly_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's hour-of-day profile by month to show seasonal variation."""
    return summaries.compute_monthly_hour_profile(
        read_table(spark, data_dir, "readings")
    )


def yearly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-null lamp names and sum each measure per zone and year."""
    return summaries.yearly_totals(read_table(spark, data_dir, "readings"))


def voltage_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct voltages reported by each lamp and by its zone."""
    return summaries.count_distinct_voltages(read_table(spark, data_dir, "readings"))


def zone_subtree_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily counts and means at every level of the zone hierarchy."""
    return summaries.compute_zone_subtree_averages(
        read_table(spark, data_dir, "readings")
    )


def metric_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the sparse readings from wide to long format, with one series per metric."""
    return reading_steps.unpivot_metrics(read_table(spark, data_dir, "readings"))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact statistics for each column of the readings table."""
    return profiles.profile_columns(read_table(spark, data_dir, "readings"))


def column_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts and medians for each column of the readings table."""
    return profiles.column_profile_approx(read_table(spark, data_dir, "readings"))


def zone_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of each measure per zone, for box plots over very large zones."""
    return profiles.zone_quartiles_approx(read_table(spark, data_dir, "readings"))
