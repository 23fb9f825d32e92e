"""Queries for the sixteen workbook sheets over the stored readings, optionally filtered by exact zone path."""

from pyspark.sql import DataFrame, SparkSession

from duskline.plans import sheets
from duskline.plans.sheets import Filters, Zones
from duskline.sources.tables import read_table


def all_averages(
    spark: SparkSession,
    data_dir: str,
    zones: Zones = None,
    filters: Filters = Filters(),
) -> DataFrame:
    """Compute the record count and the means of all seven measures per zone and hour of the report period."""
    return sheets.all_averages(
        read_table(spark, data_dir, "readings"), zones, filters.period
    )


def current_by_lamp_over_time(
    spark: SparkSession, data_dir: str, zones: Zones = None
) -> DataFrame:
    """Compute mean current per lamp and calendar hour."""
    return sheets.current_by_lamp_over_time(
        read_table(spark, data_dir, "readings"), zones
    )


def power_factor_by_lamp_over_time(
    spark: SparkSession, data_dir: str, zones: Zones = None
) -> DataFrame:
    """Compute mean power factor per lamp and calendar hour."""
    return sheets.power_factor_by_lamp_over_time(
        read_table(spark, data_dir, "readings"), zones
    )


def power_by_lamp_over_time(
    spark: SparkSession, data_dir: str, zones: Zones = None
) -> DataFrame:
    """Compute mean metered power per lamp and calendar hour."""
    return sheets.power_by_lamp_over_time(
        read_table(spark, data_dir, "readings"), zones
    )


def temperature_by_lamp_over_time(
    spark: SparkSession, data_dir: str, zones: Zones = None
) -> DataFrame:
    """Compute mean temperature per lamp and calendar hour."""
    return sheets.temperature_by_lamp_over_time(
        read_table(spark, data_dir, "readings"), zones
    )


def voltage_by_lamp_over_time(
    spark: SparkSession, data_dir: str, zones: Zones = None
) -> DataFrame:
    """Compute mean mains voltage per lamp and calendar hour."""
    return sheets.voltage_by_lamp_over_time(
        read_table(spark, data_dir, "readings"), zones
    )


def temperature_by_hour_of_day(
    spark: SparkSession, data_dir: str, zones: Zones = None
) -> DataFrame:
    """Compute mean temperature per zone and hour of day."""
    return sheets.temperature_by_hour_of_day(
        read_table(spark, data_dir, "readings"), zones
    )


def voltage_by_lamp_by_hour(
    spark: SparkSession, data_dir: str, zones: Zones = None
) -> DataFrame:
    """Compute mean voltage per lamp and hour of day."""
    return sheets.voltage_by_lamp_by_hour(
        read_table(spark, data_dir, "readings"), zones
    )


def driver_temp_by_lamp(
    spark: SparkSession,
    data_dir: str,
    zones: Zones = None,
    filters: Filters = Filters(),
) -> DataFrame:
    """Compute box plot statistics for each lamp's operating temperatures."""
    return sheets.driver_temp_by_lamp(
        read_table(spark, data_dir, "readings"), zones, filters.temperature
    )


def power_factor_by_lamp(
    spark: SparkSession,
    data_dir: str,
    zones: Zones = None,
    filters: Filters = Filters(),
) -> DataFrame:
    """Summarize and rank the lamps in each zone by power factor."""
    return sheets.power_factor_by_lamp(
        read_table(spark, data_dir, "readings"), zones, filters.power_factor
    )


def power_by_lamp(
    spark: SparkSession,
    data_dir: str,
    zones: Zones = None,
    filters: Filters = Filters(),
) -> DataFrame:
    """Summarize and rank the lamps in each zone by metered power."""
    return sheets.power_by_lamp(
        read_table(spark, data_dir, "readings"), zones, filters.power_factor
    )


def voltage_by_lamp(
    spark: SparkSession,
    data_dir: str,
    zones: Zones = None,
    filters: Filters = Filters(),
) -> DataFrame:
    """Summarize and rank the lamps in each zone by mains voltage."""
    return sheets.voltage_by_lamp(
        read_table(spark, data_dir, "readings"), zones, filters.power_factor
    )


def temp_vs_current(
    spark: SparkSession,
    data_dir: str,
    zones: Zones = None,
    filters: Filters = Filters(),
) -> DataFrame:
    """Return scatter plot points of current vs. temperature for lit lamps."""
    return sheets.temp_vs_current(
        read_table(spark, data_dir, "readings"), zones, filters.lit_current
    )


def temp_vs_power(
    spark: SparkSession,
    data_dir: str,
    zones: Zones = None,
    filters: Filters = Filters(),
) -> DataFrame:
    """Return scatter plot points of power vs. temperature for lit lamps, with trend lines and confidence bands."""
    return sheets.temp_vs_power(
        read_table(spark, data_dir, "readings"), zones, filters.lit_current
    )


def temp_vs_voltage(
    spark: SparkSession,
    data_dir: str,
    zones: Zones = None,
    filters: Filters = Filters(),
) -> DataFrame:
    """Return scatter plot points of voltage vs. temperature for lit lamps."""
    return sheets.temp_vs_voltage(
        read_table(spark, data_dir, "readings"), zones, filters.lit_current
    )


def voltage_vs_current(
    spark: SparkSession,
    data_dir: str,
    zones: Zones = None,
    filters: Filters = Filters(),
) -> DataFrame:
    """Return scatter plot points of voltage vs. current, including unlit lamps."""
    return sheets.voltage_vs_current(
        read_table(spark, data_dir, "readings"), zones, filters.any_current
    )
