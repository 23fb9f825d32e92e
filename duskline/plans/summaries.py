"""Rollups of the readings by zone and calendar period."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from duskline.operators.averages import averages, dimensions, scaled_measure_sql, total
from duskline.operators.joins import join_lookup
from duskline.plans.loads import Store
from duskline.ranges import TimeRange
from duskline.schemas import LAMP, MEASURE_COLUMNS
from duskline.stores.partitioned import DailyTable

_ZONE_HOUR_KEY = ("zone_path", "hour_start")
_HOURLY_AVERAGES_SCHEMA = StructType(
    [
        StructField("zone_path", StringType()),
        StructField("hour_start", TimestampNTZType()),
        StructField("record_count", LongType()),
        *(StructField(f"mean_{measure}", DoubleType()) for measure in MEASURE_COLUMNS),
    ]
)


def compute_hourly_zone_averages(readings: DataFrame) -> DataFrame:
    """Compute the record count and all seven means per zone and hour, in wide format."""
    return averages(readings, _ZONE_HOUR_KEY)


def get_averages_table(spark: SparkSession, path: str) -> DailyTable:
    """Return the table that persists ``compute_hourly_zone_averages`` so dashboards avoid scanning the readings."""
    return DailyTable(
        spark, path, _HOURLY_AVERAGES_SCHEMA, _ZONE_HOUR_KEY, "hour_start"
    )


def refresh_averages(table: DailyTable, store: Store, load_range: TimeRange) -> None:
    """Recompute from the store every hour that overlaps ``load_range``, leaving other hours unchanged."""
    refresh_range = TimeRange(
        load_range.start.replace(minute=0, second=0),
        load_range.end.replace(minute=59, second=59),
    )
    table.replace_range(
        compute_hourly_zone_averages(store.read(refresh_range)), refresh_range
    )


def compute_monthly_hour_profile(readings: DataFrame) -> DataFrame:
    """Compute mean temperature, voltage and power per zone, year, month and hour of day."""
    group_columns = ["zone_path", "event_year", "event_month", "hour_of_day"]
    return averages(
        readings, group_columns, ["temperature", "main_voltage", "metered_power"]
    )


def yearly_totals(readings: DataFrame) -> DataFrame:
    """Count the non-null lamp names and sum every measure per zone and year."""
    running_hours_sum = F.sum("running_hours").alias("sum_running_hours")
    sums = [
        running_hours_sum if measure == "running_hours" else total(readings, measure)
        for measure in MEASURE_COLUMNS
    ]
    by_zone_year = readings.groupBy(*dimensions(["zone_path", "event_year"]))
    return by_zone_year.agg(F.count("lamp_name").alias("name_count"), *sums)


def count_distinct_voltages(readings: DataFrame) -> DataFrame:
    """Compute the exact distinct voltage count for each lamp and for its zone."""
    voltage_counts = readings.groupBy(*LAMP, "main_voltage").count()
    lamp_counts = voltage_counts.groupBy(*LAMP).agg(
        F.sum("count").alias("record_count"),
        F.count("main_voltage").alias("lamp_voltages"),
    )
    zone_counts = readings.groupBy("zone_path").agg(
        F.count_distinct("main_voltage").alias("zone_voltages")
    )
    return join_lookup(lamp_counts, zone_counts, ["zone_path"])


def compute_zone_subtree_averages(readings: DataFrame) -> DataFrame:
    """Compute daily counts and means for every zone path and each of its ancestors, up to the whole fleet.

    Readings are pre-aggregated to sums and counts per zone and day before being exploded to the ancestor levels.
    """
    partial_aggs, means = {"record_count": "count(*)"}, []
    for name in MEASURE_COLUMNS:
        scaled_sql, scale_factor = scaled_measure_sql(readings, name)
        partial_aggs |= {
            f"sum_{name}": f"sum({scaled_sql})",
            f"count_{name}": f"count({name})",
        }
        means.append(
            F.expr(
                f"try_divide(sum(sum_{name}), double(sum(count_{name})) * {scale_factor}) AS mean_{name}"
            )
        )
    return (
        readings.groupBy(*dimensions([*LAMP, "event_date"]))
        .agg(
            *(F.expr(f"{agg_sql} AS {name}") for name, agg_sql in partial_aggs.items())
        )
        .groupBy("zone_path", "event_date")
        .agg(
            F.count("*").alias("lamp_count"),
            *(F.expr(f"sum({name}) AS {name}") for name in partial_aggs),
        )
        .selectExpr("*", "explode(sequence(1, size(split(zone_path, '/')))) AS depth")
        .groupBy(
            F.expr("substring_index(zone_path, '/', depth) AS subtree"),
            "event_date",
            "depth",
        )
        .agg(
            F.sum("lamp_count").alias("lamp_count"),
            F.sum("record_count").alias("record_count"),
            *means,
        )
    )
