"""Detect sensor, power supply and switching faults in the stored readings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duskline.functions.times import DAY_SECONDS, seconds_between
from duskline.operators.averages import dimensions
from duskline.operators.columns import stack
from duskline.operators.joins import join_lookup
from duskline.operators.timelines import find_flagged_runs
from duskline.schemas import (
    GAUGE_COLUMNS,
    LAMP,
    MIN_LIT_AMPS,
    MIN_LIT_WATTS,
    MEASURE_COLUMNS,
)
from duskline.scratch import materialize

# Whether the lamp is lit, based on power with a fallback to current; null if both are missing.
_IS_LIT_SQL = (
    f"coalesce(metered_power >= {MIN_LIT_WATTS}, current_amps >= {MIN_LIT_AMPS}) AS lit"
)


def check_sensor_health(readings: DataFrame, min_readings: int = 20) -> DataFrame:
    """Return the current health ``verdict`` for each lamp's sensors, since a failed or stuck sensor skews averages.

    A sensor is 'absent' if it is null in at least the lamp's last ``min_readings`` readings, and 'stuck' if at least
    that many of its latest values are equal; ``since`` is when that began. Otherwise it is 'ok' if its values have
    ever varied, and 'unproven' if not. A historically sparse sensor needs a longer gap to be 'absent'. Zero values and
    counters stay constant while a lamp is off, so they are 'stuck' only after more than a day.
    """

    def build_sensor_exprs(*templates: str) -> list[Column]:
        return [
            F.expr(template.format(name))
            for name in MEASURE_COLUMNS
            for template in templates
        ]

    last_value_exprs = build_sensor_exprs(
        "max_by({0}, event_time) FILTER (WHERE {0} IS NOT NULL) AS last_{0}"
    )
    last_time_exprs = build_sensor_exprs(
        "max(event_time) FILTER (WHERE {0} != last_{0}) AS differed_{0}",
        "max(event_time) FILTER (WHERE {0} IS NOT NULL) AS seen_{0}",
    )
    lamp_stats = readings.groupBy(*LAMP).agg(*last_value_exprs)
    lamp_stats = (
        join_lookup(readings, lamp_stats, LAMP).groupBy(*LAMP).agg(*last_time_exprs)
    )

    run_filter = "FILTER (WHERE {0} IS NOT NULL AND (differed_{0} IS NULL OR event_time > differed_{0}))"
    gap_filter = "FILTER (WHERE seen_{0} IS NULL OR event_time > seen_{0})"
    stat_templates = {
        "measure": "'{0}'",
        "value_count": "count({0})",
        "least_value": "double(min({0}))",
        "greatest_value": "double(max({0}))",
        "last_value": f"double(max({{0}}) {run_filter})",
        "run_count": f"count(*) {run_filter}",
        "run_start": f"min(event_time) {run_filter}",
        "run_end": "max(seen_{0})",
        "gap_count": f"count(*) {gap_filter}",
        "gap_start": f"min(event_time) {gap_filter}",
    }
    stacked = stack(
        list(stat_templates),
        [
            [template.format(name) for template in stat_templates.values()]
            for name in MEASURE_COLUMNS
        ],
    )
    sensor_stats = (
        join_lookup(readings, lamp_stats, LAMP)
        .groupBy(*LAMP)
        .agg(F.count("*").alias("record_count"), stacked)
    )

    # At the sensor's historical reporting rate, a gap this long has less than a 1 in 10,000 chance of occurring.
    is_unlikely_gap = "value_count = 0 OR pow(1 - try_divide(value_count, record_count - gap_count), gap_count) < 1e-4"
    is_zero_or_counter = (F.col("last_value") == 0) | ~F.col("measure").isin(
        *GAUGE_COLUMNS
    )
    exceeds_one_day = (
        seconds_between(F.col("run_start"), F.col("run_end")) > DAY_SECONDS
    )
    verdict = (
        F.when((F.col("gap_count") >= min_readings) & F.expr(is_unlikely_gap), "absent")
        .when(
            (F.col("run_count") >= min_readings)
            & (~is_zero_or_counter | exceeds_one_day),
            "stuck",
        )
        .when(F.expr("least_value < greatest_value"), "ok")
        .otherwise("unproven")
    )
    return sensor_stats.withColumn("verdict", verdict).selectExpr(
        *LAMP,
        "record_count",
        "measure",
        "value_count",
        "least_value",
        "greatest_value",
        "verdict",
        "CASE verdict WHEN 'absent' THEN gap_start WHEN 'stuck' THEN run_start END AS since",
    )


def detect_voltage_excursions(
    readings: DataFrame, low_volts: int = 207, high_volts: int = 253
) -> DataFrame:
    """Find each lamp's runs of voltage readings outside the supply tolerance, by default 230 V +/- 10%.

    ``ended_at`` is the time of the next in-range reading, or null. Zero volts is an outage and counts as out of range.
    """
    voltage_readings = readings.filter("main_voltage IS NOT NULL").withColumnRenamed(
        "event_time", "instant"
    )
    return find_flagged_runs(
        voltage_readings, LAMP, f"main_voltage NOT BETWEEN {low_volts} AND {high_volts}"
    ).withColumnsRenamed(
        {
            "run_start": "started_at",
            "run_end": "ended_at",
            "run_weight": "reading_count",
        }
    )


def detect_switching_faults(
    readings: DataFrame, agreement_percent: int = 80, window_days: int = 3
) -> DataFrame:
    """Find the days on which a lamp was lit in daytime or unlit at night, with the number of hours of each.

    No timetable is needed: an hour is night if at least ``agreement_percent`` of other lamps' hourly states are lit at
    that hour of day, within ``window_days`` on either side, and day if that share are unlit. Dusk and dawn are
    neither, and a one-night outage does not outweigh the other nights. A lamp is lit in an hour if most of its
    readings are.
    """
    lamp_hours = materialize(
        readings.selectExpr("*", _IS_LIT_SQL)
        .filter("lit IS NOT NULL")
        .groupBy(*dimensions([*LAMP, "event_date", "hour_of_day"]))
        .agg(F.expr("2 * count_if(lit) > count(*) AS lit"))
    )
    date_window = Window.orderBy(F.unix_date("event_date")).rangeBetween(
        -window_days, window_days
    )
    fleet_window = date_window.partitionBy("hour_of_day")
    lamp_window = date_window.partitionBy(*LAMP, "hour_of_day")
    fleet_votes = lamp_hours.groupBy("event_date", "hour_of_day").agg(
        F.sum(F.count("*")).over(fleet_window).alias("votes"),
        F.sum(F.count_if("lit")).over(fleet_window).alias("lit_votes"),
    )
    lamp_votes = lamp_hours.withColumns(
        {
            "own_votes": F.count("*").over(lamp_window),
            "own_lit": F.count_if("lit").over(lamp_window),
        }
    )
    peer_votes = F.col("votes") - F.col("own_votes")
    peer_lit_votes = F.col("lit_votes") - F.col("own_lit")
    opposing_votes = F.when(F.col("lit"), peer_votes - peer_lit_votes).otherwise(
        peer_lit_votes
    )
    return (
        join_lookup(lamp_votes, fleet_votes, ["event_date", "hour_of_day"])
        .filter(
            (peer_votes > 0) & (100 * opposing_votes >= agreement_percent * peer_votes)
        )
        .groupBy(*LAMP, "event_date")
        .agg(
            F.count_if("lit").alias("hours_lit_by_day"),
            F.expr("count_if(NOT lit) AS hours_dark_at_night"),
        )
    )


def check_timetable_compliance(
    readings: DataFrame, timetable: DataFrame, grace_seconds: int = 900
) -> DataFrame:
    """Count the readings checked against the zone's timetable, and the lit and unlit violations, per lamp and day.

    An entry is valid if ``off_at`` precedes ``on_at`` on the same date; the last valid entry per zone and date is
    used. Readings within ``grace_seconds`` of a switching time, or missing both power and current, are skipped.
    A day without an entry has null times and a ``judged_count`` of 0.
    """
    latest_entries = (
        timetable.filter("off_at < on_at AND date(off_at) = date(on_at)")
        .groupBy("zone_path", F.col("off_at").cast("date").alias("event_date"))
        .agg(
            *(
                F.max_by(time_col, "entry_id").alias(time_col)
                for time_col in ("off_at", "on_at")
            )
        )
    )
    lamp_states = readings.selectExpr(
        *LAMP, "event_time", "date(event_time) AS event_date", _IS_LIT_SQL
    )
    event_time = F.col("event_time")
    is_lit = F.col("lit")
    daytime_margin = F.least(
        seconds_between(F.col("off_at"), event_time),
        seconds_between(event_time, F.col("on_at")),
    )
    is_day = daytime_margin > grace_seconds
    is_night = daytime_margin < -grace_seconds
    return (
        join_lookup(lamp_states, latest_entries, ["zone_path", "event_date"], "left")
        .groupBy(*LAMP, "event_date", "off_at", "on_at")
        .agg(
            F.count_if(is_lit.isNotNull() & (is_day | is_night)).alias("judged_count"),
            F.count_if(is_lit & is_day).alias("lit_by_day_count"),
            F.count_if(~is_lit & is_night).alias("dark_at_night_count"),
        )
    )
