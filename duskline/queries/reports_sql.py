"""DuckDB reference SQL for the queries in ``reports``. The two approximate queries have no exact equivalent."""

from duskline.plans.workbook import SHEETS
from duskline.queries import common_sql as sql
from duskline.queries import sheets_sql
from duskline.schemas import (
    GAUGE_COLUMNS,
    LAMP,
    MEASURE_COLUMNS,
    MEASURES,
    READING_COLUMNS,
    TIME_COLUMNS,
)

_DASHBOARD_ZONE_FILTER = "zone_path IN ('Fleet/North/Pilot', 'Fleet/Northwest')"
_METERED_POWER_FILTER = f"{_DASHBOARD_ZONE_FILTER} AND {sql.WORKING_POWER_FACTOR} AND metered_power IS NOT NULL"
_POWER_STATS = [
    "mean",
    "stddev",
    "rank",
    "median",
    "lower_hinge",
    "upper_hinge",
    "lower_whisker",
    "upper_whisker",
]

ZONE_OVERVIEW = f"""
    SELECT 'averages' AS panel, zone_path, hour_start, NULL AS lamp_name, measure AS item, NULL AS x, amount
    FROM {sql.unpivot_averages(f"(FROM readings WHERE {_DASHBOARD_ZONE_FILTER} AND {sql.REPORT_PERIOD})")}
    UNION ALL
    SELECT 'power', NULL, NULL, lamp_name, unnest({_POWER_STATS}), NULL, unnest([{", ".join(_POWER_STATS)}])
    FROM (
        SELECT *, row_number() OVER (ORDER BY exact_mean, lamp_name) AS rank
        FROM {sql.box_summary("metered_power", _METERED_POWER_FILTER, by="lamp_name")})
    UNION ALL
    SELECT DISTINCT 'scatter', NULL, NULL, lamp_name, 'point',
        CAST(current_amps AS DOUBLE), CAST(main_voltage AS DOUBLE)
    FROM readings WHERE {_DASHBOARD_ZONE_FILTER} AND {sql.ANY_CURRENT} AND main_voltage IS NOT NULL"""

REFRESH_WORKBOOK = " UNION ALL ".join(
    f"SELECT '{name}' AS sheet, count(*) AS row_count FROM ({getattr(sheets_sql, name.upper())})"
    for name in (sheet.__name__ for sheet in SHEETS)
)


def _distinct_values(measure: str, where: str) -> str:
    return f"""(
        SELECT {sql.LAMP_KEY}, list_sort(list(DISTINCT CAST({measure} AS DECIMAL(20, 6)))) AS points
        FROM readings WHERE {where} AND {measure} IS NOT NULL GROUP BY ALL)"""


def _flag_outliers(measure: str, where: str) -> str:
    return f"""
        SELECT {sql.LAMP_KEY}, '{measure}' AS measure, CAST(point AS DECIMAL(12, 6)) AS point,
            point < low_fence OR point > high_fence AS is_outlier
        FROM (SELECT * EXCLUDE (points), unnest(points) AS point FROM {sql.with_box_stats(_distinct_values(measure, where))})"""


BOX_POINTS = f"""
    {_flag_outliers("temperature", sql.WORKING_TEMPERATURE)}
    UNION ALL {_flag_outliers("power_factor", sql.WORKING_POWER_FACTOR)}
    UNION ALL {_flag_outliers("metered_power", sql.WORKING_POWER_FACTOR)}
    UNION ALL {_flag_outliers("main_voltage", sql.WORKING_POWER_FACTOR)}"""

LAMP_VOLTAGE_BAND = f"""
    WITH RECURSIVE peeled AS (
        SELECT *, 0 AS passes FROM {_distinct_values("main_voltage", sql.WORKING_POWER_FACTOR)}
        UNION ALL
        SELECT {sql.LAMP_KEY}, list_filter(points, lambda point: point BETWEEN low_fence AND high_fence), passes + 1
        FROM {sql.with_box_stats("peeled")} WHERE points[1] < low_fence OR points[-1] > high_fence)
    SELECT {sql.LAMP_KEY}, max(passes) AS rounds, min(len(points)) AS kept_points,
        max(len(points)) - min(len(points)) AS removed_points,
        CAST(max(points[1]) AS DECIMAL(7, 1)) AS band_low, CAST(min(points[-1]) AS DECIMAL(7, 1)) AS band_high
    FROM peeled GROUP BY ALL"""

LINEAR_TREND = f"""
    SELECT {sql.LAMP_KEY}, count(*) AS n_points,
        CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
        CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept,
        CASE WHEN min(x) = max(x) THEN NULL WHEN min(y) = max(y) THEN 1 ELSE regr_r2(y, x) END AS r_squared
    FROM (
        SELECT DISTINCT {sql.LAMP_KEY}, CAST(temperature AS DOUBLE) AS x, CAST(metered_power AS DOUBLE) AS y
        FROM readings WHERE {sql.LIT_CURRENT} AND x IS NOT NULL AND y IS NOT NULL)
    GROUP BY ALL"""

RANK_LAMPS = f"""
    SELECT lamp_name, avg(main_voltage) AS mean_main_voltage,
        row_number() OVER (ORDER BY {sql.exact_mean("main_voltage")} NULLS FIRST, lamp_name) AS lamp_rank
    FROM readings GROUP BY lamp_name"""

RELEVANT_ZONES = f"""
    SELECT 'none' AS filter_name, zone_path FROM readings
    UNION SELECT 'time', zone_path FROM readings WHERE {sql.REPORT_PERIOD}
    UNION SELECT 'temperature', zone_path FROM readings WHERE {sql.WORKING_TEMPERATURE}
    UNION SELECT 'power_factor', zone_path FROM readings WHERE {sql.WORKING_POWER_FACTOR}
    UNION SELECT 'current_lit', zone_path FROM readings WHERE {sql.LIT_CURRENT}
    UNION SELECT 'current_any', zone_path FROM readings WHERE {sql.ANY_CURRENT}"""


def _format_mean_label(measure: str) -> str:
    sum_millionths = f"sum(CAST({measure} * 1000000 AS BIGINT))"
    count = f"count({measure})"
    mean_thousandths = (
        f"CAST((abs({sum_millionths}) + 500 * {count}) // (1000 * {count}) AS BIGINT)"
    )
    sign = f"CASE WHEN {sum_millionths} < 0 AND {mean_thousandths} > 0 THEN '-' ELSE '' END"
    return f"{sign} || printf('%,d.%03d', {mean_thousandths} // 1000, {mean_thousandths} % 1000)"


FORMAT_HOURLY_MEANS = f"""
    SELECT zone_path, {sql.HOUR} AS hour_start,
        {_format_mean_label("current_amps")} AS current_label, {_format_mean_label("power_factor")} AS power_factor_label
    FROM readings GROUP BY ALL"""

MONTHLY_HOUR_PROFILE = """
    SELECT zone_path, CAST(year(event_time) AS INTEGER) AS event_year,
        CAST(month(event_time) AS INTEGER) AS event_month, CAST(hour(event_time) AS INTEGER) AS hour_of_day,
        count(*) AS record_count, avg(temperature) AS mean_temperature,
        avg(main_voltage) AS mean_main_voltage, avg(metered_power) AS mean_metered_power
    FROM readings GROUP BY ALL"""

_SUMS = ", ".join(
    f"CAST(sum({name}) AS {'BIGINT' if name == 'running_hours' else 'DOUBLE'}) AS sum_{name}"
    for name in MEASURE_COLUMNS
)

YEARLY_TOTALS = f"""
    SELECT zone_path, CAST(year(event_time) AS INTEGER) AS event_year, count(lamp_name) AS name_count, {_SUMS}
    FROM readings GROUP BY ALL"""

VOLTAGE_DISTINCT_COUNTS = f"""
    SELECT {sql.LAMP_KEY}, count(*) AS record_count, count(DISTINCT main_voltage) AS lamp_voltages, zone_voltages
    FROM readings
    JOIN (SELECT zone_path, count(DISTINCT main_voltage) AS zone_voltages FROM readings GROUP BY ALL)
        USING (zone_path)
    GROUP BY ALL"""

ZONE_SUBTREE_AVERAGES = f"""
    SELECT array_to_string(names[1:level], '/') AS subtree, CAST(event_time AS DATE) AS event_date,
        CAST(level AS INTEGER) AS depth, count(DISTINCT ({sql.LAMP_KEY})) AS lamp_count,
        count(*) AS record_count, {sql.ALL_MEANS}
    FROM (SELECT *, string_split(zone_path, '/') AS names, generate_subscripts(names, 1) AS level FROM readings)
    GROUP BY ALL"""

METRIC_SERIES = " UNION ALL ".join(
    f"""SELECT {sql.READING_KEY}, update_time, '{m.metric}' AS metric, CAST({m.column} AS DOUBLE) AS amount
    FROM readings WHERE {m.column} IS NOT NULL"""
    for m in MEASURES
)


def _profile(name: str) -> str:
    text_expr = name if name in LAMP else "CAST(NULL AS VARCHAR)"
    numeric_expr = (
        f"epoch({name})"
        if name in TIME_COLUMNS
        else f"CAST({'NULL' if name in LAMP else name} AS DOUBLE)"
    )
    return f"""
        SELECT '{name}' AS column_name, count({name}) AS non_null_count, count({name}) < count(*) AS has_nulls,
            count(DISTINCT {name}) AS distinct_count, min({text_expr}) AS min_text, max({text_expr}) AS max_text,
            min({numeric_expr}) AS min_number, max({numeric_expr}) AS max_number, median({numeric_expr}) AS median_number
        FROM readings"""


COLUMN_PROFILE = " UNION ALL ".join(map(_profile, READING_COLUMNS))

COMPARE_PERIODS = " UNION ALL ".join(
    f"""SELECT {sql.LAMP_KEY}, '{name}' AS measure,
        count({name}) FILTER ({sql.REPORT_PERIOD}) AS earlier_count,
        count({name}) FILTER (event_time >= '2016-01-06') AS later_count,
        avg({name}) FILTER ({sql.REPORT_PERIOD}) AS earlier_mean,
        avg({name}) FILTER (event_time >= '2016-01-06') AS later_mean, later_mean - earlier_mean AS mean_change
    FROM readings WHERE power_factor BETWEEN 0.896 AND 1 AND event_time >= '2015-03-22' GROUP BY {sql.LAMP_KEY}"""
    for name in GAUGE_COLUMNS
)
