"""DuckDB reference SQL for the queries in ``sheets``."""

from duskline.queries import common_sql as sql


def _over_time(measure: str) -> str:
    return f"""
        SELECT {sql.LAMP_KEY}, {sql.HOUR} AS hour_start, avg({measure}) AS mean_{measure} FROM readings GROUP BY ALL"""


def _mean_by_hour_of_day(by: str, measure: str) -> str:
    return f"""
        SELECT {by}, CAST(hour(event_time) AS INTEGER) AS hour_of_day, avg({measure}) AS mean_{measure}
        FROM readings GROUP BY ALL"""


def _rank_box_summaries(measure: str) -> str:
    return f"""
        SELECT * EXCLUDE (exact_mean),
            row_number() OVER (PARTITION BY zone_path ORDER BY exact_mean NULLS FIRST, lamp_name) AS lamp_rank
        FROM {sql.box_summary(measure, sql.WORKING_POWER_FACTOR)}"""


def _scatter_vs_temperature(measure: str) -> str:
    return f"""
        SELECT DISTINCT {sql.LAMP_KEY}, temperature, {measure}, lamp_rank
        FROM readings JOIN (
            SELECT {sql.LAMP_KEY}, row_number() OVER (
                PARTITION BY zone_path ORDER BY {sql.exact_mean("main_voltage")} NULLS FIRST, lamp_name
            ) AS lamp_rank
            FROM readings WHERE {sql.LIT_CURRENT} GROUP BY {sql.LAMP_KEY}) USING ({sql.LAMP_KEY})
        WHERE {sql.LIT_CURRENT} AND temperature IS NOT NULL AND {measure} IS NOT NULL"""


ALL_AVERAGES = (
    f"FROM {sql.unpivot_averages(f'(FROM readings WHERE {sql.REPORT_PERIOD})')}"
)

CURRENT_BY_LAMP_OVER_TIME = _over_time("current_amps")
POWER_FACTOR_BY_LAMP_OVER_TIME = _over_time("power_factor")
POWER_BY_LAMP_OVER_TIME = _over_time("metered_power")
TEMPERATURE_BY_LAMP_OVER_TIME = _over_time("temperature")
VOLTAGE_BY_LAMP_OVER_TIME = _over_time("main_voltage")

TEMPERATURE_BY_HOUR_OF_DAY = _mean_by_hour_of_day("zone_path", "temperature")
VOLTAGE_BY_LAMP_BY_HOUR = _mean_by_hour_of_day(sql.LAMP_KEY, "main_voltage")

DRIVER_TEMP_BY_LAMP = f"""
    SELECT * EXCLUDE (mean, stddev, exact_mean) FROM {sql.box_summary("temperature", sql.WORKING_TEMPERATURE)}"""

POWER_FACTOR_BY_LAMP = _rank_box_summaries("power_factor")
POWER_BY_LAMP = _rank_box_summaries("metered_power")
VOLTAGE_BY_LAMP = _rank_box_summaries("main_voltage")

TEMP_VS_CURRENT = _scatter_vs_temperature("current_amps")
TEMP_VS_VOLTAGE = _scatter_vs_temperature("main_voltage")

VOLTAGE_VS_CURRENT = f"""
    SELECT DISTINCT {sql.LAMP_KEY}, current_amps, main_voltage
    FROM readings WHERE {sql.ANY_CURRENT} AND main_voltage IS NOT NULL"""

# DuckDB has no Student's t quantile function. With t = sqrt(degrees) * tan(angle), the density is proportional to
# cos(angle) ^ (degrees - 1), so find the quantile by bisecting on the angle and integrating with Simpson's rule.
_AREA_UP_TO = """{angle} * list_sum(list_transform(range(2001), lambda i:
    CASE WHEN i IN (0, 2000) THEN 1 ELSE 2 + 2 * (i % 2) END * pow(cos({angle} * i / 2000), degrees - 1)))"""

TEMP_VS_POWER = f"""
    WITH RECURSIVE points AS (
        SELECT *, CAST(temperature AS DOUBLE) AS x, CAST(metered_power AS DOUBLE) AS y
        FROM ({_scatter_vs_temperature("metered_power")})),
    fitted AS (
        SELECT *, count(*) OVER lamp AS n, avg(x) OVER lamp AS centre, regr_sxx(y, x) OVER lamp AS sxx,
            CASE WHEN min(x) OVER lamp < max(x) OVER lamp
                THEN regr_intercept(y, x) OVER lamp + regr_slope(y, x) OVER lamp * x END AS fit
        FROM points WINDOW lamp AS (PARTITION BY {sql.LAMP_KEY})),
    bisection(degrees, angle, stride) AS (
        SELECT DISTINCT n - 2, pi() / 4, pi() / 8 FROM fitted WHERE n >= 3
        UNION ALL
        SELECT degrees,
            angle + stride * sign(0.95 * {_AREA_UP_TO.format(angle="pi() / 2")} - {_AREA_UP_TO.format(angle="angle")}),
            stride / 2
        FROM bisection WHERE stride > 1e-14),
    critical AS (SELECT degrees + 2 AS n, sqrt(degrees) * tan(angle) AS t FROM bisection WHERE stride <= 1e-14)
    SELECT {sql.LAMP_KEY}, temperature, metered_power, lamp_rank, fit,
        fit - margin AS band_low, fit + margin AS band_high
    FROM (
        SELECT *, t * sqrt(sum(pow(y - fit, 2)) OVER (PARTITION BY {sql.LAMP_KEY}) / greatest(n - 2, 1))
            * sqrt(1 / n + pow(x - centre, 2) / nullif(sxx, 0)) AS margin
        FROM fitted LEFT JOIN critical USING (n))"""
