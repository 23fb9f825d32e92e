"""DuckDB reference SQL for the model-independent rows and columns of the queries in ``models``."""

from duskline.queries import common_sql as sql

READINGS_TO_ESTIMATE = f"SELECT {sql.READING_KEY}, metered_power, event_time >= '2016-01-01' AS held_out FROM readings"

DAILY_VOLTAGE_CURVES = f"""
    SELECT {sql.LAMP_KEY},
        avg(main_voltage) FILTER (hour(event_time) BETWEEN 0 AND 5) AS night_volts,
        avg(main_voltage) FILTER (hour(event_time) BETWEEN 6 AND 11) AS morning_volts,
        avg(main_voltage) FILTER (hour(event_time) BETWEEN 12 AND 17) AS afternoon_volts,
        avg(main_voltage) FILTER (hour(event_time) BETWEEN 18 AND 23) AS evening_volts
    FROM readings WHERE main_voltage > 0 GROUP BY ALL HAVING count(DISTINCT hour(event_time) // 6) = 4"""

FAILURE_LABELS = f"""
    SELECT device_id,
        device_id IN (
            SELECT device_id FROM log_values
            WHERE metric = 'LampFailure' AND raw_value = 'true' AND strftime(event_time, '%Y-%m') = '2016-01'
        ) AS failed
    FROM devices SEMI JOIN (FROM readings WHERE event_time < '2016-01-01') USING ({sql.LAMP_KEY})
    WHERE category = 'streetlight'"""

LIT_LAMPS = f"""
    SELECT {sql.LAMP_KEY},
        count(*) FILTER (metered_power >= 10 OR current_amps >= 0.1 OR power_factor >= 0.5) AS lit_readings
    FROM readings GROUP BY ALL"""
