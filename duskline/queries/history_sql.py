"""DuckDB reference SQL for the queries in ``history``."""

from duskline.queries import common_sql as sql
from duskline.schemas import GAUGE_COLUMNS, MEASURE_COLUMNS

DAILY_ENERGY_AND_HOURS = f"""
    SELECT {sql.LAMP_KEY}, CAST(event_time AS DATE) AS event_date,
        CAST(coalesce(sum(energy_step) FILTER (energy_step > 0), 0) AS DECIMAL(18, 1)) AS energy_used,
        CAST(coalesce(sum(hours_step) FILTER (hours_step > 0), 0) AS BIGINT) AS hours_run,
        count(*) FILTER (energy_step < 0) + count(*) FILTER (hours_step < 0) AS restart_count
    FROM (
        SELECT *, energy - lag(energy IGNORE NULLS) OVER lamp AS energy_step,
            CAST(running_hours AS BIGINT) - lag(running_hours IGNORE NULLS) OVER lamp AS hours_step
        FROM readings WINDOW lamp AS (PARTITION BY {sql.LAMP_KEY} ORDER BY event_time))
    WHERE energy_step IS NOT NULL OR hours_step IS NOT NULL GROUP BY ALL"""

REPORTING_GAPS = f"""
    SELECT {sql.LAMP_KEY}, event_time AS gap_start,
        lead(event_time) OVER (PARTITION BY {sql.LAMP_KEY} ORDER BY event_time) AS gap_end,
        date_diff('second', gap_start, gap_end) AS gap_seconds
    FROM readings QUALIFY gap_seconds > 86400"""

_FILLED_GAUGES = ", ".join(
    f"last_value({name} IGNORE NULLS) OVER past_hour AS {name}"
    for name in GAUGE_COLUMNS
)
_PRESENT_GAUGES = " + ".join(
    f"CAST({name} IS NOT NULL AS INTEGER)" for name in GAUGE_COLUMNS
)

FILLED_READINGS = f"""
    SELECT {sql.READING_SELECT_LIST}, {_PRESENT_GAUGES} - measured AS filled
    FROM (
        SELECT * REPLACE ({_FILLED_GAUGES}) FROM (SELECT *, {_PRESENT_GAUGES} AS measured FROM readings)
        WINDOW past_hour AS (PARTITION BY {sql.LAMP_KEY} ORDER BY event_time RANGE INTERVAL 1 HOUR PRECEDING))"""

DEVICE_CHANGES = f"""
    WITH appearances AS (
        FROM {sql.LISTED_DEVICES} WHERE device_id IS NOT NULL
        QUALIFY position = max(position) OVER (PARTITION BY device_id, listing_id))
    SELECT device_id, listing_id, attribute, fetched_at, lag(new_value) OVER history AS old_value, new_value
    FROM (
        SELECT *, unnest(['zone_path', 'lamp_name', 'category']) AS attribute,
            unnest([zone_path, lamp_name, category]) AS new_value
        FROM appearances)
    WINDOW history AS (PARTITION BY device_id, attribute ORDER BY fetched_at, listing_id)
    QUALIFY row_number() OVER history > 1 AND old_value IS DISTINCT FROM new_value"""

SENSOR_HEALTH = " UNION ALL ".join(
    f"""SELECT {sql.LAMP_KEY}, len(times) AS record_count, '{name}' AS measure, len(known) AS value_count,
        list_min(known) AS least_value, list_max(known) AS greatest_value,
        CASE WHEN gap >= 20 AND (value_count = 0 OR pow(1 - value_count / (record_count - gap), gap) < 1e-4)
                THEN 'absent'
            WHEN run >= 20 AND ({name in GAUGE_COLUMNS} AND known[1] <> 0
                OR known_times[1] > known_times[run] + INTERVAL 24 HOURS) THEN 'stuck'
            WHEN least_value < greatest_value THEN 'ok' ELSE 'unproven' END AS verdict,
        CASE verdict WHEN 'absent' THEN times[gap] WHEN 'stuck' THEN known_times[run] END AS since
    FROM (
        SELECT *, coalesce(list_position(times, known_times[1]) - 1, len(times)) AS gap,
            coalesce(list_position([amount <> known[1] FOR amount IN known], true) - 1, len(known)) AS run
        FROM (
            SELECT {sql.LAMP_KEY}, list(event_time ORDER BY event_time DESC) AS times,
                list(event_time ORDER BY event_time DESC) FILTER ({name} IS NOT NULL) AS known_times,
                coalesce(list({name}::DOUBLE ORDER BY event_time DESC) FILTER ({name} IS NOT NULL), []) AS known
            FROM readings GROUP BY ALL))"""
    for name in MEASURE_COLUMNS
)

VOLTAGE_EXCURSIONS = """
    SELECT off.zone_path, off.lamp_name, min(off.event_time) AS started_at, back.event_time AS ended_at,
        count(*) AS reading_count
    FROM (FROM readings WHERE main_voltage NOT BETWEEN 207 AND 253) off
    ASOF LEFT JOIN (FROM readings WHERE main_voltage BETWEEN 207 AND 253) back
        ON off.zone_path = back.zone_path AND off.lamp_name = back.lamp_name AND off.event_time < back.event_time
    GROUP BY ALL"""

SWITCHING_FAULTS = f"""
    WITH lamp_hours AS (
        SELECT {sql.LAMP_KEY}, {sql.HOUR} AS hour_start,
            avg(CAST(coalesce(metered_power >= 10, current_amps >= 0.1) AS INTEGER)) > 0.5 AS lit
        FROM readings GROUP BY ALL HAVING lit IS NOT NULL)
    SELECT {sql.LAMP_KEY}, CAST(hour_start AS DATE) AS event_date,
        count(*) FILTER (lit) AS hours_lit_by_day, count(*) FILTER (NOT lit) AS hours_dark_at_night
    FROM (
        SELECT own.* FROM lamp_hours own JOIN lamp_hours other ON hour(own.hour_start) = hour(other.hour_start)
        WHERE abs(date_diff('day', own.hour_start, other.hour_start)) <= 3
            AND (own.zone_path, own.lamp_name) <> (other.zone_path, other.lamp_name)
        GROUP BY ALL HAVING 5 * count(*) FILTER (other.lit <> own.lit) >= 4 * count(*))
    GROUP BY ALL"""

TIMETABLE_COMPLIANCE = f"""
    SELECT {sql.LAMP_KEY}, event_date, off_at, on_at, count(lit) FILTER (by_day OR at_night) AS judged_count,
        count(*) FILTER (lit AND by_day) AS lit_by_day_count,
        count(*) FILTER (NOT lit AND at_night) AS dark_at_night_count
    FROM (
        SELECT *, coalesce(metered_power >= 10, current_amps >= 0.1) AS lit,
            event_time > off_at + INTERVAL 15 MINUTES AND event_time < on_at - INTERVAL 15 MINUTES AS by_day,
            event_time < off_at - INTERVAL 15 MINUTES OR event_time > on_at + INTERVAL 15 MINUTES AS at_night
        FROM (SELECT *, CAST(event_time AS DATE) AS event_date FROM readings) LEFT JOIN (
            SELECT *, CAST(off_at AS DATE) AS event_date FROM switching_times
            WHERE off_at < on_at AND CAST(off_at AS DATE) = CAST(on_at AS DATE)
            QUALIFY entry_id = max(entry_id) OVER (PARTITION BY zone_path, CAST(off_at AS DATE))
        ) USING (zone_path, event_date))
    GROUP BY ALL"""
