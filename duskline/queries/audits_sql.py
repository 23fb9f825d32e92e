"""DuckDB reference SQL for the queries in ``audits``."""

from duskline.queries import common_sql as sql
from duskline.schemas import MEASURE_COLUMNS, METRICS

LOG_REJECT_REASONS = f"""
    SELECT l.device_id,
        CASE WHEN d.device_id IS NULL THEN 'unknown_device'
            WHEN category IS DISTINCT FROM 'streetlight' THEN 'not_streetlight'
            WHEN metric IS NULL OR metric NOT IN {METRICS} THEN 'other_metric'
            WHEN zone_path IS NULL OR lamp_name IS NULL THEN 'no_zone_or_name'
            WHEN event_time IS NULL OR update_time IS NULL THEN 'no_time'
            WHEN {sql.number("raw_value")} IS NULL THEN 'not_numeric'
            ELSE 'usable' END AS outcome,
        count(*) AS row_count
    FROM log_values l LEFT JOIN devices d ON l.device_id = d.device_id GROUP BY ALL"""

LOAD_AUDIT = f"""
    WITH fetched AS (SELECT DISTINCT {sql.READING_KEY}, update_time FROM {sql.samples(sql.JANUARY_BACKFILL)}),
    kept AS (FROM readings WHERE event_time BETWEEN '2016-01-10' AND '2016-01-20')
    SELECT fetched_rows, stored_rows, fetched_rows + stored_rows AS combined_rows, deduplicated_rows
    FROM (
        SELECT (SELECT count(*) FROM fetched) AS fetched_rows, (SELECT count(*) FROM kept) AS stored_rows,
            (SELECT count(*) FROM (SELECT {sql.READING_KEY} FROM fetched UNION SELECT {sql.READING_KEY} FROM kept))
                AS deduplicated_rows)"""

STORE_RECONCILIATION = f"""
    SELECT zone_path, CAST(event_time AS DATE) AS event_date, count(*) FILTER (logged AND kept) AS in_both,
        count(*) FILTER (kept IS NULL) AS log_only, count(*) FILTER (logged IS NULL) AS store_only
    FROM (SELECT DISTINCT {sql.READING_KEY}, true AS logged FROM {sql.samples()})
    FULL JOIN (SELECT {sql.READING_KEY}, true AS kept FROM readings) USING ({sql.READING_KEY})
    GROUP BY ALL"""

_CHANGED_COLUMNS = ", ".join(
    f"CASE WHEN first({name} ORDER BY side) IS DISTINCT FROM last({name} ORDER BY side) THEN '{name}' END"
    for name in ("update_time", *MEASURE_COLUMNS)
)

REBUILD_PREVIEW = f"""
    WITH rebuilt AS {sql.fitting(sql.built())}
    SELECT {sql.READING_KEY}, CASE WHEN count(*) = 2 THEN 'changed' ELSE min(side) END AS change,
        nullif(concat_ws(',', {_CHANGED_COLUMNS}), '') AS changed_columns
    FROM (
        SELECT 'added' AS side, * FROM (FROM rebuilt EXCEPT FROM readings)
        UNION ALL SELECT 'removed', * FROM (FROM readings EXCEPT FROM rebuilt))
    GROUP BY {sql.READING_KEY}"""

DISCARDED_CORRECTIONS = f"""
    SELECT {sql.READING_KEY}, metric, max(amount) FILTER (update_time = first_update) AS kept_value,
        max(amount) FILTER (update_time = latest_update) AS latest_value, latest_update
    FROM (
        SELECT *, min(update_time) OVER (PARTITION BY {sql.READING_KEY}) AS first_update,
            max(update_time) OVER (PARTITION BY {sql.READING_KEY}, metric) AS latest_update
        FROM {sql.samples()})
    GROUP BY ALL HAVING kept_value IS DISTINCT FROM latest_value"""

LATE_ARRIVAL_AUDIT = f"""
    SELECT device_id, count(*) AS value_count, count(*) FILTER (delay < 0) AS early_count,
        count(*) FILTER (update_time > {sql.HOUR} + INTERVAL 24 HOURS) AS missed_count,
        median(delay) AS median_delay, max(delay) AS max_delay
    FROM (
        SELECT DISTINCT device_id, metric, event_time, update_time,
            date_diff('second', event_time, update_time) AS delay
        FROM log_values WHERE metric IN {METRICS} AND delay IS NOT NULL)
    GROUP BY ALL"""

LOOK_BACK_CATCH_RATES = f"""
    SELECT zone_path, look_back_hours,
        count(*) FILTER (update_time <= {sql.HOUR} + to_hours(look_back_hours)) AS caught_count,
        count(*) AS reading_count, caught_count / reading_count AS caught_share
    FROM (SELECT *, unnest([1, 3, 6, 12, 24, 48, 72, 168]) AS look_back_hours FROM {sql.built()})
    GROUP BY zone_path, look_back_hours"""

LAMP_NAME_COLLISIONS = f"""
    WITH lamps AS (
        FROM devices WHERE category = 'streetlight' AND zone_path IS NOT NULL AND lamp_name IS NOT NULL),
    clashes AS (
        SELECT {sql.READING_KEY} FROM log_values JOIN lamps USING (device_id)
        WHERE metric IN {METRICS} AND event_time IS NOT NULL
        GROUP BY ALL HAVING count(DISTINCT device_id) > 1)
    SELECT {sql.LAMP_KEY}, count(*) AS device_count, min(device_id) AS first_device_id,
        max(device_id) AS last_device_id, coalesce(max(instants), 0) AS clashing_instants
    FROM lamps LEFT JOIN (SELECT {sql.LAMP_KEY}, count(*) AS instants FROM clashes GROUP BY ALL) USING ({sql.LAMP_KEY})
    GROUP BY ALL HAVING count(*) > 1"""

DEVICE_LOG_COVERAGE = """
    SELECT coalesce(l.device_id, d.device_id) AS device_id,
        CASE WHEN l.device_id IS NULL THEN 'device_only' WHEN d.device_id IS NULL THEN 'log_only'
            ELSE 'both' END AS presence,
        zone_path, lamp_name, category, count(l.device_id) AS log_rows,
        min(event_time) AS first_event, max(event_time) AS last_event
    FROM log_values l FULL JOIN devices d ON l.device_id = d.device_id GROUP BY ALL"""

METRIC_COVERAGE = f"""
    SELECT metric, kind, count(device_id) AS row_count, count({sql.number("raw_value")}) AS numeric_count,
        count(DISTINCT device_id) AS device_count, min(event_time) AS first_event, max(event_time) AS last_event
    FROM (FROM log_values WHERE metric IS NOT NULL) FULL JOIN metric_catalog USING (metric) GROUP BY ALL"""

# The order of tied rows is unspecified, so only the sort keys of ``sort_log_values`` can be compared.
SORTED_LOG_KEYS = """
    SELECT row_number() OVER (ORDER BY event_time, device_id, metric) AS row_no, device_id, event_time, metric
    FROM log_values"""
