"""DuckDB reference SQL for the queries in ``loads``."""

from duskline.queries import common_sql as sql
from duskline.queries.accounts_sql import ACCOUNT_ZONES
from duskline.schemas import METRICS

BUILD_READINGS = f"FROM {sql.built()}"
PIVOT_METRICS = f"FROM {sql.deliveries(sql.samples())}"
ZONE_AVERAGES_FROM_LOGS = f"FROM {sql.unpivot_averages(sql.built())}"

LOAD_INCREMENTAL = sql.merge_into_store(sql.built(sql.LAST_24_HOURS))
LOAD_BACKFILL = sql.merge_into_store(sql.built(sql.JANUARY_BACKFILL))
LOAD_FROM_SERVICE = LOAD_BACKFILL
LOAD_BACKFILL_RESTART = sql.merge_into_store(
    sql.built("event_time >= '2015-12-22' AND event_time < '2016-01-21'")
)
LOAD_AND_REFRESH_AVERAGES = sql.hourly_zone_averages(f"({LOAD_INCREMENTAL})")
IMPORT_SEGMENTS = sql.merge_into_store(sql.first_per_key(sql.SEGMENT_LINES))

LOAD_SQL_STORE = sql.merge_into_store(
    sql.built(
        "event_time >= '2016-01-14 18:00:00' AND event_time < '2016-01-15 18:00:00'"
    )
)

LOAD_OPEN_RANGES = sql.merge_into_store(
    sql.built("""event_time >= '2015-01-01' AND event_time < '2016-01-01'
        OR event_time >= '2016-01-10' AND event_time < '2016-01-15 12:00:00'""")
)

LOAD_FROM_RESPONSES = sql.merge_into_store(
    sql.first_per_key(
        sql.deliveries(
            sql.samples(logs=sql.LOG_ENTRIES, devices=sql.LATEST_LISTED_DEVICES)
        )
    )
)

_REBUILT = "event_time BETWEEN '2015-12-20 12:00:00' AND '2016-01-01 00:00:00'"

REPLACE_RANGE = f"FROM readings WHERE NOT ({_REBUILT}) UNION ALL FROM {sql.fitting(sql.built(_REBUILT))}"


def _readings_as_of(hour: int) -> str:
    load_time = f"TIMESTAMP '2016-01-15 {hour}:00:00'"
    predicate = f"event_time >= {load_time} - INTERVAL 24 HOURS AND event_time < {load_time} AND update_time <= {load_time}"
    return f"SELECT *, {load_time} FROM {sql.fitting(sql.built(predicate))}"


LOAD_HOURLY_SCHEDULE = f"""
    FROM (
        SELECT *, CAST(NULL AS TIMESTAMP) AS added_at FROM readings
        UNION ALL {_readings_as_of(12)} UNION ALL {_readings_as_of(13)} UNION ALL {_readings_as_of(18)})
    QUALIFY row_number() OVER (PARTITION BY {sql.READING_KEY} ORDER BY added_at NULLS FIRST) = 1"""

_CURRENT_LISTINGS = f"""(
    SELECT * EXCLUDE (objects) FROM {sql.with_json_objects("device_listings")} SEMI JOIN {ACCOUNT_ZONES} USING (zone_id)
    WHERE objects IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY zone_id ORDER BY fetched_at DESC, listing_id DESC) = 1)"""

_DISCOVERED_SAMPLES = sql.samples(
    "event_time >= '2016-01-14' AND event_time < '2016-01-21'",
    devices=sql.latest_listed_devices(_CURRENT_LISTINGS),
)

LOAD_FROM_PROFILES = sql.merge_into_store(
    sql.first_per_key(sql.deliveries(_DISCOVERED_SAMPLES))
)

LOAD_CHOSEN_METRICS = f"""
    WITH chosen AS (
        SELECT *, {sql.number("raw_value")} AS amount FROM log_values JOIN devices USING (device_id)
        WHERE category = 'streetlight' AND zone_path IS NOT NULL AND lamp_name IS NOT NULL
            AND {sql.JANUARY_BACKFILL} AND update_time IS NOT NULL
            AND (metric IN {(*METRICS, "RSSI", "CycleCount", "LuxLevel")} AND amount IS NOT NULL
                OR metric IN ('LampSwitch', 'LampFailure') AND raw_value IS NOT NULL)
        QUALIFY update_time = min(update_time) OVER (PARTITION BY {sql.READING_KEY})),
    further AS (
        SELECT {sql.READING_KEY}, max(amount) FILTER (metric = 'RSSI') AS rssi,
            max(amount) FILTER (metric = 'CycleCount') AS cycle_count,
            max(amount) FILTER (metric = 'LuxLevel') AS lux_level,
            max(raw_value) FILTER (metric = 'LampSwitch') AS lamp_switch,
            max(raw_value) FILTER (metric = 'LampFailure') AS lamp_failure
        FROM chosen GROUP BY ALL)
    FROM readings UNION ALL BY NAME
    FROM {sql.fitting(sql.deliveries("chosen"))} JOIN further USING ({sql.READING_KEY}) ANTI JOIN readings USING ({sql.READING_KEY})"""

LAND_LOG_BY_DATE = "SELECT CAST(event_time AS DATE) AS event_date, * FROM log_values"

FOLLOW_LAMP_RENAMES = f"""
    WITH moves AS (
        SELECT borne.zone_path, borne.lamp_name, listed.zone_path AS new_zone, listed.lamp_name AS new_name
        FROM (FROM devices WHERE category = 'streetlight' QUALIFY count(*) OVER (PARTITION BY {sql.LAMP_KEY}) = 1) borne
        JOIN {sql.LATEST_LISTED_DEVICES} listed USING (device_id)
        WHERE length(new_zone) <= 100 AND length(new_name) <= 45
            AND (new_zone <> borne.zone_path OR new_name <> borne.lamp_name))
    FROM (
        SELECT coalesce(new_zone, zone_path) AS zone_path, coalesce(new_name, lamp_name) AS lamp_name,
            event_time, update_time, {sql.MEASURE_LIST},
            moves.zone_path AS former_zone_path, moves.lamp_name AS former_lamp_name
        FROM readings LEFT JOIN moves USING ({sql.LAMP_KEY}))
    QUALIFY row_number() OVER (PARTITION BY {sql.READING_KEY} ORDER BY former_zone_path NULLS FIRST, former_lamp_name) = 1"""
