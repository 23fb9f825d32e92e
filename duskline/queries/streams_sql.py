"""DuckDB reference SQL for the final output of the queries in ``streams``."""

from duskline.queries import common_sql as sql

STREAM_INGEST = sql.merge_into_store(sql.built())
STREAM_ZONE_HOURLY_AVERAGES = sql.hourly_zone_averages("readings")

_DELIVERIES_PER_RESPONSE = sql.deliveries(
    sql.samples(logs=sql.LOG_ENTRIES), f"requested_at, response_id, {sql.READING_KEY}"
)

STREAM_HOURLY_SEGMENTS = f"""
    SELECT {sql.HOURLY_SEGMENT_NAME} AS segment, {sql.READING_SELECT_LIST}
    FROM {sql.first_per_key(_DELIVERIES_PER_RESPONSE, order="requested_at, response_id, update_time")}"""

# ``stream_dedup`` does not guarantee which duplicate it keeps, so only the sample keys can be compared.
DISTINCT_SAMPLE_KEYS = """
    SELECT DISTINCT device_id, metric, event_time, update_time FROM log_values
    WHERE metric IS NOT NULL AND update_time <= event_time + INTERVAL 24 HOURS"""

STREAM_LATEST_VALUES = """
    SELECT device_id, metric, event_time, update_time, raw_value FROM log_values
    WHERE metric IS NOT NULL AND raw_value IS NOT NULL AND event_time <= update_time + INTERVAL 24 HOURS
    QUALIFY row_number() OVER (
        PARTITION BY device_id, metric ORDER BY event_time DESC, update_time DESC, raw_value DESC) = 1"""

STREAM_SILENCE_ALERTS = """
    SELECT device_id, update_time AS last_heard,
        lead(update_time) OVER (PARTITION BY device_id ORDER BY update_time) AS heard_again
    FROM (
        SELECT DISTINCT device_id, update_time FROM log_values JOIN devices USING (device_id)
        WHERE category = 'streetlight' AND update_time IS NOT NULL)
    QUALIFY coalesce(heard_again, (SELECT max(update_time) FROM log_values)) > last_heard + INTERVAL 24 HOURS"""

STREAM_HOURLY_ARRIVALS = """
    SELECT metric, date_trunc('hour', update_time) AS hour_start, count(*) AS row_count,
        count(*) FILTER (update_time > event_time + INTERVAL 24 HOURS) AS late_count,
        max(date_diff('second', event_time, update_time)) AS max_delay,
        hour_start + INTERVAL 2 HOURS <= (SELECT max(update_time) FROM log_values) AS is_final
    FROM log_values WHERE update_time IS NOT NULL GROUP BY metric, hour_start"""
