"""DuckDB reference SQL for the queries in ``alarms``."""

from duskline.queries import common_sql as sql
from duskline.schemas import CSV_NAMES, GAUGE_COLUMNS

ALARM_EPISODES = """
    WITH instants AS (
        SELECT device_id, metric, event_time, bool_or(raw_value = 'true') AS raised
        FROM log_values JOIN metric_catalog USING (metric)
        WHERE kind = 'alarm' AND event_time IS NOT NULL AND raw_value IN ('true', 'false') GROUP BY ALL)
    SELECT up.device_id, up.metric, min(up.event_time) AS started_at, down.event_time AS cleared_at,
        count(*) AS raised_count
    FROM (FROM instants WHERE raised) up ASOF LEFT JOIN (FROM instants WHERE NOT raised) down
        ON up.device_id = down.device_id AND up.metric = down.metric AND up.event_time < down.event_time
    GROUP BY ALL"""

_LATEST_GAUGES = ", ".join(
    f"arg_max(amount, (event_time, amount)) FILTER (v.metric = '{CSV_NAMES[name]}') AS {name}"
    for name in GAUGE_COLUMNS
)

ALARM_CONDITIONS = f"""
    SELECT e.*, {_LATEST_GAUGES}
    FROM ({ALARM_EPISODES}) e LEFT JOIN (
        SELECT *, {sql.number("raw_value")} AS amount FROM log_values
        WHERE update_time IS NOT NULL AND amount IS NOT NULL) v
        ON e.device_id = v.device_id AND event_time BETWEEN started_at - INTERVAL 24 HOURS AND started_at
    GROUP BY ALL"""

ALARM_REPAIR_TIMES = f"""
    SELECT zone_path, metric, count(*) AS episode_count, count(*) - count(seconds) AS open_count,
        max(seconds) AS max_seconds, median(seconds) AS median_seconds
    FROM (SELECT *, date_diff('second', started_at, cleared_at) AS seconds FROM ({ALARM_EPISODES}))
    JOIN devices USING (device_id)
    WHERE zone_path IS NOT NULL GROUP BY ALL"""
