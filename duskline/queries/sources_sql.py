"""DuckDB reference SQL for the queries in ``sources``."""

from duskline.queries import common_sql as sql
from duskline.schemas import MEASURES, METRICS

READ_DEVICES = f"SELECT * EXCLUDE (fetched_at, position) FROM {sql.LISTED_DEVICES}"

LATEST_DEVICES = f"SELECT device_id, zone_path, category, id_on_controller, lamp_name FROM {sql.LATEST_LISTED_DEVICES}"

READ_LOG_VALUES = f"""
    SELECT response_id, device_id, event_time, update_time, metric, {sql.number("raw_value")} AS amount, status
    FROM {sql.LOG_ENTRIES}"""

FETCH_LOG_VALUES = f"""
    SELECT slice_end, log_values.*
    FROM log_values
    JOIN generate_series(TIMESTAMP '2016-01-10 23:59:59', TIMESTAMP '2016-01-19 23:59:59', INTERVAL 1 DAY)
        AS slices(slice_end)
        ON event_time BETWEEN greatest(slice_end - INTERVAL 1 DAY, TIMESTAMP '2016-01-10') AND slice_end
    WHERE metric IN {METRICS} AND device_id IN (SELECT device_id FROM devices WHERE category = 'streetlight')"""

READ_READINGS_CSV = (
    f"SELECT folder, file_name, {sql.READING_SELECT_LIST} FROM {sql.VALID_LINES}"
)
UNION_CSV_BY_HEADER = (
    f"SELECT folder, file_name, {sql.READING_SELECT_LIST} FROM {sql.LINES_BY_HEADER}"
)

READ_SEGMENTS = f"""
    SELECT folder, file_name, {sql.READING_SELECT_LIST}
    FROM {sql.overlapping_lines("2016-01-14 12:00:00", "2016-01-15 12:00:00")}"""

_OVERFLOW_CASES = " ".join(
    f"WHEN {m.column} IS NOT NULL AND {sql.cast_to_stored_type(m)} IS NULL THEN '{m.column}'"
    for m in MEASURES
)

CAST_STORAGE_TYPES = f"""
    SELECT file_id,
        CASE WHEN length(zone_path) <= 100 THEN zone_path END AS zone_path,
        CASE WHEN length(lamp_name) <= 45 THEN lamp_name END AS lamp_name,
        event_time, update_time, {", ".join(f"{sql.cast_to_stored_type(m)} AS {m.column}" for m in MEASURES)}, misfit
    FROM (
        SELECT *, CASE WHEN length(zone_path) > 100 THEN 'zone_path'
            WHEN length(lamp_name) > 45 THEN 'lamp_name' {_OVERFLOW_CASES} END AS misfit
        FROM {sql.VALID_LINES})"""
