"""DuckDB reference SQL for the queries in ``stores``."""

from duskline.queries import common_sql as sql


def _merge_with_segments(start: str, end: str) -> str:
    union_sql = f"""(
        SELECT 0 AS side, {sql.READING_SELECT_LIST} FROM {sql.overlapping_lines(start, end)}
        UNION ALL SELECT 1, * FROM new)"""
    return f"""(
        WITH new AS {sql.built(f"event_time >= '{start}' AND event_time < '{end}'")}
        SELECT {sql.READING_SELECT_LIST} FROM {sql.first_per_key(union_sql, order="side, update_time")} WHERE EXISTS (FROM new))"""


LOAD_HOURLY_CSV = f"""
    SELECT {sql.HOURLY_SEGMENT_NAME} AS segment, *
    FROM {_merge_with_segments("2016-01-14 12:00:00", "2016-01-15 12:00:00")} WHERE {sql.LAST_24_HOURS}"""

LOAD_BACKFILL_CSV = f"""
    SELECT 'lamps-20160114060000-20160120000000.csv' AS segment, *
    FROM {_merge_with_segments("2016-01-14 06:00:00", "2016-01-20 00:00:00")}"""

_DAY_START = "date_trunc('day', event_time)"

COMPACT_SEGMENTS = f"""
    SELECT folder, {sql.segment_name(_DAY_START, f"{_DAY_START} + INTERVAL 1 DAY")} AS segment, {sql.READING_SELECT_LIST}
    FROM {sql.first_per_key(sql.SEGMENT_LINES, by=f"folder, {sql.READING_KEY}")}"""

SEGMENT_CATALOG = f"""
    SELECT file_id, folder, file_name, is_segment, segment_start, segment_end, coalesce(good, 0) AS good_lines,
        CASE WHEN is_segment THEN coalesce(outside, 0) END AS outside_lines
    FROM {sql.FILES_WITH_SEGMENT_RANGE} LEFT JOIN (
        SELECT file_id, count(*) AS good,
            count(*) FILTER (NOT (event_time >= segment_start AND event_time < segment_end)) AS outside
        FROM {sql.VALID_LINES} GROUP BY ALL) USING (file_id)"""

SEGMENT_GAPS = f"""
    SELECT folder,
        max(segment_end) OVER (
            PARTITION BY folder ORDER BY segment_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS gap_start,
        segment_start AS gap_end
    FROM {sql.FILES_WITH_SEGMENT_RANGE} WHERE segment_start < segment_end QUALIFY gap_start < gap_end"""

SQL_APPEND_AND_READ_RANGE = (
    "FROM readings WHERE event_time BETWEEN '2016-01-10' AND '2016-01-20'"
)
SNAPSHOT_READINGS = "FROM readings"
EXPORT_SORTED_READINGS = (
    f"SELECT row_number() OVER (ORDER BY {sql.READING_KEY}) AS row_no, * FROM readings"
)

LOAD_CSV_IN_PLACE = f"""
    WITH lines AS (FROM {sql.SEGMENT_LINES}),
    new AS (
        FROM {sql.built(sql.LAST_24_HOURS)} JOIN (SELECT DISTINCT folder, {sql.LAMP_KEY} FROM lines) USING ({sql.LAMP_KEY})),
    rivals AS (
        SELECT 0 AS side, folder, {sql.READING_SELECT_LIST} FROM lines SEMI JOIN new USING (folder)
        WHERE segment_end > '2016-01-14 12:00:00' AND segment_start < '2016-01-15 12:00:00' AND {sql.LAST_24_HOURS}
        UNION ALL SELECT 1, folder, {sql.READING_SELECT_LIST} FROM new),
    written AS (
        SELECT folder, {sql.HOURLY_SEGMENT_NAME} AS segment, {sql.READING_SELECT_LIST}
        FROM {sql.first_per_key("rivals", f"folder, {sql.READING_KEY}", "side, update_time")})
    FROM written UNION ALL
    FROM (SELECT folder, file_name AS segment, {sql.READING_SELECT_LIST} FROM lines) ANTI JOIN written USING (folder, segment)"""
