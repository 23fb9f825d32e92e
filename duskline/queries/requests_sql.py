"""DuckDB reference SQL for the queries in ``requests``."""

from duskline.queries import common_sql as sql

_VALIDATED_REQUESTS = f"""(
    SELECT *, {sql.time("from_text", "/")} AS given_start, {sql.time("to_text", "/")} AS given_end,
        CASE WHEN from_text <> '' AND given_start IS NULL THEN 'bad_from'
            WHEN to_text <> '' AND given_end IS NULL THEN 'bad_to'
            WHEN given_end < given_start THEN 'reversed' ELSE 'ok' END AS outcome
    FROM load_requests)"""

_RANGES = f"""(
    SELECT request_id, account_id,
        CASE WHEN given_start IS NULL AND given_end IS NULL THEN 'scheduled' ELSE 'backfill' END AS mode,
        coalesce(given_end, date_trunc('hour', submitted_at)) AS range_end,
        CASE WHEN given_start IS NOT NULL THEN given_start WHEN given_end IS NOT NULL THEN TIMESTAMP '2015-01-01'
            ELSE range_end - INTERVAL 24 HOURS END AS range_start
    FROM {_VALIDATED_REQUESTS} WHERE outcome = 'ok')"""

RESOLVE_LOAD_RANGES = f"""
    SELECT request_id, outcome, mode, range_start, range_end,
        CASE WHEN mode = 'backfill' THEN {sql.segment_name("range_start", "range_end")} END AS segment
    FROM {_VALIDATED_REQUESTS} LEFT JOIN {_RANGES} USING (request_id)"""

DAY_SLICES = f"""
    WITH RECURSIVE slices AS (
        SELECT request_id, range_start, 1 AS slice_no, range_end - INTERVAL 1 SECOND AS slice_end FROM {_RANGES}
        UNION ALL
        SELECT request_id, range_start, slice_no + 1, slice_end - INTERVAL 24 HOURS
        FROM slices WHERE slice_end > range_start)
    SELECT request_id, slice_no, greatest(slice_end - INTERVAL 24 HOURS, range_start) AS slice_start, slice_end
    FROM slices WHERE slice_end > range_start"""

LOAD_RANGE_SIZES = f"""
    SELECT request_id, range_start, range_end, count(event_time) AS stored_rows,
        count(DISTINCT CAST(event_time AS DATE)) AS stored_days
    FROM {_RANGES} LEFT JOIN readings ON event_time BETWEEN range_start AND range_end
    WHERE range_start <= range_end GROUP BY ALL"""


def _merge_intervals(ranges: str, by: str) -> str:
    return f"""(
        SELECT {by}, min(range_start) AS first, max(range_end) AS last, count(*) AS members
        FROM (
            SELECT *, count(*) FILTER (reached < range_start) OVER (PARTITION BY {by} ORDER BY range_start) AS stretch
            FROM (
                SELECT *, max(range_end) OVER (
                    PARTITION BY {by} ORDER BY range_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
                ) AS reached
                FROM {ranges} WHERE range_start < range_end))
        GROUP BY {by}, stretch)"""


ACCOUNT_LOAD_COVERAGE = f"""
    SELECT account_id, first AS covered_from, last AS covered_to, members AS request_count
    FROM {_merge_intervals(_RANGES, "account_id")}"""

REFETCH_PLAN = f"""
    WITH asked AS (
        SELECT unnest(device_ids) AS device_id, range_from, range_to + INTERVAL 1 SECOND AS range_after,
            http_status IS NOT DISTINCT FROM 200 AND objects IS NOT NULL AS good
        FROM {sql.with_json_objects("log_responses")} WHERE range_from <= range_to),
    pieces AS (
        SELECT device_id, edge AS range_start, lead(edge) OVER (PARTITION BY device_id ORDER BY edge) AS range_end
        FROM (SELECT device_id, range_from AS edge FROM asked UNION SELECT device_id, range_after FROM asked)),
    missing AS (
        SELECT device_id, range_start, range_end FROM pieces JOIN asked USING (device_id)
        WHERE range_from <= range_start AND range_start < range_after GROUP BY ALL HAVING NOT bool_or(good))
    SELECT device_id, first AS missing_from, last - INTERVAL 1 SECOND AS missing_to
    FROM {_merge_intervals("missing", "device_id")}"""

SERVICE_RELIABILITY = f"""
    WITH entries AS (
        SELECT response_id, row_number() OVER (
            PARTITION BY device_id, metric, event_time, update_time ORDER BY requested_at) AS sighting
        FROM {sql.LOG_ENTRIES})
    SELECT date_trunc('hour', requested_at) AS hour_start, count(DISTINCT response_id) AS request_count,
        count(DISTINCT response_id) FILTER (http_status IS DISTINCT FROM 200) AS bad_status_count,
        count(DISTINCT response_id) FILTER (http_status = 200 AND NOT readable) AS unreadable_count,
        count(sighting) AS entry_count, count(*) FILTER (sighting = 1) AS new_sample_count
    FROM (SELECT *, objects IS NOT NULL AS readable FROM {sql.with_json_objects("log_responses")})
    LEFT JOIN entries USING (response_id) GROUP BY ALL"""
