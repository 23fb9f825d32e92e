"""DuckDB SQL fragments shared by the reference queries.

Each rule is expressed as simply as possible, using windows and joins that would not scale, so that tests
against them are independent of the Spark implementation.
"""

from duskline.schemas import (
    CSV_NAMES,
    MEASURE_COLUMNS,
    MEASURES,
    METRICS,
    STANDARD_HEADER,
    Measure,
)

LAMP_KEY = "zone_path, lamp_name"
READING_KEY = f"{LAMP_KEY}, event_time"
MEASURE_LIST = ", ".join(MEASURE_COLUMNS)
READING_SELECT_LIST = f"{READING_KEY}, update_time, {MEASURE_LIST}"

LAST_24_HOURS = (
    "event_time >= '2016-01-14 12:00:00' AND event_time < '2016-01-15 12:00:00'"
)
JANUARY_BACKFILL = "event_time >= '2016-01-10' AND event_time < '2016-01-20'"
REPORT_PERIOD = "event_time BETWEEN '2015-03-22 00:00:00' AND '2016-01-05 23:59:59'"
WORKING_TEMPERATURE = "temperature BETWEEN 19.6 AND 62.0"
WORKING_POWER_FACTOR = "power_factor BETWEEN 0.896 AND 0.99985"
LIT_CURRENT = "current_amps BETWEEN 0.2 AND 2.75"
ANY_CURRENT = "current_amps BETWEEN 0 AND 2.75"

HOUR = "date_trunc('hour', event_time)"
ALL_MEANS = ", ".join(f"avg({name}) AS mean_{name}" for name in MEASURE_COLUMNS)


def number(expr: str) -> str:
    """Parse a string as a double, or null if it is not a finite number."""
    return rf"""CASE WHEN regexp_full_match({expr}, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
        AND isfinite(TRY_CAST({expr} AS DOUBLE)) THEN TRY_CAST({expr} AS DOUBLE) END"""


def time(expr: str, separator: str = "-") -> str:
    """Parse a string as a timestamp, or null if it does not match the format exactly."""
    return rf"""CASE WHEN regexp_full_match({expr}, '\d\d\d\d{separator}\d\d{separator}\d\d \d\d:\d\d:\d\d')
        THEN try_strptime({expr}, '%Y{separator}%m{separator}%d %H:%M:%S') END"""


def segment_name(start: str, end: str) -> str:
    """Build the segment file name for a time range."""
    return f"'lamps-' || strftime({start}, '%Y%m%d%H%M%S') || '-' || strftime({end}, '%Y%m%d%H%M%S') || '.csv'"


HOURLY_SEGMENT_NAME = segment_name(HOUR, f"{HOUR} + INTERVAL 1 HOUR")


def samples(
    predicate: str = "true", logs: str = "log_values", devices: str = "devices"
) -> str:
    """Select valid log rows, joined to their devices, with the parsed value as ``amount``."""
    return f"""(
        SELECT *, {number("raw_value")} AS amount FROM {logs} JOIN {devices} USING (device_id)
        WHERE category = 'streetlight' AND zone_path IS NOT NULL AND lamp_name IS NOT NULL
            AND event_time IS NOT NULL AND update_time IS NOT NULL
            AND metric IN {METRICS} AND amount IS NOT NULL AND ({predicate}))"""


def deliveries(source: str, by: str = READING_KEY) -> str:
    """Pivot samples to one row per key and update time."""
    pivot_columns = ", ".join(
        f"max(amount) FILTER (metric = '{m.metric}') AS {m.column}" for m in MEASURES
    )
    return f"(SELECT {by}, update_time, {pivot_columns} FROM {source} GROUP BY ALL)"


def first_per_key(
    source: str, by: str = READING_KEY, order: str = "update_time"
) -> str:
    """Deduplicate by key, keeping the first row by ``order`` and breaking ties on the measures."""
    return f"(FROM {source} QUALIFY row_number() OVER (PARTITION BY {by} ORDER BY {order}, {MEASURE_LIST}) = 1)"


def built(predicate: str = "true") -> str:
    """Build unrounded readings from the log rows that match ``predicate``."""
    return first_per_key(deliveries(samples(predicate)))


def cast_to_stored_type(measure: Measure) -> str:
    """Round and cast a measure to its stored type, or null on overflow."""
    decimal_expr = f"TRY_CAST(CAST({measure.column} AS VARCHAR) AS DECIMAL(38, 20))"
    scale = getattr(measure.stored_type, "scale", 0)
    return f"TRY_CAST(round({decimal_expr}, {scale}) AS {measure.stored_type.simpleString()})"


def fitting(source: str) -> str:
    """Cast readings to the store schema, dropping rows that exceed its length or numeric limits."""
    cast_columns = ", ".join(
        f"{cast_to_stored_type(m)} AS {m.column}" for m in MEASURES
    )
    is_castable = " AND ".join(
        f"({m.column} IS NULL OR {cast_to_stored_type(m)} IS NOT NULL)"
        for m in MEASURES
    )
    return f"""(
        SELECT {READING_KEY}, update_time, {cast_columns}
        FROM (FROM {source} WHERE length(zone_path) <= 100 AND length(lamp_name) <= 45 AND {is_castable}))"""


def merge_into_store(source: str) -> str:
    """Select the full store as it would be after an insert-only merge of the readings in ``source``."""
    return f"FROM readings UNION ALL FROM {fitting(source)} ANTI JOIN readings USING ({READING_KEY})"


def with_json_objects(table: str) -> str:
    """Parse each response body into an ``objects`` column, null unless the body is a JSON array of objects."""
    return f"""(
        SELECT * EXCLUDE (items),
            CASE WHEN len(list_filter(items, lambda item: json_type(item) IS DISTINCT FROM 'OBJECT')) = 0
                THEN items END AS objects
        FROM (
            SELECT *, CASE WHEN json_type(TRY_CAST(body AS JSON)) = 'ARRAY'
                THEN json_extract(TRY_CAST(body AS JSON), '$[*]') END AS items
            FROM {table}))"""


def _extract_json_integer(field: str) -> str:
    return f"CASE WHEN json_type(item, '{field}') LIKE '%BIGINT' THEN TRY_CAST(item ->> '{field}' AS BIGINT) END"


def listed_devices(listings: str = "device_listings") -> str:
    """Explode the parseable device listings into one row per entry."""
    return f"""(
        SELECT listing_id, fetched_at, position, {_extract_json_integer("id")} AS device_id,
            item ->> 'geoZoneNamesPath' AS zone_path, item ->> 'categoryStrId' AS category,
            item ->> 'idOnController' AS id_on_controller, item ->> 'name' AS lamp_name
        FROM (
            SELECT listing_id, fetched_at, unnest(objects) AS item, generate_subscripts(objects, 1) AS position
            FROM {with_json_objects(listings)}))"""


def latest_listed_devices(listings: str = "device_listings") -> str:
    """Select the latest listing entry for each device."""
    return f"""(
        FROM {listed_devices(listings)} WHERE device_id IS NOT NULL QUALIFY row_number() OVER (
            PARTITION BY device_id ORDER BY fetched_at DESC, listing_id DESC, position DESC) = 1)"""


LISTED_DEVICES = listed_devices()
LATEST_LISTED_DEVICES = latest_listed_devices()

LOG_ENTRIES = f"""(
    SELECT response_id, requested_at, {_extract_json_integer("deviceId")} AS device_id,
        {time("(item ->> 'eventTime')")} AS event_time, {time("(item ->> 'updateTime')")} AS update_time,
        item ->> 'name' AS metric, item ->> 'value' AS raw_value, item ->> 'status' AS status
    FROM (
        SELECT response_id, requested_at, unnest(objects) AS item
        FROM {with_json_objects("log_responses")} WHERE http_status = 200))"""

FILES_WITH_SEGMENT_RANGE = r"""(
    SELECT * EXCLUDE (first, last), first IS NOT NULL AND last IS NOT NULL AS is_segment,
        CASE WHEN is_segment THEN first END AS segment_start, CASE WHEN is_segment THEN last END AS segment_end
    FROM (
        SELECT *,
            try_strptime(regexp_extract(file_name, '^lamps-(\d{14})-\d{14}\.csv$', 1), '%Y%m%d%H%M%S') AS first,
            try_strptime(regexp_extract(file_name, '^lamps-\d{14}-(\d{14})\.csv$', 1), '%Y%m%d%H%M%S') AS last
        FROM segment_files))"""

_CSV_FIELD_PATTERN = '("([^"]|"")*"|[^",]*),'


def _cells(line: str) -> str:
    return f"""CASE WHEN regexp_full_match({line} || ',', '({_CSV_FIELD_PATTERN})*') THEN list_transform(
        regexp_extract_all({line} || ',', '{_CSV_FIELD_PATTERN}', 1),
        lambda cell: CASE WHEN cell LIKE '"%' THEN replace(cell[2:-2], '""', '"') ELSE cell END) END"""


def _extract_csv_field(column: str) -> str:
    return f"nullif(cells[list_position(names, '{CSV_NAMES[column]}')], '')"


_PARSED_CSV_FIELDS = {
    **{name: time(_extract_csv_field(name)) for name in ("event_time", "update_time")},
    **{name: number(_extract_csv_field(name)) for name in MEASURE_COLUMNS},
}

LINES_BY_HEADER = rf"""(
    SELECT * EXCLUDE (names, cells), {_extract_csv_field("zone_path")} AS zone_path, {_extract_csv_field("lamp_name")} AS lamp_name,
        {", ".join(f"{expr} AS {name}" for name, expr in _PARSED_CSV_FIELDS.items())}
    FROM (
        SELECT * EXCLUDE (line), {_cells("header")} AS names, {_cells("line")} AS cells
        FROM (
            SELECT * EXCLUDE (lines), lines[1] AS header, unnest(lines[2:]) AS line
            FROM (SELECT * EXCLUDE (body), regexp_split_to_array(body, '\r?\n|\r$') AS lines FROM {FILES_WITH_SEGMENT_RANGE})))
    WHERE len(cells) = len(names) AND len(list_distinct(names)) = len(names)
        AND zone_path IS NOT NULL AND lamp_name IS NOT NULL AND event_time IS NOT NULL
        AND {" AND ".join(f"({_extract_csv_field(name)} IS NULL OR {name} IS NOT NULL)" for name in _PARSED_CSV_FIELDS)})"""

VALID_LINES = f"(FROM {LINES_BY_HEADER} WHERE header = '{STANDARD_HEADER}')"
SEGMENT_LINES = f"(FROM {VALID_LINES} WHERE is_segment)"


def overlapping_lines(start: str, end: str) -> str:
    """Select valid lines from segments whose time range, parsed from the file name, overlaps the given range."""
    return f"(FROM {VALID_LINES} WHERE segment_end > '{start}' AND segment_start < '{end}')"


def unpivot_averages(source: str) -> str:
    """Unpivot the record count and measure averages into eight overview rows per zone and hour."""
    ordered_measures = "main_voltage current_amps power_factor metered_power temperature energy running_hours".split()
    return f"""(
        SELECT zone_path, hour_start, unnest({["record_count", *ordered_measures]}) AS measure,
            CAST(unnest(range(1, 9)) AS INTEGER) AS measure_pos, unnest(amounts) AS amount
        FROM (
            SELECT zone_path, {HOUR} AS hour_start,
                [CAST(count(*) AS DOUBLE), {", ".join(f"avg({name})" for name in ordered_measures)}] AS amounts
            FROM {source} GROUP BY ALL))"""


def exact_mean(measure: str) -> str:
    """Compute a scaled mean for ranking, dividing an integer sum once so that equal means tie exactly."""
    return f"CAST(sum(CAST({measure} * 1000000 AS BIGINT)) AS DOUBLE) / nullif(count({measure}), 0)"


def with_box_stats(source: str) -> str:
    """Add box plot hinges, median and fences as exact decimals, from the sorted list column ``points``."""
    return f"""(
        SELECT *, len(points) AS n, ((n + 1) // 2 + 1) // 2 AS near, ((n + 1) // 2 + 2) // 2 AS far,
            (points[near] + points[far]) * 0.5 AS lower_hinge,
            (points[(n + 1) // 2] + points[n // 2 + 1]) * 0.5 AS middle,
            (points[-near] + points[-far]) * 0.5 AS upper_hinge,
            lower_hinge - 1.5 * (upper_hinge - lower_hinge) AS low_fence,
            upper_hinge + 1.5 * (upper_hinge - lower_hinge) AS high_fence
        FROM {source})"""


def box_summary(measure: str, predicate: str, by: str = LAMP_KEY) -> str:
    """Compute per-group box plot statistics over distinct values, and the mean and stddev over all values."""
    group_stats = f"""(
        SELECT {by}, list_sort(list_distinct(list(CAST({measure} AS DECIMAL(20, 6))))) AS points,
            avg({measure}) AS mean, stddev_samp({measure}) AS stddev, {exact_mean(measure)} AS exact_mean
        FROM readings WHERE {predicate} GROUP BY ALL)"""
    inliers = (
        "list_filter(points, lambda point: point BETWEEN low_fence AND high_fence)"
    )
    return f"""(
        SELECT {by}, n AS n_points, CAST(list_min({inliers}) AS DOUBLE) AS lower_whisker,
            CAST(lower_hinge AS DOUBLE) AS lower_hinge, CAST(middle AS DOUBLE) AS median,
            CAST(upper_hinge AS DOUBLE) AS upper_hinge, CAST(list_max({inliers}) AS DOUBLE) AS upper_whisker,
            mean, stddev, exact_mean
        FROM {with_box_stats(group_stats)})"""


def hourly_zone_averages(source: str) -> str:
    """Compute the record count and the mean of each measure per zone and hour."""
    return f"SELECT zone_path, {HOUR} AS hour_start, count(*) AS record_count, {ALL_MEANS} FROM {source} GROUP BY ALL"
