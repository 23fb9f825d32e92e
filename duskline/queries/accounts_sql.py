"""DuckDB reference SQL for the queries in ``accounts``."""

from duskline.queries import common_sql as sql

FILTER_ZONE_SUBTREE = """
    SELECT device_id, zone_path, category, id_on_controller, lamp_name FROM devices
    WHERE category = 'streetlight' AND starts_with(zone_path || '/', 'Fleet/North/')"""

PROFILE_ROOT_ZONE = f"""
    SELECT account_id, root_value,
        CASE WHEN objects IS NULL THEN 'unreadable' WHEN entry IS NULL THEN 'missing'
            WHEN digits IS NOT TRUE THEN 'bad_value' WHEN zone_id IS NULL THEN 'unknown_zone'
            ELSE 'ok' END AS outcome,
        zone_id AS root_zone_id, zone_name
    FROM (
        SELECT *, entry ->> 'value' AS root_value, regexp_full_match(root_value, '[0-9]+') AS digits
        FROM (
            SELECT *, list_filter(objects, lambda item: (item ->> 'key') = 'geoZoneRootId')[1] AS entry
            FROM {sql.with_json_objects("profiles")}))
    LEFT JOIN zones ON zone_id = CASE WHEN digits THEN TRY_CAST(root_value AS BIGINT) END"""

ACCOUNT_ZONES = f"""(
    WITH RECURSIVE walk AS (
        SELECT account_id, root_zone_id, root_zone_id AS zone_id, 0 AS levels_below
        FROM ({PROFILE_ROOT_ZONE}) WHERE outcome = 'ok'
        UNION ALL
        SELECT account_id, root_zone_id, zones.zone_id, levels_below + 1
        FROM walk JOIN zones ON parent_id = walk.zone_id WHERE zones.zone_id <> root_zone_id)
    FROM walk)"""

_ACCOUNT_DEVICES = f"(FROM {ACCOUNT_ZONES} JOIN devices USING (zone_id))"

ACCOUNT_LAMPS = f"""
    SELECT account_id, device_id, zone_id, levels_below FROM {_ACCOUNT_DEVICES} WHERE category = 'streetlight'"""

_ACCOUNT_KEY = f"account_id, {sql.READING_KEY}"
_ACCOUNT_SAMPLES = sql.samples(sql.LAST_24_HOURS, devices=_ACCOUNT_DEVICES)

LOAD_ACCOUNTS = f"FROM {sql.first_per_key(sql.deliveries(_ACCOUNT_SAMPLES, _ACCOUNT_KEY), _ACCOUNT_KEY)}"

ZONE_TREE_CHECK = """
    WITH RECURSIVE walk AS (
        SELECT zone_id, CASE WHEN parent_id IS NULL THEN 'rooted' ELSE 'orphaned' END AS state,
            zone_id AS top_zone_id, 0 AS depth
        FROM zones WHERE parent_id IS NULL OR parent_id NOT IN (SELECT zone_id FROM zones)
        UNION ALL
        SELECT zones.zone_id, state, top_zone_id, depth + 1 FROM walk JOIN zones ON parent_id = walk.zone_id)
    SELECT zone_id, coalesce(state, 'looping') AS state, top_zone_id, depth,
        count(*) FILTER (category = 'streetlight') AS streetlights
    FROM zones LEFT JOIN walk USING (zone_id) LEFT JOIN devices USING (zone_id) GROUP BY ALL"""
