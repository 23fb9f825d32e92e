"""Parse the server's JSON responses into typed rows.

Each reader takes a DataFrame with one response per row in ``body`` and passes the other columns through, so it
works on tables, streams and landed files. A body is *well-formed* if it is exactly one JSON array of objects.
Any other body yields no rows; a truncated body is not partially parsed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duskline.functions.json_arrays import json_integer, parse_json_objects
from duskline.functions.numbers import parse_number
from duskline.functions.times import parse_time
from duskline.operators.columns import with_columns_once
from duskline.operators.filters import DEVICE_COLUMNS

HTTP_OK = 200

# DDL schemas of the server's JSON objects.
_DEVICE_FIELDS = "id variant, geoZoneNamesPath string, categoryStrId string, idOnController string, name string"
_LOG_FIELDS = "deviceId variant, eventTime string, updateTime string, name string, value string, status string"


def read_devices(listings: DataFrame) -> DataFrame:
    """Explode well-formed device listings into one row per entry, with its ``position`` in the listing."""
    passthrough_columns = _get_passthrough_columns(listings)
    items = listings.select(
        *passthrough_columns,
        F.posexplode(_parse_device_objects()).alias("position", "item"),
    )
    return items.withColumn("device_id", json_integer(F.col("item.id"))).selectExpr(
        *passthrough_columns,
        "position",
        "device_id",
        "item.geoZoneNamesPath AS zone_path",
        "item.categoryStrId AS category",
        "item.idOnController AS id_on_controller",
        "item.name AS lamp_name",
    )


def get_latest_devices(listings: DataFrame) -> DataFrame:
    """Return one row per device, taking all attributes from its most recent listing entry."""
    attributes = F.struct(*DEVICE_COLUMNS[1:])
    return (
        read_devices(listings)
        .filter(F.col("device_id").isNotNull())
        .groupBy("device_id")
        .agg(
            F.max_by(
                attributes, F.struct("fetched_at", "listing_id", "position")
            ).alias("latest")
        )
        .select("device_id", "latest.*")
    )


def get_current_devices(listings: DataFrame) -> DataFrame:
    """Apply ``get_latest_devices`` to each zone's latest well-formed listing only, so removed devices are excluded."""
    valid_listings = listings.filter(_parse_device_objects().isNotNull())
    latest_listing_ids = valid_listings.groupBy("zone_id").agg(
        F.expr("max_by(listing_id, (fetched_at, listing_id)) AS listing_id")
    )
    return get_latest_devices(
        listings.join(latest_listing_ids, "listing_id", "left_semi")
    )


def unreadable_listings(listings: DataFrame) -> DataFrame:
    """Return the malformed listings that ``read_devices`` skips."""
    return listings.filter(_parse_device_objects().isNull())


def read_log_entries(responses: DataFrame, strict: bool = False) -> DataFrame:
    """Explode valid responses into one row per log entry, with a string ``raw_value`` and null for invalid timestamps.

    With ``strict``, a non-200 or malformed response fails the job that reads it.
    """
    passthrough_columns = _get_passthrough_columns(responses)
    objects = (
        F.coalesce(_parse_log_objects(), raise_response_error(*passthrough_columns))
        if strict
        else _parse_log_objects()
    )
    items = responses.select(*passthrough_columns, F.explode(objects).alias("item"))
    fields = {
        "device_id": json_integer(F.col("item.deviceId")),
        "event_time": parse_time("item.eventTime"),
        "update_time": parse_time("item.updateTime"),
        "metric": F.col("item.name"),
        "raw_value": F.col("item.value"),
        "status": F.col("item.status"),
    }
    return with_columns_once(items, fields).drop("item")


def read_log_values(responses: DataFrame, strict: bool = False) -> DataFrame:
    """Return ``read_log_entries`` plus ``amount``: ``raw_value`` parsed as a number, or null if non-numeric."""
    return read_log_entries(responses, strict).withColumn(
        "amount", parse_number("raw_value")
    )


def failed_replies(responses: DataFrame) -> DataFrame:
    """Return the invalid log responses, with ``problem`` set to 'bad_status' or 'unreadable'."""
    return responses.filter(~is_valid_response()).withColumn(
        "problem",
        F.when(F.col("http_status") == HTTP_OK, "unreadable").otherwise("bad_status"),
    )


def entry_count() -> Column:
    """Return the number of log entries in a response, or null if the response is invalid."""
    return F.array_size(_parse_log_objects())


def is_valid_response() -> Column:
    """Check whether a response has status 200 and a well-formed body. The result is never null."""
    return _parse_log_objects().isNotNull()


def raise_response_error(*identity_columns: str) -> Column:
    """Return an expression that fails the job with an error identifying the response by ``identity_columns``."""
    return F.raise_error(
        F.concat(
            F.lit("Failed or unreadable reply: "),
            F.to_json(F.struct(*identity_columns)),
        )
    )


def _parse_device_objects() -> Column:
    return parse_json_objects(F.col("body"), _DEVICE_FIELDS)


def _parse_log_objects() -> Column:
    return F.when(
        F.col("http_status") == HTTP_OK, parse_json_objects(F.col("body"), _LOG_FIELDS)
    )


def _get_passthrough_columns(responses: DataFrame) -> list[str]:
    return [name for name in responses.columns if name != "body"]
