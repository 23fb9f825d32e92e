"""Fetch logs from the remote service, distributing requests across the cluster.

A *transport* maps a DataFrame of requests (``slice_start``, ``slice_end``, ``device_ids``, ``metrics``) to the
returned log rows, each tagged with its ``slice_end``. The caller handles authentication and HTTP.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from datetime import datetime
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duskline.functions.times import time_literal
from duskline.operators.filters import filter_metrics, filter_time_range
from duskline.operators.ordering import add_row_numbers
from duskline.operators.joins import with_merge_join_hint
from duskline.operators.slices import explode_day_slices
from duskline.ranges import TimeRange
from duskline.schemas import METRICS
from duskline.scratch import materialize, create_scratch_folder
from duskline.sources.replies import HTTP_OK, read_log_entries
from duskline.sources.tables import TABLE_SCHEMAS

Transport = Callable[[DataFrame], DataFrame]

# Sends one request for (device ids, metrics, inclusive start, inclusive end) and returns the HTTP status and body.
SendRequest = Callable[
    [list[int], list[str], datetime, datetime], tuple[int, str | None]
]

# Requests the devices of one zone and returns the HTTP status and body.
ListZone = Callable[[int], tuple[int, str | None]]

_REQUEST_KEY = ("slice_end", "device_ids")
_RESPONSE_SCHEMA = "slice_end timestamp_ntz, body string"
_FETCHED_COLUMNS = (
    "slice_end",
    "device_id",
    "event_time",
    "update_time",
    "metric",
    "raw_value",
    "status",
)


def fetch_log_values(
    devices: DataFrame,
    time_range: TimeRange,
    transport: Transport,
    metrics: Sequence[str] = METRICS,
    devices_per_request: int = 100,
) -> DataFrame:
    """Fetch the devices' log rows in ``time_range``. A row on the boundary of two slices is returned once per slice."""
    return transport(
        plan_requests(devices, time_range, metrics, devices_per_request)
    ).select(*_FETCHED_COLUMNS)


def plan_requests(
    devices: DataFrame,
    time_range: TimeRange,
    metrics: Sequence[str],
    devices_per_request: int,
) -> DataFrame:
    """Build one request per day slice and batch of at most ``devices_per_request`` devices."""
    numbered_devices = add_row_numbers(
        devices.select("device_id").distinct(), ["device_id"], "place"
    )
    batches = numbered_devices.groupBy(
        F.ceil(F.col("place") / devices_per_request)
    ).agg(F.sort_array(F.collect_list("device_id")).alias("device_ids"))
    ranges = batches.withColumns(
        {
            "range_start": time_literal(time_range.start),
            "range_end": time_literal(time_range.end),
        }
    )
    metrics_column = F.lit(list(metrics)).alias("metrics")
    return explode_day_slices(ranges).select(
        "slice_start", "slice_end", "device_ids", metrics_column
    )


def make_remote_transport(
    send_request: SendRequest, connections: int = 8, requests_per_task: int = 1_000
) -> Transport:
    """Build a transport that calls ``send_request`` from at most ``connections`` tasks at once to limit service load.

    Requests are sent in rounds, and each round's raw responses are persisted. Losing an executor therefore retries
    at most about ``requests_per_task`` requests, and parsing is distributed across the whole cluster.
    A non-200 or malformed response fails the fetch, so a load cannot mistake it for an empty result.
    """

    def send_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, request in enumerate(batch.to_pylist()):
                start = request["slice_start"]
                end = request["slice_end"]
                status, body = send_request(
                    request["device_ids"], request["metrics"], start, end
                )
                if status != HTTP_OK:
                    raise OSError(
                        f"The log service answered {status} when asked for {start} to {end}"
                    )
                # Responses can be large, so yield each one before sending the next request.
                response = {
                    "slice_end": batch["slice_end"].slice(row_index, 1),
                    "body": pa.array([body], pa.string()),
                }
                yield pa.record_batch(response)

    def transport(requests: DataFrame) -> DataFrame:
        requests = materialize(requests)
        staging_folder = create_scratch_folder(requests.sparkSession)
        num_rounds = ceil(requests.count() / (connections * requests_per_task))
        for round_index in range(num_rounds):
            round_requests = requests.filter(
                F.pmod(F.xxhash64(*_REQUEST_KEY), F.lit(num_rounds)) == round_index
            )
            responses = round_requests.repartition(
                connections, *_REQUEST_KEY
            ).mapInArrow(send_requests, _RESPONSE_SCHEMA)
            responses.write.parquet(staging_folder.child(f"wave-{round_index}"))
        staged_responses = requests.sparkSession.read.schema(_RESPONSE_SCHEMA).parquet(
            staging_folder.path, recursiveFileLookup=True
        )
        return with_merge_join_hint(
            read_log_entries(
                staged_responses.withColumn("http_status", F.lit(HTTP_OK)), strict=True
            )
        )

    return transport


def make_profile_fetcher(
    spark: SparkSession, fetch_profiles: Callable[[], Iterable[tuple[int, str]]]
) -> Callable[[], DataFrame]:
    """Build a fetcher that calls ``fetch_profiles`` for the id and profile body of each account the caller can access."""
    return lambda: spark.createDataFrame(
        list(fetch_profiles()), TABLE_SCHEMAS["profiles"]
    )


def make_listing_fetcher(
    list_zone: ListZone, fetched_at: datetime, connections: int = 8
) -> Callable[[DataFrame], DataFrame]:
    """Build a fetcher that calls ``list_zone`` per ``zone_id`` from at most ``connections`` tasks, failing on non-200."""

    def send_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for zone_id in (
            zone_id for batch in batches for zone_id in batch["zone_id"].to_pylist()
        ):
            status, body = list_zone(zone_id)
            if status != HTTP_OK:
                raise OSError(
                    f"The service answered {status} when asked for the devices of zone {zone_id}"
                )
            yield pa.record_batch(
                {"zone_id": [zone_id], "body": pa.array([body], pa.string())}
            )

    def fetch_listings(zones: DataFrame) -> DataFrame:
        responses = zones.repartition(connections, "zone_id").mapInArrow(
            send_requests, "zone_id bigint, body string"
        )
        return responses.withColumns(
            {"listing_id": F.col("zone_id"), "fetched_at": time_literal(fetched_at)}
        )

    return fetch_listings


def make_archive_transport(logs: DataFrame) -> Transport:
    """Build a transport that serves all requests from archived server logs with a single join on device and date."""

    def transport(requests: DataFrame) -> DataFrame:
        start, end, metric_lists = requests.agg(
            F.min("slice_start"), F.max("slice_end"), F.collect_set("metrics")
        ).first()
        logs_in_range = (
            filter_time_range(logs, TimeRange(start, end), closed=True)
            if start
            else logs.limit(0)
        )
        dates = F.sequence(
            F.col("slice_start").cast("date"), F.col("slice_end").cast("date")
        )
        exploded_requests = requests.withColumn(
            "device_id", F.explode("device_ids")
        ).withColumn("date", F.explode(dates))
        # Force a sort-merge join: Spark's size estimate ignores explode, so it could broadcast every device's requests.
        return (
            filter_metrics(logs_in_range, set().union(*metric_lists))
            .withColumn("date", F.col("event_time").cast("date"))
            .join(exploded_requests.hint("merge"), ["device_id", "date"])
            .filter(
                "event_time BETWEEN slice_start AND slice_end AND array_contains(metrics, metric)"
            )
        )

    return transport
