"""Load jobs for the readings store. All loads are idempotent."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from duskline.functions.segment_names import PREFIX
from duskline.functions.times import time_literal
from duskline.operators.filters import filter_time_range, named_streetlights
from duskline.operators.joins import with_merge_join_hint
from duskline.operators.readings import build_readings, dedup_readings
from duskline.operators.storage_types import cast_storage_types, split_valid_invalid
from duskline.plans.accounts import get_visible_zones
from duskline.ranges import LoadRequest, TimeRange
from duskline.schemas import MEASURES, Measure
from duskline.scratch import materialized
from duskline.sources.csv_files import is_segment, read_readings_csv
from duskline.sources.log_service import Transport, fetch_log_values
from duskline.sources.replies import (
    get_current_devices,
    failed_replies,
    get_latest_devices,
    read_log_entries,
    unreadable_listings,
)
from duskline.stores.quarantine import Quarantine


class Store(Protocol):
    """Storage interface required by the load jobs."""

    def read(self, time_range: TimeRange | None = None) -> DataFrame:
        """Return the readings in the inclusive time range, or all readings if no range is given."""

    def merge(self, readings: DataFrame, time_range: TimeRange | None = None) -> None:
        """Insert readings whose key is not yet stored. ``time_range`` is the range they fall in, if known."""

    def replace_range(self, readings: DataFrame, time_range: TimeRange) -> None:
        """Overwrite the inclusive time range with the given readings for that range."""

    def widen(self, columns: Sequence[StructField]) -> None:
        """Add any missing ``columns`` to the store's schema, with nulls for existing rows."""


@dataclass(frozen=True)
class LoadCounts:
    """The number of readings a load built, and how many of them failed storage validation."""

    readings: int
    misfits: int


def run_load(
    logs: DataFrame,
    devices: DataFrame,
    store: Store,
    quarantine: Quarantine,
    request: LoadRequest,
    measures: Sequence[Measure] = MEASURES,
) -> LoadCounts:
    """Merge the logs of a scheduled load or backfill into the store. Existing rows are never updated.

    ``request`` comes from ``resolve_load_request``, which rejects invalid dates before anything is written.
    ``measures`` come from ``resolve_measures``; any missing from the store's schema are added, even if never logged.
    """
    if extra_fields := [
        StructField(measure.column, measure.stored_type)
        for measure in measures
        if measure not in MEASURES
    ]:
        store.widen(extra_fields)
    metric_columns = {measure.metric: measure.column for measure in measures}
    string_metrics = [
        measure.metric for measure in measures if measure.stored_type == StringType()
    ]
    readings = build_readings(
        filter_time_range(logs, request.span),
        devices,
        metric_columns,
        texts=string_metrics,
    )
    null_columns = {
        measure.column: F.lit(None).cast("double")
        for measure in MEASURES
        if measure not in measures
    }
    timestamped = readings.withColumns(
        {**null_columns, "added_at": time_literal(request.as_of)}
    )
    return merge_into(store, timestamped, quarantine, request.span.label, request.span)


def fetch_and_load(
    transport: Transport,
    devices: DataFrame,
    store: Store,
    quarantine: Quarantine,
    request: LoadRequest,
    measures: Sequence[Measure] = MEASURES,
) -> LoadCounts:
    """Fetch logs from the remote service and pass them to ``run_load``. If any request fails, nothing is written."""
    logs = fetch_log_values(
        named_streetlights(devices),
        request.span,
        transport,
        [measure.metric for measure in measures],
    )
    return run_load(logs, devices, store, quarantine, request, measures)


@dataclass(frozen=True)
class ServiceClient:
    """Caller-supplied functions for fetching account profiles, device listings by ``zone_id`` and logs."""

    profiles: Callable[[], DataFrame]
    listings: Callable[[DataFrame], DataFrame]
    logs: Transport


def discover_and_load(
    client: ServiceClient,
    zones: DataFrame,
    store: Store,
    quarantine: Quarantine,
    request: LoadRequest,
    measures: Sequence[Measure] = MEASURES,
) -> LoadCounts:
    """Run ``fetch_and_load`` without a device registry by listing each zone under the accounts' roots once.

    Accounts without a valid root zone and unparseable listings are quarantined after the load succeeds.
    """
    visible_zones, accounts_without_root = get_visible_zones(client.profiles(), zones)
    with materialized(client.listings(visible_zones)) as listings, materialized(
        get_current_devices(listings)
    ) as devices:
        counts = fetch_and_load(
            client.logs, devices, store, quarantine, request, measures
        )
        quarantine.report(
            "accounts_without_root", request.span.label, accounts_without_root
        )
        quarantine.report(
            "unreadable_listings", request.span.label, unreadable_listings(listings)
        )
    return counts


def replay_load(
    logs: DataFrame,
    devices: DataFrame,
    store: Store,
    quarantine: Quarantine,
    request: LoadRequest,
) -> LoadCounts:
    """Replay a past load using only the logs the server had recorded by ``request.as_of``."""
    logs_as_of = logs.filter(F.col("update_time") <= time_literal(request.as_of))
    return run_load(logs_as_of, devices, store, quarantine, request)


def rebuild_range(
    logs: DataFrame,
    devices: DataFrame,
    store: Store,
    quarantine: Quarantine,
    time_range: TimeRange,
) -> LoadCounts:
    """Overwrite the inclusive time range with readings rebuilt from the logs, clearing it if there are none."""
    readings = build_readings(filter_time_range(logs, time_range, closed=True), devices)
    with materialized(cast_storage_types(readings)) as typed_df:
        valid_df, invalid_df = split_valid_invalid(typed_df)
        counts = LoadCounts(
            typed_df.count(), quarantine.report("misfits", time_range.label, invalid_df)
        )
        store.replace_range(valid_df, time_range)
    return counts


def load_replies(
    listings: DataFrame,
    responses: DataFrame,
    store: Store,
    quarantine: Quarantine,
    run_id: str = "replies",
) -> LoadCounts:
    """Merge landed log responses into the store, taking each device's attributes from its latest listing."""
    quarantine.report("unreadable_listings", run_id, unreadable_listings(listings))
    quarantine.report("failed_replies", run_id, failed_replies(responses))
    readings = build_readings(
        with_merge_join_hint(read_log_entries(responses)), get_latest_devices(listings)
    )
    return merge_into(store, readings, quarantine, run_id)


def import_segments(
    lines: DataFrame,
    store: Store,
    quarantine: Quarantine,
    run_id: str = "segments",
    prefix: str = PREFIX,
) -> LoadCounts:
    """Merge readings from the CSV segments matching ``prefix`` into the store, deduplicated by key."""
    raw_readings = read_readings_csv(
        lines.filter(is_segment(prefix=prefix)), measure_type="string"
    )
    return merge_into(store, dedup_readings(raw_readings), quarantine, run_id)


def merge_into(
    store: Store,
    readings: DataFrame,
    quarantine: Quarantine,
    run_id: str,
    time_range: TimeRange | None = None,
) -> LoadCounts:
    """Quarantine readings that fail storage validation and merge the rest. Empty input writes nothing."""
    with materialized(cast_storage_types(readings)) as typed_df:
        row_count = typed_df.count()
        if not row_count:
            return LoadCounts(0, 0)
        valid_df, invalid_df = split_valid_invalid(typed_df)
        counts = LoadCounts(row_count, quarantine.report("misfits", run_id, invalid_df))
        store.merge(valid_df, time_range)
    return counts
