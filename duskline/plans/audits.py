"""Load audits for rejected, deduplicated, missed and not yet stored data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duskline.functions.numbers import is_numeric
from duskline.functions.times import HOUR_SECONDS, floor_hour, seconds_between
from duskline.operators.averages import dimensions
from duskline.operators.columns import stack
from duskline.operators.filters import (
    STREETLIGHT,
    all_not_null,
    filter_metrics,
    filter_time_range,
    named_streetlights,
)
from duskline.operators.joins import join_devices, join_lookup
from duskline.operators.medians import exact_median
from duskline.operators.readings import (
    TIME_FIRST_KEY,
    build_readings,
    pivot_metrics,
    union_batches,
    select_valid_samples,
)
from duskline.operators.storage_types import cast_storage_types, split_valid_invalid
from duskline.ranges import LOOK_BACK_SECONDS, TimeRange
from duskline.schemas import (
    READING_KEY,
    LAMP,
    MEASURE_COLUMNS,
    METRIC_COLUMNS,
    METRICS,
    TIME_COLUMNS,
)
from duskline.scratch import materialize
from duskline.stores.quarantine import Quarantine


def audit_log_rejections(
    logs: DataFrame, devices: DataFrame, quarantine: Quarantine, run_id: str = "log"
) -> DataFrame:
    """Count all log rows by device and ``outcome``: the first matching rejection reason, or 'usable'.

    Rejected rows are quarantined as 'rejected_log_values'. To validate the log only once, a device's usable count
    is its total row count, which needs only the id column, minus its rejected count.
    """
    rejection_reason = (
        F.when(~F.col("registered"), "unknown_device")
        .when(~F.col("category").eqNullSafe(STREETLIGHT), "not_streetlight")
        .when(
            F.col("metric").isNull() | ~F.col("metric").isin(*METRICS), "other_metric"
        )
        .when(~all_not_null(*LAMP), "no_zone_or_name")
        .when(~all_not_null(*TIME_COLUMNS), "no_time")
        .when(F.col("raw_value").isNull() | ~is_numeric("raw_value"), "not_numeric")
    )
    classified_logs = join_devices(logs, devices, "left").select(
        *logs.columns, rejection_reason.alias("outcome")
    )
    quarantine.report(
        "rejected_log_values", run_id, classified_logs.filter(all_not_null("outcome"))
    )

    rejected_counts = (
        quarantine.read("rejected_log_values", run_id)
        .groupBy("device_id", "outcome")
        .count()
    )
    signed_counts = union_batches(
        logs.groupBy("device_id").agg(
            F.lit("usable").alias("outcome"), F.count("*").alias("row_count")
        ),
        rejected_counts.select(
            "device_id",
            stack(
                ["outcome", "row_count"], [("outcome", "count"), ("'usable'", "-count")]
            ),
        ),
    )
    return (
        signed_counts.groupBy("device_id", "outcome")
        .agg(F.sum("row_count").alias("row_count"))
        .filter("row_count > 0")
    )


def audit_load(
    logs: DataFrame, devices: DataFrame, readings: DataFrame, time_range: TimeRange
) -> DataFrame:
    """Return one row counting a load's deliveries, the stored rows it would rewrite, their total and distinct keys."""
    deliveries = (
        select_valid_samples(filter_time_range(logs, time_range), devices)
        .select(*READING_KEY, "update_time")
        .distinct()
    )
    key_counts = _count_rows_per_key(
        deliveries, filter_time_range(readings, time_range, closed=True)
    )
    fetched_count = F.zeroifnull(F.sum("logged"))
    stored_count = F.zeroifnull(F.sum("stored"))
    return key_counts.agg(
        fetched_count.alias("fetched_rows"),
        stored_count.alias("stored_rows"),
        (fetched_count + stored_count).alias("combined_rows"),
        F.count("*").alias("deduplicated_rows"),
    )


def reconcile_store(
    logs: DataFrame, devices: DataFrame, readings: DataFrame
) -> DataFrame:
    """Count keys found in the log, the store or both, per zone and day. ``log_only`` keys need a backfill."""
    in_log = F.col("logged") > 0
    in_store = F.col("stored") > 0
    key_counts = _count_rows_per_key(select_valid_samples(logs, devices), readings)
    return key_counts.groupBy(*dimensions(["zone_path", "event_date"])).agg(
        F.count_if(in_log & in_store).alias("in_both"),
        F.count_if(~in_store).alias("log_only"),
        F.count_if(~in_log).alias("store_only"),
    )


def preview_rebuild(
    logs: DataFrame,
    devices: DataFrame,
    readings: DataFrame,
    time_range: TimeRange | None = None,
) -> DataFrame:
    """Diff the stored readings by key against a rebuild from the log, for the closed range or the whole store.

    The ``change`` is 'added', 'removed' or 'changed'. A changed reading lists its ``changed_columns``.
    """
    if time_range:
        logs, readings = (
            filter_time_range(df, time_range, closed=True) for df in (logs, readings)
        )
    rebuilt, _ = split_valid_invalid(cast_storage_types(build_readings(logs, devices)))
    value_cols = ["update_time", *MEASURE_COLUMNS]
    old_df = readings.select(*READING_KEY, F.struct(*value_cols).alias("old"))
    new_df = rebuilt.select(*READING_KEY, F.struct(*value_cols).alias("new"))
    changed_cols_sql = ", ".join(
        f"IF(old.{name} <=> new.{name}, NULL, '{name}')" for name in value_cols
    )
    return (
        old_df.join(new_df, list(TIME_FIRST_KEY), "full")
        .filter("old IS DISTINCT FROM new")
        .selectExpr(
            *READING_KEY,
            "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change",
            f"IF(change = 'changed', concat_ws(',', {changed_cols_sql}), NULL) AS changed_columns",
        )
    )


def find_discarded_corrections(logs: DataFrame, devices: DataFrame) -> DataFrame:
    """Find metrics whose latest value for a reading differs from the value kept from its first delivery."""
    versions_sql = ", ".join(
        f"""named_struct(
            'metric', '{metric}',
            'kept_value', min_by({column}, update_time),
            'latest_value', max_by({column}, update_time) FILTER (WHERE {column} IS NOT NULL),
            'latest_update', max(update_time) FILTER (WHERE {column} IS NOT NULL))"""
        for metric, column in METRIC_COLUMNS.items()
    )
    return (
        pivot_metrics(select_valid_samples(logs, devices))
        .groupBy(*READING_KEY)
        .agg(
            F.count("*").alias("deliveries"),
            F.expr(f"array({versions_sql}) AS versions"),
        )
        .filter("deliveries > 1")
        .select(*READING_KEY, F.inline("versions"))
        .filter("latest_value IS NOT NULL AND kept_value IS DISTINCT FROM latest_value")
    )


def audit_late_arrivals(logs: DataFrame) -> DataFrame:
    """Summarize each device's delay between event time and arrival at the server, in seconds.

    ``missed_count`` counts values that arrived after the last scheduled load covering their event time.
    """
    event_time = F.col("event_time")
    update_time = F.col("update_time")
    delay = F.col("delay")
    # Encode metrics as a bitmask so each delivery is shuffled as one row and duplicate metrics count only once.
    metric_bit = F.expr(f"shiftleft(1, int(array_position(array{METRICS}, metric)))")
    is_missed = seconds_between(floor_hour(event_time), update_time) > LOOK_BACK_SECONDS
    delays = materialize(
        filter_metrics(logs)
        .filter(all_not_null(*TIME_COLUMNS))
        .groupBy("device_id", event_time, update_time)
        .agg(F.bit_count(F.bit_or(metric_bit)).alias("values"))
        .groupBy("device_id", seconds_between(event_time, update_time).alias("delay"))
        .agg(
            F.sum("values").alias("value_count"),
            F.sum(F.col("values") * is_missed.cast("int")).alias("missed"),
        )
    )
    counts = delays.groupBy("device_id").agg(
        F.sum("value_count").alias("value_count"),
        F.sum(F.when(delay < 0, F.col("value_count")).otherwise(0)).alias(
            "early_count"
        ),
        F.sum("missed").alias("missed_count"),
        F.max(delay).alias("max_delay"),
    )
    median = F.col("median").alias("median_delay")
    delay_stats = counts.join(
        exact_median(delays, ["device_id"], "delay", "value_count"), "device_id"
    )
    return delay_stats.select(
        "device_id", "value_count", "early_count", "missed_count", median, "max_delay"
    )


def compute_look_back_coverage(
    logs: DataFrame,
    devices: DataFrame,
    look_back_hours: Sequence[int] = (1, 3, 6, 12, 24, 48, 72, 168),
) -> DataFrame:
    """Count the logged readings that hourly loads would have captured, per zone and look-back window.

    A longer look-back captures more late readings but refetches all the others more often. A reading is captured
    if it was first delivered by the time of the last load covering its hour.
    """
    arrival_delay = seconds_between(
        floor_hour(F.col("event_time")), F.min("update_time")
    )
    coverage_exprs = [
        (hours, f"count_if(wait <= {hours * HOUR_SECONDS})")
        for hours in look_back_hours
    ]
    return (
        select_valid_samples(logs, devices)
        .groupBy(*READING_KEY)
        .agg(arrival_delay.alias("wait"))
        .groupBy("zone_path")
        .agg(
            stack(["look_back_hours", "caught_count"], coverage_exprs),
            F.count("*").alias("reading_count"),
        )
        .withColumn("caught_share", F.col("caught_count") / F.col("reading_count"))
    )


def find_lamp_name_collisions(logs: DataFrame, devices: DataFrame) -> DataFrame:
    """Find streetlights that share a zone and name, and count the timestamps at which more than one reported."""
    lamps = named_streetlights(devices).select("device_id", *LAMP)
    duplicate_names = (
        lamps.groupBy(*LAMP)
        .agg(
            F.count("*").alias("device_count"),
            F.min("device_id").alias("first_device_id"),
            F.max("device_id").alias("last_device_id"),
        )
        .filter(F.col("device_count") > 1)
    )
    colliding_devices = join_lookup(lamps, duplicate_names, LAMP).select(
        "device_id", "first_device_id"
    )
    collision_counts = (
        filter_metrics(logs)
        .filter(all_not_null("event_time"))
        .join(colliding_devices, "device_id")
        .groupBy("first_device_id", "event_time")
        .agg((F.min("device_id") < F.max("device_id")).alias("clash"))
        .groupBy("first_device_id")
        .agg(F.count_if("clash").alias("clashes"))
    )
    collisions = duplicate_names.join(collision_counts, "first_device_id", "left")
    return collisions.select(
        *duplicate_names.columns, F.zeroifnull("clashes").alias("clashing_instants")
    )


def compute_device_log_coverage(logs: DataFrame, devices: DataFrame) -> DataFrame:
    """Summarize every registered or logged device, to find devices with no logs and logs from unknown devices."""
    log_stats = logs.groupBy("device_id").agg(
        F.count("*").alias("log_rows"), *_build_time_range_aggregates("event_time")
    )
    presence = F.when(~F.col("registered"), "log_only").when(
        F.col("log_rows").isNull(), "device_only"
    )
    return join_devices(log_stats, devices).select(
        "device_id",
        presence.otherwise("both").alias("presence"),
        *LAMP,
        "category",
        F.zeroifnull("log_rows").alias("log_rows"),
        "first_event",
        "last_event",
    )


def compute_metric_coverage(logs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return row counts, device count and event time range for every metric in the catalog or the log."""
    log_stats = (
        logs.filter(all_not_null("metric"))
        .groupBy("metric")
        .agg(
            F.count("*").alias("row_count"),
            F.count(F.when(is_numeric("raw_value"), 1)).alias("numeric_count"),
            F.count_distinct("device_id").alias("device_count"),
            *_build_time_range_aggregates("event_time"),
        )
    )
    return catalog.join(log_stats, "metric", "full").fillna(
        0, ["row_count", "numeric_count", "device_count"]
    )


def _build_time_range_aggregates(time_col: str) -> list[Column]:
    return [F.min(time_col).alias("first_event"), F.max(time_col).alias("last_event")]


def _count_rows_per_key(logged_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Count logged and stored rows per key, using one aggregation instead of an outer join."""
    tagged_dfs = [
        df.select(*READING_KEY, F.lit(in_log).alias("in_log"))
        for df, in_log in ((logged_df, True), (stored_df, False))
    ]
    grouped = union_batches(*tagged_dfs).groupBy(*READING_KEY)
    return grouped.agg(
        F.count_if("in_log").alias("logged"),
        F.count_if(~F.col("in_log")).alias("stored"),
    )
