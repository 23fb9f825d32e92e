"""Load planning from the history of load and log requests: requested ranges, their sizes and coverage gaps."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duskline.functions.segment_names import segment_name
from duskline.functions.times import add_seconds, floor_hour, parse_time, time_literal
from duskline.operators.columns import with_columns_once
from duskline.operators.readings import union_batches
from duskline.operators.slices import explode_day_slices
from duskline.operators.timelines import (
    count_active_intervals,
    find_flagged_runs,
    compute_running_totals,
)
from duskline.ranges import HISTORY_START, LOOK_BACK_SECONDS
from duskline.schemas import SAMPLE_KEY
from duskline.sources.replies import (
    HTTP_OK,
    entry_count,
    is_valid_response,
    read_log_entries,
)


def resolve_load_ranges(requests: DataFrame) -> DataFrame:
    """Apply the rules of ``resolve_load_request`` to a table of load requests.

    ``outcome`` is 'bad_from', 'bad_to', 'reversed' or 'ok'. Only valid requests have a ``mode``, a range
    and, for backfills, the ``segment`` that a CSV store would write.
    """
    parsed_bounds = {
        "given_start": parse_time("from_text", "/"),
        "given_end": parse_time("to_text", "/"),
    }
    outcome = F.expr(
        """CASE WHEN from_text != '' AND given_start IS NULL THEN 'bad_from'
            WHEN to_text != '' AND given_end IS NULL THEN 'bad_to'
            WHEN given_end < given_start THEN 'reversed' ELSE 'ok' END"""
    )
    is_backfill = F.expr("given_start IS NOT NULL OR given_end IS NOT NULL")
    is_valid = outcome == "ok"
    end = F.coalesce("given_end", floor_hour(F.col("submitted_at")))
    default_start = F.when(is_backfill, time_literal(HISTORY_START)).otherwise(
        add_seconds(end, -LOOK_BACK_SECONDS)
    )
    start = F.coalesce("given_start", default_start)
    resolved = {
        "mode": F.when(is_backfill, "backfill").otherwise("scheduled"),
        "range_start": start,
        "range_end": end,
        "segment": F.when(is_backfill, segment_name(start, end)),
    }
    output_columns = [
        F.when(is_valid, value).alias(name) for name, value in resolved.items()
    ]
    return with_columns_once(requests, parsed_bounds).select(
        "request_id", "account_id", outcome.alias("outcome"), *output_columns
    )


def build_request_slices(requests: DataFrame) -> DataFrame:
    """Split each valid load request into the day slices used to fetch its logs."""
    return explode_day_slices(resolve_load_ranges(requests)).select(
        "request_id", "slice_no", "slice_start", "slice_end"
    )


def compute_load_range_sizes(requests: DataFrame, readings: DataFrame) -> DataFrame:
    """Count the stored readings and their distinct dates in each request's inclusive range.

    To avoid a range join, requests and readings are unioned into one timeline. The row count is the difference
    between the running totals at the range end and just before its start. The date count is the number of dates
    whose first reading is at or before the end, minus those whose last reading is before the start.
    """
    ranges = resolve_load_ranges(requests).filter("range_start <= range_end")
    boundary_times = F.array(add_seconds(F.col("range_start"), -1), "range_end")
    boundaries = ranges.select(
        "*", F.posexplode(boundary_times).alias("is_end", "instant")
    )

    instant = F.col("instant")
    day_window = Window.partitionBy(F.to_date(instant))
    counts_per_second = (
        readings.groupBy(F.col("event_time").alias("instant"))
        .agg(F.count("*").alias("readings"))
        .select(
            "*",
            (instant == F.min(instant).over(day_window))
            .cast("int")
            .alias("days_begun"),
            (instant == F.max(instant).over(day_window))
            .cast("int")
            .alias("days_ended"),
        )
    )
    timeline = union_batches(counts_per_second, boundaries.select(instant)).fillna(0)
    running_totals = compute_running_totals(
        timeline, [], ["readings", "days_begun", "days_ended"]
    )
    return (
        boundaries.join(running_totals, "instant")
        .groupBy("request_id", "range_start", "range_end")
        .agg(
            F.expr(
                "sum(IF(is_end = 1, total_readings, -total_readings)) AS stored_rows"
            ),
            F.expr(
                "sum(IF(is_end = 1, total_days_begun, -total_days_ended)) AS stored_days"
            ),
        )
        .withColumn("stored_days", F.expr("IF(stored_rows > 0, stored_days, 0)"))
    )


def compute_account_load_coverage(requests: DataFrame) -> DataFrame:
    """Merge each account's overlapping or adjacent requested ranges into contiguous intervals."""
    active_counts = count_active_intervals(
        resolve_load_ranges(requests),
        ["account_id"],
        "range_start",
        "range_end",
        {"calls": "true"},
    )
    return find_flagged_runs(
        active_counts, ["account_id"], "total_calls > 0", weight="opened"
    ).withColumnsRenamed(
        {
            "run_start": "covered_from",
            "run_end": "covered_to",
            "run_weight": "request_count",
        }
    )


def build_refetch_plan(responses: DataFrame) -> DataFrame:
    """Return, per device, the inclusive ranges covered by a failed request but by no valid response."""
    flagged_df = with_columns_once(
        responses,
        {"is_good": is_valid_response(), "until": add_seconds(F.col("range_to"), 1)},
    )
    device_requests = flagged_df.withColumn(
        "device_id", F.explode("device_ids")
    ).filter("device_id IS NOT NULL")
    active_counts = count_active_intervals(
        device_requests,
        ["device_id"],
        "range_from",
        "until",
        {"good": "is_good", "failed": "NOT is_good"},
    )
    return find_flagged_runs(
        active_counts, ["device_id"], "total_failed > 0 AND total_good = 0"
    ).select(
        "device_id",
        F.col("run_start").alias("missing_from"),
        add_seconds(F.col("run_end"), -1).alias("missing_to"),
    )


def compute_service_reliability(responses: DataFrame) -> DataFrame:
    """Count log requests, failures by type, returned entries and new samples per request hour.

    Every scheduled load refetches a full day, so the ratio of ``entry_count`` to ``new_sample_count`` measures
    the lookback overhead. A sample counts as new in the hour of the first request that returned it.
    """
    request_hour = floor_hour(F.col("requested_at")).alias("hour_start")
    is_http_ok = F.col("http_status").eqNullSafe(HTTP_OK)
    response_counts = (
        with_columns_once(responses, {"entries": entry_count()})
        .groupBy(request_hour)
        .agg(
            F.count("*").alias("request_count"),
            F.count_if(~is_http_ok).alias("bad_status_count"),
            F.count_if(is_http_ok & F.isnull("entries")).alias("unreadable_count"),
            F.sum("entries").alias("entry_count"),
        )
    )
    new_sample_counts = (
        read_log_entries(responses)
        .groupBy(*SAMPLE_KEY)
        .agg(F.min("requested_at").alias("requested_at"))
        .groupBy(request_hour)
        .agg(F.count("*").alias("new_sample_count"))
    )
    return response_counts.join(new_sample_counts, "hour_start", "left").fillna(0)
