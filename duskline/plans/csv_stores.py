"""Load and maintenance jobs for the CSV stores."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duskline.functions.segment_names import PREFIX, hourly_segment, parse_segment_range
from duskline.operators.columns import with_columns_once
from duskline.operators.filters import filter_time_range
from duskline.operators.joins import join_lookup, with_merge_join_hint
from duskline.operators.readings import (
    build_readings,
    dedup_readings,
    merge_readings,
    union_batches,
)
from duskline.operators.timelines import count_active_intervals, find_flagged_runs
from duskline.ranges import LoadRequest, TimeRange
from duskline.schemas import READING_KEY, LAMP, STANDARD_HEADER
from duskline.scratch import materialized
from duskline.sources.csv_files import (
    split_body_into_lines,
    is_segment,
    read_readings_csv,
    read_segments,
)
from duskline.sources.file_trees import list_files, read_file_lines
from duskline.stores.csv_format import format_csv_line
from duskline.stores.named_files import write_named_files
from duskline.stores.segments import SegmentStore, write_daily_stores


def run_csv_load(
    logs: DataFrame,
    devices: DataFrame,
    store: SegmentStore,
    request: LoadRequest,
    external_lines: DataFrame | None = None,
) -> int:
    """Merge a load's logs with the segments that overlap its range, and return the number of readings in those logs.

    On a key conflict, the existing row is kept unchanged. Existing rows come from the store and from
    ``external_lines``, the lines of segment files stored elsewhere. A scheduled load writes one segment per hour;
    a backfill writes one for its whole range. Nothing is written if there are no valid logs.
    """
    with materialized(
        build_readings(filter_time_range(logs, request.span), devices)
    ) as new_readings:
        if not (count := new_readings.count()):
            return 0
        with store.turn():
            existing = store.read_overlapping(request.span)
            if external_lines is not None:
                existing = union_batches(
                    existing, read_segments(external_lines, request.span, store.prefix)
                )
            write = store.write_hourly if request.scheduled else store.write_range
            write(merge_readings(existing, new_readings), request.span)
    return count


def load_in_place(
    logs: DataFrame,
    devices: DataFrame,
    root: str,
    time_range: TimeRange,
    prefix: str = PREFIX,
) -> None:
    """Update every directory of segment files at or below ``root`` for the half-open time range.

    A directory receives readings only for lamps already in its segments. Any such readings are merged with its
    overlapping segments, keeping the existing row on a key conflict. Each non-empty hour is written as one plain file,
    as other tools expect. All other files are left unchanged. Directories and hours are written in parallel.
    """
    files = list_files(logs.sparkSession, root)

    def read_valid_rows(segments: DataFrame) -> DataFrame:
        return read_readings_csv(read_file_lines(segments, root))

    folder_lamps = with_merge_join_hint(
        read_valid_rows(files.filter(is_segment(prefix=prefix)))
        .select("folder", *LAMP)
        .distinct()
    )
    with materialized(
        join_lookup(
            build_readings(filter_time_range(logs, time_range), devices),
            folder_lamps,
            LAMP,
        )
    ) as new_readings:
        affected_folders = new_readings.select("folder").distinct()
        # Hint a sort-merge join: paths compress so well that Spark's file size estimate would broadcast millions of them.
        overlapping = files.filter(is_segment(time_range, prefix)).hint("merge")
        existing = read_valid_rows(
            join_lookup(overlapping, affected_folders, ["folder"])
        ).filter(time_range.half_open())
        file_name = hourly_segment(F.col("event_time"), prefix).alias("file_name")
        lines = merge_readings(existing, new_readings, ["folder"]).select(
            "folder", file_name, *READING_KEY, format_csv_line().alias("text")
        )
        with materialized(lines) as lines:
            write_named_files(lines, root, READING_KEY, f"{STANDARD_HEADER}\n")


def compact_segments(lines: DataFrame, path: str, prefix: str = PREFIX) -> None:
    """Compact each folder's overlapping segments into daily segments, deduplicated by key, under a new ``path``."""
    write_daily_stores(
        dedup_readings(read_segments(lines, prefix=prefix), by=["folder"]), path
    )


def build_segment_catalog(files: DataFrame) -> DataFrame:
    """Return each file's segment flag, the time range in its name, and its total and out-of-range valid line counts."""
    files_with_range = _with_segment_range(files)
    start = F.col("segment_start")
    end = F.col("segment_end")
    event_time = F.col("event_time")
    line_counts = (
        read_readings_csv(split_body_into_lines(files_with_range))
        .groupBy("file_id")
        .agg(
            F.count("*").alias("good"),
            F.count_if((event_time < start) | (event_time >= end)).alias("outside"),
        )
    )
    return files_with_range.join(line_counts, "file_id", "left").select(
        "file_id",
        "folder",
        "file_name",
        start.isNotNull().alias("is_segment"),
        start,
        end,
        F.zeroifnull("good").alias("good_lines"),
        F.when(start.isNotNull(), F.zeroifnull("outside")).alias("outside_lines"),
    )


def find_segment_gaps(files: DataFrame) -> DataFrame:
    """Find uncovered time ranges between each folder's first and last segment, based on the file names."""
    coverage = count_active_intervals(
        _with_segment_range(files),
        ["folder"],
        "segment_start",
        "segment_end",
        {"segments": "true"},
    )
    gaps = find_flagged_runs(coverage, ["folder"], "total_segments = 0").filter(
        "run_end IS NOT NULL"
    )
    return gaps.selectExpr("folder", "run_start AS gap_start", "run_end AS gap_end")


def _with_segment_range(files: DataFrame) -> DataFrame:
    start, end = parse_segment_range("file_name")
    return with_columns_once(files, {"segment_start": start, "segment_end": end})
