"""Row numbering for groups of any size. Avoids ``row_number``, which processes each group in a single task."""

from collections.abc import Sequence

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duskline.operators.joins import join_lookup
from duskline.scratch import materialize


def add_row_numbers(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number within each group, sorted by ``order_by``. The ``by`` columns must be non-null.

    Range partitioning spreads a large group over as many partitions as needed. Rows are numbered globally, then
    offset by their group's first row number.
    """
    sorted_df = df.repartitionByRange(*by, *order_by).sortWithinPartitions(
        *by, *order_by
    )
    numbered_df = add_row_numbers_by_block(
        sorted_df, F.spark_partition_id(), output_col
    )
    if not by:
        return numbered_df
    offsets = numbered_df.groupBy(*by).agg(F.min(output_col).alias("_first"))
    return join_lookup(numbered_df, offsets, by).selectExpr(
        *df.columns, f"{output_col} - _first + 1 AS {output_col}"
    )


def add_row_numbers_by_block(
    df: DataFrame, block_key: Column, output_col: str
) -> DataFrame:
    """Number rows that are already sorted within blocks (partitions or files), ordering blocks by ``block_key``.

    Rows get consecutive IDs within their block, which are materialized to keep them stable. Only one small row
    per block is collected and broadcast, giving the offset from its IDs to the final row numbers.
    """
    indexed_df = materialize(
        df.withColumns({"_block": block_key, "_id": F.monotonically_increasing_id()})
    )
    block_stats = indexed_df.groupBy("_block").agg(
        F.count("*").alias("_size"), F.max("_id").alias("_last_id")
    )
    block_offsets = block_stats.toArrow().sort_by("_block")
    block_offsets = block_offsets.append_column(
        "_last_number", pc.cumulative_sum(block_offsets["_size"])
    )
    joined_df = indexed_df.join(
        F.broadcast(df.sparkSession.createDataFrame(block_offsets)), "_block"
    )
    return joined_df.selectExpr(
        *df.columns, f"_id - _last_id + _last_number AS {output_col}"
    )


def rank_by_mean(lamps: DataFrame, mean: str, by: Sequence[str] = ()) -> DataFrame:
    """Add ``lamp_rank`` by ascending mean, nulls first, breaking ties by name. Expects one row per lamp."""
    return add_row_numbers(
        lamps, [F.asc_nulls_first(mean), "lamp_name"], "lamp_rank", by
    )


def sort_log_values(logs: DataFrame) -> DataFrame:
    """Add ``row_no`` to the logs, ordered by event time, device and metric with nulls last.

    Ties are broken by read position, so range partitioning can split even heavily duplicated keys. ``logs``
    should be file-backed, so that a retried task reads rows in the same order.
    """
    order_by = [
        F.asc_nulls_last(name) for name in ("event_time", "device_id", "metric")
    ]
    indexed_df = logs.withColumn("_read_at", F.monotonically_increasing_id())
    return add_row_numbers(indexed_df, [*order_by, "_read_at"], "row_no").select(
        "row_no", *logs.columns
    )
