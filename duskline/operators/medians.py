"""Exact order statistics from value counts. Avoids ``percentile``, which holds a group's values in one buffer."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BAND_BITS = 16


def covers_position(cumulative_weight: str, weight: str, position: str) -> Column:
    """Check whether a value occupying the ``weight`` ranks ending at ``cumulative_weight`` covers ``position``.

    All arguments are SQL expressions. A half-integer position matches both adjacent values, to be averaged.
    """
    return F.expr(
        f"{cumulative_weight} - {weight} < ceil({position}) AND {cumulative_weight} >= floor({position})"
    )


def exact_median(
    value_counts: DataFrame, by: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Compute each group's exact ``median`` from one row per distinct integer value and its weight.

    Weights are first summed in buckets of 65,536 values. A window over each group's buckets finds the one or two
    that contain the median, and only their values are sorted. ``value_counts`` is read twice.
    """
    bucketed_df = value_counts.withColumn("_band", F.shiftright(value_col, _BAND_BITS))
    group_window = Window.partitionBy(*by)
    median_buckets = (
        bucketed_df.groupBy(*by, "_band")
        .agg(F.sum(weight_col).alias("_size"))
        .withColumn("_through", F.sum("_size").over(group_window.orderBy("_band")))
        .withColumn("_middle", (F.sum("_size").over(group_window) + 1) / 2)
        .filter(covers_position("_through", "_size", "_middle"))
        .selectExpr(*by, "_band", "_middle", "_through - _size AS _before")
    )
    return (
        bucketed_df.join(median_buckets, [*by, "_band"])
        .withColumn(
            "_within",
            F.sum(weight_col).over(Window.partitionBy(*by, "_band").orderBy(value_col)),
        )
        .filter(covers_position("_before + _within", weight_col, "_middle"))
        .groupBy(*by)
        .agg(F.avg(value_col).alias("median"))
    )
