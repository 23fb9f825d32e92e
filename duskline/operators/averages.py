"""Counts, sums and means that are deterministic regardless of partitioning.

Decimal measures are scaled to integers (the ``steps_*`` columns) and held as doubles. Integer sums are exact up
to 2**53, so equal means compare equal and rounding midpoints are preserved. Beyond that a sum loses precision,
whereas a decimal sum would overflow and fail the job.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from duskline.functions.times import TIME_PARTS
from duskline.operators.columns import stack
from duskline.schemas import MEASURE_COLUMNS

SUM_COLUMNS = (
    "record_count",
    *(f"{prefix}_{name}" for name in MEASURE_COLUMNS for prefix in ("steps", "count")),
)


def scaled_measure_sql(df: DataFrame, measure: str) -> tuple[str, int]:
    """Return the SQL for the scaled measure and its scale factor, which is 1 for non-decimal types."""
    data_type = df.schema[measure].dataType
    if not isinstance(data_type, DecimalType):
        return f"double({measure})", 1
    scale_factor = 10**data_type.scale
    return f"rint(double({measure}) * {scale_factor})", scale_factor


def total(df: DataFrame, measure: str) -> Column:
    """Build the ``sum_<measure>`` aggregate as a double, which is null if there are no values."""
    scaled_sql, scale_factor = scaled_measure_sql(df, measure)
    return F.expr(f"sum({scaled_sql}) / {scale_factor} AS sum_{measure}")


def mean(df: DataFrame, measure: str) -> Column:
    """Build the unrounded ``mean_<measure>`` aggregate, which is null if there are no values."""
    scaled_sql, scale_factor = scaled_measure_sql(df, measure)
    return F.expr(
        f"try_divide(sum({scaled_sql}), double(count({measure})) * {scale_factor}) AS mean_{measure}"
    )


def dimensions(by: Sequence[str]) -> list[Column | str]:
    """Resolve names to grouping columns: existing columns, or ``TIME_PARTS`` derived from ``event_time``."""
    return [
        (
            TIME_PARTS[name](F.col("event_time")).alias(name)
            if name in TIME_PARTS
            else name
        )
        for name in by
    ]


def averages(
    readings: DataFrame, by: Sequence[str], measures: Sequence[str] = MEASURE_COLUMNS
) -> DataFrame:
    """Compute ``record_count`` and ``mean_<measure>``, grouped by the given ``dimensions``.

    Readings with a null measure still count as records, and a group with no values gets a null mean.
    """
    mean_exprs = [mean(readings, measure) for measure in measures]
    return readings.groupBy(*dimensions(by)).agg(
        F.count("*").alias("record_count"), *mean_exprs
    )


def partial_sums(
    readings: DataFrame, by: Sequence[str], measures: Sequence[str] = MEASURE_COLUMNS
) -> DataFrame:
    """Project each reading to partial aggregates for ``averages``: ``record_count``, ``steps_*`` and ``count_*``."""
    exprs = ["1L AS record_count"]
    for name in measures:
        exprs += [
            f"{scaled_measure_sql(readings, name)[0]} AS steps_{name}",
            f"bigint({name} IS NOT NULL) AS count_{name}",
        ]
    return readings.select(*dimensions(by), *map(F.expr, exprs))


def merge_partial_sums(sums: DataFrame, by: Sequence[Column | str]) -> DataFrame:
    """Roll up ``partial_sums`` to a coarser grain. The result can be rolled up again."""
    return sums.groupBy(*by).agg(
        *(
            F.expr(f"sum({name}) AS {name}")
            for name in SUM_COLUMNS
            if name in sums.columns
        )
    )


def averages_from_sums(sums: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Compute ``averages`` from merged ``partial_sums``, taking the original column types from ``reference_df``."""
    mean_exprs = [
        f"try_divide(steps_{name}, double(count_{name}) * {scaled_measure_sql(reference_df, name)[1]}) AS mean_{name}"
        for name in MEASURE_COLUMNS
        if f"steps_{name}" in sums.columns
    ]
    return sums.selectExpr(
        *(name for name in sums.columns if name not in SUM_COLUMNS),
        "record_count",
        *mean_exprs,
    )


def stack_measures(
    df: DataFrame, id_cols: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Unpivot ``measures`` into rows of ``measure``, 1-based ``measure_pos`` and ``amount``, keeping nulls."""
    stack_rows = [
        (f"'{name}'", position, f"double({name})")
        for position, name in enumerate(measures, start=1)
    ]
    return df.select(*id_cols, stack(["measure", "measure_pos", "amount"], stack_rows))
