"""Pivot long-format device logs into wide readings, and deduplicate readings by key.

A *sample* is a valid log row joined to its lamp. A *delivery* is what the server recorded for one lamp, event
time and update time. A *reading* is the earliest delivery for a lamp and event time. Every reduction is an
aggregation, so any number of duplicates is combined map-side before the shuffle.
"""

from collections.abc import Collection, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duskline.functions.numbers import is_numeric
from duskline.operators.filters import all_not_null, filter_metrics, named_streetlights
from duskline.operators.joins import join_lookup
from duskline.schemas import (
    READING_KEY,
    LAMP,
    MEASURE_COLUMNS,
    METRIC_COLUMNS,
    METRICS,
    READING_COLUMNS,
    TIME_COLUMNS,
)

# Put the most selective key column first, so sorts in joins and aggregations rarely compare strings.
TIME_FIRST_KEY = READING_KEY[::-1]


def filter_numeric_values(logs: DataFrame, texts: Collection[str] = ()) -> DataFrame:
    """Keep rows with both timestamps and a numeric value, cast to ``amount``. Metrics in ``texts`` need only be non-null."""
    is_valid = is_numeric("raw_value")
    if texts:
        is_valid |= F.col("metric").isin(list(texts)) & all_not_null("raw_value")
    return logs.filter(all_not_null(*TIME_COLUMNS) & is_valid).withColumn(
        "amount", F.col("raw_value").try_cast("double")
    )


def select_valid_samples(
    logs: DataFrame,
    devices: DataFrame,
    metrics: Collection[str] = METRICS,
    by: Sequence[str] = (),
    texts: Collection[str] = (),
) -> DataFrame:
    """Apply ``filter_numeric_values`` to the given metrics and join each row to its streetlight.

    ``by`` lists additional device columns to include. The device registry grows with the fleet, so it is
    broadcast only when Spark finds it small enough.
    """
    lamps = named_streetlights(devices).select("device_id", *by, *LAMP)
    return join_lookup(
        filter_numeric_values(filter_metrics(logs, metrics), texts),
        lamps,
        ["device_id"],
    )


def build_max_aggregates(
    metrics: Mapping[str, str], texts: Collection[str] = ()
) -> list[Column]:
    """Build a max of ``amount`` (``raw_value`` for ``texts``) per metric, aliased to its column in ``metrics``."""
    return [
        F.expr(
            f"max({'raw_value' if metric in texts else 'amount'}) FILTER (WHERE metric = '{metric}') AS {column}"
        )
        for metric, column in metrics.items()
    ]


def pivot_metrics(
    samples: DataFrame,
    metrics: Mapping[str, str] = METRIC_COLUMNS,
    by: Sequence[str] = (),
    texts: Collection[str] = (),
) -> DataFrame:
    """Pivot samples to one row per delivery, taking the maximum value of each metric."""
    return samples.groupBy(*by, *READING_KEY, "update_time").agg(
        *build_max_aggregates(metrics, texts)
    )


def get_earliest_deliveries(deliveries: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the delivery with the earliest update time for each key. Later deliveries do not fill its nulls."""
    value_cols = [
        name for name in deliveries.columns if name not in (*by, *READING_KEY)
    ]
    earliest_exprs = [
        F.expr(f"min_by({name}, update_time) AS {name}") for name in value_cols
    ]
    return (
        deliveries.groupBy(*TIME_FIRST_KEY, *by)
        .agg(*earliest_exprs)
        .select(*by, *READING_KEY, *value_cols)
    )


def build_readings(
    logs: DataFrame,
    devices: DataFrame,
    metrics: Mapping[str, str] = METRIC_COLUMNS,
    by: Sequence[str] = (),
    texts: Collection[str] = (),
) -> DataFrame:
    """Build one unrounded reading per lamp and event time. Devices with the same zone and name count as one lamp.

    ``texts`` lists the metrics whose values are kept as strings.
    """
    samples = select_valid_samples(logs, devices, metrics, by, texts)
    return get_earliest_deliveries(pivot_metrics(samples, metrics, by, texts), by)


def combine_readings(readings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Combine readings built from subsets of a lamp's devices, as if built from all of those devices at once."""
    max_exprs = [F.max(name).alias(name) for name in MEASURE_COLUMNS]
    partitioned_df = readings.repartition(*by, *READING_KEY)
    return get_earliest_deliveries(
        partitioned_df.groupBy(*by, *READING_KEY, "update_time").agg(*max_exprs), by
    )


def dedup_readings(
    readings: DataFrame, by: Sequence[str] = (), prefer: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate to one intact row per ``by`` group and reading key, independent of input order.

    Keeps the first row in ascending order of the ``prefer`` columns, update time, then measures in column order.
    Null update times and measures sort last. Numeric string measures are compared as numbers but stay strings.
    """
    value_cols = ("update_time", *MEASURE_COLUMNS)
    string_cols = [
        name
        for name, dtype in readings.dtypes
        if name in value_cols and dtype == "string"
    ]
    sort_exprs = (
        f"{name} IS NULL, {f'double({name}) AS _{name}' if name in string_cols else name}"
        for name in value_cols
    )
    sort_key = ", ".join([*prefer, *sort_exprs, *string_cols])
    deduped_df = readings.groupBy(*TIME_FIRST_KEY, *by).agg(
        F.expr(f"min(struct({sort_key})) AS winner")
    )
    return deduped_df.select(
        *by, *READING_KEY, *(f"winner.{name}" for name in value_cols)
    )


def merge_readings(
    existing_df: DataFrame, new_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Merge both inputs into one row per ``by`` group and reading key, keeping the existing row intact on conflict."""
    tagged_dfs = [
        df.select(*by, *READING_COLUMNS, F.lit(is_new).alias("is_new"))
        for df, is_new in ((existing_df, False), (new_df, True))
    ]
    return dedup_readings(union_batches(*tagged_dfs), by, prefer=["is_new"])


def union_batches(*batches: DataFrame) -> DataFrame:
    """Union all batches by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), batches
    )


def unpivot_metrics(
    readings: DataFrame, metrics: Collection[str] = METRICS
) -> DataFrame:
    """Unpivot wide readings to long format, with one ``metric`` and ``amount`` row per non-null measure."""
    value_exprs = [
        F.expr(f"double({METRIC_COLUMNS[metric]}) AS `{metric}`") for metric in metrics
    ]
    return readings.unpivot(
        [*READING_KEY, "update_time"], value_exprs, "metric", "amount"
    ).filter(all_not_null("amount"))
