"""Skew-tolerant time series operators: running totals, forward fill, and run and gap detection per key.

A window partitioned only by key would put a high-volume device or account in a single task. These operators
first reduce to one row per key and second, then partition by day (at most 86,400 rows), and carry state across
days through a summary of one or two rows per day.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duskline.functions.times import epoch_seconds, seconds_between
from duskline.scratch import materialize


def compute_running_totals(
    deltas: DataFrame, by: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return one row per key and ``instant`` with each column's sum and its running total, ``total_<column>``."""
    sum_exprs = [F.sum(name).alias(name) for name in value_cols]
    instant_sums = materialize(
        deltas.groupBy(*by, "instant").agg(*sum_exprs)
    ).selectExpr("*", "date(instant) AS _day")
    prior_days_window = (
        Window.partitionBy(*by)
        .orderBy("_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    opening_exprs = [
        F.sum(name).over(prior_days_window).alias(f"_opening_{name}")
        for name in value_cols
    ]
    opening_totals = (
        instant_sums.groupBy(*by, "_day")
        .agg(*sum_exprs)
        .select(*by, "_day", *opening_exprs)
    )

    day_window = Window.partitionBy(*by, "_day").orderBy("instant")
    totals = [
        (F.zeroifnull(f"_opening_{name}") + F.sum(name).over(day_window)).alias(
            f"total_{name}"
        )
        for name in value_cols
    ]
    return instant_sums.join(opening_totals, [*by, "_day"]).select(
        *by, "instant", *value_cols, *totals
    )


def forward_fill(
    df: DataFrame, by: Sequence[str], columns: Sequence[str], max_age_seconds: int
) -> DataFrame:
    """Fill nulls in ``columns`` with the key's latest value at or before ``instant``, up to ``max_age_seconds`` old.

    Expects at most one non-null value per key, column and instant. Other rows may share that instant, which
    allows as-of lookups without a range join. The input is read twice.
    """
    observed_at = {
        f"_{name}_at": F.when(F.col(name).isNotNull(), F.col("instant"))
        for name in columns
    }
    timestamped_df = df.withColumns({"_day": F.to_date("instant"), **observed_at})
    closing_exprs = [
        F.max_by(col, f"_{name}_at").alias(col)
        for name in columns
        for col in (name, f"_{name}_at")
    ]
    prior_days_window = (
        Window.partitionBy(*by)
        .orderBy("_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    opening_exprs = [
        F.last(col, True).over(prior_days_window).alias(f"_opening_{col}")
        for col in (*columns, *observed_at)
    ]
    opening_values = (
        timestamped_df.groupBy(*by, "_day")
        .agg(*closing_exprs)
        .select(*by, "_day", *opening_exprs)
    )

    def last_non_null(col: str) -> Column:
        day_window = Window.partitionBy(*by, "_day").orderBy("instant")
        return F.coalesce(F.last(col, True).over(day_window), f"_opening_{col}")

    fill_exprs = {
        name: F.when(
            seconds_between(last_non_null(f"_{name}_at"), F.col("instant"))
            <= max_age_seconds,
            last_non_null(name),
        )
        for name in columns
    }
    return (
        timestamped_df.join(opening_values, [*by, "_day"])
        .withColumns(fill_exprs)
        .select(*df.columns)
    )


def find_flagged_runs(
    df: DataFrame, by: Sequence[str], condition: str, weight: str = "1"
) -> DataFrame:
    """Find runs of consecutive rows that satisfy the SQL ``condition``. Expects one row per key and ``instant``.

    Each run has ``run_start`` (its first instant), ``run_end`` (the next non-matching instant, or null) and
    ``run_weight`` (the sum of the SQL expression ``weight`` over its rows).
    """
    next_break = F.expr(f"min(IF({condition}, NULL, instant))")
    rest_of_day_window = Window.partitionBy(*by, "_day").orderBy(F.desc("instant"))
    full_day_window = rest_of_day_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    segments = (
        df.selectExpr("*", "date(instant) AS _day")
        .withColumns(
            {
                "run_end": next_break.over(rest_of_day_window),
                "_first_break": next_break.over(full_day_window),
            }
        )
        .groupBy(*by, "_day", "run_end", "_first_break")
        .agg(
            F.expr(f"min(instant) FILTER (WHERE {condition}) AS run_start"),
            F.expr(f"sum({weight}) FILTER (WHERE {condition}) AS run_weight"),
        )
    )

    # A segment between two breaks on the same day is complete and stays in that day's partition. Only a day's first
    # and last segments can merge across days, so they share one window partition per key, where _lane is null.
    latest_first_window = Window.partitionBy(*by, "_lane").orderBy(
        F.desc("_day"), F.desc_nulls_first("run_end")
    )
    return (
        segments.selectExpr("*", "IF(run_end > _first_break, _day, NULL) AS _lane")
        .withColumn("run_end", F.min("run_end").over(latest_first_window))
        .filter("run_start IS NOT NULL")
        .groupBy(*by, "_lane", "run_end")
        .agg(
            F.min("run_start").alias("run_start"),
            F.sum("run_weight").alias("run_weight"),
        )
        .select(*by, "run_start", "run_end", "run_weight")
    )


def count_active_intervals(
    intervals: DataFrame,
    by: Sequence[str],
    start_col: str,
    end_col: str,
    conditions: Mapping[str, str],
) -> DataFrame:
    """Count each key's active half-open intervals at every ``instant`` where one starts or ends.

    ``conditions`` maps a name to a SQL predicate, whose count is returned as ``total_<name>``. ``opened`` is the
    number of intervals that start at the instant. Empty and reversed intervals are ignored.
    """
    events = intervals.filter(f"{start_col} < {end_col}").selectExpr(
        "*", f"stack(2, {start_col}, 1, {end_col}, -1) AS (instant, sign)"
    )
    delta_exprs = [
        f"IF({condition}, sign, 0) AS {name}"
        for name, condition in {"opened": "sign > 0", **conditions}.items()
    ]
    return compute_running_totals(
        events.selectExpr(*by, "instant", *delta_exprs), by, ["opened", *conditions]
    )


def compute_activity_spans(
    df: DataFrame, by: Sequence[str], time_col: str, max_gap_seconds: int
) -> DataFrame:
    """Compute each key's ``first_seen`` and ``last_seen`` per time bucket of ``max_gap_seconds``.

    A longer gap cannot fall within a single bucket, so these spans are sufficient for ``find_inactivity_gaps``.
    """
    time_bucket = F.floor(epoch_seconds(F.col(time_col)) / max_gap_seconds).alias(
        "_period"
    )
    spans = df.groupBy(*by, time_bucket).agg(
        F.min(time_col).alias("first_seen"), F.max(time_col).alias("last_seen")
    )
    return spans.drop("_period")


def find_inactivity_gaps(
    spans: DataFrame, by: Sequence[str], max_gap_seconds: int
) -> DataFrame:
    """Return gaps (``last_seen`` to ``seen_again``) over the threshold, plus each key's trailing gap with a null end."""
    next_seen = F.lead("first_seen").over(Window.partitionBy(*by).orderBy("last_seen"))
    gaps = spans.select(*by, "last_seen", next_seen.alias("seen_again"))
    exceeds_threshold = (
        seconds_between(F.col("last_seen"), F.col("seen_again")) > max_gap_seconds
    )
    return gaps.filter(exceeds_threshold | F.col("seen_again").isNull())
