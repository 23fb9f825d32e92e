"""Column statistics for the readings, stored with a reporting extract. Timestamps are profiled as epoch seconds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duskline.functions.times import epoch_seconds
from duskline.operators.averages import scaled_measure_sql
from duskline.operators.columns import stack
from duskline.operators.medians import exact_median
from duskline.schemas import LAMP, MEASURE_COLUMNS, READING_COLUMNS, TIME_COLUMNS
from duskline.scratch import materialize

_QUARTILES = "array(0.25, 0.5, 0.75)"

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000

# An HLL sketch with 2**14 registers has a standard error below 1%.
_SKETCH_BITS = 14

# A single task merges the partial sketches, so cap their number regardless of the input file count.
_MAX_PARTIAL_SKETCHES = 10_000


def profile_columns(readings: DataFrame) -> DataFrame:
    """Compute exact counts, min, max and median for each column. All-null columns still get a row."""
    scaled_df, scale_factors = _scale_to_integers(readings)
    value_exprs = [
        (f"'{name}'", name, "NULL") if name in LAMP else (f"'{name}'", "NULL", name)
        for name in READING_COLUMNS
    ]
    non_null_df = scaled_df.select(
        stack(["column_name", "text", "steps"], value_exprs)
    ).dropna(how="all", subset=["text", "steps"])
    value_counts = materialize(
        non_null_df.groupBy("column_name", "text", "steps").count()
    )
    value_stats = value_counts.groupBy("column_name").agg(
        F.count("*").alias("distinct_count"),
        *(
            F.expr(f"{agg_func}({column}) AS {agg_func}_{column}")
            for column in ("text", "steps")
            for agg_func in ("min", "max")
        ),
    )
    medians = exact_median(
        value_counts.filter("steps IS NOT NULL"), ["column_name"], "steps", "count"
    )

    count_exprs = [
        (
            f"'{name}'",
            f"count({name})",
            f"count({name}) < count(*)",
            scale_factors[name],
        )
        for name in READING_COLUMNS
    ]
    column_counts = readings.select(
        stack(["column_name", "non_null_count", "has_nulls", "per_unit"], count_exprs)
    )
    return (
        column_counts.join(value_stats, "column_name", "left")
        .join(medians, "column_name", "left")
        .selectExpr(
            "column_name",
            "non_null_count",
            "has_nulls",
            "zeroifnull(distinct_count) AS distinct_count",
            "min_text",
            "max_text",
            "min_steps / per_unit AS min_number",
            "max_steps / per_unit AS max_number",
            "median / per_unit AS median_number",
        )
    )


def column_profile_approx(readings: DataFrame) -> DataFrame:
    """Compute each column's exact count and approximate distinct count and median in one pass, without sorting."""
    scaled_df, scale_factors = _scale_to_integers(readings)

    def build_stat_exprs(name: str) -> tuple[str, ...]:
        sketch = f"hll_sketch_agg(xxhash64({name}), {_SKETCH_BITS}) FILTER (WHERE {name} IS NOT NULL)"
        median = f"percentile_approx({name}, 0.5, {_QUANTILE_ACCURACY}) / {scale_factors[name]}"
        return (
            f"'{name}'",
            f"count({name})",
            f"hll_sketch_estimate({sketch})",
            "NULL" if name in LAMP else median,
        )

    output_columns = [
        "column_name",
        "non_null_count",
        "approx_distinct",
        "approx_median",
    ]
    return scaled_df.coalesce(_MAX_PARTIAL_SKETCHES).select(
        stack(output_columns, [build_stat_exprs(name) for name in READING_COLUMNS])
    )


def zone_quartiles_approx(readings: DataFrame) -> DataFrame:
    """Compute approximate row-weighted quartiles per zone and measure. Each quartile is an observed value."""
    quartile_exprs = [
        (
            f"'{name}'",
            f"count({name})",
            f"percentile_approx(double({name}), {_QUARTILES}, {_QUANTILE_ACCURACY})",
        )
        for name in MEASURE_COLUMNS
    ]
    return (
        readings.groupBy("zone_path")
        .agg(stack(["measure", "value_count", "cuts"], quartile_exprs))
        .filter("value_count > 0")
        .selectExpr(
            "* EXCEPT (cuts)",
            "cuts[0] AS lower_quartile",
            "cuts[1] AS median",
            "cuts[2] AS upper_quartile",
        )
    )


def _scale_to_integers(readings: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    """Return stored readings with timestamps and measures converted to integers, and each column's scale factor."""
    integer_columns = {name: epoch_seconds(F.col(name)) for name in TIME_COLUMNS}
    scale_factors = dict.fromkeys(READING_COLUMNS, 1)
    for name in MEASURE_COLUMNS:
        scaled_sql, scale_factors[name] = scaled_measure_sql(readings, name)
        integer_columns[name] = F.expr(f"bigint({scaled_sql})")
    return readings.withColumns(integer_columns), scale_factors
