"""Least-squares linear regression and confidence bands, computed from six aggregates per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duskline.functions.student_t import t_critical
from duskline.operators.averages import scaled_measure_sql
from duskline.operators.joins import join_lookup

_ZERO_TOLERANCE = 1e-9


def compute_linear_trend(
    points: DataFrame, by: Sequence[str], x: str, y: str
) -> DataFrame:
    """Regress ``y`` on ``x`` per group and return ``n_points``, ``slope``, ``intercept`` and ``r_squared``.

    The fit is null if ``x`` is constant. If only ``y`` is constant, ``r_squared`` is 1.
    """
    names = ("slope", "intercept", "r_squared")
    coefficients = [
        f"IF(abs({name}) <= {_ZERO_TOLERANCE}, 0, {name}) AS {name}" for name in names
    ]
    return fit_lines(points, by, x, y).selectExpr(*by, "n_points", *coefficients)


def add_confidence_band(
    points: DataFrame, fits: DataFrame, by: Sequence[str], x: str, level: float = 0.95
) -> DataFrame:
    """Join the points to their ``fit_lines`` output and add ``fit``, ``band_low`` and ``band_high``.

    The confidence band is for the mean response and requires at least three points.
    """
    fits = fits.withColumn("t", t_critical(F.col("n_points") - 2, level))
    fitted_value = f"intercept + slope * {x}"
    margin = f"t * sqrt(residual_variance * (1 / n_points + pow({x} - x_mean, 2) / x_squares))"
    return join_lookup(points, fits, by).selectExpr(
        "*",
        f"{fitted_value} AS fit",
        f"{fitted_value} - {margin} AS band_low",
        f"{fitted_value} + {margin} AS band_high",
    )


def fit_lines(points: DataFrame, by: Sequence[str], x: str, y: str) -> DataFrame:
    """Compute regression coefficients and sums of squares per group.

    Sums of values scaled to integers are exact, so a perfect fit has zero residual.
    """
    x_scaled, x_scale = scaled_measure_sql(points, x)
    y_scaled, y_scale = scaled_measure_sql(points, y)
    # xx, xy and yy are the centered sums of squares and cross products, multiplied by the number of points.
    agg_exprs = [
        "count(*) AS n_points",
        "sum(x) AS sum_x",
        "sum(y) AS sum_y",
        "IF(min(x) < max(x), count(*) * sum(x * x) - sum(x) * sum(x), NULL) AS xx",
        "count(*) * sum(x * y) - sum(x) * sum(y) AS xy",
        "IF(min(y) < max(y), count(*) * sum(y * y) - sum(y) * sum(y), 0) AS yy",
    ]
    sums = (
        points.selectExpr(*by, f"{x_scaled} AS x", f"{y_scaled} AS y")
        .groupBy(*by)
        .agg(*map(F.expr, agg_exprs))
    )
    return sums.selectExpr(
        *by,
        "n_points",
        f"xy * {x_scale} / (xx * {y_scale}) AS slope",
        f"(sum_y * xx - sum_x * xy) / (xx * n_points * {y_scale}) AS intercept",
        "CASE WHEN yy > 0 THEN xy * xy / (xx * yy) WHEN xx IS NOT NULL THEN 1 END AS r_squared",
        f"sum_x / (n_points * {x_scale}) AS x_mean",
        f"xx / n_points / {x_scale**2} AS x_squares",
        f"try_divide(greatest(xx * yy - xy * xy, 0) / xx / n_points / {y_scale**2}, n_points - 2) AS residual_variance",
    )
