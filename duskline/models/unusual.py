"""Automatically detect anomalous lamps that would appear as outliers on the scatter plots."""

import json
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duskline.operators.joins import join_lookup
from duskline.schemas import LAMP, MIN_LIT_AMPS, MIN_LIT_POWER_FACTOR, MIN_LIT_WATTS
from duskline.scratch import materialize

# The measures to compare, each mapped to the largest difference between two lamps attributable to sensor noise.
_SENSOR_NOISE = {
    "temperature": 0.5,
    "main_voltage": 0.5,
    "current_amps": 0.01,
    "metered_power": 1.0,
}
_OFFSET_COLUMNS = [f"{measure}_offset" for measure in _SENSOR_NOISE]

# The 99.9th percentiles of the chi-squared distribution with one to four degrees of freedom.
_CHI_SQUARED_THRESHOLDS = (10.828, 13.816, 16.266, 18.467)

_LIT_CONDITION = f"metered_power >= {MIN_LIT_WATTS} OR current_amps >= {MIN_LIT_AMPS} OR power_factor >= {MIN_LIT_POWER_FACTOR}"

# Offsets above this multiple of the fleet's median absolute offset (plus sensor noise) are excluded from the
# initial covariance estimate.
_OUTLIER_FACTOR = 10
_MIN_VALUES_PER_LAMP = 3
_MIN_LAMPS_PER_ZONE = 3


def unusual_lamps(readings: DataFrame) -> DataFrame:
    """Compute an anomaly score for each lamp relative to its zone.

    ``<measure>_offset`` is the lamp's median while lit minus the median of those medians in its zone, or in the
    fleet if the zone has too few. A reading is lit if its power, current or power factor meets the minimum, with no
    upper bound. ``score`` is the Mahalanobis distance of the four offsets under the fleet covariance: a lamp with
    twice its neighbours' current and power is just a bigger lamp, while one with twice the current at the same
    power is anomalous. ``is_unusual`` flags scores that are significant at the 0.1% level, and ``main_cause`` is
    the measure that contributes most. Measures with few values are ignored if the lamp has better-sampled ones.
    For lamps with a null score, ``reason`` is 'never_lit' or 'nothing_measured'.
    """
    offsets = materialize(_zone_offsets(readings))
    # Outliers inflate the covariance and mask each other, so re-estimate it without them.
    initial_scores = _score_offsets(
        offsets, _covariance(_drop_extreme_offsets(offsets))
    )
    scores = _score_offsets(
        offsets, _covariance(initial_scores.filter(~F.col("is_unusual")))
    )
    reason = "CASE WHEN lit_readings = 0 THEN 'never_lit' WHEN score IS NULL THEN 'nothing_measured' END AS reason"
    return scores.selectExpr("*", reason)


def _median_sql(expr: str) -> str:
    return f"percentile_approx({expr}, 0.5, 1000)"


def _zone_offsets(readings: DataFrame) -> DataFrame:
    lit_values = readings.selectExpr(
        *LAMP,
        f"{_LIT_CONDITION} AS lit",
        *(f"IF({_LIT_CONDITION}, double({m}), NULL) AS lit_{m}" for m in _SENSOR_NOISE),
    )
    min_count_sql = f"least({_MIN_VALUES_PER_LAMP}, greatest({', '.join(f'count(lit_{m})' for m in _SENSOR_NOISE)}))"
    lamp_medians = [
        F.expr(
            f"IF(count(lit_{m}) >= {min_count_sql}, {_median_sql(f'lit_{m}')}, NULL) AS {m}"
        )
        for m in _SENSOR_NOISE
    ]
    lamps = materialize(
        lit_values.groupBy(*LAMP).agg(
            F.count_if("lit").alias("lit_readings"), *lamp_medians
        )
    )

    fleet_medians = lamps.selectExpr(
        *(f"{_median_sql(m)} AS {m}" for m in _SENSOR_NOISE)
    ).first()
    baselines = [
        F.when(F.count(m) >= _MIN_LAMPS_PER_ZONE, F.expr(_median_sql(m)))
        .otherwise(fleet_medians[m])
        .alias(f"usual_{m}")
        for m in _SENSOR_NOISE
    ]
    zones = lamps.groupBy("zone_path").agg(F.count("*").alias("zone_lamps"), *baselines)
    offsets = [
        F.expr(f"{measure} - usual_{measure} AS {measure}_offset")
        for measure in _SENSOR_NOISE
    ]
    return join_lookup(lamps, zones, ["zone_path"]).select(
        *LAMP, "lit_readings", "zone_lamps", *offsets
    )


def _drop_extreme_offsets(offsets: DataFrame) -> DataFrame:
    median_abs_offsets = offsets.selectExpr(
        *(f"zeroifnull({_median_sql(f'abs({offset})')})" for offset in _OFFSET_COLUMNS)
    ).first()
    limits = (
        _OUTLIER_FACTOR * (median + noise)
        for median, noise in zip(median_abs_offsets, _SENSOR_NOISE.values())
    )
    return offsets.filter(
        " AND ".join(
            f"zeroifnull(abs({name})) <= {limit}"
            for name, limit in zip(_OFFSET_COLUMNS, limits)
        )
    )


def _covariance(offsets: DataFrame) -> np.ndarray:
    """Estimate the uncentered covariance matrix from the lamps that have all four offsets.

    If no lamp has all four, the measures are assumed to be independent. The sensor noise variance is added to the
    diagonal to keep the matrix invertible.
    """
    complete_filter = f"FILTER (WHERE {' + '.join(_OFFSET_COLUMNS)} IS NOT NULL)"
    products = [
        f"coalesce(avg({row} * {column}) {complete_filter}, avg({row} * {column}) * {int(row == column)}, 0)"
        for row in _OFFSET_COLUMNS
        for column in _OFFSET_COLUMNS
    ]
    means = offsets.selectExpr(*products).first()
    return np.reshape(list(means), (len(_OFFSET_COLUMNS), -1)) + np.diag(
        np.square(list(_SENSOR_NOISE.values()))
    )


def _score_offsets(offsets: DataFrame, covariance: np.ndarray) -> DataFrame:
    """Add ``score``, ``is_unusual`` and ``main_cause``, using the precision matrix of each row's non-null offsets."""
    axes = range(len(_OFFSET_COLUMNS))
    precisions = [
        _precision_matrix(covariance, [axis for axis in axes if mask >> axis & 1])
        for mask in range(2 ** len(axes))
    ]
    precision_by_mask = F.from_json(
        F.lit(json.dumps(precisions)), "array<array<array<double>>>"
    )
    non_null_mask = " + ".join(
        f"IF({offset} IS NULL, 0, {2**axis})"
        for axis, offset in enumerate(_OFFSET_COLUMNS)
    )

    def contribution_sql(axis: int) -> str:
        dot_product = " + ".join(
            f"precision[{axis}][{other}] * zeroifnull({_OFFSET_COLUMNS[other]})"
            for other in axes
        )
        return f"zeroifnull({_OFFSET_COLUMNS[axis]}) * ({dot_product})"

    max_contribution = f"greatest({', '.join(f'struct({contribution_sql(axis)}, {name!r})' for axis, name in enumerate(_SENSOR_NOISE))})"
    return (
        offsets.withColumn("known", F.expr(non_null_mask))
        .withColumn("precision", F.get(precision_by_mask, "known"))
        .withColumn(
            "squared",
            F.expr(
                f"IF(known > 0, abs({' + '.join(map(contribution_sql, axes))}), NULL)"
            ),
        )
        .selectExpr(
            *offsets.columns,
            "sqrt(squared) AS score",
            f"known > 0 AND squared > get(array{_CHI_SQUARED_THRESHOLDS}, bit_count(known) - 1) AS is_unusual",
            f"IF(squared > 0, {max_contribution}.col2, NULL) AS main_cause",
        )
    )


def _precision_matrix(covariance: np.ndarray, axes: Sequence[int]) -> list[list[float]]:
    """Invert the covariance submatrix for ``axes`` and zero-pad the result to the full size."""
    block = np.ix_(axes, axes)
    padded = np.zeros_like(covariance)
    padded[block] = np.linalg.inv(covariance[block])
    return padded.tolist()
