"""Predict streetlight failures, which tend to be preceded by high temperatures and a declining power factor."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duskline.concurrency import run_concurrently
from duskline.functions.times import epoch_seconds, time_literal
from duskline.operators.filters import filter_category, filter_time_range
from duskline.operators.joins import join_lookup
from duskline.operators.readings import union_batches
from duskline.ranges import TimeRange
from duskline.schemas import LAMP, MIN_LIT_POWER_FACTOR
from duskline.scratch import materialize

_NUM_FOLDS = 5
_DEFAULT_RISK = 0.5

_LIT_FILTER = f"FILTER (WHERE power_factor BETWEEN {MIN_LIT_POWER_FACTOR} AND 1)"

# Features aggregated over each lamp's history. Missing values are imputed with the fleet mean.
_FEATURES = {
    "mean_temperature": "avg(double(temperature))",
    "lit_temperature": f"avg(double(temperature)) {_LIT_FILTER}",
    "lit_power_factor": f"avg(double(power_factor)) {_LIT_FILTER}",
    "power_factor_spread": f"stddev(power_factor) {_LIT_FILTER}",
    "power_factor_drift": f"try_divide(covar_pop(power_factor, seconds) {_LIT_FILTER}, stddev(seconds) {_LIT_FILTER})",
    "voltage_spread": "stddev(main_voltage) FILTER (WHERE main_voltage > 0)",
    "mean_running_hours": "avg(running_hours)",
}


def lamp_failure_risk(
    readings: DataFrame, devices: DataFrame, logs: DataFrame, horizon: TimeRange
) -> DataFrame:
    """Return whether each streetlight ``failed`` in the half-open horizon and its ``risk`` based on earlier readings.

    Lamps are hashed into folds, and each fold is scored by a logistic regression trained on the others, so the
    risks are out-of-fold predictions. Devices on the same lamp have identical features and share a fold.
    """
    examples = materialize(_build_examples(readings, devices, logs, horizon))
    fleet_means = examples.agg(
        *(F.zeroifnull(F.avg(name)).alias(name) for name in _FEATURES)
    ).first()
    vectors = examples.fillna(fleet_means.asDict()).withColumn(
        "features", array_to_vector(F.array(*_FEATURES))
    )
    labels_by_fold = examples.select("fold", "label").distinct().collect()

    def score_fold(fold: int) -> DataFrame:
        held_out = vectors.filter(F.col("fold") == fold)
        if (
            len({label for other_fold, label in labels_by_fold if other_fold != fold})
            < 2
        ):
            return held_out.withColumn("risk", F.lit(_DEFAULT_RISK))
        model = LogisticRegression(regParam=0.01, maxIter=30, tol=1e-4).fit(
            vectors.filter(F.col("fold") != fold)
        )
        return model.transform(held_out).select(
            *held_out.columns, vector_to_array("probability")[1].alias("risk")
        )

    scored = union_batches(
        *run_concurrently(readings.sparkSession, score_fold, range(_NUM_FOLDS))
    )
    return scored.selectExpr("device_id", "label = 1 AS failed", "risk")


def _build_examples(
    readings: DataFrame, devices: DataFrame, logs: DataFrame, horizon: TimeRange
) -> DataFrame:
    """Return the features, ``label`` and ``fold`` of each streetlight that has readings before the horizon."""
    history = readings.filter(F.col("event_time") < time_literal(horizon.start))
    lamp_features = (
        history.withColumn("seconds", epoch_seconds(F.col("event_time")))
        .groupBy(*LAMP)
        .agg(*(F.expr(f"{agg_sql} AS {name}") for name, agg_sql in _FEATURES.items()))
    )
    alarms = filter_time_range(logs, horizon).filter(
        "metric = 'LampFailure' AND raw_value = 'true'"
    )
    failures = alarms.groupBy("device_id").agg(F.lit(1.0).alias("label"))
    return (
        join_lookup(filter_category(devices), lamp_features, LAMP)
        .join(failures, "device_id", "left")
        .withColumns(
            {
                "label": F.zeroifnull("label"),
                "fold": F.pmod(F.hash(*LAMP), F.lit(_NUM_FOLDS)),
            }
        )
        .select("device_id", "label", "fold", *_FEATURES)
    )
