"""Tests for model accuracy on held-out data and for data leakage."""

from random import Random

import numpy as np
from pyspark.sql import functions as F

from duskline.models.failure_risk import lamp_failure_risk
from duskline.models.power import estimate_metered_power, held_out_error
from duskline.models.unusual import unusual_lamps
from duskline.models.voltage_clusters import (
    DAY_QUARTER_COLUMNS,
    voltage_profile_clusters,
)
from duskline.queries.models import JANUARY
from duskline.queries.workspace import NEW_YEAR
from duskline.schemas import READING_KEY
from duskline.sources.tables import read_table, read_tables
from tests.rows import make_df, make_reading, collect_sorted_rows


def test_power_estimates_beat_mean_baseline_without_target_leakage(spark, sample_dir):
    readings = read_table(spark, sample_dir, "readings")
    estimates = estimate_metered_power(readings, NEW_YEAR)
    training_mean = (
        estimates.where("NOT held_out").agg(F.avg("metered_power")).first()[0]
    )
    baseline_df = estimates.withColumn("estimated_power", F.lit(float(training_mean)))
    assert (
        held_out_error(estimates).first().mean_error_watts
        < 0.1 * held_out_error(baseline_df).first().mean_error_watts
    )

    altered_power = F.expr("IF(year(event_time) < 2016, metered_power, 1.0)")
    altered_estimates = estimate_metered_power(
        readings.withColumn("metered_power", altered_power), NEW_YEAR
    )
    assert collect_sorted_rows(
        altered_estimates, *READING_KEY, "estimated_power"
    ) == collect_sorted_rows(estimates, *READING_KEY, "estimated_power")


def test_unseen_lamp_estimate_falls_back_to_current_or_fleet(spark):
    training_row = make_reading(
        "known", "2015-12-01 22:00", metered_power=100, current_amps=0.5
    )
    unseen_rows = [
        make_reading("metered", "22:00", current_amps=1),
        make_reading("bare", "22:00"),
    ]
    estimates = estimate_metered_power(
        make_df(spark, "readings", [training_row, *unseen_rows]), NEW_YEAR
    )
    assert dict(collect_sorted_rows(estimates, "lamp_name", "estimated_power")) == {
        "known": 100,
        "metered": 200,
        "bare": 100,
    }
    untrained_estimates = estimate_metered_power(
        make_df(spark, "readings", unseen_rows), NEW_YEAR
    )
    assert collect_sorted_rows(untrained_estimates, "estimated_power") == [
        (None,),
        (None,),
    ]


def test_clusters_are_compact_and_converged(spark, any_sample_dir):
    lamps = voltage_profile_clusters(
        read_table(spark, any_sample_dir, "readings")
    ).toPandas()
    profiles = lamps[list(DAY_QUARTER_COLUMNS)].to_numpy()
    clusters = lamps["cluster"].to_numpy()
    centered = profiles - profiles.mean(axis=1, keepdims=True)
    assert set(clusters) == {0, 1, 2, 3}
    centroids = np.array(
        [centered[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    assert ((centered - centroids[clusters]) ** 2).sum() <= 0.4 * (
        (centered - centered.mean(axis=0)) ** 2
    ).sum()
    assert (
        ((centered[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == clusters
    ).mean() >= 0.95


def test_clustering_groups_identical_profile_shapes_and_separates_rare_ones(spark):
    profiles = {f"flat {i}": [200 + i / 10] * 4 for i in range(300)}
    profiles |= {
        f"peak {peak}": [230.1 if quarter == peak else 230 for quarter in range(4)]
        for peak in range(3)
    }
    rows = [
        make_reading(lamp, f"{6 * quarter:02}:00", main_voltage=round(volts, 1))
        for lamp, profile in profiles.items()
        for quarter, volts in enumerate(profile)
    ]
    cluster_sizes = (
        voltage_profile_clusters(make_df(spark, "readings", rows))
        .groupBy("cluster")
        .count()
    )
    assert collect_sorted_rows(cluster_sizes, "count") == [(1,), (1,), (1,), (300,)]


def test_failure_risk_meets_auc_threshold(spark, any_sample_dir):
    scores = lamp_failure_risk(
        *read_tables(spark, any_sample_dir, "readings", "devices", "log_values"),
        JANUARY,
    )
    lamps = scores.toPandas()
    failed_risks = lamps.risk[lamps.failed].to_numpy()
    healthy_risks = lamps.risk[~lamps.failed].to_numpy()
    assert (np.sign(failed_risks[:, None] - healthy_risks).mean() + 1) / 2 >= 0.75


def test_failure_risk_does_not_depend_on_own_label(spark, sample_dir):
    readings, devices, logs = read_tables(
        spark, sample_dir, "readings", "devices", "log_values"
    )
    device_id, _, risk = (
        lamp_failure_risk(readings, devices, logs, JANUARY).where("failed").first()
    )
    is_target_device = F.col("device_id") == device_id
    scores_without_alarms = lamp_failure_risk(
        readings, devices, logs.where(~is_target_device), JANUARY
    )
    _, failed, risk_if_healthy = scores_without_alarms.where(is_target_device).first()
    assert not failed
    assert np.isclose(risk, risk_if_healthy, atol=1e-6)


def test_anomalies_are_flagged_by_pattern_deviation_not_magnitude(spark):
    rng = Random(4)

    def make_lamp_readings(
        name: str, amps: float, watts: float | None = None, temperature: float = 40
    ) -> list[dict]:
        values = {
            "current_amps": round(amps, 2),
            "metered_power": round(watts or amps * 220, 1),
            "temperature": round(temperature + rng.uniform(-2, 2), 1),
            "main_voltage": round(230 + rng.uniform(-2, 2), 1),
        }
        return [make_reading(name, f"{hour}:00", **values) for hour in (20, 21, 22)]

    rows = [
        row
        for i in range(200)
        for row in make_lamp_readings(str(i), rng.uniform(0.3, 1.1))
    ]
    rows += (
        make_lamp_readings("large", 1.2)
        + make_lamp_readings("leaking", 1.0, watts=150)
        + make_lamp_readings("hot", 0.7, temperature=55)
    )
    rows += [{**row, "zone_path": "Alone"} for row in make_lamp_readings("alone", 0.7)]
    scores = unusual_lamps(make_df(spark, "readings", rows))
    assert collect_sorted_rows(
        scores.where("is_unusual"), "lamp_name", "main_cause"
    ) == [
        ("hot", "temperature"),
        ("leaking", "current_amps"),
    ]
    assert scores.where("score IS NULL").count() == 0


def test_every_lamp_gets_score_or_reason_and_extreme_outlier_is_flagged(spark):
    normal_values = {
        "current_amps": 0.5,
        "metered_power": 110,
        "temperature": 40,
        "main_voltage": 230,
    }
    lamps = {str(i): {**normal_values, "temperature": 38 + i % 5} for i in range(8)} | {
        "wild": {**normal_values, "current_amps": 5, "temperature": 90},
        "no current": {"metered_power": 110},
        "dark": {"metered_power": 0, "temperature": 5},
        "bare": {"power_factor": 0.9},
    }
    scores = unusual_lamps(
        make_df(
            spark,
            "readings",
            [make_reading(name, "22:00", **lamps[name]) for name in lamps],
        )
    )
    assert scores.count() == len(lamps)
    assert collect_sorted_rows(scores.where("is_unusual"), "lamp_name") == [("wild",)]
    unscored_df = scores.where("score IS NULL OR reason IS NOT NULL")
    assert collect_sorted_rows(unscored_df, "lamp_name", "reason") == [
        ("bare", "nothing_measured"),
        ("dark", "never_lit"),
    ]
