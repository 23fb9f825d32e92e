"""Cluster lamps by daily voltage profile. Lamps on the same feeder share voltage sags and swells."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duskline.concurrency import run_concurrently
from duskline.operators.averages import mean
from duskline.operators.filters import all_not_null
from duskline.schemas import LAMP
from duskline.scratch import materialize

# The four six-hour periods of the day, starting at midnight.
DAY_QUARTER_COLUMNS = (
    "night_volts",
    "morning_volts",
    "afternoon_volts",
    "evening_volts",
)

# K-means can converge to a poor local optimum, so fit with several seeds and keep the best model.
_SEEDS = (1, 2, 3)

Centroid = list[float]


def voltage_profile_clusters(readings: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Return each lamp's mean voltages (``DAY_QUARTER_COLUMNS``) and its assigned ``cluster``.

    Only lamps with a positive voltage in all four periods are included. Profiles are mean-centred before
    clustering, so the absolute voltage level does not affect the result.
    """
    profiles = materialize(_daily_curves(readings))
    centred_df = profiles.withColumn("shape", _centred_curve())
    centroids = _reseed_empty_clusters(
        centred_df, _fit_k_means(centred_df, num_clusters), num_clusters
    )
    return centred_df.select(
        *profiles.columns, _nearest_centroid(centroids)["cluster"].alias("cluster")
    )


def _daily_curves(readings: DataFrame) -> DataFrame:
    voltage = F.col("main_voltage")
    quarter = F.floor(F.hour("event_time") / 6)
    wide_df = readings.filter(voltage > 0).select(
        *LAMP,
        *(
            F.when(quarter == index, voltage).alias(name)
            for index, name in enumerate(DAY_QUARTER_COLUMNS)
        ),
    )
    profiles = wide_df.groupBy(*LAMP).agg(
        *(mean(wide_df, name).alias(name) for name in DAY_QUARTER_COLUMNS)
    )
    return profiles.filter(all_not_null(*DAY_QUARTER_COLUMNS))


def _centred_curve() -> Column:
    mean_sql = f"({' + '.join(DAY_QUARTER_COLUMNS)}) / {len(DAY_QUARTER_COLUMNS)}"
    # Round off floating-point noise so the same profile at different voltage levels gives identical features.
    return F.array(
        *(F.expr(f"round({name} - {mean_sql}, 9)") for name in DAY_QUARTER_COLUMNS)
    )


def _fit_k_means(profiles: DataFrame, num_clusters: int) -> list[Centroid]:
    if profiles.isEmpty():
        return [[0.0] * len(DAY_QUARTER_COLUMNS)]
    features_df = profiles.select(array_to_vector("shape").alias("features"))
    estimators = [
        KMeans(k=num_clusters, seed=seed, maxIter=50, tol=1e-3) for seed in _SEEDS
    ]
    models = run_concurrently(
        profiles.sparkSession, lambda estimator: estimator.fit(features_df), estimators
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(centroid.tolist() for centroid in best_model.clusterCenters())


def _reseed_empty_clusters(
    profiles: DataFrame, centroids: list[Centroid], num_clusters: int
) -> list[Centroid]:
    """Reseed empty or missing clusters with the profiles farthest from their nearest centroid."""
    while True:
        assigned_df = profiles.select(
            "shape", _nearest_centroid(centroids).alias("nearest")
        )
        farthest = (
            assigned_df.groupBy("nearest.cluster")
            .agg(F.max(F.struct("nearest.distance", "shape")))
            .collect()
        )
        distance, profile = max(
            (tuple(candidate) for _, candidate in farthest), default=(0, None)
        )
        if len(farthest) == num_clusters or distance == 0:
            return centroids
        centroids = [
            *sorted(centroids[cluster_id] for cluster_id, _ in farthest),
            profile,
        ]


def _nearest_centroid(centroids: list[Centroid]) -> Column:
    """Return a struct of the squared ``distance`` from ``shape`` to the nearest centroid and its ``cluster`` ID."""

    def build_distance_struct(cluster_id: int, centroid: Centroid) -> Column:
        distance_sql = " + ".join(
            f"pow(shape[{axis}] - ({value!r}D), 2)"
            for axis, value in enumerate(centroid)
        )
        return F.expr(
            f"named_struct('distance', {distance_sql}, 'cluster', {cluster_id})"
        )

    return F.array_min(
        F.array(
            *(
                build_distance_struct(index, centroid)
                for index, centroid in enumerate(centroids)
            )
        )
    )
