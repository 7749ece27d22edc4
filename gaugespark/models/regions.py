"""Cluster weather stations into regions with similar temperature climates."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    lit,
    sqrt,
    stddev_pop,
    struct,
)

from gaugespark.scaling.lineage import materialize

CLUSTER_FEATURES = ("mean_temp", "temp_sd", "mean_range")

# A feature with a standard deviation below this is constant up to rounding error.
_CONSTANT_FEATURE_TOLERANCE = 1e-12
# Centroids that move less than this, in standard deviations, have converged.
_CONVERGENCE_TOLERANCE = 1e-9


def cluster_stations_by_climate(
    weather: DataFrame, clusters: int = 4, min_days: int = 90
) -> DataFrame:
    """Cluster stations by k-means on their standardised mean, variability and daily range of temperature.

    ``distance`` is a station's distance from its cluster centroid, in standard deviations.
    """
    t_mean = (col("t_max") + col("t_min")) / 2
    stations = materialize(
        weather.groupBy("station_id")
        .agg(
            avg(t_mean).alias("mean_temp"),
            stddev_pop(t_mean).alias("temp_sd"),
            avg(col("t_max") - col("t_min")).alias("mean_range"),
            count("*").alias("days"),
        )
        .filter(col("days") >= min_days)
    )
    distinct_count, *stddevs = stations.agg(
        count_distinct(*CLUSTER_FEATURES), *map(stddev_pop, CLUSTER_FEATURES)
    ).first()
    weights = [
        1 / stddev if (stddev or 0) > _CONSTANT_FEATURE_TOLERANCE else 0.0
        for stddev in stddevs
    ]
    scaled_features = [
        col(feature) * weight
        for feature, weight in zip(CLUSTER_FEATURES, weights, strict=True)
    ]
    assigned = _assign_clusters(
        stations, scaled_features, min(clusters, distinct_count)
    )

    centroids = assigned.groupBy("cluster_no").agg(
        array(*map(avg, scaled_features)).alias("centre")
    )
    distance = sqrt(
        sum((value - col("centre")[i]) ** 2 for i, value in enumerate(scaled_features))
    )
    return assigned.join(broadcast(centroids), "cluster_no").select(
        "station_id", *CLUSTER_FEATURES, "cluster_no", distance.alias("distance")
    )


def _assign_clusters(
    stations: DataFrame, features: Sequence[Column], clusters: int
) -> DataFrame:
    if clusters < 2:
        return stations.withColumn("cluster_no", lit(0))
    vectors = stations.select(array_to_vector(array(*features)).alias("features"))
    initial_centroids = (
        KMeans(k=clusters, seed=0, maxIter=200, tol=1e-3).fit(vectors).clusterCenters()
    )
    centroids = refine_centroids(
        stations,
        features,
        [centroid.tolist() for centroid in initial_centroids],
        clusters,
    )
    return stations.withColumn(
        "cluster_no", _nearest_centroid(features, centroids).cluster_no
    )


def refine_centroids(
    stations: DataFrame,
    features: Sequence[Column],
    centroids: list[list[float]],
    clusters: int,
) -> list[list[float]]:
    """Run k-means iterations until there are ``clusters`` non-empty clusters and the centroids converge.

    An empty or missing cluster is reseeded with the station farthest from its centroid. Each iteration lowers the sum
    of squared distances, so the loop terminates. Fewer clusters are returned only if every station lies on a centroid.
    """
    while True:
        assigned = stations.select(
            array(*features).alias("place"),
            _nearest_centroid(features, centroids).alias("nearest"),
        )
        mean = array(*(avg(col("place")[axis]) for axis in range(len(features))))
        cluster_stats = assigned.groupBy("nearest.cluster_no").agg(
            mean, F.max(struct("nearest.distance", "place"))
        )
        _, means, outliers = zip(*sorted(cluster_stats.collect()))
        distance, farthest = max(outliers)
        if len(means) < clusters and distance > _CONVERGENCE_TOLERANCE:
            centroids = [*means, farthest]
        elif len(means) == len(centroids) and np.allclose(
            means, centroids, rtol=_CONVERGENCE_TOLERANCE, atol=_CONVERGENCE_TOLERANCE
        ):
            return centroids
        else:
            centroids = list(means)


def _nearest_centroid(
    features: Sequence[Column], centroids: list[list[float]]
) -> Column:
    distances = (
        sqrt(sum((feature - value) ** 2 for feature, value in zip(features, centroid)))
        for centroid in centroids
    )
    candidates = (
        struct(distance.alias("distance"), lit(i).alias("cluster_no"))
        for i, distance in enumerate(distances)
    )
    return array_min(array(*candidates))
