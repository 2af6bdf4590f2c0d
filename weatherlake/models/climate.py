"""Compare cities by their climate profile: the long-run means of the four reported metrics."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, avg, col, count, lit, struct

from weatherlake.operators.grid import length
from weatherlake.operators.nearest import nearest_neighbours
from weatherlake.operators.scaling import minmax_normalise
from weatherlake.schemas import METRICS, Table
from weatherlake.session import materialize

PROFILE_FEATURES = ("temp_scaled", "humidity_scaled", "wind_scaled", "feels_scaled")

CLUSTER_CENTRES = Table(
    "cluster_centres",
    {
        "cluster_id": "int",
        "cities": "bigint",
        **dict.fromkeys(PROFILE_FEATURES, "double"),
    },
)

# K-means has converged when every centre is within this distance of its cluster's mean.
CONVERGENCE_TOLERANCE = 1e-3


def build_city_profiles(current: DataFrame) -> DataFrame:
    """Compute the four metric means per city, drop cities missing any, and min-max scale to [0, 1]."""
    means = materialize(
        current.groupBy("city")
        .agg(*[avg(metric).alias(metric) for metric in METRICS])
        .dropna()
    )
    scaled = minmax_normalise(means, dict(zip(METRICS, PROFILE_FEATURES)))
    return materialize(scaled.select("city", *PROFILE_FEATURES).fillna(0.0))


def similar_climate_cities(current: DataFrame, k: int = 5) -> DataFrame:
    """Return each city's exact ``k`` nearest neighbours by climate profile, excluding itself."""
    neighbours = nearest_neighbours(
        build_city_profiles(current), "city", PROFILE_FEATURES, (0.0, 1.0), k
    )
    return neighbours.withColumn("neighbour", col("neighbour.city"))


def climate_clusters(current: DataFrame, k: int = 6, seed: int = 0) -> DataFrame:
    """Add a k-means ``cluster_id`` to each city's profile, using all ``k`` clusters given enough distinct profiles."""
    profiles = build_city_profiles(current)
    num_clusters = profiles.select(*PROFILE_FEATURES).distinct().limit(k).count()
    if num_clusters < 2:
        return profiles.withColumn("cluster_id", lit(0))
    points = profiles.withColumn("features", array_to_vector(array(*PROFILE_FEATURES)))
    model = KMeans(
        k=num_clusters, seed=seed, maxIter=100, tol=CONVERGENCE_TOLERANCE
    ).fit(points)
    return run_kmeans_to_convergence(
        profiles, [centre.tolist() for centre in model.clusterCenters()], num_clusters
    )


def run_kmeans_to_convergence(
    profiles: DataFrame, centres: list[list[float]], k: int
) -> DataFrame:
    """Run k-means from ``centres`` until it converges with ``k`` non-empty clusters, usually in one iteration.

    An empty cluster is reinitialised at the profile farthest from its assigned centre. Each iteration
    reduces the sum of squared distances, so the loop terminates given at least ``k`` distinct profiles.
    """
    while True:
        distances = [
            length(col(axis) - x for axis, x in zip(PROFILE_FEATURES, centre))
            for centre in centres
        ]
        candidates = [
            struct(distance.alias("distance"), lit(i).alias("n"))
            for i, distance in enumerate(distances)
        ]
        assigned = profiles.withColumn("nearest", array_min(array(*candidates)))
        mean = array(*map(avg, PROFILE_FEATURES))
        outlier = F.max(array("nearest.distance", *PROFILE_FEATURES))
        clusters = sorted(
            assigned.groupBy("nearest.n")
            .agg(mean.alias("mean"), outlier.alias("outlier"))
            .collect()
        )
        means = [cluster.mean for cluster in clusters]
        if len(clusters) < k:
            means.append(max(cluster.outlier for cluster in clusters)[1:])
        elif max(map(math.dist, centres, means)) <= CONVERGENCE_TOLERANCE:
            return assigned.select(
                *profiles.columns, col("nearest.n").alias("cluster_id")
            )
        centres = means


def cluster_centres(clustered: DataFrame) -> DataFrame:
    """Return the size and mean profile of each cluster, for a heatmap of climate types."""
    return clustered.groupBy("cluster_id").agg(
        count("*").alias("cities"),
        *[avg(column).alias(column) for column in PROFILE_FEATURES]
    )
