"""Cluster machines by operating climate, using k-means on their median temperature and humidity.

MLlib's k-means is initialised from a random sample, so its result depends on the partitioning. This implementation is
initialised from equal-frequency temperature bins, which makes it deterministic and never worse than that binning.
"""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    count_if,
    create_map,
    hypot,
    least,
    lit,
    struct,
)

from fenceline.functions.times import floor_div
from fenceline.operators.ordered import add_global_row_number
from fenceline.operators.percentiles import exact_percentiles
from fenceline.operators.reshape import pivot_measures
from fenceline.sources.workspace import materialize

Centroids = dict[int, tuple[float, float]]

_FEATURE_COLUMNS = ("median_temp", "median_humidity")

# K-means has converged when at most this fraction of the machines would be reassigned to another cluster.
_CONVERGENCE_TOLERANCE = 0.005


def machine_profiles(readings: DataFrame) -> DataFrame:
    """Compute the exact median temperature and humidity of each machine that has both."""
    medians = exact_percentiles(readings, ["machine_id"], [0.5])
    return (
        pivot_measures(medians, ["machine_id"], {"{}": col("percentiles")[0]})
        .toDF("machine_id", *_FEATURE_COLUMNS)
        .dropna()
    )


def cluster_profiles(profiles: DataFrame, n_clusters: int = 4) -> DataFrame:
    """Add each profile's `cluster` and that cluster's mean.

    There are fewer than `n_clusters` clusters only if there are too few distinct profiles.
    """
    profiles = materialize(profiles)
    centroids = _initial_centroids(profiles, n_clusters)
    if not centroids:
        return profiles.withColumns(
            {"cluster": lit(0), "centre_temp": lit(0.0), "centre_humidity": lit(0.0)}
        )
    centroids, means = _run_kmeans(profiles, centroids, n_clusters)
    mean_by_cluster = create_map(
        *(
            lit(item)
            for cluster, mean in means.items()
            for item in (cluster, list(mean))
        )
    )
    return profiles.withColumn(
        "cluster", _nearest_centroid(centroids)["cluster"]
    ).withColumns(
        {
            "centre_temp": mean_by_cluster[col("cluster")][0],
            "centre_humidity": mean_by_cluster[col("cluster")][1],
        }
    )


def _initial_centroids(profiles: DataFrame, n_clusters: int) -> Centroids:
    """Return the means of equal-frequency temperature bins. The first bins take any remainder, as with `ntile`."""
    ranked = add_global_row_number(
        profiles, ["median_temp", "machine_id"], size="total"
    )
    bin_size = floor_div(col("total"), n_clusters)
    remainder = col("total") % n_clusters
    edges = (
        bin_size * bin_id + least(remainder, lit(bin_id))
        for bin_id in range(1, n_clusters)
    )
    bin_id = sum(
        ((col("position") > edge).cast("int") for edge in edges), lit(0)
    ).alias("band")
    return {
        row.band: tuple(row[1:])
        for row in ranked.groupBy(bin_id).agg(*map(avg, _FEATURE_COLUMNS)).collect()
    }


def _run_kmeans(
    profiles: DataFrame, centroids: Centroids, n_clusters: int
) -> tuple[Centroids, Centroids]:
    """Run Lloyd's algorithm, one aggregation per iteration. Return the centroids and the means of their clusters."""
    cluster_stats = _summarize_clusters(profiles, centroids, centroids)
    seen_means = []
    while True:
        means = {row.cluster: tuple(row.mean) for row in cluster_stats}
        if means in seen_means:
            return centroids, means
        seen_means.append(means)
        reseeded = _reseed_empty_clusters(cluster_stats, n_clusters)
        cluster_stats = _summarize_clusters(profiles, means | reseeded, centroids)
        reassigned_fraction = sum(row.moved for row in cluster_stats) / sum(
            row.size for row in cluster_stats
        )
        if not reseeded and reassigned_fraction <= _CONVERGENCE_TOLERANCE:
            return centroids, means
        centroids = means | reseeded


def _nearest_centroid(centroids: Centroids) -> Column:
    """Return a struct of the `distance` to the nearest centroid and its `cluster`. Ties go to the lowest cluster id."""
    candidates = []
    for cluster, centroid in centroids.items():
        distance = hypot(
            *(
                col(name) - coordinate
                for name, coordinate in zip(_FEATURE_COLUMNS, centroid)
            )
        )
        candidates.append(
            struct(distance.alias("distance"), lit(cluster).alias("cluster"))
        )
    return array_min(array(*candidates))


def _summarize_clusters(
    profiles: DataFrame, centroids: Centroids, previous_centroids: Centroids
) -> list[Row]:
    """Assign each profile to its nearest centroid and collect one row of statistics per non-empty cluster."""
    point = struct(*_FEATURE_COLUMNS)
    return (
        profiles.withColumns(
            {
                "now": _nearest_centroid(centroids),
                "before": _nearest_centroid(previous_centroids),
            }
        )
        .groupBy(col("now.cluster").alias("cluster"))
        .agg(
            count("*").alias("size"),
            count_if(col("now.cluster") != col("before.cluster")).alias("moved"),
            array(*map(avg, _FEATURE_COLUMNS)).alias("mean"),
            (F.min(point) != F.max(point)).alias("divisible"),
            F.max(struct("now.distance", *_FEATURE_COLUMNS)).alias("farthest"),
        )
        .collect()
    )


def _reseed_empty_clusters(cluster_stats: list[Row], n_clusters: int) -> Centroids:
    """Pick new centroids for empty clusters: the farthest points of clusters with at least two distinct points."""
    empty_clusters = sorted(
        set(range(n_clusters)) - {row.cluster for row in cluster_stats}
    )
    farthest_points = sorted(
        (row.farthest for row in cluster_stats if row.divisible), reverse=True
    )
    return {
        cluster: tuple(point[1:])
        for cluster, point in zip(empty_clusters, farthest_points)
    }
