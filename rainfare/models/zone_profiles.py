"""Cluster pickup zones by their hourly demand profile using k-means."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainfare.policy import DEFAULT_PERIOD, Period
from rainfare.sinks.workspace import materialize

Centres = list[list[float]]

_HOURS = 24
_CONVERGENCE_TOLERANCE = 1e-9


def build_demand_profiles(
    trips: DataFrame, min_trips: int = _HOURS, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the trip count, ``peak_hour`` and 24 hourly shares for pickup zones with at least ``min_trips`` trips."""
    return (
        trips.filter("pu_location_id IS NOT NULL")
        .groupBy(
            "pu_location_id", period.clock.hour_of_day("pickup_time").alias("hour")
        )
        .count()
        .groupBy("pu_location_id")
        .agg(
            F.sum("count").alias("trip_count"),
            F.expr("map_from_entries(collect_list((hour, count))) AS by_hour"),
        )
        .filter(F.col("trip_count") >= min_trips)
        .withColumn(
            "profile",
            F.expr(
                "transform(sequence(0, 23), h -> coalesce(by_hour[h], 0) / trip_count)"
            ),
        )
        .withColumn(
            "peak_hour", F.expr("int(array_position(profile, array_max(profile))) - 1")
        )
        .select("pu_location_id", "trip_count", "peak_hour", "profile")
    )


def cluster_profiles(profiles: DataFrame, k: int = 4, seed: int = 0) -> DataFrame:
    """Assign each zone to its nearest cluster mean, adding ``cluster_id`` and ``centre_distance``.

    No cluster is empty, and there are fewer than ``k`` only if there are fewer distinct profiles. Clusters are
    numbered from 1, ordered by their lowest zone ID.
    """
    profiles = materialize(profiles)
    if profiles.isEmpty():
        return _assign_clusters(profiles, [[0.0] * _HOURS])
    points = profiles.select(array_to_vector("profile").alias("features"))
    # The block solver fails if there are fewer distinct points than clusters.
    model = KMeans(k=k, seed=seed, maxIter=300, tol=0, solver="row").fit(points)
    return _assign_clusters(
        profiles,
        _refine_centres(
            profiles, [centre.tolist() for centre in model.clusterCenters()], k
        ),
    )


def _assign_clusters(profiles: DataFrame, centres: Centres) -> DataFrame:
    distances = F.expr(
        "transform(_centres, c -> sqrt(aggregate(zip_with(profile, c, (a, b) -> pow(a - b, 2)), 0D, (s, d) -> s + d)))"
    )
    return (
        profiles.withColumn(
            "_centres", F.from_json(F.lit(str(centres)), "array<array<double>>")
        )
        .withColumn("_distances", distances)
        .selectExpr(
            *profiles.columns,
            "int(array_position(_distances, array_min(_distances))) AS cluster_id",
            "array_min(_distances) AS centre_distance",
        )
    )


def _refine_centres(profiles: DataFrame, centres: Centres, k: int) -> Centres:
    """Run Lloyd's algorithm to convergence, since Spark ML may stop early or leave a cluster empty.

    Only one row per cluster is collected to the driver.
    """
    mean_profile = F.expr(
        f"array({', '.join(f'avg(profile[{hour}])' for hour in range(_HOURS))})"
    )
    while True:
        clusters = (
            _assign_clusters(profiles, centres)
            .groupBy("cluster_id")
            .agg(
                F.min("pu_location_id").alias("lowest_zone"),
                mean_profile.alias("mean"),
                F.when(F.min("profile") != F.max("profile"), F.max("profile")).alias(
                    "outer_member"
                ),
            )
            .collect()
        )
        clusters.sort(key=lambda cluster: cluster.lowest_zone)
        max_shift = max(
            math.dist(cluster.mean, centres[cluster.cluster_id - 1])
            for cluster in clusters
        )
        seeds = [cluster.outer_member for cluster in clusters if cluster.outer_member][
            : k - len(clusters)
        ]
        centres = [cluster.mean for cluster in clusters] + seeds
        if max_shift < _CONVERGENCE_TOLERANCE and not seeds:
            return centres
