"""K-means clustering of clients by their hourly traffic profile."""

import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from hitmill.functions.clock import HOURS_PER_DAY
from hitmill.functions.nulls import all_not_null
from hitmill.plans.lineage import checkpoint
from hitmill.sources.tables import read_requests

Centroids = dict[int, Sequence[float]]

_HOURS = range(HOURS_PER_DAY)
_DISTANCE_EPSILON = 1e-12


def ip_profile_clusters(
    requests: DataFrame, k: int = 4, tolerance: float = 0.01
) -> DataFrame:
    """Return each client's ``cluster`` and its squared ``distance`` to that cluster's centroid.

    A profile is the fraction of a client's requests in each hour of the day. K-means is initialised
    from each client's peak period instead of at random, so the result is deterministic and never
    worse than grouping by peak period alone. It converges once the fraction of clients closer to
    another cluster's centroid than to their own is at most ``tolerance``.
    """
    if not 1 <= k <= HOURS_PER_DAY:
        raise ValueError(f"clusters must be between 1 and {HOURS_PER_DAY}")
    clients = checkpoint(_build_hourly_profiles(requests))
    assigned = clients.withColumn("cluster", _peak_period(k))
    means = dict(assigned.groupBy("cluster").agg(_mean_profile()).collect())
    while True:
        centroids = (
            _reseed_empty_cluster(assigned, means, k) if len(means) < k else means
        )
        cluster_stats = _recompute_clusters(
            _with_centroid_distances(assigned, centroids, k)
        )
        max_reassigned = tolerance * sum(row.size for row in cluster_stats)
        if (
            centroids == means
            and sum(row.newcomers for row in cluster_stats) <= max_reassigned
        ):
            assigned_distance = F.get("distances", "cluster").alias("distance")
            return _with_centroid_distances(assigned, means, k).select(
                "ip", "hits", "cluster", assigned_distance
            )
        assigned = _with_centroid_distances(clients, centroids, k).withColumnRenamed(
            "nearest", "cluster"
        )
        means = {row.nearest: row.mean for row in cluster_stats}


def _recompute_clusters(client_distances: DataFrame) -> list[Row]:
    """Collect per-cluster statistics after assigning every client to its nearest centroid."""
    is_reassigned = (
        F.get("distances", "cluster") > F.array_min("distances") + _DISTANCE_EPSILON
    )
    cluster_stats = client_distances.groupBy("nearest").agg(
        _mean_profile(),
        F.count("*").alias("size"),
        F.count_if(is_reassigned).alias("newcomers"),
    )
    return cluster_stats.collect()


def _reseed_empty_cluster(assigned: DataFrame, means: Centroids, k: int) -> Centroids:
    """Reseed an empty cluster with the client farthest from its centroid, unless all fit exactly."""
    candidate = F.struct(F.get("distances", "cluster").alias("distance"), "profile")
    farthest = (
        _with_centroid_distances(assigned, means, k).select(F.max(candidate)).first()[0]
    )
    if farthest is None or farthest.distance <= _DISTANCE_EPSILON:
        return means
    return means | {min(set(range(k)) - set(means)): farthest.profile}


def _mean_profile() -> Column:
    return F.expr(
        f"array({', '.join(f'avg(profile[{hour}])' for hour in _HOURS)})"
    ).alias("mean")


def _build_hourly_profiles(requests: DataFrame) -> DataFrame:
    share_exprs = ", ".join(f"count_if(hour = {hour}) / count(*)" for hour in _HOURS)
    return (
        requests.filter(all_not_null("ip", "logged_at"))
        .withColumn("hour", F.hour("logged_at"))
        .groupBy("ip")
        .agg(
            F.count("*").alias("hits"), F.expr(f"array({share_exprs})").alias("profile")
        )
    )


def _peak_period(num_periods: int) -> Column:
    """Return a client's busiest of ``num_periods`` equal periods of the day, earliest on ties."""
    share_exprs = (
        " + ".join(
            f"profile[{hour}]"
            for hour in _HOURS
            if hour * num_periods // HOURS_PER_DAY == i
        )
        for i in range(num_periods)
    )
    hits = F.array(
        *(F.rint(F.expr(share_expr) * F.col("hits")) for share_expr in share_exprs)
    )
    return (F.array_position(hits, F.array_max(hits)) - 1).cast("int")


def _with_centroid_distances(
    clients: DataFrame, centroids: Centroids, k: int
) -> DataFrame:
    """Add squared ``distances`` to each centroid (null for empty clusters) and the ``nearest``."""

    def squared_distance(centroid: Sequence[float]) -> Column:
        centroid_array = F.expr(
            f"array({', '.join(f'{share!r}D' for share in centroid)})"
        )
        squared_diffs = F.zip_with(
            "profile", centroid_array, lambda x, y: F.pow(x - y, 2)
        )
        return F.aggregate(squared_diffs, F.lit(0.0), operator.add)

    null_distance = F.lit(None).cast("double")
    distances = F.array(
        *(
            squared_distance(centroids[i]) if i in centroids else null_distance
            for i in range(k)
        )
    )
    nearest = (F.array_position("distances", F.array_min("distances")) - 1).cast("int")
    return clients.withColumn("distances", distances).withColumn("nearest", nearest)


def query_ip_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the clients in the requests table into four groups by their 24-hour profile."""
    return ip_profile_clusters(read_requests(spark, data_dir))
