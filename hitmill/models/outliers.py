"""Unsupervised anomaly scoring of clients, to flag IP addresses for review."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hitmill.models.behaviour import (
    FEATURES,
    STATUS_FEATURES,
    TIMING_FEATURES,
    URL_FEATURES,
    build_client_features,
)
from hitmill.plans.lineage import checkpoint
from hitmill.sources.tables import read_requests

FEATURE_GROUPS = {
    "timing": TIMING_FEATURES,
    "url": URL_FEATURES,
    "status": STATUS_FEATURES,
}

# Some features are identical for most clients; an IQR floor avoids inflating small deviations.
_MIN_IQR = 0.05

# The request count at which a client's deviations are shrunk by half.
_SHRINKAGE_PRIOR_HITS = 10


def score_ip_anomalies(requests: DataFrame) -> DataFrame:
    """Score how far each client deviates from the median in timing, URL and status features.

    A feature's deviation is its absolute distance from the median, divided by the IQR, log-scaled
    and shrunk for clients with few requests. Each feature group scores the mean of its deviations,
    ``score`` sums the three groups, and ``reason`` names the feature with the largest deviation.
    """
    clients = checkpoint(build_client_features(requests))
    quartiles = clients.approxQuantile(
        list(FEATURES), [0.25, 0.5, 0.75], relativeError=0.0001
    )
    shrinkage = F.col("hits") / (F.col("hits") + _SHRINKAGE_PRIOR_HITS)
    deviations = clients.withColumns(
        {
            name: shrinkage * _deviation(name, cuts)
            for name, cuts in zip(FEATURES, quartiles)
        }
    )
    group_scores = {
        f"{group}_score": sum(F.col(name) for name in names) / len(names)
        for group, names in FEATURE_GROUPS.items()
    }
    max_deviation = F.greatest(
        *(
            F.struct(F.col(name).alias("size"), F.lit(name).alias("name"))
            for name in FEATURES
        )
    )
    return deviations.select(
        "ip",
        "hits",
        *(score.alias(name) for name, score in group_scores.items()),
        sum(group_scores.values()).alias("score"),
        max_deviation["name"].alias("reason"),
    )


def _deviation(feature: str, quartiles: list[float]) -> Column:
    q1, median, q3 = quartiles or (0.0, 0.0, 0.0)
    return F.log1p(F.abs(F.col(feature) - median) / max(q3 - q1, _MIN_IQR))


def query_unusual_ip_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anomaly score of each client in the requests table."""
    return score_ip_anomalies(read_requests(spark, data_dir))
