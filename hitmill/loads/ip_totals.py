"""Incremental table of per-IP totals; loads can be applied in any order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitmill.functions.nulls import all_not_null
from hitmill.sinks.commits import LoadId
from hitmill.sinks.layered_table import LayeredTable

# last_request_id is stored to break timestamp ties deterministically across loads.
SCHEMA = (
    "ip string, hits bigint, first_seen timestamp_ntz, last_seen timestamp_ntz, "
    "last_request_id bigint, last_url string"
)


def upsert_ip_totals(requests: DataFrame, path: str, load_id: str) -> None:
    """Upsert per-IP totals from ``requests``. Reapplying a ``load_id`` is a no-op."""
    sightings = requests.filter(all_not_null("ip", "logged_at")).select(
        "ip",
        F.lit(1).alias("hits"),
        F.col("logged_at").alias("first_seen"),
        F.col("logged_at").alias("last_seen"),
        F.col("request_id").alias("last_request_id"),
        F.col("url").alias("last_url"),
    )
    _table(requests.sparkSession, path).merge(LoadId(load_id), _fold(sightings))


def read_ip_totals(spark: SparkSession, path: str) -> DataFrame:
    """Return ``hits``, ``first_seen``, ``last_seen`` and ``last_url`` per IP across all loads."""
    return _table(spark, path).read().drop("last_request_id")


def compact_ip_totals(spark: SparkSession, path: str) -> None:
    """Compact all existing loads into one to speed up reads without changing results."""
    _table(spark, path).compact()


def _table(spark: SparkSession, path: str) -> LayeredTable:
    return LayeredTable(spark, path, SCHEMA, _fold)


def _fold(sightings: DataFrame) -> DataFrame:
    """Aggregate to one row per IP. The aggregation is commutative and associative."""
    totals = sightings.groupBy("ip").agg(
        F.sum("hits").alias("hits"),
        F.min("first_seen").alias("first_seen"),
        F.max(F.struct("last_seen", "last_request_id", "last_url")).alias("last"),
    )
    return totals.select("ip", "hits", "first_seen", "last.*")
