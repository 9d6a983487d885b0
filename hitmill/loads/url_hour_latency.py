"""Incremental table of response times per URL and hour of day.

It stores sums and counts, which are additive across loads; averages are computed at read time.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitmill.functions.numbers import WIDE_INTEGER_TYPE
from hitmill.reports.metrics import url_hour_time_sums, with_avg_time, with_clock_fields
from hitmill.sinks.commits import LoadId
from hitmill.sinks.layered_table import LayeredTable

SCHEMA = f"url string, hour int, total_time {WIDE_INTEGER_TYPE}, hits bigint"


def merge_url_hour_latency(requests: DataFrame, path: str, load_id: str) -> None:
    """Merge typed ``requests`` into the table. Reapplying a ``load_id`` is a no-op."""
    sums = url_hour_time_sums(with_clock_fields(requests))
    _table(requests.sparkSession, path).merge(LoadId(load_id), sums)


def read_url_hour_latency(spark: SparkSession, path: str) -> DataFrame:
    """Return ``total_time``, ``hits`` and ``avg_time`` per URL and hour across all loads."""
    return with_avg_time(_table(spark, path).read())


def compact_url_hour_latency(spark: SparkSession, path: str) -> None:
    """Compact all existing loads into one to speed up reads without changing results."""
    _table(spark, path).compact()


def _table(spark: SparkSession, path: str) -> LayeredTable:
    return LayeredTable(spark, path, SCHEMA, _aggregate_latency)


def _aggregate_latency(sums: DataFrame) -> DataFrame:
    return sums.groupBy("url", "hour").agg(
        F.sum("total_time").alias("total_time"), F.sum("hits").alias("hits")
    )
