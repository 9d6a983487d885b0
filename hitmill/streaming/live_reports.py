"""Report metrics, updated incrementally from a stream of log lines.

Every line is counted, including late and duplicate ones, so these jobs need no watermark.
"""

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from hitmill.functions.numbers import WIDE_INTEGER_TYPE
from hitmill.functions.status import REPORTED_STATUS_CODES
from hitmill.reports.folders import ReportFolder
from hitmill.reports.metrics import (
    ip_hour_counts,
    status_hour_counts,
    total_time,
    with_avg_time,
)
from hitmill.reports.rendering import render_status
from hitmill.sinks.append import append_batch, batch_path
from hitmill.sinks.commits import LoadId
from hitmill.sinks.layered_table import LayeredTable
from hitmill.sources.parsing import extract_ip, extract_latency, extract_status
from hitmill.sources.tables import read_parquet
from hitmill.streaming.batches import foreach_batch_writer

_IP_HOUR_SCHEMA = "ip string, hour int, hits bigint"
_LATENCY_FEED_SCHEMA = f"url string, hits bigint, total_time {WIDE_INTEGER_TYPE}, max_time bigint, batch bigint"


def stream_status_report(
    lines: DataFrame,
    out_path: str,
    progress_path: str,
    codes: Sequence[str] = REPORTED_STATUS_CODES,
) -> DataStreamWriter:
    """Atomically replace the status report file after each batch."""

    def write_report(counts: DataFrame, _: LoadId) -> None:
        ReportFolder(counts.sparkSession, out_path).write_files(
            render_status(counts, codes)
        )

    counts = status_hour_counts(extract_status(lines))
    return foreach_batch_writer(counts, progress_path, write_report).outputMode(
        "complete"
    )


def stream_ip_hour_counts(
    lines: DataFrame, table_path: str, progress_path: str
) -> DataStreamWriter:
    """Merge each batch's request counts per client and hour of day into a table.

    The table is the only state, so the counts are not duplicated in a state store.
    """

    def upsert_batch(requests: DataFrame, load_id: LoadId) -> None:
        table = _ip_hour_table(requests.sparkSession, table_path)
        table.merge(load_id, ip_hour_counts(requests))
        table.compact_tiers()

    return foreach_batch_writer(extract_ip(lines), progress_path, upsert_batch)


def read_ip_hour_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """Read ``hits`` per ``ip`` and ``hour`` as of the last completed batch."""
    return _ip_hour_table(spark, table_path).read()


def stream_url_latency(
    lines: DataFrame, feed_path: str, progress_path: str
) -> DataStreamWriter:
    """Publish running latency metrics for the URLs updated by each batch.

    The change feed is a Parquet table partitioned by ``batch`` for incremental consumption. A
    hidden table inside it holds the latest metrics, so reading them does not scan old batches.
    """

    def publish_batch(updates: DataFrame, load_id: LoadId) -> None:
        append_batch(updates, feed_path, ["url"], load_id.sequence)
        spark = updates.sparkSession
        published = read_parquet(
            spark, batch_path(feed_path, load_id.sequence), updates.schema
        )
        latest_table = _latest_latency_table(spark, feed_path)
        latest_table.merge(
            load_id, published.withColumn("batch", F.lit(load_id.sequence))
        )
        latest_table.compact_tiers()

    url_metrics = (
        extract_latency(lines)
        .groupBy("url")
        .agg(
            F.count("*").alias("hits"),
            total_time(),
            F.max("response_time").alias("max_time"),
        )
    )
    return foreach_batch_writer(url_metrics, progress_path, publish_batch).outputMode(
        "update"
    )


def read_url_latency(spark: SparkSession, feed_path: str) -> DataFrame:
    """Read the latest ``hits``, ``total_time``, ``max_time`` and ``avg_time`` for each URL."""
    return with_avg_time(_latest_latency_table(spark, feed_path).read().drop("batch"))


def _latest_latency_table(spark: SparkSession, feed_path: str) -> LayeredTable:
    def keep_latest(metrics: DataFrame) -> DataFrame:
        latest = F.max(F.struct("batch", "hits", "total_time", "max_time")).alias(
            "latest"
        )
        return metrics.groupBy("url").agg(latest).select("url", "latest.*")

    path = posixpath.join(feed_path, "_latest")
    return LayeredTable(spark, path, _LATENCY_FEED_SCHEMA, keep_latest)


def _ip_hour_table(spark: SparkSession, path: str) -> LayeredTable:
    def sum_hits(counts: DataFrame) -> DataFrame:
        return counts.groupBy("ip", "hour").agg(F.sum("hits").alias("hits"))

    return LayeredTable(spark, path, _IP_HOUR_SCHEMA, sum_hits)
