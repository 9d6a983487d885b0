"""Time-based traffic aggregations and anomaly detection."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hitmill.functions.clock import floor_timestamp, to_utc_timestamp_ntz
from hitmill.functions.nulls import all_not_null
from hitmill.functions.numbers import (
    WIDE_INTEGER_TYPE,
    partial_mean_aggs,
    merge_partial_means,
    ratio,
)
from hitmill.functions.status import is_server_error, status_class
from hitmill.sources.parsing import parse_logs
from hitmill.sources.tables import read_access_log, read_requests


def aggregate_utc_hourly_traffic(lines: DataFrame, requests: DataFrame) -> DataFrame:
    """Aggregate hits, clients, server errors and mean response time per UTC hour over both logs.

    Raw ``lines`` are converted to UTC using their logged offset; typed ``requests`` are already
    in UTC. Duplicate deliveries are counted once.
    """
    fields = ["ip", "log_date", "time_of_day", "utc_offset", "status", "response_time"]
    utc_time = to_utc_timestamp_ntz(
        F.col("log_date"), F.col("time_of_day"), F.col("utc_offset")
    )
    deduped_lines = _deduplicate_requests(
        parse_logs(lines, fields), "line_id", utc_time
    )
    deduped_requests = _deduplicate_requests(requests, "request_id", F.col("logged_at"))
    return (
        deduped_lines.unionByName(deduped_requests)
        .groupBy("hour_start")
        .agg(
            F.count("*").alias("hits"),
            F.count_distinct("ip").alias("ips"),
            F.count_if("is_error").alias("errors"),
            F.avg("response_time").alias("avg_time"),
        )
    )


def build_traffic_cube(requests: DataFrame) -> DataFrame:
    """Cube hits, exact distinct clients and mean response time by weekday, hour and status class.

    All subtotals are included; a rolled-up dimension is shown as -1 or ``all``.
    """
    # The cube expands each row eight times, so pre-aggregate to one row per cell and client.
    per_client = (
        requests.filter(all_not_null("logged_at"))
        .groupBy(
            (F.weekday("logged_at") + 1).alias("weekday"),
            F.hour("logged_at").alias("hour"),
            status_class(F.col("status")).alias("status_class"),
            "ip",
        )
        .agg(F.count("*").alias("hits"), *partial_mean_aggs("response_time"))
    )
    return (
        per_client.cube("weekday", "hour", "status_class")
        .agg(
            F.sum("hits").alias("hits"),
            F.count_distinct("ip").alias("ips"),
            merge_partial_means("response_time").alias("avg_time"),
        )
        .fillna({"weekday": -1, "hour": -1, "status_class": "all"})
    )


def detect_traffic_anomalies(
    requests: DataFrame, min_hits: int = 5, z_threshold: int = 3
) -> DataFrame:
    """Find hours where a URL's hits have a z-score above ``z_threshold`` for that hour of day.

    The mean and population standard deviation cover every date with traffic for any URL, counting
    0 where this URL had none. The comparison uses integer arithmetic, so rounding cannot affect
    results at the threshold.
    """
    counts = (
        requests.filter(all_not_null("url", "logged_at"))
        .groupBy(
            "url",
            F.col("logged_at").cast("date").alias("log_date"),
            F.hour("logged_at").alias("hour"),
        )
        .agg(F.count("*").alias("hits"))
    )
    window = Window.partitionBy("url", "hour")
    hits = F.col("hits").cast(WIDE_INTEGER_TYPE)
    days = F.col("days")
    total = F.col("total")
    # To avoid division, scale the deviation by ``days`` and the variance by ``days`` squared.
    scaled_dev = days * hits - total
    scaled_var = days * F.col("squares") - total * total
    return (
        counts.withColumns(
            {
                "total": F.sum(hits).over(window),
                "squares": F.sum(hits * hits).over(window),
            }
        )
        .filter(F.col("hits") >= min_hits)
        .withColumn("days", counts.select(F.count_distinct("log_date")).scalar())
        .filter(
            (scaled_dev > 0) & (scaled_dev * scaled_dev > z_threshold**2 * scaled_var)
        )
        .select(
            *counts.columns,
            ratio(total, days).alias("mean_hits"),
            ratio(F.sqrt(scaled_var), days).alias("sd_hits"),
        )
    )


def _deduplicate_requests(
    requests: DataFrame, id_column: str, timestamp: Column
) -> DataFrame:
    projected = requests.select(
        id_column,
        floor_timestamp(timestamp, timedelta(hours=1)).alias("hour_start"),
        "ip",
        is_server_error(F.col("status")).alias("is_error"),
        "response_time",
    )
    return projected.filter(all_not_null("hour_start")).distinct().drop(id_column)


def query_utc_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the raw access log and the typed requests together by UTC hour."""
    return aggregate_utc_hourly_traffic(
        read_access_log(spark, data_dir), read_requests(spark, data_dir)
    )


def query_traffic_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the typed requests by weekday, hour and status class, with all subtotals."""
    return build_traffic_cube(read_requests(spark, data_dir))


def query_traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hourly traffic spikes per URL in the typed requests."""
    return detect_traffic_anomalies(read_requests(spark, data_dir))
