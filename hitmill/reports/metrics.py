"""Compute the metrics for the four reports as DataFrames.

Each function takes parsed requests and counts the rows that have every field its report requires.
Rows are not deduplicated. Buckets are times of day, so all dates aggregate into one 24-hour profile.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hitmill.functions.clock import HOURS_PER_DAY, time_of_day
from hitmill.functions.labels import hour_label
from hitmill.functions.nulls import all_not_null
from hitmill.functions.numbers import ratio, wide_sum
from hitmill.functions.status import REPORTED_STATUS_CODES
from hitmill.operators.hours import fill_missing_hours
from hitmill.sources.parsing import REPORT_FIELDS, accepted_by, parse_logs
from hitmill.sources.tables import read_access_log, read_requests


def with_clock_fields(records: DataFrame) -> DataFrame:
    """Add ``hour`` and ``time_of_day`` to typed records, dropping those without a timestamp."""
    logged_at = F.col("logged_at")
    timestamped = records.filter(all_not_null("logged_at"))
    return timestamped.withColumns(
        {"hour": F.hour(logged_at), "time_of_day": time_of_day(logged_at)}
    )


def status_hour_counts(requests: DataFrame) -> DataFrame:
    """Count ``hits`` per observed hour and status code."""
    return _count(requests, "status", "hour", "status")


def status_totals(requests: DataFrame) -> DataFrame:
    """Count ``hits`` per observed status code."""
    return _count(requests, "status", "status")


def status_summary(
    requests: DataFrame, codes: Sequence[str] = REPORTED_STATUS_CODES
) -> DataFrame:
    """Return ``hits`` and ``share`` for every code that is observed or ``listed`` in ``codes``."""
    totals = status_totals(requests)
    zero_counts = requests.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(codes)).cast("array<string>")).alias("status"),
        F.lit(0).alias("hits"),
    )
    total_hits = totals.select(F.sum("hits")).scalar()
    return (
        totals.unionByName(zero_counts)
        .groupBy("status")
        .agg(F.sum("hits").alias("hits"))
        .withColumn("listed", F.col("status").isin(list(codes)))
        .withColumn("share", ratio(F.col("hits"), total_hits))
    )


def status_matrix(counts: DataFrame, codes: Sequence[str]) -> DataFrame:
    """Pivot ``status_hour_counts`` to 24 rows with a column per code and ``hits`` for all codes."""
    all_hours = counts.sparkSession.range(HOURS_PER_DAY, numPartitions=1)
    zero_counts = all_hours.select(
        F.col("id").cast("int").alias("hour"), F.lit(0).alias("hits")
    )
    status_aggs = (
        F.sum(F.when(F.col("status") == code, F.col("hits")).otherwise(0)).alias(
            f"status_{code}"
        )
        for code in dict.fromkeys(codes)
    )
    padded = counts.unionByName(zero_counts, allowMissingColumns=True)
    return padded.groupBy("hour").agg(*status_aggs, F.sum("hits").alias("hits"))


def status_hourly(
    requests: DataFrame, codes: Sequence[str] = REPORTED_STATUS_CODES
) -> DataFrame:
    """Return the hour-by-code matrix: always 24 rows, with a ``status_<code>`` column per code."""
    matrix = status_matrix(status_hour_counts(requests), codes)
    status_cols = [name for name in matrix.columns if name.startswith("status_")]
    return matrix.select(
        "hour", hour_label(F.col("hour")).alias("hour_label"), *status_cols
    )


def hourly_traffic(requests: DataFrame) -> DataFrame:
    """Count ``hits`` per observed hour and add the hour label used in the reports."""
    counts = (
        requests.filter(all_not_null("hour"))
        .groupBy("hour")
        .agg(F.count("*").alias("hits"))
    )
    return counts.select("hour", hour_label(F.col("hour")).alias("hour_label"), "hits")


def ip_hour_counts(requests: DataFrame) -> DataFrame:
    """Count ``hits`` per client and observed hour."""
    return _count(requests, "ip", "ip", "hour")


def ip_totals(requests: DataFrame) -> DataFrame:
    """Count ``hits`` per client."""
    return _count(requests, "ip", "ip")


def distinct_ips(requests: DataFrame) -> DataFrame:
    """Return the distinct client IPs."""
    return requests.filter(accepted_by("ip")).select("ip").distinct()


def ip_hourly(requests: DataFrame) -> DataFrame:
    """Return 24 rows per client with zero-filled hourly ``hits`` and its ``total_hits``."""
    return fill_missing_hours(
        ip_hour_counts(requests), ["ip"], {"hits": 0}, {"total_hits": F.sum("hits")}
    )


def url_totals(requests: DataFrame) -> DataFrame:
    """Count ``hits`` per URL."""
    return _count(requests, "url", "url")


def url_second_counts(requests: DataFrame) -> DataFrame:
    """Count ``hits`` per URL and observed second of the day, and add the URL's ``total_hits``."""
    counts = _count(requests, "url", "url", "time_of_day")
    # Skew is bounded: even a hot URL has at most 86,400 rows in its window partition.
    return counts.withColumn(
        "total_hits", F.sum("hits").over(Window.partitionBy("url"))
    )


def total_time() -> Column:
    """Return an aggregate for the exact sum of response times, independent of row order."""
    return wide_sum(F.col("response_time")).alias("total_time")


def url_hour_time_sums(requests: DataFrame) -> DataFrame:
    """Aggregate exact ``total_time`` and ``hits`` per URL and observed hour.

    Unlike means, these measures are additive.
    """
    return (
        requests.filter(accepted_by("latency"))
        .groupBy("url", "hour")
        .agg(total_time(), F.count("*").alias("hits"))
    )


def with_avg_time(sums: DataFrame) -> DataFrame:
    """Add ``avg_time`` and cast ``total_time`` to long, or to null on overflow."""
    total = F.col("total_time")
    return sums.withColumns(
        {"avg_time": ratio(total, F.col("hits")), "total_time": total.try_cast("long")}
    )


def weighted_avg_time() -> Column:
    """Return an aggregate for the request-weighted mean from ``total_time`` and ``hits``."""
    return ratio(F.sum("total_time"), F.sum("hits"))


def url_hour_latency(requests: DataFrame) -> DataFrame:
    """Compute ``total_time``, ``hits`` and ``avg_time`` per URL and observed hour."""
    return with_avg_time(url_hour_time_sums(requests))


def url_latency(requests: DataFrame) -> DataFrame:
    """Compute each URL's mean response time, averaged over requests rather than hours."""
    valid_requests = requests.filter(accepted_by("latency"))
    return valid_requests.groupBy("url").agg(
        ratio(total_time(), F.count("*")).alias("avg_time")
    )


def url_latency_hourly(requests: DataFrame) -> DataFrame:
    """Return 24 rows per URL: zero-filled ``hits`` and ``avg_time``, plus ``overall_avg_time``."""
    sums = url_hour_time_sums(requests)
    return fill_missing_hours(
        sums.withColumn("avg_time", ratio(F.col("total_time"), F.col("hits"))),
        ["url"],
        {"hits": 0, "avg_time": 0.0},
        {"overall_avg_time": weighted_avg_time()},
    )


def _count(requests: DataFrame, report: str, *keys: str) -> DataFrame:
    return (
        requests.filter(accepted_by(report))
        .groupBy(*keys)
        .agg(F.count("*").alias("hits"))
    )


def _read_parsed_lines(spark: SparkSession, data_dir: str, report: str) -> DataFrame:
    return parse_logs(read_access_log(spark, data_dir), REPORT_FIELDS[report])


def _read_typed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_clock_fields(read_requests(spark, data_dir))


def query_status_hour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count access log lines per hour and status code."""
    return status_hour_counts(_read_parsed_lines(spark, data_dir, "status"))


def query_status_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count access log lines per status code."""
    return status_totals(_read_parsed_lines(spark, data_dir, "status"))


def query_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count typed requests per status code, always including the reported codes and 410."""
    return status_summary(
        _read_typed_requests(spark, data_dir), (*REPORTED_STATUS_CODES, "410")
    )


def query_status_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count 200, 400 and 404 responses in the access log for each hour of the day."""
    return status_hourly(_read_parsed_lines(spark, data_dir, "status"))


def query_hour_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count access log lines per report hour label."""
    return hourly_traffic(parse_logs(read_access_log(spark, data_dir), ["hour"]))


def query_ip_hour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count access log lines per client and hour."""
    return ip_hour_counts(_read_parsed_lines(spark, data_dir, "ip"))


def query_ip_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count access log lines per client."""
    return ip_totals(_read_parsed_lines(spark, data_dir, "ip"))


def query_distinct_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct client IPs in the access log."""
    return distinct_ips(_read_parsed_lines(spark, data_dir, "ip"))


def query_ip_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 24-hour traffic profile of each client in the typed requests."""
    return ip_hourly(_read_typed_requests(spark, data_dir))


def query_url_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count access log lines per URL."""
    return url_totals(_read_parsed_lines(spark, data_dir, "url"))


def query_url_second_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count typed requests per URL and second of the day."""
    return url_second_counts(_read_typed_requests(spark, data_dir))


def query_url_hour_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean response time per URL and hour from the access log."""
    return url_hour_latency(_read_parsed_lines(spark, data_dir, "latency"))


def query_url_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean response time per URL from the access log."""
    return url_latency(_read_parsed_lines(spark, data_dir, "latency"))


def query_url_latency_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 24-hour response-time profile of each URL in the typed requests."""
    return url_latency_hourly(_read_typed_requests(spark, data_dir))
