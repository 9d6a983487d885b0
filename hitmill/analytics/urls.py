"""Per-URL traffic metrics, peak times, and rollups by path prefix and URL template."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hitmill.functions.clock import (
    SECONDS_PER_DAY,
    format_time_of_day,
    parse_time_of_day,
)
from hitmill.functions.nulls import all_not_null
from hitmill.functions.numbers import partial_mean_aggs, merge_partial_means, ratio
from hitmill.functions.status import REPORTED_STATUS_CODES
from hitmill.functions.urls import path_pieces, url_template
from hitmill.operators.ordered import argmax, top_n_per_group
from hitmill.sources.parsing import parse_logs
from hitmill.sources.tables import read_access_log, read_requests


def url_scorecard(requests: DataFrame) -> DataFrame:
    """Compute hits, distinct clients, status counts, mean response time and peak hour per URL."""
    status_filters = {
        f"status_{code}": F.col("status") == code for code in REPORTED_STATUS_CODES
    }
    # Grouping sets aggregate by hour and by client in one pass; per-client rows have a null hour.
    hour_and_client_stats = (
        requests.filter(all_not_null("url", "hour"))
        .groupingSets([("url", "hour"), ("url", "ip")], "url", "hour", "ip")
        .agg(
            F.count("*").alias("hits"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in status_filters.items()
            ),
            *partial_mean_aggs("response_time"),
        )
    )

    def sum_hourly(name: str) -> Column:
        return F.sum(F.when(F.col("hour").isNotNull(), F.col(name))).alias(name)

    return hour_and_client_stats.groupBy("url").agg(
        sum_hourly("hits"),
        F.count("ip").alias("ips"),
        *(sum_hourly(name) for name in status_filters),
        ratio(sum_hourly("response_time_sum"), sum_hourly("response_time_count")).alias(
            "avg_time"
        ),
        argmax(F.col("hour"), F.col("hits")).alias("peak_hour"),
    )


def top_urls_by_hour(requests: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the most requested URLs per hour of day, with their ``share`` of that hour's hits."""
    valid_requests = requests.filter(all_not_null("url", "hour"))
    counts = valid_requests.groupBy("hour", "url").agg(F.count("*").alias("hits"))
    hour_totals = counts.groupBy("hour").agg(F.sum("hits").alias("hour_hits"))
    top_urls = top_n_per_group(counts, ["hour"], [F.desc("hits"), "url"], top_n)
    return top_urls.join(hour_totals, "hour").select(
        "hour",
        "place",
        "url",
        "hits",
        ratio(F.col("hits"), F.col("hour_hits")).alias("share"),
    )


def compute_url_peak_second(requests: DataFrame, window_seconds: int = 60) -> DataFrame:
    """Find each URL's peak second of the day and peak sliding window, which may span midnight."""
    second, hits = F.col("second"), F.col("hits")
    counts = (
        requests.filter(all_not_null("url", "time_of_day"))
        .groupBy("url", parse_time_of_day(F.col("time_of_day")).alias("second"))
        .agg(F.count("*").alias("hits"))
    )
    # Repeat the first seconds of the day after its end so that windows can wrap around midnight.
    # Each window partition still holds at most about one row per second, even for a hot URL.
    wrapped = F.when(second < window_seconds, F.array(second, second + SECONDS_PER_DAY))
    sliding_window = (
        Window.partitionBy("url").orderBy("second").rangeBetween(0, window_seconds - 1)
    )
    return (
        counts.withColumn("second", F.explode(wrapped.otherwise(F.array(second))))
        .withColumn("stretch", F.sum(hits).over(sliding_window))
        .filter(second < SECONDS_PER_DAY)
        .groupBy("url")
        .agg(
            format_time_of_day(argmax(second, hits)).alias("peak_second"),
            F.max(hits).alias("peak_hits"),
            format_time_of_day(argmax(second, F.col("stretch"))).alias("stretch_start"),
            F.max("stretch").alias("stretch_hits"),
        )
    )


def build_path_tree_rollup(requests: DataFrame) -> DataFrame:
    """Roll up hits and mean response time to every path ``prefix``, including the site root.

    ``own_hits`` counts the requests for the prefix itself.
    """
    segments, depth = F.col("pieces"), F.col("depth")
    return (
        _aggregate_by_url(requests)
        .withColumn("pieces", path_pieces(F.col("url")))
        .withColumn("depth", F.explode(F.sequence(F.lit(0), F.size(segments))))
        .groupBy(
            F.array_join(F.slice(segments, 1, depth), "/").alias("prefix"), "depth"
        )
        .agg(
            F.sum("hits").alias("hits"),
            F.sum(F.when(depth == F.size(segments), F.col("hits")).otherwise(0)).alias(
                "own_hits"
            ),
            merge_partial_means("response_time").alias("avg_time"),
        )
    )


def compute_url_template_stats(requests: DataFrame) -> DataFrame:
    """Compute hits, distinct URLs and mean response time per URL template."""
    return (
        _aggregate_by_url(requests)
        .groupBy(url_template(F.col("url")).alias("template"))
        .agg(
            F.sum("hits").alias("hits"),
            F.count("*").alias("urls"),
            merge_partial_means("response_time").alias("avg_time"),
        )
    )


def _aggregate_by_url(requests: DataFrame) -> DataFrame:
    """Pre-aggregate to one row per URL, so each URL is parsed once rather than per request."""
    by_url = requests.filter(all_not_null("url")).groupBy("url")
    return by_url.agg(F.count("*").alias("hits"), *partial_mean_aggs("response_time"))


def query_url_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the metrics of all four reports for each URL in the raw access log."""
    fields = ["url", "hour", "ip", "status", "response_time"]
    return url_scorecard(parse_logs(read_access_log(spark, data_dir), fields))


def query_top_urls_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most requested URLs per hour of day in the raw access log."""
    return top_urls_by_hour(
        parse_logs(read_access_log(spark, data_dir), ["url", "hour"])
    )


def query_url_peak_second(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the peak second and minute of the day for each URL in the raw access log."""
    return compute_url_peak_second(
        parse_logs(read_access_log(spark, data_dir), ["url", "time_of_day"])
    )


def query_path_tree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the typed requests by URL path prefix."""
    return build_path_tree_rollup(read_requests(spark, data_dir))


def query_url_template_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute traffic and response time per URL template in the raw access log."""
    requests = parse_logs(read_access_log(spark, data_dir), ["url", "response_time"])
    return compute_url_template_stats(requests)
