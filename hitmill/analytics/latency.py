"""Latency analytics: percentiles, histograms, outliers and weekly trends."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hitmill.functions.clock import week_start
from hitmill.functions.nulls import all_not_null
from hitmill.functions.numbers import power_of_two_floor, ratio, wide_sum
from hitmill.operators.joins import Lookup
from hitmill.operators.ordered import running_sums, slice_by_range, slice_by_value
from hitmill.sources.parsing import parse_logs
from hitmill.sources.tables import read_access_log, read_requests

_RESPONSE_TIME_BUCKET_WIDTH = 2**16


def latency_percentiles(
    requests: DataFrame, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute the min, max and exact nearest-rank percentiles of each URL's response times.

    Requests are pre-aggregated by response time, then partitioned into slices of at most 65,536
    values, which avoids a full sort of a hot URL.
    """
    response_time = F.col("response_time")
    counts = (
        requests.filter(all_not_null("url", "response_time"))
        .groupBy("url", response_time)
        .count()
    )
    histogram = slice_by_value(counts, response_time, _RESPONSE_TIME_BUCKET_WIDTH)
    ranked_df = running_sums(
        histogram,
        ["url"],
        [response_time],
        sums={"rank": F.col("count")},
        totals={"hits": "rank"},
    )
    percentile_cols = (
        F.min(
            F.when(F.col("rank") * 100 >= F.col("hits") * percent, response_time)
        ).alias(f"p{percent}")
        for percent in percents
    )
    return ranked_df.groupBy("url", "hits").agg(
        F.min(response_time).alias("min_time"),
        *percentile_cols,
        F.max(response_time).alias("max_time"),
    )


def build_latency_histogram(requests: DataFrame) -> DataFrame:
    """Count requests by hour of day and power-of-two latency bucket, with the cumulative share."""
    bucket_counts = (
        requests.filter(all_not_null("hour", "response_time"))
        .groupBy(
            "hour", power_of_two_floor(F.col("response_time")).alias("bucket_from")
        )
        .agg(F.count("*").alias("hits"))
    )
    hour_window = Window.partitionBy("hour")
    cumulative_hits = F.sum("hits").over(hour_window.orderBy("bucket_from"))
    return bucket_counts.withColumn(
        "cumulative_share", ratio(cumulative_hits, F.sum("hits").over(hour_window))
    )


def compute_url_time_share(requests: DataFrame) -> DataFrame:
    """Rank all URLs by total response time, with their share and cumulative share.

    A ``total_time`` that overflows 64 bits is returned as null but still counts toward ranks and
    shares.
    """
    total_time = F.col("total_time")
    grand_total_time = F.col("all_time")
    url_totals = (
        requests.filter(F.col("url").isNotNull() & (F.col("response_time") >= 0))
        .groupBy("url")
        .agg(
            F.count("*").alias("hits"),
            wide_sum(F.col("response_time")).alias("total_time"),
        )
    )
    sort_order = [total_time.desc(), F.col("url")]
    ranked_df = running_sums(
        slice_by_range(url_totals, sort_order),
        [],
        sort_order,
        sums={"place": F.lit(1), "time_so_far": total_time},
        totals={"all_time": "time_so_far"},
    )
    return ranked_df.select(
        "url",
        "place",
        "hits",
        total_time.try_cast("long").alias("total_time"),
        ratio(total_time, grand_total_time).alias("share"),
        ratio(F.col("time_so_far"), grand_total_time).alias("cumulative_share"),
    )


def find_slow_requests(requests: DataFrame, factor: float = 5) -> DataFrame:
    """Find requests slower than ``factor`` times the mean for their URL and hour of day."""
    valid_df = requests.filter(
        all_not_null("url", "logged_at", "response_time")
    ).select("request_id", "url", F.hour("logged_at").alias("hour"), "response_time")
    threshold = factor * F.col("avg_time")
    groups_with_outliers = (
        valid_df.groupBy(*valid_df.columns)
        .agg(F.count("*").alias("copies"))
        .groupBy("url", "hour")
        .agg(
            F.sum("copies").alias("rows"),
            F.avg("response_time").alias("avg_time"),
            F.max("response_time").alias("max_time"),
        )
        .filter(F.col("max_time") > threshold)
    )
    # Deduplicate after filtering, when few rows are left to shuffle.
    return (
        Lookup(groups_with_outliers, ["url", "hour"], weight="rows")
        .attach(valid_df, spread_by="request_id")
        .filter(F.col("response_time") > threshold)
        .select(*valid_df.columns, "avg_time")
        .distinct()
    )


def compute_latency_weekly_change(requests: DataFrame) -> DataFrame:
    """Compute each URL's weekly mean response time and its ``ratio`` to the previous week's."""
    weekly_stats = (
        requests.filter(all_not_null("url", "logged_at", "response_time"))
        .groupBy("url", week_start(F.col("logged_at")).alias("week_start"))
        .agg(F.count("*").alias("hits"), F.avg("response_time").alias("avg_time"))
    )
    previous_week_window = (
        Window.partitionBy("url")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    return weekly_stats.withColumn(
        "previous_avg_time", F.max("avg_time").over(previous_week_window)
    ).withColumn("ratio", ratio(F.col("avg_time"), F.col("previous_avg_time")))


def query_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact median and tail latencies of each URL in the requests table."""
    return latency_percentiles(read_requests(spark, data_dir))


def query_latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latency histogram for each hour of day from the raw access log."""
    requests = parse_logs(read_access_log(spark, data_dir), ["hour", "response_time"])
    return build_latency_histogram(requests)


def query_url_time_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the URLs in the requests table ranked by total response time."""
    return compute_url_time_share(read_requests(spark, data_dir))


def query_slow_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests that took over five times the mean for their URL and hour of day."""
    return find_slow_requests(read_requests(spark, data_dir))


def query_latency_weekly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the week-over-week latency change of each URL in the requests table."""
    return compute_latency_weekly_change(read_requests(spark, data_dir))
