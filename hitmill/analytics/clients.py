"""Client analytics: activity summaries, rankings, request rates and retention."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hitmill.functions.clock import (
    to_epoch_micros,
    floor_micros,
    from_epoch_micros,
    to_micros,
)
from hitmill.functions.nulls import all_not_null
from hitmill.functions.numbers import ratio, wide_sum
from hitmill.functions.status import is_client_error, is_server_error
from hitmill.operators.ordered import SLICE, TIME_SLICE, argmax, top_n_per_group
from hitmill.plans.lineage import checkpoint
from hitmill.sources.parsing import parse_logs
from hitmill.sources.tables import deduplicate_requests, read_access_log, read_requests


def build_ip_scorecard(requests: DataFrame) -> DataFrame:
    """Summarize each client's requests, distinct URLs, active days, failures, bytes and top URL."""
    status = F.col("status")
    url_and_day_stats = (
        requests.filter(all_not_null("ip"))
        .withColumn("day", F.col("logged_at").cast("date"))
        .groupingSets([("ip", "url"), ("ip", "day")], "ip", "url", "day")
        .agg(
            (F.grouping("url") == 1).alias("is_day"),
            F.count("*").alias("hits"),
            F.count_if(is_client_error(status) | is_server_error(status)).alias(
                "failures"
            ),
            wide_sum(F.coalesce("body_bytes", F.lit(0))).alias("total_bytes"),
        )
    )

    def sum_over_days(col_name: str) -> Column:
        return (
            F.sum(F.when(F.col("is_day"), F.col(col_name)))
            .try_cast("long")
            .alias(col_name)
        )

    return url_and_day_stats.groupBy("ip").agg(
        sum_over_days("hits"),
        F.count("url").alias("urls"),
        F.count("day").alias("active_days"),
        sum_over_days("failures"),
        sum_over_days("total_bytes"),
        argmax(F.col("url"), F.col("hits")).alias("top_url"),
    )


def top_ips_by_day(requests: DataFrame, size: int = 10) -> DataFrame:
    """Return each day's top clients, with their overall rank the day before as ``previous_place``.

    To avoid ranking an entire day, the previous rank is computed by counting the clients that
    sort at or ahead of each top client.
    """
    daily_counts = checkpoint(
        requests.filter(all_not_null("ip", "logged_at"))
        .groupBy(F.col("logged_at").cast("date").alias("log_date"), "ip")
        .agg(F.count("*").alias("hits"))
    )
    top_ips = top_n_per_group(daily_counts, ["log_date"], [F.desc("hits"), "ip"], size)
    previous_day_keys = top_ips.select(
        F.date_sub("log_date", 1).alias("log_date"), "ip"
    )
    # Both broadcast sides have at most ``size`` rows per calendar day.
    previous_day_hits = daily_counts.join(
        F.broadcast(previous_day_keys), ["log_date", "ip"]
    ).select(
        "log_date", F.col("ip").alias("leader"), F.col("hits").alias("leader_hits")
    )
    hits = F.col("hits")
    leader_hits = F.col("leader_hits")
    ranks_at_or_above = (hits > leader_hits) | (
        (hits == leader_hits) & (F.col("ip") <= F.col("leader"))
    )
    previous_ranks = (
        daily_counts.join(F.broadcast(previous_day_hits), "log_date")
        .filter(ranks_at_or_above)
        .groupBy(
            F.date_add("log_date", 1).alias("log_date"), F.col("leader").alias("ip")
        )
        .agg(F.count("*").alias("previous_place"))
    )
    return top_ips.join(previous_ranks, ["log_date", "ip"], "left").select(
        "log_date", "place", "ip", "hits", "previous_place"
    )


def compute_ip_peak_rate(
    requests: DataFrame, period: timedelta = timedelta(minutes=1), limit: int = 30
) -> DataFrame:
    """Compute each client's peak rate, when it first occurred, and its ``over_limit`` count.

    The rate at a request is the client's request count over the trailing ``period``. Each client
    is partitioned into time slices that overlap the previous slice by one period. Requests are
    pre-aggregated by timestamp, so a slice has at most one row per timestamp even during a burst.
    """
    slice_width = max(TIME_SLICE, period)
    instant = F.col("instant")
    own_slice = floor_micros(instant, slice_width)
    overlapping_slices = F.sequence(
        own_slice,
        floor_micros(instant + to_micros(period), slice_width),
        F.lit(to_micros(slice_width)),
    )
    slice_window = Window.partitionBy("ip", SLICE).orderBy(instant)

    def cumulative_hits(offset: int) -> Column:
        cumulative_window = slice_window.rangeBetween(Window.unboundedPreceding, offset)
        return F.coalesce(F.sum("hits").over(cumulative_window), F.lit(0))

    return (
        deduplicate_requests(requests, ["ip", "logged_at"])
        .groupBy("ip", to_epoch_micros(F.col("logged_at")).alias("instant"))
        .agg(F.count("*").alias("hits"))
        .withColumn(SLICE, F.explode(overlapping_slices))
        # Spark updates an expanding frame incrementally but recomputes a sliding frame per row.
        .withColumn("rate", cumulative_hits(0) - cumulative_hits(-to_micros(period)))
        .filter(F.col(SLICE) == own_slice)
        .groupBy("ip")
        .agg(
            F.sum("hits").alias("hits"),
            F.max("rate").alias("peak_rate"),
            from_epoch_micros(argmax(instant, F.col("rate"))).alias("peak_at"),
            F.sum(F.when(F.col("rate") > limit, F.col("hits")).otherwise(0)).alias(
                "over_limit"
            ),
        )
    )


def compute_ip_retention(requests: DataFrame) -> DataFrame:
    """Compute the count and share of each first-seen cohort that is active ``days_later``."""
    active_days = (
        requests.filter(all_not_null("ip", "log_date"))
        .select("ip", "log_date")
        .distinct()
    )
    # Partitions of both windows hold at most one row per calendar day.
    cohorts = (
        active_days.withColumn(
            "first_date", F.min("log_date").over(Window.partitionBy("ip"))
        )
        .groupBy("first_date", F.datediff("log_date", "first_date").alias("days_later"))
        .agg(F.count("*").alias("ips"))
    )
    cohort_size = F.max("ips").over(Window.partitionBy("first_date"))
    return cohorts.withColumn("share", ratio(F.col("ips"), cohort_size))


def query_ip_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a summary of each client in the requests table."""
    return build_ip_scorecard(read_requests(spark, data_dir))


def query_top_ips_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily top 10 clients in the requests table, with their previous-day rank."""
    return top_ips_by_day(read_requests(spark, data_dir))


def query_ip_peak_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's peak rate and count of requests over the limit of 30 per minute."""
    return compute_ip_peak_rate(read_requests(spark, data_dir))


def query_returning_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily client retention by cohort from the raw access log."""
    return compute_ip_retention(
        parse_logs(read_access_log(spark, data_dir), ["ip", "log_date"])
    )
