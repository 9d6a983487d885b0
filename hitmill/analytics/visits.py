"""Sessionization of requests into visits, with funnel and page transition analysis."""

import functools
import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hitmill.functions.clock import (
    MICROS_PER_SECOND,
    to_epoch_micros,
    from_epoch_micros,
    to_micros,
)
from hitmill.functions.nulls import all_not_null
from hitmill.functions.numbers import ratio
from hitmill.operators.joins import Lookup
from hitmill.operators.ordered import (
    SLICE,
    TIME_SLICE,
    slice_by_time,
    with_previous_row,
)
from hitmill.plans.lineage import checkpoint
from hitmill.sources.tables import read_requests

SESSION_TIMEOUT = timedelta(minutes=30)
CHECKOUT_FUNNEL = ("shop/cart/add", "shop/cart", "shop/order/check", "shop/order/pay")
REQUESTS_PER_TASK = 500_000


def ip_visits(requests: DataFrame, timeout: timedelta = SESSION_TIMEOUT) -> DataFrame:
    """Sessionize each client's requests into visits, with their entry and exit pages.

    A gap longer than ``timeout`` starts a new visit, so a time slice no longer than the timeout
    cannot contain two visits by one client. Sessionizing slices instead of individual requests
    limits skew: even a high-volume client such as a proxy has only a few slices per hour.
    """
    num_partitions = _estimate_num_partitions(requests)
    visit_keys = ["ip", "visit_no"]
    views = _slice_page_views(requests, timeout).repartition(
        num_partitions, "ip", SLICE
    )
    # Keep a slice's first and last view only on the row for the matching URL.
    bounds = {
        c: F.when(F.col(c)["url"] == F.col("url"), F.col(c)) for c in ("first", "last")
    }
    aggs = (
        F.sum("hits").alias("hits"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    )
    return (
        _count_page_hits_by_slice(views)
        .join(
            _sessionize_slices(views, timeout, num_partitions).hint("merge"),
            ["ip", SLICE],
        )
        .withColumns(bounds)
        .repartition(num_partitions, *visit_keys, "url")
        .groupBy(*visit_keys, "url")
        .agg(*aggs)
        .groupBy(*visit_keys)
        .agg(*aggs, F.count("*").alias("urls"))
        .select(
            *visit_keys,
            from_epoch_micros(F.col("first.instant")).alias("start_at"),
            from_epoch_micros(F.col("last.instant")).alias("end_at"),
            "hits",
            "urls",
            F.col("first.url").alias("entry_url"),
            F.col("last.url").alias("exit_url"),
        )
    )


def compute_visit_funnel(
    requests: DataFrame,
    urls: Sequence[str] = CHECKOUT_FUNNEL,
    timeout: timedelta = SESSION_TIMEOUT,
) -> DataFrame:
    """Count the ``visits`` and ``ips`` that reach each ``step`` of an ordered funnel of ``urls``.

    Other pages may be viewed between steps. ``share`` is the conversion rate from the previous
    step (from all visits for step 1), and ``avg_seconds`` is the mean time since the first step.
    """
    if not urls:
        raise ValueError("a path needs at least one page")
    visit_keys = ["ip", "visit_no"]
    view = F.struct("instant", "request_id").alias("view")
    num_partitions = _estimate_num_partitions(requests)
    all_views = _slice_page_views(requests, timeout).repartition(
        num_partitions, "ip", SLICE
    )
    slices = checkpoint(
        _sessionize_slices(all_views, timeout, num_partitions).select(
            *visit_keys, SLICE
        )
    )
    views = _slice_page_views(requests.filter(F.col("url").isin(list(urls))), timeout)
    views = checkpoint(
        views.join(slices, ["ip", SLICE]).select(*visit_keys, "url", view)
    )

    min_sentinel = F.struct(
        *(F.lit(None).cast("long").alias(c) for c in ("instant", "request_id"))
    )
    reached = slices.select(*visit_keys).distinct().withColumn("at", min_sentinel)
    reached = reached.withColumn("began", F.col("at.instant"))
    step_summaries = [_summarize_funnel_step(reached, 0, None)]
    for step, url in enumerate(urls, 1):
        start_time = F.coalesce(F.min("began"), F.min("view.instant"))
        step_views = (
            views.filter(F.col("url") == url)
            .join(reached, visit_keys)
            .filter("view > at")
        )
        reached = checkpoint(
            step_views.groupBy(*visit_keys).agg(
                F.min("view").alias("at"), start_time.alias("began")
            )
        )
        step_summaries.append(_summarize_funnel_step(reached, step, url))
    conversion_rate = ratio(
        F.col("visits"), F.lag("visits").over(Window.orderBy("step"))
    )
    return (
        functools.reduce(DataFrame.union, step_summaries)
        .select(
            "step",
            "url",
            "visits",
            "ips",
            conversion_rate.alias("share"),
            "avg_seconds",
        )
        .filter(F.col("step") > 0)
    )


def compute_url_arrivals(
    requests: DataFrame, timeout: timedelta = SESSION_TIMEOUT
) -> DataFrame:
    """Compute the count and mean time gap of client transitions from ``from_url`` to ``to_url``.

    ``from_url`` is null for the first request of a visit.
    """
    views = slice_by_time(_select_page_views(requests).distinct(), F.col("instant"))
    gap = F.col("instant") - F.col("previous.instant")
    from_url = F.when(gap <= to_micros(timeout), F.col("previous.url"))
    return (
        with_previous_row(views, ["ip"], ["instant", "request_id"], ["url", "instant"])
        .groupBy(from_url.alias("from_url"), F.col("url").alias("to_url"))
        .agg(F.count("*").alias("moves"), _mean_seconds(gap).alias("avg_gap_seconds"))
    )


def compute_url_transitions(
    requests: DataFrame, timeout: timedelta = SESSION_TIMEOUT
) -> DataFrame:
    """Count transitions within visits, with each one's ``share`` of those from its ``from_url``."""
    transitions = checkpoint(
        compute_url_arrivals(requests, timeout).filter(all_not_null("from_url"))
    )
    totals = transitions.groupBy("from_url").agg(
        F.sum("moves").alias("departures"), F.count("*").alias("targets")
    )
    share = ratio(F.col("moves"), F.col("departures"))
    joined = Lookup(totals, ["from_url"], weight="targets").attach(
        transitions, spread_by="to_url"
    )
    return joined.select(
        "from_url", "to_url", "moves", share.alias("share"), "avg_gap_seconds"
    )


def _estimate_num_partitions(requests: DataFrame) -> int:
    """Scale the partition count with the input so that rows and memory per task stay bounded."""
    default_parallelism = requests.sparkSession.sparkContext.defaultParallelism
    return max(default_parallelism, math.ceil(requests.count() / REQUESTS_PER_TASK))


def _count_page_hits_by_slice(views: DataFrame) -> DataFrame:
    """Count ``hits`` per client, slice and URL in one sort, using dense rank to skip duplicates."""
    window = Window.partitionBy("ip", SLICE, "url").orderBy("instant", "request_id")
    hits = F.dense_rank().over(window).alias("hits")
    is_last = F.lead("url").over(window).isNull().alias("is_last")
    return (
        views.select("ip", SLICE, "url", hits, is_last)
        .filter("is_last")
        .drop("is_last")
    )


def _sessionize_slices(
    views: DataFrame, timeout: timedelta, num_partitions: int
) -> DataFrame:
    view = F.struct("instant", "request_id", "url")
    window = Window.partitionBy("ip").orderBy(SLICE)
    gap = F.col("first.instant") - F.lag("last.instant").over(window)
    return (
        views.groupBy("ip", SLICE)
        .agg(F.min(view).alias("first"), F.max(view).alias("last"))
        .repartition(num_partitions, "ip")
        .withColumn("opens", F.coalesce(gap > to_micros(timeout), F.lit(True)))
        .withColumn("visit_no", F.count_if("opens").over(window))
    )


def _summarize_funnel_step(reached: DataFrame, step: int, url: str | None) -> DataFrame:
    return reached.select(
        F.lit(step).alias("step"),
        F.lit(url).cast("string").alias("url"),
        F.count("*").alias("visits"),
        F.count_distinct("ip").alias("ips"),
        _mean_seconds(F.col("at.instant") - F.col("began")).alias("avg_seconds"),
    )


def _mean_seconds(duration_micros: Column) -> Column:
    return F.avg(duration_micros) / MICROS_PER_SECOND


def _slice_page_views(requests: DataFrame, timeout: timedelta) -> DataFrame:
    return slice_by_time(
        _select_page_views(requests), F.col("instant"), min(timeout, TIME_SLICE)
    )


def _select_page_views(requests: DataFrame) -> DataFrame:
    """Select the requests that can be sessionized, without deduplicating them."""
    epoch_micros = to_epoch_micros(F.col("logged_at")).alias("instant")
    valid_requests = requests.filter(all_not_null("ip", "url", "logged_at"))
    return valid_requests.select("request_id", "ip", "url", epoch_micros)


def query_ip_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the typed requests into visits per client."""
    return ip_visits(read_requests(spark, data_dir))


def query_url_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count direct URL-to-URL transitions in the typed requests."""
    return compute_url_transitions(read_requests(spark, data_dir))


def query_visit_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the visits in the typed requests that reach each step of the checkout funnel."""
    return compute_visit_funnel(read_requests(spark, data_dir))
