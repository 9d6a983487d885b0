"""Latency target compliance, based on the route version in effect at request time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hitmill.functions.nulls import all_not_null
from hitmill.functions.numbers import ratio
from hitmill.operators.joins import Lookup, broadcast_if_small
from hitmill.sources.tables import read_requests, read_table

UNROUTED = "unrouted"
MAX_INLINE_PREFIXES = 1_000


def compute_latency_target_compliance(
    requests: DataFrame, routes: DataFrame
) -> DataFrame:
    """Count daily requests per service: total, with a target (``judged``) and on target (``met``)."""
    valid_df = requests.filter(all_not_null("url", "logged_at", "response_time"))
    return (
        route_requests(valid_df, routes)
        .groupBy(
            F.coalesce("service_name", F.lit(UNROUTED)).alias("service_name"),
            F.col("logged_at").cast("date").alias("log_date"),
        )
        .agg(
            F.count("*").alias("hits"),
            F.count("target_time").alias("judged"),
            F.count_if(F.col("response_time") <= F.col("target_time")).alias("met"),
        )
        .withColumn("met_share", ratio(F.col("met"), F.col("judged")))
    )


def route_requests(
    requests: DataFrame,
    routes: DataFrame,
    max_inline_prefixes: int = MAX_INLINE_PREFIXES,
) -> DataFrame:
    """Add ``service_name`` and ``target_time`` with a point-in-time join; null if no route matches.

    Routes in effect at ``logged_at`` are prioritized by longest prefix, then latest version, then
    highest ``route_id``. Precedence is resolved in the routes table first, so each request joins
    on its longest prefix and matches at most one row, avoiding fan-out and re-aggregation.
    """
    prefixes_df = routes.select("url_prefix").distinct()
    collected_prefixes = [
        row[0] for row in prefixes_df.limit(max_inline_prefixes + 1).collect()
    ]
    if len(collected_prefixes) <= max_inline_prefixes:
        prefix_lengths = sorted({len(prefix) for prefix in collected_prefixes})
        requests_with_prefix = requests.withColumn(
            "prefix", _longest_matching_prefix(collected_prefixes, F.col("url"))
        )
    else:
        prefix_lengths = prefixes_df.select(
            F.collect_set(F.length("url_prefix"))
        ).first()[0]
        url_counts = requests.groupBy("url").agg(F.count("*").alias("url_hits"))
        longest_prefixes = (
            _join_on_prefix(url_counts, "url", prefixes_df, prefix_lengths)
            .groupBy("url", "url_hits")
            .agg(F.max("url_prefix").alias("prefix"))
        )
        lookup = Lookup(longest_prefixes, ["url"], weight="url_hits")
        requests_with_prefix = lookup.attach(
            requests, spread_by="logged_at", how="left"
        )

    validity_periods = broadcast_if_small(
        _build_route_validity_periods(routes, prefix_lengths)
    )
    logged_at = F.col("logged_at")
    valid_to = F.col("valid_to")
    join_condition = (
        (F.col("prefix") == F.col("period_prefix"))
        & (F.col("valid_from") <= logged_at)
        & (valid_to.isNull() | (logged_at < valid_to))
    )
    routed_df = requests_with_prefix.join(validity_periods, join_condition, "left")
    return routed_df.select(*requests.columns, "service_name", "target_time")


def _build_route_validity_periods(
    routes: DataFrame, prefix_lengths: Sequence[int]
) -> DataFrame:
    """Build non-overlapping validity periods per prefix, including routes of shorter prefixes."""
    prefixes_df = routes.select(F.col("url_prefix").alias("period_prefix")).distinct()
    higher_priority_window = (
        Window.partitionBy("period_prefix")
        .orderBy(F.desc("url_prefix"), F.desc("valid_from"), F.desc("route_id"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        _join_on_prefix(prefixes_df, "period_prefix", routes, prefix_lengths)
        .withColumn("valid_to", F.min("valid_from").over(higher_priority_window))
        .filter(F.col("valid_to").isNull() | (F.col("valid_from") < F.col("valid_to")))
        .select(
            "period_prefix", "valid_from", "valid_to", "service_name", "target_time"
        )
    )


def _join_on_prefix(
    df: DataFrame, col_name: str, routes: DataFrame, prefix_lengths: Sequence[int]
) -> DataFrame:
    """Equi-join rows to the routes whose prefix matches ``col_name`` at each prefix length."""
    return (
        df.withColumn(
            "length", F.explode(F.lit(list(prefix_lengths)).cast("array<int>"))
        )
        .filter(F.col("length") <= F.length(col_name))
        .withColumn("url_prefix", F.left(col_name, "length"))
        .join(routes, "url_prefix")
    )


def _longest_matching_prefix(prefixes: Sequence[str], url: Column) -> Column:
    """Return the longest prefix of ``url`` in ``prefixes``, using one set lookup per length."""
    matches = []
    for length in sorted({len(prefix) for prefix in prefixes}, reverse=True):
        url_prefix = F.substring(url, 1, length)
        matches.append(
            F.when(
                url_prefix.isin([p for p in prefixes if len(p) == length]), url_prefix
            )
        )
    return F.coalesce(*matches, F.lit(None).cast("string"))


def query_service_latency_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily latency target compliance per service from the requests table."""
    routes = read_table(spark, data_dir, "routes")
    return compute_latency_target_compliance(read_requests(spark, data_dir), routes)
