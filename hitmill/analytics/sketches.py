"""Approximate aggregations using mergeable sketches whose size is independent of traffic volume."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hitmill.functions.nulls import all_not_null
from hitmill.plans.lineage import new_temp_path
from hitmill.sinks.commits import LoadId
from hitmill.sinks.layered_table import LayeredTable
from hitmill.sources.parsing import parse_logs
from hitmill.sources.tables import read_access_log, read_requests

# HyperLogLog with 2**14 registers: 16 KB at most, and a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14

# A KLL sketch of this size has a rank error below 0.07% at 99% confidence.
_KLL_K = 4_096

_HEAVY_HITTER_MERGE_PARTITIONS = 256
_DAILY_CLIENTS_SCHEMA = "log_date date, clients binary"


def approx_url_clients(requests: DataFrame) -> DataFrame:
    """Return each URL's exact ``hits`` and approximate distinct client count, ``ips``."""
    by_url = requests.filter(all_not_null("url", "ip")).groupBy("url")
    return by_url.agg(
        F.count("*").alias("hits"), F.hll_sketch_estimate(_client_sketch()).alias("ips")
    )


def store_daily_client_sketches(requests: DataFrame, path: str, load: str) -> None:
    """Merge client IPs from typed ``requests`` into a stored table of one HLL sketch per date."""
    sketches = (
        requests.filter(all_not_null("ip", "logged_at"))
        .groupBy(F.col("logged_at").cast("date").alias("log_date"))
        .agg(_client_sketch().alias("clients"))
    )
    _open_daily_clients_table(requests.sparkSession, path).merge(LoadId(load), sketches)


def approx_rolling_clients(spark: SparkSession, path: str) -> DataFrame:
    """Estimate daily, rolling 7-day and cumulative distinct clients from stored sketches."""
    # An unpartitioned window is safe here: the table has one row per calendar day.
    date_window = Window.orderBy(F.unix_date("log_date"))

    def estimate_clients_since(start_offset: int) -> Column:
        merged = F.hll_union_agg("clients").over(
            date_window.rangeBetween(start_offset, 0)
        )
        return F.hll_sketch_estimate(merged)

    sketches = _open_daily_clients_table(spark, path).read()
    return sketches.select(
        "log_date",
        F.hll_sketch_estimate("clients").alias("day_ips"),
        estimate_clients_since(-6).alias("week_ips"),
        estimate_clients_since(Window.unboundedPreceding).alias("total_ips"),
    )


def approx_latency_percentiles(
    requests: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Estimate latency percentiles per server and hour, as observed values of approximate rank."""
    ranks = F.lit([pct / 100 for pct in percentiles])
    quantiles = F.kll_sketch_get_quantile_bigint(
        F.kll_sketch_agg_bigint("response_time", _KLL_K), ranks
    )
    return (
        requests.filter(all_not_null("hour", "response_time"))
        .groupBy("server_name", "hour")
        .agg(
            F.count("*").alias("hits"),
            *(
                quantiles[index].alias(f"p{pct}")
                for index, pct in enumerate(percentiles)
            ),
        )
    )


def approx_heavy_hitters(requests: DataFrame, one_in: int = 1_000) -> DataFrame:
    """Find the (client, URL) pairs that account for at least ``1 / one_in`` of all requests.

    A frequent-items sketch with ``10 * one_in`` counters never undercounts, and overcounts by
    less than half the threshold. There are therefore no false negatives, and no false positives
    below half the threshold.
    """
    max_items_tracked = F.lit(10 * one_in)
    # An IP address contains no spaces, so the pair can be split again on the first space.
    pairs = requests.filter(all_not_null("ip", "url")).select(
        F.concat_ws(" ", "ip", "url").alias("pair"),
        (F.spark_partition_id() % _HEAVY_HITTER_MERGE_PARTITIONS).alias("merger"),
    )
    # Merge the per-task sketches in two stages so that no single task receives all of them.
    partial_sketches = pairs.groupBy("merger").agg(
        F.call_function(
            "approx_top_k_accumulate", F.col("pair"), max_items_tracked
        ).alias("sketch"),
        F.count("*").alias("requests"),
    )
    # Group by a constant: on empty input, a global aggregate would return a row with a null sketch.
    merged_sketch = partial_sketches.groupBy(F.lit(True)).agg(
        F.call_function(
            "approx_top_k_combine", F.col("sketch"), max_items_tracked
        ).alias("sketch"),
        F.sum("requests").alias("requests"),
    )
    top_items = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(2 * one_in)
    )
    pair = F.split("item", " ", 2)
    return (
        merged_sketch.select("requests", F.inline(top_items))
        .filter(F.col("count") * one_in >= F.col("requests"))
        .select(pair[0].alias("ip"), pair[1].alias("url"), F.col("count").alias("hits"))
    )


def _client_sketch() -> Column:
    # Hash first: the sketch ignores empty strings, but an empty IP counts as a client here.
    return F.hll_sketch_agg(F.xxhash64("ip"), _HLL_LG_CONFIG_K)


def _open_daily_clients_table(spark: SparkSession, path: str) -> LayeredTable:
    def merge_sketches(sketches: DataFrame) -> DataFrame:
        return sketches.groupBy("log_date").agg(
            F.hll_union_agg("clients").alias("clients")
        )

    return LayeredTable(spark, path, _DAILY_CLIENTS_SCHEMA, merge_sketches)


def query_approx_url_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct clients per URL in the raw access log."""
    return approx_url_clients(
        parse_logs(read_access_log(spark, data_dir), ["url", "ip"])
    )


def query_approx_rolling_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches, then estimate daily, weekly and cumulative distinct clients."""
    path = new_temp_path(spark, "daily-clients")
    store_daily_client_sketches(read_requests(spark, data_dir), path, load="requests")
    return approx_rolling_clients(spark, path)


def query_approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail latency per server and hour in the raw access log."""
    requests = parse_logs(read_access_log(spark, data_dir), ["hour", "response_time"])
    return approx_latency_percentiles(requests)


def query_approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the (client, URL) pairs that account for at least 0.1% of the raw access log."""
    return approx_heavy_hitters(
        parse_logs(read_access_log(spark, data_dir), ["ip", "url"])
    )
