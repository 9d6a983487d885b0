"""Coordinated abuse detection: scanners probing the same URLs and IPs with similar URL sets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitmill.functions.nulls import all_not_null
from hitmill.functions.status import HTTP_NOT_FOUND
from hitmill.operators.graphs import connected_components
from hitmill.operators.joins import Lookup
from hitmill.operators.similarity import find_similar_sets
from hitmill.plans.lineage import checkpoint
from hitmill.sources.tables import read_requests


def find_scanner_groups(requests: DataFrame) -> DataFrame:
    """Cluster clients with a 404 rate of at least 50% by the missing URLs they request.

    Two suspects share an edge if both received a 404 for the same URL. Each group is a connected
    component of that graph, identified by its minimum IP, ``group_ip``.
    """
    not_found_url = F.when(F.col("status") == HTTP_NOT_FOUND, F.col("url")).alias("url")
    request_counts = checkpoint(
        requests.filter(all_not_null("ip", "url", "status"))
        .groupBy("ip", not_found_url)
        .count()
    )
    not_found_count = F.sum(F.when(F.col("url").isNotNull(), F.col("count")))
    suspect_lookup = Lookup(
        request_counts.groupBy("ip")
        .agg(
            F.count("url").alias("missing_urls"),
            (2 * not_found_count >= F.sum("count")).alias("suspect"),
        )
        .filter("suspect"),
        ["ip"],
        weight="missing_urls",
    )
    probes = suspect_lookup.attach(
        request_counts.filter(all_not_null("url")), spread_by="url"
    ).select("ip", "url")
    # Linking each IP to one hub IP per URL gives the same components as linking all pairs.
    url_hubs = probes.groupBy("url").agg(
        F.min("ip").alias("target"), F.count("*").alias("probers")
    )
    edges = Lookup(url_hubs, ["url"], weight="probers").attach(probes, spread_by="ip")
    components = connected_components(
        edges.select(F.col("ip").alias("source"), "target")
    )
    members = suspect_lookup.table.join(
        components.withColumnRenamed("node", "ip"), "ip", "left"
    )
    members = members.withColumn("component", F.coalesce("component", "ip"))
    groups = members.groupBy("component").agg(
        F.min("ip").alias("group_ip"), F.count("*").alias("group_size")
    )
    labeled_df = Lookup(groups, ["component"], weight="group_size").attach(
        members, spread_by="ip"
    )
    return labeled_df.select("ip", "group_ip", "group_size", "missing_urls")


def find_similar_ips(
    requests: DataFrame, threshold: float = 0.7, min_urls: int = 5
) -> DataFrame:
    """Find client pairs whose URL sets have a Jaccard similarity of at least ``threshold``."""
    ip_urls = (
        requests.filter(all_not_null("ip", "url"))
        .select("ip", "url")
        .toDF("owner", "item")
    )
    pairs = find_similar_sets(ip_urls, threshold, min_urls)
    return pairs.toDF("ip_a", "ip_b", "common_urls", "similarity")


def query_scanner_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scanner groups found in the requests table."""
    return find_scanner_groups(read_requests(spark, data_dir))


def query_similar_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return client pairs with similar URL sets from the requests table."""
    return find_similar_ips(read_requests(spark, data_dir))
