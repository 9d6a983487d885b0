"""Navigation analytics: PageRank, click depth and frequent URL itemsets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitmill.analytics.visits import compute_url_arrivals
from hitmill.functions.nulls import all_not_null
from hitmill.operators.graphs import page_rank, shortest_paths
from hitmill.operators.itemsets import find_frequent_itemsets
from hitmill.plans.lineage import checkpoint
from hitmill.sources.tables import read_requests

HOME_URL = "shop/home/index"


def compute_url_pagerank(requests: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute the PageRank ``score`` of each visited URL, weighting edges by transition count."""
    urls, edges = _build_transition_graph(requests)
    edges_without_self_loops = edges.filter(F.col("source") != F.col("target"))
    return page_rank(urls, edges_without_self_loops, damping).withColumnRenamed(
        "node", "url"
    )


def url_click_depth(requests: DataFrame, home_url: str = HOME_URL) -> DataFrame:
    """Compute the fewest observed transitions from ``home_url`` to each visited URL.

    The depth is null for unreachable URLs. ``via_url`` is the URL's predecessor on a shortest
    path, with ties broken by the minimum URL.
    """
    urls, edges = _build_transition_graph(requests)
    reachable_urls = shortest_paths(edges, urls.filter(F.col("node") == home_url))
    return urls.join(reachable_urls, "node", "left").toDF("url", "depth", "via_url")


def find_frequent_url_sets(
    requests: DataFrame, min_percent: int = 2, min_baskets: int = 5
) -> DataFrame:
    """Find itemsets of two or more URLs that meet both minimum support thresholds.

    A basket is the set of URLs requested by one client on one date.
    """
    basket_items = requests.filter(all_not_null("ip", "url", "logged_at")).select(
        F.concat_ws(" ", F.unix_date(F.col("logged_at").cast("date")), "ip").alias(
            "basket"
        ),
        F.col("url").alias("item"),
    )
    return find_frequent_itemsets(basket_items, min_percent, min_baskets).select(
        F.array_join("items", " ").alias("urls"),
        F.size("items").alias("set_size"),
        "baskets",
    )


def _build_transition_graph(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the URL nodes and weighted transition edges, using one pass over the requests."""
    arrivals = compute_url_arrivals(requests).select("from_url", "to_url", "moves")
    arrivals = checkpoint(arrivals.toDF("source", "target", "weight"))
    urls = arrivals.select(F.col("target").alias("node")).distinct()
    return urls, arrivals.filter(all_not_null("source"))


def query_url_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PageRank of each URL in the requests table."""
    return compute_url_pagerank(read_requests(spark, data_dir))


def query_url_click_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the click depth from the home page of each URL in the requests table."""
    return url_click_depth(read_requests(spark, data_dir))


def query_frequent_url_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return URL sets that clients in the requests table frequently visit on the same day."""
    return find_frequent_url_sets(read_requests(spark, data_dir))
