"""Traffic aggregation by client CIDR block."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitmill.functions.addresses import (
    parse_cidr_address,
    cidr_bits,
    ipv4_number,
    network_prefix,
)
from hitmill.functions.nulls import all_not_null
from hitmill.operators.joins import broadcast_if_small
from hitmill.sources.tables import read_requests, read_table

_NETWORK_COLUMNS = ("network_id", "cidr", "owner_name")


def aggregate_network_traffic(requests: DataFrame, networks: DataFrame) -> DataFrame:
    """Count requests and clients per most specific CIDR block.

    Longest-prefix matching is implemented as an equi-join, with one lookup per client for each
    distinct prefix length (at most 33). Duplicate blocks resolve to the highest ``network_id``.
    Unmatched clients are aggregated into one row with null network columns.
    """
    prefix_length = F.col("bits")
    cidr_blocks = broadcast_if_small(
        networks.withColumn("bits", cidr_bits(F.col("cidr")))
        .withColumn(
            "prefix", network_prefix(parse_cidr_address(F.col("cidr")), prefix_length)
        )
        .filter(all_not_null("prefix"))
        .groupBy("bits", "prefix")
        .agg(F.max(F.struct(*_NETWORK_COLUMNS)).alias("block"))
        .select("bits", "prefix", "block.*")
    )
    prefix_lengths = cidr_blocks.select(F.collect_set(prefix_length)).first()[0]
    matched_block = F.when(
        all_not_null("network_id"), F.struct(prefix_length, *_NETWORK_COLUMNS)
    )
    clients = (
        requests.filter(all_not_null("ip"))
        .groupBy("ip")
        .agg(F.count("*").alias("hits"))
        .withColumn("address", ipv4_number(F.col("ip")))
        .withColumn("bits", F.explode_outer(F.lit(prefix_lengths).cast("array<int>")))
        .withColumn("prefix", network_prefix(F.col("address"), prefix_length))
        .join(cidr_blocks, ["bits", "prefix"], "left")
        .groupBy("ip", "hits")
        .agg(F.max(matched_block).alias("block"))
    )
    clients_by_block = clients.select("block.*", "hits").groupBy(*_NETWORK_COLUMNS)
    return clients_by_block.agg(F.sum("hits").alias("hits"), F.count("*").alias("ips"))


def query_network_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traffic per known CIDR block from the requests table."""
    return aggregate_network_traffic(
        read_requests(spark, data_dir), read_table(spark, data_dir, "networks")
    )
