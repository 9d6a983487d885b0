"""Level-wise frequent itemset mining using bitmaps.

FP-growth would build the tree of all baskets containing an item in a single task. Here baskets stay
distributed in blocks of 64, one bit per basket, and only support counts are shuffled.
"""

import functools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitmill.operators.joins import Lookup, broadcast_if_small
from hitmill.plans.lineage import checkpoint

_BLOCK_SIZE = 64
_BASKETS_PER_CHUNK = 2_048


def find_frequent_itemsets(
    basket_items: DataFrame, min_percent: int, min_baskets: int
) -> DataFrame:
    """Return the sets of two or more ``items`` whose support (``baskets``) meets both thresholds.

    ``basket_items`` has a row for each ``basket`` and ``item``; duplicates are allowed.
    """
    basket_items = checkpoint(basket_items.distinct())
    num_baskets = basket_items.select("basket").distinct().count()
    min_support = max(min_baskets, -(-num_baskets * min_percent // 100))
    # Rank items by descending frequency. An itemset is only extended with more frequent items,
    # so each itemset is generated once, and most have few candidate extensions.
    ranked = Lookup(
        basket_items.groupBy("item")
        .count()
        .filter(F.col("count") >= min_support)
        .orderBy(F.desc("count"), "item")
        .withColumn("rank", F.monotonically_increasing_id()),
        ["item"],
        weight="count",
    )
    blocks = checkpoint(
        _build_bitmap_blocks(
            ranked.attach(basket_items, spread_by="basket"), num_baskets
        )
    )

    level = broadcast_if_small(ranked.table.select(F.col("rank").alias("rank_1")))
    levels = []
    while not levels or not level.isEmpty():
        level = broadcast_if_small(
            _extend_itemsets(level, blocks).filter(F.col("baskets") >= min_support)
        )
        levels.append(
            level.select(F.array(*_get_rank_columns(level)).alias("ranks"), "baskets")
        )

    ranks = functools.reduce(DataFrame.union, levels).withColumn(
        "rank", F.explode("ranks")
    )
    return (
        ranks.join(ranked.table, "rank")
        .groupBy("ranks", "baskets")
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
        .select("items", "baskets")
    )


def _build_bitmap_blocks(basket_items: DataFrame, num_baskets: int) -> DataFrame:
    """Return one row per block, with its sorted item ``ranks`` and a basket bitmap per item."""
    chunk_id = F.pmod(
        F.xxhash64("basket"), F.lit(num_baskets // _BASKETS_PER_CHUNK + 1)
    )
    basket_position = F.dense_rank().over(Window.partitionBy("shelf").orderBy("basket"))
    bitmask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.col("place") % _BLOCK_SIZE
    )
    entries = F.sort_array(F.collect_list(F.struct("rank", "bitmap")))
    return (
        basket_items.withColumn("shelf", chunk_id)
        .withColumn("place", basket_position)
        .groupBy("shelf", F.floor(F.col("place") / _BLOCK_SIZE).alias("block"), "rank")
        .agg(F.bit_or(bitmask).alias("bitmap"))
        .groupBy("shelf", "block")
        .agg(entries["rank"].alias("ranks"), entries["bitmap"].alias("bitmaps"))
    )


def _extend_itemsets(itemsets: DataFrame, blocks: DataFrame) -> DataFrame:
    """Extend each itemset with each more frequent item and count its support as ``baskets``."""
    rank_cols = _get_rank_columns(itemsets)
    indexes = [
        (F.array_position("ranks", F.col(name)) - 1).cast("int") for name in rank_cols
    ]
    itemset_bitmap = functools.reduce(
        Column.bitwiseAND, (F.get("bitmaps", i) for i in indexes)
    )
    candidate_items = F.posexplode(F.slice("ranks", 1, indexes[-1]))
    next_rank_col = f"rank_{len(rank_cols) + 1}"
    block_support = F.bit_count(F.col("holders").bitwiseAND(F.get("bitmaps", "index")))
    return (
        blocks.withColumn("rank_1", F.explode("ranks"))
        .join(itemsets, "rank_1")
        .withColumn("holders", itemset_bitmap)
        .filter(F.col("holders") != 0)
        .select(
            *rank_cols,
            "holders",
            "bitmaps",
            candidate_items.alias("index", next_rank_col),
        )
        .groupBy(*rank_cols, next_rank_col)
        .agg(F.sum(block_support).alias("baskets"))
    )


def _get_rank_columns(itemsets: DataFrame) -> list[str]:
    return [name for name in itemsets.columns if name.startswith("rank_")]
