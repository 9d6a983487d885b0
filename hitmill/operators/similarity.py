"""Set similarity self-join that avoids comparing all pairs.

Identical sets are deduplicated first. Candidate pairs must then share one of their rarest items
(prefix filtering; Chaudhuri, Ganti and Kaushik, 2006) and pass the size and bitmap filters. Each
candidate is verified against the full sets, so the result is exact.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitmill.operators.joins import SALT, HotKeySalter, Lookup
from hitmill.plans.lineage import checkpoint
from hitmill.session import get_shuffle_partitions

CHUNK_SIZE = 1_000

_BITMAP_WORDS = tuple(f"bits{number}" for number in range(8))
_ROUNDING_TOLERANCE = 1e-6


def find_similar_sets(
    members: DataFrame, threshold: float, min_size: int = 1, pack_size: int = CHUNK_SIZE
) -> DataFrame:
    """Return the pairs of sets whose Jaccard ``similarity`` is at least ``threshold``.

    ``members`` has the string columns ``owner`` and ``item`` and may contain duplicates. In the
    result, ``owner_a`` sorts before ``owner_b`` and ``common`` is the size of the intersection.
    """
    if not 0 < threshold < 1:
        raise ValueError("threshold must lie strictly between 0 and 1")
    chunks = checkpoint(
        _chunk_items(checkpoint(members.distinct()), "owner", "item", pack_size)
    )
    chunk_digest = F.sha2(F.to_json(F.sort_array("items")), 256)
    sets = checkpoint(
        chunks.groupBy("owner")
        .agg(
            F.sum(F.size("items")).alias("size"),
            F.sha2(F.to_json(F.sort_array(F.collect_list(chunk_digest))), 256).alias(
                "digest"
            ),
        )
        .filter(F.col("size") >= min_size)
    )
    unique_sets = checkpoint(
        sets.groupBy("digest", "size")
        .agg(F.min("owner").alias("owner"), F.count("*").alias("owners"))
        .join(chunks, "owner")
    )
    candidates = _find_candidate_pairs(unique_sets, threshold, pack_size)
    similar_pairs = _overlaps(candidates, unique_sets).filter(
        F.col("similarity") >= threshold
    )
    duplicate_sets = (
        unique_sets.filter(F.col("owners") > 1).select("digest", "size").distinct()
    )
    identical_pairs = duplicate_sets.select("digest", "digest", "size", F.lit(1.0))
    return _expand_to_owner_pairs(
        similar_pairs.union(identical_pairs),
        _chunk_items(sets, "digest", "owner", pack_size),
    )


def _chunk_items(df: DataFrame, key: str, item_col: str, size: int) -> DataFrame:
    """Collect each key's items into arrays of at most roughly ``size`` elements.

    ``pack`` is the chunk index and ``packs`` is the key's chunk count.
    """
    large_keys = df.groupBy(key).count().filter(F.col("count") > size)
    return (
        Lookup(large_keys, [key], weight="count")
        .attach(df, spread_by=item_col, how="left")
        .withColumn("packs", _chunk_count(F.col("count"), size))
        .groupBy(
            key, "packs", F.pmod(F.xxhash64(item_col), F.col("packs")).alias("pack")
        )
        .agg(F.collect_list(item_col).alias("items"))
    )


def _chunk_count(item_count: Column, size: int) -> Column:
    """Return a power-of-two chunk count, so a larger set's chunks nest in a smaller set's."""
    return F.pow(
        F.lit(2), F.greatest(F.ceil(F.log2(item_count / size)), F.lit(0))
    ).cast("long")


def _build_bitmaps(hashed_items: DataFrame) -> DataFrame:
    """Build a bitmap for each set by XORing one bit per item."""
    word_index = F.pmod(F.shiftright("bucket", 6), len(_BITMAP_WORDS))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod("bucket", 64).cast("int")
    )
    words = (
        F.bit_xor(F.when(word_index == index, bit_mask).otherwise(0)).alias(name)
        for index, name in enumerate(_BITMAP_WORDS)
    )
    return hashed_items.groupBy("owner", "size").agg(*words)


def _build_prefix_index(sets: DataFrame, threshold: float) -> DataFrame:
    """Index each set by the hash (``bucket``) of every item in its prefix.

    The prefix holds enough of the set's rarest items that any similar set must share one. Each
    row has the set's bitmap and ``rarer``, the number of its items with a lower frequency.
    """
    entries = sets.select("owner", "size", F.explode("items").alias("item"))
    entries = entries.select("owner", "size", F.xxhash64("item").alias("bucket"))
    frequencies = entries.groupBy("bucket").agg(F.count("*").alias("holders"))
    with_frequency = checkpoint(
        Lookup(frequencies, ["bucket"], "holders").attach(entries, spread_by="owner")
    )
    # Keep or drop items of equal frequency as a group, so no task has to sort a huge set.
    rarer_count = F.sum("items").over(
        Window.partitionBy("owner").orderBy("holders")
    ) - F.col("items")
    prefix_groups = (
        with_frequency.groupBy("owner", "size", "holders")
        .agg(F.count("*").alias("items"))
        .withColumn("rarer", rarer_count)
        .filter(F.col("rarer") <= (1 - threshold) * F.col("size") + _ROUNDING_TOLERANCE)
        .filter(F.col("holders") > 1)
    )
    prefix_items = Lookup(prefix_groups, ["owner", "size", "holders"], "items").attach(
        with_frequency, "bucket"
    )
    bitmaps = Lookup(_build_bitmaps(entries), ["owner", "size"], "size")
    return checkpoint(bitmaps.attach(prefix_items.drop("holders", "items"), "bucket"))


def _find_candidate_pairs(
    sets: DataFrame, threshold: float, pack_size: int
) -> DataFrame:
    """Return owner pairs that pass the prefix, size, positional and bitmap filters.

    ``_a`` is the smaller set. All filters run in the join, so rejected pairs are never shuffled.
    """

    def within_hamming_bound(distance: Column, total_size: Column) -> Column:
        return (
            distance
            <= (1 - threshold) / (1 + threshold) * total_size + _ROUNDING_TOLERANCE
        )

    prefix_index = _build_prefix_index(sets, threshold)
    # The smaller set holds at most half of the symmetric difference, so a shorter prefix suffices.
    in_short_prefix = within_hamming_bound(F.col("rarer"), F.col("size"))
    salter = _find_hot_buckets(prefix_index, in_short_prefix, pack_size**2)
    smaller_side = salter.replicate(prefix_index.filter(in_short_prefix))
    size_a, size_b = F.col("size_a"), F.col("size_b")
    # Both the differing bits and the items before the rarest common one bound the distance below.
    bitmap_distance = sum(
        F.bit_count(F.col(f"{n}_a").bitwiseXOR(F.col(f"{n}_b"))) for n in _BITMAP_WORDS
    )
    return (
        _add_column_suffix(salter.scatter(prefix_index, "owner"), "_b", "bucket", SALT)
        .join(
            _add_column_suffix(smaller_side, "_a", "bucket", SALT).hint("merge"),
            ["bucket", SALT],
        )
        .filter(
            (size_a < size_b)
            | (size_a == size_b) & (F.col("owner_a") < F.col("owner_b"))
        )
        .filter(size_a / size_b >= threshold)
        .filter(
            within_hamming_bound(F.col("rarer_a") + F.col("rarer_b"), size_a + size_b)
        )
        .filter(within_hamming_bound(bitmap_distance, size_a + size_b))
        .select("owner_a", _chunk_count(size_a, pack_size).alias("packs_a"), "owner_b")
        .distinct()
    )


def _find_hot_buckets(
    prefix_index: DataFrame, in_short_prefix: Column, min_pairs: int
) -> HotKeySalter:
    """Return a salter for buckets with more pairs than both the task average and ``min_pairs``."""
    pair_count = (F.count("*") * F.count_if(in_short_prefix)).alias("pairs")
    buckets = checkpoint(prefix_index.groupBy("bucket").agg(pair_count))
    total_pairs = buckets.select(F.sum("pairs")).first()[0] or 0
    pairs_per_task = total_pairs / get_shuffle_partitions(prefix_index.sparkSession)
    return HotKeySalter(buckets, ["bucket"], "pairs", max(pairs_per_task, min_pairs))


def _overlaps(candidates: DataFrame, sets: DataFrame) -> DataFrame:
    """Compute the exact intersection size and Jaccard similarity of each candidate pair.

    Each chunk of the larger set joins to a single chunk of the smaller set.
    """
    intersection_size = F.sum(F.size(F.array_intersect("items_a", "items_b")))
    similarity = intersection_size / (
        F.col("size_a") + F.col("size_b") - intersection_size
    )
    return (
        candidates.join(_add_column_suffix(sets, "_b"), "owner_b")
        .withColumn("pack_a", F.col("pack_b") % F.col("packs_a"))
        .join(_add_column_suffix(sets.drop("packs"), "_a"), ["owner_a", "pack_a"])
        .groupBy("digest_a", "digest_b", "size_a", "size_b")
        .agg(intersection_size.alias("common"), similarity.alias("similarity"))
        .drop("size_a", "size_b")
    )


def _expand_to_owner_pairs(set_pairs: DataFrame, owner_chunks: DataFrame) -> DataFrame:
    """Explode set pairs into owner pairs, one pair of chunks at a time."""
    left_owner = F.col("one")
    right_owner = F.col("other")
    return (
        set_pairs.join(_add_column_suffix(owner_chunks, "_a"), "digest_a")
        .join(_add_column_suffix(owner_chunks, "_b"), "digest_b")
        .repartition(
            get_shuffle_partitions(owner_chunks.sparkSession),
            "digest_a",
            "digest_b",
            "pack_a",
            "pack_b",
        )
        .withColumn("one", F.explode("items_a"))
        .withColumn("other", F.explode("items_b"))
        .filter((F.col("digest_a") != F.col("digest_b")) | (left_owner < right_owner))
        .select(
            F.least(left_owner, right_owner).alias("owner_a"),
            F.greatest(left_owner, right_owner).alias("owner_b"),
            "common",
            "similarity",
        )
    )


def _add_column_suffix(df: DataFrame, suffix: str, *exclude: str) -> DataFrame:
    return df.toDF(*(name if name in exclude else name + suffix for name in df.columns))
