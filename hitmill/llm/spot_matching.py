"""Similarity join and clustering of SpotSigs fingerprints, using built-in Spark functions.

Identical signature sets are deduplicated first. The distinct sets are partitioned by size, so each
is compared only within its own partition and the next. Prefix filtering indexes only a set's rarest
signatures, just enough that any similar set must share at least one of them. Sets with the same
signature and partition form a bucket. Large buckets are compared in tiles, and every lookup on a
potentially skewed key is either salted or size-checked and broadcast.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitmill.llm.spot_signatures import ROUNDING_TOLERANCE, likeness
from hitmill.operators.graphs import connected_components
from hitmill.operators.joins import Lookup
from hitmill.plans.lineage import TempTables, write_and_reload

SETS_PER_TILE = 1024


def cluster_fingerprints(
    fingerprints: DataFrame, threshold: float = 0.8, sets_per_tile: int = SETS_PER_TILE
) -> DataFrame:
    """Cluster similar fingerprints and return ``doc_id``, ``class_id`` and ``class_size`` per row.

    ``class_id`` is the smallest id in the cluster and ``class_size`` is its row count. Clusters are
    the connected components of the ``match_fingerprints`` graph, computed without materializing
    every edge. Each set is first compared with the centre (the most typical set) of each of its
    buckets, which merges a large group of near-duplicates at linear cost. Only sets outside a
    bucket's largest cluster are then compared with the rest of the bucket, so no connection is
    missed.

    Rows with a null id are dropped, and duplicate rows each get a result. ``sets_per_tile`` (the
    approximate maximum number of sets on each side of a tile) only affects performance.
    """
    with TempTables(fingerprints.sparkSession, "fingerprints") as temp_tables:
        index = _SetIndex(fingerprints, threshold, temp_tables)
        labels = temp_tables.store(
            _compute_component_labels(index.verified(_build_star_pairs(index.entries)))
        )
        entries = temp_tables.store(
            _flag_non_core_entries(_attach_labels(index.entries, labels))
        )
        edges = index.verified(
            _generate_candidate_pairs(entries, threshold, sets_per_tile)
        )
        labels = _compute_component_labels(labels.union(edges.select("one", "other")))
        members = temp_tables.store(
            _attach_labels(index.sets.drop("signatures"), labels)
        )
        clusters = members.groupBy("label").agg(
            F.min("representative").alias("class_id"),
            F.sum("copies").alias("class_size"),
        )
        clustered_sets = Lookup(clusters, ["label"], "class_size").attach(
            members, spread_by="set"
        )
        result = index.by_document(clustered_sets).select(
            "doc_id", "class_id", "class_size"
        )
        return write_and_reload(result, "classes")


def match_fingerprints(
    fingerprints: DataFrame, threshold: float = 0.8, sets_per_tile: int = SETS_PER_TILE
) -> tuple[DataFrame, DataFrame]:
    """Find all document pairs whose ``signatures`` have a similarity of at least ``threshold``.

    Returns two DataFrames. The first maps each ``doc_id`` to its ``representative``, the smallest
    id with an identical fingerprint. The second holds the edges between representatives:
    ``first_id``, ``second_id`` (never less than ``first_id``) and their Jaccard similarity,
    ``likeness``. Rows with a null id are dropped. Every pair of near-duplicates produces an edge,
    so use ``cluster_fingerprints`` instead when such groups may be very large.
    """
    with TempTables(fingerprints.sparkSession, "fingerprints") as temp_tables:
        index = _SetIndex(fingerprints, threshold, temp_tables)
        entries = index.entries.withColumns(
            {"label": F.col("set"), "is_stray": F.lit(True)}
        )
        edges = index.verified(
            _generate_candidate_pairs(entries, threshold, sets_per_tile)
        ).select(
            F.least("one_id", "other_id").alias("first_id"),
            F.greatest("one_id", "other_id").alias("second_id"),
            "likeness",
        )
        members = index.by_document(index.sets.drop("signatures"))
        members = write_and_reload(
            members.select("doc_id", "representative"), "members"
        )
        return members, write_and_reload(edges, "links")


class _SetIndex:
    """Inverted index holding a corpus's distinct signature ``sets`` and bucket ``entries``."""

    def __init__(
        self, fingerprints: DataFrame, threshold: float, temp_tables: TempTables
    ) -> None:
        if not 0 < threshold <= 1:
            raise ValueError("threshold must lie in (0, 1]")
        self._threshold = threshold
        self._work = temp_tables
        digest = F.unhex(F.md5("fingerprint")).alias("set")
        valid_rows = fingerprints.filter(F.col("doc_id").isNotNull())
        self._rows = temp_tables.store(
            valid_rows.select("doc_id", digest, "signatures")
        )
        self.sets = temp_tables.store(
            self._rows.groupBy("set", "signatures").agg(
                F.min("doc_id").alias("representative"), F.count("*").alias("copies")
            )
        )
        self.entries = temp_tables.store(_build_index_entries(self.sets, threshold))

    def verified(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs (``one``, ``other``) whose Jaccard ``likeness`` meets the threshold."""
        joined = pairs = self._work.store(pairs)
        for side, opposite_side in (("one", "other"), ("other", "one")):
            sets = self.sets.drop("copies").toDF(
                side, f"{side}_signatures", f"{side}_id"
            )
            lookup = Lookup(
                sets.join(pairs.groupBy(side).count(), side), [side], "count"
            )
            joined = lookup.attach(joined, spread_by=opposite_side).drop("count")
        jaccard = likeness(
            F.col("one_signatures"), F.col("other_signatures"), self._threshold
        )
        # A plain filter would be pushed down into the join and compute the similarity twice.
        passing_scores = F.filter(
            F.array(jaccard), lambda score: score >= self._threshold
        )
        return joined.withColumn("likeness", F.explode(passing_scores))

    def by_document(self, set_stats: DataFrame) -> DataFrame:
        """Join ``set_stats``, which must include ``copies``, to each ``doc_id`` on ``set``."""
        return Lookup(set_stats, ["set"], "copies").attach(
            self._rows.drop("signatures"), "doc_id"
        )


def _build_index_entries(sets: DataFrame, threshold: float) -> DataFrame:
    """Index each set's rarest signatures in its own size partition and in the next one.

    ``is_guest`` marks the entries replicated to the next partition. ``left`` counts the remaining
    signatures, including the current one. ``typicality`` is the mean frequency of all signatures
    in the set, counting those unique to it as zero.
    """
    postings = sets.select(
        "set", F.size("signatures").alias("size"), F.explode("signatures")
    )
    postings = postings.toDF("set", "size", "signature")
    shared_signatures = postings.groupBy("signature").count().filter(F.col("count") > 1)
    # Signatures unique to one set would sort first by frequency and do not need a bucket.
    ordered = (
        Lookup(shared_signatures, ["signature"], "count")
        .attach(postings, spread_by="set")
        .groupBy("set", "size")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "signature"))).alias(
                "ordered"
            ),
            (F.sum("count") / F.col("size")).alias("typicality"),
        )
    )
    min_overlap = F.ceil(threshold * F.col("size") - ROUNDING_TOLERANCE)
    prefix = F.slice(
        "ordered.signature",
        1,
        F.greatest(F.size("ordered") - min_overlap + 1, F.lit(0)),
    )
    log_partition_width = max(-math.log(threshold), 0.01) + ROUNDING_TOLERANCE
    partition = F.floor(F.log("size") / log_partition_width) + F.col("is_guest").cast(
        "int"
    )
    return (
        ordered.withColumn("shared", F.size("ordered"))
        .select("*", F.posexplode(prefix).alias("place", "signature"))
        .withColumn("is_guest", F.explode(F.lit([False, True])))
        .withColumn("bucket", F.xxhash64("signature", partition))
        .withColumn("left", F.col("shared") - F.col("place"))
        .select("bucket", "set", "size", "left", "is_guest", "typicality")
    )


def _build_star_pairs(entries: DataFrame) -> DataFrame:
    """Pair each set with the centre (highest ``typicality``) of each of its buckets."""
    centre = F.max(F.struct("typicality", "set"))["set"].alias("other")
    centres = entries.groupBy("bucket").agg(centre, F.count("*").alias("sets"))
    return (
        Lookup(centres.filter(F.col("sets") > 1), ["bucket"], "sets")
        .attach(entries, spread_by="set")
        .filter(F.col("set") != F.col("other"))
        .select(F.col("set").alias("one"), "other")
        .distinct()
    )


def _flag_non_core_entries(entries: DataFrame) -> DataFrame:
    """Keep multi-cluster buckets and flag entries outside the largest cluster as ``is_stray``."""
    core_label = F.max(F.struct("count", "label"))["label"].alias("core")
    bucket_cores = (
        entries.groupBy("bucket", "label")
        .count()
        .groupBy("bucket")
        .agg(core_label, F.sum("count").alias("sets"), F.count("*").alias("classes"))
        .filter(F.col("classes") > 1)
    )
    joined = Lookup(bucket_cores, ["bucket"], "sets").attach(entries, spread_by="set")
    return joined.select(
        *entries.columns, (F.col("label") != F.col("core")).alias("is_stray")
    )


def _generate_candidate_pairs(
    entries: DataFrame, threshold: float, sets_per_tile: int
) -> DataFrame:
    """Pair each ``is_stray`` entry with potential matches from other clusters in its bucket."""
    tile_grids = entries.groupBy("bucket").agg(
        F.ceil(F.count_if("is_stray") / sets_per_tile).alias("rows"),
        F.ceil(F.count("*") / sets_per_tile).alias("columns"),
        F.count("*").alias("sets"),
    )
    entries_with_grid = Lookup(
        tile_grids.filter(F.col("sets") > 1), ["bucket"], "sets"
    ).attach(entries, "set")
    entry = F.struct("set", "label", "size", "left", "is_guest", "is_stray")
    join_keys = ["bucket", "row", "column"]
    non_core_entries = entries_with_grid.filter("is_stray").select(
        entry, "bucket", _assign_tile("rows"), _explode_tiles("columns")
    )
    all_entries = entries_with_grid.select(
        entry, "bucket", _explode_tiles("rows"), _assign_tile("columns")
    )
    first, second = F.col("one"), F.col("other")
    is_new_pair = (first["label"] != second["label"]) & ~(
        first["is_guest"] & second["is_guest"]
    )
    is_canonical_order = (first["set"] < second["set"]) | ~second["is_stray"]
    # Positional filter: at the rarest shared signature, the smaller remainder bounds the overlap.
    max_overlap = F.least(first["left"], second["left"])
    can_meet_threshold = (
        max_overlap
        >= threshold * (first["size"] + second["size"] - max_overlap)
        - ROUNDING_TOLERANCE
    )
    return (
        non_core_entries.toDF("one", *join_keys)
        .hint("shuffle_hash")
        .join(all_entries.toDF("other", *join_keys), join_keys)
        .filter(is_new_pair & is_canonical_order & can_meet_threshold)
        .select(first["set"].alias("one"), second["set"].alias("other"))
        .distinct()
    )


def _compute_component_labels(pairs: DataFrame) -> DataFrame:
    """Return each ``set``'s component ``label``, using the first two columns as graph edges."""
    edges = pairs.select(pairs.columns[:2]).toDF("source", "target")
    return connected_components(edges).toDF("set", "label")


def _attach_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    return df.join(labels, "set", "left").withColumn(
        "label", F.coalesce("label", "set")
    )


def _assign_tile(num_tiles_col: str) -> Column:
    return F.pmod(F.xxhash64("set"), F.col(num_tiles_col))


def _explode_tiles(num_tiles_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(num_tiles_col) - 1))
