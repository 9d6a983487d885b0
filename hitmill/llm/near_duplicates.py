"""Near-duplicate document clustering with ProbMinHash LSH banding and exact verification.

Two texts are linked if their signatures share a band and their probability Jaccard similarity
meets the threshold. Clusters are the connected components of these links. Candidate pairs are
never materialized as a table:

1. Exact duplicates are collapsed into one node.
2. Nodes connected by shared bands form a candidate component (the ``hood`` column). Links never
   cross candidate components.
3. Each component is sent to one task, which verifies only enough links to span its clusters.
4. Oversized components are split into blocks, which are compared along the edges of a tree. This
   merges any large group of near duplicates at linear cost. Members outside the largest (core)
   cluster are then compared with every block, so no link is missed. If there are many of them,
   those that cannot have a link are pruned first.
"""

import functools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitmill.llm.arrays import run_start_mask, owners, run_boundaries
from hitmill.llm.columns import (
    MAX_DOC_ID,
    map_texts,
    non_null_doc_id,
    text_bytes,
    unique_column_name,
)
from hitmill.llm.probminhash import Shingles, compute_band_keys
from hitmill.llm.texts import (
    Batches,
    TextBatch,
    to_list_array,
    chunk_slices,
    iter_group_aligned_batches,
)
from hitmill.operators.graphs import connected_components
from hitmill.plans.lineage import TempTables, write_and_reload

# Added to each text's size when sizing blocks, which also caps the number of texts per block.
_TEXT_OVERHEAD_BYTES = 2048
_TREE_FANOUT = 8
# Replicating a text to this many blocks is still cheaper than counting its shingles for pruning.
_FEW_NON_CORE_BLOCKS = 8
_UPPER_BOUND_TOLERANCE = 1e-3
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings. By default, banding misses 7 in 100,000 pairs at the threshold.

    ``block_bytes`` is about half the amount of text a task compares at once. It affects only
    performance, not results.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 24
    rows_per_band: int = 5
    block_bytes: int = 1 << 20

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or not 0 < self.block_bytes <= 1 << 23:
            raise ValueError(
                "threshold must lie in (0, 1], and block_bytes within 8 MiB"
            )


def cluster_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id`` with its cluster's ``class_id`` and ``class_size``.

    ``class_id`` is the minimum id in the cluster, and ``class_size`` is its row count.

    Full texts are split on ASCII whitespace, and words are compared exactly. A text shorter than a
    shingle counts as one shingle. Null text is treated as empty, and a text with no words matches
    only its exact duplicates. Ids may be null or duplicated; a cluster with only null ids gets a
    null ``class_id``.
    """
    clustered = _assign_clusters(docs, likeness)
    class_id = F.nullif(F.col("first.id"), F.lit(MAX_DOC_ID)).alias("class_id")
    return clustered.select("doc_id", class_id, "class_size")


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row with the minimum id from each cluster found by ``cluster_near_duplicates``."""
    key_col = unique_column_name()
    is_canonical = F.col("first") == F.struct("id", "node")
    canonical_keys = (
        _assign_clusters(docs, likeness)
        .filter(is_canonical)
        .select(F.col("first").alias(key_col))
    )
    keyed = docs.withColumn(key_col, F.struct(*_identity_columns()))
    return (
        keyed.join(canonical_keys, key_col, "left_semi")
        .dropDuplicates([key_col])
        .drop(key_col)
    )


def _identity_columns() -> tuple[Column, Column]:
    digest = F.unhex(F.substring(F.sha2(text_bytes(), 256), 1, 32))
    return non_null_doc_id().alias("id"), digest.alias("node")


def _assign_clusters(docs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return each row's (id, node) key, its cluster's minimum key ``first``, and ``class_size``."""
    lsh_keys = map_texts(
        functools.partial(_compute_lsh_keys, likeness), "array<long>", text_bytes()
    )
    with TempTables(docs.sparkSession, "near-duplicates") as temp_tables:
        size = (F.length(text_bytes()) + _TEXT_OVERHEAD_BYTES).alias("size")
        rows = temp_tables.store(
            docs.select("doc_id", *_identity_columns(), size, lsh_keys.alias("keys"))
        )
        nodes = temp_tables.store(
            rows.groupBy("node", "size", "keys").agg(F.min("id").alias("id"))
        )
        candidates = temp_tables.store(
            nodes.join(_find_candidate_components(nodes, temp_tables), "node")
        )
        texts = docs.select(*_identity_columns(), text_bytes().alias("data"))
        members = texts.join(candidates.hint("shuffle_hash"), ["id", "node"])
        merges = _compute_cluster_merges(
            temp_tables.store(members.dropDuplicates(["id", "node"])),
            likeness,
            temp_tables,
        )
        labelled = _apply_label_merges(
            rows.select("doc_id", "id", "node", _initial_label()), merges
        )
        clusters = labelled.groupBy("label").agg(
            F.min(F.struct("id", "node")).alias("first"),
            F.count("*").alias("class_size"),
        )
        return write_and_reload(
            labelled.join(temp_tables.store(clusters), "label"), "classes"
        )


def _find_candidate_components(nodes: DataFrame, temp_tables: TempTables) -> DataFrame:
    """Return the component id ``hood`` of every ``node`` that shares an LSH bucket.

    Each bucket is connected as a star rather than a clique, which keeps the edge count linear.
    """
    entries = nodes.select(
        F.col("node").alias("source"), F.explode("keys").alias("key")
    )
    buckets = entries.groupBy("key").agg(
        F.min("source").alias("target"), F.count("*").alias("n")
    )
    edges = entries.join(temp_tables.store(buckets.filter(F.col("n") > 1)), "key")
    return connected_components(edges).select(
        "node", F.xxhash64("component").alias("hood")
    )


def _compute_cluster_merges(
    members: DataFrame, likeness: SimilarityConfig, temp_tables: TempTables
) -> DataFrame:
    """Map the ``label`` of each node that joins another cluster to that cluster, as ``merged``."""
    members = members.select("*", _initial_label())
    num_blocks = F.ceil(F.sum("size") / likeness.block_bytes).alias("blocks")
    components = temp_tables.store(members.groupBy("hood").agg(num_blocks))
    block = _assign_block(F.col("blocks"))
    children = F.sequence(block * _TREE_FANOUT + 1, (block + 1) * _TREE_FANOUT)
    group_ids = F.array_append(
        F.filter(children, lambda child: child < F.col("blocks")), block
    )
    links = temp_tables.store(
        _verify_candidates(members.join(components, "hood"), group_ids, likeness)
    )
    oversized = components.filter(F.col("blocks") > 1).select("hood")
    if oversized.isEmpty():
        return links
    merges = _merged(links)
    oversized_members = temp_tables.store(
        _apply_label_merges(members.join(oversized, "hood", "left_semi"), merges)
    )
    cores = temp_tables.store(_find_core_clusters(oversized_members, likeness))
    if not cores.filter(F.col("stray_blocks") > _FEW_NON_CORE_BLOCKS).isEmpty():
        oversized_members = temp_tables.store(
            _prune_by_similarity_bound(oversized_members, likeness, temp_tables)
        )
        cores = temp_tables.store(_find_core_clusters(oversized_members, likeness))
    non_core_links = temp_tables.store(
        _link_non_core_members(oversized_members.join(cores, "hood"), likeness)
    )
    return merges if non_core_links.isEmpty() else _merged(merges.union(non_core_links))


def _prune_by_similarity_bound(
    members: DataFrame, likeness: SimilarityConfig, temp_tables: TempTables
) -> DataFrame:
    """Keep members whose total weight on shingles shared with other clusters meets the threshold.

    The weight that either of two texts gives their shared shingles is an upper bound on their
    similarity.
    """
    shingles = members.select("hood", "node", "label", "data").mapInArrow(
        functools.partial(_generate_shingle_rows, likeness),
        "node binary, label binary, shingle long, weight double",
    )
    label_hash = F.xxhash64("label")
    shared_flags = shingles.groupBy("shingle").agg(
        (F.min(label_hash) < F.max(label_hash)).alias("contested")
    )
    eligible_nodes = (
        shingles.join(temp_tables.store(shared_flags.filter("contested")), "shingle")
        .groupBy("node")
        .agg(F.sum("weight").alias("weight"))
        .filter(F.col("weight") >= likeness.threshold - _UPPER_BOUND_TOLERANCE)
    )
    return members.join(eligible_nodes, "node", "left_semi")


def _find_core_clusters(members: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return each multi-cluster component's largest cluster, and core and non-core block counts."""
    return (
        members.groupBy("hood", "label")
        .agg(F.sum("size").alias("size"))
        .groupBy("hood")
        .agg(
            F.max(F.struct("size", "label"))["label"].alias("core"),
            F.ceil(F.max("size") / likeness.block_bytes).alias("core_blocks"),
            F.ceil((F.sum("size") - F.max("size")) / likeness.block_bytes).alias(
                "stray_blocks"
            ),
        )
        .filter(F.col("stray_blocks") > 0)
    )


def _link_non_core_members(members: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Compare every pair of blocks in a component, unless both belong to its core cluster."""
    non_core_blocks = F.col("stray_blocks")
    in_core = F.col("label") == F.col("core")
    num_blocks = non_core_blocks + F.col("core_blocks")
    block = F.when(
        in_core, non_core_blocks + _assign_block(F.col("core_blocks"))
    ).otherwise(_assign_block(non_core_blocks))
    other_blocks = F.sequence(
        F.lit(0), F.when(in_core, non_core_blocks).otherwise(num_blocks) - 1
    )
    group_ids = F.transform(
        other_blocks,
        lambda other: F.least(block, other) * num_blocks + F.greatest(block, other),
    )
    return _verify_candidates(members, group_ids, likeness)


def _verify_candidates(
    members: DataFrame, group_ids: Column, likeness: SimilarityConfig
) -> DataFrame:
    """Return links from ``label`` to ``merged`` that span the clusters in each comparison group."""
    return (
        members.select(
            "hood", "label", "keys", "data", F.explode(group_ids).alias("meeting")
        )
        .select(F.xxhash64("hood", "meeting").alias("meeting"), "label", "keys", "data")
        .repartition("meeting")
        .sortWithinPartitions("meeting", "label")
        .mapInArrow(
            functools.partial(_generate_link_rows, likeness),
            "label binary, merged binary",
        )
    )


def _merged(links: DataFrame) -> DataFrame:
    return connected_components(links.toDF("source", "target")).toDF("label", "merged")


def _apply_label_merges(df: DataFrame, merges: DataFrame) -> DataFrame:
    joined = df.join(merges, "label", "left")
    return joined.withColumn("label", F.coalesce("merged", "label")).drop("merged")


def _initial_label() -> Column:
    return F.col("node").alias("label")


def _assign_block(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("node"), num_blocks)


def _compute_lsh_keys(likeness: SimilarityConfig, texts: TextBatch) -> pa.Array:
    shingles = Shingles.of(texts, likeness.shingle_words)
    keys = compute_band_keys(
        shingles.signatures(likeness.bands * likeness.rows_per_band), likeness.bands
    )
    has_words = np.diff(shingles.bounds) > 0
    return to_list_array(
        np.append(0, np.cumsum(has_words)) * likeness.bands, keys[has_words].ravel()
    )


def _generate_shingle_rows(likeness: SimilarityConfig, batches: Batches) -> Batches:
    for batch in batches:
        for rows in (batch[chunk] for chunk in chunk_slices(batch["data"])):
            shingles = Shingles.of(TextBatch.of(rows["data"]), likeness.shingle_words)
            text_idx = owners(shingles.bounds)
            scoped_hashes = shingles.hashes ^ rows["hood"].to_numpy()[text_idx]
            id_columns = {name: rows[name].take(text_idx) for name in ("node", "label")}
            yield pa.record_batch(
                id_columns | {"shingle": scoped_hashes, "weight": shingles.weights}
            )


def _generate_link_rows(likeness: SimilarityConfig, batches: Batches) -> Batches:
    for rows in iter_group_aligned_batches(batches, "meeting"):
        shingles = Shingles.of(TextBatch.of(rows["data"]), likeness.shingle_words)
        keys = rows["keys"].flatten().to_numpy().reshape(len(rows), -1)
        group_ids = rows["meeting"].to_numpy()
        label_codes = rows["label"].dictionary_encode().indices
        is_cluster_start = run_start_mask(group_ids, label_codes.to_numpy())
        roots = np.flatnonzero(is_cluster_start)[np.cumsum(is_cluster_start) - 1]
        for first, last in zip(*run_boundaries(run_start_mask(group_ids))):
            group = slice(first, last + 1)
            _union_similar_texts(
                roots[group],
                shingles.between(first, last + 1),
                keys[group],
                likeness.threshold,
            )
        merged_idx = np.flatnonzero(is_cluster_start & (roots != np.arange(len(rows))))
        endpoints = rows["label"].take(merged_idx), rows["label"].take(
            roots[merged_idx]
        )
        yield pa.record_batch(list(endpoints), ["label", "merged"])


def _union_similar_texts(
    roots: np.ndarray, shingles: Shingles, keys: np.ndarray, threshold: float
) -> None:
    """Union linked texts in place under their minimum root, skipping pairs in the same cluster."""
    is_candidate = np.zeros((len(keys), len(keys)), bool)
    for band in keys.T:
        is_candidate |= band[:, None] == band
    is_candidate &= shingles.similarity_ceilings() >= threshold - _UPPER_BOUND_TOLERANCE
    for text_idx in range(1, len(keys)):
        candidates = np.flatnonzero(is_candidate[text_idx, :text_idx])
        while len(candidates := candidates[roots[candidates] != roots[text_idx]]):
            if (
                shingles.similarity(text_idx, candidates[0])
                >= threshold - _ROUNDING_TOLERANCE
            ):
                min_root, max_root = sorted((roots[text_idx], roots[candidates[0]]))
                roots[roots == max_root] = min_root
            candidates = candidates[1:]
