"""Graph algorithms over a DataFrame of edges from ``source`` to ``target``.

None of them has an iteration limit: each runs until convergence.
"""

import functools
import math
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitmill.operators.joins import SALT, HotKeySalter, Lookup
from hitmill.plans.lineage import checkpoint, write_and_reload
from hitmill.session import session_settings, get_shuffle_partitions

# Below this out-degree, salting a node is not worth the extra shuffle per iteration.
MIN_HUB_EDGES = 100_000

_STEPS_PER_CHECKPOINT = 8
_MIN_EDGES_PER_TASK = 250_000


class PartitionedEdges:
    """Edges partitioned once by source for repeated joins, with high-degree nodes salted."""

    def __init__(self, edges: DataFrame, min_hub_edges: int) -> None:
        self._edges = checkpoint(edges)
        self._hubs, self._keys = None, ["source"]
        degrees = self._edges.groupBy("source").count()
        num_edges, max_degree = degrees.select(F.sum("count"), F.max("count")).first()
        max_tasks = get_shuffle_partitions(edges.sparkSession)
        self._tasks = min(math.ceil((num_edges or 1) / _MIN_EDGES_PER_TASK), max_tasks)
        hub_threshold = max((num_edges or 0) / max_tasks, min_hub_edges)
        if (max_degree or 0) > hub_threshold:
            self._hubs = HotKeySalter(
                checkpoint(degrees), ["source"], "count", hub_threshold
            )
            self._edges = self._hubs.scatter(self._edges, spread_by="target")
            self._keys.append(SALT)
        with self.fixed_partitions():
            self._edges = checkpoint(self._edges.repartition(*self._keys))

    def fixed_partitions(self) -> AbstractContextManager[None]:
        """Disable AQE and pin the partition count so that Spark does not reshuffle the edges."""
        tasks = str(self._tasks)
        settings = {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": tasks,
        }
        return session_settings(self._edges.sparkSession, settings)

    def leaving(self, nodes: DataFrame) -> DataFrame:
        """Return the outgoing edges of each ``node``, joined with that node's other columns."""
        sources = nodes.withColumnRenamed("node", "source")
        if self._hubs is not None:
            sources = self._hubs.replicate(sources)
        return self._edges.join(sources.hint("shuffle_hash"), self._keys)


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-8,
    min_hub_edges: int = MIN_HUB_EDGES,
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node``, with edges weighted by ``weight``.

    Scores sum to 1, and their L1 distance from the fixed point is of the order of ``tolerance``.
    A dangling node distributes its score uniformly over all nodes. That scales every score by the
    same factor, so the iteration drops the dangling mass and normalises once at the end.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError("damping must lie in [0, 1) and tolerance must be positive")
    edges = checkpoint(edges)
    scores = checkpoint(nodes.select("node", F.lit(1.0).alias("score")))
    outflow = edges.groupBy("source").agg(
        F.sum("weight").alias("outflow"), F.count("*").alias("n")
    )
    transitions = (
        Lookup(outflow, ["source"], weight="n")
        .attach(edges, spread_by="target")
        .select("source", "target", (F.col("weight") / F.col("outflow")).alias("share"))
    )
    # Zero-weight self-loops keep nodes with no incoming edges in the iteration.
    self_loops = scores.select("node", "node", F.lit(0.0))
    graph = PartitionedEdges(transitions.union(self_loops), min_hub_edges)
    new_score = (1 - damping + damping * F.sum(F.col("score") * F.col("share"))).alias(
        "score"
    )
    # Each step contracts the error by ``damping``, so the latest delta bounds the remaining error.
    contraction = damping**_STEPS_PER_CHECKPOINT
    while True:
        previous_scores = scores.withColumnRenamed("score", "earlier")
        l1_distance = F.sum(F.abs(F.col("score") - F.col("earlier")))
        with graph.fixed_partitions():
            for _ in range(_STEPS_PER_CHECKPOINT):
                scores = (
                    graph.leaving(scores)
                    .groupBy(F.col("target").alias("node"))
                    .agg(new_score)
                )
            scores = checkpoint(scores)
            joined = scores.join(previous_scores.hint("shuffle_hash"), "node")
            total, delta = joined.select(F.sum("score"), l1_distance).first()
        if (
            total is None
            or delta * contraction / (1 - contraction) <= tolerance * total
        ):
            return scores.withColumn("score", F.col("score") / F.lit(total))


def shortest_paths(
    edges: DataFrame, roots: DataFrame, min_hub_edges: int = MIN_HUB_EDGES
) -> DataFrame:
    """Return each ``node`` reachable from ``roots`` with its ``depth`` and predecessor ``via``.

    Uses breadth-first search, expanding only the current frontier. The smallest predecessor is
    chosen on ties.
    """
    graph = PartitionedEdges(edges.select("source", "target"), min_hub_edges)
    null_node = F.lit(None).cast(roots.schema["node"].dataType)
    frontier = checkpoint(
        roots.select("node", F.lit(0).alias("depth"), null_node.alias("via"))
    )
    levels = [frontier]
    with graph.fixed_partitions():
        while not frontier.isEmpty():
            if len(levels) > _STEPS_PER_CHECKPOINT:
                levels = [
                    checkpoint(
                        functools.reduce(DataFrame.union, levels).repartition("node")
                    )
                ]
            visited = functools.reduce(DataFrame.union, levels).hint("shuffle_hash")
            frontier = checkpoint(
                graph.leaving(frontier.select("node", "depth"))
                .groupBy(F.col("target").alias("node"))
                .agg((F.min("depth") + 1).alias("depth"), F.min("source").alias("via"))
                .join(visited, "node", "left_anti")
            )
            levels.append(frontier)
    return functools.reduce(DataFrame.union, levels)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in ``edges`` with its ``component``, identified by one member node.

    Each iteration contracts every node into the minimum of itself and its neighbours. Ordering by
    node ID collapses a star in one iteration. Alternate iterations order by a reseeded hash, which
    removes a constant fraction of the nodes, so even a chain takes O(log n) iterations (Bögeholz,
    Brand and Todor, "In-database connected component analysis", 2020).
    """
    edges = _symmetrize_edges(edges)
    labels = edges.select(F.col("source").alias("node")).distinct()
    labels = labels.withColumn("component", F.col("node"))
    step = 0
    while not edges.isEmpty():
        step += 1
        min_node = F.min(
            F.least(_node_priority("source", step), _node_priority("target", step))
        )
        leader_mapping = edges.groupBy(F.col("source").alias("member")).agg(
            min_node["node"].alias("leader"), F.count("*").alias("degree")
        )
        leaders = Lookup(leader_mapping, ["member"], weight="degree")
        labels = checkpoint(_relabel(labels, "component", leaders, spread_by="node"))
        edges = _relabel(edges, "source", leaders, spread_by="target")
        edges = _symmetrize_edges(
            _relabel(edges, "target", leaders, spread_by="source")
        )
    return labels


def _node_priority(node_col: str, step: int) -> Column:
    priority = F.lit(0) if step % 2 else F.xxhash64(F.lit(step), node_col)
    return F.struct(priority.alias("draw"), F.col(node_col).alias("node"))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return the deduplicated edges in both directions, excluding self-loops."""
    forward = F.struct("source", "target")
    backward = F.struct(
        F.col("target").alias("source"), F.col("source").alias("target")
    )
    non_loops = edges.filter(F.col("source") != F.col("target"))
    return write_and_reload(
        non_loops.select(F.inline(F.array(forward, backward))).distinct(), "edges"
    )


def _relabel(df: DataFrame, column: str, leaders: Lookup, spread_by: str) -> DataFrame:
    joined = leaders.attach(
        df.withColumn("member", F.col(column)), spread_by, how="left"
    )
    return joined.withColumn(column, F.coalesce("leader", column)).select(*df.columns)
