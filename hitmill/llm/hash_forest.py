"""Approximate nearest neighbours with a hash-prefix forest (Bawa, Condie and Ganesan, 2005).

A tree gives each vector a string of 64 bits, its sides of random hyperplanes, and is simply the
sorted array of those strings: the vectors under a prefix are one range of it. A query descends
every tree to its longest matching prefix. All trees then ascend together, a bit at a time, until
the ranges hold enough candidates, whose distances are computed exactly.

The vectors are dealt into shards of bounded size with a forest each, so that a task's memory and
the recall stay the same however large the table is.
"""

import functools
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitmill.llm.arrays import concat_ranges
from hitmill.operators.ordered import top_n_per_group

HASH_BITS = 64

_QUERIES_PER_BATCH = 512
_NEIGHBOURS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class HashForestConfig:
    """More ``trees``, or more candidates ``per_tree``, buy recall with time.

    A task holds about ``shard_size`` vectors and at most as many queries.
    """

    trees: int = 128
    per_tree: int = 64
    shard_size: int = 16_384


class HashForest:
    """An index of the rows of a matrix."""

    def __init__(self, vectors: np.ndarray, trees: int) -> None:
        shape = trees, vectors.shape[1], HASH_BITS
        self._planes = np.random.default_rng(0).standard_normal(shape)
        self._centre = np.median(vectors, axis=0)
        strings = self._hash(vectors)
        self._rows = np.argsort(strings, axis=1)
        self._strings = np.take_along_axis(strings, self._rows, axis=1)

    def candidates(self, queries: np.ndarray, per_tree: int) -> list[np.ndarray]:
        """For each query, the rows under the longest prefix that holds ``per_tree`` on average."""
        strings = self._hash(queries)
        trees, size = self._strings.shape
        depth = self._descend(strings)
        low, high = np.zeros((2, *strings.shape), np.int64)
        wanting = np.arange(len(queries))
        while len(wanting):
            low[:, wanting], high[:, wanting] = self._under(
                strings[:, wanting], depth[wanting]
            )
            gathered = (high[:, wanting] - low[:, wanting]).sum(axis=0)
            wanting = wanting[(gathered < per_tree * trees) & (depth[wanting] > 0)]
            depth[wanting] -= 1
        starts = low + size * np.arange(trees)[:, None]
        rows = self._rows.ravel()
        return [
            np.flatnonzero(np.bincount(rows[concat_ranges(start, count)]))
            for start, count in zip(starts.T, (high - low).T)
        ]

    def _hash(self, vectors: np.ndarray) -> np.ndarray:
        centred = vectors - self._centre
        sides = [
            np.packbits(centred @ planes > 0).view(">u8") for planes in self._planes
        ]
        return np.stack(sides).astype(np.uint64)

    def _descend(self, strings: np.ndarray) -> np.ndarray:
        """The longest prefix that each query shares with any vector in any tree."""
        least = np.full(strings.shape[1], ~np.uint64(0))
        for tree, wanted in zip(self._strings, strings):
            place = np.searchsorted(tree, wanted)
            beside = tree.take([place - 1, place], mode="clip")
            least = np.minimum(least, (beside ^ wanted).min(axis=0))
        return np.array(
            [HASH_BITS - differing.bit_length() for differing in least.tolist()]
        )

    def _under(self, strings: np.ndarray, depth: np.ndarray) -> tuple[list, list]:
        """In each tree, the range of the strings that share the first ``depth`` bits."""
        free = np.array(
            [(1 << HASH_BITS - bits) - 1 for bits in depth.tolist()], np.uint64
        )
        low = [
            tree.searchsorted(at) for tree, at in zip(self._strings, strings & ~free)
        ]
        high = [
            tree.searchsorted(at, "right")
            for tree, at in zip(self._strings, strings | free)
        ]
        return low, high


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    settings: HashForestConfig = HashForestConfig(),
) -> DataFrame:
    """The ``k`` nearest found per query: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.

    Both tables have ``vec_id`` and ``embedding``. The score is the Euclidean distance in double
    precision, and ties go to the smaller id. An id is never its own neighbour, and rows that share
    one count once, at their least distance. Only vectors of equal length are compared. A row takes
    no part if its id is null, or its vector is null, zero, or has a null or non-finite component.
    """
    vectors, queries = _select_valid_vectors(vectors), _select_valid_vectors(queries)
    shards, blocks = (
        max(math.ceil(rows.count() / settings.shard_size), 1)
        for rows in (vectors, queries)
    )

    def tiled(rows: DataFrame, shard: Column, block: Column) -> DataFrame:
        length = F.array_size("embedding").alias("length")
        return rows.select("*", length, shard.alias("shard"), block.alias("block"))

    def search(indexed: pa.Table, asked: pa.Table) -> pa.Table:
        return _search_shard(indexed, asked, k, settings)

    tile = "length", "shard", "block"
    found = (
        tiled(vectors, _assign_shard(shards), _explode_shards(blocks))
        .groupBy(*tile)
        .cogroup(
            tiled(queries, _explode_shards(shards), _assign_shard(blocks)).groupBy(
                *tile
            )
        )
        .applyInArrow(search, "query_id long, vec_id long, score double")
        .groupBy("query_id", "vec_id")
        .agg(F.min("score").alias("score"))
    )
    nearest = top_n_per_group(found, ["query_id"], ["score", "vec_id"], k)
    return nearest.select("query_id", F.col("place").alias("rank"), "vec_id", "score")


def _select_valid_vectors(rows: DataFrame) -> DataFrame:
    values = F.col("embedding").cast("array<double>")
    is_finite = F.forall(values, lambda value: F.abs(value) < math.inf)
    usable = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists(values, lambda value: value != 0)
    )
    identified = F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias(
        "embedding"
    )
    return rows.filter(usable).select(*identified).distinct()


def _assign_shard(parts: int) -> Column:
    return F.pmod(F.hash("vec_id", "embedding"), F.lit(parts))


def _explode_shards(parts: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))


def _search_shard(
    indexed: pa.Table, asked: pa.Table, k: int, settings: HashForestConfig
) -> pa.Table:
    if not len(indexed) or not len(asked):
        return _NEIGHBOURS_SCHEMA.empty_table()
    ids = indexed["vec_id"].to_numpy()
    query_ids = asked["vec_id"]
    queries = _to_embedding_matrix(asked)
    # Copies of a vector share one entry, lest they use up the candidates of every query near them.
    points, point_of = np.unique(
        _to_embedding_matrix(indexed), axis=0, return_inverse=True
    )
    forest = HashForest(points, settings.trees)
    closest = functools.partial(_top_k_candidates, ids, points, point_of.ravel(), k)
    found = []
    for low in range(0, len(queries), _QUERIES_PER_BATCH):
        part = slice(low, low + _QUERIES_PER_BATCH)
        candidates = forest.candidates(queries[part], max(settings.per_tree, k + 1))
        found.extend(
            map(closest, query_ids[part].to_pylist(), queries[part], candidates)
        )
    return pa.Table.from_batches(found, _NEIGHBOURS_SCHEMA).combine_chunks()


def _top_k_candidates(
    ids: np.ndarray,
    points: np.ndarray,
    point_of: np.ndarray,
    k: int,
    query_id: int,
    query: np.ndarray,
    candidates: np.ndarray,
) -> pa.RecordBatch:
    gaps = points[candidates]
    gaps -= query
    distances = np.full(len(points), np.nan)
    distances[candidates] = np.sqrt(np.einsum("ij,ij->i", gaps, gaps))
    distances = distances[point_of]
    rows = np.flatnonzero(~np.isnan(distances) & (ids != query_id))
    rows = rows[np.lexsort((ids[rows], distances[rows]))]
    best = {}
    for row in rows:
        if len(best) == k:
            break
        best.setdefault(ids[row], distances[row])
    return pa.record_batch(
        [[query_id] * len(best), list(best), list(best.values())], _NEIGHBOURS_SCHEMA
    )


def _to_embedding_matrix(rows: pa.Table) -> np.ndarray:
    values = rows["embedding"].combine_chunks().flatten().to_numpy()
    return values.reshape(len(rows), -1).astype(np.float64)
