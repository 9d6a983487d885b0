"""Test approximate nearest neighbour search against brute-force results."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from hitmill.llm.hash_forest import (
    HashForestConfig,
    HashForest,
    find_nearest_neighbours,
)
from hitmill.llm.queries import query_nearest_neighbours
from tests.helpers import make_df, collect_sorted

VECTOR_SCHEMA = "vec_id long, embedding array<float>, score string, shard string"


def test_full_random_shard_meets_recall_target_without_full_scan():
    config = HashForestConfig()
    rng = np.random.default_rng(1)
    vectors, queries = np.split(
        rng.standard_normal((config.shard_size + 50, 64)), [-50]
    )
    candidates = HashForest(vectors, config.trees).candidates(queries, config.per_tree)
    nearest = [
        np.argsort(np.linalg.norm(vectors - query, axis=1))[:10] for query in queries
    ]
    assert (
        np.mean(
            [np.isin(expected, rows) for expected, rows in zip(nearest, candidates)]
        )
        >= 0.9
    )
    assert np.mean([len(rows) for rows in candidates]) < 0.6 * len(vectors)


def test_recall_and_exact_distances_on_sample_data(spark, data_root):
    table = pq.read_table(data_root / "sf0.1" / "embeddings.parquet").to_pydict()
    vectors = dict(zip(table["vec_id"], np.array(table["embedding"])))
    rows = query_nearest_neighbours(spark, str(data_root / "sf0.1")).collect()
    expected = set()
    for query_id in (vec_id for vec_id in vectors if vec_id % 100 == 0):
        ranked = sorted(
            (math.dist(vectors[query_id], vectors[n]), n)
            for n in vectors
            if n != query_id
        )
        expected |= {(query_id, vec_id) for _, vec_id in ranked[:10]}
    assert len(rows) == len(expected)
    assert len({(row.query_id, row.vec_id) for row in rows} & expected) >= 0.9 * len(
        expected
    )
    for row in rows:
        distance = math.dist(vectors[row.query_id], vectors[row.vec_id])
        assert row.score == pytest.approx(distance, rel=1e-12)


@pytest.mark.parametrize("shard_size", [2, 100])
def test_handles_ties_duplicates_and_invalid_vectors(spark, shard_size):
    valid_rows = [
        (1, [1, 0]),
        (1, [1, 0]),
        (3, [1, 0]),
        (2, [1, 0]),
        (4, [4, 4]),
        (4, [1, 9]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, math.nan],
        [1, math.inf],
        [1, 0, 0],
    ]
    rows = [*valid_rows, (None, [1, 0]), *enumerate(invalid_vectors, 10)]
    vectors_df = make_df(
        spark, VECTOR_SCHEMA, [(*row, "extra", "extra") for row in rows]
    )
    neighbours = collect_sorted(
        find_nearest_neighbours(
            vectors_df, vectors_df, 3, HashForestConfig(4, 4, shard_size)
        )
    )
    assert neighbours[:3] == [(1, 1, 2, 0.0), (1, 2, 3, 0.0), (1, 3, 4, 5.0)]
    assert neighbours[9:] == [(4, 1, 1, 5.0), (4, 2, 2, 5.0), (4, 3, 3, 5.0)]


def test_empty_input_returns_no_rows(spark):
    empty_df = make_df(spark, VECTOR_SCHEMA, [])
    assert find_nearest_neighbours(empty_df, empty_df).collect() == []
