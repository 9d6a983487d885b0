"""Tests comparing set similarity and frequent itemset mining with brute-force results."""

import itertools
import random
from collections import Counter

import pytest

from hitmill.analytics.abuse import query_similar_ips
from hitmill.analytics.navigation import find_frequent_url_sets, query_frequent_url_sets
from hitmill.operators import similarity
from hitmill.operators.itemsets import find_frequent_itemsets
from hitmill.operators.similarity import CHUNK_SIZE, find_similar_sets
from tests.comparing import run_sql
from tests.helpers import at, make_df, make_requests_df, collect_sorted


def brute_force_similar_pairs(sets, threshold=0.7, min_size=5):
    eligible_sets = sorted(
        (name, set(items)) for name, items in sets.items() if len(items) >= min_size
    )
    scored_pairs = (
        (owner_a, owner_b, len(a & b), len(a & b) / len(a | b))
        for (owner_a, a), (owner_b, b) in itertools.combinations(eligible_sets, 2)
    )
    return sorted(pair for pair in scored_pairs if pair[-1] >= threshold)


@pytest.mark.parametrize("pack_size", [4, CHUNK_SIZE])
def test_similar_sets_match_brute_force_regardless_of_chunk_size(spark, pack_size):
    rng = random.Random(0)
    sets = {f"twin {n}": range(6) for n in range(20)} | {
        "small": range(4),
        "near": range(7),
    }
    for cluster, variant in itertools.product(range(12), range(6)):
        pool = range(100 * cluster, 100 * cluster + 9 + 3 * cluster)
        sets[f"{cluster}.{variant}"] = rng.sample(
            pool, len(pool) - rng.randrange(2 + cluster)
        )
    rows = [(owner, str(item)) for owner, items in sets.items() for item in items]
    members = make_df(spark, "owner string, item string", rows * 2)
    result = find_similar_sets(members, threshold=0.7, min_size=5, pack_size=pack_size)
    assert collect_sorted(result) == brute_force_similar_pairs(sets) != []


def test_similarity_threshold_is_inclusive(spark):
    sets = {
        f"{n}.{size}": range(10 * n, 10 * n + size)
        for n in range(100)
        for size in (7, 10)
    }
    rows = [(owner, str(item)) for owner, items in sets.items() for item in items]
    result = find_similar_sets(
        make_df(spark, "owner string, item string", rows), threshold=0.7
    )
    assert collect_sorted(result) == brute_force_similar_pairs(sets) != []


def test_large_dissimilar_sets_are_pruned_before_items_are_shuffled(spark, monkeypatch):
    original_overlaps = similarity._overlaps
    checked_pairs = []

    def spy_overlaps(candidates, sets):
        checked_pairs.extend(collect_sorted(candidates.select("owner_a", "owner_b")))
        return original_overlaps(candidates, sets)

    monkeypatch.setattr(similarity, "_overlaps", spy_overlaps)
    rng = random.Random(0)
    sets = {str(n): rng.sample(range(1_000), 200) for n in range(60)}
    sets["near"] = sets["0"][:140]
    rows = [(owner, str(item)) for owner, items in sets.items() for item in items]
    result = find_similar_sets(
        make_df(spark, "owner string, item string", rows), threshold=0.7
    )
    assert collect_sorted(result) == brute_force_similar_pairs(sets) != []
    assert checked_pairs == [("near", "0")]


def test_similar_ips_match_brute_force_on_sample_data(spark, data_root):
    sql = "SELECT ip, list(DISTINCT url) FROM requests WHERE ip NOTNULL AND url NOTNULL GROUP BY ip"
    sets = dict(zip(*run_sql(sql, data_root / "sf0.01").to_pydict().values()))
    result = query_similar_ips(spark, str(data_root / "sf0.01"))
    assert collect_sorted(result) == brute_force_similar_pairs(sets) != []


def test_finds_frequent_itemsets_of_every_size(spark, each_join_strategy):
    rng = random.Random(0)
    baskets = [
        sorted(set(rng.choices("aaabbbccddefghij", k=n % 11 + 1))) for n in range(5_000)
    ]
    support_counts = Counter(
        subset
        for basket in baskets
        for size in range(2, len(basket) + 1)
        for subset in itertools.combinations(basket, size)
    )
    rows = [(n, item) for n, basket in enumerate(baskets) for item in basket]
    result = find_frequent_itemsets(
        make_df(spark, "basket int, item string", rows * 2), 3, min_baskets=5
    )
    assert collect_sorted(result) == sorted(
        (list(items), n) for items, n in support_counts.items() if n >= 150
    )


def test_baskets_are_grouped_by_client_and_date(spark):
    frequent_rows = [
        {"url": url, "logged_at": at(days=n)}
        for n in range(5)
        for url in ("", "a", "a")
    ]
    shifted_rows = [{"url": "b", "logged_at": at(days=n)} for n in range(1, 6)]
    null_rows = [
        {"url": "b", "ip": None},
        {"url": None},
        {"url": "b", "logged_at": None},
    ]
    assert collect_sorted(
        find_frequent_url_sets(
            make_requests_df(spark, frequent_rows + shifted_rows + null_rows)
        )
    ) == [(" a", 2, 5)]


def test_frequent_url_sets_match_brute_force_on_sample_data(spark, data_root):
    sql = """
        SELECT url, list(DISTINCT ip || logged_at::DATE) FROM requests
        WHERE ip NOTNULL AND url NOTNULL AND logged_at NOTNULL GROUP BY url
    """
    urls, baskets = run_sql(sql, data_root / "sf0.01").to_pydict().values()
    baskets_by_url = dict(zip(urls, map(set, baskets)))
    min_support = max(5, len(set.union(*baskets_by_url.values())) / 50)

    def extend_itemset(itemset, basket_ids):
        for url in baskets_by_url:
            if (
                url > itemset[-1]
                and len(shared_ids := basket_ids & baskets_by_url[url]) >= min_support
            ):
                yield " ".join([*itemset, url]), len(itemset) + 1, len(shared_ids)
                yield from extend_itemset([*itemset, url], shared_ids)

    expected = sorted(
        row
        for url, basket_ids in baskets_by_url.items()
        for row in extend_itemset([url], basket_ids)
    )
    assert (
        collect_sorted(query_frequent_url_sets(spark, str(data_root / "sf0.01")))
        == expected
    )
