"""Test spot signature fingerprinting and matching against a reference implementation."""

import itertools
import random

import pytest
import regex
from pyspark.sql import functions as F

from hitmill.llm import spot_matching
from hitmill.llm.spot_matching import cluster_fingerprints, match_fingerprints
from hitmill.llm.spot_signatures import (
    SpotSignatureConfig,
    fingerprint_documents,
    likeness,
)
from tests.helpers import collect_sorted
from tests.llm.corpora import (
    documents,
    replace_random_words,
    edge_case_rows,
    generate_text,
)


def reference_spot_signatures(text, config):
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    signatures = set()
    anchor_positions = [
        position for position, word in enumerate(words) if word in config.anchors
    ]
    for position in anchor_positions or range(len(words)):
        following_words = (
            words[n]
            for n in range(position + 1, len(words))
            if words[n] not in config.anchors
        )
        slice_args = (
            config.distance - 1,
            config.distance * config.chain,
            config.distance,
        )
        signatures.add(
            (words[position], *itertools.islice(following_words, *slice_args))
        )
    return frozenset(signatures or [text or ""])


def generate_article(seed, word_count):
    rng = random.Random(seed)
    stopwords = rng.choices(["", "", "the ", "Of ", "is a "], k=word_count)
    return " ".join(
        stopword + word
        for stopword, word in zip(stopwords, generate_text(seed, word_count).split())
    )


@pytest.mark.parametrize(
    "threshold, spots, per_tile",
    [
        (0.8, SpotSignatureConfig(), 1024),
        (0.4, SpotSignatureConfig(distance=2, chain=3), 3),
    ],
)
def test_matching_finds_all_pairs_meeting_threshold(spark, threshold, spots, per_tile):
    rows = [
        (n, replace_random_words(generate_article(n % 3, 60 + n), n, n % 7))
        for n in range(60)
    ] + edge_case_rows()
    signature_sets = sorted(
        (n, reference_spot_signatures(text, spots)) for n, text in rows if n is not None
    )
    representatives = {
        signatures: doc_id for doc_id, signatures in reversed(signature_sets)
    }
    expected = [
        (*sorted((representatives[x], representatives[y])), len(x & y) / len(x | y))
        for x, y in itertools.combinations(representatives, 2)
        if len(x & y) / len(x | y) >= threshold
    ]
    fingerprints_df = fingerprint_documents(documents(spark, rows), spots=spots)
    members_df, edges_df = match_fingerprints(fingerprints_df, threshold, per_tile)
    assert collect_sorted(members_df) == sorted(
        (doc_id, representatives[signatures]) for doc_id, signatures in signature_sets
    )
    assert expected and collect_sorted(edges_df) == sorted(expected)


def test_clusters_match_connected_components(spark, each_join_strategy):
    base_text = generate_article(9, 60)
    edit_chain = itertools.accumulate(
        range(12), lambda text, n: replace_random_words(text, n, 2), initial=base_text
    )
    rows = [
        (n, replace_random_words(generate_article(n % 2, 60), n, n % 7))
        for n in range(50)
    ]
    rows += [*enumerate(edit_chain, 100), *edge_case_rows()]
    signature_sets = [
        (n, reference_spot_signatures(text, SpotSignatureConfig()))
        for n, text in rows
        if n is not None
    ]
    labels = list(range(len(signature_sets)))
    for (i, (_, x)), (j, (_, y)) in itertools.combinations(
        enumerate(signature_sets), 2
    ):
        if len(x & y) / len(x | y) >= 0.8:
            labels = [labels[i] if label == labels[j] else label for label in labels]
    clusters = [
        [n for (n, _), label in zip(signature_sets, labels) if label == doc_label]
        for doc_label in labels
    ]
    expected = sorted(
        (n, min(ids), len(ids)) for (n, _), ids in zip(signature_sets, clusters)
    )
    clusters_df = cluster_fingerprints(
        fingerprint_documents(documents(spark, rows)), sets_per_tile=4
    )
    assert collect_sorted(clusters_df) == expected


def test_large_cluster_is_merged_without_all_pairs_comparison(spark, monkeypatch):
    original_verify = spot_matching._SetIndex.verified
    pair_counts = []

    def count_and_verify(index, pairs_df):
        pair_counts.append(pairs_df.count())
        return original_verify(index, pairs_df)

    monkeypatch.setattr(spot_matching._SetIndex, "verified", count_and_verify)
    rows = [
        (n, replace_random_words(generate_article(1, 200), n, 2)) for n in range(500)
    ]
    clusters_df = cluster_fingerprints(fingerprint_documents(documents(spark, rows)))
    assert collect_sorted(clusters_df) == [(n, 0, len(rows)) for n, _ in rows]
    assert sum(pair_counts) < 4 * len(rows)


def test_fingerprint_ignores_leading_navigation_menu(spark):
    text = generate_article(1, 50)
    rows = [
        (1, text),
        (2, f"Home | News | Contact\n{text}"),
        (3, f"{text} the very end"),
    ]
    result_df = fingerprint_documents(documents(spark, rows)).select(
        "doc_id", "fingerprint"
    )
    (_, original), (_, with_menu), (_, with_suffix) = collect_sorted(result_df)
    assert original == with_menu != with_suffix


def test_similarity_skips_sets_with_size_ratio_below_threshold(spark):
    sets = F.lit([1, 2]), F.lit([1, 2, 3, 4])
    similarities_df = spark.range(1).select(
        *(likeness(*sets, threshold) for threshold in (0, 0.5, 0.6))
    )
    assert collect_sorted(similarities_df) == [(0.5, 0.5, 0.0)]


def test_empty_input_returns_no_rows(spark):
    empty_df = fingerprint_documents(documents(spark, []))
    members_df, edges_df = match_fingerprints(empty_df)
    assert (
        members_df.collect()
        == edges_df.collect()
        == cluster_fingerprints(empty_df).collect()
        == []
    )
