"""Test ProbMinHash and near-duplicate clustering against exact probability Jaccard similarity."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest

from hitmill.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from hitmill.llm.probminhash import Shingles
from tests.helpers import count_rows, collect_sorted
from tests.llm.corpora import (
    documents,
    replace_random_words,
    edge_case_rows,
    generate_text,
    make_texts,
)


def shingle_weights(text, size=5):
    words = (text or "").encode().split()
    counts = Counter(
        tuple(words[n : n + size]) for n in range(max(len(words) - size + 1, 1))
    )
    return Counter(
        {shingle: 1 + math.log(count) for shingle, count in counts.items() if shingle}
    )


def probability_jaccard(x, y):
    shared = x.keys() & y.keys()
    return sum(1 / sum(max(x[j] / x[i], y[j] / y[i]) for j in {*x, *y}) for i in shared)


def test_signatures_estimate_similarity_and_upper_bounds_hold():
    rng = random.Random(0)
    texts = [
        " ".join(rng.choices("abcdefg", range(1, 8), k=size))
        for size in (1, 9, 40, 80, 900)
    ]
    shingles = Shingles.of(make_texts(texts), 2)
    signatures = shingles.signatures(4096)
    upper_bounds = shingles.similarity_ceilings()
    for i, j in itertools.combinations(range(len(texts)), 2):
        exact = probability_jaccard(
            shingle_weights(texts[i], 2), shingle_weights(texts[j], 2)
        )
        assert shingles.similarity(i, j) == pytest.approx(exact)
        assert np.mean(signatures[i] == signatures[j]) == pytest.approx(exact, abs=0.03)
        assert upper_bounds[i, j] >= exact - 1e-5


def test_signature_is_independent_of_batch():
    texts = ["one", "", generate_text(1, 30), generate_text(2, 3000)]
    unbatched = [Shingles.of(make_texts([text]), 5).signatures(120) for text in texts]
    assert np.array_equal(
        np.vstack(unbatched), Shingles.of(make_texts(texts), 5).signatures(120)
    )


@pytest.mark.parametrize(
    "likeness", [SimilarityConfig(), SimilarityConfig(block_bytes=6000)]
)
def test_clusters_match_connected_components(spark, likeness):
    edit_chain = itertools.accumulate(
        range(8),
        lambda text, n: replace_random_words(text, n, 1),
        initial=generate_text(1, 70),
    )
    rows = [
        *enumerate(edit_chain),
        *(
            (n, replace_random_words(generate_text(2, 70), n, n % 4))
            for n in range(10, 40)
        ),
        *(
            (n, f"{generate_text(3, 50)} {generate_text(n, n - 38)}")
            for n in range(40, 60)
        ),
        *[(60, "too short"), (61, "too\nshort "), (62, "too short too")],
        *edge_case_rows(),
    ]
    weights = [shingle_weights(text) for _, text in rows]
    labels = np.arange(len(rows))
    for i, j in itertools.combinations(range(len(rows)), 2):
        is_exact_duplicate = (rows[i][1] or "") == (rows[j][1] or "")
        if (
            is_exact_duplicate
            or probability_jaccard(weights[i], weights[j]) >= 0.8 - 1e-9
        ):
            labels[labels == labels[j]] = labels[i]
    expected = Counter()
    for (doc_id, _), label in zip(rows, labels):
        member_ids = [rows[n][0] for n in np.flatnonzero(labels == label)]
        expected[
            doc_id,
            min((n for n in member_ids if n is not None), default=None),
            len(member_ids),
        ] += 1
    assert (
        count_rows(cluster_near_duplicates(documents(spark, rows), likeness))
        == expected
    )


def test_deduplication_keeps_one_row_per_cluster_and_all_columns(spark):
    text = generate_text(1, 200)
    rows = [
        (2, text),
        (2, text),
        (3, replace_random_words(text, 0, 1)),
        (None, "alone"),
        (4, None),
        (5, ""),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted(deduplicated_df.select("doc_id", "text")) == [
        (None, "alone"),
        (2, text),
        (4, None),
    ]


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []
