"""Test query metrics and digests on the sample data against plain Python implementations."""

import hashlib
import itertools
import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from hitmill.llm import queries
from hitmill.llm.tokenizer import resolve_tokenizer_path
from tests.helpers import collect_sorted


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def texts(folder):
    docs = pq.read_table(f"{folder}/documents.parquet").to_pylist()
    return {doc["doc_id"]: doc["text"] or "" for doc in docs}


def shingle_weights(text):
    words = text.encode().split()
    counts = Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )
    return Counter({shingle: 1 + math.log(count) for shingle, count in counts.items()})


def probability_jaccard(left, right):
    if left.keys().isdisjoint(right):
        return 0.0
    x, y = np.array(
        [(left[shingle], right[shingle]) for shingle in left.keys() | right.keys()]
    ).T
    return sum(1 / np.maximum(x / x[i], y / y[i]).sum() for i in np.flatnonzero(x * y))


def covers_range_exactly(chunks, start_column, length):
    ranges = (
        range(chunk[start_column], chunk[start_column] + chunk.length)
        for chunk in chunks
    )
    return sorted(itertools.chain.from_iterable(ranges)) == list(range(length))


def test_counts_repeated_bytes_and_hashes_remaining_bytes(spark, folder, texts):
    encoded = {doc_id: text.encode() for doc_id, text in texts.items()}
    window_counts = Counter(
        data[n : n + 200] for data in encoded.values() for n in range(len(data) - 199)
    )
    expected = []
    for doc_id, data in sorted(encoded.items()):
        removed_mask = np.zeros(len(data), bool)
        for start in range(len(data) - 199):
            if window_counts[data[start : start + 200]] > 1:
                removed_mask[start : start + 200] = True
        span_count = np.diff(removed_mask, prepend=False, append=False).sum() // 2
        digest = hashlib.sha256(
            bytes(itertools.compress(data, ~removed_mask))
        ).hexdigest()
        expected.append((doc_id, len(data), removed_mask.sum(), span_count, digest))
    assert any(0 < removed < size for _, size, removed, *_ in expected)
    assert collect_sorted(queries.query_repeated_bytes(spark, folder)) == expected


def test_chunks_cover_every_token_once_and_fill_sequences(spark, folder, texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.TOKENIZER_FILENAME))
    by_document = defaultdict(list)
    by_sequence = defaultdict(list)
    for chunk in queries.query_packed_sequences(spark, folder).collect():
        by_document[chunk.doc_id].append(chunk)
        by_sequence[chunk.sequence_id].append(chunk)
    assert by_document.keys() == texts.keys()
    for doc_id, chunks in by_document.items():
        encoded = tokenizer.encode(texts[doc_id], add_special_tokens=False)
        ids = np.array([*encoded.ids, queries.EOS_TOKEN_ID], "<u4")
        assert covers_range_exactly(chunks, "start", len(ids))
        for chunk in chunks:
            checksum = zlib.crc32(ids[chunk.start : chunk.start + chunk.length])
            assert (chunk.ids_crc32, chunk.doc_tokens) == (checksum, len(ids))
    sequence_lengths = [
        sum(chunk.length for chunk in chunks) for chunks in by_sequence.values()
    ]
    assert all(
        covers_range_exactly(chunks, "offset", n)
        for chunks, n in zip(by_sequence.values(), sequence_lengths)
    )
    assert max(sequence_lengths) <= 4096 and np.mean(sequence_lengths) >= 0.95 * 4096


def test_clusters_match_all_pairs_comparison(spark, folder, texts):
    weights = {doc_id: shingle_weights(text) for doc_id, text in texts.items()}
    clusters = {doc_id: {doc_id} for doc_id in texts}
    for left_id, right_id in itertools.combinations(texts, 2):
        if (
            right_id not in clusters[left_id]
            and probability_jaccard(weights[left_id], weights[right_id]) >= 0.8
        ):
            merged = clusters[left_id] | clusters[right_id]
            clusters |= dict.fromkeys(merged, merged)
    assert any(
        len({texts[doc_id] for doc_id in members}) > 1 for members in clusters.values()
    )
    expected = sorted(
        (doc_id, min(members), len(members)) for doc_id, members in clusters.items()
    )
    assert collect_sorted(queries.query_near_duplicates(spark, folder)) == expected
