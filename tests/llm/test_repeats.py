"""Test word- and byte-level substring deduplication against brute-force implementations."""

import itertools
import random
import re
from collections import Counter

import duckdb
import numpy as np
import pytest

from hitmill.llm import anchors
from hitmill.llm.anchors import BUCKET_BYTES, SlidingWindows
from hitmill.llm.queries import query_repeated_passages
from hitmill.llm.seed_extend import extend_seeds, remove_repeated_passages
from hitmill.llm.suffix_array import (
    DIFFERENCE_COVER,
    COVER_PERIOD,
    SuffixSorter,
    group_by_prefix,
    remove_repeated_bytes,
)
from hitmill.plans import lineage
from hitmill.plans.catalog import get_equivalent_sql
from hitmill.session import session_settings
from tests.helpers import count_rows, collect_sorted
from tests.llm.corpora import (
    documents,
    replace_random_words,
    edge_case_rows,
    generate_text,
    make_texts,
)

ALL_BUCKETS_SKEWED_THRESHOLD = 0

# AQE would otherwise coalesce small shards into one task, where they would be matched together.
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def corpus():
    passage = generate_text(1, 70)
    base_text = generate_text(2, 400, "es")
    shared_passage_rows = [
        (n, f"{generate_text(n, n)} {passage}\n{generate_text(n + 100, 9)}")
        for n in range(10, 40)
    ]
    near_duplicate_rows = [
        (n, replace_random_words(base_text, n, 6)) for n in range(40, 50)
    ]
    words = generate_text(3, 100).split()
    return [
        *shared_passage_rows,
        *near_duplicate_rows,
        (50, f"{generate_text(50, 50)} between {generate_text(50, 50)}"),
        (51, " ".join(words)),
        (52, "\t \n".join(words[:13])),
        (53, " ".join(words[20:32])),
        (54, generate_text(54, 99)[:150]),
        (55, generate_text(54, 99)[150:300]),
        (56, generate_text(54, 99)[:300]),
        (57, "z" * 201),
        (58, "y" * 200),
        *edge_case_rows(),
    ]


def sliding_windows(tokens, length):
    return [tokens[start : start + length] for start in range(len(tokens) - length + 1)]


def repeat_coverage(tokens, length, is_repeat):
    covered = np.zeros(len(tokens), bool)
    for start, window in enumerate(sliding_windows(tokens, length)):
        if is_repeat(window):
            covered[start : start + length] = True
    return covered


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % COVER_PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(COVER_PERIOD))


@pytest.mark.parametrize("seed", range(12))
def test_sorts_suffixes_with_long_common_prefixes(seed):
    rng = random.Random(seed)
    chunks = [
        bytes(rng.choices(b"\0a\xff"[: seed % 3 + 1], k=rng.randint(1, 300)))
        for _ in "abc"
    ]
    data = b"".join(rng.choices(chunks, k=seed + 1))
    ranges = SuffixSorter(np.frombuffer(data, np.uint8)).sorted_ranges(
        np.arange(len(data)), 64
    )
    assert np.concatenate(list(ranges)).tolist() == sorted(
        range(len(data)), key=lambda i: data[i:]
    )


@pytest.mark.parametrize("anchor_length", [1, 4, 9])
@pytest.mark.parametrize("match", [extend_seeds, group_by_prefix])
def test_windows_share_group_id_iff_equal(match, anchor_length):
    rng = random.Random(0)
    word_level = match is extend_seeds
    texts = [
        " ".join(rng.choices(["a", "b", "b" * 9], k=rng.randrange(90)))
        for _ in range(200)
    ]
    sequences = (tuple(text.split()) if word_level else text for text in texts)
    windows = [window for tokens in sequences for window in sliding_windows(tokens, 9)]
    group_ids = match(
        SlidingWindows(make_texts(texts), 9, anchor_length, word_level)
    ).tolist()
    assert (
        len(set(zip(group_ids, windows, strict=True)))
        == len(set(group_ids))
        == len(set(windows))
    )


@pytest.mark.parametrize("bucket_bytes", [BUCKET_BYTES, ALL_BUCKETS_SKEWED_THRESHOLD])
def test_repeated_passages_go_from_all_but_the_earliest_document(spark, bucket_bytes):
    rows = [(doc_id, tuple((text or "").encode().split())) for doc_id, text in corpus()]
    first_doc_ids, expected = {}, Counter()
    for doc_id, words in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        removed_mask = repeat_coverage(
            words, 13, lambda window: first_doc_ids.setdefault(window, doc_id) != doc_id
        )
        kept_text = b" ".join(itertools.compress(words, ~removed_mask)).decode()
        expected[doc_id, len(words), removed_mask.sum(), kept_text, "extra"] += 1
    result_df = remove_repeated_passages(
        documents(spark, corpus()), bucket_bytes=bucket_bytes
    )
    columns = "doc_id", "n_words", "n_removed", "kept_text", "id"
    assert count_rows(result_df.select(*columns)) == expected


@pytest.mark.parametrize("bucket_bytes", [BUCKET_BYTES, ALL_BUCKETS_SKEWED_THRESHOLD])
def test_repeated_bytes_go_everywhere(spark, bucket_bytes):
    rows = [(doc_id, (text or "").encode()) for doc_id, text in corpus()]
    window_counts = Counter(w for _, data in rows for w in sliding_windows(data, 200))
    expected = Counter()
    for doc_id, data in rows:
        removed_mask = repeat_coverage(
            data, 200, lambda window: window_counts[window] > 1
        )
        span_boundaries = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        )
        expected[
            doc_id,
            bytes(itertools.compress(data, ~removed_mask)),
            tuple(span_boundaries),
        ] += 1
    result_rows = remove_repeated_bytes(
        documents(spark, corpus()), bucket_bytes=bucket_bytes
    ).collect()
    assert (
        Counter(
            (r.doc_id, bytes(r.kept_bytes), sum(r.removed, ())) for r in result_rows
        )
        == expected
    )


@pytest.mark.parametrize(
    "compare",
    [
        test_repeated_passages_go_from_all_but_the_earliest_document,
        test_repeated_bytes_go_everywhere,
    ],
)
def test_finds_repeats_across_shards_in_different_tasks(spark, compare):
    with session_settings(spark, NO_COALESCE_CONF):
        compare(spark, ALL_BUCKETS_SKEWED_THRESHOLD)


def test_whole_characters_preserves_utf8_boundaries(spark):
    docs_df = documents(
        spark, [(1, f"é{generate_text(1, 60)}é"), (2, f"©{generate_text(1, 60)}è")]
    )
    result_df = remove_repeated_bytes(docs_df, whole_characters=True)
    assert collect_sorted(result_df.select(result_df.kept_bytes.cast("string"))) == [
        ("©è",),
        ("éé",),
    ]


@pytest.mark.parametrize("remove", [remove_repeated_passages, remove_repeated_bytes])
def test_empty_input_returns_no_rows(spark, remove):
    assert remove(documents(spark, [])).collect() == []


@pytest.mark.parametrize("remove", [remove_repeated_passages, remove_repeated_bytes])
def test_broadcasts_only_skewed_bucket_ids(spark, remove, monkeypatch, capsys):
    original_stored = lineage._stored

    def explain_and_store(df, path):
        df.explain()
        return original_stored(df, path)

    monkeypatch.setattr(lineage, "_stored", explain_and_store)
    remove(documents(spark, corpus()), bucket_bytes=2_000).explain()
    join_keys = re.findall(r"BroadcastHashJoin \[(.*?)\]", capsys.readouterr().out)
    assert {re.sub(r"#\w+", "", key) for key in join_keys} == {"id"}


def test_common_passage_is_reshuffled_per_shard_not_per_document(spark, monkeypatch):
    original_excerpts = anchors._excerpts
    excerpt_counts = []

    def extract_and_count_excerpts(texts_df, positions_df):
        excerpt_counts.append(
            (excerpts_df := original_excerpts(texts_df, positions_df)).count()
        )
        return excerpts_df

    monkeypatch.setattr(anchors, "_excerpts", extract_and_count_excerpts)
    passage = " ".join(f"common{n}" for n in range(30))
    unique_texts = [
        " ".join(f"own{doc_id}.{n}" for n in range(8)) for doc_id in range(1_000)
    ]
    docs_df = documents(
        spark,
        [(n, f"{words} {passage} {words}") for n, words in enumerate(unique_texts)],
    )
    with session_settings(spark, NO_COALESCE_CONF):
        result_df = remove_repeated_passages(docs_df, bucket_bytes=20_000).select(
            "doc_id", "n_removed"
        )
    assert collect_sorted(result_df) == [
        (0, 0),
        *((n, 30) for n in range(1, len(unique_texts))),
    ]
    assert 0 < excerpt_counts[1] < len(unique_texts) / 10


def test_repeated_passages_query_matches_equivalent_sql(spark, data_root):
    data_dir = data_root / "sf0.001"
    with duckdb.connect() as connection:
        connection.read_parquet(str(data_dir / "documents.parquet")).create_view(
            "documents"
        )
        expected = connection.sql(
            get_equivalent_sql(query_repeated_passages)
        ).fetchall()
    assert collect_sorted(query_repeated_passages(spark, str(data_dir))) == sorted(
        expected
    )
