"""Test encoding and decoding against the tokenizers library, and that packing is lossless."""

import hashlib
import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hitmill.llm.backtracking import BacktrackingEncoder
from hitmill.llm.bpe import decode_documents, encode_documents
from hitmill.llm.packing import (
    TOKEN_ID_DTYPE,
    HarmonicPacker,
    DocumentChunk,
    pack_documents,
)
from hitmill.llm.queries import TOKENIZER_FILENAME, query_token_round_trip
from hitmill.llm.tokenizer import Decoder, Encoder, resolve_tokenizer_path
from tests.helpers import collect_sorted
from tests.llm.corpora import documents, edge_case_rows, generate_text, make_texts

FRAGMENTS = [
    *"aAsStT'!.,;<|1½²İıΣßǅ😀日 \t\n\r\x0b",
    *"\0\x1c\x85\xa0\xad\u0301\u037e\u2003\u2028\u212a\u3000\ufeff",
    *[
        "  ",
        "'re",
        "'LL",
        "the",
        "</w>",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
    ],
]


@pytest.fixture(scope="module", params=[TOKENIZER_FILENAME, "byte_bpe_50k.json"])
def assert_as_library(request):
    path = resolve_tokenizer_path(request.param)
    encode = Encoder(path).with_memory()
    decoder = Decoder(path)
    reference = Tokenizer.from_file(path)

    def assert_matches_reference(texts):
        expected = [
            encoding.ids
            for encoding in reference.encode_batch(texts, add_special_tokens=False)
        ]
        ids = encode(make_texts(texts))
        assert ids.to_pylist() == expected
        decoded = [data.decode() for data in decoder.decode(ids).to_pylist()]
        assert decoded == reference.decode_batch(expected, skip_special_tokens=False)

    return assert_matches_reference


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER_FILENAME))


def test_encode_and_decode_match_library_on_edge_cases(assert_as_library):
    rng = random.Random(0)
    assert_as_library(
        ["".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(5000)]
    )
    assert_as_library(
        [f"a{chr(code)}b {chr(code)} 1{chr(code)}!" for code in range(0x300)]
    )
    assert_as_library(
        [text or "" for _, text in edge_case_rows()]
        + [generate_text(1, 9000).replace(" ", "")]
    )


@settings(max_examples=200)
@given(st.lists(st.text(), min_size=1))
def test_encode_and_decode_match_library_on_arbitrary_text(assert_as_library, texts):
    assert_as_library(texts)


@pytest.mark.parametrize("memo_bytes", [0, 3000])
def test_cache_overflow_does_not_change_token_ids(library, memo_bytes):
    encode = Encoder(resolve_tokenizer_path(TOKENIZER_FILENAME)).with_memory(memo_bytes)
    for text in ["", *(generate_text(seed % 3, 200) for seed in range(7)), ""]:
        expected = library.encode(text, add_special_tokens=False).ids
        assert encode(make_texts([text])).to_pylist() == [expected]


@pytest.mark.parametrize("seed", range(20))
def test_backtracking_matches_standard_bpe_on_random_merge_tables(seed):
    rng = random.Random(seed)
    vocab = ["a", "b"]
    merges = []
    while len(vocab) < 16:
        left, right = rng.choices(range(len(vocab)), k=2)
        if (token := vocab[left] + vocab[right]) not in vocab and len(token) < 6:
            merges.append((left, right, len(vocab)))
            vocab.append(token)
    encoder = BacktrackingEncoder(dict(enumerate(vocab)), merges, "")
    merge_table = {(left, right): merged_id for left, right, merged_id in merges}
    for word in itertools.product([0, 1], repeat=9):
        ids = list(word)
        while candidates := [
            (merge_table[p], n)
            for n, p in enumerate(zip(ids, ids[1:]))
            if p in merge_table
        ]:
            merged_id, position = min(candidates)
            ids[position : position + 2] = [merged_id]
        assert encoder.encode("".join(vocab[symbol] for symbol in word)) == ids


def test_decoder_skips_null_and_unknown_ids():
    ids = pa.array([[0, None, -1, 10**6, 1], None, []], pa.list_(pa.int32()))
    assert Decoder(resolve_tokenizer_path(TOKENIZER_FILENAME)).decode(
        ids
    ).to_pylist() == [b'! "', b"", b""]


def test_lossless_vocabulary_round_trips_text(spark):
    path = resolve_tokenizer_path("byte_bpe_50k.json")
    decoded = decode_documents(
        encode_documents(documents(spark, edge_case_rows()), path), path
    ).collect()
    expected = Counter((doc_id, text or "") for doc_id, text in edge_case_rows())
    assert Counter((row.doc_id, row.decoded) for row in decoded) == expected


def test_round_trip_query_digests_match_library(spark, data_root, library):
    expected = []
    for doc in pq.read_table(data_root / "sf0.001" / "documents.parquet").to_pylist():
        ids = library.encode(doc["text"] or "", add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), library.decode(ids, skip_special_tokens=False)
        digests = (hashlib.sha256(text.encode()).hexdigest() for text in texts)
        expected.append((doc["doc_id"], len(ids), *digests))
    assert collect_sorted(
        query_token_round_trip(spark, str(data_root / "sf0.001"))
    ) == sorted(expected)


def test_size_class_determines_chunks_per_sequence():
    packer = HarmonicPacker(capacity=60, classes=4, max_waste=1.0)
    chunks = (
        DocumentChunk(0, size, 0, np.zeros(size))
        for size in [25, 17, 40, 20, 30, 16, 5, 14]
    )
    closed_sequences = [sequence for chunk in chunks for sequence in packer.add(chunk)]
    lengths = [
        [len(chunk.ids) for chunk in sequence]
        for sequence in [*closed_sequences, *packer.finish()]
    ]
    assert lengths == [[40], [25, 30], [17, 20, 16], [5, 14]]


def test_packing_includes_every_token_once_with_low_padding(spark, library):
    rows = [
        (n, generate_text(n, int(1.03**n % 400))) for n in range(400)
    ] + edge_case_rows()
    chunks = pack_documents(
        documents(spark, rows), resolve_tokenizer_path(TOKENIZER_FILENAME), 2, 512
    ).collect()
    expected = Counter()
    actual = Counter()
    sequence_lengths = defaultdict(int)
    for doc_id, text in rows:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        expected.update((doc_id, len(ids), *entry) for entry in enumerate(ids))
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        ids = np.frombuffer(chunk.ids, TOKEN_ID_DTYPE).tolist()
        assert (
            0 < chunk.length == len(ids)
            and chunk.offset == sequence_lengths[chunk.sequence_id]
        )
        sequence_lengths[chunk.sequence_id] += chunk.length
        actual.update(
            (chunk.doc_id, chunk.doc_tokens, *entry)
            for entry in enumerate(ids, chunk.start)
        )
    assert actual == expected
    assert max(sequence_lengths.values()) <= 512 and sum(
        sequence_lengths.values()
    ) > 0.97 * 512 * len(sequence_lengths)


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    path = resolve_tokenizer_path(TOKENIZER_FILENAME)
    assert encode_documents(empty_df, path).collect() == []
    assert pack_documents(empty_df, path, 2).collect() == []
