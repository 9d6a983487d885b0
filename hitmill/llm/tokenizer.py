"""Batch text encoding and decoding using a byte-level BPE tokenizer file.

Texts are split into chunks, mostly single words, whose boundaries no token can span. Only the
distinct chunks of a batch are encoded in Python; their ids are then copied to every occurrence.
"""

import json
import os
import re
from array import array
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers

from hitmill.llm.arrays import counts_to_offsets
from hitmill.llm.backtracking import BacktrackingEncoder
from hitmill.llm.texts import TextBatch, to_list_array

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
MAX_CACHE_BYTES = 24 << 20

# Default split pattern of the ByteLevel pre-tokenizer, used when the file does not define one.
_BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# (normalizers, pre-tokenizers, decoders) for lossless and word-only tokenizers, respectively.
_SUPPORTED_PIPELINES = (
    ([], ["ByteLevel"], ["ByteLevel"]),
    (["NFC", "Replace", "Lowercase"], ["Split", "ByteLevel"], []),
)
_UNSUPPORTED_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
# Printable Latin characters, which all Unicode versions normalize and classify identically.
_PLAIN_CHARACTERS = "\t\n\r" + "".join(
    map(chr, [*range(0x20, 0x7F), *range(0xA1, 0x250)])
)
_END_OF_WORD = chr(256)
_SENTENCE_PUNCTUATION = ".,;:!?"


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ[TOKENIZER_DIR_ENV_VAR], name)


class Encoder:
    """BPE encoder that matches the ``tokenizers`` library with ``add_special_tokens=False``."""

    def __init__(self, path: str) -> None:
        config = _read_config(path)
        model = config["model"]
        tokenizer = tokenizers.Tokenizer.from_file(path)
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        split = _steps(config["pre_tokenizer"])[0].get(
            "pattern", {"Regex": _BYTE_LEVEL_PATTERN}
        )
        self._pattern = regex.compile(split["Regex"])
        self._specials = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._specials, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        plain_chars = set(_PLAIN_CHARACTERS) - {
            special[0] for special in self._specials
        }
        self._unusual = re.compile(f"[^{re.escape(''.join(sorted(plain_chars)))}]")
        punctuation = set(_SENTENCE_PUNCTUATION).difference(*self._specials)
        self._is_mark = np.array([chr(byte) in punctuation for byte in range(256)])
        self._to_bytes = _build_byte_decoder()

        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        base_ids = {
            vocab[chr(symbol) + end]
            for symbol in self._to_bytes
            for end in ("", suffix)
        }
        merge_order_ids = [max(base_ids), *(merged_id for _, _, merged_id in merges)]
        if merge_order_ids != sorted(set(merge_order_ids)):
            raise ValueError(f"the ids in {path} do not follow the order of its merges")
        bpe_ids = base_ids | set(merge_order_ids)
        id_to_token = {}
        for token, token_id in vocab.items():
            if token_id in bpe_ids:
                stem = token.removesuffix(suffix)
                id_to_token[token_id] = stem.translate(
                    self._to_bytes
                ) + _END_OF_WORD * (stem != token)
        self._words = BacktrackingEncoder(
            id_to_token, merges, _END_OF_WORD if suffix else ""
        )

    def with_memory(
        self, cache_bytes: int = MAX_CACHE_BYTES
    ) -> Callable[[TextBatch], pa.Array]:
        """Return a function that encodes texts to id lists, caching ``cache_bytes`` of chunks."""
        cache = _ArrowCache(self._encode_chunk, cache_bytes)

        def encode_texts(texts: TextBatch) -> pa.Array:
            boundaries = _find_chunk_boundaries(texts, self._is_mark)
            chunks = TextBatch(texts.data, boundaries).to_arrow().dictionary_encode()
            ids = TextBatch.of(cache.results(chunks.dictionary).take(chunks.indices))
            offsets = ids.bounds[np.searchsorted(boundaries, texts.bounds)] // 4
            return to_list_array(offsets, ids.data.view(np.int32))

        return encode_texts

    def _encode_chunk(self, chunk_bytes: bytes) -> bytes:
        chunk = chunk_bytes.decode(errors="replace")
        ids = array("i")
        if self._unusual.search(chunk):
            return self._encode_unusual(chunk)
        for word in self._pattern.findall(
            chunk if self._normalizer is None else chunk.lower()
        ):
            ids.fromlist(self._words.encode(word.encode().decode("latin-1")))
        return ids.tobytes()

    def _encode_unusual(self, chunk: str) -> bytes:
        """Encode a chunk that may contain special tokens or characters outside plain Latin text.

        Normalization and splitting are delegated to ``tokenizers``, since the result depends on
        its Unicode tables.
        """
        ids = array("i")
        for part in self._special.split(chunk):
            if part in self._specials:
                ids.append(self._specials[part])
                continue
            normalized = (
                self._normalizer.normalize_str(part)
                if self._normalizer is not None
                else part
            )
            for word, _ in self._splitter.pre_tokenize_str(normalized):
                ids.extend(self._words.encode(word.translate(self._to_bytes)))
        return ids.tobytes()


class Decoder:
    """Decodes token ids to text using a lookup table of each token's byte offset."""

    def __init__(self, path: str) -> None:
        config = _read_config(path)
        byte_decoder = _build_byte_decoder()
        # If the file defines no decoder, the raw token strings are joined with spaces.
        use_raw_tokens = config["decoder"] is None
        self._separator = b" " if use_raw_tokens else b""
        id_to_bytes = {
            token_id: (
                token.encode()
                if use_raw_tokens
                else token.translate(byte_decoder).encode("latin-1")
            )
            for token, token_id in config["model"]["vocab"].items()
        }
        id_to_bytes |= {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        entries = [
            id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)
        ]
        offsets = counts_to_offsets(np.array([len(entry) for entry in entries]))
        self._table = TextBatch(np.frombuffer(b"".join(entries), np.uint8), offsets)

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each id list to bytes. Null lists are empty; null and unknown ids are skipped."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        offsets = counts_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        invalid_indices = np.flatnonzero(
            (flat_ids < 0) | (flat_ids >= len(self._table))
        )
        tokens = self._table.to_arrow().take(np.delete(flat_ids, invalid_indices))
        token_lists = to_list_array(
            offsets - np.searchsorted(invalid_indices, offsets), tokens
        )
        return pc.binary_join(token_lists, pa.scalar(self._separator))


class _ArrowCache:
    """Memoizes a function in Arrow arrays, which use a fraction of the memory of a dict.

    When the cache exceeds ``limit`` bytes, the newer half is evicted, since frequent keys tend to
    be seen early.
    """

    def __init__(self, compute: Callable[[bytes], bytes], limit: int) -> None:
        self._compute, self._limit = compute, limit
        self._keys = self._values = pa.array([], pa.binary())

    def results(self, keys: pa.Array) -> pa.Array:
        """Return the result for each key, computing cache misses. ``keys`` must be distinct."""
        key_indices = pc.index_in(self._keys, keys)
        cache_indices = np.full(len(keys), -1)
        cache_indices[key_indices.drop_null().to_numpy()] = np.flatnonzero(
            key_indices.is_valid()
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._keys) + np.arange(len(misses))
        new_keys = keys.take(misses)
        new_values = pa.array(
            [self._compute(key) for key in new_keys.to_pylist()], pa.binary()
        )
        self._keys = pa.concat_arrays([self._keys, new_keys])
        self._values = pa.concat_arrays([self._values, new_values])
        results = self._values.take(cache_indices)
        while len(self._keys) and self._keys.nbytes + self._values.nbytes > self._limit:
            half = len(self._keys) // 2
            self._keys, self._values = self._keys[:half], self._values[:half]
        return results


def _find_chunk_boundaries(texts: TextBatch, is_punctuation: np.ndarray) -> np.ndarray:
    """Return the offsets of text boundaries, whitespace runs and punctuation after a letter."""
    is_space, data = texts.is_space(), texts.data
    is_boundary = np.append(is_space, True)
    is_boundary[1:] &= ~is_space
    # A multi-byte character with one of these UTF-8 lead bytes may also be whitespace.
    is_boundary[2:] &= data[:-1] != 0xC2
    is_boundary[3:] &= data[:-2] - np.uint8(0xE1) > 2
    is_boundary[1:-1] |= is_punctuation[data[1:]] & (
        data[:-1] - np.uint8(ord("a")) < 26
    )
    is_boundary[texts.bounds] = True
    return np.flatnonzero(is_boundary)


def _read_config(path: str) -> dict:
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    stages = [
        _steps(config[stage]) for stage in ("normalizer", "pre_tokenizer", "decoder")
    ]
    pipeline = tuple([step["type"] for step in steps] for steps in stages)
    model = config["model"]
    options = [model.get(name) for name in _UNSUPPORTED_OPTIONS]
    options += [step.get("add_prefix_space") for step in stages[1]]
    if (
        model.get("type") != "BPE"
        or pipeline not in _SUPPORTED_PIPELINES
        or any(options)
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return config


def _steps(stage: dict | None) -> list[dict]:
    return (
        []
        if stage is None
        else stage.get("normalizers") or stage.get("pretokenizers") or [stage]
    )


def _build_byte_decoder() -> dict[int, int]:
    """Map byte-level BPE code points back to bytes.

    Printable bytes map to themselves; the rest are assigned consecutive code points from U+0100.
    """
    printable = [byte for byte in range(33, 256) if chr(byte).isprintable()]
    non_printable = [byte for byte in range(256) if byte not in printable]
    return {byte: byte for byte in printable} | dict(enumerate(non_printable, 256))
