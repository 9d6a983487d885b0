"""Passage-level deduplication against earlier documents, using seed-and-extend matching.

Documents are joined on anchors selected by winnowing. All occurrences of an anchor (its seeds) are
then extended together, one word at a time in both directions, and split into separate groups where
their words differ. The cost scales with the number of seeds rather than the number of seed pairs.
Matches that reach the length threshold are merged into maximal repeats.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from hitmill.llm.anchors import (
    BUCKET_BYTES,
    SPANS_TYPE,
    RepeatSearchConfig,
    SlidingWindows,
    document_key,
    merge_spans,
    find_repeated_spans,
)
from hitmill.llm.arrays import counts_to_offsets, owners
from hitmill.llm.columns import map_texts, text_bytes, with_lookup_columns
from hitmill.llm.texts import TextBatch, WordSpans, to_list_array

_REMOVAL_RESULT_TYPE = (
    f"kept binary, n_words long, n_removed long, repeats {SPANS_TYPE}"
)


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 13,
    anchor_words: int = 6,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Remove passages of at least ``min_words`` words that occur in a document with a smaller id.

    Adds ``kept_text`` (the remaining words joined by single spaces), ``n_words``, ``n_removed`` and
    ``repeats`` (the byte ranges of the maximal repeats in ``text``). Words are split on ASCII
    whitespace and compared exactly, and repeats are detected on the original input.
    ``anchor_words`` and ``bucket_bytes`` (the maximum amount of text collected per anchor in a
    task) only affect performance.

    Null text is treated as empty, and null ids sort last. Rows with the same id are not
    deduplicated against each other, and each gets a result. Long texts are never truncated.
    """
    config = RepeatSearchConfig(
        min_words, anchor_words, True, extend_seeds, bucket_bytes
    )

    def build_output_columns(found: Column) -> dict[str, Column]:
        result = map_texts(
            _remove_word_spans, _REMOVAL_RESULT_TYPE, text_bytes(), found["spans"]
        )
        stats = {name: result[name] for name in ("n_words", "n_removed", "repeats")}
        return {"kept_text": result["kept"].cast("string"), **stats}

    spans = find_repeated_spans(docs, config, spare_first=True)
    return with_lookup_columns(docs, spans, document_key(), build_output_columns)


def extend_seeds(windows: SlidingWindows) -> np.ndarray:
    """Assign group ids so that two windows share an id if and only if their words are equal.

    Two windows are equal if their seeds match, have the same offset within the window, and remain
    in the same group after being extended to the window's left and right boundaries.
    """
    seeds, words = windows.seeds(), windows.words
    encoded_words = words.take(np.arange(len(words.starts))).dictionary_encode()
    word_ids = encoded_words.indices.to_numpy()

    def extend_groups(group_ids: np.ndarray, offset: int) -> np.ndarray:
        next_word_ids = word_ids.take(seeds.position + offset, mode="clip")
        return _factorize(group_ids * len(encoded_words.dictionary) + next_word_ids)

    seed_groups = np.zeros(len(seeds.position), np.int64)
    for offset in range(windows.anchor_length):
        seed_groups = extend_groups(seed_groups, offset)
    left_groups = [seed_groups]
    right_groups = [seed_groups]
    max_extension = windows.length - windows.anchor_length
    for step in range(max_extension):
        left_groups.append(extend_groups(left_groups[-1], -1 - step))
        right_groups.append(
            extend_groups(right_groups[-1], windows.anchor_length + step)
        )

    seed_idx = owners(counts_to_offsets(seeds.stop - seeds.first))
    seed_offsets = seeds.position[seed_idx] - windows.positions()
    left = np.stack(left_groups)[seed_offsets, seed_idx]
    right = np.stack(right_groups)[max_extension - seed_offsets, seed_idx]
    return _factorize(
        (left * len(seed_groups) + right) * (max_extension + 1) + seed_offsets
    )


def _factorize(keys: np.ndarray) -> np.ndarray:
    return np.unique(keys, return_inverse=True)[1]


def _remove_word_spans(texts: TextBatch, found: pa.Array) -> pa.Array:
    words = WordSpans.of(texts)
    repeats = merge_spans(texts, found)
    kept_indices = np.flatnonzero(repeats.outside(len(texts.data))[words.starts])
    kept_bounds = np.searchsorted(kept_indices, words.bounds)
    fields = {
        "kept": pc.binary_join(
            to_list_array(kept_bounds, words.take(kept_indices)), pa.scalar(b" ")
        ),
        "n_words": np.diff(words.bounds),
        "n_removed": np.diff(words.bounds - kept_bounds),
        "repeats": repeats.to_arrow(texts),
    }
    return pa.record_batch(fields).to_struct_array()
