"""Two disjoint feature views of a document, used for co-training.

``content`` covers the text itself: byte frequencies, word frequencies and word repetition.
``metadata`` covers what a crawl records about the page: categorical fields such as the source, plus
size, compression ratio and layout. Each view is a fixed-length float16 vector stored as one binary
value.
"""

import itertools
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitmill.llm.arrays import run_start_mask, owners
from hitmill.llm.columns import map_texts, text_bytes
from hitmill.llm.texts import TextBatch, WordSpans, count_hashes_per_text

FEATURE_VIEWS = ("content", "metadata")

_WORD_BUCKETS = 64
_CATEGORY_BUCKETS = 64
_NUM_KNOTS = 12
# The (min, max) of each metric on a log2 scale; values outside this range are clipped.
_METRIC_RANGES = {
    "bytes": (4, 18),
    "lines": (0, 11),
    "bytes_per_line": (3, 14),
    "longest_line": (3, 14),
    "bytes_per_word": (1.5, 4.25),
    "compression": (0, 2.75),
}
_VIEW_DIMENSIONS = {
    "content": 256 + _WORD_BUCKETS + 3,
    "metadata": _CATEGORY_BUCKETS + _NUM_KNOTS * len(_METRIC_RANGES),
}


def extract_features(docs: DataFrame, categories: Sequence[str]) -> DataFrame:
    """Return ``doc_id`` and both feature views, computed over each full document.

    ``categories`` lists the categorical columns to include in the metadata view.
    """
    buckets = (
        F.pmod(F.hash(F.lit(name), F.col(name)), _CATEGORY_BUCKETS)
        for name in categories
    )
    bucket_array = F.array(*buckets).cast("array<int>")
    views = map_texts(
        _compute_feature_views,
        "content binary, metadata binary",
        text_bytes(),
        bucket_array,
    )
    return docs.select(
        F.col("doc_id").cast("long"),
        *(views[view].alias(view) for view in FEATURE_VIEWS)
    )


def to_feature_matrix(rows: pa.RecordBatch | pa.Table, view: str) -> np.ndarray:
    """Decode one view from ``extract_features`` into a matrix with one row per document."""
    values = np.frombuffer(b"".join(rows[view].to_pylist()), np.float16)
    return values.reshape(len(rows), _VIEW_DIMENSIONS[view]).astype(np.float64)


def _compute_feature_views(texts: TextBatch, categories: pa.Array) -> pa.Array:
    words = WordSpans.of(texts)
    matrices = _compute_content_features(words), _metadata(words, categories)
    columns = [
        pa.array(map(bytes, matrix.astype(np.float16)), pa.binary())
        for matrix in matrices
    ]
    return pa.StructArray.from_arrays(columns, FEATURE_VIEWS)


def _compute_content_features(words: WordSpans) -> np.ndarray:
    texts = words.texts
    text_idx = owners(words.bounds)
    hashes = words.hashes()
    byte_counts = np.stack(
        [np.bincount(data, minlength=256) for data in _split_texts(texts)]
    )
    flat_idx = text_idx * _WORD_BUCKETS + (hashes % _WORD_BUCKETS).view(np.int64)
    word_counts = np.bincount(flat_idx, minlength=len(texts) * _WORD_BUCKETS).reshape(
        len(texts), -1
    )
    row_idx, _, occurrences = count_hashes_per_text(text_idx, hashes)
    max_repeats = np.zeros(len(texts), np.int64)
    np.maximum.at(max_repeats, row_idx, occurrences - 1)
    total_repeats = np.bincount(row_idx, occurrences - 1, len(texts))
    consecutive_repeats = np.bincount(
        text_idx[~run_start_mask(text_idx, hashes)], minlength=len(texts)
    )
    word_stats = np.column_stack(
        [word_counts, max_repeats, total_repeats, consecutive_repeats]
    )
    frequencies = (
        byte_counts / _clamped_lengths(texts.bounds)[:, None],
        word_stats / _clamped_lengths(words.bounds)[:, None],
    )
    return np.sqrt(np.hstack(frequencies))


def _metadata(words: WordSpans, categories: pa.Array) -> np.ndarray:
    texts, codec = words.texts, pa.Codec("zstd", 1)
    lines = WordSpans.of(texts, texts.data == ord("\n"))
    num_bytes = _clamped_lengths(texts.bounds)
    longest_line = np.ones(len(texts), np.int64)
    np.maximum.at(longest_line, owners(lines.bounds), lines.ends - lines.starts)
    metrics = {
        "bytes": num_bytes,
        "lines": _clamped_lengths(lines.bounds),
        "bytes_per_line": num_bytes / _clamped_lengths(lines.bounds),
        "longest_line": longest_line,
        "bytes_per_word": num_bytes / _clamped_lengths(words.bounds),
        "compression": num_bytes
        / [codec.compress(data).size for data in _split_texts(texts)],
    }
    multi_hot = np.zeros((len(texts), _CATEGORY_BUCKETS))
    np.put_along_axis(
        multi_hot, categories.flatten().to_numpy().reshape(len(texts), -1), 1, axis=1
    )
    spline_features = (
        _interpolation_weights(metrics[name], *limits)
        for name, limits in _METRIC_RANGES.items()
    )
    return np.hstack([multi_hot, *spline_features])


def _interpolation_weights(values: np.ndarray, low: float, high: float) -> np.ndarray:
    """Return linear spline weights on the two nearest knots, so a linear model can fit curves."""
    position = (np.log2(values).clip(low, high) - low) / (high - low) * (_NUM_KNOTS - 1)
    return np.maximum(1 - np.abs(position[:, None] - np.arange(_NUM_KNOTS)), 0)


def _clamped_lengths(bounds: np.ndarray) -> np.ndarray:
    return np.maximum(np.diff(bounds), 1)


def _split_texts(texts: TextBatch) -> list[np.ndarray]:
    return [texts.data[start:end] for start, end in itertools.pairwise(texts.bounds)]
