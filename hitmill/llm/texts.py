"""Executor-side text batches: flat byte buffers, split into chunks to bound memory usage."""

import itertools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hitmill.llm.arrays import (
    GOLDEN_RATIO_64,
    counts_to_offsets,
    run_start_mask,
    mix64,
    concat_ranges,
)

Batches = Iterable[pa.RecordBatch]

CHUNK_BYTES = 1 << 20

# Fixed overhead added to each row's text size, which also caps the number of rows per chunk.
_ROW_OVERHEAD_BYTES = 64
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


@dataclass(frozen=True)
class TextBatch:
    """Texts in one contiguous buffer: text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Self:
        """Create a view of a binary Arrow column, which must not contain nulls."""
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def to_arrow(self) -> pa.Array:
        """Convert the texts to a binary Arrow column."""
        buffers = [
            None,
            pa.py_buffer(self.bounds.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)

    def is_space(self) -> np.ndarray:
        """Return a mask of the ASCII whitespace bytes: space, and tab through carriage return."""
        return (self.data == 32) | (self.data - np.uint8(9) < 5)


@dataclass(frozen=True)
class WordSpans:
    """Byte ranges of the words in ``texts``; text ``i``'s words start at index ``bounds[i]``."""

    texts: TextBatch
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: TextBatch, is_delimiter: np.ndarray | None = None) -> Self:
        """Split texts into words at the bytes marked in ``is_delimiter`` (default: whitespace)."""
        is_delimiter = texts.is_space() if is_delimiter is None else is_delimiter
        in_word = ~is_delimiter
        after_delimiter = np.append(True, is_delimiter)
        before_delimiter = np.append(is_delimiter, True)
        after_delimiter[texts.bounds] = before_delimiter[texts.bounds] = True
        starts = np.flatnonzero(in_word & after_delimiter[:-1])
        ends = np.flatnonzero(in_word & before_delimiter[1:]) + 1
        return cls(texts, starts, ends, np.searchsorted(starts, texts.bounds))

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, reading the entire word in 8-byte blocks."""
        blocks = sliding_int64_view(self.texts.data, "<u8")
        lengths = self.ends - self.starts
        acc = blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        acc += lengths.view(np.uint64) * GOLDEN_RATIO_64
        long_words = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, tail_counts)
        offsets = 8 * concat_ranges(1, tail_counts)
        tail_blocks = (
            blocks[self.starts[word_idx] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
        )
        tail_blocks += offsets.view(np.uint64) * GOLDEN_RATIO_64
        acc[long_words] += np.add.reduceat(
            mix64(tail_blocks), counts_to_offsets(tail_counts)[:-1]
        )
        return mix64(acc)

    def take(self, indices: np.ndarray) -> pa.Array:
        """Return the words at ``indices`` as a binary Arrow column."""
        offsets = np.append(
            np.column_stack([self.starts, self.ends]), len(self.texts.data)
        )
        return TextBatch(self.texts.data, offsets).to_arrow().take(2 * indices)


def sliding_int64_view(data: np.ndarray, dtype: str, padding: int = 0) -> np.ndarray:
    """Return the 64-bit integer at each byte offset and ``padding`` more, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(padding + 8, np.uint8)])
    return np.ndarray(len(data) + padding, dtype, padded, strides=(1,))


def count_hashes_per_text(
    text_indices: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a chunk's sorted, distinct (text index, 48-bit hash) pairs and their counts."""
    packed_keys, counts = np.unique(
        text_indices << 48 | (hashes >> 16).view(np.int64), return_counts=True
    )
    return packed_keys >> 48, packed_keys & (1 << 48) - 1, counts


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow list column from ``offsets`` and flattened ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def chunk_slices(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Split a binary column into slices of at most ``chunk_bytes``, not counting each last row."""
    chunk_starts = np.flatnonzero(
        run_start_mask(_row_byte_offsets(column) // chunk_bytes)
    )
    return [
        slice(*bounds) for bounds in itertools.pairwise([*chunk_starts, len(column)])
    ]


def iter_group_aligned_batches(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    """Rechunk a stream sorted by ``key`` by the size of ``data``, never splitting a key group."""
    pending = None
    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        group_starts = np.flatnonzero(run_start_mask(pending[key].to_numpy()))
        chunk_starts = group_starts[
            run_start_mask(
                _row_byte_offsets(pending["data"])[group_starts] // CHUNK_BYTES
            )
        ]
        for start, end in itertools.pairwise(chunk_starts):
            yield pending[start:end]
        pending = pending[chunk_starts[-1] :] if len(chunk_starts) else None
    if pending is not None:
        yield pending


def _row_byte_offsets(column: pa.Array) -> np.ndarray:
    return counts_to_offsets(pc.binary_length(column).to_numpy() + _ROW_OVERHEAD_BYTES)[
        :-1
    ]
