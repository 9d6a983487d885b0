"""Pack tokenized documents into training sequences with harmonic bin packing (Lee and Lee, 1985).

A chunk longer than 1/(k+1) of a sequence and at most 1/k of it belongs to size class k, and a
sequence of that class holds exactly k chunks. Chunks too small for any class are packed next-fit.
Each task keeps one open sequence per class and is independent of other tasks, so no shuffle is
needed.

An unsplit chunk may fill little more than half of its slot. A chunk that would waste too much space
is split to fit the next smaller slot, and the remainder is packed like any other chunk.
"""

import functools
from collections import defaultdict
from collections.abc import Callable, Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitmill.llm.bpe import WorkerCachedEncoder
from hitmill.llm.columns import text_bytes
from hitmill.llm.texts import Batches

TOKEN_ID_DTYPE = np.dtype("<u4")

_INTEGER_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
_PACKED_SCHEMA = pa.schema(
    {name: pa.int64() for name in _INTEGER_COLUMNS} | {"ids": pa.binary()}
)
_SEQUENCES_PER_TASK = 1 << 32


class DocumentChunk(NamedTuple):
    """A contiguous range of a document's token ``ids``, beginning at offset ``start``."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def split(self, length: int) -> tuple[Self, Self]:
        """Split into the first ``length`` tokens and the remainder."""
        head = DocumentChunk(
            self.doc_id, self.doc_tokens, self.start, self.ids[:length]
        )
        return head, DocumentChunk(
            self.doc_id, self.doc_tokens, self.start + length, self.ids[length:]
        )


class HarmonicPacker:
    """Online bin packer that yields each sequence, as a list of chunks, once it is closed."""

    def __init__(self, capacity: int, classes: int, max_waste: float) -> None:
        self._capacity = capacity
        self._classes = classes
        self._max_waste = max_waste
        self._open: dict[int, list[DocumentChunk]] = defaultdict(list)
        self._mixed: list[DocumentChunk] = []
        self._room = capacity

    def add(self, remaining: DocumentChunk) -> Iterator[list[DocumentChunk]]:
        """Pack a whole document, yielding any sequences that it closes."""
        while len(remaining.ids):
            size_class = max(self._capacity // len(remaining.ids), 1)
            if len(remaining.ids) < (1 - self._max_waste) * (
                self._capacity // size_class
            ):
                size_class += 1
            if size_class > self._classes:
                yield from self._add_in_turn(remaining)
                return
            chunk, remaining = remaining.split(self._capacity // size_class)
            self._open[size_class].append(chunk)
            if len(self._open[size_class]) == size_class:
                yield self._open.pop(size_class)

    def finish(self) -> Iterator[list[DocumentChunk]]:
        """Repack and flush the open sequences, so that at most one is underfilled."""
        for size_class in sorted(self._open):
            for chunk in self._open.pop(size_class):
                yield from self._add_in_turn(chunk)
        if self._mixed:
            yield self._close_mixed()

    def _add_in_turn(self, remaining: DocumentChunk) -> Iterator[list[DocumentChunk]]:
        if len(remaining.ids) > self._room:
            if self._room > self._max_waste * self._capacity:
                chunk, remaining = remaining.split(self._room)
                self._mixed.append(chunk)
            yield self._close_mixed()
        self._mixed.append(remaining)
        self._room -= len(remaining.ids)

    def _close_mixed(self) -> list[DocumentChunk]:
        sequence, self._mixed, self._room = self._mixed, [], self._capacity
        return sequence


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 4096,
    classes: int = 12,
    max_waste: float = 0.04,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and pack into sequences of up to ``capacity`` tokens.

    Returns one row per chunk: ``doc_id``, its ``start`` offset within the document's ``doc_tokens``
    tokens, its ``length``, its ``sequence_id`` and ``offset`` in that sequence, and the token
    ``ids`` as little-endian 32-bit integers. ``max_waste`` is the fraction of a slot that may be
    left empty to avoid a split; at 1, only documents longer than a sequence are split. Sequence ids
    are unique but not consecutive, and each input partition may leave one underfilled sequence.

    A null or empty text produces only ``end_id``. Every row is packed, so document ids may be null
    or duplicated.
    """
    if capacity < 1 or classes < 1 or not 0 <= max_waste <= 1:
        raise ValueError("capacity and classes must be positive, and max_waste a share")
    new_packer = functools.partial(HarmonicPacker, capacity, classes, max_waste)
    encoder = WorkerCachedEncoder(docs.sparkSession, tokenizer_path)
    # Sort so that a retried task builds the same sequences regardless of input row order.
    return (
        docs.select(F.col("doc_id").cast("long"), text_bytes().alias("data"))
        .sortWithinPartitions("doc_id", "data")
        .withColumn("task", F.spark_partition_id())
        .mapInArrow(
            functools.partial(_pack_batches, encoder, end_id, new_packer),
            ", ".join(f"{name} long" for name in _INTEGER_COLUMNS) + ", ids binary",
        )
    )


def _pack_batches(
    encoder: WorkerCachedEncoder,
    end_id: int,
    new_packer: Callable[[], HarmonicPacker],
    batches: Batches,
) -> Batches:
    packer = new_packer()
    end_token = np.array([end_id], TOKEN_ID_DTYPE)
    base_id = 0
    num_emitted = 0
    for rows in encoder.encoded_portions(batches):
        base_id = rows["task"][0].as_py() * _SEQUENCES_PER_TASK
        flat_ids = rows["ids"].values.to_numpy()
        offsets = rows["ids"].offsets.to_numpy()
        sequences = []
        for doc_id, ids in zip(
            rows["doc_id"].to_pylist(), np.split(flat_ids, offsets[1:-1])
        ):
            token_ids = np.concatenate([ids.astype(TOKEN_ID_DTYPE), end_token])
            sequences.extend(
                packer.add(DocumentChunk(doc_id, len(token_ids), 0, token_ids))
            )
        yield _sequences_to_batch(sequences, base_id + num_emitted)
        num_emitted += len(sequences)
    yield _sequences_to_batch(list(packer.finish()), base_id + num_emitted)


def _sequences_to_batch(
    sequences: list[list[DocumentChunk]], first_id: int
) -> pa.RecordBatch:
    rows = []
    for sequence_id, chunks in enumerate(sequences, first_id):
        offset = 0
        for doc_id, doc_tokens, start, ids in chunks:
            rows.append(
                (
                    doc_id,
                    start,
                    len(ids),
                    doc_tokens,
                    sequence_id,
                    offset,
                    ids.tobytes(),
                )
            )
            offset += len(ids)
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(_PACKED_SCHEMA)))
