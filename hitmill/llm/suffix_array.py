"""Exact substring deduplication using a suffix array built blockwise.

Spark partitions the corpus's suffixes into buckets by the anchor of their leading bytes, so
suffixes with a common prefix are co-located and single-suffix buckets need no sorting. Each task
processes its buckets in blocks of bounded size. A block is sorted following Kärkkäinen ("Fast BWT
in small space by blockwise suffix sorting", 2007): rank a difference-cover sample once, then sort
one range of suffixes at a time, reading at most one period of each suffix. Repeated substrings are
adjacent in the resulting order.
"""

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame

from hitmill.llm.anchors import (
    BUCKET_BYTES,
    SPANS_TYPE,
    RepeatSearchConfig,
    Spans,
    SlidingWindows,
    document_key,
    merge_spans,
    find_repeated_spans,
)
from hitmill.llm.arrays import counts_to_offsets, run_start_mask, run_boundaries
from hitmill.llm.columns import map_texts, text_bytes, with_lookup_columns
from hitmill.llm.texts import TextBatch, sliding_int64_view

# A difference cover: every residue modulo the period is the difference of two of its members.
COVER_PERIOD = 64
DIFFERENCE_COVER = (0, 1, 2, 5, 14, 16, 34, 42, 59)

SUFFIXES_PER_SORT = 1 << 14

_SPLITTER_SAMPLES = 32


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 200,
    whole_characters: bool = False,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that occurs more than once.

    Adds ``kept_bytes`` (the remaining UTF-8 bytes) and ``removed`` (the maximal byte ranges that
    were removed). All occurrences are removed, including those that overlap or lie within a single
    document. Matches never cross document boundaries. A removed range may split a multi-byte
    character; set ``whole_characters`` to keep such characters so the output is valid UTF-8.
    ``bucket_bytes`` (the maximum amount of text collected per bucket in a task) only affects
    performance.

    Null text is treated as empty. Ids are ignored and may be null or duplicated; duplicate rows
    count as repeats. Long texts are never truncated.
    """
    config = RepeatSearchConfig(
        min_bytes, max(min_bytes // 3, 1), False, group_by_prefix, bucket_bytes
    )
    remove_spans = functools.partial(_remove_byte_spans, whole_characters)

    def build_output_columns(found: Column) -> dict[str, Column]:
        result_type = f"kept_bytes binary, removed {SPANS_TYPE}"
        result = map_texts(remove_spans, result_type, text_bytes(), found["spans"])
        return {name: result[name] for name in ("kept_bytes", "removed")}

    spans = find_repeated_spans(docs, config, spare_first=False)
    return with_lookup_columns(docs, spans, document_key(), build_output_columns)


def group_by_prefix(windows: SlidingWindows) -> np.ndarray:
    """Assign group ids in suffix order; two windows share an id if and only if they are equal."""
    data = windows.texts.data
    positions = windows.positions()
    prefixes = sliding_window_view(data, windows.length)
    group_ids = np.empty(len(data), np.int64)
    next_id = 0
    for order in SuffixSorter(data).sorted_ranges(positions):
        sorted_prefixes = prefixes[order]
        group_ids[order] = next_id + counts_to_offsets(
            (sorted_prefixes[1:] != sorted_prefixes[:-1]).any(axis=1)
        )
        next_id = group_ids[order[-1]] + 1
    return group_ids[positions]


class _PartialSuffixOrder:
    """Partially sorted suffixes, where ``is_head`` marks the start of each group of ties."""

    def __init__(self, suffixes: np.ndarray) -> None:
        self.suffixes = suffixes.copy()
        self.is_head = np.arange(len(suffixes)) == 0
        self.tied = np.arange(len(suffixes))

    def refine(self, keys: np.ndarray) -> None:
        """Sort and split the tied groups by ``keys``, which has one key per index in ``tied``."""
        is_head = self.is_head[self.tied]
        splits = run_start_mask(keys) & ~is_head
        group_ids = np.cumsum(is_head)
        needs_sort = np.zeros(len(group_ids) + 1, bool)
        needs_sort[group_ids[splits]] = True
        to_sort = np.flatnonzero(needs_sort[group_ids])
        by_key = to_sort[np.argsort(keys[to_sort])]
        order = by_key[
            np.sort(group_ids[by_key] << 32 | np.arange(len(by_key))) & 0xFFFFFFFF
        ]
        self.suffixes[self.tied[to_sort]] = self.suffixes[self.tied[order]]
        is_head[to_sort] |= run_start_mask(keys[order])
        self.is_head[self.tied[to_sort]] = is_head[to_sort]
        self.tied = self.tied[~(is_head & np.roll(is_head, -1))]

    def tied_suffixes(self) -> np.ndarray:
        """Return the suffixes that are still tied."""
        return self.suffixes[self.tied]


class SuffixSorter:
    """Sorts any subset of a byte string's suffixes, regardless of common prefix length."""

    def __init__(self, data: np.ndarray) -> None:
        self._size = len(data)
        self._eights = sliding_int64_view(data, ">u8", COVER_PERIOD)
        residues = np.arange(COVER_PERIOD)
        self._slots = np.searchsorted(DIFFERENCE_COVER, residues)
        in_cover = np.isin(
            (residues[:, None] + residues) % COVER_PERIOD, DIFFERENCE_COVER
        )
        # For any two positions, the smallest shift that puts both in the sample.
        self._shifts = (in_cover[:, None] & in_cover[None, :]).argmax(axis=2)
        sample = (
            np.arange(0, self._size, COVER_PERIOD)[:, None] + DIFFERENCE_COVER
        ).ravel()
        self._ranks = np.zeros(len(sample), np.int64)
        self._rank_sample(sample[sample < self._size])

    def sorted_ranges(
        self, suffixes: np.ndarray, range_size: int = SUFFIXES_PER_SORT
    ) -> Iterator[np.ndarray]:
        """Yield the suffix array of ``suffixes`` in consecutive ranges of about ``range_size``."""
        prefix_keys = self._keys(suffixes)
        sampled_keys = np.sort(prefix_keys[:: max(range_size // _SPLITTER_SAMPLES, 1)])
        splitters = np.unique(sampled_keys[_SPLITTER_SAMPLES::_SPLITTER_SAMPLES])
        range_ids = np.searchsorted(splitters, prefix_keys).astype(np.int32)
        for range_id in np.flatnonzero(np.bincount(range_ids)):
            ordering = self._by_first_period(suffixes[range_ids == range_id])
            self._break_ties(ordering)
            yield ordering.suffixes

    def _by_first_period(self, suffixes: np.ndarray) -> _PartialSuffixOrder:
        ordering = _PartialSuffixOrder(suffixes)
        for depth in range(0, COVER_PERIOD, 8):
            ordering.refine(self._keys(ordering.tied_suffixes() + depth))
        return ordering

    def _rank_sample(self, sample: np.ndarray) -> None:
        """Rank the sample by prefix doubling; steps are whole periods, so they stay in the sample."""
        ordering = self._by_first_period(sample)
        step = COVER_PERIOD
        to_update = np.arange(len(sample))
        while len(to_update):
            group_starts = np.maximum.accumulate(
                np.where(ordering.is_head[to_update], to_update, 0)
            )
            self._ranks[self._slot(ordering.suffixes[to_update])] = group_starts
            to_update = ordering.tied
            ordering.refine(self._rank(ordering.tied_suffixes() + step))
            step *= 2

    def _break_ties(self, ordering: _PartialSuffixOrder) -> None:
        """Quicksort all tied groups at once, comparing suffixes by their shifted sample ranks."""
        rng = np.random.default_rng(0)
        while len(ordering.tied):
            suffixes = ordering.tied_suffixes()
            first_idx, last_idx = run_boundaries(ordering.is_head[ordering.tied])
            pivots = np.repeat(
                suffixes[rng.integers(first_idx, last_idx + 1)],
                last_idx - first_idx + 1,
            )
            shift = self._shifts[suffixes % COVER_PERIOD, pivots % COVER_PERIOD]
            ordering.refine(
                np.sign(self._rank(suffixes + shift) - self._rank(pivots + shift))
            )

    def _keys(self, positions: np.ndarray) -> np.ndarray:
        return self._eights[positions].astype(np.uint64)

    def _slot(self, positions: np.ndarray) -> np.ndarray:
        periods = positions // COVER_PERIOD
        return (
            periods * len(DIFFERENCE_COVER)
            + self._slots[positions - periods * COVER_PERIOD]
        )

    def _rank(self, positions: np.ndarray) -> np.ndarray:
        """Look up sample ranks.

        Positions past the end get decreasing negative ranks, so the shorter suffix sorts first.
        """
        ranks = self._ranks.take(self._slot(positions), mode="clip")
        return np.where(positions < self._size, ranks, self._size - 1 - positions)


def _remove_byte_spans(
    whole_characters: bool, texts: TextBatch, found: pa.Array
) -> pa.Array:
    removed_spans = merge_spans(texts, found)
    if whole_characters:
        removed_spans = _align_spans_to_characters(texts, removed_spans)
    cumulative_removed = counts_to_offsets(removed_spans.ends - removed_spans.starts)[
        removed_spans.bounds
    ]
    kept_texts = TextBatch(
        texts.data[removed_spans.outside(len(texts.data))],
        texts.bounds - cumulative_removed,
    )
    fields = {
        "kept_bytes": kept_texts.to_arrow(),
        "removed": removed_spans.to_arrow(texts),
    }
    return pa.record_batch(fields).to_struct_array()


def _align_spans_to_characters(texts: TextBatch, spans: Spans) -> Spans:
    is_continuation = np.append(texts.data >> 6 == 0b10, False)
    starts, ends = spans.starts, spans.ends
    for _ in range(3):
        starts = starts + (is_continuation[starts] & (starts < ends))
        ends = ends - (is_continuation[ends] & (starts < ends))
    return Spans(starts, ends, spans.bounds)
