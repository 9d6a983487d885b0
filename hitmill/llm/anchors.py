"""Find duplicate windows in a corpus without shuffling every window.

A window is a fixed number of consecutive units: bytes or words. Its anchor is the shorter n-gram
inside it with the minimum hash (winnowing; Schleimer, Wilkerson and Aiken, 2003). Equal windows
have equal anchors and adjacent windows usually share one, so a text splits into a few overlapping
excerpts, each holding the windows of one anchor. An anchor that occurs once cannot be part of a
repeat. For every other anchor, the excerpts form a bucket whose windows are compared exactly:
hashes only determine partitioning, never whether text matches.

Three measures limit data skew, such as a passage shared by a third of the corpus. Each batch sends
only one row per anchor to be counted. Identical excerpts are deduplicated before the shuffle. And
a bucket that is still too large is matched in shards. To find repeats across shards, only each
shard's earliest occurrence of a window is then repartitioned by progressively longer anchors, and
finally by whole windows.
"""

import functools
from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitmill.llm.arrays import (
    counts_to_offsets,
    run_start_mask,
    hash_pairs,
    owners,
    concat_ranges,
    run_boundaries,
    sliding_reduce,
)
from hitmill.llm.columns import bind_once, non_null_doc_id, text_bytes
from hitmill.llm.texts import (
    Batches,
    TextBatch,
    WordSpans,
    to_list_array,
    chunk_slices,
    iter_group_aligned_batches,
)
from hitmill.plans.lineage import TempTables, write_and_reload

BUCKET_BYTES = 256 * 1024
SPANS_TYPE = "array<struct<start: int, end: int>>"

_WINDOWS_PER_BATCH = 1 << 15
_WINDOWS_PER_EXCERPT = 1024
_NARROWING_FACTOR = 12
_LOW_32_BITS_MASK = 0xFFFFFFFF


class Seeds(NamedTuple):
    """Runs of windows in ``[first, stop)`` whose anchor is the n-gram at ``position``."""

    text: np.ndarray
    first: np.ndarray
    stop: np.ndarray
    position: np.ndarray
    anchor: np.ndarray


class SlidingWindows:
    """Windows of ``length`` bytes or words over a batch of texts, indexed by start position."""

    def __init__(
        self, texts: TextBatch, length: int, anchor_length: int, use_words: bool
    ) -> None:
        self.texts = texts
        self.length = length
        self.anchor_length = anchor_length
        self.words = WordSpans.of(texts) if use_words else None
        offsets = self.words.bounds if use_words else texts.bounds
        self._firsts = offsets[:-1]
        self.counts = np.maximum(np.diff(offsets) - length + 1, 0)

    def positions(self) -> np.ndarray:
        """Return the start position of every window that lies within a single text, in order."""
        return concat_ranges(self._firsts, self.counts)

    def covered(
        self, text: np.ndarray, first: np.ndarray, last: np.ndarray
    ) -> np.ndarray:
        """Return the byte range, relative to ``text``, covered by windows ``first`` to ``last``."""
        start, end = first, last + self.length
        if self.words is not None:
            start = self.words.starts[start]
            end = self.words.ends[end - 1]
        return np.stack([start, end]) - self.texts.bounds[text]

    def seeds(self) -> Seeds:
        """Select anchors by winnowing. Requires at least one window; the leftmost n-gram wins ties."""
        units = self.texts.data if self.words is None else self.words.hashes()
        chunk_starts = range(0, len(units) - self.length + 1, _WINDOWS_PER_BATCH)
        run_starts, positions, anchors = map(
            np.concatenate, zip(*(self._pass(units, n) for n in chunk_starts))
        )
        text_stops = self._firsts + self.counts
        splits = np.sort(np.concatenate([run_starts, self._firsts, text_stops]))
        splits = splits[run_start_mask(splits)]
        text_idx = np.searchsorted(self._firsts, splits, "right") - 1
        valid_idx = np.flatnonzero(splits < text_stops[text_idx])
        run_idx = np.searchsorted(run_starts, splits[valid_idx], "right") - 1
        anchors = anchors[run_idx].view(np.int64)
        return Seeds(
            text_idx[valid_idx],
            splits[valid_idx],
            splits[valid_idx + 1],
            positions[run_idx],
            anchors,
        )

    def _pass(
        self, units: np.ndarray, offset: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        chunk = units[offset : offset + _WINDOWS_PER_BATCH + self.length - 1].astype(
            np.uint64
        )
        ngram_hashes = sliding_reduce(chunk, self.anchor_length, hash_pairs)
        sort_keys = ngram_hashes & ~np.uint64(_LOW_32_BITS_MASK) | np.arange(
            len(ngram_hashes), dtype=np.uint64
        )
        min_keys = sliding_reduce(
            sort_keys, self.length - self.anchor_length + 1, np.minimum
        )
        run_starts = np.flatnonzero(run_start_mask(min_keys))
        positions = (min_keys[run_starts] & np.uint64(_LOW_32_BITS_MASK)).view(np.int64)
        return offset + run_starts, offset + positions, ngram_hashes[positions]


@dataclass(frozen=True)
class RepeatSearchConfig:
    """Search parameters. ``match`` gives a batch's windows 0-based ids, shared by equal windows."""

    length: int
    anchor_length: int
    of_words: bool
    match: Callable[[SlidingWindows], np.ndarray]
    bucket_bytes: int

    def __post_init__(self) -> None:
        if not 1 <= self.anchor_length <= self.length:
            raise ValueError(
                "a window must be at least as long as its anchor, and that at least 1"
            )

    def windows(self, column: pa.Array) -> SlidingWindows:
        """Build the sliding windows over a binary column."""
        return SlidingWindows(
            TextBatch.of(column), self.length, self.anchor_length, self.of_words
        )


class Spans(NamedTuple):
    """Sorted, disjoint byte ranges of a batch; text ``i``'s ranges start at index ``bounds[i]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def outside(self, size: int) -> np.ndarray:
        """Return a mask over the batch's ``size`` bytes that is true outside all ranges."""
        edges = np.concatenate(
            [[0], np.column_stack([self.starts, self.ends]).ravel(), [size]]
        )
        return np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))

    def to_arrow(self, texts: TextBatch) -> pa.Array:
        """Return an Arrow list of ranges per text, with offsets relative to that text."""
        edges = np.stack([self.starts, self.ends]) - texts.bounds[owners(self.bounds)]
        structs = pa.StructArray.from_arrays(
            list(edges.astype(np.int32)), ["start", "end"]
        )
        return to_list_array(self.bounds, structs)


def merge_spans(texts: TextBatch, span_lists: pa.Array) -> Spans:
    """Merge overlapping or adjacent spans within each text, treating a null list as empty."""
    text_idx = pc.list_parent_indices(span_lists).to_numpy()
    flat_spans = span_lists.flatten()
    starts = flat_spans.field("start").to_numpy() + texts.bounds[text_idx]
    max_ends = np.maximum.accumulate(
        flat_spans.field("end").to_numpy() + texts.bounds[text_idx]
    )
    first_idx, last_idx = run_boundaries(
        run_start_mask(text_idx) | (starts > np.roll(max_ends, 1))
    )
    offsets = counts_to_offsets(np.bincount(text_idx[first_idx], minlength=len(texts)))
    return Spans(starts[first_idx], max_ends[last_idx], offsets)


def document_key() -> dict[str, Column]:
    """Return a composite key that distinguishes documents even with null or duplicate ids."""
    return {"id": non_null_doc_id(), "tag": F.xxhash64(text_bytes())}


def find_repeated_spans(
    docs: DataFrame, search: RepeatSearchConfig, spare_first: bool
) -> DataFrame:
    """Return ``spans``, the sorted byte ranges of repeated windows, per ``document_key``.

    With ``spare_first``, a window only counts if it also occurs in a document with a smaller id.
    """
    texts = docs.select(
        *(expr.alias(name) for name, expr in document_key().items()),
        text_bytes().alias("data"),
        non_null_doc_id().alias("origin"),
    )
    with TempTables(docs.sparkSession, "repeats") as temp_tables:
        repeats = _find_repeats(
            texts, texts.withColumn("start", F.lit(0)), search, temp_tables
        )
        if spare_first:
            repeats = repeats.filter(F.col("source") < F.col("id"))
        packed_spans = F.sort_array(
            F.collect_set(_pack_span(F.col("start"), F.col("end")))
        )
        spans = F.transform(packed_spans, _unpack_span).alias("spans")
        return write_and_reload(repeats.groupBy("id", "tag").agg(spans), "spans")


def _find_repeats(
    texts: DataFrame,
    segments: DataFrame,
    search: RepeatSearchConfig,
    temp_tables: TempTables,
) -> DataFrame:
    """Return each repeat's ``id``, ``tag``, ``start``, ``end`` and ``source`` (one of its origins).

    ``source`` is less than the text's own ``origin`` whenever any occurrence has a smaller origin.
    Only ``segments`` are searched; each holds the ``data`` at byte offset ``start`` of one of the
    ``texts``. In recursive calls, the texts are the distinct excerpts, with their anchor as id.
    """
    excerpts = temp_tables.store(
        _excerpts(
            texts, temp_tables.store(_find_shared_anchor_excerpts(segments, search))
        )
    )
    distinct_excerpts = temp_tables.store(
        excerpts.groupBy(F.col("anchor").alias("id"), "data")
        .agg(F.min("origin").alias("origin"), F.count("*").alias("copies"))
        .withColumns({"tag": F.xxhash64("data"), "size": F.length("data")})
    )
    matches = _match_excerpts(distinct_excerpts, search, temp_tables)
    matches = matches.withColumnsRenamed({"id": "anchor", "tag": "variant"})
    # Force a sort-merge join: repeated text compresses so well that Spark would otherwise consider
    # either side small enough to broadcast.
    joined = excerpts.join(matches.hint("merge"), ["anchor", "variant"])
    span_cols = (
        (F.col("offset") + F.col(name)).alias(name) for name in ("start", "end")
    )
    return joined.select("id", "tag", *span_cols, "source")


def _find_shared_anchor_excerpts(
    segments: DataFrame, search: RepeatSearchConfig
) -> DataFrame:
    """Return per text the locations (``places``) of excerpts whose anchor occurs more than once."""
    anchor_rows = segments.select("id", "tag", "start", "data").mapInArrow(
        functools.partial(_generate_anchor_rows, search),
        "id long, tag long, place long, anchor long, salt int, is_shared boolean",
    )
    is_duplicate = F.count("*").over(Window.partitionBy("anchor", "salt")) > 1
    return (
        anchor_rows.withColumn("is_shared", F.col("is_shared") | is_duplicate)
        .filter("is_shared")
        .groupBy("id", "tag")
        .agg(F.sort_array(F.collect_set(F.struct("place", "anchor"))).alias("places"))
    )


def _excerpts(texts: DataFrame, places: DataFrame) -> DataFrame:
    def extract_excerpt(data: Column, entry: Column) -> Column:
        span = _unpack_span(entry["place"])
        excerpt_data = F.substring(data, span["start"] + 1, span["end"] - span["start"])
        anchor = entry["anchor"].alias("anchor")
        return F.struct(
            anchor, span["start"].alias("offset"), excerpt_data.alias("data")
        )

    excerpts = bind_once(
        F.col("data"),
        lambda data: F.transform("places", lambda entry: extract_excerpt(data, entry)),
    )
    return (
        texts.join(places.hint("shuffle_hash"), ["id", "tag"])
        .select("id", "tag", "origin", F.inline(excerpts))
        .withColumn("variant", F.xxhash64("data"))
    )


def _match_excerpts(
    distinct_excerpts: DataFrame, search: RepeatSearchConfig, temp_tables: TempTables
) -> DataFrame:
    if search.anchor_length == search.length:
        return _match_buckets(distinct_excerpts, search)
    bucket_sizes = distinct_excerpts.groupBy("id").agg(F.sum("size").alias("size"))
    num_shards = F.ceil(F.col("size") / max(search.bucket_bytes, 1)).alias("shards")
    skewed_buckets = temp_tables.store(
        bucket_sizes.filter(F.col("size") > search.bucket_bytes).select(
            "id", num_shards
        )
    )
    if skewed_buckets.isEmpty():
        return _match_buckets(distinct_excerpts, search)
    unsharded_matches = _match_buckets(
        distinct_excerpts.join(skewed_buckets, "id", "left_anti"), search
    )
    skewed_excerpts = temp_tables.store(distinct_excerpts.join(skewed_buckets, "id"))
    return unsharded_matches.unionByName(
        _match_shards(skewed_excerpts, search, temp_tables)
    )


def _match_shards(
    skewed_excerpts: DataFrame, search: RepeatSearchConfig, temp_tables: TempTables
) -> DataFrame:
    """Find repeats within and across the shards of each oversized bucket."""
    shard_key = F.xxhash64("id", F.pmod("tag", "shards"))
    runs = temp_tables.store(
        _match_excerpts_by_group(
            skewed_excerpts, shard_key, search, ["id", "tag", "origin", "data"]
        )
    )
    run_data = F.substring("data", F.col("start") + 1, F.col("end") - F.col("start"))
    earliest_runs = runs.filter(F.col("source") == F.col("origin")).withColumn(
        "data", run_data
    )
    length_gap = (search.length - search.anchor_length) // _NARROWING_FACTOR
    refined_search = replace(search, anchor_length=search.length - length_gap)
    cross_shard_repeats = _merge_overlapping_repeats(
        _find_repeats(skewed_excerpts, earliest_runs, refined_search, temp_tables)
    )
    return (
        runs.filter("is_repeat")
        .select(*cross_shard_repeats.columns)
        .union(cross_shard_repeats)
    )


def _merge_overlapping_repeats(repeats: DataFrame) -> DataFrame:
    """Merge an excerpt's overlapping repeats before they are joined to all of its occurrences."""
    window_spec = Window.partitionBy("id", "tag", "source").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        repeats.withColumn("after_gap", F.col("start") > prev_max_end)
        .withColumn("chain", F.count_if("after_gap").over(window_spec))
        .groupBy("id", "tag", "source", "chain")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("chain")
    )


def _match_buckets(
    distinct_excerpts: DataFrame, search: RepeatSearchConfig
) -> DataFrame:
    runs = _match_excerpts_by_group(
        distinct_excerpts, F.col("id"), search, ["id", "tag"]
    )
    return runs.filter("is_repeat").drop("is_repeat")


def _match_excerpts_by_group(
    distinct_excerpts: DataFrame,
    group_key: Column,
    search: RepeatSearchConfig,
    carried: list[str],
) -> DataFrame:
    """Match excerpts that share a ``group_key``, passing the ``carried`` columns to each run."""
    carried_ddl = distinct_excerpts.select(*carried).schema.toDDL()
    return (
        distinct_excerpts.repartition(group_key)
        .withColumn("group", group_key)
        .sortWithinPartitions("group")
        .mapInArrow(
            functools.partial(_generate_match_rows, search, carried),
            f"{carried_ddl}, start int, end int, source long, is_repeat boolean",
        )
    )


def _pack_span(start: Column, end: Column) -> Column:
    return F.shiftleft(start.cast("long"), 32) + end


def _unpack_span(span: Column) -> Column:
    start = F.shiftright(span, 32)
    end = span.bitwiseAND(_LOW_32_BITS_MASK)
    return F.struct(start.cast("int").alias("start"), end.cast("int").alias("end"))


def _generate_anchor_rows(search: RepeatSearchConfig, batches: Batches) -> Batches:
    """Yield one row per excerpt, salted to avoid skew on frequent anchors.

    Only an anchor's first row in each batch gets salt 0, which groups it with other batches' rows.
    """
    for batch in batches:
        chunk_excerpts = [
            _locate_excerpts(windows, row_slice.start)
            for row_slice in chunk_slices(batch["data"])
            if (windows := search.windows(batch["data"][row_slice])).counts.any()
        ]
        if not chunk_excerpts:
            continue
        row_idx, packed_spans, anchors, is_shared = map(
            np.concatenate, zip(*chunk_excerpts)
        )
        segment_starts = batch["start"].to_numpy().astype(np.int64)[row_idx]
        packed_spans += segment_starts << 32 | segment_starts
        order = np.argsort(anchors, kind="stable")
        is_duplicate = ~run_start_mask(anchors[order])
        is_shared[order] |= is_duplicate | np.roll(is_duplicate, -1)
        salt = np.zeros(len(row_idx), np.int32)
        salt[order[is_duplicate]] = order[is_duplicate]
        key_cols = {name: batch[name].take(row_idx) for name in ("id", "tag")}
        anchor_cols = {
            "place": packed_spans,
            "anchor": anchors,
            "salt": salt,
            "is_shared": is_shared,
        }
        yield from pa.table(key_cols | anchor_cols).to_batches(_WINDOWS_PER_BATCH)


def _locate_excerpts(
    windows: SlidingWindows, row_offset: int
) -> tuple[np.ndarray, ...]:
    """Return each excerpt's row, packed byte range, anchor, and whether the anchor recurs in it."""
    seeds = windows.seeds()
    first_idx, last_idx = run_boundaries(run_start_mask(seeds.text, seeds.anchor))
    # Only repetitive text keeps the same anchor long enough to need several excerpts.
    num_excerpts = -(
        (seeds.first[first_idx] - seeds.stop[last_idx]) // _WINDOWS_PER_EXCERPT
    )
    first_idx = np.repeat(first_idx, num_excerpts)
    last_idx = np.repeat(last_idx, num_excerpts)
    first_window = seeds.first[first_idx] + _WINDOWS_PER_EXCERPT * concat_ranges(
        0, num_excerpts
    )
    last_window = (
        np.minimum(first_window + _WINDOWS_PER_EXCERPT, seeds.stop[last_idx]) - 1
    )
    start, end = windows.covered(seeds.text[first_idx], first_window, last_window)
    has_repeated_anchor = seeds.position[first_idx] != seeds.position[last_idx]
    return (
        row_offset + seeds.text[first_idx],
        start << 32 | end,
        seeds.anchor[first_idx],
        has_repeated_anchor,
    )


def _generate_match_rows(
    search: RepeatSearchConfig, carried: list[str], batches: Batches
) -> Batches:
    """Yield one row per run of an excerpt's windows with equal minimum origin and repeat flag."""
    for batch in iter_group_aligned_batches(batches, "group"):
        windows = search.windows(batch["data"])
        window_ids, text_idx = search.match(windows), owners(
            counts_to_offsets(windows.counts)
        )
        min_origins = np.full(len(window_ids), np.iinfo(np.int64).max)
        np.minimum.at(min_origins, window_ids, batch["origin"].to_numpy()[text_idx])
        is_repeat = (np.bincount(window_ids, batch["copies"].to_numpy()[text_idx]) > 1)[
            window_ids
        ]
        sources = min_origins[window_ids]
        positions = windows.positions()
        first_idx, last_idx = run_boundaries(
            run_start_mask(text_idx, sources, is_repeat)
        )
        start, end = windows.covered(
            text_idx[first_idx], positions[first_idx], positions[last_idx]
        ).astype(np.int32)
        match_cols = {
            "start": start,
            "end": end,
            "source": sources[first_idx],
            "is_repeat": is_repeat[first_idx],
        }
        yield pa.record_batch(
            {name: batch[name].take(text_idx[first_idx]) for name in carried}
            | match_cols
        )
