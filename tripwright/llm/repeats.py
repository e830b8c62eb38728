"""Exact substring deduplication by bucket-pointer refinement of a depth-limited suffix array.

A *window* is the first ``min_bytes`` of a suffix. A byte is removed if it lies in a window that occurs more
than once. As in Schürmann and Stoye (2007), suffixes are first bucketed by a q-gram, and buckets are then
split by sorting on the bucket pointers of later offsets until they contain only equal windows.

Two design choices distribute the algorithm without shuffling one record per byte:

* A window is bucketed by its minimum-hash q-gram, its *anchor* (or minimizer), instead of its first. Equal
  windows have the same anchor at the same offset, and adjacent windows usually share an anchor, so they are
  shuffled together as one *segment*. A segment in a singleton bucket is resolved without shuffling its bytes.
* A segment contains every later offset that its windows refer to, so a bucket is refined within one task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    count,
    count_if,
    inline,
    lit,
    pmod,
    spark_partition_id,
    struct,
    substring,
    when,
)

from tripwright.functions.expressions import with_columns_evaluated_once
from tripwright.llm import arrays
from tripwright.llm.frames import (
    Columns,
    KeyedDocuments,
    materialize_and_cleanup,
    join_group_aggregates,
    map_batches,
    map_groups,
    restore_passthrough_columns,
    text_bytes,
)
from tripwright.llm.texts import Texts
from tripwright.plans.heavy_keys import find_heavy_keys
from tripwright.sources.scratch import materialize, materialize_with_metrics

_KEY = KeyedDocuments.KEY
_RUN_COLUMNS = (*_KEY, "start", "windows")
_RUN_SCHEMA = "id bigint, text_hash bigint, start int, windows int"
_REMOVAL_SCHEMA = (
    "spans array<struct<start: int, end: int>>, kept_bytes binary, kept_text string"
)

_SCAN_BYTES = 1 << 16
_SEGMENTS_PER_GROUP = 256
_STRIDE = 4
_BAND_WINDOWS = 16


def remove_repeats(
    docs_df: DataFrame, min_bytes: int = 400, max_bucket: int = 512
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` that also occurs at another position.

    All occurrences are removed, including overlapping ones and those within one document. Matches never cross
    document boundaries. Adds ``spans`` (the maximal removed byte ranges), ``kept_bytes`` and ``kept_text``.
    ``kept_text`` also omits any partial UTF-8 characters left at the edges of a removed range.

    A bucket of more than ``max_bucket`` segments, such as that of a passage found in a third of all documents,
    is distributed across tasks. The result does not depend on this limit.

    A null text has no spans, empty ``kept_bytes`` and a null ``kept_text``. Duplicate rows count as repeats,
    so their entire text is removed if it is long enough. IDs may be null or non-unique. Existing columns with
    the output names are overwritten, and empty input produces empty output.
    """
    keyed_docs = KeyedDocuments(docs_df)
    matcher = WindowMatcher(min_bytes)
    span = struct(
        "start", (col("start") + col("windows") + (min_bytes - 1)).alias("end")
    )
    spans = collect_set(span).alias("covered")
    covered_df = materialize_and_cleanup(
        docs_df.sparkSession,
        lambda: _find_repeated_runs(keyed_docs, matcher, max_bucket)
        .groupBy(*_KEY)
        .agg(spans),
    )

    # Avoid serializing text to the Python UDF for documents without repeats.
    has_repeats = col("covered").isNotNull()
    removal_result = arrow_udf(_remove_ranges, _REMOVAL_SCHEMA).asNondeterministic()(
        when(has_repeats, col("text")), "covered"
    )
    return restore_passthrough_columns(
        keyed_docs.join(covered_df, "left").withColumn("cut", removal_result),
        docs_df.columns,
        spans=col("cut.spans"),
        kept_bytes=when(has_repeats, col("cut.kept_bytes")).otherwise(text_bytes()),
        kept_text=when(has_repeats, col("cut.kept_text")).otherwise(col("text")),
    )


def _find_repeated_runs(
    keyed_docs: KeyedDocuments, matcher: WindowMatcher, max_bucket: int
) -> DataFrame:
    """Return runs of consecutive repeated windows as document key, ``start`` offset and ``windows`` count."""
    bucket_size = col("members")
    needs_refinement = col("varied")
    schema = f"{_RUN_SCHEMA}, lead int, bucket bigint, digest bigint"
    segments_df = materialize(
        map_batches(keyed_docs.rows.select(*_KEY, "text"), matcher.segments, schema)
    )
    bucketed_df = segments_df.where(col("bucket").isNotNull())
    digests_differ = F.min("digest") != F.max("digest")
    candidates_df, (n_to_refine,) = materialize_with_metrics(
        join_group_aggregates(
            bucketed_df,
            ["bucket"],
            bucket_size > 1,
            members=count("*"),
            varied=digests_differ,
        ).drop("digest"),
        count_if(needs_refinement),
    )

    # Buckets of identical segments cannot be split further, so fetch bytes only for the other buckets.
    segment_struct = struct("start", "windows", "lead", "bucket", "members")
    to_refine_df = materialize(
        candidates_df.where(needs_refinement)
        .groupBy(*_KEY)
        .agg(collect_set(segment_struct).alias("wanted"))
    )
    sources_df = with_columns_evaluated_once(
        keyed_docs.join(to_refine_df), source=text_bytes()
    ).select(*_KEY, "source", inline("wanted"))
    content = substring(
        "source", col("start") + 1, col("windows") + (matcher.length - 1)
    )
    content_df = materialize(sources_df.withColumn("content", content).drop("source"))

    group_id = pmod("bucket", lit(math.ceil((n_to_refine or 1) / _SEGMENTS_PER_GROUP)))
    small_buckets_df = content_df.where(bucket_size <= max_bucket).withColumn(
        "group", group_id
    )
    return (
        map_groups(small_buckets_df, ["group"], matcher.refine, _RUN_SCHEMA)
        .union(
            _find_runs_in_oversized_buckets(
                content_df.where(bucket_size > max_bucket), matcher, max_bucket
            )
        )
        .union(candidates_df.where(~needs_refinement).select(*_RUN_COLUMNS))
        .union(segments_df.where(col("bucket").isNull()).select(*_RUN_COLUMNS))
    )


def _find_runs_in_oversized_buckets(
    segments_df: DataFrame, matcher: WindowMatcher, max_bucket: int
) -> DataFrame:
    """Refine oversized buckets across tasks, using the q-gram buckets of each window's later offsets.

    Every task sends a very frequent window to the same partition, so skewed partitions are first split
    into slices that are deduplicated separately.
    """
    schema = f"part bigint, entries array<struct<{_RUN_SCHEMA}, digest bigint>>"
    is_unresolved = col("part").isNotNull()
    parts_df = materialize(
        map_batches(
            segments_df, lambda batches: matcher.spread(batches, max_bucket), schema
        )
    )
    if heavy_keys := find_heavy_keys(parts_df.where(is_unresolved), ["part"]):
        skewed_df = parts_df.where(heavy_keys.holds_row()).withColumn(
            "slice", spark_partition_id() % heavy_keys.slices
        )
        deduplicated_df = materialize(
            map_groups(skewed_df, ["part", "slice"], _deduplicate_slice, schema)
        )
        parts_df = parts_df.where(~heavy_keys.holds_row()).union(deduplicated_df)
    resolved_df = (
        parts_df.where(~is_unresolved).select(inline("entries")).select(*_RUN_COLUMNS)
    )
    return map_groups(
        parts_df.where(is_unresolved), ["part"], _find_duplicate_digests, _RUN_SCHEMA
    ).union(resolved_df)


class BucketPointers:
    """Bucket assignments of suffixes. A suffix's pointer is the suffix array index where its bucket starts.

    ``open`` lists the suffixes that still share a bucket, in suffix array order.
    """

    def __init__(self, buckets: np.ndarray):
        self.pointers = np.zeros(len(buckets), np.int64)
        self.open = np.arange(len(buckets))
        self.split(buckets)

    def split(self, keys: np.ndarray) -> None:
        """Sort each open bucket by the 32-bit keys of its suffixes and update their bucket pointers."""
        keys = self.pointers[self.open] << 32 | keys
        order = np.argsort(keys, kind="stable")
        suffixes, keys = self.open[order], keys[order]
        bucket_starts, sizes = arrays.find_runs(arrays.run_start_mask(keys))
        parents = keys[bucket_starts] >> 32
        parent_starts = np.maximum.accumulate(
            np.where(arrays.run_start_mask(parents), bucket_starts, 0)
        )
        self.pointers[suffixes] = np.repeat(
            parents + bucket_starts - parent_starts, sizes
        )
        self.open = suffixes[np.repeat(sizes > 1, sizes)]

    def deepen(self, depth: int, suffix_lengths: np.ndarray) -> None:
        """Refine buckets from a common prefix of one symbol to ``depth`` symbols by prefix doubling.

        Each sort reuses the pointers updated by earlier sorts. ``suffix_lengths`` is measured in symbols.
        """
        sorted_depth = 1
        while sorted_depth < depth:
            offset = min(sorted_depth, depth - sorted_depth)
            sorted_depth += offset
            self.open = self.open[suffix_lengths[self.open] >= sorted_depth]
            self.split(self.pointers[self.open + offset])


class _GramHasher:
    """Computes rolling polynomial hashes of all q-grams in a buffer of up to ``capacity`` bytes."""

    def __init__(self, gram_size: int, capacity: int):
        self._gram = gram_size
        self._powers = np.cumprod(np.full(capacity, arrays.GOLDEN_GAMMA))
        self._inverses = np.cumprod(
            np.full(capacity, pow(int(arrays.GOLDEN_GAMMA), -1, 1 << 64), np.uint64)
        )

    def __call__(self, data: np.ndarray) -> np.ndarray:
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self._powers[: len(data)], out=prefix_sums[1:])
        gram_sums = prefix_sums[self._gram :] - prefix_sums[: -self._gram]
        return gram_sums * self._inverses[: len(gram_sums)]


@dataclass(frozen=True)
class WindowMatcher:
    """Executor-side operations for finding repeated windows of ``length`` bytes."""

    length: int

    def __post_init__(self) -> None:
        if self.length < 2 * _STRIDE:
            raise ValueError(f"a repeat must have at least {2 * _STRIDE} bytes")

    @property
    def gram(self) -> int:
        """The q-gram size: long enough to be rare, short enough that many windows share an anchor."""
        return min(self.length // 3, 128)

    def segments(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Split texts into segments, each with its anchor ``lead`` bytes after its ``start``.

        Segments that repeat nearby, as in periodic text, are emitted as runs with a null bucket, and only
        the first occurrence is added to its bucket.
        """
        hasher = _GramHasher(self.gram, _SCAN_BYTES + self.length)
        for batch in batches:
            for row_slice, texts in Texts.runs(batch["text"]):
                chunk_starts = range(0, len(texts.raw) - self.length, _SCAN_BYTES)
                scan_results = [
                    result
                    for chunk_start in chunk_starts
                    for result in self._scan(texts, chunk_start, hasher)
                ]
                if scan_results:
                    text_idx, starts, counts, anchor_offsets, buckets, digests = map(
                        np.concatenate, zip(*scan_results)
                    )
                    yield {
                        **_build_run_columns(
                            batch[row_slice],
                            text_idx,
                            starts - texts.bounds[text_idx],
                            counts,
                        ),
                        "lead": anchor_offsets,
                        "bucket": pa.array(buckets, mask=anchor_offsets < 0),
                        "digest": digests,
                    }

    def _scan(
        self, texts: Texts, chunk_start: int, hasher: _GramHasher
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the segments for windows that start in one chunk, then the runs that repeat within it."""
        gram_hashes = hasher(
            texts.data[chunk_start : chunk_start + _SCAN_BYTES + self.length - 1]
        )
        anchors = arrays.sliding_argmin(gram_hashes, self.length - self.gram + 1)
        is_segment_start = arrays.run_start_mask(anchors)
        boundaries = (
            np.concatenate((texts.bounds, texts.bounds - self.length)) - chunk_start
        )
        is_segment_start[
            boundaries[(boundaries >= 0) & (boundaries < len(is_segment_start))]
        ] = True
        starts, counts = arrays.find_runs(is_segment_start)
        text_idx = np.searchsorted(texts.bounds, chunk_start + starts, "right") - 1
        in_bounds = chunk_start + starts + self.length < texts.bounds[text_idx + 1]
        text_idx = text_idx[in_bounds]
        starts = starts[in_bounds]
        counts = counts[in_bounds]

        digests = self._digests(gram_hashes, starts, counts)
        buckets = arrays.mix64(gram_hashes[anchors[starts]]).view(np.int64)
        is_first = ~arrays.has_earlier_duplicate(digests)
        columns = (
            text_idx,
            chunk_start + starts,
            counts,
            anchors[starts] - starts,
            buckets,
            digests,
        )
        yield tuple(column[is_first] for column in columns)

        is_duplicate = arrays.is_duplicated(digests)
        text_idx, starts, ends = arrays.merge_intervals(
            text_idx[is_duplicate],
            starts[is_duplicate],
            (starts + counts)[is_duplicate],
        )
        sentinels = np.full(len(text_idx), -1)
        yield text_idx, chunk_start + starts, ends - starts, sentinels, sentinels, sentinels

    def _digests(
        self, gram_hashes: np.ndarray, starts: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Hash each run of windows by combining the hashes of the q-grams that tile it."""
        last_offsets = counts - 1 + self.length - self.gram
        digests = arrays.mix64(counts)
        for offset in range(0, int(last_offsets.max(initial=0)) + self.gram, self.gram):
            updated_digests = arrays.mix64(
                digests + gram_hashes[starts + np.minimum(offset, last_offsets)]
            )
            digests = np.where(
                offset < last_offsets + self.gram, updated_digests, digests
            )
        return digests.view(np.int64)

    def refine(self, segments: pa.Table) -> Columns:
        """Find the repeated windows in a group of complete buckets by comparing their bytes.

        Equal windows have the same alignment relative to their anchors, so it is enough to sort the suffixes
        at every fourth byte from the anchor, treating four bytes as one symbol. Each window then starts in the
        bucket of the first sampled suffix it contains, and is split on the remaining bytes at both ends.
        """
        segments = segments.sort_by("bucket").combine_chunks().to_batches()[0]
        texts = Texts.of(segments["content"])
        symbols = np.ndarray(
            len(texts.raw) - _STRIDE + 1, ">u4", texts.raw, strides=(1,)
        )
        segment_starts = texts.bounds[:-1]
        anchor_offsets = segments["lead"].to_numpy()
        counts = segments["windows"].to_numpy()

        symbol_counts = (counts + self.length - 1 - anchor_offsets % _STRIDE) // _STRIDE
        segment_idx = arrays.parent_indices(symbol_counts)
        symbol_idx = arrays.expand_ranges(0, symbol_counts)
        offsets = anchor_offsets[segment_idx] % _STRIDE + _STRIDE * symbol_idx
        bucket_ids = np.cumsum(arrays.run_start_mask(segments["bucket"].to_numpy()))
        suffixes = BucketPointers(
            (offsets - anchor_offsets[segment_idx] + self.length) * (bucket_ids[-1] + 1)
            + bucket_ids[segment_idx]
        )
        suffixes.split(symbols[(segment_starts[segment_idx] + offsets)[suffixes.open]])
        depth = self.length // _STRIDE - 1
        suffixes.deepen(depth, symbol_counts[segment_idx] - symbol_idx)

        suffix_idx = np.tile(suffixes.open, _STRIDE)
        shifts = np.repeat(np.arange(_STRIDE), len(suffixes.open))
        window_segment_idx = segment_idx[suffix_idx]
        starts = offsets[suffix_idx] - shifts
        in_bounds = (starts >= 0) & (starts < counts[window_segment_idx])
        window_segment_idx = window_segment_idx[in_bounds]
        starts = starts[in_bounds]
        windows = BucketPointers(
            (shifts * len(offsets) + suffixes.pointers[suffix_idx])[in_bounds]
        )
        for edge_offset in sorted({0, _STRIDE * depth, self.length - _STRIDE}):
            windows.split(
                symbols[
                    segment_starts[window_segment_idx[windows.open]]
                    + starts[windows.open]
                    + edge_offset
                ]
            )
        return _merge_windows_into_runs(
            segments, window_segment_idx[windows.open], starts[windows.open]
        )

    def spread(
        self, batches: Iterator[pa.RecordBatch], max_bucket: int
    ) -> Iterator[Columns]:
        """Assign the windows of oversized buckets to partitions of bounded size, keeping equal windows together.

        Windows that repeat within a batch of segments are emitted immediately with a null ``part``. Only the
        first occurrence is partitioned, so a window shared by many documents does not skew its partition.
        """
        hasher = _GramHasher(self.gram, 2 * (4 * _SCAN_BYTES + self.length))
        for batch in batches:
            for row_slice, texts in Texts.runs(batch["content"], 4 * _SCAN_BYTES):
                segments = batch[row_slice]
                counts = segments["windows"].to_numpy()
                segment_idx, starts = arrays.parent_indices(
                    counts
                ), arrays.expand_ranges(0, counts)
                digests = self._digests(
                    hasher(texts.data),
                    texts.bounds[segment_idx] + starts,
                    np.ones_like(starts),
                )

                is_duplicate = arrays.is_duplicated(digests)
                resolved_runs = _merge_windows_into_runs(
                    segments, segment_idx[is_duplicate], starts[is_duplicate]
                )
                entries = arrays.to_struct_array(
                    **resolved_runs, digest=np.zeros_like(resolved_runs["start"])
                )
                yield {
                    "part": [None],
                    "entries": arrays.to_list_array([len(entries)], entries),
                }

                anchor_offsets, buckets, bucket_sizes = (
                    segments[name].to_numpy()[segment_idx]
                    for name in ("lead", "bucket", "members")
                )
                band_hashes = arrays.mix64(
                    buckets + (anchor_offsets - starts) // _BAND_WINDOWS
                ).view(np.int64)
                partition_keys = band_hashes + digests % (
                    1 + bucket_sizes // (max_bucket * _BAND_WINDOWS)
                )
                distinct_idx = np.flatnonzero(~arrays.has_earlier_duplicate(digests))
                distinct_idx = distinct_idx[
                    np.argsort(partition_keys[distinct_idx], kind="stable")
                ]
                doc_offsets = (
                    segments["start"].to_numpy()[segment_idx[distinct_idx]]
                    + starts[distinct_idx]
                )
                single_window_runs = _build_run_columns(
                    segments,
                    segment_idx[distinct_idx],
                    doc_offsets,
                    np.ones_like(distinct_idx),
                )
                partition_starts, sizes = arrays.find_runs(
                    arrays.run_start_mask(partition_keys[distinct_idx])
                )
                entries = arrays.to_struct_array(
                    **single_window_runs, digest=digests[distinct_idx]
                )
                yield {
                    "part": partition_keys[distinct_idx[partition_starts]],
                    "entries": arrays.to_list_array(sizes, entries),
                }


def _build_run_columns(
    batch: pa.RecordBatch, row_idx: np.ndarray, starts: np.ndarray, counts: np.ndarray
) -> Columns:
    return {
        **{name: batch[name].to_numpy()[row_idx] for name in _KEY},
        "start": starts,
        "windows": counts,
    }


def _merge_windows_into_runs(
    segments: pa.RecordBatch, segment_idx: np.ndarray, offsets: np.ndarray
) -> Columns:
    """Merge windows, given by segment index and offset within the segment, into runs with document offsets."""
    segment_idx, starts, ends = arrays.merge_intervals(
        segment_idx, offsets, offsets + 1
    )
    return _build_run_columns(
        segments,
        segment_idx,
        segments["start"].to_numpy()[segment_idx] + starts,
        ends - starts,
    )


def _find_duplicate_digests(part: pa.Table) -> Columns:
    """Return runs of the windows whose digest occurs more than once in a partition."""
    windows = pa.RecordBatch.from_struct_array(
        arrays.from_list_array(part["entries"])[1]
    )
    windows = windows.filter(arrays.is_duplicated(windows["digest"].to_numpy()))
    starts = windows["start"].to_numpy()
    is_run_start = arrays.run_start_mask(
        *(windows[name].to_numpy() for name in _KEY), starts - np.arange(len(starts))
    )
    run_start_idx, counts = arrays.find_runs(is_run_start)
    return _build_run_columns(windows, run_start_idx, starts[run_start_idx], counts)


def _deduplicate_slice(part: pa.Table) -> Columns:
    """Emit the repeats within a partition slice with a null ``part``, and forward the first window per digest."""
    windows = arrays.from_list_array(part["entries"])[1]
    runs = _find_duplicate_digests(part)
    resolved_runs = arrays.to_struct_array(
        **runs, digest=np.zeros_like(runs["start"])
    ).cast(windows.type)
    distinct_windows = windows.filter(
        ~arrays.has_earlier_duplicate(windows.field("digest").to_numpy())
    )
    entries = arrays.to_list_array(
        [len(resolved_runs), len(distinct_windows)],
        pa.concat_arrays([resolved_runs, distinct_windows]),
    )
    return {"part": [None, part["part"][0].as_py()], "entries": entries}


def _remove_ranges(texts: pa.Array, covered: pa.Array) -> pa.Array:
    """Merge the covered byte ranges of each text, remove them and concatenate the remainder."""
    range_counts, ranges = arrays.from_list_array(covered)
    bounds = (ranges.field(name).to_numpy() for name in ("start", "end"))
    text_idx, starts, ends = arrays.merge_intervals(
        arrays.parent_indices(range_counts), *bounds
    )
    spans = arrays.to_list_array(
        np.bincount(text_idx, minlength=len(range_counts)),
        arrays.to_struct_array(start=starts, end=ends),
    )

    kept_bytes = [None] * len(range_counts)
    kept_text = [None] * len(range_counts)
    contents = texts.cast(pa.large_binary())
    span_offsets = spans.offsets.to_numpy()
    for row in np.flatnonzero(range_counts):
        content, span_slice = contents[row].as_py(), slice(
            span_offsets[row], span_offsets[row + 1]
        )
        pieces = [
            content[start:end]
            for start, end in zip(
                [0, *ends[span_slice]], [*starts[span_slice], len(content)]
            )
        ]
        kept_bytes[row] = b"".join(pieces)
        kept_text[row] = "".join(piece.decode(errors="ignore") for piece in pieces)
    return arrays.to_struct_array(
        spans=spans,
        kept_bytes=pa.array(kept_bytes, pa.binary()),
        kept_text=pa.array(kept_text, pa.string()),
    )
