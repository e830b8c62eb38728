"""Benchmark contamination detection using winnowing (Schleimer et al., 2003).

The corpus and the benchmark are both fingerprinted with the minimum k-gram hash of each word window.
Identical windows select the same k-gram, so joining on fingerprints and extending each hit word by word
finds every shared window.

Benchmark fingerprints are joined map-side, one bounded-size block at a time. With multiple blocks, a Bloom
filter built over all of them first selects the candidate documents that may share a fingerprint with any
block. Only those candidates are scanned once per block and shuffled.
"""

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    bit_or,
    col,
    collect_set,
    concat_ws,
    flatten,
    greatest,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tripwright.llm import arrays
from tripwright.llm.frames import (
    Columns,
    KeyedDocuments,
    map_batches,
    pack_passthrough_columns,
    restore_passthrough_columns,
    with_text_columns,
)
from tripwright.llm.texts import ALPHANUMERIC, Texts, find_ngram_starts, hash_ngrams
from tripwright.sources.scratch import materialize, materialize_with_metrics

_MATCHES_TYPE = "array<struct<first_word: int, end_word: int, start: int, end: int, item_id: string>>"
_HIT_BATCH_SIZE = 1 << 16

# Prose yields about one fingerprint per 18 bytes, so this allocates roughly 36 filter bits per fingerprint.
_TEXT_BYTES_PER_FILTER_BYTE = 4
_FILTER_PROBES = 6


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    block_bytes: int = 16 << 20,
    filter_bytes: int = 64 << 20,
) -> DataFrame:
    """Flag the words in each document that fall within a word window shared with a benchmark item.

    ``benchmark`` must have ``item_id`` and ``text``. Words are runs of letters, digits and non-ASCII
    characters, with A-Z lowercased. An item shorter than a window is treated as one window. Adds ``n_words``,
    ``n_hit``, ``contaminated``, the distinct ``item_ids`` sorted as strings, and ``matches``: the maximal
    matching spans per item, as half-open word and byte ranges.

    The benchmark size is computed eagerly to split it into blocks of about ``block_bytes``. The corpus is
    scanned once for a single block. For multiple blocks it is scanned twice, using a Bloom filter of at most
    ``filter_bytes``. Neither limit affects the result.

    Null and empty texts have no words in either input. Items with a null id still flag words but are omitted
    from ``item_ids``, and duplicate items count once. Duplicate documents and documents with a null id are
    processed normally. Existing columns with the same names as the added ones are replaced. An empty
    benchmark flags nothing.
    """
    items = benchmark.select(
        col("item_id").cast("string"), col("text").cast("string")
    ).distinct()
    benchmark_bytes = items.agg(
        F.sum(octet_length(concat_ws(" ", "item_id", "text")))
    ).first()[0]
    n_blocks = math.ceil((benchmark_bytes or 1) / block_bytes)

    def search_block(df: DataFrame, block: int) -> DataFrame:
        index = BenchmarkIndex(
            items.where(pmod(xxhash64("*"), lit(n_blocks)) == block).toArrow(),
            window_words,
        )
        return with_text_columns(
            df, index.search, f"n_words bigint, matches {_MATCHES_TYPE}"
        )

    if n_blocks == 1:
        result = search_block(docs, 0)
    else:
        bloom_filter = FingerprintFilter(
            items,
            window_words,
            min(filter_bytes, benchmark_bytes // _TEXT_BYTES_PER_FILTER_BYTE),
        )
        screened = with_text_columns(
            pack_passthrough_columns(docs),
            bloom_filter.screen,
            "n_words bigint, is_suspect boolean",
        )
        n_words = col("n_words")
        is_suspect = col("is_suspect")
        clean_docs = restore_passthrough_columns(
            screened.where(~is_suspect),
            docs.columns,
            n_words=n_words,
            matches=array().cast(_MATCHES_TYPE),
        )

        candidates = KeyedDocuments(
            materialize(
                restore_passthrough_columns(screened.where(is_suspect), docs.columns)
            )
        )
        texts = candidates.rows.select(*candidates.KEY, "text")
        block_results = [
            materialize(search_block(texts, block).drop("text"))
            for block in range(n_blocks)
        ]
        by_document = functools.reduce(DataFrame.union, block_results).groupBy(
            *candidates.KEY, "n_words"
        )
        merged_matches = materialize(
            by_document.agg(flatten(collect_set("matches")).alias("matches"))
        )
        result = restore_passthrough_columns(
            candidates.join(merged_matches),
            docs.columns,
            n_words=n_words,
            matches=col("matches"),
        ).union(clean_docs)
    return result.withColumn("matches", sort_array("matches")).withColumns(
        {
            "n_hit": _count_covered_words(col("matches")),
            "item_ids": sort_array(array_distinct(array_compact("matches.item_id"))),
            "contaminated": F.size("matches") > 0,
        }
    )


def _count_covered_words(matches: Column) -> Column:
    """Count the words covered by at least one match. ``matches`` must be sorted."""

    def add_match(acc: Column, match: Column) -> Column:
        max_end = greatest(acc["reached"], match["end_word"])
        n_new_words = max_end - greatest(acc["reached"], match["first_word"])
        return struct(
            max_end.alias("reached"), (acc["words"] + n_new_words).alias("words")
        )

    initial = struct(lit(0).alias("reached"), lit(0).alias("words"))
    return aggregate(matches, initial, add_match)["words"].cast("bigint")


class _HashedWords:
    """Word spans and hashes for a batch of texts."""

    def __init__(self, texts: Texts):
        self.spans = texts.words(ALPHANUMERIC)
        self.hashes, self.owners = texts.lower().hashes(self.spans), self.spans.owners

    def by_window(self, window_words: int) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each distinct window length with a mask of the texts that use it."""
        window_sizes = np.minimum(self.spans.per_text, window_words)
        return (
            (size, window_sizes == size)
            for size in np.unique(window_sizes[window_sizes > 0]).tolist()
        )

    def winnow(self, window: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and hashes of the k-grams that have the minimum hash in at least one window."""
        ngram_hashes = hash_ngrams(self.hashes, _ngram_size(window))
        positions = arrays.sliding_argmin(
            ngram_hashes, window - _ngram_size(window) + 1
        )[find_ngram_starts(self.owners, window)]
        positions = positions[arrays.run_start_mask(positions)]
        return positions, ngram_hashes[positions]

    def around(self, positions: np.ndarray, window: int, fill_value: int) -> np.ndarray:
        """Return the word hashes of all windows containing each k-gram, padded with ``fill_value`` outside its text."""
        indices = positions[:, None] + np.arange(_ngram_size(window) - window, window)
        clipped = indices.clip(0, len(self.hashes) - 1)
        in_bounds = (clipped == indices) & (
            self.owners[clipped] == self.owners[positions, None]
        )
        return np.where(in_bounds, self.hashes[clipped], np.uint64(fill_value))


def _ngram_size(window: int) -> int:
    return window // 2 + 1


class _Fingerprints:
    """Sorted fingerprints of the benchmark items that share a window length."""

    def __init__(self, items: _HashedWords, window: int, item_mask: np.ndarray):
        positions, keys = items.winnow(window)
        # Deduplicate within each item, since a repeated context only needs to be indexed once.
        context = items.around(positions, window, 0) + np.arange(
            2 * window - _ngram_size(window), dtype=np.uint64
        )
        is_first = ~arrays.has_earlier_duplicate(
            arrays.mix64(context).sum(axis=1) + arrays.mix64(items.owners[positions])
        )
        selected = np.flatnonzero(is_first & item_mask[items.owners[positions]])
        selected = selected[np.argsort(keys[selected])]
        self._items = items
        self._window = window
        self._keys = keys[selected]
        self._places = positions[selected]

    def shared_stretches(self, words: _HashedWords) -> list[tuple[np.ndarray, ...]]:
        """Return batches of merged matching windows as (text-item pair id, start word, end word) arrays."""
        window = self._window
        n_items = len(self._items.spans.per_text)
        positions, keys = words.winnow(window)
        hit_starts = np.searchsorted(self._keys, keys)
        matched = np.flatnonzero(self._keys.take(hit_starts, mode="clip") == keys)
        positions = positions[matched]
        hit_starts = hit_starts[matched]
        hit_counts = np.searchsorted(self._keys, keys[matched], "right") - hit_starts

        spans = []
        for batch in arrays.iter_bounded_slices(hit_counts, _HIT_BATCH_SIZE):
            text_positions = np.repeat(positions[batch], hit_counts[batch])
            item_positions = self._places[
                arrays.expand_ranges(hit_starts[batch], hit_counts[batch])
            ]
            is_equal = words.around(text_positions, window, 1) == self._items.around(
                item_positions, window, 0
            )
            hit_indices, offsets = np.nonzero(
                np.lib.stride_tricks.sliding_window_view(is_equal, window, axis=1).all(
                    axis=2
                )
            )
            starts = (
                text_positions[hit_indices] + offsets + _ngram_size(window) - window
            )
            pair_ids = (
                words.owners[starts] * n_items
                + self._items.owners[item_positions[hit_indices]]
            )
            spans.append(arrays.merge_intervals(pair_ids, starts, starts + window))
        return spans


class BenchmarkIndex:
    """Fingerprint index for one block of benchmark items."""

    def __init__(self, items: pa.Table, window_words: int):
        self._item_ids = items["item_id"].combine_chunks()
        words = _HashedWords(Texts.of(items["text"].combine_chunks()))
        self._tables = [
            _Fingerprints(words, window, item_mask)
            for window, item_mask in words.by_window(window_words)
        ]

    def search(self, texts: Texts) -> Columns:
        """Return each text's ``n_words`` and its ``matches`` against this block."""
        words = _HashedWords(texts)
        span_batches = [
            spans for table in self._tables for spans in table.shared_stretches(words)
        ]
        pair_ids, starts, ends = arrays.merge_intervals(
            *np.hstack([np.zeros((3, 0), np.int64), *span_batches])
        )
        text_indices, item_indices = np.divmod(pair_ids, max(1, len(self._item_ids)))
        word_offsets = arrays.sizes_to_offsets(words.spans.per_text)[text_indices]
        matches = arrays.to_struct_array(
            first_word=starts - word_offsets,
            end_word=ends - word_offsets,
            start=words.spans.starts[starts] - texts.bounds[text_indices],
            end=words.spans.ends[ends - 1] - texts.bounds[text_indices],
            item_id=self._item_ids.take(item_indices),
        )
        match_counts = np.bincount(text_indices, minlength=len(texts))
        return {
            "n_words": words.spans.per_text,
            "matches": arrays.to_list_array(match_counts, matches),
        }


class FingerprintFilter:
    """A Bloom filter of about ``size_bytes`` over the fingerprints of any number of benchmark items.

    There are no false negatives. An undersized filter produces more false positives.
    """

    def __init__(self, items: DataFrame, window_words: int, size_bytes: int):
        self._cells = np.zeros(max(1, size_bytes // 8), np.int64)
        compute_bits = functools.partial(
            _iter_bloom_bits, window_words, len(self._cells)
        )
        bits_df = map_batches(
            items.select("text"), compute_bits, "window int, cell int, bit bigint"
        )
        bits_df, (self._windows,) = materialize_with_metrics(
            bits_df, collect_set("window")
        )
        cell_masks = bits_df.groupBy("cell").agg(bit_or("bit").alias("bits")).toArrow()
        self._cells[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()

    def screen(self, texts: Texts) -> Columns:
        """Return each text's ``n_words`` and ``is_suspect``, true if it may share a fingerprint with an item."""
        words = _HashedWords(texts)
        is_suspect = np.zeros(len(texts), bool)
        for window in self._windows:
            positions, keys = words.winnow(window)
            for probe in range(_FILTER_PROBES):
                cells, bits = _bloom_bit_positions(keys, probe, len(self._cells))
                is_set = (self._cells[cells] & bits) != 0
                positions, keys = positions[is_set], keys[is_set]
            is_suspect[words.owners[positions]] = True
        return {"n_words": words.spans.per_text, "is_suspect": is_suspect}


def _iter_bloom_bits(
    window_words: int, n_cells: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield the Bloom filter bits to set for each item's fingerprints, along with the item's window length."""
    for words in (
        _HashedWords(texts)
        for batch in batches
        for _, texts in Texts.runs(batch["text"])
    ):
        for window, item_mask in words.by_window(window_words):
            positions, keys = words.winnow(window)
            keys = keys[item_mask[words.owners[positions]]]
            for probe in range(_FILTER_PROBES):
                cells, bits = _bloom_bit_positions(keys, probe, n_cells)
                yield {"window": np.full(len(keys), window), "cell": cells, "bit": bits}


def _bloom_bit_positions(
    keys: np.ndarray, probe: int, n_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of the 64-bit filter cell and the bit mask that one probe tests for each fingerprint."""
    hashes = (arrays.mix64(keys + np.uint64(probe)) >> 1).view(np.int64)
    return (hashes >> 6) % n_cells, 1 << (hashes & 63)
