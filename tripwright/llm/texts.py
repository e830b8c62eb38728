"""Batches of texts stored in a single byte buffer, for vectorised splitting and hashing of words and lines."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripwright.llm import arrays

# Texts are processed in batches of about this size, which keeps a task's arrays small and in the CPU cache.
TEXT_BATCH_BYTES = 1 << 19

_LANE_BYTES = 8
_LANE_MASKS = np.array(
    [(1 << 8 * size) - 1 for size in range(_LANE_BYTES + 1)], np.uint64
)


def byte_class(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching ``pattern`` to 1 and all others to 0."""
    return bytes(
        re.fullmatch(pattern, bytes([value])) is not None for value in range(256)
    )


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")


@dataclass(frozen=True)
class Spans:
    """Byte ranges of a `Texts` batch in ascending order, with the number of ranges per text."""

    starts: np.ndarray
    ends: np.ndarray
    per_text: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each span."""
        return arrays.parent_indices(self.per_text)


@dataclass(frozen=True)
class Texts:
    """Newline-terminated UTF-8 texts concatenated in ``raw``, with their offsets in ``bounds``."""

    raw: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        """Build a batch from a string or binary column, treating nulls as empty texts."""
        values = column.cast(pa.large_binary()).fill_null(b"")
        return cls(
            b"\n".join([*values.to_pylist(), b""]),
            arrays.sizes_to_offsets(pc.binary_length(values).to_numpy() + 1),
        )

    @classmethod
    def runs(
        cls, column: pa.Array, batch_bytes: int = TEXT_BATCH_BYTES
    ) -> Iterator[tuple[slice, Texts]]:
        """Yield consecutive (row slice, batch) pairs from a column. Texts are never split across batches."""
        for row_slice in arrays.iter_bounded_slices(
            pc.binary_length(column).fill_null(0).to_numpy(), batch_bytes
        ):
            yield row_slice, cls.of(column[row_slice])

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def data(self) -> np.ndarray:
        """A ``uint8`` view of the buffer."""
        return np.frombuffer(self.raw, np.uint8)

    def lower(self) -> Texts:
        """Return a copy with ASCII letters lowercased."""
        return Texts(self.raw.lower(), self.bounds)

    def mask(self, class_table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that belong to a `byte_class`."""
        return np.frombuffer(self.raw.translate(class_table), bool)

    def count(self, class_table: bytes, spans: Spans | None = None) -> np.ndarray:
        """Count the bytes in a `byte_class` per text, or per span if given. Each span must be non-empty."""
        if spans is None:
            return np.add.reduceat(
                self.mask(class_table), self.bounds[:-1], dtype=np.int32
            )
        edges = np.column_stack((spans.starts, spans.ends)).ravel()
        return np.add.reduceat(self.mask(class_table), edges, dtype=np.int32)[::2]

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> Spans:
        """Build `Spans` from ascending byte ranges, assigning each range to its text."""
        return Spans(starts, ends, np.diff(np.searchsorted(starts, self.bounds)))

    def words(self, class_table: bytes = NOT_SPACE) -> Spans:
        """Return the maximal runs of bytes in a `byte_class`. The class must not include the newline."""
        edges = np.flatnonzero(np.diff(self.mask(class_table), prepend=False))
        return self.spans(edges[0::2].copy(), edges[1::2].copy())

    def lines(self, words: Spans) -> tuple[Spans, np.ndarray]:
        """Return the spans (excluding newlines) and word counts of the lines that contain at least one word."""
        ends = np.flatnonzero(self.data == ord("\n"))
        starts = np.concatenate(([0], ends + 1))[:-1]
        n_words = np.diff(np.searchsorted(words.starts, ends), prepend=0)
        return self.spans(starts[n_words > 0], ends[n_words > 0]), n_words[n_words > 0]

    def strings(self, spans: Spans) -> list[str]:
        """Decode each span to a Python string."""
        ranges = zip(spans.starts.tolist(), spans.ends.tolist())
        return [self.raw[start:end].decode(errors="replace") for start, end in ranges]

    def hashes(self, spans: Spans) -> np.ndarray:
        """Compute a 64-bit hash of each span, reading eight bytes at a time."""
        lanes = np.ndarray(
            len(self.raw) + 1, "<u8", self.raw + bytes(_LANE_BYTES), strides=(1,)
        )
        lengths = spans.ends - spans.starts
        hashes = arrays.mix64(
            lanes[spans.starts] & _LANE_MASKS[np.minimum(lengths, _LANE_BYTES)]
        )

        multi_lane_idx = np.flatnonzero(lengths > _LANE_BYTES)
        n_extra_lanes = (lengths[multi_lane_idx] - 1) // _LANE_BYTES
        span_idx = np.repeat(multi_lane_idx, n_extra_lanes)
        offsets = _LANE_BYTES * arrays.expand_ranges(1, n_extra_lanes)
        extra_lanes = (
            lanes[spans.starts[span_idx] + offsets]
            & _LANE_MASKS[np.minimum(lengths[span_idx] - offsets, _LANE_BYTES)]
        )
        hashes[multi_lane_idx] += arrays.sum_lists(
            arrays.mix64(extra_lanes ^ arrays.mix64(offsets)), n_extra_lanes
        )
        return arrays.mix64(hashes + lengths.astype(np.uint64))


def hash_ngrams(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash every n-gram of ``size`` words, including the boundary-crossing ones that `find_ngram_starts` excludes."""
    count = max(0, len(word_hashes) - size + 1)
    ngram_hashes = word_hashes[:count].copy()
    for offset in range(1, size):
        ngram_hashes *= arrays.GOLDEN_GAMMA
        ngram_hashes += word_hashes[offset : offset + count]
    return arrays.mix64(ngram_hashes)


def find_ngram_starts(parent_idx: np.ndarray, size: int) -> np.ndarray:
    """Return the start indices of the n-grams whose ``size`` words all have the same parent index."""
    last_word_parents = parent_idx[size - 1 :]
    return np.flatnonzero(parent_idx[: len(last_word_parents)] == last_word_parents)
