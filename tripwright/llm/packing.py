"""Pack tokenized documents into training sequences using non-negative least squares (Krell et al., 2021).

The packing plan is computed from a fixed-size histogram of piece lengths, never from the individual
pieces. Spark builds the histogram, ranks the pieces within each length bucket, and joins them to the plan
to map each rank to a sequence.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    crc32,
    desc,
    expr,
    least,
    lit,
    raise_error,
    rpad,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tripwright.functions.expressions import create_literal_df
from tripwright.llm import arrays
from tripwright.llm.frames import (
    Columns,
    map_batches,
    with_group_row_number,
    unpack_struct_columns,
)
from tripwright.llm.solvers import non_negative_least_squares
from tripwright.llm.texts import TEXT_BATCH_BYTES, Texts
from tripwright.llm.tokens import Encoder, Vocabulary
from tripwright.sources.scratch import materialize

ID_BYTES = 4

PackingPlan = Counter[tuple[int, ...]]
"""Number of sequences to build for each combination of length buckets."""


def tokenize_and_split(
    docs_df: DataFrame, vocabulary: Vocabulary, window: int = 2048
) -> DataFrame:
    """Tokenize each full text, append the EOS token, and split only documents longer than ``window``.

    Each output piece has ``doc_id``, ``start``, ``length``, ``doc_tokens`` (the document's total token
    count), and ``ids`` encoded as little-endian unsigned 32-bit integers. Null or empty text yields only
    the EOS token. Duplicate rows and rows with a null ID each produce their own pieces. Extra columns
    are ignored.
    """

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        encoder = None
        for batch in batches:
            encoder = encoder or Encoder(vocabulary)
            for rows, texts in Texts.runs(batch["text"], 4 * TEXT_BATCH_BYTES):
                token_counts, ids = encoder.encode(texts)
                n_pieces = -(-token_counts // window)
                doc_indices = arrays.parent_indices(n_pieces)
                starts = window * arrays.expand_ranges(0, n_pieces)
                lengths = np.minimum(window, token_counts[doc_indices] - starts)
                yield {
                    "doc_id": batch["doc_id"][rows].take(doc_indices),
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": token_counts[doc_indices],
                    "ids": [
                        piece.tobytes()
                        for piece in np.split(ids, np.cumsum(lengths)[:-1])
                    ],
                }

    texts_df = docs_df.select(col("doc_id").cast("bigint"), col("text").cast("string"))
    return map_batches(
        texts_df,
        tokenize_batches,
        "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint",
    )


def pack_pieces(
    pieces_df: DataFrame, window: int = 2048, depth: int = 3, classes: int = 256
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, both zero-based with no gaps.

    Lengths must be between 1 and ``window`` and are rounded up into at most ``classes`` buckets. The
    least-squares step combines up to ``depth`` pieces per sequence. Pieces within a bucket are ordered by
    a hash of ``doc_id``, ``start`` and ``length``, with ties broken arbitrarily. Existing ``sequence_id``
    and ``offset`` columns are overwritten, and all other columns pass through.
    """
    bucket_width = -(-window // classes)
    capacity = window // bucket_width
    length = col("length").cast("bigint")
    valid_length = when(length.between(1, window), length).otherwise(
        raise_error("a piece does not fit the window")
    )
    bucketed_df = materialize(
        pieces_df.select(
            struct("*").alias("piece"),
            least(ceil(valid_length / bucket_width), lit(capacity)).alias("size"),
            xxhash64("doc_id", "start", length).alias("turn"),
        )
    )
    histogram = np.zeros(capacity + 1, np.int64)
    for size, count in bucketed_df.groupBy("size").count().collect():
        histogram[size] = count

    # The plan has only a few rows per bucket regardless of the piece count, so it is safe to broadcast.
    schema = "size bigint, first_rank bigint, n_pieces bigint, per_sequence int, first_sequence bigint"
    plan_df = create_literal_df(
        pieces_df.sparkSession,
        list(_iter_rank_ranges(plan_sequences(histogram, depth))),
        schema,
    )
    rank_offset = col("rank") - col("first_rank")
    offset_window = Window.partitionBy("sequence_id").orderBy(desc("size"), "rank")
    packed_df = (
        with_group_row_number(bucketed_df, "size", capacity, ["turn"], "rank")
        .join(broadcast(plan_df), "size")
        .where((rank_offset >= 0) & (rank_offset < col("n_pieces")))
        .withColumn(
            "sequence_id", expr("first_sequence + (rank - first_rank) div per_sequence")
        )
        .withColumn(
            "offset", F.sum("piece.length").over(offset_window) - col("piece.length")
        )
    )
    return unpack_struct_columns(packed_df, "piece", "sequence_id", "offset")


def build_manifest(
    docs_df: DataFrame, vocabulary: Vocabulary, window: int = 2048
) -> DataFrame:
    """Tokenize and pack documents, replacing ``ids`` with ``ids_crc32`` to avoid shuffling the token IDs."""
    pieces_df = tokenize_and_split(docs_df, vocabulary, window).withColumn(
        "ids", crc32("ids")
    )
    return pack_pieces(pieces_df.withColumnRenamed("ids", "ids_crc32"), window)


def assemble_sequences(
    packed_df: DataFrame, window: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with ``ids``, ``n_tokens`` and the ``pieces`` for an attention mask.

    Sequences are padded to ``window`` unless their length is a power of two, which is its own batch shape.
    """
    pieces = sort_array(
        collect_list(struct("offset", "length", "doc_id", "start", "ids"))
    )
    sequences_df = packed_df.groupBy("sequence_id").agg(
        pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padded_ids = rpad(ids, ID_BYTES * window, lit(pad_id.to_bytes(ID_BYTES, "little")))
    return sequences_df.select(
        "sequence_id",
        when(bit_count("n_tokens") == 1, ids).otherwise(padded_ids).alias("ids"),
        "n_tokens",
        transform("pieces", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )


def plan_sequences(histogram: np.ndarray, depth: int = 3) -> PackingPlan:
    """Build a plan that exactly covers a histogram of length buckets 0 to capacity. Bucket 0 must be empty.

    Residuals are weighted by piece length, since a missing short piece adds little padding.
    """
    capacity = len(histogram) - 1
    combinations = list(_enumerate_exact_fills(capacity, depth, capacity))[1:]
    packing_matrix = np.zeros((capacity, len(combinations)))
    for column, combination in enumerate(combinations):
        np.add.at(packing_matrix[:, column], list(combination), 1)
    weights = np.arange(capacity) / capacity
    repeats = np.rint(
        non_negative_least_squares(
            weights[:, None] * packing_matrix, weights * histogram[:capacity]
        )
    )

    plan = PackingPlan()
    remaining = histogram.tolist()
    _add_combination(plan, remaining, (capacity,), remaining[capacity])
    for column in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
        _add_combination(plan, remaining, combinations[column], int(repeats[column]))
    _pack_best_fit(plan, remaining)
    return plan


def _enumerate_exact_fills(
    capacity: int, depth: int, max_size: int
) -> Iterator[tuple[int, ...]]:
    """Yield all non-increasing tuples of at most ``depth`` sizes that sum to ``capacity``, singleton first."""
    if capacity == 0:
        yield ()
    elif depth:
        for size in range(min(capacity, max_size), -(-capacity // depth) - 1, -1):
            yield from (
                (size, *rest)
                for rest in _enumerate_exact_fills(capacity - size, depth - 1, size)
            )


def _add_combination(
    plan: PackingPlan, remaining: list[int], combination: tuple[int, ...], repeats: int
) -> None:
    """Add a combination to the plan up to ``repeats`` times, leaving slots empty for exhausted buckets."""
    while repeats:
        required = Counter(
            {
                size: min(count, remaining[size])
                for size, count in Counter(combination).items()
                if remaining[size]
            }
        )
        if not required:
            return
        n_sequences = min(
            repeats, *(remaining[size] // count for size, count in required.items())
        )
        for size, count in required.items():
            remaining[size] -= n_sequences * count
        plan[tuple(required.elements())] += n_sequences
        repeats -= n_sequences


def _pack_best_fit(plan: PackingPlan, remaining: list[int]) -> None:
    """Pack the remaining pieces using best-fit decreasing, adding new sequences when none has enough space."""
    capacity = len(remaining) - 1
    for size in range(capacity, 0, -1):
        while remaining[size]:
            best_fit = max(
                (sizes for sizes in plan if sum(sizes) + size <= capacity),
                key=sum,
                default=(),
            )
            per_sequence = min((capacity - sum(best_fit)) // size, remaining[size])
            n_sequences = min(
                remaining[size] // per_sequence,
                plan[best_fit] if best_fit else remaining[size],
            )
            remaining[size] -= n_sequences * per_sequence
            plan[(*best_fit, *[size] * per_sequence)] += n_sequences
            plan -= Counter({best_fit: n_sequences})


def _iter_rank_ranges(plan: PackingPlan) -> Iterator[tuple[int, int, int, int, int]]:
    """Yield ``(size, first_rank, n_pieces, per_sequence, first_sequence)`` rows mapping ranks to sequences."""
    next_rank, next_sequence = Counter(), 0
    for combination, repeats in sorted(plan.items(), reverse=True):
        for size, per_sequence in Counter(combination).items():
            yield size, next_rank[
                size
            ], repeats * per_sequence, per_sequence, next_sequence
            next_rank[size] += repeats * per_sequence
        next_sequence += repeats
