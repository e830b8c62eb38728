"""Exact Jaccard similarity self-join on word shingles, implemented as a blocked sparse matrix product.

Given an incidence matrix A with documents as rows and shingles as columns, the pairwise overlaps are A times
its transpose. Bounds derived from the set sizes prune that product down to small blocks:

1. Prefiltering: a row with a match shares at least ``threshold * size`` of its columns. Document frequencies
   for one band of columns show that most rows have too many unique shingles, and those rows are pruned.
2. Prefix filtering: with columns ordered from rare to common, two matching rows share a column that has at
   least that many columns at or after it. Rows are assigned only to the blocks of these prefix columns, so
   boilerplate generates no candidate pairs.
3. Verification: each block is multiplied in bounded-size tiles to compute the exact overlaps of its rows.
   Large blocks are tiled in order of set size, and two tiles are compared only if their sizes allow a match.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    bool_or,
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    first,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from tripwright.llm import arrays
from tripwright.llm.frames import (
    Columns,
    KeyedDocuments,
    materialize_and_cleanup,
    join_group_aggregates,
    map_groups,
    restore_passthrough_columns,
    text_bytes,
    with_text_columns,
)
from tripwright.llm.texts import Texts, find_ngram_starts, hash_ngrams
from tripwright.plans.graphs import connected_components
from tripwright.plans.lookup import salted_join
from tripwright.sources.scratch import materialize, materialize_with_metrics

# Width of the first band, as a multiple of the fraction of unique columns that a matching row may have.
_BAND_MARGIN = 1.6

# Within a tile, columns that occur in more rows than this are multiplied as fixed-width dense panels.
_SPARSE_HOLDERS = 4
_PANEL_COLUMNS = 2048

# Each pass over a large block grows the searched range by this factor.
_SWEEP_GROWTH = 4


@dataclass(frozen=True)
class Similarity:
    """Two texts match if their sets of ``shingle_words``-word shingles have at least ``percent``% Jaccard similarity.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle is treated as one
    shingle. A text without words has no shingles and matches nothing, not even its exact duplicates.
    """

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need at least one word, and the percentage must be from 1 to 100"
            )

    def links(self, overlap, size, other_size):
        """Return whether sets with these sizes and this overlap meet the threshold. Accepts Columns or arrays."""
        return (100 + self.percent) * overlap >= self.percent * (size + other_size)

    def could_link(self, overlap: Column, size: Column) -> Column:
        """Return whether a set of this size could match any set, given this overlap."""
        return 100 * overlap >= self.percent * size

    def largest_partner(self, overlap: Column, size: Column) -> Column:
        """Return the maximum size of a set that matches a set of this size, given this overlap."""
        return floor((100 + self.percent) * overlap / self.percent) - size

    def with_shingles(self, docs: DataFrame, fraction: float = 1.0) -> DataFrame:
        """Add each text's shingle set ``size`` and its ``shingles`` within the given fraction of the hash range."""
        return with_text_columns(
            docs,
            lambda texts: self._sets(texts, fraction),
            "size bigint, shingles array<bigint>",
        )

    def _sets(self, texts: Texts, fraction: float) -> Columns:
        texts = texts.lower()
        words = texts.words()

        # Zero-pad short texts so that each produces exactly one shingle.
        lengths = np.where(
            words.per_text > 0, np.maximum(words.per_text, self.shingle_words), 0
        )
        hashes = np.zeros(lengths.sum(), np.uint64)
        hashes[
            arrays.expand_ranges(arrays.sizes_to_offsets(lengths)[:-1], words.per_text)
        ] = texts.hashes(words)
        text_indices = arrays.parent_indices(lengths)
        starts = find_ngram_starts(text_indices, self.shingle_words)
        text_indices = text_indices[starts]
        shingles = hash_ngrams(hashes, self.shingle_words)[starts]

        is_first = ~arrays.has_earlier_duplicate(
            shingles + text_indices.astype(np.uint64)
        )
        is_selected = is_first & (shingles >> 48 < fraction * (1 << 16))
        shingle_lists = arrays.to_list_array(
            np.bincount(text_indices[is_selected], minlength=len(texts)),
            shingles[is_selected].view(np.int64),
        )
        return {
            "size": np.bincount(text_indices[is_first], minlength=len(texts)),
            "shingles": shingle_lists,
        }


def find_components(
    docs: DataFrame, similarity: Similarity = Similarity(), tile_rows: int = 256
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles`` and ``component_id``, its connected component's minimum id.

    Null and empty texts match nothing. Every row is treated as a document, so duplicate rows match each
    other, and rows with a null or duplicate id are matched by text as usual. A component's id is null only
    if all its documents have null ids. Other columns are ignored, and empty input gives an empty result.
    """
    return materialize_and_cleanup(
        docs.sparkSession, lambda: JaccardJoin(docs, similarity, tile_rows).components()
    )


def remove_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity(), tile_rows: int = 256
) -> DataFrame:
    """Keep only the document with the minimum id in each connected component, preserving all columns.

    Ties on id are broken by text hash, and duplicate rows are reduced to one. Texts without words are
    always kept. See `find_components` for the other edge cases.
    """
    keyed_docs = KeyedDocuments(docs)
    duplicate_keys = materialize_and_cleanup(
        docs.sparkSession, lambda: JaccardJoin(docs, similarity, tile_rows).surplus()
    )
    deduplicated = keyed_docs.join(duplicate_keys, "anti")
    keep_one_keys = duplicate_keys.where("one_stays")
    if not keep_one_keys.isEmpty():
        deduplicated = deduplicated.unionByName(
            keyed_docs.join(keep_one_keys, "semi").dropDuplicates(list(keyed_docs.KEY))
        )
    return restore_passthrough_columns(deduplicated, docs.columns)


class JaccardJoin:
    """Similarity self-join over documents. The constructor builds candidate blocks; the methods multiply them.

    Each task multiplies at most about twice ``tile_rows`` rows at a time. The setting does not affect results.
    """

    def __init__(
        self,
        docs: DataFrame,
        similarity: Similarity = Similarity(),
        tile_rows: int = 256,
    ):
        self._keyed = KeyedDocuments(docs)
        self._similarity = similarity
        self._tile_rows = tile_rows
        screened = materialize(self._screen())
        self._isolated = screened.where(col("size").isNotNull())
        candidates = self._keyed.join(screened.where(col("size").isNull()).select("id"))
        digest = unhex(sha2(text_bytes(), 256)).alias("digest")
        self._members = materialize(
            candidates.select(*KeyedDocuments.KEY, "text", digest)
        )

        # Exact duplicates share one row of the matrix.
        first_id = F.min(KeyedDocuments.doc_id()).alias("first_id")
        texts = self._members.groupBy("digest").agg(
            first_id, first("text").alias("text")
        )
        shingle_sets = similarity.with_shingles(texts).drop("text")
        self._matrix = materialize(
            shingle_sets.withColumn("row", monotonically_increasing_id())
        )
        self._blocks, (max_block_rows,) = materialize_with_metrics(
            self._find_blocks(), F.max("rows")
        )
        self._largest_block = max_block_rows or 0

    def components(self) -> DataFrame:
        """Assign each document to its connected component. See `find_components`."""
        doc_id = KeyedDocuments.doc_id()
        size = col("size")
        component_id = when(size > 0, col("first.first_id")).otherwise(doc_id)
        labelled = self._labelled_members().select(doc_id, size, component_id)
        return labelled.union(self._isolated.select(doc_id, size, doc_id)).toDF(
            "doc_id", "n_shingles", "component_id"
        )

    def surplus(self) -> DataFrame:
        """Return the keys that `remove_near_duplicates` drops; ``one_stays`` marks duplicate rows that keep one copy."""
        is_canonical = (
            col("digest") == col("first.digest")
        ) & KeyedDocuments.doc_id().eqNullSafe(col("first.first_id"))
        by_key = (
            self._labelled_members().where(col("size") > 0).groupBy(*KeyedDocuments.KEY)
        )
        key_stats = by_key.agg(
            bool_or(is_canonical).alias("one_stays"), F.count("*").alias("copies")
        )
        return key_stats.where(~col("one_stays") | (col("copies") > 1)).drop("copies")

    def pairs(self) -> DataFrame:
        """Return all matching pairs of distinct texts as ``left_id``, ``right_id``, ``overlap`` and ``jaccard``.

        Each text is identified by the minimum id among its exact duplicates (see `copies`). Unlike
        `components`, the output is quadratic in the size of a near-duplicate cluster.
        """
        schema = "left_row bigint, right_row bigint, left_id bigint, right_id bigint, overlap bigint, jaccard double"
        edges = self._multiply(
            self._tile_pairs(self._blocks, self._blocks), _extract_tile_edges, schema
        )
        return edges.distinct().drop("left_row", "right_row")

    def copies(self) -> DataFrame:
        """Map each exact duplicate's ``doc_id`` to its text's smaller ``first_id``, skipping texts without words."""
        texts = self._matrix.where(col("size") > 0).select("digest", "first_id")
        members = salted_join(self._members, texts, ["digest"]).withColumn(
            "doc_id", KeyedDocuments.doc_id()
        )
        return members.where(~col("doc_id").eqNullSafe(col("first_id"))).select(
            "doc_id", "first_id"
        )

    def _screen(self) -> DataFrame:
        """Return every ``id``, with its set ``size`` if the first band of columns rules out a match, else null."""
        band_fraction = _BAND_MARGIN * (100 - self._similarity.percent) / 100
        shingle_sets = self._similarity.with_shingles(
            self._keyed.rows.select("id", "text"), band_fraction
        )
        by_shingle = shingle_sets.select(
            "id", "size", explode("shingles").alias("column")
        ).groupBy("column")
        doc_freqs = by_shingle.agg(
            F.count("*").alias("holders"),
            F.min("id").alias("id"),
            F.min("size").alias("size"),
        )
        unique_shingles = doc_freqs.where(col("holders") == 1).select(
            "id", "size", lit(1).alias("own"), lit(0).alias("rows")
        )
        ids = self._keyed.rows.select("id", lit(None), lit(0), lit(1))
        size = F.max("size")
        is_isolated = (F.sum("rows") == 1) & ~self._similarity.could_link(
            size - F.sum("own"), size
        )
        return (
            unique_shingles.union(ids)
            .groupBy("id")
            .agg(when(is_isolated, size).alias("size"))
        )

    def _find_blocks(self) -> DataFrame:
        """Return the rows of each ``block`` with their shingles. A block's id is the first row containing its columns.

        ``reach`` is an upper bound on a row's overlap with the rows it is first paired with in that block.
        ``is_stray`` is true until a row is known to be connected to the pivot, the block's most representative row.
        """
        size = col("size")
        max_overlap = col("reach")
        has_multiple_rows = col("rows") > 1
        entries = self._matrix.select(
            "row", "size", explode("shingles").alias("column")
        )
        shared_entries = join_group_aggregates(
            entries,
            ["column"],
            col("holders") > 1,
            holders=F.count("*"),
            block=F.min("row"),
        )
        frequency_window = Window.partitionBy("row").orderBy(
            desc("holders"), desc("block")
        )
        column_groups = shared_entries.groupBy(
            "row", "size", "holders", "block"
        ).count()
        overlap_bounds = column_groups.withColumn(
            "reach", F.sum("count").over(frequency_window)
        )
        prefixes = materialize(
            overlap_bounds.where(self._similarity.could_link(max_overlap, size))
        )

        shared_prefixes = join_group_aggregates(
            prefixes,
            ["holders", "block"],
            has_multiple_rows,
            rows=F.count("*"),
            least=F.min(size),
        )
        candidates = shared_prefixes.where(
            self._similarity.links(max_overlap, size, col("least"))
        )
        members = materialize(
            candidates.groupBy("block", "row", "size").agg(
                F.max(max_overlap).alias("reach")
            )
        )
        pivot_row = F.max(struct(max_overlap / size, size, "row"))["row"]
        blocks = join_group_aggregates(
            members, ["block"], has_multiple_rows, rows=F.count("*"), hub=pivot_row
        )
        blocks = blocks.withColumn("is_stray", col("row") != col("hub")).drop("hub")
        return blocks.join(self._matrix.select("row", "first_id", "shingles"), "row")

    def _spanning_links(self) -> DataFrame:
        """Return ``src`` to ``dst`` row edges with the same connected components as the full similarity graph.

        Each tile of a large block is first multiplied with itself and the pivot. Rows connected to the pivot
        need not be compared with each other, so a very large near-duplicate cluster takes linear work.
        """
        n_tiles = self._tiles(col("rows"))
        assigned_tile = when(col("is_stray"), array(pmod(xxhash64("row"), n_tiles)))
        tile = explode(assigned_tile.otherwise(sequence(lit(0), n_tiles - 1)))
        roots = self._connect(
            self._blocks.withColumn("tile", tile).withColumn("other_tile", col("tile"))
        )
        if self._largest_block > self._tile_rows:
            resolved = roots.where("settles").select("block", "row", "settles")
            large_blocks = self._blocks.where(col("rows") > self._tile_rows).join(
                resolved, ["block", "row"], "left"
            )
            large_blocks = large_blocks.withColumn(
                "is_stray", col("is_stray") & col("settles").isNull()
            ).drop("settles")
            roots = functools.reduce(
                DataFrame.union, self._sweeps(materialize(large_blocks)), roots
            )
        return roots.select(col("row").alias("src"), col("root").alias("dst"))

    def _sweeps(self, members: DataFrame) -> Iterator[DataFrame]:
        """Compare unresolved rows with growing random samples of their block.

        A row drops out once it is connected to the pivot or has been compared with the whole block. A row that
        matches one row in a thousand therefore needs a few thousand comparisons, regardless of block size.
        """
        unresolved = members.where("is_stray")
        sample_position = pmod(xxhash64("block", "row"), col("rows"))
        start = 0
        while start < (unresolved.agg(F.max("rows")).first()[0] or 0):
            end = _SWEEP_GROWTH * max(start, self._tile_rows)
            roots = self._connect(
                self._tile_pairs(
                    unresolved, members.where(sample_position.between(start, end - 1))
                )
            )
            yield roots
            remaining = unresolved.where(col("rows") > end).join(
                roots.where("settles"), ["block", "row"], "anti"
            )
            unresolved, start = materialize(remaining), end

    def _connect(self, tiled_df: DataFrame) -> DataFrame:
        return materialize(
            self._multiply(
                tiled_df,
                _compute_tile_roots,
                "block bigint, row bigint, root bigint, settles boolean",
            )
        )

    def _tiles(self, n_rows: Column) -> Column:
        return ceil(n_rows / self._tile_rows)

    def _tile_pairs(self, probes: DataFrame, candidates: DataFrame) -> DataFrame:
        """Assign rows to tile pairs so each probe is compared with the candidates in its block small enough to match.

        Candidates are ordered by ascending size and probes by descending maximum match size, so each row
        only needs a prefix of the other side. Only the per-size counts are sorted to compute this.
        """
        is_probe = col("seeks")
        max_match_size = self._similarity.largest_partner(col("reach"), col("size"))
        combined = probes.withColumns({"seeks": lit(True), "size": max_match_size})
        combined = combined.unionByName(candidates.withColumn("seeks", lit(False)))

        def compute_rank_range(condition: Column, order_by: Column) -> Column:
            count = count_if(condition)
            end = F.sum(count).over(Window.partitionBy("block").orderBy(order_by))
            return struct(count.alias("count"), end.alias("end"))

        rank_ranges = compute_rank_range(is_probe, desc("size")).alias(
            "seekers"
        ), compute_rank_range(~is_probe, asc("size")).alias("partners")
        ranked = salted_join(
            combined,
            materialize(combined.groupBy("block", "size").agg(*rank_ranges)),
            ["block", "size"],
        )

        def select_by_side(probe_value: Column, candidate_value: Column) -> Column:
            return when(is_probe, probe_value).otherwise(candidate_value)

        rank_range = select_by_side(col("seekers"), col("partners"))
        n_to_compare = select_by_side(col("partners.end"), col("seekers.end"))
        assigned_tile = floor(
            (rank_range["end"] - 1 - pmod(xxhash64("row", "size"), rank_range["count"]))
            / self._tile_rows
        )
        paired = ranked.where(n_to_compare > 0).withColumn(
            "met", explode(sequence(lit(0), self._tiles(n_to_compare) - 1))
        )
        return paired.withColumns(
            {
                "tile": select_by_side(assigned_tile, col("met")),
                "other_tile": select_by_side(col("met"), assigned_tile),
            }
        )

    def _multiply(
        self, tiled_df: DataFrame, build_output: Callable[..., Columns], schema: str
    ) -> DataFrame:
        """Compute the overlaps within each tile pair and convert the matches to rows with ``build_output``."""
        similarity = self._similarity
        keys = ["block", "tile", "other_tile"]

        def multiply_tile(tile: pa.Table) -> Columns:
            tile = tile.sort_by([("first_id", "ascending"), ("row", "ascending")])
            tile = tile.filter(arrays.run_start_mask(tile["row"].to_numpy()))
            sizes, columns = arrays.from_list_array(tile["shingles"])
            overlaps = overlap_counts(sizes, columns.to_numpy())
            return build_output(
                tile,
                overlaps,
                similarity.links(overlaps, sizes[:, None], sizes[None, :]),
            )

        return map_groups(
            tiled_df.select(*keys, "row", "is_stray", "first_id", "shingles"),
            keys,
            multiply_tile,
            schema,
        )

    def _labelled_members(self) -> DataFrame:
        """Return the documents that passed the prefilter, with ``first`` identifying their component's canonical text."""
        labels = connected_components(self._spanning_links()).withColumnRenamed(
            "node", "row"
        )
        rows = self._matrix.drop("shingles").join(labels, "row", "left")
        rows = materialize(rows.withColumn("component", coalesce("component", "row")))
        canonical = F.min(
            struct(col("first_id").isNull().alias("unnamed"), "first_id", "digest")
        )
        texts = materialize(
            join_group_aggregates(rows, ["component"], first=canonical).select(
                "digest", "size", "first"
            )
        )
        return salted_join(self._members.drop("text"), texts, ["digest"])


def overlap_counts(sizes: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Multiply a sparse binary matrix, given as a list of columns per row, by its transpose."""
    n_rows = len(sizes)
    order = np.argsort(columns)
    rows = arrays.parent_indices(sizes)[order]
    columns = columns[order]
    _, doc_freqs = arrays.find_runs(arrays.run_start_mask(columns))
    is_dense = np.repeat(doc_freqs > _SPARSE_HOLDERS, doc_freqs)

    counts = np.zeros(n_rows * n_rows, np.int64)
    for offset in range(1, _SPARSE_HOLDERS):
        matched = np.flatnonzero(
            (columns[offset:] == columns[:-offset]) & ~is_dense[offset:]
        )
        counts += np.bincount(
            rows[matched] * n_rows + rows[matched + offset], minlength=len(counts)
        )
    overlaps = counts.reshape(n_rows, n_rows) + counts.reshape(n_rows, n_rows).T

    rows = rows[is_dense]
    dense_columns = arrays.parent_indices(doc_freqs[doc_freqs > _SPARSE_HOLDERS])
    for start, n_entries in zip(
        *arrays.find_runs(arrays.run_start_mask(dense_columns // _PANEL_COLUMNS))
    ):
        panel_columns = dense_columns[start : start + n_entries] % _PANEL_COLUMNS
        panel = np.zeros((n_rows, panel_columns[-1] + 1), np.float32)
        panel[rows[start : start + n_entries], panel_columns] = 1
        overlaps += (panel @ panel.T).astype(np.int64)
    np.fill_diagonal(overlaps, sizes)
    return overlaps


def _compute_tile_roots(
    tile: pa.Table, _overlaps: np.ndarray, linked: np.ndarray
) -> Columns:
    """Find each row's ``root``, its minimum connected row in the tile; ``settles`` marks rows newly connected to the pivot."""
    rows = tile["row"].to_numpy()
    is_unresolved = tile["is_stray"].to_numpy()
    roots, prev_roots = rows, None
    while not np.array_equal(roots, prev_roots):
        roots, prev_roots = np.where(linked, roots, rows.max()).min(axis=1), roots
    is_newly_resolved = is_unresolved & np.isin(roots, roots[~is_unresolved])
    result = {
        "block": tile["block"].to_numpy(),
        "row": rows,
        "root": roots,
        "settles": is_newly_resolved,
    }
    return {
        name: column[is_newly_resolved | (roots != rows)]
        for name, column in result.items()
    }


def _extract_tile_edges(
    tile: pa.Table, overlaps: np.ndarray, linked: np.ndarray
) -> Columns:
    left, right = np.nonzero(np.triu(linked, 1))
    rows = tile["row"].to_numpy()
    ids = tile["first_id"].combine_chunks()
    overlap = overlaps[left, right]
    return {
        "left_row": rows[left],
        "right_row": rows[right],
        "left_id": ids.take(left),
        "right_id": ids.take(right),
        "overlap": overlap,
        "jaccard": overlap / (overlaps[left, left] + overlaps[right, right] - overlap),
    }
