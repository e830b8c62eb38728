"""Spatiotemporal proximity joins between journeys."""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bool_or,
    call_function,
    coalesce,
    col,
    count,
    floor,
    hypot,
    inline,
    instr,
    length,
    lit,
    min_by,
    pmod,
    reverse,
    struct,
    xxhash64,
)

from tripwright import settings
from tripwright.functions import geodesy, grid
from tripwright.functions.expressions import register_pickle_by_value
from tripwright.functions.geodesy import (
    ECCENTRICITY_SQ,
    EQUATOR_RADIUS_M,
    MEAN_RADIUS_M,
    position,
)
from tripwright.operators.trips import JOURNEY_ORDER
from tripwright.plans.graphs import find_chain_ends
from tripwright.plans.lookup import LookupTable, salted_join
from tripwright.plans.proximity import BUCKET_COL, SpatiotemporalGrid
from tripwright.sources.scratch import materialize, materialize_with_metrics

register_pickle_by_value(__name__)

_FIX_COLUMNS = ["epoch_s", "lon", "lat"]

# Tile size in buckets (space, time). Large enough that few fixes need replicating into neighbouring tiles.
_BOXES_ACROSS_TILE, _PERIODS_PER_TILE = 8, 3

# A tile is dense if it has more fixes than this, excluding those of its largest journey.
_DENSE_TILE_FIXES = 2048
_PAIRS_PER_BATCH = 500_000

# Up to this many tiles are selected with an IN filter, which avoids materializing a table and joining it.
_SMALL_TILE_COUNT = 1000

# Bit n of ``seconds`` represents epoch second 64 * ``word`` + n.
_WORD_BITS = 64
_ENCOUNTER_BITMAP_SCHEMA = (
    "journey_a string, journey_b string, word bigint, seconds bigint"
)

# Initial zoom level for patches, and an upper bound on the cell diagonal at that level.
_PATCH_ZOOM = 12
_PATCH_DIAGONAL_M = 39

# Unresolved patches are subdivided at each of these zoom levels in turn, and finally into exact positions.
# The remaining levels are skipped once no patch has more than _SMALL_FIX_COUNT fixes.
_FINER_ZOOMS = (14, 16, 18, 20, 22)
_SMALL_FIX_COUNT = 16
_MAX_METRES_PER_DEGREE = 111_700
_ENCOUNTER_KEY = ["journey_a", "journey_b", "epoch_s"]


def find_encounters(
    points: DataFrame, within_m: float = 50, within_s: int = 5
) -> DataFrame:
    """Find journey pairs with points close in space and time, and summarize the matching seconds of ``journey_a``.

    GPS fixes are shuffled once into overlapping spatiotemporal tiles and compared within each tile.
    Pairs of fixes are never shuffled; tasks emit only bitmaps of the seconds in which two journeys met.
    Dense tiles would overload a single task, so they are compared at patch level instead.
    """
    spark = points.sparkSession
    fixes = materialize(points.select("journey_id", *_FIX_COLUMNS).dropna())
    bucket_grid = SpatiotemporalGrid(max(within_m, _PATCH_DIAGONAL_M), 4 * within_s + 1)
    tile_grid = SpatiotemporalGrid(
        _BOXES_ACROSS_TILE * bucket_grid.radius_m,
        _PERIODS_PER_TILE * bucket_grid.seconds,
    )
    tiled_fixes = tile_grid.around(
        tile_grid.home(fixes).withColumnRenamed(BUCKET_COL, "home"),
        -within_s,
        within_s,
        lit(bucket_grid.radius_m),
    )
    tiled_fixes = tiled_fixes.select(
        *fixes.columns,
        col(BUCKET_COL).alias("tile"),
        (col(BUCKET_COL) == col("home")).alias("is_own"),
    )

    tile_size = F.sum("count")
    is_dense = (tile_size > settings.get_skew_row_threshold(spark)) | (
        tile_size - F.max("count") > _DENSE_TILE_FIXES
    )
    use_patches = (is_dense | lit(within_m > geodesy.SHORT_RANGE_M)).alias("by_patches")
    fix_counts = tiled_fixes.groupBy("tile", xxhash64("journey_id")).count()
    tile_stats, (row_count, has_dense_tiles) = materialize_with_metrics(
        fix_counts.groupBy("tile").agg(tile_size.alias("size"), use_patches),
        F.sum("size"),
        bool_or("by_patches"),
    )

    bitmap_dfs = []
    if has_dense_tiles:
        dense_tiled_fixes, tiled_fixes = _split_by_tiles(
            tiled_fixes, tile_stats.where("by_patches").select("tile")
        )
        dense_fixes = materialize(dense_tiled_fixes.select(*fixes.columns).distinct())
        word = floor(col("epoch_s") / _WORD_BITS)
        bit = pmod("epoch_s", lit(_WORD_BITS)).cast("int")
        bitmap = call_function("shiftleft", lit(1).cast("bigint"), bit)
        dense_encounters = _find_dense_encounters(
            dense_fixes, bucket_grid, within_m, within_s
        )
        bitmap_dfs.append(
            dense_encounters.select(
                "journey_a", "journey_b", word.alias("word"), bitmap.alias("seconds")
            )
        )
    bitmap_dfs.append(
        _find_encounters_in_tiles(
            tiled_fixes,
            settings.compute_task_count(spark, row_count),
            bucket_grid,
            within_m,
            within_s,
        )
    )
    return _aggregate_by_pair(reduce(DataFrame.union, bitmap_dfs))


def _split_by_tiles(
    tiled_fixes: DataFrame, tiles: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split fixes into those assigned to the given tiles and the rest."""
    tile_ids = [row.tile for row in tiles.take(_SMALL_TILE_COUNT + 1)]
    if len(tile_ids) <= _SMALL_TILE_COUNT:
        in_tiles = col("tile").isin(tile_ids)
        return tiled_fixes.where(in_tiles), tiled_fixes.where(~in_tiles)
    lookup = LookupTable(tiles)
    return lookup.join(tiled_fixes, ["tile"], "semi"), lookup.join(
        tiled_fixes, ["tile"], "anti"
    )


def _aggregate_by_pair(bitmaps: DataFrame) -> DataFrame:
    """Aggregate `_ENCOUNTER_BITMAP_SCHEMA` rows per journey pair, deduplicating seconds reported by multiple tiles."""
    pair_key = ["journey_a", "journey_b"]
    bitmap = col("seconds")
    start_s = col("word") * _WORD_BITS
    merged_bitmaps = (
        bitmaps.repartition(*pair_key)
        .groupBy(*pair_key, "word")
        .agg(bit_or(bitmap).alias("seconds"))
    )
    return merged_bitmaps.groupBy(*pair_key).agg(
        F.sum(bit_count(bitmap)).alias("close_seconds"),
        F.min(start_s + instr(reverse(F.bin(bitmap)), "1") - 1).alias("first_s"),
        F.max(start_s + length(F.bin(bitmap)) - 1).alias("last_s"),
    )


def _find_encounters_in_tiles(
    tiled_fixes: DataFrame,
    num_tasks: int,
    bucket_grid: SpatiotemporalGrid,
    within_m: float,
    within_s: int,
) -> DataFrame:
    """Return encounter bitmaps for each tile's own fixes, replicating fixes to nearby buckets only after the shuffle."""

    def compare_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _compare_fixes(pa.Table.from_batches(batches), within_m, within_s)

    partitioned = tiled_fixes.withColumn(
        "task", pmod("tile", lit(num_tasks)).cast("int")
    ).repartitionById(num_tasks, "task")
    bucketed = bucket_grid.around(
        bucket_grid.home(partitioned).withColumnRenamed(BUCKET_COL, "home"),
        -within_s,
        within_s,
    )
    is_probe = (col("is_own") & (col(BUCKET_COL) == col("home"))).alias("seeks")
    return (
        bucketed.select("task", BUCKET_COL, "journey_id", *_FIX_COLUMNS, is_probe)
        .groupBy("task")
        .applyInArrow(compare_group, _ENCOUNTER_BITMAP_SCHEMA)
    )


def _compare_fixes(
    fixes: pa.Table, within_m: float, within_s: int
) -> Iterator[pa.RecordBatch]:
    """Compare each probe fix (flagged by ``seeks``) with the fixes in its bucket that have a greater journey id."""
    journey_ids = pc.unique(fixes["journey_id"]).sort()
    journey_idx = pc.index_in(fixes["journey_id"], journey_ids).to_numpy()
    sort_key = (
        np.unique(fixes[BUCKET_COL].to_numpy(), return_inverse=True)[1]
        * len(journey_ids)
        + journey_idx
    )
    order = np.argsort(sort_key)
    is_probe, epoch_s, lon, lat = (
        fixes[name].to_numpy()[order] for name in ("seeks", *_FIX_COLUMNS)
    )
    sort_key = sort_key[order]
    journey_idx = journey_idx[order]
    probes = np.flatnonzero(is_probe)
    candidate_starts = np.searchsorted(sort_key, sort_key[probes], "right")
    candidate_counts = (
        np.searchsorted(
            sort_key, sort_key[probes] - journey_idx[probes] + len(journey_ids)
        )
        - candidate_starts
    )

    batch_bounds = (
        np.flatnonzero(np.diff(np.cumsum(candidate_counts) // _PAIRS_PER_BATCH)) + 1
    )
    for batch_probes, starts, counts in zip(
        *(
            np.split(values, batch_bounds)
            for values in (probes, candidate_starts, candidate_counts)
        )
    ):
        a = np.repeat(batch_probes, counts)
        b = np.arange(len(a)) + np.repeat(starts - np.cumsum(counts) + counts, counts)
        in_time_window = np.abs(epoch_s[a] - epoch_s[b]) <= within_s
        a, b = a[in_time_window], b[in_time_window]
        is_close = _short_distance_m(lon[a], lat[a], lon[b], lat[b]) < within_m
        a, b = a[is_close], b[is_close]
        if len(a):
            keys = np.stack([journey_idx[a], journey_idx[b], epoch_s[a] // _WORD_BITS])
            key_order = np.lexsort(keys)
            group_starts = np.flatnonzero(
                np.diff(keys[:, key_order], prepend=-1).any(axis=0)
            )
            bitmaps = np.bitwise_or.reduceat(
                1 << epoch_s[a[key_order]] % _WORD_BITS, group_starts
            )
            journey_a, journey_b, word = keys[:, key_order[group_starts]]
            pair_columns = {
                "journey_a": journey_ids.take(journey_a),
                "journey_b": journey_ids.take(journey_b),
            }
            yield pa.record_batch({**pair_columns, "word": word, "seconds": bitmaps})


def _short_distance_m(
    lon_a: np.ndarray, lat_a: np.ndarray, lon_b: np.ndarray, lat_b: np.ndarray
) -> np.ndarray:
    """Compute `geodesy.short_distance_m` on NumPy arrays."""
    latitudes = np.radians([lat_a, lat_b, (lat_a + lat_b) / 2])
    terms = 1 - ECCENTRICITY_SQ * np.sin(latitudes) ** 2
    north = (
        EQUATOR_RADIUS_M
        * (1 - ECCENTRICITY_SQ)
        / terms[2] ** 1.5
        * np.sin(np.radians(lat_b - lat_a) / 2)
    )
    radii_product = np.prod(
        EQUATOR_RADIUS_M * np.cos(latitudes[:2]) / np.sqrt(terms[:2]), axis=0
    )
    half_chord = np.sqrt(
        north**2 + radii_product * np.sin(np.radians(lon_b - lon_a) / 2) ** 2
    )
    return 2 * MEAN_RADIUS_M * np.sinh(half_chord / MEAN_RADIUS_M)


def _find_dense_encounters(
    fixes: DataFrame, bucket_grid: SpatiotemporalGrid, within_m: float, within_s: int
) -> DataFrame:
    """Find distinct encounters among arbitrarily dense fixes.

    A patch groups a journey's fixes in one second and grid cell under a representative fix. Two
    representatives within range confirm an encounter; a pair out of range by at least its combined
    spread is pruned. Only unresolved seconds are refined into smaller patches, which avoids comparing
    all pairs of fixes. Patches first join to the other *journeys* in their buckets to avoid same-journey pairs.
    """
    patches = materialize(_aggregate_patches(fixes, _PATCH_ZOOM))
    patch_struct = _patch_struct()
    spread_m = col("spread_m")
    candidates = bucket_grid.around(patches, 0, 0, spread_m).select(
        BUCKET_COL, col("journey_id").alias("journey_b"), patch_struct.alias("b")
    )
    probes = bucket_grid.around(patches, -within_s, within_s, within_m + spread_m)
    probes = probes.select(
        BUCKET_COL,
        col("journey_id").alias("journey_a"),
        "epoch_s",
        patch_struct.alias("a"),
    )
    pairs = (
        salted_join(
            probes, candidates.select(BUCKET_COL, "journey_b").distinct(), [BUCKET_COL]
        )
        .where(col("journey_a") < col("journey_b"))
        .join(candidates, [BUCKET_COL, "journey_b"])
        .where(F.abs(col("epoch_s") - col("b.epoch_s")) <= within_s)
    )
    return _refine_patch_pairs(pairs, fixes, within_m)


def _patch_key(zoom: int | None) -> Column:
    """Build a (journey, second, cell) grouping key, using the exact position as the cell if ``zoom`` is None."""
    x, y = (
        col(axis) if zoom is None else grid.cell_index(col(axis), zoom)
        for axis in ("lon", "lat")
    )
    return struct(
        "journey_id",
        "epoch_s",
        x.cast("double").alias("x"),
        y.cast("double").alias("y"),
    )


def _aggregate_patches(fixes: DataFrame, zoom: int | None) -> DataFrame:
    """Return each patch's representative fix and ``spread_m``, an upper bound on its distance to the patch's other fixes."""
    diagonal = hypot(F.max("lon") - F.min("lon"), F.max("lat") - F.min("lat"))
    patches = fixes.groupBy(_patch_key(zoom).alias("key")).agg(
        F.min("lon").alias("lon"),
        min_by("lat", "lon").alias("lat"),
        (_MAX_METRES_PER_DEGREE * diagonal).alias("spread_m"),
    )
    return patches.select("key.journey_id", "key.epoch_s", "lon", "lat", "spread_m")


def _patch_struct() -> Column:
    return struct("journey_id", *_FIX_COLUMNS, "spread_m")


def _refine_patch_pairs(
    pairs: DataFrame, fixes: DataFrame, within_m: float
) -> DataFrame:
    """Subdivide patch pairs (``a``, ``b``) until all are resolved, and return the distinct encounters."""
    distance_m = geodesy.distance_m(
        col("a"), col("b"), within_m + 2 * _PATCH_DIAGONAL_M
    )
    is_close = col("is_close")
    encounter_dfs = []
    zooms = [_PATCH_ZOOM, *_FINER_ZOOMS, None]
    while True:
        candidates = pairs.where(
            distance_m < within_m + col("a.spread_m") + col("b.spread_m")
        )
        classified = materialize(
            candidates.select(
                *_ENCOUNTER_KEY, "a", "b", (distance_m < within_m).alias("is_close")
            )
        )
        encounter_dfs.append(
            classified.where(is_close).select(*_ENCOUNTER_KEY).distinct()
        )
        unresolved = (
            classified.where(~is_close)
            .join(encounter_dfs[-1], _ENCOUNTER_KEY, "anti")
            .distinct()
        )
        pairs, (unresolved_count,) = materialize_with_metrics(unresolved, count("*"))
        if not unresolved_count:
            return reduce(DataFrame.union, encounter_dfs)

        parent_key = _patch_key(zooms.pop(0)).alias("parent")
        unresolved_patches = (
            pairs.select(inline(array("a", "b"))).select(parent_key).distinct()
        )
        fixes = materialize(
            fixes.withColumn("parent", parent_key)
            .join(unresolved_patches, "parent", "semi")
            .distinct()
        )
        if (
            fixes.groupBy("parent")
            .count()
            .where(col("count") > _SMALL_FIX_COUNT)
            .isEmpty()
        ):
            zooms = [None]
        child_patches = _aggregate_patches(fixes, zooms[0]).select(
            parent_key, _patch_struct().alias("part")
        )
        for side, other_side in ("ab", "ba"):
            keyed_pairs = pairs.select(
                struct(*_ENCOUNTER_KEY, other_side).alias("rest"), f"{side}.*"
            ).select("rest", parent_key)
            pairs = keyed_pairs.join(child_patches, "parent").select(
                "rest.*", col("part").alias(side)
            )


def link_journeys(
    points: DataFrame, within_m: float = 300, within_s: int = 30
) -> DataFrame:
    """Link each journey to the earliest one that starts nearby shortly after it ends, and resolve the chains.

    Devices rotate their journey id mid-drive. All journeys of one drive share the same ``last_id``.
    """
    fix = struct(*JOURNEY_ORDER)
    journeys = materialize(
        points.groupBy("journey_id").agg(
            F.min(fix).alias("first"), F.max(fix).alias("last")
        )
    )
    starts = journeys.select("journey_id", *(f"first.{name}" for name in _FIX_COLUMNS))
    ends = journeys.select("journey_id", *(f"last.{name}" for name in _FIX_COLUMNS))
    successors = _find_earliest_successors(
        ends.select(*_FIX_COLUMNS).distinct(), starts, within_m, within_s
    )
    links = materialize(
        ends.join(successors, _FIX_COLUMNS, "left").select("journey_id", "next_id")
    )

    chain_ends = find_chain_ends(links.dropna().toDF("src", "dst")).withColumnRenamed(
        "src", "journey_id"
    )
    return links.join(chain_ends, "journey_id", "left").select(
        "journey_id",
        "next_id",
        coalesce("last", "journey_id").alias("last_id"),
        coalesce("hops", lit(0)).alias("hops"),
    )


def _find_earliest_successors(
    ends: DataFrame, starts: DataFrame, within_m: float, within_s: int
) -> DataFrame:
    """Find the ``next_id``, if any, for each position and second at which a journey ends.

    Starts in the same second and grid cell form a patch, represented by the one with the smallest id.
    Ends join only to nearby representatives, which bounds the fan-out in dense areas. A patch's other
    members are checked only if its representative is just out of range.
    """
    successor = struct(
        "epoch_s", col("journey_id").alias("next_id"), "lon", "lat"
    ).alias("follower")
    patch_key = struct(
        "epoch_s", grid.position_to_cell_id(position(), _PATCH_ZOOM).alias("cell")
    ).alias("patch")
    members = starts.select(patch_key, successor)
    representatives = members.groupBy("patch").agg(
        F.min("follower").alias("follower"), (count("*") > 1).alias("leads")
    )

    bucket_grid = SpatiotemporalGrid(within_m + _PATCH_DIAGONAL_M, seconds=2 * within_s)
    bucketed = bucket_grid.home(
        representatives.select("*", *(f"follower.{name}" for name in _FIX_COLUMNS))
    ).drop(*_FIX_COLUMNS)
    gap_s = col("follower.epoch_s") - col("epoch_s")
    candidates = (
        bucket_grid.around(ends, 1, within_s)
        .join(bucketed, BUCKET_COL)
        .where(gap_s.between(1, within_s))
    )

    distance_m = geodesy.distance_m(position(), col("follower"), bucket_grid.radius_m)
    borderline = candidates.where(
        col("leads") & distance_m.between(within_m, bucket_grid.radius_m)
    ).drop("follower")
    matches = candidates.unionByName(borderline.join(members, "patch")).where(
        distance_m < within_m
    )
    return matches.groupBy(*_FIX_COLUMNS).agg(
        F.min("follower")["next_id"].alias("next_id")
    )
