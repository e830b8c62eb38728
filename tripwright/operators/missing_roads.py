"""Infer roads that are missing from the map using trip paths.

Off-map vertices are aggregated into *spots*, grid cells a few metres wide, and filtered to those
supported by several journeys. The number of spots per map tile is bounded regardless of traffic
density, so a single task can trace the centre lines of each tile.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    collect_set,
    count,
    count_distinct,
    get,
    inline,
    lit,
    posexplode,
    row_number,
    when,
    xxhash64,
    zeroifnull,
)

from tripwright.functions import geodesy, grid, wkt
from tripwright.functions.expressions import register_pickle_by_value
from tripwright.functions.geodesy import position
from tripwright.functions.planar import METRES_PER_DEGREE
from tripwright.operators.roads import RoadIndex, snap_to_roads
from tripwright.plans.proximity import BUCKET_COL, SpatiotemporalGrid
from tripwright.sources.scratch import materialize

register_pickle_by_value(__name__)

# Spots are about 7 m wide, tiles about 3.5 km.
_SPOT_ZOOM = 14
_TILE_ZOOM = 5

# Spots within this radius are clustered into one node. Lines extend half this distance past their end nodes.
_NODE_SPACING_M = 20.0

# A trip may have left the road between consecutive vertices that are farther apart than this.
_MAX_STEP_M = 100

# A line whose ratio of length to endpoint distance exceeds this is split into several roads.
_MAX_SINUOSITY = 1.7


def propose_roads(
    trips: DataFrame, index: RoadIndex, min_journeys: int = 3
) -> DataFrame:
    """Return proposed centre lines as ``wkt``, with the number of off-map ``journeys`` near each.

    A vertex is off-map if no road is within the index's search radius. Lines follow the locations with
    off-map vertices from at least ``min_journeys`` journeys within that radius, and end at tile boundaries.
    """
    vertices = trips.select(
        "journey_id", "path", posexplode("path").alias("place", "at")
    )
    next_vertex = get("path", col("place") + 1)
    is_short_step = geodesy.short_distance_m(col("at"), next_vertex) < _MAX_STEP_M
    located = vertices.select(
        "journey_id",
        "at.*",
        grid.position_to_cell_id(col("at"), _SPOT_ZOOM).alias("spot"),
        when(is_short_step, grid.position_to_cell_id(next_vertex, _SPOT_ZOOM)).alias(
            "next_spot"
        ),
    )
    off_map = materialize(
        snap_to_roads(located, index)
        .where(col("road_id").isNull())
        .select(*located.columns)
    )

    spots = _find_supported_spots(off_map, index.within_m, min_journeys)
    tiles = spots.withColumn("tile", grid.position_to_cell_id(position(), _TILE_ZOOM))
    traced = tiles.groupBy("tile").applyInPandas(
        _trace_centre_lines, "lon array<double>, lat array<double>"
    )
    lines = traced.select(
        wkt.format_linestring(arrays_zip("lon", "lat")).alias("wkt")
    ).distinct()
    proposals = materialize(lines.withColumn("road_id", xxhash64("wkt")))

    with_offsets = RoadIndex(proposals, index.within_m).with_offsets(
        off_map, position()
    )
    nearby = with_offsets.select("journey_id", inline("offsets")).where(
        col("metres") <= index.within_m
    )
    journey_counts = nearby.groupBy("road_id").agg(
        count_distinct("journey_id").alias("journeys")
    )
    return proposals.join(journey_counts, "road_id", "left").select(
        "wkt", zeroifnull("journeys").alias("journeys")
    )


def _find_supported_spots(
    off_map: DataFrame, within_m: float, min_journeys: int
) -> DataFrame:
    """Return the centroid, ``weight`` and ``next_spots`` of each spot with enough journeys nearby."""
    centroid_aggs = (avg(axis).alias(axis) for axis in ("lon", "lat"))
    traffic_aggs = count("*").alias("weight"), collect_set("next_spot").alias(
        "next_spots"
    )
    spots = materialize(
        off_map.groupBy("spot")
        .agg(*centroid_aggs, *traffic_aggs)
        .withColumn("epoch_s", lit(0))
    )

    # Keeping min_journeys journeys per spot is enough to check whether a neighbourhood meets the threshold.
    journey_rank = row_number().over(Window.partitionBy("spot").orderBy("journey_id"))
    spot_journeys = off_map.select("spot", "journey_id").distinct()
    capped_journeys = spot_journeys.withColumn("turn", journey_rank).where(
        col("turn") <= min_journeys
    )
    search_grid = SpatiotemporalGrid(
        within_m + METRES_PER_DEGREE / 2**_SPOT_ZOOM / 2, seconds=1
    )
    neighbours = search_grid.home(spots.join(capped_journeys, "spot")).select(
        BUCKET_COL, "journey_id", position().alias("other")
    )
    candidates = search_grid.around(spots, 0, 0).join(neighbours, BUCKET_COL)
    nearby = candidates.where(
        geodesy.short_distance_m(position(), col("other")) <= search_grid.radius_m
    )
    journey_counts = nearby.groupBy("spot").agg(
        count_distinct("journey_id").alias("journeys")
    )
    return spots.join(
        journey_counts.where(col("journeys") >= min_journeys), "spot", "semi"
    )


def _trace_centre_lines(spots: pd.DataFrame) -> pd.DataFrame:
    """Trace centre lines through one tile's spots. Positions are complex numbers, in metres east and north."""
    spots = spots.sort_values(["weight", "spot"], ascending=False, ignore_index=True)
    lon_scale = METRES_PER_DEGREE * np.cos(np.radians(spots["lat"].abs().min()))
    positions = (
        spots["lon"] * lon_scale + 1j * METRES_PER_DEGREE * spots["lat"]
    ).to_numpy()
    labels = _cluster_positions(positions)
    weights = spots["weight"].to_numpy()
    nodes = pd.Series(weights * positions).groupby(
        labels
    ).sum().to_numpy() / np.bincount(labels, weights)

    next_indices = pd.Index(spots["spot"]).get_indexer(
        np.concatenate(spots["next_spots"]).astype(np.int64)
    )
    edges = (
        np.repeat(labels, spots["next_spots"].map(len))[next_indices >= 0],
        labels[next_indices[next_indices >= 0]],
    )
    lines = []
    for component in _find_connected_nodes(nodes, *edges):
        if len(component) > 1:
            lines += _extract_branches(nodes[component])
        else:
            deviations = positions[labels == component[0]] - nodes[component]
            principal_axis = np.exp(0.5j * np.angle(np.sum(deviations**2)))
            lines.append(
                nodes[component]
                + principal_axis * np.array([-0.5, 0.5]) * _NODE_SPACING_M
            )
    roads = [road for line in lines for road in _split_by_sinuosity(line)]
    lons = [(road.real / lon_scale).clip(-180, 180).round(6) for road in roads]
    lats = [(road.imag / METRES_PER_DEGREE).clip(-90, 90).round(6) for road in roads]
    return pd.DataFrame({"lon": lons, "lat": lats})


def _cluster_positions(positions: np.ndarray) -> np.ndarray:
    """Greedily pick seeds more than the node spacing apart, and label each position with its nearest seed."""
    min_distance = np.full(len(positions), np.inf)
    labels = np.zeros(len(positions), int)
    n_seeds = 0
    while (is_uncovered := min_distance > _NODE_SPACING_M).any():
        seed_distance = np.abs(positions - positions[is_uncovered.argmax()])
        labels[seed_distance < min_distance] = n_seeds
        min_distance = np.minimum(min_distance, seed_distance)
        n_seeds = n_seeds + 1
    return labels


def _find_connected_nodes(
    nodes: np.ndarray, sources: np.ndarray, targets: np.ndarray
) -> Iterator[list[int]]:
    """Yield connected components. Two nodes are adjacent if they are close or a trip passes between them."""
    is_unvisited = np.ones(len(nodes), bool)
    while is_unvisited.any():
        component = [is_unvisited.argmax()]
        is_unvisited[component] = False
        for node in component:
            is_adjacent = np.abs(nodes - nodes[node]) < 2 * _NODE_SPACING_M
            is_adjacent[targets[sources == node]] = is_adjacent[
                sources[targets == node]
            ] = True
            component += np.flatnonzero(is_adjacent & is_unvisited).tolist()
            is_unvisited &= ~is_adjacent
        yield component


def _extract_branches(nodes: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the branches of the nodes' minimum spanning tree, starting with the longest and skipping short stubs."""
    root = _build_spanning_tree(nodes, 0)[1].argmax()
    parents, depths = _build_spanning_tree(nodes, root)
    is_visited = np.arange(len(nodes)) == root
    for rank, tip in enumerate(np.argsort(-depths)):
        path = [tip]
        while not is_visited[path[-1]]:
            path.append(parents[path[-1]])
        is_visited[path] = True
        if rank == 0:
            yield _extend_line_start(_extend_line_start(nodes[path])[::-1])
        elif depths[tip] - depths[path[-1]] > 1.5 * _NODE_SPACING_M:
            yield _extend_line_start(nodes[path])


def _build_spanning_tree(nodes: np.ndarray, root: int) -> tuple[np.ndarray, np.ndarray]:
    """Run Prim's algorithm and return each node's parent and its distance from the root along the tree."""
    parents = np.full(len(nodes), root)
    depths = np.zeros(len(nodes))
    min_distance = np.abs(nodes - nodes[root])
    is_unvisited = np.ones(len(nodes), bool)
    for _ in nodes:
        node = np.where(is_unvisited, min_distance, np.inf).argmin()
        is_unvisited[node], depths[node] = (
            False,
            depths[parents[node]] + min_distance[node],
        )
        node_distance = np.abs(nodes - nodes[node])
        is_closer = is_unvisited & (node_distance < min_distance)
        parents[is_closer], min_distance[is_closer] = node, node_distance[is_closer]
    return parents, depths


def _extend_line_start(line: np.ndarray) -> np.ndarray:
    return np.append(
        line[0] + np.exp(1j * np.angle(line[0] - line[1])) * _NODE_SPACING_M / 2,
        line[1:],
    )


def _split_by_sinuosity(line: np.ndarray) -> list[np.ndarray]:
    """Recursively halve a line until no part exceeds the maximum sinuosity."""
    if np.abs(np.diff(line)).sum() <= _MAX_SINUOSITY * abs(line[-1] - line[0]):
        return [line]
    return _split_by_sinuosity(line[: len(line) // 2 + 1]) + _split_by_sinuosity(
        line[len(line) // 2 :]
    )
