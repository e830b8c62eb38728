"""Map matching of trip paths to connected roads with a hidden Markov model (after Newson and Krumm 2009).

Joins find the candidate roads for every vertex and the junctions between roads. Each trip is paired
with only its local road subgraph, on which the Viterbi algorithm finds the minimum-cost road sequence.
Cost computations are vectorized across all trips in a batch, one vertex index at a time.
"""

from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    first,
    flatten,
    lag,
    lit,
    posexplode,
    posexplode_outer,
    size,
    sort_array,
    struct,
    when,
)

from tripwright import settings
from tripwright.functions.expressions import register_pickle_by_value
from tripwright.functions.planar import METRES_PER_DEGREE
from tripwright.operators.archive import TRIP_KEY
from tripwright.operators.roads import RoadIndex, find_junctions
from tripwright.plans.lookup import LookupTable
from tripwright.sources.scratch import materialize_with_metrics

register_pickle_by_value(__name__)

# Costs are negative log likelihoods. The off-map state has the same emission cost as a road 25 m away.
_GPS_NOISE_M = 10.0
_OFF_MAP_M = 25.0
_DETOUR_SCALE_M = 25.0
_TURN_COST = 1.5
_LEAVE_MAP_COST = 5.0

# Within a batch, roads are indexed from 0 in id order.
_NO_ROAD = -1
_VERTICES_PER_BATCH = 50_000

_LEGS_SCHEMA = "array<struct<road_id bigint, first_vertex int, last_vertex int, mean_offset_m double, connected boolean>>"


def match_trips(trips: DataFrame, roads: DataFrame, within_m: float = 50) -> DataFrame:
    """Map-match trips into legs numbered by ``leg_no``. Trips must be unique by journey and end time.

    A leg is a run of vertices on one ``road_id``, which is null for off-map legs. An intermediate
    road that connects two others but has no matched vertex becomes a leg without vertices.
    ``connected`` is true if a leg's road shares a junction with the previous leg's road.
    """
    index = RoadIndex(roads, within_m)
    trips = _repartition_by_vertex_count(trips)
    vertices = index.with_offsets(
        trips.select(*TRIP_KEY, posexplode("path").alias("place", "at")), col("at")
    )
    candidates = F.filter("offsets", lambda offset: offset["metres"] < within_m).alias(
        "near"
    )
    observations = vertices.select(
        *TRIP_KEY, struct("place", "at.lon", "at.lat", candidates).alias("sighting")
    )
    lines = observations.groupBy(*TRIP_KEY).agg(
        sort_array(collect_list("sighting")).alias("line")
    )

    # Explode to one row per candidate road to join the junctions. Keep the line only on the first row to avoid copies.
    candidate_road_ids = array_distinct(flatten("line.near")["road_id"])
    exploded = lines.select(
        "*", posexplode_outer(candidate_road_ids).alias("nth", "road_id")
    )
    trip_roads = exploded.withColumn(
        "line", when(coalesce("nth", lit(0)) == 0, col("line"))
    )
    link = struct("road_id", "other", "lon", "lat")
    trip_subgraphs = (
        LookupTable(
            find_junctions(index.roads)
            .groupBy("road_id")
            .agg(collect_list(link).alias("links"))
        )
        .join(trip_roads, ["road_id"], "left")
        .groupBy(*TRIP_KEY)
        .agg(
            first("line", ignorenulls=True).alias("line"),
            flatten(collect_list("links")).alias("links"),
        )
    )
    matched_legs = arrow_udf(_match_batch, _LEGS_SCHEMA).asNondeterministic()(
        "line", "links"
    )
    numbered_legs = trip_subgraphs.select(
        *TRIP_KEY, posexplode(matched_legs).alias("place", "leg")
    )
    return numbered_legs.select(*TRIP_KEY, (col("place") + 1).alias("leg_no"), "leg.*")


def _repartition_by_vertex_count(trips: DataFrame) -> DataFrame:
    """Repartition paths by trip key, deriving the partition count from the total vertex count.

    Regrouping sorts one wide row per vertex. Adaptive query execution sizes partitions by the much
    smaller unexploded paths, so without an explicit partition count these sorts spill.
    """
    paths, (vertex_count,) = materialize_with_metrics(
        trips.select(*TRIP_KEY, "path"), F.sum(size("path"))
    )
    return paths.repartition(
        settings.compute_task_count(trips.sparkSession, vertex_count), *TRIP_KEY
    )


def count_turns(legs: DataFrame) -> DataFrame:
    """Count ``turns`` per road pair in `match_trips` output, with their ``share`` of all turns from the source road."""
    legs_with_prev = legs.withColumn(
        "from_road",
        lag("road_id").over(Window.partitionBy(*TRIP_KEY).orderBy("leg_no")),
    )
    pairs = legs_with_prev.where("connected").groupBy(
        "from_road", col("road_id").alias("to_road")
    )
    outgoing_turns = F.sum("turns").over(Window.partitionBy("from_road"))
    return pairs.agg(count("*").alias("turns")).withColumn(
        "share", col("turns") / outgoing_turns
    )


def _match_batch(lines: pa.Array, links: pa.Array) -> pa.Array:
    bounds = [
        *_find_run_starts(lines.offsets.to_numpy()[:-1] // _VERTICES_PER_BATCH),
        len(lines),
    ]
    return pa.concat_arrays(
        [
            _match_chunk(lines[start:end], links[start:end])
            for start, end in pairwise(bounds)
        ]
    )


def _match_chunk(lines: pa.ListArray, links: pa.ListArray) -> pa.ListArray:
    """Map-match a chunk of trips and return the legs of each."""
    observations = lines.flatten()
    vertices = pd.DataFrame(
        {name: observations.field(name) for name in ("place", "lon", "lat")}
    )
    candidates = _structs_to_pandas(observations.field("near").flatten()).assign(
        vertex=observations.field("near").value_parent_indices()
    )
    junctions = _structs_to_pandas(links.flatten()).drop_duplicates()
    road_ids = np.union1d(candidates["road_id"], junctions["other"])

    # Each vertex has one state per candidate road plus an off-map state. Transitions link states of consecutive vertices.
    road_states = candidates.assign(
        road=np.searchsorted(road_ids, candidates.pop("road_id"))
    )
    off_map_states = pd.DataFrame(
        {"vertex": vertices.index, "road": _NO_ROAD, "metres": _OFF_MAP_M}
    )
    states = (
        pd.concat([road_states, off_map_states])
        .groupby(["vertex", "road"], as_index=False)["metres"]
        .min()
    )
    states["place"] = vertices["place"].to_numpy()[states["vertex"]]
    sources = pd.DataFrame(
        {"source": states.index, "vertex": states["vertex"] + 1, "old": states["road"]}
    )
    transitions = (
        states[states["place"] > 0]
        .reset_index(names="target")
        .merge(sources, on="vertex")
    )

    road_indices = {
        name: np.searchsorted(road_ids, junctions[name])
        for name in ("road_id", "other")
    }
    connections = _find_road_connections(
        transitions,
        pd.DataFrame({**road_indices, "at": _to_complex_positions(junctions)}),
    )
    route = _find_min_cost_route(
        states,
        _with_transition_costs(
            transitions, connections, _to_complex_positions(vertices)
        ),
    )
    return _build_legs(route, pa.array(road_ids, pa.int64()))


def _structs_to_pandas(structs: pa.StructArray) -> pd.DataFrame:
    return pa.RecordBatch.from_struct_array(structs).to_pandas()


def _to_complex_positions(df: pd.DataFrame) -> np.ndarray:
    return (df["lon"] + 1j * df["lat"]).to_numpy()


def _find_run_starts(keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys. Keys must be non-negative."""
    return np.flatnonzero(np.diff(keys, prepend=-1))


def _find_road_connections(
    transitions: pd.DataFrame, links: pd.DataFrame
) -> pd.DataFrame:
    """Find the connections between each transition's roads: directly at one junction, or ``via`` a third road at two."""
    pairs = transitions.loc[
        transitions["old"] != transitions["road"], ["old", "road"]
    ].drop_duplicates()
    first_hops = pairs.merge(
        links.set_axis(["old", "via", "leave_at"], axis=1), on="old"
    )
    direct = first_hops.assign(via=_NO_ROAD, join_at=first_hops["leave_at"])[
        first_hops["via"] == first_hops["road"]
    ]
    return pd.concat(
        [
            direct,
            first_hops.merge(
                links.set_axis(["road", "via", "join_at"], axis=1), on=["road", "via"]
            ),
        ]
    )


def _with_transition_costs(
    transitions: pd.DataFrame, connections: pd.DataFrame, positions: np.ndarray
) -> pd.DataFrame:
    """Add each transition's cost (``price``), whether it changes between ``connected`` roads, and any ``via`` road."""
    candidates = (
        transitions[["old", "road", "vertex"]]
        .reset_index(names="step")
        .merge(connections, on=["old", "road"])
    )
    vertex = candidates["vertex"].to_numpy()
    waypoints = (
        positions[vertex - 1],
        candidates["leave_at"].to_numpy(),
        candidates["join_at"].to_numpy(),
        positions[vertex],
    )
    detour_m = sum(_distance_m(a, b) for a, b in pairwise(waypoints)) - _distance_m(
        waypoints[0], waypoints[-1]
    )
    candidates["price"] = (
        _TURN_COST * (1 + (candidates["via"] != _NO_ROAD)) + detour_m / _DETOUR_SCALE_M
    )
    best = (
        candidates[candidates["price"] < 2 * _LEAVE_MAP_COST]
        .sort_values(["price", "via"])
        .drop_duplicates("step")
    )

    # Changing between unconnected roads costs the same as leaving and re-entering the map.
    road_count = (transitions["old"] != _NO_ROAD).astype(int) + (
        transitions["road"] != _NO_ROAD
    )
    default_cost = (
        _LEAVE_MAP_COST * road_count * (transitions["old"] != transitions["road"])
    )
    result = transitions.assign(
        price=default_cost, via=_NO_ROAD, connected=transitions.index.isin(best["step"])
    )
    for name in ("price", "via"):
        result.loc[best["step"], name] = best[name].to_numpy()
    return result


def _distance_m(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    east = ((b.real - a.real + 180) % 360 - 180) * np.cos(np.radians(a.imag))
    return np.hypot(east, b.imag - a.imag) * METRES_PER_DEGREE


def _find_min_cost_route(
    states: pd.DataFrame, transitions: pd.DataFrame
) -> pd.DataFrame:
    """Run Viterbi and return each vertex's selected state, with ``via`` and ``connected`` from its incoming transition."""
    transitions = transitions.sort_values(
        ["place", "target", "price", "source"], ignore_index=True
    )
    source, target, transition_cost = (
        transitions[name].to_numpy() for name in ("source", "target", "price")
    )
    path_pos = states["place"].to_numpy()
    vertex = states["vertex"].to_numpy()
    cost = 0.5 * (states["metres"].to_numpy() / _GPS_NOISE_M) ** 2

    target_starts = _find_run_starts(target)
    bounds = np.append(target_starts, len(transitions))
    for low, high in pairwise(
        [*_find_run_starts(path_pos[target[target_starts]]), len(target_starts)]
    ):
        layer = slice(bounds[low], bounds[high])
        group_starts = target_starts[low:high]
        cost[target[group_starts]] += np.minimum.reduceat(
            cost[source[layer]] + transition_cost[layer], group_starts - bounds[low]
        )

    best_incoming = np.lexsort(
        (cost[source] + transition_cost, np.repeat(target_starts, np.diff(bounds)))
    )[target_starts]
    backpointers = np.full(len(states), -1)
    via = np.full(len(states), _NO_ROAD)
    connected = np.zeros(len(states), bool)
    for values, name in (
        (backpointers, "source"),
        (via, "via"),
        (connected, "connected"),
    ):
        values[target[best_incoming]] = transitions[name].to_numpy()[best_incoming]

    best_states = np.lexsort((cost, vertex))[_find_run_starts(vertex)]
    current = best_states[np.roll(path_pos[best_states], -1) == 0]
    is_selected = np.zeros(len(states), bool)
    while len(current):
        is_selected[current] = True
        current = backpointers[current[path_pos[current] > 0]]
    return states.assign(via=via, connected=connected)[is_selected]


def _build_legs(route: pd.DataFrame, road_ids: pa.Array) -> pa.ListArray:
    """Group consecutive vertices on the same road into legs, each preceded by a leg for its ``via`` road, if any."""
    path_pos, road, via = (route[name].to_numpy() for name in ("place", "road", "via"))
    run_starts = np.flatnonzero((path_pos == 0) | (road != np.roll(road, 1)))
    run_lengths = np.diff(run_starts, append=len(route))
    mean_offset_m = (
        np.add.reduceat(route["metres"].to_numpy(), run_starts) / run_lengths
    )

    run_idx = np.repeat(np.arange(len(run_starts)), 1 + (via[run_starts] != _NO_ROAD))
    is_via_leg = np.append(run_idx[1:] == run_idx[:-1], False)
    leg_starts = run_starts[run_idx]
    leg_roads = np.where(is_via_leg, via[leg_starts], road[leg_starts])
    fields = {
        "road_id": road_ids.take(pa.array(leg_roads, mask=leg_roads == _NO_ROAD)),
        "first_vertex": pa.array(path_pos[leg_starts] + 1, pa.int32(), mask=is_via_leg),
        "last_vertex": pa.array(
            path_pos[leg_starts] + run_lengths[run_idx], pa.int32(), mask=is_via_leg
        ),
        "mean_offset_m": pa.array(
            mean_offset_m[run_idx], mask=is_via_leg | (leg_roads == _NO_ROAD)
        ),
        "connected": pa.array(route["connected"].to_numpy()[leg_starts]),
    }
    trip_offsets = np.append(
        np.flatnonzero(path_pos[leg_starts] == 0), len(run_idx)
    ).astype(np.int32)
    return pa.ListArray.from_arrays(
        trip_offsets, pa.StructArray.from_arrays(list(fields.values()), list(fields))
    )
