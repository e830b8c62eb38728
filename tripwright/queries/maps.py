"""Queries that analyse traffic by road and grid cell."""

from pyspark.sql import DataFrame, SparkSession

from tripwright.operators import (
    grids,
    jams,
    map_matching,
    missing_roads,
    roads,
    sketches,
)
from tripwright.operators.points import POINT_COLUMNS
from tripwright.operators.roads import RoadIndex
from tripwright.queries.inputs import QueryInputs
from tripwright.sources.folders import write_and_read_table


def speed_grid_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return map tiles of traffic volume and mean speed, partitioned by zoom level."""
    inputs = QueryInputs(spark, data_dir)
    return write_and_read_table(
        grids.build_speed_tiles(inputs.points()), inputs.output("tiles"), "zoom"
    )


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the slow, typical and free-flow speed quantiles for each grid cell."""
    return sketches.compute_speed_quantiles(QueryInputs(spark, data_dir).points())


def trip_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the archived trips that pass through each grid cell."""
    return grids.compute_trip_density(QueryInputs(spark, data_dir).keyed_trips())


def trip_end_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous areas where many archived trips start or end."""
    return grids.find_trip_end_hotspots(QueryInputs(spark, data_dir).archived_trips())


def cell_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each grid cell's centrality in the flow graph of archived trips."""
    return grids.rank_cells_by_flow(QueryInputs(spark, data_dir).archived_trips())


def cell_travel_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest drive time from the busiest grid cell to every reachable cell."""
    return grids.compute_shortest_drive_times(
        QueryInputs(spark, data_dir).trip_vertices()
    )


def points_snap_to_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snap each point to the nearest road within thirty metres."""
    inputs = QueryInputs(spark, data_dir)
    return roads.snap_to_roads(
        inputs.points().select(*POINT_COLUMNS), RoadIndex(inputs.roads())
    )


def road_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute traffic volume, speed and speeding statistics for each road."""
    inputs = QueryInputs(spark, data_dir)
    return roads.road_speeds(inputs.points(), RoadIndex(inputs.roads()))


def unmapped_road_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find grid cells with traffic from several vehicles but no mapped road."""
    inputs = QueryInputs(spark, data_dir)
    return roads.find_unmapped_cells(inputs.points(), RoadIndex(inputs.roads()))


def missing_road_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the centre lines of unmapped roads from archived trips."""
    inputs = QueryInputs(spark, data_dir)
    return missing_roads.propose_roads(
        inputs.compacted_trips(), RoadIndex(inputs.roads())
    )


def traffic_jams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect slowdowns connected along roads and over time, with the affected journeys."""
    inputs = QueryInputs(spark, data_dir)
    return jams.detect_traffic_jams(inputs.points(), RoadIndex(inputs.roads()))


def trips_map_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map-match each archived trip to its most likely road sequence, one row per leg."""
    inputs = QueryInputs(spark, data_dir)
    return map_matching.match_trips(inputs.compacted_trips(), inputs.roads())


def road_turn_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the turns that archived trips make from each road onto each connected road."""
    return map_matching.count_turns(trips_map_match(spark, data_dir))
