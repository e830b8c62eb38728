"""Spatial joins implemented as equi-joins on grid cells."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    lit,
    shiftright,
    when,
)

from tripwright.functions import grid
from tripwright.plans.lookup import LookupTable

ENTRIES = "entries"
PLACE_X, PLACE_Y = "place_x", "place_y"

_KEY, _BLOCK = "_cell", "_block"
_ZOOM_STEP = 4
_MAX_CELLS_ACROSS = 128

# Segments are first matched against coarse blocks of 256 by 256 cells.
_BLOCK_BITS = 8


def zoom_for_extent(extent_degrees: Column, max_zoom: int) -> Column:
    """Return the finest of three zoom levels at which a shape of this extent covers a moderate number of cells."""
    mid_zoom = max_zoom - _ZOOM_STEP
    min_zoom = max_zoom - 2 * _ZOOM_STEP
    return (
        when(extent_degrees * 2**max_zoom <= _MAX_CELLS_ACROSS, max_zoom)
        .when(extent_degrees * 2**mid_zoom <= _MAX_CELLS_ACROSS, mid_zoom)
        .otherwise(min_zoom)
    )


def _cell_key(zoom: int | Column, cell_x: Column, cell_y: Column) -> Column:
    return grid.pack_cell(cell_x * 32 + zoom, cell_y)


def _row_cell_key() -> Column:
    return _cell_key(col("zoom"), col("cell_x"), col("cell_y"))


class CellIndex:
    """Spatial index that maps each grid cell to the geometry fragments needed to test points in it.

    Built from rows of ``zoom``, ``cell_x``, ``cell_y`` and ``entry``.
    """

    def __init__(self, cell_entries: DataFrame):
        block_key = _cell_key(
            col("zoom"), *(shiftright(axis, _BLOCK_BITS) for axis in grid.CELL_COLUMNS)
        ).alias(_BLOCK)
        cells = cell_entries.groupBy(
            "zoom", block_key, _row_cell_key().alias(_KEY)
        ).agg(collect_list("entry").alias(ENTRIES))
        self._cells = LookupTable(cells, collect_set("zoom"))
        self._zooms = sorted(self._cells.facts[0]) or [0]

    def at(self, df: DataFrame, point: Column) -> DataFrame:
        """Add ``point`` as `PLACE_X` and `PLACE_Y`, and the possibly empty `ENTRIES` array of its cells."""
        result = df.withColumns({PLACE_X: point["lon"], PLACE_Y: point["lat"]})
        entry_columns = [f"_entries_{level}" for level in range(len(self._zooms))]
        for zoom, name in zip(self._zooms, entry_columns):
            join_key = _cell_key(
                zoom,
                grid.cell_index(col(PLACE_X), zoom),
                grid.cell_index(col(PLACE_Y), zoom),
            )
            joined = self._cells.join(result.withColumn(_KEY, join_key), [_KEY], "left")
            result = joined.select(
                *result.columns, coalesce(ENTRIES, array()).alias(name)
            )
        return result.withColumn(
            ENTRIES,
            concat(*entry_columns) if len(entry_columns) > 1 else col(*entry_columns),
        ).drop(*entry_columns)

    def along(self, df: DataFrame) -> DataFrame:
        """Join each row to the `ENTRIES` of every indexed cell on its ``line``; see `grid.explode_segment_cells`."""
        return self._cells.join(self.candidate_cells(df), [_KEY]).drop(
            _KEY, _BLOCK, "zoom"
        )

    def candidate_cells(self, df: DataFrame) -> DataFrame:
        """Explode each row into the cells on its ``line``, pruning blocks that contain no indexed cell.

        A segment spanning half the globe thus produces a few hundred rows rather than one per cell crossed.
        """
        segment, zoom = col("line"), col("zoom")
        blocks = grid.explode_segment_cells(
            df.withColumn("zoom", explode(lit(self._zooms))),
            segment,
            zoom - _BLOCK_BITS,
        )
        matched_blocks = self._blocks.join(
            blocks.withColumn(_BLOCK, _row_cell_key()), [_BLOCK], "semi"
        )
        cells = grid.explode_segment_cells(matched_blocks, segment, zoom, _BLOCK_BITS)
        return cells.withColumn(_KEY, _row_cell_key()).drop(
            _BLOCK, "zoom", *grid.CELL_COLUMNS
        )

    @cached_property
    def _blocks(self) -> LookupTable:
        return LookupTable(self._cells.table.select(_BLOCK).distinct())
