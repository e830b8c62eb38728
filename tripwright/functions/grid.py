"""Square grid cells. At zoom ``z`` a cell is ``1 / 2**z`` degrees wide and includes its west and south edges."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    try_divide,
    when,
)

from tripwright.functions import planar
from tripwright.functions.expressions import with_columns_evaluated_once

CELL_COLUMNS = ("cell_x", "cell_y")

_HALF_WORD = 1 << 31


def cells_per_degree(zoom: int | Column) -> Column:
    """Return the number of cells per degree at a zoom level."""
    return F.pow(lit(2.0), lit(zoom))


def cell_index(degrees: Column, zoom: int | Column) -> Column:
    """Return the cell index of a coordinate along one axis."""
    return floor(degrees * cells_per_degree(zoom)).cast("int")


def cell_index_range(low: Column, high: Column, zoom: int | Column) -> Column:
    """Return the inclusive range of cell indices between two coordinates."""
    return sequence(cell_index(low, zoom), cell_index(high, zoom))


def cell_columns(point: Column, zoom: int | Column) -> list[Column]:
    """Return the ``cell_x`` and ``cell_y`` columns for a position."""
    return [
        cell_index(point["lon"], zoom).alias("cell_x"),
        cell_index(point["lat"], zoom).alias("cell_y"),
    ]


def pack_cell(cell_x: Column, cell_y: Column) -> Column:
    """Pack cell indices into a bigint cell ID that sorts by x, then y."""
    return shiftleft(cell_x.cast("bigint"), 32) + cell_y + _HALF_WORD


def position_to_cell_id(point: Column, zoom: int | Column) -> Column:
    """Return the bigint ID of the cell containing a position."""
    return pack_cell(cell_index(point["lon"], zoom), cell_index(point["lat"], zoom))


def unpack_cell(cell_id: Column) -> list[Column]:
    """Unpack a cell ID into ``cell_x`` and ``cell_y`` columns."""
    cell_y = pmod(cell_id, lit(2 * _HALF_WORD)) - _HALF_WORD
    return [
        shiftright(cell_id, 32).cast("int").alias("cell_x"),
        cell_y.cast("int").alias("cell_y"),
    ]


def explode_segment_cells(
    df: DataFrame, seg: Column, zoom: int | Column, block_bits: int = 0
) -> DataFrame:
    """Explode each row into one row per cell that its segment intersects.

    Adds ``cell_x`` and ``cell_y``, plus ``enters`` and ``leaves``, the fractions along the segment at which
    it enters and leaves the cell. The cost scales with the segment's length, not its bounding box.

    With ``block_bits``, the input comes from a grid traversal that many zoom levels coarser, and each
    row is refined only within its parent cell.
    """
    # Separate columns for the scaled endpoints keep the generated code small enough for the JVM to compile.
    scaled = dict(
        zip(
            ("_x0", "_y0", "_x1", "_y1"),
            (degrees * col("_scale") for degrees in planar.ends(seg)),
        )
    )
    df = df.withColumn("_scale", cells_per_degree(zoom)).withColumns(scaled)
    x0, y0, x1, y1 = map(col, scaled)
    cell_x, cell_y = col("cell_x"), col("cell_y")

    def interpolate_x(y: Column) -> Column:
        return (
            when(y <= y0, x0)
            .when(y >= y1, x1)
            .otherwise(x0 + (y - y0) * (x1 - x0) / (y1 - y0))
        )

    def explode_axis(df: DataFrame, axis: str, a: Column, b: Column) -> DataFrame:
        if not block_bits:
            return df.withColumn(axis, explode(sequence(a.cast("int"), b.cast("int"))))
        start = shiftleft(axis, block_bits)
        low = greatest(least("_a", "_b"), start)
        high = least(greatest("_a", "_b"), start + (2**block_bits - 1))
        bounded_df = with_columns_evaluated_once(
            df, _a=a.cast("int"), _b=b.cast("int")
        ).where(low <= high)
        return bounded_df.withColumn(axis, explode(sequence(low, high))).drop(
            "_a", "_b"
        )

    bands_df = explode_axis(df, "cell_y", floor(y0), floor(y1))
    first_cell_x = floor(interpolate_x(cell_y))
    exit_x = interpolate_x(cell_y + 1)
    # A segment that exits a grid row to the north-east exactly at a corner does not intersect the cell to the east.
    exits_north_east = (cell_y + 1 <= y1) & (x1 > x0)
    last_cell_x = when(
        exits_north_east, greatest(first_cell_x, ceil(exit_x) - 1)
    ).otherwise(floor(exit_x))
    cells_df = explode_axis(bands_df, "cell_x", first_cell_x, last_cell_x)

    t_west = try_divide(cell_x - x0, x1 - x0)
    t_east = try_divide(cell_x + 1 - x0, x1 - x0)
    t_south = try_divide(cell_y - y0, y1 - y0)
    t_north = try_divide(cell_y + 1 - y0, y1 - y0)
    return cells_df.withColumns(
        {
            "enters": greatest(lit(0.0), t_south, least(t_west, t_east)),
            "leaves": least(lit(1.0), t_north, greatest(t_west, t_east)),
        }
    ).drop("_scale", *scaled)
