"""Simplify trip paths with the Douglas-Peucker algorithm (1973)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, element_at, transform
from pyspark.sql.types import ArrayType, IntegerType

from tripwright.functions.expressions import register_pickle_by_value

register_pickle_by_value(__name__)


def simplify(trips: DataFrame, tolerance_degrees: float = 0.0001) -> DataFrame:
    """Add ``kept``, the 1-based indices of the retained vertices, and the resulting ``simple_path``.

    Every removed vertex is within the tolerance of the segment that replaces it.
    """

    @arrow_udf(ArrayType(IntegerType()))
    def find_retained_indices(lons: pa.Array, lats: pa.Array) -> pa.Array:
        sizes = lons.value_lengths().to_numpy()
        line_offsets = np.concatenate([[0], np.cumsum(sizes)])
        vertices = lons.flatten().to_numpy() + 1j * lats.flatten().to_numpy()
        retained = _douglas_peucker(vertices, line_offsets, tolerance_degrees)
        path_indices = retained - np.repeat(line_offsets[:-1], sizes)[retained] + 1
        return pa.ListArray.from_arrays(
            np.searchsorted(retained, line_offsets).astype(np.int32),
            path_indices.astype(np.int32),
        )

    with_indices = trips.withColumn(
        "kept", find_retained_indices("path.lon", "path.lat")
    )
    return with_indices.withColumn(
        "simple_path", transform("kept", lambda index: element_at("path", index))
    )


def _douglas_peucker(
    vertices: np.ndarray, line_offsets: np.ndarray, tolerance: float
) -> np.ndarray:
    """Simplify a batch of lines. Each pass splits every segment that exceeds the tolerance at its farthest vertex."""
    keep_mask = np.zeros(len(vertices), dtype=bool)
    keep_mask[line_offsets[:-1]] = keep_mask[line_offsets[1:] - 1] = True
    interior = np.flatnonzero(~keep_mask)
    line_ids = np.searchsorted(line_offsets, interior, side="right")
    left = line_offsets[line_ids - 1]
    right = line_offsets[line_ids] - 1
    while len(interior):
        chord = vertices[right] - vertices[left]
        displacement = vertices[interior] - vertices[left]
        length_sq = np.maximum(np.abs(chord) ** 2, np.finfo(float).tiny)
        distance = np.abs(
            displacement
            - chord * np.clip((displacement * chord.conj()).real / length_sq, 0, 1)
        )

        is_segment_start = np.diff(left, prepend=-1) != 0
        starts = np.flatnonzero(is_segment_start)
        segment_ids = np.cumsum(is_segment_start) - 1
        max_distance = np.maximum.reduceat(distance, starts)[segment_ids]
        pivot = np.minimum.reduceat(
            np.where(distance == max_distance, interior, len(vertices)), starts
        )[segment_ids]

        needs_split = max_distance > tolerance
        keep_mask[pivot[needs_split]] = True
        left = np.where(interior > pivot, pivot, left)
        right = np.where(interior < pivot, pivot, right)
        is_pending = needs_split & (interior != pivot)
        interior = interior[is_pending]
        left = left[is_pending]
        right = right[is_pending]
    return np.flatnonzero(keep_mask)
