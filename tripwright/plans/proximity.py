"""Spatiotemporal bucketing for running proximity joins as equi-joins."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    cos,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    radians,
    sequence,
    xxhash64,
)

BUCKET_COL = "box"

# Somewhat less than the shortest degree on the ellipsoid, so search ranges are always overestimated.
_METRES_PER_DEGREE = 105_000
_RADII_PER_BUCKET = 4


@dataclass(frozen=True)
class SpatiotemporalGrid:
    """Buckets rows by space and time to find those within ``radius_m`` of one another.

    Requires ``lon``, ``lat`` and ``epoch_s`` columns. Each latitude band is split into as many buckets
    as fit around the globe, so buckets keep their size towards the poles and wrap at the antimeridian.
    Buckets only generate candidate pairs; the caller must apply the exact predicate.
    """

    radius_m: float
    seconds: int

    def home(self, df: DataFrame) -> DataFrame:
        """Add `BUCKET_COL` with the bucket that contains each row."""
        lat_band = floor(self._northing())
        time_bin = floor(col("epoch_s") / self.seconds)
        return df.withColumn(
            BUCKET_COL, self._box(lat_band, floor(self._easting(lat_band)), time_bin)
        )

    def around(
        self,
        df: DataFrame,
        from_s: int,
        to_s: int,
        search_radius_m: Column | None = None,
    ) -> DataFrame:
        """Explode each row to every `BUCKET_COL` within the radius and time offsets ``from_s`` to ``to_s``.

        ``search_radius_m`` overrides the radius per row and may be up to twice ``radius_m``.
        """

        def explode_range(lower: Column, upper: Column) -> Column:
            return explode(sequence(floor(lower), floor(upper)))

        lat_band = col("_band")
        epoch_s = col("epoch_s")
        margin = (
            1 if search_radius_m is None else search_radius_m / self.radius_m
        ) / _RADII_PER_BUCKET
        return (
            df.withColumn(
                "_band",
                explode_range(self._northing() - margin, self._northing() + margin),
            )
            .withColumn(
                "_column",
                explode_range(
                    self._easting(lat_band) - margin, self._easting(lat_band) + margin
                ),
            )
            .withColumn(
                "_period",
                explode_range(
                    (epoch_s + from_s) / self.seconds, (epoch_s + to_s) / self.seconds
                ),
            )
            .withColumn(BUCKET_COL, self._box(lat_band, col("_column"), col("_period")))
            .drop("_band", "_column", "_period")
        )

    @property
    def _degrees(self) -> float:
        return _RADII_PER_BUCKET * self.radius_m / _METRES_PER_DEGREE

    def _northing(self) -> Column:
        return col("lat") / self._degrees

    def _easting(self, lat_band: Column) -> Column:
        return (col("lon") + 180) / 360 * self._columns(lat_band)

    def _columns(self, lat_band: Column) -> Column:
        poleward_edge = least((F.abs(lat_band + 0.5) + 1) * self._degrees, lit(90.0))
        return greatest(
            floor(360 * cos(radians(poleward_edge)) / self._degrees), lit(1)
        )

    def _box(self, lat_band: Column, lon_bin: Column, time_bin: Column) -> Column:
        return xxhash64(lat_band, pmod(lon_bin, self._columns(lat_band)), time_bin)
