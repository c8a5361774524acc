"""A spatial grid index that turns a radius search into an equi-join.

Cells are cubes in Earth-centred Cartesian coordinates. Unlike latitude/longitude cells, they are
uniform in size and need no special handling at the poles or the antimeridian. Chord distance never
exceeds great-circle distance, so no point within the search radius is missed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.functions.geo import AXES

CELL = tuple(f"cell_{axis}" for axis in AXES)

# Added to the search radius so that rounding errors cannot exclude a point on the boundary.
TOLERANCE_KM = 1e-9


def with_home_cell(points: DataFrame, size_km: Column | float) -> DataFrame:
    """Add the index of the cell containing each point's ``x``, ``y`` and ``z``."""
    return points.withColumns(
        {f"cell_{axis}": F.floor(F.col(axis) / size_km) for axis in AXES}
    )


def explode_nearby_cells(
    points: DataFrame, radius_km: Column | float, size_km: Column | float
) -> DataFrame:
    """Explode each point into one row per cell overlapping its search radius's bounding box.

    This yields at most eight rows per point if the cell size is twice the radius.
    """
    for axis in AXES:
        bounds = [
            F.floor((F.col(axis) + sign * (radius_km + TOLERANCE_KM)) / size_km)
            for sign in (-1, 1)
        ]
        points = points.withColumn(f"cell_{axis}", F.explode_outer(F.sequence(*bounds)))
    return points


def is_home_cell(size_km: Column | float) -> Column:
    """Return a predicate that matches exploded rows whose cell contains the point."""
    containing_cell = F.array(*[F.floor(F.col(axis) / size_km) for axis in AXES])
    return containing_cell == F.array(*CELL)
