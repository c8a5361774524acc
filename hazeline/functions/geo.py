"""Geospatial distances, coordinates and grid cells, assuming a spherical Earth."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def has_valid_coordinates() -> Column:
    """Check whether ``lat`` and ``lon`` are in range. Null and NaN values do not pass."""
    return F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180)


def distance_km(lat: str, lon: str, other_lat: str, other_lon: str) -> Column:
    """Compute the great-circle distance between the points in the named columns."""
    haversine = (
        f"pow(sin(radians({other_lat} - {lat}) / 2), 2)"
        f" + cos(radians({lat})) * cos(radians({other_lat}))"
        f" * pow(sin(radians({other_lon} - {lon}) / 2), 2)"
    )
    return F.expr(f"asin(sqrt(least({haversine}, 1D)))") * (2 * EARTH_RADIUS_KM)


def to_cartesian_km() -> dict[str, Column]:
    """Convert ``lat`` and ``lon`` to Earth-centred ``x``, ``y`` and ``z`` coordinates."""
    lat, lon = F.radians("lat"), F.radians("lon")
    return {
        "x": F.cos(lat) * F.cos(lon) * EARTH_RADIUS_KM,
        "y": F.cos(lat) * F.sin(lon) * EARTH_RADIUS_KM,
        "z": F.sin(lat) * EARTH_RADIUS_KM,
    }


def grid_cell_index(coordinate_col: str, cells_per_degree: Column | int) -> Column:
    """Return a coordinate's row or column index in a latitude/longitude grid."""
    return F.floor(F.col(coordinate_col) * cells_per_degree).cast("int")
