"""K-nearest-neighbour search over sites, with no distance limit."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazeline.functions.geo import EARTH_RADIUS_KM, distance_km, to_cartesian_km
from hazeline.lineage import checkpoint
from hazeline.operators.dedup import top_n_per_key
from hazeline.operators.skew import salted_join
from hazeline.schema import SITE
from hazeline.spatial.cells import CELL, explode_nearby_cells, with_home_cell

OTHER_SITE = ("other_lat", "other_lon")
_CURVE_BITS = 31
_MAX_DISTANCE_KM = math.pi * EARTH_RADIUS_KM

# Distances are compared to the millimetre, so the search radius is padded to include ties.
_TIE_TOLERANCE_KM = 2e-6


def nearest_neighbours(points: DataFrame, k: int) -> DataFrame:
    """Find the exact ``k`` nearest neighbours among distinct points, using a single join.

    Each point gets a radius guaranteed to contain enough neighbours, and searches the grid level
    whose cell size fits that radius. Points in dense areas search small cells and isolated points
    search large ones, which keeps the candidate count low for both.
    """
    level, size_km = F.col("level"), F.pow(2, "level")
    query_points = checkpoint(
        with_search_radius(points, k)
        .withColumn("level", F.ceil(F.log2(2 * F.col("radius"))).cast("int"))
        .withColumns(to_cartesian_km())
    )
    levels = [row.level for row in query_points.select("level").distinct().collect()]

    join_keys = ["level", *CELL]
    query_cells = explode_nearby_cells(query_points, F.col("radius"), size_km).select(
        *join_keys, *SITE, "radius"
    )
    points_by_level = query_points.withColumn(
        "level", F.explode(F.lit(levels).cast("array<int>"))
    )
    indexed_points = (
        with_home_cell(points_by_level, size_km)
        .select(*join_keys, *SITE)
        .toDF(*join_keys, *OTHER_SITE)
    )
    candidates = (
        salted_join(query_cells, indexed_points, join_keys)
        .withColumn("distance_km", distance_km(*SITE, *OTHER_SITE))
        .filter("distance_km <= radius AND (lat <> other_lat OR lon <> other_lon)")
    )
    nearest = top_n_per_key(
        candidates, SITE, [F.round("distance_km", 6), *OTHER_SITE], k
    )
    return nearest.select(*SITE, "place", *OTHER_SITE, "distance_km")


def with_search_radius(points: DataFrame, k: int) -> DataFrame:
    """Add a ``radius`` that contains at least ``k`` other points, or all if there are fewer.

    Any ``k`` other points give an upper bound; adjacent points on a Z-order curve give a tight
    one. The curve is range-partitioned into one segment per task. The few points at the segment
    boundaries then form an extra segment, where they are compared with their neighbours from
    adjacent partitions.
    """
    segments = (
        points.withColumns({"curve": _z_order(), "radius": F.lit(_MAX_DISTANCE_KM)})
        .repartitionByRange("curve", *SITE)
        .withColumn("stretch", F.spark_partition_id())
    )
    regrouped_segment = F.when(F.col("at_end"), -1).otherwise(F.col("stretch"))
    regrouped = _tighten_radius(segments, k).withColumn("stretch", regrouped_segment)
    return _tighten_radius(regrouped, k).select(
        *SITE, (F.col("radius") + _TIE_TOLERANCE_KM).alias("radius")
    )


def _tighten_radius(segments: DataFrame, k: int) -> DataFrame:
    """Shrink each radius using adjacent points in its segment; set ``at_end`` near a boundary."""
    window = Window.partitionBy("stretch").orderBy("curve", *SITE)
    offsets = [offset for offset in range(-k, k + 1) if offset]
    point = F.struct(*SITE)
    neighbours = {
        f"beside{i}": F.lead(point, offset).over(window)
        for i, offset in enumerate(offsets)
    }
    current_radius = F.col("radius")
    distances = [
        F.when(F.isnull(name), current_radius).otherwise(
            distance_km(*SITE, f"{name}.lat", f"{name}.lon")
        )
        for name in neighbours
    ]
    radius = F.least(current_radius, F.sort_array(F.array(*distances))[k - 1]).alias(
        "radius"
    )
    is_boundary = F.greatest(*map(F.isnull, neighbours)).alias("at_end")
    return segments.withColumns(neighbours).select(
        *SITE, "curve", "stretch", radius, is_boundary
    )


def _z_order() -> Column:
    """Compute the Z-order (Morton) code by interleaving the bits of both coordinates."""
    scale = (2**_CURVE_BITS - 1) / 360
    bits = [
        f"shiftleft(bigint(({name} + 180) * {scale}D) & {1 << bit}L, {bit + offset})"
        for offset, name in enumerate(SITE)
        for bit in range(_CURVE_BITS)
    ]
    return F.expr(" | ".join(bits))
