"""Match sites to the manually maintained location list, and cluster its near-duplicates."""

import itertools
import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.functions.geo import (
    AXES,
    EARTH_RADIUS_KM,
    distance_km,
    has_valid_coordinates,
    to_cartesian_km,
)
from hazeline.lineage import checkpoint
from hazeline.operators.components import connected_components
from hazeline.operators.skew import salted_join, join_lookup
from hazeline.schema import SITE
from hazeline.spatial.cells import (
    CELL,
    TOLERANCE_KM,
    explode_nearby_cells,
    with_home_cell,
)

# Each refinement subdivides a cell into this many parts along every axis.
_SPLIT = 4


def match_sites(
    readings: DataFrame, locations: DataFrame, within_km: float = 0.1
) -> DataFrame:
    """Return each site's nearest location within ``within_km``, and the number of candidates.

    Both sides are deduplicated by coordinates first, so duplicate points add no join cost.
    """
    position = {
        axis: F.when(has_valid_coordinates(), value)
        for axis, value in to_cartesian_km().items()
    }
    sites = (
        readings.groupBy(*SITE)
        .agg(F.count("*").alias("n_readings"))
        .withColumns(position)
    )
    points = (
        locations.filter(has_valid_coordinates())
        .groupBy(*SITE)
        .agg(F.count("*").alias("listings"), F.min("location_id").alias("location_id"))
        .withColumns(position)
    )
    indexed_locations = with_home_cell(points, 2 * within_km).selectExpr(
        *CELL, "listings", "location_id", "lat AS listed_lat", "lon AS listed_lon"
    )
    distance = distance_km(*SITE, "listed_lat", "listed_lon")
    is_near = F.col("listings").isNotNull() & (distance <= within_km)
    match_kind = F.expr(
        "IF(lat = listed_lat AND lon = listed_lon, 'exact', 'near') AS match_kind"
    )
    matches = (
        salted_join(
            explode_nearby_cells(sites, within_km, 2 * within_km),
            indexed_locations,
            CELL,
            "left",
        )
        .groupBy(*SITE, "n_readings")
        .agg(
            F.sum(F.when(is_near, F.col("listings")).otherwise(0)).alias(
                "n_candidates"
            ),
            F.min(
                F.when(
                    is_near, F.struct(F.round(distance, 6), "location_id", match_kind)
                )
            ).alias("best"),
        )
    )
    best_matches = matches.select("*", "best.location_id", "best.match_kind").drop(
        "best"
    )
    return best_matches.fillna({"match_kind": "none"})


def merge_nearby(locations: DataFrame, within_km: float = 0.5) -> DataFrame:
    """Cluster duplicate or transitively nearby locations, labelling each group by its lowest id.

    Cells are small enough that all points in one are connected, with no distance checks needed.
    This leaves finding the edges between neighbouring cells and their connected components.
    """
    chord_km = 2 * EARTH_RADIUS_KM * math.sin(within_km / (2 * EARTH_RADIUS_KM))
    size_km = (chord_km - TOLERANCE_KM) / math.sqrt(3)
    points = (
        locations.filter(has_valid_coordinates())
        .select("location_id", *SITE)
        .withColumns(to_cartesian_km())
    )
    cells = checkpoint(_cell_bounding_boxes(points, size_km))

    components = connected_components(
        _linked_cells(points, cells, size_km, chord_km, within_km)
    )
    labelled = cells.join(components, "node", "left").select(
        *CELL, "node", "n", F.coalesce("component", "node").alias("component")
    )
    groups = labelled.groupBy("component").agg(
        F.min("node").alias("group_id"), F.sum("n").alias("group_size")
    )
    cell_groups = join_lookup(labelled, groups, ["component"], "node").select(
        *CELL, "group_id", "group_size"
    )
    grouped = join_lookup(
        with_home_cell(points, size_km), cell_groups, CELL, "location_id"
    )
    invalid_locations = locations.filter(
        ~has_valid_coordinates().eqNullSafe(True)
    ).selectExpr("location_id", "location_id AS group_id", "1L AS group_size")
    return grouped.select(*invalid_locations.columns).unionByName(invalid_locations)


def _cell_bounding_boxes(points: DataFrame, size_km: float) -> DataFrame:
    """Return each non-empty cell's lowest id (``node``), count, and bounds with a sample point."""
    bounds = [f"min({axis}) AS low_{axis}, max({axis}) AS high_{axis}" for axis in AXES]
    sample = "min_by(lat, location_id) AS lat, min_by(lon, location_id) AS lon"
    return (
        with_home_cell(points, size_km)
        .groupBy(*CELL)
        .agg(
            F.min("location_id").alias("node"),
            F.count("*").alias("n"),
            F.expr(f"struct({sample}, {', '.join(bounds)}) AS box"),
        )
    )


def _linked_cells(
    points: DataFrame,
    cells: DataFrame,
    size_km: float,
    chord_km: float,
    within_km: float,
) -> DataFrame:
    """Return the edges ``(a, b)`` between cells that have points at most ``within_km`` apart.

    Most pairs are resolved by one sample point per cell, or by the gap between their bounding
    boxes. Only the remaining pairs are subdivided and checked again, so two dense cells never
    need an all-pairs comparison.
    """

    def select_join_side(boxes: DataFrame, name: str, parent: F.Column) -> DataFrame:
        return boxes.select(
            parent.alias(f"parent_{name}"),
            F.array(*CELL).alias(f"cell_{name}"),
            F.col("node").alias(name),
            F.col("box").alias(f"box_{name}"),
        )

    squared_gaps = [
        f"pow(greatest(box_a.low_{x} - box_b.high_{x}, box_b.low_{x} - box_a.high_{x}, 0), 2)"
        for x in AXES
    ]
    widths = [
        f"box_{name}.high_{x} - box_{name}.low_{x}" for name in "ab" for x in AXES
    ]
    is_candidate = F.sqrt(F.expr(" + ".join(squared_gaps))) <= chord_km + TOLERANCE_KM
    is_divisible = F.expr(f"greatest({', '.join(widths)})") > TOLERANCE_KM
    is_linked = (
        distance_km("box_a.lat", "box_a.lon", "box_b.lat", "box_b.lon") <= within_km
    )
    parent = F.array(*[F.floor(F.col(name) / _SPLIT) for name in CELL])

    # An edge spans at most two cells per axis, so its other end is in one of eight parent cells.
    nearby_parents = [
        F.array(
            *[
                F.floor((F.col(name) + offset) / _SPLIT)
                for name, offset in zip(CELL, offsets)
            ]
        )
        for offsets in itertools.product((-2, 2), repeat=len(CELL))
    ]
    pairs = select_join_side(cells, "a", F.explode(F.array(*nearby_parents))).join(
        select_join_side(cells, "b", parent), F.expr("parent_a = parent_b AND a < b")
    )
    edges = []
    while True:
        evaluated = checkpoint(
            pairs.filter(is_candidate).select(
                "a",
                "b",
                "cell_a",
                "cell_b",
                is_linked.alias("linked"),
                is_divisible.alias("divisible"),
            )
        )
        edges.append(evaluated.filter("linked").select("a", "b").distinct())
        unresolved = evaluated.filter("divisible").join(
            edges[-1], ["a", "b"], "left_anti"
        )
        if unresolved.isEmpty():
            return reduce(DataFrame.unionByName, edges)
        size_km /= _SPLIT
        subcells = _cell_bounding_boxes(points, size_km)
        pairs = unresolved.selectExpr(
            "a", "b", "cell_a AS parent_a", "cell_b AS parent_b"
        )
        for name in "ab":
            pairs = pairs.join(
                select_join_side(subcells, name, parent).drop(name), f"parent_{name}"
            )
