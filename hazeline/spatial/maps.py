"""Daily heat maps and regional smog events on a latitude/longitude grid."""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.functions.geo import grid_cell_index, has_valid_coordinates
from hazeline.lineage import checkpoint
from hazeline.operators.components import connected_components
from hazeline.operators.series import SITE_DAY, daily_values, with_local_date
from hazeline.operators.skew import join_lookup
from hazeline.schema import POOR_LEVELS, SITE

ZOOM_LEVELS = (1, 4, 16)
SMOG_CELLS_PER_DEGREE = 8

# A node id encodes the date, grid row and grid column as digits in this base, so that ids sort
# in that order and each neighbour is at a constant offset.
_BASE = 4096


def daily_grid_map(readings: DataFrame) -> DataFrame:
    """Aggregate daily PM2.5 by date, zoom level and grid cell, weighting all sites equally."""
    zoom = F.col("cells_per_degree")
    site_days = daily_values(readings.filter(has_valid_coordinates()))
    return (
        site_days.withColumn("cells_per_degree", F.explode(F.lit(list(ZOOM_LEVELS))))
        .groupBy(
            "local_date",
            zoom,
            grid_cell_index("lat", zoom).alias("cell_y"),
            grid_cell_index("lon", zoom).alias("cell_x"),
        )
        .agg(
            F.count("*").alias("n_sites"),
            F.avg("value").alias("mean_pm25"),
            F.max("value").alias("max_pm25"),
        )
    )


def smog_events(readings: DataFrame) -> DataFrame:
    """Find connected components of poor air quality across adjacent grid cells and days."""
    row, column = (
        grid_cell_index(name, SMOG_CELLS_PER_DEGREE) + _BASE // 2 for name in SITE
    )
    node_id = (F.unix_date("local_date").cast("long") * _BASE + row) * _BASE + column
    poor_readings = with_local_date(
        readings.filter(F.col("aqi").isin(*POOR_LEVELS) & has_valid_coordinates())
    )
    site_days = checkpoint(
        poor_readings.groupBy(*SITE_DAY).count().withColumn("node", node_id)
    )

    offsets = [(t * _BASE + y) * _BASE + x for t, y, x in product((-1, 0, 1), repeat=3)]
    forward_neighbours = F.explode(
        F.array(*[F.col("b") + offset for offset in offsets if offset > 0])
    )
    nodes = site_days.select(F.col("node").alias("b")).distinct()
    edges = nodes.select(F.col("b").alias("a"), forward_neighbours.alias("b")).join(
        nodes, "b", "left_semi"
    )

    labelled = join_lookup(
        site_days, connected_components(edges), ["node"], "lat", "left"
    )
    events = labelled.groupBy(F.coalesce("component", "node")).agg(
        F.min("node").alias("lowest"),
        F.min("local_date").alias("first_date"),
        F.max("local_date").alias("last_date"),
        F.count_distinct("node").alias("n_spots"),
        F.count_distinct(*SITE).alias("n_sites"),
        F.sum("count").alias("n_readings"),
    )
    return events.select(
        "first_date",
        _digit(F.expr(f"lowest div {_BASE}")).alias("cell_y"),
        _digit(F.col("lowest")).alias("cell_x"),
        "last_date",
        "n_spots",
        "n_sites",
        "n_readings",
    )


def _digit(number: Column) -> Column:
    return (number % _BASE - _BASE // 2).cast("int")
