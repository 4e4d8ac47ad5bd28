"""Which routes a position lies on, found without comparing it with every route.

The map is divided into cells of about the size of a route's box.  Each cell
lists the boxes that touch it, and a position is compared only with those of its own cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.joins import join_small

# Smallest cell, in degrees: about a hundred metres.
LEAST_CELL = 0.001


def _cell(degrees: Column, size: float) -> Column:
    return F.floor(degrees / F.lit(size))


def boxes_by_cell(bounds: DataFrame, height: float, width: float) -> DataFrame:
    """One row per cell that a box touches, with all of its boxes."""
    def cells(low: str, high: str, size: float) -> Column:
        return F.explode(F.sequence(_cell(F.col(low), size), _cell(F.col(high), size)))

    return (bounds.where("lat_min <= lat_max AND lon_min <= lon_max")
            .withColumn("_lat_cell", cells("lat_min", "lat_max", height))
            .withColumn("_lon_cell", cells("lon_min", "lon_max", width))
            .groupBy("_lat_cell", "_lon_cell")
            .agg(F.collect_list(F.struct("route_id", "lat_min", "lat_max", "lon_min", "lon_max")).alias("_boxes")))


def routes_at(positions: DataFrame, bounds: DataFrame) -> DataFrame:
    """``positions`` that have ``lat`` and ``lon``, with ``found_routes``: the routes whose box holds them, ascending.

    Edges are inside.  Boxes may overlap; a position outside all of them has an empty list.
    """
    size = bounds.agg(F.avg(F.col("lat_max") - F.col("lat_min")), F.avg(F.col("lon_max") - F.col("lon_min"))).first()
    height, width = (max(abs(s or 0.0), LEAST_CELL) for s in size)
    placed = (positions.where("lat IS NOT NULL AND lon IS NOT NULL")
              .withColumn("_lat_cell", _cell(F.col("lat"), height)).withColumn("_lon_cell", _cell(F.col("lon"), width)))
    near = join_small(placed, boxes_by_cell(bounds, height, width), ["_lat_cell", "_lon_cell"], "left")
    inside = F.filter("_boxes", lambda b: F.col("lat").between(b["lat_min"], b["lat_max"])
                      & F.col("lon").between(b["lon_min"], b["lon_max"]))
    found = F.array_sort(F.transform(inside, lambda b: b["route_id"]))
    return near.withColumn("found_routes", F.coalesce(found, F.array().cast("array<string>"))).drop(
        "_lat_cell", "_lon_cell", "_boxes")
