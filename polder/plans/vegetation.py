"""Tall vegetation as vector layers: outlines of woods and single trees."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polder.operators import cells as C
from polder.operators.outlines import outlines
from polder.operators.patches import connected_labels
from polder.operators.trees import trees
from polder.plans.points import cells_from_points
from polder.session import work_dir, write_once
from polder.sources import tables
from polder.sources.geojson import write_geojson

TREE_SQUARE = 10_000  # metres across the area of one file of trees


def vegetation_outlines(spark: SparkSession, root: str, tall: float = 2.0, out: str | None = None) -> DataFrame:
    """Polygons around cells with height >= ``tall`` that share sides, with their size and greatest height.

    Below ``out`` (a new folder when not given), ``layers`` gets one GeoJSON file
    for each map sheet.
    """
    out = out or work_dir(spark, "outlines")
    cells = cells_from_points(spark, root).where(F.col("height") >= F.lit(tall)).select("tile_id", "cx", "cy", "height")
    cells = write_once(cells, f"{out}/tall")
    labels = write_once(connected_labels(cells, f"{out}/labels", corners=False), f"{out}/labelled")
    facts = labels.join(cells, ["tile_id", "cx", "cy"]).groupBy("tile_id", "px", "py").agg(
        F.count(F.lit(1)).alias("cells"), F.max("height").alias("max_height")
    )
    start = F.col("rings")[0][0]
    polygons = outlines(labels).join(facts, ["tile_id", "px", "py"]).select(
        "tile_id", start["x"].alias("x"), start["y"].alias("y"), "cells", "max_height", "rings"
    )
    polygons = write_once(polygons, f"{out}/polygons")
    pairs = F.transform("rings", lambda ring: F.transform(ring, lambda p: F.array(p["x"], p["y"])))
    layer = F.format_string("vegetation_%d", "tile_id")
    drawn = polygons.select(layer.alias("layer"), "tile_id", "cells", "max_height", pairs.alias("rings"))
    write_geojson(drawn, "layer", "Polygon", "rings", f"{out}/layers")
    return polygons


def tree_inventory(spark: SparkSession, root: str, tall: float = 2.0, out: str | None = None) -> DataFrame:
    """Treetops of the whole survey with height and crown, whatever sheet their points came in.

    Below ``out`` (a new folder when not given), ``layers`` gets a GeoJSON file of
    points for each square of 10 km.
    """
    out = out or work_dir(spark, "trees")
    whole = tables.lidar_points(spark, root).withColumn("tile_id", F.lit(0).cast("long"))
    canopy = C.point_cells(whole).where(F.col("height") >= F.lit(tall)).select("cx", "cy", "height")
    found = write_once(trees(canopy, f"{out}/steps"), f"{out}/trees")
    square = [F.floor(F.col(c) / TREE_SQUARE) for c in ("cx", "cy")]
    position = F.array(F.col("cx").cast("double"), F.col("cy").cast("double"))
    drawn = found.select(
        F.format_string("trees_%d_%d", *square).alias("layer"), "height", "crown_cells", "mean_height", position.alias("position")
    )
    write_geojson(drawn, "layer", "Point", "position", f"{out}/layers")
    return found
