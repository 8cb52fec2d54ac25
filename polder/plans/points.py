"""Jobs over the decoded survey points: the cell table, sheet rasters and reports.

Every job reads ``lidar_points`` below a data folder and handles all map sheets
in one Spark job; nothing is looped over sheets on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polder.functions.cells import snap
from polder.operators import cells as C
from polder.operators.ground import fill_from_nearest, ground_cells
from polder.operators.place import write_by_place
from polder.session import work_dir
from polder.sources import tables
from polder.sources.cells_table import read_cells, write_cells


def cells_from_points(spark: SparkSession, root: str) -> DataFrame:
    """The cell table computed from all points below ``root`` (not persisted)."""
    return C.point_cells(tables.lidar_points(spark, root))


def tile_cells(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build and persist the 1 m cell table, one partition per sheet.

    Returns the table as read back from ``out`` (a new folder below the
    checkpoint root when not given).
    """
    out = out or work_dir(spark, "cells")
    write_cells(cells_from_points(spark, root), out)
    return read_cells(spark, out)


def height_pixels_from_cells(cells: DataFrame) -> DataFrame:
    """Painted pixels ``(tile_id, py, px, code)`` of every sheet raster."""
    coded = C.with_code(cells)
    return C.paint_blocks(coded, C.sheet_extents(cells))


def height_raster(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Points to one 0.5 m height-code raster per sheet (missing heights as 0).

    The cell table is persisted first and rasterised from the written copy.
    """
    cells = tile_cells(spark, root, out)
    return height_pixels_from_cells(cells)


def write_height_rasters(cells: DataFrame, out_dir: str) -> DataFrame:
    """Write one georeferenced one-band uint8 GeoTIFF per sheet (nodata 0), named ``<tile_id>.tif``."""
    from polder.sources.geotiff import write_geotiffs

    painted = height_pixels_from_cells(cells).withColumnRenamed("tile_id", "raster_id")
    grids = C.raster_grids(cells).select(
        F.col("tile_id").alias("raster_id"),
        F.concat(F.col("tile_id").cast("string"), F.lit(".tif")).alias("name"),
        "width", "height", "a", "b", "c", "d", "e", "f", "epsg",
    )
    return write_geotiffs(painted, grids, out_dir, ["code"], "uint8", 0)


def points_by_place(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rewrite all points so that neighbours share files; returns the files with their extents.

    The table below ``out`` can replace ``lidar_points``: jobs for a small area
    then read few files.
    """
    return write_by_place(tables.lidar_points(spark, root), out or f"{work_dir(spark, 'place')}/lidar_points.parquet")


def tile_raster_grids(spark: SparkSession, root: str) -> DataFrame:
    """Each sheet's raster grid: extent, size and georeference."""
    return C.raster_grids(cells_from_points(spark, root))


def densify_height_raster(spark: SparkSession, root: str) -> DataFrame:
    """Full rectangular height raster of every sheet, nodata 0 where unpainted."""
    cells = cells_from_points(spark, root)
    painted = height_pixels_from_cells(cells)
    grids = C.raster_grids(cells).select("tile_id", "width", "height")
    return C.densify(painted, grids, "tile_id", "code", 0)


def missing_height_count(spark: SparkSession, root: str) -> DataFrame:
    """Per sheet: cells, cells without ground under vegetation, ground-only cells."""
    cells = cells_from_points(spark, root)
    return cells.groupBy("tile_id").agg(
        F.count(F.lit(1)).alias("cells"),
        F.count_if(F.col("height").isNull()).alias("missing"),
        F.count_if(F.col("z_ground").isNotNull() & F.col("z_vegetation").isNull()).alias("ground_only"),
    )


def sheet_height_summary(spark: SparkSession, root: str, tall: float = 2.0) -> DataFrame:
    """Per sheet: cells, vegetated cells, mean and maximum height, tall cells."""
    cells = cells_from_points(spark, root)
    h = F.col("height")
    return cells.groupBy("tile_id").agg(
        F.count(F.lit(1)).alias("cells"),
        F.count("z_vegetation").alias("vegetated"),
        F.avg(h).alias("mean_height"),
        F.max(h).alias("max_height"),
        F.count_if(h >= F.lit(tall)).alias("tall_cells"),
    )


def height_code_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Cells per height code and sheet (missing heights coded as 0 m)."""
    coded = C.with_code(cells_from_points(spark, root))
    return coded.groupBy("tile_id", "code").agg(F.count(F.lit(1)).alias("cells"))


def class_counts(spark: SparkSession, root: str) -> DataFrame:
    """Points per class and sheet with the class name and the class's share."""
    points = tables.lidar_points(spark, root)
    counts = points.groupBy("tile_id", "classification").agg(F.count(F.lit(1)).alias("points"))
    per_sheet = counts.groupBy("tile_id").agg(F.sum("points").alias("_total"))
    names = F.broadcast(tables.point_classes(spark, root).select(F.col("code").alias("classification"), "name"))
    return (
        counts.join(per_sheet, "tile_id")
        .join(names, "classification", "left")
        .select("tile_id", "classification", "name", "points",
                (F.col("points") / F.col("_total")).alias("share"))
    )


def surface_model(spark: SparkSession, root: str) -> DataFrame:
    """1 m surface model: highest non-noise return and lowest ground per cell."""
    return C.surface_cells(tables.lidar_points(spark, root))


def building_heights(spark: SparkSession, root: str) -> DataFrame:
    """Roof height above ground per cell from building-class points."""
    return C.building_cells(tables.lidar_points(spark, root))


def seam_cells(spark: SparkSession, root: str) -> DataFrame:
    """Cells claimed by two or more sheets, with the spread of their heights.

    A position is shared by at most a handful of sheets, so collecting the
    sheet ids per position is bounded.
    """
    cells = cells_from_points(spark, root)
    return (
        cells.groupBy("cx", "cy")
        .agg(
            F.array_sort(F.collect_set("tile_id")).alias("tile_ids"),
            F.min("height").alias("min_height"),
            F.max("height").alias("max_height"),
        )
        .where(F.size("tile_ids") >= 2)
    )


def void_cells(spark: SparkSession, root: str) -> DataFrame:
    """Empty cells inside each sheet's occupied extent (no return of any class)."""
    occupied = C.occupied_cells(tables.lidar_points(spark, root))
    ext = occupied.groupBy("tile_id").agg(
        F.min("cx").alias("x0"), F.max("cx").alias("x1"), F.min("cy").alias("y0"), F.max("cy").alias("y1")
    )
    rows = ext.select("tile_id", "x0", "x1", F.explode(F.sequence("y0", "y1")).alias("cy")).repartition("tile_id", "cy")
    grid = rows.select("tile_id", F.explode(F.sequence("x0", "x1")).alias("cx"), "cy")
    return grid.join(occupied, ["tile_id", "cx", "cy"], "left_anti").select("tile_id", "cx", "cy")


def cell_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """Every cell with the heights of its eight spatial neighbours."""
    return C.neighbour_values(cells_from_points(spark, root), "height", tables.lidar_points(spark, root).count())


def approx_height_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """10th, 50th and 90th height percentile per sheet within a small rank error.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    ``1/accuracy``), merged map-side, so a huge sheet costs no more memory.
    """
    cells = cells_from_points(spark, root).where(F.col("height").isNotNull())
    q = F.percentile_approx("height", [0.1, 0.5, 0.9], accuracy)
    return cells.groupBy("tile_id").agg(F.count(F.lit(1)).alias("heights"), q.alias("_q")).select(
        "tile_id", "heights", F.col("_q")[0].alias("q10"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q90")
    )


def approx_occupied_cells(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Exact point count and a HyperLogLog estimate of occupied cells per sheet."""
    points = tables.lidar_points(spark, root)
    cell = F.struct(snap("x").alias("cx"), snap("y").alias("cy"))
    return points.groupBy("tile_id").agg(
        F.count(F.lit(1)).alias("points"),
        F.approx_count_distinct(cell, rsd).cast("double").alias("cells_estimate"),
    )


def points_above_ground(spark: SparkSession, root: str) -> DataFrame:
    """Every point with the ground nearest to its cell and its height above it."""
    points = tables.lidar_points(spark, root).select("file_id", "tile_id", "x", "y", "z", "classification")
    ground = fill_from_nearest(ground_cells(points))
    return C.with_cell(points).join(ground, ["cx", "cy"]).select(*points.columns, "ground", (F.col("z") - F.col("ground")).alias("above"))


# Reference SQL (DuckDB dialect) over the survey tables registered as views,
# used by the tests to check the jobs above on the given tables.

CELLS_SQL = """
WITH p AS (
  SELECT tile_id, CAST(round_even(x, 0) AS BIGINT) AS cx, CAST(round_even(y, 0) AS BIGINT) AS cy, z, classification
  FROM lidar_points WHERE classification IN (1, 2)
), c AS (
  SELECT tile_id, cx, cy,
         min(CASE WHEN classification = 2 THEN z END) AS z_ground,
         max(CASE WHEN classification = 1 THEN z END) AS z_vegetation
  FROM p GROUP BY tile_id, cx, cy
)
SELECT tile_id, cx, cy, z_ground, z_vegetation,
       CASE WHEN z_vegetation IS NULL THEN 0.0 ELSE z_vegetation - z_ground END AS height
FROM c
"""

CODED_CELLS_SQL = f"""
SELECT *, CAST(least(round_even(sqrt(abs(coalesce(height, 0.0) * 2550.0)), 0), 254.0) + 1 AS INTEGER) AS code
FROM ({CELLS_SQL}) AS cells
"""

HEIGHT_RASTER_SQL = f"""
WITH c AS ({CODED_CELLS_SQL}),
e AS (SELECT tile_id, min(cx) AS min_cx, max(cy) AS max_cy FROM c GROUP BY tile_id),
o AS (SELECT * FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS t(dy, dx))
SELECT c.tile_id, CAST(2 * (e.max_cy - c.cy) + o.dy AS INTEGER) AS py,
       CAST(2 * (c.cx - e.min_cx) + o.dx AS INTEGER) AS px, c.code
FROM c JOIN e USING (tile_id) CROSS JOIN o
"""

RASTER_GRIDS_SQL = f"""
SELECT tile_id, min(cx) AS min_cx, max(cx) AS max_cx, min(cy) AS min_cy, max(cy) AS max_cy,
       CAST(2 * (max(cx) - min(cx)) + 2 AS INTEGER) AS width,
       CAST(2 * (max(cy) - min(cy)) + 2 AS INTEGER) AS height,
       0.5::DOUBLE AS a, 0.0::DOUBLE AS b, CAST(min(cx) AS DOUBLE) AS c, 0.0::DOUBLE AS d, -0.5::DOUBLE AS e,
       CAST(max(cy) AS DOUBLE) AS f, 28992 AS epsg, 'uint8' AS dtype, 0.0::DOUBLE AS nodata
FROM ({CELLS_SQL}) AS cells GROUP BY tile_id
"""

DENSE_RASTER_SQL = f"""
WITH g AS ({RASTER_GRIDS_SQL}),
full_grid AS (
  SELECT g.tile_id, CAST(r.py AS INTEGER) AS py, CAST(q.px AS INTEGER) AS px
  FROM g, range(g.height) AS r(py), range(g.width) AS q(px)
),
painted AS ({HEIGHT_RASTER_SQL})
SELECT full_grid.tile_id, full_grid.py, full_grid.px, coalesce(painted.code, 0) AS code
FROM full_grid LEFT JOIN painted USING (tile_id, py, px)
"""

MISSING_HEIGHTS_SQL = f"""
SELECT tile_id, count(*) AS cells, count(*) FILTER (WHERE height IS NULL) AS missing,
       count(*) FILTER (WHERE z_ground IS NOT NULL AND z_vegetation IS NULL) AS ground_only
FROM ({CELLS_SQL}) AS cells GROUP BY tile_id
"""

SHEET_SUMMARY_SQL = f"""
SELECT tile_id, count(*) AS cells, count(z_vegetation) AS vegetated, avg(height) AS mean_height,
       max(height) AS max_height, count(*) FILTER (WHERE height >= 2.0) AS tall_cells
FROM ({CELLS_SQL}) AS cells GROUP BY tile_id
"""

CODE_HISTOGRAM_SQL = f"""
SELECT tile_id, code, count(*) AS cells FROM ({CODED_CELLS_SQL}) AS c GROUP BY tile_id, code
"""

CLASS_COUNTS_SQL = """
WITH c AS (SELECT tile_id, classification, count(*) AS points FROM lidar_points GROUP BY tile_id, classification),
t AS (SELECT tile_id, sum(points) AS total FROM c GROUP BY tile_id)
SELECT c.tile_id, c.classification, pc.name, c.points, CAST(c.points AS DOUBLE) / t.total AS share
FROM c JOIN t USING (tile_id) LEFT JOIN point_classes AS pc ON pc.code = c.classification
"""

SURFACE_MODEL_SQL = """
SELECT tile_id, CAST(round_even(x, 0) AS BIGINT) AS cx, CAST(round_even(y, 0) AS BIGINT) AS cy,
       max(z) AS z_surface, min(CASE WHEN classification = 2 THEN z END) AS z_ground, count(*) AS points
FROM lidar_points WHERE classification <> 7 GROUP BY ALL
"""

BUILDING_HEIGHTS_SQL = """
WITH c AS (
  SELECT tile_id, CAST(round_even(x, 0) AS BIGINT) AS cx, CAST(round_even(y, 0) AS BIGINT) AS cy,
         max(CASE WHEN classification = 6 THEN z END) AS z_roof,
         min(CASE WHEN classification = 2 THEN z END) AS z_ground
  FROM lidar_points WHERE classification IN (2, 6) GROUP BY ALL
)
SELECT tile_id, cx, cy, z_roof, z_ground, z_roof - z_ground AS roof_height FROM c WHERE z_roof IS NOT NULL
"""

SEAM_CELLS_SQL = f"""
SELECT cx, cy, list(DISTINCT tile_id ORDER BY tile_id) AS tile_ids, min(height) AS min_height, max(height) AS max_height
FROM ({CELLS_SQL}) AS cells GROUP BY cx, cy HAVING count(DISTINCT tile_id) >= 2
"""

VOID_CELLS_SQL = """
WITH occ AS (
  SELECT DISTINCT tile_id, CAST(round_even(x, 0) AS BIGINT) AS cx, CAST(round_even(y, 0) AS BIGINT) AS cy
  FROM lidar_points
), ext AS (
  SELECT tile_id, min(cx) AS x0, max(cx) AS x1, min(cy) AS y0, max(cy) AS y1 FROM occ GROUP BY tile_id
), g AS (
  SELECT ext.tile_id, gx.cx, gy.cy FROM ext, range(ext.x0, ext.x1 + 1) AS gx(cx), range(ext.y0, ext.y1 + 1) AS gy(cy)
)
SELECT g.tile_id, g.cx, g.cy FROM g ANTI JOIN occ USING (tile_id, cx, cy)
"""

CELL_NEIGHBOURS_SQL = f"""
WITH c AS ({CELLS_SQL})
SELECT c.tile_id, c.cx, c.cy, c.height,
  w.height AS n_w, e.height AS n_e, s.height AS n_s, n.height AS n_n,
  sw.height AS n_sw, se.height AS n_se, nw.height AS n_nw, ne.height AS n_ne
FROM c
LEFT JOIN c AS w ON w.tile_id = c.tile_id AND w.cx = c.cx - 1 AND w.cy = c.cy
LEFT JOIN c AS e ON e.tile_id = c.tile_id AND e.cx = c.cx + 1 AND e.cy = c.cy
LEFT JOIN c AS s ON s.tile_id = c.tile_id AND s.cx = c.cx AND s.cy = c.cy - 1
LEFT JOIN c AS n ON n.tile_id = c.tile_id AND n.cx = c.cx AND n.cy = c.cy + 1
LEFT JOIN c AS sw ON sw.tile_id = c.tile_id AND sw.cx = c.cx - 1 AND sw.cy = c.cy - 1
LEFT JOIN c AS se ON se.tile_id = c.tile_id AND se.cx = c.cx + 1 AND se.cy = c.cy - 1
LEFT JOIN c AS nw ON nw.tile_id = c.tile_id AND nw.cx = c.cx - 1 AND nw.cy = c.cy + 1
LEFT JOIN c AS ne ON ne.tile_id = c.tile_id AND ne.cx = c.cx + 1 AND ne.cy = c.cy + 1
"""

ABOVE_GROUND_SQL = """
WITH p AS (SELECT *, CAST(round_even(x, 0) AS BIGINT) AS cx, CAST(round_even(y, 0) AS BIGINT) AS cy FROM lidar_points),
g AS (SELECT cx, cy, min(z) AS ground FROM p WHERE classification = 2 GROUP BY cx, cy),
bare AS (SELECT DISTINCT cx, cy FROM p ANTI JOIN g USING (cx, cy)),
nearest AS (
  SELECT bare.cx, bare.cy, min({'far': (bare.cx - g.cx) ** 2 + (bare.cy - g.cy) ** 2, 'ground': g.ground}) AS best
  FROM bare, g GROUP BY ALL
),
filled AS (SELECT * FROM g UNION ALL SELECT cx, cy, best.ground FROM nearest)
SELECT file_id, tile_id, x, y, z, classification, ground, z - ground AS above
FROM p LEFT JOIN filled USING (cx, cy)
"""
