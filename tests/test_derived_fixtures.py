"""Jobs on point and scene tables derived from the generic order tables.

The points are made up for the test from ``lineitem``: two overlapping tiles
on a quarter-metre lattice with rounding ties, a block of buildings and a
block of closed canopy; the scene comes from ``orders``. The expected totals
were worked out independently with SQL over the same derivation.
"""

from __future__ import annotations

import pytest
from datasets import data_dir
from pyspark.sql import functions as F

from polder.operators import cells as C
from polder.operators import raster as R
from polder.operators import scenes as S
from polder.operators.gapfill import fill_gaps

POINTS_SQL = """
SELECT CAST(tile_id AS BIGINT) AS tile_id,
       CAST(88000 + tile_id * 48 AS DOUBLE) + CAST(qx AS DOUBLE) / 4 AS x,
       CAST(470000 AS DOUBLE) + CAST(qy AS DOUBLE) / 4 AS y,
       CAST(CASE WHEN l_returnflag = 'A' THEN l_quantity / 8 ELSE l_quantity * 5 / 8 END AS DOUBLE) AS z,
       CASE WHEN qx BETWEEN 200 AND 231 AND qy BETWEEN 120 AND 151 THEN 6
            WHEN qx BETWEEN 40 AND 71 AND qy BETWEEN 40 AND 71 THEN 1
            WHEN l_returnflag = 'A' THEN 2
            WHEN l_returnflag = 'N' THEN 1
            ELSE 9 END AS classification
FROM (SELECT CAST(l_suppkey % 2 AS INT) AS tile_id, l_orderkey % 256 AS qx,
             l_partkey % 192 AS qy, l_quantity, l_returnflag FROM lineitem) AS s
"""

SCENE_SQL = """
SELECT 'scene' AS raster_id,
       CAST(FLOOR(CAST(o_orderkey AS DOUBLE) / 150) AS INT) AS py,
       CAST(o_orderkey % 150 AS INT) AS px,
       CAST((o_custkey * 37 + o_orderkey) % 2048 AS INT) AS b1,
       CAST((o_custkey * 11 + o_orderkey * 3) % 1536 AS INT) AS b2,
       CAST(CASE WHEN o_orderkey % 97 = 0 THEN 0 ELSE (o_custkey * 13 + o_orderkey * 5) % 1024 END AS INT) AS b3,
       CAST(CASE WHEN o_orderkey % 97 = 0 THEN 0 ELSE (o_custkey * 29 + o_orderkey * 7) % 2048 END AS INT) AS b4
FROM orders
"""


def _points(spark, sf):
    spark.read.parquet(f"{data_dir(sf)}/lineitem.parquet").createOrReplaceTempView("lineitem")
    return spark.sql(POINTS_SQL)


@pytest.mark.parametrize("sf,cells,codes", [("sf0.001", 2803, 93955), ("sf0.01", 6205, 1190262)])
def test_cells_and_codes(spark, sf, cells, codes):
    c = C.with_code(C.point_cells(_points(spark, sf)))
    row = c.agg(F.count("*").alias("n"), F.sum("code").alias("codes")).first()
    assert (row.n, row.codes) == (cells, codes)


def test_heights_and_gap_filling(spark, scratch):
    cells = C.point_cells(_points(spark, "sf0.01"))
    row = cells.agg(F.count("height").alias("known"), F.sum("height").alias("total")).first()
    assert (row.known, row.total) == (5711, 112941.625)
    filled = fill_gaps(cells, "height", f"{scratch}/fill")
    passes = {r.fill_pass: r["count"] for r in filled.where("fill_pass > 0").groupBy("fill_pass").count().collect()}
    missing = 494
    left = [missing]
    for p in sorted(passes):
        missing -= passes[p]
        left.append(missing)
    assert left == [494, 50, 18, 2, 0]
    assert filled.agg(F.sum("height")).first()[0] == pytest.approx(123965.1875)


def test_sheet_rasters_and_mosaic(spark):
    cells = C.point_cells(_points(spark, "sf0.01"))
    painted = C.paint_blocks(C.with_code(cells), C.sheet_extents(cells))
    row = painted.agg(F.count("*").alias("n"), F.sum("code").alias("s")).first()
    assert (row.n, row.s) == (24820, 4761048)
    grids = {r.tile_id: (r.width, r.height) for r in C.raster_grids(cells).collect()}
    assert set(grids.values()) == {(130, 98)}
    hdr = C.raster_grids(cells).select(F.col("tile_id").alias("raster_id"), "a", "b", "c", "d", "e", "f")
    centred = R.with_centres(painted.withColumnRenamed("tile_id", "raster_id"), hdr)
    mosaic = R.mosaic_lowest_id(centred, ["x", "y"], "code", nodata=0)
    m = mosaic.agg(F.count("*").alias("n"), F.sum("code").alias("s"), F.min("x").alias("x0"), F.max("y").alias("y1")).first()
    assert (m.n, m.s) == (21768, 4194688)
    assert (m.x0 - 0.25, m.y1 + 0.25) == (88000.0, 470048.0)


def test_scene_ndvi_and_stretch(spark):
    spark.read.parquet(f"{data_dir('sf0.01')}/orders.parquet").createOrReplaceTempView("orders")
    scene = spark.sql(SCENE_SQL)
    clip = S.with_ndvi(scene).agg(F.sum("ndvi")).first()[0]
    wrap = S.with_ndvi(scene, overflow="wrap").agg(F.sum("ndvi")).first()[0]
    assert (clip, wrap) == (1351342, 1827682)
    differ = S.with_ndvi(scene).withColumnRenamed("ndvi", "n1").join(
        S.with_ndvi(scene, overflow="wrap").withColumnRenamed("ndvi", "n2"), ["raster_id", "py", "px"]
    ).where("n1 <> n2").count()
    assert differ == 3715
    b = S.stretch_bounds(scene).first()
    assert (b.lo, b.hi) == (0, 2027)


# A concave outline with a hole, made up for the test, in the national grid.
REGION_OUTER = [(88010.125, 470005.125), (88100.125, 470010.125), (88090.125, 470044.125),
                (88050.125, 470025.125), (88015.125, 470040.125), (88010.125, 470005.125)]
REGION_HOLE = [(88025.125, 470012.125), (88035.125, 470012.125), (88035.125, 470020.125),
               (88025.125, 470020.125), (88025.125, 470012.125)]


def _sheet_rasters(spark):
    cells = C.point_cells(_points(spark, "sf0.01"))
    painted = C.paint_blocks(C.with_code(cells), C.sheet_extents(cells)).withColumnRenamed("tile_id", "raster_id")
    grids = C.raster_grids(cells).withColumnRenamed("tile_id", "raster_id")
    return painted, grids


def test_mosaic_resampled_onto_scene_grid(spark):
    painted, grids = _sheet_rasters(spark)
    scene = spark.createDataFrame(
        [("scene", 0.5, 0.0, 87995.125, 0.0, -0.5, 470045.125, 150, 100)],
        "raster_id string, a double, b double, c double, d double, e double, f double, width int, height int",
    )
    targets = R.with_centres(R.full_grid(scene.select("raster_id", "width", "height")), scene)
    sampled = R.sample_lowest_id(targets, ["raster_id", "py", "px"], grids, painted, "code", "height")
    row = sampled.agg(F.count("*").alias("n"), F.count_if(F.col("height") == 0).alias("zeros"),
                      F.sum("height").alias("s")).first()
    assert (row.n, row.zeros, row.s) == (15000, 2212, 2488852)


def test_mosaic_inside_region(spark):
    from polder.operators.regions import within_regions

    painted, grids = _sheet_rasters(spark)
    centred = R.with_centres(painted, grids.select("raster_id", "a", "b", "c", "d", "e", "f"))
    mosaic = R.mosaic_lowest_id(centred, ["x", "y"], "code", nodata=0)
    polygons = spark.createDataFrame(
        [(1, 0, 28992, [[{"x": x, "y": y} for x, y in REGION_OUTER], [{"x": x, "y": y} for x, y in REGION_HOLE]])],
        "region_id long, polygon_id int, epsg int, rings array<array<struct<x:double,y:double>>>",
    )
    inside = within_regions(mosaic, polygons)
    row = inside.agg(F.count("*").alias("n"), F.sum("code").alias("s")).first()
    assert (row.n, row.s) == (8502, 1646769)
