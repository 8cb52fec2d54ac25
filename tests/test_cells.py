"""Cells, sheet grids, painted blocks and neighbours on small hand-made tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from polder.operators import cells as C

POINTS = "file_id long, tile_id long, x double, y double, z double, classification int"


def _points(spark, rows):
    return spark.createDataFrame(rows, POINTS)


def test_cells_fuse_both_surfaces(spark):
    rows = [
        (1, 7, 10.4, 20.0, 1.0, 2),
        (1, 7, 10.2, 19.8, 0.5, 2),  # lower ground in the same cell
        (2, 7, 9.6, 20.3, 6.0, 1),  # vegetation from an overlapping strip
        (2, 7, 9.6, 20.3, 6.0, 1),  # exact repeat
        (1, 7, 12.5, 20.0, 4.0, 1),  # tie: 12.5 rounds to 12
        (1, 7, 13.5, 20.0, 3.0, 6),  # building: ignored
        (1, 8, 10.0, 20.0, 2.0, 2),  # same position, other sheet
    ]
    got = {(r.tile_id, r.cx, r.cy): (r.z_ground, r.z_vegetation, r.height) for r in C.point_cells(_points(spark, rows)).collect()}
    assert got == {
        (7, 10, 20): (0.5, 6.0, 5.5),
        (7, 12, 20): (None, 4.0, None),
        (8, 10, 20): (2.0, None, 0.0),
    }


def test_single_cell_gets_two_by_two_grid(spark):
    cells = spark.createDataFrame([(5, 100, 200)], "tile_id long, cx long, cy long")
    g = C.raster_grids(cells).first()
    assert (g.width, g.height, g.c, g.f, g.a, g.e) == (2, 2, 100.0, 200.0, 0.5, -0.5)


def test_blocks_tile_the_grid_without_overlap(spark):
    rows = [(1, cx, cy, 1.0) for cx in range(3) for cy in range(2)]
    cells = spark.createDataFrame(rows, "tile_id long, cx long, cy long, height double")
    painted = C.paint_blocks(C.with_code(cells), C.sheet_extents(cells))
    pix = painted.collect()
    assert len(pix) == 4 * len(rows)
    assert len({(p.py, p.px) for p in pix}) == len(pix)
    grid = C.raster_grids(cells).first()
    assert max(p.px for p in pix) == grid.width - 1 and max(p.py for p in pix) == grid.height - 1
    # The cell at (min_cx, max_cy) paints the top-left block.
    top_left = {(p.py, p.px) for p in painted.where((F.col("py") < 2) & (F.col("px") < 2)).collect()}
    assert top_left == {(0, 0), (0, 1), (1, 0), (1, 1)}


def test_densify_fills_the_rectangle(spark):
    cells = spark.createDataFrame([(1, 0, 0, 1.0), (1, 2, 1, 0.0)], "tile_id long, cx long, cy long, height double")
    painted = C.paint_blocks(C.with_code(cells), C.sheet_extents(cells))
    grids = C.raster_grids(cells).select("tile_id", "width", "height")
    dense = C.densify(painted, grids)
    assert dense.count() == 6 * 4
    assert dense.where(F.col("code") == 0).count() == 24 - 8


def test_neighbours_are_spatial(spark):
    # A row of cells with a gap at cx = 2: cells 1 and 3 are not neighbours.
    rows = [(1, 0, 0, 1.0), (1, 1, 0, 2.0), (1, 3, 0, 4.0), (1, 1, 1, None), (2, 2, 0, 9.0)]
    cells = spark.createDataFrame(rows, "tile_id long, cx long, cy long, height double")
    got = {(r.tile_id, r.cx, r.cy): r for r in C.neighbour_values(cells).collect()}
    assert got[(1, 1, 0)].n_w == 1.0 and got[(1, 1, 0)].n_e is None
    assert got[(1, 3, 0)].n_w is None
    assert got[(1, 0, 0)].n_ne is None and got[(1, 1, 0)].n_n is None
    assert got[(1, 0, 0)].n_e == 2.0
    assert len(got) == 5


def test_neighbours_take_more_partitions_for_more_cells(spark):
    cells = spark.createDataFrame([(1, 63, 63, 1.0), (1, 64, 64, 2.0), (1, 64, 62, None)], "tile_id long, cx long, cy long, height double")
    many = C.neighbour_values(cells, rows=10**9)
    assert ", 477), REPARTITION_BY_NUM" in many._jdf.queryExecution().executedPlan().toString()
    got = {(r.cx, r.cy): (r.height, r.n_ne, r.n_sw) for r in C.neighbour_values(cells).collect()}
    assert got == {(63, 63): (1.0, 2.0, None), (64, 64): (2.0, None, 1.0), (64, 62): (None, None, None)}
