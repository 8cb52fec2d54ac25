"""Stretch bounds, approximations and quality checks."""

from __future__ import annotations

from datasets import data_dir
from pyspark.sql import functions as F

from polder.operators import scenes as S
from polder.plans import points, scenes


def test_stretch_bounds_ranks(spark):
    # Values 0..999 spread over the four bands of 250 pixels.
    rows = [(1, i, 0, 4 * i, 4 * i + 1, 4 * i + 2, 4 * i + 3) for i in range(250)]
    df = spark.createDataFrame(rows, "raster_id long, py int, px int, b1 int, b2 int, b3 int, b4 int")
    b = S.stretch_bounds(df).first()
    assert (b.lo, b.hi, b.values) == (5, 995, 1000)


def _sorted_pool(spark, root):
    pix = scenes.accepted_scene_pixels(spark, root)
    pooled = S.pooled_values(pix).groupBy("raster_id").agg(F.sort_array(F.collect_list("v")).alias("vals"))
    return {r.raster_id: r.vals for r in pooled.collect()}


def test_approx_stretch_bounds_within_rank_error(spark):
    root = data_dir("sf0.01")
    pools = _sorted_pool(spark, root)
    for r in scenes.approx_stretch_bounds(spark, root).collect():
        vals = pools[r.raster_id]
        n = len(vals)
        k_lo, k_hi = int(n * 0.005), int(n * 0.995)
        tol = 0.001 * n
        assert any(abs(i - k_lo) <= tol for i, v in enumerate(vals) if v == r.lo)
        assert any(abs(i - k_hi) <= tol for i, v in enumerate(vals) if v == r.hi)
        assert r.lo <= r.hi


def test_approx_height_quantiles_within_rank_error(spark):
    root = data_dir("sf0.01")
    heights = {}
    for c in points.cells_from_points(spark, root).where("height IS NOT NULL").collect():
        heights.setdefault(c.tile_id, []).append(c.height)
    for r in points.approx_height_quantiles(spark, root).collect():
        hs = sorted(heights[r.tile_id])
        n = len(hs)
        assert r.heights == n and r.q10 <= r.q50 <= r.q90
        for p, q in ((0.1, r.q10), (0.5, r.q50), (0.9, r.q90)):
            assert any(abs(i - p * (n - 1)) <= 0.01 * n for i, v in enumerate(hs) if v == q)


def test_approx_occupied_cells_within_five_percent(spark):
    root = data_dir("sf0.01")
    pts = spark.read.parquet(f"{root}/lidar_points.parquet")
    exact = {
        r.tile_id: r.n
        for r in pts.select("tile_id", F.rint("x").alias("cx"), F.rint("y").alias("cy"))
        .distinct()
        .groupBy("tile_id")
        .agg(F.count("*").alias("n"))
        .collect()
    }
    rows = {r.tile_id: (r.points, r.cells_estimate) for r in points.approx_occupied_cells(spark, root).collect()}
    counts = {r.tile_id: r.n for r in pts.groupBy("tile_id").agg(F.count("*").alias("n")).collect()}
    for t, (n_points, est) in rows.items():
        assert n_points == counts[t]
        assert abs(est - exact[t]) <= 0.05 * exact[t]


def test_alpha_band_goes_before_the_fourth(spark):
    df = spark.createDataFrame([(1, 0, 0, 10, 20, 30, 40)], "raster_id long, py int, px int, b1 int, b2 int, b3 int, b4 int")
    row = S.add_alpha_band(df, S.BANDS).first()
    assert list(row)[3:] == [10, 20, 30, 255, 40]


def test_approximate_bounds_keep_whole_ranks(spark):
    from polder.operators import scenes

    pixels = spark.createDataFrame([(1, 4 * i, 4 * i + 1, 4 * i + 2, 4 * i + 3) for i in range(200)], "raster_id long, b1 int, b2 int, b3 int, b4 int")
    got = scenes.approx_stretch_bounds(pixels, 0.005, 0.995).first()
    assert (got.lo, got.hi) == (4, 796)
