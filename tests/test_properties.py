"""Properties on generated inputs: partitioning and row order never matter, the
fused surfaces equal the joined ones, filling keeps known heights, resampling
onto the own grid and mosaicking a raster with itself change nothing."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from polder.operators import cells as C
from polder.operators import raster as R
from polder.operators.gapfill import fill_gaps

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))

point = st.tuples(
    st.integers(1, 2),
    st.integers(0, 40).map(lambda v: v / 4),
    st.integers(0, 40).map(lambda v: v / 4),
    st.integers(-20, 200).map(lambda v: v / 8),
    st.sampled_from([1, 2, 2, 6]),
)
SCHEMA = "tile_id long, x double, y double, z double, classification int"


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


@SETTINGS
@given(st.lists(point, min_size=1, max_size=60), st.integers(1, 7))
def test_cells_ignore_partitioning_and_match_joined_surfaces(spark, pts, parts):
    df = spark.createDataFrame(pts, SCHEMA)
    fused = C.point_cells(df)
    shuffled = C.point_cells(df.repartition(parts).orderBy(F.rand(seed=parts)))
    cols = ["tile_id", "cx", "cy", "z_ground", "z_vegetation", "height"]
    assert _rows(fused, cols) == _rows(shuffled, cols)
    joined = C.join_surfaces(C.vegetation_surface(df), C.ground_surface(df))
    assert _rows(fused, cols) == _rows(joined, cols)


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 8), st.integers(0, 8), st.one_of(st.none(), st.floats(-5, 30))),
                min_size=1, max_size=50, unique_by=lambda t: (t[0], t[1])))
def test_filling_keeps_known_heights(spark, scratch, cells):
    df = spark.createDataFrame([(1, x, y, h) for x, y, h in cells], "tile_id long, cx long, cy long, height double")
    out = {(r.cx, r.cy): r for r in fill_gaps(df, "height", f"{scratch}/f{abs(hash(tuple(cells)))}").collect()}
    assert len(out) == len(cells)
    for x, y, h in cells:
        if h is not None:
            assert out[(x, y)].height == h and out[(x, y)].fill_pass == 0


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 9), st.integers(0, 9), st.integers(1, 255)),
                min_size=1, max_size=60, unique_by=lambda t: (t[0], t[1])),
       st.sampled_from([(0.5, 100.0, 200.0), (1.0, -3.5, 7.25), (0.25, 88000.125, 470045.125)]))
def test_resampling_onto_own_grid_and_self_mosaic_are_identity(spark, pixels, grid):
    a, c, f = grid
    hdr = spark.createDataFrame([(5, a, 0.0, c, 0.0, -a, f, 10, 10)],
                                "raster_id long, a double, b double, c double, d double, e double, f double, "
                                "width int, height int")
    pix = spark.createDataFrame([(5, py, px, v) for py, px, v in pixels], "raster_id long, py int, px int, code int")
    targets = R.with_centres(pix.select("raster_id", "py", "px"), hdr)
    sampled = R.sample_lowest_id(targets, ["raster_id", "py", "px"], hdr, pix, "code", "code")
    assert _rows(sampled, ["py", "px", "code"]) == sorted((py, px, v) for py, px, v in pixels)
    centred = R.with_centres(pix, hdr)
    twice = centred.unionByName(centred)
    assert _rows(R.mosaic_lowest_id(twice, ["x", "y"], "code"), ["x", "y", "code"]) == _rows(
        centred, ["x", "y", "code"]
    )
