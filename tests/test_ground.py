"""Nearest ground and scene shifts on small made-up surveys."""

from __future__ import annotations

import random

from polder.operators.ground import fill_from_nearest
from polder.operators.shifts import shift_correlations

CELLS = "cx long, cy long, ground double"


def test_nearest_ground_matches_brute_force(spark):
    rng = random.Random(11)
    spots = {(rng.randrange(-150, 150), rng.randrange(-40, 40)): None for _ in range(700)}
    for at in rng.sample(sorted(spots), 25):
        spots[at] = float(rng.randrange(5))
    spots |= {(5000, -9000): None, (0, 0): None, (3, 4): 1.0, (-4, 3): 0.5, (4, -3): 2.0}
    known = {at: g for at, g in spots.items() if g is not None}
    expected = {
        (x, y): g if g is not None else min(((x - a) ** 2 + (y - b) ** 2, v) for (a, b), v in known.items())[1]
        for (x, y), g in spots.items()
    }
    cells = spark.createDataFrame([(*at, g) for at, g in spots.items()], CELLS)
    got = fill_from_nearest(cells).collect()
    assert len(got) == len(spots) and {(r.cx, r.cy): r.ground for r in got} == expected


def test_no_ground_at_all(spark):
    cells = spark.createDataFrame([(0, 0, None), (90, 7, None)], CELLS)
    assert [r.ground for r in fill_from_nearest(cells).collect()] == [None, None]
    assert fill_from_nearest(cells.limit(0)).count() == 0


def test_moved_scene_is_found(spark):
    """The scene shows what the height raster holds two pixels further right and one further up."""
    rng = random.Random(2)
    code = {(py, px): rng.randrange(1, 200) for py in range(90) for px in range(90)}
    header = "raster_id long, width int, height int, a double, b double, c double, d double, e double, f double"
    scenes = spark.createDataFrame([(1, 80, 80, 1.0, 0.0, 5.0, 0.0, -1.0, 95.0), (2, 9, 9, 1.0, 0.0, 900.0, 0.0, -1.0, 95.0)], header)
    heights = spark.createDataFrame([(7, 90, 90, 1.0, 0.0, 0.0, 0.0, -1.0, 100.0)], header)
    ndvi = [(1, py, px, code[py + 5 - 1, px + 5 + 2]) for py in range(80) for px in range(80)]
    rows = shift_correlations(
        spark.createDataFrame(ndvi, "raster_id long, py int, px int, ndvi int"),
        scenes,
        heights,
        spark.createDataFrame([(7, *at, v) for at, v in code.items()], "raster_id long, py int, px int, code int"),
    ).collect()
    assert len(rows) == 98
    (best,) = [r for r in rows if r.best]
    assert (best.raster_id, best.dx, best.dy, best.pixels) == (1, 2, -1, 6400) and abs(best.correlation - 1) < 1e-9
    assert all(r.pixels == 0 and r.correlation is None for r in rows if r.raster_id == 2)


def test_lists_of_ground_are_reduced_before_sorting(spark):
    """Cells far from any ground compare whole blocks of it, which must not be sorted with them."""
    spots = [(x, y, 1.0 if x < 8 else None) for x in range(0, 60) for y in range(4)]
    filled = fill_from_nearest(spark.createDataFrame(spots, CELLS))
    plan = filled._jdf.queryExecution().executedPlan().toString()
    assert "min(best" in plan and "min(array_min" not in plan
    assert {r.ground for r in filled.collect()} == {1.0} and filled.count() == len(spots)
