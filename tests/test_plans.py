"""Plan checks: scans prune columns and push filters, nothing funnels into one
partition, and no Python runs in the hot path of the core jobs."""

from __future__ import annotations

import pytest
from datasets import data_dir

from polder.operators.place import write_by_place
from polder.operators.regions import in_boxes
from polder.plans import points, regions, scenes


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        points.cells_from_points,
        points.height_code_histogram,
        points.cell_neighbours,
        points.void_cells,
        scenes.ndvi_raster,
        scenes.stretch_bounds,
        scenes.enrich_scenes,
        scenes.resample_heights_to_grid,
    ],
)
def test_core_plans_stay_native_and_parallel(spark, job):
    plan = _plan(job(spark, data_dir("sf0.01")))
    assert "SinglePartition" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_cell_scan_prunes_and_pushes(spark):
    df = points.cells_from_points(spark, data_dir("sf0.01"))
    plan = _plan(df)
    assert "PushedFilters: [In(classification, [1,2])]" in plan or "In(classification" in plan
    assert "intensity" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_cells_combine_map_side_with_one_exchange(spark):
    plan = _plan(points.cells_from_points(spark, data_dir("sf0.01")))
    assert plan.count("HashAggregate") >= 2
    assert plan.count("Exchange hashpartitioning") == 1


def test_small_header_tables_are_broadcast(spark):
    plan = _plan(scenes.enrich_scenes(spark, data_dir("sf0.01")))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_region_jobs_skip_what_lies_elsewhere(spark):
    root = data_dir("sf0.01")
    cells = _plan(regions.cells_near_regions(spark, root, regions.regions_in_grid_crs(spark, root)))
    assert "GreaterThanOrEqual(x," in cells.split("PushedFilters:")[1].split("ReadSchema")[0]
    assert "PushedFilters: [In(raster_id" in _plan(regions._scene_pixels_near_regions(spark, root))


def test_small_areas_lie_in_few_files(spark, scratch):
    rows = spark.range(40_000).selectExpr("id", "double(id % 200) * 10 as x", "double(id div 200) * 10 - 700 as y")
    files = write_by_place(rows.repartition(7), f"{scratch}/rows", files=40).collect()
    assert len(files) == 40 and sum(f.rows for f in files) == 40_000
    touched = [f for f in files if f.min_x <= 460 and f.max_x >= 400 and f.min_y <= 60 and f.max_y >= 0]
    assert len(touched) <= 5
    back = spark.read.parquet(f"{scratch}/rows")
    assert sorted(map(tuple, back.where(in_boxes([(400, 460, 0, 60)])).collect())) == sorted(
        map(tuple, rows.where("x between 400 and 460 and y between 0 and 60").collect())
    )
