"""Received point files become rasters; unreadable ones are listed."""

from __future__ import annotations

import os

from datasets import data_dir
from polder.plans.received import point_files_to_height_rasters
from polder.sources import las
from test_codecs import POINTS, _las


def test_files_to_rasters_and_back(spark, scratch):
    path = os.path.join(scratch, "one.las")
    _las(path, 6, POINTS, (1, 4))
    good = open(path, "rb").read()
    # the damaged files are made up for the test
    contents = [good + b"tail", good[:-5], b"<html>", b"", None]
    rows = [(i, f"/in/P{i}.LAS", c) for i, c in enumerate(contents)]
    root, out = f"{scratch}/in", f"{scratch}/out"
    files = spark.createDataFrame(rows, "file_id long, file_name string, content binary")
    files.write.parquet(f"{root}/las_files.parquet")
    reasons = {r.file_id: r.reason for r in las.unreadable_received(files).collect()}
    assert reasons == {1: "truncated", 2: "not a LAS file", 3: "empty", 4: "missing"}
    assert sorted((r.x, r.y, r.z) for r in las.read_received_points(files).collect()) == sorted(p[:3] for p in POINTS)
    first = sorted(point_files_to_height_rasters(spark, root, out).collect())
    assert first and {r.file_id for r in first} == {0}
    assert [f for f in os.listdir(f"{out}/rasters") if f.endswith(".tif")] == ["P0.tif"]
    assert sorted(point_files_to_height_rasters(spark, root, out).collect()) == first


def test_given_files(spark):
    pixels = point_files_to_height_rasters(spark, data_dir("sf0.001"))
    assert pixels.columns == ["file_id", "py", "px", "code"]
    assert pixels.count() == pixels.select("file_id", "py", "px").distinct().count() > 0
