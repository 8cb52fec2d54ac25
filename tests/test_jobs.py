"""Jobs with sinks: sheet conversion with its log, and raster files per region."""

from __future__ import annotations

import os

from datasets import data_dir

from polder.plans import jobs
from polder.sources import geotiff


def test_restart_converts_only_pending_sheets(spark, scratch):
    root = data_dir("sf0.01")
    args = (spark, root, f"{scratch}/cells", f"{scratch}/rasters", f"{scratch}/log")
    first = jobs.convert_pending_sheets(*args).collect()
    assert first and all(os.path.exists(m.path) for m in first)
    assert jobs.convert_pending_sheets(*args).count() == 0
    log = spark.read.parquet(f"{scratch}/log").groupBy("status").count().collect()
    assert {r.status: r["count"] for r in log} == {"started": len(first), "done": len(first)}


def test_region_crops_are_shrunk_and_readable(spark, scratch):
    root = data_dir("sf0.01")
    manifest, empty = jobs.write_height_crops(spark, root, scratch)
    rows = manifest.collect()
    assert rows and empty.count() == 0
    headers = geotiff.read_geotiff_headers(manifest.select("path")).collect()
    assert all(h.a == 0.5 and h.e == -0.5 and h.width < 400 and h.height < 400 for h in headers)
