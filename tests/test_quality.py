"""Reasons for refusing point rows, on rows written by hand."""

from __future__ import annotations

from collections import Counter

from polder import schemas
from polder.operators import quality


def test_each_reason_and_a_large_group_of_copies(spark):
    def point(file_id=1, tile_id=10, x=5.0, y=5.0, z=1.0, code=2):
        return (file_id, tile_id, x, y, z, code, None, 1, 1, None)

    rows = [point(file_id=9), point(tile_id=11), point(code=99), point(x=50.0), *[point()] * 500, point(z=2.0)]
    points = spark.createDataFrame(rows, schemas.LIDAR_POINTS).repartition(7)
    listing = spark.createDataFrame(
        [(1, 10, 0.0, 0.0, 9.0, 9.0)], "file_id long, tile_id long, min_x double, min_y double, max_x double, max_y double"
    )
    classes = spark.createDataFrame([(2, "ground")], "code int, name string")
    labelled = quality.validate_points(points, listing, classes)
    counts = Counter(r.reason for r in labelled.collect())
    assert counts == {
        "unknown_file": 1, "tile_mismatch": 1, "unknown_class": 1, "out_of_bounds": 1, "repeat": 499, None: 2,
    }
    assert labelled._jdf.queryExecution().optimizedPlan().toString().count("LogicalRDD") <= 3


def test_rows_are_dealt_out_before_they_are_grouped(spark):
    """Grouping while reading would keep every distinct row of a scan in memory."""
    points = spark.createDataFrame([(1, 10, 5.0, 5.0, 1.0, 2, None, 1, 1, None)] * 3, schemas.LIDAR_POINTS)
    report = quality.duplicate_report(points)
    grouped, read = report._jdf.queryExecution().executedPlan().toString().split("REPARTITION_BY_NUM")
    assert "Aggregate" in grouped and "Aggregate" not in read
    assert [tuple(r) for r in report.collect()] == [(1, 3, 1, 2, 1)]


def test_copies_are_listed_in_parts(spark):
    """Copies beyond one part are still listed once each."""
    points = spark.range(quality.COPIES + 5).selectExpr(
        "1L file_id", "10L tile_id", "5D x", "5D y", "1D z", "2 classification", "0 intensity", "1 return_number", "1 number_of_returns", "0D gps_time"
    )
    listing = spark.createDataFrame([(1, 10, None, None, None, None)], "file_id long, tile_id long, min_x double, min_y double, max_x double, max_y double")
    labelled = quality.validate_points(points, listing, spark.createDataFrame([(2, "ground")], "code int, name string"))
    assert {r.reason: r["count"] for r in labelled.groupBy("reason").count().collect()} == {None: 1, "repeat": quality.COPIES + 4}
