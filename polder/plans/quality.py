"""Ingest checks and quality reports on the decoded points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from polder.operators import quality as Q
from polder.session import work_dir
from polder.sources import tables


def label_points(spark: SparkSession, root: str) -> DataFrame:
    """Every point row with the first reason it cannot be used, NULL when valid."""
    return Q.validate_points(
        tables.lidar_points(spark, root), tables.lidar_tiles(spark, root), tables.point_classes(spark, root)
    )


def validate_points(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Quarantined point rows with their reason; valid rows go to a clean point table.

    The labelled rows are written once; the clean table and the quarantine
    table are both read from that copy. The three tables are new folders below ``out``; a run
    never replaces existing ones.
    """
    out = out or work_dir(spark, "points-checked")
    labelled = label_points(spark, root)
    labelled.write.parquet(f"{out}/labelled")
    labelled = spark.read.schema(labelled.schema).parquet(f"{out}/labelled")
    Q.clean_points(labelled).write.parquet(f"{out}/clean")
    Q.quarantined_points(labelled).write.parquet(f"{out}/quarantine")
    return spark.read.schema(labelled.schema).parquet(f"{out}/quarantine")


def duplicate_points(spark: SparkSession, root: str) -> DataFrame:
    """Exact repeated point rows per file."""
    return Q.duplicate_report(tables.lidar_points(spark, root))


def point_density(spark: SparkSession, root: str) -> DataFrame:
    """Distinct points per square metre of each file's declared header area."""
    return Q.point_density(tables.lidar_points(spark, root), tables.lidar_tiles(spark, root))


def strip_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How far the files of each sheet differ in ground elevation, over the cells where two of them saw the ground."""
    return Q.strip_differences(tables.lidar_points(spark, root))


# Reference SQL (DuckDB dialect) over the survey tables registered as views,
# used by the tests to check the jobs above on the given tables.

_POINT_COLS = "file_id, tile_id, x, y, z, classification, intensity, return_number, number_of_returns, gps_time"

DUPLICATE_POINTS_SQL = f"""
WITH g AS (SELECT {_POINT_COLS}, count(*) AS n FROM lidar_points GROUP BY ALL)
SELECT file_id, sum(n) AS rows, count(*) AS distinct_rows, sum(n) - count(*) AS repeated,
       count(*) FILTER (WHERE n > 1) AS groups
FROM g GROUP BY file_id
"""

POINT_DENSITY_SQL = """
WITH d AS (SELECT file_id, count(*) AS points FROM (SELECT DISTINCT * FROM lidar_points) AS p GROUP BY file_id)
SELECT d.file_id, t.tile_id, d.points, (t.max_x - t.min_x) * (t.max_y - t.min_y) AS area,
       CASE WHEN (t.max_x - t.min_x) * (t.max_y - t.min_y) <> 0
            THEN d.points / ((t.max_x - t.min_x) * (t.max_y - t.min_y)) END AS density
FROM d JOIN lidar_tiles AS t USING (file_id)
"""

QUARANTINE_SQL = f"""
WITH p AS (SELECT *, row_number() OVER () AS rid FROM lidar_points),
tagged AS (
  SELECT p.file_id, p.tile_id, p.x, p.y, p.z, p.classification, p.intensity, p.return_number,
         p.number_of_returns, p.gps_time, p.rid,
         CASE WHEN t.file_id IS NULL THEN 'unknown_file'
              WHEN p.tile_id IS DISTINCT FROM t.tile_id THEN 'tile_mismatch'
              WHEN pc.code IS NULL THEN 'unknown_class'
              WHEN t.min_x IS NOT NULL AND t.max_x IS NOT NULL AND t.min_y IS NOT NULL AND t.max_y IS NOT NULL
                   AND (p.x < t.min_x OR p.x > t.max_x OR p.y < t.min_y OR p.y > t.max_y) THEN 'out_of_bounds'
         END AS reason
  FROM p LEFT JOIN lidar_tiles AS t ON t.file_id = p.file_id
  LEFT JOIN (SELECT DISTINCT code FROM point_classes) AS pc ON pc.code = p.classification
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY {_POINT_COLS} ORDER BY rid) AS k FROM tagged WHERE reason IS NULL
)
SELECT {_POINT_COLS}, reason FROM tagged WHERE reason IS NOT NULL
UNION ALL
SELECT {_POINT_COLS}, 'repeat' AS reason FROM r WHERE k > 1
"""

STRIP_ALIGNMENT_SQL = """
WITH g AS (
  SELECT tile_id, file_id, round_even(x, 0) AS cx, round_even(y, 0) AS cy, min(z) AS z
  FROM lidar_points WHERE classification = 2 GROUP BY ALL
)
SELECT a.tile_id, a.file_id AS file_a, b.file_id AS file_b, count(*) AS cells,
       avg(b.z - a.z) AS mean_diff, max(abs(b.z - a.z)) AS max_abs_diff
FROM g AS a JOIN g AS b ON a.tile_id = b.tile_id AND a.cx = b.cx AND a.cy = b.cy AND a.file_id < b.file_id
GROUP BY ALL
"""
