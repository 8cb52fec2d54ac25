"""Jobs over the delivery listing, the conversion log and raster headers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from polder.functions.time import utc_iso_week_monday
from polder.operators import runs as R
from polder.sources import tables
from polder.sources.listing import output_names, select_point_files as _select


def select_point_files(spark: SparkSession, root: str, exclude: tuple[str, ...] = ()) -> DataFrame:
    """Point files to process: previews, metadata, empty strips and the excluded product dropped."""
    return _select(tables.lidar_tiles(spark, root), exclude).select("file_id", "tile_id", "file_name", "delivered_at")


def output_file_names(spark: SparkSession, root: str) -> DataFrame:
    """Output file names derived from the names of point files and scenes."""
    points = _select(tables.lidar_tiles(spark, root))
    scenes = tables.raster_files(spark, root).where(F.col("kind") == "scene")
    return output_names(points, scenes)


def run_status(spark: SparkSession, root: str) -> DataFrame:
    """Latest state, attempts and last success per sheet from the conversion log."""
    return R.run_status(tables.tile_runs(spark, root))


def pending_tiles(spark: SparkSession, root: str) -> DataFrame:
    """Sheets to convert on a restart: never done, or given newer point files."""
    return R.pending_tiles(tables.lidar_tiles(spark, root), tables.tile_runs(spark, root))


def delivery_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Weekly point-file deliveries per survey, with a running total of files.

    The running total is a window per survey over its weeks: one row per week,
    so the window's partitions stay small whatever the number of files.
    """
    files = _select(tables.lidar_tiles(spark, root)).withColumn("week", utc_iso_week_monday("delivered_at"))
    weekly = files.groupBy("survey", "week").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("size_bytes").alias("bytes"),
        F.countDistinct("tile_id").alias("sheets"),
    )
    w = Window.partitionBy("survey").orderBy("week").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return weekly.withColumn("cumulative_files", F.sum("files").over(w))


def validate_scene_headers(spark: SparkSession, root: str) -> DataFrame:
    """Scenes with their band count and whether they can be used (four bands)."""
    return (
        tables.raster_files(spark, root)
        .where(F.col("kind") == "scene")
        .select("raster_id", "file_name", "band_count", (F.col("band_count") == 4).alias("accepted"))
    )


# Reference SQL (DuckDB dialect) over the survey tables registered as views,
# used by the tests to check the jobs above on the given tables.

POINT_FILES_SQL = """
SELECT * FROM lidar_tiles
WHERE ends_with(lower(file_name), '.laz')
  AND NOT ends_with(left(lower(file_name), length(file_name) - 4), '_empty')
  AND NOT ends_with(left(lower(file_name), length(file_name) - 4), 'hn1')
"""

SELECTED_FILES_SQL = f"""
SELECT file_id, tile_id, file_name, delivered_at FROM ({POINT_FILES_SQL}) AS f
"""

OUTPUT_NAMES_SQL = f"""
SELECT file_id AS source_id, 'points' AS kind, regexp_extract(file_name, '[^/]*$') AS base,
       regexp_replace(regexp_extract(file_name, '[^/]*$'), '\\.[lL][aA][zZ]$', '.tif') AS height_name,
       CAST(NULL AS VARCHAR) AS enriched_name, CAST(NULL AS VARCHAR) AS ndvi_name
FROM ({POINT_FILES_SQL}) AS f
UNION ALL
SELECT raster_id, 'scene', regexp_extract(file_name, '[^/]*$'), CAST(NULL AS VARCHAR),
       regexp_replace(regexp_extract(file_name, '[^/]*$'), '\\.tif$', '_ndvi_height.tif'),
       regexp_replace(regexp_extract(file_name, '[^/]*$'), '\\.tif$', '_ndvi_only.tif')
FROM raster_files WHERE kind = 'scene'
"""

RUN_STATUS_SQL = """
WITH ev AS (SELECT DISTINCT * FROM tile_runs),
n AS (SELECT *, lower(trim(status)) AS st FROM ev),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY tile_id ORDER BY started_at DESC, attempt DESC, event_id DESC) AS rn FROM n
)
SELECT tile_id, count(*) AS events,
       max(CASE WHEN rn = 1 THEN st END) AS last_status,
       max(CASE WHEN rn = 1 THEN started_at END) AS last_started_at,
       max(CASE WHEN st = 'done' AND finished_at IS NOT NULL THEN finished_at END) AS last_done_at,
       count(*) FILTER (WHERE st = 'started' AND finished_at IS NULL) AS open_runs
FROM ranked GROUP BY tile_id
"""

PENDING_TILES_SQL = f"""
WITH f AS (
  SELECT tile_id, max(delivered_at) AS latest_delivery, count(*) AS files FROM ({POINT_FILES_SQL}) AS p GROUP BY tile_id
), d AS (
  SELECT tile_id, max(finished_at) AS last_done_at FROM tile_runs
  WHERE lower(trim(status)) = 'done' AND finished_at IS NOT NULL GROUP BY tile_id
)
SELECT f.tile_id, f.latest_delivery, d.last_done_at, f.files
FROM f LEFT JOIN d USING (tile_id)
WHERE d.last_done_at IS NULL OR f.latest_delivery > d.last_done_at
"""

DELIVERY_TIMELINE_SQL = f"""
WITH w AS (
  SELECT survey, CAST(date_trunc('week', timezone('UTC', delivered_at)) AS DATE) AS week,
         count(*) AS files, sum(size_bytes) AS bytes, count(DISTINCT tile_id) AS sheets
  FROM ({POINT_FILES_SQL}) AS p GROUP BY ALL
)
SELECT *, sum(files) OVER (PARTITION BY survey ORDER BY week) AS cumulative_files FROM w
"""

DELIVERY_COUNTS_SQL = f"""
SELECT survey, CAST(timezone('UTC', delivered_at) AS DATE) AS day, count(*) AS files, sum(size_bytes) AS bytes
FROM ({POINT_FILES_SQL}) AS p GROUP BY ALL
"""

SCENE_HEADERS_SQL = """
SELECT raster_id, file_name, band_count, band_count = 4 AS accepted FROM raster_files WHERE kind = 'scene'
"""
