"""Reading the survey tables.

Each table is one Parquet dataset ``<root>/<name>.parquet`` (a file or a
folder of files). It is read with its declared schema so that Catalyst can
prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from polder import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one survey table below ``root`` with its declared schema."""
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(root, name))


def lidar_points(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "lidar_points")


def lidar_tiles(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "lidar_tiles")


def tile_runs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tile_runs")


def raster_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "raster_files")


def scene_pixels(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "scene_pixels")


def height_pixels(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "height_pixels")


def region_shapes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "region_shapes")


def point_classes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "point_classes")
