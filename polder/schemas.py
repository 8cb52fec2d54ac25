"""Declared schemas of the survey tables and of the tables the jobs produce.

Inputs are always read with these schemas, never inferred, so that a file with
a drifting type fails loudly instead of changing results.
"""

from pyspark.sql import types as T

LIDAR_TILES = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("tile_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("survey", T.StringType()),
        T.StructField("min_x", T.DoubleType()),
        T.StructField("min_y", T.DoubleType()),
        T.StructField("max_x", T.DoubleType()),
        T.StructField("max_y", T.DoubleType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("delivered_at", T.TimestampType()),
        T.StructField("crs", T.StringType()),
    ]
)

POINT_COLUMNS = [
    "file_id",
    "tile_id",
    "x",
    "y",
    "z",
    "classification",
    "intensity",
    "return_number",
    "number_of_returns",
    "gps_time",
]

LIDAR_POINTS = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("tile_id", T.LongType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("z", T.DoubleType()),
        T.StructField("classification", T.IntegerType()),
        T.StructField("intensity", T.IntegerType()),
        T.StructField("return_number", T.IntegerType()),
        T.StructField("number_of_returns", T.IntegerType()),
        T.StructField("gps_time", T.DoubleType()),
    ]
)

TILE_RUNS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("tile_id", T.LongType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("finished_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("output_path", T.StringType()),
    ]
)

RASTER_FILES = T.StructType(
    [
        T.StructField("raster_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("tile_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("acquired_at", T.TimestampType()),
        T.StructField("a", T.DoubleType()),
        T.StructField("b", T.DoubleType()),
        T.StructField("c", T.DoubleType()),
        T.StructField("d", T.DoubleType()),
        T.StructField("e", T.DoubleType()),
        T.StructField("f", T.DoubleType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("band_count", T.IntegerType()),
        T.StructField("dtype", T.StringType()),
        T.StructField("nodata", T.DoubleType()),
        T.StructField("epsg", T.IntegerType()),
    ]
)

SCENE_PIXELS = T.StructType(
    [
        T.StructField("raster_id", T.LongType()),
        T.StructField("py", T.IntegerType()),
        T.StructField("px", T.IntegerType()),
        T.StructField("b1", T.IntegerType()),
        T.StructField("b2", T.IntegerType()),
        T.StructField("b3", T.IntegerType()),
        T.StructField("b4", T.IntegerType()),
    ]
)

HEIGHT_PIXELS = T.StructType(
    [
        T.StructField("raster_id", T.LongType()),
        T.StructField("py", T.IntegerType()),
        T.StructField("px", T.IntegerType()),
        T.StructField("code", T.IntegerType()),
    ]
)

REGION_SHAPES = T.StructType(
    [
        T.StructField("region_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("geojson", T.StringType()),
    ]
)

POINT_CLASSES = T.StructType(
    [
        T.StructField("code", T.IntegerType()),
        T.StructField("name", T.StringType()),
    ]
)

TABLES = {
    "lidar_tiles": LIDAR_TILES,
    "lidar_points": LIDAR_POINTS,
    "tile_runs": TILE_RUNS,
    "raster_files": RASTER_FILES,
    "scene_pixels": SCENE_PIXELS,
    "height_pixels": HEIGHT_PIXELS,
    "region_shapes": REGION_SHAPES,
    "point_classes": POINT_CLASSES,
}

# Produced tables.

CELLS = T.StructType(
    [
        T.StructField("tile_id", T.LongType()),
        T.StructField("cx", T.LongType()),
        T.StructField("cy", T.LongType()),
        T.StructField("z_ground", T.DoubleType()),
        T.StructField("z_vegetation", T.DoubleType()),
        T.StructField("height", T.DoubleType()),
    ]
)

POSITION = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
RINGS = T.ArrayType(T.ArrayType(POSITION))

POLYGONS = T.StructType(
    [
        T.StructField("region_id", T.LongType()),
        T.StructField("polygon_id", T.IntegerType()),
        T.StructField("epsg", T.IntegerType()),
        T.StructField("rings", RINGS),
    ]
)
