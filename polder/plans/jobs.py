"""Jobs with sinks: the runs that write cell tables, rasters and run logs.

The query functions elsewhere in ``polder.plans`` return DataFrames; the jobs
here run them end to end and publish files: sheet height rasters, NDVI and
enriched scenes, region crops and mosaics as GeoTIFF (via
``polder.sources.geotiff``, which renames each file only once complete), the
cell table (partitioned by sheet) and a conversion log. Each returns a
manifest of what it wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polder import schemas
from polder.operators import cells as C
from polder.operators import regions as G
from polder.operators import runs as RN
from polder.operators import scenes as S
from polder.operators.cells import point_cells
from polder.plans import points as P
from polder.plans import regions as RG
from polder.plans import scenes as SC
from polder.session import broadcast_if_small, path_exists, work_dir, write_once
from polder.sources import tables
from polder.sources.cells_table import read_cells, write_cells
from polder.sources.geotiff import write_geotiffs, write_typed_geotiffs
from polder.sources.listing import NDVI_SUFFIX, base_name, replace_suffix

# Pixel size of sheet rasters and of their mosaic (metres).
SHEET_PIXEL = 0.5


# Sheet conversion with a run log ------------------------------------------------


def _log(spark: SparkSession, log_table: str) -> DataFrame:
    if path_exists(spark, log_table):
        return spark.read.schema(schemas.TILE_RUNS).parquet(log_table)
    return spark.createDataFrame([], schemas.TILE_RUNS)


def _events(sheets: DataFrame, status: str, at: dt.datetime, finished: bool, output: str | None) -> DataFrame:
    ts = F.lit(at).cast("timestamp")
    return sheets.select(
        F.xxhash64(F.col("tile_id"), F.lit(status), ts).alias("event_id"),
        "tile_id",
        F.col("attempt").cast("int").alias("attempt"),
        F.col("started_at") if finished else ts.alias("started_at"),
        (ts if finished else F.lit(None).cast("timestamp")).alias("finished_at"),
        F.lit(status).alias("status"),
        (F.concat(F.lit(output), F.lit("/tile_id="), F.col("tile_id").cast("string")) if output
         else F.lit(None).cast("string")).alias("output_path"),
    )


def convert_pending_sheets(spark: SparkSession, root: str, cells_table: str, raster_dir: str,
                           log_table: str) -> DataFrame:
    """Convert exactly the sheets that need it and log a started and a done event for each.

    Pending sheets are those never converted or given point files after their
    last successful run, judged on the delivered log plus this job's own log.
    Their cells replace their partitions of the cell table, their rasters are
    written, and the returned manifest lists the written rasters.
    """
    listing = tables.lidar_tiles(spark, root)
    runs = tables.tile_runs(spark, root).unionByName(_log(spark, log_table))
    pending = RN.pending_tiles(listing, runs).select("tile_id")
    attempts = runs.groupBy("tile_id").agg(F.max("attempt").alias("_last"))
    sheets = pending.join(attempts, "tile_id", "left").select(
        "tile_id", (F.coalesce("_last", F.lit(0)) + 1).alias("attempt")
    )
    # Fixed before the log changes: the log is an input of the pending list.
    sheets = write_once(sheets, work_dir(spark, "pending-sheets"))
    started_at = dt.datetime.now(dt.timezone.utc)
    started = _events(sheets, "started", started_at, False, None)
    started.write.mode("append").parquet(log_table)
    chosen = broadcast_if_small(sheets.select("tile_id"))
    write_cells(point_cells(tables.lidar_points(spark, root).join(chosen, "tile_id", "left_semi")), cells_table)
    cells = read_cells(spark, cells_table).join(chosen, "tile_id", "left_semi")
    manifest = P.write_height_rasters(cells, raster_dir)
    done = _events(
        sheets.withColumn("started_at", F.lit(started_at).cast("timestamp")),
        "done", dt.datetime.now(dt.timezone.utc), True, cells_table,
    )
    done.write.mode("append").parquet(log_table)
    return manifest


# Rasters of the point and scene jobs ------------------------------------------


def write_gap_filled_rasters(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """One height raster per sheet from gap-filled codes (0 where still missing)."""
    from polder.plans.gapfill import gap_filled_heights

    filled = gap_filled_heights(spark, root)
    extents = C.sheet_extents(filled)
    painted = C.paint_blocks(filled, extents, "code").withColumnRenamed("tile_id", "raster_id")
    grids = C.raster_grids(filled).select(
        F.col("tile_id").alias("raster_id"),
        F.concat(F.col("tile_id").cast("string"), F.lit(".tif")).alias("name"),
        "width", "height", "a", "b", "c", "d", "e", "f", "epsg",
    )
    return write_geotiffs(painted, grids, out_dir, ["code"], "uint8", 0)


def _scene_grids(spark: SparkSession, root: str, suffix: str) -> DataFrame:
    scenes = S.accepted_scenes(tables.raster_files(spark, root))
    return scenes.select(
        "raster_id", replace_suffix(base_name("file_name"), r"\.tif", suffix).alias("name"),
        "width", "height", "a", "b", "c", "d", "e", "f", "epsg", "dtype",
    )


def write_ndvi_rasters(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """One single-band NDVI raster per accepted scene, on its grid and storage type."""
    return write_typed_geotiffs(SC.ndvi_raster(spark, root), _scene_grids(spark, root, NDVI_SUFFIX), out_dir, ["ndvi"])


def write_ndvi_height_rasters(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """One two-band raster (NDVI, height code) per accepted scene."""
    grids = _scene_grids(spark, root, "_ndvi_height_2band.tif")
    return write_typed_geotiffs(SC.ndvi_height_raster(spark, root), grids, out_dir, ["ndvi", "height"])


def rejected_scene_list(spark: SparkSession, root: str) -> DataFrame:
    """Scenes turned away before band arithmetic (not four bands), with file names."""
    return S.rejected_scenes(tables.raster_files(spark, root))


# Region crops and mosaics ----------------------------------------------------------


def crop_windows(polygons: DataFrame, pixel: float = SHEET_PIXEL) -> DataFrame:
    """Per region: the window of whole pixels around its bounds on a grid aligned to ``pixel``."""
    pts = polygons.select("region_id", F.explode("rings").alias("r")).select("region_id", F.explode("r").alias("p"))
    ext = pts.groupBy("region_id").agg(
        F.min("p.x").alias("x0"), F.max("p.x").alias("x1"), F.min("p.y").alias("y0"), F.max("p.y").alias("y1")
    )
    k = F.lit(pixel)
    return ext.select(
        "region_id",
        (F.floor(F.col("x0") / k) * k).alias("c"),
        (F.ceil(F.col("y1") / k) * k).alias("f"),
        (F.ceil(F.col("x1") / k) - F.floor(F.col("x0") / k)).cast("int").alias("width"),
        (F.ceil(F.col("y1") / k) - F.floor(F.col("y0") / k)).cast("int").alias("height"),
    )


def write_region_crops(inside: DataFrame, polygons: DataFrame, out_dir: str, bands: list[str],
                       dtype: str = "uint8", pixel: float = SHEET_PIXEL) -> tuple[DataFrame, DataFrame]:
    """Write one cropped raster per region from pixel centres inside it.

    ``inside`` has ``region_id, x, y`` and the band columns. Each region's grid
    is shrunk to the window around its bounds; pixels outside the outline stay
    0. Returns the manifest and the regions that overlap no data (listed, not
    raised, so the other regions are still written).
    """
    windows = crop_windows(polygons, pixel)
    w = broadcast_if_small(windows)
    k = F.lit(pixel)
    pix = inside.join(w, "region_id").select(
        F.col("region_id").alias("raster_id"),
        F.floor((F.col("f") - F.col("y")) / k).cast("int").alias("py"),
        F.floor((F.col("x") - F.col("c")) / k).cast("int").alias("px"),
        *bands,
    )
    grids = windows.select(
        F.col("region_id").alias("raster_id"),
        F.concat(F.lit("region_"), F.col("region_id").cast("string"), F.lit(".tif")).alias("name"),
        "width", "height", k.alias("a"), F.lit(0.0).alias("b"), "c", F.lit(0.0).alias("d"), (-k).alias("e"), "f",
        F.lit(28992).alias("epsg"),
    )
    manifest = write_geotiffs(pix, grids, out_dir, bands, dtype, 0)
    empty = windows.select("region_id").join(
        inside.select("region_id").distinct(), "region_id", "left_anti"
    ).withColumn("reason", F.lit("outline overlaps no data"))
    return manifest, empty


def write_points_to_region_rasters(spark: SparkSession, root: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Sheet rasters from points, mosaicked and cropped, one file per region."""
    inside = RG.points_to_region_raster(spark, root)
    return write_region_crops(inside, RG.regions_in_grid_crs(spark, root), out_dir, ["code"])


def write_height_crops(spark: SparkSession, root: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """The delivered height mosaic cropped to each region, one file per region."""
    inside = RG.mosaic_crop_heights(spark, root)
    return write_region_crops(inside, RG.regions_in_grid_crs(spark, root), out_dir, ["code"])


def write_scene_mosaic(spark: SparkSession, root: str, out_dir: str, pixel: float = SHEET_PIXEL) -> DataFrame:
    """One four-band mosaic over the combined extent of all accepted scenes."""
    mosaic = SC.scene_mosaic(spark, root)
    k = F.lit(pixel)
    # The combined extent is one row.
    ext = mosaic.agg(F.min("x").alias("x0"), F.max("x").alias("x1"), F.min("y").alias("y0"), F.max("y").alias("y1")).first()
    c, f = ext["x0"] - pixel / 2, ext["y1"] + pixel / 2
    grid = spark.createDataFrame(
        [("scene_mosaic", "scene_mosaic.tif", int(round((ext["x1"] - ext["x0"]) / pixel)) + 1,
          int(round((ext["y1"] - ext["y0"]) / pixel)) + 1, pixel, 0.0, c, 0.0, -pixel, f, 28992)],
        "raster_id string, name string, width int, height int, a double, b double, c double, d double, e double, "
        "f double, epsg int",
    )
    pix = mosaic.select(
        F.lit("scene_mosaic").alias("raster_id"),
        F.floor((F.lit(f) - F.col("y")) / k).cast("int").alias("py"),
        F.floor((F.col("x") - F.lit(c)) / k).cast("int").alias("px"),
        *S.BANDS,
    )
    return write_geotiffs(pix, grid, out_dir, S.BANDS, _widest_scene_dtype(spark, root), 0)


def _widest_scene_dtype(spark: SparkSession, root: str) -> str:
    """The widest storage type among accepted scenes (a handful of header values)."""
    from polder.sources.geotiff import DTYPES

    types = [r["dtype"] for r in S.accepted_scenes(tables.raster_files(spark, root)).select("dtype").distinct().collect()]
    known = [t for t in types if t in DTYPES]
    return max(known, key=lambda t: DTYPES[t][0]) if known else "uint16"


def write_scene_crops(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Every accepted scene cut to every region it overlaps, four bands kept."""
    crops = RG.crop_scenes_to_regions(spark, root)
    rasters = tables.raster_files(spark, root)
    scenes = S.accepted_scenes(rasters).select("raster_id", "a", "c", "e", "f", "epsg")
    windows = crops.groupBy("region_id", "raster_id").agg(
        F.min("py").alias("py0"), F.max("py").alias("py1"), F.min("px").alias("px0"), F.max("px").alias("px1")
    )
    grids = windows.join(broadcast_if_small(scenes), "raster_id").select(
        F.concat_ws("_", F.col("region_id").cast("string"), F.col("raster_id").cast("string")).alias("raster_id"),
        F.concat(F.lit("crop_"), F.col("region_id").cast("string"), F.lit("_"),
                 F.col("raster_id").cast("string"), F.lit(".tif")).alias("name"),
        (F.col("px1") - F.col("px0") + 1).alias("width"), (F.col("py1") - F.col("py0") + 1).alias("height"),
        "a", F.lit(0.0).alias("b"), (F.col("c") + F.col("a") * F.col("px0")).alias("c"), F.lit(0.0).alias("d"),
        "e", (F.col("f") + F.col("e") * F.col("py0")).alias("f"), "epsg", "region_id",
        F.col("raster_id").alias("scene_id"), "px0", "py0",
    )
    offsets = broadcast_if_small(grids.select("region_id", "scene_id", "px0", "py0", F.col("raster_id").alias("rid")))
    pix = crops.join(offsets, (crops["region_id"] == offsets["region_id"]) & (crops["raster_id"] == offsets["scene_id"]))
    pix = pix.select(
        F.col("rid").alias("raster_id"),
        (F.col("py") - F.col("py0")).alias("py"), (F.col("px") - F.col("px0")).alias("px"), *S.BANDS,
    )
    return write_geotiffs(pix, grids, out_dir, S.BANDS, _widest_scene_dtype(spark, root), 0)


def regions_without_data(spark: SparkSession, root: str) -> DataFrame:
    """Regions whose outline covers no mosaic pixel with data."""
    polygons = RG.regions_in_grid_crs(spark, root)
    inside = G.within_regions(RG.height_mosaic(spark, root), polygons)
    return polygons.select("region_id").distinct().join(inside.select("region_id").distinct(), "region_id", "left_anti")
