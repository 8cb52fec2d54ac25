"""Jobs from received files to written rasters."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from polder.operators import cells as C
from polder.operators import raster as R
from polder.operators import regions as G
from polder.operators import scenes as S
from polder.plans.points import height_pixels_from_cells
from polder.plans.regions import regions_in_grid_crs
from polder.session import broadcast_if_small, path_exists, spread, work_dir, write_once
from polder.sources import las
from polder.sources.cells_table import read_cells, write_cells
from polder.sources.geotiff import received_headers, received_pixels, write_geotiffs, write_typed_geotiffs
from polder.sources.listing import ENRICHED_SUFFIX, base_name, replace_suffix
from polder.sources.tables import table_path


def decode_point_files(spark: SparkSession, root: str) -> DataFrame:
    """Points of all received point files that can be read; each file is a map sheet of its own."""
    return las.read_received_points(spark.read.parquet(table_path(root, "las_files")))


def point_files_to_height_rasters(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Height-code pixels ``(file_id, py, px, code)`` of every received point file.

    Below ``out`` (a new folder when not given) the job keeps the cell table,
    which a later run with the same ``out`` reads instead of decoding the files
    again, one GeoTIFF per point file, named after it, and for each run a list
    of the files that could not be read.
    """
    out = out or work_dir(spark, "received-points")
    files = spark.read.parquet(table_path(root, "las_files"))
    las.unreadable_received(files).write.parquet(f"{out}/unreadable/run={uuid.uuid4().hex[:12]}")
    table = f"{out}/cells"
    if not path_exists(spark, f"{table}/_SUCCESS"):
        write_cells(C.point_cells(las.read_received_points(files)), table)
    cells = read_cells(spark, table)
    painted = height_pixels_from_cells(cells)
    names = files.select("file_id", F.regexp_replace(F.regexp_extract("file_name", r"([^/]+)$", 1), r"(?i)\.la[sz]$", "").alias("stem"))
    grids = C.raster_grids(cells).join(names, F.col("tile_id") == F.col("file_id")).select(
        F.col("tile_id").alias("raster_id"),
        F.concat("stem", F.lit(".tif")).alias("name"),
        "width", "height", "a", "b", "c", "d", "e", "f", "epsg",
    )
    write_geotiffs(painted.withColumnRenamed("tile_id", "raster_id"), grids, f"{out}/rasters", ["code"], "uint8", 0)
    return painted.withColumnRenamed("tile_id", "file_id")


def _received_images(spark: SparkSession, root: str, out: str) -> tuple[DataFrame, DataFrame]:
    """Received raster files and their readable headers; the unreadable ones are listed below ``out``."""
    files = spark.read.parquet(table_path(root, "tiff_files"))
    headers = write_once(received_headers(files), f"{out}/headers")
    headers.where("reason is not null").select("file_id", "file_name", "reason").write.parquet(f"{out}/unreadable")
    return files, headers.where("reason is null").withColumnRenamed("file_id", "raster_id")


# Short names for why a file cannot be read, by how the readers put it.
PROBLEMS = {
    "missing": "missing",
    "empty": "missing",
    "not a LAS file": "format",
    "not a TIFF file": "format",
    "compressed (LAZ)": "compressed",
    "compressed TIFF is not supported": "compressed",
    "truncated": "truncated",
}


def _problem(reason: str) -> Column:
    short = F.create_map(*[F.lit(x) for pair in PROBLEMS.items() for x in pair])
    return F.when(F.col(reason).isNotNull(), F.coalesce(F.try_element_at(short, F.col(reason)), F.lit("format"))).alias("problem")


def survey_file_index(spark: SparkSession, root: str) -> DataFrame:
    """All received point and raster files with their extent and header facts, or what keeps them from being read."""
    points = las.received_extents(spark.read.parquet(table_path(root, "las_files")))
    sides = ["min_x", "min_y", "max_x", "max_y"]
    points = points.select(F.lit("points").alias("source"), "file_id", _problem("reason"), "items", *sides)
    images = received_headers(spark.read.parquet(table_path(root, "tiff_files")))
    edges = [F.col("c"), F.expr("f + e * height"), F.expr("c + a * width"), F.col("f")]
    images = images.select(
        F.lit("raster").alias("source"),
        "file_id",
        _problem("reason"),
        (F.col("width").cast("long") * F.col("height")).alias("items"),
        *[edge.alias(side) for edge, side in zip(edges, sides, strict=True)],
        F.col("bands").alias("band_count"),
        "dtype",
        "nodata",
        "epsg",
    )
    return images.unionByName(points, allowMissingColumns=True)


def decode_raster_files(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Pixels ``(file_id, py, px, values)`` of all received raster files that can be read, with any number of bands.

    A new folder for each run below ``out`` gets ``headers`` (one row for each
    file) and ``unreadable`` (files and reasons).
    """
    out = f"{out or work_dir(spark, 'received-images')}/run-{uuid.uuid4().hex[:12]}"
    files, headers = _received_images(spark, root, out)
    decoded = spark.createDataFrame([], "file_id long, py int, px int, values array<int>")
    # One pass for each number of bands; a survey has a few.
    for n in sorted(r.bands for r in headers.select("bands").distinct().collect()):
        alike = broadcast_if_small(headers.where(F.col("bands") == n).select(F.col("raster_id").alias("file_id")))
        names = [f"b{i + 1}" for i in range(n)]
        pixels = received_pixels(files.join(alike, "file_id", "left_semi"), names)
        decoded = decoded.union(pixels.select("raster_id", "py", "px", F.array(*names)))
    return decoded


def scene_files_to_enriched_rasters(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every pixel of the received four-band scenes with NDVI and the height code under its centre.

    Heights come from the received height rasters; where several hold a code,
    the one with the lowest file id counts, and 0 stands where none does. A new
    folder for each run below ``out`` gets ``rasters`` (a six-band GeoTIFF for
    each scene), ``unreadable`` (files and reasons) and ``rejected`` (scenes with
    another number of bands).
    """
    out = f"{out or work_dir(spark, 'received-scenes')}/run-{uuid.uuid4().hex[:12]}"
    files, headers = _received_images(spark, root, out)
    scenes = headers.where("kind = 'scene'")
    scenes.where("bands != 4").select("raster_id", "file_name", "bands").write.parquet(f"{out}/rejected")
    scenes = scenes.where("bands = 4")
    pixels = R.with_centres(received_pixels(files.where("kind = 'scene'"), S.BANDS), scenes)
    codes = received_pixels(files.where("kind = 'height'"), ["code"])
    sampled = R.sample_lowest_id(pixels, S.PIXEL_KEY, headers.where("kind = 'height' and bands = 1"), codes)
    bands = [*S.BANDS, "ndvi", "height"]
    enriched = write_once(S.with_ndvi(sampled).select(*S.PIXEL_KEY, *bands), f"{out}/pixels")
    name = replace_suffix(base_name("file_name"), r"\.tif", ENRICHED_SUFFIX).alias("name")
    grids = scenes.select("raster_id", name, "width", "height", "a", "b", "c", "d", "e", "f", "epsg", "dtype")
    write_typed_geotiffs(enriched, grids, f"{out}/rasters", bands)
    return enriched.withColumnRenamed("raster_id", "file_id")


@dataclass(frozen=True)
class Lattice:
    """One grid of pixels over several rasters: its corner, pixel size, and extent in whole pixels."""

    west: float
    north: float
    width: float
    height: float
    columns: int
    rows: int

    @classmethod
    def around(cls, headers: DataFrame) -> Lattice | None:
        """From the outermost edges of all rasters, with the pixel size of the lowest id; None without rasters."""
        east, south = F.col("c") + F.col("a") * F.col("width"), F.col("f") + F.col("e") * F.col("height")
        size = F.min_by(F.struct("a", "e"), "raster_id").alias("size")
        r = headers.agg(F.min("c").alias("west"), F.max("f").alias("north"), F.max(east).alias("east"), F.min(south).alias("south"), size).first()
        if r.size is None:
            return None
        width, height = r.size.a, -r.size.e
        return cls(r.west, r.north, width, height, ceil((r.east - r.west) / width - 1e-6), ceil((r.north - r.south) / height - 1e-6))

    def most_pixels(self, headers: DataFrame, regions: DataFrame) -> int:
        """No fewer than the pixels inside regions, each counted for every raster and region that holds it."""
        across = F.least(F.expr("c + a * width"), "_east") - F.greatest("c", "_west")
        down = F.least("f", "_north") - F.greatest(F.expr("f + e * height"), "_south")
        held = F.ceil(across / self.width + 1) * F.ceil(down / self.height + 1)
        extents = broadcast_if_small(G.region_extents(regions))
        return headers.join(extents, (across >= 0) & (down >= 0)).agg(F.coalesce(F.sum(held), F.lit(0))).first()[0]

    def windows(self, regions: DataFrame) -> DataFrame:
        """The smallest window of whole pixels around each region, cut to the lattice."""
        left, right = ((F.col(c) - self.west) / self.width for c in ("_west", "_east"))
        top, bottom = ((self.north - F.col(c)) / self.height for c in ("_north", "_south"))
        return G.region_extents(regions).select(
            "region_id",
            F.greatest(F.floor(left), F.lit(0)).alias("left"),
            F.greatest(F.floor(top), F.lit(0)).alias("top"),
            F.least(F.ceil(right), F.lit(self.columns)).alias("right"),
            F.least(F.ceil(bottom), F.lit(self.rows)).alias("bottom"),
        )

    def grids(self, windows: DataFrame) -> DataFrame:
        """Headers of the raster of each region."""
        zero = F.lit(0.0)
        return windows.select(
            F.col("region_id").alias("raster_id"),
            F.format_string("region_%d.tif", "region_id").alias("name"),
            (F.col("right") - F.col("left")).cast("int").alias("width"),
            (F.col("bottom") - F.col("top")).cast("int").alias("height"),
            F.lit(self.width).alias("a"), zero.alias("b"), (self.west + F.col("left") * self.width).alias("c"),
            zero.alias("d"), F.lit(-self.height).alias("e"), (self.north - F.col("top") * self.height).alias("f"),
            F.lit(G.RD_EPSG).alias("epsg"),
        )


def _write_region_rasters(merged: DataFrame, regions: DataFrame, lattice: Lattice, bands: list[str], dtype: str, out: str) -> None:
    """Write the raster of each region from ``(region_id, row, column, <bands>)``, and list the regions without pixels."""
    touched = merged.select("region_id").distinct()
    regions.select("region_id").distinct().join(touched, "region_id", "left_anti").write.parquet(f"{out}/outside")
    windows = lattice.windows(regions).join(touched, "region_id", "left_semi")
    py, px = (F.col("row") - F.col("top")).alias("py"), (F.col("column") - F.col("left")).alias("px")
    pixels = merged.join(broadcast_if_small(windows), "region_id").select(F.col("region_id").alias("raster_id"), py, px, *bands)
    write_geotiffs(pixels, lattice.grids(windows), f"{out}/rasters", bands, dtype, 0)


def mixed_grid_files_to_region_rasters(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Received scenes and height rasters merged onto one grid and cut to each region, with NDVI.

    The grid starts at the outermost edges and has the pixel size of the lowest
    file id. In each band the lowest file id with a value counts. A new folder
    for each run below ``out`` gets ``rasters`` (a six-band GeoTIFF for each
    region), ``unreadable`` (files and reasons), ``rejected`` (scenes with
    another number of bands) and ``outside`` (regions without any data).
    """
    out = f"{out or work_dir(spark, 'received-mixed')}/run-{uuid.uuid4().hex[:12]}"
    files, headers = _received_images(spark, root, out)
    headers.where("kind = 'scene' and bands != 4").select("raster_id", "file_name", "bands").write.parquet(f"{out}/rejected")
    headers = headers.where("(kind = 'scene' and bands = 4) or (kind = 'height' and bands = 1)")
    regions = write_once(regions_in_grid_crs(spark, root), f"{out}/regions")
    lattice, bands = Lattice.around(headers), [*S.BANDS, "height"]
    if lattice is None:
        regions.select("region_id").distinct().write.parquet(f"{out}/outside")
        kinds = ", ".join(f"{b} int" for b in (*S.BANDS, "ndvi", "height"))
        return spark.createDataFrame([], f"region_id long, x double, y double, {kinds}")

    boxes = G.region_boxes(regions)
    near = write_once(G.near_rasters(headers, boxes), f"{out}/near")
    wanted = files.join(broadcast_if_small(near.select(F.col("raster_id").alias("file_id"))), "file_id", "left_semi")
    images = received_pixels(wanted.where("kind = 'scene'"), S.BANDS)
    heights = received_pixels(wanted.where("kind = 'height'"), ["height"])
    pixels = images.unionByName(heights, allowMissingColumns=True).where(F.greatest(*[F.abs(F.col(b)) for b in bands]) > 0)
    placed = R.onto_lattice(pixels, near, lattice.west, lattice.north, lattice.width, lattice.height).where(G.in_boxes(boxes))
    position = ["region_id", "row", "column", "x", "y"]
    inside = spread(G.within_regions(placed, regions), position, lattice.most_pixels(near, regions))
    merged = R.merge_bands(inside, position, bands)
    shown = [*S.BANDS, "ndvi", "height"]
    merged = write_once(S.with_ndvi(merged).select("region_id", "row", "column", "x", "y", *shown), f"{out}/pixels")
    stored = {r.dtype for r in headers.select("dtype").distinct().collect()}
    _write_region_rasters(merged, regions, lattice, shown, "uint16" if stored <= {"uint8", "uint16"} else "int32", out)
    return merged.select("region_id", "x", "y", *shown)


def height_files_to_region_rasters(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Codes of the merged received height rasters inside each region: ``(region_id, py, px, code)``.

    The rasters share one lattice. Rows and columns count from the corner of the
    region's own raster, the smallest window of whole pixels around its outlines
    within the merged extent. A new folder for each run below ``out`` gets
    ``rasters`` (a GeoTIFF for each region), ``unreadable`` (files and reasons)
    and ``outside`` (regions without any pixel).
    """
    out = f"{out or work_dir(spark, 'received-heights')}/run-{uuid.uuid4().hex[:12]}"
    files, headers = _received_images(spark, root, out)
    heights = headers.where("kind = 'height' and bands = 1")
    regions = write_once(regions_in_grid_crs(spark, root), f"{out}/regions")
    lattice = Lattice.around(heights)
    if lattice is None:
        regions.select("region_id").distinct().write.parquet(f"{out}/outside")
        return spark.createDataFrame([], "region_id long, py int, px int, code int")
    codes = R.with_centres(received_pixels(files.where("kind = 'height'"), ["code"]), heights)
    inside = G.within_regions(codes.where(G.in_boxes(G.region_boxes(regions))), regions)
    row = F.floor((lattice.north - F.col("y")) / lattice.height).alias("row")
    column = F.floor((F.col("x") - lattice.west) / lattice.width).alias("column")
    position = ["region_id", "row", "column"]
    inside = spread(inside.select("region_id", row, column, "raster_id", "code"), position, lattice.most_pixels(heights, regions))
    merged = write_once(R.merge_bands(inside, position, ["code"]), f"{out}/pixels")
    _write_region_rasters(merged, regions, lattice, ["code"], "uint8", out)
    py, px = (F.col("row") - F.col("top")).cast("int").alias("py"), (F.col("column") - F.col("left")).cast("int").alias("px")
    return merged.where("code != 0").join(broadcast_if_small(lattice.windows(regions)), "region_id").select("region_id", py, px, "code")
