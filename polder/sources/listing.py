"""Selecting files from a delivery listing and deriving output file names.

A point file is a listing entry whose name ends in ``.laz`` in any letter case
and whose stem ends neither in ``_empty`` nor in ``HN1`` (case ignored): that
drops previews, metadata, empty strips and the excluded product. The tests are
suffix tests on the whole name, not glob character classes.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Suffix of point files, and stem endings that mark files without usable points.
POINT_SUFFIX = ".laz"
EXCLUDED_STEM_ENDINGS = ("_empty", "hn1")
# Output suffixes: sheet height raster, enriched scene, NDVI-only scene.
HEIGHT_SUFFIX = ".tif"
ENRICHED_SUFFIX = "_ndvi_height.tif"
NDVI_SUFFIX = "_ndvi_only.tif"


def is_point_file(name: str | Column = "file_name") -> Column:
    """True for names ending in ``.laz`` whose stem does not end in an excluded ending."""
    n = F.lower(F.col(name) if isinstance(name, str) else name)
    stem = F.regexp_replace(n, r"\.laz$", "")
    ok = n.endswith(POINT_SUFFIX)
    for ending in EXCLUDED_STEM_ENDINGS:
        ok = ok & ~stem.endswith(ending)
    return F.coalesce(ok, F.lit(False))


def select_point_files(listing: DataFrame, exclude: Iterable[str] = ()) -> DataFrame:
    """Point files of a listing; ``exclude`` names further files to skip, compared exactly."""
    selected = listing.where(is_point_file("file_name"))
    exclude = list(exclude)
    if exclude:
        selected = selected.where(~F.col("file_name").isin(exclude))
    return selected


def base_name(path: str | Column = "file_name") -> Column:
    """File name after the last ``/``."""
    return F.substring_index(F.col(path) if isinstance(path, str) else path, "/", -1)


def replace_suffix(name: Column, pattern: str, replacement: str, ignore_case: bool = False) -> Column:
    """Replace a final suffix matched by ``pattern`` (anchored at the end of the name)."""
    flags = "(?i)" if ignore_case else ""
    return F.regexp_replace(name, f"{flags}{pattern}$", replacement)


def output_names(point_files: DataFrame, scenes: DataFrame) -> DataFrame:
    """Output file names of every point file and every scene.

    Point files get ``<stem>.tif`` for their height raster (the ``.laz``
    suffix matched in any case); scenes get
    ``<stem>_ndvi_height.tif`` (six bands) and ``<stem>_ndvi_only.tif``. Only
    the final suffix changes.
    """
    null = F.lit(None).cast("string")
    pts = point_files.select(
        F.col("file_id").alias("source_id"),
        F.lit("points").alias("kind"),
        base_name().alias("base"),
    ).select(
        "source_id", "kind", "base",
        replace_suffix(F.col("base"), r"\.laz", HEIGHT_SUFFIX, ignore_case=True).alias("height_name"),
        null.alias("enriched_name"),
        null.alias("ndvi_name"),
    )
    scn = scenes.select(
        F.col("raster_id").alias("source_id"),
        F.lit("scene").alias("kind"),
        base_name().alias("base"),
    ).select(
        "source_id", "kind", "base",
        null.alias("height_name"),
        replace_suffix(F.col("base"), r"\.tif", ENRICHED_SUFFIX).alias("enriched_name"),
        replace_suffix(F.col("base"), r"\.tif", NDVI_SUFFIX).alias("ndvi_name"),
    )
    return pts.unionByName(scn)


def list_files(spark, folder: str, glob: str = "*", exclude: Iterable[str] = (), recursive: bool = True) -> DataFrame:
    """Files below ``folder`` whose names match ``glob``: ``path, length, modified``.

    Spark's binary file source does the listing on the cluster; only the
    listing columns are selected, so file contents are never read. ``glob``
    follows Hadoop glob rules (``[!abc]`` excludes single characters, not
    suffixes); ``exclude`` drops names ending in any of the given texts.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", str(recursive).lower())
        .load(folder)
        .select("path", "length", F.col("modificationTime").alias("modified"))
    )
    for ending in exclude:
        listing = listing.where(~F.col("path").endswith(ending))
    return listing
