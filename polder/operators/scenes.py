"""Scene operators: accepted scenes, NDVI, stretch bounds, histograms, quality.

Scene pixel rows may be read twice (identical rows); every per-pixel output
counts a stored pixel once. Headers (``raster_files``) are joined only after a
size check, and band arithmetic stays in native column expressions.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from polder.functions.bands import ndvi, ndvi_unsigned, stretch
from polder.session import broadcast_if_small

BANDS = ["b1", "b2", "b3", "b4"]
PIXEL_KEY = ["raster_id", "py", "px"]
# Default contrast-stretch percentiles (lower and upper), on pooled band values.
STRETCH_LO = 0.005
STRETCH_HI = 0.995
# Largest value of an 11-bit band, marking saturation.
SATURATED = 2047


def scene_headers(rasters: DataFrame) -> DataFrame:
    return rasters.where(F.col("kind") == "scene")


def accepted_scenes(rasters: DataFrame, bands: int = 4) -> DataFrame:
    """Scenes that can take band arithmetic: exactly ``bands`` bands."""
    return scene_headers(rasters).where(F.col("band_count") == bands)


def rejected_scenes(rasters: DataFrame, bands: int = 4) -> DataFrame:
    """Scenes turned away before any band arithmetic, with their file names."""
    return scene_headers(rasters).where(~F.col("band_count").eqNullSafe(F.lit(bands))).select(
        "raster_id", "file_name", "band_count"
    )


def check_band_count(rasters: DataFrame, bands: int = 4) -> DataFrame:
    """Fail the job when any scene does not have ``bands`` bands (strict variant of the filter)."""
    bad = ~F.col("band_count").eqNullSafe(F.lit(bands))
    message = F.concat(F.lit("scene without 4 bands: "), F.col("file_name"))
    return scene_headers(rasters).where(F.coalesce(F.when(bad, F.raise_error(message)).cast("boolean"), F.lit(True)))


def distinct_pixels(pixels: DataFrame) -> DataFrame:
    """One row per stored pixel: copies of a row are identical, so keep one."""
    return pixels.dropDuplicates(PIXEL_KEY)


def accepted_pixels(pixels: DataFrame, rasters: DataFrame, bands: int = 4) -> DataFrame:
    """Distinct stored pixels of accepted scenes (semi-join on the checked header list)."""
    ids = broadcast_if_small(accepted_scenes(rasters, bands).select("raster_id"))
    return distinct_pixels(pixels.join(ids, "raster_id", "left_semi"))


def with_ndvi(pixels: DataFrame, red: str = "b3", nir: str = "b4", overflow: str = "clip") -> DataFrame:
    """Add ``ndvi``: ``clip`` sends negatives to 0, ``wrap`` reproduces unsigned 16-bit input."""
    if overflow == "clip":
        return pixels.withColumn("ndvi", ndvi(red, nir))
    if overflow == "wrap":
        return pixels.withColumn("ndvi", ndvi_unsigned(red, nir))
    raise ValueError("overflow must be 'clip' or 'wrap'")


def pooled_values(pixels: DataFrame) -> DataFrame:
    """All band values of each scene pooled into one column ``v`` (zeros included)."""
    return pixels.select(
        "raster_id", F.explode(F.array(*[F.col(b) for b in BANDS])).alias("v")
    ).where(F.col("v").isNotNull())


def stretch_bounds(pixels: DataFrame, lo: float = STRETCH_LO, hi: float = STRETCH_HI) -> DataFrame:
    """Exact stretch bounds per scene: values at 0-based ranks ``floor(N*lo)`` and ``floor(N*hi)``.

    Values are counted per (scene, value) first: band values are bounded
    (16-bit at most), so the histogram has at most 65,536 rows per scene and
    the running sum over it is cheap. The rank-``k`` value is the least value
    whose cumulative count exceeds ``k``.
    """
    hist = pooled_values(pixels).groupBy("raster_id", "v").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("raster_id").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    wall = Window.partitionBy("raster_id")
    cum = hist.withColumn("cum", F.sum("n").over(w)).withColumn("total", F.sum("n").over(wall))
    # Exact decimal products, so that N * p on a whole number is never
    # rounded down by binary floating point.
    total = F.col("total").cast("decimal(38,0)")
    k_lo = F.floor(total * F.lit(Decimal(str(lo))))
    k_hi = F.floor(total * F.lit(Decimal(str(hi))))
    return cum.groupBy("raster_id").agg(
        F.min(F.when(F.col("cum") > k_lo, F.col("v"))).cast("int").alias("lo"),
        F.min(F.when(F.col("cum") > k_hi, F.col("v"))).cast("int").alias("hi"),
        F.max("total").alias("values"),
    )


def approx_stretch_bounds(pixels: DataFrame, lo: float = STRETCH_LO, hi: float = STRETCH_HI,
                          accuracy: int = 10_000) -> DataFrame:
    """Stretch bounds from a mergeable quantile sketch (rank error about ``1/accuracy``).

    The sketch counts ranks from 1 and rounds up, so where a share of the values
    is a whole number it would land one rank low; the shares are raised a little.
    """
    q = F.percentile_approx("v", [lo + 1e-9, hi + 1e-9], accuracy)
    return pooled_values(pixels).groupBy("raster_id").agg(q.alias("_q")).select(
        "raster_id", F.col("_q")[0].cast("int").alias("lo"), F.col("_q")[1].cast("int").alias("hi")
    )


def stretch_bands(pixels: DataFrame, bounds: DataFrame, alpha_position: int = 4) -> DataFrame:
    """Stretch b1..b4 to 0..255 with each scene's bounds and insert a constant alpha band.

    The alpha band (255) goes before the band at ``alpha_position`` (1-based),
    so four bands become five: s1, s2, s3, alpha, s4 by default.
    """
    b = bounds.select("raster_id", "lo", "hi")
    joined = pixels.join(b, "raster_id")
    stretched = [stretch(band, "lo", "hi").alias(f"s{i + 1}") for i, band in enumerate(BANDS)]
    cols = [c for c in stretched]
    cols.insert(alpha_position - 1, F.lit(255).alias("alpha"))
    return joined.select(*PIXEL_KEY, *cols)


def add_alpha_band(pixels: DataFrame, bands: list[str], position: int = 4, value: int = 255) -> DataFrame:
    """Insert a constant ``alpha`` band before the band at ``position`` (1-based)."""
    cols = [F.col(b) for b in bands]
    cols.insert(position - 1, F.lit(value).alias("alpha"))
    others = [c for c in pixels.columns if c not in bands]
    return pixels.select(*others, *cols)


def band_histograms(pixels: DataFrame) -> DataFrame:
    """Pixels per value of every band of every scene (NULL band values skipped)."""
    per_band = pixels.select(
        "raster_id",
        F.inline(F.array(*[F.struct(F.lit(i + 1).alias("band"), F.col(b).alias("value")) for i, b in enumerate(BANDS)])),
    ).where(F.col("value").isNotNull())
    return per_band.groupBy("raster_id", "band", "value").agg(F.count(F.lit(1)).alias("pixels"))


def scene_quality(pixels: DataFrame, scenes: DataFrame) -> DataFrame:
    """Per scene: declared, stored, missing, repeated, black, saturated and out-of-grid pixels.

    Pixels are reduced to per-scene counts against the (size-checked,
    broadcast) headers first; only the small per-scene result meets the
    header list again, so scenes without any stored pixel still get a row.
    """
    hdr = scenes.select("raster_id", "width", "height")
    per_pixel = pixels.groupBy(*PIXEL_KEY).agg(
        F.count(F.lit(1)).alias("_copies"),
        *[F.first(b).alias(b) for b in BANDS],
    )
    present = [F.col(b) for b in BANDS]
    black = F.forall(F.array(*present), lambda x: x.isNull() | (x == 0)) & F.exists(
        F.array(*present), lambda x: x.isNotNull()
    )
    saturated = F.coalesce(F.exists(F.array(*present), lambda x: x == SATURATED), F.lit(False))
    inside = F.col("py").between(0, F.col("height") - 1) & F.col("px").between(0, F.col("width") - 1)
    stats = (
        per_pixel.join(broadcast_if_small(hdr), "raster_id")
        .groupBy("raster_id")
        .agg(
            F.count(F.lit(1)).alias("stored"),
            F.sum("_copies").alias("_rows"),
            F.count_if(black).alias("black"),
            F.count_if(saturated).alias("saturated"),
            F.count_if(~inside).alias("outside"),
            F.count_if(inside).alias("_inside"),
        )
    )
    expected = F.col("width").cast("long") * F.col("height").cast("long")
    zero = F.lit(0).cast("long")
    return hdr.join(stats, "raster_id", "left").select(
        "raster_id",
        expected.alias("expected"),
        F.coalesce("stored", zero).alias("stored"),
        (expected - F.coalesce("_inside", zero)).alias("missing"),
        F.coalesce(F.col("_rows") - F.col("stored"), zero).alias("repeated"),
        F.coalesce("black", zero).alias("black"),
        F.coalesce("saturated", zero).alias("saturated"),
        F.coalesce("outside", zero).alias("outside"),
    )


# Columns that identify a grid: two scenes share a footprint when all are equal.
FOOTPRINT_KEY = ["a", "b", "c", "d", "e", "f", "width", "height"]


def latest_per_footprint(scenes: DataFrame) -> DataFrame:
    """Latest acquisition per footprint (ties to the higher id) and the number of acquisitions."""
    key = FOOTPRINT_KEY
    order = F.struct("acquired_at", "raster_id")
    return scenes.groupBy(*key).agg(
        F.max_by("raster_id", order).alias("raster_id"),
        F.max("acquired_at").alias("acquired_at"),
        F.count(F.lit(1)).alias("acquisitions"),
    ).select("raster_id", "acquired_at", "acquisitions")


def consecutive_pairs(scenes: DataFrame) -> DataFrame:
    """Each scene paired with the one acquired just before it on the same grid.

    The window partitions by grid: a grid's acquisitions are header rows, few
    per grid, not pixels.
    """
    key = FOOTPRINT_KEY
    w = Window.partitionBy(*key).orderBy("acquired_at", "raster_id")
    return (
        scenes.withColumn("before_id", F.lag("raster_id").over(w))
        .where(F.col("before_id").isNotNull())
        .select("before_id", F.col("raster_id").alias("after_id"))
    )
