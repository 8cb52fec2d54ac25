"""Raster operators over pixel tables: sampling, mosaics, overviews, centres.

A raster is a pair: pixel rows ``(raster_id, py, px, <bands>)`` and a header
row per raster with its affine transform and size. Grids here are north-up
(``b = d = 0``).

Sampling finds, for every target point, the source pixel containing it in each
candidate source raster. Candidates come from an equi-join on coarse blocks
covering each source footprint (header rows only, broadcast after a size
check); the pixel lookup is then an equi-join on ``(raster_id, py, px)`` and a
single aggregate per target picks the winner. Nothing loops over rasters on
the driver and no raster is ever held whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from polder.functions.geometry import north_up_col, north_up_row, pixel_centre_x, pixel_centre_y
from polder.session import broadcast_if_small

# Edge length of the blocks used to find candidate source rasters, in metres.
DEFAULT_BLOCK = 256.0


def with_centres(pixels: DataFrame, headers: DataFrame, x: str = "x", y: str = "y") -> DataFrame:
    """Add world coordinates of each pixel centre from its raster's transform."""
    hdr = broadcast_if_small(headers.select("raster_id", "a", "b", "c", "d", "e", "f"))
    return pixels.join(hdr, "raster_id").withColumn(x, pixel_centre_x()).withColumn(y, pixel_centre_y()).drop(
        "a", "b", "c", "d", "e", "f"
    )


def footprint_blocks(headers: DataFrame, block: float = DEFAULT_BLOCK) -> DataFrame:
    """Blocks covered by each raster footprint, with the raster's transform and size."""
    b = F.lit(block)
    x0 = F.least(F.col("c"), F.col("c") + F.col("a") * F.col("width"))
    x1 = F.greatest(F.col("c"), F.col("c") + F.col("a") * F.col("width"))
    y0 = F.least(F.col("f"), F.col("f") + F.col("e") * F.col("height"))
    y1 = F.greatest(F.col("f"), F.col("f") + F.col("e") * F.col("height"))
    fp = headers.select(
        F.col("raster_id").alias("src_id"), "a", "c", "e", "f",
        F.col("width").alias("src_w"), F.col("height").alias("src_h"),
        F.floor(x0 / b).cast("long").alias("bx0"), F.floor(x1 / b).cast("long").alias("bx1"),
        F.floor(y0 / b).cast("long").alias("by0"), F.floor(y1 / b).cast("long").alias("by1"),
    )
    return fp.select(
        "src_id", "a", "c", "e", "f", "src_w", "src_h",
        F.explode(F.sequence("bx0", "bx1")).alias("_bx"), "by0", "by1",
    ).select(
        "src_id", "a", "c", "e", "f", "src_w", "src_h", "_bx",
        F.explode(F.sequence("by0", "by1")).alias("_by"),
    )


def candidate_pixels(targets: DataFrame, src_headers: DataFrame, x: str = "x", y: str = "y",
                     block: float = DEFAULT_BLOCK) -> DataFrame:
    """Targets with, per candidate source raster, the containing pixel ``(src_id, spy, spx)``.

    The containing pixel is found by floor; candidates whose pixel falls
    outside the source raster's size are dropped, and so are targets without
    any candidate.
    """
    b = F.lit(block)
    fp = broadcast_if_small(footprint_blocks(src_headers, block))
    keyed = targets.withColumn("_bx", F.floor(F.col(x) / b).cast("long")).withColumn(
        "_by", F.floor(F.col(y) / b).cast("long")
    )
    spx = north_up_col(F.col(x), F.col("c"), F.col("a"))
    spy = north_up_row(F.col(y), F.col("f"), F.col("e"))
    inside = spx.between(0, F.col("src_w") - 1) & spy.between(0, F.col("src_h") - 1)
    return (
        keyed.join(fp, ["_bx", "_by"])
        .where(inside)
        .select(*targets.columns, "src_id", spy.cast("int").alias("spy"), spx.cast("int").alias("spx"))
    )


def sample_lowest_id(
    targets: DataFrame,
    key: list[str],
    src_headers: DataFrame,
    src_pixels: DataFrame,
    value: str = "code",
    out: str = "height",
    x: str = "x",
    y: str = "y",
    nodata: int = 0,
    block: float = DEFAULT_BLOCK,
) -> DataFrame:
    """Nearest-neighbour sample of a source mosaic at every target point.

    Among source rasters holding a value other than ``nodata`` at the point,
    the lowest raster id wins; ``nodata`` where none does. The result has one
    row per distinct ``key`` (copies of a target row collapse), with every
    other target column kept.
    """
    cand = candidate_pixels(targets, src_headers, x, y, block)
    src = src_pixels.where(F.col(value) != F.lit(nodata)).select(
        F.col("raster_id").alias("src_id"), F.col("py").alias("spy"), F.col("px").alias("spx"),
        F.col(value).alias("_v"),
    )
    hits = cand.join(src, ["src_id", "spy", "spx"]).select(*targets.columns, "src_id", "_v")
    # Every target once more without a value, for those that no raster covers.
    plain = targets.select("*", F.lit(None).alias("src_id"), F.lit(None).alias("_v"))
    hits = hits.union(plain)
    others = [c for c in targets.columns if c not in key]
    picked = F.min_by("_v", F.when(F.col("_v").isNotNull(), F.col("src_id")))
    return hits.groupBy(*key).agg(
        *[F.first(c).alias(c) for c in others],
        F.coalesce(picked, F.lit(nodata)).cast("int").alias(out),
    )


def mosaic_lowest_id(pixels: DataFrame, position: list[str], value: str, nodata: int | None = 0) -> DataFrame:
    """At each position, the value of the lowest raster id holding data there.

    Pixels equal to ``nodata`` are dropped first (pass ``None`` when every
    stored pixel is valid). One partial-then-final aggregate; inputs are merged
    in one pass instead of pairwise.
    """
    valid = pixels if nodata is None else pixels.where(F.col(value) != F.lit(nodata))
    return valid.groupBy(*position).agg(
        F.min("raster_id").alias("raster_id"),
        F.min_by(value, F.col("raster_id")).alias(value),
    )


def onto_lattice(pixels: DataFrame, headers: DataFrame, west: float, north: float, width: float, height: float) -> DataFrame:
    """Pixels of rasters on any grids as pixels ``(row, column)`` of one lattice, by nearest neighbour.

    The lattice starts at ``west`` and ``north`` and has pixels of ``width`` by
    ``height``. One of its pixels takes its values from the pixel that holds its
    centre; left and upper edges belong to a pixel. Each source pixel names the
    centres it holds, so nothing is joined but the headers. ``x`` and ``y`` are
    the centre.
    """
    grids = broadcast_if_small(headers.select("raster_id", "a", "c", "e", "f"))

    def first_centre(edge: Column, size: float) -> Column:
        return F.ceil(edge / size - 0.5 - 1e-6)

    def held(edge: Column, step: Column, at: str, size: float) -> Column:
        begin, end = (first_centre(edge + step * (F.col(at) + i), size) for i in (0, 1))
        return F.explode(F.when(end > begin, F.sequence(begin, end - 1)))

    placed = pixels.join(grids, "raster_id")
    across = placed.withColumn("column", held(F.col("c") - west, F.col("a"), "px", width))
    down = across.withColumn("row", held(north - F.col("f"), -F.col("e"), "py", height))
    return down.drop("a", "c", "e", "f", "py", "px").withColumns(
        {"x": west + (F.col("column") + 0.5) * width, "y": north - (F.col("row") + 0.5) * height}
    )


def merge_bands(pixels: DataFrame, position: list[str], bands: list[str], nodata: int = 0) -> DataFrame:
    """At each position and in each band, the value of the lowest raster id that holds data there."""
    first = [F.min_by(b, F.when(F.col(b) != nodata, F.col("raster_id"))) for b in bands]
    return pixels.groupBy(*position).agg(*[F.coalesce(v, F.lit(nodata)).alias(b) for v, b in zip(first, bands, strict=True)])


def overview(pixels: DataFrame, value: str = "code", factor: int = 2) -> DataFrame:
    """Reduced-resolution overview keeping the highest value per ``factor`` x ``factor`` block."""
    k = F.lit(factor)
    return (
        pixels.select(
            "raster_id",
            F.floor(F.col("py") / k).cast("int").alias("oy"),
            F.floor(F.col("px") / k).cast("int").alias("ox"),
            value,
        )
        .groupBy("raster_id", "oy", "ox")
        .agg(F.max(value).alias(value), F.count_if(F.col(value) != 0).cast("int").alias("valid"))
    )


def full_grid(headers: DataFrame, id_col: str = "raster_id") -> DataFrame:
    """Every pixel ``(id, py, px)`` of every grid, generated line by line on executors."""
    lines = headers.select(id_col, "width", F.explode(F.sequence(F.lit(0), F.col("height") - F.lit(1))).alias("py"))
    lines = lines.repartition(id_col, "py")
    return lines.select(
        id_col,
        F.col("py").cast("int").alias("py"),
        F.explode(F.sequence(F.lit(0), F.col("width") - F.lit(1))).alias("px"),
    ).withColumn("px", F.col("px").cast("int"))
