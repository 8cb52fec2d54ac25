"""From points to 1 m cells and from cells to per-sheet height rasters.

A cell is the square metre around a whole-metre position ``(cx, cy)``; every
key carries ``tile_id`` so that cells on the seam between two map sheets stay
apart. One conditional aggregate produces both surfaces (lowest ground,
highest vegetation) in a single exchange; Spark's partial aggregation combines
points map-side first, so a sheet flown over and over costs no more shuffle
than its number of cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from polder.functions.cells import (
    BUILDING_CLASS,
    GROUND_CLASS,
    NOISE_CLASS,
    VEGETATION_CLASS,
    encode_height_or_zero,
    snap,
    vegetation_height,
)
from polder.session import spread

# Output raster: pixel size in metres and pixels per cell edge.
PIXEL_SIZE = 0.5
PIXELS_PER_CELL = 2
RD_EPSG = 28992

CELL_KEY = ["tile_id", "cx", "cy"]


def with_cell(points: DataFrame, size: float = 1.0) -> DataFrame:
    """Add the cell indices ``cx, cy`` of each point (nearest whole ``size``, ties to even)."""
    return points.withColumn("cx", snap("x", size)).withColumn("cy", snap("y", size))


def point_cells(
    points: DataFrame,
    size: float = 1.0,
    ground_class: int = GROUND_CLASS,
    vegetation_class: int = VEGETATION_CLASS,
) -> DataFrame:
    """The cell table: one row per cell holding a ground or vegetation point.

    ``z_ground`` is the lowest ground z, ``z_vegetation`` the highest vegetation
    z and ``height`` their difference (0 without vegetation, NULL without
    ground). Repeated points and overlapping strips cannot change a minimum or
    a maximum, so no de-duplication is needed.
    """
    cls = F.col("classification")
    pts = (
        points.where(cls.isin(ground_class, vegetation_class))
        .select("tile_id", snap("x", size).alias("cx"), snap("y", size).alias("cy"), "z", "classification")
    )
    cells = pts.groupBy(*CELL_KEY).agg(
        F.min(F.when(cls == ground_class, F.col("z"))).alias("z_ground"),
        F.max(F.when(cls == vegetation_class, F.col("z"))).alias("z_vegetation"),
    )
    return cells.withColumn("height", vegetation_height("z_vegetation", "z_ground"))


def ground_surface(points: DataFrame, size: float = 1.0, ground_class: int = GROUND_CLASS) -> DataFrame:
    """Lowest ground z per cell (``tile_id, cx, cy, z_ground``)."""
    return (
        points.where(F.col("classification") == ground_class)
        .select("tile_id", snap("x", size).alias("cx"), snap("y", size).alias("cy"), "z")
        .groupBy(*CELL_KEY)
        .agg(F.min("z").alias("z_ground"))
    )


def vegetation_surface(points: DataFrame, size: float = 1.0, vegetation_class: int = VEGETATION_CLASS) -> DataFrame:
    """Highest vegetation z per cell (``tile_id, cx, cy, z_vegetation``)."""
    return (
        points.where(F.col("classification") == vegetation_class)
        .select("tile_id", snap("x", size).alias("cx"), snap("y", size).alias("cy"), "z")
        .groupBy(*CELL_KEY)
        .agg(F.max("z").alias("z_vegetation"))
    )


def join_surfaces(vegetation: DataFrame, ground: DataFrame) -> DataFrame:
    """Full outer join of the two surfaces on the cell, with the vegetation height.

    Gives the same rows as ``point_cells``, which computes both surfaces in one
    aggregate and one exchange instead of two aggregates and a join.
    """
    cells = vegetation.join(ground, CELL_KEY, "full")
    return cells.select(*CELL_KEY, "z_ground", "z_vegetation", vegetation_height("z_vegetation", "z_ground").alias("height"))


def occupied_cells(points: DataFrame, size: float = 1.0) -> DataFrame:
    """Distinct cells holding at least one point of any class."""
    return points.select("tile_id", snap("x", size).alias("cx"), snap("y", size).alias("cy")).distinct()


def surface_cells(points: DataFrame, size: float = 1.0, noise_class: int = NOISE_CLASS) -> DataFrame:
    """Surface model: highest non-noise return per cell beside the lowest ground return."""
    cls = F.col("classification")
    return (
        points.where(cls != noise_class)
        .select("tile_id", snap("x", size).alias("cx"), snap("y", size).alias("cy"), "z", "classification")
        .groupBy(*CELL_KEY)
        .agg(
            F.max("z").alias("z_surface"),
            F.min(F.when(cls == GROUND_CLASS, F.col("z"))).alias("z_ground"),
            F.count(F.lit(1)).alias("points"),
        )
    )


def building_cells(points: DataFrame, size: float = 1.0) -> DataFrame:
    """Roof height above ground per cell with at least one building point."""
    cls = F.col("classification")
    cells = (
        points.where(cls.isin(BUILDING_CLASS, GROUND_CLASS))
        .select("tile_id", snap("x", size).alias("cx"), snap("y", size).alias("cy"), "z", "classification")
        .groupBy(*CELL_KEY)
        .agg(
            F.max(F.when(cls == BUILDING_CLASS, F.col("z"))).alias("z_roof"),
            F.min(F.when(cls == GROUND_CLASS, F.col("z"))).alias("z_ground"),
        )
        .where(F.col("z_roof").isNotNull())
    )
    return cells.withColumn("roof_height", F.col("z_roof") - F.col("z_ground"))


def filter_classes(points: DataFrame, classes=(GROUND_CLASS, VEGETATION_CLASS)) -> DataFrame:
    """Keep only points of the given classes (ground and vegetation by default)."""
    return points.where(F.col("classification").isin(*classes))


def fill_constant(df: DataFrame, value: float = 0) -> DataFrame:
    """Replace NULL and NaN in every numeric column by ``value``."""
    return df.fillna(value)


def impute_missing(df: DataFrame, column: str, fallback: str) -> DataFrame:
    """Take ``fallback`` only where ``column`` is NULL."""
    return df.withColumn(column, F.coalesce(F.col(column), F.col(fallback)))


def with_code(cells: DataFrame, height: str = "height") -> DataFrame:
    """Add the height code, a missing height read as 0 m."""
    return cells.withColumn("code", encode_height_or_zero(height))


def raster_grids(cells: DataFrame) -> DataFrame:
    """Each sheet's output grid: 0.5 m pixels, top-left corner at (min_cx, max_cy).

    One aggregate gives all four extremes; ``width = 2*(max_cx - min_cx) + 2``
    and ``height = 2*(max_cy - min_cy) + 2``, so a single cell gets 2 x 2.
    """
    ext = cells.groupBy("tile_id").agg(
        F.min("cx").alias("min_cx"),
        F.max("cx").alias("max_cx"),
        F.min("cy").alias("min_cy"),
        F.max("cy").alias("max_cy"),
    )
    k = PIXELS_PER_CELL
    return ext.select(
        "tile_id",
        "min_cx",
        "max_cx",
        "min_cy",
        "max_cy",
        (F.lit(k) * (F.col("max_cx") - F.col("min_cx")) + F.lit(k)).cast("int").alias("width"),
        (F.lit(k) * (F.col("max_cy") - F.col("min_cy")) + F.lit(k)).cast("int").alias("height"),
        F.lit(PIXEL_SIZE).alias("a"),
        F.lit(0.0).alias("b"),
        F.col("min_cx").cast("double").alias("c"),
        F.lit(0.0).alias("d"),
        F.lit(-PIXEL_SIZE).alias("e"),
        F.col("max_cy").cast("double").alias("f"),
        F.lit(RD_EPSG).alias("epsg"),
        F.lit("uint8").alias("dtype"),
        F.lit(0.0).alias("nodata"),
    )


def sheet_extents(cells: DataFrame) -> DataFrame:
    """Per sheet: ``min_cx`` and ``max_cy``, the anchor of its raster grid."""
    return cells.groupBy("tile_id").agg(F.min("cx").alias("min_cx"), F.max("cy").alias("max_cy"))


def paint_blocks(coded: DataFrame, extents: DataFrame, value: str = "code") -> DataFrame:
    """Paint every cell onto its 2 x 2 pixel block of the sheet raster.

    The block's top-left pixel is ``(2*(max_cy - cy), 2*(cx - min_cx))``: the
    cell centre is used as the block's corner, which places the image half a
    metre east and south of the cells. Blocks never overlap. ``extents`` has
    one row per sheet; the join is on ``tile_id``.
    """
    k = PIXELS_PER_CELL
    offsets = F.array(*[F.struct(F.lit(dy).alias("dy"), F.lit(dx).alias("dx")) for dy in range(k) for dx in range(k)])
    # One row per sheet: adaptive execution broadcasts it once its size is known.
    joined = coded.join(extents, "tile_id")
    base_py = F.lit(k) * (F.col("max_cy") - F.col("cy"))
    base_px = F.lit(k) * (F.col("cx") - F.col("min_cx"))
    return joined.select(
        "tile_id", base_py.alias("_py"), base_px.alias("_px"), F.col(value).alias(value), F.inline(offsets)
    ).select(
        "tile_id",
        (F.col("_py") + F.col("dy")).cast("int").alias("py"),
        (F.col("_px") + F.col("dx")).cast("int").alias("px"),
        value,
    )


def densify(painted: DataFrame, grids: DataFrame, key: str = "tile_id", value: str = "code", nodata: int = 0) -> DataFrame:
    """Every pixel of every grid, with ``nodata`` where nothing was painted.

    Rows are generated first (one row per raster line), redistributed, then
    expanded to columns, so no single task produces a whole large raster.
    """
    lines = grids.select(key, "width", F.explode(F.sequence(F.lit(0), F.col("height") - F.lit(1))).alias("py"))
    lines = lines.repartition(key, "py")
    full = lines.select(key, "py", F.explode(F.sequence(F.lit(0), F.col("width") - F.lit(1))).alias("px"))
    return (
        full.join(painted.select(key, "py", "px", value), [key, "py", "px"], "left")
        .select(key, F.col("py").cast("int").alias("py"), F.col("px").cast("int").alias("px"),
                F.coalesce(F.col(value), F.lit(nodata)).cast("int").alias(value))
    )


NEIGHBOUR_BLOCK = 64  # cells along the edge of a block
NEIGHBOUR_OFFSETS = {
    "n_w": (-1, 0),
    "n_e": (1, 0),
    "n_s": (0, -1),
    "n_n": (0, 1),
    "n_sw": (-1, -1),
    "n_se": (1, -1),
    "n_nw": (-1, 1),
    "n_ne": (1, 1),
}


def neighbour_values(cells: DataFrame, value: str = "height", rows: int | None = None) -> DataFrame:
    """Attach the values of the eight spatial neighbours of every cell.

    Cells are dealt out in square blocks, each with the cells along its edges.
    Inside its block a cell then sends its value to itself and the eight
    positions around it, so those nine rows are never shuffled, and grouping by
    the receiving position collects at most nine. Neighbours are true positions:
    an absent cell never makes two cells adjacent. Given ``rows``, an upper bound
    of the number of cells, the number of partitions grows with it.
    """

    def blocks(c: str) -> Column:
        return F.explode(F.sequence(F.floor((F.col(c) - 1) / NEIGHBOUR_BLOCK), F.floor((F.col(c) + 1) / NEIGHBOUR_BLOCK)))

    block = ["tile_id", "_bx", "_by"]
    dealt = cells.select(*CELL_KEY, F.col(value).alias("v"), blocks("cx").alias("_bx")).select("*", blocks("cy").alias("_by"))
    dealt = dealt.repartition(*block) if rows is None else spread(dealt, block, rows)
    # A cell at (cx, cy) offers its value as neighbour number ``dir`` of the
    # cell at (cx - dx, cy - dy), where (dx, dy) is that neighbour's offset.
    steps = [(0, 0), *NEIGHBOUR_OFFSETS.values()]
    offers = F.array(*[F.struct(F.lit(i).alias("dir"), F.lit(-dx).alias("ox"), F.lit(-dy).alias("oy")) for i, (dx, dy) in enumerate(steps)])
    sent = dealt.select(*block, "cx", "cy", "v", F.inline(offers)).select(
        *block, (F.col("cx") + F.col("ox")).alias("cx"), (F.col("cy") + F.col("oy")).alias("cy"), "dir", "v"
    ).where((F.floor(F.col("cx") / NEIGHBOUR_BLOCK) == F.col("_bx")) & (F.floor(F.col("cy") / NEIGHBOUR_BLOCK) == F.col("_by")))
    values = [F.max(F.when(F.col("dir") == i, F.col("v"))).alias(name) for i, name in enumerate([value, *NEIGHBOUR_OFFSETS])]
    here = F.max(F.when(F.col("dir") == 0, F.lit(1))).alias("_here")
    return sent.groupBy(*block, "cx", "cy").agg(here, *values).where(F.col("_here") == 1).select(*CELL_KEY, value, *NEIGHBOUR_OFFSETS)
