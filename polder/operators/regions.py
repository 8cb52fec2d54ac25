"""Region outlines: conversion to the national grid, areas and point-in-region joins.

The point-in-region join is an equi-join on coarse spatial blocks. Every
region's ring edges are assigned to the horizontal bands of blocks they span;
each block of a region's bounding box then carries only the edges that a ray
cast eastwards from inside that block can cross. All points of a block that no
edge touches lie on the same side of the outline, so such a block is decided
once. Any other point meets the edge list of its own block, and the even-odd
rule runs on that short list, so a point is decided where it is read and never
grouped with others. The block table
is broadcast only after a size check, otherwise it is shuffled like any join
input, so neither many regions nor outlines with thousands of vertices turn
into a per-point scan of every edge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from polder.functions.geometry import RD_EPSG, WGS84_EPSG, rd_from_wgs84
from polder.session import work_dir

# Join blocks: about this many across a region's larger side, with edge
# lengths of 2**level metres for level MIN_LEVEL..MAX_LEVEL.
BLOCKS_PER_SIDE = 64
MIN_LEVEL = -1
MAX_LEVEL = 12
# Blocks are ``bs`` wide and ``bs / BAND_SPLIT`` high: thin bands keep the
# edge list a point is tested against short.
BAND_SPLIT = 4
# An edge this close to a block, in metres, counts as touching it.
TOUCH_MARGIN = 1e-3
# One key holds the polygon number above this many bits for the ring's.
_RING_BITS = 31
# Rows are tested against this many boxes at most while tables are read: the
# code for many more is too long to be compiled.
MAX_BOXES = 8


def to_grid_crs(polygons: DataFrame) -> DataFrame:
    """Every polygon in EPSG:28992; longitude/latitude rings go through the RD polynomial."""

    def convert(p: Column) -> Column:
        x, y = rd_from_wgs84(p["x"], p["y"])
        return F.struct(x.alias("x"), y.alias("y"))

    converted = F.transform(F.col("rings"), lambda ring: F.transform(ring, convert))
    return polygons.select(
        "region_id",
        "polygon_id",
        F.lit(RD_EPSG).alias("epsg"),
        F.when(F.col("epsg") == WGS84_EPSG, converted).otherwise(F.col("rings")).alias("rings"),
    )


def _ring_area(ring: Column) -> Column:
    """Absolute shoelace area of a closed ring."""
    n = F.size(ring)
    idx = F.sequence(F.lit(0), F.greatest(n - F.lit(2), F.lit(0)))
    terms = F.transform(
        idx,
        lambda i: F.when(
            i + 1 < n,
            F.get(ring, i)["x"] * F.get(ring, i + 1)["y"] - F.get(ring, i + 1)["x"] * F.get(ring, i)["y"],
        ).otherwise(F.lit(0.0)),
    )
    return F.abs(F.aggregate(terms, F.lit(0.0), lambda acc, t: acc + t)) / F.lit(2.0)


def region_area(polygons: DataFrame) -> DataFrame:
    """Per region: polygons, vertices (closing positions included) and area, holes subtracted."""
    areas = F.transform(F.col("rings"), _ring_area)
    poly_area = F.get(areas, 0) - F.aggregate(F.slice(areas, 2, 1 << 30), F.lit(0.0), lambda acc, a: acc + a)
    vertices = F.aggregate(F.col("rings"), F.lit(0).cast("long"), lambda acc, r: acc + F.size(r))
    return polygons.groupBy("region_id").agg(
        F.count(F.lit(1)).cast("int").alias("polygons"),
        F.sum(vertices).alias("vertices"),
        F.sum(poly_area).alias("area"),
    )


def region_edges(polygons: DataFrame, keep_horizontal: bool = False) -> DataFrame:
    """One row per ring edge: region, ring key (polygon and ring), position ``i`` and end points."""
    rings = polygons.select(
        "region_id",
        "polygon_id",
        F.posexplode("rings").alias("ring", "pts"),
    )
    edges = rings.select(
        "region_id",
        F.shiftleft(F.col("polygon_id").cast("long"), _RING_BITS).bitwiseOR(F.col("ring").cast("long")).alias("k"),
        F.posexplode(
            F.arrays_zip(F.slice("pts", 1, F.size("pts") - 1).alias("p"), F.slice("pts", 2, 1 << 30).alias("q"))
        ).alias("i", "e"),
    )
    out = edges.select(
        "region_id",
        "k",
        "i",
        F.col("e.p.x").alias("x1"),
        F.col("e.p.y").alias("y1"),
        F.col("e.q.x").alias("x2"),
        F.col("e.q.y").alias("y2"),
    )
    return out if keep_horizontal else out.where(F.col("y1") != F.col("y2"))


def region_extents(polygons: DataFrame, blocks_per_side: int = BLOCKS_PER_SIDE) -> DataFrame:
    """Bounding box of each region and the edge length ``bs`` of its join blocks.

    ``bs`` is a power of two (0.5 m to 4 km) giving about ``blocks_per_side``
    blocks across the region's larger side, so small outlines with many
    vertices get fine blocks and short edge lists, and large outlines do not
    explode into millions of blocks.
    """
    pts = polygons.select("region_id", F.explode("rings").alias("r")).select("region_id", F.explode("r").alias("p"))
    ext = pts.groupBy("region_id").agg(
        F.min("p.x").alias("_west"), F.max("p.x").alias("_east"), F.min("p.y").alias("_south"), F.max("p.y").alias("_north")
    )
    span = F.greatest(F.col("_east") - F.col("_west"), F.col("_north") - F.col("_south"), F.lit(1e-9))
    level = F.least(F.greatest(F.floor(F.log2(span / F.lit(float(blocks_per_side)))), F.lit(MIN_LEVEL)), F.lit(MAX_LEVEL))
    return ext.withColumn("bs", F.pow(F.lit(2.0), level))


def region_boxes(polygons: DataFrame, most: int = MAX_BOXES) -> list[tuple[float, float, float, float]]:
    """West, east, south and north of each region; of more than ``most``, neighbours from west to east share a box."""
    run = F.ntile(most).over(Window.orderBy("_west", "_south"))
    shared = region_extents(polygons).withColumn("run", run).groupBy("run")
    boxes = shared.agg(F.min("_west").alias("w"), F.max("_east").alias("e"), F.min("_south").alias("s"), F.max("_north").alias("n"))
    return [(b.w, b.e, b.s, b.n) for b in boxes.collect()]


def in_boxes(boxes: list[tuple[float, float, float, float]], x: str = "x", y: str = "y", margin: float = 0.0) -> Column:
    """Whether a position is within ``margin`` of a box; over stored columns, Parquet skips row groups by it."""
    near = F.lit(False)
    for west, east, south, north in boxes:
        near = near | (F.col(x).between(west - margin, east + margin) & F.col(y).between(south - margin, north + margin))
    return near


def near_rasters(headers: DataFrame, boxes: list[tuple[float, float, float, float]]) -> DataFrame:
    """Headers of the north-up rasters whose grid overlaps a box."""
    overlaps = F.lit(False)
    for west, east, south, north in boxes:
        overlaps = overlaps | (
            (F.col("c") <= east) & (F.col("c") + F.col("a") * F.col("width") >= west)
            & (F.col("f") >= south) & (F.col("f") + F.col("e") * F.col("height") <= north)
        )
    return headers.where(overlaps)


def region_block_edges(polygons: DataFrame, blocks_per_side: int = BLOCKS_PER_SIDE) -> DataFrame:
    """Per region and block: the edges an eastward ray from a point in the block can cross.

    Blocks are ``bs`` wide and ``bs / BAND_SPLIT`` high. Edges that reach into
    a block's column are listed for each band they span. Edges lying wholly
    east of a column are not listed one by one: a run of consecutive such
    edges along a ring crosses a horizontal line as often, modulo two, as the
    chord from the run's first point to its last, and every point of the
    column lies west of all of them, so the run is replaced by its chord.
    Long, finely detailed outlines thus give each block a few chords instead
    of every edge to its east.

    Returns rows ``(region_id, _bs, _bx, _by, _k, _x1, _y1, _x2, _y2)``.
    """
    ext = region_extents(polygons, blocks_per_side).select("region_id", "bs", "_west")
    edges = region_edges(polygons, keep_horizontal=True).join(ext, "region_id")
    bs = F.col("bs")
    bh = bs / F.lit(float(BAND_SPLIT))
    col_west = F.floor(F.col("_west") / bs).cast("long")
    # Last column for which the edge lies wholly east: (bx + 1) * bs <= min x.
    east_until = (F.floor(F.least("x1", "x2") / bs) - F.lit(1)).cast("long")
    edges = edges.withColumn("_east_until", east_until).withColumn("_col_west", col_west)

    def banded(df: DataFrame) -> DataFrame:
        return df.select(
            "region_id", "bs", "bx", "k", "x1", "y1", "x2", "y2",
            F.explode(
                F.sequence(F.floor(F.least("y1", "y2") / bh).cast("long"), F.floor(F.greatest("y1", "y2") / bh).cast("long"))
            ).alias("by"),
        )

    # Edges reaching into a column: listed in the columns of their own x-range.
    near = edges.where(F.col("y1") != F.col("y2")).select(
        "region_id", "bs", "k", "x1", "y1", "x2", "y2",
        F.explode(
            F.sequence(
                F.greatest(F.col("_east_until") + F.lit(1), F.col("_col_west")),
                F.floor(F.greatest("x1", "x2") / bs).cast("long"),
            )
        ).alias("bx"),
    )
    # Edges wholly east of a column, one row per such column, then grouped into
    # runs of consecutive positions (gaps and islands) and replaced by chords.
    east = edges.where(F.col("_east_until") >= F.col("_col_west")).select(
        "region_id", "bs", "k", "i", "x1", "y1", "x2", "y2",
        F.explode(F.sequence(F.col("_col_west"), F.col("_east_until"))).alias("bx"),
    )
    run_order = Window.partitionBy("region_id", "k", "bx").orderBy("i")
    runs = east.withColumn("_run", F.col("i") - F.row_number().over(run_order))
    chords = runs.groupBy("region_id", "bs", "k", "bx", "_run").agg(
        F.min_by(F.struct("x1", "y1"), F.col("i")).alias("_a"),
        F.max_by(F.struct("x2", "y2"), F.col("i")).alias("_b"),
    ).select(
        "region_id", "bs", "k", "bx",
        F.col("_a.x1").alias("x1"), F.col("_a.y1").alias("y1"), F.col("_b.x2").alias("x2"), F.col("_b.y2").alias("y2"),
    ).where(F.col("y1") != F.col("y2"))
    rows = banded(near).unionByName(banded(chords))
    return rows.select(
        "region_id",
        F.col("bs").alias("_bs"),
        F.col("bx").alias("_bx"),
        F.col("by").alias("_by"),
        F.col("k").alias("_k"),
        F.col("x1").alias("_x1"),
        F.col("y1").alias("_y1"),
        F.col("x2").alias("_x2"),
        F.col("y2").alias("_y2"),
    )


def touched_blocks(polygons: DataFrame, blocks_per_side: int = BLOCKS_PER_SIDE) -> DataFrame:
    """Blocks ``(region_id, _bx, _by)`` that an edge of their region runs through or along, horizontal ones included."""
    ext = region_extents(polygons, blocks_per_side).select("region_id", "bs")
    edges = region_edges(polygons, keep_horizontal=True).join(ext, "region_id")
    bs = F.col("bs")
    bh = bs / F.lit(float(BAND_SPLIT))
    m = F.lit(TOUCH_MARGIN)

    def spanned(a: str, b: str, size: Column) -> Column:
        first, last = F.floor((F.least(a, b) - m) / size), F.floor((F.greatest(a, b) + m) / size)
        return F.explode(F.sequence(first.cast("long"), last.cast("long")))

    boxed = edges.withColumn("_bx", spanned("x1", "x2", bs)).withColumn("_by", spanned("y1", "y2", bh))
    # The line through the edge misses a block whose corners all lie on one side of it.
    dx, dy = F.col("x2") - F.col("x1"), F.col("y2") - F.col("y1")
    sides = [
        dx * (y - F.col("y1")) - dy * (x - F.col("x1"))
        for x in (F.col("_bx") * bs - m, (F.col("_bx") + 1) * bs + m)
        for y in (F.col("_by") * bh - m, (F.col("_by") + 1) * bh + m)
    ]
    met = boxed.where((F.least(*sides) <= 0) & (F.greatest(*sides) >= 0))
    return met.select("region_id", "_bx", "_by").distinct()


def _decided_blocks(blocks: DataFrame, touched: DataFrame) -> DataFrame:
    """Blocks of ``_block_rings`` without those outside their region; ``_rings`` is null where all points are inside."""
    key = ["region_id", "_bx", "_by"]
    x = (F.col("_bx") + 0.5) * F.col("_bs")
    y = (F.col("_by") + 0.5) * (F.col("_bs") / F.lit(float(BAND_SPLIT)))
    known = blocks.join(touched.withColumn("_touched", F.lit(True)), key, "left")
    kept = known.where(F.col("_touched").isNotNull() | _inside(x, y, F.col("_rings")))
    return kept.withColumn("_rings", F.when(F.col("_touched").isNotNull(), F.col("_rings"))).select(*blocks.columns)


def _crosses(x: Column, y: Column, edge: Column) -> Column:
    """The eastward ray from (x, y) crosses the edge (x1, y1)-(x2, y2)."""
    x1, y1, x2, y2 = (edge[c] for c in ("x1", "y1", "x2", "y2"))
    straddles = (y1 > y) != (y2 > y)
    return straddles & (x < (x2 - x1) * (y - y1) / (y2 - y1) + x1)


def _block_rings(edge_rows: DataFrame) -> DataFrame:
    """One row per region and block: ``_rings`` with polygon, whether it is a hole, and the edges of each ring."""
    edge = F.struct(*[F.col(f"_{c}").alias(c) for c in ("x1", "y1", "x2", "y2")])
    block = ["region_id", "_bs", "_bx", "_by"]
    ring = F.struct(
        F.shiftright("_k", _RING_BITS).alias("polygon"),
        (F.col("_k").bitwiseAND(F.lit((1 << _RING_BITS) - 1)) > 0).alias("hole"),
        "edges",
    )
    rings = edge_rows.groupBy(*block, "_k").agg(F.collect_list(edge).alias("edges"))
    return rings.groupBy(*block).agg(F.collect_list(ring).alias("_rings"))


def _inside(x: Column, y: Column, rings: Column) -> Column:
    """Even-odd decision: inside some polygon's outer ring and none of that polygon's holes.

    Each polygon is tested on its own, so overlapping polygons never cancel.
    """

    def odd(ring: Column) -> Column:
        return F.aggregate(ring["edges"], F.lit(False), lambda crossed, edge: crossed != _crosses(x, y, edge))

    def in_hole(outer: Column) -> Column:
        return F.exists(rings, lambda h: h["hole"] & (h["polygon"] == outer["polygon"]) & odd(h))

    return F.exists(rings, lambda r: ~r["hole"] & odd(r) & ~in_hole(r))


def within_regions(
    df: DataFrame,
    polygons: DataFrame,
    x: str = "x",
    y: str = "y",
    blocks_per_side: int = BLOCKS_PER_SIDE,
    max_broadcast_rows: int = 2_000_000,
) -> DataFrame:
    """Rows of ``df`` whose point ``(x, y)`` lies inside a region, with ``region_id``.

    ``polygons`` must be in the same CRS as the points. A row inside several
    regions appears once per region; a row inside several polygons of one
    region appears once.

    Each point meets its block as one row of an equi-join. A block that no edge
    touches is decided beforehand; in the others the even-odd rule is a filter
    on the block's rings. Nothing is grouped by point, so no
    task holds more than the rows at hand. Block sizes are powers of two; the few
    distinct sizes in use are read from the (small) block table, and each point
    is keyed once per size.
    """
    blocks = _block_rings(region_block_edges(polygons, blocks_per_side))
    blocks = _decided_blocks(blocks, touched_blocks(polygons, blocks_per_side))
    # Written once below the checkpoint folder (later steps read a short
    # lineage, and losing an executor loses nothing); the same job reports the
    # block sizes in use and the table's size, which decides the broadcast.
    seen = Observation("region-edges")
    path = work_dir(df.sparkSession, "region-edges")
    listed = F.aggregate("_rings", F.lit(0), lambda n, ring: n + F.size(ring["edges"]))
    edges = F.sum(F.coalesce(listed, F.lit(1)))
    blocks.observe(seen, edges.alias("edges"), F.collect_set("_bs").alias("sizes")).write.mode("overwrite").parquet(path)
    blocks = df.sparkSession.read.schema(blocks.schema).parquet(path)
    sizes = sorted(seen.get["sizes"])
    if not sizes:
        return df.withColumn("region_id", F.lit(None).cast("long")).where(F.lit(False))
    cols = df.columns
    keyed = df.withColumn("_bs", F.explode(F.array(*[F.lit(float(v)) for v in sizes])))
    keyed = keyed.withColumn("_bx", F.floor(F.col(x) / F.col("_bs")).cast("long")).withColumn(
        "_by", F.floor(F.col(y) / (F.col("_bs") / F.lit(float(BAND_SPLIT)))).cast("long")
    )
    right = F.broadcast(blocks) if seen.get["edges"] <= max_broadcast_rows else blocks
    met = keyed.join(right, ["_bs", "_bx", "_by"])
    return met.where(F.col("_rings").isNull() | _inside(F.col(x), F.col(y), F.col("_rings"))).select(*cols, "region_id")
