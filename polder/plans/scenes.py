"""Jobs over scenes and height rasters: NDVI, stretch, enrichment, resampling, reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polder.functions.bands import row_percentile
from polder.functions.geometry import north_up_col, north_up_row
from polder.operators import cells as C
from polder.operators import raster as R
from polder.operators import scenes as S
from polder.operators.shifts import shift_correlations
from polder.plans.points import CELLS_SQL, CODED_CELLS_SQL, cells_from_points
from polder.session import broadcast_if_small
from polder.sources import tables

PIXEL_KEY = S.PIXEL_KEY


def _accepted(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    rasters = tables.raster_files(spark, root)
    return S.accepted_scenes(rasters), tables.scene_pixels(spark, root)


def accepted_scene_pixels(spark: SparkSession, root: str) -> DataFrame:
    """Distinct stored pixels of every four-band scene."""
    rasters = tables.raster_files(spark, root)
    return S.accepted_pixels(tables.scene_pixels(spark, root), rasters)


def ndvi_raster(spark: SparkSession, root: str) -> DataFrame:
    """One-band NDVI per stored pixel of every four-band scene, negatives sent to 0."""
    return S.with_ndvi(accepted_scene_pixels(spark, root)).select(*PIXEL_KEY, "ndvi")


def ndvi_raster_unsigned_parity(spark: SparkSession, root: str) -> DataFrame:
    """NDVI exactly as unsigned 16-bit band arithmetic gives it, wrap-around included."""
    return S.with_ndvi(accepted_scene_pixels(spark, root), overflow="wrap").select(*PIXEL_KEY, "ndvi")


def stretch_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Exact 0.5% and 99.5% values of each scene's pooled band values."""
    return S.stretch_bounds(accepted_scene_pixels(spark, root))


def approx_stretch_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Stretch bounds from a quantile sketch, for very large scenes."""
    return S.approx_stretch_bounds(accepted_scene_pixels(spark, root))


def stretch_scene_bands(spark: SparkSession, root: str) -> DataFrame:
    """Five 8-bit bands per pixel: the four stretched bands with alpha before the fourth."""
    pixels = accepted_scene_pixels(spark, root)
    return S.stretch_bands(pixels, S.stretch_bounds(pixels))


def band_percentile(spark: SparkSession, root: str, p: float = 0.5) -> DataFrame:
    """Interpolated percentile across b1..b4 of each distinct pixel, NULLs last or skipped."""
    pixels = S.distinct_pixels(tables.scene_pixels(spark, root))
    return pixels.select(
        *PIXEL_KEY,
        row_percentile(p, "b1", "b2", "b3", "b4", nulls="last").alias("p_last"),
        row_percentile(p, "b1", "b2", "b3", "b4", nulls="skip").alias("p_skip"),
    )


def band_histograms(spark: SparkSession, root: str) -> DataFrame:
    """Pixels per value of each band of each scene (any band count)."""
    rasters = tables.raster_files(spark, root)
    ids = broadcast_if_small(S.scene_headers(rasters).select("raster_id"))
    pixels = S.distinct_pixels(tables.scene_pixels(spark, root).join(ids, "raster_id", "left_semi"))
    return S.band_histograms(pixels)


def scene_quality(spark: SparkSession, root: str) -> DataFrame:
    """Missing, repeated, black, saturated and out-of-grid pixels per scene."""
    rasters = tables.raster_files(spark, root)
    return S.scene_quality(tables.scene_pixels(spark, root), S.scene_headers(rasters))


def latest_scene_per_grid(spark: SparkSession, root: str) -> DataFrame:
    """Most recent usable acquisition of every scene footprint."""
    scenes = S.accepted_scenes(tables.raster_files(spark, root)).where(F.col("acquired_at").isNotNull())
    return S.latest_per_footprint(scenes)


def ndvi_change(spark: SparkSession, root: str) -> DataFrame:
    """Per-pixel NDVI change between consecutive acquisitions of one grid."""
    scenes = S.accepted_scenes(tables.raster_files(spark, root)).where(F.col("acquired_at").isNotNull())
    pairs = broadcast_if_small(S.consecutive_pairs(scenes))
    ndvi = S.with_ndvi(S.accepted_pixels(tables.scene_pixels(spark, root), scenes)).select(*PIXEL_KEY, "ndvi")
    after = ndvi.join(pairs, ndvi["raster_id"] == pairs["after_id"]).select(
        "before_id", "after_id", "py", "px", F.col("ndvi").alias("ndvi_after")
    )
    before = ndvi.select(F.col("raster_id").alias("before_id"), "py", "px", F.col("ndvi").alias("ndvi_before"))
    return after.join(before, ["before_id", "py", "px"]).select(
        "before_id", "after_id", "py", "px", "ndvi_before", "ndvi_after",
        (F.col("ndvi_after") - F.col("ndvi_before")).alias("delta"),
    )


def scene_mosaic(spark: SparkSession, root: str) -> DataFrame:
    """All accepted scenes merged into one four-band mosaic; lower ids take precedence."""
    scenes, pixels = _accepted(spark, root)
    centred = R.with_centres(pixels.join(broadcast_if_small(scenes.select("raster_id")), "raster_id", "left_semi"),
                             scenes)
    winner = F.min_by(F.struct("raster_id", "b1", "b2", "b3", "b4"), F.col("raster_id"))
    return centred.groupBy("x", "y").agg(winner.alias("_w")).select(
        "x", "y", "_w.raster_id", "_w.b1", "_w.b2", "_w.b3", "_w.b4"
    )


def _height_headers(spark: SparkSession, root: str) -> DataFrame:
    return tables.raster_files(spark, root).where(F.col("kind") == "height")


def _scene_targets(spark: SparkSession, root: str, bands: bool = True) -> DataFrame:
    """Stored pixels of accepted scenes (copies included) with their centres."""
    scenes, pixels = _accepted(spark, root)
    cols = PIXEL_KEY + (S.BANDS if bands else [])
    pix = pixels.join(broadcast_if_small(scenes.select("raster_id")), "raster_id", "left_semi").select(*cols)
    return R.with_centres(pix, scenes)


def enriched_pixels(spark: SparkSession, root: str) -> DataFrame:
    """Stored pixels of accepted scenes with b1..b4, NDVI and the height code under the centre."""
    targets = _scene_targets(spark, root)
    sampled = R.sample_lowest_id(
        targets, PIXEL_KEY, _height_headers(spark, root), tables.height_pixels(spark, root), "code", "height"
    )
    return S.with_ndvi(sampled).select(*PIXEL_KEY, *S.BANDS, "ndvi", "height")


def enrich_scenes(spark: SparkSession, root: str) -> DataFrame:
    """Six-band scenes: b1..b4, NDVI (band 5) and vegetation-height code (band 6)."""
    return enriched_pixels(spark, root)


def write_enriched_scenes(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Write every enriched scene as a six-band GeoTIFF (bands 1-4, NDVI, height).

    Each file keeps its scene's grid and storage type and is named
    ``<scene>_ndvi_height.tif``. Returns the manifest of written files.
    """
    from polder.sources.geotiff import write_typed_geotiffs
    from polder.sources.listing import ENRICHED_SUFFIX, base_name, replace_suffix

    scenes = S.accepted_scenes(tables.raster_files(spark, root))
    grids = scenes.select(
        "raster_id",
        replace_suffix(base_name("file_name"), r"\.tif", ENRICHED_SUFFIX).alias("name"),
        "width", "height", "a", "b", "c", "d", "e", "f", "epsg", "dtype",
    )
    pixels = enriched_pixels(spark, root)
    return write_typed_geotiffs(pixels, grids, out_dir, [*S.BANDS, "ndvi", "height"])


def ndvi_height_raster(spark: SparkSession, root: str) -> DataFrame:
    """Two-band rasters on each scene's grid: NDVI and the sampled height code."""
    return enriched_pixels(spark, root).select(*PIXEL_KEY, "ndvi", "height")


def height_ndvi_crosstab(spark: SparkSession, root: str) -> DataFrame:
    """Pixels per (NDVI bin, height bin) of 32 values each, per scene."""
    e = enriched_pixels(spark, root)
    return e.groupBy(
        "raster_id",
        F.floor(F.col("ndvi") / 32).cast("int").alias("ndvi_bin"),
        F.floor(F.col("height") / 32).cast("int").alias("height_bin"),
    ).agg(F.count(F.lit(1)).alias("pixels"))


def resample_heights_to_grid(spark: SparkSession, root: str) -> DataFrame:
    """Height codes resampled onto every pixel of every accepted scene grid (0 outside)."""
    scenes = S.accepted_scenes(tables.raster_files(spark, root))
    grid = R.full_grid(scenes.select("raster_id", "width", "height"))
    targets = R.with_centres(grid, scenes)
    sampled = R.sample_lowest_id(
        targets, PIXEL_KEY, _height_headers(spark, root), tables.height_pixels(spark, root), "code", "height"
    )
    return sampled.select(*PIXEL_KEY, "height")


def sheet_cell_codes(cells: DataFrame) -> DataFrame:
    """Per cell position, the code of the painted sheet raster with the lowest sheet id."""
    coded = C.with_code(cells)
    return coded.groupBy("cx", "cy").agg(F.min_by("code", F.col("tile_id")).alias("_code"))


def enrich_scenes_from_points(spark: SparkSession, root: str) -> DataFrame:
    """Six-band scenes whose height band comes from the sheets' fresh height rasters.

    A sheet raster has its corner at (min_cx, max_cy) with 0.5 m pixels and
    paints each cell's code on the 2 x 2 block whose corner is the cell centre.
    The sheet pixel containing a point (by floor) therefore belongs to cell
    ``(floor(x), ceil(y))`` and is painted exactly when that cell exists, so the
    lookup is an equi-join on the cell position against the per-position
    lowest-sheet code: no per-sheet raster is materialised.
    """
    targets = _scene_targets(spark, root)
    codes = sheet_cell_codes(cells_from_points(spark, root))
    keyed = targets.withColumn("cx", F.floor("x").cast("long")).withColumn("cy", F.ceil("y").cast("long"))
    joined = keyed.join(codes, ["cx", "cy"], "left")
    out = joined.groupBy(*PIXEL_KEY).agg(
        *[F.first(b).alias(b) for b in S.BANDS], F.coalesce(F.first("_code"), F.lit(0)).cast("int").alias("height")
    )
    return S.with_ndvi(out).select(*PIXEL_KEY, *S.BANDS, "ndvi", "height")


def cell_height_ndvi(spark: SparkSession, root: str) -> DataFrame:
    """Scene NDVI sampled at every cell centre beside the cell's vegetation height."""
    scenes, pixels = _accepted(spark, root)
    ndvi = S.with_ndvi(S.accepted_pixels(pixels, tables.raster_files(spark, root))).select(*PIXEL_KEY, "ndvi")
    cells = cells_from_points(spark, root).select(
        "tile_id", "cx", "cy", "height", F.col("cx").cast("double").alias("x"), F.col("cy").cast("double").alias("y")
    )
    fp = broadcast_if_small(R.footprint_blocks(scenes))
    b = F.lit(R.DEFAULT_BLOCK)
    keyed = cells.withColumn("_bx", F.floor(F.col("x") / b).cast("long")).withColumn(
        "_by", F.floor(F.col("y") / b).cast("long")
    )
    spx = north_up_col(F.col("x"), F.col("c"), F.col("a"))
    spy = north_up_row(F.col("y"), F.col("f"), F.col("e"))
    cand = (
        keyed.join(fp, ["_bx", "_by"])
        .where(spx.between(0, F.col("src_w") - 1) & spy.between(0, F.col("src_h") - 1))
        .select("tile_id", "cx", "cy", "height", F.col("src_id").alias("raster_id"),
                spy.cast("int").alias("py"), spx.cast("int").alias("px"))
    )
    return cand.join(ndvi, PIXEL_KEY).select("tile_id", "cx", "cy", "raster_id", "py", "px", "height", "ndvi")


def height_change(spark: SparkSession, root: str) -> DataFrame:
    """New cell codes against the earlier survey's height raster of the same sheet."""
    coded = C.with_code(cells_from_points(spark, root)).select("tile_id", "cx", "cy", F.col("code").alias("code_now"))
    hdr = broadcast_if_small(
        _height_headers(spark, root).select(
            "tile_id", F.col("raster_id"), "a", "c", "e", "f", F.col("width").alias("w"), F.col("height").alias("h")
        )
    )
    spx = north_up_col(F.col("cx").cast("double"), F.col("c"), F.col("a"))
    spy = north_up_row(F.col("cy").cast("double"), F.col("f"), F.col("e"))
    located = (
        coded.join(hdr, "tile_id")
        .where(spx.between(0, F.col("w") - 1) & spy.between(0, F.col("h") - 1))
        .select("tile_id", "cx", "cy", "code_now", "raster_id", spy.cast("int").alias("py"), spx.cast("int").alias("px"))
    )
    before = tables.height_pixels(spark, root).where(F.col("code") != 0).select(
        "raster_id", "py", "px", F.col("code").alias("code_before")
    ).dropDuplicates(PIXEL_KEY)
    return located.join(before, PIXEL_KEY, "left").select(
        "tile_id", "cx", "cy", "code_now", "code_before", (F.col("code_now") - F.col("code_before")).alias("diff")
    )


def scene_sheet_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Scenes paired with the sheets their footprints overlap, with the overlap area.

    Sheet extents and scene footprints are header rows; the pairing is an
    equi-join on coarse blocks, de-duplicated per pair, never a cross join.
    """
    scenes = S.scene_headers(tables.raster_files(spark, root)).select(
        "raster_id",
        F.col("c").alias("sx0"),
        (F.col("c") + F.col("a") * F.col("width")).alias("sx1"),
        (F.col("f") + F.col("e") * F.col("height")).alias("sy0"),
        F.col("f").alias("sy1"),
    )
    sheets = tables.lidar_tiles(spark, root).where(
        F.col("min_x").isNotNull() & F.col("min_y").isNotNull() & F.col("max_x").isNotNull() & F.col("max_y").isNotNull()
    ).groupBy("tile_id").agg(
        F.min("min_x").alias("tx0"), F.max("max_x").alias("tx1"), F.min("min_y").alias("ty0"), F.max("max_y").alias("ty1")
    )
    b = F.lit(R.DEFAULT_BLOCK)

    def blocks(df, x0, x1, y0, y1):
        return df.withColumn("_bx", F.explode(F.sequence(F.floor(F.col(x0) / b), F.floor(F.col(x1) / b)))).withColumn(
            "_by", F.explode(F.sequence(F.floor(F.col(y0) / b), F.floor(F.col(y1) / b)))
        )

    pairs = blocks(scenes, "sx0", "sx1", "sy0", "sy1").join(blocks(sheets, "tx0", "tx1", "ty0", "ty1"), ["_bx", "_by"])
    w = F.least("sx1", "tx1") - F.greatest("sx0", "tx0")
    h = F.least("sy1", "ty1") - F.greatest("sy0", "ty0")
    return (
        pairs.where((w > 0) & (h > 0))
        .select("raster_id", "tile_id", (w * h).alias("overlap_area"))
        .dropDuplicates(["raster_id", "tile_id"])
    )


def pixel_centres_xyz(spark: SparkSession, root: str) -> DataFrame:
    """Delivered height rasters as world-coordinate points (pixel centre and code)."""
    hdr = _height_headers(spark, root)
    pix = tables.height_pixels(spark, root).where(F.col("code") != 0).dropDuplicates(PIXEL_KEY)
    return R.with_centres(pix, hdr).select("raster_id", "x", "y", "code")


def height_overview(spark: SparkSession, root: str) -> DataFrame:
    """Half-resolution overview of every delivered height raster, tallest code per block."""
    hdr = broadcast_if_small(_height_headers(spark, root).select("raster_id"))
    pix = tables.height_pixels(spark, root).join(hdr, "raster_id", "left_semi").dropDuplicates(PIXEL_KEY)
    return R.overview(pix, "code", 2)


def scene_shift(spark: SparkSession, root: str, reach: int = 3) -> DataFrame:
    """How well NDVI agrees with vegetation height when each scene is moved by up to ``reach`` pixels.

    A best shift other than (0, 0) marks a scene that lies beside its true place.
    """
    rasters = tables.raster_files(spark, root)
    pixels = S.accepted_pixels(tables.scene_pixels(spark, root), rasters)
    usable = pixels.where(F.col("b4").isNotNull() & (F.greatest(*S.BANDS) > 0))
    return shift_correlations(
        S.with_ndvi(usable), S.accepted_scenes(rasters), _height_headers(spark, root), tables.height_pixels(spark, root), reach
    )


# Reference SQL (DuckDB dialect) over the survey tables registered as views,
# used by the tests to check the jobs above on the given tables.

ACCEPTED_PIXELS_SQL = """
SELECT DISTINCT p.* FROM scene_pixels AS p
WHERE p.raster_id IN (SELECT raster_id FROM raster_files WHERE kind = 'scene' AND band_count = 4)
"""

NDVI_EXPR_SQL = (
    "CAST(trunc(greatest(CAST(b4 - b3 AS DOUBLE) / (CAST(b4 AS DOUBLE) + CAST(b3 AS DOUBLE) + CAST(1e-10 AS DOUBLE))"
    " * 255.0, 0.0)) AS INTEGER)"
)

NDVI_SQL = f"""
SELECT raster_id, py, px, {NDVI_EXPR_SQL} AS ndvi FROM ({ACCEPTED_PIXELS_SQL}) AS p
"""

NDVI_UNSIGNED_SQL = f"""
SELECT raster_id, py, px,
  CAST(CAST(trunc(CAST(((b4 - b3) % 65536 + 65536) % 65536 AS DOUBLE)
       / (CAST(b4 AS DOUBLE) + CAST(b3 AS DOUBLE) + CAST(1e-10 AS DOUBLE)) * 255.0) AS BIGINT) % 256 AS INTEGER) AS ndvi
FROM ({ACCEPTED_PIXELS_SQL}) AS p
"""

POOLED_SQL = f"""
SELECT raster_id, b1 AS v FROM ({ACCEPTED_PIXELS_SQL}) AS p
UNION ALL SELECT raster_id, b2 FROM ({ACCEPTED_PIXELS_SQL}) AS p
UNION ALL SELECT raster_id, b3 FROM ({ACCEPTED_PIXELS_SQL}) AS p
UNION ALL SELECT raster_id, b4 FROM ({ACCEPTED_PIXELS_SQL}) AS p WHERE b4 IS NOT NULL
"""

STRETCH_BOUNDS_SQL = f"""
WITH r AS (
  SELECT raster_id, v, row_number() OVER (PARTITION BY raster_id ORDER BY v) - 1 AS pos,
         count(*) OVER (PARTITION BY raster_id) AS n
  FROM ({POOLED_SQL}) AS pool
)
SELECT raster_id,
       CAST(max(CASE WHEN pos = floor(n * CAST(0.005 AS DECIMAL(10, 4))) THEN v END) AS INTEGER) AS lo,
       CAST(max(CASE WHEN pos = floor(n * CAST(0.995 AS DECIMAL(10, 4))) THEN v END) AS INTEGER) AS hi,
       max(n) AS "values"
FROM r GROUP BY raster_id
"""


def _stretch_sql(band: str) -> str:
    return (
        f"CASE WHEN hi = lo THEN NULL ELSE CAST(least(greatest(round_even(CAST({band} - lo AS DOUBLE) "
        f"/ CAST(hi - lo AS DOUBLE) * 255.0, 0), 0.0), 255.0) AS INTEGER) END"
    )


STRETCH_BANDS_SQL = f"""
SELECT p.raster_id, p.py, p.px, {_stretch_sql('b1')} AS s1, {_stretch_sql('b2')} AS s2, {_stretch_sql('b3')} AS s3,
       255 AS alpha, {_stretch_sql('b4')} AS s4
FROM ({ACCEPTED_PIXELS_SQL}) AS p JOIN ({STRETCH_BOUNDS_SQL}) AS b USING (raster_id)
"""

BAND_HISTOGRAMS_SQL = """
WITH p AS (SELECT DISTINCT s.* FROM scene_pixels AS s
           WHERE s.raster_id IN (SELECT raster_id FROM raster_files WHERE kind = 'scene')),
v AS (SELECT raster_id, 1 AS band, b1 AS value FROM p UNION ALL SELECT raster_id, 2, b2 FROM p
      UNION ALL SELECT raster_id, 3, b3 FROM p UNION ALL SELECT raster_id, 4, b4 FROM p)
SELECT raster_id, band, value, count(*) AS pixels FROM v WHERE value IS NOT NULL GROUP BY ALL
"""

SCENE_QUALITY_SQL = """
WITH s AS (SELECT raster_id, width, height FROM raster_files WHERE kind = 'scene'),
rows_per AS (SELECT raster_id, count(*) AS nrows FROM scene_pixels GROUP BY raster_id),
d AS (SELECT DISTINCT * FROM scene_pixels),
st AS (
  SELECT d.raster_id,
         count(*) AS stored,
         count(*) FILTER (WHERE coalesce(b1, 0) = 0 AND coalesce(b2, 0) = 0 AND coalesce(b3, 0) = 0
                          AND coalesce(b4, 0) = 0) AS black,
         count(*) FILTER (WHERE b1 = 2047 OR b2 = 2047 OR b3 = 2047 OR coalesce(b4 = 2047, false)) AS saturated,
         count(*) FILTER (WHERE py < 0 OR py >= s.height OR px < 0 OR px >= s.width) AS outside,
         count(*) FILTER (WHERE py >= 0 AND py < s.height AND px >= 0 AND px < s.width) AS inside
  FROM d JOIN s USING (raster_id) GROUP BY d.raster_id
)
SELECT s.raster_id, CAST(s.width AS BIGINT) * s.height AS expected, coalesce(st.stored, 0) AS stored,
       CAST(s.width AS BIGINT) * s.height - coalesce(st.inside, 0) AS missing,
       coalesce(r.nrows, 0) - coalesce(st.stored, 0) AS repeated,
       coalesce(st.black, 0) AS black, coalesce(st.saturated, 0) AS saturated, coalesce(st.outside, 0) AS outside
FROM s LEFT JOIN st USING (raster_id) LEFT JOIN rows_per AS r USING (raster_id)
"""

LATEST_SCENE_SQL = """
WITH s AS (SELECT * FROM raster_files WHERE kind = 'scene' AND band_count = 4 AND acquired_at IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY a, b, c, d, e, f, width, height ORDER BY acquired_at DESC, raster_id DESC) AS rn,
             count(*) OVER (PARTITION BY a, b, c, d, e, f, width, height) AS acquisitions FROM s)
SELECT raster_id, acquired_at, acquisitions FROM r WHERE rn = 1
"""

NDVI_CHANGE_SQL = f"""
WITH s AS (SELECT * FROM raster_files WHERE kind = 'scene' AND band_count = 4 AND acquired_at IS NOT NULL),
pairs AS (
  SELECT lag(raster_id) OVER (PARTITION BY a, b, c, d, e, f, width, height ORDER BY acquired_at, raster_id) AS before_id,
         raster_id AS after_id FROM s
),
n AS ({NDVI_SQL})
SELECT pairs.before_id, pairs.after_id, na.py, na.px, nb.ndvi AS ndvi_before, na.ndvi AS ndvi_after,
       na.ndvi - nb.ndvi AS delta
FROM pairs JOIN n AS na ON na.raster_id = pairs.after_id
JOIN n AS nb ON nb.raster_id = pairs.before_id AND nb.py = na.py AND nb.px = na.px
WHERE pairs.before_id IS NOT NULL
"""

SCENE_MOSAIC_SQL = f"""
WITH p AS (
  SELECT s.c + s.a * (p.px + 0.5) + s.b * (p.py + 0.5) AS x, s.f + s.d * (p.px + 0.5) + s.e * (p.py + 0.5) AS y,
         p.raster_id, p.b1, p.b2, p.b3, p.b4
  FROM ({ACCEPTED_PIXELS_SQL}) AS p JOIN raster_files AS s USING (raster_id)
), r AS (SELECT *, row_number() OVER (PARTITION BY x, y ORDER BY raster_id) AS rn FROM p)
SELECT x, y, raster_id, b1, b2, b3, b4 FROM r WHERE rn = 1
"""

HEIGHT_LOOKUP_SQL = """
SELECT t.*, coalesce((
  SELECT arg_min(hp.code, h.raster_id)
  FROM raster_files AS h JOIN height_pixels AS hp
    ON hp.raster_id = h.raster_id
   AND hp.px = CAST(floor((t.x - h.c) / h.a) AS INTEGER)
   AND hp.py = CAST(floor((t.y - h.f) / h.e) AS INTEGER)
  WHERE h.kind = 'height' AND hp.code <> 0
    AND floor((t.x - h.c) / h.a) BETWEEN 0 AND h.width - 1
    AND floor((t.y - h.f) / h.e) BETWEEN 0 AND h.height - 1
), 0) AS height
FROM targets AS t
"""

ENRICHED_SQL = f"""
WITH targets AS (
  SELECT p.*, s.c + s.a * (p.px + 0.5) AS x, s.f + s.e * (p.py + 0.5) AS y
  FROM ({ACCEPTED_PIXELS_SQL}) AS p JOIN raster_files AS s USING (raster_id)
)
SELECT raster_id, py, px, b1, b2, b3, b4, {NDVI_EXPR_SQL} AS ndvi, CAST(height AS INTEGER) AS height
FROM ({HEIGHT_LOOKUP_SQL}) AS looked
"""

NDVI_HEIGHT_SQL = f"""
SELECT raster_id, py, px, ndvi, height FROM ({ENRICHED_SQL}) AS e
"""

CROSSTAB_SQL = f"""
SELECT raster_id, CAST(floor(ndvi / 32) AS INTEGER) AS ndvi_bin, CAST(floor(height / 32) AS INTEGER) AS height_bin,
       count(*) AS pixels
FROM ({ENRICHED_SQL}) AS e GROUP BY ALL
"""

RESAMPLE_SQL = f"""
WITH targets AS (
  SELECT s.raster_id, CAST(r.py AS INTEGER) AS py, CAST(q.px AS INTEGER) AS px,
         s.c + s.a * (q.px + 0.5) AS x, s.f + s.e * (r.py + 0.5) AS y
  FROM raster_files AS s, range(s.height) AS r(py), range(s.width) AS q(px)
  WHERE s.kind = 'scene' AND s.band_count = 4
)
SELECT raster_id, py, px, CAST(height AS INTEGER) AS height FROM ({HEIGHT_LOOKUP_SQL}) AS looked
"""

CELL_HEIGHT_NDVI_SQL = """
WITH cells AS ({cells}),
s AS (SELECT * FROM raster_files WHERE kind = 'scene' AND band_count = 4),
loc AS (
  SELECT cells.tile_id, cells.cx, cells.cy, cells.height, s.raster_id,
         CAST(floor((cells.cy - s.f) / s.e) AS INTEGER) AS py, CAST(floor((cells.cx - s.c) / s.a) AS INTEGER) AS px
  FROM cells, s
  WHERE floor((cells.cx - s.c) / s.a) BETWEEN 0 AND s.width - 1 AND floor((cells.cy - s.f) / s.e) BETWEEN 0 AND s.height - 1
)
SELECT loc.tile_id, loc.cx, loc.cy, loc.raster_id, loc.py, loc.px, loc.height, n.ndvi
FROM loc JOIN ({ndvi}) AS n USING (raster_id, py, px)
"""

HEIGHT_CHANGE_SQL = """
WITH c AS ({coded}),
h AS (SELECT * FROM raster_files WHERE kind = 'height'),
loc AS (
  SELECT c.tile_id, c.cx, c.cy, c.code AS code_now, h.raster_id,
         CAST(floor((c.cy - h.f) / h.e) AS INTEGER) AS py, CAST(floor((c.cx - h.c) / h.a) AS INTEGER) AS px
  FROM c JOIN h ON h.tile_id = c.tile_id
  WHERE floor((c.cx - h.c) / h.a) BETWEEN 0 AND h.width - 1 AND floor((c.cy - h.f) / h.e) BETWEEN 0 AND h.height - 1
)
SELECT loc.tile_id, loc.cx, loc.cy, loc.code_now, hp.code AS code_before, loc.code_now - hp.code AS diff
FROM loc LEFT JOIN (SELECT DISTINCT * FROM height_pixels WHERE code <> 0) AS hp USING (raster_id, py, px)
"""

SHEET_CODES_SQL = """
WITH c AS ({coded}),
best AS (SELECT cx, cy, arg_min(code, tile_id) AS code FROM c GROUP BY cx, cy),
targets AS (
  SELECT p.*, s.c + s.a * (p.px + 0.5) AS x, s.f + s.e * (p.py + 0.5) AS y
  FROM ({accepted}) AS p JOIN raster_files AS s USING (raster_id)
)
SELECT t.raster_id, t.py, t.px, t.b1, t.b2, t.b3, t.b4, {ndvi} AS ndvi, coalesce(best.code, 0) AS height
FROM targets AS t LEFT JOIN best ON best.cx = CAST(floor(t.x) AS BIGINT) AND best.cy = CAST(ceil(t.y) AS BIGINT)
"""

SCENE_SHEET_OVERLAP_SQL = """
WITH s AS (SELECT raster_id, c AS sx0, c + a * width AS sx1, f + e * height AS sy0, f AS sy1
           FROM raster_files WHERE kind = 'scene'),
t AS (SELECT tile_id, min(min_x) AS tx0, max(max_x) AS tx1, min(min_y) AS ty0, max(max_y) AS ty1 FROM lidar_tiles
      WHERE min_x IS NOT NULL AND min_y IS NOT NULL AND max_x IS NOT NULL AND max_y IS NOT NULL GROUP BY tile_id)
SELECT raster_id, tile_id, (least(sx1, tx1) - greatest(sx0, tx0)) * (least(sy1, ty1) - greatest(sy0, ty0)) AS overlap_area
FROM s, t WHERE least(sx1, tx1) - greatest(sx0, tx0) > 0 AND least(sy1, ty1) - greatest(sy0, ty0) > 0
"""

PIXEL_CENTRES_SQL = """
SELECT p.raster_id, h.c + h.a * (p.px + 0.5) + h.b * (p.py + 0.5) AS x, h.f + h.d * (p.px + 0.5) + h.e * (p.py + 0.5) AS y,
       p.code
FROM (SELECT DISTINCT * FROM height_pixels WHERE code <> 0) AS p JOIN raster_files AS h USING (raster_id)
WHERE h.kind = 'height'
"""

HEIGHT_OVERVIEW_SQL = """
SELECT p.raster_id, CAST(floor(py / 2) AS INTEGER) AS oy, CAST(floor(px / 2) AS INTEGER) AS ox, max(code) AS code,
       CAST(count(*) FILTER (WHERE code <> 0) AS INTEGER) AS valid
FROM (SELECT DISTINCT * FROM height_pixels) AS p JOIN raster_files AS h USING (raster_id)
WHERE h.kind = 'height' GROUP BY ALL
"""


def _band_percentile_sql() -> str:
    arr = "list_sort([b1, b2, b3, b4]::DOUBLE[], 'ASC', 'NULLS LAST')"
    skip = f"list_filter({arr}, lambda v: v IS NOT NULL)"

    def pct(a: str, n: str) -> str:
        h = f"(({n}) - 1) * 0.5"
        i = f"CAST(floor({h}) AS INTEGER)"
        up = f"least({i} + 1, ({n}) - 1)"
        lo_v = f"list_extract({a}, {i} + 1)"
        up_v = f"list_extract({a}, {up} + 1)"
        frac = f"({h} - {i})"
        return f"CASE WHEN ({n}) = 0 THEN NULL WHEN {frac} = 0 THEN {lo_v} ELSE {lo_v} + {frac} * ({up_v} - {lo_v}) END"

    return (
        f"SELECT raster_id, py, px, {pct(arr, '4')} AS p_last, {pct(skip, f'len({skip})')} AS p_skip "
        "FROM (SELECT DISTINCT * FROM scene_pixels) AS p"
    )


BAND_PERCENTILE_SQL = _band_percentile_sql()
CELL_HEIGHT_NDVI_SQL = CELL_HEIGHT_NDVI_SQL.replace("{ndvi}", NDVI_SQL)
SHEET_CODES_SQL = SHEET_CODES_SQL.replace("{accepted}", ACCEPTED_PIXELS_SQL).replace("{ndvi}", NDVI_EXPR_SQL)
CELL_HEIGHT_NDVI_SQL = CELL_HEIGHT_NDVI_SQL.replace("{cells}", CELLS_SQL)
HEIGHT_CHANGE_SQL = HEIGHT_CHANGE_SQL.replace("{coded}", CODED_CELLS_SQL)
SHEET_CODES_SQL = SHEET_CODES_SQL.replace("{coded}", CODED_CELLS_SQL)

SCENE_SHIFT_SQL = f"""
WITH n AS (
  SELECT raster_id, py, px, {NDVI_EXPR_SQL} AS ndvi FROM ({ACCEPTED_PIXELS_SQL}) AS p
  WHERE b4 IS NOT NULL AND NOT (b1 = 0 AND b2 = 0 AND b3 = 0 AND b4 = 0)
),
shifts AS (SELECT CAST(x.dx AS INTEGER) AS dx, CAST(y.dy AS INTEGER) AS dy FROM range(-3, 4) AS x(dx), range(-3, 4) AS y(dy)),
targets AS (
  SELECT q.*, s.c + s.a * (q.px + 0.5) AS x, s.f + s.e * (q.py + 0.5) AS y
  FROM (SELECT DISTINCT raster_id, py + dy AS py, px + dx AS px FROM n, shifts) AS q JOIN raster_files AS s USING (raster_id)
),
codes AS (SELECT raster_id, py, px, height FROM ({HEIGHT_LOOKUP_SQL}) AS looked WHERE height <> 0),
found AS (
  SELECT n.raster_id, dx, dy, count(*) AS pixels,
         CASE WHEN min(ndvi) < max(ndvi) AND min(height) < max(height) THEN corr(ndvi, height) END AS correlation
  FROM n, shifts, codes AS h
  WHERE h.raster_id = n.raster_id AND h.py = n.py + dy AND h.px = n.px + dx
  GROUP BY ALL
)
SELECT s.raster_id, dx, dy, coalesce(pixels, 0) AS pixels, correlation,
       correlation IS NOT NULL
       AND row_number() OVER (PARTITION BY s.raster_id ORDER BY correlation DESC NULLS LAST, dy, dx) = 1 AS best
FROM (SELECT raster_id FROM raster_files WHERE kind = 'scene' AND band_count = 4) AS s
CROSS JOIN shifts LEFT JOIN found USING (raster_id, dx, dy)
"""
