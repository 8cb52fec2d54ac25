"""Jobs that lay region outlines over cells, scenes and height rasters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polder.operators import cells as C
from polder.operators import raster as R
from polder.operators import regions as G
from polder.operators import scenes as S
from polder.session import broadcast_if_small, spread
from polder.sources import tables
from polder.sources.regions import parse_regions as _parse
from polder.sources.regions import unreadable_regions


def parse_regions(spark: SparkSession, root: str) -> DataFrame:
    """Uploaded GeoJSON outlines as polygon rows with rings and a coordinate system."""
    return _parse(tables.region_shapes(spark, root))


def region_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Uploads that could not be read, with the reason."""
    return unreadable_regions(tables.region_shapes(spark, root))


def regions_in_grid_crs(spark: SparkSession, root: str) -> DataFrame:
    """Every outline in the national grid (EPSG:28992)."""
    return G.to_grid_crs(parse_regions(spark, root))


def region_area(spark: SparkSession, root: str) -> DataFrame:
    """Area of each outline in square metres, holes subtracted."""
    return G.region_area(regions_in_grid_crs(spark, root))


# Cells reach half a metre around their points, and pixels three quarters around their cell.
CELL_MARGIN = 1.5
# Up to this many raster ids are named in the filter of a scan.
MAX_IDS = 1000


def cells_near_regions(spark: SparkSession, root: str, regions: DataFrame) -> DataFrame:
    """The cell table around the regions; points elsewhere are skipped while reading."""
    points = tables.lidar_points(spark, root)
    return C.point_cells(points.where(G.in_boxes(G.region_boxes(regions), margin=CELL_MARGIN)))


def _cells_in_regions(spark: SparkSession, root: str) -> DataFrame:
    regions = regions_in_grid_crs(spark, root)
    cells = cells_near_regions(spark, root, regions).withColumns({"x": F.col("cx").cast("double"), "y": F.col("cy").cast("double")})
    return G.within_regions(cells, regions)


def _pixels_near(pixels: DataFrame, headers: DataFrame, regions: DataFrame) -> DataFrame:
    """Pixels with their centres around the regions; rasters that touch none are skipped while reading."""
    boxes = G.region_boxes(regions)
    near = G.near_rasters(headers, boxes)
    ids = [r.raster_id for r in near.select("raster_id").limit(MAX_IDS + 1).collect()]
    if len(ids) <= MAX_IDS:
        pixels = pixels.where(F.col("raster_id").isin(ids))
    return R.with_centres(pixels, near).where(G.in_boxes(boxes))


def sheets_for_region(spark: SparkSession, root: str) -> DataFrame:
    """Sheets with cells inside each region, and how many."""
    inside = _cells_in_regions(spark, root)
    return inside.groupBy("region_id", "tile_id").agg(F.count(F.lit(1)).alias("cells_inside"))


def canopy_cover_by_region(spark: SparkSession, root: str, tall: float = 2.0) -> DataFrame:
    """Share of each region's surveyed cells under tall vegetation (missing heights as 0)."""
    inside = _cells_in_regions(spark, root)
    h = F.coalesce(F.col("height"), F.lit(0.0))
    return inside.groupBy("region_id").agg(
        F.count(F.lit(1)).alias("cells"), F.count_if(h >= F.lit(tall)).alias("tall_cells")
    ).withColumn("cover", F.col("tall_cells") / F.col("cells"))


def _scene_pixels_near_regions(spark: SparkSession, root: str) -> DataFrame:
    """Stored pixels of accepted scenes around the regions, copies included."""
    scenes = S.accepted_scenes(tables.raster_files(spark, root))
    return _pixels_near(tables.scene_pixels(spark, root), scenes, regions_in_grid_crs(spark, root))


def _scene_pixels_in_regions(spark: SparkSession, root: str) -> DataFrame:
    """Distinct pixels of accepted scenes inside each region; only these are shuffled."""
    inside = G.within_regions(_scene_pixels_near_regions(spark, root), regions_in_grid_crs(spark, root))
    key = ["region_id", *S.PIXEL_KEY]
    return spread(inside.select(*key, *S.BANDS), key, tables.scene_pixels(spark, root).count()).dropDuplicates(key)


def ndvi_zonal_stats(spark: SparkSession, root: str) -> DataFrame:
    """NDVI count, mean, minimum and maximum of every scene inside every region."""
    inside = S.with_ndvi(_scene_pixels_in_regions(spark, root))
    scenes = S.accepted_scenes(tables.raster_files(spark, root))
    stats = inside.groupBy("region_id", "raster_id").agg(
        F.count(F.lit(1)).alias("pixels"),
        F.avg("ndvi").alias("mean_ndvi"),
        F.min("ndvi").alias("min_ndvi"),
        F.max("ndvi").alias("max_ndvi"),
    )
    when = broadcast_if_small(scenes.select("raster_id", "acquired_at"))
    return stats.join(when, "raster_id").select(
        "region_id", "raster_id", "acquired_at", "pixels", "mean_ndvi", "min_ndvi", "max_ndvi"
    )


def crop_scenes_to_regions(spark: SparkSession, root: str) -> DataFrame:
    """Pixels of every accepted scene inside every region, four bands kept."""
    return _scene_pixels_in_regions(spark, root).select("region_id", "raster_id", "py", "px", *S.BANDS)


def height_mosaic(spark: SparkSession, root: str) -> DataFrame:
    """Delivered height rasters merged at pixel centres: lowest raster id with a code wins."""
    hdr = tables.raster_files(spark, root).where(F.col("kind") == "height")
    pix = tables.height_pixels(spark, root).where(F.col("code") != 0)
    centred = R.with_centres(pix, hdr)
    return R.mosaic_lowest_id(centred, ["x", "y"], "code", nodata=0)


def mosaic_crop_heights(spark: SparkSession, root: str) -> DataFrame:
    """The height mosaic cropped to each region outline.

    Pixels are tested against the regions first (a broadcast join when the
    region table is small), so only pixels inside some region reach the
    mosaic's shuffle; the mosaic value of a position does not depend on the
    region, so cropping first gives the same rows.
    """
    hdr = tables.raster_files(spark, root).where(F.col("kind") == "height")
    pix = tables.height_pixels(spark, root).where(F.col("code") != 0)
    regions = regions_in_grid_crs(spark, root)
    centred = _pixels_near(pix, hdr, regions).select("raster_id", "x", "y", "code")
    position = ["region_id", "x", "y"]
    inside = spread(G.within_regions(centred, regions), position, tables.height_pixels(spark, root).count())
    merged = R.mosaic_lowest_id(inside, position, "code", nodata=0)
    return merged.select("region_id", "x", "y", "code", "raster_id")


def sheet_pixel_centres(cells: DataFrame) -> DataFrame:
    """Centres and codes of the pixels every sheet raster paints.

    A cell paints the four pixels whose centres are ``cx + 0.25 + 0.5*dx`` and
    ``cy - 0.25 - 0.5*dy`` (dx, dy in {0, 1}); every sheet raster shares that
    grid, so positions from different sheets compare exactly.
    """
    coded = C.with_code(cells)
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dy in (0, 1) for dx in (0, 1)])
    return coded.select("tile_id", "cx", "cy", "code", F.inline(offsets)).select(
        "tile_id",
        (F.col("cx") + F.lit(0.25) + F.lit(0.5) * F.col("dx")).alias("x"),
        (F.col("cy") - F.lit(0.25) - F.lit(0.5) * F.col("dy")).alias("y"),
        "code",
    )


def sheet_mosaic(cells: DataFrame) -> DataFrame:
    """Sheet height rasters merged on their shared 0.5 m grid: lowest sheet id wins."""
    px = sheet_pixel_centres(cells)
    return px.groupBy("x", "y").agg(F.min_by("code", F.col("tile_id")).alias("code"))


def points_to_region_raster(spark: SparkSession, root: str) -> DataFrame:
    """Whole chain: sheet rasters from points, mosaicked, cropped to each region.

    Painted pixels are cropped before they are merged, so only pixels inside a
    region are shuffled for the mosaic.
    """
    regions = regions_in_grid_crs(spark, root)
    painted = sheet_pixel_centres(cells_near_regions(spark, root, regions))
    position = ["region_id", "x", "y"]
    inside = spread(G.within_regions(painted, regions), position, tables.lidar_points(spark, root).count())
    return inside.groupBy(*position).agg(F.min_by("code", F.col("tile_id")).alias("code"))


# Reference SQL (DuckDB dialect) over the survey tables registered as views,
# used by the tests to check the jobs above on the given tables. The even-odd
# test is written out with the same arithmetic as the Spark jobs.


def _rd_sql(terms, origin: float, p: str, q: str) -> str:
    total = f"CAST({origin!r} AS DOUBLE)"
    for coef, ip, iq in terms:
        term = f"CAST({coef!r} AS DOUBLE)"
        if ip:
            term = f"({term} * {' * '.join([p] * ip) if ip == 1 else '(' + ' * '.join([p] * ip) + ')'})"
        if iq:
            term = f"({term} * {' * '.join([q] * iq) if iq == 1 else '(' + ' * '.join([q] * iq) + ')'})"
        total = f"({total} + {term})"
    return total


def _grid_position_sql(lon: str, lat: str) -> str:
    from polder.functions.geometry import RD_REF_LAT, RD_REF_LON, RD_X0, RD_X_TERMS, RD_Y0, RD_Y_TERMS

    p = f"(CAST(0.36 AS DOUBLE) * ({lat} - CAST({RD_REF_LAT!r} AS DOUBLE)))"
    q = f"(CAST(0.36 AS DOUBLE) * ({lon} - CAST({RD_REF_LON!r} AS DOUBLE)))"
    return f"{{'x': {_rd_sql(RD_X_TERMS, RD_X0, p, q)}, 'y': {_rd_sql(RD_Y_TERMS, RD_Y0, p, q)}}}"


PARSED_REGIONS_SQL = """
WITH docs AS (
  SELECT region_id, geojson FROM region_shapes WHERE geojson IS NOT NULL AND json_valid(geojson)
), feats AS (
  SELECT region_id, geojson, f.fi
  FROM docs, range(CAST(coalesce(json_array_length(geojson, '$.features'), 0) AS BIGINT)) AS f(fi)
), geoms AS (
  SELECT region_id, fi,
         CASE WHEN regexp_matches(coalesce(json_extract_string(geojson, '$.crs.properties.name'), ''),
                                  '(?i)epsg.*\\b28992$') THEN 28992 ELSE 4326 END AS epsg,
         json_extract_string(geojson, '$.features[' || fi || '].geometry.type') AS gtype,
         json_extract(geojson, '$.features[' || fi || '].geometry.coordinates') AS coords
  FROM feats
), polys AS (
  SELECT region_id, fi, epsg, 0 AS pi, from_json(coords, '[[["DOUBLE"]]]') AS poly FROM geoms WHERE gtype = 'Polygon'
  UNION ALL
  SELECT region_id, fi, epsg, m.pi, from_json(coords, '[[[["DOUBLE"]]]]')[m.pi + 1]
  FROM geoms, range(CAST(json_array_length(coords) AS BIGINT)) AS m(pi) WHERE gtype = 'MultiPolygon'
)
SELECT region_id, CAST(row_number() OVER (PARTITION BY region_id ORDER BY fi, pi) - 1 AS INTEGER) AS polygon_id,
       epsg,
       list_transform(poly, lambda r: list_transform(
         CASE WHEN r[1][1] = r[len(r)][1] AND r[1][2] = r[len(r)][2] THEN r ELSE list_append(r, r[1]) END,
         lambda pt: {'x': pt[1], 'y': pt[2]})) AS rings
FROM polys WHERE len(poly) > 0
"""

GRID_REGIONS_SQL = f"""
SELECT region_id, polygon_id, 28992 AS epsg,
       CASE WHEN epsg = 4326
            THEN list_transform(rings, lambda r: list_transform(r, lambda v: {_grid_position_sql("v.x", "v.y")}))
            ELSE rings END AS rings
FROM ({PARSED_REGIONS_SQL}) AS parsed
"""

REGION_EDGES_SQL = f"""
WITH rings AS (
  SELECT region_id, polygon_id, unnest(rings) AS ring, generate_subscripts(rings, 1) AS ring_i
  FROM ({GRID_REGIONS_SQL}) AS g
), pts AS (
  SELECT region_id, polygon_id, ring_i, unnest(ring) AS pt, generate_subscripts(ring, 1) AS pos FROM rings
), seq AS (
  SELECT region_id, polygon_id, ring_i, pt.x AS x1, pt.y AS y1,
         lead(pt.x) OVER (PARTITION BY region_id, polygon_id, ring_i ORDER BY pos) AS x2,
         lead(pt.y) OVER (PARTITION BY region_id, polygon_id, ring_i ORDER BY pos) AS y2
  FROM pts
)
SELECT * FROM seq WHERE x2 IS NOT NULL
"""


def inside_sql(points_sql: str, key: list[str]) -> str:
    """Rows of ``points_sql`` (with ``x, y`` and the ``key`` columns) inside each region, even-odd rule."""
    k = ", ".join(f"p.{c}" for c in key)
    match = " AND ".join(f"h.{c} = o.{c}" for c in key)
    return f"""
WITH e AS ({REGION_EDGES_SQL}),
p AS ({points_sql}),
hits AS (
  SELECT {k}, e.region_id, e.polygon_id, e.ring_i, count(*) AS n
  FROM p JOIN e ON ((e.y1 > p.y) <> (e.y2 > p.y)) AND p.x < (e.x2 - e.x1) * (p.y - e.y1) / (e.y2 - e.y1) + e.x1
  GROUP BY ALL
),
odd AS (SELECT * FROM hits WHERE n % 2 = 1)
SELECT DISTINCT {', '.join('o.' + c for c in key)}, o.region_id FROM odd AS o
WHERE o.ring_i = 1 AND NOT EXISTS (
  SELECT 1 FROM odd AS h WHERE {match} AND h.region_id = o.region_id AND h.polygon_id = o.polygon_id AND h.ring_i > 1
)
"""


REGION_AREA_SQL = f"""
WITH g AS ({GRID_REGIONS_SQL}),
r AS (SELECT region_id, polygon_id, unnest(rings) AS ring, generate_subscripts(rings, 1) AS ring_i FROM g),
a AS (
  SELECT region_id, polygon_id, ring_i, len(ring) AS n,
         abs(list_reduce(list_transform(range(1, len(ring)), lambda i: ring[i].x * ring[i + 1].y - ring[i + 1].x * ring[i].y),
                         lambda s, t: s + t, 0.0)) / 2.0 AS area
  FROM r
)
SELECT region_id, CAST(count(DISTINCT polygon_id) AS INTEGER) AS polygons, sum(n) AS vertices,
       sum(CASE WHEN ring_i = 1 THEN area ELSE -area END) AS area
FROM a GROUP BY region_id
"""


def _cell_points_sql() -> str:
    from polder.plans.points import CELLS_SQL

    return f"SELECT tile_id, cx, cy, height, CAST(cx AS DOUBLE) AS x, CAST(cy AS DOUBLE) AS y FROM ({CELLS_SQL}) AS c"


SHEETS_FOR_REGION_SQL = f"""
SELECT region_id, tile_id, count(*) AS cells_inside
FROM ({inside_sql(_cell_points_sql(), ["tile_id", "cx", "cy"])}) AS i GROUP BY region_id, tile_id
"""

CANOPY_COVER_SQL = f"""
WITH i AS ({inside_sql(_cell_points_sql(), ["tile_id", "cx", "cy"])}),
c AS ({_cell_points_sql()})
SELECT i.region_id, count(*) AS cells, count(*) FILTER (WHERE coalesce(c.height, 0.0) >= 2.0) AS tall_cells,
       CAST(count(*) FILTER (WHERE coalesce(c.height, 0.0) >= 2.0) AS DOUBLE) / count(*) AS cover
FROM i JOIN c USING (tile_id, cx, cy) GROUP BY i.region_id
"""


def _scene_points_sql() -> str:
    from polder.plans.scenes import ACCEPTED_PIXELS_SQL, NDVI_EXPR_SQL

    return f"""
SELECT p.raster_id, p.py, p.px, p.b1, p.b2, p.b3, p.b4, {NDVI_EXPR_SQL} AS ndvi, s.acquired_at,
       s.c + s.a * (p.px + 0.5) + s.b * (p.py + 0.5) AS x, s.f + s.d * (p.px + 0.5) + s.e * (p.py + 0.5) AS y
FROM ({ACCEPTED_PIXELS_SQL}) AS p JOIN raster_files AS s USING (raster_id)
"""


NDVI_ZONAL_SQL = f"""
WITH i AS ({inside_sql(_scene_points_sql(), ["raster_id", "py", "px"])}),
s AS ({_scene_points_sql()})
SELECT i.region_id, s.raster_id, any_value(s.acquired_at) AS acquired_at, count(*) AS pixels,
       avg(s.ndvi) AS mean_ndvi, min(s.ndvi) AS min_ndvi, max(s.ndvi) AS max_ndvi
FROM i JOIN s USING (raster_id, py, px) GROUP BY i.region_id, s.raster_id
"""

CROP_SCENES_SQL = f"""
WITH i AS ({inside_sql(_scene_points_sql(), ["raster_id", "py", "px"])}),
s AS ({_scene_points_sql()})
SELECT i.region_id, s.raster_id, s.py, s.px, s.b1, s.b2, s.b3, s.b4 FROM i JOIN s USING (raster_id, py, px)
"""

_HEIGHT_MOSAIC_POINTS_SQL = """
WITH c AS (
  SELECT p.raster_id, p.code,
         h.c + h.a * (p.px + 0.5) + h.b * (p.py + 0.5) AS x, h.f + h.d * (p.px + 0.5) + h.e * (p.py + 0.5) AS y
  FROM height_pixels AS p JOIN raster_files AS h USING (raster_id)
  WHERE h.kind = 'height' AND p.code <> 0
)
SELECT x, y, arg_min(code, raster_id) AS code, min(raster_id) AS raster_id FROM c GROUP BY x, y
"""

MOSAIC_CROP_SQL = f"""
WITH i AS ({inside_sql(_HEIGHT_MOSAIC_POINTS_SQL, ["x", "y"])}),
m AS ({_HEIGHT_MOSAIC_POINTS_SQL})
SELECT i.region_id, m.x, m.y, m.code, m.raster_id FROM i JOIN m USING (x, y)
"""


def _sheet_mosaic_points_sql() -> str:
    from polder.plans.points import CODED_CELLS_SQL

    return f"""
WITH c AS ({CODED_CELLS_SQL}),
o AS (SELECT * FROM (VALUES (0, 0), (1, 0), (0, 1), (1, 1)) AS t(dx, dy)),
px AS (SELECT c.tile_id, c.cx + 0.25 + 0.5 * o.dx AS x, c.cy - 0.25 - 0.5 * o.dy AS y, c.code FROM c CROSS JOIN o)
SELECT x, y, arg_min(code, tile_id) AS code FROM px GROUP BY x, y
"""


POINTS_TO_REGION_SQL = f"""
WITH i AS ({inside_sql(_sheet_mosaic_points_sql(), ["x", "y"])}),
m AS ({_sheet_mosaic_points_sql()})
SELECT i.region_id, m.x, m.y, m.code FROM i JOIN m USING (x, y)
"""
