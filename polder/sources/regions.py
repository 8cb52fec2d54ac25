"""Reading uploaded GeoJSON region outlines into polygon rows.

Documents are parsed with Spark's JSON functions on the executors. The
``coordinates`` member is first kept as raw JSON text and then parsed with the
nesting its geometry type needs (Polygon: three levels, MultiPolygon: four).
A MultiPolygon gives one row per polygon. Unreadable uploads (NULL, invalid
JSON, no polygon geometry) are listed with a reason instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from polder.functions.geometry import RD_EPSG, WGS84_EPSG

_GEOMETRY = T.StructType(
    [T.StructField("type", T.StringType()), T.StructField("coordinates", T.StringType())]
)
_CRS = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("properties", T.StructType([T.StructField("name", T.StringType())])),
    ]
)
_DOCUMENT = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField(
            "features",
            T.ArrayType(T.StructType([T.StructField("type", T.StringType()), T.StructField("geometry", _GEOMETRY)])),
        ),
        T.StructField("geometry", _GEOMETRY),
        T.StructField("coordinates", T.StringType()),
        T.StructField("crs", _CRS),
    ]
)
_POLYGON = "array<array<array<double>>>"
_MULTIPOLYGON = "array<array<array<array<double>>>>"


def _geometries(doc: Column) -> Column:
    """All geometries of a document: a FeatureCollection's, a Feature's, or the bare geometry."""
    bare = F.struct(doc["type"].alias("type"), doc["coordinates"].alias("coordinates"))
    from_features = F.transform(doc["features"], lambda f: f["geometry"])
    return (
        F.when(doc["features"].isNotNull(), from_features)
        .when(doc["geometry"].isNotNull(), F.array(doc["geometry"]))
        .when(doc["coordinates"].isNotNull(), F.array(bare))
        .otherwise(F.array().cast(T.ArrayType(_GEOMETRY)))
    )


def _polygons_of(geom: Column) -> Column:
    """The polygons (arrays of rings of positions) of one geometry."""
    gtype = geom["type"]
    return (
        F.when(gtype == "Polygon", F.array(F.from_json(geom["coordinates"], _POLYGON)))
        .when(gtype == "MultiPolygon", F.from_json(geom["coordinates"], _MULTIPOLYGON))
        .otherwise(F.array().cast(T.ArrayType(T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType()))))))
    )


def _close_ring(ring: Column) -> Column:
    """Positions ``{x, y}`` of a ring (extra ordinates dropped), closed if it was not."""
    pts = F.transform(ring, lambda p: F.struct(F.get(p, 0).alias("x"), F.get(p, 1).alias("y")))
    first, last = F.get(pts, 0), F.get(pts, F.size(pts) - 1)
    closed = (first["x"] == last["x"]) & (first["y"] == last["y"])
    return F.when((F.size(pts) == 0) | closed, pts).otherwise(F.concat(pts, F.array(first)))


def _readable(polygon: Column) -> Column:
    """Whether a polygon has rings and each of them positions of two numbers or more."""
    position = lambda p: F.get(p, 0).isNotNull() & F.get(p, 1).isNotNull()
    ring = lambda r: F.coalesce((F.size(r) > 0) & F.forall(r, position), F.lit(False))
    return F.coalesce((F.size(polygon) > 0) & F.forall(polygon, ring), F.lit(False))


def _all_polygons(doc: Column) -> Column:
    """Every polygon of a document at its place, readable or not."""
    none = F.array().cast(_MULTIPOLYGON)
    return F.flatten(F.transform(_geometries(doc), lambda g: F.coalesce(_polygons_of(g), none)))


def _epsg(doc: Column) -> Column:
    name = doc["crs"]["properties"]["name"]
    return F.when(F.coalesce(name.rlike(r"(?i)epsg.*\b28992$"), F.lit(False)), F.lit(RD_EPSG)).otherwise(
        F.lit(WGS84_EPSG)
    )


def _parsed(shapes: DataFrame) -> DataFrame:
    """Documents parsed against the GeoJSON shape; NULL unless the text is valid JSON.

    ``from_json`` is lenient with a truncated document and may return a
    partly filled record, so validity is checked separately.
    """
    valid = F.try_parse_json(F.col("geojson")).isNotNull()
    doc = F.when(valid, F.from_json(F.col("geojson"), _DOCUMENT))
    return shapes.select("region_id", "geojson", doc.alias("_doc"))


def parse_regions(shapes: DataFrame) -> DataFrame:
    """Polygons ``(region_id, polygon_id, epsg, rings)``; coordinates are not transformed.

    A polygon with a missing or empty ring, or a position of fewer than two
    numbers, is left out. Uploads without any other are listed by
    ``unreadable_regions``.
    """
    parsed = _parsed(shapes)
    polys = _all_polygons(F.col("_doc"))
    return (
        parsed.where(F.col("_doc").isNotNull())
        .select("region_id", _epsg(F.col("_doc")).alias("epsg"), F.posexplode(polys).alias("polygon_id", "_poly"))
        .where(_readable(F.col("_poly")))
        .select(
            "region_id",
            F.col("polygon_id").cast("int").alias("polygon_id"),
            F.col("epsg").cast("int").alias("epsg"),
            F.transform("_poly", _close_ring).alias("rings"),
        )
    )


def unreadable_regions(shapes: DataFrame) -> DataFrame:
    """Uploads that give no polygon, with the reason: missing, invalid_json or no_polygon."""
    parsed = _parsed(shapes)
    found = F.exists(_all_polygons(F.col("_doc")), _readable)
    reason = (
        F.when(F.col("geojson").isNull(), F.lit("missing"))
        .when(F.col("_doc").isNull(), F.lit("invalid_json"))
        .when(~F.coalesce(found, F.lit(False)), F.lit("no_polygon"))
    )
    return parsed.select("region_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def read_region_files(spark, path: str) -> DataFrame:
    """GeoJSON files below ``path`` (a file, folder or glob) as upload rows.

    Each file is one row: ``region_id`` (a hash of the path), ``name`` (the file
    name without extension), ``source_file`` and ``geojson``; the rows feed
    ``parse_regions`` like the upload table.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.input_file_name().alias("source_file"), F.col("value").alias("geojson")
    )
    return files.select(
        F.xxhash64("source_file").alias("region_id"),
        F.regexp_extract("source_file", r"([^/]+?)(\.[^./]*)?$", 1).alias("name"),
        "source_file",
        "geojson",
    )
