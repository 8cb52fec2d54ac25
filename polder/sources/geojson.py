"""Write vector layers as GeoJSON files with a named coordinate system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polder.functions.geometry import RD_EPSG
from polder.session import ship_package
from polder.sources.filesystem import open_filesystem

_FILES = "path string, features long"


def _write_layers(batches: Iterator[pa.RecordBatch], out_dir: str, epsg: int) -> Iterator[pa.RecordBatch]:
    """Stream features, sorted by layer, into one file each; a file gets its name when it is complete."""
    filesystem, base = open_filesystem(out_dir)
    filesystem.create_dir(base, recursive=True)
    head = '{"type":"FeatureCollection","crs":{"type":"name","properties":{"name":"urn:ogc:def:crs:EPSG::%d"}},"features":[\n' % epsg
    layer, out, staged, count, done = None, None, "", 0, []

    def finish() -> None:
        if out:
            out.write(b"\n]}\n")
            out.close()
            filesystem.move(staged, f"{base}/{layer}.geojson")
            done.append((f"{out_dir.rstrip('/')}/{layer}.geojson", count))

    for batch in batches:
        for name, feature in zip(batch["layer"].to_pylist(), batch["feature"].to_pylist(), strict=True):
            if name != layer:
                finish()
                layer, count, staged = name, 0, f"{base}/.{name}.{uuid.uuid4().hex}.tmp"
                out = filesystem.open_output_stream(staged)
                out.write(head.encode())
            out.write((",\n" if count else "").encode() + feature.encode())
            count += 1
    finish()
    yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in done], pa.string()), pa.array([n for _, n in done], pa.int64())], ["path", "features"])


def write_geojson(rows: DataFrame, layer: str, kind: str, coordinates: str, out_dir: str, epsg: int = RD_EPSG) -> DataFrame:
    """Write one GeoJSON file per value of ``layer`` and return the list of files.

    ``coordinates`` is a column of nested arrays as GeoJSON wants them for
    geometries of type ``kind``; all other columns become properties.
    """
    ship_package(rows.sparkSession)
    facts = [c for c in rows.columns if c not in (layer, coordinates)]
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.struct(F.lit(kind).alias("type"), F.col(coordinates).alias("coordinates")).alias("geometry"),
        F.struct(*facts).alias("properties"),
    )
    features = rows.select(F.col(layer).cast("string").alias("layer"), F.to_json(feature, {"ignoreNullFields": "false"}).alias("feature"))
    ordered = features.repartition("layer").sortWithinPartitions("layer")
    files = f"{out_dir.rstrip('/')}/_files-{uuid.uuid4().hex[:12]}"
    ordered.mapInArrow(lambda batches: _write_layers(batches, out_dir, epsg), _FILES).write.parquet(files)
    return rows.sparkSession.read.schema(_FILES).parquet(files)
