"""Received raster files become enriched scenes and region rasters; unreadable ones are listed."""

from __future__ import annotations

import glob
import json
import struct
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from datasets import data_dir
from polder.plans.received import (
    Lattice,
    decode_raster_files,
    height_files_to_region_rasters,
    mixed_grid_files_to_region_rasters,
    scene_files_to_enriched_rasters,
    survey_file_index,
)
from polder.session import ROWS_PER_TASK
from polder.sources import geotiff
from test_codecs import POINTS, _las

FILES = "file_id long, kind string, file_name string, content binary"


def _tiff(image: np.ndarray, west: float, north: float, order: str = "<", big: bool = False, planar: bool = False, size: float = 0.5) -> bytes:
    """A file with one strip for each row, written field by field from the specification."""
    height, width, bands = image.shape
    stored = image.astype(image.dtype.newbyteorder(order))
    planes = [stored[..., i : i + 1] for i in range(bands)] if planar else [stored]
    strips = [p[y].tobytes() for p in planes for y in range(height)]
    start, entry, room, word = (16, 20, 8, "Q") if big else (8, 12, 4, "I")
    count = "Q" if big else "H"
    offsets = [start + sum(map(len, strips[:i])) for i in range(len(strips))]
    fields = [
        (256, "H", 3, [width]), (257, "H", 3, [height]), (258, "H", 3, [image.itemsize * 8] * bands), (259, "H", 3, [1]),
        (273, word, 16 if big else 4, offsets), (277, "H", 3, [bands]), (278, "H", 3, [1]),
        (279, "I", 4, list(map(len, strips))), (284, "H", 3, [2 if planar else 1]),
        (33550, "d", 12, [size, size, 0.0]), (33922, "d", 12, [0.0, 0.0, 0.0, west, north, 0.0]),
    ]
    body = b"".join(strips)
    at = start + len(body)
    far = at + struct.calcsize(order + count) + entry * len(fields) + room
    table, extra = struct.pack(order + count, len(fields)), b""
    for tag, fmt, kind, values in fields:
        raw = struct.pack(f"{order}{len(values)}{fmt}", *values)
        table += struct.pack(order + "HH" + word, tag, kind, len(values))
        if len(raw) <= room:
            table += raw.ljust(room, b"\0")
        else:
            table += struct.pack(order + word, far + len(extra))
            extra += raw
    mark = (b"II" if order == "<" else b"MM") + struct.pack(order + "H", 43 if big else 42)
    mark += struct.pack(order + "HHQ", 8, 0, at) if big else struct.pack(order + "I", at)
    return mark + body + table + bytes(room) + extra


def _square(west: float, south: float, east: float, north: float) -> str:
    ring = [[west, south], [east, south], [east, north], [west, north], [west, south]]
    feature = {"type": "Feature", "properties": {}, "geometry": {"type": "Polygon", "coordinates": [ring]}}
    crs = {"type": "name", "properties": {"name": "urn:ogc:def:crs:EPSG::28992"}}
    return json.dumps({"type": "FeatureCollection", "crs": crs, "features": [feature]})


@pytest.fixture()
def received(spark, scratch) -> str:
    """Two scenes, two overlapping height rasters and damaged files, made up for the test."""
    scene = np.arange(24, dtype=np.uint16).reshape(2, 3, 4) * 10
    low, high = np.array([[[0], [7]], [[0], [8]]], np.uint8), np.array([[[3], [4]], [[5], [0]]], np.uint8)
    rows = [
        (1, "scene", "/in/one.tif", _tiff(scene, 100.1, 200.0, ">", planar=True)),
        (2, "scene", "/in/two.tif", _tiff(scene, 900.0, 200.0, big=True)),
        (3, "scene", "/in/three.tif", _tiff(scene[..., :3], 100.0, 200.0)),
        (4, "height", "/in/low.tif", _tiff(low, 100.0, 200.0, ">", big=True)),
        (5, "height", "/in/high.tif", _tiff(high, 100.5, 200.0)),
        (6, "height", "/in/cut.tif", _tiff(high, 100.0, 200.0)[:-20]),
        (7, "height", "/in/text.tif", b"<html>"),
        (8, "scene", "/in/empty.tif", b""),
        (9, "scene", "/in/missing.tif", None),
    ]
    spark.createDataFrame(rows, FILES).write.parquet(f"{scratch}/tiff_files.parquet")

    shapes = [(1, _square(100.6, 199.1, 109.0, 199.9)), (2, _square(500.0, 500.0, 510.0, 510.0))]
    spark.createDataFrame(shapes, "region_id long, geojson string").write.parquet(f"{scratch}/region_shapes.parquet")
    return scratch


def test_scenes_get_heights(spark, received):
    rows = scene_files_to_enriched_rasters(spark, received, f"{received}/out").collect()
    assert {(r.py, r.px): r.height for r in rows if r.file_id == 1} == {(0, 0): 0, (0, 1): 7, (0, 2): 4, (1, 0): 0, (1, 1): 8, (1, 2): 0}
    assert {(r.py, r.px, r.b1, r.b2, r.b3, r.b4) for r in rows if r.file_id == 1} == {
        (y, x, *(10 * (12 * y + 4 * x + b) for b in range(4))) for y in range(2) for x in range(3)
    }
    assert [r.height for r in rows if r.file_id == 2] == [0] * 6 and len(rows) == 12
    assert {r.ndvi for r in rows if (r.py, r.px) == (0, 0)} == {50}  # (30 - 20) / (30 + 20 + 1e-10) of 255 is just below 51
    (out,) = glob.glob(f"{received}/out/run-*")
    reasons = {r.file_id: r.reason for r in spark.read.parquet(f"{out}/unreadable").collect()}
    assert reasons == {6: "truncated", 7: "not a TIFF file", 8: "empty", 9: "missing"}
    assert [r.raster_id for r in spark.read.parquet(f"{out}/rejected").collect()] == [3]
    header, _ = geotiff.parse_header(f"{out}/rasters/one_ndvi_height.tif")
    assert (header["width"], header["height"], header["bands"], header["dtype"], header["c"]) == (3, 2, 6, "uint16", 100.1)


def test_heights_are_merged_and_cropped(spark, received):
    rows = height_files_to_region_rasters(spark, received, f"{received}/out").collect()
    assert sorted(map(tuple, rows)) == [(1, 0, 0, 7), (1, 0, 1, 4), (1, 1, 0, 8)]
    (out,) = glob.glob(f"{received}/out/run-*")
    assert [r.region_id for r in spark.read.parquet(f"{out}/outside").collect()] == [2]
    header, _ = geotiff.parse_header(f"{out}/rasters/region_1.tif")
    assert (header["width"], header["height"], header["c"], header["f"]) == (2, 2, 100.5, 200.0)


def test_rasters_on_different_grids_are_merged(spark, scratch):
    # images made up for the test, with pixels of 40, 25, 50 and 90 cm
    rng = np.random.default_rng(6)
    sources = [
        (3, "scene", "100.0", "200.0", "0.4", rng.integers(0, 3, (9, 12, 4))),
        (4, "scene", "101.3", "199.1", "0.25", rng.integers(0, 2048, (20, 20, 4))),
        (5, "height", "99.9", "200.3", "0.5", rng.integers(0, 3, (10, 11, 1))),
        (6, "height", "102.0", "199.9", "0.9", rng.integers(0, 256, (5, 6, 1))),
    ]
    rows = [
        (i, kind, f"/in/{i}.tif", _tiff(image.astype("uint16" if kind == "scene" else "uint8"), float(west), float(north), size=float(size)))
        for i, kind, west, north, size, image in sources
    ]
    rows += [(1, "height", "/in/text.tif", b"<html>"), (2, "scene", "/in/three.tif", _tiff(np.ones((2, 2, 3), np.uint8), 0.0, 900.0))]
    spark.createDataFrame(rows, FILES).write.parquet(f"{scratch}/tiff_files.parquet")
    shapes = [(1, _square(90.0, 190.0, 103.51, 199.53)), (2, _square(104.03, 190.0, 200.0, 300.0)), (3, _square(0.0, 0.0, 9.0, 9.0))]
    spark.createDataFrame(shapes, "region_id long, geojson string").write.parquet(f"{scratch}/region_shapes.parquet")

    want, size = set(), Fraction("0.4")
    for column in range(60):
        for row in range(60):
            x, y = Fraction("99.9") + (column + Fraction(1, 2)) * size, Fraction("200.3") - (row + Fraction(1, 2)) * size
            bands = [0] * 5
            for _, kind, west, north, step, image in reversed(sources):
                px, py = (x - Fraction(west)) // Fraction(step), (Fraction(north) - y) // Fraction(step)
                if 0 <= py < image.shape[0] and 0 <= px < image.shape[1]:
                    for band, value in enumerate(image[py, px].tolist(), 4 if kind == "height" else 0):
                        bands[band] = value or bands[band]
            region = 1 if 90 < x < 103.51 and 190 < y < 199.53 else 2 if 104.03 < x < 200 and 190 < y < 300 else None
            if region and any(bands):
                b3, b4 = bands[2:4]
                ndvi = int(max(0.0, (b4 - b3) / (b4 + b3 + 1e-10) * 255))
                want.add((region, round(float(x), 6), round(float(y), 6), *bands[:4], ndvi, bands[4]))
    got = mixed_grid_files_to_region_rasters(spark, scratch, f"{scratch}/out").collect()
    assert {(r[0], round(r[1], 6), round(r[2], 6), *r[3:]) for r in got} == want and len(got) == len(want)

    (out,) = glob.glob(f"{scratch}/out/run-*")
    assert [r.region_id for r in spark.read.parquet(f"{out}/outside").collect()] == [3]
    assert [r.raster_id for r in spark.read.parquet(f"{out}/rejected").collect()] == [2]
    assert [r.file_id for r in spark.read.parquet(f"{out}/unreadable").collect()] == [1]
    header, _ = geotiff.parse_header(f"{out}/rasters/region_1.tif")
    assert (header["bands"], header["dtype"], header["a"], header["c"]) == (6, "uint16", 0.4, 99.9)


def test_index_tells_every_file(spark, received):
    _las(f"{received}/one.las", 6, POINTS, (1, 4))
    with open(f"{received}/one.las", "rb") as f:
        good = f.read()
    packed = good[:104] + bytes([good[104] | 0x80]) + good[105:]
    contents = [good + b"tail", good[:-5], good[:100], packed, b"<html>", b"", None]
    points = spark.createDataFrame([(i, f"/in/P{i}.LAS", c) for i, c in enumerate(contents)], "file_id long, file_name string, content binary")
    points.write.parquet(f"{received}/las_files.parquet")
    rows = {(r.source, r.file_id): r[2:] for r in survey_file_index(spark, received).collect()}
    assert rows["raster", 1] == (None, 6, 100.1, 199.0, 101.6, 200.0, 4, "uint16", None, None)
    assert rows["raster", 4] == (None, 4, 100.0, 199.0, 101.0, 200.0, 1, "uint8", None, None)
    assert {i: rows["raster", i][0] for i in range(6, 10)} == {6: "truncated", 7: "format", 8: "missing", 9: "missing"}
    x, y = [p[0] for p in POINTS], [p[1] for p in POINTS]
    assert rows["points", 0] == (None, len(POINTS), min(x), min(y), max(x), max(y), None, None, None, None)
    problems = {1: "truncated", 2: "truncated", 3: "compressed", 4: "format", 5: "missing", 6: "missing"}
    assert {i: rows["points", i] for i in problems} == {i: (p, *[None] * 9) for i, p in problems.items()}
    assert len(rows) == 9 + 7


def test_pixels_of_any_bands_are_decoded(spark, received):
    rows = {(r.file_id, r.py, r.px): r["values"] for r in decode_raster_files(spark, received).collect()}
    assert rows[3, 1, 2] == [200, 210, 220] and rows[4, 1, 1] == [8] and len(rows) == 3 * 6 + 2 * 4
    assert {f for f, *_ in rows} == {1, 2, 3, 4, 5}


def test_given_files(spark):
    pixels = scene_files_to_enriched_rasters(spark, data_dir("sf0.01"))
    assert pixels.count() == pixels.select("file_id", "py", "px").distinct().count() > 0
    assert pixels.where("height > 0").count() > 0


def test_large_files_use_long_offsets():
    head, tile_bytes = geotiff.header_bytes(50_000, 50_000, 4, "uint16", (0.5, 0, 0, 0, -0.5, 0), 28992, 0, 256)
    header, chunks = geotiff.header_fields(lambda offset, length: head[offset : offset + length])
    assert (header["width"], header["bands"], len(chunks)) == (50_000, 4, 196**2)
    assert chunks[0][1] == len(head) and chunks[-1][1] == len(head) + (196**2 - 1) * tile_bytes


def test_files_of_one_partition_are_decoded_by_several_tasks(spark):
    image = _tiff(np.ones((2, 2, 1), np.uint8), 0.0, 1.0)
    files = spark.createDataFrame([(i, "height", f"/in/{i}.tif", image) for i in range(40)], FILES).coalesce(1)
    pixels = geotiff.received_pixels(files, ["code"])
    assert pixels.count() == 160
    assert pixels.select(F.spark_partition_id()).distinct().count() > 1


def test_larger_rasters_are_merged_and_encoded_by_more_tasks_of_one_size(spark):
    grids = "raster_id long, width int, height int, a double, c double, e double, f double"
    headers = spark.createDataFrame([(i, 10_000, 10_000, 0.5, 0.0, -0.5, 5_000.0) for i in range(3)], grids)
    ring = [(0.0, 0.0), (1_000.0, 0.0), (1_000.0, 1_000.0), (0.0, 1_000.0), (0.0, 0.0)]
    shapes = spark.createDataFrame([(i, 0, [ring]) for i in range(2)], "region_id long, polygon_id int, rings array<array<struct<x:double,y:double>>>")
    held = 3 * 2 * 2_000**2
    assert held <= Lattice.around(headers).most_pixels(headers, shapes) <= 1.01 * held
    pixels = spark.createDataFrame([(1, 0, 0, 7), (1, 300, 0, 8)], "raster_id long, py int, px int, code int")
    tiles = geotiff.encode_tiles(pixels, ["code"], rows=40 * ROWS_PER_TASK)
    assert tiles.rdd.getNumPartitions() == 40
    assert sorted((t.ty, t.tx, t.data[0], t.data[44 * 256]) for t in tiles.collect()) == [(0, 0, 7, 0), (1, 0, 0, 8)]
