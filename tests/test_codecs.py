"""File codecs: readers checked against bytes built by hand from the format
specifications, and the GeoTIFF writer checked by a round trip."""

from __future__ import annotations

import os
import struct

import pytest

from polder.sources import geotiff, las


def _tiff_striped(path, width=3, height=2, values=(1, 2, 3, 4, 5, 6)):
    """A minimal little-endian TIFF: one uint8 band, one strip, with pixel scale and tie point."""
    entries = [
        (256, 3, 1, width),
        (257, 3, 1, height),
        (258, 3, 1, 8),
        (259, 3, 1, 1),
        (262, 3, 1, 1),
        (273, 4, 1, 0),  # strip offset, filled below
        (277, 3, 1, 1),
        (278, 3, 1, height),
        (279, 4, 1, width * height),
        (33550, 12, 3, 0),  # offset filled below
        (33922, 12, 6, 0),
    ]
    ifd_at = 8
    ifd_size = 2 + 12 * len(entries) + 4
    scale_at = ifd_at + ifd_size
    tie_at = scale_at + 24
    data_at = tie_at + 48
    out = bytearray(b"II*\0" + struct.pack("<I", ifd_at) + struct.pack("<H", len(entries)))
    for tag, ftype, count, value in entries:
        if tag == 273:
            value = data_at
        if tag == 33550:
            value = scale_at
        if tag == 33922:
            value = tie_at
        if ftype == 3:
            out += struct.pack("<HHIHH", tag, ftype, count, value, 0)
        else:
            out += struct.pack("<HHII", tag, ftype, count, value)
    out += struct.pack("<I", 0)
    out += struct.pack("<3d", 2.0, 2.0, 0.0)
    out += struct.pack("<6d", 0.0, 0.0, 0.0, 500.0, 900.0, 0.0)
    out += bytes(values)
    with open(path, "wb") as fh:
        fh.write(out)


def test_reads_hand_built_tiff(spark, scratch):
    path = os.path.join(scratch, "tiny.tif")
    _tiff_striped(path)
    paths = spark.createDataFrame([(path,)], "path string")
    h = geotiff.read_geotiff_headers(paths).first()
    assert (h.width, h.height, h.bands, h.dtype, h.a, h.e, h.c, h.f) == (3, 2, 1, "uint8", 2.0, -2.0, 500.0, 900.0)
    got = {(r.py, r.px): r["values"][0] for r in geotiff.read_geotiff_pixels(paths).collect()}
    assert got == {(0, 0): 1, (0, 1): 2, (0, 2): 3, (1, 0): 4, (1, 1): 5, (1, 2): 6}


@pytest.mark.parametrize("dtype", ["uint8", "uint16"])
def test_geotiff_round_trip(spark, scratch, dtype):
    rows = [(7, y, x, (x * 31 + y) % 200 + 1, x % 3) for y in range(70) for x in range(45) if (x * y) % 7]
    pixels = spark.createDataFrame(rows, "raster_id long, py int, px int, v1 int, v2 int")
    grids = spark.createDataFrame(
        [(7, "seven.tif", 45, 70, 0.5, 0.0, 100.0, 0.0, -0.5, 300.0, 28992)],
        "raster_id long, name string, width int, height int, a double, b double, c double, d double, e double, "
        "f double, epsg int",
    )
    manifest = geotiff.write_geotiffs(pixels, grids, scratch, ["v1", "v2"], dtype, 0, tile=32).collect()
    assert len(manifest) == 1 and manifest[0].path.endswith("seven.tif")
    paths = spark.createDataFrame([(manifest[0].path,)], "path string")
    h = geotiff.read_geotiff_headers(paths).first()
    assert (h.width, h.height, h.bands, h.dtype, h.epsg, h.nodata) == (45, 70, 2, dtype, 28992, 0.0)
    got = {(r.py, r.px): tuple(r["values"]) for r in geotiff.read_geotiff_pixels(paths, skip_nodata=False).collect()}
    want = {(y, x): (0.0, 0.0) for y in range(70) for x in range(45)}
    want.update({(y, x): (float(a), float(b)) for _, y, x, a, b in rows})
    assert got == want
    assert not [f for f in os.listdir(scratch) if f.endswith(".tmp")]


def _las(path, fmt, points, version=(1, 2), compressed=False):
    """A LAS file built field by field from the specification (formats 1 and 6)."""
    header_size = 375 if version >= (1, 4) else 227
    rec_len = 28 if fmt == 1 else 30
    h = bytearray(header_size)
    h[0:4] = b"LASF"
    h[24], h[25] = version
    struct.pack_into("<H", h, 94, header_size)
    struct.pack_into("<I", h, 96, header_size)
    h[104] = fmt | (0x80 if compressed else 0)
    struct.pack_into("<H", h, 105, rec_len)
    struct.pack_into("<I", h, 107, 0 if version >= (1, 4) else len(points))
    struct.pack_into("<3d", h, 131, 0.01, 0.01, 0.001)
    struct.pack_into("<3d", h, 155, 1000.0, 2000.0, 0.0)
    if version >= (1, 4):
        struct.pack_into("<Q", h, 247, len(points))
    body = bytearray()
    for x, y, z, inten, ret, nret, cls, gps in points:
        rec = bytearray(rec_len)
        struct.pack_into("<3i", rec, 0, round((x - 1000.0) / 0.01), round((y - 2000.0) / 0.01), round(z / 0.001))
        struct.pack_into("<H", rec, 12, inten)
        if fmt == 1:
            rec[14] = ret | (nret << 3)
            rec[15] = cls
            struct.pack_into("<d", rec, 20, gps)
        else:
            rec[14] = ret | (nret << 4)
            rec[16] = cls
            struct.pack_into("<d", rec, 22, gps)
        body += rec
    with open(path, "wb") as fh:
        fh.write(bytes(h) + bytes(body))


POINTS = [
    (1000.25, 2000.5, 1.125, 300, 1, 2, 2, 1.5),
    (1010.0, 2003.75, -0.5, 0, 2, 2, 1, 2.5),
    (1001.01, 2000.99, 12.0, 65535, 1, 1, 6, 3.25),
]


@pytest.mark.parametrize("fmt,version", [(1, (1, 2)), (6, (1, 4))])
def test_reads_hand_built_las(spark, scratch, fmt, version):
    path = os.path.join(scratch, f"p{fmt}.las")
    _las(path, fmt, POINTS, version)
    files = spark.createDataFrame([(path, 11, 22)], "path string, file_id long, tile_id long")
    got = sorted(
        (r.x, r.y, r.z, r.intensity, r.return_number, r.number_of_returns, r.classification, r.gps_time, r.file_id)
        for r in las.read_points(files, records_per_range=2).collect()
    )
    assert got == sorted(p + (11,) for p in POINTS)


def test_compressed_and_missing_files_are_listed(spark, scratch):
    path = os.path.join(scratch, "c.laz")
    _las(path, 1, POINTS, compressed=True)
    files = spark.createDataFrame(
        [(path, 1, 1), (os.path.join(scratch, "absent.las"), 2, 1)], "path string, file_id long, tile_id long"
    )
    reasons = {r.file_id: r.error for r in las.unreadable_files(files).collect()}
    assert reasons[1] == "compressed (LAZ)" and 2 in reasons
    assert las.read_points(files, skip_unreadable=True).count() == 0
    with pytest.raises(Exception, match="cannot read .*compressed|cannot read .*absent"):
        las.read_points(files).count()
