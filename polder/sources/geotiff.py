"""GeoTIFF files as a Spark sink and source (uncompressed, tiled or striped).

Writing: pixels are cut into square tiles, and each tile is encoded by its own
task (a group never exceeds one tile of pixels). Uncompressed tiles all have
the same byte size, so a file's header and tile offsets are known before any
tile is written. Each raster is then streamed to its file by one task, tiles
in order, missing tiles filled with nodata, under a temporary name that is
renamed once the file is complete: a retried task never publishes half a
file. The job returns a manifest with one row per file.

Reading: a first pass reads each file's header (a few kilobytes) and emits one
row per tile or strip with its byte range; those rows are redistributed and a
second pass reads the byte ranges and emits pixel rows. No file is ever held
whole in memory, and files on any file system Arrow can open are read in
parallel.

Tags written: the baseline TIFF tags for tiled images plus ModelPixelScale,
ModelTiepoint, GeoKeyDirectory (projected CRS by EPSG code, pixel-is-area) and
the GDAL nodata tag.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from polder.session import broadcast_if_small, ship_package, spread
from polder.sources.filesystem import open_filesystem

DEFAULT_TILE = 256
# Received files are dealt out to this many tasks for each core.
FILE_TASKS_PER_CORE = 4

# TIFF tag numbers.
IMAGE_WIDTH = 256
IMAGE_LENGTH = 257
BITS_PER_SAMPLE = 258
COMPRESSION = 259
PHOTOMETRIC = 262
STRIP_OFFSETS = 273
SAMPLES_PER_PIXEL = 277
ROWS_PER_STRIP = 278
STRIP_BYTE_COUNTS = 279
PLANAR_CONFIG = 284
TILE_WIDTH = 322
TILE_LENGTH = 323
TILE_OFFSETS = 324
TILE_BYTE_COUNTS = 325
EXTRA_SAMPLES = 338
SAMPLE_FORMAT = 339
MODEL_PIXEL_SCALE = 33550
MODEL_TIEPOINT = 33922
GEO_KEY_DIRECTORY = 34735
GDAL_NODATA = 42113

# TIFF field types: code -> (struct format, size).
FIELD_TYPES = {1: ("B", 1), 2: ("s", 1), 3: ("H", 2), 4: ("I", 4), 11: ("f", 4), 12: ("d", 8), 16: ("Q", 8)}
SHORT, LONG, DOUBLE, ASCII, LONG8 = 3, 4, 12, 2, 16

# Storage types: numpy dtype -> (bits per sample, TIFF sample format).
DTYPES = {
    "uint8": (8, 1),
    "uint16": (16, 1),
    "int16": (16, 2),
    "uint32": (32, 1),
    "int32": (32, 2),
    "float32": (32, 3),
    "float64": (64, 3),
}

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("raster_id", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("bytes", T.LongType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("bands", T.IntegerType()),
    ]
)


def _layout(big: bool) -> tuple[str, str, int]:
    """Formats of an IFD's entry count and of its offsets, and the bytes an entry holds itself."""
    return ("Q", "Q", 8) if big else ("H", "I", 4)


def _ifd(entries: list[tuple[int, int, list]], ifd_offset: int, big: bool = False) -> tuple[bytes, int]:
    """Encode one little-endian IFD at ``ifd_offset``; returns its bytes and end offset."""
    entries = sorted(entries, key=lambda e: e[0])
    n = len(entries)
    count_format, offset_format, room = _layout(big)
    data_start = ifd_offset + struct.calcsize("<" + count_format) + (4 + 2 * room) * n + room
    head = bytearray(struct.pack("<" + count_format, n))
    extra = bytearray()
    for tag, ftype, values in entries:
        fmt, size = FIELD_TYPES[ftype]
        if ftype == ASCII:
            raw = values.encode("ascii") + b"\0"
            count = len(raw)
        else:
            count = len(values)
            raw = struct.pack(f"<{count}{fmt}", *values)
        head += struct.pack("<HH" + offset_format, tag, ftype, count)
        if len(raw) <= room:
            head += raw.ljust(room, b"\0")
        else:
            head += struct.pack("<" + offset_format, data_start + len(extra))
            extra += raw
            if len(extra) % 2:
                extra += b"\0"
    head += struct.pack("<" + offset_format, 0)
    blob = bytes(head + extra)
    return blob, ifd_offset + len(blob)


def header_bytes(width: int, height: int, bands: int, dtype: str, transform: tuple, epsg: int | None,
                 nodata: float | None, tile: int) -> tuple[bytes, int]:
    """Header and IFD of a tiled file; returns the bytes and the size of one tile.

    Files that could pass 4 GiB are laid out as BigTIFF.
    """
    bits, sample_format = DTYPES[dtype]
    a, _b, c, _d, e, f = transform
    tiles_across = -(-width // tile)
    tiles_down = -(-height // tile)
    tile_bytes = tile * tile * bands * bits // 8
    n_tiles = tiles_across * tiles_down
    big = n_tiles * (tile_bytes + 16) + (1 << 16) > 0xFFFFFFFF
    entries = [
        (IMAGE_WIDTH, LONG, [width]),
        (IMAGE_LENGTH, LONG, [height]),
        (BITS_PER_SAMPLE, SHORT, [bits] * bands),
        (COMPRESSION, SHORT, [1]),
        (PHOTOMETRIC, SHORT, [1]),
        (SAMPLES_PER_PIXEL, SHORT, [bands]),
        (PLANAR_CONFIG, SHORT, [1]),
        (TILE_WIDTH, SHORT, [tile]),
        (TILE_LENGTH, SHORT, [tile]),
        (TILE_OFFSETS, LONG8 if big else LONG, [0] * n_tiles),
        (TILE_BYTE_COUNTS, LONG, [tile_bytes] * n_tiles),
        (SAMPLE_FORMAT, SHORT, [sample_format] * bands),
        (MODEL_PIXEL_SCALE, DOUBLE, [float(a), float(-e), 0.0]),
        (MODEL_TIEPOINT, DOUBLE, [0.0, 0.0, 0.0, float(c), float(f), 0.0]),
    ]
    if bands > 1:
        entries.append((EXTRA_SAMPLES, SHORT, [0] * (bands - 1)))
    if epsg:
        entries.append((GEO_KEY_DIRECTORY, SHORT, [1, 1, 0, 3, 1024, 0, 1, 1, 1025, 0, 1, 1, 3072, 0, 1, int(epsg)]))
    if nodata is not None:
        entries.append((GDAL_NODATA, ASCII, repr(float(nodata)) if dtype.startswith("float") else str(int(nodata))))
    # Two passes: the first sizes the IFD, the second fills in the tile offsets.
    start = b"II+\0" + struct.pack("<HHQ", 8, 0, 16) if big else b"II*\0" + struct.pack("<I", 8)
    blob, end = _ifd(entries, len(start), big)
    first = end + (end % 2)
    offsets = [first + i * tile_bytes for i in range(n_tiles)]
    entries = [(t, ft, offsets if t == TILE_OFFSETS else v) for t, ft, v in entries]
    blob, end = _ifd(entries, len(start), big)
    pad = first - end
    return start + blob + b"\0" * pad, tile_bytes


def _encode_tile(pdf: pd.DataFrame, bands: list[str], dtype: str, nodata: float, tile: int) -> pd.DataFrame:
    arr = np.full((tile, tile, len(bands)), nodata, dtype=np.dtype(dtype).newbyteorder("<"))
    oy = pdf["py"].to_numpy() - pdf["ty"].to_numpy() * tile
    ox = pdf["px"].to_numpy() - pdf["tx"].to_numpy() * tile
    for i, b in enumerate(bands):
        values = pdf[b].to_numpy(dtype="float64")
        values = np.where(np.isnan(values), nodata, values)
        arr[oy, ox, i] = values.astype(arr.dtype)
    first = pdf.iloc[0]
    return pd.DataFrame(
        {"raster_id": [first["raster_id"]], "ty": [int(first["ty"])], "tx": [int(first["tx"])], "data": [arr.tobytes()]}
    )


def encode_tiles(pixels: DataFrame, bands: list[str], dtype: str = "uint8", nodata: float = 0,
                 tile: int = DEFAULT_TILE, rows: int | None = None) -> DataFrame:
    """Encode the pixels of every raster into uncompressed tiles ``(raster_id, ty, tx, data)``.

    Given ``rows``, the most pixels there can be, tasks grow in number and not in size.
    """
    ship_package(pixels.sparkSession)
    keyed = pixels.select(
        F.col("raster_id").cast("string").alias("raster_id"),
        F.col("py").cast("int").alias("py"),
        F.col("px").cast("int").alias("px"),
        *[F.col(b).cast("double").alias(b) for b in bands],
    ).withColumn("ty", F.floor(F.col("py") / tile).cast("int")).withColumn("tx", F.floor(F.col("px") / tile).cast("int"))
    if rows is not None:
        keyed = spread(keyed, ["raster_id", "ty", "tx"], rows)
    schema = "raster_id string, ty int, tx int, data binary"
    return keyed.groupBy("raster_id", "ty", "tx").applyInPandas(
        lambda pdf: _encode_tile(pdf, bands, dtype, nodata, tile), schema
    )


def _write_files(batches: Iterator[pd.DataFrame], out_dir: str, dtype: str, nodata: float, tile: int,
                 n_bands: int) -> Iterator[pd.DataFrame]:
    filesystem, base = open_filesystem(out_dir)
    state: dict = {}

    def finish():
        if not state:
            return None
        total = state["tiles_across"] * state["tiles_down"]
        while state["next"] < total:
            state["out"].write(state["blank"])
            state["next"] += 1
        state["out"].close()
        final = f"{base}/{state['name']}"
        filesystem.move(state["tmp"], final)
        info = filesystem.get_file_info(final)
        row = (state["raster_id"], final, int(info.size), state["width"], state["height"], n_bands)
        state.clear()
        return row

    def start(r):
        width, height = int(r["width"]), int(r["height"])
        head, tile_bytes = header_bytes(
            width, height, n_bands, dtype, (r["a"], r["b"], r["c"], r["d"], r["e"], r["f"]),
            None if pd.isna(r["epsg"]) else int(r["epsg"]), nodata, tile,
        )
        name = str(r["name"])
        tmp = f"{base}/.{name}.{uuid.uuid4().hex}.tmp"
        out = filesystem.open_output_stream(tmp)
        out.write(head)
        blank = np.full(tile * tile * n_bands, nodata, dtype=np.dtype(dtype).newbyteorder("<")).tobytes()
        state.update(
            raster_id=r["raster_id"], name=name, tmp=tmp, out=out, blank=blank, next=0, width=width, height=height,
            tiles_across=-(-width // tile), tiles_down=-(-height // tile),
        )

    filesystem.create_dir(base, recursive=True)
    for pdf in batches:
        rows = []
        for r in pdf.to_dict("records"):
            if state.get("raster_id") != r["raster_id"]:
                done = finish()
                if done:
                    rows.append(done)
                start(r)
            index = int(r["ty"]) * state["tiles_across"] + int(r["tx"])
            if index < state["next"]:
                continue
            while state["next"] < index:
                state["out"].write(state["blank"])
                state["next"] += 1
            state["out"].write(r["data"])
            state["next"] += 1
        if rows:
            yield pd.DataFrame(rows, columns=[f.name for f in MANIFEST_SCHEMA])
    done = finish()
    if done:
        yield pd.DataFrame([done], columns=[f.name for f in MANIFEST_SCHEMA])


def write_geotiffs(
    pixels: DataFrame,
    grids: DataFrame,
    out_dir: str,
    bands: list[str],
    dtype: str = "uint8",
    nodata: float = 0,
    tile: int = DEFAULT_TILE,
) -> DataFrame:
    """Write one GeoTIFF per raster now and return the manifest of written files.

    ``pixels`` has ``raster_id, py, px`` and the band columns; ``grids`` has one
    row per raster with ``raster_id, name, width, height, a, b, c, d, e, f,
    epsg`` (``name`` is the file name to publish under ``out_dir``). Pixels
    outside a grid are ignored; unset pixels are ``nodata``.
    """
    if dtype not in DTYPES:
        raise ValueError(f"unsupported storage type {dtype}")
    hdr = grids.select(
        F.col("raster_id").cast("string").alias("raster_id"), "name", "width", "height", "a", "b", "c", "d", "e", "f",
        F.col("epsg").cast("int").alias("epsg"),
    )
    keyed = pixels.withColumn("raster_id", F.col("raster_id").cast("string"))
    bounds = broadcast_if_small(hdr.select("raster_id", F.col("width").alias("_w"), F.col("height").alias("_h")))
    keyed = keyed.join(bounds, "raster_id").where(
        (F.col("py") >= 0) & (F.col("px") >= 0) & (F.col("py") < F.col("_h")) & (F.col("px") < F.col("_w"))
    ).drop("_w", "_h")
    rows = hdr.agg(F.coalesce(F.sum(F.col("width").cast("long") * F.col("height")), F.lit(0))).first()[0]
    tiles = encode_tiles(keyed, bands, dtype, nodata, tile, rows)
    staged = tiles.join(broadcast_if_small(hdr), "raster_id")
    ordered = spread(staged, ["raster_id"], rows).sortWithinPartitions("raster_id", "ty", "tx")
    n = len(bands)
    manifest = ordered.mapInPandas(lambda it: _write_files(it, out_dir, dtype, nodata, tile, n), MANIFEST_SCHEMA)
    # Tiles travel to the writing task in Arrow batches; keep a batch near
    # 64 MB whatever the tile size.
    spark = pixels.sparkSession
    tile_bytes = tile * tile * n * DTYPES[dtype][0] // 8
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    previous = spark.conf.get(key, None)
    spark.conf.set(key, str(max(1, (64 << 20) // tile_bytes)))
    try:
        # A new manifest folder per run: nothing written earlier is replaced.
        manifest_path = f"{out_dir.rstrip('/')}/_manifest-{uuid.uuid4().hex[:12]}"
        manifest.write.parquet(manifest_path)
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)
    return spark.read.schema(MANIFEST_SCHEMA).parquet(manifest_path)


def write_typed_geotiffs(pixels: DataFrame, grids: DataFrame, out_dir: str, bands: list[str]) -> DataFrame:
    """Like ``write_geotiffs``, with each raster's storage type in the column ``dtype`` of ``grids``."""
    written = pixels.sparkSession.createDataFrame([], MANIFEST_SCHEMA)
    # One write for each storage type; there are seven at most.
    for dtype in sorted(r["dtype"] for r in grids.select("dtype").distinct().collect()):
        part = grids.where(F.col("dtype") == dtype)
        ids = broadcast_if_small(part.select("raster_id"))
        written = written.unionByName(write_geotiffs(pixels.join(ids, "raster_id", "left_semi"), part, out_dir, bands, dtype, 0))
    return written


# Reading ---------------------------------------------------------------------

HEADER_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("bands", T.IntegerType()),
        T.StructField("dtype", T.StringType()),
        T.StructField("a", T.DoubleType()),
        T.StructField("b", T.DoubleType()),
        T.StructField("c", T.DoubleType()),
        T.StructField("d", T.DoubleType()),
        T.StructField("e", T.DoubleType()),
        T.StructField("f", T.DoubleType()),
        T.StructField("epsg", T.IntegerType()),
        T.StructField("nodata", T.DoubleType()),
    ]
)

CHUNK_SCHEMA = T.StructType(
    list(HEADER_SCHEMA.fields)
    + [
        T.StructField("little", T.BooleanType()),
        T.StructField("chunk", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("length", T.LongType()),
        T.StructField("row0", T.IntegerType()),
        T.StructField("col0", T.IntegerType()),
        T.StructField("chunk_w", T.IntegerType()),
        T.StructField("chunk_h", T.IntegerType()),
    ]
)

PIXEL_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("py", T.IntegerType()),
        T.StructField("px", T.IntegerType()),
        T.StructField("values", T.ArrayType(T.DoubleType())),
    ]
)


def _read_at(path: str, offset: int, length: int) -> bytes:
    filesystem, p = open_filesystem(path)
    with filesystem.open_input_file(p) as fh:
        return fh.read_at(length, offset)


def parse_header(path: str) -> tuple[dict, list[tuple]]:
    """Header fields of the first image of a TIFF file and its chunks (number, offset, length, row0, col0, w, h)."""
    try:
        header, chunks = header_fields(lambda offset, length: _read_at(path, offset, length))
        if header["planar"]:
            raise ValueError("separate band planes are not supported")
    except ValueError as e:
        raise ValueError(f"{path}: {e}") from None
    return {**header, "path": path}, chunks


def header_fields(read: Callable[[int, int], bytes], probe: int = 1 << 16) -> tuple[dict, list[tuple]]:
    """Header fields and chunks of a TIFF or BigTIFF image behind ``read(offset, length)``.

    With separate band planes, the chunks of the first band come first.
    """
    data = read(0, probe)
    if data[:4] not in (b"II*\0", b"MM\0*", b"II+\0", b"MM\0+"):
        raise ValueError("not a TIFF file")
    e, big = "<" if data[:2] == b"II" else ">", b"+" in data[2:4]
    count_format, offset_format, room = _layout(big)

    def unpack(fmt: str, at: int) -> tuple:
        nonlocal data
        end = at + struct.calcsize(e + fmt)
        if end > len(data):
            data = read(0, max(end, 2 * len(data)))
        return struct.unpack(e + fmt, data[at:end])

    ifd = unpack(offset_format, 8 if big else 4)[0]
    n = unpack(count_format, ifd)[0]
    tags = {}
    for i in range(n):
        at = ifd + struct.calcsize(e + count_format) + (4 + 2 * room) * i
        tag, ftype, count = unpack("HH" + offset_format, at)
        if ftype not in FIELD_TYPES:
            continue
        fmt, size = FIELD_TYPES[ftype]
        at += 4 + room
        if size * count > room:
            at = unpack(offset_format, at)[0]
        values = unpack(f"{count}{fmt}", at)
        tags[tag] = values[0].rstrip(b"\0").decode("ascii", "replace") if ftype == ASCII else list(values)
    if tags.get(COMPRESSION, [1])[0] != 1:
        raise ValueError("compressed TIFF is not supported")
    if not {IMAGE_WIDTH, IMAGE_LENGTH} <= tags.keys() or not {TILE_OFFSETS, STRIP_OFFSETS} & tags.keys():
        raise ValueError("no image in the file")
    width, height = tags[IMAGE_WIDTH][0], tags[IMAGE_LENGTH][0]
    bands = tags.get(SAMPLES_PER_PIXEL, [1])[0]
    bits = tags.get(BITS_PER_SAMPLE, [8])[0]
    fmt = tags.get(SAMPLE_FORMAT, [1])[0]
    dtype = next((k for k, v in DTYPES.items() if v == (bits, fmt)), None)
    if not dtype:
        raise ValueError(f"samples of {bits} bits in format {fmt} are not supported")
    scale = tags.get(MODEL_PIXEL_SCALE, [1.0, 1.0, 0.0])
    tie = tags.get(MODEL_TIEPOINT, [0.0, 0.0, 0.0, 0.0, 0.0, 0.0])
    a, e_ = scale[0], -scale[1]
    c = tie[3] - tie[0] * a
    f = tie[4] - tie[1] * e_
    epsg = None
    keys = tags.get(GEO_KEY_DIRECTORY)
    if keys:
        for k in range(keys[3]):
            key_id, loc, _cnt, val = keys[4 + 4 * k: 8 + 4 * k]
            if key_id == 3072 and loc == 0:
                epsg = val
    nodata = tags.get(GDAL_NODATA)
    header = {
        "width": width, "height": height, "bands": bands, "dtype": dtype,
        "a": float(a), "b": 0.0, "c": float(c), "d": 0.0, "e": float(e_), "f": float(f),
        "epsg": epsg, "nodata": float(nodata) if nodata not in (None, "") else None, "little": e == "<",
        "planar": bands > 1 and tags.get(PLANAR_CONFIG, [1])[0] == 2,
    }
    chunks = []
    if TILE_OFFSETS in tags:
        tw, th = tags[TILE_WIDTH][0], tags[TILE_LENGTH][0]
        across, down = -(-width // tw), -(-height // th)
        for i, (off, ln) in enumerate(zip(tags[TILE_OFFSETS], tags[TILE_BYTE_COUNTS])):
            place = i % (across * down)
            chunks.append((i, off, ln, (place // across) * th, (place % across) * tw, tw, th))
    else:
        rps = min(height, tags.get(ROWS_PER_STRIP, [height])[0])
        for i, (off, ln) in enumerate(zip(tags[STRIP_OFFSETS], tags[STRIP_BYTE_COUNTS])):
            row0 = i % -(-height // rps) * rps
            chunks.append((i, off, ln, row0, 0, width, min(rps, height - row0)))
    return header, chunks


def _chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = []
        for path in pdf["path"]:
            header, chunks = parse_header(path)
            for ch in chunks:
                out.append({**header, "chunk": ch[0], "offset": ch[1], "length": ch[2], "row0": ch[3], "col0": ch[4],
                            "chunk_w": ch[5], "chunk_h": ch[6]})
        if out:
            yield pd.DataFrame(out, columns=[f.name for f in CHUNK_SCHEMA])


def _decode(batches: Iterator[pd.DataFrame], skip_nodata: bool) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for r in pdf.to_dict("records"):
            if not r["length"]:
                continue
            raw = _read_at(r["path"], int(r["offset"]), int(r["length"]))
            dt = np.dtype(r["dtype"]).newbyteorder("<" if r["little"] else ">")
            cw, ch, nb = int(r["chunk_w"]), int(r["chunk_h"]), int(r["bands"])
            arr = np.frombuffer(raw, dtype=dt, count=cw * ch * nb).reshape(ch, cw, nb)
            rows, cols = np.mgrid[0:ch, 0:cw]
            py = rows + int(r["row0"])
            px = cols + int(r["col0"])
            keep = (py < int(r["height"])) & (px < int(r["width"]))
            if skip_nodata and r["nodata"] is not None and not pd.isna(r["nodata"]):
                keep &= ~np.all(arr == r["nodata"], axis=2)
            vals = arr[keep].astype("float64")
            yield pd.DataFrame(
                {"path": r["path"], "py": py[keep].astype("int32"), "px": px[keep].astype("int32"),
                 "values": list(vals)}
            )


def read_geotiff_chunks(paths: DataFrame) -> DataFrame:
    """One row per tile or strip of every file in ``paths`` (column ``path``), with its header."""
    ship_package(paths.sparkSession)
    return paths.select("path").mapInPandas(_chunks, CHUNK_SCHEMA)


def read_geotiff_headers(paths: DataFrame) -> DataFrame:
    """One header row per file: size, bands, storage type, transform, CRS and nodata."""
    return read_geotiff_chunks(paths).where(F.col("chunk") == 0).select(*HEADER_SCHEMA.fieldNames())


def read_geotiff_pixels(paths: DataFrame, skip_nodata: bool = False, partitions: int | None = None,
                        bands: list[int] | None = None) -> DataFrame:
    """Pixel rows ``(path, py, px, values)`` of every file, chunks read in parallel.

    ``bands`` (1-based) keeps only those bands, in that order. Pixels whose
    bands all hold the nodata value are left out with ``skip_nodata``.
    """
    chunks = read_geotiff_chunks(paths)
    n = partitions or paths.sparkSession.sparkContext.defaultParallelism
    pixels = chunks.repartition(n, "path", "chunk").mapInPandas(lambda it: _decode(it, skip_nodata), PIXEL_SCHEMA)
    if bands:
        pixels = pixels.withColumn("values", F.array(*[F.col("values")[b - 1] for b in bands]))
    return pixels


# Files whose bytes are in a table ----------------------------------------------

RECEIVED_SCHEMA = (
    "file_id long, kind string, file_name string, reason string, width int, height int, bands int, dtype string, "
    "a double, b double, c double, d double, e double, f double, epsg int, nodata double"
)


def _received_header(content: bytes | None) -> tuple[dict, list[tuple], str | None]:
    """Header and chunks of a received file, or why it cannot be read."""
    if not content:
        return {}, [], "missing" if content is None else "empty"
    try:
        h, chunks = header_fields(lambda offset, length: content[offset : offset + length])
    except ValueError as e:
        return {}, [], str(e)
    except struct.error:
        return {}, [], "truncated"
    sample = DTYPES[h["dtype"]][0] // 8 * (1 if h["planar"] else h["bands"])
    if any(length and offset + max(length, w * rows * sample) > len(content) for _, offset, length, _, _, w, rows in chunks):
        return {}, [], "truncated"
    return h, chunks, None


def received_headers(files: DataFrame) -> DataFrame:
    """One row for each received file (``file_id, kind, file_name, content``): its grid, or the reason why it cannot be read."""
    ship_package(files.sparkSession)
    names = [c.split()[0] for c in RECEIVED_SCHEMA.split(", ")]

    def explain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for r in pdf.itertuples(index=False):
                h, _, reason = _received_header(r.content)
                rows.append({**h, "file_id": r.file_id, "kind": r.kind, "file_name": r.file_name, "reason": reason})
            yield pd.DataFrame(rows, columns=names, dtype="object")

    return files.select("file_id", "kind", "file_name", "content").mapInPandas(explain, RECEIVED_SCHEMA)


def _received_image(content: bytes, h: dict, chunks: list[tuple]) -> np.ndarray:
    """All samples of a file by row, column and band; chunks that were never written are 0."""
    stored = np.dtype(h["dtype"]).newbyteorder("<" if h["little"] else ">")
    image = np.zeros((h["height"], h["width"], h["bands"]), h["dtype"])
    planes, depth = (h["bands"], 1) if h["planar"] else (1, h["bands"])
    for i, offset, length, row0, col0, w, rows in chunks:
        if length:
            first = i // (len(chunks) // planes)
            part = image[row0 : row0 + rows, col0 : col0 + w, first : first + depth]
            part[...] = np.frombuffer(content, stored, w * rows * depth, offset).reshape(rows, w, depth)[: part.shape[0], : part.shape[1]]
    return image


def received_pixels(files: DataFrame, names: list[str], block: int = 1 << 18) -> DataFrame:
    """Pixels ``(raster_id, py, px, <names>)`` of the readable received files with ``len(names)`` whole-number bands.

    ``raster_id`` is the file's id. Pixels without data are kept. The files are
    dealt out first: a table of files is small for the pixels it holds, so few
    tasks would read it, and decode and use all pixels.
    """
    ship_package(files.sparkSession)
    tasks = FILE_TASKS_PER_CORE * files.sparkSession.sparkContext.defaultParallelism

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for file_id, content in pdf.itertuples(index=False):
                h, chunks, reason = _received_header(content)
                if reason or h["bands"] != len(names):
                    continue
                image = _received_image(content, h, chunks)
                lines = max(1, block // max(1, h["width"]))
                for top in range(0, h["height"], lines):
                    part = image[top : top + lines]
                    py, px = np.divmod(np.arange(part.shape[0] * part.shape[1]), h["width"])
                    bands = {n: part[..., i].ravel().astype("int32") for i, n in enumerate(names)}
                    yield pd.DataFrame({"raster_id": file_id, "py": py + top, "px": px, **bands})

    schema = "raster_id long, py int, px int, " + ", ".join(f"{n} int" for n in names)
    return files.select("file_id", "content").repartition(tasks, "file_id").mapInPandas(decode, schema)
