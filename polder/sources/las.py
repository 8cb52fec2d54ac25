"""Uncompressed LAS point files (versions 1.0 to 1.4) as a Spark source.

A first pass reads each file's public header block and emits one row per
range of point records; the ranges are redistributed and a second pass reads
each byte range and decodes it with NumPy into point rows. Coordinates are
``integer * scale + offset``. Point data record formats 0 to 10 are read (only
the fields the point table keeps). Compressed LAZ files are reported with a
reason instead of being decoded.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from polder import schemas
from polder.session import ship_package
from polder.sources.geotiff import _read_at

# Records per decoding task.
DEFAULT_RECORDS_PER_RANGE = 1_000_000

RANGE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("file_id", T.LongType()),
        T.StructField("tile_id", T.LongType()),
        T.StructField("format", T.IntegerType()),
        T.StructField("record_length", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("records", T.LongType()),
        T.StructField("scale", T.ArrayType(T.DoubleType())),
        T.StructField("origin", T.ArrayType(T.DoubleType())),
        T.StructField("error", T.StringType()),
    ]
)


def parse_header(path: str) -> dict:
    """Point format, record length, point offset, count, scales and offsets of one LAS file."""
    return header_fields(_read_at(path, 0, 375), path)


def header_fields(head: bytes, path: str) -> dict:
    """The same, from the first bytes of a file."""
    if head[:4] != b"LASF" or len(head) < 227:
        raise ValueError(f"{path}: not a LAS file")
    major, minor = head[24], head[25]
    offset_to_points = struct.unpack("<I", head[96:100])[0]
    fmt_byte = head[104]
    record_length = struct.unpack("<H", head[105:107])[0]
    legacy_count = struct.unpack("<I", head[107:111])[0]
    scale = list(struct.unpack("<3d", head[131:155]))
    origin = list(struct.unpack("<3d", head[155:179]))
    count = legacy_count
    if (major, minor) >= (1, 4) and len(head) >= 255:
        count = struct.unpack("<Q", head[247:255])[0] or legacy_count
    return {
        "format": fmt_byte & 0x3F,
        "compressed": bool(fmt_byte & 0xC0),
        "record_length": record_length,
        "offset": offset_to_points,
        "count": count,
        "scale": scale,
        "origin": origin,
    }


def _ranges(batches: Iterator[pd.DataFrame], per_range: int) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = []
        for r in pdf.to_dict("records"):
            base = {"path": r["path"], "file_id": r["file_id"], "tile_id": r["tile_id"]}
            try:
                h = parse_header(r["path"])
            except (OSError, ValueError) as exc:
                out.append({**base, "format": None, "record_length": None, "offset": None, "records": None,
                            "scale": None, "origin": None, "error": str(exc)[:500]})
                continue
            if h["compressed"]:
                out.append({**base, "format": h["format"], "record_length": h["record_length"], "offset": None,
                            "records": None, "scale": None, "origin": None, "error": "compressed (LAZ)"})
                continue
            for start in range(0, h["count"], per_range):
                n = min(per_range, h["count"] - start)
                out.append({**base, "format": h["format"], "record_length": h["record_length"],
                            "offset": h["offset"] + start * h["record_length"], "records": n,
                            "scale": h["scale"], "origin": h["origin"], "error": None})
        if out:
            yield pd.DataFrame(out, columns=[f.name for f in RANGE_SCHEMA])


def _points(data: bytes, r: dict) -> pd.DataFrame:
    """Point rows of ``records`` records that follow each other in ``data``."""
    n, length, fmt = int(r["records"]), int(r["record_length"]), int(r["format"])
    raw = np.frombuffer(data, dtype=np.uint8, count=n * length).reshape(n, length)
    xyz = raw[:, 0:12].copy().view("<i4").reshape(n, 3).astype("float64")
    scale, origin = np.asarray(r["scale"]), np.asarray(r["origin"])
    coords = xyz * scale + origin
    intensity = raw[:, 12:14].copy().view("<u2").reshape(n).astype("int32")
    if fmt >= 6:
        returns = raw[:, 14]
        ret, nret = returns & 0x0F, returns >> 4
        cls = raw[:, 16].astype("int32")
        gps = raw[:, 22:30].copy().view("<f8").reshape(n)
    else:
        returns = raw[:, 14]
        ret, nret = returns & 0x07, (returns >> 3) & 0x07
        cls = (raw[:, 15] & 0x1F).astype("int32")
        gps = raw[:, 20:28].copy().view("<f8").reshape(n) if fmt in (1, 3, 4, 5) else np.full(n, np.nan)
    for i, sc in enumerate(scale):
        # Scales that are powers of ten give back exactly the decimal
        # coordinates the file was written from.
        digits = -np.log10(sc)
        if sc > 0 and abs(digits - round(digits)) < 1e-9 and 0 <= round(digits) <= 12:
            coords[:, i] = np.round(coords[:, i], int(round(digits)))
    gps_col = pd.Series(gps, dtype="Float64")
    gps_col[np.isnan(gps)] = pd.NA
    return pd.DataFrame(
        {
            "file_id": np.full(n, r["file_id"], dtype="int64"),
            "tile_id": np.full(n, r["tile_id"], dtype="int64"),
            "x": coords[:, 0],
            "y": coords[:, 1],
            "z": coords[:, 2],
            "classification": cls,
            "intensity": intensity,
            "return_number": ret.astype("int32"),
            "number_of_returns": nret.astype("int32"),
            "gps_time": gps_col,
        }
    )


def _decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for r in pdf.to_dict("records"):
            yield _points(_read_at(r["path"], int(r["offset"]), int(r["records"]) * int(r["record_length"])), r)


def _received_header(content: bytes | None, name: str) -> tuple[dict | None, str | None]:
    """The header of a file held in memory, or the reason why it cannot be read."""
    if not content:
        return None, "missing" if content is None else "empty"
    try:
        h = header_fields(content[:375], name)
    except (ValueError, struct.error):
        return None, "truncated" if content[:4] == b"LASF" else "not a LAS file"
    if h["compressed"]:
        return None, "compressed (LAZ)"
    if len(content) < h["offset"] + h["count"] * h["record_length"]:
        return None, "truncated"
    return h, None


def read_received_points(files: DataFrame, records_per_range: int = DEFAULT_RECORDS_PER_RANGE) -> DataFrame:
    """Points of files whose bytes are in a table (``file_id, file_name, content``).

    Every file is a map sheet of its own. Files that ``unreadable_received``
    lists give no points.
    """
    ship_package(files.sparkSession)

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for file_id, name, content in pdf.itertuples(index=False):
                h, _ = _received_header(content, name)
                for start in range(0, h["count"] if h else 0, records_per_range):
                    n, at = min(records_per_range, h["count"] - start), h["offset"] + start * h["record_length"]
                    r = {**h, "records": n, "file_id": file_id, "tile_id": file_id}
                    yield _points(content[at : at + n * h["record_length"]], r)

    return files.select("file_id", "file_name", "content").mapInPandas(decode, schemas.LIDAR_POINTS)


def unreadable_received(files: DataFrame) -> DataFrame:
    """Received files that cannot be read, with the reason: (file_id, file_name, reason)."""
    ship_package(files.sparkSession)

    def explain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            reasons = [_received_header(c, n)[1] for c, n in zip(pdf["content"], pdf["file_name"], strict=True)]
            yield pdf[["file_id", "file_name"]].assign(reason=pd.Series(reasons, index=pdf.index, dtype="object"))

    told = files.select("file_id", "file_name", "content").mapInPandas(explain, "file_id long, file_name string, reason string")
    return told.where(F.col("reason").isNotNull())


def received_extents(files: DataFrame, records_per_range: int = DEFAULT_RECORDS_PER_RANGE) -> DataFrame:
    """Number of points of each received file and the extremes of their coordinates, or why it cannot be read."""
    ship_package(files.sparkSession)
    kind = "file_id long, reason string, items long, min_x double, min_y double, max_x double, max_y double"

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for file_id, name, content in pdf.itertuples(index=False):
                h, reason = _received_header(content, name)
                least, most = [], []
                for start in range(0, h["count"] if h else 0, records_per_range):
                    n, at = min(records_per_range, h["count"] - start), h["offset"] + start * h["record_length"]
                    part = _points(content[at : at + n * h["record_length"]], {**h, "records": n, "file_id": 0, "tile_id": 0})
                    least.append(part[["x", "y"]].min())
                    most.append(part[["x", "y"]].max())
                sides = [*np.min(least, axis=0), *np.max(most, axis=0)] if least else [None] * 4
                rows.append([file_id, reason, h["count"] if h else None, *sides])
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in kind.split(", ")], dtype="object")

    return files.select("file_id", "file_name", "content").mapInPandas(measure, kind)


def point_ranges(files: DataFrame, records_per_range: int = DEFAULT_RECORDS_PER_RANGE) -> DataFrame:
    """One row per range of point records of every file (``path, file_id, tile_id``); errors listed."""
    ship_package(files.sparkSession)
    return files.select("path", "file_id", "tile_id").mapInPandas(
        lambda it: _ranges(it, records_per_range), RANGE_SCHEMA
    )


def read_points(files: DataFrame, records_per_range: int = DEFAULT_RECORDS_PER_RANGE,
                partitions: int | None = None, skip_unreadable: bool = False) -> DataFrame:
    """Decode every listed LAS file into the point table, ranges read in parallel.

    A file that cannot be read stops the job with its path and the reason. With
    ``skip_unreadable`` the others are read; list those left out with
    ``unreadable_files``.
    """
    ranges = point_ranges(files, records_per_range)
    readable = F.col("error").isNull()
    if not skip_unreadable:
        message = F.concat(F.lit("cannot read "), F.col("path"), F.lit(": "), F.col("error"))
        readable = F.when(readable, F.lit(True)).otherwise(F.raise_error(message).cast("boolean"))
    ranges = ranges.where(readable)
    n = partitions or files.sparkSession.sparkContext.defaultParallelism
    return ranges.repartition(n, "path", "offset").mapInPandas(_decode, schemas.LIDAR_POINTS)


def unreadable_files(files: DataFrame) -> DataFrame:
    """Files that could not be decoded, with the reason."""
    return point_ranges(files).where(F.col("error").isNotNull()).select("path", "file_id", "tile_id", "error")
