"""Outlines of connected groups of cells, as rings of corner points.

Whether an outline turns at a corner of the cell grid follows from the four
cells around it, so blocks of cells find their corners on their own. Along a
grid line, each side of an outline runs from one corner to the next one that
ends a side in the same direction. Pairing them up in order links the corners
into rings, however many blocks an outline crosses.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polder.operators.patches import DEFAULT_BLOCK
from polder.session import ship_package

PARTS = 64  # groups of polygons that each sheet is divided into
_STEPS = np.array([(1, 0), (0, 1), (-1, 0), (0, -1)])  # east, north, west, south

_CORNERS = "tile_id long, px long, py long, x long, y long, way_in int, way_out int"
_RINGS = "tile_id long, px long, py long, rings array<array<struct<x:double,y:double>>>"


def _turns(sw: np.ndarray, se: np.ndarray, nw: np.ndarray, ne: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, int, int]]:
    """Where outlines turn, given the polygon of the four cells around each corner (0 for none).

    Outlines keep their polygon on the left. Where one polygon meets itself at a
    corner only, they turn right, which leaves two rings that each pass once.
    """
    out = [np.where(beside == 0, own, 0) for own, beside in ((ne, se), (nw, ne), (sw, nw), (se, sw))]
    into = [np.where(beside == 0, own, 0) for own, beside in ((nw, sw), (sw, se), (se, ne), (ne, nw))]
    turns = []
    for way, own in enumerate(into):
        right = (own > 0) & (own == out[way - 1])
        left = (own > 0) & (own == out[(way + 1) % 4]) & ~right
        turns += [(right, own, way, (way - 1) % 4), (left, own, way, (way + 1) % 4)]
    return turns


def corners(labels: DataFrame, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Corners of the outlines of labelled cells ``(tile_id, cx, cy, px, py)``.

    Corner ``(x, y)`` is the south-west one of cell ``(x, y)``. Each block also
    gets the cells along its western and southern side.
    """

    def find(key: tuple, cells: pa.Table) -> pa.Table:
        tile, west, south = key[0].as_py(), key[1].as_py() * block, key[2].as_py() * block
        cx, cy, px, py = (cells[c].to_numpy() for c in ("cx", "cy", "px", "py"))
        names, polygon = np.unique(np.stack([px, py], 1), axis=0, return_inverse=True)
        grid = np.zeros((block + 1, block + 1), np.int64)
        grid[cx - west + 1, cy - south + 1] = polygon.ravel() + 1
        found = []
        for here, own, way_in, way_out in _turns(grid[:-1, :-1], grid[1:, :-1], grid[:-1, 1:], grid[1:, 1:]):
            x, y = np.nonzero(here)
            name = names[own[here] - 1]
            ways = np.full((len(x), 2), (way_in, way_out))
            found.append(np.column_stack([np.full(len(x), tile), name, x + west, y + south, ways]))
        columns = np.concatenate(found).T
        kinds = [pa.int64()] * 5 + [pa.int32()] * 2
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=[c.split()[0] for c in _CORNERS.split(", ")])

    ship_package(labels.sparkSession)

    def number(c: str, step: int) -> str:
        return f"floor(({c} + {step}) / {block})"

    blocks = ", ".join(f"struct({number('cx', dx)} as bx, {number('cy', dy)} as by)" for dx in (0, 1) for dy in (0, 1))
    spread = labels.select("tile_id", "cx", "cy", "px", "py", F.expr(f"inline(array_distinct(array({blocks})))"))
    return spread.groupBy("tile_id", "bx", "by").applyInArrow(find, _CORNERS)


def link_rings(polygon: np.ndarray, xy: np.ndarray, way_in: np.ndarray, way_out: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Corners in the order of their rings, and the ring of each, for corners sorted by polygon, x and y.

    A ring is named by its first corner. Rings that keep their inside on the left
    come first in each polygon.
    """
    n = len(polygon)
    following = np.empty(n, np.int64)
    for way, step in enumerate(_STEPS):
        along, line = xy @ step, xy @ np.abs(step[::-1])
        starts, ends = np.flatnonzero(way_out == way), np.flatnonzero(way_in == way)
        starts, ends = (i[np.lexsort((along[i], line[i], polygon[i]))] for i in (starts, ends))
        following[starts] = ends
    ring, jump = np.arange(n), following
    for _ in range(n.bit_length()):
        ring, jump = np.minimum(ring, ring[jump]), jump[jump]
    # steps left to the ring's first corner, doubling the reach each time
    first = ring == np.arange(n)
    left, jump = np.where(first, 0, 1), np.where(first, ring, following)
    for _ in range(n.bit_length()):
        left, jump = left + left[jump], jump[jump]
    area = np.bincount(ring, xy[:, 0] * xy[following, 1] - xy[following, 0] * xy[:, 1], n)
    order = np.lexsort((np.where(first, -n, -left), ring, area[ring] < 0, polygon))
    return order, ring[order]


def _polygons(corners: pa.Table) -> pa.Table:
    table = np.column_stack([corners[c].to_numpy() for c in ("px", "py", "x", "y", "way_in", "way_out")])
    table = table[np.lexsort((table[:, 3], table[:, 2], table[:, 1], table[:, 0]))]
    names, polygon = np.unique(table[:, :2], axis=0, return_inverse=True)
    polygon = polygon.ravel()
    order, ring = link_rings(polygon, table[:, 2:4] - table[0, 2:4], table[:, 4], table[:, 5])
    begins = np.flatnonzero(np.diff(ring, prepend=-1))
    sizes = np.diff(begins, append=len(ring))
    closed = np.insert(order, begins + sizes, order[begins])
    points = table[closed, 2:4] - 0.5
    rings = pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(sizes + 1)]).astype(np.int32),
        pa.StructArray.from_arrays([pa.array(points[:, 0]), pa.array(points[:, 1])], ["x", "y"]),
    )
    parts = np.searchsorted(polygon[order[begins]], np.arange(len(names) + 1)).astype(np.int32)
    tile = pa.array(np.full(len(names), corners["tile_id"][0].as_py()))
    return pa.table(
        [tile, pa.array(names[:, 0].copy()), pa.array(names[:, 1].copy()), pa.ListArray.from_arrays(parts, rings)],
        names=["tile_id", "px", "py", "rings"],
    )


def outlines(labels: DataFrame, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Rings around each group of labelled cells: ``(tile_id, px, py, rings)``.

    The outer ring comes first and runs counterclockwise, holes follow by their
    first point and run clockwise. A ring starts at its lowest x, then y, and is
    closed. A task holds the corners of a 64th of a sheet's polygons, and never
    less than one polygon.
    """
    part = F.pmod(F.xxhash64("px", "py"), F.lit(PARTS))
    return corners(labels, block).groupBy("tile_id", part.alias("part")).applyInArrow(_polygons, _RINGS)
