"""Outlines and trees against plain Python on small grids, and the files written for them."""

from __future__ import annotations

import json
import os
import random
from collections import defaultdict

import pytest
from datasets import data_dir

from polder.operators.outlines import outlines
from polder.operators.patches import connected_labels
from polder.operators.trees import trees
from polder.plans import vegetation

GRID = "tile_id long, cx long, cy long"


def groups(cells: set) -> list[set]:
    """Cells that share sides, directly or through others."""
    left, found = set(cells), []
    while left:
        group, queue = set(), [left.pop()]
        while queue:
            x, y = queue.pop()
            group.add((x, y))
            near = {(x + 1, y), (x - 1, y), (x, y + 1), (x, y - 1)} & left
            left -= near
            queue += near
        found.append(group)
    return found


def trace(group: set) -> list[list]:
    """Rings of one group, side by side: walk with the group on the left, and turn right where there is a choice."""
    sides = defaultdict(list)
    for x, y in group:
        for a, b, beside in (
            ((x, y), (x + 1, y), (x, y - 1)),
            ((x + 1, y), (x + 1, y + 1), (x + 1, y)),
            ((x + 1, y + 1), (x, y + 1), (x, y + 1)),
            ((x, y + 1), (x, y), (x - 1, y)),
        ):
            if beside not in group:
                sides[a].append(b)
    rings = []
    while any(sides.values()):
        start = min(a for a in sides if sides[a])
        ring, here, way = [start], start, None
        while way is None or here != start:
            ways = {(b[0] - here[0], b[1] - here[1]): b for b in sides[here]}
            order = [(way[1], -way[0]), way, (-way[1], way[0])] if way else sorted(ways)
            way = next(w for w in order if w in ways)
            sides[here].remove(ways[way])
            here = ways[way]
            ring.append(here)
        turns = [b for a, b, c in zip(ring[-2:-1] + ring, ring, ring[1:]) if (b[0] - a[0], b[1] - a[1]) != (c[0] - b[0], c[1] - b[1])]
        rings.append([(x - 0.5, y - 0.5) for x, y in [*turns, turns[0]]])
    return sorted(rings, key=lambda r: (twice_area(r) < 0, r[0]))


def twice_area(ring: list) -> float:
    return sum(a[0] * b[1] - b[0] * a[1] for a, b in zip(ring, ring[1:], strict=False))


@pytest.mark.parametrize("seed,share", [(1, 0.5), (2, 0.65), (3, 0.8)])
def test_outlines_equal_traced_ones_across_blocks(spark, scratch, seed, share):
    rng = random.Random(seed)
    cells = {t: {(x, y) for x in range(-9, 16) for y in range(-9, 16) if rng.random() < share} for t in (1, 2)}
    cells[3] = {(0, 0), (1, 1)}  # touch at a corner only
    table = spark.createDataFrame([(t, *c) for t, group in cells.items() for c in group], GRID)
    got = outlines(connected_labels(table, f"{scratch}/labels", block=4, corners=False), block=4)
    have = {(r.tile_id, r.px, r.py): [[tuple(p) for p in ring] for ring in r.rings] for r in got.collect()}
    assert have == {(t, *min(g)): trace(g) for t in cells for g in groups(cells[t])}
    for (tile, *name), rings in have.items():
        assert all(len(set(ring)) == len(ring) - 1 for ring in rings)
        assert sum(map(twice_area, rings)) / 2 == next(len(g) for g in groups(cells[tile]) if tuple(name) in g)


def test_trees_equal_plain_climbing(spark, scratch):
    rng = random.Random(4)
    canopy = {(x, y): float(rng.randrange(2, 9)) for x in range(-20, 20) for y in range(-20, 20) if rng.random() < 0.8}
    canopy |= {(100 + i, 5): 2.0 + i for i in range(40)}  # a slope across many blocks

    def top(cell):
        x, y = cell
        near = [(x + dx, y + dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1) if (x + dx, y + dy) in canopy]
        best = min(near, key=lambda c: (-canopy[c], c))
        return cell if best == cell else top(best)

    crowns = defaultdict(list)
    for cell in canopy:
        crowns[top(cell)].append(canopy[cell])
    table = spark.createDataFrame([(*c, h) for c, h in canopy.items()], "cx long, cy long, height double")
    got = {(r.cx, r.cy): (r.height, r.crown_cells, r.mean_height) for r in trees(table, scratch, block=4).collect()}
    assert got == {c: (canopy[c], len(h), pytest.approx(sum(h) / len(h))) for c, h in crowns.items()}
    assert trees(table.limit(0), f"{scratch}/none").count() == 0


def layers(folder: str) -> list[dict]:
    read = [json.load(open(os.path.join(folder, f), encoding="utf-8")) for f in os.listdir(folder) if f.endswith(".geojson")]
    assert read and all(c["crs"]["properties"]["name"] == "urn:ogc:def:crs:EPSG::28992" for c in read)
    return [f for c in read for f in c["features"]]


@pytest.mark.parametrize("job,cells", [(vegetation.vegetation_outlines, "cells"), (vegetation.tree_inventory, "crown_cells")])
def test_layers_hold_every_row(spark, scratch, job, cells):
    rows = job(spark, data_dir("sf0.001"), out=scratch).collect()
    written = layers(f"{scratch}/layers")
    assert sorted(f["properties"][cells] for f in written) == sorted(r[cells] for r in rows)
