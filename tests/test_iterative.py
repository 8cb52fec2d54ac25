"""Gap filling and connected patches against straightforward Python versions."""

from __future__ import annotations

import random
import statistics

from polder.operators.gapfill import fill_gaps
from polder.operators.patches import patches


def _brute_fill(cells):
    values = dict(cells)
    passes = {k: 0 for k, v in values.items() if v is not None}
    p = 0
    while True:
        p += 1
        start = dict(values)
        changed = False
        for (t, x, y), v in start.items():
            if v is not None:
                continue
            around = [start.get((t, x + dx, y + dy)) for dx in (-1, 0, 1) for dy in (-1, 0, 1) if (dx, dy) != (0, 0)]
            known = [a for a in around if a is not None]
            if known:
                values[(t, x, y)] = statistics.median(known)
                passes[(t, x, y)] = p
                changed = True
        if not changed or all(v is not None for v in values.values()):
            return values, passes


def _grid(seed, n=14):
    rnd = random.Random(seed)
    cells = {}
    for t in (1, 2):
        for x in range(n):
            for y in range(n):
                if rnd.random() < 0.15:
                    continue  # absent cell
                v = None if (4 <= x <= 9 and 3 <= y <= 10) or rnd.random() < 0.2 else round(rnd.uniform(-1, 20), 2)
                cells[(t, x, y)] = v
    cells[(1, 40, 40)] = None  # isolated: no neighbour, stays missing
    return cells


def test_fill_matches_brute_force(spark, scratch):
    cells = _grid(3)
    df = spark.createDataFrame([(t, x, y, v) for (t, x, y), v in cells.items()], "tile_id long, cx long, cy long, height double")
    got = {(r.tile_id, r.cx, r.cy): (r.height, r.fill_pass) for r in fill_gaps(df, "height", f"{scratch}/fill").collect()}
    want_v, want_p = _brute_fill(cells)
    assert set(got) == set(cells)
    for k, (v, p) in got.items():
        if want_v[k] is None:
            assert v is None and p is None
        else:
            assert abs(v - want_v[k]) < 1e-9 and p == want_p[k]
    assert got[(1, 40, 40)] == (None, None)


def test_fill_resumes_from_written_passes(spark, scratch):
    cells = _grid(5)
    df = spark.createDataFrame([(t, x, y, v) for (t, x, y), v in cells.items()], "tile_id long, cx long, cy long, height double")
    work = f"{scratch}/fill"
    fill_gaps(df, "height", work, max_passes=1).count()
    resumed = {(r.tile_id, r.cx, r.cy): r.height for r in fill_gaps(df, "height", work).collect()}
    full = {(r.tile_id, r.cx, r.cy): r.height for r in fill_gaps(df, "height", f"{scratch}/again").collect()}
    assert resumed == full


def _brute_patches(cells):
    seen, out = set(), {}
    for k in cells:
        if k in seen:
            continue
        stack, comp = [k], []
        seen.add(k)
        while stack:
            t, x, y = stack.pop()
            comp.append((t, x, y))
            for dx in (-1, 0, 1):
                for dy in (-1, 0, 1):
                    n = (t, x + dx, y + dy)
                    if n in cells and n not in seen:
                        seen.add(n)
                        stack.append(n)
        name = min(comp)
        out[name] = (len(comp), max(cells[c] for c in comp))
    return out


def test_patches_match_brute_force_across_blocks(spark, scratch):
    rnd = random.Random(11)
    cells = {}
    for t in (1, 2):
        for x in range(-6, 25):
            for y in range(-6, 25):
                if rnd.random() < 0.45:
                    cells[(t, x, y)] = round(rnd.uniform(2, 30), 2)
    df = spark.createDataFrame([(t, x, y, v) for (t, x, y), v in cells.items()], "tile_id long, cx long, cy long, height double")
    got = {
        (r.tile_id, r.patch_cx, r.patch_cy): (r.cells, r.max_height)
        for r in patches(df, "height", f"{scratch}/p", block=4).collect()
    }
    assert got == _brute_patches(cells)
