"""Region parsing, conversion, areas and point-in-region joins."""

from __future__ import annotations

import json
import random

import pytest
from datasets import data_dir

from polder.operators.regions import (
    _block_rings,
    _decided_blocks,
    region_area,
    region_block_edges,
    region_boxes,
    to_grid_crs,
    touched_blocks,
    within_regions,
)
from polder.plans.points import cells_from_points
from polder.plans import regions as jobs
from polder.sources.regions import parse_regions, unreadable_regions

RD = {"type": "name", "properties": {"name": "urn:ogc:def:crs:EPSG::28992"}}

# Outlines made up for the tests: a concave polygon with a hole (rings closed),
# and a two-part multipolygon with an unclosed ring and a third ordinate.
OUTER = [(10.0, 5.0), (100.0, 10.0), (90.0, 44.0), (50.0, 25.0), (15.0, 40.0), (10.0, 5.0)]
HOLE = [(25.0, 12.0), (35.0, 12.0), (35.0, 20.0), (25.0, 20.0), (25.0, 12.0)]
MULTI = [
    [[[200.0, 0.0, 1.0], [210.0, 0.0, 1.0], [210.0, 10.0, 1.0], [200.0, 10.0, 1.0]]],
    [[[205.0, 5.0], [220.0, 5.0], [220.0, 20.0], [205.0, 20.0], [205.0, 5.0]]],
]


def _fc(geometry, crs=RD):
    doc = {"type": "FeatureCollection", "features": [{"type": "Feature", "properties": {}, "geometry": geometry}]}
    if crs is not None:
        doc["crs"] = crs
    return json.dumps(doc)


def _shapes(spark):
    rows = [
        (1, "a", "/r/a.geojson", _fc({"type": "Polygon", "coordinates": [OUTER, HOLE]})),
        (2, "b", "/r/b.geojson", _fc({"type": "MultiPolygon", "coordinates": MULTI})),
        (3, "c", "/r/c.geojson", _fc({"type": "Polygon", "coordinates": [[[5.0, 52.0], [5.001, 52.0], [5.0, 52.001]]]}, None)),
        (4, "d", "/r/d.geojson", _fc({"type": "Polygon", "coordinates": [OUTER]})[:50]),  # truncated on purpose
        (5, "e", "/r/e.geojson", None),
        (6, "f", "/r/f.geojson", _fc({"type": "Point", "coordinates": [1.0, 2.0]})),
    ]
    return spark.createDataFrame(rows, "region_id long, name string, source_file string, geojson string")


def test_parse_variants(spark):
    shapes = _shapes(spark)
    rows = {(r.region_id, r.polygon_id): r for r in parse_regions(shapes).collect()}
    assert set(rows) == {(1, 0), (2, 0), (2, 1), (3, 0)}
    assert rows[(1, 0)].epsg == 28992 and len(rows[(1, 0)].rings) == 2
    assert [(p.x, p.y) for p in rows[(1, 0)].rings[1]] == HOLE
    first = rows[(2, 0)].rings[0]
    assert (first[0].x, first[0].y) == (first[-1].x, first[-1].y) and len(first) == 5
    assert rows[(3, 0)].epsg == 4326
    bad = {r.region_id: r.reason for r in unreadable_regions(shapes).collect()}
    assert bad == {4: "invalid_json", 5: "missing", 6: "no_polygon"}


def test_conversion_keeps_rd_and_converts_lonlat(spark):
    rows = {r.region_id: r for r in to_grid_crs(parse_regions(_shapes(spark))).collect()}
    assert [(p.x, p.y) for p in rows[1].rings[0]] == OUTER
    x, y = rows[3].rings[0][0].x, rows[3].rings[0][0].y
    assert 125_000 < x < 132_000 and 440_000 < y < 450_000
    assert all(r.epsg == 28992 for r in rows.values())


def _shoelace(ring):
    return abs(sum(x1 * y2 - x2 * y1 for (x1, y1), (x2, y2) in zip(ring, ring[1:]))) / 2


def test_area_subtracts_holes(spark):
    areas = {r.region_id: r for r in region_area(parse_regions(_shapes(spark)).where("region_id IN (1, 2)")).collect()}
    assert areas[1].area == pytest.approx(_shoelace(OUTER) - _shoelace(HOLE))
    assert areas[1].vertices == 11 and areas[1].polygons == 1
    assert areas[2].area == pytest.approx(100 + 225) and areas[2].polygons == 2


def _inside_ring(x, y, ring):
    odd = False
    for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
        if (y1 > y) != (y2 > y) and x < (x2 - x1) * (y - y1) / (y2 - y1) + x1:
            odd = not odd
    return odd


def _inside(x, y, polygons):
    return any(_inside_ring(x, y, p[0]) and not any(_inside_ring(x, y, h) for h in p[1:]) for p in polygons)


def test_within_regions_matches_even_odd_rule(spark):
    polys = parse_regions(_shapes(spark)).where("region_id IN (1, 2)")
    rnd = random.Random(7)
    pts = [(i, rnd.uniform(0, 230), rnd.uniform(-5, 50)) for i in range(3000)]
    df = spark.createDataFrame(pts, "id long, x double, y double")
    got = {(r.region_id, r.id) for r in within_regions(df, polys, blocks_per_side=8).collect()}
    multi = [[[(p[0], p[1]) for p in ring] for ring in poly] for poly in MULTI]
    multi[0][0].append(multi[0][0][0])
    want = set()
    for i, x, y in pts:
        if _inside(x, y, [[OUTER, HOLE]]):
            want.add((1, i))
        if _inside(x, y, multi):
            want.add((2, i))
    assert got == want


def test_points_are_decided_where_they_are_read(spark):
    points = spark.createDataFrame([(1, 20.0, 10.0), (1, 20.0, 10.0), (2, 30.0, 15.0)], "id long, x double, y double")
    inside = within_regions(points, parse_regions(_shapes(spark)).where("region_id = 1"))
    plan = inside._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan and "hashpartitioning" not in plan
    assert [r.id for r in inside.collect()] == [1, 1]


def test_only_blocks_along_the_outline_keep_edges(spark):
    # A square with sides along block borders and a notch whose horizontal edges have their ends in other blocks.
    ring = [(0.0, 0.0), (64.0, 0.0), (64.0, 30.2), (8.5, 30.2), (8.5, 30.7), (64.0, 30.7), (64.0, 64.0), (0.0, 64.0), (0.0, 0.0)]
    schema = "region_id long, polygon_id int, epsg int, rings array<array<struct<x: double, y: double>>>"
    polygons = spark.createDataFrame([(1, 0, 28992, [ring])], schema)
    blocks = _decided_blocks(_block_rings(region_block_edges(polygons, 16)), touched_blocks(polygons, 16)).collect()
    decided = {(b._bx, b._by) for b in blocks if b._rings is None}
    assert {(bx, by) for bx in range(1, 15) for by in [*range(1, 29), *range(32, 63)]} <= decided
    assert not decided & {(bx, 30) for bx in range(2, 16)}
    spots = [(4 * i + j, i + 0.25, j + 0.45) for i in range(-2, 67) for j in range(-2, 67)]
    spots += [(0, i + 0.5, 30.0 + k / 10) for i in range(64) for k in range(10)]
    got = within_regions(spark.createDataFrame(spots, "id long, x double, y double"), polygons, blocks_per_side=16)
    assert sorted((r.x, r.y) for r in got.collect()) == sorted((x, y) for _, x, y in spots if _inside_ring(x, y, ring))


def test_many_regions_share_few_boxes(spark):
    square = [[(0.0, 0.0), (5.0, 0.0), (5.0, 5.0), (0.0, 0.0)]]
    rows = [(i, 0, 28992, [[(x + 10.0 * i, y) for x, y in ring] for ring in square]) for i in range(100)]
    polygons = spark.createDataFrame(rows, "region_id long, polygon_id int, epsg int, rings array<array<struct<x: double, y: double>>>")
    boxes = region_boxes(polygons)
    assert len(boxes) == 8 and all(any(w <= 10 * i and 10 * i + 5 <= e for w, e, _, _ in boxes) for i in range(100))
    assert sum(e - w for w, e, _, _ in boxes) < 1000


def test_region_jobs_on_given_tables(spark):
    root = data_dir("sf0.01")
    polys = {r.region_id: r for r in jobs.regions_in_grid_crs(spark, root).collect()}
    cells = cells_from_points(spark, root).select("tile_id", "cx", "cy").collect()
    want = {}
    for c in cells:
        for rid, p in polys.items():
            rings = [[(q.x, q.y) for q in ring] for ring in p.rings]
            if _inside(float(c.cx), float(c.cy), [rings]):
                want[(rid, c.tile_id)] = want.get((rid, c.tile_id), 0) + 1
    got = {(r.region_id, r.tile_id): r.cells_inside for r in jobs.sheets_for_region(spark, root).collect()}
    assert got == want


def test_mosaic_prefers_lowest_id_with_data(spark):
    from polder.operators.raster import mosaic_lowest_id

    rows = [(1, 0.0, 0.0, 7), (2, 0.0, 0.0, 9), (1, 1.0, 0.0, 0), (2, 1.0, 0.0, 9), (1, 2.0, 0.0, 0), (2, 2.0, 0.0, 0)]
    df = spark.createDataFrame(rows, "raster_id long, x double, y double, code int")
    got = {r.x: r.code for r in mosaic_lowest_id(df, ["x", "y"], "code").collect()}
    assert got == {0.0: 7, 1.0: 9}


def test_height_crop_matches_brute_force(spark):
    root = data_dir("sf0.01")
    polys = {r.region_id: [[(q.x, q.y) for q in ring] for ring in r.rings]
             for r in jobs.regions_in_grid_crs(spark, root).collect()}
    hdr = {r.raster_id: r for r in spark.read.parquet(f"{root}/raster_files.parquet").where("kind = 'height'").collect()}
    best = {}
    for p in spark.read.parquet(f"{root}/height_pixels.parquet").where("code <> 0").collect():
        h = hdr[p.raster_id]
        x = h.c + h.a * (p.px + 0.5) + h.b * (p.py + 0.5)
        y = h.f + h.d * (p.px + 0.5) + h.e * (p.py + 0.5)
        if (x, y) not in best or p.raster_id < best[(x, y)][1]:
            best[(x, y)] = (p.code, p.raster_id)
    want = set()
    for (x, y), (code, rid) in best.items():
        for region, rings in polys.items():
            if _inside(x, y, [rings]):
                want.add((region, round(x, 6), round(y, 6), code, rid))
    got = {(r.region_id, round(r.x, 6), round(r.y, 6), r.code, r.raster_id)
           for r in jobs.mosaic_crop_heights(spark, root).collect()}
    assert got == want


def test_region_files_read_from_a_folder(spark, scratch):
    import os

    with open(os.path.join(scratch, "dune.geojson"), "w") as fh:
        fh.write(_fc({"type": "Polygon", "coordinates": [OUTER, HOLE]}))
    from polder.sources.regions import read_region_files

    shapes = read_region_files(spark, scratch)
    row = shapes.first()
    assert row.name == "dune" and row.source_file.endswith("dune.geojson")
    assert parse_regions(shapes).count() == 1


@pytest.mark.parametrize(
    "name,epsg",
    [
        ("urn:ogc:def:crs:EPSG::28992", 28992),
        ("EPSG:28992", 28992),
        ("http://www.opengis.net/def/crs/EPSG/0/28992", 28992),
        ("urn:ogc:def:crs:OGC:1.3:CRS84", 4326),
        ("EPSG:289921", 4326),
    ],
)
def test_crs_names(spark, name, epsg):
    crs = {"type": "name", "properties": {"name": name}}
    doc = _fc({"type": "Polygon", "coordinates": [OUTER]}, crs)
    shapes = spark.createDataFrame([(1, "a", "/a", doc)], "region_id long, name string, source_file string, geojson string")
    assert parse_regions(shapes).first().epsg == epsg


def test_every_upload_is_either_parsed_or_quarantined(spark):
    # uploads made up for the test, with outlines damaged in different ways
    square = "[[[0, 0], [1, 0], [1, 1], [0, 0]]]"
    outlines = [square, "[]", "[[]]", '"none"', "[[[0], [1, 0], [1, 1]]]", "null", "[[[0, 0], null]]"]
    text = '{"type": "FeatureCollection", "features": [{"type": "Feature", "geometry": {"type": "Polygon", "coordinates": %s}}]}'
    rows = [(i, text % o) for i, o in enumerate(outlines)] + [(90, None), (91, '{"type": ')]
    shapes = spark.createDataFrame(rows, "region_id long, geojson string")
    from polder.sources import regions as sources

    parsed = {r.region_id for r in sources.parse_regions(shapes).collect()}
    refused = {r.region_id: r.reason for r in sources.unreadable_regions(shapes).collect()}
    assert parsed == {0}
    assert set(refused) == {i for i, _ in rows} - parsed
    assert refused[1] == "no_polygon" and refused[90] == "missing" and refused[91] == "invalid_json"
