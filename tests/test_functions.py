"""Column expressions on small hand-made rows, including the awkward ones."""

from __future__ import annotations

import datetime as dt

import pytest
from polder.functions import bands, cells, geometry, time


def _values(spark, rows, schema, expr):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr).collect()]


def test_snap_rounds_half_to_even(spark):
    got = _values(spark, [(0.5,), (1.5,), (2.5,), (-2.5,), (-0.5,), (3.49,)], "x double", cells.snap("x"))
    assert got == [0, 2, 2, -2, 0, 3]


def test_vegetation_height(spark):
    rows = [(5.0, 2.0), (None, 2.0), (5.0, None), (1.0, 2.0), (None, None)]
    got = _values(spark, rows, "zv double, zg double", cells.vegetation_height("zv", "zg"))
    assert got == [3.0, 0.0, None, -1.0, 0.0]


def test_encode_height(spark):
    rows = [(0.0,), (0.1,), (1.0,), (-1.0,), (10.0,), (25.2,), (25.21,), (40.0,), (None,)]
    got = _values(spark, rows, "h double", cells.encode_height("h"))
    assert got == [1, 17, 51, 51, 161, 254, 255, 255, None]


def test_encode_height_or_zero_reads_missing_as_zero(spark):
    assert _values(spark, [(None,)], "h double", cells.encode_height_or_zero("h")) == [1]


NDVI_ROWS = [(100, 300), (100, 400), (0, 500), (0, 0), (300, 100)]


def test_ndvi_clip(spark):
    assert _values(spark, NDVI_ROWS, "b3 int, b4 int", bands.ndvi("b3", "b4")) == [127, 152, 254, 0, 0]


def test_ndvi_wrap_reproduces_unsigned_arithmetic(spark):
    assert _values(spark, NDVI_ROWS, "b3 int, b4 int", bands.ndvi_unsigned("b3", "b4")) == [127, 152, 254, 0, 179]


def test_stretch_examples(spark):
    rows = [(v, 10, 1030) for v in (0, 12, 16, 20, 520, 2047)]
    got = _values(spark, rows, "v int, lo int, hi int", bands.stretch("v", "lo", "hi"))
    assert got == [0, 0, 2, 2, 128, 255]


def test_stretch_without_range_is_null(spark):
    assert _values(spark, [(5, 7, 7)], "v int, lo int, hi int", bands.stretch("v", "lo", "hi")) == [None]


def _eight_slots(k):
    return tuple(float(i + 1) if i < k else None for i in range(8))


@pytest.mark.parametrize(
    "nulls,expected", [("last", [4.5, 4.5, 4.5, None]), ("skip", [4.5, 4.0, 3.0, 2.5])]
)
def test_row_percentile(spark, nulls, expected):
    rows = [_eight_slots(k) for k in (8, 7, 5, 4)]
    schema = ", ".join(f"c{i} double" for i in range(8))
    expr = bands.row_percentile(0.5, *[f"c{i}" for i in range(8)], nulls=nulls)
    assert _values(spark, rows, schema, expr) == expected


def test_row_percentile_extremes(spark):
    rows = [(1.0, 5.0, 3.0, None)]
    schema = "a double, b double, c double, d double"
    assert _values(spark, rows, schema, bands.row_percentile(1.0, "a", "b", "c", "d", nulls="skip")) == [5.0]
    assert _values(spark, rows, schema, bands.row_percentile(0.0, "a", "b", "c", "d", nulls="skip")) == [1.0]
    assert _values(spark, [(None, None, None, None)], schema,
                   bands.row_percentile(0.5, "a", "b", "c", "d", nulls="skip")) == [None]


def test_row_percentile_rejects_other_arguments():
    with pytest.raises(TypeError):
        bands.row_percentile(0.5, 3)


@pytest.mark.parametrize(
    "lat,lon,x,y", [(52.37453253, 4.88352559, 120700.72, 487525.50), (53.21938317, 6.56820053, 233883.13, 582065.17)]
)
def test_rd_from_wgs84(spark, lat, lon, x, y):
    df = spark.createDataFrame([(lon, lat)], "lon double, lat double")
    gx, gy = geometry.rd_from_wgs84("lon", "lat")
    row = df.select(gx, gy).first()
    assert row[0] == pytest.approx(x, abs=0.01)
    assert row[1] == pytest.approx(y, abs=0.01)
    px, py = geometry.rd_from_wgs84_python(lon, lat)
    assert px == pytest.approx(row[0], abs=1e-6) and py == pytest.approx(row[1], abs=1e-6)


def test_pixel_lookup_by_floor(spark):
    # A point a quarter pixel west of the grid origin falls in column -1.
    df = spark.createDataFrame([(99.875, 0.5, 100.0)], "x double, a double, c double")
    assert df.select(geometry.north_up_col("x", "c", "a")).first()[0] == -1


def test_utc_calendar_ignores_session_zone(spark):
    ts = dt.datetime(2023, 1, 1, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        row = df.select(time.utc_date("t"), time.utc_iso_week_monday("t")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert row[0] == dt.date(2023, 1, 1)
    assert row[1] == dt.date(2022, 12, 26)


def test_expressions_stay_native(spark):
    df = spark.createDataFrame([(100, 300)], "b3 int, b4 int").select(bands.ndvi("b3", "b4").alias("n"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
