"""Coordinate expressions: affine pixel transforms and WGS84 to RD conversion.

A raster grid is six coefficients: the top-left corner of pixel (px, py) is
``x = a*px + b*py + c`` and ``y = d*px + e*py + f``; ``py`` grows southwards
(``e`` is negative on north-up grids).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RD_EPSG = 28992
WGS84_EPSG = 4326


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pixel_centre_x(px: str | Column = "px", py: str | Column = "py", a="a", b="b", c="c") -> Column:
    """World x of a pixel centre: ``c + a*(px + 0.5) + b*(py + 0.5)``."""
    return _col(c) + _col(a) * (_col(px) + F.lit(0.5)) + _col(b) * (_col(py) + F.lit(0.5))


def pixel_centre_y(px: str | Column = "px", py: str | Column = "py", d="d", e="e", f="f") -> Column:
    """World y of a pixel centre: ``f + d*(px + 0.5) + e*(py + 0.5)``."""
    return _col(f) + _col(d) * (_col(px) + F.lit(0.5)) + _col(e) * (_col(py) + F.lit(0.5))


def north_up_col(x: str | Column, c: str | Column = "c", a: str | Column = "a") -> Column:
    """Column index of the pixel containing world x on a north-up grid (floor)."""
    return F.floor((_col(x) - _col(c)) / _col(a)).cast("long")


def north_up_row(y: str | Column, f: str | Column = "f", e: str | Column = "e") -> Column:
    """Row index of the pixel containing world y on a north-up grid (floor)."""
    return F.floor((_col(y) - _col(f)) / _col(e)).cast("long")


# Approximation of RD (EPSG:28992) from WGS84 latitude and longitude in degrees,
# after Schreutelkamp and Strang van Hees, "Benaderingsformules voor de
# transformatie tussen RD- en WGS84-kaartcoordinaten". Reference point and
# coefficients, term by term: (coefficient, power of p, power of q).
RD_REF_LAT = 52.15517440
RD_REF_LON = 5.38720621
RD_X0 = 155000.0
RD_Y0 = 463000.0
RD_X_TERMS = [
    (190094.945, 0, 1),
    (-11832.228, 1, 1),
    (-114.221, 2, 1),
    (-32.391, 0, 3),
    (-0.705, 1, 0),
    (-2.340, 3, 1),
    (-0.608, 1, 3),
    (-0.008, 0, 2),
    (0.148, 2, 3),
]
RD_Y_TERMS = [
    (309056.544, 1, 0),
    (3638.893, 0, 2),
    (73.077, 2, 0),
    (-157.984, 1, 2),
    (59.788, 3, 0),
    (0.433, 0, 1),
    (-6.439, 2, 2),
    (-0.032, 1, 1),
    (0.092, 0, 4),
    (-0.054, 1, 4),
]


def _power(base: Column, k: int) -> Column:
    out = None
    for _ in range(k):
        out = base if out is None else out * base
    return out


def _poly(origin: float, terms, p: Column, q: Column) -> Column:
    total = F.lit(origin)
    for coef, ip, iq in terms:
        term = F.lit(coef)
        if ip:
            term = term * _power(p, ip)
        if iq:
            term = term * _power(q, iq)
        total = total + term
    return total


def rd_from_wgs84(lon: str | Column, lat: str | Column) -> tuple[Column, Column]:
    """(x, y) in RD metres from longitude and latitude in degrees.

    A sub-metre approximation valid over the Netherlands; pure column
    arithmetic, so it runs inside whole-stage code generation.
    """
    p = F.lit(0.36) * (_col(lat) - F.lit(RD_REF_LAT))
    q = F.lit(0.36) * (_col(lon) - F.lit(RD_REF_LON))
    return _poly(RD_X0, RD_X_TERMS, p, q), _poly(RD_Y0, RD_Y_TERMS, p, q)


def rd_from_wgs84_python(lon: float, lat: float) -> tuple[float, float]:
    """The same polynomial on plain floats, for checks and small helpers."""
    p = 0.36 * (lat - RD_REF_LAT)
    q = 0.36 * (lon - RD_REF_LON)

    def poly(origin, terms):
        total = origin
        for coef, ip, iq in terms:
            total += coef * p**ip * q**iq
        return total

    return poly(RD_X0, RD_X_TERMS), poly(RD_Y0, RD_Y_TERMS)
