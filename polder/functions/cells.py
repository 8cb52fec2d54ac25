"""Column expressions for cells and height codes.

All rounding is half to even (``rint``); Spark's ``round`` rounds halves up and
would move points that lie exactly on a half metre into the wrong cell.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Point class codes the height model uses.
GROUND_CLASS = 2
VEGETATION_CLASS = 1
BUILDING_CLASS = 6
NOISE_CLASS = 7

# Height code: gain applied before the square root, and the largest code before
# the +1 offset (codes run 1..255, 0 is nodata).
HEIGHT_GAIN = 2550.0
MAX_CODE = 254


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def snap(coord: str | Column, size: float = 1.0) -> Column:
    """Index of the cell holding a coordinate: nearest multiple of ``size``, ties to even."""
    c = _col(coord)
    scaled = c if size == 1.0 else c / F.lit(size)
    return F.rint(scaled).cast("long")


def vegetation_height(z_vegetation: str | Column = "z_vegetation", z_ground: str | Column = "z_ground") -> Column:
    """0 without vegetation; vegetation minus ground otherwise (NULL without ground)."""
    zv, zg = _col(z_vegetation), _col(z_ground)
    return F.when(zv.isNull(), F.lit(0.0)).otherwise(zv - zg)


def encode_height(height: str | Column, gain: float = HEIGHT_GAIN) -> Column:
    """Height code ``min(rint(sqrt(|gain*h|)), 254) + 1``; NULL stays NULL.

    ``least`` skips NULLs, so the guard keeps a missing height from becoming 255.
    """
    h = _col(height)
    code = F.least(F.rint(F.sqrt(F.abs(h * F.lit(gain)))), F.lit(float(MAX_CODE))) + F.lit(1.0)
    return F.when(h.isNull(), F.lit(None).cast("int")).otherwise(code.cast("int"))


def encode_height_or_zero(height: str | Column, gain: float = HEIGHT_GAIN) -> Column:
    """Height code with a missing height read as 0 m (code 1)."""
    return encode_height(F.coalesce(_col(height), F.lit(0.0)), gain)
