"""Column expressions over scene bands: NDVI, contrast stretch, row percentiles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Small constant in the NDVI denominator; kept so that both bands 0 give 0 and
# results match the established output (exact ratios drop by one).
NDVI_EPSILON = 1e-10
# Default band numbers read as red and near infrared.
RED_BAND = 3
NIR_BAND = 4


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _ratio(red: Column, nir: Column, numerator: Column) -> Column:
    return numerator.cast("double") / (nir.cast("double") + red.cast("double") + F.lit(NDVI_EPSILON)) * F.lit(255.0)


def ndvi(red: str | Column = "b3", nir: str | Column = "b4") -> Column:
    """NDVI scaled to 0..254: ``trunc(max(0, (nir - red) / (nir + red + 1e-10) * 255))``."""
    r, n = _col(red), _col(nir)
    v = _ratio(r, n, n - r)
    return F.greatest(v, F.lit(0.0)).cast("int")


def ndvi_unsigned(red: str | Column = "b3", nir: str | Column = "b4") -> Column:
    """NDVI as unsigned 16-bit band arithmetic computes it, wrap-around included.

    The difference wraps modulo 65536 and the truncated result modulo 256, so
    red 300 and NIR 100 give 179.
    """
    r, n = _col(red), _col(nir)
    diff = F.pmod(n.cast("long") - r.cast("long"), F.lit(65536))
    v = _ratio(r, n, diff)
    return F.pmod(v.cast("long"), F.lit(256)).cast("int")


def stretch(value: str | Column, lo: str | Column, hi: str | Column) -> Column:
    """Linear stretch to 0..255: ``rint((v - lo) / (hi - lo) * 255)`` clamped; NULL when hi = lo."""
    v, lo_, hi_ = _col(value).cast("double"), _col(lo).cast("double"), _col(hi).cast("double")
    scaled = F.rint((v - lo_) / (hi_ - lo_) * F.lit(255.0))
    clamped = F.least(F.greatest(scaled, F.lit(0.0)), F.lit(255.0)).cast("int")
    return F.when(hi_ == lo_, F.lit(None).cast("int")).otherwise(clamped)


def row_percentile(p: float, *cols: str | Column, nulls: str = "last") -> Column:
    """Interpolated percentile across columns of one row.

    Sort ascending, ``h = (n - 1) * p``, ``i = floor(h)`` and return
    ``x[i] + (h - i) * (x[i + 1] - x[i])`` with the upper index capped at
    ``n - 1``. ``nulls="last"`` keeps NULLs, sorted last (``n`` counts them, and
    a NULL among the used entries gives NULL); ``nulls="skip"`` drops them.

    Columns are given as names or Columns; anything else is a TypeError.
    """
    if not cols:
        raise TypeError("row_percentile needs at least one column")
    for c in cols:
        if not isinstance(c, (str, Column)):
            raise TypeError(f"columns must be names or Columns, not {type(c).__name__}")
    if nulls not in ("last", "skip"):
        raise ValueError("nulls must be 'last' or 'skip'")
    values = F.array(*[_col(c).cast("double") for c in cols])
    arr = F.array_sort(values) if nulls == "last" else F.array_sort(F.array_compact(values))
    n = F.size(arr)
    h = (n - F.lit(1)).cast("double") * F.lit(float(p))
    i = F.floor(h).cast("int")
    upper = F.least(i + F.lit(1), n - F.lit(1))
    lower_v = F.get(arr, i)
    upper_v = F.get(arr, upper)
    frac = h - i.cast("double")
    value = F.when(frac == F.lit(0.0), lower_v).otherwise(lower_v + frac * (upper_v - lower_v))
    return F.when(n == F.lit(0), F.lit(None).cast("double")).otherwise(value)
