"""Column expressions: JVM-side, code-generated building blocks of the operators."""

from polder.functions.bands import ndvi, ndvi_unsigned, row_percentile, stretch
from polder.functions.cells import encode_height, encode_height_or_zero, snap, vegetation_height
from polder.functions.geometry import pixel_centre_x, pixel_centre_y, rd_from_wgs84
from polder.functions.time import utc_date, utc_iso_week_monday

__all__ = [
    "encode_height",
    "encode_height_or_zero",
    "ndvi",
    "ndvi_unsigned",
    "pixel_centre_x",
    "pixel_centre_y",
    "rd_from_wgs84",
    "row_percentile",
    "snap",
    "stretch",
    "utc_date",
    "utc_iso_week_monday",
    "vegetation_height",
]
