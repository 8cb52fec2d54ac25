"""Keep rows that lie near each other in the same files, so that readers of a small area skip the rest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SQUARE = 16.0  # metres across the squares that the curve visits
_ORIGIN = 1 << 24  # keeps the numbers of squares positive
_SPREADS = ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555))


def _spread(number: Column) -> Column:
    """The low 32 bits of a number with a free bit after each."""
    for shift, mask in _SPREADS:
        number = number.bitwiseOR(F.shiftleft(number, shift)).bitwiseAND(F.lit(mask))
    return number


def curve_position(x: str, y: str, square: float = SQUARE) -> Column:
    """Place of a position on a Z-order curve: the bits of its square's column and row in turn."""
    column, row = (_spread(F.floor(F.col(c) / square) + _ORIGIN) for c in (x, y))
    return column.bitwiseOR(F.shiftleft(row, 1))


def write_by_place(rows: DataFrame, path: str, x: str = "x", y: str = "y", files: int | None = None) -> DataFrame:
    """Write ``rows`` as Parquet in the order of the curve and return one row per file with its extent.

    Each file covers a compact area, and so does each of its row groups: a
    filter on ``x`` and ``y`` reads only those that it touches. Rows that lie
    on one spot may be spread over several files.
    """
    curve = curve_position(x, y).alias("__place")
    ways = [files] if files else []
    ordered = rows.select("*", curve).repartitionByRange(*ways, "__place", F.rand(1)).sortWithinPartitions("__place").drop("__place")
    ordered.write.parquet(path)
    file = F.col("_metadata.file_path").alias("path")
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(file, x, y).groupBy("path").agg(
        F.count(F.lit(1)).alias("rows"), F.min(x).alias("min_x"), F.min(y).alias("min_y"), F.max(x).alias("max_x"), F.max(y).alias("max_y")
    )
