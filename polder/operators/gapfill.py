"""Filling missing cell values from the median of their eight neighbours, pass by pass.

A missing cell is filled one pass after the first of its neighbours has a value.
So the first pass takes the medians of known values, and every later pass those
of the cells filled in the pass before it: only this front is read on. Each pass
appends the cells it filled below a work folder, so a stopped job resumes after
the last finished pass, and no filled cell is ever written again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from polder.operators.cells import CELL_KEY
from polder.session import list_dir, path_exists

_OFFSETS = [(dx, dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1) if (dx, dy) != (0, 0)]


def median_of(values: Column) -> Column:
    """Median of an array of doubles: middle value, or mean of the two middle values."""
    s = F.array_sort(values)
    n = F.size(s)
    mid = F.floor(n / F.lit(2)).cast("int")
    odd = F.get(s, mid)
    even = (F.get(s, mid - F.lit(1)) + F.get(s, mid)) / F.lit(2.0)
    return F.when(n == 0, F.lit(None).cast("double")).when(F.pmod(n, F.lit(2)) == 1, odd).otherwise(even)


def _around(df: DataFrame, prefix: str) -> DataFrame:
    """Each row repeated at its eight neighbour positions, original key kept as ``<prefix>cx/cy``."""
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx, dy in _OFFSETS])
    cols = [c for c in df.columns if c not in CELL_KEY]
    return df.select(
        "tile_id",
        F.col("cx").alias(f"{prefix}cx"),
        F.col("cy").alias(f"{prefix}cy"),
        *cols,
        F.inline(offsets),
    ).select(
        "tile_id",
        (F.col(f"{prefix}cx") + F.col("dx")).alias("cx"),
        (F.col(f"{prefix}cy") + F.col("dy")).alias("cy"),
        f"{prefix}cx",
        f"{prefix}cy",
        *cols,
    )


def _done_passes(spark: SparkSession, filled: str) -> list[int]:
    names = [n for n in list_dir(spark, filled) if n.startswith("pass=") and path_exists(spark, f"{filled}/{n}/_SUCCESS")]
    return sorted(int(n.split("=", 1)[1]) for n in names)


def _prepare(cells: DataFrame, value: str, work: str) -> None:
    """Write each position around a missing cell that holds a cell, with that cell's value.

    Only the missing cells are spread to their eight neighbour positions; one
    join against the cell table (each cell shuffled once) then tells, for every
    such position, whether a cell exists there and whether its value is known.
    """
    missing = cells.where(F.col(value).isNull()).select(*CELL_KEY)
    around = _around(missing, "src_").join(cells.select(*CELL_KEY, F.col(value).alias("v")), CELL_KEY)
    known = around.select(F.col("v").isNotNull().alias("known"), "tile_id", "src_cx", "src_cy", "cx", "cy", "v")
    known.write.mode("overwrite").partitionBy("known").parquet(f"{work}/around")


def fill_gaps(cells: DataFrame, value: str, work: str, max_passes: int | None = None) -> DataFrame:
    """Fill NULL ``value`` cells from neighbour medians until nothing changes.

    Returns every cell of ``cells`` with ``value`` filled where possible and
    ``fill_pass``: 0 for cells that had a value, the pass that filled a cell,
    NULL for cells never filled. ``work`` is a folder owned by this fill; if
    it already holds finished passes, the fill resumes after the last one.
    """
    spark = cells.sparkSession
    filled = f"{work}/filled"
    if not path_exists(spark, f"{work}/around/_SUCCESS"):
        _prepare(cells, value, work)
    places = "tile_id long, src_cx long, src_cy long, cx long, cy long, v double, known boolean"
    around = spark.read.schema(places).parquet(f"{work}/around")
    targets = [F.col("src_cx").alias("cx"), F.col("src_cy").alias("cy")]
    kind = "tile_id long, cx long, cy long, v double"

    def front(number: int) -> DataFrame:
        return spark.read.schema(kind).parquet(f"{filled}/pass={number}")

    current = max(_done_passes(spark, filled), default=0)
    while max_passes is None or current < max_passes:
        if current == 0:
            values = around.where("known").select("tile_id", *targets, "v")
        else:
            last = front(current).toDF("tile_id", "cx", "cy", "nv")
            values = around.where("not known").join(last, CELL_KEY).select("tile_id", *targets, F.col("nv").alias("v"))
            # neighbours of a front were filled with it, one pass before it, or not yet
            for earlier in range(max(1, current - 1), current + 1):
                values = values.join(front(earlier).select(*CELL_KEY), CELL_KEY, "left_anti")
        current += 1
        # The write itself reports how many cells this pass filled, so a pass costs one job.
        seen = Observation(f"fill-pass-{current}")
        found = values.groupBy(*CELL_KEY).agg(median_of(F.collect_list("v")).alias("v"))
        found.observe(seen, F.count(F.lit(1)).alias("filled")).write.mode("overwrite").parquet(f"{filled}/pass={current}")
        if seen.get["filled"] == 0:
            break
    if current == 0:
        return cells.withColumn("fill_pass", F.when(F.col(value).isNotNull(), F.lit(0)))
    result = spark.read.schema(f"{kind}, pass int").parquet(filled).select(*CELL_KEY, F.col("v").alias("_filled"), F.col("pass").alias("_pass"))
    out = cells.join(result, CELL_KEY, "left")
    return out.select(
        *[F.coalesce(F.col(value), F.col("_filled")).alias(value) if c == value else F.col(c) for c in cells.columns],
        F.when(F.col(value).isNotNull(), F.lit(0)).otherwise(F.col("_pass")).cast("int").alias("fill_pass"),
    )
