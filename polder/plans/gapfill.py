"""Gap-filling jobs: vegetation heights and the ground model, pass after pass."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polder.functions.cells import encode_height
from polder.operators.gapfill import fill_gaps
from polder.plans.points import tile_cells
from polder.session import work_dir


def gap_filled_heights(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Missing heights filled from neighbour medians, then coded for the height raster.

    The cell table is persisted first; every pass of the fill is written below
    ``work``, so a rerun with the same ``work`` resumes where it stopped.
    """
    work = work or work_dir(spark, "gapfill-height")
    cells = tile_cells(spark, root, f"{work}/cells")
    filled = fill_gaps(cells, "height", f"{work}/passes")
    return filled.select(
        "tile_id",
        "cx",
        "cy",
        "height",
        (F.col("fill_pass") > 0).alias("filled"),
        F.coalesce(encode_height("height"), F.lit(0)).alias("code"),
    ).withColumn("filled", F.coalesce("filled", F.lit(False)))


def ground_gap_fill(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """The 1 m ground model with cells lacking ground filled from neighbouring ground."""
    work = work or work_dir(spark, "gapfill-ground")
    cells = tile_cells(spark, root, f"{work}/cells").select("tile_id", "cx", "cy", "z_ground")
    filled = fill_gaps(cells, "z_ground", f"{work}/passes")
    return filled.select("tile_id", "cx", "cy", "z_ground", "fill_pass")


def gap_fill_progress(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Per sheet and pass of the height fill: cells filled in the pass and cells still missing after it.

    Pass 0 lists the cells missing before the first pass. The running total is
    a window per sheet over its passes, a handful of rows each.
    """
    from pyspark.sql.window import Window

    work = work or work_dir(spark, "gapfill-progress")
    cells = tile_cells(spark, root, f"{work}/cells")
    filled = fill_gaps(cells, "height", f"{work}/passes")
    missing = filled.where(F.col("fill_pass").isNull() | (F.col("fill_pass") > 0)).groupBy("tile_id").agg(
        F.count(F.lit(1)).alias("_missing")
    )
    per_pass = filled.where(F.col("fill_pass") > 0).groupBy("tile_id", F.col("fill_pass").alias("pass")).agg(
        F.count(F.lit(1)).alias("filled")
    )
    start = missing.select("tile_id", F.lit(0).alias("pass"), F.lit(0).cast("long").alias("filled"))
    rows = start.unionByName(per_pass).join(missing, "tile_id")
    w = Window.partitionBy("tile_id").orderBy("pass").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.select(
        "tile_id", F.col("pass").cast("int").alias("pass"), "filled",
        (F.col("_missing") - F.sum("filled").over(w)).alias("remaining"),
    )
