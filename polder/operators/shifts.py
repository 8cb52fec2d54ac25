"""Correlation of NDVI with vegetation height when a scene is moved by whole pixels.

Each block of a scene is compared with the height codes on and around it, for
all shifts at once. Only exact sums leave a block, so a scene of any size ends
in one row per shift.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from polder.operators.raster import candidate_pixels, with_centres
from polder.session import ship_package, work_dir, write_once

EDGE = 64  # pixels along the edge of a block
BLOCK_KEY = ["raster_id", "by", "bx"]
SUMS = ["n", "sx", "sy", "sxx", "syy", "sxy"]


def _codes_around(blocks: DataFrame, scenes: DataFrame, headers: DataFrame, codes: DataFrame, reach: int) -> DataFrame:
    """Height codes at the pixel centres of each block and of ``reach`` pixels around it."""

    def line(block: str) -> Column:
        return F.explode(F.sequence(F.col(block) * EDGE - reach, F.col(block) * EDGE + (EDGE - 1 + reach)))

    places = blocks.select(*BLOCK_KEY, line("by").alias("py")).repartition(*BLOCK_KEY, "py").select("*", line("bx").alias("px"))
    source = codes.where(F.col("code") != 0).select(
        F.col("raster_id").alias("src_id"), F.col("py").alias("spy"), F.col("px").alias("spx"), "code"
    )
    hits = candidate_pixels(with_centres(places, scenes), headers).join(source, ["src_id", "spy", "spx"])
    return hits.groupBy(*BLOCK_KEY, "py", "px").agg(F.min_by("code", "src_id").alias("code"))


def _sums_of_block(reach: int) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    def sums(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        _, by, bx = key
        side = EDGE + 2 * reach
        ndvi, code = np.full((side, side), -1, np.int64), np.zeros((side, side), np.int64)
        at = (rows["py"] - by * EDGE + reach).to_numpy(np.int64), (rows["px"] - bx * EDGE + reach).to_numpy(np.int64)
        of_scene = rows["scene"].to_numpy(bool)
        value = rows["value"].to_numpy(np.int64)
        ndvi[at[0][of_scene], at[1][of_scene]] = value[of_scene]
        code[at[0][~of_scene], at[1][~of_scene]] = value[~of_scene]
        inner = ndvi[reach : reach + EDGE, reach : reach + EDGE]
        out = []
        for dy in range(-reach, reach + 1):
            for dx in range(-reach, reach + 1):
                moved = code[reach + dy : reach + dy + EDGE, reach + dx : reach + dx + EDGE]
                both = (inner >= 0) & (moved != 0)
                x, y = inner[both], moved[both]
                out.append((key[0], dx, dy, len(x), x.sum(), y.sum(), (x * x).sum(), (y * y).sum(), (x * y).sum()))
        return pd.DataFrame(out, columns=["raster_id", "dx", "dy", *SUMS])

    return sums


def shift_correlations(ndvi: DataFrame, scenes: DataFrame, headers: DataFrame, codes: DataFrame, reach: int = 3) -> DataFrame:
    """One row per scene and shift of up to ``reach`` pixels: pairs, correlation and whether it is the best.

    ``ndvi`` holds distinct pixels ``(raster_id, py, px, ndvi)`` of ``scenes``;
    ``headers`` and ``codes`` describe the height rasters. A shift pairs a pixel
    with the code ``(dx, dy)`` pixels further on; pixels without a code don't
    count. The correlation is NULL where either side has a single value.
    """
    spark = ndvi.sparkSession
    ship_package(spark)
    pixels = write_once(
        ndvi.select("raster_id", "py", "px", "ndvi", F.floor(F.col("py") / EDGE).alias("by"), F.floor(F.col("px") / EDGE).alias("bx")),
        work_dir(spark, "shift-pixels"),
    )
    around = _codes_around(pixels.select(*BLOCK_KEY).distinct(), scenes, headers, codes, reach)
    rows = pixels.select(*BLOCK_KEY, "py", "px", F.col("ndvi").cast("long").alias("value"), F.lit(True).alias("scene")).unionByName(
        around.select(*BLOCK_KEY, "py", "px", F.col("code").cast("long").alias("value"), F.lit(False).alias("scene"))
    )
    schema = "raster_id long, dx int, dy int, " + ", ".join(f"{s} long" for s in SUMS)
    sums = (
        rows.groupBy(*BLOCK_KEY)
        .applyInPandas(_sums_of_block(reach), schema)
        .groupBy("raster_id", "dx", "dy")
        .agg(*[F.sum(s).cast("decimal(19,0)").alias(s) for s in SUMS])
    )
    shift = F.sequence(F.lit(-reach), F.lit(reach))
    every = scenes.select("raster_id", F.explode(shift).alias("dx")).select("*", F.explode(shift).alias("dy"))

    def spread(square: str, a: str, b: str) -> Column:
        return F.col("n") * F.col(square) - F.col(a) * F.col(b)  # exact, so equal values give 0

    of_x, of_y = spread("sxx", "sx", "sx"), spread("syy", "sy", "sy")
    correlation = F.when(
        (of_x > 0) & (of_y > 0), spread("sxy", "sx", "sy").cast("double") / F.sqrt(of_x.cast("double")) / F.sqrt(of_y.cast("double"))
    )
    first = Window.partitionBy("raster_id").orderBy(F.desc_nulls_last("correlation"), "dy", "dx")
    return (
        every.join(sums, ["raster_id", "dx", "dy"], "left")
        .select("raster_id", "dx", "dy", F.coalesce("n", F.lit(0)).cast("long").alias("pixels"), correlation.alias("correlation"))
        .withColumn("best", (F.row_number().over(first) == 1) & F.col("correlation").isNotNull())
    )
