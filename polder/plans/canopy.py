"""Tall-vegetation patches: connected groups of tall cells per map sheet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polder.operators.patches import patches
from polder.plans.points import cells_from_points
from polder.session import work_dir, write_once


def canopy_patches(spark: SparkSession, root: str, tall: float = 2.0, work: str | None = None) -> DataFrame:
    """Patches of cells with height >= ``tall`` (8-connected), with size and height."""
    work = work or work_dir(spark, "canopy")
    tall_cells = cells_from_points(spark, root).where(F.col("height") >= F.lit(tall)).select(
        "tile_id", "cx", "cy", "height"
    )
    tall_cells = write_once(tall_cells, f"{work}/tall")
    return patches(tall_cells, "height", f"{work}/labels").select(
        "tile_id", "patch_cx", "patch_cy", "cells", "max_height", "mean_height"
    )
