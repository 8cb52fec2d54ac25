"""Keeping the cell table current as point files keep arriving.

The cell table is partitioned by sheet. A merge recomputes only the sheets
that received files after a cut-off and rewrites exactly their partitions
(dynamic partition overwrite); every other sheet is left untouched. Rewriting
a sheet from all its points makes the merge idempotent: running it again
with the same files changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polder.operators.cells import point_cells
from polder.session import broadcast_if_small, work_dir, write_once
from polder.sources import tables
from polder.sources.cells_table import read_cells, write_cells

DEFAULT_CUTOFF = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)


def _with_delivery(spark: SparkSession, root: str) -> DataFrame:
    listing = broadcast_if_small(tables.lidar_tiles(spark, root).select("file_id", "delivered_at"))
    return tables.lidar_points(spark, root).join(listing, "file_id", "left")


def _on_or_before(cutoff: dt.datetime):
    return F.coalesce(F.col("delivered_at") <= F.lit(cutoff), F.lit(False))


def build_initial(spark: SparkSession, root: str, table: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> None:
    """Write the cell table from the points of files delivered at or before ``cutoff``."""
    early = _with_delivery(spark, root).where(_on_or_before(cutoff))
    write_cells(point_cells(early), table)


def merge_late(spark: SparkSession, root: str, table: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Replace the cells of every sheet with a file after ``cutoff`` (or of unknown delivery).

    Returns the affected sheet ids.
    """
    points = _with_delivery(spark, root)
    affected = write_once(
        points.where(~_on_or_before(cutoff)).select("tile_id").distinct(), work_dir(spark, "late-sheets")
    )
    all_points = tables.lidar_points(spark, root)
    late = all_points.join(affected, "tile_id", "left_semi")
    write_cells(point_cells(late), table)
    return affected


def tile_cells_upsert(spark: SparkSession, root: str, table: str | None = None,
                      cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Build the table from earlier deliveries, merge the later ones, return the result."""
    table = table or work_dir(spark, "cells-upsert")
    build_initial(spark, root, table, cutoff)
    merge_late(spark, root, table, cutoff)
    return read_cells(spark, table)
