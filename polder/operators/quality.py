"""Ingest checks and quality reports for points and scenes.

Exact repeats are found by grouping on all columns. Most rows are distinct, so
they are dealt out first, in a number of partitions that grows with the table:
grouping while reading would only keep every row in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polder.functions.cells import GROUND_CLASS, snap
from polder.schemas import POINT_COLUMNS
from polder.session import broadcast_if_small, spread

COPIES = 1 << 16  # listed at a time when counted copies become rows again
QUARANTINE_REASONS = ("unknown_file", "tile_mismatch", "unknown_class", "out_of_bounds", "repeat")


def counted_rows(points: DataFrame) -> DataFrame:
    """Each distinct row once, with the number ``_n`` of its copies."""
    return spread(points, POINT_COLUMNS, points.count()).groupBy(*POINT_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))


def duplicate_report(points: DataFrame) -> DataFrame:
    """Per file: rows, distinct rows, repeated rows and groups of repeats."""
    return counted_rows(points).groupBy("file_id").agg(
        F.sum("_n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        (F.sum("_n") - F.count(F.lit(1))).alias("repeated"),
        F.count_if(F.col("_n") > 1).alias("groups"),
    )


def point_density(points: DataFrame, listing: DataFrame) -> DataFrame:
    """Distinct points per file over the area its header declares."""
    per_file = points.dropDuplicates(POINT_COLUMNS).groupBy("file_id").agg(F.count(F.lit(1)).alias("points"))
    header = broadcast_if_small(listing).select(
        "file_id",
        F.col("tile_id"),
        ((F.col("max_x") - F.col("min_x")) * (F.col("max_y") - F.col("min_y"))).alias("area"),
    )
    return per_file.join(header, "file_id").select(
        "file_id",
        "tile_id",
        "points",
        "area",
        F.when(F.col("area") != 0, F.col("points") / F.col("area")).alias("density"),
    )


def validate_points(points: DataFrame, listing: DataFrame, classes: DataFrame) -> DataFrame:
    """Label every point row with the first reason it cannot be used, or NULL.

    Reasons in order: unknown file, sheet differing from the file's, unknown
    class, outside the file's header bounds, and exact repeat (one copy of
    each group of identical rows that passed the other checks stays valid).
    """
    files = listing.select(
        F.col("file_id"),
        F.col("tile_id").alias("_file_tile"),
        "min_x", "min_y", "max_x", "max_y",
        F.lit(True).alias("_known"),
    )
    codes = F.broadcast(classes.select(F.col("code").alias("classification"), F.lit(True).alias("_class_ok")).distinct())
    # The listing has one row per file: broadcast it after a size check, so a
    # file holding a large share of all points never lands in one partition.
    tagged = counted_rows(points).join(broadcast_if_small(files), "file_id", "left").join(codes, "classification", "left")
    has_bounds = (
        F.col("min_x").isNotNull() & F.col("max_x").isNotNull() & F.col("min_y").isNotNull() & F.col("max_y").isNotNull()
    )
    outside = ~F.col("x").between(F.col("min_x"), F.col("max_x")) | ~F.col("y").between(F.col("min_y"), F.col("max_y"))
    first_reason = (
        F.when(F.col("_known").isNull(), F.lit("unknown_file"))
        .when(~F.col("tile_id").eqNullSafe(F.col("_file_tile")), F.lit("tile_mismatch"))
        .when(F.col("_class_ok").isNull(), F.lit("unknown_class"))
        .when(has_bounds & outside, F.lit("out_of_bounds"))
    )
    starts = F.explode(F.sequence(F.lit(1).cast("long"), F.col("_n"), F.lit(COPIES).cast("long"))).alias("_start")
    runs = tagged.select(*POINT_COLUMNS, "_n", first_reason.alias("_reason"), starts)
    numbers = F.sequence("_start", F.least(F.col("_n"), F.col("_start") + (COPIES - 1)))
    copies = runs.select(*POINT_COLUMNS, "_reason", F.explode(numbers).alias("_copy"))
    repeat = F.when(F.col("_copy") > 1, F.lit("repeat"))
    return copies.select(*POINT_COLUMNS, F.coalesce("_reason", repeat).alias("reason"))


def quarantined_points(labelled: DataFrame) -> DataFrame:
    return labelled.where(F.col("reason").isNotNull())


def clean_points(labelled: DataFrame) -> DataFrame:
    return labelled.where(F.col("reason").isNull()).drop("reason")


def strip_differences(points: DataFrame, ground_class: int = GROUND_CLASS) -> DataFrame:
    """Per sheet and pair of files: shared cells and how their lowest ground differs.

    Each cell lists its files once, in order, and pairs are made from that list.
    They are summed up before the shuffle, so a sheet flown many times sends one
    row for each pair and task.
    """
    cell = ["tile_id", snap("x").alias("cx"), snap("y").alias("cy")]
    ground = points.where(F.col("classification") == ground_class).select(*cell, "file_id", "z")
    lowest = ground.groupBy("tile_id", "cx", "cy", "file_id").agg(F.min("z").alias("z"))
    seen = lowest.groupBy("tile_id", "cx", "cy").agg(F.array_sort(F.collect_list(F.struct("file_id", "z"))).alias("strips"))
    first = seen.where(F.size("strips") > 1).select("tile_id", "strips", F.posexplode("strips").alias("i", "a"))
    pairs = first.select("tile_id", "a", F.explode(F.slice("strips", F.col("i") + 2, F.size("strips"))).alias("b"))
    apart = F.col("b.z") - F.col("a.z")
    return pairs.groupBy("tile_id", F.col("a.file_id").alias("file_a"), F.col("b.file_id").alias("file_b")).agg(
        F.count(F.lit(1)).alias("cells"), F.avg(apart).alias("mean_diff"), F.max(F.abs(apart)).alias("max_abs_diff")
    )
