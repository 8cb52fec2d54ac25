"""The ground under every cell, taken from the nearest cell where ground was seen.

Most cells find ground a few metres away. They are searched square by square,
each square with the ground around it. The few cells left over are gathered in
blocks: a block without an answer looks four times as far in each pass. Only the
blocks that can hold a nearest ground cell are then compared cell by cell.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from polder.functions.cells import GROUND_CLASS, snap
from polder.session import ship_package, work_dir, write_once

SQUARE = 64  # cells along the edge of a square
NEAR = 16  # cells around a square whose ground it sees
BLOCK = 8  # cells along the edge of a block
FIRST_REACH = 4  # blocks seen on every side in the first pass


def ground_cells(points: DataFrame) -> DataFrame:
    """One row per position with a point: its lowest ground of any sheet, NULL where none was seen."""
    return points.groupBy(snap("x").alias("cx"), snap("y").alias("cy")).agg(
        F.min(F.when(F.col("classification") == GROUND_CLASS, F.col("z"))).alias("ground")
    )


def _rings() -> list[np.ndarray]:
    """Steps to the cells up to ``NEAR`` away, those of one distance together, near ones first."""
    steps = np.stack(np.mgrid[-NEAR : NEAR + 1, -NEAR : NEAR + 1], axis=-1).reshape(-1, 2)
    far = (steps**2).sum(axis=1)
    return [steps[far == d] for d in np.unique(far[far <= NEAR**2])]


def _search_square(key: tuple, cells: pa.Table) -> pa.Table:
    """The cells of a square without ground, each with the nearest ground up to ``NEAR`` away."""
    west, south = (k.as_py() * SQUARE - NEAR for k in key)
    cx, cy, ground = (cells[c].to_numpy() for c in ("cx", "cy", "ground"))
    bare = cells["ground"].is_null().to_numpy()
    seen = np.full((SQUARE + 2 * NEAR, SQUARE + 2 * NEAR), np.inf)
    seen[cx[~bare] - west, cy[~bare] - south] = ground[~bare]
    cx, cy = cx[bare], cy[bare]
    found = np.full(len(cx), np.inf)
    left = np.arange(len(cx))
    for steps in _rings():
        if not len(left):
            break
        found[left] = seen[cx[left, None] - west + steps[:, 0], cy[left, None] - south + steps[:, 1]].min(axis=1)
        left = left[found[left] == np.inf]
    return pa.table({"cx": cx, "cy": cy, "ground": pa.array(found, mask=found == np.inf)})


def _fill_near(cells: DataFrame) -> DataFrame:
    """Every cell without ``ground``, with that of the nearest cell up to ``NEAR`` away or NULL."""
    ship_package(cells.sparkSession)
    margin = F.when(F.col("ground").isNull(), 0).otherwise(NEAR)

    def squares(c: str) -> Column:
        return F.explode(F.sequence(F.floor((F.col(c) - margin) / SQUARE), F.floor((F.col(c) + margin) / SQUARE)))

    spread = cells.select("cx", "cy", "ground", squares("cx").alias("sx")).select("*", squares("cy").alias("sy"))
    return spread.groupBy("sx", "sy").applyInArrow(_search_square, "cx long, cy long, ground double")


def _in_blocks(cells: DataFrame) -> DataFrame:
    return cells.withColumn("bx", F.floor(F.col("cx") / BLOCK)).withColumn("by", F.floor(F.col("cy") / BLOCK))


def _blocks_in_reach(blocks: DataFrame, ground: DataFrame, reach: int) -> DataFrame:
    """Pairs of a block and a ground block that may hold the nearest ground of one of its cells.

    ``bound`` is the squared distance within which every cell of the block finds
    ground. All ground up to ``reach`` blocks away is seen.
    """
    around = F.array(*[F.lit(n).cast("long") for n in (-1, 0, 1)])
    asking = (
        blocks.select("bx", "by", F.explode(around).alias("ox"))
        .select("bx", "by", (F.floor(F.col("bx") / reach) + F.col("ox")).alias("kx"), F.explode(around).alias("oy"))
        .select("bx", "by", "kx", (F.floor(F.col("by") / reach) + F.col("oy")).alias("ky"))
    )
    given = ground.select(
        F.col("bx").alias("gx"), F.col("by").alias("gy"),
        F.floor(F.col("bx") / reach).alias("kx"), F.floor(F.col("by") / reach).alias("ky"),
    )
    across, along = F.abs(F.col("gx") - F.col("bx")) * BLOCK, F.abs(F.col("gy") - F.col("by")) * BLOCK
    edge = BLOCK - 1
    least = F.pow(F.greatest(across - edge, F.lit(0)), 2) + F.pow(F.greatest(along - edge, F.lit(0)), 2)
    most = F.pow(across + edge, 2) + F.pow(along + edge, 2)
    pairs = asking.join(given, ["kx", "ky"]).select("bx", "by", "gx", "gy", least.alias("least"), most.alias("most"))
    bound = F.min("most").over(Window.partitionBy("bx", "by"))
    return pairs.withColumn("bound", bound).where(F.col("least") <= F.col("bound")).select("bx", "by", "gx", "gy", "bound")


def fill_from_nearest(cells: DataFrame) -> DataFrame:
    """Give every cell without ``ground`` that of the nearest cell with one.

    Distance is straight between ``(cx, cy)``; of equally near cells the lowest
    ground counts. Positions must be distinct. ``ground`` stays NULL only where no
    cell has any.
    """
    spark = cells.sparkSession
    cells = write_once(_in_blocks(cells), work_dir(spark, "ground-cells"))
    known = cells.where(F.col("ground").isNotNull())
    near = write_once(_fill_near(cells), work_dir(spark, "ground-filled"))
    answered, missing = near.where(F.col("ground").isNotNull()), _in_blocks(near.where(F.col("ground").isNull()))
    ground = write_once(known.select("bx", "by").distinct(), work_dir(spark, "ground-blocks"))
    unanswered = missing.select("bx", "by").distinct()

    span = cells.agg((F.greatest(F.max("bx") - F.min("bx"), F.max("by") - F.min("by"))).alias("n")).first().n or 0
    pairs, reach = None, FIRST_REACH
    while not ground.isEmpty():
        seen = F.lit(reach >= span) | (F.col("bound") < (reach * BLOCK + 1) ** 2)
        found = write_once(
            _blocks_in_reach(unanswered, ground, reach).where(seen).select("bx", "by", "gx", "gy"), work_dir(spark, "ground-near")
        )
        pairs = found if pairs is None else pairs.unionByName(found)
        unanswered = write_once(unanswered.join(found, ["bx", "by"], "left_anti"), work_dir(spark, "ground-open"))
        if reach >= span or unanswered.isEmpty():
            break
        reach *= 4
    if pairs is None:
        return cells.select("cx", "cy", "ground")

    spots = F.collect_list(F.struct("cx", "cy", "ground")).alias("spots")  # at most BLOCK * BLOCK
    offers = pairs.join(known.groupBy(F.col("bx").alias("gx"), F.col("by").alias("gy")).agg(spots), ["gx", "gy"])

    def offer(spot: Column) -> Column:
        across, along = spot["cx"] - F.col("cx"), spot["cy"] - F.col("cy")
        return F.struct((across * across + along * along).alias("far"), spot["ground"].alias("ground"))

    # Each list is reduced to its best offer before the rows are sorted by cell.
    best = missing.select("cx", "cy", "bx", "by").join(offers, ["bx", "by"]).select(
        "cx", "cy", F.array_min(F.transform("spots", offer)).alias("best")
    )
    filled = best.groupBy("cx", "cy").agg(F.min("best")["ground"].alias("ground"))
    return known.select("cx", "cy", "ground").unionByName(answered).unionByName(filled)
