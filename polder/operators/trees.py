"""Single trees: every canopy cell leads uphill to a treetop, and the cells that reach one are its crown."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polder.session import ship_package, write_once

DEFAULT_BLOCK = 128
_AROUND = [(dx, dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)]
_CLIMBED = "cx long, cy long, height double, tx long, ty long, leaves boolean"


def _climb(key: tuple, cells: pa.Table, block: int) -> pa.Table:
    """Where the cells of a block end up: at a treetop, or at the first cell outside the block."""
    west, south, size = key[0].as_py() * block - 1, key[1].as_py() * block - 1, block + 2
    x, y = cells["cx"].to_numpy() - west, cells["cy"].to_numpy() - south
    height = np.full((size, size), -np.inf)
    height[x, y] = cells["height"].to_numpy()
    around = [height[1 + dx : size - 1 + dx, 1 + dy : size - 1 + dy] for dx, dy in _AROUND]
    step = np.array([dx * size + dy for dx, dy in _AROUND])[np.argmax(around, axis=0)]  # the first of equally high ones
    leads = np.arange(size * size).reshape(size, size)
    leads[1:-1, 1:-1] += step
    leads = leads.ravel()
    while (leads[leads] != leads).any():
        leads = leads[leads]
    own = (x > 0) & (x <= block) & (y > 0) & (y <= block)
    x, y = x[own], y[own]
    tx, ty = np.divmod(leads[x * size + y], size)
    leaves = (tx == 0) | (tx > block) | (ty == 0) | (ty > block)
    columns = [x + west, y + south, height[x, y], tx + west, ty + south, leaves]
    return pa.table([pa.array(c) for c in columns], names=["cx", "cy", "height", "tx", "ty", "leaves"])


def trees(canopy: DataFrame, work: str, block: int = DEFAULT_BLOCK) -> DataFrame:
    """One row per tree of the canopy cells ``(cx, cy, height)``: its top, crown size and mean height.

    A cell leads to the highest cell among itself and its eight neighbours, of
    equally high ones to the lowest ``cx``, then ``cy``. Blocks also get the cells
    around them; ways that leave a block are joined up, twice as far each time.
    """
    ship_package(canopy.sparkSession)
    near = ", ".join(f"struct(floor((cx + {dx}) / {block}) as bx, floor((cy + {dy}) / {block}) as by)" for dx, dy in _AROUND)
    spread = canopy.select("cx", "cy", "height", F.expr(f"inline(array_distinct(array({near})))"))
    climbed = spread.groupBy("bx", "by").applyInArrow(lambda key, cells: _climb(key, cells, block), _CLIMBED)
    climbed = write_once(climbed, f"{work}/climbed")
    entered = climbed.where("leaves").select(F.col("tx").alias("cx"), F.col("ty").alias("cy")).distinct()
    ways = write_once(climbed.join(entered, ["cx", "cy"]).select("cx", "cy", "tx", "ty", "leaves"), f"{work}/ways0")
    step = 0
    while not ways.where("leaves").isEmpty():
        step += 1
        further = ways.select(F.col("cx").alias("tx"), F.col("cy").alias("ty"), F.struct("tx", "ty", "leaves").alias("next"))
        open_ways = ways.where("leaves").join(further, ["tx", "ty"]).select("cx", "cy", "next.*")
        ways = write_once(ways.where("not leaves").unionByName(open_ways), f"{work}/ways{step}")
    ends = ways.select(F.col("cx").alias("tx"), F.col("cy").alias("ty"), F.struct("tx", "ty").alias("top"))
    there = climbed.where("leaves").join(ends, ["tx", "ty"]).select("cx", "cy", "height", "top.*")
    reached = climbed.where("not leaves").select("cx", "cy", "height", "tx", "ty").unionByName(there)
    top = (F.col("cx") == F.col("tx")) & (F.col("cy") == F.col("ty"))
    return reached.groupBy(F.col("tx").alias("cx"), F.col("ty").alias("cy")).agg(
        F.max(F.when(top, F.col("height"))).alias("height"),
        F.count(F.lit(1)).alias("crown_cells"),
        F.avg("height").alias("mean_height"),
    )
