"""Connected patches of cells within each map sheet.

Components are found in two levels so that no task ever holds a whole sheet:

1. Cells are grouped into square blocks of ``block`` x ``block`` cells. Each
   block is labelled on its own with array operations (a group never
   exceeds ``block**2`` cells, however large the sheet). A local component is
   named by its smallest ``(cx, cy)``.
2. Local components that touch across a block border are linked, and the
   smallest name is propagated over that much smaller graph, with the state
   written after every round. Each round also follows the labels found so far,
   so long patches need few rounds.

Every cell ends with the smallest ``(cx, cy)`` of its whole patch.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from polder.session import ship_package
from polder.session import work_dir as new_work_dir

DEFAULT_BLOCK = 128
_OFFSETS = [(dx, dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1) if (dx, dy) != (0, 0)]

_LOCAL_SCHEMA = T.StructType(
    [
        T.StructField("tile_id", T.LongType()),
        T.StructField("cx", T.LongType()),
        T.StructField("cy", T.LongType()),
        T.StructField("lx", T.LongType()),
        T.StructField("ly", T.LongType()),
    ]
)


def components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes, the smallest one that the links ``a``-``b`` lead to."""
    label = np.arange(n)
    while True:
        least, low = label.copy(), np.minimum(label[a], label[b])
        np.minimum.at(least, label[a], low)
        np.minimum.at(least, label[b], low)
        while (least[least] != least).any():
            least = least[least]
        if (least == label).all():
            return label
        label = least


def _label_block(pdf: pd.DataFrame, corners: bool) -> pd.DataFrame:
    """Each cell of a block with the smallest (cx, cy) that is connected to it inside the block."""
    pdf = pdf.sort_values(["cx", "cy"], ignore_index=True)
    cx, cy = pdf["cx"].to_numpy() - pdf["cx"].min(), pdf["cy"].to_numpy() - pdf["cy"].min()
    at = np.full((cx.max() + 2, cy.max() + 3), -1)
    at[cx, cy + 1] = np.arange(len(pdf))
    links = []
    for dx, dy in [(0, 1), (1, 0)] + [(1, 1), (1, -1)] * corners:
        other = at[cx + dx, cy + 1 + dy]
        links.append(np.stack([np.flatnonzero(other >= 0), other[other >= 0]]))
    first = components(len(pdf), *np.concatenate(links, axis=1))
    return pdf.assign(lx=pdf["cx"].to_numpy()[first], ly=pdf["cy"].to_numpy()[first])


def local_labels(cells: DataFrame, block: int = DEFAULT_BLOCK, corners: bool = True) -> DataFrame:
    """Label every cell within its block: ``(tile_id, cx, cy, lx, ly)``."""
    ship_package(cells.sparkSession)
    keyed = cells.select(
        "tile_id",
        "cx",
        "cy",
        F.floor(F.col("cx") / F.lit(block)).alias("_bx"),
        F.floor(F.col("cy") / F.lit(block)).alias("_by"),
    )
    return keyed.groupBy("tile_id", "_bx", "_by").applyInPandas(
        lambda pdf: _label_block(pdf[["tile_id", "cx", "cy"]], corners), _LOCAL_SCHEMA
    )


def _border_links(labelled: DataFrame, block: int, corners: bool) -> DataFrame:
    """Pairs of local labels whose cells touch across a block border (both directions)."""
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx, dy in _OFFSETS if corners or 0 in (dx, dy)])
    b = F.lit(block)
    out = labelled.where(
        (F.pmod(F.col("cx"), b) == 0) | (F.pmod(F.col("cx"), b) == block - 1)
        | (F.pmod(F.col("cy"), b) == 0) | (F.pmod(F.col("cy"), b) == block - 1)
    ).select("tile_id", "cx", "cy", "lx", "ly", F.inline(offsets)).select(
        "tile_id",
        (F.col("cx") + F.col("dx")).alias("ncx"),
        (F.col("cy") + F.col("dy")).alias("ncy"),
        "lx",
        "ly",
        "cx",
        "cy",
    ).where(
        (F.floor(F.col("ncx") / b) != F.floor(F.col("cx") / b)) | (F.floor(F.col("ncy") / b) != F.floor(F.col("cy") / b))
    )
    # Only cells on a block border can touch another block: the join reads
    # those, a small share of all cells, on both sides.
    border = (
        (F.pmod(F.col("cx"), b) == 0) | (F.pmod(F.col("cx"), b) == block - 1)
        | (F.pmod(F.col("cy"), b) == 0) | (F.pmod(F.col("cy"), b) == block - 1)
    )
    other = labelled.where(border).select(
        "tile_id", F.col("cx").alias("ncx"), F.col("cy").alias("ncy"), F.col("lx").alias("mx"), F.col("ly").alias("my")
    )
    return out.join(other, ["tile_id", "ncx", "ncy"]).select("tile_id", "lx", "ly", "mx", "my").distinct()


def connected_labels(cells: DataFrame, work: str | None = None, block: int = DEFAULT_BLOCK,
                     max_rounds: int | None = None, corners: bool = True) -> DataFrame:
    """``(tile_id, cx, cy, px, py)``: every cell with the smallest (cx, cy) of its patch.

    Cells that touch at a corner are connected only with ``corners``.
    """
    spark = cells.sparkSession
    work = work or new_work_dir(spark, "patches")
    labelled = local_labels(cells.select("tile_id", "cx", "cy"), block, corners)
    labelled.write.mode("overwrite").parquet(f"{work}/local")
    labelled = spark.read.parquet(f"{work}/local")
    links = _border_links(labelled, block, corners)
    links.write.mode("overwrite").parquet(f"{work}/links")
    links = spark.read.parquet(f"{work}/links")
    nodes = links.select("tile_id", "lx", "ly").distinct().withColumn("gx", F.col("lx")).withColumn("gy", F.col("ly"))
    rnd = 0
    nodes.write.mode("overwrite").parquet(f"{work}/round={rnd}")
    state = spark.read.parquet(f"{work}/round={rnd}")
    while max_rounds is None or rnd < max_rounds:
        offers = links.join(
            state.select("tile_id", F.col("lx").alias("mx"), F.col("ly").alias("my"), "gx", "gy"), ["tile_id", "mx", "my"]
        ).groupBy("tile_id", "lx", "ly").agg(F.min(F.struct("gx", "gy")).alias("_o"))
        # A label names a component whose own label may be smaller: following it
        # shortens long chains of blocks in each round.
        ahead = state.select("tile_id", F.col("lx").alias("gx"), F.col("ly").alias("gy"), F.struct("gx", "gy").alias("_a"))
        old = F.struct("gx", "gy")
        nxt = state.join(offers, ["tile_id", "lx", "ly"], "left").join(ahead, ["tile_id", "gx", "gy"]).select(
            "tile_id", "lx", "ly", F.least(old, F.coalesce("_o", old), "_a").alias("_g"), old.alias("_old")
        )
        nxt = nxt.select(
            "tile_id", "lx", "ly", F.col("_g.gx").alias("gx"), F.col("_g.gy").alias("gy"),
            (F.col("_g") != F.col("_old")).alias("_changed"),
        )
        rnd += 1
        # The write reports how many labels changed, so a round costs one job.
        seen = Observation(f"patch-round-{rnd}")
        nxt = nxt.observe(seen, F.count_if(F.col("_changed")).alias("changed"))
        nxt.write.mode("overwrite").parquet(f"{work}/round={rnd}")
        state = spark.read.parquet(f"{work}/round={rnd}").drop("_changed")
        if seen.get["changed"] == 0:
            break
    final = state.select("tile_id", "lx", "ly", "gx", "gy")
    return labelled.join(final, ["tile_id", "lx", "ly"], "left").select(
        "tile_id", "cx", "cy",
        F.coalesce("gx", "lx").alias("px"),
        F.coalesce("gy", "ly").alias("py"),
    )


def patches(cells: DataFrame, value: str = "height", work: str | None = None, block: int = DEFAULT_BLOCK) -> DataFrame:
    """One row per patch: its name (smallest cx, then cy), size, maximum and mean of ``value``."""
    labels = connected_labels(cells, work, block)
    joined = labels.join(cells.select("tile_id", "cx", "cy", value), ["tile_id", "cx", "cy"])
    return joined.groupBy("tile_id", F.col("px").alias("patch_cx"), F.col("py").alias("patch_cy")).agg(
        F.count(F.lit(1)).alias("cells"),
        F.max(value).alias(f"max_{value}"),
        F.avg(value).alias(f"mean_{value}"),
    )
