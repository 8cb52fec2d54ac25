"""Pack documents into shards of near equal size without splitting groups.

Best-fit decreasing: groups enter, largest first, the shard with the least room
that still holds them. Open shards are kept in a balanced tree by their room.
Only groups that are large against a shard are packed one by one; the many
small ones are first gathered into parcels by the hash of their key, which
bounds what the packing sees, however many documents there are.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from polder.session import work_dir, write_once


class RoomTree:
    """Treap of open shards ordered by (room left, shard number)."""

    def __init__(self) -> None:
        self.root: list | None = None  # [key, priority, left, right]

    def _split(self, node, key):
        """Nodes with smaller keys, and the rest."""
        if node is None:
            return None, None
        if node[0] < key:
            node[3], rest = self._split(node[3], key)
            return node, rest
        less, node[2] = self._split(node[2], key)
        return less, node

    def _join(self, low, high):
        if low is None or high is None:
            return high if low is None else low
        if low[1] > high[1]:
            low[3] = self._join(low[3], high)
            return low
        high[2] = self._join(low, high[2])
        return high

    def add(self, room: int, shard: int) -> None:
        low, high = self._split(self.root, (room, shard))
        priority = (shard * 0x9E3779B97F4A7C15 + room * 0xC2B2AE3D27D4EB4F) & 0xFFFFFFFFFFFFFFFF
        self.root = self._join(self._join(low, [(room, shard), priority, None, None]), high)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the shard with the least room of at least ``size``."""
        low, high = self._split(self.root, (size, -1))
        if high is None:
            self.root = low
            return None
        parent, node = None, high
        while node[2] is not None:
            parent, node = node, node[2]
        if parent is None:
            high = node[3]
        else:
            parent[2] = node[3]
        self.root = self._join(low, high)
        return node[0]


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[int]:
    """Shard number of each size; no shard exceeds ``capacity``, but for a single larger size."""
    tree, shards = RoomTree(), 0
    result = [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        fit = tree.take_tightest(sizes[i])
        if fit is None:
            fit, shards = (capacity, shards), shards + 1
        result[i] = fit[1]
        tree.add(max(0, fit[0] - sizes[i]), fit[1])
    return result


def pack_into(sizes: list[int], shards: int) -> list[int]:
    """Pack into a given number of shards, at nearly the smallest capacity that suffices.

    Sizes above the mean get a shard of their own first; the capacity for the
    others starts at their mean and widens until they fit.
    """
    result, alone = [0] * len(sizes), []
    rest = sorted(range(len(sizes)), key=lambda i: (-sizes[i], i))
    left, total = shards, sum(sizes)
    while rest and left > 1 and sizes[rest[0]] * left >= total:
        alone.append(rest.pop(0))
        total, left = total - sizes[alone[-1]], left - 1
    for shard, i in enumerate(alone):
        result[i] = shard
    slack = 1e-4
    while rest:
        packed = best_fit_decreasing([sizes[i] for i in rest], max(1, math.ceil(total / left * (1 + slack))))
        if max(packed) < left:
            for i, shard in zip(rest, packed, strict=True):
                result[i] = shard + len(alone)
            break
        slack *= 2
    return result


def with_shard(
    docs: DataFrame,
    group: str,
    size: str,
    shards: int | None = None,
    capacity: int | None = None,
    parcels_per_shard: int = 256,
    output: str = "shard",
) -> DataFrame:
    """Add the shard number of each row; rows with equal ``group`` stay together.

    Give either the number of ``shards``, which come out near equal in size, or
    the ``capacity`` of a shard, of which as few as possible are used.
    Rows without group form one group; a missing size counts as 0. A group that
    exceeds a shard by more than a tenth cannot stay whole: it is cut by row
    hash into the fewest pieces that fit. An empty table gives an empty table,
    and an existing column named ``output`` is replaced.

    The driver sees at most about two sizes for each of ``parcels_per_shard``
    parcels of a shard, never a list of groups.
    """
    if (shards is None) == (capacity is None):
        raise ValueError("give either shards or capacity")
    spark = docs.sparkSession
    key = F.xxhash64(F.lit(17), F.col(group))
    groups = write_once(
        docs.groupBy(key.alias("key")).agg(F.sum(F.coalesce(F.col(size), F.lit(0))).cast("long").alias("bytes")),
        work_dir(spark, "shard-groups"),
    )
    total = groups.agg(F.sum("bytes")).first()[0] or 0
    room = max(1, capacity or math.ceil(total / shards))
    parcels = max(1, math.ceil(total / room)) * parcels_per_shard
    large_from = max(1, room // parcels_per_shard)

    pieces: dict[int, int] = {}
    units: list[tuple[int, int, int]] = []  # key of a large group or -1, parcel or piece, bytes
    for r in groups.filter(F.col("bytes") > large_from).orderBy("key").toLocalIterator():
        pieces[r.key] = max(1, math.ceil(r.bytes / (1.1 * room)))
        units += [(r.key, p, math.ceil(r.bytes / pieces[r.key])) for p in range(pieces[r.key])]
    small = groups.filter(F.col("bytes") <= large_from)
    parcel = F.pmod(F.col("key"), F.lit(parcels))
    for r in small.groupBy(parcel.alias("parcel")).agg(F.sum("bytes").alias("bytes")).orderBy("parcel").collect():
        units.append((None, r.parcel, r.bytes))
    sizes = [u[2] for u in units]
    packed = pack_into(sizes, shards) if shards else best_fit_decreasing(sizes, room)

    table = spark.createDataFrame(
        [(k is not None, k or 0, int(p), s) for (k, p, _), s in zip(units, packed, strict=True)],
        "__large boolean, __key long, __part long, __shard int",
    )
    cut = spark.createDataFrame(list(pieces.items()), "__group long, __pieces int")
    row = F.xxhash64(*[F.col(f"`{c}`") for c, t in docs.dtypes if not t.startswith("map")])
    placed = docs.drop(output) if output in docs.columns else docs
    columns = [F.col(f"`{c}`") for c in placed.columns]
    placed = placed.select(*columns, key.alias("__k"), row.alias("__row")).join(
        F.broadcast(cut), F.col("__k") == F.col("__group"), "left"
    )
    large = F.col("__pieces").isNotNull()
    placed = placed.withColumns(
        {
            "__l": large,
            "__g": F.when(large, F.col("__k")).otherwise(F.lit(0)),
            "__p": F.when(large, F.pmod("__row", F.col("__pieces"))).otherwise(F.pmod("__k", F.lit(parcels))),
        }
    )
    same = (F.col("__l") == F.col("__large")) & (F.col("__g") == F.col("__key")) & (F.col("__p") == F.col("__part"))
    return placed.join(F.broadcast(table), same, "left").select(*columns, F.col("__shard").alias(output))


def with_slot(docs: DataFrame, shard: str, order: str, rows_per_cell: int = 50_000, output: str = "slot") -> DataFrame:
    """Number the rows of each shard from 0 without gaps.

    Rows of a shard are dealt into cells by the hash of ``order`` and numbered
    inside each cell; cells before it add their row counts. So no task sorts a
    whole shard. Rows that agree in ``order`` take neighbouring numbers.
    """
    total = docs.count()
    cells = max(1, math.ceil(total / rows_per_cell))
    dealt = docs.withColumn("__cell", F.pmod(F.xxhash64(order), F.lit(cells)))
    before = Window.partitionBy(shard).orderBy("__cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy(shard, "__cell")
        .agg(F.count(F.lit(1)).alias("__n"))
        .select(
            F.col(shard).alias("__s"), F.col("__cell").alias("__c"), F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start")
        )
    )
    inside = F.row_number().over(Window.partitionBy(shard, "__cell").orderBy(order)) - 1
    return (
        dealt.withColumn("__i", inside)
        .join(starts, F.col(shard).eqNullSafe(F.col("__s")) & (F.col("__cell") == F.col("__c")))
        .select(*[F.col(f"`{c}`") for c in docs.columns if c != output], (F.col("__start") + F.col("__i")).alias(output))
    )
