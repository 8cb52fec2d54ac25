"""Choose how often each document enters a training mix, so that sources reach target sizes.

A document may belong to several sources. Documents are summed by membership
pattern, and a min-cost flow routes the words of each pattern to the quotas of
its sources; every further copy of a pattern costs more than the one before, so
repetition is spread as evenly as the quotas allow. Inside a pattern, a seeded
hash orders the documents; those that take the last, partial copy come from the
shortest start of that order which holds a choice of the right size.
"""

from __future__ import annotations

import math
from collections import deque
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from polder.session import ship_package, work_dir, write_once

BUCKETS = 4096
GRAIN = 16_384  # sizes are compared in this fraction of the words wanted


def target_sizes(sizes: list[int], weights: list[float], total: float, max_repeat: float) -> list[float]:
    """Share ``total`` by weight; what a source gets above ``max_repeat`` times its size is shared anew."""
    targets = [0.0] * len(sizes)
    open_ones = [i for i, s in enumerate(sizes) if s > 0]
    left = min(total, max_repeat * sum(sizes))
    while open_ones:
        weight = sum(weights[i] for i in open_ones)
        full = [i for i in open_ones if left * weights[i] / weight >= max_repeat * sizes[i]]
        if not full:
            for i in open_ones:
                targets[i] = left * weights[i] / weight
            break
        for i in full:
            targets[i] = float(max_repeat * sizes[i])
            left -= targets[i]
        open_ones = [i for i in open_ones if i not in full]
    return targets


def route(patterns: list[tuple[int, list[int]]], quotas: list[int], max_copies: int) -> list[int]:
    """Words to take from each pattern, by successive cheapest paths.

    ``patterns`` holds the words of each pattern and the sources it belongs to.
    The k-th copy of a pattern costs k - 1 a word.
    """
    source, sink = 0, 1
    first_quota = 2 + len(patterns)
    edges: list[list[int]] = []  # [to, capacity, cost]; edge e ^ 1 is the way back
    out: list[list[int]] = [[] for _ in range(first_quota + len(quotas))]

    def link(a: int, b: int, capacity: int, cost: int) -> None:
        for here, there, room, price in ((a, b, capacity, cost), (b, a, 0, -cost)):
            out[here].append(len(edges))
            edges.append([there, room, price])

    taken = []
    for p, (words, members) in enumerate(patterns):
        taken.append([len(edges) + 2 * k for k in range(max_copies)])
        for k in range(max_copies):
            link(source, 2 + p, words, k)
        for m in members:
            link(2 + p, first_quota + m, words * max_copies, 0)
    for m, quota in enumerate(quotas):
        link(first_quota + m, sink, quota, 0)

    while True:
        cost, via, queue = {source: 0}, {}, deque([source])
        while queue:
            here = queue.popleft()
            for e in out[here]:
                there, room, price = edges[e]
                if room > 0 and cost[here] + price < cost.get(there, math.inf):
                    cost[there], via[there] = cost[here] + price, e
                    queue.append(there)
        if sink not in cost:
            return [sum(edges[e ^ 1][1] for e in copies) for copies in taken]
        path, at = [], sink
        while at != source:
            path.append(via[at])
            at = edges[via[at] ^ 1][0]
        room = min(edges[e][1] for e in path)
        for e in path:
            edges[e][1] -= room
            edges[e ^ 1][1] += room


def closest_choice(sizes: list[int], wanted: int) -> list[int]:
    """Positions of the sizes whose sum comes closest to ``wanted``.

    Only the shortest start of ``sizes`` that reaches it is used. Above
    ``GRAIN`` words, sums are exact to a few parts of that size; they are rounded
    where they end, so errors don't add up.
    """
    unit = max(1.0, wanted / GRAIN)
    goal = round(wanted / unit)
    ends = [round(end / unit) for end in accumulate(sizes, initial=0)]
    steps = [b - a for a, b in zip(ends, ends[1:], strict=False)]
    within = (1 << 2 * goal + 1) - 1
    sums = [1]  # bit n of entry i: the first i sizes hold a choice that adds up to n
    for step in steps:
        if sums[-1] >> goal & 1:
            break
        sums.append((sums[-1] | sums[-1] << step) & within if step <= 2 * goal else sums[-1])
    at = next(n for off in range(goal + 1) for n in (goal - off, goal + off) if sums[-1] >> n & 1)
    chosen = []
    for i in range(len(sums) - 1, 0, -1):
        if not sums[i - 1] >> at & 1:
            chosen.append(i - 1)
            at -= steps[i - 1]
    return chosen[::-1]


def _chosen_buckets(parts: pd.DataFrame) -> pd.DataFrame:
    """One row for a pattern, with a bit for each bucket that takes one more copy."""
    parts = parts.sort_values("bucket")
    bits = np.zeros(BUCKETS, np.uint8)
    bits[parts["bucket"].to_numpy()[closest_choice(parts["words"].tolist(), int(parts["missing"].iloc[0]))]] = 1
    masks = np.packbits(bits, bitorder="little").view("<i8")
    return pd.DataFrame({"pattern": parts["pattern"].iloc[:1], "whole": parts["whole"].iloc[:1], "more": [masks]})


def _pattern(sources: str) -> Column:
    """The sorted distinct sources of a row as one string; a missing list is a missing source."""
    return F.to_json(F.struct(F.array_sort(F.array_distinct(F.coalesce(sources, F.array(F.lit(None).cast("string"))))).alias("s")), {"ignoreNullFields": "false"})


def source_sizes(docs: DataFrame, source: str, size: str) -> list[tuple[str | None, int]]:
    """Words of each source, by code point of its name, the missing source last."""
    rows = docs.groupBy(source).agg(F.sum(F.coalesce(F.col(size), F.lit(0))).cast("long").alias("n")).collect()
    return sorted(((r[0], r[1]) for r in rows), key=lambda r: (r[0] is None, r[0] or ""))


def with_copies(
    docs: DataFrame,
    sources: str,
    size: str,
    key: str,
    targets: dict[str | None, float],
    max_copies: int = 2,
    seed: int = 0,
    output: str = "copies",
) -> DataFrame:
    """Add how many times each document enters the mix (0 to ``max_copies``).

    ``sources`` is an array column with the sources of a document, ``targets``
    the words wanted from each. A source without target gets nothing, a row
    without size weighs nothing. The choice depends on ``seed`` and ``key``
    alone, so a rerun agrees; rows that agree in key, size and sources are
    treated alike. An existing column named ``output`` is replaced.

    The driver sees one row for each membership pattern, never documents.
    Documents are gathered by hash into up to 4,096 buckets for each pattern, and
    buckets are chosen whole, so small patterns choose single documents.
    """
    spark = docs.sparkSession
    ship_package(spark)
    words = F.coalesce(F.col(size), F.lit(0)).cast("long")
    order = F.xxhash64(F.lit(seed), F.col(key), words)
    narrow = write_once(
        docs.select(_pattern(sources).alias("pattern"), F.col(sources).alias("sources"), words.alias("words"), order.alias("order")),
        work_dir(spark, "mix"),
    )
    totals = (
        narrow.groupBy("pattern").agg(F.sum("words").alias("words"), F.first("sources").alias("sources")).orderBy("pattern").collect()
    )
    names = list(targets)
    at = {name: i for i, name in enumerate(names)}
    flows = route(
        [(r.words, sorted({at[s] for s in (r.sources or [None]) if s in at})) for r in totals],
        [round(targets[name]) for name in names],
        max_copies,
    )
    whole = [flow // r.words if r.words else 0 for r, flow in zip(totals, flows, strict=True)]
    plan = spark.createDataFrame(
        [(r.pattern, int(n), int(flow - n * r.words)) for r, n, flow in zip(totals, whole, flows, strict=True)],
        "pattern string, whole int, missing long",
    )

    bucket = F.pmod(order, F.lit(BUCKETS)).cast("int")
    parts = narrow.groupBy("pattern", F.pmod("order", F.lit(BUCKETS)).cast("int").alias("bucket")).agg(F.sum("words").alias("words"))
    chosen = (
        parts.join(F.broadcast(plan), "pattern")
        .groupBy("pattern")
        .applyInPandas(_chosen_buckets, "pattern string, whole int, more array<bigint>")
        .toDF("__pattern", "__whole", "__more")
    )
    chosen = spark.createDataFrame(chosen.collect(), chosen.schema)  # one row for each pattern
    more = F.getbit(F.element_at("__more", F.floor(bucket / 64).cast("int") + 1), bucket % 64)
    return docs.join(F.broadcast(chosen), _pattern(sources) == F.col("__pattern"), "left").select(
        *[F.col(f"`{c}`") for c in docs.columns if c != output], (F.col("__whole") + more.cast("int")).alias(output)
    )
