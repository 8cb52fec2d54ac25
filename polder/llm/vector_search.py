"""Exact top-k search by inner product over a pivot-distance index.

Each vector is keyed by its nearest pivot and its distance from it. Sorted by
that key, the vectors around a pivot form rings. A query visits rings from the
nearest outwards and stops where the triangle inequality rules out any better
vector. One added component makes all vectors equally long, which turns the
largest inner product into the smallest distance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from polder.session import ship_package, work_dir, write_once

EXACT = 2**53
RING = 256


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of equal length as a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _lengthened(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with one more component, so that each has the squared length ``longest``."""
    x = vectors.astype(np.float64)
    return np.hstack([x, np.sqrt(np.maximum(0.0, longest - (x * x).sum(1)))[:, None]])


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0.0, (a * a).sum(1)[:, None] + (b * b).sum(1)[None, :] - 2 * a @ b.T))


def spread_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Farthest-first choice: each pivot is the sampled vector farthest from those before it."""
    chosen, nearest = [0], _distances(sample, sample[:1])[:, 0]
    while len(chosen) < min(count, len(sample)) and nearest.max() > 0:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, _distances(sample, sample[chosen[-1:]])[:, 0])
    return sample[chosen]


def _products(a: np.ndarray, b: np.ndarray, exact_floats: bool) -> np.ndarray:
    """Inner products of whole numbers; floating point is used where it is exact."""
    return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64) if exact_floats else a @ b.T


class Best:
    """The k best rows of each query found so far; equal scores go to smaller ids."""

    def __init__(self, query_ids: np.ndarray, k: int, floor: np.ndarray) -> None:
        self.ids, self.k, self.floor = query_ids, k, floor.copy()
        self.rows = [np.empty(0, np.int64)] * 3  # query number, score, id

    def offer(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Take the scores (one row for each id, one column for each query) that may count."""
        i, j = np.nonzero((scores >= self.floor[queries][None, :]) & (ids[:, None] != self.ids[queries][None, :]))
        if not len(i):
            return
        q, s, v = (np.concatenate(x) for x in zip(self.rows, (queries[j], scores[i, j], ids[i]), strict=True))
        order = np.lexsort((v, -s, q))
        q, s, v = q[order], s[order], v[order]
        rank = np.arange(len(q)) - np.searchsorted(q, q)
        self.rows = [x[rank < self.k] for x in (q, s, v)]
        last = rank == self.k - 1
        self.floor[q[last]] = np.maximum(self.floor[q[last]], s[last])


def visit_rings(ids, vectors, pivot, distance, queries, from_pivots, reach, best: Best, exact: bool) -> int:
    """Offer every ring that may hold a better row; returns how many products were taken.

    ``from_pivots`` holds the distance of each query from each pivot, and
    ``reach(floor)`` the distance within which a row can still count.
    """
    starts = np.flatnonzero(np.r_[True, pivot[1:] != pivot[:-1]])
    cuts = np.unique(np.concatenate([np.arange(a, b, RING) for a, b in zip(starts, np.r_[starts[1:], len(ids)], strict=True)]))
    ends = np.r_[cuts[1:], len(ids)]
    to = from_pivots[:, pivot[cuts]]
    gap = np.maximum(0.0, np.maximum(distance[cuts][None, :] - to, to - distance[ends - 1][None, :]))
    nearest = np.argsort(gap, axis=1, kind="stable")
    active, taken = np.arange(len(queries)), 0
    for step in range(len(cuts)):
        ring = nearest[active, step]
        near = gap[active, ring] <= reach(best.floor)[active]
        active, ring = active[near], ring[near]
        for r in np.unique(ring):
            asked, rows = active[ring == r], slice(cuts[r], ends[r])
            best.offer(asked, ids[rows], _products(vectors[rows], queries[asked], exact))
            taken += (ends[r] - cuts[r]) * len(asked)
    return taken


def nearest_by_product(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    vec_id: str = "vec_id",
    vector: str = "vector",
    pivots: int = 64,
    sample_rows: int = 2048,
    block: int = 4096,
) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product, for each query.

    Vectors are arrays of whole numbers. Returns query_id, rank from 1, vec_id
    and score; equal scores go to the smaller id. A query never finds rows with
    its own id. Rows with a null id, a null vector or a null component take no
    part, and shorter vectors are filled with zeros. Repeated rows count once;
    of queries that share an id, the one with the smallest vector is asked.
    Empty tables give an empty result.

    Pivots come from a sample of ``sample_rows`` vectors, which also gives each
    query a first bound; every row is indexed. Equal vectors keep their ``k`` +
    1 smallest ids, as no others can be returned. Queries are sent to the index
    in blocks of about ``block`` rows.
    """
    spark = vectors.sparkSession
    ship_package(spark)

    def usable(df: DataFrame) -> DataFrame:
        valid = F.col(vec_id).isNotNull() & F.col(vector).isNotNull() & ~F.exists(vector, lambda x: x.isNull())
        return df.filter(valid).select(F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<long>").alias("v"))

    rows, asked = usable(vectors), usable(queries).groupBy("id").agg(F.min("v").alias("v"))
    square = F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    facts = rows.agg(F.max(F.size("v")).alias("width"), F.max(square).alias("longest")).first()
    n_queries = asked.count()
    schema = "query_id long, rank int, vec_id long, score long"
    if not facts.width or not n_queries:
        return spark.createDataFrame([], schema)
    width, longest = facts.width, facts.longest
    filled = F.slice(F.concat("v", F.array_repeat(F.lit(0).cast("long"), width)), 1, width)
    rows, asked = rows.withColumn("v", filled), asked.withColumn("v", filled)
    same = Window.partitionBy("v").orderBy("id")
    rows = rows.distinct().withColumn("n", F.row_number().over(same)).filter(F.col("n") <= k + 1).drop("n")

    sample = rows.orderBy(F.xxhash64("id"), "id").limit(sample_rows).toArrow()
    sample_ids, sample_vectors = sample["id"].to_numpy(), _matrix(sample["v"])
    centres = spread_pivots(_lengthened(sample_vectors, longest), pivots)

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                far = _distances(_lengthened(_matrix(b["v"]), longest), centres)
                nearest = far.argmin(1).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [b["id"], b["v"], pa.array(nearest), pa.array(far[np.arange(len(far)), nearest])], ["id", "v", "pivot", "distance"]
                )

    index = write_once(
        rows.mapInArrow(keyed, "id long, v array<long>, pivot int, distance double")
        .repartitionByRange("pivot", "distance", "id")
        .sortWithinPartitions("pivot", "distance"),
        work_dir(spark, "vector-index"),
    )

    def searcher(sent):
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            query_ids, asked_vectors, floor, exact = sent.value
            lengths = (asked_vectors.astype(np.float64) ** 2).sum(1)
            plain = np.hstack([asked_vectors.astype(np.float64), np.zeros((len(query_ids), 1))])
            from_pivots = _distances(plain, centres)
            best = Best(query_ids, k, floor)

            def reach(scores: np.ndarray) -> np.ndarray:
                far = np.sqrt(np.maximum(0.0, lengths + longest - 2.0 * scores))
                return far * (1 + 1e-9) + 1e-3

            for b in batches:
                if b.num_rows:
                    ids, pivot, distance = (b[c].to_numpy(zero_copy_only=False) for c in ("id", "pivot", "distance"))
                    order = np.lexsort((distance, pivot))
                    visit_rings(
                        ids[order], _matrix(b["v"])[order], pivot[order], distance[order], asked_vectors, from_pivots, reach, best, exact
                    )
            q, s, v = best.rows
            yield pa.RecordBatch.from_arrays([pa.array(query_ids[q]), pa.array(v), pa.array(s)], ["query_id", "vec_id", "score"])

        return search

    found = None
    blocks = math.ceil(n_queries / block)
    for part in range(blocks):
        q = asked.filter(F.pmod(F.xxhash64("id"), F.lit(blocks)) == part).toArrow()
        if not q.num_rows:
            continue
        query_ids, asked_vectors = q["id"].to_numpy(), _matrix(q["v"])
        bound = float((asked_vectors.astype(np.float64) ** 2).sum(1).max())
        exact = math.sqrt(bound * longest) < EXACT
        lowest = np.full(len(query_ids), np.iinfo(np.int64).min)
        first = Best(query_ids, k, lowest)
        first.offer(np.arange(len(query_ids)), sample_ids, _products(sample_vectors, asked_vectors, exact))
        sent = spark.sparkContext.broadcast((query_ids, asked_vectors, first.floor, exact))
        hits = index.mapInArrow(searcher(sent), "query_id long, vec_id long, score long")
        found = hits if found is None else found.union(hits)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
    )
