"""Group 64-dimensional integer vectors around centroids with exact arithmetic.

A vector is stored as bit planes: plane ``b`` is one 64-bit number that holds
bit ``b`` of all 64 components, in two's complement. The inner product of two
vectors is then a weighted sum of bit counts over pairs of planes, and squared
distances follow without rounding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from polder.session import ship_package, work_dir, write_once

DIMENSIONS = 64
LARGEST = 2**20  # keeps distances below 2**48, so sums of many fit in 64 bits too


def to_planes(vectors: np.ndarray, width: int) -> np.ndarray:
    """Bit planes, lowest first, of rows of 64 integers that fit in ``width`` bits."""
    bits = vectors[:, None, :] >> np.arange(width)[None, :, None] & 1
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little").view("<u8")[..., 0]


def plane_weights(width: int) -> np.ndarray:
    """Value of a bit in each plane; the highest one carries the sign."""
    weights = 1 << np.arange(width, dtype=np.int64)
    weights[-1] *= -1
    return weights


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner product of planes ``a`` with planes ``b``, row by row or by broadcasting."""
    weights = plane_weights(a.shape[-1])
    total = np.zeros(np.broadcast_shapes(a.shape[:-1], b.shape[:-1]), np.int64)
    for i, x in enumerate(weights):
        for j, y in enumerate(weights):
            total += x * y * np.bitwise_count(a[..., i] & b[..., j]).astype(np.int64)
    return total


def nearest(planes: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of the nearest centroid; of equally near ones, the first."""
    squares = inner_products(planes, planes)[:, None] + inner_products(centroids, centroids)
    distances = squares - 2 * inner_products(planes[:, None], centroids[None])
    cluster = distances.argmin(1)
    return cluster, distances[np.arange(len(planes)), cluster]


def _table(column: pa.Array, kind: type) -> np.ndarray:
    """Rows of an array column whose arrays are equally long."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False).reshape(len(column), -1)


def _packed(rows: DataFrame, width: int) -> DataFrame:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if len(b):
                planes = to_planes(_table(b["vector"], np.int64), width).view(np.int64)
                yield pa.RecordBatch.from_arrays([b["vec_id"], pa.array(list(planes), pa.list_(pa.int64()))], ["vec_id", "planes"])

    return rows.mapInArrow(pack, "vec_id long, planes array<long>")


def _moved(packed: DataFrame, centroids: np.ndarray, width: int) -> np.ndarray:
    """Centroids after one round: the floor of the mean of their vectors, or unchanged without any."""
    targets = to_planes(centroids, width)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(targets), DIMENSIONS), np.int64)
        sizes = np.zeros(len(targets), np.int64)
        for b in batches:
            if len(b):
                planes = _table(b["planes"], np.int64).view(np.uint64)
                cluster, _ = nearest(planes, targets)
                bits = np.unpackbits(np.ascontiguousarray(planes)[..., None].view(np.uint8), axis=2, bitorder="little")
                for c in np.unique(cluster):
                    sums[c] += plane_weights(width) @ bits[cluster == c].sum(0, dtype=np.int64)
                sizes += np.bincount(cluster, minlength=len(targets))
        at = np.indices(sums.shape)
        columns = [at[0].ravel(), at[1].ravel(), sums.ravel(), np.repeat(sizes, DIMENSIONS)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["cluster", "component", "total", "n"])

    parts = packed.mapInArrow(add, "cluster long, component long, total long, n long")
    moved = centroids.copy()
    for r in parts.groupBy("cluster", "component").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).filter("n > 0").collect():
        moved[r.cluster, r.component] = r.total // r.n
    return moved


def usable(vector: str) -> Column:
    """Whether a vector has 64 components, all of them present and small enough for exact distances."""
    small = F.forall(vector, lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)))
    return F.coalesce((F.size(vector) == DIMENSIONS) & small, F.lit(False))


def cluster_vectors(
    vectors: DataFrame, vec_id: str = "vec_id", vector: str = "vector", clusters: int = 16, rounds: int = 3, seed: int = 1
) -> tuple[DataFrame, DataFrame]:
    """Assign integer vectors to centroids: (vec_id, cluster, distance) and (cluster, size, inertia, centroid).

    The centroids start as the vectors whose ids have the smallest SHA-256
    together with ``seed``. Each round assigns all vectors to the nearest
    centroid (squared distance; the smaller number if equal) and moves every
    centroid that has vectors to the floor of their mean. Vectors are then
    assigned once more. ``inertia`` sums the distances of a cluster.

    Vectors that are missing, have other than 64 components, or a component that
    is missing or not below 2**20 in size, take no part. Repeated rows count as
    often as they occur; a row without id is assigned but starts no centroid.
    With fewer vectors than ``clusters`` there are fewer centroids. An empty
    table gives two empty ones. Extra columns are ignored.

    The driver holds the centroids only; vectors stay on the executors as bit
    planes, and each task sends one sum for each cluster and component.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    folder = work_dir(spark, "vector-clusters")
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).cast("array<long>").alias("vector"))
    rows = rows.filter(usable("vector"))
    least, most = rows.agg(F.min(F.array_min("vector")), F.max(F.array_max("vector"))).first()
    width = max(int(most or 0).bit_length(), int(-1 - (least or 0)).bit_length()) + 1
    packed = write_once(_packed(rows, width), f"{folder}/planes")

    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = rows.filter("vec_id is not null").orderBy(order, "vector").limit(clusters).select("vector").collect()
    centroids = np.array([r.vector for r in first], np.int64).reshape(-1, DIMENSIONS)
    kinds = "vec_id long, cluster int, distance long"
    if not len(centroids):
        return spark.createDataFrame([], kinds), spark.createDataFrame([], "cluster int, size long, inertia long, centroid array<long>")
    for _ in range(rounds):
        centroids = _moved(packed, centroids, width)
    targets = to_planes(centroids, width)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if len(b):
                cluster, distance = nearest(_table(b["planes"], np.int64).view(np.uint64), targets)
                yield pa.RecordBatch.from_arrays([b["vec_id"], pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    assigned = write_once(packed.mapInArrow(assign, kinds), f"{folder}/assigned")
    places = spark.createDataFrame([(i, c.tolist()) for i, c in enumerate(centroids)], "cluster int, centroid array<long>")
    facts = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"), F.sum("distance").alias("inertia"))
    facts = places.join(facts, "cluster", "left").select(
        "cluster", F.coalesce("size", F.lit(0)).alias("size"), F.coalesce("inertia", F.lit(0)).alias("inertia"), "centroid"
    )
    return assigned, facts
