"""Group documents whose sets of word shingles are nearly equal.

Minimum hashes of each set are cut into bands, and sets that agree in a band
meet in a bucket. Of every minimum only the two lowest bits are kept; packed
into a few numbers, they estimate the similarity of two sets by counting bits.
Pairs that may be similar enough are confirmed on the full sets.

Documents with equal sets are one node from the start. A bucket never compares
all its nodes with each other at once: in each round, all are compared with a
few pivots, and buckets whose nodes have become one group are done. After the
first round, longer signatures tell the sets that are left apart before they
are paired.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from polder.session import ship_package, work_dir, write_once

BANDS, ROWS = 42, 6
HASHES = 256  # the bands use the first 252
WORDS = HASHES // 32
FINE = 8
MEMBERS = 4096
CACHED_WORDS = 400_000

_RANDOM = np.random.default_rng(1)
_FACTORS = _RANDOM.integers(0, 2**31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _RANDOM.integers(0, 2**32, HASHES, dtype=np.uint32)
_BAND_FACTORS = _RANDOM.integers(0, 2**63, (BANDS, ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_RANDOM_TURNS = _RANDOM.integers(0, 2**63, FINE, dtype=np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


class _WordHashes(dict):
    """64-bit hashes of words; the first ones met are kept."""

    def __missing__(self, word: bytes) -> int:
        import xxhash

        value = xxhash.xxh3_64_intdigest(word)
        if len(self) < CACHED_WORDS:
            self[word] = value
        return value


@functools.cache
def _word_hashes() -> _WordHashes:
    return _WordHashes()


def shingles(text: bytes | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words; a shorter text is one run."""
    words = text.lower().split() if text else []
    if not words:
        return np.empty(0, np.uint64)
    codes = np.fromiter(map(_word_hashes().__getitem__, words), np.uint64, len(words))
    runs = max(1, len(codes) - width + 1)
    value = np.zeros(runs, np.uint64)
    for i in range(min(width, len(codes))):
        value = _mixed(value * _STEP + codes[i : i + runs])
    return np.unique(value)


def minima(values: np.ndarray) -> np.ndarray:
    """Minimum of a set under each hash function."""
    low, result = values.astype(np.uint32), np.full(HASHES, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(low), 1024):
        hashed = np.multiply.outer(_FACTORS, low[at : at + 1024])
        hashed += _SHIFTS[:, None]
        np.minimum(result, hashed.min(1), out=result)
    return result


def pack(least: np.ndarray) -> np.ndarray:
    """The two lowest bits of each minimum, 32 to a number."""
    bits = (least & np.uint32(3)).astype(np.uint64).reshape(WORDS, 32)
    return (bits << (np.arange(32, dtype=np.uint64) * np.uint64(2))).sum(1, dtype=np.uint64)


def band_keys(least: np.ndarray) -> np.ndarray:
    rows = least[: BANDS * ROWS].astype(np.uint64).reshape(BANDS, ROWS)
    return _mixed((rows * _BAND_FACTORS).sum(1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64) * _STEP)


def _signature() -> list[str]:
    return [f"s{i}" for i in range(WORDS)]


def _unequal(x: Column) -> Column:
    """How many of the 32 pairs of bits in a difference are not zero."""
    return F.bit_count(x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(F.lit(0x5555555555555555)))


def estimated_similarity(a: str, b: str) -> Column:
    """Similarity of two packed signatures; a quarter of unequal minima agree in two bits by chance."""
    unequal = F.lit(0)
    for s in _signature():
        x = F.col(f"{a}.{s}").bitwiseXOR(F.col(f"{b}.{s}"))
        unequal = unequal + _unequal(x)
    return 1 - unequal / (HASHES * 0.75)


def sketches(docs: DataFrame, doc_id: str, text: str, width: int) -> DataFrame:
    """Per document: set size, a 128-bit name of the set, band keys and packed signature."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            sizes, names, bands, packed = [], [], [], []
            for t in b["text"].to_pylist():
                values = shingles(t, width)
                least = minima(values)
                sizes.append(len(values))
                names.append(_set_name(values))
                bands.append(band_keys(least).view(np.int64))
                packed.append(pack(least).view(np.int64))
            table = np.array(packed, np.int64).reshape(-1, WORDS)
            columns = [b["doc_id"], pa.array(sizes, pa.int64()), pa.array(names, pa.binary()), pa.array(bands, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(
                columns + [pa.array(table[:, i]) for i in range(WORDS)], ["doc_id", "n", "node", "bands", *_signature()]
            )

    schema = "doc_id long, n long, node binary, bands array<long>, " + ", ".join(f"{s} long" for s in _signature())
    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text")).mapInArrow(sketch, schema)


def _set_name(values: np.ndarray) -> bytes:
    """128-bit name of a set of shingles."""
    return np.array([values.sum(dtype=np.uint64), _mixed(values + _STEP).sum(dtype=np.uint64)], np.uint64).tobytes()


def _full_sets(docs: DataFrame, width: int) -> DataFrame:
    """The set of each text, by its name."""

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            sets = [shingles(t, width) for t in b["text"].to_pylist()]
            columns = [pa.array(map(_set_name, sets), pa.binary()), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["node", "shingles"])

    return docs.mapInArrow(expand, "node binary, shingles array<long>")


def _fine_signatures(sets: DataFrame) -> DataFrame:
    """A signature of ``FINE`` times as many hashes for each set."""
    turns = _RANDOM_TURNS

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            signed = []
            for values in b["shingles"]:
                x = values.values.to_numpy().view(np.uint64)
                signed.append(np.concatenate([pack(minima(_mixed(x ^ t))) for t in turns]).view(np.int64))
            yield pa.RecordBatch.from_arrays([b["node"], pa.array(signed, pa.list_(pa.int64()))], ["node", "fine"])

    return sets.mapInArrow(sign, "node binary, fine array<long>")


def _fine_pairs(now: DataFrame, chosen: DataFrame, fine: DataFrame, least: float, percent: int) -> DataFrame:
    """Pairs (a, b) of a pivot and a set of its bucket, in different groups, whose longer signatures agree enough.

    A task compares up to ``MEMBERS`` pivots of a bucket with about as many of its
    sets at a time, and names a pair in the first bucket that compares the two.
    """

    def compare(rows: pa.Table) -> pa.Table:
        bits = rows["fine"].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(len(rows), -1)
        n, pivot = rows["n"].to_numpy(), rows["pivot"].to_numpy(zero_copy_only=False)
        group = rows["label"].combine_chunks().dictionary_encode().indices.to_numpy()
        buckets, node, here = rows["buckets"].to_pylist(), rows["node"].to_pylist(), rows["bucket"][0].as_py()
        others, found = np.flatnonzero(~pivot), []
        for i in np.flatnonzero(pivot):
            fits = np.minimum(n[others], n[i]) * 100 >= np.maximum(n[others], n[i]) * percent
            near = others[fits & (group[others] != group[i])]
            x = bits[near] ^ bits[i]
            unequal = np.bitwise_count((x | x >> np.uint64(1)) & np.uint64(0x5555555555555555)).sum(1, dtype=np.int64)
            known = set(buckets[i])
            for j in near[1 - unequal / (FINE * HASHES * 0.75) >= least]:
                if min(known.intersection(buckets[j])) == here:
                    found.append(sorted((node[i], node[j])))
        return pa.table([pa.array([f[k] for f in found], pa.binary()) for k in (0, 1)], names=["a", "b"])

    def blocks(count: Column) -> Column:
        return F.explode(F.sequence(F.lit(0), F.floor((count - 1) / MEMBERS).cast("int")))

    def told(sets: DataFrame) -> DataFrame:
        return sets.groupBy("node").agg(F.collect_set("bucket").alias("buckets")).join(fine, "node")

    columns = ["bucket", "node", "n", "label"]
    part = F.pmod(F.xxhash64("node"), F.floor((F.col("size") - 1) / MEMBERS) + 1).cast("int")
    asked = chosen.groupBy("bucket").agg(F.count(F.lit(1)).alias("asked"))
    members = now.join(asked, "bucket").select(*columns, part.alias("part"), blocks(F.col("asked")).alias("turn"), F.lit(False).alias("pivot"))
    turn = F.floor((F.row_number().over(Window.partitionBy("bucket").orderBy("node")) - 1) / MEMBERS).cast("int")
    pivots = chosen.withColumn("turn", turn).select(*columns, blocks(F.col("size")).alias("part"), "turn", F.lit(True).alias("pivot"))
    both = members.join(told(now), "node").unionByName(pivots.join(told(chosen), "node"))
    return both.groupBy("bucket", "part", "turn").applyInArrow(compare, "a binary, b binary")


def join_groups(groups: DataFrame, links: DataFrame, folder: str) -> DataFrame:
    """Merge the groups of (node, label) that ``links`` (a, b) connect; the smallest label stays.

    Links are first drawn between labels. Each pass gives every label the
    smallest one next to it and follows that label's own choice, so chains
    shorten by half or more.
    """
    left, right = groups.select(F.col("node").alias("a"), F.col("label").alias("u")), groups.select(
        F.col("node").alias("b"), F.col("label").alias("v")
    )
    drawn = links.join(left, "a").join(right, "b").filter("u != v").select("u", "v").distinct()
    drawn = write_once(drawn.union(drawn.select("v", "u")).distinct(), f"{folder}/drawn")
    best = write_once(drawn.groupBy("u").agg(F.min("v").alias("v")).select("u", F.least("u", "v").alias("to")), f"{folder}/pass0")
    step = 0
    while True:
        step += 1
        near = drawn.join(best.select(F.col("u").alias("v"), F.col("to").alias("other")), "v").groupBy("u").agg(F.min("other").alias("other"))
        moved = best.join(near, "u").select("u", F.least("to", "other").alias("next"), F.col("to").alias("was"))
        jump = best.select(F.col("u").alias("next"), F.col("to").alias("far"))
        moved = moved.join(jump, "next").select("u", F.least("next", "far").alias("to"), "was")
        moved = write_once(moved, f"{folder}/pass{step}")
        best = moved.select("u", "to")
        if moved.filter("to != was").isEmpty():
            break
    return groups.join(best, groups.label == best.u, "left").select("node", F.coalesce("to", "label").alias("label"))


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80, first_pivots: int = 2
) -> DataFrame:
    """Groups of near duplicates: (doc_id, n_shingles, component_id, kept), one row for each document.

    Texts are lower-cased (A to Z) and split at white space. A document's set
    holds its distinct runs of ``width`` words; a shorter text is one run. Two
    documents are linked if 100 times their common shingles are at least
    ``percent`` times those of either. ``component_id`` is the smallest id that
    links lead to, and ``kept`` marks the document with that id.

    A missing text, or one without words, has an empty set and no links. Ids are
    whole numbers; a row without id can be linked but gives no group its name.
    Rows that repeat an id are returned as often as they occur. Extra columns
    are ignored, and an empty table gives an empty result.

    The bands miss a pair at 80 per cent with a chance of about 1 in 300,000,
    and only if no other document links the two.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = work_dir(spark, "near-duplicates")
    seen = write_once(sketches(docs, doc_id, text, width), f"{folder}/sketches")
    signature = _signature()
    nodes = seen.filter("n > 0").groupBy("node").agg(F.min("doc_id").alias("doc_id"), *[F.first(c).alias(c) for c in ("n", "bands", *signature)])
    nodes = write_once(nodes, f"{folder}/nodes")

    placed = nodes.select("node", F.explode("bands").alias("bucket"))
    shared = placed.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    members = write_once(placed.join(shared, "bucket").join(nodes.select("node", "n"), "node"), f"{folder}/members")
    groups = write_once(members.select("node").distinct().select("node", F.col("node").alias("label")), f"{folder}/groups0")
    wanted = nodes.join(groups, "node", "left_semi").select(F.col("doc_id").alias("wanted")).distinct()
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text"))
    texts = texts.join(wanted, F.col("doc_id").eqNullSafe(F.col("wanted")), "left_semi").select("text")
    sets = write_once(_full_sets(texts, width).dropDuplicates(["node"]), f"{folder}/sets")

    margin = 5 * (percent * (100 - percent)) ** 0.5 / 100 / HASHES**0.5 / 0.75
    tested, pivots, round_ = 0, first_pivots, 0
    now = members.withColumn("label", F.col("node"))
    while not now.isEmpty():
        round_ += 1
        if round_ == 2:
            fine = _fine_signatures(sets.join(now.select("node").distinct(), "node", "left_semi"))
            fine = write_once(fine, f"{folder}/fine")
        order = "row_number() over (partition by bucket order by node)"
        chosen = now.withColumn("place", F.expr(order)).filter(F.col("place") <= pivots).filter(F.col("place") > tested)
        if round_ == 1:
            alike = (
                (F.col("a.bucket") == F.col("b.bucket"))
                & (F.col("a.label") != F.col("b.label"))
                & (F.least("a.n", "b.n") * 100 >= F.greatest("a.n", "b.n") * percent)
                & (estimated_similarity("a", "b") >= percent / 100 - margin)
            )
            signed = nodes.select("node", *signature)
            pairs = chosen.join(signed, "node").alias("a").join(now.join(signed, "node").alias("b"), alike)
            pairs = pairs.select(F.least("a.node", "b.node").alias("a"), F.greatest("a.node", "b.node").alias("b"))
        else:
            pairs = _fine_pairs(now, chosen, fine, percent / 100 - margin / FINE**0.5, percent)
        pairs = pairs.distinct()
        pairs = write_once(pairs, f"{folder}/pairs{round_}")
        one, two = sets.select(F.col("node").alias("a"), F.col("shingles").alias("x")), sets.select(
            F.col("node").alias("b"), F.col("shingles").alias("y")
        )
        common = F.size(F.array_intersect("x", "y"))
        links = (
            pairs.join(one, "a")
            .join(two, "b")
            .filter(common * 100 >= (F.size("x") + F.size("y") - common) * percent)
            .select("a", "b")
        )
        links = write_once(links, f"{folder}/links{round_}")
        if not links.isEmpty():
            groups = write_once(join_groups(groups, links, f"{folder}/join{round_}"), f"{folder}/groups{round_}")
        tested, pivots = pivots, pivots * 64
        # a bucket whose nodes are one group, or were all pivots, never opens again
        left = write_once(members.filter(F.col("size") > tested).join(groups, "node"), f"{folder}/left{round_}")
        several = left.groupBy("bucket").agg(F.min("label").alias("low"), F.max("label").alias("high")).filter("low != high")
        now = write_once(left.join(several, "bucket", "left_semi"), f"{folder}/open{round_}")
        members = now.drop("label")

    named = nodes.select("node", "doc_id").join(groups, "node", "left").withColumn("label", F.coalesce("label", "node"))
    smallest = groups.join(nodes.select("node", "doc_id"), "node").groupBy("label").agg(F.min("doc_id").alias("least"))
    named = named.join(smallest, "label", "left").select("node", F.coalesce("least", "doc_id").alias("component_id"))
    result = seen.select("doc_id", "n", "node").join(named, "node", "left")
    return result.select(
        "doc_id",
        F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def without_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """One document of each group of near duplicates, with its columns unchanged.

    The one with the smallest id stays, and of rows that repeat id and text one
    stays. Rows without id cannot be told apart by it and all stay.
    """
    marked = near_duplicates(docs, doc_id, text, **options)
    kept = marked.filter(F.col("kept") & F.col("doc_id").isNotNull()).select(F.col("doc_id").alias(doc_id)).distinct()
    chosen = docs.join(kept, doc_id, "left_semi").dropDuplicates([doc_id, text])
    return chosen.unionByName(docs.filter(F.col(doc_id).isNull()))
