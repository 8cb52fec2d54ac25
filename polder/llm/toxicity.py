"""Score documents for toxicity by their worst passages.

Each telling word has a log-odds weight with a Dirichlet prior taken from the
whole labelled text; all other words together weigh slightly below zero. One
linear scan finds every passage whose weight cannot be raised by making it
longer or shorter. How often clean text reaches a weight by chance follows an
exponential tail, which turns the passages of a document, whatever its length,
into one number and that into a probability.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polder.llm.words import character_spans, normalised_words
from polder.session import ship_package

TOXICITY_TYPE = "struct<score:double,passages:array<struct<start:int,end:int,weight:double>>>"
SIGNIFICANCE = 0.01
_ARROW_TYPE = pa.struct(
    [
        ("score", pa.float64()),
        ("passages", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("weight", pa.float64())]))),
    ]
)


def best_passages(hits: list[tuple[int, float]], other: float) -> list[tuple[int, int, float]]:
    """All maximal passages (first word, last word, weight).

    ``hits`` holds the place and weight of each telling word, in order; every
    other word weighs ``other``, which is below zero.
    """
    found: list[tuple[int, int, float, float]] = []  # first, last, sum before, sum after
    total, at = 0.0, 0
    for place, weight in hits:
        total += other * (place - at)
        before, total, at = total, total + weight, place + 1
        if weight <= 0:
            continue
        new = (place, place, before, total)
        while True:
            k = len(found) - 1
            while k >= 0 and found[k][2] >= new[2]:
                k -= 1
            if k < 0 or found[k][3] >= new[3]:
                break
            new = (found[k][0], new[1], found[k][2], new[3])
            del found[k:]
        found.append(new)
    return [(first, last, after - before) for first, last, before, after in found]


@dataclass
class ToxicityModel:
    """Weights of telling words, the tail of clean text and the map to a probability."""

    weights: dict[bytes, float]
    other: float
    rate: float = 1.0  # passages that a word of clean text starts
    decay: float = 1.0  # of their number, for each unit of weight
    least: float = 0.0  # smallest weight of a passage
    intercept: float = 0.0
    slope: float = 0.0

    def passages(self, words: list[bytes]) -> list[tuple[int, int, float]]:
        weights = self.weights
        return best_passages([(i, weights[w]) for i, w in enumerate(words) if w in weights], self.other)

    def evidence(self, passages: list[tuple[int, int, float]], n_words: int) -> float:
        """Sum over passages of how unlikely clean text of that length holds one as heavy."""
        chance = math.log(self.rate * max(1, n_words))
        return sum(max(0.0, self.decay * (weight - self.least) - chance) for _, _, weight in passages)

    def score(self, evidence: float) -> float:
        return 1 / (1 + math.exp(-max(-50.0, min(50.0, self.intercept + self.slope * evidence))))


def _above_half(t: int, c: int) -> float:
    """Exponent of the bound on the chance that a fair coin gives t of t + c."""
    n = t + c
    return sum(x * math.log(2 * x / n) for x in (t, c) if x)


def weigh_words(counts: list[tuple[bytes, int, int]], toxic: int, clean: int) -> ToxicityModel:
    """Weights from (word, toxic texts with it, clean texts with it) and the sums of both counts.

    The prior of one text has the classes in the proportions of all labelled
    text. A word is telling if significantly more than half of the texts with it
    are toxic.
    """
    toxic_share = toxic / max(1, toxic + clean)
    weights = {}
    for word, t, c in counts:
        if t > c and _above_half(t, c) >= math.log(1 / SIGNIFICANCE):
            weights[word] = math.log((t + toxic_share) / (c + 1 - toxic_share))
    told = [(t, c) for word, t, c in counts if word in weights]
    share = sum(t for t, _ in told) / max(1, toxic) - sum(c for _, c in told) / max(1, clean)
    return ToxicityModel(weights, -max(1e-3, share))


def fit_probability(groups: list[tuple[float, int, int]]) -> tuple[float, float]:
    """Intercept and slope of a logistic curve through (evidence, documents, toxic ones), by Newton steps."""
    a, b = -2.0, 0.1
    for _ in range(50):
        g = [0.5 * (-2.0 - a) * 0.1, -0.01 * b]
        h = [0.05, 0.0, 0.01]
        for x, n, t in groups:
            p = 1 / (1 + math.exp(-max(-30.0, min(30.0, a + b * x))))
            w = n * p * (1 - p)
            g[0], g[1] = g[0] + t - n * p, g[1] + (t - n * p) * x
            h = [h[0] + w, h[1] + w * x, h[2] + w * x * x]
        det = h[0] * h[2] - h[1] * h[1]
        step = ((h[2] * g[0] - h[1] * g[1]) / det, (h[0] * g[1] - h[1] * g[0]) / det)
        size = max(1.0, abs(step[0]), abs(step[1]))
        a, b = a + step[0] / size, b + step[1] / size
        if size == 1.0 and max(map(abs, step)) < 1e-6:
            break
    return a, max(0.0, b)


def learn_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    sample_rows: int = 60_000,
) -> ToxicityModel:
    """Fit a model on labelled documents.

    Of the labelled rows, about ``sample_rows`` chosen by hash are used; equal
    texts count once. Two thirds of them weigh the words, the others fit the
    tail and the probability. Rows without label or id are left out. Without
    any toxic row, every text gets the same low score.
    """
    spark = docs.sparkSession
    ship_package(spark)
    known = labels.filter(F.col(label).isNotNull() & F.col(doc_id).isNotNull()).select(
        F.col(doc_id).alias("__id"), F.col(label).cast("int").alias("__toxic")
    )
    n = known.count()
    known = known.filter(F.pmod(F.xxhash64("__id"), F.lit(max(1, n))) < sample_rows).groupBy("__id").agg(F.max("__toxic").alias("__toxic"))
    texts = docs.select(F.col(doc_id).alias("__id"), F.col(text).cast("binary").alias("__text"))
    labelled = texts.join(F.broadcast(known), "__id")
    chosen = labelled.groupBy(F.xxhash64("__text").alias("hash")).agg(F.min("__id").alias("__id"), F.max("__toxic").alias("__toxic"))
    chosen = spark.createDataFrame(chosen.select("__id", "__toxic", (F.pmod("hash", F.lit(3)) == 0).alias("__tune")).toArrow())
    sample = texts.join(F.broadcast(chosen), "__id").select("__text", "__toxic", "__tune")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: tuple[Counter, Counter] = (Counter(), Counter())
        for b in batches:
            for t, toxic in zip(b["__text"].to_pylist(), b["__toxic"].to_pylist(), strict=True):
                seen[toxic > 0].update(set(normalised_words(t)))
        both = list(seen[0].keys() | seen[1].keys())
        for at in range(0, len(both), 50_000):
            part = both[at : at + 50_000]
            columns = [pa.array(part, pa.binary()), *(pa.array([seen[k][w] for w in part], pa.int64()) for k in (1, 0))]
            yield pa.RecordBatch.from_arrays(columns, ["word", "toxic", "clean"])

    words = sample.filter("not __tune").mapInArrow(count, "word binary, toxic long, clean long")
    words = words.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).persist()
    sums = words.agg(F.sum("toxic"), F.sum("clean")).first()
    often = [(bytes(r.word), r.toxic, r.clean) for r in words.filter(F.col("toxic") >= 3).orderBy("word").collect()]
    words.unpersist()
    model = weigh_words(often, sums[0] or 0, sums[1] or 0)

    sent = spark.sparkContext.broadcast(model)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = []
            for t, toxic in zip(b["__text"].to_pylist(), b["__toxic"].to_pylist(), strict=True):
                split = normalised_words(t)
                rows.append({"toxic": toxic, "n": len(split), "weights": [p[2] for p in sent.value.passages(split)]})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("toxic", pa.int32()), ("n", pa.int64()), ("weights", pa.list_(pa.float64()))]))

    tuned = sample.filter("__tune").mapInArrow(measure, "toxic int, n long, weights array<double>").toArrow().to_pylist()
    clean = [r for r in tuned if not r["toxic"]]
    chance = [w for r in clean for w in r["weights"]]
    model.least = min(model.weights.values(), default=0.0)
    model.rate = (len(chance) + 0.5) / (sum(r["n"] for r in clean) + 1)
    model.decay = (len(chance) + 1) / (sum(w - model.least for w in chance) + 1)
    groups: dict[float, list[int]] = {}
    for r in tuned:
        at = round(model.evidence([(0, 0, w) for w in r["weights"]], r["n"]), 1)
        group = groups.setdefault(at, [0, 0])
        group[0], group[1] = group[0] + 1, group[1] + (r["toxic"] > 0)
    model.intercept, model.slope = fit_probability([(x, n, t) for x, (n, t) in groups.items()])
    return model


def with_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", output: str = "toxicity") -> DataFrame:
    """Add a struct column with a probability (``score``) and the toxic passages of each whole text.

    Passages are those that clean text of the same length hardly holds, with
    character offsets. A missing or empty text has none and gets the score of
    texts without evidence. Extra columns pass through; an existing column named
    ``output`` is replaced.
    """
    ship_package(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = sent.value
        for batch in texts:
            rows = []
            for t in batch.to_pylist():
                words = normalised_words(t)
                found = model.passages(words)
                told = [p for p in found if model.evidence([p], len(words)) > 0]
                spans = character_spans(t, [p[:2] for p in told]) if told else []
                passages = [{"start": a, "end": b, "weight": p[2]} for (a, b), p in zip(spans, told, strict=True)]
                rows.append({"score": model.score(model.evidence(found, len(words))), "passages": passages})
            yield pa.array(rows, _ARROW_TYPE)

    return docs.withColumn(output, F.arrow_udf(score, TOXICITY_TYPE)(F.col(text).cast("binary")))
