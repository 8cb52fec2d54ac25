"""The choice of documents for a mix, against every possible choice."""

from __future__ import annotations

import itertools
import random

from polder.llm import mixture


def test_choice_comes_as_close_as_any():
    rng = random.Random(4)
    for _ in range(200):
        sizes = [rng.choice([0, 1, 7, rng.randrange(1, 400)]) for _ in range(rng.randrange(1, 9))]
        wanted = rng.randrange(0, sum(sizes) + 1)
        chosen = mixture.closest_choice(sizes, wanted)
        best = min(abs(sum(c) - wanted) for n in range(len(sizes) + 1) for c in itertools.combinations(sizes, n))
        assert len(set(chosen)) == len(chosen)
        assert abs(sum(sizes[i] for i in chosen) - wanted) == best


def test_large_sizes_stay_within_the_stated_grain():
    sizes = [999_983] * 3000 + [10**12]
    wanted = 1_234_567_890
    assert abs(sum(sizes[i] for i in mixture.closest_choice(sizes, wanted)) - wanted) < 8 * wanted / mixture.GRAIN + 999_983


def test_small_source_with_one_long_document(spark):
    rows = [(i, "small", size) for i, size in enumerate([2000, 300, 310, 290, 150, 120, 90, 60, 30, 10])]
    rows += [(100 + i, "large", 50) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long").selectExpr("*", "array(source) s")
    targets = {"small": 1105.0, "large": 30_000.0}
    got = mixture.with_copies(docs, "s", "size", "doc_id", targets).selectExpr("source", "size * copies t").groupBy("source").sum("t")
    taken = dict(got.collect())
    assert abs(taken["small"] - 1105) <= 5 and abs(taken["large"] - 30_000) <= 100


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, s array<string>, size long, copies int")
    assert mixture.with_copies(docs, "s", "size", "doc_id", {}).count() == 0
