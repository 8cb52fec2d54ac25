"""Differences between sources equal exact arithmetic over plain word counts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from polder.llm import source_divergence

LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def plain(rows, min_docs, top=10):
    seen, used, result = defaultdict(Counter), defaultdict(Counter), []
    for lang, source, text in rows:
        found = [w.translate(LOWER) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        seen[lang or ""].update(set(found))
        used[lang or "", source or ""].update(found)
    for lang in {lang for lang, _ in used}:
        kept = [w for w, n in seen[lang].items() if n >= min_docs]
        sources = {s: [n[w] for w in kept] for (of, s), n in used.items() if of == lang}

        def shares(counts):
            return [1 + 10**9 * (n + 2) // (sum(counts) + 2 * len(counts)) for n in counts]

        whole = shares([sum(c) for c in zip(*sources.values(), strict=True)])
        for s, counts in sources.items():
            mine = shares(counts)
            pairs = [(-sum((p - q) ** 2 // (p + q) for p, q in zip(mine, shares(c), strict=True)), o.encode()) for o, c in sources.items() if o != s]
            told = [(-((p - q) ** 2 // (p + q)), w.encode()) for p, q, w, n in zip(mine, whole, kept, counts, strict=True) if n and p > q]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(told)[:top])):
                result += [(lang, s, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(ranked)]
    return sorted(result)


@pytest.mark.parametrize("block", [512, 3])
def test_divergence_equals_plain_counts(spark, monkeypatch, block):
    monkeypatch.setattr(source_divergence, "BLOCK", block)
    rng = random.Random(1)
    vocabulary = ["Über", "ÉTÉ", "ab", "AB", "x1y", "字", "İz", "the", "of", "sea", "dune", "\U0001f642"]
    rows = [(rng.choice("ab"), rng.choice("stuv"), " ".join(rng.choices(vocabulary, k=rng.randrange(9)))) for _ in range(150)]
    rows += [("a", "silent", None), ("a", "silent", "1 2"), (None, "s", "sea"), (None, None, "sea"), ("rare", "s", "once"), ("rare", "t", ""), rows[0], rows[0]]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, source string, text string, value int")
    got = source_divergence.source_divergence(docs, min_docs=5)
    assert sorted(map(tuple, got.collect())) == plain(rows, 5)


def test_words_are_learned_from_one_mention_a_document(spark):
    docs = spark.createDataFrame([("n l", "s", "Zee, zee\u00e9n\n ZEE1zee"), ("", "s", "")], "lang string, source string, text string")
    once, every = (source_divergence.language_terms(docs, o).orderBy("lang").collect() for o in (True, False))
    assert [sorted(r.terms) for r in once] == [[], ["n l\0zee", "n l\0zee\u00e9n"]]
    assert [r.terms for r in every] == [[], ["n l\0zee", "n l\0zee\u00e9n", "n l\0zee", "n l\0zee"]]


def test_terms_are_listed_no_more_than_needed(spark):
    texts = ["sea dune sea", "sea", "dune sea", "sea x", ""]
    docs = spark.createDataFrame([("nl", "s", t) for t in texts] + [("en", "s", "sea")], "lang string, source string, text string").coalesce(1)
    listed = Counter(t for r in source_divergence.language_terms(docs, once=True, enough=2).collect() for t in r.terms)
    assert listed == {"nl\0sea": 2, "nl\0dune": 2, "nl\0x": 1, "en\0sea": 1}
    counted = [(r.lang, r.times, sorted(r.terms)) for r in source_divergence.source_terms(docs).collect()]
    assert sorted(counted) == [("en", 1, ["en\0sea"]), ("nl", 1, ["nl\0x"]), ("nl", 2, ["nl\0dune"]), ("nl", 5, ["nl\0sea"])]


@pytest.mark.parametrize("piece", [1, 9, 1000])
def test_long_batches_are_cut_without_loss(monkeypatch, piece):
    monkeypatch.setattr(source_divergence, "PIECE", piece)
    texts = [b"sea, Dune", b"", b"1", b"x", b"the  sea ", b""]
    batch = pa.RecordBatch.from_pydict({"lang": ["nl"] * 6, "source": ["s"] * 6, "text": texts})
    read = []
    for part in source_divergence._pieces([batch, batch[:0]]):
        found, text = source_divergence._words(part["text"])
        read += [[w for w, i in zip(found.to_pylist(), text, strict=True) if i == n] for n in range(len(part))]
    assert read == [[b"sea", b"dune"], [], [], [b"x"], [b"the", b"sea"], []]


def test_no_documents_and_no_kept_words(spark):
    docs = spark.createDataFrame([("a", "s", "x"), ("a", "t", "y")], "lang string, source string, text string")
    assert [tuple(r) for r in source_divergence.source_divergence(docs).orderBy("source").collect()] == [
        ("a", "s", "pair", "t", 0, 1),
        ("a", "t", "pair", "s", 0, 1),
    ]
    assert source_divergence.source_divergence(docs.limit(0)).count() == 0


def test_shares_of_large_counts(spark):
    counts = [(0, 2), (3, 7), (5 * 10**14, 8 * 10**15 + 1), (10**12, 10**12 + 2)]
    got = spark.createDataFrame(counts, "n long, total long").select(source_divergence.share("n", "total")).collect()
    assert [r[0] for r in got] == [1 + 10**9 * (n + 2) // total for n, total in counts]
