"""Compare the sources of each language by how often they use its words.

Words that enough documents of a language hold become the vocabulary of a
``CountVectorizer``. It turns the words of a source, gathered by how often a piece
of the table mentions them, into sparse vectors, which are weighted and summed.
Sources are compared over the words that occur in them: blocks of words become
small tables of sources by words, whose partial results are added up.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from polder.session import ship_package, work_dir, write_once

BLOCK = 512
PIECE = 1 << 24  # bytes of texts whose words are counted at once
_BREAK = "\0"  # between a language and a word, which never holds it
_LETTERS = bytes(c if c > 127 or chr(c).islower() else c + 32 if chr(c).isupper() else 32 for c in range(256))


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches of ``(lang, source, text)``, cut where their texts exceed ``PIECE`` bytes."""
    for batch in batches:
        part = np.cumsum(pc.binary_length(batch.column(2)).to_numpy(), dtype=np.int64) // PIECE
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        yield from (batch.slice(i, j - i) for i, j in pairwise(cuts) if j > i)


def _words(text: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All terms of the texts in their order, and the number of the text that each stands in."""
    texts = text.to_pylist()
    data = b" ".join([b"", *texts, b""]).translate(_LETTERS)
    letter = np.frombuffer(data, np.uint8) != 32
    edges = np.flatnonzero(letter[1:] != letter[:-1])
    starts = np.cumsum(np.append(0, edges[1::2] - edges[::2]), dtype=np.int32)
    sizes = np.diff(np.searchsorted(edges[::2], np.cumsum([0, *(len(t) + 1 for t in texts)])))
    found = pa.Array.from_buffers(pa.binary(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(data.translate(None, b" "))])
    return found, np.repeat(np.arange(len(texts)), sizes)


def _numbers(values: pa.Array) -> tuple[np.ndarray, pa.Array]:
    coded = values.dictionary_encode()
    return coded.indices.to_numpy().astype(np.int64), coded.dictionary


def _lists(lang: pa.Array, found: pa.Array, sizes: np.ndarray) -> pa.Array:
    """Lists of so many terms each, every term behind the language of its list."""
    of = lang.cast(pa.binary()).take(pa.array(np.repeat(np.arange(len(sizes)), sizes)))
    terms = pc.binary_join_element_wise(of, found, _BREAK.encode())
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()), terms.view(pa.string()))


def language_terms(docs: DataFrame, once: bool = False, enough: int = 0) -> DataFrame:
    """``(lang, source, terms)`` of each document ``(lang, source, text)``; with ``once``, a document lists no term twice.

    Terms are runs of letters and non-ASCII characters, with A to Z in lower
    case, each behind its language. In UTF-8 they are found byte by byte. With
    ``once`` and ``enough``, a term is left out where so many documents read
    together with this one, and of its language, list it already. This still
    tells which terms that many documents hold.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in _pieces(batches):
            lang, source, text = piece.columns
            found, doc = _words(text)
            if once:
                term, terms = _numbers(found)
                rows = len(text)
                held = np.sort((_numbers(lang)[0][doc] * len(terms) + term) * rows + doc)
                held = held[np.diff(held, prepend=-1) != 0]
                if enough:
                    of = held // rows
                    held = np.append(held[:enough], held[enough:][of[enough:] != of[:-enough]])
                held = held[np.argsort(held % rows, kind="stable")]
                doc, found = held % rows, terms.take(pa.array(held // rows % max(len(terms), 1)))
            lists = _lists(lang, found, np.bincount(doc, minlength=len(text)))
            yield pa.RecordBatch.from_arrays([lang, source, lists], ["lang", "source", "terms"])

    read = docs.select("lang", "source", F.col("text").cast("binary"))
    return read.mapInArrow(split, "lang string, source string, terms array<string>")


def source_terms(docs: DataFrame) -> DataFrame:
    """``(lang, source, times, terms)``: terms that a source's documents, read together, mention ``times`` times.

    Terms are those of ``language_terms``. Documents are read together in pieces
    of their table, and each piece lists a term of a source once.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in _pieces(batches):
            lang, source, text = piece.columns
            found, doc = _words(text)
            if not len(found):
                continue
            term, terms = _numbers(found)
            (of, langs), (by, sources) = _numbers(lang), _numbers(source)
            used, times = np.unique((of * len(sources) + by)[doc] * len(terms) + term, return_counts=True)
            group = used // len(terms)
            order = np.lexsort((times, group))
            used, times, group = used[order], times[order], group[order]
            starts = np.flatnonzero(np.append(True, (np.diff(group) != 0) | (np.diff(times) != 0)))
            lang, source = langs.take(pa.array(group[starts] // len(sources))), sources.take(pa.array(group[starts] % len(sources)))
            lists = _lists(lang, terms.take(pa.array(used % len(terms))), np.diff(np.append(starts, len(used))))
            yield pa.RecordBatch.from_arrays([lang, source, pa.array(times[starts]), lists], ["lang", "source", "times", "terms"])

    read = docs.select("lang", "source", F.col("text").cast("binary"))
    return read.mapInArrow(split, "lang string, source string, times long, terms array<string>")


def share(count: str, total: str) -> Column:
    """1 + floor(10**9 * (count + 2) / total), by long division that stays exact up to totals of 9e15."""
    digits, rest = "0L", f"({count} + 2)"
    for _ in range(3):
        digits, rest = f"({digits} * 1000 + {rest} * 1000 div {total})", f"({rest} * 1000 % {total})"
    return F.expr(f"1 + {digits}")


def _difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _compare(block: pa.Table) -> pa.Table:
    """Differences between all sources of a language over one block of words.

    Rows without ``place`` hold the share of words that a source lacks, the
    others the share of one word in one source.
    """
    source, place, p = (block[c].to_numpy() for c in ("number", "place", "p"))
    general = place < 0
    lacks = np.zeros(general.sum(), np.int64)
    lacks[source[general]] = p[general]
    words, column = np.unique(place[~general], return_inverse=True)
    shares = np.repeat(lacks[:, None], len(words), 1)
    shares[source[~general], column] = p[~general]
    sums = [_difference(shares[i + 1 :], shares[i]).sum(1) for i in range(len(lacks))]
    one = np.repeat(np.arange(len(lacks)), [len(s) for s in sums])
    other = np.concatenate([np.arange(i + 1, len(lacks)) for i in range(len(lacks))])
    lang = pa.array([block["lang"][0].as_py()] * len(one), pa.string())
    return pa.table({"lang": lang, "one": one, "other": other, "value": np.concatenate(sums)})


def source_divergence(
    docs: DataFrame, lang: str = "lang", source: str = "source", text: str = "text", min_docs: int = 10, top: int = 10
) -> DataFrame:
    """How far the sources of each language differ, and by which words: (lang, source, part, item, value, rank).

    A language keeps the words that at least ``min_docs`` of its documents hold.
    With ``V`` kept words, a word's share is ``1 + floor(10**9 * (count + 2) /
    (all + 2 * V))``, and two shares differ by ``floor((p - q)**2 / (p + q))``.
    Part ``pair`` sums this over all kept words for each other source of the
    language. Part ``term`` lists the ``top`` words that a source uses more than
    its language does. Ranks follow falling values, then the item by its bytes.

    A missing text, language or source counts as an empty one, and repeated rows
    count as often as they occur. A source without words is compared like any
    other; a language without kept words gives pairs of value 0. An empty table
    gives an empty result. Extra columns are ignored.

    The kept words pass through the driver, as ``CountVectorizer`` holds them
    there; documents, counts and comparisons stay on the executors.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = work_dir(spark, "divergence")
    filled = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((lang, "lang"), (source, "source"), (text, "text"))])
    # Which words a language keeps depends on the documents that hold them, however often they do.
    held = language_terms(filled, once=True, enough=min_docs).select(F.explode("terms").alias("term")).groupBy("term").count()
    counter = CountVectorizer(inputCol="terms", outputCol="vector", minDF=1.0, vocabSize=2**31 - 1)
    model = counter.fit(held.filter(F.col("count") >= min_docs).select(F.array("term").alias("terms")))
    vectors = model.transform(source_terms(filled)).select("lang", "source", "times", F.unwrap_udt("vector").alias("vector"))

    kept, known = Counter(), []
    for i, word in enumerate(model.vocabulary):
        of, _, term = word.rpartition(_BREAK)
        known.append((i, term, kept[of]))
        kept[of] += 1
    words = write_once(spark.createDataFrame(known, "index int, term string, place int"), f"{folder}/words")
    sizes = spark.createDataFrame(list(kept.items()), "lang string, kept long")

    counts = vectors.select("lang", "source", "times", F.inline(F.arrays_zip("vector.indices", "vector.values")))
    counts = counts.select("lang", "source", F.col("indices").alias("index"), (F.col("values").cast("long") * F.col("times")).alias("n"))
    counts = counts.groupBy("lang", "source", "index").agg(F.sum("n").alias("n"))
    counts = write_once(counts, f"{folder}/counts")
    sums = counts.groupBy("lang", "source").agg(F.sum("n").alias("all"))
    groups = filled.select("lang", "source").distinct().join(sums, ["lang", "source"], "left").join(sizes, "lang", "left")
    groups = groups.select(
        "lang",
        "source",
        F.coalesce("kept", F.lit(0)).alias("kept"),
        F.coalesce("all", F.lit(0)).alias("all"),
        (F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1).alias("number"),
    )
    groups = write_once(groups.withColumn("total", F.greatest(F.expr("all + 2 * kept"), F.lit(1))), f"{folder}/groups")

    used = counts.join(groups, ["lang", "source"]).join(words, "index").withColumn("p", share("n", "total"))
    used = write_once(used.select("lang", "source", "number", "index", "term", "place", "n", "p"), f"{folder}/used")
    blocks = F.explode(F.sequence(F.lit(0), F.expr(f"int(greatest(kept - 1, 0) div {BLOCK})")))
    lacking = groups.withColumn("n", F.lit(0)).select("lang", blocks.alias("block"), "number", F.lit(-1).alias("place"), share("n", "total").alias("p"))
    parts = used.select("lang", F.expr(f"int(place div {BLOCK})").alias("block"), "number", "place", "p").unionByName(lacking)
    parts = parts.groupBy("lang", "block").applyInArrow(_compare, "lang string, one long, other long, value long")
    pairs = parts.groupBy("lang", "one", "other").agg(F.sum("value").alias("value"))
    both = F.array(F.struct(F.col("one").alias("number"), F.col("other").alias("to")), F.struct(F.col("other").alias("number"), F.col("one").alias("to")))
    pairs = pairs.select("lang", "value", F.inline(both))
    named = groups.select("lang", "number", "source")
    pairs = pairs.join(named, ["lang", "number"]).join(named.toDF("lang", "to", "item"), ["lang", "to"])

    overall = used.groupBy("lang", "index").agg(F.sum("n").alias("in_lang"))
    lang_sizes = groups.groupBy("lang").agg((F.sum("all") + 2 * F.max("kept")).alias("lang_total"))
    told = used.join(overall, ["lang", "index"]).join(lang_sizes, "lang").withColumn("q", share("in_lang", "lang_total")).filter("p > q")
    told = told.select("lang", "source", F.col("term").alias("item"), F.expr("(p - q) * (p - q) div (p + q)").alias("value"))

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    told = told.withColumn("rank", rank).filter(F.col("rank") <= top)
    pairs = pairs.select("lang", "source", "item", "value").withColumn("rank", rank)
    order = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumn("part", F.lit("pair")).select(order).unionByName(told.withColumn("part", F.lit("term")).select(order))
