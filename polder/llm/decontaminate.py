"""Find passages of benchmark questions and answers inside documents.

Every distinct benchmark word becomes one symbol, so a window of words is a
short string. All windows form one Aho-Corasick automaton, and each document is
read once, whatever the number of windows. Hits are mapped back to character
offsets of the original text.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polder.llm.words import character_spans, normalised_words
from polder.session import ship_package, work_dir, write_once

OVERLAP_TYPE = (
    "struct<n_words:bigint,n_hit:bigint,items:array<string>,"
    "runs:array<struct<first:int,last:int>>,spans:array<struct<start:int,end:int>>>"
)
_ARROW_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("n_hit", pa.int64()),
        ("items", pa.list_(pa.string())),
        ("runs", pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))),
        ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
    ]
)

_UNKNOWN = "\0"


class WindowAutomaton:
    """Aho-Corasick automaton over the word windows of a set of benchmark items."""

    def __init__(self, items: list[tuple[str, bytes | None]], window: int) -> None:
        import ahocorasick

        self.symbols: dict[bytes, str] = {}
        owners: dict[str, set[str]] = defaultdict(set)
        for item_id, text in items:
            coded = "".join(map(self._symbol, normalised_words(text)))
            width = min(window, len(coded))
            for start in range(len(coded) - width + 1 if width else 0):
                owners[coded[start : start + width]].add(item_id)
        self.automaton = ahocorasick.Automaton()
        for key, ids in owners.items():
            self.automaton.add_word(key, (len(key), tuple(sorted(ids))))
        self.automaton.make_automaton()
        self.empty = not owners

    def _symbol(self, word: bytes) -> str:
        n = len(self.symbols) + 1
        return self.symbols.setdefault(word, chr(n if n < 0xD800 else n + 0x800))

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Runs of hit words (first and last word) and the items they come from."""
        if self.empty:
            return [], set()
        coded = "".join(map(self.symbols.get, words, repeat(_UNKNOWN)))
        runs: list[tuple[int, int]] = []
        items: set[str] = set()
        for last, (width, ids) in self.automaton.iter(coded):
            runs.append((last - width + 1, last))
            items.update(ids)
        return merge_runs(runs), items


def merge_runs(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Join overlapping or adjacent runs of words."""
    merged: list[tuple[int, int]] = []
    for first, last in sorted(runs):
        if merged and first <= merged[-1][1] + 1:
            merged[-1] = (merged[-1][0], max(last, merged[-1][1]))
        else:
            merged.append((first, last))
    return merged


def _scanner(items, window: int):
    """Arrow function of (text, earlier overlap) for one block of benchmark items."""

    def scan(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        automaton = WindowAutomaton(items.value, window)
        for texts, earlier in columns:
            rows = []
            for text, before in zip(texts.to_pylist(), earlier.to_pylist(), strict=True):
                words = normalised_words(text)
                runs, found = automaton.scan(words)
                if before:
                    runs = merge_runs(runs + [(r["first"], r["last"]) for r in before["runs"]])
                    found.update(before["items"])
                rows.append(
                    {
                        "n_words": len(words),
                        "n_hit": sum(last - first + 1 for first, last in runs),
                        "items": sorted(found),
                        "runs": [{"first": a, "last": b} for a, b in runs],
                        "spans": [{"start": a, "end": b} for a, b in character_spans(text, runs)],
                    }
                )
            yield pa.array(rows, _ARROW_TYPE)

    return F.arrow_udf(scan, OVERLAP_TYPE)


def with_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = 10,
    block_bytes: int = 2_000_000,
    output: str = "overlap",
) -> DataFrame:
    """Add a struct column telling which words of each document a benchmark contains.

    A window is ``window`` consecutive words of an item; a shorter item is one
    window. ``n_hit`` counts document words inside any occurrence of a window,
    ``items`` lists the items found, ``runs`` and ``spans`` give the hit words
    as word numbers and as character offsets of the original text.

    A null or empty text has no words and no hits; an item without words is
    never found, and an item without id is reported as the empty string. Extra
    columns pass through; an existing column named ``output`` is replaced.

    The automaton is sent to every task, so it covers at most about
    ``block_bytes`` of benchmark text. A larger benchmark is split into blocks
    of items, and the documents are read once for each block.
    """
    spark = docs.sparkSession
    ship_package(spark)
    items = benchmark.select(
        F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("id"), F.col(item_text).cast("binary").alias("text")
    )
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(total / block_bytes))
    found = F.lit(None).cast(OVERLAP_TYPE)
    for block in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block)
        sent = spark.sparkContext.broadcast([(r.id, bytes(r.text or b"")) for r in part.collect()])
        docs = docs.withColumn(output, _scanner(sent, window)(F.col(text).cast("binary"), found))
        found = F.col(output)
        if block < blocks - 1:
            docs = write_once(docs, work_dir(spark, "overlap"))
    return docs


def without_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Documents that share no window of words with the benchmark, with their columns unchanged."""
    marked = with_overlap(docs, benchmark, output="__overlap", **options)
    return marked.filter(F.col("__overlap.n_hit") == 0).select(*[F.col(f"`{c}`") for c in docs.columns])
