"""Delete passages of whole lines that an earlier document, or an earlier part of the same one, holds too.

The lines of all documents are sequences of line ids. Prefix doubling sorts
their suffixes: the rank of a suffix by its first 2^k lines follows from two
ranks by half as many. Suffixes with one rank are an interval with that common
prefix; two overlapping ranks name a run of any length. Of equal runs that are
long enough, only the first is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from polder.session import work_dir, write_once


def _doc_key(doc_id: str, text: str) -> Column:
    return F.xxhash64(F.col(doc_id), F.col(text))


def _next_ranks(ranks: DataFrame, half: int, folder: str) -> DataFrame:
    """Ranks of the suffixes (doc, line, rank) by twice as many lines, where others share them."""
    behind = ranks.select("doc", (F.col("line") - half).alias("line"), F.col("rank").alias("then"))
    pairs = write_once(ranks.join(behind, ["doc", "line"]), f"{folder}/pairs{half}")
    shared = pairs.groupBy("rank", "then").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    shared = write_once(
        shared.repartitionByRange("rank", "then").withColumn("part", F.spark_partition_id()), f"{folder}/shared{half}"
    )
    parts = shared.groupBy("part").agg(F.sum("n").alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, 0)  # one row for each task
    starts = parts.select("part", (F.sum("total").over(before) - F.col("total")).alias("start"))
    inside = Window.partitionBy("part").orderBy("rank", "then")
    ranked = shared.join(F.broadcast(starts), "part").select(
        "rank", "then", (F.col("start") + F.sum("n").over(inside)).alias("new")
    )
    return write_once(pairs.join(ranked, ["rank", "then"]).select("doc", "line", F.col("new").alias("rank")), f"{folder}/ranks{half}")


def _candidate_runs(lines: DataFrame, min_words: int) -> DataFrame:
    """Shortest runs of at least ``min_words`` from each first line on, and back from each last line.

    Together they cover every line of every longer run.
    """
    island = F.col("line") - F.row_number().over(Window.partitionBy("doc").orderBy("line"))
    upto = F.sum("words").over(Window.partitionBy("doc", "island").orderBy("line"))
    lines = lines.withColumn("island", island).withColumn("end", upto).withColumn("start", F.col("end") - F.col("words"))
    marks = lines.select(
        "id",
        "doc",
        "island",
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(way).alias("way"), at.cast("long").alias("at"), F.lit(asks).alias("asks"), "line")
                    for way, at, asks in (
                        ("on", F.col("end"), False),
                        ("on", F.col("start") + min_words, True),
                        ("back", F.col("start"), False),
                        ("back", F.col("end") - min_words, True),
                    )
                ]
            )
        ),
    )
    place = Window.partitionBy("doc", "island", "way").orderBy(F.when(F.col("way") == "on", -F.col("at")).otherwise(F.col("at")), "asks")
    seen = place.rowsBetween(Window.unboundedPreceding, 0)
    other = F.when(F.col("way") == "on", F.min(F.when(~F.col("asks"), F.col("line"))).over(seen)).otherwise(
        F.max(F.when(~F.col("asks"), F.col("line"))).over(seen)
    )
    found = marks.withColumn("other", other).filter("asks and other is not null")
    return found.select("id", "doc", F.least("line", "other").alias("first"), F.greatest("line", "other").alias("last")).distinct()


def without_repeated_lines(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_words: int = 50, removed: str = "removed_lines"
) -> DataFrame:
    """Cut runs of lines with at least ``min_words`` words that occurred before from each text.

    Documents are in the order of their ids, and lines in the order of the text;
    the first occurrence of a run stays. ``removed`` (an array of first and last
    line numbers, from 0) is added and replaces a column of that name; other
    columns pass through. A text of which everything was seen before becomes
    empty. A missing text stays missing. Rows without id come first. Rows that
    repeat both id and text are one document and are returned alike.
    """
    folder = work_dir(docs.sparkSession, "lines")
    key = _doc_key(doc_id, text)
    split = docs.select(F.col(doc_id).alias("id"), key.alias("doc"), F.posexplode(F.split(text, "\n")).alias("line", "said"))
    lines = write_once(
        split.select("id", "doc", "line", F.xxhash64("said").alias("rank"), F.regexp_count("said", F.lit(r"\S+")).alias("words")),
        f"{folder}/lines",
    )
    often = lines.groupBy("rank").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("rank")
    lines = write_once(lines.join(often, "rank").distinct(), f"{folder}/repeated")

    runs = write_once(_candidate_runs(lines, min_words).withColumn("n", F.expr("last - first + 1")), f"{folder}/runs")
    longest = runs.agg(F.max("n")).first()[0] or 0
    ranks, length, later = lines.select("doc", "line", "rank"), 1, []
    while length <= longest:
        here = runs.filter((F.col("n") >= length) & (F.col("n") < 2 * length))
        head = ranks.select("doc", F.col("line").alias("first"), F.col("rank").alias("head"))
        tail = ranks.select("doc", (F.col("line") + length - 1).alias("last"), F.col("rank").alias("tail"))
        named = write_once(here.join(head, ["doc", "first"]).join(tail, ["doc", "last"]), f"{folder}/named{length}")
        at = F.struct("id", "doc", "first")
        origin = named.groupBy("n", "head", "tail").agg(F.min(at).alias("origin"), F.count(F.lit(1)).alias("times")).filter("times > 1")
        # a copy that overlaps the first run loses only what lies behind that run
        start = F.when(F.col("doc") == F.col("origin.doc"), F.greatest("first", F.col("origin.first") + F.col("n"))).otherwise(F.col("first"))
        copies = named.join(origin, ["n", "head", "tail"]).filter(at > F.col("origin"))
        later.append(copies.select("doc", start.cast("int").alias("first"), "last").filter("first <= last"))
        if 2 * length <= longest:
            ranks = _next_ranks(ranks, length, folder)
        length *= 2

    columns = [F.col(f"`{c}`") for c in docs.columns if c != removed]
    kind = "array<struct<first:int,last:int>>"
    if not later:
        return docs.select(*columns, F.array().cast(kind).alias(removed))
    cut = later[0]
    for more in later[1:]:
        cut = cut.union(more)
    cut = cut.select("doc", F.explode(F.sequence("first", "last")).alias("line")).distinct()
    cut = cut.withColumn("island", F.col("line") - F.row_number().over(Window.partitionBy("doc").orderBy("line")))
    cut = cut.groupBy("doc", "island").agg(F.min("line").alias("first"), F.max("line").alias("last"))
    cut = cut.groupBy("doc").agg(F.array_sort(F.collect_list(F.struct("first", "last"))).cast(kind).alias("__cut"))

    gone = F.coalesce("__cut", F.array().cast(kind))
    kept = F.filter(F.split(text, "\n"), lambda said, i: ~F.exists("__cut", lambda c: (i >= c["first"]) & (i <= c["last"])))
    rest = F.when(F.col("__cut").isNull(), F.col(text)).otherwise(F.array_join(kept, "\n")).alias(text)
    joined = docs.withColumn("__doc", key).join(cut.withColumnRenamed("doc", "__of"), F.col("__doc") == F.col("__of"), "left")
    return joined.select(*[rest if c == text else F.col(f"`{c}`") for c in docs.columns if c != removed], gone.alias(removed))
