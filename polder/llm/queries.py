"""Corpus jobs: each reads the tables below a data folder and applies one operator to all of its table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from polder.llm import (
    chat,
    decontaminate,
    lm_scoring,
    mixture,
    near_duplicates,
    repeated_lines,
    secret_scan,
    shards,
    source_divergence,
    token_prefix,
    toxicity,
    vector_clusters,
    vector_search,
)
from polder.session import work_dir, write_once
from polder.sources.tables import table_path

MIX_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MIX_REPEAT = 2
SHARDS = 24
CONTEXT = 1024
TOXIC_FROM = 0.3


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def word_count(text: str) -> Column:
    """Number of runs of characters other than space, tab and line breaks."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document that lie inside a ten-word window of a benchmark item."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    found = decontaminate.with_overlap(docs, read(spark, root, "benchmark"))
    items = F.col("overlap.items")
    return found.select(
        "doc_id",
        "overlap.n_words",
        "overlap.n_hit",
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.col("overlap.n_hit") > 0).alias("contaminated"),
    )


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of each document; shards are near equal in bytes and equal texts stay together."""
    docs = read(spark, root, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
        F.sha2("text", 256).alias("same"),
    )
    docs = write_once(docs, work_dir(spark, "shard-sizes"))
    placed = shards.with_shard(docs, group="same", size="size", shards=SHARDS).drop("same")
    return shards.with_slot(placed, "shard", "doc_id").select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def source_targets(sizes: list[tuple[str | None, int]]) -> dict[str | None, float]:
    """Words wanted from each source: weights 5, 2 and 1 in turn over one and a half times all words."""
    weights = [MIX_WEIGHTS[i % len(MIX_WEIGHTS)] for i in range(len(sizes))]
    words = [n for _, n in sizes]
    return dict(zip([s for s, _ in sizes], mixture.target_sizes(words, weights, MIX_SHARE * sum(words), MIX_REPEAT), strict=True))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that each document gives to a mix of weighted sources, repeats counted."""
    docs = read(spark, root, "documents").select("doc_id", "source", word_count("text").alias("size"))
    docs = write_once(docs, work_dir(spark, "mix-sizes"))
    sizes = mixture.source_sizes(docs, "source", "size")
    targets = source_targets(sizes)
    chosen = mixture.with_copies(
        docs.withColumn("sources", F.array("source")), "sources", "size", "doc_id", targets, max_copies=MIX_REPEAT
    )
    facts = spark.createDataFrame([(s, n, targets[s]) for s, n in sizes], "of string, source_size long, target double")
    return chosen.join(F.broadcast(facts), F.col("source").eqNullSafe(F.col("of")), "left").select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five rows with the largest inner product, for every row whose id is divisible by 50."""
    component = F.col("embedding").cast("array<double>")
    finite = F.forall(component, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = (
        read(spark, root, "embeddings")
        .filter(F.col("embedding").isNotNull() & finite)
        .select("vec_id", F.transform(component, lambda x: F.floor(x * 256)).alias("vector"))
    )
    return vector_search.nearest_by_product(rows, rows.filter(F.col("vec_id") % 50 == 0))


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of each whole document, and whether they exceed a context of 1,024."""
    docs = read(spark, root, "documents").select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_prefix.token_count(spark, "text", os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))["n_tokens"].alias(
            "n_tokens"
        ),
    )
    return docs.withColumn("over_limit", F.col("n_tokens") > CONTEXT)


def _total(numbers: str) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda a, x: a + x)


def read_back(windows: DataFrame) -> DataFrame:
    """Per conversation, the turns and the loss texts that its formatted windows hold."""
    turns = chat.read_turns(F.col("formatted"))
    new = F.slice(turns, F.col("n_repeated") + 1, F.greatest(F.lit(1), F.size(turns)))
    shown = F.array_join(F.transform(new, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    parts = windows.select(
        "conv_id",
        F.struct(
            "window",
            shown.alias("turns"),
            chat.read_loss(F.col("formatted"), F.col("loss")).alias("loss"),
            F.size(new).alias("n"),
            F.char_length("formatted").alias("chars"),
        ).alias("part"),
    )
    whole = parts.groupBy("conv_id").agg(F.array_sort(F.collect_list("part")).alias("p"))
    loss = F.array_join("p.loss", "")
    return whole.select(
        "conv_id",
        _total("p.n").alias("n_turns"),
        F.sha2(F.array_join("p.turns", ""), 256).alias("turns_sha256"),
        F.char_length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        _total("p.chars").alias("formatted_chars"),
    )


def chat_digest(turns: DataFrame) -> DataFrame:
    """Digest of conversations as read back from their training windows."""
    return read_back(chat.format_windows(turns))


def _part(parts: int) -> Column:
    """Part of a document by the CRC-32 of its id as text, to keep rows out of training."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(parts))


def toxicity_model(spark: SparkSession, docs: DataFrame, root: str) -> toxicity.ToxicityModel:
    """Model learned from the labels of three quarters of the documents."""
    labels = read(spark, root, "labels").filter(_part(4) != 2).select("doc_id", "toxic")
    return toxicity.learn_toxicity(docs, labels)


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each document is toxic, and whether it is taken for toxic."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    scored = toxicity.with_toxicity(docs, toxicity_model(spark, docs, root))
    score = F.col("toxicity.score")
    return scored.select(
        "doc_id",
        F.coalesce(_part(4) == 2, F.lit(False)).alias("held_out"),
        score.alias("score"),
        (score >= TOXIC_FROM).cast("int").alias("predicted"),
    )


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 80 per cent of their four-word shingles."""
    return near_duplicates.near_duplicates(read(spark, root, "documents"), width=4, percent=80)


def texts_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the passages of 50 words or more that an earlier document holds."""
    docs = read(spark, root, "documents").select("doc_id", "text", F.col("text").alias("original"))
    lines = F.col("removed_lines")
    return repeated_lines.without_repeated_lines(docs).select(
        "doc_id",
        F.coalesce(F.size(F.split("original", "\n")), F.lit(0)).cast("long").alias("n_lines"),
        F.aggregate(lines, F.lit(0).cast("long"), lambda n, c: n + c["last"] - c["first"] + 1).alias("n_removed"),
        "removed_lines",
        "text",
    )


def text_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of each document under a model learned from nine tenths of them."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    scored = lm_scoring.with_log_probability(read(spark, root, "documents"), _part(10) != 0, f"file://{ranks}")
    return scored.select(
        "doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def vector_groups(spark: SparkSession, root: str) -> DataFrame:
    """Centroid and distance of every embedding, in steps of a 64th, with the inertia of its cluster and of all."""
    component = F.col("embedding").cast("array<double>")
    finite = F.forall(component, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    whole = F.when(finite, F.transform(component, lambda x: F.floor(x * 64)))
    rows = read(spark, root, "embeddings").select("vec_id", whole.alias("vector"))
    assigned, clusters = vector_clusters.cluster_vectors(rows)
    facts = clusters.select(
        "cluster",
        F.col("inertia").alias("cluster_inertia"),
        F.sum("inertia").over(Window.partitionBy()).alias("inertia"),  # one row for each centroid
        F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"),
    )
    return assigned.join(F.broadcast(facts), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def divergent_sources(spark: SparkSession, root: str) -> DataFrame:
    """Differences between the sources of each language, and the words that tell a source from its language."""
    return source_divergence.source_divergence(read(spark, root, "documents"))


def leaked_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Passwords, keys and tokens in each document, counted and with their place in the text."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    index = secret_scan.trigram_index(docs, f"{work_dir(spark, 'secrets')}/trigrams")
    found = secret_scan.with_secrets(docs, index).select("doc_id", "secrets")
    basic = ("assign", "access", "hex")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s["kind"].isin(*basic))
    return found.select("doc_id", *map(count, basic), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
