"""From raw documents to training shards.

Each stage takes the documents that the one before it kept. Its result is
written and read again, so a lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polder.llm import decontaminate, mixture, near_duplicates, queries, shards, toxicity
from polder.session import work_dir, write_once


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model learned from the labels does not take for toxic."""
    model = queries.toxicity_model(spark, docs, sf_dir)
    scored = toxicity.with_toxicity(docs, model, output="__toxicity")
    return scored.filter(F.col("__toxicity.score") < queries.TOXIC_FROM).drop("__toxicity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 per cent of its five-word shingles."""
    return near_duplicates.without_near_duplicates(docs, width=5, percent=80)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any ten words in a row from a benchmark item."""
    return decontaminate.without_contaminated(docs, queries.read(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of weighted sources takes them: not at all, once or twice."""
    sized = docs.withColumns({"__words": queries.word_count("text"), "__sources": F.array("source")})
    sizes = mixture.source_sizes(sized, "source", "__words")
    targets = queries.source_targets(sizes)
    mixed = mixture.with_copies(sized, "__sources", "__words", "doc_id", targets, queries.MIX_REPEAT, output="__copies")
    taken = mixed.filter("__copies > 0").withColumn("__copy", F.explode(F.sequence(F.lit(1), "__copies")))
    return taken.select(*[F.col(f"`{c}`") for c in docs.columns])


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with the shard they go to; shards are near equal in bytes, and equal texts share one."""
    sized = docs.withColumn("__bytes", F.coalesce(F.octet_length("text"), F.lit(0)) + 8)
    return shards.with_shard(sized, group="text", size="__bytes", shards=queries.SHARDS).drop("__bytes")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mix", mix_sources),
    ("shards", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``."""
    docs = queries.read(spark, sf_dir, "documents")
    folder = work_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        docs = write_once(stage(spark, docs, sf_dir), f"{folder}/{i}")
    return docs
