"""Prepare a corpus for training: filter, deduplicate, decontaminate, mix and shard its documents.

Each stage takes the documents that the stage before has kept and returns
them with the same columns; the last one adds each document's shard and slot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.llm import decontaminate, jaccard, mixing, quality, sharding
from logwarden.llm.tables import store, word_count


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    measured = quality.measure(docs)  # measured again for the verdict: cheaper than a second copy of all texts
    return quality.judge(measured, quality.limits(measured)).where("kept").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-equal texts."""
    return jaccard.one_of_each_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    tests = spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet")
    return decontaminate.mark_passages(docs, tests).where(F.size("spans") == 0).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents so that the sources' words come near their targets; a document may be taken several times."""
    hashed = mixing.document_hash("doc_id", "text")
    rows = store(docs.select("source", word_count("text").alias("size"), hashed.alias("hash")), "mix-rows")
    plan = mixing.plan_mix(rows, mixing.source_weights(rows))
    taken = mixing.apply_mix(docs, plan, hashed).where("times > 0")
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "times"))).select(*docs.columns)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents into 16 contiguous shards of near-equal bytes."""
    return sharding.shard_by_bytes(docs, F.octet_length("text") + 1)


STAGES = [
    ("quality rules", filter_quality),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix),
    ("shards", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``, each written to the shared folder and read again."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
