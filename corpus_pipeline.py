"""From raw documents to the shards of a training mix.

Each stage takes the documents that the one before kept. Its result is written as Parquet in
the shared checkpoint folder and read again, so a later failure never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm import decontamination, language_id, near_duplicates, queries, sharding
from vigil.session import materialize

#: A document whose best language has a lower mean probability is in none of the known ones.
LEAST_LANGUAGE_SCORE = 0.3


def _apart(docs: DataFrame) -> DataFrame:
    """The columns that stages read, and the whole row in ``document``, safe from columns that operators add."""
    return docs.select("text", "lang", "source", F.struct("*").alias("document"))


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang`` to the language found; drop documents without letters or without a clear language."""
    found = language_id.detect_languages(_apart(docs), "text", docs, "lang")
    clear = (F.col("language") != language_id.UNKNOWN) & (F.col("language_score") >= LEAST_LANGUAGE_SCORE)
    return found.filter(clear).select(F.col("document").withField("lang", F.col("language")).alias("document")).select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    return near_duplicates.drop_near_duplicates(docs, "doc_id", "text", shingle=3, radius=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have a passage of a benchmark item."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return decontamination.with_leaks(_apart(docs), "text", items, "item_id", "text").filter(F.size("leaks") == 0).select("document.*")


def sample_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents so that sources, languages and topics have their target shares."""
    return queries.training_mix(_apart(docs)).filter("kept").select("document.*")


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the shard of each document."""
    return sharding.assign_shards(docs, "doc_id", "text", queries.SHARD_BYTES)


STAGES = [
    ("language identification", identify_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", sample_mix),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
