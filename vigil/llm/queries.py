"""Each corpus operator applied to the tables of a data folder with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm import (
    decontamination,
    embedding_duplicates,
    filter_audit,
    html_text,
    language_id,
    license_scan,
    mixing,
    near_duplicates,
    ngram_model,
    sharding,
    substring_dedup,
)
from vigil.session import materialize

#: UTF-8 bytes of text in one shard.
SHARD_BYTES = 64 << 20
#: Share of all words that a training mix keeps.
MIX_SIZE = 0.67
#: Shares of the words of a training mix; what is not named here shares the rest.
SOURCE_SHARES = {"src0": 0.05}
#: 60:15:15:10, with 2% left for all other languages and for documents without one.
LANGUAGE_SHARES = {"en": 0.588, "de": 0.147, "fr": 0.147, "es": 0.098}
TOPIC_SHARES = {"table": 0.03, "correspondence": 0.02}


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold(id_column: str, folds: int) -> Column:
    """A document's fold: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(id_column).cast("string")) % folds


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a model of the documents outside fold 1 of 5."""
    scores = ngram_model.score_texts(_table(spark, data_dir, "documents"), "doc_id", "text", _fold("doc_id", 5) != 1)
    return scores.select(F.col("id").alias("doc_id"), (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of 13 words or more that an earlier document has."""
    cleaned = substring_dedup.remove_repeats(_table(spark, data_dir, "documents"), "doc_id", "text", 13)
    return cleaned.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"), "spans")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: three-word shingles, at most two bits apart."""
    groups = near_duplicates.near_duplicate_groups(_table(spark, data_dir, "documents"), "doc_id", "text", shingle=3, radius=2)
    return groups.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled documents outside fold 1 of 3."""
    docs = _table(spark, data_dir, "documents")
    labelled = docs.filter(_fold("doc_id", 3) != 1)
    found = language_id.detect_languages(docs.select("doc_id", "text"), "text", labelled, "lang")
    return found.select("doc_id", (_fold("doc_id", 3) == 1).alias("held_out"), F.col("language").alias("lang_pred"), F.col("language_score").alias("score"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that a document has, with the window that is most like it."""
    found = decontamination.with_leaks(_table(spark, data_dir, "documents").select("doc_id", "text"), "text", _table(spark, data_dir, "benchmark"), "item_id", "text")
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", F.col("leak.item").alias("item_id"), "leak.first_word", "leak.n_words", "leak.similarity")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return _table(spark, data_dir, "pages").select("page_id", "url", html_text.extract_text(F.col("html")).alias("text")).withColumn("n_chars", F.length("text").cast("bigint"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence statements of every document."""
    found = license_scan.scan_licenses(_table(spark, data_dir, "documents"), "doc_id", "text")
    return found.select(F.col("id").alias("doc_id"), "n_words", F.col("n_places").alias("n_base"), "first_word", "last_word", F.col("phrase_labels").alias("base_labels"), "labels", "score")


def topic(text: Column) -> Column:
    """A coarse topic from the form of a text: tables, correspondence with addresses, or other prose."""
    return F.when(text.contains(" | "), "table").when(text.contains("@"), "correspondence").otherwise("prose")


def training_mix(docs: DataFrame) -> DataFrame:
    """Documents with the probability, and the draw, of the training mix."""
    targets = {"source": (F.col("source"), SOURCE_SHARES), "language": (F.col("lang"), LANGUAGE_SHARES), "topic": (topic(F.col("text")), TOPIC_SHARES)}
    return mixing.mixing_probabilities(docs, "text", targets, size=MIX_SIZE)


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its chance to enter the training mix, and whether it does."""
    return training_mix(_table(spark, data_dir, "documents")).select("doc_id", "source", "lang", topic(F.col("text")).alias("topic"), "n_words", "probability", "kept")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard of every document, each of at most 64 MiB of text."""
    return sharding.assign_shards(_table(spark, data_dir, "documents"), "doc_id", "text", SHARD_BYTES).select("doc_id", F.octet_length("text").cast("bigint").alias("n_bytes"), "shard")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and group of every embedding among those of its label: cosine of 0.93 or more."""
    found = embedding_duplicates.near_duplicate_vectors(_table(spark, data_dir, "embeddings"), "vec_id", "embedding", "label", 0.93)
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept"))


def _row_local_filters(text: Column) -> dict[str, Column]:
    """Whether a text fails each filter that looks at it alone: length, variety of words, capitals, symbols."""
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    n_words, n_distinct = F.size(words), F.size(F.array_distinct(words))
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return {
        "A": n_words < 200,
        "B": 100 * n_distinct < 50 * n_words,
        "C": 100 * capitals > 2 * F.length(text),
        "D": F.length(F.translate(text, "#$%&*|", "")) < F.length(text),
    }


def filter_audit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove from each source, in every order they could run in.

    A document fails filter E if one with a smaller id has the same text. Texts meet by their
    SHA-256, and each meets only the smallest id that has it, so copies are never paired.
    """
    docs = _table(spark, data_dir, "documents").withColumn("text", F.coalesce("text", F.lit("")))
    marked = docs.select("doc_id", "source", F.unhex(F.sha2("text", 256)).alias("content"), *[fails.alias(name) for name, fails in _row_local_filters(F.col("text")).items()])
    marked = materialize(marked, "filter-marks")
    first = marked.groupBy("content").agg(F.min("doc_id").alias("doc_id")).withColumn("E", F.lit(False))
    labels = _table(spark, data_dir, "labels").groupBy("doc_id").agg(F.bool_or(F.col("quality") == 1).alias("good"), F.bool_or(F.col("toxic") == 1).alias("toxic"))
    rows = marked.join(first, ["content", "doc_id"], "left").join(labels, "doc_id", "left")
    fails = {name: F.col(name) for name in "ABCD"} | {"E": F.col("E").isNull()}
    audit = filter_audit.audit_filters(rows, F.col("source"), fails, {"good": F.col("good"), "toxic": F.col("toxic")})
    return audit.select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
