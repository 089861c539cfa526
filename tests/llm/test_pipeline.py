"""The stages from raw documents to shards, on made-up documents with known copies and leaks."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

COMMON = {
    "en": "the of and this with that from which have been their would there about other these".split(),
    "de": "der die und nicht für mit von wird sind auch durch über wenn können schon zwischen".split(),
}
COPY, NEAR_COPY, LEAK, EMPTY, DIGITS = 200, 201, 202, 203, 204


def sentence(language, seed, words=60):
    rng = random.Random(seed)
    return " ".join(rng.choice(COMMON[language]) + rng.choice(["", "", "s", "en"]) for _ in range(words))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents with columns that are named like those that stages add."""
    path = str(tmp_path_factory.mktemp("corpus"))
    item = sentence("en", "item", 30)
    rows = [(i, sentence(language, i), language, f"src{i % 3}") for i, language in enumerate(["en", "de"] * 60)]
    rows.append((150, sentence("en", "long", 3000), None, None))
    rows += [(COPY, rows[4][1], "en", "src1"), (NEAR_COPY, rows[120][1].upper(), "en", "src2")]
    rows += [(LEAK, f"{sentence('en', 'a')} {item} {sentence('en', 'b')}", "en", "src1"), (EMPTY, None, "en", "src1"), (DIGITS, "12 34 --", None, "src1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    docs = docs.withColumns({name: F.lit("own") for name in ("language", "leaks", "n_words", "probability", "kept", "shard", "id")})
    docs.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def ids(df):
    return {r.doc_id for r in df.select("doc_id").collect()}


def test_stages_drop_what_they_should_and_nothing_else(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    everything = ids(docs)
    dropped = {"language identification": {EMPTY, DIGITS}, "near-duplicate removal": {COPY, NEAR_COPY}, "benchmark decontamination": {LEAK}}
    for name, stage in corpus_pipeline.STAGES[:3]:
        found = stage(spark, docs, folder)
        assert found.columns == docs.columns
        assert {r.kept for r in found.select("kept").distinct().collect()} == {"own"}
        assert everything - ids(found) == dropped[name]


def test_run_gives_every_kept_document_one_shard(spark, folder):
    found = corpus_pipeline.run(spark, folder)
    rows = found.collect()
    assert len({r.doc_id for r in rows}) == len(rows) > 10
    assert not {r.doc_id for r in rows} & {COPY, NEAR_COPY, LEAK, EMPTY, DIGITS}
    assert all(r.shard.startswith("s") and r.n_words == "own" for r in rows)


def test_empty_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
