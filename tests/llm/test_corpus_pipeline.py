"""Every stage of the corpus pipeline on documents with odd rows, on none, and all stages in turn."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gridspark.llm.common import materialise

# Columns beyond those of documents have names that the stages use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _copy int, key string, row int, copies int, size int"
REPEATED = "The very same line stands in all of these documents."


def prose(seed: int, words: int = 80) -> str:
    return " ".join(np.random.default_rng(seed).choice([f"w{i}" for i in range(500)], words))


def document(doc_id, text, source="web"):
    return (doc_id, text, "en", source, len(text or ""), 1, "k", 2, 3, 4)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [document(i, f"{REPEATED}\n{prose(i)}" + " insult" * (i % 5 == 0), f"s{i % 3}") for i in range(1, 300)]
    rows += [document(1001, prose(1001)), document(1000, prose(1001) + " end"), document(None, prose(1001)), document(1001, prose(1001)), document(1001, prose(7001))]
    rows += [document(None, prose(2000), None), document(None, prose(2000) + " end", None), document(1002, None), document(1003, ""), document(1004, "word " * 30_000)]
    return materialise(spark.createDataFrame(rows, SCHEMA))


@pytest.fixture(scope="module")
def folder(spark, docs, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    docs.write.parquet(f"{path}/documents.parquet")
    labels = docs.where("doc_id < 1000").select("doc_id", F.lit(1).alias("quality"), (F.col("doc_id") % 5 == 0).cast("int").alias("toxic"))
    labels.write.parquet(f"{path}/labels.parquet")
    return path


def test_stages_accept_no_documents(spark, docs, folder):
    for name, stage in corpus_pipeline.STAGES:
        found = stage(spark, docs.limit(0), folder)
        assert found.count() == 0 and (name == "encoding" or found.columns == docs.columns), name


def test_toxic_documents_go(spark, docs, folder):
    kept = {r.doc_id for r in corpus_pipeline.remove_toxic(spark, docs, folder).collect()}
    right = sum((i in kept) == (i % 5 != 0) for i in range(1, 300))
    assert right > 290 and {1001, 1002, None} <= kept


def test_repeated_lines_stay_once(spark, docs, folder):
    found = corpus_pipeline.remove_repeated_lines(spark, docs, folder).collect()
    assert [r.doc_id for r in found if REPEATED in (r.text or "")] == [299]
    assert len(found) == docs.count() and all(r.n_chars == (None if r.text is None else len(r.text)) for r in found)


def test_one_document_of_each_group_stays(spark, docs, folder):
    found = corpus_pipeline.remove_near_duplicates(spark, docs.where("doc_id IS NULL OR doc_id >= 1000"), folder).collect()
    assert sorted(r.doc_id or 0 for r in found) == [0, 1000, 1001, 1002, 1003, 1004]
    assert [r.text for r in found if r.doc_id == 1001] == [prose(7001)]


def test_documents_are_repeated_up_to_three_times(spark, docs, folder):
    few = docs.where("doc_id < 300")
    found = corpus_pipeline.mix_sources(spark, few, folder).groupBy("source", "doc_id").count().toPandas()
    words = found.groupby("source")["count"].sum()
    assert found["count"].max() <= 3 and (words / words.sum() - np.array([1, 2, 3]) / 6).abs().max() < 0.02


def test_stages_in_turn(spark, folder):
    found = corpus_pipeline.run(spark, folder).collect()
    assert found and all(set(r.asDict()) == {"doc_id", "lang", "source", "tokens"} for r in found)
    held = {(r.doc_id, tuple(r.tokens)) for r in found if r.tokens}
    assert len(held) > 100 and len(held) == len({tokens for _, tokens in held})
