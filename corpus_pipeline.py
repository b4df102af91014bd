"""Preparing a training corpus: each stage works on what the one before it kept.

Toxic documents go, lines that repeat across documents stay once, one document of each group of near
duplicates stays, sources are mixed to their target weights, and the texts become token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.llm import bpe
from gridspark.llm.common import materialise, table
from gridspark.llm.line_dedup import drop_repeated_lines
from gridspark.llm.mixing import cycled_weights, mix
from gridspark.llm.near_duplicates import group_near_duplicates
from gridspark.llm.toxicity import fit_toxicity, held_out, score_toxicity


def keyed(docs: DataFrame) -> DataFrame:
    """All columns as struct `row`, with the text and a key for documents of equal id and text."""
    return docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("key"), "text")


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that stay below the toxicity threshold of their language. Repeated rows stay or go alike; null
    and empty texts are judged too, and without any labels all documents stay or all go."""
    model = fit_toxicity(docs, table(spark, sf_dir, "labels").where(~held_out()))
    return score_toxicity(docs, model).where("NOT toxic").select("row.*")


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with the lines they keep; null texts stay null, documents without an id keep all lines."""
    kept = drop_repeated_lines(docs)
    text = F.when(F.col("row.text").isNotNull(), F.col("kept"))
    changed = {"text": text, "n_chars": F.char_length(text).cast("long")}
    return kept.select(*(changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each group that shares four fifths of its five-word shingles.

    Documents without an id come last in their group. Rows of equal id and text stay once. Texts without words
    belong to no group and stay.
    """
    rows = keyed(docs)
    groups = group_near_duplicates(rows.select(F.col("key").alias("doc_id"), "text"), width=5, percent=80)
    groups = groups.select(F.col("doc_id").alias("key"), "component_id").distinct()
    place = F.struct(F.col("row.doc_id").isNull(), F.col("row.doc_id"), F.col("key"))
    first = rows.select("key", place.alias("place")).join(groups, "key").groupBy("component_id").agg(F.min("place").alias("first"))
    return rows.join(first.select("first.key"), "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them: some not at all, some up to three times. A null source is a
    source; rows of equal id and text are taken alike, as often as the one taken most."""
    rows = keyed(docs)
    taken = mix(rows.select(F.col("key").alias("doc_id"), "text", "row.source"), F.array("source"), cycled_weights)
    taken = taken.where("copies > 0").groupBy(F.col("doc_id").alias("key")).agg(F.max("copies").alias("copies"))
    times = F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies")))
    return rows.join(taken, "key").select("row", times.alias("time")).select("row.*")


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id, lang, source and token ids of every text; a null text has none."""
    words = bpe.Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))
    return bpe.encode(docs, words).select("row.doc_id", "row.lang", "row.source", "tokens")


STAGES = [
    ("toxicity", remove_toxic),
    ("line dedup", remove_repeated_lines),
    ("near duplicates", remove_near_duplicates),
    ("mixing", mix_sources),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table, each written before the next reads it."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs
