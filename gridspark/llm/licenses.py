"""Licence scans through a positional index of rare licence words.

One pass over the texts keeps the positions of licence words only. How many documents hold each word
gives its weight; a template is looked up by its rarest word, the positions of its other key words are
intersected relative to it, and a place counts only where the whole mandatory phrase stands. All of it
is built-in DataFrame functions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.llm.common import materialise, table

# Runs of characters that stand in no word: ASCII other than letters and digits.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    """A licence statement, its label, and the phrase without which it doesn't count."""

    label: str
    text: str
    phrase: str
    base: bool = False


# Usual statements of licences. The base phrases alone name their licence.
TEMPLATES = (
    Template("mit", "released under the mit license", "mit license", base=True),
    Template("apache", "licensed under the apache license version 2", "apache license", base=True),
    Template("gpl", "licensed under the gnu general public license version", "general public license", base=True),
    Template("lgpl", "licensed under the gnu lesser general public license", "lesser general public license"),
    Template("agpl", "licensed under the gnu affero general public license", "affero general public license"),
    Template("mpl", "subject to the terms of the mozilla public license", "mozilla public license"),
    Template("bsd", "licensed under the bsd license", "bsd license"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification", "source and binary forms"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy", "permission is hereby granted free of charge"),
    Template("cc-by", "licensed under cc by", "licensed under cc by"),
    Template("cc-by-nc", "licensed under cc by nc", "cc by nc"),
    Template("cc-by-sa", "licensed under cc by sa", "cc by sa"),
    Template("cc-by", "licensed under a creative commons attribution license", "creative commons attribution"),
)


def _stands(near: Column, word: str, at: Column) -> Column:
    return F.exists(near, lambda h: (h["at"] == at) & (h["word"] == word))


def _places(template: Template, weights: dict[str, float]) -> Column:
    """Where the template's phrase stands, with the weighted share of the template's words around it.

    The phrase is looked up by its rarest word; only licence words within the template's length of it are compared, so
    the time grows with the text's length, however often the phrase occurs."""
    phrase, words = template.phrase.split(), template.text.split()
    lead = next(i for i in range(len(words)) if words[i:i + len(phrase)] == phrase)
    rare_first = sorted(range(len(phrase)), key=lambda i: -weights[phrase[i]])
    rare, total = rare_first[0], sum(weights[w] for w in words)
    before, after = lead + rare, len(words) - lead - rare - 1

    def candidate(h: Column, i: Column) -> Column:
        first = F.greatest(i + 1 - before, F.lit(1))
        near = F.slice("hits", first, i + 2 + after - first)
        return F.when(h["word"] == phrase[rare], F.struct((h["at"] - rare).alias("start"), near.alias("near")))

    def share(c: Column) -> Column:
        here = [F.when(_stands(c["near"], w, c["start"] - lead + i), weights[w]).otherwise(0.0) for i, w in enumerate(words)]
        return F.least(reduce(Column.__add__, here) / total, F.lit(1.0))

    whole = lambda c: reduce(Column.__and__, (_stands(c["near"], phrase[i], c["start"] + i) for i in rare_first[1:]))
    found = F.transform(F.filter(F.array_compact(F.transform("hits", candidate)), whole), lambda c: F.struct(
        c["start"].cast("long").alias("start"), F.lit(len(phrase)).alias("words"), F.lit(template.label).alias("label"),
        F.lit(template.base).alias("base"), share(c).alias("score")))
    none = F.array().cast("array<struct<start:bigint,words:int,label:string,base:boolean,score:double>>")
    return F.when(F.exists("hits", lambda h: h["word"] == phrase[rare]), found).otherwise(none)


def scan_licenses(docs: DataFrame, templates: tuple[Template, ...] = TEMPLATES) -> DataFrame:
    """Every place of a licence phrase: doc_id, n_words and places (start and length in words, label,
    base, score).

    Words are runs of letters, digits and non-ASCII characters; A-Z count as a-z. Null and empty texts
    have no words. Repeated rows are scanned alike; columns other than doc_id and text are ignored.
    """
    known = sorted({w for t in templates for w in t.text.split()})
    words = F.array_remove(F.split(F.coalesce("text", F.lit("")), BETWEEN_WORDS), "")
    seen = docs.select("doc_id", words.alias("words")).select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        F.filter(F.transform("words", lambda w, i: F.struct(i.alias("at"), w.alias("word"))), lambda h: F.lower(h["word"]).isin(known)).alias("hits"))
    plain = F.transform("hits", lambda h: F.struct(h["at"].alias("at"), F.translate(h["word"], ascii_uppercase, ascii_lowercase).alias("word")))
    seen = materialise(seen.withColumn("hits", plain))
    held = seen.select(F.explode(F.array_distinct(F.transform("hits", lambda h: h["word"]))).alias("word")).groupBy("word").count()
    held = {r["word"]: r["count"] for r in held.where(F.col("word").isin(known)).collect()}
    n = seen.count()
    weights = {w: math.log((n + 1) / (held.get(w, 0) + 1)) + 1e-3 for w in known}
    return seen.select("doc_id", "n_words", F.flatten(F.array(*(_places(t, weights) for t in templates))).alias("places"))


def license_report(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and labels of every document."""
    found = scan_licenses(table(spark, root, "documents")).withColumn("base", F.filter("places", lambda p: p["base"]))
    names = lambda column: F.array_join(F.array_sort(F.array_distinct(F.col(column)["label"])), ",")
    return found.select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"), F.array_min("base.start").alias("first_word"),
        F.array_max("base.start").alias("last_word"), names("base").alias("base_labels"), names("places").alias("labels"),
        F.coalesce(F.array_max("places.score"), F.lit(0.0)).alias("score"))
