"""Ranks documents for search items by one scan of the texts, without an index of the documents.

The terms of all items form one Aho-Corasick automaton, each guarded by a space at both ends so that it
matches whole terms only. Its matches count how often a document holds each term; every term then adds its
share to the scores of the items that hold it. Each task keeps its best documents per item.
"""

from __future__ import annotations

import math
from collections import Counter
from functools import reduce
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridspark.llm.common import materialise, table

# Bytes of terms (ASCII letters as lower case, digits, all of non-ASCII characters); others become spaces.
PLAIN = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256)).lower()
PART_CHARS = 2_000_000  # characters of the items that share an automaton; more items take more scans
CELLS = 1 << 21  # shares of scores that a task adds up at once
SALTS = 64  # groups in which an item's best documents of all tasks are first compared
LAST = np.iinfo(np.int64).max  # stands for a missing doc_id, which comes after all others


def item_terms(text: str | None) -> list[str]:
    """The terms of a text; every byte of their UTF-8 form is one character."""
    return (text or "").encode().translate(PLAIN).decode("latin-1").split()


def term_automaton(terms: dict[str, int]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for term, number in terms.items():
        automaton.add_word(f" {term} ", number)
    automaton.make_automaton()
    return automaton


def _count_terms(automaton):
    """Number of terms of every document, and how often it holds each term of the items."""
    def run(batches):
        find = automaton.value.iter
        for batch in batches:
            n, terms, times, ends = [], [], [], [0]
            for text in pc.fill_null(batch.column(1).cast(pa.large_binary()), b"").to_pylist():
                plain = b" " + text.translate(PLAIN) + b" "
                inside = np.frombuffer(plain, np.uint8) != 0x20
                n.append(int(np.count_nonzero(inside[1:] > inside[:-1])))
                held = Counter(map(itemgetter(1), find(plain.decode("latin-1"))))
                terms.extend(held)
                times.extend(held.values())
                ends.append(len(terms))
            ends = pa.array(ends, pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(x, t)) for x, t in ((terms, pa.int32()), (times, pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n, pa.int64()), *lists], ["doc_id", "n", "terms", "times"])
    return run


def _best_documents(holders: list[Counter], weights: np.ndarray, items: int, documents: int, length: int, k: int):
    """The k best documents of a task for every item."""
    starts = np.cumsum([0, *map(len, holders)])
    held_by = np.array([item for h in holders for item in h], np.int64)
    repeats = np.array([times for h in holders for times in h.values()], np.int64)
    step = max(1, CELLS // len(held_by))

    def run(batches):
        best, least = np.zeros((3, 0), np.int64), np.ones(items, np.int64)  # item, doc_id, score
        for batch in batches:
            ids = pc.fill_null(batch.column("doc_id"), LAST).to_numpy()
            norm = 75 + 25 * batch.column("n").to_numpy() * documents // length
            for at in range(0, len(ids), step):
                own = batch.slice(at, step)
                terms, times = own.column("terms"), own.column("times").flatten().to_numpy()
                doc = np.repeat(np.arange(len(own)), terms.value_lengths().to_numpy())
                term = terms.flatten().to_numpy()
                share = weights[term] * (1_000_000_000 * times // (1000 * times + 12 * norm[at + doc]))
                n = starts[term + 1] - starts[term]
                place = np.arange(n.sum()) + np.repeat(starts[term] - np.cumsum(n) + n, n)
                scores = np.zeros(len(own) * items, np.int64)
                np.add.at(scores, np.repeat(doc, n) * items + held_by[place], np.repeat(share, n) * repeats[place])
                scores = scores.reshape(len(own), items)
                i, item = np.nonzero(scores >= least)
                if len(i):
                    best = np.concatenate([best, [item, ids[at + i], scores[i, item]]], axis=1)
                    best = best[:, np.lexsort((best[1], -best[2], best[0]))]
                    place = np.arange(best.shape[1]) - np.searchsorted(best[0], best[0])
                    full = place == k - 1
                    least[best[0, full]] = best[2, full]
                    best = best[:, place < k]
        ids = pa.array(best[1], mask=best[1] == LAST)
        yield pa.RecordBatch.from_arrays([pa.array(best[0]), ids, pa.array(best[2])], ["item", "doc_id", "score"])
    return run


def _rank_part(docs: DataFrame, items: list, k: int) -> DataFrame | None:
    spark = docs.sparkSession
    terms: dict[str, int] = {}
    holders: list[Counter] = []
    for number, item in enumerate(items):
        for term in item_terms(item.text):
            if terms.setdefault(term, len(terms)) == len(holders):
                holders.append(Counter())
            holders[terms[term]][number] += 1
    if not terms:
        return None
    automaton = spark.sparkContext.broadcast(term_automaton(terms))
    counted = materialise(docs.mapInArrow(_count_terms(automaton), "doc_id long, n long, terms array<int>, times array<long>"))
    documents, length = counted.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(1))).first()
    weights = np.full(len(terms), math.floor(1000 * math.log(2 * documents + 2)), np.int64)
    for r in counted.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        weights[r["term"]] = math.floor(1000 * math.log((2 * documents + 2) / (2 * r["count"] + 1)))
    best = counted.mapInArrow(_best_documents(holders, weights, len(items), documents, length, k), "item long, doc_id long, score long")
    for group in ([F.col("item"), F.pmod(F.xxhash64("doc_id"), F.lit(SALTS))], [F.col("item")]):
        order = Window.partitionBy(*group).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    names = spark.createDataFrame([(i, item.item_id) for i, item in enumerate(items)], "item long, item_id long")
    return best.join(names, "item").select("item_id", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The k best documents of every item: item_id, rank from 1, doc_id and score.

    Terms are runs of letters, digits and non-ASCII characters; A-Z count as a-z. Rare terms weigh more, further
    occurrences in a document add less and less, and long documents need more of them. Only scores above 0
    count; equal ones go to the smaller doc_id. Null and empty texts have no terms. Repeated documents are ranked
    one by one; repeated items are ranked once. Columns other than doc_id, item_id and text are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    parts = -(-(items.agg(F.sum(F.length("text"))).first()[0] or 1) // PART_CHARS)
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    ranked = [_rank_part(docs, items.where(part == i).collect(), k) for i in range(parts)]
    none = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return reduce(DataFrame.union, [r for r in ranked if r is not None] or [none])


def rank_for_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """The twenty documents nearest in wording to every benchmark item."""
    return rank_documents(table(spark, root, "documents"), table(spark, root, "benchmark"))
