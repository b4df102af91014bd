"""Secret scans whose false positives a random forest removes.

Candidates are long tokens with digits, dotted keys among them, values assigned to a credential's name,
whatever they look like, and the credentials in URLs. The forest sees a candidate's length, how usual its character
transitions are, how much of it dictionary words cover, where the document comes from and the words
around it, and learns from labelled findings which candidates are secrets.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridspark.llm.common import materialise, shared_path

TOKEN = re.compile(r"(?<![\w+/-])[\w+/-][\w+/.-]{14,}[\w+/-]={0,2}(?!\w)", re.ASCII)
NAME = r"(?:pass(?:word|wd|phrase|code|(?![a-z]))|pwd|secret|token|credential|authorization|(?:api|access|auth|private|account|client|encryption|signing)[_-]?key)[\w-]{0,40}"
# A quoted value is taken whole; others end at white space, a closing tag or the next assignment.
VALUE = r"""(?:"((?:\\.|[^"\\\n])+)"|'((?:\\.|[^'\\\n])+)'|((?:(?!</|[;,&]\s*[\w.-]+\s*=)[^\s"'])+))"""
ASSIGNED = re.compile(rf"""{NAME}["'\]]{{0,2}}\s*(?:=>|:=|[=:>])\s*(?:(?:bearer|basic)\s+)?(?={VALUE})""", re.ASCII | re.IGNORECASE)
IN_URL = re.compile(r"://(?:[^\s/:@]*:)?([^\s/]+)@")
NEIGHBOUR = re.compile(r"[A-Za-z]{2,}")
CONTEXT = 40  # characters on each side that neighbouring words come from
DICTIONARY_WORDS = 20_000  # of each language
TRAINING_FINDINGS = 20_000  # labelled findings that the forest is fitted on, at most
NEIGHBOUR_BUCKETS = 24

FINDING = "doc_id long, start long, end long, secret string, before string, after string, path string"


def _count_words(batches):
    for batch in batches:
        counts: Counter = Counter()
        for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            counts.update((lang, w) for w in (text or "").lower().split())
        words = [(lang, w, n) for (lang, w), n in counts.items() if 3 < len(w) < 20 and w.isalpha()]
        columns = list(zip(*words, strict=True)) or [()] * 3
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64()), strict=True)], ["lang", "word", "n"])


def _count_pairs(batches):
    for batch in batches:
        pairs: Counter = Counter()
        for word, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            for pair in zip(f" {word}", f"{word} ", strict=True):
                pairs["".join(pair)] += n
        yield pa.RecordBatch.from_arrays([pa.array(list(pairs), pa.string()), pa.array(list(pairs.values()), pa.int64())], ["pair", "n"])


class Wording(NamedTuple):
    words: frozenset[str]
    pairs: dict[str, int]  # how often one character follows another; a space stands for a word's edge


def dictionary(docs: DataFrame, words: int = DICTIONARY_WORDS, lang: str = "lang") -> Wording:
    """About this many of the most frequent words of each language, and the character transitions of all words.

    Words have four to 19 letters. Without a column for the language, all texts count as one language.
    """
    spoken = F.coalesce(F.col(lang).cast("string"), F.lit("")) if lang in docs.columns else F.lit("")
    counts = materialise(
        docs.select("text", spoken.alias("lang")).mapInArrow(_count_words, "lang string, word string, n long")
        .groupBy("lang", "word").agg(F.sum("n").alias("n")))
    pairs = counts.select("word", "n").mapInArrow(_count_pairs, "pair string, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    # Few distinct counts occur, so that the words need no sorting; of the last count that fits in part, a hash chooses.
    more = Window.partitionBy("lang").orderBy(F.desc("n"))
    levels = counts.groupBy("lang", "n").agg(F.count("*").alias("equal")).withColumn("room", words - F.sum("equal").over(more) + F.col("equal"))
    chosen = counts.join(levels.where("room > 0"), ["lang", "n"]).where(F.pmod(F.xxhash64("word"), "equal") < F.col("room")).select("word").distinct()
    return Wording(frozenset(r.word for r in chosen.toLocalIterator()), {r.pair: r.n for r in pairs.toLocalIterator()})


def candidate_places(text: str) -> list[tuple[int, int]]:
    """Start and end of every candidate in a text. Candidates may lie inside others."""
    places = {m.span() for m in TOKEN.finditer(text) if re.search(r"\d", m.group())}
    places.update(m.span(1) for m in IN_URL.finditer(text))
    for m in ASSIGNED.finditer(text):
        start, end = m.span(m.lastindex)
        if m.lastindex == 3:  # punctuation after a value without quotes belongs to the sentence or the code
            end = start + len(text[start:end].rstrip(",;.)]}"))
        if start < end:
            places.add((start, end))
    return sorted(places)


def _candidates(batches):
    for batch in batches:
        out = []
        for doc, text, path in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
            for start, end in candidate_places(text or ""):
                out.append((doc, start, end, text[start:end], text[max(0, start - CONTEXT):start], text[end:end + CONTEXT], path))
        columns = list(zip(*out, strict=True)) or [()] * 7
        types = [pa.int64()] * 3 + [pa.string()] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], [c.split()[0] for c in FINDING.split(", ")])


def find_candidates(docs: DataFrame, path: str = "source") -> DataFrame:
    """Tokens of 16 or more characters with a digit, assigned credentials and those in URLs, with their place
    and surroundings. Null texts have none."""
    return docs.select(F.col("doc_id").cast("long"), "text", F.col(path).cast("string")).mapInArrow(_candidates, FINDING)


class Describe:
    """Turns findings into numbers for the forest."""

    def __init__(self, wording: Wording):
        self.words = wording.words
        total = sum(wording.pairs.values()) + 1
        self.usual = {pair: math.log((n + 1) / total) for pair, n in wording.pairs.items()}
        self.rare = math.log(1 / total)

    def covered(self, secret: str) -> float:
        """Share of the characters inside dictionary words, the longest word first at each place."""
        text, at, inside = secret.lower(), 0, 0
        while at < len(text):
            size = next((n for n in range(min(19, len(text) - at), 3, -1) if text[at:at + n] in self.words), 0)
            inside += size
            at += size or 1
        return inside / max(1, len(text))

    def row(self, secret: str, before: str, after: str, path: str | None) -> list[float]:
        low = secret.lower()
        near = [0.0] * NEIGHBOUR_BUCKETS
        for word in NEIGHBOUR.findall(before.lower())[-1:] + NEIGHBOUR.findall(after.lower())[:1]:
            near[xxhash.xxh32_intdigest(word) % NEIGHBOUR_BUCKETS] = 1.0
        assigned = re.search(r"[=:]\s*[\"']?$", before)
        return [
            float(len(secret)), sum(self.usual.get(low[i:i + 2], self.rare) for i in range(len(low) - 1)) / max(1, len(low) - 1),
            self.covered(secret), sum(map(str.isdigit, secret)) / max(1, len(secret)), sum(map(str.isupper, secret)) / max(1, len(secret)),
            float(len(set(secret))), float(bool(assigned)), float(xxhash.xxh32_intdigest(path or "") % 64), *near]

    def __call__(self, batches):
        for batch in batches:
            parts = [batch.column(c).to_pylist() for c in ("secret", "before", "after", "path")]
            rows = np.array([self.row(*r) for r in zip(*parts, strict=True)]).reshape(len(batch), -1)
            ends = pa.array(np.arange(len(batch) + 1) * rows.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(ends, pa.array(rows.ravel()))], [*batch.schema.names, "features"])


def score_findings(findings: DataFrame, labelled: DataFrame, wording: Wording, trees: int = 40, depth: int = 8) -> DataFrame:
    """Add the probability that a finding is a secret, and the forest's decision.

    `labelled` has the columns of the findings and is_secret (0 or 1). At most TRAINING_FINDINGS of
    them, by a hash, train the forest. With one label or none there is nothing to learn: every finding
    stays, with probability 1.
    """
    describe = Describe(wording)

    def described(df: DataFrame) -> DataFrame:
        return df.mapInArrow(describe, df.withColumn("features", F.array(F.lit(0.0))).schema).withColumn("features", array_to_vector("features"))

    sample = described(labelled.orderBy(F.xxhash64("doc_id", "start", "secret")).limit(TRAINING_FINDINGS)).withColumn("label", F.col("is_secret").cast("double"))
    if sample.select("label").distinct().count() < 2:
        return findings.select("doc_id", "start", "end", "secret", F.lit(1.0).alias("score"), F.lit(True).alias("is_secret"))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=5).fit(sample)
    # A fitted forest holds on to its training run; the stored one can be sent to tasks.
    forest.save(folder := shared_path(findings.sparkSession))
    forest = RandomForestClassificationModel.load(folder)
    return forest.transform(described(findings)).select(
        "doc_id", "start", "end", "secret", vector_to_array("probability")[1].alias("score"), (F.col("prediction") == 1).alias("is_secret"))
