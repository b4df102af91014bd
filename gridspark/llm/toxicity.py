"""Toxicity scores from a convolutional text classifier.

Words hash into an embedding table; filters over one, two and three neighbouring words slide over
the whole text, and each filter's largest answer is a feature of a logistic output. The network
learns from every labelled text: tasks train copies of it in numpy, each on its part of the texts, and
the copies are averaged after every pass. Decision thresholds are calibrated by language; the score
itself sees the words only.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.llm.common import discard, materialise, table

BUCKETS, EMBEDDING, FILTERS, WIDTHS = 2**18, 8, 8, (1, 2, 3)
FILTER_BITS = 2**26  # of the bitmap that tells most unlabelled texts apart, 8 MB
COPY_TEXTS = 65_536  # labelled texts that one copy of the network learns from in a pass, about
EPOCHS, BATCH, RATE = 10, 16, 0.1
CALIBRATION_TEXTS = 25  # toxic texts of a language that its own threshold needs
PART_WORDS = 100_000  # words that are scored at once, about
TASK_WORDS = 500_000  # distinct words that a task remembers before it starts anew
WORD = re.compile(r"\w+")


class Buckets(dict):
    """Embedding row of every word; row 0 is padding."""

    def __missing__(self, word: str) -> int:
        self[word] = bucket = 1 + xxhash.xxh64_intdigest(word.encode("utf-8", "replace")) % BUCKETS
        return bucket

    def of(self, text: str | None) -> np.ndarray:
        """Rows of the text's words, then padding for the widest filter; an empty text is one padding word."""
        if len(self) > TASK_WORDS:
            self.clear()
        words = WORD.findall((text or "").lower())
        rows = np.zeros(max(1, len(words)) + max(WIDTHS) - 1, np.int32)
        rows[:len(words)] = np.fromiter(map(self.__getitem__, words), np.int32, len(words))
        return rows


def layers(matrix: np.ndarray) -> tuple[np.ndarray, dict[int, np.ndarray], np.ndarray, np.ndarray]:
    """Embeddings, filters by width, output weights and bias, as views of one matrix that holds them all."""
    at, filters = BUCKETS + 1, {}
    for w in WIDTHS:
        filters[w] = matrix[at:at + w * FILTERS].reshape(w, EMBEDDING, FILTERS)
        at += w * FILTERS
    rest = matrix[at:].reshape(-1)
    return matrix[:BUCKETS + 1], filters, rest[:len(WIDTHS) * FILTERS], rest[len(WIDTHS) * FILTERS:][:1]


@dataclass
class ToxicityModel:
    weights: np.ndarray  # see layers()
    thresholds: dict[str | None, float] = field(default_factory=dict)
    threshold: float = 0.5

    @classmethod
    def new(cls, seed: int = 7) -> ToxicityModel:
        """An untrained network. Embeddings start near zero, so words never learned from say nothing."""
        rng = np.random.default_rng(seed)
        model = cls(np.zeros((BUCKETS + 1 + sum(WIDTHS) * FILTERS + len(WIDTHS) * FILTERS // EMBEDDING + 1, EMBEDDING), np.float32))
        embeddings, filters, output, bias = layers(model.weights)
        embeddings[1:] = rng.normal(0, 0.01, (BUCKETS, EMBEDDING))
        for w, f in filters.items():
            f[:] = rng.normal(0, 0.3, f.shape)
        output[:], bias[:] = 0.3, -2.0
        return model

    def learn(self, seen: np.ndarray, texts: list[np.ndarray], labels: np.ndarray, rate: float, seed: int) -> None:
        """One pass of stochastic gradient descent with per-parameter rates, which fall with the squared gradients
        summed up in `seen`; a text moves only the words at which the filters answered most."""
        embeddings, filters, output, bias = layers(self.weights)
        seen_embeddings, seen_filters, seen_output, seen_bias = layers(seen)

        def step(p, squares, at, gradient):
            squares[at] += gradient**2
            p[at] -= rate * gradient / np.sqrt(squares[at])

        tap = [(w, t) for w in WIDTHS for t in range(w)]
        order = np.random.default_rng(seed).permutation(len(texts))
        for part in (order[at:at + BATCH] for at in range(0, len(order), BATCH)):
            rows = np.concatenate([texts[i] for i in part])
            words = embeddings[rows]
            answers = np.full((len(rows), len(output)), -np.inf, np.float32)
            for i, w in enumerate(WIDTHS):
                n = len(rows) - w + 1
                answers[:n, i * FILTERS:(i + 1) * FILTERS] = sum(words[t:t + n] @ filters[w][t] for t in range(w))
            best, start = np.empty((len(part), len(output)), np.int64), 0
            for d, i in enumerate(part):
                best[d] = start + answers[start:start + len(texts[i]) - max(WIDTHS) + 1].argmax(0)
                start += len(texts[i])
            features = np.maximum(np.take_along_axis(answers, best, 0), 0)
            error = 1 / (1 + np.exp(-np.clip(features @ output + bias[0], -30, 30))) - labels[part]
            back = error[:, None] * output * (features > 0)
            step(output, seen_output, slice(None), error @ features)
            step(bias, seen_bias, slice(None), error.sum(keepdims=True))
            touched, moves = [], []
            for w, t in tap:
                own = slice(WIDTHS.index(w) * FILTERS, (WIDTHS.index(w) + 1) * FILTERS)
                at = best[:, own] + t
                touched.append(rows[at].ravel())
                moves.append((back[:, own, None] * filters[w][t].T).reshape(-1, EMBEDDING))
                step(filters[w], seen_filters[w], t, np.einsum("dfe,df->ef", words[at], back[:, own]))
            touched, place = np.unique(np.concatenate(touched), return_inverse=True)
            gradient = np.zeros((len(touched), EMBEDDING), np.float32)
            np.add.at(gradient, place, np.concatenate(moves))
            gradient[touched == 0] = 0
            step(embeddings, seen_embeddings, touched, gradient)

    def taps(self) -> dict[int, list[np.ndarray]]:
        """Every embedding row's share in each filter position: convolving is then adding rows up."""
        embeddings, filters, _, _ = layers(self.weights)
        return {w: [embeddings @ k[t] for t in range(w)] for w, k in filters.items()}

    def scores(self, texts: list[np.ndarray], taps: dict[int, list[np.ndarray]] | None = None) -> np.ndarray:
        """The score of every text, by parts of bounded size."""
        taps = taps or self.taps()
        part = np.cumsum([0, *map(len, texts)])[:-1] // PART_WORDS
        cuts = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1).tolist(), len(texts)]
        return np.concatenate([np.zeros(0), *(self._scores(texts[a:b], taps) for a, b in zip(cuts[:-1], cuts[1:], strict=True) if a < b)])

    def _scores(self, texts: list[np.ndarray], taps: dict[int, list[np.ndarray]]) -> np.ndarray:
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        rows, starts = np.concatenate(texts), np.cumsum(sizes) - sizes
        extra = max(WIDTHS) - 1
        padding = (np.cumsum(sizes)[:, None] - 1 - np.arange(extra)).ravel()
        features = []
        for w in WIDTHS:
            n = len(rows) - w + 1
            answers = np.full((len(rows), FILTERS), -np.inf, np.float32)
            answers[:n] = taps[w][0][rows[:n]]
            for t in range(1, w):
                answers[:n] += taps[w][t][rows[t:t + n]]
            answers[padding] = -np.inf
            features.append(np.maximum(np.maximum.reduceat(answers, starts), 0))
        _, _, output, bias = layers(self.weights)
        out = np.concatenate(features, 1).astype(np.float64) @ output + bias[0]
        return 1 / (1 + np.exp(-np.clip(out, -500, 500)))


def best_threshold(found: pd.DataFrame, default: float = 0.5, slack: float = 0.005) -> float:
    """The default with fewer than CALIBRATION_TEXTS toxic texts to judge by; else, of the thresholds halfway between neighbouring scores whose F1 is within `slack` of the best,
    the one nearest to the default. `found` counts the texts (n) and the toxic ones (hits) of every score."""
    found = found.groupby("score")[["n", "hits"]].sum().sort_index(ascending=False)
    toxic = found["hits"].sum()
    if toxic < CALIBRATION_TEXTS or toxic == found["n"].sum():
        return default
    high = found.index.to_numpy()
    low = np.append(high[1:], 0)
    f1 = (2 * found["hits"].cumsum() / (found["n"].cumsum() + toxic)).to_numpy()
    good = (f1 >= f1[low < high].max() - slack) & (low < high)
    nearest = np.clip(default, low + (high - low) / 4, high - (high - low) / 4)[good]
    return float(nearest[np.abs(nearest - default).argmin()])


def train(texts: DataFrame, copies: int) -> ToxicityModel:
    """A network that has learned from all `texts` (doc_id, toxic, words), dealt to so many copies at most.

    Each pass starts from the average of the copies, and from one mean of squared gradients per row of weights. A
    word's embedding is averaged over the copies that met the word. Only weights reach the driver, whose number is fixed."""
    spark, model = texts.sparkSession, ToxicityModel.new()
    seen = np.full_like(model.weights, 1e-4)
    names = [*(f"weight{i}" for i in range(EMBEDDING)), "seen"]
    dealt = texts.coalesce(copies)
    for epoch in range(EPOCHS):
        shared = spark.sparkContext.broadcast((model.weights, seen))

        def learn(batches, shared=shared, epoch=epoch):
            rows = sorted(r for b in batches for r in zip(*(b.column(c).to_pylist() for c in ("doc_id", "words", "toxic")), strict=True))
            if not rows:
                return
            before = shared.value[1]
            own, squares = ToxicityModel(shared.value[0].copy()), before.copy()
            words, toxic = [np.frombuffer(r[1], np.int32) for r in rows], np.array([r[2] for r in rows], np.float32)
            own.learn(squares, words, toxic, RATE * (1 - epoch / EPOCHS), epoch)
            moved = np.flatnonzero((squares != before).any(1))
            values = np.hstack([own.weights[moved], squares[moved].mean(1, keepdims=True)])
            yield pa.RecordBatch.from_arrays([pa.array(moved), *(pa.array(v) for v in values.T.copy())], ["row", *names])

        moved = dealt.mapInArrow(learn, "row long, " + ", ".join(f"{c} float" for c in names))
        mean = moved.groupBy("row").agg(*(F.avg(c).cast("float").alias(c) for c in names)).toPandas()
        rows, values = mean["row"].to_numpy(), mean[names].to_numpy(np.float32)
        model.weights[rows], seen[rows] = values[:, :EMBEDDING], values[:, EMBEDDING:]
        shared.destroy()
    return model


def maybe_labelled(docs: DataFrame, known: DataFrame) -> DataFrame:
    """All documents with a row in `known` and few others, found by a bitmap of fixed size: no text is shuffled for it."""
    cell = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    bitmaps = known.groupBy(F.bitmap_bucket_number(cell).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(cell)).alias("bits"))
    at = F.bitmap_bit_position(cell)
    byte = F.conv(F.hex(F.substring("bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.getbit(byte, (at % 8).cast("int")) == 1
    return docs.join(F.broadcast(bitmaps), (F.bitmap_bucket_number(cell) == F.col("bucket")) & is_set, "left_semi")


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit the classifier on all labelled documents.

    `labels` holds doc_id and toxic (0 or 1; other values are ignored, the largest counts if a
    document has several). A fifth of the documents, by a hash of doc_id, only calibrates the thresholds by
    language. Without any labels every score is the same.
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    texts = maybe_labelled(docs.select("doc_id", "text", "lang"), known)

    def rows(batches):
        buckets = Buckets()
        for batch in batches:
            found = [buckets.of(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("lang"), pa.array([r.tobytes() for r in found], pa.binary())], ["doc_id", "lang", "words"])

    # Labels may be too many to send to every task, so both sides are dealt by doc_id.
    words = materialise(texts.mapInArrow(rows, "doc_id long, lang string, words binary").join(known.hint("merge"), "doc_id"))
    calibrates = F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 4
    learned = words.where(~calibrates).select("doc_id", "toxic", "words")
    model = train(learned, max(1, round(learned.count() / COPY_TEXTS)))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(batches):
        taps = shared.value.taps()
        for batch in batches:
            scores = shared.value.scores([np.frombuffer(w, np.int32) for w in batch.column("words").to_pylist()], taps)
            yield pa.RecordBatch.from_arrays([batch.column("lang"), batch.column("toxic"), pa.array(scores.round(4))], ["lang", "toxic", "score"])

    judged = words.where(calibrates).select("lang", "toxic", "words").mapInArrow(judge, "lang string, toxic int, score double")
    found = judged.groupBy("lang", "score").agg(F.count("*").alias("n"), F.sum("toxic").alias("hits")).toPandas()
    discard(words)
    model.threshold = best_threshold(found)
    model.thresholds = {lang: best_threshold(own, model.threshold) for lang, own in found.groupby("lang")}
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The given row as struct `row`, the score of its whole text (0 to 1) and whether it reaches the
    threshold of its language. Null texts count as empty, unknown languages use the common threshold."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        model, buckets = shared.value, Buckets()
        taps = model.taps()
        for batch in batches:
            row = batch.column(0)
            scores = model.scores([buckets.of(text.as_py()) for text in row.field("text")], taps)
            limits = [model.thresholds.get(x, model.threshold) for x in row.field("lang").to_pylist()]
            yield pa.RecordBatch.from_arrays([row, pa.array(scores), pa.array(scores >= np.array(limits, float))], ["row", "score", "toxic"])

    rows = docs.select(F.struct("*").alias("row"))
    return rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, score double, toxic boolean")


def held_out(doc_id: str = "doc_id") -> F.Column:
    """A fifth of the documents, by checksum of their id, whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of them."""
    docs = table(spark, root, "documents").select("doc_id", "text", "lang")
    model = fit_toxicity(docs, table(spark, root, "labels").where(~held_out()))
    return score_toxicity(docs, model).select(
        "row.doc_id", held_out("row.doc_id").alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), F.col("toxic").alias("reaches_language_threshold"))
