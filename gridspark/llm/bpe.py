"""Byte-level BPE encoding and decoding with a word automaton.

The corpus' frequent words are encoded once and compiled into a minimal acyclic transducer: words
share prefixes and suffixes, and the outputs along a word's path add up to its number, which leads
to its token ids. Tasks memory-map the compiled file. Other words are merged by the BPE ranks, so
the ids are exact for every text.
"""

from __future__ import annotations

import atexit
import json
import os
import shutil
import tempfile
import uuid
from collections import Counter
from dataclasses import dataclass
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.llm.common import table

VOCABULARY = "byte_bpe_50k.json"
LEXICON_WORDS = 131_072  # frequent words compiled into the automaton; the others are merged
LEXICON_BYTES = 64  # longer words are merged
TASK_WORDS = 500_000  # distinct words that a task remembers before it starts anew
BLOCK_WORDS = 500_000  # words after which a task looks up those that are new to it

# The pre-tokenizer's split pattern of byte-level vocabularies.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary file: printable Latin-1 characters
    stand for themselves, the other bytes follow from U+0100 on."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = sorted(set(range(256)) - set(own))
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(other)}


@dataclass
class Vocabulary:
    """Token bytes by id, the rank and result of every merge, and special tokens by their text."""

    tokens: list[bytes]
    merges: dict[tuple[int, int], tuple[int, int]]
    special: dict[str, int]

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        ids, letters = spec["model"]["vocab"], byte_letters()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        tokens = [b""] * (max([*ids.values(), *special.values()]) + 1)
        for token, i in ids.items():
            tokens[i] = token.encode() if token in special else bytes(letters[c] for c in token)
        for token, i in special.items():
            tokens[i] = token.encode()
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        return cls(tokens, {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(pairs)}, special)

    def __post_init__(self):
        self.bytes = {t[0]: i for i, t in enumerate(self.tokens) if len(t) == 1}

    def merge(self, word: bytes) -> list[int]:
        """The ids of one word: always merge the pair of lowest rank, the leftmost first."""
        ids, n = [self.bytes[b] for b in word], len(word)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        heap = [(*m, i, ids[i], ids[i + 1]) for i in range(n - 1) if (m := self.merges.get((ids[i], ids[i + 1])))]
        heap = [(rank, i, merged, a, b) for rank, merged, i, a, b in heap]
        heapify(heap)
        while heap:
            _, i, merged, a, b = heappop(heap)
            j = after[i]
            if ids[i] != a or j == n or ids[j] != b:
                continue
            ids[i], ids[j], after[i] = merged, -1, after[j]
            if after[i] < n:
                before[after[i]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right < n and (m := self.merges.get((ids[left], ids[right]))):
                    heappush(heap, (m[0], left, m[1], ids[left], ids[right]))
        return [i for i in ids if i >= 0]


@dataclass
class Lexicon:
    """Minimal acyclic transducer from words to id sequences, as flat arrays.

    `arcs` holds state * 256 + byte, sorted; `to` and `out` the next state and the output of the
    arc. A word's outputs add up to its number in sorted order.
    """

    arcs: np.ndarray
    to: np.ndarray
    out: np.ndarray
    final: np.ndarray
    starts: np.ndarray
    ids: np.ndarray

    @classmethod
    def build(cls, entries: dict[bytes, list[int]]) -> Lexicon:
        words = sorted(entries)
        states: dict[tuple, int] = {}  # equal right languages share one state

        def state(lo: int, hi: int, depth: int) -> int:
            final = lo < hi and len(words[lo]) == depth
            at, arcs = lo + final, []
            while at < hi:
                byte, start = words[at][depth], at
                while at < hi and words[at][depth] == byte:
                    at += 1
                arcs.append((byte, state(start, at, depth + 1), start - lo))
            key = (final, *arcs)
            if key not in states:
                states[key] = len(states)
            return states[key]

        state(0, len(words), 0)  # the root is the last state: no other one has all words below it
        arcs = np.array(sorted((s << 8 | byte, to, out) for (_, *arcs), s in states.items() for byte, to, out in arcs),
                        np.int64).reshape(-1, 3).T
        final = np.array([key[0] for key in states], np.int64)
        ids = [entries[w] for w in words]
        starts = np.cumsum([0, *map(len, ids)], dtype=np.int64)
        return cls(*arcs, final, starts, np.array([i for own in ids for i in own], np.int64))

    def save(self, path: str) -> None:
        parts = [self.arcs, self.to, self.out, self.final, self.starts, self.ids]
        np.concatenate([[len(p) for p in parts], *parts]).astype(np.int64).tofile(path)

    @classmethod
    def open(cls, path: str) -> Lexicon:
        """Map a compiled file into memory; the workers of one machine share its pages."""
        data = np.asarray(np.memmap(path, np.int64, "r"))
        return cls(*np.split(data[6:], np.cumsum(data[:5])))

    def find(self, words: list[bytes]) -> np.ndarray:
        """The number of every word, -1 for those that the automaton doesn't accept."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        text, start = np.frombuffer(b"".join(words), np.uint8), np.cumsum(sizes) - sizes
        number, state = np.zeros(len(words), np.int64), np.full(len(words), len(self.final) - 1)
        going = np.arange(len(words))
        for depth in range(LEXICON_BYTES + 1):
            ended = going[sizes[going] == depth]
            number[ended[self.final[state[ended]] == 0]] = -1
            going = going[sizes[going] > depth]
            if not len(going) or not len(self.arcs):
                break
            key = state[going] << 8 | text[start[going] + depth]
            at = np.minimum(np.searchsorted(self.arcs, key), len(self.arcs) - 1)
            known = self.arcs[at] == key
            number[going[~known]] = -1
            going, at = going[known], at[known]
            state[going] = self.to[at]
            number[going] += self.out[at]
        number[going] = -1
        return number


class Encoder(dict):
    """Numbers the distinct words of a task and finds the ids of each once."""

    def __init__(self, vocabulary: Vocabulary, lexicon: Lexicon | None = None):
        super().__init__()
        self.vocabulary, self.lexicon = vocabulary, lexicon
        self.special = regex.compile("(" + "|".join(map(regex.escape, sorted(vocabulary.special, key=len, reverse=True))) + ")")
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.new: list = []
        self.starts, self.ids = np.zeros(1, np.int64), np.zeros(0, np.int32)

    def __missing__(self, word) -> int:
        self[word] = number = len(self)
        self.new.append(word)
        return number

    def words(self, text: str) -> list:
        """The text's words; special tokens stand as 1-tuples."""
        if not any(token in text for token in self.vocabulary.special):
            return WORDS.findall(text)
        parts = self.special.split(text)
        return [w for i, part in enumerate(parts) for w in ([(part,)] if i % 2 else WORDS.findall(part))]

    def learn(self) -> None:
        """Find the ids of the words that are new since the last call."""
        found = [None if isinstance(w, tuple) else w.encode() for w in self.new]
        numbers = self.lexicon.find([w or b"" for w in found]) if self.lexicon else np.full(len(found), -1)
        ids = []
        for word, raw, n in zip(self.new, found, numbers.tolist(), strict=True):
            if raw is None:
                ids.append([self.vocabulary.special[word[0]]])
            elif n >= 0:
                ids.append(self.lexicon.ids[self.lexicon.starts[n]:self.lexicon.starts[n + 1]])
            else:
                ids.append(self.vocabulary.merge(raw))
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(sizes)])
        self.ids = np.concatenate([self.ids, *ids]).astype(np.int32)
        self.new = []

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has."""
        found, waiting, size = [(np.zeros(0, np.int32), np.zeros(0, np.int64))], [], 0
        for text in texts:
            words = self.words(text)
            waiting.append(np.fromiter(map(self.__getitem__, words), np.int64, len(words)))
            size += len(words)
            if size > BLOCK_WORDS:
                found.append(self.look_up(waiting))
                waiting, size = [], 0
        if waiting:
            found.append(self.look_up(waiting))
        ids, counts = zip(*found, strict=True)
        return np.concatenate(ids), np.concatenate(counts)

    def look_up(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Ids and their count per text, from the texts' word numbers."""
        if self.new:
            self.learn()
        numbers = np.concatenate(texts)
        start = self.starts[numbers]
        sizes = self.starts[numbers + 1] - start
        ends = np.concatenate([np.zeros(1, np.int64), np.cumsum(sizes)])
        ids = self.ids[np.arange(ends[-1]) + np.repeat(start - ends[:-1], sizes)]
        if len(self) > TASK_WORDS:
            self.forget()
        return ids, np.diff(ends[np.cumsum([0, *map(len, texts)])])


def _count_words(batches):
    for batch in batches:
        counts: Counter = Counter()
        for text in batch.column(0).to_pylist():
            counts.update(WORDS.findall(text or ""))
        short = [(w, n) for w, n in counts.items() if len(w) <= LEXICON_BYTES // 4 or len(w.encode()) <= LEXICON_BYTES]
        yield pa.RecordBatch.from_pydict({"word": pa.array([w for w, _ in short], pa.string()), "n": pa.array([n for _, n in short], pa.int64())})


def compile_lexicon(docs: DataFrame, vocabulary: Vocabulary, words: int = LEXICON_WORDS) -> str:
    """Compile the most frequent words of all texts and send the file to every executor; its name."""
    counts = docs.select("text").mapInArrow(_count_words, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    frequent = [r.word.encode() for r in counts.orderBy(F.desc("n"), "word").limit(words).select("word").toLocalIterator()]
    folder = tempfile.mkdtemp(prefix="lexicon-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    name = f"lexicon-{uuid.uuid4().hex}"
    Lexicon.build({w: vocabulary.merge(w) for w in frequent}).save(os.path.join(folder, name))
    docs.sparkSession.sparkContext.addFile(os.path.join(folder, name))
    return name


def encode(docs: DataFrame, vocabulary: Vocabulary, lexicon: str | None = None) -> DataFrame:
    """The given row as struct `row` and the token ids of its whole text; null and empty texts have none.

    Texts with a special token's string get that token's id there. Extra columns stay in `row`,
    repeated rows are encoded alike, and an empty table gives an empty result.
    """
    lexicon = lexicon or compile_lexicon(docs, vocabulary)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches):
        encoder = Encoder(shared.value, Lexicon.open(SparkFiles.get(lexicon)))
        for batch in batches:
            row = batch.column(0)
            ids, counts = encoder.encode([text or "" for text in row.field("text").to_pylist()])
            tokens = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *counts]), pa.int32()), pa.array(ids))
            yield pa.RecordBatch.from_arrays([row, tokens], ["row", "tokens"])

    rows = docs.select(F.struct("*").alias("row"))
    return rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, tokens array<int>")


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add the text that the column `tokens` stands for as `decoded`; bytes that are no UTF-8 become U+FFFD."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary.tokens)

    def run(batches):
        tokens = pa.array(shared.value, pa.large_binary())
        for batch in batches:
            ids = batch.column("tokens")
            text = tokens.take(ids.flatten())
            data = text.buffers()[2]
            ends = np.frombuffer(text.buffers()[1], np.int64)[:len(text) + 1] if len(text) else np.zeros(1, np.int64)
            cuts = ends[np.concatenate([[0], np.cumsum(ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))]).astype(np.int64)]
            out = [data[a:b].to_pybytes().decode("utf-8", "replace") if b > a else "" for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out, pa.string())], [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(run, encoded.withColumn("decoded", F.lit("")).schema)


def encode_documents(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Token count and checksums of the ids and of the decoded text of every document."""
    return token_checksums(table(spark, root, "documents").select("doc_id", "text"), vocabulary)


def token_checksums(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    words = Vocabulary.load(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return decode(encode(docs, words), words).select(
        "row.doc_id", F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
