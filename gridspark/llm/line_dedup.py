"""Removing lines that repeat across documents, through sharded minimal perfect hashes.

The distinct hashes of repeated lines are split into shards. Each shard holds a minimal perfect
hash that numbers its hashes without storing them, and packed arrays with a fingerprint, the number
of documents and the last document of every line. Documents send compact line hashes to the shards
and get back which of their lines to drop; the lines themselves are never joined.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gridspark.llm.common import materialise, mix64, table

MIN_CHARS, MIN_DOCS = 20, 3
SHARD_LINES = 100_000  # line occurrences that one shard answers
HOT_SHARE = 16_384  # lines in more than one of so many occurrences go to every task: at most so many lines


def places(keys: np.ndarray, prints: np.ndarray, level: int, size: int) -> np.ndarray:
    mixed = mix64(mix64(keys, level) ^ prints.view(np.uint64), level)
    return (mixed % np.uint64(size)).astype(np.int64)


@dataclass(frozen=True)
class LineIndex:
    """Levelled minimal perfect hash with the arrays that it indexes.

    At each level a hash that falls on a place of its own sets that bit; the others go on to the
    next level. A hash's number is the count of set bits before its own. Places depend on the
    fingerprint too, so lines that share one of their two hashes part at some level.
    """

    levels: list[np.ndarray]
    prints: np.ndarray
    counts: np.ndarray
    owners: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray, prints: np.ndarray, counts: np.ndarray, owners: np.ndarray) -> LineIndex:
        levels, left, order = [], np.arange(len(keys)), []
        while len(left):
            at = places(keys[left], prints[left], len(levels), 2 * len(left))
            alone = np.bincount(at, minlength=2 * len(left)) == 1
            mine = alone[at]
            levels.append(alone)
            order.append(left[mine][np.argsort(at[mine])])
            left = left[~mine]
        order = np.concatenate([np.empty(0, np.int64), *order])
        return cls(levels, prints[order], counts[order], owners[order])

    def owner(self, keys: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each hash is in the index, and the last document that holds its line."""
        number, left, base = np.full(len(keys), -1), np.arange(len(keys)), 0
        for level, bits in enumerate(self.levels):
            at = places(keys[left], prints[left], level, len(bits))
            rank = np.cumsum(bits)
            hit = bits[at]
            number[left[hit]] = base + rank[at[hit]] - 1
            left, base = left[~hit], base + int(rank[-1])
        known = number >= 0
        known[known] = self.prints[number[known]] == prints[known]
        return known, np.where(known, self.owners[number] if len(self.owners) else 0, 0)

    def pack(self) -> dict[str, list]:
        return {
            "sizes": [[len(x) for x in self.levels]], "bits": [b"".join(np.packbits(x).tobytes() for x in self.levels)],
            "prints": [self.prints.tobytes()], "counts": [self.counts.tobytes()], "owners": [self.owners.tobytes()],
        }

    @classmethod
    def unpack(cls, row: dict) -> LineIndex:
        levels, at = [], 0
        for size in row["sizes"]:
            packed = np.frombuffer(row["bits"], np.uint8, -(-size // 8), at)
            levels.append(np.unpackbits(packed, count=size).astype(bool))
            at += len(packed)
        return cls(levels, np.frombuffer(row["prints"], np.int64), np.frombuffer(row["counts"], np.int64),
                   np.frombuffer(row["owners"], np.int64))


INDEX_SCHEMA = "shard long, sizes array<long>, bits binary, prints binary, counts binary, owners binary"


def line_hashes(text: bytes, min_chars: int) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit hashes of every line's key, both 0 for keys that are too short to count. A key is
    the line without ASCII white space at its ends, with A-Z in lower case."""
    out = []
    for line in text.lower().split(b"\n"):
        key = line.strip(b" \t\n\x0b\x0c\r")
        long = len(key) >= min_chars and (len(key) >= 4 * min_chars or len(key.decode()) >= min_chars)
        out.append(xxhash.xxh3_128_digest(key) if long else bytes(16))
    both = np.frombuffer(b"".join(out), np.int64).reshape(-1, 2)
    return both[:, 0], both[:, 1]


def _texts(column: pa.Array) -> list[bytes]:
    return pc.fill_null(column.cast(pa.large_binary()), b"").to_pylist()


def _long_lines(min_chars: int, hot: LineIndex | None = None, shards: int = 1):
    """Per document, its distinct line hashes and their shard, without the lines that `hot` knows."""
    def run(batches):
        for batch in batches:
            ids, keys, prints = [], [], []
            for doc, text in zip(batch.column(0).to_pylist(), _texts(batch.column(1)), strict=True):
                a, b = line_hashes(text, min_chars)
                a, first = np.unique(a, return_index=True)
                b = b[first]
                keep = (a != 0) | (b != 0)
                ids.append(np.full(keep.sum(), doc, np.int64))
                keys.append(a[keep])
                prints.append(b[keep])
            if not ids:
                continue
            doc, a, b = map(np.concatenate, (ids, keys, prints))
            if hot:
                cold = ~hot.owner(a, b)[0]
                doc, a, b = doc[cold], a[cold], b[cold]
            shard = (a.view(np.uint64) % np.uint64(shards)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (shard, doc, a, b)], ["shard", "doc_id", "a", "b"])
    return run


def _build_shard(rows: pa.Table) -> pa.Table:
    columns = [rows.column(c).to_numpy() for c in ("a", "b", "n", "owner")]
    return pa.table({"shard": rows.column("shard")[:1].combine_chunks(), **LineIndex.build(*columns).pack()}).cast(
        pa.schema([("shard", pa.int64()), ("sizes", pa.list_(pa.int64())), *((c, pa.binary()) for c in ("bits", "prints", "counts", "owners"))]))


def _probe(lines: pa.Table, index: pa.Table) -> pa.Table:
    doc, a, b = (lines.column(c).to_numpy() for c in ("doc_id", "a", "b"))
    drop = np.zeros(len(doc), bool)
    if len(index) and len(doc):
        known, owner = LineIndex.unpack(index.to_pylist()[0]).owner(a, b)
        drop = known & (owner != doc)
    return pa.table({"doc_id": doc[drop], "a": a[drop]})


def _drop_lines(min_chars: int, hot: LineIndex):
    def run(batches):
        for batch in batches:
            rows = []
            for doc, text, cold in zip(batch.column(0).to_pylist(), _texts(batch.column(1)), batch.column(2), strict=True):
                a, b = line_hashes(text, min_chars)
                known, owner = hot.owner(a, b)
                drop = known & (owner != doc) if doc is not None else np.zeros(len(a), bool)
                if cold.is_valid:
                    drop |= np.isin(a, cold.values.to_numpy()) & ((a != 0) | (b != 0))
                if drop.any():
                    text = b"\n".join(line for line, gone in zip(text.split(b"\n"), drop, strict=True) if not gone)
                rows.append((len(a), int(drop.sum()), text.decode()))
            n, gone, kept = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(3), pa.array(n, pa.int64()), pa.array(gone, pa.int64()), pa.array(kept, pa.string())],
                ["row", "n_lines", "n_dropped", "kept"])
    return run


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """Drop lines found in at least `min_docs` documents from all but the largest doc_id holding them.

    Keys shorter than `min_chars` code points never count. Returns the given row as struct `row`
    (so extra columns keep their names), n_lines, n_dropped and the text kept. A null text is one
    empty line. Equal rows count as documents of their own and keep or lose their lines alike; rows
    without doc_id keep all lines and make none repeat.
    """
    spark = docs.sparkSession
    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = "shard long, doc_id long, a long, b long"
    seen = Observation()
    lines = texts.mapInArrow(_long_lines(min_chars), schema).observe(seen, F.count("*").alias("n"))
    repeated = materialise(
        lines.groupBy("a", "b").agg(F.count("*").alias("n"), F.max("doc_id").alias("owner")).where(F.col("n") >= min_docs))
    total = 0 if texts.isEmpty() else seen.get["n"]
    # Lines above this count are at most HOT_SHARE, whatever the input: they go along with every task.
    frequent = F.col("n") > total // HOT_SHARE + min_docs
    top = [np.array(x, np.int64) for x in zip(*repeated.where(frequent).collect(), strict=True)] or [np.empty(0, np.int64)] * 4
    hot = LineIndex.build(*top)
    shards = 1 + total // SHARD_LINES
    index = (
        repeated.where(~frequent).withColumn("shard", _shard_of("a", shards))
        .groupBy("shard").applyInArrow(_build_shard, INDEX_SCHEMA)
    )
    probes = texts.mapInArrow(_long_lines(min_chars, hot, shards), schema)
    drops = (
        probes.groupBy("shard").cogroup(index.groupBy("shard")).applyInArrow(_probe, "doc_id long, a long")
        .groupBy("doc_id").agg(F.collect_list("a").alias("cold"))
    )
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.struct("*").alias("row"))
    rows = rows.join(drops, "doc_id", "left").select("doc_id", "text", "cold", "row")
    out = f"row {rows.schema['row'].dataType.simpleString()}, n_lines long, n_dropped long, kept string"
    return rows.mapInArrow(_drop_lines(min_chars, hot), out)


def _shard_of(column: str, shards: int) -> F.Column:
    """The remainder of a hash read as an unsigned integer, as the tasks compute it."""
    wrap = 2**64 % shards
    return F.pmod(F.pmod(column, F.lit(shards)) + F.when(F.col(column) < 0, wrap).otherwise(0), F.lit(shards))


def dedup_document_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document's line counts and the checksum of the text it keeps."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select(
        "row.doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
