"""Nearest neighbours through randomly rotated one-bit codes.

A vector's code is the signs of its rotated components, packed into bits, and one scalar that
corrects the inner products estimated from them. Each estimate has an error bound; only vectors
whose upper bound reaches the k-th best lower bound are compared exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridspark.llm.common import materialise, table
from gridspark.llm.vectors import matrix, rotation, unit, usable

CODE_BITS = 256  # at least; vectors with more components get a bit for each
ERROR = 4.0  # bound of an estimate, in standard deviations of the rotation's error
BLOCK_VECTORS, BLOCK_QUERIES = 4096, 4096  # one task compares a block with a block


def code_size(dims: int) -> int:
    return -(-max(CODE_BITS, dims) // 8) * 8


def vector_codes(vectors: DataFrame, seed: int = 11) -> DataFrame:
    """vec_id, embedding, its packed one-bit code and the correction scalar (the inner product of the
    rotated unit vector with its code). Vectors that are null, zero or not finite are left out."""
    def run(batches):
        for batch in batches:
            dims = batch.column("dims").to_numpy()
            for d in np.unique(dims):
                rows = batch.filter(pa.array(dims == d))
                turned = unit(matrix(rows.column("embedding"))) @ rotation(code_size(d), int(d), seed)
                codes = [c.tobytes() for c in np.packbits(turned > 0, axis=1)]
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array(codes, pa.binary()), pa.array(np.abs(turned).sum(1) / np.sqrt(code_size(d)))],
                    [*rows.schema.names, "code", "scale"])

    rows = vectors.where(usable("embedding")).select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", F.size("embedding").alias("dims"))
    return rows.mapInArrow(run, f"vec_id long, embedding {rows.schema['embedding'].dataType.simpleString()}, dims int, code binary, scale double")


def _search_block(k: int, seed: int):
    def run(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(vectors) and len(queries):
            ids, asked = vectors.column("vec_id").to_numpy(), queries.column("vec_id").to_numpy()
            exact, wanted = unit(matrix(vectors.column("embedding"))), unit(matrix(queries.column("embedding")))
            bits = code_size(exact.shape[1])
            packed = np.frombuffer(b"".join(vectors.column("code").to_pylist()), np.uint8).reshape(len(ids), -1)
            signs = np.unpackbits(packed, axis=1).astype(np.float32) * 2 - 1
            scale = vectors.column("scale").to_numpy()
            bound = ERROR * np.sqrt(np.maximum(0, 1 - scale**2) / (bits - 1)) / scale
            turned = (wanted @ rotation(bits, exact.shape[1], seed)).astype(np.float32)
            for at in range(0, len(asked), 256):
                own = slice(at, at + 256)
                guess = (turned[own] @ signs.T) / (np.sqrt(bits) * scale)
                guess[asked[own, None] == ids] = -np.inf
                low = guess - bound
                least = np.partition(low, -k, axis=1)[:, -k] if k < len(ids) else np.full(len(low), -np.inf)
                q, v = np.nonzero((guess + bound >= least[:, None]) & (guess > -np.inf))
                score = np.einsum("ij,ij->i", wanted[own][q], exact[v])
                order = np.lexsort((ids[v], -score, q))
                q, v, score = q[order], v[order], score[order]
                first = np.arange(len(q)) - np.searchsorted(q, q) < k
                found.append((asked[own][q[first]], ids[v[first]], score[first]))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found, strict=True)), strict=True)))
    return run


def nearest(vectors: DataFrame, is_query: F.Column, k: int = 5, seed: int = 11) -> DataFrame:
    """The k nearest other vectors of every query by cosine: query_id, rank from 1, vec_id and score.

    Queries are compared with all vectors block by block, in as many tasks as there are pairs of
    blocks; each gives its k best per query. Ties go to the smaller vec_id. Rows with the query's
    own vec_id are no candidates; a repeated row of another id is one candidate per row, and a
    repeated query is asked once. Only vectors with as many components as the query are compared.
    """
    codes = materialise(vector_codes(vectors, seed))
    queries = codes.where(is_query).dropDuplicates(["vec_id"]).select("vec_id", "embedding", "dims")
    across = max(1, -(-codes.count() // BLOCK_VECTORS))
    down = max(1, -(-queries.count() // BLOCK_QUERIES))
    part = F.xxhash64("vec_id", F.lit(seed))
    left = codes.withColumn("v", F.pmod(part, F.lit(across)).cast("int")).withColumn("q", F.explode(F.sequence(F.lit(0), F.lit(down - 1))))
    right = queries.withColumn("q", F.pmod(part, F.lit(down)).cast("int")).withColumn(
        "v", F.explode(F.sequence(F.lit(0), F.lit(across - 1))))
    found = left.groupBy("dims", "v", "q").cogroup(right.groupBy("dims", "v", "q")).applyInArrow(
        _search_block(k, seed), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector among all others."""
    return nearest(table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)
