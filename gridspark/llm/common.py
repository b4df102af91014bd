"""Table access, written intermediate tables and connected components shared by the corpus operators."""

from __future__ import annotations

import uuid
from weakref import WeakKeyDictionary

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.session import checkpoint_dir


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()  # of the tables written by this process


def _file_system(spark: SparkSession, path: str):
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop, hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def shared_path(spark: SparkSession) -> str:
    """A new folder below the shared checkpoint folder; the session removes it when it ends."""
    path = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    hadoop, files = _file_system(spark, path)
    files.deleteOnExit(hadoop)
    return path


def materialise(df: DataFrame) -> DataFrame:
    """Write a derived table to the shared folder and read it back: later steps neither derive it
    again nor depend on the executors that made it."""
    path = shared_path(df.sparkSession)
    df.write.parquet(path)
    written = df.sparkSession.read.schema(df.schema).parquet(path)
    _folders[written] = path
    return written


def discard(*written: DataFrame) -> None:
    """Delete tables that materialise() returned, once nothing reads them any more."""
    for df in written:
        hadoop, files = _file_system(df.sparkSession, _folders.pop(df))
        files.delete(hadoop, True)


def mix64(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Well-mixed 64-bit hashes of 64-bit integers (the splitmix64 finaliser)."""
    x = x.astype(np.uint64) + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x9E3779B97F4A7C15) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def local_components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest position connected with each of n positions by the pairs (a, b) inside one task."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def block_tiles(rows: DataFrame, key: str, block_rows: int, tiles: int, beside: str | None = None) -> DataFrame:
    """Lay out all pairs within each group of `key` as tiles of bounded size, without emitting pairs.

    `rows` has the columns key, id and n (rows of its group). Large groups are cut into blocks and a
    tile compares two blocks; small groups share `tiles` tiles. Groups with the same value of `beside` (by
    default the key) lie in the same tiles. Adds part, i and j (the tile's name), as_left and as_right (the
    sides of the tile that the row stands on).
    """
    beside = beside or key
    rows = rows.withColumn("blocks", F.ceil(F.col("n") / block_rows).cast("int"))
    rows = rows.withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    yes, no, block = F.lit(True), F.lit(False), F.col("block")
    others = F.sequence(F.lit(0), F.col("blocks") - 1)
    sides = F.concat(
        F.transform(others, lambda x: F.struct(block.alias("i"), x.alias("j"), yes.alias("as_left"), (x == block).alias("as_right"))),
        F.transform(F.filter(others, lambda x: x != block), lambda x: F.struct(x.alias("i"), block.alias("j"), no.alias("as_left"), yes.alias("as_right"))))
    part = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64(beside), F.lit(tiles))).otherwise(F.col(beside))
    return rows.withColumn("large", F.when(F.col("blocks") > 1, F.col("blocks")).otherwise(0)).withColumn("part", part).withColumn("side", F.explode(sides)).select(
        *[c for c in rows.columns if c not in ("blocks", "block", "n")], "large", "part", "side.*")


def components(edges: DataFrame) -> DataFrame:
    """Connected components of an edge table (a, b): one row (id, component_id) per vertex that has
    an edge to another one; component_id is the smallest id of the component.

    Each pass hooks every vertex to its smallest neighbour, follows two hooks, and contracts the
    edges to the hooked vertices, so the edge table shrinks by a constant factor per pass. Minima
    are aggregated before the shuffle, so a vertex with very many edges is no hot key.
    """
    edges = materialise(edges.where("a <> b").select("a", "b").distinct())
    passes = []
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        hooks = both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("up"))
        hooks = hooks.select("id", F.least("id", "up").alias("up"))
        above = hooks.select(F.col("id").alias("up"), F.col("up").alias("top"))
        hooks = materialise(hooks.join(above, "up").select("id", F.col("top").alias("up")))
        passes.append(hooks)
        left = hooks.select(F.col("id").alias("a"), F.col("up").alias("a2"))
        right = hooks.select(F.col("id").alias("b"), F.col("up").alias("b2"))
        edges = materialise(
            edges.join(left, "a").join(right, "b").where("a2 <> b2")
            .select(F.least("a2", "b2").alias("a"), F.greatest("a2", "b2").alias("b")).distinct()
        )
    if not passes:
        return edges.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
    found = passes.pop()
    while passes:
        later = found.select(F.col("id").alias("up"), F.col("up").alias("top"))
        found = passes.pop().join(later, "up", "left").select("id", F.coalesce("top", "up").alias("up"))
    return found.withColumnRenamed("up", "component_id")
