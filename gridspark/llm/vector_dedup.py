"""Near-duplicate vectors by sorted projection passes.

Each pass orders all vectors by the concatenated signs of random projections and compares every
vector with a bounded window of its neighbours in that order. The order also tells how likely the
pass was to bring a vector's partner into its window. Vectors in crowded directions, where all passes
together stay unsure, are compared block by block with every vector that can be near enough. Verified
pairs are united; the direct links inside the groups are then counted block by block.
"""

from __future__ import annotations

import math
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.llm.common import block_tiles, components, local_components, materialise, table
from gridspark.llm.vectors import matrix, unit, usable

COSINE = 0.95
WINDOW = 64
MISSES = 1e-4  # chance that no pass brings a pair at the threshold into one window, at most
SPARE = 1.5  # passes beyond the average need, so that evenly spread vectors rarely stay unsure
BLOCK = 2048  # vectors of a group that one task compares with as many others
ASKING, ASKED = 4096, 8192  # unsure vectors that one task compares with a block of all vectors
CURVE = np.linspace(0, 8, 4097)
SAME_SIDE = np.log([(1 + math.erf(x / math.sqrt(2))) / 2 for x in CURVE])


def pass_count(vectors: int, cosine: float = COSINE) -> int:
    """Passes for evenly spread vectors. Two vectors at the threshold agree in a sign with probability p, and must agree
    in as many leading signs as it takes to leave a window of vectors."""
    agree = 1 - math.acos(cosine) / math.pi
    together = agree ** max(0, math.log2(max(1, vectors) / WINDOW) + 1)
    return max(4, math.ceil(SPARE * math.log(MISSES) / math.log(1 - together))) if together < 1 else 4


@lru_cache(maxsize=4)
def _planes(dims: int, passes: int, seed: int) -> np.ndarray:
    return np.random.default_rng([seed, dims]).normal(size=(dims, passes * 64))


def _sort_keys(passes: int, seed: int):
    def run(batches):
        for batch in batches:
            dims = batch.column("dims").to_numpy()
            for d in np.unique(dims):
                rows = batch.filter(pa.array(dims == d))
                signs = np.packbits(matrix(rows.column("embedding")) @ _planes(int(d), passes, seed) > 0, axis=1)
                keys = signs.view(">i8").astype(np.int64)
                keys = pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1) * passes, pa.int32()), pa.array(keys.ravel()))
                yield pa.RecordBatch.from_arrays([*rows.columns, keys], [*rows.schema.names, "keys"])
    return run


def _shared_signs(keys: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Number of leading signs that two keys have in common."""
    differ = (keys ^ others).view(np.uint64)
    return 64 - np.frexp((differ & ~(differ >> np.uint64(1))).astype(np.float64))[1]


def log_missed(keys: np.ndarray, heights: np.ndarray, cosine: float, starts: bool, ends: bool) -> np.ndarray:
    """Log of the chance that a partner at the threshold lies outside a vector's window in this order.

    A partner with more leading signs in common than the vectors at the window's ends lies inside. It is on
    the vector's side of a plane the more surely, the higher the vector stands above it. `starts` and `ends`
    tell whether the order is known to start and end with these keys.
    """
    at, last = np.arange(len(keys)), len(keys) - 1
    before = _shared_signs(keys, keys[np.maximum(at - WINDOW, 0)])
    after = _shared_signs(keys, keys[np.minimum(at + WINDOW, last)])
    before[(at < WINDOW) & starts] = -1
    after[(at + WINDOW > last) & ends] = -1
    needed = np.maximum(before, after) + 1
    agree = np.cumsum(np.interp(np.abs(heights) * cosine / math.sqrt(max(1e-12, 1 - cosine * cosine)), CURVE, SAME_SIDE), axis=1)
    inside = np.where(needed > 0, np.exp(agree[at, np.clip(needed, 1, 64) - 1]), 1.0)
    return np.log1p(-np.where(needed > 64, 0.0, np.minimum(inside, 1 - 1e-12)))


def _linked(ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As few pairs of ids as connect what the pairs of positions (a, b) connect."""
    root = local_components(len(ids), a, b)
    linked = np.flatnonzero(root != np.arange(len(ids)))
    return ids[root[linked]], ids[linked]


def _compare_windows(cosine: float, passes: int, seed: int):
    """Walk the sorted vectors; link each to the first of those it is connected with by pairs inside windows,
    and give for each (by its print) the log of the chance that the pass missed a partner."""
    def run(batches):
        last, todo = None, 0
        for batch in chain(batches, [None]):
            rows = [*([last] if last else []), *([pa.Table.from_batches([batch])] if batch else [])]
            if not rows or (batch is not None and not len(batch)):
                continue
            rows = pa.concat_tables(rows).combine_chunks()
            # The last rows wait for those that follow them.
            done = max(todo, len(rows) - WINDOW) if batch else len(rows)
            which = np.stack([rows.column(c).to_numpy() for c in ("dims", "pass")], 1)
            ids, keys, prints = (rows.column(c).to_numpy() for c in ("vec_id", "key", "print"))
            cuts = [0, *(np.flatnonzero((which[1:] != which[:-1]).any(1)) + 1).tolist(), len(ids)]
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                own = unit(matrix(rows.column("embedding").slice(a, b - a)))
                left, right = [], []
                for at in range(0, b - a, 256):
                    near = own[at:at + 256] @ own[at:at + 256 + WINDOW].T >= cosine
                    i, j = np.nonzero(np.triu(near, 1) & ~np.triu(near, WINDOW + 1))
                    left.append(i + at)
                    right.append(j + at)
                one, other = _linked(ids[a:b], np.concatenate(left), np.concatenate(right))
                yield pa.RecordBatch.from_arrays([pa.array(one), pa.array(other), pa.nulls(len(one), pa.float32())], ["a", "b", "missed"])
                dims, turn = which[a].tolist()
                heights = own @ _planes(dims, passes, seed)[:, turn * 64:turn * 64 + 64]
                missed = log_missed(keys[a:b], heights, cosine, a > 0, b < len(ids))
                new = slice(max(todo, a) - a, max(0, min(done, b) - a))
                missed, of = missed[new].astype(np.float32), prints[a:b][new]
                yield pa.RecordBatch.from_arrays([pa.array(of), pa.nulls(len(of), pa.int64()), pa.array(missed)], ["a", "b", "missed"])
            start = max(0, done - WINDOW)
            last, todo = rows.slice(start), done - start
    return run


def _rings(pivots: dict[int, np.ndarray], width: float, blocks: dict[int, np.ndarray] | None = None):
    """Place vectors in rings of this width (an angle) around pivots: in the ring around the nearest pivot or,
    given the blocks that each ring is cut into, in every block of each ring that is at most a width away."""
    def run(batches):
        for batch in batches:
            dims = batch.column("dims").to_numpy()
            for d in np.unique(dims):
                if d not in pivots:
                    continue
                rows = batch.filter(pa.array(dims == d))
                cosines = unit(matrix(rows.column("embedding"))) @ pivots[d].T
                ring = (np.arccos(np.clip(cosines, -1, 1)) / width).astype(np.int32)
                if blocks is None:
                    near = cosines.argmax(1).astype(np.int32)
                    yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(near), pa.array(ring[np.arange(len(near)), near])],
                                                     [*rows.schema.names, "pivot", "ring"])
                    continue
                for pivot, cut in enumerate(blocks[d]):
                    for reach in (ring[:, pivot] + step for step in (-1, 0, 1)):
                        parts = np.where(reach >= 0, cut[reach], 0)
                        for block in range(parts.max(initial=0)):
                            at = np.flatnonzero(parts > block)
                            place = [pa.array(np.full(len(at), pivot, np.int32)), pa.array(reach[at]), pa.array(np.full(len(at), block, np.int32))]
                            yield pa.RecordBatch.from_arrays([*rows.take(pa.array(at)).columns, *place], [*rows.schema.names, "pivot", "ring", "block"])
    return run


def _compare_blocks(cosine: float):
    def run(asking: pa.Table, asked: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        if len(asking) and len(asked):
            ids = np.concatenate([t.column("vec_id").to_numpy() for t in (asking, asked)])
            left, right = (unit(matrix(t.column("embedding"))) for t in (asking, asked))
            for at in range(0, len(left), 256):
                i, j = np.nonzero(left[at:at + 256] @ right.T >= cosine)
                found.append(_linked(ids, i + at, j + len(left)))
        return pa.table(dict(zip("ab", map(np.concatenate, zip(*found, strict=True)), strict=True)))
    return run


def link_unsure(vectors: DataFrame, unsure: DataFrame, count: int, cosine: float) -> DataFrame:
    """Pairs (a, b) that connect the unsure vectors with all vectors of at least this cosine.

    Two such vectors differ by at most the threshold's angle in their angle to any pivot, so a vector is
    compared only with those in its own ring around its pivot and in the two beside it.
    """
    width = math.acos(cosine) + 1e-6
    some = F.pmod(F.xxhash64("vec_id"), F.lit(max(1, -(-unsure.count() // ASKING))))
    pivots: dict = {}
    for r in unsure.groupBy("dims", some.alias("some")).agg(F.min_by("embedding", "vec_id").alias("pivot")).toLocalIterator():
        pivots.setdefault(r.dims, []).append(r.pivot)
    pivots = {d: unit(np.array(rows)) for d, rows in pivots.items()}
    columns = "vec_id long, embedding array<double>, dims int, pivot int, ring int"
    asking = materialise(unsure.mapInArrow(_rings(pivots, width), columns))
    rings = asking.groupBy("dims", "pivot", "ring").agg(F.ceil(F.count("*") / ASKING).cast("int").alias("blocks"))
    blocks = {d: np.zeros((len(rows), int(math.pi / width) + 3), np.int32) for d, rows in pivots.items()}
    for r in rings.toLocalIterator():
        blocks[r.dims][r.pivot, r.ring] = r.blocks
    across = -(-count // ASKED)
    asking = (
        asking.join(rings, ["dims", "pivot", "ring"]).withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int"))
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(across - 1)))).drop("blocks"))
    asked = vectors.mapInArrow(_rings(pivots, width, blocks), f"{columns}, block int").withColumn(
        "part", F.pmod(F.xxhash64("vec_id"), F.lit(across)).cast("int"))
    tile = ["dims", "pivot", "ring", "block", "part"]
    return asking.groupBy(*tile).cogroup(asked.groupBy(*tile)).applyInArrow(_compare_blocks(cosine), "a long, b long")


def _count_links(cosine: float):
    """For each vector of the block's left side, the number of vectors on its right side that it links with."""
    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("component_id")
        group, ids, copies = (rows.column(c).to_numpy() for c in ("component_id", "vec_id", "copies"))
        left, right = (rows.column(c).to_numpy(zero_copy_only=False) for c in ("as_left", "as_right"))
        cuts, n = [0, *(np.flatnonzero(group[1:] != group[:-1]) + 1).tolist(), len(ids)], np.zeros(len(ids), np.int64)
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            own = unit(matrix(rows.column("embedding").slice(a, b - a)))
            i, j = np.flatnonzero(left[a:b]), np.flatnonzero(right[a:b])
            near = (own[i] @ own[j].T >= cosine) & (ids[a:b][i, None] != ids[a:b][j])
            n[a + i] = near @ copies[a:b][j]
        return pa.table({"vec_id": ids[left], "n": n[left]})
    return run


def link_vectors(vectors: DataFrame, cosine: float = COSINE, seed: int = 23) -> DataFrame:
    """Links between vectors of at least this cosine, and their groups.

    Returns per row vec_id, n_links (other rows linked directly), component_id (smallest vec_id
    reachable) and kept (the row stands for its group). Equal vectors are compared once and count
    as many times as they occur. Vectors that are null, zero or not finite, or have another number of
    components, link with nothing. Repeated ids are rows of their own that share the id.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.transform("embedding", lambda x: x + F.lit(0.0)).alias("embedding"))
    distinct = materialise(
        rows.where(usable("embedding") & F.col("vec_id").isNotNull()).groupBy("embedding")
        .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")).withColumn("dims", F.size("embedding")))
    count = distinct.count()
    passes = pass_count(count, cosine)
    single = distinct.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), "dims")
    ordered = (
        single.withColumn("print", F.xxhash64("embedding"))
        .mapInArrow(_sort_keys(passes, seed), "vec_id long, embedding array<double>, dims int, print long, keys array<long>")
        .select("vec_id", "embedding", "dims", "print", F.posexplode("keys").alias("pass", "key"))
        .repartitionByRange("dims", "pass", "key").sortWithinPartitions("dims", "pass", "key")
    )
    walked = materialise(ordered.mapInArrow(_compare_windows(cosine, passes, seed), "a long, b long, missed float"))
    pairs = walked.where("missed IS NULL").select("a", "b")
    missed = walked.where("missed IS NOT NULL").groupBy(F.col("a").alias("print")).agg(F.sum("missed").alias("missed"))
    unsure = materialise(
        single.withColumn("print", F.xxhash64("embedding"))
        .join(missed.where(F.col("missed") > math.log(MISSES)), "print", "left_semi").drop("print"))
    if not unsure.isEmpty():
        pairs = pairs.union(link_unsure(single, unsure, count, cosine))
    groups = materialise(components(pairs))
    members = distinct.join(groups.withColumnRenamed("id", "vec_id"), "vec_id")
    sizes = groups.groupBy("component_id").agg(F.count("*").alias("n"))
    small = max(1, groups.count() // BLOCK)
    placed = block_tiles(members.join(sizes, "component_id").withColumn("id", F.col("vec_id")), "component_id", BLOCK, small)
    links = (
        placed.groupBy("large", "part", "i", "j").applyInArrow(_count_links(cosine), "vec_id long, n long")
        .groupBy("vec_id").agg(F.sum("n").alias("n"))
    )
    found = distinct.join(links, "vec_id", "left").join(groups.withColumnRenamed("id", "vec_id"), "vec_id", "left").select(
        "embedding", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n"), F.coalesce("component_id", "vec_id").alias("component"))
    return rows.join(found, "embedding", "left").select(
        "vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id")
    ).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def dedup_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of near-duplicate vectors over the whole embeddings table."""
    return link_vectors(table(spark, root, "embeddings"))
