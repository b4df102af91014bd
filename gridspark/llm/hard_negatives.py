"""Mines hard negatives through a multiway tree of split points.

Every node of the tree has several split points; a vector belongs to the subtree of the nearest one. Each split
point stores the range of its distances to the vectors of every sibling subtree. A search asks for inner products
within a window, which is an annulus of distances around the anchor: by the triangle inequality, a sibling whose
ranges can't meet the annulus is left out. The leaves that remain are compared exactly, in integers.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridspark.llm.common import materialise
from gridspark.llm.vectors import matrix

SCALE = 256  # a component x counts as floor(SCALE * x)
FANOUT = 16
LEAF_VECTORS = 2048  # subtrees of more vectors are split
LEAVES = 4096  # at most, about; beyond that leaves grow, and are compared in blocks
SAMPLE_COMPONENTS = 1 << 21  # components of the vectors that split points are chosen from
BLOCK_VECTORS, BLOCK_ASKING = 4096, 4096  # one task compares a block with a block
ANY = 1 << 60  # beyond every inner product


def distances(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    squares = (rows * rows).sum(1)[:, None] + (points * points).sum(1) - 2 * rows @ points.T
    return np.sqrt(np.maximum(squares, 0))


@dataclass
class Node:
    """Split points, the subtrees (nodes by their place in the tree's list, leaves as -1 - number), and the nearest
    and farthest distance from split point i to any vector of subtree j."""

    points: np.ndarray
    children: list[int]
    nearest: np.ndarray
    farthest: np.ndarray


class Tree:
    """A tree for `count` vectors of one length, its split points chosen from a sample of them.

    Vectors get one more component that makes them all as long as the longest (`longest` is its squared length):
    then distances from an anchor, which gets a zero there, fall as inner products with it rise.
    """

    def __init__(self, sample: np.ndarray, longest: float, count: int, seed: int = 3):
        self.longest, self.leaves, self.nodes = longest, 0, []
        self._most = max(LEAF_VECTORS, count * FANOUT / LEAVES) * len(sample) / max(1, count)
        self._rng = np.random.default_rng(seed)
        self.root = self._grow(self.lift(sample))

    def lift(self, rows: np.ndarray) -> np.ndarray:
        return np.column_stack([rows, np.sqrt(np.maximum(self.longest - (rows * rows).sum(1), 0))])

    def _grow(self, rows: np.ndarray) -> int:
        points = self._split_points(rows) if len(rows) > self._most else rows[:0]
        if len(points) < 2:
            self.leaves += 1
            return -self.leaves
        own, m = distances(rows, points).argmin(1), len(points)
        self.nodes.append(Node(points, [], np.full((m, m), np.inf), np.full((m, m), -np.inf)))
        place = len(self.nodes) - 1
        self.nodes[place].children = [self._grow(rows[own == i]) for i in range(m)]
        return place

    def _split_points(self, rows: np.ndarray) -> np.ndarray:
        """Points far from each other: of a few drawn ones, always the farthest from those chosen before."""
        rows = rows[self._rng.permutation(len(rows))[:FANOUT * 3]]
        chosen, apart = [0], distances(rows, rows[:1])[:, 0]
        while len(chosen) < FANOUT and apart.max() > 1e-3:
            chosen.append(int(apart.argmax()))
            apart = np.minimum(apart, distances(rows, rows[chosen[-1:]])[:, 0])
        return rows[chosen]

    def place(self, rows: np.ndarray, widen: bool = False) -> np.ndarray:
        """The leaf of every vector; `widen` makes the ranges of the nodes on the way take the vectors in."""
        rows, leaf, todo = self.lift(rows), np.zeros(len(rows), np.int32), [(self.root, np.arange(len(rows)))]
        while todo:
            place, at = todo.pop()
            if place < 0:
                leaf[at] = -1 - place
                continue
            node = self.nodes[place]
            far = distances(rows[at], node.points)
            own = far.argmin(1)
            for j in np.unique(own):
                if widen:
                    node.nearest[:, j] = np.minimum(node.nearest[:, j], far[own == j].min(0))
                    node.farthest[:, j] = np.maximum(node.farthest[:, j], far[own == j].max(0))
                todo.append((node.children[j], at[own == j]))
        return leaf

    def reached(self, anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (anchor, leaf): the leaves that may hold an inner product with the anchor in its window."""
        longest = self.longest + (anchors * anchors).sum(1)
        slack = 1e-5 * np.sqrt(longest) + 1e-9
        inner, outer = np.sqrt(np.maximum(longest - 2.0 * high, 0)) - slack, np.sqrt(np.maximum(longest - 2.0 * low, 0)) + slack
        rows = np.column_stack([anchors, np.zeros(len(anchors))])
        found, todo = [(np.zeros(0, np.int64), np.zeros(0, np.int32))], [(self.root, np.arange(len(rows)))]
        while todo:
            place, at = todo.pop()
            if place < 0:
                found.append((at, np.full(len(at), -1 - place, np.int32)))
                continue
            node = self.nodes[place]
            away = distances(rows[at], node.points)[:, :, None]
            least = np.maximum(away - node.farthest, node.nearest - away).max(1)
            meets = (least <= outer[at, None]) & ((away + node.farthest).min(1) >= inner[at, None])
            todo.extend((child, at[meets[:, j]]) for j, child in enumerate(node.children) if meets[:, j].any())
        return tuple(map(np.concatenate, zip(*found, strict=True)))


def _with_lists(batch: pa.RecordBatch, name: str, at: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
    """The batch with one more column: the list of values of each row."""
    ends = np.concatenate([[0], np.cumsum(np.bincount(at, minlength=len(batch)))])
    lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values[np.argsort(at, kind="stable")]))
    return pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, name])


def _place(trees):
    def run(batches):
        for batch in batches:
            dims = batch.column("dims").to_numpy()
            for d in np.unique(dims):
                rows = batch.filter(pa.array(dims == d))
                leaf = trees.value[int(d)].place(matrix(rows.column("vector")))
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(leaf)], [*rows.schema.names, "leaf"])
    return run


def _ranges(trees):
    """The ranges that the vectors of a task need in every node."""
    def run(batches):
        own = trees.value
        for batch in batches:
            dims = batch.column("dims").to_numpy()
            for d in np.unique(dims):
                own[int(d)].place(matrix(batch.filter(pa.array(dims == d)).column("vector")), widen=True)
        for d, tree in own.items():
            for place, node in enumerate(tree.nodes):
                i, j = np.nonzero(node.farthest >= 0)
                same = lambda x, n=len(i): pa.array(np.full(n, x, np.int32))
                yield pa.RecordBatch.from_arrays(
                    [same(d), same(place), pa.array(i.astype(np.int32)), pa.array(j.astype(np.int32)), pa.array(node.nearest[i, j]), pa.array(node.farthest[i, j])],
                    ["dims", "node", "i", "j", "nearest", "farthest"])
    return run


def _reach(trees):
    def run(batches):
        for batch in batches:
            dims = batch.column("dims").to_numpy()
            for d in np.unique(dims):
                rows = batch.filter(pa.array(dims == d))
                low, high = (rows.column(c).to_numpy() for c in ("low", "high"))
                yield _with_lists(rows, "leaves", *trees.value[int(d)].reached(matrix(rows.column("vector")), low, high))
    return run


def _best_in_windows(k: int, same_label: bool):
    """For every asking row, the k best vectors of the block with an inner product in its window."""
    def run(vectors: pa.Table, asking: pa.Table) -> pa.Table:
        found = [np.zeros((4, 0), np.int64)]
        if len(vectors) and len(asking):
            ids, first = np.unique(vectors.column("vec_id").to_numpy(), return_index=True)
            vectors = vectors.take(pa.array(first))
            rows, label, n = matrix(vectors.column("vector")), vectors.column("label").to_numpy(), len(ids)
            wanted = matrix(asking.column("vector"))
            anchor, positive, own_label, low, high = (asking.column(c).to_numpy()[:, None] for c in ("anchor_id", "positive_id", "label", "low", "high"))
            for at in range(0, len(wanted), 256):
                own = slice(at, at + 256)
                score = (wanted[own] @ rows.T).astype(np.int64)
                fits = (score >= low[own]) & (score <= high[own]) & ((label == own_label[own]) == same_label) & (ids != anchor[own])
                order = np.where(fits, score * n - np.arange(n), np.iinfo(np.int64).min)
                best = np.argpartition(order, -k, axis=1)[:, -k:] if k < n else np.broadcast_to(np.arange(n), order.shape)
                i, j = np.nonzero(np.take_along_axis(fits, best, 1))
                j = best[i, j]
                found.append(np.stack([anchor[own][i, 0], positive[own][i, 0], ids[j], score[i, j]]))
        return pa.table(dict(zip(("anchor_id", "positive_id", "vec_id", "score"), np.concatenate(found, 1), strict=True)))
    return run


def _search(placed: DataFrame, asking: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The k best vectors of every asking row in the leaves it names, ties to the smaller vec_id. Leaves and those
    that ask them are cut into blocks; every pair of blocks is a group of its own."""
    leaf, blocks = ["dims", "leaf"], lambda n: F.ceil(F.count("*") / n).cast("int")
    asking = asking.withColumn("leaf", F.explode("leaves")).drop("leaves")
    across, down = placed.groupBy(*leaf).agg(blocks(BLOCK_VECTORS).alias("across")), asking.groupBy(*leaf).agg(blocks(BLOCK_ASKING).alias("down"))
    sizes = materialise(across.join(down, leaf))
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    own = lambda n, *names: F.pmod(F.xxhash64(*names), F.col(n)).cast("int")
    vectors = placed.join(sizes, leaf).withColumn("v", own("across", "vec_id")).withColumn("a", each("down"))
    asking = asking.join(sizes.toDF(*sizes.columns), leaf).withColumn("a", own("down", "anchor_id", "positive_id")).withColumn("v", each("across"))
    found = vectors.groupBy(*leaf, "v", "a").cogroup(asking.groupBy(*leaf, "v", "a")).applyInArrow(
        _best_in_windows(k, same_label), "anchor_id long, positive_id long, vec_id long, score long")
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def mine_hard_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, low: int = 80, high: int = 100,
) -> DataFrame:
    """Hard negatives from vec_id, embedding and label: for every anchor and each of its nearest rows of the same
    label (its positives), the nearest rows of other labels that score between `low` and `high` percent of the positive.

    Returns anchor_id, positive_id, rank from 1, negative_id, positive_score and negative_score. A score is the inner
    product with the anchor of components floor(256 * x); higher is nearer, ties go to the smaller vec_id. Sums
    must stay below 2**50. Rows without an id or label, and vectors that are null, empty or hold a null or non-finite
    component, take no part; zero vectors do. Rows that share a vec_id are copies and count once. Only
    vectors of equal length are compared. Positives with a negative score have no negatives. Other columns
    are ignored.
    """
    spark = rows.sparkSession
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = materialise(
        rows.where(finite & (F.size("embedding") > 0) & F.col("vec_id").isNotNull() & F.col("label").isNotNull())
        .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), F.size("embedding").alias("dims"),
                F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE)).alias("vector"), is_anchor.alias("is_anchor")))
    square = F.aggregate("vector", F.lit(0).cast("long"), lambda total, x: total + x * x)
    trees = {}
    for r in vectors.groupBy("dims").agg(F.count("*").alias("n"), F.max(square).alias("longest")).collect():
        some = F.pmod(F.xxhash64("vec_id"), F.lit(-(-r.n * r.dims // SAMPLE_COMPONENTS))) == 0
        sample = matrix(vectors.where((F.col("dims") == r.dims) & some).select("vector").toArrow().column("vector"))
        trees[r.dims] = Tree(sample.reshape(-1, r.dims), float(r.longest), r.n)
    shared = spark.sparkContext.broadcast(trees)
    columns = "vec_id long, label long, dims int, vector array<long>, is_anchor boolean, leaf int"
    placed = materialise(vectors.mapInArrow(_place(shared), columns))
    ranges = vectors.mapInArrow(_ranges(shared), "dims int, node int, i int, j int, nearest double, farthest double")
    for r in ranges.groupBy("dims", "node", "i", "j").agg(F.min("nearest"), F.max("farthest")).toLocalIterator():
        node = trees[r.dims].nodes[r.node]
        node.nearest[r.i, r.j], node.farthest[r.i, r.j] = r[4], r[5]
    shared = spark.sparkContext.broadcast(trees)

    ask = "anchor_id long, positive_id long, label long, dims int, vector array<long>, low long, high long"
    reach = lambda asking: materialise(asking.mapInArrow(_reach(shared), f"{ask}, leaves array<int>"))
    number = lambda x: F.lit(x).cast("long")
    anchors = placed.where("is_anchor").dropDuplicates(["vec_id"]).select(
        F.col("vec_id").alias("anchor_id"), number(-1).alias("positive_id"), "label", "dims", "vector", number(-ANY).alias("low"),
        number(ANY).alias("high"), F.array("leaf").alias("leaves"))
    anchors = materialise(anchors)
    # The positives of the anchor's own leaf bound how far others need to be sought.
    bound = _search(placed, anchors, positives, True).where(F.col("rank") == positives).select("anchor_id", F.col("score").alias("known"))
    asking = anchors.join(bound, "anchor_id", "left").withColumn("low", F.coalesce("known", "low")).drop("known", "leaves")
    best = materialise(_search(placed, reach(asking.select("anchor_id", "positive_id", "label", "dims", "vector", "low", "high")), positives, True).select(
        "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")))
    windows = best.where("positive_score >= 0").join(anchors.select("anchor_id", "label", "dims", "vector"), "anchor_id").select(
        "anchor_id", "positive_id", "label", "dims", "vector", F.expr(f"({low} * positive_score + 99) div 100").alias("low"),
        F.expr(f"{high} * positive_score div 100").alias("high"))
    found = _search(placed, reach(windows), negatives, False)
    return found.join(best, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
