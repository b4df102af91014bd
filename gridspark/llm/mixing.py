"""Mixing overlapping sources to target weights by min-cost flow.

Documents are aggregated by the set of sources they belong to. A flow routes each set's words to
the quotas of its sources; every further repetition of a text costs more than the one before, so
nothing is repeated while unused text could fill the quota. Seeded hashes then pick the documents.
"""

from __future__ import annotations

import json
from collections import deque

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridspark.llm.common import materialise, table

MAX_COPIES = 3
BUCKET_ROWS = 8192  # documents per hash bucket: what one task fits together
MAX_BUCKETS = 65536


def capped_targets(sizes: dict, weights: dict, words: int, copies: int = MAX_COPIES) -> dict:
    """Share `words` by weight; no source gets more than `copies` times its words, and
    what is above that is shared again among the others."""
    targets, left, open_ = {}, words, set(sizes)
    while open_:
        total = sum(weights[s] for s in open_)
        full = {s for s in open_ if left * weights[s] / total > copies * sizes[s]}
        for s in full or open_:
            targets[s] = float(copies * sizes[s]) if full else left * weights[s] / total
        if not full:
            break
        left -= sum(targets[s] for s in full)
        open_ -= full
    return targets


def route(patterns: dict[tuple, int], quotas: dict, copies: int = MAX_COPIES) -> dict[tuple, int]:
    """Words taken from each membership pattern by the cheapest flow that fills the quotas best.

    Repetition costs are convex and equal for all patterns, so the flow opens one more copy of every
    pattern at a time and augments; a path may hand a source's words over to another pattern.
    """
    flow = {p: dict.fromkeys(p, 0) for p in patterns}
    users: dict = {}
    for p in patterns:
        for s in p:
            users.setdefault(s, []).append(p)
    left = dict(quotas)
    for level in range(1, copies + 1):
        for start, size in patterns.items():
            while (spare := level * size - sum(flow[start].values())) > 0:
                came, queue, end = {}, deque([start]), None
                seen = {start}
                while queue and end is None:
                    p = queue.popleft()
                    for s in p:
                        if s in came:
                            continue
                        came[s] = p
                        if left.get(s, 0) > 0:
                            end = s
                            break
                        for other in users[s]:
                            if other not in seen and flow[other][s] > 0:
                                seen.add(other)
                                came[other, "from"] = s
                                queue.append(other)
                if end is None:
                    break
                path, s = [], end
                while True:
                    p = came[s]
                    path.append((p, s))
                    if p == start:
                        break
                    s = came[p, "from"]
                amount = min([spare, left[end], *(flow[a][t] for (a, _), (_, t) in zip(path, path[1:], strict=False))])
                for i, (p, s) in enumerate(path):
                    flow[p][s] += amount
                    if i + 1 < len(path):
                        flow[p][path[i + 1][1]] -= amount
                left[end] -= amount
    return {p: sum(f.values()) for p, f in flow.items()}


def _fit(rows: pd.DataFrame) -> pd.DataFrame:
    """In seeded order, take every document that still fits into the words its bucket may give, and
    one more if that brings the bucket nearer to them."""
    rows = rows.sort_values(["order", "doc_id"]).reset_index(drop=True)
    left, extra = int(rows["bucket_words"].iloc[0]), []
    for size in rows["size"]:
        extra.append(int(size <= left))
        left -= size * extra[-1]
    rows = rows.assign(extra=extra)
    over = rows.loc[(rows["extra"] == 0) & (rows["size"] < 2 * left), "size"]
    if len(over):
        rows.loc[over.idxmin(), "extra"] = 1
    return rows


def mix(docs: DataFrame, members: F.Column, weigh, copies: int = MAX_COPIES, seed: int = 17) -> DataFrame:
    """How often the mix takes each document.

    `members` is the array of sources a document belongs to (a null source is a source); `weigh`
    maps the sorted list of sources, null last, to their weights. Returns doc_id, size in words
    (null text: 0), members and copies. Only one row per membership pattern reaches the driver.
    Each pattern gives its words to within the smallest document left over; equal rows count
    separately, and reruns agree because selection depends on hashes of doc_id alone.
    """
    spark = docs.sparkSession
    words = materialise(docs.select(
        "doc_id", F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"),
        F.to_json(F.array_sort(F.array_distinct(members))).alias("members")))
    found = words.groupBy("members").agg(F.sum("size").alias("words"), F.count("*").alias("n")).collect()
    sources = sorted({s for r in found for s in json.loads(r.members)}, key=lambda s: (s is None, s or ""))
    number = {s: i for i, s in enumerate(sources)}
    numbers = {r.members: tuple(number[s] for s in json.loads(r.members)) for r in found}
    patterns = {numbers[r.members]: r.words for r in found}
    sizes = {i: sum(n for p, n in patterns.items() if i in p) for i in number.values()}
    weights = {number[s]: w for s, w in weigh(sources).items()}
    targets = capped_targets(sizes, weights, sum(patterns.values()), copies)
    taken = route(patterns, {s: round(t) for s, t in targets.items()}, copies)
    plan = []
    for r in found:
        pattern = numbers[r.members]
        full, rest = divmod(taken[pattern], max(r.words, 1))
        buckets = min(MAX_BUCKETS, -(-r.n // BUCKET_ROWS))
        plan.append((r.members, full, rest, buckets, float(sum(sizes[s] for s in pattern)), float(sum(targets[s] for s in pattern))))
    plan = F.broadcast(spark.createDataFrame(
        plan, "members string, full long, rest long, buckets long, source_size double, target double"))
    order = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 40))
    placed = words.join(plan, "members").withColumn("order", order).withColumn(
        "bucket", F.floor(F.col("order") * F.col("buckets") / F.lit(1 << 40)))
    before = Window.partitionBy("members").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    cut = (
        placed.groupBy("members", "bucket", "rest").agg(F.sum("size").alias("words"))
        .withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0)))
        .where("before <= rest AND rest < before + words")
        .select("members", F.col("bucket").alias("cut"), (F.col("rest") - F.col("before")).alias("bucket_words"))
    )
    placed = placed.join(F.broadcast(cut), "members", "left")
    columns = ["doc_id", "size", "members", "source_size", "target", "full", "order", "bucket_words"]
    whole = placed.where("cut IS NULL OR bucket <> cut").select(
        *columns, F.coalesce(F.col("bucket") < F.col("cut"), F.lit(False)).cast("long").alias("extra"))
    fitted = placed.where("bucket = cut").select(*columns, F.lit(0).cast("long").alias("extra"))
    fitted = fitted.groupBy("members").applyInPandas(_fit, fitted.schema)
    return whole.union(fitted).select(
        "doc_id", "size", "members", "source_size", "target", (F.col("full") + F.col("extra")).alias("copies"))


def cycled_weights(sources: list) -> dict:
    """Weights 1, 2, 3, repeating, in the order of the sources."""
    return {s: i % 3 + 1 for i, s in enumerate(sources)}


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents mixed to the weights of their sources; `taken` counts repeated words."""
    mixed = mix(table(spark, root, "documents"), F.array("source"), cycled_weights)
    return mixed.select("doc_id", "size", F.col("source_size").cast("long").alias("source_size"), "target",
                        (F.col("size") * F.col("copies")).alias("taken"), "copies")
