"""Exact, linearly interpolated quantiles of very large groups by distributed selection.

`percentile` holds a group's distinct values in one task, which is fine for bounded groups
(one bus over a span) but not for a whole fleet or a feeder holding a large share of the
rows. Here each wanted order statistic (rank r of group g) is found by histogram refinement:
every pass counts the values of the current candidate interval into buckets (a distributed
group-by), keeps the bucket holding rank r and narrows the interval to that bucket's actual
minimum and maximum. Once an interval is small (or holds one distinct value) its members are
ranked exactly. The target table (a few rows per group) stays a DataFrame, checkpointed
between passes; only the count of still-open targets reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridspark.session import cut_lineage

BUCKETS = 1024
SMALL = 100_000
MAX_PASSES = 12
FEW_TARGETS = 100_000


def _ranks(n, q: float):
    h = F.lit(q) * (n - 1)
    return F.floor(h).cast("long"), F.ceil(h).cast("long")


def exact_quantiles(df: DataFrame, group, value: str, qs: tuple[float, ...], materialized: bool = False) -> DataFrame:
    """(group columns..., q, value) with the exact linearly interpolated q-quantile of the
    non-null values of each group; `group` is a column name or a list of them.

    The selection scans the values several times, so they are materialised once; a caller
    that has already cut the lineage of `df` (and reads it for other aggregates too) passes
    `materialized=True` so the input is not written twice."""
    groups = [group] if isinstance(group, str) else list(group)
    data = df.select(*groups, F.col(value).cast("double").alias("v")).where(F.col("v").isNotNull() & ~F.isnan("v"))
    if not materialized:
        data = cut_lineage(data)
    stats = data.groupBy(*groups).agg(F.count("*").alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi"))
    ranks = F.array_distinct(F.flatten(F.array(*[F.array(*_ranks(F.col("n"), q)) for q in qs])))
    targets = cut_lineage(
        stats.select(*groups, F.explode(ranks).alias("r"), "lo", "hi", F.lit(0).cast("long").alias("below"),
                     F.col("n").alias("cnt"))
    )
    key = [*groups, "r"]
    # Few targets go to the values: dealing the values out by group would put a whole fleet's into one task.
    beside = F.broadcast if targets.count() <= FEW_TARGETS else lambda t: t
    for _ in range(MAX_PASSES):
        open_t = targets.where((F.col("cnt") > SMALL) & (F.col("lo") < F.col("hi")))
        if open_t.isEmpty():
            break
        inside = data.join(beside(open_t.select(*key, "lo", "hi")), groups).where(F.col("v").between(F.col("lo"), F.col("hi")))
        width = F.col("hi") - F.col("lo")
        bucket = F.least(F.floor((F.col("v") - F.col("lo")) / width * BUCKETS), F.lit(BUCKETS - 1)).cast("int")
        hist = inside.groupBy(*key, bucket.alias("b")).agg(
            F.count("*").alias("c"), F.min("v").alias("bmin"), F.max("v").alias("bmax")
        )
        w = Window.partitionBy(*key).orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
        hist = hist.withColumn("before", F.coalesce(F.sum("c").over(w), F.lit(0)))
        chosen = hist.join(open_t.select(*key, "below"), key).where(
            (F.col("below") + F.col("before") <= F.col("r")) & (F.col("r") < F.col("below") + F.col("before") + F.col("c"))
        ).select(*key, F.col("bmin").alias("_lo"), F.col("bmax").alias("_hi"),
                 (F.col("below") + F.col("before")).alias("_below"), F.col("c").alias("_cnt"))
        targets = cut_lineage(
            targets.join(chosen, key, "left").select(
                *key,
                F.coalesce("_lo", "lo").alias("lo"),
                F.coalesce("_hi", "hi").alias("hi"),
                F.coalesce("_below", "below").alias("below"),
                F.coalesce("_cnt", "cnt").alias("cnt"),
            )
        )
    # One value fills the interval: it is the answer, however many rows share it.
    tied = targets.where("lo = hi").select(*key, F.col("lo").alias("v"))
    inside = data.join(beside(targets.where("lo < hi")), groups).where(F.col("v").between(F.col("lo"), F.col("hi")))
    w = Window.partitionBy(*key).orderBy("v")
    picked = (
        inside.withColumn("k", F.col("below") + F.row_number().over(w) - 1)
        .where(F.col("k") == F.col("r"))
        .select(*key, "v")
        .union(tied)
    )
    per_q = stats.select(*groups, "n", F.explode(F.array(*[F.lit(float(q)) for q in qs])).alias("q"))
    per_q = per_q.withColumns({"_h": F.col("q") * (F.col("n") - 1)}).withColumns(
        {"_a": F.floor("_h").cast("long"), "_b": F.ceil("_h").cast("long")}
    )
    lo_v = picked.select(*groups, F.col("r").alias("_a"), F.col("v").alias("_va"))
    hi_v = picked.select(*groups, F.col("r").alias("_b"), F.col("v").alias("_vb"))
    j = per_q.join(lo_v, [*groups, "_a"]).join(hi_v, [*groups, "_b"])
    return j.select(*groups, "q", (F.col("_va") + (F.col("_h") - F.col("_a")) * (F.col("_vb") - F.col("_va"))).alias("value"))


def sorted_quantile(values: Column, q: float) -> Column:
    """Linearly interpolated q-quantile of an ascending array without nulls (null when empty).

    For groups bounded by construction (one bus over the span), `array_sort(collect_list(v))`
    plus this expression gives the same value as `percentile` with a cheaper aggregate."""
    n = F.size(values)
    h = F.lit(q) * (n - 1)
    lo, hi = F.floor(h).cast("int"), F.ceil(h).cast("int")
    a, b = F.element_at(values, lo + 1), F.element_at(values, hi + 1)
    return F.when(n > 0, a + (h - lo) * (b - a))
