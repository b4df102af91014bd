"""Groups of buses whose average day has the same shape."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridspark.operators.planning import BUS
from gridspark.session import cut_lineage

# Profiles that differ by less than this many decimals count as equal.
DECIMALS = 9


def daily_profile(hourly: DataFrame) -> DataFrame:
    """Mean load by hour of day, divided by the largest absolute mean; null when an hour of day is missing or all are 0."""
    means = hourly.groupBy(*BUS, F.hour("hour_ts").alias("hour")).agg(F.avg("load_kw").alias("kw"))
    day = means.where("kw IS NOT NULL").groupBy(*BUS).agg(F.array_sort(F.collect_list(F.struct("hour", "kw"))).alias("day"))
    day = day.withColumn("top", F.array_max(F.transform("day", lambda x: F.abs(x["kw"]))))
    shape = F.when((F.size("day") == 24) & (F.col("top") > 0), F.transform("day", lambda x: x["kw"] / F.col("top")))
    return day.select(*BUS, shape.alias("profile"))


def _distance(profile: Column, centre: list[float]) -> Column:
    squares = F.zip_with(profile, F.array(*map(F.lit, centre)), lambda a, b: (a - b) * (a - b))
    return F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x))


def _nearest(profile: Column, centres: list[list[float]]) -> Column:
    """The nearest centre's distance and number (the smaller number on ties)."""
    return F.array_min(F.array(*[
        F.struct(_distance(profile, c).alias("distance"), F.lit(i).alias("cluster")) for i, c in enumerate(centres)
    ]))


def _farthest(shapes: DataFrame, centres: list[list[float]]) -> list[float] | None:
    """The profile farthest from its nearest centre, or null when every profile is a centre."""
    gap = _nearest(F.col("shape"), centres)["distance"]
    row = shapes.select("shape", gap.alias("gap")).agg(F.max(F.struct("gap", "shape")).alias("m")).collect()[0]["m"]
    return list(row["shape"]) if row and row["gap"] > 0 else None


def cluster_profiles(profiles: DataFrame, k: int = 4, rounds: int = 100) -> DataFrame:
    """k-means over daily profiles, from centres that lie far apart, so repeated runs agree.

    Each round is one distributed average; only the k centres reach the driver. A cluster that
    loses its last member restarts at the profile farthest from all centres. Null profiles keep
    a row without a cluster."""
    profiles = cut_lineage(profiles)
    shapes = profiles.where("profile IS NOT NULL").select(F.transform("profile", lambda x: F.round(x, DECIMALS)).alias("shape"))
    first = shapes.agg(F.min("shape").alias("shape")).collect()[0]["shape"]
    if first is None:
        return profiles.selectExpr(*BUS, "profile", "CAST(NULL AS INT) AS cluster", "CAST(NULL AS ARRAY<DOUBLE>) AS centre",
                                   "CAST(NULL AS DOUBLE) AS distance")
    centres = [list(first)]
    while len(centres) < k and (far := _farthest(shapes, centres)):
        centres.append(far)
    for _ in range(rounds):
        mean = F.array(*[F.round(F.avg(F.col("shape")[h]), DECIMALS + 2) for h in range(24)])
        members = shapes.groupBy(_nearest(F.col("shape"), centres)["cluster"].alias("cluster")).agg(mean.alias("mean"))
        means = {r["cluster"]: list(r["mean"]) for r in members.collect()}
        moved = [means.get(i) or _farthest(shapes, list(means.values())) or c for i, c in enumerate(centres)]
        if moved == centres:
            break
        centres = moved
    near = profiles.withColumn("near", F.when(F.col("profile").isNotNull(), _nearest(F.col("profile"), centres)))
    table = F.array(*[F.array(*map(F.lit, c)) for c in centres])
    return near.select(*BUS, "profile", "near.cluster", F.get(table, F.col("near.cluster")).alias("centre"), "near.distance")
