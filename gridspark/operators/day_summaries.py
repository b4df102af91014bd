"""Quantiles over any period from small daily summaries that can be merged.

A summary holds the count, the largest value and a quantile sketch of one group's day. Merging the
days of a period gives its quantiles without another look at the values, so a new period costs a
scan of the summaries only, however many values lie behind them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Size of a sketch: ranks are off by about 0.1 % of the count (standard deviation), and up to this
# many values are kept as they are. A stored sketch takes at most about 25 KB.
SKETCH_SIZE = 1000
FLEET = "ALL"


def summarise_days(values: DataFrame, group: str, day: str, value: str) -> DataFrame:
    """One summary per group and day with a value; nulls are skipped."""
    return values.where(F.col(value).isNotNull()).groupBy(group, day).agg(
        F.count("*").alias("n"), F.max(value).alias("largest"), F.kll_sketch_agg_double(value, F.lit(SKETCH_SIZE)).alias("sketch"))


def _merged() -> list[Column]:
    return [F.sum("n").alias("n"), F.max("largest").alias("largest"), F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch")]


def period_quantiles(summaries: DataFrame, periods: list[tuple[dt.date, dt.date]], group: str, day: str,
                     ranks: dict[str, float]) -> DataFrame:
    """Count, largest value and a column per rank for each group and period (both dates included) with
    a value, and for all groups together under the name ALL. Periods may overlap; repeated ones count once."""
    wanted = [F.struct(F.lit(a).alias("first_date"), F.lit(b).alias("last_date")) for a, b in sorted(set(periods))]
    if not wanted:
        raise ValueError("name at least one period")
    inside = F.filter(F.array(*wanted), lambda p: F.col(day).between(p["first_date"], p["last_date"]))
    keys = ["first_date", "last_date"]
    groups = summaries.withColumn("period", F.explode(inside)).groupBy(group, "period.first_date", "period.last_date").agg(*_merged())
    fleet = groups.groupBy(*keys).agg(*_merged()).withColumn(group, F.lit(FLEET))
    return groups.unionByName(fleet).select(
        group, *keys, "n", *(F.kll_sketch_get_quantile_double("sketch", F.lit(rank)).alias(name) for name, rank in ranks.items()), "largest")
