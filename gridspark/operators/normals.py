"""Usual values by season and hour of day: a harmonic fit per site from sums."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

YEAR_DAYS = 365.25


def season_and_hour(ts: Column) -> list[Column]:
    """A yearly and a daily wave with its overtone, and how the daily one changes over the year."""
    year, day = F.dayofyear(ts) * (2 * math.pi / YEAR_DAYS), F.hour(ts) * (2 * math.pi / 24)
    yearly, daily = [F.cos(year), F.sin(year)], [F.cos(day), F.sin(day)]
    return [F.lit(1.0), *yearly, *daily, F.cos(2 * day), F.sin(2 * day), *(y * d for y in yearly for d in daily)]


def fit_normals(hours: DataFrame, site: str, ts: str, value: str) -> DataFrame:
    """One row per site with a value: its weights of season_and_hour(). Sums are taken in one pass over the hours;
    sites with few values get the flattest fit through them."""
    x = season_and_hour(F.col(ts))
    pairs = [(i, j) for i in range(len(x)) for j in range(i, len(x))]
    sums = hours.where(F.col(value).isNotNull()).select(site, F.col(value).alias("y"), F.array(*x).alias("x")).groupBy(site).agg(
        F.array(*(F.sum(F.col("x")[i] * F.col("x")[j]) for i, j in pairs)).alias("squares"),
        F.array(*(F.sum(F.col("x")[i] * F.col("y")) for i in range(len(x)))).alias("products"))

    def solve(parts):
        for part in parts:
            weights = []
            for squares, products in zip(part["squares"], part["products"], strict=True):
                left = np.zeros((len(products), len(products)))
                for (i, j), total in zip(pairs, squares, strict=True):
                    left[i, j] = left[j, i] = total
                weights.append(np.linalg.lstsq(left, np.asarray(products), rcond=1e-9)[0].tolist())
            yield pd.DataFrame({site: part[site], "weights": weights})

    return sums.mapInPandas(solve, f"{site} string, weights array<double>")


def normal_value(ts: Column, weights: str = "weights") -> Column:
    parts = [x * F.col(weights)[i] for i, x in enumerate(season_and_hour(ts))]
    total = parts[0]
    for part in parts[1:]:
        total = total + part
    return total
