"""The forecaster trained on pinball loss, and usual weather, on planted series."""

import datetime as dt
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridspark.operators.normals import fit_normals, normal_value
from gridspark.plans import normals

ROWS = "feeder_id string, bus_name string, origin timestamp_ntz, step int, target string, actual double, day_before double, usual double, last_day double, surprise double"


@pytest.fixture
def tables_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture
def rows(spark):
    """Two series of very different size, whose change from the day before has planted quantiles."""
    rng, start, out = np.random.default_rng(1), dt.datetime(2024, 6, 1), []
    for bus, size in (("small", 1.0), ("large", 500.0)):
        for i in range(1500):
            before, usual = size * rng.uniform(5, 6), size * rng.uniform(5, 6)
            actual = before + 0.5 * (usual - before) + size * rng.exponential(0.3)
            out.append(("f", bus, start + dt.timedelta(hours=i), i % 2, "kw", actual, before, usual, before, 0.0))
    out += [("f", "new", start, 0, "kw", None, 4.0, None, None, None), ("f", "bare", start, 1, "kw", None, None, None, None, None)]
    return spark.createDataFrame(out, ROWS)


def test_usual_values_follow_season_and_hour(spark):
    wave = lambda t: 80 + 10 * math.sin(2 * math.pi * t.hour / 24) + 5 * math.cos(2 * math.pi * t.timetuple().tm_yday / 365.25)
    hours = [dt.datetime(2024, 1, 1) + dt.timedelta(hours=7 * i) for i in range(1200)]
    rows = [("a", t, wave(t) if t.month != 6 else None) for t in hours] + [("b", hours[0], 50.0), ("c", hours[0], None)]
    rows = spark.createDataFrame(rows, "site string, ts timestamp_ntz, v double")
    found = rows.join(fit_normals(rows, "site", "ts", "v"), "site").withColumn("normal", normal_value(F.col("ts"))).collect()
    assert {r.site for r in found} == {"a", "b"}
    assert all(abs(r.normal - (wave(r.ts) if r.site == "a" else 50)) < 1e-3 for r in found)


def test_usual_weather_fills_long_gaps_better_than_interpolation(spark, tables_dir):
    found = normals.weather_normals(spark, tables_dir).toPandas()
    assert (found.groupby("site_id").size() == 2208).all() and found.temp_f.notna().all()
    assert (found.temp_f[~found.is_observed] == found.normal_f[~found.is_observed]).all()
    full = found[found.share_observed * 2208 >= 1000]
    assert len(full) and (full.holdout_mae_f < full.interpolation_mae_f).all()
