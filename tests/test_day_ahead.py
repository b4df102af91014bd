"""The dense panel and the day-ahead forecaster that is fitted without a row per lead hour."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridspark.config import Span
from gridspark.plans.panel import build_panel
from gridspark.session import stored

START = dt.datetime(2024, 6, 1)


@pytest.fixture(scope="module")
def panel(spark):
    rng = np.random.default_rng(5)
    rows = []
    for bus in "abc":
        for i in range(24 * 40):
            load = None if bus == "b" and i % 211 == 7 else float(50 + 20 * np.sin(i / 24 * 2 * np.pi) + rng.normal(0, 3))
            rows.append(("f", bus, START + dt.timedelta(hours=i), "train" if i < 480 else "val" if i < 720 else "test", load))
    return stored(spark.createDataFrame(rows, "feeder_id string, bus_name string, ts timestamp_ntz, split string, net_load_kw double"))


def test_panel_reads_the_hourly_loads_once_and_fills_every_hour(spark):
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    hour = [START + dt.timedelta(hours=h) for h in range(-2, 8)]
    loads = [("f", "a", hour[3], 5.0), ("f", "a", hour[5], 7.0), ("f", "late", hour[9], 1.0), ("f", "early", hour[0], 1.0), ("f", "early", hour[2], 3.0)]
    schema = "feeder_id string, bus_name string, hour_ts timestamp_ntz, load_kw double"
    hourly = spark.createDataFrame(loads, schema).mapInPandas(count, schema)
    feeders = spark.createDataFrame([("f", "s", 4.16)], "feeder_id string, site_id string, kv_base double")
    weather = spark.createDataFrame([("s", hour[2], 70.0, 1)], "site_id string, ts timestamp_ntz, temp_f double, is_heatdome int")
    ratings = spark.createDataFrame([("f", "a", 100.0)], "feeder_id string, bus_name string, rated_kw double")
    rows = build_panel(hourly, feeders, weather, ratings, Span(hour[2], hour[6])).select("bus_name", F.hour("ts"), "net_load_kw").collect()
    got = {bus: [r[2] for r in sorted(rows, key=lambda r: r[1]) if r[0] == bus] for bus in ("a", "early", "late")}
    assert got == {"a": [None, 5.0, None, 7.0, None], "early": [3.0] + [None] * 4, "late": [None] * 5}
    assert len(rows) == 15
    assert seen.value == len(loads)
