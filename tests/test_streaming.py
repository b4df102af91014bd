"""Incremental jobs: the streaming hourly load resumes from its checkpoint and applies late
corrections; the batch merge is idempotent and equals a full rebuild."""

import datetime as dt
import os

import numpy as np
import pandas as pd
from gridspark.sources import weather
from gridspark.streaming import meter_stream

T0 = dt.datetime(2024, 6, 1)
SCHEMA = ("reading_id long, meter_id string, feeder_id string, bus_name string, meter_ts timestamp_ntz, "
          "interval_min int, kw double, kvar double, quality string, received_at timestamp_ntz")


def test_reports_without_temperature_are_set_aside(spark):
    obs = spark.createDataFrame(
        [(1, "s", "2024-06-05T14:51:00", "FM-15", None, None), (2, "s", "2024-06-05T14:52:00", "FM-16", "+0311,1", None), (3, "s", "soon", "FM-16", "+0311,1", None)],
        "obs_id long, station_id string, obs_date string, report_type string, tmp string, ghi_wm2 double")
    run = weather.ingest_weather(obs, spark.createDataFrame([("x", "s")], "site_id string, station_id string"))
    assert sorted(r.obs_id for r in run.quarantine.collect()) == [1, 3]
    assert [(r.site_id, r.n_obs) for r in run.hourly.collect()] == [("x", 1)]


def test_a_meter_keeps_one_state_for_a_month(spark):
    rows = [("f1", "b1", "m1", dt.datetime(2024, 7, day, 5), dt.datetime(2024, 8, 1), day, 1.0) for day in (1, 2, 31)]
    readings = spark.createDataFrame(
        rows, "feeder_id string, bus_name string, meter_id string, meter_ts timestamp_ntz, received_at timestamp_ntz, reading_id long, kw double")
    got = meter_stream.prepare(readings).select("meter_id", "month", "hour").collect()
    assert {(r.meter_id, r.month) for r in got} == {("m1", dt.date(2024, 7, 1))}
    assert sorted(r.hour for r in got) == [5, 29, 725]


class KeptState:
    """Stands in for the state that a stream keeps between two batches."""

    exists, hasTimedOut = False, False

    def update(self, value):
        self.get, self.exists = value, True


def test_a_month_of_readings_is_kept_as_one_small_value():
    # Quarter-hourly readings made up for the test, then a correction that moves one of them to another bus.
    n = 4 * 24 * 31
    numbers = np.arange(n)
    rows = pd.DataFrame({"hour": numbers // 4, "feeder_id": "f", "bus_name": "b1", "meter_ts": numbers * 900, "received_at": numbers * 900, "reading_id": numbers, "kw": 1.0})
    state, key = KeptState(), ("m1", dt.date(2024, 7, 1))
    first = pd.concat(meter_stream.fold_month(key, iter([rows]), state))
    assert (len(first), first.sum_kw.sum(), first.n_readings.sum()) == (n // 4, n, n)
    (value,) = state.get
    assert isinstance(value, bytes) and len(value) < 30 * n
    moved = rows.iloc[[5]].assign(bus_name="b2", received_at=10**9, reading_id=n, kw=7.0)
    second = pd.concat(meter_stream.fold_month(key, iter([moved]), state))
    hour = pd.Timestamp(2024, 7, 1, 1)
    assert sorted(second[["bus_name", "hour_ts", "sum_kw", "n_readings"]].itertuples(index=False, name=None)) == [("b1", hour, 3.0, 3), ("b2", hour, 7.0, 1)]
