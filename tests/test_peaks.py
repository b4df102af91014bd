"""Feeder coincident peak and bus load factor on small rows built here (ties, null hours,
a bus with no load), checked against hand-computed values."""

import datetime as dt

import pytest

from gridspark.operators import planning as pl

D = dt.date(2024, 7, 1)
SCHEMA = "feeder_id string, bus_name string, ts timestamp_ntz, date date, net_load_kw double"


def row(bus, hour, kw, feeder="f"):
    return (feeder, bus, dt.datetime(2024, 7, 1, hour), D, kw)


def test_coincident_peak_and_diversity(spark):
    rows = [
        row("a", 10, 5.0), row("a", 18, 1.0), row("a", 19, 2.0),
        row("b", 10, 1.0), row("b", 18, 5.0), row("b", 19, 4.0),
        row("c", 10, None), row("c", 18, None),
    ]
    got = pl.coincident_peak(spark.createDataFrame(rows, SCHEMA)).collect()[0]
    # Hour sums: 10 -> 6, 18 -> 6, 19 -> 6; the earliest hour of the tie wins.
    assert got.coincident_peak_kw == pytest.approx(6.0)
    assert got.peak_hour == 10
    assert got.sum_bus_peaks_kw == pytest.approx(10.0)
    assert got.n_buses == 2
    assert got.diversity_factor == pytest.approx(10.0 / 6.0)


def test_load_factor_and_hours_near_peak(spark):
    rows = [row("a", h, kw) for h, kw in enumerate([10.0, 8.0, 8.1, 2.0, None])]
    rows += [row("z", h, kw) for h, kw in enumerate([0.0, -1.0])]
    got = {r.bus_name: r for r in pl.load_factor(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got["a"].load_factor == pytest.approx(28.1 / 4 / 10.0)
    assert got["a"].hours_near_peak == 3
    assert got["a"].n_hours == 4
    assert got["z"].load_factor is None and got["z"].hours_near_peak == 0


def test_peak_contributors_at_the_first_peak_hour(spark):
    rows = [
        row("a", 10, 5.0), row("a", 18, 1.0),
        row("b", 10, 1.0), row("b", 18, 5.0),
        row("c", 10, None), row("c", 18, 2.0),
    ]
    got = pl.peak_contributors(spark.createDataFrame(rows, SCHEMA)).orderBy("rank").collect()
    # Sums: 10 -> 6 (c is null), 18 -> 8; the peak is at 18.
    assert [(r.bus_name, r.rank) for r in got] == [("b", 1), ("c", 2), ("a", 3)]
    assert all(r.peak_ts == dt.datetime(2024, 7, 1, 18) for r in got)
    assert sum(r.share_pct for r in got) == pytest.approx(100.0)
