"""Feeder-peak forecast error, per-bus scenario profile and the feeder-hour p95 of the load
decomposition, checked against brute-force pandas on small rows built here (with ties,
missing steps, null predictions and repeated keys)."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from gridspark.operators import estimation as est
from gridspark.operators import evaluation as ev

O1, O2 = dt.datetime(2024, 8, 18), dt.datetime(2024, 8, 19)
FC_SCHEMA = (
    "run_id long, model string, scenario string, feeder_id string, bus_name string, origin timestamp_ntz, "
    "step int, target string, split string, actual double, prediction double, p10 double, p50 double, p90 double"
)


def fc_row(scenario, bus, origin, step, target, actual, prediction, feeder="f1", run=1):
    return (run, "point", scenario, feeder, bus, origin, step, target, "test", actual, prediction, None, None, None)


def test_feeder_peak_error_matches_brute_force(spark):
    rows = []
    rng = np.random.default_rng(3)
    for origin in (O1, O2):
        for bus in ("a", "b", "c"):
            for step in range(24):
                a = float(rng.integers(0, 50))
                p = a + float(rng.integers(-5, 6))
                rows.append(fc_row("baseline", bus, origin, step, "net_load_kw", a, p))
    # Odd rows: a null prediction, a NaN actual, a missing step, thermal rows that must be ignored.
    rows.append(fc_row("baseline", "d", O1, 3, "net_load_kw", 100.0, None))
    rows.append(fc_row("baseline", "d", O1, 4, "net_load_kw", float("nan"), 9.0))
    rows = [r for r in rows if not (r[4] == "c" and r[5] == O2 and r[6] == 7)]
    rows.append(fc_row("baseline", "a", O1, 0, "thermal_pct", 1000.0, 1000.0))
    got = ev.feeder_peak_error(spark.createDataFrame(rows, FC_SCHEMA)).toPandas()

    df = pd.DataFrame(rows, columns=[c.split()[0] for c in FC_SCHEMA.split(", ")])
    df = df[(df.target == "net_load_kw") & df.prediction.notna() & df.actual.notna()]
    per = df.groupby(["origin", "step"]).agg(a=("actual", "sum"), p=("prediction", "sum")).reset_index()
    for origin, g in per.groupby("origin"):
        r = got[got.origin == origin].iloc[0]
        assert r.actual_peak_kw == pytest.approx(g.a.max())
        assert r.predicted_peak_kw == pytest.approx(g.p.max())
        assert r.actual_peak_step == g[g.a == g.a.max()].step.min()
        assert r.predicted_peak_step == g[g.p == g.p.max()].step.min()
        assert r.peak_step_shift == r.predicted_peak_step - r.actual_peak_step
        assert r.n_steps == len(g)
    assert len(got) == 2


def test_feeder_peak_error_takes_the_earliest_of_tied_peaks(spark):
    rows = [fc_row("baseline", "a", O1, s, "net_load_kw", 10.0, 5.0) for s in range(24)]
    got = ev.feeder_peak_error(spark.createDataFrame(rows, FC_SCHEMA)).collect()[0]
    assert (got.actual_peak_step, got.predicted_peak_step, got.peak_error_kw) == (0, 0, -5.0)
    assert got.peak_error_pct == pytest.approx(-50.0)


def test_load_decomposition_p95_equals_pandas_quantile(spark):
    rng = np.random.default_rng(7)
    base = dt.datetime(2024, 6, 1)
    rows = []
    for bus in ("a", "b", "c", "d"):
        for h in range(24 * 5):
            v = float(rng.normal(20, 5)) if (h + len(bus)) % 11 else None
            rows.append(("f1", bus, base + dt.timedelta(hours=h), 1.0, 0.5, 0.7, 0.2, 0.1, v, v))
    rows.append(("f1", "a", base, 1.0, 0.5, 0.7, 0.2, 0.1, 20.0, 20.0))  # a repeated bus-hour
    schema = ("feeder_id string, bus_name string, ts timestamp_ntz, load_kw double, ev_charging_kw double, "
              "ev_load_2030_kw double, pv_output_kw double, storage_net_kw double, net_load_kw double, "
              "net_load_heatdome_kw double")
    got = est.load_decomposition(spark.createDataFrame(rows, schema)).toPandas().set_index("hour")
    df = pd.DataFrame(rows, columns=[c.split()[0] for c in schema.split(", ")])
    df["hour"] = df.ts.dt.hour
    want = df.groupby("hour").net_load_kw.quantile(0.95)
    assert got.net_p95_kw.sort_index().to_numpy() == pytest.approx(want.sort_index().to_numpy())
    assert (got.n_buses == 4).all()
