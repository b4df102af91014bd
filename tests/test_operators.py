"""Operator tests on small rows built here, including odd rows (nulls, repeats, ties, bounds)."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridspark.functions import quantiles
from gridspark.operators import evaluation as ev
from gridspark.operators import planning as pl
from gridspark.operators import timeseries as ts_ops
from gridspark.plans import ingest, panel
from gridspark.plans.network import build_network
from gridspark.sources import meters

T0 = dt.datetime(2024, 1, 1)


def hours(n):
    return [T0 + dt.timedelta(hours=i) for i in range(n)]


def test_interpolate_fills_inner_gaps_linearly_and_ends_with_nearest(spark):
    vals = [None, 10.0, None, None, 40.0, None]
    rows = [("a", t, v) for t, v in zip(hours(6), vals)] + [("empty", t, None) for t in hours(3)]
    df = spark.createDataFrame(rows, "k string, ts timestamp_ntz, v double")
    out = ts_ops.interpolate_time(df, ["k"], "ts", "v").orderBy("k", "ts").collect()
    a = [r.v for r in out if r.k == "a"]
    assert a == pytest.approx([10, 10, 20, 30, 40, 40])
    assert [r.is_observed for r in out if r.k == "a"] == [False, True, False, False, True, False]
    assert all(r.v is None for r in out if r.k == "empty")


def test_event_hours_use_closed_bounds_and_overlaps_add_no_rows(spark):
    sites = spark.createDataFrame([("s",)], "site_id string")
    ev_rows = [
        (1, "s", T0 + dt.timedelta(hours=2), T0 + dt.timedelta(hours=4)),
        (2, "s", T0 + dt.timedelta(hours=4), T0 + dt.timedelta(hours=5)),
    ]
    events = spark.createDataFrame(ev_rows, "event_id long, site_id string, start_ts timestamp_ntz, end_ts timestamp_ntz")
    from gridspark.config import Span

    out = ts_ops.tag_heat_events(sites, events, Span(T0, T0 + dt.timedelta(hours=7))).orderBy("ts").collect()
    assert len(out) == 8
    assert [r.is_heatdome for r in out] == [0, 0, 1, 1, 1, 1, 0, 0]
    assert [r.n_events for r in out] == [0, 0, 1, 1, 2, 1, 0, 0]


def test_circuit_records_are_parsed_from_dirty_text(spark):
    # Circuit lines made up for the test: mixed case, tabs, CRLF, comments, continuation
    # lines, exponents, a missing Bus2, an unknown code, a repeated code.
    lines = [
        ("f", "Master.dss", 1, "New Circuit.f basekv=4.16 Bus1=SRC pu=1"),
        ("f", "Master.dss", 2, "New Line.A\tPhases=3 Bus1=SRC.1.2.3 Bus2=n1.1 LineCode=OH Length=4.00e-1\r"),
        ("f", "Master.dss", 3, "new line.B Bus1=n1 Bus2=n2 r1=0.005 Length=0.001 ! switch"),
        ("f", "Master.dss", 4, "New Line.C Bus1=n2 LineCode=oh Length=1"),
        ("f", "Master.dss", 5, "New Line.D Bus1=n2 Bus2=N3 LineCode=zz NormAmps=600"),
        ("f", "LineCodes.dss", 1, "New LineCode.oh nphases=3 R1=0.5 X1=0.6"),
        ("f", "LineCodes.dss", 2, "~ rmatrix = (1 | 2 3)"),
        ("f", "LineCodes.dss", 3, "new linecode.OH R1=0.3 X1=0.4 ! revised"),
        ("f", "Loads.dss", 1, "New Load.L1 Bus1=N1.1 kW=1.5e1 kvar=5"),
        ("f", "Loads.dss", 2, "New Load.L2 Bus1=n1.2"),
        ("f", "BusCoords.dat", 1, "n1 1 2"),
        ("f", "BusCoords.dat", 2, "n1 3 4"),
        ("f", "BusCoords.dat", 3, "bad 1"),
    ]
    text = spark.createDataFrame(lines, "feeder_id string, file_name string, line_no int, line string")
    feeders = spark.createDataFrame([("f", "s", 4.16)], "feeder_id string, site_id string, kv_base double")
    roles = spark.createDataFrame([], "role_id long, feeder_id string, bus_name string, role string, assigned_at timestamp_ntz")
    net = build_network(text, feeders, roles)
    lines_out = {r.line_name: r for r in net.resolved.collect()}
    assert set(lines_out) == {"a", "b", "d"}
    assert lines_out["a"].r1 == 0.3 and lines_out["a"].length_mi == pytest.approx(0.4)
    assert lines_out["b"].is_switch and lines_out["b"].x1 == 0.001
    assert lines_out["d"].impedance_defaulted and lines_out["d"].r1 == 0.1
    loads = {r.load_name: r for r in net.loads.collect()}
    assert loads["l1"].kw == 15.0 and loads["l2"].kw == 0.0 and loads["l2"].bus_name == "n1"
    coords = {r.bus_name: (r.x, r.y) for r in net.coords.collect()}
    assert coords == {"n1": (3.0, 4.0)}
    nodes = {r.bus_name: r for r in net.nodes.collect()}
    assert nodes["src"].is_substation == 1 and nodes["n1"].has_load == 1
    ratings = {r.bus_name: r.amps for r in net.ratings.collect()}
    assert ratings["n3"] == 600.0 and ratings["src"] == 400.0


def test_current_reading_is_the_latest_received_and_repeats_count_once(spark):
    # Readings made up for the test: an exact resend, a correction, a sentinel and a NaN.
    r = [
        (1, "m", "f", " B1 ", T0, 60, 10.0, None, "act", T0),
        (1, "m", "f", " B1 ", T0, 60, 10.0, None, "act", T0),
        (2, "m", "f", "b1", T0, 60, 12.0, 1.0, "COR", T0 + dt.timedelta(days=3)),
        (3, "m", "f", "b1", T0 + dt.timedelta(minutes=60), 60, -9999.0, None, "ACT", T0),
        (4, "m", "f", "b1", T0 + dt.timedelta(minutes=120), 60, float("nan"), None, "ACT", T0),
    ]
    schema = ("reading_id long, meter_id string, feeder_id string, bus_name string, meter_ts timestamp_ntz, "
              "interval_min int, kw double, kvar double, quality string, received_at timestamp_ntz")
    readings = spark.createDataFrame(r, schema)
    hourly = meters.hourly_bus_load(readings).collect()
    assert len(hourly) == 1
    assert hourly[0].bus_name == "b1" and hourly[0].load_kw == 12.0 and hourly[0].n_readings == 1
    feeders = spark.createDataFrame([("f",)], "feeder_id string")
    run = meters.ingest_meter_readings(readings, feeders)
    cleaned = run.cleaned.collect()
    assert len(cleaned) == 1 and cleaned[0].is_corrected
    assert sorted(r.reason for r in run.quarantine.collect()) == ["kw_nan", "kw_sentinel"]


def test_exact_quantiles_by_refinement_match_numpy(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "SMALL", 50)
    monkeypatch.setattr(quantiles, "BUCKETS", 8)
    rng = np.random.default_rng(7)
    a = np.concatenate([rng.normal(size=3000), np.full(500, 2.5), rng.exponential(size=1500) * 10])
    rows = [("x", float(v)) for v in a] + [("y", float(v)) for v in a[:7]] + [("x", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    out = {(r.g, r.q): r.value for r in quantiles.exact_quantiles(df, "g", "v", (0.0, 0.5, 0.95, 0.99, 1.0)).collect()}
    for q in (0.0, 0.5, 0.95, 0.99, 1.0):
        assert out[("x", q)] == pytest.approx(np.quantile(a, q), rel=1e-12)
        assert out[("y", q)] == pytest.approx(np.quantile(a[:7], q), rel=1e-12)


def _panel(spark, rows):
    schema = ("feeder_id string, bus_name string, ts timestamp_ntz, date date, hour int, net_load_kw double, "
              "temp_f double, is_heatdome int, rated_kw double, thermal_pct double")
    return spark.createDataFrame(rows, schema)


def test_tiers_and_actions_at_threshold_bounds(spark):
    rows = []
    for bus, peak in (("a", 20.0), ("b", 10.0), ("c", 5.0), ("d", 4.999), ("e", None)):
        for i, t in enumerate(hours(3)):
            th = peak if i == 0 else (0.0 if peak is not None else None)
            rows.append(("f", bus, t, t.date(), t.hour, None if th is None else th * 10, 90.0, 0, 1000.0, th))
    aggs = pl.bus_aggregates(_panel(spark, rows))
    tiers = {r.bus_name: r.tier for r in pl.risk_tiers(aggs).collect()}
    assert tiers == {"a": "DISPATCH", "b": "MONITOR", "c": "WATCH", "d": "NORMAL", "e": "NORMAL"}
    nodes = spark.createDataFrame([("f", "b", 1, 0, 0)], "feeder_id string, bus_name string, is_ev_bus int, is_solar_bus int, is_storage_bus int")
    acts = {r.bus_name: r.action for r in pl.recommend_actions(pl.capacity_headroom(aggs), nodes).collect()}
    assert acts == {"a": "load_flow_study", "b": "managed_charging", "c": "flag_for_planning", "d": "routine", "e": "routine"}


def test_bus_errors_r2_rule_for_constant_actuals_and_crossed_bands(spark):
    schema = ("run_id long, model string, scenario string, feeder_id string, bus_name string, origin timestamp_ntz, "
              "step int, target string, split string, actual double, prediction double, p10 double, p50 double, p90 double")
    rows = [
        (1, "quantile", "baseline", "f", "perfect", T0, s, "net_load_kw", "test", 5.0, 5.0, 4.0, 5.0, 6.0) for s in range(3)
    ] + [
        (1, "quantile", "baseline", "f", "off", T0, s, "net_load_kw", "test", 5.0, 6.0, 7.0, 6.0, 3.0) for s in range(3)
    ]
    fc = spark.createDataFrame(rows, schema)
    r2 = {r.bus_name: r.r2 for r in ev.bus_errors(fc).collect()}
    assert r2 == {"perfect": 1.0, "off": 0.0}
    cov = ev.interval_coverage(fc).collect()[0]
    assert cov.coverage_pct == 50.0 and cov.n == 6
    assert ev.forecast_metrics(fc).collect()[0].r2 is None


def test_forecast_extract_is_stable_and_bounded(spark):
    schema = ("run_id long, model string, scenario string, feeder_id string, bus_name string, origin timestamp_ntz, "
              "step int, target string, split string, actual double, prediction double, p10 double, p50 double, p90 double")
    rows = [(1, "point", "baseline", "f", f"b{i % 7}", T0 + dt.timedelta(days=i // 7), s, "net_load_kw", "test",
             1.0, None if (i + s) % 11 == 0 else 2.0, None, None, None) for i in range(70) for s in range(24)]
    fc = spark.createDataFrame(rows, schema)
    a = sorted(tuple(r) for r in ev.forecast_extract(fc, n=300).collect())
    b = sorted(tuple(r) for r in ev.forecast_extract(fc.repartition(5), n=300).collect())
    assert len(a) == 300 and a == b
    assert len(ev.forecast_extract(fc, n=100000).collect()) == ev.scored(fc).count()


def test_thermal_quantiles_approx_rank_bound(spark):
    rng = np.random.default_rng(3)
    v = rng.gamma(2.0, 3.0, size=20000)
    rows = [("f", "b", T0, T0.date(), 0, 1.0, 1.0, 0, 1.0, float(x)) for x in v]
    out = pl.thermal_quantiles_approx(_panel(spark, rows)).collect()[0]
    s = np.sort(v)
    for q, got in ((0.95, out.p95), (0.99, out.p99)):
        rank = np.searchsorted(s, got)
        assert abs(rank - q * len(v)) <= 0.01 * len(v)
    assert out.n == len(v)


@pytest.mark.parametrize("n", [1, 2, 3, 5])
def test_rolling_stats_match_a_brute_force_trailing_window(spark, n):
    rng = np.random.default_rng(n)
    rows = []
    for key, length in (("a", 17), ("b", 4), ("c", 1), ("allnull", 6)):
        for t in hours(length):
            v = None if key == "allnull" or rng.random() < 0.2 else float(rng.normal(100.0, 10.0))
            rows.append((key, t, v))
    rows += [("flat", t, 5.0) for t in hours(9)]
    df = spark.createDataFrame(rows, "k string, ts timestamp_ntz, v double")
    got = ts_ops.rolling_stats(df, ["k"], "ts", "v", n=n, prefix="r").orderBy("k", "ts").collect()
    by_key = {}
    for k, t, v in sorted(rows, key=lambda r: (r[0], r[1])):
        by_key.setdefault(k, []).append(v)
    want = []
    for k in sorted(by_key):
        vals = by_key[k]
        for i in range(len(vals)):
            w = [x for x in vals[max(0, i - n + 1): i + 1] if x is not None]
            mean = float(np.mean(w)) if w else None
            std = None if not w else (0.0 if len(w) == 1 else float(np.std(w, ddof=1)))
            want.append((mean, std))
    assert len(got) == len(want)
    for r, (mean, std) in zip(got, want):
        assert (r.r_mean is None) == (mean is None) and (r.r_std is None) == (std is None)
        if mean is not None:
            assert r.r_mean == pytest.approx(mean, rel=1e-12)
            assert r.r_std == pytest.approx(std, rel=1e-9, abs=1e-9)


def test_overlay_observed_prefers_observations_and_reports_the_share(spark):
    spine = spark.createDataFrame([(k, t) for k in ("s1", "s2") for t in hours(4)], "site_id string, ts timestamp_ntz")
    observed = spark.createDataFrame(
        [("s1", hours(4)[0], 30.0), ("s1", hours(4)[2], None), ("s1", hours(4)[3], 33.0), ("s9", hours(4)[0], 1.0)],
        "site_id string, ts timestamp_ntz, temp_f double",
    )
    fallback = spark.createDataFrame([(k, t, 20.0) for k in ("s1", "s2") for t in hours(3)],
                                     "site_id string, ts timestamp_ntz, temp_f double")
    out = ts_ops.overlay_observed(spine, observed, fallback, ["site_id"], "ts", "temp_f").orderBy("site_id", "ts").collect()
    assert [r.temp_f for r in out] == [30.0, 20.0, 20.0, 33.0, 20.0, 20.0, 20.0, None]
    assert [r.is_observed for r in out][:4] == [True, False, False, True]
    assert {r.site_id: r.share_observed for r in out} == {"s1": 0.5, "s2": 0.0}


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_distributed_rank_equals_row_number(spark, parts):
    from pyspark.sql import Window

    rng = np.random.default_rng(parts)
    rows = [(int(g), f"b{i}", float(rng.integers(0, 5)) if rng.random() > 0.1 else None)
            for g in (1, 2) for i in range(40)]
    rows.append((3, "only", 1.0))
    df = spark.createDataFrame(rows, "g int, bus string, mae double")
    order = [F.desc("mae"), F.asc("bus")]
    got = {(r.g, r.bus): r.rank for r in ev.distributed_rank(df, ["g"], order, parts=parts).collect()}
    want = {(r.g, r.bus): r.rank for r in df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy(*order))).collect()}
    assert got == want


def test_quantiles_of_few_groups_leave_the_values_where_they_are(spark):
    df = spark.range(1000).select(F.lit("fleet").alias("g"), F.col("id").cast("double").alias("v"))
    out = quantiles.exact_quantiles(df, "g", "v", (0.5,))
    assert "BroadcastHashJoin [g" in out._jdf.queryExecution().executedPlan().toString()
    assert [r.value for r in out.collect()] == [499.5]


def test_rolling_statistics_read_no_weather_and_spread_the_buses(spark, data_root):
    root = f"{data_root}/sf0.001"
    files = panel.rolling_load_stats(spark, root).inputFiles()
    assert {f.rsplit("/", 1)[-1] for f in files} == {"meter_readings.parquet"}
    splits = spark.read.parquet(f"{root}/meter_readings.parquet").rdd.getNumPartitions()
    assert panel.metered_hours(spark, root).rdd.getNumPartitions() == meters.TASKS_PER_SPLIT * splits


def test_gaps_are_filled_in_tasks_that_grow_with_the_readings(spark, data_root):
    root = f"{data_root}/sf0.001"
    tasks = meters.bus_tasks(spark.read.parquet(f"{root}/meter_readings.parquet"))
    plan = ingest.densify_bus_load(spark, root)._jdf.queryExecution().optimizedPlan().toString()
    dealt = [line for line in plan.splitlines() if "RepartitionByExpression [feeder_id" in line]
    assert len(dealt) == 1 and dealt[0].endswith(f", {tasks}")
