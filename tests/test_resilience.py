"""Outages, overload episodes, load shapes, lost lines and the day-ahead forecaster on small rows built here."""

import datetime as dt
import random

import pandas as pd
import pytest
from gridspark.operators import episodes, resilience, shapes

START = dt.datetime(2024, 7, 1)


def hour(n):
    return START + dt.timedelta(hours=n)


def test_outages_count_only_gaps_between_readings(spark):
    rows = [("f", "a", hour(h), 2.0) for h in (0, 1, 4, 24, 26)] + [("f", "b", hour(h), 1.0) for h in (0, 3)]
    got = episodes.outages(spark.createDataFrame(rows, "feeder_id string, bus_name string, hour_ts timestamp_ntz, load_kw double"))
    by = {(r.bus_name, r.start_ts): r for r in got.collect()}
    assert set(by) == {("a", hour(2)), ("a", hour(5)), ("a", hour(25)), ("b", hour(1))}
    first = by["a", hour(2)]
    assert (first.end_ts, first.n_hours, first.max_buses_out) == (hour(3), 2, 2)
    assert first.missing_kwh == pytest.approx(2.0)  # only 02:00 of the next day has a reading
    assert by["a", hour(5)].missing_kwh == 0.0


def test_overload_episodes_end_below_the_threshold_and_at_missing_hours(spark):
    loads = {0: 12.0, 1: 25.0, 2: 25.0, 3: 9.9, 4: 10.0, 6: 11.0}
    rows = [("f", "a", hour(h), v) for h, v in loads.items()]
    got = episodes.overload_episodes(
        spark.createDataFrame(rows, "feeder_id string, bus_name string, hour_ts timestamp_ntz, thermal_pct double"))
    assert [(r.start_ts, r.n_hours, r.peak_ts, r.tier) for r in got.orderBy("start_ts").collect()] == [
        (hour(0), 3, hour(1), "DISPATCH"), (hour(4), 1, hour(4), "MONITOR"), (hour(6), 1, hour(6), "MONITOR")]


def test_scaled_loads_share_a_cluster(spark):
    days = {"flat": [1.0] * 24, "flat3": [3.0] * 24, "evening": [0.1] * 18 + [1.0] * 6, "solar": [-1.0] * 12 + [0.5] * 12,
            "zero": [0.0] * 24, "short": [1.0] * 20}
    rows = [("f", b, hour(h), v) for b, day in days.items() for h, v in enumerate(day)]
    hourly = spark.createDataFrame(rows, "feeder_id string, bus_name string, hour_ts timestamp_ntz, load_kw double")
    got = {r.bus_name: r for r in shapes.cluster_profiles(shapes.daily_profile(hourly)).collect()}
    assert got["flat"].cluster == got["flat3"].cluster
    assert len({got[b].cluster for b in ("flat", "evening", "solar")}) == 3
    assert all(got[b].distance == pytest.approx(0.0, abs=1e-6) for b in ("flat", "evening", "solar"))
    assert got["zero"].profile is None and got["short"].cluster is None


def reached(links, sources):
    seen, todo = set(sources), list(sources)
    while todo:
        bus = todo.pop()
        for a, b in links:
            for here, there in ((a, b), (b, a)):
                if here == bus and there not in seen:
                    seen.add(there)
                    todo.append(there)
    return seen


@pytest.mark.parametrize("seed", range(20))
def test_buses_behind_a_line_equal_those_found_by_opening_it(seed):
    rng = random.Random(seed)
    buses = [f"b{i}" for i in range(12)]
    lines = [(rng.choice(buses), rng.choice(buses)) for _ in range(14)]
    fixed, sources = [("b0", "b1")], ["b0", "b5"][: rng.randint(0, 2)]
    rows = [("f", "line", f"l{i}", a, b) for i, (a, b) in enumerate(lines)]
    rows += [("f", "transformer", "t", a, b) for a, b in fixed] + [("f", "source", "s", None, s) for s in sources]
    rows += [("f", "bus", b, b, b) for b in buses]
    spans = resilience.supply_spans(pd.DataFrame(rows, columns=["feeder_id", "kind", "name", "a", "b"]))
    place = spans[spans.kind == "bus"].set_index("name")["first"]
    for i in range(len(lines)):
        lost = reached(lines + fixed, sources) - reached(lines[:i] + lines[i + 1:] + fixed, sources)
        row = spans[(spans.kind == "line") & (spans.name == f"l{i}")].iloc[0]
        assert set(place.index[(place >= row["first"]) & (place <= row["last"])]) == lost
        assert row.n_buses == len(lost)
