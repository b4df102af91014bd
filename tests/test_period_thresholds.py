"""Thresholds of any period from merged daily summaries."""

import datetime as dt

import numpy as np

from gridspark.operators.day_summaries import period_quantiles, summarise_days
from gridspark.plans import thresholds
from tests.frames import differences, duckdb_over

D0 = dt.date(2024, 6, 1)
RANKS = {"p95": 0.95, "p99": 0.99}


def test_merged_days_stay_close_to_the_exact_ranks(spark):
    rng = np.random.default_rng(5)
    days, size = 12, 6000
    values = {(f, d): np.round(rng.gamma(2.0 + d, 3.0 if f == "a" else 9.0, size), 1) for f in "ab" for d in range(days)}
    rows = [(f, D0 + dt.timedelta(d), float(v)) for (f, d), vs in values.items() for v in vs] + [("a", D0, None), ("c", D0, None)]
    summaries = summarise_days(spark.createDataFrame(rows, "g string, day date, v double"), "g", "day", "v")
    periods = [(D0, D0), (D0, D0), (D0, D0 + dt.timedelta(11)), (D0 + dt.timedelta(3), D0 + dt.timedelta(7)), (dt.date(2020, 1, 1), dt.date(2020, 1, 2))]
    got = period_quantiles(summaries, periods, "g", "day", RANKS).collect()
    assert len(got) == 3 * 3  # a, b and all together in three periods with values; c has none
    for r in got:
        span = range((r.first_date - D0).days, (r.last_date - D0).days + 1)
        exact = np.sort(np.concatenate([values[f, d] for f in ("ab" if r.g == "ALL" else r.g) for d in span]))
        assert (r.n, r.largest) == (len(exact), exact[-1])
        for name, rank in RANKS.items():
            low, high = np.searchsorted(exact, r[name], "left") + 1, np.searchsorted(exact, r[name], "right")
            assert low <= high and low - 0.01 * r.n <= rank * r.n <= high + 0.01 * r.n


def test_few_values_give_exact_quantiles(spark):
    df = spark.createDataFrame([("a", D0, float(v)) for v in range(1, 101)], "g string, day date, v double")
    got = period_quantiles(summarise_days(df, "g", "day", "v"), [(D0, D0)], "g", "day", RANKS).where("g = 'a'").first()
    assert (got.p95, got.p99, got.largest) == (95.0, 99.0, 100.0)


def test_later_periods_need_the_summaries_alone(spark, data_root, tmp_path):
    root, folder = f"{data_root}/sf0.001", str(tmp_path / "summaries")
    thresholds.store_day_summaries(thresholds.load_panel(spark, root), folder)
    got = thresholds.period_thresholds(spark, "/no/tables/here", summary_dir=folder)
    exact = duckdb_over(root).execute(thresholds.PERIOD_COUNTS_SQL).df()
    assert differences(got.drop("p95", "p99").toPandas(), exact) == []
