"""Load estimates, line weights and what-if inputs against values worked out by hand."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from gridspark.operators import estimation as est
from gridspark.plans import network, planning

FRIDAY, SATURDAY = dt.datetime(2024, 6, 21), dt.datetime(2024, 6, 22)
HOURS = "site_id string, ts timestamp_ntz, temp_f double, ghi_wm2 double, is_heatdome int"


def at(day, hour):
    return day + dt.timedelta(hours=hour)


def column(df, name):
    """Values of a column in the order of site and time."""
    return [r[name] for r in df.orderBy("site_id", "ts").collect()]


@pytest.fixture(scope="module")
def shapes(spark):
    rows = [(p, h, (h + 1) / 24 if p == "load" else h / 23) for p in ("load", "ev") for h in range(24)]
    return spark.createDataFrame(rows, "profile string, hour int, factor double")


def test_missing_irradiance_takes_the_clear_sky_value(spark):
    rows = [("s", at(FRIDAY, 0), 80.0, None, 0), ("s", at(FRIDAY, 12), 80.0, None, 0), ("s", at(FRIDAY, 13), 80.0, 500.0, 0), ("t", at(FRIDAY, 12), 80.0, None, 0)]
    df = est.impute_irradiance(spark.createDataFrame(rows, HOURS), spark.createDataFrame([("s", 40.0), ("t", None)], "site_id string, latitude double"))

    def noon(latitude):  # day 173 of the year, half past twelve
        lat, dec, ha = map(math.radians, (latitude, 23.45 * math.sin(math.radians(360 / 365 * (173 - 81))), 7.5))
        sin_e = math.sin(lat) * math.sin(dec) + math.cos(lat) * math.cos(dec) * math.cos(ha)
        mass = 1 / (sin_e + 0.50572 * (math.degrees(math.asin(sin_e)) + 6.07995) ** -1.6364)
        return 1353 * 0.56 * (math.exp(-0.065 * mass) + math.exp(-0.095 * mass)) * sin_e

    assert column(df, "ghi_filled") == pytest.approx([0.0, noon(40.0), 500.0, noon(33.45)])
    assert column(df, "share_observed") == pytest.approx([1 / 3, 1 / 3, 1 / 3, 0.0])


def test_solar_output_falls_with_cell_temperature(spark):
    df = spark.createDataFrame([("a", FRIDAY, 77.0, 1000.0), ("b", FRIDAY, 32.0, 500.0), ("c", FRIDAY, None, 500.0)], "site_id string, ts timestamp_ntz, temp_f double, ghi_filled double")
    full = 44.4 * 0.18 * 0.85
    assert column(est.pv_output(df), "pv_output_kw") == [pytest.approx(full * 0.9), pytest.approx(full * 0.5), None]


def test_load_multiplier_at_its_thresholds(spark, shapes):
    temps = [72.0, 105.0, 106.0, 62.0, 0.0, None]
    rows = [(f"{i}", at(day, 11), t, None, 0) for i, t in enumerate(temps) for day in (FRIDAY, SATURDAY)]
    boosts = [1.0, 1.264, 1.272 * 1.15, 0.97, 0.85]
    want = [x for b in boosts for x in (0.5 * b, 0.55 * b)]  # Saturdays flatten the shape: 0.9 * 0.5 + 0.1
    df = est.load_multiplier(spark.createDataFrame(rows, HOURS), shapes)
    assert column(df, "load_mult") == [*map(pytest.approx, want), None, None]
    assert column(df, "temp_x_load_mult")[4] == pytest.approx(106.0 * want[4])


def test_vehicles_charge_two_hours_earlier_at_weekends(spark, shapes):
    df = est.ev_load(spark.createDataFrame([("s", at(FRIDAY, 20)), ("s", at(SATURDAY, 20)), ("s", at(SATURDAY, 23))], "site_id string, ts timestamp_ntz"), shapes)
    want = [f / 23 * 7.2 * 0.08 for f in (20, 22, 1)]
    assert column(df, "ev_charging_kw") == pytest.approx(want)
    assert column(df, "ev_load_2030_kw") == pytest.approx([3.5 * x for x in want])
    assert column(df, "ev_load_2035_kw") == pytest.approx([5.625 * x for x in want])


def test_storage_charges_with_sun_and_serves_the_evening(spark):
    sun = {5: 0.0, 6: 0.0, 9: 900.0, 10: 300.0, 12: 1000.0, 14: 301.0, 15: 900.0, 17: 400.0, 21: 0.0, 22: 0.0}
    rows = [("a", at(FRIDAY, h), g) for h, g in sun.items()] + [("dark", at(FRIDAY, 12), 0.0)]
    df = est.storage_schedule(spark.createDataFrame(rows, "site_id string, ts timestamp_ntz, ghi_filled double"))
    assert column(df, "storage_net_kw") == pytest.approx([-0.05, 0, 0, 0, -5.0, -1.505, 0, 4.5, 4.5, -0.05, 0])


def test_heat_multiplier_bands(spark):
    temps = [(120.0, 0), (115.0, 1), (114.9, 1), (110.0, 1), (105.0, 1), (104.9, 1), (None, 1)]
    rows = [(f"{i}", FRIDAY, t, None, heat) for i, (t, heat) in enumerate(temps)]
    assert column(est.heat_multiplier(spark.createDataFrame(rows, HOURS)), "heat_scenario_mult") == [1.0, 1.22, 1.15, 1.15, 1.08, 1.04, 1.04]


def test_estimated_and_scenario_load_of_a_bus(spark):
    roles = "is_solar_bus int, is_ev_bus int, is_storage_bus int, is_substation int, is_reg_secondary int"
    nodes = spark.createDataFrame([("f", "all", 100.0, 1, 1, 1, 0, 0), ("f", "plain", 10.0, 0, 0, 0, 0, 0)], f"feeder_id string, bus_name string, load_kw double, {roles}")
    factors = spark.createDataFrame([("s", FRIDAY, 90.0, 0.0, 0.0, 1, 1.2, 0.8, 72.0, 6.0, 2.0, 7.0, 11.0, -3.0)], (
        "site_id string, ts timestamp_ntz, temp_f double, ghi_filled double, clearsky_ratio double, is_heatdome int, heat_scenario_mult double, load_mult double, "
        "temp_x_load_mult double, pv_output_kw double, ev_charging_kw double, ev_load_2030_kw double, ev_load_2035_kw double, storage_net_kw double"))
    metered = spark.createDataFrame([("f", "plain", FRIDAY, 33.0)], "feeder_id string, bus_name string, hour_ts timestamp_ntz, load_kw double")
    feeders = spark.createDataFrame([("f", "s")], "feeder_id string, site_id string")
    df = est.scenario_columns(est.estimate_bus_load(nodes, feeders, factors, metered, F.array(F.lit(FRIDAY).cast("timestamp_ntz"))))
    got = {r.bus_name: r for r in df.collect()}
    assert got["all"].net_load_kw == pytest.approx(80 + 2 - 6) and not got["all"].is_metered
    assert got["all"].net_load_2030_kw == pytest.approx(76 + 7 - 2) and got["all"].net_load_heatdome_kw == pytest.approx(76 * 1.2 - 3)
    assert (got["plain"].load_kw, got["plain"].net_load_kw, got["plain"].net_load_2030_kw) == pytest.approx((8.0, 33.0, 33.0))


def test_line_weights_follow_impedance_and_length(spark, data_root):
    edges = network.build_edges(spark, f"{data_root}/sf0.001").toPandas()
    z = (edges.r1**2 + edges.x1**2) ** 0.5
    assert len(edges) and edges.z_mag.tolist() == pytest.approx(z.tolist())
    total = z * edges.length_mi.clip(lower=1e-6)
    assert edges.z_total.tolist() == pytest.approx(total.tolist()) and edges.weight.tolist() == pytest.approx((1 / (total + 1e-6)).tolist())


def test_the_peak_snapshot_scans_one_hour(spark, data_root):
    plan = planning.peak_snapshot(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan" in line and "kw#" in line]
    assert scans and all("GreaterThanOrEqual(meter_ts,2024-07-09T18:00), LessThan(meter_ts,2024-07-09" in line for line in scans)
