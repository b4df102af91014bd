"""Planning report jobs: each reads a table folder, builds the bus-hour panel and reports on it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.config import PlanningParams, Span
from gridspark.functions.timeutil import ts_lit
from gridspark.operators import planning as pl
from gridspark.operators import timeseries as ts_ops
from gridspark.plans.network import load_network
from gridspark.plans.network import NETWORK_CTE
from gridspark.plans.panel import PANEL_CTE, build_panel, bus_loading, load_panel, ratings, site_hours
from gridspark.session import cut_lineage
from gridspark.sources import meters, tables

PEAK_HOUR = 18  # of the evening peak that the snapshot shows


def _aggs(spark: SparkSession, root: str) -> DataFrame:
    return pl.bus_aggregates(load_panel(spark, root))


def bus_statistics(spark: SparkSession, root: str) -> DataFrame:
    return pl.bus_statistics(_aggs(spark, root))


def exceedance_hours(spark: SparkSession, root: str) -> DataFrame:
    return pl.exceedance_hours(_aggs(spark, root))


def capacity_headroom(spark: SparkSession, root: str) -> DataFrame:
    return pl.capacity_headroom(_aggs(spark, root)).select(
        *pl.BUS, "capacity_kw", "headroom_kw", "headroom_pct", "heat_uplift_pct"
    )


def risk_tiers(spark: SparkSession, root: str) -> DataFrame:
    return pl.risk_tiers(_aggs(spark, root))


def recommend_actions(spark: SparkSession, root: str) -> DataFrame:
    acted = pl.recommend_actions(pl.capacity_headroom(_aggs(spark, root)), load_network(spark, root).nodes)
    return acted.select(*pl.BUS, "action", "rule_no")


def stress_index(spark: SparkSession, root: str) -> DataFrame:
    """Flagship: which buses are overloaded, how much headroom is left, and what to do."""
    return pl.stress_index(_aggs(spark, root), load_network(spark, root).nodes)


def headroom_matrix(spark: SparkSession, root: str) -> DataFrame:
    return pl.headroom_matrix(pl.capacity_headroom(_aggs(spark, root)))


def bus_registry(spark: SparkSession, root: str) -> DataFrame:
    return pl.bus_registry(load_panel(spark, root), load_network(spark, root).nodes)


def bus_groups(spark: SparkSession, root: str) -> DataFrame:
    return pl.bus_groups(load_network(spark, root).nodes)


def group_profile(spark: SparkSession, root: str) -> DataFrame:
    return pl.group_profile(load_panel(spark, root), load_network(spark, root).nodes)


def hourly_vulnerability(spark: SparkSession, root: str) -> DataFrame:
    return pl.hourly_vulnerability(load_panel(spark, root))


def weather_load_sample(spark: SparkSession, root: str, buses: DataFrame | None = None) -> DataFrame:
    """Temperature-load scatter rows of the chosen buses (every metered bus by default)."""
    return pl.weather_load_sample(load_panel(spark, root), buses)


def daily_weather_load(spark: SparkSession, root: str) -> DataFrame:
    return pl.daily_weather_load(load_panel(spark, root))


def daily_ramp(spark: SparkSession, root: str) -> DataFrame:
    return pl.daily_ramp(load_panel(spark, root))


def ramp_summary(spark: SparkSession, root: str) -> DataFrame:
    return pl.ramp_summary(pl.daily_ramp(load_panel(spark, root)))


def top_ramp_series(spark: SparkSession, root: str) -> DataFrame:
    ramps = pl.daily_ramp(load_panel(spark, root))
    return pl.top_ramp_series(ramps, pl.ramp_summary(ramps))


def focus_window(spark: SparkSession, root: str, day: dt.date = PlanningParams().focus_day) -> DataFrame:
    return pl.focus_window(load_panel(spark, root), day)


def focus_totals(spark: SparkSession, root: str, day: dt.date = PlanningParams().focus_day) -> DataFrame:
    return pl.focus_totals(pl.focus_window(load_panel(spark, root), day)).select(
        "feeder_id", "ts", "phase", "net_sum_kw", "thermal_mean", "thermal_max", "temp_max", "is_heatdome"
    )


def peak_snapshot(spark: SparkSession, root: str, day: dt.date = PlanningParams().focus_day) -> DataFrame:
    """Loading of the metered buses at the focus day's evening peak. Only that hour's readings are read."""
    at = dt.datetime.combine(day, dt.time(PEAK_HOUR))
    readings = tables.meter_readings(spark, root).where((F.col("meter_ts") >= ts_lit(at)) & (F.col("meter_ts") < ts_lit(at + dt.timedelta(hours=1))))
    hour = Span(at, at)
    panel = build_panel(meters.hourly_bus_load(readings), tables.feeders(spark, root), site_hours(spark, root, hour), ratings(spark, root), hour)
    return pl.peak_snapshot(panel, day, PEAK_HOUR)


def heat_event_daily(spark: SparkSession, root: str) -> DataFrame:
    return pl.heat_event_daily(load_panel(spark, root))


def evening_profile(spark: SparkSession, root: str) -> DataFrame:
    return pl.evening_profile(load_panel(spark, root))


def feeder_summary(spark: SparkSession, root: str) -> DataFrame:
    panel = cut_lineage(load_panel(spark, root))
    aggs = pl.bus_aggregates(panel)
    return pl.feeder_summary(panel, pl.risk_tiers(aggs), pl.headroom_matrix(pl.capacity_headroom(aggs)))


def distribution_profile(spark: SparkSession, root: str) -> DataFrame:
    return pl.distribution_profile(bus_loading(spark, root))


def thermal_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return pl.thermal_quantiles_approx(load_panel(spark, root))


def panel_checks(spark: SparkSession, root: str) -> DataFrame:
    return pl.panel_checks(ts_ops.assign_split(load_panel(spark, root)))


def feeder_coincident_peak(spark: SparkSession, root: str) -> DataFrame:
    """Per feeder and day: coincident peak of the summed bus load, its hour, the sum of bus peaks
    and the diversity factor."""
    return pl.coincident_peak(load_panel(spark, root))


def bus_load_factor(spark: SparkSession, root: str) -> DataFrame:
    """Per bus: load factor (mean over peak) and hours near the peak."""
    return pl.load_factor(load_panel(spark, root))


def feeder_peak_contributors(spark: SparkSession, root: str) -> DataFrame:
    """Per feeder and day: each bus's load and share at the feeder's coincident peak hour."""
    return pl.peak_contributors(load_panel(spark, root))


# Reference SQL (DuckDB) of the planning reports, on top of the panel's reference SQL.
_STATS = PANEL_CTE + """,
agg AS (
  SELECT feeder_id, bus_name, avg(net_load_kw) AS net_mean, quantile_cont(net_load_kw, 0.95) AS net_p95,
    quantile_cont(net_load_kw, 0.99) AS net_p99, max(net_load_kw) AS net_max, stddev_samp(net_load_kw) AS net_std,
    avg(thermal_pct) AS thermal_mean, quantile_cont(thermal_pct, 0.95) AS thermal_p95,
    quantile_cont(thermal_pct, 0.99) AS thermal_p99, max(thermal_pct) AS thermal_max, avg(temp_f) AS temp_mean,
    max(temp_f) AS temp_max, count(*) FILTER (WHERE is_heatdome = 1) AS heat_hours,
    avg(net_load_kw) FILTER (WHERE is_heatdome = 1) AS heat_net_mean,
    count(*) FILTER (WHERE thermal_pct >= 5) AS hours_ge5, count(*) FILTER (WHERE thermal_pct >= 10) AS hours_ge10,
    count(*) FILTER (WHERE thermal_pct >= 20) AS hours_ge20
  FROM panel GROUP BY feeder_id, bus_name),
cap AS (
  SELECT *, CASE WHEN thermal_max > 0 THEN net_max / (thermal_max / 100) ELSE 1.5 * net_max END AS capacity_kw FROM agg),
head AS (
  SELECT *, 100 * headroom_kw / greatest(capacity_kw, 1.0) AS headroom_pct,
    CASE WHEN net_mean > 0 AND heat_hours > 0 AND heat_net_mean IS NOT NULL
         THEN 100 * (heat_net_mean - net_mean) / net_mean ELSE 0.0 END AS heat_uplift_pct
  FROM (SELECT *, CASE WHEN capacity_kw IS NOT NULL AND net_p99 IS NOT NULL
                       THEN greatest(capacity_kw - net_p99, 0.0) END AS headroom_kw FROM cap)),
tiered AS (
  SELECT *, CASE WHEN thermal_max >= 20 THEN 'DISPATCH' WHEN thermal_max >= 10 THEN 'MONITOR'
                 WHEN thermal_max >= 5 THEN 'WATCH' ELSE 'NORMAL' END AS tier FROM head),
acted AS (
  SELECT t.*, CASE
      WHEN thermal_max >= 20 AND hours_ge20 > 100 THEN 1
      WHEN thermal_max >= 20 AND heat_uplift_pct > 15 THEN 2
      WHEN thermal_max >= 10 AND coalesce(n.is_ev_bus, 0) = 1 THEN 3
      WHEN thermal_max >= 10 AND heat_uplift_pct > 10 THEN 4
      WHEN thermal_max >= 10 THEN 5
      WHEN thermal_max >= 5 AND coalesce(n.is_solar_bus, 0) = 1 AND coalesce(n.is_storage_bus, 0) <> 1 THEN 6
      WHEN thermal_max >= 5 THEN 7 ELSE 8 END AS rule_no
  FROM tiered t LEFT JOIN nodes n USING (feeder_id, bus_name)),
named AS (
  SELECT *, ['upgrade_transformer', 'demand_response', 'managed_charging', 'pre_cool', 'load_flow_study',
             'add_battery', 'flag_for_planning', 'routine'][rule_no] AS action FROM acted),
matrix AS (
  SELECT feeder_id, bus_name, capacity_kw, headroom_kw, headroom_pct, coalesce(capacity_kw > 0, false) AS has_capacity,
    CASE WHEN NOT coalesce(capacity_kw > 0, false) THEN 'P4' WHEN headroom_pct < 5 THEN 'P1' WHEN headroom_pct < 15 THEN 'P2'
         WHEN headroom_pct < 30 THEN 'P3' ELSE 'P4' END AS priority,
    CAST(row_number() OVER (PARTITION BY feeder_id ORDER BY headroom_pct ASC NULLS LAST, bus_name) AS INTEGER) AS rank
  FROM head)
"""

BUS_STATISTICS_SQL = "WITH " + _STATS + """
SELECT feeder_id, bus_name, net_mean, net_p95, net_p99, net_max, net_std, thermal_mean, thermal_p95, thermal_p99,
       thermal_max, temp_mean, temp_max, heat_hours FROM agg
"""

EXCEEDANCE_HOURS_SQL = "WITH " + _STATS + "SELECT feeder_id, bus_name, hours_ge5, hours_ge10, hours_ge20 FROM agg"

CAPACITY_HEADROOM_SQL = "WITH " + _STATS + """
SELECT feeder_id, bus_name, capacity_kw, headroom_kw, headroom_pct, heat_uplift_pct FROM head
"""

RISK_TIERS_SQL = "WITH " + _STATS + """
SELECT feeder_id, bus_name, thermal_max, tier, count(*) OVER (PARTITION BY feeder_id, tier) AS n_in_tier FROM tiered
"""

RECOMMEND_ACTIONS_SQL = "WITH " + _STATS + "SELECT feeder_id, bus_name, action, rule_no FROM named"

STRESS_INDEX_SQL = "WITH " + _STATS + """
SELECT feeder_id, bus_name,
  CAST(row_number() OVER (PARTITION BY feeder_id ORDER BY thermal_max DESC NULLS LAST, bus_name) AS INTEGER) AS rank,
  thermal_max, thermal_p99, net_max, net_p99, capacity_kw, headroom_kw, headroom_pct, hours_ge20, tier, action
FROM named
"""

HEADROOM_MATRIX_SQL = "WITH " + _STATS + "SELECT * FROM matrix"

BUS_REGISTRY_SQL = "WITH " + PANEL_CTE + """
SELECT b.feeder_id, b.bus_name,
  CASE WHEN n.is_substation = 1 THEN 'substation' WHEN n.is_reg_secondary = 1 THEN 'regulator'
       WHEN n.is_storage_bus = 1 THEN 'storage' WHEN n.is_solar_bus = 1 THEN 'solar' WHEN n.is_ev_bus = 1 THEN 'ev'
       ELSE 'standard' END AS bus_type,
  coalesce(n.x, 0.0) AS x, coalesce(n.y, 0.0) AS y, coalesce(n.kv_base, 4.16) AS kv_base,
  coalesce(n.load_kw, 0.0) AS base_load_kw
FROM (SELECT DISTINCT feeder_id, bus_name FROM panel) b LEFT JOIN nodes n USING (feeder_id, bus_name)
"""

BUS_GROUPS_SQL = "WITH " + NETWORK_CTE + """
SELECT feeder_id,
  coalesce(list_sort(list(bus_name) FILTER (WHERE is_ev_bus = 1)), []) AS ev_buses,
  coalesce(list_sort(list(bus_name) FILTER (WHERE is_solar_bus = 1)), []) AS solar_buses,
  coalesce(list_sort(list(bus_name) FILTER (WHERE is_storage_bus = 1)), []) AS storage_buses
FROM nodes GROUP BY feeder_id
"""

GROUP_PROFILE_SQL = "WITH " + PANEL_CTE + """
SELECT p.feeder_id, CASE WHEN n.is_ev_bus = 1 THEN 'ev' WHEN n.is_solar_bus = 1 THEN 'solar'
                         WHEN n.is_storage_bus = 1 THEN 'storage' ELSE 'standard' END AS bus_group,
       p.hour, avg(p.net_load_kw) AS net_mean, count(DISTINCT p.bus_name) AS n_buses
FROM panel p LEFT JOIN nodes n USING (feeder_id, bus_name) GROUP BY ALL
"""

HOURLY_VULNERABILITY_SQL = "WITH " + PANEL_CTE + """,
a AS (
  SELECT feeder_id, hour, avg(net_load_kw) FILTER (WHERE is_heatdome = 1) AS heat_mean,
    quantile_cont(net_load_kw, 0.95) FILTER (WHERE is_heatdome = 1) AS heat_p95,
    max(net_load_kw) FILTER (WHERE is_heatdome = 1) AS heat_max,
    avg(net_load_kw) FILTER (WHERE is_heatdome = 0) AS normal_mean, max(net_load_kw) FILTER (WHERE is_heatdome = 0) AS normal_max
  FROM panel GROUP BY ALL),
h AS (SELECT f.feeder_id, CAST(x.hour AS INTEGER) AS hour FROM (SELECT DISTINCT feeder_id FROM panel) f
      CROSS JOIN (SELECT unnest(range(24)) AS hour) x),
j AS (SELECT h.feeder_id, h.hour, coalesce(heat_mean, 0.0) AS heat_mean, coalesce(heat_p95, 0.0) AS heat_p95,
             coalesce(heat_max, 0.0) AS heat_max, coalesce(normal_mean, 0.0) AS normal_mean,
             coalesce(normal_max, 0.0) AS normal_max
      FROM h LEFT JOIN a USING (feeder_id, hour))
SELECT *, CASE WHEN normal_mean > 0 THEN 100 * (heat_mean - normal_mean) / normal_mean ELSE 0.0 END AS uplift_pct,
  CASE WHEN hour BETWEEN 6 AND 8 THEN 'storage_charge' WHEN hour BETWEEN 14 AND 16 THEN 'pre_cool'
       WHEN hour BETWEEN 17 AND 19 THEN 'peak_dispatch' WHEN hour BETWEEN 20 AND 21 THEN 'ev_ramp_down' END AS label
FROM j
"""

DAILY_WEATHER_LOAD_SQL = "WITH " + PANEL_CTE + """
SELECT feeder_id, date, max(temp_f) AS temp_max, avg(temp_f) AS temp_mean, max(net_load_kw) AS bus_peak_kw,
       sum(net_load_kw) AS load_sum_kwh, max(CASE WHEN is_heatdome = 1 THEN 1 ELSE 0 END) AS is_heat_day
FROM panel GROUP BY ALL
"""

_RAMP = PANEL_CTE + """,
ramps AS (
  SELECT * FROM (
    SELECT feeder_id, bus_name, date, max(net_load_kw) FILTER (WHERE hour = 12) AS load_12,
      max(net_load_kw) FILTER (WHERE hour = 18) AS load_18,
      max(net_load_kw) FILTER (WHERE hour = 18) - max(net_load_kw) FILTER (WHERE hour = 12) AS ramp_kw,
      max(is_heatdome) FILTER (WHERE hour = 18) AS is_heat_18, max(thermal_pct) FILTER (WHERE hour = 18) AS thermal_18,
      max(temp_f) FILTER (WHERE hour = 18) AS temp_18
    FROM panel WHERE hour IN (12, 18) GROUP BY ALL)
  WHERE load_12 IS NOT NULL OR load_18 IS NOT NULL),
rsum AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY feeder_id ORDER BY ramp_p95 DESC NULLS LAST, bus_name) AS INTEGER) AS rank
  FROM (SELECT feeder_id, bus_name, avg(ramp_kw) AS ramp_mean, quantile_cont(ramp_kw, 0.95) AS ramp_p95,
               max(ramp_kw) AS ramp_max, stddev_samp(ramp_kw) AS ramp_std,
               coalesce(avg(ramp_kw) FILTER (WHERE is_heat_18 = 1), 0.0) AS heat_ramp_mean
        FROM ramps WHERE ramp_kw IS NOT NULL GROUP BY ALL))
"""

DAILY_RAMP_SQL = "WITH " + _RAMP + "SELECT * FROM ramps"

RAMP_SUMMARY_SQL = "WITH " + _RAMP + "SELECT * FROM rsum"

TOP_RAMP_SERIES_SQL = "WITH " + _RAMP + """
SELECT r.feeder_id, r.bus_name, r.date, s.rank, r.ramp_kw FROM ramps r JOIN rsum s USING (feeder_id, bus_name) WHERE s.rank <= 10
"""

_FOCUS = PANEL_CTE + """,
fw AS (
  SELECT feeder_id, bus_name, ts, CASE WHEN ts < TIMESTAMP '2024-07-09 00:00:00' THEN 'lookback' ELSE 'horizon' END AS phase,
         net_load_kw, thermal_pct, temp_f, is_heatdome
  FROM panel WHERE ts >= TIMESTAMP '2024-07-08 00:00:00' AND ts < TIMESTAMP '2024-07-10 00:00:00')
"""

FOCUS_WINDOW_SQL = "WITH " + _FOCUS + "SELECT * FROM fw"

FOCUS_TOTALS_SQL = "WITH " + _FOCUS + """
SELECT feeder_id, ts, min(phase) AS phase, sum(net_load_kw) AS net_sum_kw, avg(thermal_pct) AS thermal_mean,
       max(thermal_pct) AS thermal_max, max(temp_f) AS temp_max, max(is_heatdome) AS is_heatdome
FROM fw GROUP BY ALL
"""

PEAK_SNAPSHOT_SQL = "WITH " + PANEL_CTE + """
SELECT feeder_id, bus_name,
  CAST(row_number() OVER (PARTITION BY feeder_id ORDER BY thermal_pct DESC, bus_name) AS INTEGER) AS rank,
  thermal_pct, net_load_kw,
  CASE WHEN thermal_pct >= 20 THEN 'DISPATCH' WHEN thermal_pct >= 10 THEN 'MONITOR' WHEN thermal_pct >= 5 THEN 'WATCH'
       ELSE 'NORMAL' END AS tier
FROM panel WHERE ts = TIMESTAMP '2024-07-09 18:00:00' AND thermal_pct IS NOT NULL
"""

HEAT_EVENT_DAILY_SQL = "WITH " + PANEL_CTE + """
SELECT feeder_id, date, max(temp_f) AS temp_max, max(net_load_kw) AS bus_peak_kw, avg(thermal_pct) AS thermal_mean,
       max(thermal_pct) AS thermal_max, count(DISTINCT ts) AS heat_hours
FROM panel WHERE is_heatdome = 1 GROUP BY ALL
"""

EVENING_PROFILE_SQL = "WITH " + PANEL_CTE + """,
e AS (SELECT feeder_id, hour, avg(net_load_kw) AS net_mean, quantile_cont(net_load_kw, 0.95) AS net_p95,
             avg(thermal_pct) AS thermal_mean FROM panel WHERE hour BETWEEN 17 AND 21 GROUP BY ALL),
n AS (SELECT feeder_id, avg(net_load_kw) AS noon FROM panel WHERE hour = 12 GROUP BY ALL)
SELECT e.feeder_id, e.hour, net_mean, net_p95, thermal_mean, net_mean - noon AS rise_over_noon_kw
FROM e LEFT JOIN n USING (feeder_id)
"""

PANEL_CHECKS_SQL = "WITH " + PANEL_CTE + """,
ps AS (SELECT *, CASE WHEN ts < TIMESTAMP '2024-08-04 00:00:00' THEN 'train'
                      WHEN ts < TIMESTAMP '2024-08-18 00:00:00' THEN 'val' ELSE 'test' END AS split FROM panel),
per_ts AS (SELECT feeder_id, split, ts, sum(net_load_kw) AS s FROM ps GROUP BY ALL),
pk AS (SELECT feeder_id, split, s AS feeder_peak_kw, ts AS feeder_peak_ts FROM per_ts WHERE s IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY feeder_id, split ORDER BY s DESC, ts) = 1),
b AS (SELECT feeder_id, split, count(*) AS n_rows, count(DISTINCT bus_name) AS n_buses, count(DISTINCT ts) AS n_hours,
             min(ts) AS first_ts, max(ts) AS last_ts, count(DISTINCT ts) FILTER (WHERE is_heatdome = 1) AS heat_hours,
             count(*) FILTER (WHERE net_load_kw IS NULL) AS null_net_rows FROM ps GROUP BY ALL)
SELECT b.feeder_id, b.split, n_rows, n_buses, n_hours, first_ts, last_ts, heat_hours, feeder_peak_kw, feeder_peak_ts,
       null_net_rows
FROM b LEFT JOIN pk USING (feeder_id, split)
"""

FEEDER_SUMMARY_SQL = "WITH " + _STATS + """,
fbase AS (SELECT feeder_id, count(DISTINCT bus_name) AS n_buses,
                count(DISTINCT ts) FILTER (WHERE net_load_kw IS NOT NULL) AS n_hours,
                count(DISTINCT date) FILTER (WHERE is_heatdome = 1) AS n_heat_days,
                max(net_load_kw) AS bus_peak_kw, max(temp_f) AS temp_max FROM panel GROUP BY ALL),
pd AS (SELECT feeder_id, date AS peak_day FROM panel WHERE net_load_kw IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY feeder_id ORDER BY net_load_kw DESC, date) = 1),
tc AS (SELECT feeder_id, map_from_entries(list((tier, n))) AS tier_counts
       FROM (SELECT feeder_id, tier, count(*) AS n FROM tiered GROUP BY ALL) GROUP BY ALL),
p1 AS (SELECT feeder_id, list_sort(list(bus_name) FILTER (WHERE priority = 'P1')) AS p1_buses FROM matrix GROUP BY ALL)
SELECT b.feeder_id, n_buses, n_hours, n_heat_days, peak_day, bus_peak_kw, temp_max, tier_counts,
       coalesce(p1_buses, []) AS p1_buses
FROM fbase b LEFT JOIN pd USING (feeder_id) LEFT JOIN tc USING (feeder_id) LEFT JOIN p1 USING (feeder_id)
"""

DISTRIBUTION_PROFILE_SQL = "WITH " + PANEL_CTE + """
SELECT 'thermal_pct' AS column_name, avg(thermal_pct) AS mean, quantile_cont(thermal_pct, 0.95) AS p95,
       quantile_cont(thermal_pct, 0.99) AS p99, max(thermal_pct) AS max, count(thermal_pct) AS n FROM panel
UNION ALL
SELECT 'net_load_kw', avg(net_load_kw), quantile_cont(net_load_kw, 0.95), quantile_cont(net_load_kw, 0.99),
       max(net_load_kw), count(net_load_kw) FROM panel
"""

FEEDER_COINCIDENT_PEAK_SQL = "WITH " + PANEL_CTE + """,
ph AS (SELECT feeder_id, date, ts, sum(net_load_kw) AS s FROM panel GROUP BY ALL HAVING sum(net_load_kw) IS NOT NULL),
fd AS (SELECT feeder_id, date, max(s) AS coincident_peak_kw,
              CAST(hour(arg_min(ts, (-s, ts))) AS INTEGER) AS peak_hour FROM ph GROUP BY ALL),
bd AS (SELECT feeder_id, date, sum(p) AS sum_bus_peaks_kw, count(p) AS n_buses
       FROM (SELECT feeder_id, bus_name, date, max(net_load_kw) AS p FROM panel GROUP BY ALL) GROUP BY ALL)
SELECT fd.feeder_id, fd.date, coincident_peak_kw, peak_hour, sum_bus_peaks_kw, n_buses,
       CASE WHEN coincident_peak_kw > 0 THEN sum_bus_peaks_kw / coincident_peak_kw END AS diversity_factor
FROM fd LEFT JOIN bd USING (feeder_id, date)
"""

BUS_LOAD_FACTOR_SQL = "WITH " + PANEL_CTE + """,
r AS (SELECT *, max(net_load_kw) OVER (PARTITION BY feeder_id, bus_name) AS pk FROM panel WHERE net_load_kw IS NOT NULL)
SELECT feeder_id, bus_name, avg(net_load_kw) AS mean_kw, max(net_load_kw) AS peak_kw,
       CASE WHEN max(net_load_kw) > 0 THEN avg(net_load_kw) / max(net_load_kw) END AS load_factor,
       count(*) FILTER (WHERE pk > 0 AND net_load_kw >= 0.8 * pk) AS hours_near_peak, count(*) AS n_hours
FROM r GROUP BY ALL
"""

FEEDER_PEAK_CONTRIBUTORS_SQL = "WITH " + PANEL_CTE + """,
ph AS (SELECT feeder_id, date, ts, sum(net_load_kw) AS s FROM panel GROUP BY ALL HAVING sum(net_load_kw) IS NOT NULL),
pk AS (SELECT feeder_id, date, max(s) AS coincident_peak_kw, arg_min(ts, (-s, ts)) AS ts FROM ph GROUP BY ALL)
SELECT p.feeder_id, pk.date, p.ts AS peak_ts, p.bus_name, p.net_load_kw AS load_kw, pk.coincident_peak_kw,
       CASE WHEN pk.coincident_peak_kw <> 0 THEN 100 * p.net_load_kw / pk.coincident_peak_kw END AS share_pct,
       CAST(row_number() OVER (PARTITION BY p.feeder_id, pk.date ORDER BY p.net_load_kw DESC, p.bus_name) AS INTEGER) AS rank
FROM panel p JOIN pk ON p.feeder_id = pk.feeder_id AND p.ts = pk.ts
WHERE p.net_load_kw IS NOT NULL
"""
