"""Jobs over landed forecasts: evaluation, calibration, run selection and scenario summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.config import Span
from gridspark.operators import evaluation as ev
from gridspark.operators import scenarios as sc
from gridspark.sources import meters, tables


def _fc(spark: SparkSession, root: str) -> DataFrame:
    return tables.forecasts(spark, root)


def forecast_metrics(spark: SparkSession, root: str) -> DataFrame:
    return ev.forecast_metrics(_fc(spark, root))


def bus_errors(spark: SparkSession, root: str) -> DataFrame:
    return ev.bus_errors(_fc(spark, root))


def pinball_loss(spark: SparkSession, root: str) -> DataFrame:
    return ev.pinball_loss(_fc(spark, root))


def interval_coverage(spark: SparkSession, root: str) -> DataFrame:
    return ev.interval_coverage(_fc(spark, root))


def plausibility_penalties(spark: SparkSession, root: str) -> DataFrame:
    return ev.plausibility_penalties(_fc(spark, root))


def violation_rate(spark: SparkSession, root: str) -> DataFrame:
    return ev.violation_rate(_fc(spark, root))


def forecast_extract(spark: SparkSession, root: str) -> DataFrame:
    return ev.forecast_extract(_fc(spark, root))


def forecast_trace(spark: SparkSession, root: str, feeder_id: str | None = None, bus_name: str | None = None,
                   origin=None, target: str = "net_load_kw") -> DataFrame:
    """One bus's 24-step band; without parameters, the first quantile-model baseline trace by key."""
    fc = _fc(spark, root)
    if feeder_id is None or bus_name is None or origin is None:
        first = (
            fc.where((F.col("model") == "quantile") & (F.col("scenario") == "baseline") & (F.col("target") == target))
            .agg(F.min(F.struct("feeder_id", "bus_name", "origin")).alias("k"))
            .collect()[0]["k"]
        )
        if first is None:
            return ev.forecast_trace(fc, "", "", Span().start, target)
        feeder_id, bus_name, origin = first["feeder_id"], first["bus_name"], first["origin"]
    return ev.forecast_trace(fc, feeder_id, bus_name, origin, target)


def select_best_run(spark: SparkSession, root: str) -> DataFrame:
    return ev.select_best_run(_fc(spark, root))


def quantile_from_residuals(spark: SparkSession, root: str) -> DataFrame:
    return ev.quantile_from_residuals(_fc(spark, root))


def persistence_forecast(spark: SparkSession, root: str, span: Span = Span()) -> DataFrame:
    hourly = meters.hourly_bus_load(tables.meter_readings(spark, root))
    return ev.persistence_forecast(hourly, span.start, span.end)


def day_ahead_risk(spark: SparkSession, root: str) -> DataFrame:
    return ev.day_ahead_risk(_fc(spark, root))


def scenario_profile(spark: SparkSession, root: str) -> DataFrame:
    return sc.scenario_profile(_fc(spark, root))


def scenario_summary(spark: SparkSession, root: str) -> DataFrame:
    return sc.scenario_summary(_fc(spark, root))


def overload_alerts(spark: SparkSession, root: str, threshold_pct: float = 90.0) -> DataFrame:
    return sc.overload_alerts(sc.scenario_summary(_fc(spark, root)), threshold_pct)


def most_affected(spark: SparkSession, root: str) -> DataFrame:
    summary = sc.scenario_summary(_fc(spark, root))
    return sc.most_affected(summary, sc.overload_alerts(summary))


def scenario_headline(spark: SparkSession, root: str) -> DataFrame:
    summary = sc.scenario_summary(_fc(spark, root))
    return sc.scenario_headline(summary, sc.overload_alerts(summary))


def feeder_peak_forecast_error(spark: SparkSession, root: str) -> DataFrame:
    """Per run, scenario, feeder and origin: summed-feeder peak forecast against the actual peak
    (kW and percent) and the shift of the peak hour, the error planners alert on."""
    return ev.feeder_peak_error(_fc(spark, root))


def scenario_profile_per_bus(spark: SparkSession, root: str) -> DataFrame:
    """Step-0 scenario forecast per bus and origin beside the baseline, with the deltas."""
    return sc.bus_scenario_profile(_fc(spark, root))


# Reference SQL (DuckDB) of the forecast evaluations. Landed copies are read once.
_FC = """
fc AS (SELECT * FROM forecasts
       QUALIFY row_number() OVER (PARTITION BY run_id, scenario, feeder_id, bus_name, origin, step, target) = 1),
sc AS (SELECT *, actual - prediction AS e FROM fc WHERE prediction IS NOT NULL AND NOT isnan(prediction))
"""

FORECAST_METRICS_SQL = "WITH " + _FC + """
SELECT run_id, scenario, target, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse,
       CASE WHEN var_pop(actual) * count(*) <> 0 THEN 1 - sum(e * e) / (var_pop(actual) * count(*)) END AS r2,
       100 * avg(abs(e) / (abs(actual) + 1e-6)) AS mape, count(*) AS n
FROM sc WHERE split = 'test' GROUP BY run_id, scenario, target
"""

BUS_ERRORS_SQL = "WITH " + _FC + """,
g AS (
  SELECT run_id, feeder_id, bus_name, target, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse,
         sum(e * e) AS sse, var_pop(actual) * count(*) AS sst, max(abs(e)) AS mx
  FROM sc WHERE split = 'test' AND scenario = 'baseline' GROUP BY ALL)
SELECT run_id, feeder_id, bus_name, target, mae, rmse,
       CASE WHEN sst <> 0 THEN 1 - sse / sst WHEN mx = 0 THEN 1.0 ELSE 0.0 END AS r2,
       CAST(row_number() OVER (PARTITION BY run_id, target ORDER BY mae DESC, bus_name, feeder_id) AS INTEGER) AS rank
FROM g
"""

PINBALL_LOSS_SQL = "WITH " + _FC + """,
q AS (SELECT * FROM fc WHERE model = 'quantile' AND split = 'test'
      AND p10 IS NOT NULL AND p50 IS NOT NULL AND p90 IS NOT NULL),
l AS (
  SELECT target,
         avg(greatest((0.1 - 1) * (actual - p10), 0.1 * (actual - p10))) AS loss_p10,
         avg(greatest((0.5 - 1) * (actual - p50), 0.5 * (actual - p50))) AS loss_p50,
         avg(greatest((0.9 - 1) * (actual - p90), 0.9 * (actual - p90))) AS loss_p90
  FROM q GROUP BY target)
SELECT target, loss_p10, loss_p50, loss_p90, (loss_p10 + loss_p50 + loss_p90) / 3 AS loss_mean FROM l
"""

INTERVAL_COVERAGE_SQL = "WITH " + _FC + """
SELECT target, 100 * avg(CASE WHEN p10 <= actual AND actual <= p90 THEN 1.0 ELSE 0.0 END) AS coverage_pct,
       count(*) AS n
FROM fc WHERE model = 'quantile' AND split = 'test' AND p10 IS NOT NULL AND p90 IS NOT NULL GROUP BY target
"""

VIOLATION_RATE_SQL = "WITH " + _FC + """
SELECT 100.0 * count(*) FILTER (WHERE p50 < 0) / count(*) AS violation_pct, count(*) AS n
FROM fc WHERE model = 'quantile' AND split = 'test' AND target = 'thermal_pct' AND p50 IS NOT NULL
"""

PLAUSIBILITY_PENALTIES_SQL = "WITH " + _FC + """,
q AS (SELECT * FROM fc WHERE model = 'quantile' AND split = 'test' AND p50 IS NOT NULL),
w AS (
  SELECT target,
    greatest(p50 - 3 * abs(avg(p50) OVER (PARTITION BY run_id, scenario, feeder_id, origin, step, target)), 0) AS o,
    CASE WHEN target = 'thermal_pct' THEN greatest(-p50, 0) ELSE 0 END AS ng,
    greatest(abs(p50 - avg(p50) OVER (PARTITION BY run_id, scenario, feeder_id, bus_name, origin, target))
      - 5 * greatest(coalesce(stddev_samp(p50) OVER (PARTITION BY run_id, scenario, feeder_id, bus_name, origin, target), 0), 0.1), 0) AS s
  FROM q)
SELECT target, avg(o) AS overload, avg(ng) AS negativity, avg(s) AS spike,
       avg(o) + avg(ng) + 0.5 * avg(s) AS penalty
FROM w GROUP BY target
"""

SELECT_BEST_RUN_SQL = "WITH " + _FC + """,
l AS (SELECT run_id, target, avg(e * e) AS val_mse, min(model) AS model
      FROM sc WHERE split = 'val' AND scenario = 'baseline' GROUP BY run_id, target)
SELECT target, run_id, model, val_mse FROM l
QUALIFY row_number() OVER (PARTITION BY target ORDER BY val_mse, run_id) = 1
"""

QUANTILE_FROM_RESIDUALS_SQL = "WITH " + _FC + """,
p AS (SELECT * FROM sc WHERE model = 'point' AND scenario = 'baseline'),
r AS (SELECT feeder_id, bus_name, step, target, quantile_cont(e, 0.1) AS r10, quantile_cont(e, 0.5) AS r50,
             quantile_cont(e, 0.9) AS r90
      FROM p WHERE split = 'val' GROUP BY ALL)
SELECT t.feeder_id, t.bus_name, t.origin, t.step, t.target, t.prediction,
       t.prediction + r.r10 AS p10, t.prediction + r.r50 AS p50, t.prediction + r.r90 AS p90
FROM p t LEFT JOIN r USING (feeder_id, bus_name, step, target) WHERE t.split = 'test'
"""

_POINT = _FC + """,
pt AS (SELECT *, CASE WHEN target = 'net_load_kw' THEN prediction END AS load,
              CASE WHEN target = 'thermal_pct' THEN prediction END AS thermal
       FROM sc WHERE model = 'point'),
summary AS (
  SELECT s.feeder_id, s.bus_name, s.scenario, s.avg_load_kw, s.peak_load_kw, s.peak_thermal_pct,
         s.avg_load_kw - b.avg_load_kw AS delta_avg_kw, s.peak_load_kw - b.peak_load_kw AS delta_peak_kw
  FROM (SELECT feeder_id, bus_name, scenario, avg(load) AS avg_load_kw, max(load) AS peak_load_kw,
               max(thermal) AS peak_thermal_pct FROM pt GROUP BY ALL) s
  LEFT JOIN (SELECT feeder_id, bus_name, avg(load) AS avg_load_kw, max(load) AS peak_load_kw
             FROM pt WHERE scenario = 'baseline' GROUP BY ALL) b USING (feeder_id, bus_name)),
alerts AS (
  SELECT s.feeder_id, s.bus_name, s.scenario, s.peak_thermal_pct, b.peak_thermal_pct AS base_peak_thermal_pct,
         s.delta_peak_kw
  FROM summary s LEFT JOIN (SELECT feeder_id, bus_name, peak_thermal_pct FROM summary WHERE scenario = 'baseline') b
    USING (feeder_id, bus_name)
  WHERE s.scenario <> 'baseline' AND s.peak_thermal_pct >= 90)
"""

SCENARIO_SUMMARY_SQL = "WITH " + _POINT + "SELECT * FROM summary"

OVERLOAD_ALERTS_SQL = "WITH " + _POINT + "SELECT * FROM alerts"

SCENARIO_PROFILE_SQL = "WITH " + _POINT + """,
per AS (SELECT feeder_id, scenario, origin, sum(load) AS total_load_kw, avg(thermal) AS mean_thermal_pct
        FROM pt WHERE step = 0 GROUP BY ALL)
SELECT p.feeder_id, p.scenario, p.origin,
       CAST(row_number() OVER (PARTITION BY p.feeder_id, p.scenario ORDER BY p.origin) - 1 AS INTEGER) AS hour_offset,
       p.total_load_kw, b.total_load_kw AS base_total_load_kw, p.total_load_kw - b.total_load_kw AS delta_load_kw,
       p.mean_thermal_pct, b.mean_thermal_pct AS base_mean_thermal_pct
FROM per p LEFT JOIN (SELECT * FROM per WHERE scenario = 'baseline') b USING (feeder_id, origin)
"""

MOST_AFFECTED_SQL = "WITH " + _POINT + """,
top AS (
  SELECT feeder_id, scenario, bus_name, peak_thermal_pct AS value,
         row_number() OVER (PARTITION BY feeder_id ORDER BY peak_thermal_pct DESC, bus_name) AS rank
  FROM summary WHERE scenario = 'heat' AND peak_thermal_pct IS NOT NULL
  UNION ALL
  SELECT feeder_id, scenario, bus_name, delta_peak_kw AS value,
         row_number() OVER (PARTITION BY feeder_id ORDER BY delta_peak_kw DESC, bus_name) AS rank
  FROM summary WHERE scenario = 'ev' AND delta_peak_kw IS NOT NULL)
SELECT t.feeder_id, t.scenario, CAST(t.rank AS INTEGER) AS rank, t.bus_name, t.value,
       a.bus_name IS NOT NULL AS alerted
FROM top t LEFT JOIN alerts a USING (feeder_id, bus_name, scenario) WHERE t.rank <= 20
"""

SCENARIO_HEADLINE_SQL = "WITH " + _POINT + """,
m AS (SELECT feeder_id, scenario, avg(delta_avg_kw) AS mean_delta_avg_kw, avg(delta_peak_kw) AS mean_delta_peak_kw
      FROM summary WHERE scenario <> 'baseline' GROUP BY ALL),
h AS (SELECT feeder_id, bus_name, peak_thermal_pct AS heat_peak FROM summary WHERE scenario = 'heat'),
f AS (SELECT a.feeder_id, a.scenario, count(*) AS n_alerts,
             list(a.bus_name ORDER BY h.heat_peak DESC NULLS LAST, a.bus_name) AS names
      FROM alerts a LEFT JOIN h USING (feeder_id, bus_name) GROUP BY ALL)
SELECT m.feeder_id, m.scenario, m.mean_delta_avg_kw, m.mean_delta_peak_kw, coalesce(f.n_alerts, 0) AS n_alerts,
       coalesce(f.names[1:3], []) AS first_alerts
FROM m LEFT JOIN f USING (feeder_id, scenario)
"""

PERSISTENCE_FORECAST_SQL = """
WITH kept AS (
  SELECT feeder_id, lower(trim(bus_name)) AS bus_name, meter_ts, kw
  FROM meter_readings WHERE kw IS NOT NULL AND NOT isnan(kw) AND kw <> -9999.0
  QUALIFY row_number() OVER (PARTITION BY meter_id, meter_ts ORDER BY received_at DESC, reading_id DESC) = 1),
h AS (SELECT feeder_id, bus_name, date_trunc('hour', meter_ts) AS hour_ts, avg(kw) AS load_kw FROM kept GROUP BY ALL)
SELECT a.feeder_id, a.bus_name, date_trunc('day', a.hour_ts) AS origin, CAST(hour(a.hour_ts) AS INTEGER) AS step,
       a.load_kw AS actual, b.load_kw AS prediction
FROM h a JOIN h b ON a.feeder_id = b.feeder_id AND a.bus_name = b.bus_name AND b.hour_ts = a.hour_ts - INTERVAL 24 HOUR
WHERE a.hour_ts BETWEEN TIMESTAMP '2024-06-01 00:00:00' AND TIMESTAMP '2024-08-31 23:00:00'
"""

FEEDER_PEAK_FORECAST_ERROR_SQL = "WITH " + _FC + """,
st AS (SELECT run_id, model, scenario, split, feeder_id, origin, step, sum(actual) AS a, sum(prediction) AS p,
              count(*) AS n
       FROM sc WHERE target = 'net_load_kw' AND actual IS NOT NULL AND NOT isnan(actual) GROUP BY ALL),
mx AS (SELECT *, max(a) OVER w AS amax, max(p) OVER w AS pmax
       FROM st WINDOW w AS (PARTITION BY run_id, model, scenario, split, feeder_id, origin))
SELECT run_id, model, scenario, split, feeder_id, origin, amax AS actual_peak_kw, pmax AS predicted_peak_kw,
       pmax - amax AS peak_error_kw, CASE WHEN amax <> 0 THEN 100 * (pmax - amax) / abs(amax) END AS peak_error_pct,
       min(step) FILTER (WHERE a = amax) AS actual_peak_step, min(step) FILTER (WHERE p = pmax) AS predicted_peak_step,
       min(step) FILTER (WHERE p = pmax) - min(step) FILTER (WHERE a = amax) AS peak_step_shift,
       count(*) AS n_steps, max(n) AS n_buses
FROM mx GROUP BY run_id, model, scenario, split, feeder_id, origin, amax, pmax
"""

SCENARIO_PROFILE_PER_BUS_SQL = "WITH " + _POINT + """,
per AS (SELECT feeder_id, bus_name, origin, scenario, avg(load) AS load_kw, avg(thermal) AS thermal_pct
        FROM pt WHERE step = 0 GROUP BY ALL)
SELECT p.feeder_id, p.bus_name, p.scenario, p.origin, p.load_kw, b.load_kw AS base_load_kw,
       p.load_kw - b.load_kw AS delta_load_kw, p.thermal_pct, b.thermal_pct AS base_thermal_pct,
       p.thermal_pct - b.thermal_pct AS delta_thermal_pct
FROM per p LEFT JOIN (SELECT * FROM per WHERE scenario = 'baseline') b USING (feeder_id, bus_name, origin)
"""

DAY_AHEAD_RISK_SQL = """
WITH f AS (
  SELECT DISTINCT ON (run_id, scenario, feeder_id, bus_name, origin, step) *, list_sort([p10, p50, p90]) AS q
  FROM forecasts WHERE model = 'quantile' AND target = 'thermal_pct' AND NOT isnan(p10) AND NOT isnan(p50) AND NOT isnan(p90)),
d AS (
  SELECT run_id, scenario, feeder_id, bus_name, origin, count(*) AS n_steps, max(q[1]) AS max_p10, max(q[2]) AS max_p50,
    max(q[3]) AS max_p90, max(actual) FILTER (WHERE NOT isnan(actual)) AS max_actual,
    origin + INTERVAL 1 HOUR * arg_min(step, (-q[2], step)) AS peak_ts
  FROM f GROUP BY run_id, scenario, feeder_id, bus_name, origin),
l AS (SELECT *, [CASE WHEN m >= 20 THEN 4 WHEN m >= 10 THEN 3 WHEN m >= 5 THEN 2 ELSE 1 END
                 FOR m IN [max_p10, max_p50, max_p90, max_actual]] AS t,
             ['NORMAL', 'WATCH', 'MONITOR', 'DISPATCH'] AS n FROM d)
SELECT run_id, scenario, feeder_id, bus_name, origin, n_steps, max_p10, max_p50, max_p90, max_actual, peak_ts,
       n[t[1]] AS tier_sure, n[t[2]] AS tier_likely, n[t[3]] AS tier_possible, n[t[4]] AS tier_actual, t[4] > t[3] AS missed
FROM l
"""
