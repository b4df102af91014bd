"""Ingest jobs: landed meter readings, station weather and system-demand pages."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridspark.config import Span
from gridspark.operators import timeseries as ts_ops
from gridspark.session import run_folder
from gridspark.sources import demand, meters, tables, weather


def ingest_meter_readings(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Current valid readings, one per meter and interval. Writes the cleaned
    table, the quarantined rows with their reason and the run counts."""
    run = meters.ingest_meter_readings(tables.meter_readings(spark, root), tables.feeders(spark, root))
    cleaned = run.cleaned.select(*meters.CLEAN_COLUMNS, "is_corrected")
    out_dir = out_dir or run_folder(spark, "ingest_meter_readings")
    cleaned.write.mode("overwrite").partitionBy("feeder_id").parquet(os.path.join(out_dir, "cleaned"))
    run.quarantine.write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine"))
    run.counts.coalesce(1).write.mode("overwrite").json(os.path.join(out_dir, "counts"))
    return spark.read.schema(cleaned.schema).parquet(os.path.join(out_dir, "cleaned")).select(*meters.CLEAN_COLUMNS, "is_corrected")


def hourly_bus_load(spark: SparkSession, root: str) -> DataFrame:
    return meters.hourly_bus_load(tables.meter_readings(spark, root))


def meter_data_quality(spark: SparkSession, root: str) -> DataFrame:
    return meters.meter_data_quality(tables.meter_readings(spark, root))


def hourly_spine(spark: SparkSession, root: str, span: Span = Span()) -> DataFrame:
    """Every metered bus paired with every hour of the span."""
    buses = hourly_bus_load(spark, root).select("feeder_id", "bus_name").distinct()
    return ts_ops.hourly_spine(buses, span)


def densify_bus_load(spark: SparkSession, root: str) -> DataFrame:
    tasks = meters.bus_tasks(tables.meter_readings(spark, root))
    return ts_ops.densify(hourly_bus_load(spark, root), "feeder_id", "bus_name", "hour_ts", "load_kw", tasks)


def read_weather_obs(spark: SparkSession, root: str) -> DataFrame:
    return weather.read_weather_obs(tables.weather_obs(spark, root))


def resample_weather_hourly(spark: SparkSession, root: str) -> DataFrame:
    return weather.resample_weather_hourly(read_weather_obs(spark, root))


def ingest_weather(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Hourly temperature and irradiance per site; writes it and the quarantine to out_dir,
    or to a folder of this run."""
    run = weather.ingest_weather(tables.weather_obs(spark, root), tables.sites(spark, root))
    out_dir = out_dir or run_folder(spark, "ingest_weather")
    run.hourly.write.mode("overwrite").parquet(os.path.join(out_dir, "hourly_weather"))
    run.quarantine.write.mode("overwrite").parquet(os.path.join(out_dir, "weather_quarantine"))
    return spark.read.parquet(os.path.join(out_dir, "hourly_weather"))


def weather_gap_fill(spark: SparkSession, root: str, span: Span = Span()) -> DataFrame:
    """Hourly temperature for every site and hour of the span: observed hours as ingested,
    inner gaps interpolated linearly in time, the ends held at the nearest observation, with
    each site's share of observed hours. A site's series is bounded by the span, so the
    per-site windows stay small however many sites the fleet has."""
    sites = tables.sites(spark, root).select("site_id").distinct()
    spine = ts_ops.hourly_spine(sites, span, ts_col="hour_ts")
    known = ingest_weather(spark, root).select("site_id", "hour_ts", "temp_c")
    filled = ts_ops.interpolate_time(spine.join(known, ["site_id", "hour_ts"], "left"), ["site_id"], "hour_ts", "temp_c")
    share = F.avg(F.col("is_observed").cast("double")).over(Window.partitionBy("site_id"))
    return filled.select(
        "site_id", "hour_ts", "temp_c", weather.to_fahrenheit(F.col("temp_c")).alias("temp_f"), "is_observed",
        share.alias("observed_share"),
    )


def read_system_demand(spark: SparkSession, root: str) -> DataFrame:
    return demand.read_system_demand(tables.demand_pages(spark, root)).select(
        "page_id", "region_id", "hour_ts", "respondent", "system_demand_mw"
    )


def ingest_system_demand(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """One system-demand value per region and hour; writes it and the counts to out_dir,
    or to a folder of this run."""
    run = demand.ingest_system_demand(tables.demand_pages(spark, root))
    out_dir = out_dir or run_folder(spark, "ingest_system_demand")
    run.hourly.write.mode("overwrite").parquet(os.path.join(out_dir, "hourly_demand"))
    run.counts.coalesce(1).write.mode("overwrite").json(os.path.join(out_dir, "demand_counts"))
    return spark.read.parquet(os.path.join(out_dir, "hourly_demand"))


def interpolate_system_demand(spark: SparkSession, root: str, span: Span = Span()) -> DataFrame:
    """Gap-free hourly demand for every region of the sites table over the span."""
    regions = tables.sites(spark, root).select(F.col("demand_region").alias("region_id")).distinct()
    spine = ts_ops.hourly_spine(regions, span, ts_col="hour_ts")
    known = ingest_system_demand(spark, root)
    series = spine.join(known, ["region_id", "hour_ts"], "left")
    return ts_ops.interpolate_time(series, ["region_id"], "hour_ts", "system_demand_mw").select(
        "region_id", "hour_ts", "system_demand_mw", "is_observed"
    )


def peak_normalize_demand(spark: SparkSession, root: str) -> DataFrame:
    df = interpolate_system_demand(spark, root)
    return ts_ops.peak_normalize(df, "system_demand_mw", ["region_id"], "demand_norm").select(
        "region_id", "hour_ts", "system_demand_mw", "demand_norm"
    )


def tag_heat_events(spark: SparkSession, root: str) -> DataFrame:
    return ts_ops.tag_heat_events(tables.sites(spark, root), tables.heat_events(spark, root))


# Reference SQL (DuckDB) of the ingest jobs.
KEPT_READINGS_CTE = """
kept AS (
  SELECT meter_id, meter_ts, feeder_id, lower(regexp_replace(bus_name, '^\\s+|\\s+$', '', 'g')) AS bus_name,
         interval_min, kw, kvar, upper(quality) AS quality, received_at, reading_id
  FROM meter_readings WHERE kw IS NOT NULL AND NOT isnan(kw) AND kw <> -9999.0
  QUALIFY row_number() OVER (PARTITION BY meter_id, meter_ts ORDER BY received_at DESC, reading_id DESC) = 1),
hourly AS (
  SELECT feeder_id, bus_name, date_trunc('hour', meter_ts) AS hour_ts, avg(kw) AS load_kw, avg(kvar) AS kvar,
         count(*) AS n_readings
  FROM kept GROUP BY ALL)
"""

WEATHER_CTE = """
obs AS (
  SELECT obs_id, station_id, try_strptime(obs_date, '%Y-%m-%dT%H:%M:%S') AS obs_ts, report_type, ghi_wm2,
    CASE WHEN regexp_matches(tmp, '^([+-])(\\d{4}),(.*)$') AND regexp_extract(tmp, '^([+-])(\\d{4}),(.*)$', 2) <> '9999'
         THEN (CASE WHEN regexp_extract(tmp, '^([+-])(\\d{4}),(.*)$', 1) = '-' THEN -1 ELSE 1 END)
              * CAST(regexp_extract(tmp, '^([+-])(\\d{4}),(.*)$', 2) AS DOUBLE) / 10.0 END AS temp_c,
    CASE WHEN contains(tmp, ',') THEN regexp_extract(tmp, ',(.*)$', 1) END AS quality
  FROM (SELECT DISTINCT ON (obs_id) * FROM weather_obs)),
site_wx AS (
  SELECT s.site_id, date_trunc('hour', o.obs_ts) AS hour_ts, avg(o.temp_c) FILTER (WHERE o.temp_c IS NOT NULL) AS temp_c,
         avg(o.ghi_wm2) AS ghi_wm2, count(*) FILTER (WHERE o.temp_c IS NOT NULL) AS n_obs
  FROM obs o JOIN sites s ON o.station_id = s.station_id WHERE o.obs_ts IS NOT NULL
  GROUP BY ALL HAVING count(*) FILTER (WHERE o.temp_c IS NOT NULL) > 0),
span AS (SELECT unnest(generate_series(TIMESTAMP '2024-06-01 00:00:00', TIMESTAMP '2024-08-31 23:00:00', INTERVAL 1 HOUR)) AS ts),
site_heat AS (
  SELECT s.site_id, sp.ts, CAST(count(e.event_id) AS INTEGER) AS n_events
  FROM sites s CROSS JOIN span sp LEFT JOIN heat_events e ON e.site_id = s.site_id AND e.start_ts <= sp.ts AND sp.ts <= e.end_ts
  GROUP BY ALL)
"""

HOURLY_BUS_LOAD_SQL = "WITH " + KEPT_READINGS_CTE + "SELECT * FROM hourly"

HOURLY_SPINE_SQL = "WITH " + KEPT_READINGS_CTE + """,
span AS (SELECT unnest(generate_series(TIMESTAMP '2024-06-01 00:00:00', TIMESTAMP '2024-08-31 23:00:00', INTERVAL 1 HOUR)) AS ts)
SELECT b.feeder_id, b.bus_name, s.ts FROM (SELECT DISTINCT feeder_id, bus_name FROM hourly) b CROSS JOIN span s
"""

INGEST_METER_READINGS_SQL = """
SELECT meter_id, meter_ts, feeder_id, bus_name, interval_min, kw, kvar, quality, received_at, quality = 'COR' AS is_corrected
FROM (
  SELECT r.meter_id, r.meter_ts, r.feeder_id, lower(regexp_replace(r.bus_name, '^\\s+|\\s+$', '', 'g')) AS bus_name,
         r.interval_min, r.kw, r.kvar, upper(r.quality) AS quality, r.received_at, r.reading_id
  FROM meter_readings r SEMI JOIN feeders f ON r.feeder_id = f.feeder_id
  WHERE r.kw IS NOT NULL AND NOT isnan(r.kw) AND r.kw <> -9999.0
  QUALIFY row_number() OVER (PARTITION BY r.meter_id, r.meter_ts ORDER BY r.received_at DESC, r.reading_id DESC) = 1)
"""

METER_DATA_QUALITY_SQL = """
WITH mi AS (
  SELECT meter_id, interval_min FROM (SELECT meter_id, interval_min, count(*) AS n FROM meter_readings GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY meter_id ORDER BY n DESC, interval_min) = 1),
st AS (
  SELECT meter_id, min(feeder_id) AS feeder_id, count(DISTINCT meter_ts) AS distinct_intervals,
         count(*) - count(DISTINCT reading_id) AS repeats, count(*) FILTER (WHERE upper(quality) = 'COR') AS corrections,
         count(*) FILTER (WHERE kw IS NULL OR isnan(kw) OR kw = -9999.0) AS invalid,
         count(*) FILTER (WHERE received_at > meter_ts + INTERVAL 24 HOUR) AS late
  FROM meter_readings GROUP BY meter_id)
SELECT st.meter_id, feeder_id, mi.interval_min, CAST(2208 * 60 / mi.interval_min AS BIGINT) AS expected,
       distinct_intervals, repeats, corrections, invalid, late,
       100.0 * distinct_intervals / CAST(2208 * 60 / mi.interval_min AS BIGINT) AS coverage_pct
FROM st JOIN mi USING (meter_id)
"""

READ_WEATHER_OBS_SQL = "WITH " + WEATHER_CTE + """
SELECT obs_id, station_id, obs_ts, report_type, temp_c, temp_c * 9 / 5 + 32 AS temp_f, quality, ghi_wm2 FROM obs
"""

RESAMPLE_WEATHER_HOURLY_SQL = "WITH " + WEATHER_CTE + """
SELECT station_id, date_trunc('hour', obs_ts) AS hour_ts, avg(temp_c) AS temp_c, count(DISTINCT obs_id) AS n_obs
FROM obs WHERE temp_c IS NOT NULL AND obs_ts IS NOT NULL GROUP BY ALL
"""

INGEST_WEATHER_SQL = "WITH " + WEATHER_CTE + """
SELECT site_id, hour_ts, temp_c, temp_c * 9 / 5 + 32 AS temp_f, ghi_wm2, n_obs FROM site_wx
"""

TAG_HEAT_EVENTS_SQL = "WITH " + WEATHER_CTE + """
SELECT site_id, ts, CASE WHEN n_events > 0 THEN 1 ELSE 0 END AS is_heatdome, n_events FROM site_heat
"""

DEMAND_CTE = """
rec AS (
  SELECT page_id, region_id, fetched_at, unnest(from_json(body,
    '{"response":{"data":[{"period":"VARCHAR","respondent":"VARCHAR","value":"VARCHAR"}]}}').response.data) AS r
  FROM demand_pages),
flat AS (SELECT page_id, region_id, fetched_at, try_strptime(r.period, '%Y-%m-%dT%H') AS hour_ts,
                r.respondent AS respondent, TRY_CAST(r.value AS DOUBLE) AS system_demand_mw FROM rec),
hourly AS (SELECT region_id, hour_ts, system_demand_mw FROM flat WHERE hour_ts IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY region_id, hour_ts ORDER BY fetched_at DESC, page_id DESC) = 1)
"""

READ_SYSTEM_DEMAND_SQL = "WITH " + DEMAND_CTE + "SELECT page_id, region_id, hour_ts, respondent, system_demand_mw FROM flat"

INGEST_SYSTEM_DEMAND_SQL = "WITH " + DEMAND_CTE + "SELECT * FROM hourly"

INTERPOLATE_SYSTEM_DEMAND_SQL = "WITH " + DEMAND_CTE + """,
span AS (SELECT unnest(generate_series(TIMESTAMP '2024-06-01 00:00:00', TIMESTAMP '2024-08-31 23:00:00', INTERVAL 1 HOUR)) AS hour_ts),
g AS (SELECT r.region_id, s.hour_ts, h.system_demand_mw AS v
      FROM (SELECT DISTINCT demand_region AS region_id FROM sites) r CROSS JOIN span s
      LEFT JOIN hourly h ON h.region_id = r.region_id AND h.hour_ts = s.hour_ts),
pn AS (SELECT *,
  last_value(CASE WHEN v IS NOT NULL THEN hour_ts END IGNORE NULLS) OVER (PARTITION BY region_id ORDER BY hour_ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pt,
  last_value(v IGNORE NULLS) OVER (PARTITION BY region_id ORDER BY hour_ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv,
  first_value(CASE WHEN v IS NOT NULL THEN hour_ts END IGNORE NULLS) OVER (PARTITION BY region_id ORDER BY hour_ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nt,
  first_value(v IGNORE NULLS) OVER (PARTITION BY region_id ORDER BY hour_ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nv
  FROM g)
SELECT region_id, hour_ts,
  CASE WHEN v IS NOT NULL THEN v WHEN pt IS NULL THEN nv WHEN nt IS NULL THEN pv
       ELSE pv + (nv - pv) * (epoch(hour_ts) - epoch(pt)) / (epoch(nt) - epoch(pt)) END AS system_demand_mw,
  v IS NOT NULL AS is_observed
FROM pn
"""

WEATHER_GAP_FILL_SQL = "WITH " + WEATHER_CTE + """,
g AS (SELECT st.site_id, sp.ts AS hour_ts, w.temp_c AS v
      FROM (SELECT DISTINCT site_id FROM sites) st CROSS JOIN span sp
      LEFT JOIN site_wx w ON w.site_id = st.site_id AND w.hour_ts = sp.ts),
pn AS (SELECT *,
  last_value(CASE WHEN v IS NOT NULL THEN hour_ts END IGNORE NULLS) OVER (PARTITION BY site_id ORDER BY hour_ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pt,
  last_value(v IGNORE NULLS) OVER (PARTITION BY site_id ORDER BY hour_ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv,
  first_value(CASE WHEN v IS NOT NULL THEN hour_ts END IGNORE NULLS) OVER (PARTITION BY site_id ORDER BY hour_ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nt,
  first_value(v IGNORE NULLS) OVER (PARTITION BY site_id ORDER BY hour_ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nv
  FROM g),
f AS (SELECT site_id, hour_ts,
  CASE WHEN v IS NOT NULL THEN v WHEN pt IS NULL THEN nv WHEN nt IS NULL THEN pv
       ELSE pv + (nv - pv) * (epoch(hour_ts) - epoch(pt)) / (epoch(nt) - epoch(pt)) END AS temp_c,
  v IS NOT NULL AS is_observed FROM pn)
SELECT site_id, hour_ts, temp_c, temp_c * 9 / 5 + 32 AS temp_f, is_observed,
       avg(CAST(is_observed AS DOUBLE)) OVER (PARTITION BY site_id) AS observed_share
FROM f
"""
