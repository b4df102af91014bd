"""The dense bus-by-hour panel that planning reports, features and scenarios read."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridspark.config import NetworkParams, PlanningParams, SplitParams, Span
from gridspark.functions.timeutil import add_hours, ts_lit
from gridspark.operators import timeseries as ts_ops
from gridspark.operators.network import line_ratings
from gridspark.sources import circuit, meters, tables, weather

PANEL_COLUMNS = [
    "feeder_id", "bus_name", "ts", "date", "hour", "net_load_kw", "temp_f", "is_heatdome", "rated_kw", "thermal_pct",
]


def thermal_pct(load, rated, cap: float = PlanningParams().thermal_cap_pct):
    """abs(load) as a percentage of the rating (rating floored at 1 kW), capped; null load gives null."""
    return F.when(load.isNotNull(), F.least(F.abs(load) / F.greatest(rated, F.lit(1.0)) * 100.0, F.lit(cap)))


def site_hours(spark: SparkSession, root: str, span: Span = Span()) -> DataFrame:
    """Per site and hour of the span: temperature, irradiance and the heat flag."""
    heat = ts_ops.tag_heat_events(tables.sites(spark, root), tables.heat_events(spark, root), span)
    wx = weather.ingest_weather(tables.weather_obs(spark, root), tables.sites(spark, root)).hourly
    wx = wx.select("site_id", F.col("hour_ts").alias("ts"), "temp_f", "temp_c", "ghi_wm2")
    return heat.join(wx, ["site_id", "ts"], "left")


def every_hour(hourly: DataFrame, span: Span) -> DataFrame:
    """Each metered bus at every hour of the span, without a load where it has none.

    A metered hour also yields the empty hours up to the bus's next one. So the readings are gone through
    once, and the hours are made where the bus's rows are."""
    bus = Window.partitionBy("feeder_id", "bus_name").orderBy("hour_ts")
    start, end = ts_lit(span.start), ts_lit(span.end)
    spells = hourly.select(
        "feeder_id", "bus_name", "hour_ts", "load_kw",
        F.when(F.lag("hour_ts").over(bus).isNull(), start).otherwise(F.greatest("hour_ts", start)).alias("_from"),
        F.least(add_hours(F.lead("hour_ts").over(bus), -1), end).alias("_to"),
    ).where("_from <= _to")
    hours = spells.withColumn("ts", F.explode(F.sequence("_from", "_to", F.expr("INTERVAL 1 HOUR"))))
    return hours.select("feeder_id", "bus_name", "ts", F.when(F.col("ts") == F.col("hour_ts"), F.col("load_kw")).alias("net_load_kw"))


def build_panel(
    hourly: DataFrame,
    feeders: DataFrame,
    hours: DataFrame,
    ratings: DataFrame,
    span: Span = Span(),
) -> DataFrame:
    """Metered buses times every hour, with their load, site weather, heat flag and thermal loading."""
    panel = (
        rated_buses(every_hour(hourly, span), ratings, feeders)
        .join(feeders.select("feeder_id", "site_id"), "feeder_id", "left")
        .join(hours.select("site_id", "ts", "temp_f", "is_heatdome"), ["site_id", "ts"], "left")
    )
    return panel.select(
        "feeder_id",
        "bus_name",
        "ts",
        F.to_date("ts").alias("date"),
        F.hour("ts").alias("hour"),
        "net_load_kw",
        "temp_f",
        F.coalesce("is_heatdome", F.lit(0)).alias("is_heatdome"),
        "rated_kw",
        thermal_pct(F.col("net_load_kw"), F.col("rated_kw")).alias("thermal_pct"),
        "site_id",
    )


def ratings(spark: SparkSession, root: str) -> DataFrame:
    """Bus ratings from the line records (buses on no line take the default ampacity)."""
    return line_ratings(circuit.read_lines(tables.circuit_text(spark, root)), tables.feeders(spark, root))


def metered_hours(spark: SparkSession, root: str) -> DataFrame:
    """Hourly loads dealt out by bus, to as many tasks as the readings' size asks for.

    Each hour takes many times its shuffled size where a bus's hours are sorted, so tasks made by shuffled size would outgrow memory."""
    readings = tables.meter_readings(spark, root)
    return meters.hourly_bus_load(readings).repartition(meters.bus_tasks(readings), "feeder_id", "bus_name")


def bus_loading(spark: SparkSession, root: str, span: Span = Span()) -> DataFrame:
    """The load and thermal loading of the panel's rows, for jobs that need no weather."""
    rows = rated_buses(every_hour(metered_hours(spark, root), span), ratings(spark, root), tables.feeders(spark, root))
    return rows.withColumn("thermal_pct", thermal_pct(F.col("net_load_kw"), F.col("rated_kw")))


def load_panel(spark: SparkSession, root: str, span: Span = Span(), keep_site: bool = False) -> DataFrame:
    hourly = metered_hours(spark, root)
    panel = build_panel(hourly, tables.feeders(spark, root), site_hours(spark, root, span), ratings(spark, root), span)
    return panel if keep_site else panel.drop("site_id")


def bus_hour_panel(spark: SparkSession, root: str) -> DataFrame:
    return load_panel(spark, root)


def default_rating(p: NetworkParams = NetworkParams()) -> Column:
    """Rated kW of a bus without a line, from the feeder's kv_base."""
    kv = F.coalesce("kv_base", F.lit(p.default_kv_base))
    return F.lit(p.norm_amps) * kv * F.lit(math.sqrt(3.0)) * F.lit(p.power_factor)


def rated_buses(buses: DataFrame, ratings: DataFrame, feeders: DataFrame) -> DataFrame:
    """Rows of buses with their rated_kw."""
    return (
        buses.join(ratings.select("feeder_id", "bus_name", "rated_kw"), ["feeder_id", "bus_name"], "left")
        .join(feeders.select("feeder_id", "kv_base"), "feeder_id", "left")
        .withColumn("rated_kw", F.coalesce("rated_kw", default_rating()))
        .drop("kv_base")
    )


def loading_of(spark: SparkSession, root: str, hourly: DataFrame) -> DataFrame:
    """Thermal loading of hourly bus loads against the bus ratings."""
    return rated_buses(hourly, ratings(spark, root), tables.feeders(spark, root)).select(
        "feeder_id", "bus_name", "hour_ts",
        F.greatest(thermal_pct(F.col("load_kw"), F.col("rated_kw")), F.lit(0.0)).alias("thermal_pct"),
    )


def thermal_loading(spark: SparkSession, root: str) -> DataFrame:
    """Thermal loading of each metered bus-hour against the bus rating."""
    return loading_of(spark, root, meters.hourly_bus_load(tables.meter_readings(spark, root)))


def calendar_features(spark: SparkSession, root: str) -> DataFrame:
    cols = ["year", "month", "hour", "day_of_week", "is_weekend", "is_evening", "hour_sin", "hour_cos",
            "month_sin", "month_cos"]
    df = ts_ops.calendar_features(load_panel(spark, root).drop("hour"))
    return df.select("feeder_id", "bus_name", "ts", *cols)


def lag_features(spark: SparkSession, root: str) -> DataFrame:
    df = ts_ops.lag_features(load_panel(spark, root), ["feeder_id", "bus_name"])
    return df.select("feeder_id", "bus_name", "ts", "load_lag1", "load_lag24", "load_lag168", "temp_lag1", "temp_lag24")


def rolling_load_stats(spark: SparkSession, root: str) -> DataFrame:
    df = ts_ops.rolling_stats(every_hour(metered_hours(spark, root), Span()), ["feeder_id", "bus_name"])
    return df.select("feeder_id", "bus_name", "ts", "load_roll7d_mean", "load_roll7d_std")


def assign_split(spark: SparkSession, root: str, params: SplitParams = SplitParams()) -> DataFrame:
    return ts_ops.assign_split(load_panel(spark, root), "ts", params).select("feeder_id", "bus_name", "ts", "split")


# Reference SQL (DuckDB) of the bus-hour panel and the queries that derive from it.
def _panel_cte() -> str:
    from gridspark.plans.ingest import KEPT_READINGS_CTE, WEATHER_CTE
    from gridspark.plans.network import NETWORK_CTE

    return NETWORK_CTE + "," + KEPT_READINGS_CTE + "," + WEATHER_CTE + """,
panel AS (
  SELECT b.feeder_id, b.bus_name, sp.ts, CAST(sp.ts AS DATE) AS date, CAST(hour(sp.ts) AS INTEGER) AS hour,
         h.load_kw AS net_load_kw, w.temp_c * 9 / 5 + 32 AS temp_f,
         CASE WHEN coalesce(sh.n_events, 0) > 0 THEN 1 ELSE 0 END AS is_heatdome,
         coalesce(r.rated_kw, 400.0 * coalesce(f.kv_base, 4.16) * sqrt(3.0) * 0.9) AS rated_kw,
         CASE WHEN h.load_kw IS NOT NULL THEN least(abs(h.load_kw) / greatest(
              coalesce(r.rated_kw, 400.0 * coalesce(f.kv_base, 4.16) * sqrt(3.0) * 0.9), 1.0) * 100.0, 200.0) END AS thermal_pct
  FROM (SELECT DISTINCT feeder_id, bus_name FROM hourly) b CROSS JOIN span sp
  LEFT JOIN hourly h ON h.feeder_id = b.feeder_id AND h.bus_name = b.bus_name AND h.hour_ts = sp.ts
  LEFT JOIN feeders f ON f.feeder_id = b.feeder_id
  LEFT JOIN site_wx w ON w.site_id = f.site_id AND w.hour_ts = sp.ts
  LEFT JOIN site_heat sh ON sh.site_id = f.site_id AND sh.ts = sp.ts
  LEFT JOIN ratings r ON r.feeder_id = b.feeder_id AND r.bus_name = b.bus_name)
"""


PANEL_CTE = _panel_cte()

BUS_HOUR_PANEL_SQL = "WITH " + PANEL_CTE + "SELECT * FROM panel"

THERMAL_LOADING_SQL = "WITH " + PANEL_CTE + """
SELECT h.feeder_id, h.bus_name, h.hour_ts, greatest(least(abs(h.load_kw) / greatest(
       coalesce(r.rated_kw, 400.0 * coalesce(f.kv_base, 4.16) * sqrt(3.0) * 0.9), 1.0) * 100.0, 200.0), 0.0) AS thermal_pct
FROM hourly h LEFT JOIN ratings r USING (feeder_id, bus_name) LEFT JOIN feeders f USING (feeder_id)
"""

CALENDAR_FEATURES_SQL = "WITH " + PANEL_CTE + """
SELECT feeder_id, bus_name, ts, CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
       CAST(hour(ts) AS INTEGER) AS hour, CAST(isodow(ts) - 1 AS INTEGER) AS day_of_week,
       CAST(isodow(ts) >= 6 AS INTEGER) AS is_weekend, CAST(hour(ts) BETWEEN 17 AND 21 AS INTEGER) AS is_evening,
       sin(2 * pi() * hour(ts) / 24) AS hour_sin, cos(2 * pi() * hour(ts) / 24) AS hour_cos,
       sin(2 * pi() * month(ts) / 12) AS month_sin, cos(2 * pi() * month(ts) / 12) AS month_cos
FROM panel
"""

LAG_FEATURES_SQL = "WITH " + PANEL_CTE + """,
o AS (SELECT *, row_number() OVER w AS rn, first_value(temp_f) OVER w AS t0 FROM panel
      WINDOW w AS (PARTITION BY feeder_id, bus_name ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT feeder_id, bus_name, ts,
  CASE WHEN rn <= 1 THEN net_load_kw ELSE lag(net_load_kw, 1) OVER w END AS load_lag1,
  CASE WHEN rn <= 24 THEN net_load_kw ELSE lag(net_load_kw, 24) OVER w END AS load_lag24,
  CASE WHEN rn <= 168 THEN net_load_kw ELSE lag(net_load_kw, 168) OVER w END AS load_lag168,
  CASE WHEN rn <= 1 THEN t0 ELSE lag(temp_f, 1) OVER w END AS temp_lag1,
  CASE WHEN rn <= 24 THEN t0 ELSE lag(temp_f, 24) OVER w END AS temp_lag24
FROM o WINDOW w AS (PARTITION BY feeder_id, bus_name ORDER BY ts)
"""

ROLLING_LOAD_STATS_SQL = "WITH " + PANEL_CTE + """
SELECT feeder_id, bus_name, ts, avg(net_load_kw) OVER w AS load_roll7d_mean,
  CASE WHEN count(net_load_kw) OVER w = 1 THEN 0.0 WHEN count(net_load_kw) OVER w > 1 THEN stddev_samp(net_load_kw) OVER w END
    AS load_roll7d_std
FROM panel WINDOW w AS (PARTITION BY feeder_id, bus_name ORDER BY ts ROWS BETWEEN 167 PRECEDING AND CURRENT ROW)
"""

ASSIGN_SPLIT_SQL = "WITH " + PANEL_CTE + """
SELECT feeder_id, bus_name, ts,
  CASE WHEN ts < TIMESTAMP '2024-08-04 00:00:00' THEN 'train' WHEN ts < TIMESTAMP '2024-08-18 00:00:00' THEN 'val'
       ELSE 'test' END AS split
FROM panel
"""
