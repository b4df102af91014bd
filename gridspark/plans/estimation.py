"""Estimation jobs: site-hour factors, per-bus estimated load and the wide bus-by-hour fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridspark.config import EstimationParams, SplitParams, Span
from gridspark.functions.timeutil import hour_sequence
from gridspark.operators import estimation as est
from gridspark.operators import timeseries as ts_ops
from gridspark.plans import ingest
from gridspark.plans.network import Network, load_network
from gridspark.plans.panel import rated_buses, site_hours, thermal_pct
from gridspark.sources import meters, tables


def _site_hours(spark: SparkSession, root: str, span: Span = Span()) -> DataFrame:
    return site_hours(spark, root, span)


def impute_irradiance(spark: SparkSession, root: str) -> DataFrame:
    df = est.impute_irradiance(_site_hours(spark, root), tables.sites(spark, root))
    return df.select("site_id", "ts", "clear_sky_wm2", "ghi_filled", "is_observed", "share_observed")


def pv_output(spark: SparkSession, root: str) -> DataFrame:
    df = est.pv_output(est.impute_irradiance(_site_hours(spark, root), tables.sites(spark, root)))
    return df.select("site_id", "ts", "pv_output_kw")


def load_multiplier(spark: SparkSession, root: str) -> DataFrame:
    df = est.load_multiplier(_site_hours(spark, root), tables.load_shapes(spark, root))
    return df.select("site_id", "ts", "load_mult", "temp_x_load_mult")


def ev_load(spark: SparkSession, root: str, span: Span = Span()) -> DataFrame:
    hours = spark.range(1).select(F.explode(hour_sequence(span.start, span.end)).alias("ts"))
    df = est.ev_load(hours, tables.load_shapes(spark, root))
    return df.select("ts", "ev_charging_kw", "ev_load_2030_kw", "ev_load_2035_kw")


def storage_schedule(spark: SparkSession, root: str) -> DataFrame:
    df = est.storage_schedule(est.impute_irradiance(_site_hours(spark, root), tables.sites(spark, root)))
    return df.select("site_id", "ts", "storage_net_kw")


def heat_multiplier(spark: SparkSession, root: str) -> DataFrame:
    return est.heat_multiplier(_site_hours(spark, root)).select("site_id", "ts", "heat_scenario_mult")


def site_factors(spark: SparkSession, root: str, span: Span = Span()) -> DataFrame:
    return est.site_factors(_site_hours(spark, root, span), tables.sites(spark, root), tables.load_shapes(spark, root))


def estimated_panel(spark: SparkSession, root: str, span: Span = Span(), params: EstimationParams = EstimationParams(),
                    network: Network | None = None) -> DataFrame:
    network = network or load_network(spark, root)
    hourly = meters.hourly_bus_load(tables.meter_readings(spark, root))
    panel = est.estimate_bus_load(
        network.nodes, tables.feeders(spark, root), site_factors(spark, root, span), hourly,
        hour_sequence(span.start, span.end),
    )
    return est.scenario_columns(panel, params)


ESTIMATE_COLUMNS = [
    "feeder_id", "bus_name", "ts", "load_kw", "pv_output_kw", "ev_charging_kw", "storage_net_kw", "metered_kw",
    "is_metered", "net_load_kw",
]


def estimate_bus_load(spark: SparkSession, root: str) -> DataFrame:
    return estimated_panel(spark, root).select(*ESTIMATE_COLUMNS)


def scenario_columns(spark: SparkSession, root: str) -> DataFrame:
    return estimated_panel(spark, root).select(
        "feeder_id", "bus_name", "ts", "net_load_kw", "ev_charging_kw", "ev_load_2030_kw", "ev_load_2035_kw",
        "heat_scenario_mult", "storage_net_kw", "net_load_2030_kw", "net_load_heatdome_kw",
    )


def load_decomposition(spark: SparkSession, root: str) -> DataFrame:
    return est.load_decomposition(estimated_panel(spark, root))


def build_bus_panel(spark: SparkSession, root: str, span: Span = Span(), split: SplitParams = SplitParams(),
                    out_dir: str | None = None) -> DataFrame:
    """The wide hourly fact table of every bus: load components, weather, heat flags, system
    demand, calendar, lags, rolling statistics, thermal loading and split; optionally written
    as Parquet partitioned by split and feeder."""
    network = load_network(spark, root)
    panel = estimated_panel(spark, root, span, network=network)
    demand = ingest.peak_normalize_demand(spark, root).select(
        F.col("region_id").alias("demand_region"), F.col("hour_ts").alias("ts"),
        F.col("system_demand_mw"), F.col("demand_norm").alias("system_demand_mw_norm"),
    )
    region = tables.sites(spark, root).select("site_id", "demand_region")
    j = (
        panel.join(region, "site_id", "left")
        .join(demand, ["demand_region", "ts"], "left")
        .transform(rated_buses, network.ratings, tables.feeders(spark, root))
        .join(network.nodes.select("feeder_id", "bus_name", "bus_id"), ["feeder_id", "bus_name"], "left")
        .withColumn("thermal_pct", thermal_pct(F.col("net_load_kw"), F.col("rated_kw")))
    )
    j = ts_ops.calendar_features(j)
    j = j.withColumn("is_duck_curve_window", F.col("is_evening"))
    j = ts_ops.lag_features(j, ["feeder_id", "bus_name"], "ts", "net_load_kw", "temp_f")
    w = Window.partitionBy("feeder_id", "bus_name").orderBy("ts")
    j = j.withColumn(
        "system_demand_lag24_mw",
        F.when(F.row_number().over(w) <= 24, F.first("system_demand_mw").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .otherwise(F.lag("system_demand_mw", 24).over(w)),
    )
    j = ts_ops.rolling_stats(j, ["feeder_id", "bus_name"], "ts", "net_load_kw")
    j = ts_ops.assign_split(j, "ts", split)
    cols = [
        "feeder_id", "bus_name", "bus_id", "ts", "year", "hour", "month", "day_of_week", "is_weekend",
        "hour_sin", "hour_cos", "month_sin", "month_cos", "temp_f", "temp_lag1", "temp_lag24", "ghi_filled",
        "clearsky_ratio", "pv_output_kw", "load_kw", "load_lag1", "load_lag24", "load_lag168", "load_roll7d_mean",
        "load_roll7d_std", "ev_charging_kw", "ev_load_2030_kw", "ev_load_2035_kw", "storage_net_kw",
        "system_demand_mw", "system_demand_mw_norm", "system_demand_lag24_mw", "is_heatdome", "heat_scenario_mult",
        "is_duck_curve_window", "temp_x_load_mult", "metered_kw", "is_metered", "net_load_kw",
        "net_load_heatdome_kw", "net_load_2030_kw", "rated_kw", "thermal_pct", "is_solar_bus", "is_ev_bus",
        "is_storage_bus", "is_substation", "is_reg_secondary", "split",
    ]
    out = j.select(*cols).withColumnRenamed("ghi_filled", "ghi_wm2")
    if out_dir:
        out.write.mode("overwrite").partitionBy("split", "feeder_id").parquet(out_dir)
        return spark.read.parquet(out_dir)
    return out
