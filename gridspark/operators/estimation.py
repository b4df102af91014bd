"""Hourly load, solar, EV and storage estimates for buses without (or beside) meters.

Shared hourly factors are computed once per site and hour (weather, multipliers, solar
output, storage schedule, heat multiplier) and only then fanned out to buses by an
equi-join on (site_id, ts); the site-hour table is small relative to the bus panel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridspark.config import EstimationParams
from gridspark.functions.quantiles import exact_quantiles
from gridspark.functions.solar import clear_sky_ghi, pv_kw
from gridspark.session import cut_lineage


def shape_lookup(shapes: DataFrame, profile: str) -> DataFrame:
    """(hour, factor) of one daily shape; the shape table is fixed at 24 rows per profile."""
    return F.broadcast(shapes.where(F.col("profile") == profile).select("hour", "factor"))


def impute_irradiance(site_hours: DataFrame, sites: DataFrame, p: EstimationParams = EstimationParams()) -> DataFrame:
    lat = sites.select("site_id", F.coalesce("latitude", F.lit(p.default_latitude)).alias("_lat"))
    j = site_hours.join(lat, "site_id", "left").withColumn("_lat", F.coalesce("_lat", F.lit(p.default_latitude)))
    clear = clear_sky_ghi(F.col("ts"), F.col("_lat"))
    observed = F.col("ghi_wm2").isNotNull()
    return j.withColumns(
        {"clear_sky_wm2": clear, "is_observed": observed}
    ).withColumns(
        {
            "ghi_filled": F.coalesce(F.col("ghi_wm2"), F.col("clear_sky_wm2")),
            "share_observed": F.avg(F.col("is_observed").cast("double")).over(Window.partitionBy("site_id")),
        }
    ).drop("_lat")


def pv_output(df: DataFrame, p: EstimationParams = EstimationParams()) -> DataFrame:
    return df.withColumn(
        "pv_output_kw", pv_kw(F.col("ghi_filled"), F.col("temp_f"), p.pv_area_m2, p.pv_efficiency, p.pv_derating, p.pv_temp_coeff)
    )


def load_multiplier(df: DataFrame, shapes: DataFrame) -> DataFrame:
    """Daily load shape (flattened on weekends) times a temperature boost."""
    j = df.withColumn("_h", F.hour("ts")).join(
        shape_lookup(shapes, "load").withColumnRenamed("hour", "_h").withColumnRenamed("factor", "_s"), "_h", "left"
    )
    weekend = F.weekday("ts") >= 5
    s = F.when(weekend, 0.9 * F.col("_s") + 0.1).otherwise(F.col("_s"))
    t = F.col("temp_f")
    hot = (1.0 + 0.008 * (t - 72.0)) * F.when(t > 105, F.lit(1.15)).otherwise(F.lit(1.0))
    mild = F.greatest(1.0 - 0.003 * (72.0 - t), F.lit(0.85))
    boost = F.when(t > 72, hot).otherwise(mild)
    mult = F.when(t.isNotNull(), s * boost)
    return j.withColumn("load_mult", mult).withColumn("temp_x_load_mult", t * F.col("load_mult")).drop("_h", "_s")


def ev_load(hours: DataFrame, shapes: DataFrame, p: EstimationParams = EstimationParams()) -> DataFrame:
    """Expected EV charging per hour; weekends take the shape p.weekend_ev_shift_hours later."""
    weekend = F.weekday("ts") >= 5
    h = F.when(weekend, F.pmod(F.hour("ts") + p.weekend_ev_shift_hours, F.lit(24))).otherwise(F.hour("ts"))
    j = hours.withColumn("_h", h).join(
        shape_lookup(shapes, "ev").withColumnRenamed("hour", "_h").withColumnRenamed("factor", "_f"), "_h", "left"
    )
    kw = F.col("_f") * p.ev_charger_kw * p.ev_adoption
    return j.withColumn("ev_charging_kw", kw).withColumns(
        {
            "ev_load_2030_kw": F.col("ev_charging_kw") * p.ev_2030_factor,
            "ev_load_2035_kw": F.col("ev_charging_kw") * p.ev_2035_factor,
        }
    ).drop("_h", "_f")


def storage_schedule(df: DataFrame, p: EstimationParams = EstimationParams()) -> DataFrame:
    """Battery power per site hour: midday charging with sun, evening discharge, night trickle."""
    peak = F.max("ghi_filled").over(Window.partitionBy("site_id"))
    g = F.when(peak > 0, F.col("ghi_filled") / peak).otherwise(F.lit(0.0))
    h = F.hour("ts")
    kw = (
        F.when(h.between(10, 14) & (g > p.storage_charge_threshold), -p.battery_kw * F.least(g, F.lit(1.0)))
        .when(h.between(17, 21), F.lit(p.storage_discharge_kw))
        .when((h >= 22) | (h <= 5), F.lit(p.storage_idle_kw))
        .otherwise(F.lit(0.0))
    )
    return df.withColumn("storage_net_kw", kw)


def heat_multiplier(df: DataFrame) -> DataFrame:
    """Load multiplier during declared heat events by temperature band (1.0 outside events)."""
    t = F.col("temp_f")
    inside = F.when(t >= 115, 1.22).when(t >= 110, 1.15).when(t >= 105, 1.08).otherwise(1.04)
    return df.withColumn("heat_scenario_mult", F.when(F.col("is_heatdome") == 1, inside).otherwise(F.lit(1.0)))


def site_factors(site_hours: DataFrame, sites: DataFrame, shapes: DataFrame,
                 p: EstimationParams = EstimationParams()) -> DataFrame:
    """All shared hourly factors per site and hour, including irradiance relative to the
    site's peak (a window over the site's hours, before anything fans out to buses)."""
    df = impute_irradiance(site_hours, sites, p)
    df = pv_output(df, p)
    df = load_multiplier(df, shapes)
    df = ev_load(df, shapes, p)
    df = storage_schedule(df, p)
    peak = F.max("ghi_filled").over(Window.partitionBy("site_id"))
    ratio = F.least(F.col("ghi_filled") / F.greatest(peak, F.lit(1.0)), F.lit(1.0))
    return heat_multiplier(df).withColumn("clearsky_ratio", ratio)


def _flag(c: str) -> Column:
    return F.col(c) == 1


def estimate_bus_load(nodes: DataFrame, feeders: DataFrame, factors: DataFrame, metered: DataFrame | None,
                      span_hours: Column) -> DataFrame:
    """Every bus times every hour: estimated base load, solar, EV and storage; a metered value
    (hourly mean kW) wins for net load where present. Metered buses missing from the network have
    no estimated parts."""
    if metered is not None:
        flags = ["is_solar_bus", "is_ev_bus", "is_storage_bus", "is_substation", "is_reg_secondary"]
        nodes = nodes.join(metered.select("feeder_id", "bus_name").distinct(), ["feeder_id", "bus_name"], "full").fillna(0, flags)
    fd = feeders.select("feeder_id", "site_id")
    buses = nodes.join(fd, "feeder_id", "left").select(
        "feeder_id", "site_id", "bus_name", "load_kw", "is_solar_bus", "is_ev_bus", "is_storage_bus",
        "is_substation", "is_reg_secondary", F.explode(span_hours).alias("ts"),
    ).withColumnRenamed("load_kw", "base_kw")
    j = buses.join(factors, ["site_id", "ts"], "left")
    est_load = F.when(F.col("base_kw") > 0, F.col("base_kw") * F.col("load_mult")).otherwise(F.lit(0.0))
    out = j.select(
        "feeder_id", "bus_name", "ts", "site_id", "temp_f", "ghi_filled", "clearsky_ratio", "is_heatdome",
        "heat_scenario_mult",
        "load_mult", "temp_x_load_mult", "is_solar_bus", "is_ev_bus", "is_storage_bus", "is_substation",
        "is_reg_secondary",
        est_load.alias("load_kw"),
        F.when(_flag("is_solar_bus"), F.col("pv_output_kw")).otherwise(F.lit(0.0)).alias("pv_output_kw"),
        F.when(_flag("is_ev_bus"), F.col("ev_charging_kw")).otherwise(F.lit(0.0)).alias("ev_charging_kw"),
        F.when(_flag("is_ev_bus"), F.col("ev_load_2030_kw")).otherwise(F.lit(0.0)).alias("ev_load_2030_kw"),
        F.when(_flag("is_ev_bus"), F.col("ev_load_2035_kw")).otherwise(F.lit(0.0)).alias("ev_load_2035_kw"),
        F.when(_flag("is_storage_bus"), F.col("storage_net_kw")).otherwise(F.lit(0.0)).alias("storage_net_kw"),
    )
    estimated = F.col("load_kw") + F.col("ev_charging_kw") - F.coalesce(F.col("pv_output_kw"), F.lit(0.0))
    if metered is not None:
        m = metered.select("feeder_id", "bus_name", F.col("hour_ts").alias("ts"), F.col("load_kw").alias("metered_kw"))
        out = out.join(m, ["feeder_id", "bus_name", "ts"], "left")
    else:
        out = out.withColumn("metered_kw", F.lit(None).cast("double"))
    return out.withColumns(
        {
            "is_metered": F.col("metered_kw").isNotNull(),
            "net_load_kw": F.coalesce(F.col("metered_kw"), estimated),
        }
    )


def heat_load(storage_kw: Column, p: EstimationParams = EstimationParams()) -> Column:
    """Net load as a declared heat event would raise it, with what the bus's battery does."""
    return F.col("net_load_kw") * F.col("heat_scenario_mult") + p.heat_storage_sign * storage_kw


def scenario_columns(panel: DataFrame, p: EstimationParams = EstimationParams()) -> DataFrame:
    """2030 EV and heat-event load variants of each bus-hour."""
    return panel.withColumns(
        {
            "net_load_2030_kw": F.col("net_load_kw") + F.col("ev_load_2030_kw") - F.col("ev_charging_kw"),
            "net_load_heatdome_kw": heat_load(F.col("storage_net_kw"), p),
        }
    )


def load_decomposition(panel: DataFrame) -> DataFrame:
    """Per feeder and hour of day: mean components of bus load, with net p95 and max.

    A feeder-hour group grows with the feeder's buses and days, so its p95 comes from
    distributed selection instead of holding the group's values in one task."""
    cols = ["load_kw", "ev_charging_kw", "ev_load_2030_kw", "pv_output_kw", "storage_net_kw", "net_load_kw",
            "net_load_heatdome_kw"]
    hourly = cut_lineage(panel.select("feeder_id", "bus_name", F.hour("ts").alias("hour"), *cols))
    p95 = exact_quantiles(hourly, ["feeder_id", "hour"], "net_load_kw", (0.95,), materialized=True).select(
        "feeder_id", "hour", F.col("value").alias("net_p95_kw")
    )
    agg = hourly.groupBy("feeder_id", "hour").agg(
        F.avg("load_kw").alias("base_load_mean_kw"),
        F.avg("ev_charging_kw").alias("ev_mean_kw"),
        F.avg("ev_load_2030_kw").alias("ev_2030_mean_kw"),
        F.avg("pv_output_kw").alias("solar_mean_kw"),
        F.avg("storage_net_kw").alias("storage_mean_kw"),
        F.avg("net_load_kw").alias("net_mean_kw"),
        F.avg("net_load_heatdome_kw").alias("heat_load_mean_kw"),
        F.max("net_load_kw").alias("net_max_kw"),
        F.count_distinct("bus_name").alias("n_buses"),
    )
    return agg.join(p95, ["feeder_id", "hour"], "left").select(
        "feeder_id", "hour", "base_load_mean_kw", "ev_mean_kw", "ev_2030_mean_kw", "solar_mean_kw", "storage_mean_kw",
        "net_mean_kw", "heat_load_mean_kw", "net_p95_kw", "net_max_kw", "n_buses",
    )
