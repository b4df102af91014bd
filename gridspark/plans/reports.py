"""The planning report bundle: one nested JSON document per feeder.

Every section is a per-feeder list built with `collect_list` of structs and sorted inside
the aggregate; lists are bounded by a feeder's buses, days or hours. Sections are joined
on feeder_id and written partitioned by feeder, so each feeder's document is one file.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.config import PlanningParams
from gridspark.operators import planning as pl
from gridspark.plans.network import load_network
from gridspark.plans.panel import load_panel
from gridspark.session import cut_lineage


def _section(df: DataFrame, name: str, order: list[str], cols: list[str]) -> DataFrame:
    """feeder_id and a sorted list of row structs (sort keys first, then the columns)."""
    entry = F.struct(*[F.col(c).alias(f"_k{i}") for i, c in enumerate(order)], F.struct(*cols).alias("row"))
    return df.groupBy("feeder_id").agg(F.transform(F.sort_array(F.collect_list(entry)), lambda e: e["row"]).alias(name))


def report_bundle(panel: DataFrame, nodes: DataFrame, p: PlanningParams = PlanningParams(),
                  focus_day: dt.date | None = None) -> DataFrame:
    day = focus_day or p.focus_day
    aggs = pl.bus_aggregates(panel, p)
    headroom = pl.capacity_headroom(aggs)
    tiers = pl.risk_tiers(aggs, p)
    matrix = pl.headroom_matrix(headroom, p)
    stress = pl.stress_index(aggs, nodes, p)
    registry = pl.bus_registry(panel, nodes)
    summary = pl.feeder_summary(panel, tiers, matrix)
    ramps = pl.daily_ramp(panel, p)
    settings = F.struct(
        F.lit(p.dispatch_pct).alias("dispatch_pct"), F.lit(p.monitor_pct).alias("monitor_pct"),
        F.lit(p.watch_pct).alias("watch_pct"), F.lit(day.isoformat()).alias("focus_day"),
        F.lit(f"{p.evening_hours[0]}-{p.evening_hours[1]}").alias("evening_hours"),
    )
    meta = (
        _section(registry, "registry", ["bus_name"], ["bus_name", "bus_type", "x", "y", "kv_base", "base_load_kw"])
        .join(pl.bus_groups(nodes), "feeder_id", "left")
        .select("feeder_id", F.struct(settings.alias("settings"), "registry", "ev_buses", "solar_buses",
                                      "storage_buses").alias("meta"))
    )
    summ = summary.select("feeder_id", F.struct(*[c for c in summary.columns if c != "feeder_id"]).alias("summary"))
    stress_cols = [c for c in stress.columns if c != "feeder_id"]
    descriptive = (
        _section(stress, "stress_index", ["rank"], stress_cols)
        .join(_section(matrix, "headroom_matrix", ["rank"], [c for c in matrix.columns if c != "feeder_id"]), "feeder_id", "left")
        .join(_section(pl.group_profile(panel, nodes), "group_profile", ["bus_group", "hour"],
                       ["bus_group", "hour", "net_mean", "n_buses"]), "feeder_id", "left")
        .join(_section(pl.hourly_vulnerability(panel), "hourly_vulnerability", ["hour"],
                       ["hour", "heat_mean", "heat_p95", "heat_max", "normal_mean", "normal_max", "uplift_pct", "label"]),
              "feeder_id", "left")
        .join(_section(pl.daily_weather_load(panel), "daily_weather_load", ["date"],
                       ["date", "temp_max", "temp_mean", "bus_peak_kw", "load_sum_kwh", "is_heat_day"]), "feeder_id", "left")
        .join(_section(pl.ramp_summary(ramps), "ramp_summary", ["rank"],
                       ["bus_name", "rank", "ramp_mean", "ramp_p95", "ramp_max", "ramp_std", "heat_ramp_mean"]),
              "feeder_id", "left")
    )
    desc = descriptive.select("feeder_id", F.struct(*[c for c in descriptive.columns if c != "feeder_id"]).alias("descriptive"))
    window = pl.focus_totals(pl.focus_window(panel, day))
    focus = _section(window, "predictive_window", ["ts"],
                     ["ts", "phase", "net_sum_kw", "thermal_mean", "thermal_max", "temp_max", "is_heatdome"])
    focus = focus.join(_section(pl.peak_snapshot(panel, day, 18, p), "peak_snapshot", ["rank"],
                                ["bus_name", "rank", "thermal_pct", "net_load_kw", "tier"]), "feeder_id", "left")
    focus = focus.select("feeder_id", F.struct("predictive_window", "peak_snapshot").alias("predictive_window"))
    heat = _section(pl.heat_event_daily(panel), "heatdome_cut", ["date"],
                    ["date", "temp_max", "bus_peak_kw", "thermal_mean", "thermal_max", "heat_hours"])
    duck = _section(pl.evening_profile(panel, p), "duck_curve_cut", ["hour"],
                    ["hour", "net_mean", "net_p95", "thermal_mean", "rise_over_noon_kw"])
    return (
        meta.join(summ, "feeder_id", "left").join(desc, "feeder_id", "left").join(focus, "feeder_id", "left")
        .join(heat, "feeder_id", "left").join(duck, "feeder_id", "left")
    )


def write_report_bundle(bundle: DataFrame, out_dir: str) -> str:
    """One compact JSON document per feeder (a folder per feeder_id)."""
    bundle.repartition("feeder_id").write.mode("overwrite").option("ignoreNullFields", "false").partitionBy(
        "feeder_id").json(out_dir)
    return out_dir


def planning_report_bundle(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    # The bundle reads the panel for a dozen sections: materialise it once in the shared checkpoint folder.
    panel = cut_lineage(load_panel(spark, root))
    bundle = report_bundle(panel, load_network(spark, root).nodes)
    if out_dir:
        write_report_bundle(bundle, os.path.join(out_dir, "planning_reports"))
    return bundle
