"""How buses and feeders stand up to heat, electric-vehicle growth and lost lines."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridspark.config import NetworkParams, PlanningParams
from gridspark.operators.planning import BUS

EMPTY_SPAN = (0, -1)


def heat_response(panel: DataFrame) -> DataFrame:
    """Mean load of each bus's heat days against the normal days nearest in temperature, ranked per feeder.

    A heat day is paired with one normal day of the same weekday type. A bus has at most the
    span's days, so they are compared inside one row."""
    day = F.struct("temp_f", "date", "load_kw")
    known = F.col("load_kw").isNotNull() & F.col("temp_f").isNotNull()
    daily = panel.groupBy(*BUS, "date").agg(
        F.avg("net_load_kw").alias("load_kw"), F.avg("temp_f").alias("temp_f"), F.max("is_heatdome").alias("hot")
    )
    sides = daily.groupBy(*BUS, (F.weekday("date") >= 5).alias("weekend")).agg(
        F.collect_list(F.when(known & (F.col("hot") == 1), day)).alias("heat"),
        F.collect_list(F.when(known & (F.col("hot") == 0), day)).alias("normal"),
    )

    def pair(heat):
        # Equal gaps differ in their last digits, so they are rounded before dates break the tie.
        gaps = F.transform("normal", lambda n: F.struct(
            F.round(F.abs(n["temp_f"] - heat["temp_f"]), 9).alias("gap"), n["date"].alias("date"), n["load_kw"].alias("load_kw")))
        return F.struct(heat["load_kw"].alias("heat_kw"), F.array_min(gaps)["load_kw"].alias("normal_kw"))

    pairs = sides.select(*BUS, F.explode_outer(F.when(F.size("normal") > 0, F.transform("heat", pair))).alias("pair"))
    means = pairs.groupBy(*BUS).agg(
        F.count("pair").alias("n_pairs"), F.avg("pair.heat_kw").alias("heat_mean_kw"), F.avg("pair.normal_kw").alias("normal_mean_kw")
    ).withColumn("response_kw", F.col("heat_mean_kw") - F.col("normal_mean_kw"))
    share = F.when(F.col("normal_mean_kw") > 0, 100.0 * F.col("response_kw") / F.col("normal_mean_kw")).when(F.col("n_pairs") > 0, 0.0)
    order = Window.partitionBy("feeder_id").orderBy(F.desc_nulls_last("response_pct"), "bus_name")
    return means.withColumn("response_pct", share).withColumn("rank", F.row_number().over(order))


def scenario_headroom(panel: DataFrame, ratings: DataFrame, p: PlanningParams = PlanningParams()) -> DataFrame:
    """Capacity left under heat-event load and 2030 vehicle load; the smaller one sets the priority.

    The panel is reduced to one row per bus before ratings (feeder_id, bus_name, rated_kw) join."""
    peaks = panel.groupBy(*BUS).agg(
        F.max("net_load_kw").alias("net_max"),
        F.max(F.abs("net_load_kw")).alias("abs_max"),
        F.max("net_load_heatdome_kw").alias("heat_max_kw"),
        F.max("net_load_2030_kw").alias("ev2030_max_kw"),
    ).join(ratings, BUS, "left")
    loading = F.least(F.col("abs_max") / F.greatest("rated_kw", F.lit(1.0)) * 100.0, F.lit(p.thermal_cap_pct))
    capacity = F.when(loading > 0, F.col("net_max") / (loading / 100.0)).otherwise(1.5 * F.col("net_max"))

    def left(peak: str):
        return F.when(F.col("capacity_kw").isNotNull() & F.col(peak).isNotNull(), F.greatest(F.col("capacity_kw") - F.col(peak), F.lit(0.0)))

    combined = F.col("headroom_combined_kw")
    limits = [combined < pct / 100.0 * F.col("capacity_kw") for pct in p.priority_pct]
    return (
        peaks.withColumn("capacity_kw", capacity)
        .withColumns({"headroom_heat_kw": left("heat_max_kw"), "headroom_ev2030_kw": left("ev2030_max_kw")})
        .withColumn("headroom_combined_kw", F.least("headroom_heat_kw", "headroom_ev2030_kw"))
        .select(
            *BUS, "capacity_kw", "heat_max_kw", "ev2030_max_kw", "headroom_heat_kw", "headroom_ev2030_kw", "headroom_combined_kw",
            (100.0 * combined / F.greatest("capacity_kw", F.lit(1.0))).alias("headroom_combined_pct"),
            F.when(limits[0], "P1").when(limits[1], "P2").when(limits[2], "P3").otherwise("P4").alias("priority"),
        )
    )


def component_checks(nodes: DataFrame, feeders: DataFrame, sites: DataFrame, ev: DataFrame, storage: DataFrame,
                     demand: DataFrame) -> DataFrame:
    """Per feeder: vehicle charging peaks, battery direction at noon and at 18:00, and the range of system demand."""
    flags = nodes.groupBy("feeder_id").agg(F.max("is_ev_bus").alias("has_ev"), F.max("is_storage_bus").alias("has_storage"))
    peaks = ev.agg(F.max("ev_charging_kw").alias("ev"), F.max("ev_load_2030_kw").alias("ev_2030"))
    battery = storage.groupBy("site_id").agg(
        *[F.avg(F.when(F.hour("ts") == h, F.col("storage_net_kw"))).alias(f"at_{h}") for h in (12, 18)]
    )
    span = demand.groupBy(F.col("region_id").alias("demand_region")).agg(
        F.min("system_demand_mw").alias("demand_min_mw"), F.max("system_demand_mw").alias("demand_max_mw")
    )
    has_ev, has_storage = F.col("has_ev") == 1, F.col("has_storage") == 1
    return (
        feeders.select("feeder_id", "site_id").join(flags, "feeder_id")
        .join(sites.select("site_id", "demand_region"), "site_id", "left")
        .join(battery, "site_id", "left").join(span, "demand_region", "left").crossJoin(F.broadcast(peaks))
        .select(
            "feeder_id",
            F.when(has_ev, F.col("ev")).otherwise(0.0).alias("ev_peak_kw"),
            F.when(has_ev, F.col("ev_2030")).otherwise(0.0).alias("ev_2030_peak_kw"),
            F.when(has_storage, F.col("at_12")).alias("storage_noon_kw"),
            F.when(has_storage, F.col("at_18")).alias("storage_18_kw"),
            F.when(has_storage, F.coalesce((F.col("at_12") < 0) & (F.col("at_18") > 0), F.lit(False))).alias("storage_ok"),
            "demand_min_mw", "demand_max_mw",
        )
    )


def supply_spans(circuit: pd.DataFrame) -> pd.DataFrame:
    """Numbers one feeder's buses in depth-first order from its sources, so that the buses behind a line are a span.

    Rows of `circuit` are lines, transformers, sources and buses (kind, name, a, b). A line in a
    loop, or one that no source reaches, has an empty span. A circuit is as large as its feeder's
    network, whatever the number of readings."""
    near, names = defaultdict(list), list(circuit["name"])
    for i, (kind, a, b) in enumerate(zip(circuit["kind"], circuit["a"], circuit["b"])):
        if kind != "bus":
            a = None if kind == "source" else a
            near[a].append((b, i))
            near[b].append((a, i))
    order, low, spans = {None: 0}, {None: 0}, {}
    path = [(None, -1, iter(near[None]))]
    while path:
        bus, came_by, links = path[-1]
        for other, link in links:
            if link == came_by:
                continue
            if other not in order:
                order[other] = low[other] = len(order)
                path.append((other, link, iter(near[other])))
                break
            low[bus] = min(low[bus], order[other])
        else:
            path.pop()
            if path:
                low[path[-1][0]] = min(low[path[-1][0]], low[bus])
                if low[bus] == order[bus]:
                    spans[came_by] = (order[bus], len(order) - 1)
    kinds = circuit["kind"].to_numpy()
    buses = [n for n, kind in zip(names, kinds) if kind == "bus"]
    places = np.sort([order[b] for b in buses if b in order])
    rows = [("bus", b, order[b], order[b], 1) for b in buses if b in order]
    for i in np.flatnonzero(kinds == "line"):
        first, last = spans.get(i, EMPTY_SPAN)
        lost = np.searchsorted(places, last, "right") - np.searchsorted(places, first) if last >= first else 0
        rows.append(("line", names[i], first, last, int(lost)))
    out = pd.DataFrame(rows, columns=["kind", "name", "first", "last", "n_buses"])
    out.insert(0, "feeder_id", circuit["feeder_id"].iloc[0])
    return out


def daily_lost_load(loads: pd.DataFrame, lines: pd.DataFrame) -> pd.DataFrame:
    """Largest load behind each line over one feeder's day, from running sums over the numbered buses."""
    columns = ["feeder_id", "line_name", "peak_kw", "peak_ts", "abs_kw"]
    if loads.empty or lines.empty:
        return pd.DataFrame(columns=columns)
    grid = loads.pivot(index="hour_ts", columns="place", values="load_kw").sort_index().sort_index(axis=1)
    start = np.searchsorted(grid.columns, lines["first"])
    end = np.searchsorted(grid.columns, lines["last"], "right")

    def behind(values: np.ndarray) -> np.ndarray:
        sums = np.pad(np.cumsum(values, axis=1), ((0, 0), (1, 0)))
        return sums[:, end] - sums[:, start]

    metered = behind(grid.notna().to_numpy().astype(int)) > 0
    lost = np.round(behind(grid.fillna(0.0).to_numpy()), 9)
    peak = np.where(metered, lost, -np.inf)
    hour = peak.argmax(axis=0)
    out = pd.DataFrame({
        "feeder_id": lines["feeder_id"], "line_name": lines["line_name"], "peak_kw": peak.max(axis=0),
        "peak_ts": grid.index.to_numpy()[hour], "abs_kw": np.where(metered, np.abs(lost), 0.0).max(axis=0),
    })
    return out[metered.any(axis=0)]


def line_outage_impact(lines: DataFrame, spans: DataFrame, hourly: DataFrame, feeders: DataFrame,
                       p: NetworkParams = NetworkParams()) -> DataFrame:
    """Per line: the buses without supply once it opens (`circuit_spans`), their peak load, and how far it fills the line."""
    places = spans.where("kind = 'bus'").selectExpr("feeder_id", "name AS bus_name", "first AS place")
    behind = spans.where("kind = 'line'").selectExpr("feeder_id", "name AS line_name", "first", "last", "n_buses AS n_lost_buses")
    loads = hourly.join(places, BUS).select("feeder_id", F.to_date("hour_ts").alias("date"), "hour_ts", "place", "load_kw")
    days = loads.select("feeder_id", F.col("date").alias("day")).distinct()
    daily = loads.groupBy("feeder_id", "date").cogroup(
        behind.where("n_lost_buses > 0").join(days, "feeder_id").groupBy("feeder_id", "day")
    ).applyInPandas(daily_lost_load, "feeder_id string, line_name string, peak_kw double, peak_ts timestamp_ntz, abs_kw double")
    peaks = daily.groupBy("feeder_id", "line_name").agg(
        F.max("peak_kw").alias("lost_peak_kw"),
        F.min_by("peak_ts", F.struct(-F.col("peak_kw"), "peak_ts")).alias("peak_ts"),
        F.max("abs_kw").alias("abs_kw"),
    )
    rated = F.col("norm_amps") * F.coalesce("kv_base", F.lit(p.default_kv_base)) * math.sqrt(3.0) * p.power_factor
    return (
        lines.join(behind, ["feeder_id", "line_name"]).join(peaks, ["feeder_id", "line_name"], "left")
        .join(feeders.select("feeder_id", "kv_base"), "feeder_id", "left")
        .select("feeder_id", "line_name", "from_bus", "to_bus", F.col("n_lost_buses").cast("long").alias("n_lost_buses"),
                "lost_peak_kw", "peak_ts", (100.0 * F.col("abs_kw") / F.greatest(rated, F.lit(1.0))).alias("loading_pct"))
    )


def circuit_spans(lines: DataFrame, links: DataFrame, buses: DataFrame) -> DataFrame:
    """`supply_spans` of every feeder."""
    parts = lines.selectExpr("feeder_id", "'line' AS kind", "line_name AS name", "from_bus AS a", "to_bus AS b").unionByName(
        links).unionByName(buses.selectExpr("feeder_id", "'bus' AS kind", "bus_name AS name", "bus_name AS a", "bus_name AS b"))
    return parts.groupBy("feeder_id").applyInPandas(
        supply_spans, "feeder_id string, kind string, name string, first int, last int, n_buses int")
