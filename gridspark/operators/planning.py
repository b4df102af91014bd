"""Planning analytics over the bus-by-hour panel.

Per-bus statistics come from one aggregate over the panel keyed by (feeder_id, bus_name);
tiers, headroom, actions and the stress index are projections and joins of that result,
so the panel is scanned once per report. Exact percentiles of per-bus (bounded) groups use
Spark's `percentile`; fleet-wide ones use distributed selection.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridspark.config import PlanningParams
from gridspark.functions.quantiles import exact_quantiles, sorted_quantile
from gridspark.functions.timeutil import ts_lit
from gridspark.session import cut_lineage

BUS = ["feeder_id", "bus_name"]

# Action codes of the ordered planning rules, first match wins.
ACTIONS = (
    "upgrade_transformer",
    "demand_response",
    "managed_charging",
    "pre_cool",
    "load_flow_study",
    "add_battery",
    "flag_for_planning",
    "routine",
)

# Hour-of-day labels of the heat vulnerability profile.
HOUR_LABELS = ((6, 8, "storage_charge"), (14, 16, "pre_cool"), (17, 19, "peak_dispatch"), (20, 21, "ev_ramp_down"))


def tier(col: Column, p: PlanningParams = PlanningParams()) -> Column:
    return (
        F.when(col >= p.dispatch_pct, "DISPATCH")
        .when(col >= p.monitor_pct, "MONITOR")
        .when(col >= p.watch_pct, "WATCH")
        .otherwise("NORMAL")
    )


def bus_aggregates(panel: DataFrame, p: PlanningParams = PlanningParams()) -> DataFrame:
    """All per-bus aggregates of the planning reports in one pass over the panel. Percentiles
    read each bus's sorted values (a bus holds at most the span's hours)."""
    net, th, heat = F.col("net_load_kw"), F.col("thermal_pct"), F.col("is_heatdome") == 1
    agg = panel.groupBy(*BUS).agg(
        F.avg(net).alias("net_mean"),
        F.array_sort(F.collect_list(net)).alias("_netv"),
        F.max(net).alias("net_max"),
        F.stddev_samp(net).alias("net_std"),
        F.avg(th).alias("thermal_mean"),
        F.array_sort(F.collect_list(th)).alias("_thv"),
        F.max(th).alias("thermal_max"),
        F.avg("temp_f").alias("temp_mean"),
        F.max("temp_f").alias("temp_max"),
        F.count_if(heat).alias("heat_hours"),
        F.avg(F.when(heat, net)).alias("heat_net_mean"),
        F.count_if(th >= p.watch_pct).alias("hours_ge5"),
        F.count_if(th >= p.monitor_pct).alias("hours_ge10"),
        F.count_if(th >= p.dispatch_pct).alias("hours_ge20"),
    )
    return agg.withColumns(
        {
            "net_p95": sorted_quantile(F.col("_netv"), 0.95),
            "net_p99": sorted_quantile(F.col("_netv"), 0.99),
            "thermal_p95": sorted_quantile(F.col("_thv"), 0.95),
            "thermal_p99": sorted_quantile(F.col("_thv"), 0.99),
        }
    ).drop("_netv", "_thv")


STAT_COLUMNS = [
    "net_mean", "net_p95", "net_p99", "net_max", "net_std", "thermal_mean", "thermal_p95", "thermal_p99",
    "thermal_max", "temp_mean", "temp_max", "heat_hours",
]


def bus_statistics(aggs: DataFrame) -> DataFrame:
    return aggs.select(*BUS, *STAT_COLUMNS)


def exceedance_hours(aggs: DataFrame) -> DataFrame:
    return aggs.select(*BUS, "hours_ge5", "hours_ge10", "hours_ge20")


def capacity_headroom(aggs: DataFrame) -> DataFrame:
    """Capacity inferred from the peak load and peak loading, and the headroom left at p99."""
    tmax, nmax = F.col("thermal_max"), F.col("net_max")
    capacity = F.when(tmax > 0, nmax / (tmax / 100.0)).otherwise(1.5 * nmax)
    headroom = F.greatest(F.col("capacity_kw") - F.col("net_p99"), F.lit(0.0))
    headroom = F.when(F.col("capacity_kw").isNotNull() & F.col("net_p99").isNotNull(), headroom)
    mean, heat_mean = F.col("net_mean"), F.col("heat_net_mean")
    uplift = F.when(
        (mean > 0) & (F.col("heat_hours") > 0) & heat_mean.isNotNull(), 100.0 * (heat_mean - mean) / mean
    ).otherwise(F.lit(0.0))
    return (
        aggs.withColumn("capacity_kw", capacity)
        .withColumn("headroom_kw", headroom)
        .withColumn("headroom_pct", 100.0 * F.col("headroom_kw") / F.greatest(F.col("capacity_kw"), F.lit(1.0)))
        .withColumn("heat_uplift_pct", uplift)
    )


def risk_tiers(aggs: DataFrame, p: PlanningParams = PlanningParams()) -> DataFrame:
    t = aggs.select(*BUS, "thermal_max", tier(F.col("thermal_max"), p).alias("tier"))
    return t.withColumn("n_in_tier", F.count("*").over(Window.partitionBy("feeder_id", "tier")))


def recommend_actions(headroom: DataFrame, nodes: DataFrame, p: PlanningParams = PlanningParams()) -> DataFrame:
    """First matching planning rule per bus (input: capacity_headroom output with role flags)."""
    flags = nodes.select(*BUS, "is_ev_bus", "is_solar_bus", "is_storage_bus")
    j = headroom.join(flags, BUS, "left")
    t = F.col("thermal_max")
    up = F.col("heat_uplift_pct")
    ev = F.coalesce(F.col("is_ev_bus"), F.lit(0)) == 1
    solar = F.coalesce(F.col("is_solar_bus"), F.lit(0)) == 1
    storage = F.coalesce(F.col("is_storage_bus"), F.lit(0)) == 1
    rule = (
        F.when((t >= p.dispatch_pct) & (F.col("hours_ge20") > p.dispatch_hours_for_upgrade), 1)
        .when((t >= p.dispatch_pct) & (up > 15), 2)
        .when((t >= p.monitor_pct) & ev, 3)
        .when((t >= p.monitor_pct) & (up > 10), 4)
        .when(t >= p.monitor_pct, 5)
        .when((t >= p.watch_pct) & solar & ~storage, 6)
        .when(t >= p.watch_pct, 7)
        .otherwise(8)
    )
    names = F.array(*[F.lit(a) for a in ACTIONS])
    return j.withColumn("rule_no", rule).withColumn("action", F.element_at(names, F.col("rule_no")))


def stress_index(aggs: DataFrame, nodes: DataFrame, p: PlanningParams = PlanningParams()) -> DataFrame:
    """Per-bus stress table (statistics, headroom, exceedance, tier, action), worst first."""
    acted = recommend_actions(capacity_headroom(aggs), nodes, p).withColumn("tier", tier(F.col("thermal_max"), p))
    w = Window.partitionBy("feeder_id").orderBy(F.desc_nulls_last("thermal_max"), F.asc("bus_name"))
    return acted.withColumn("rank", F.row_number().over(w).cast("int")).select(
        *BUS, "rank", "thermal_max", "thermal_p99", "net_max", "net_p99", "capacity_kw", "headroom_kw",
        "headroom_pct", "hours_ge20", "tier", "action",
    )


def headroom_matrix(headroom: DataFrame, p: PlanningParams = PlanningParams()) -> DataFrame:
    """Priority per bus from its headroom share of capacity; smallest share first."""
    p1, p2, p3 = p.priority_pct
    has_cap = F.coalesce(F.col("capacity_kw") > 0, F.lit(False))
    pct = F.col("headroom_pct")
    priority = (
        F.when(~has_cap, "P4").when(pct < p1, "P1").when(pct < p2, "P2").when(pct < p3, "P3").otherwise("P4")
    )
    w = Window.partitionBy("feeder_id").orderBy(F.asc_nulls_last("headroom_pct"), F.asc("bus_name"))
    return headroom.select(
        *BUS, "capacity_kw", "headroom_kw", "headroom_pct", has_cap.alias("has_capacity"), priority.alias("priority")
    ).withColumn("rank", F.row_number().over(w).cast("int"))


def bus_type() -> Column:
    def c(n):
        return F.coalesce(F.col(n), F.lit(0)) == 1

    return (
        F.when(c("is_substation"), "substation")
        .when(c("is_reg_secondary"), "regulator")
        .when(c("is_storage_bus"), "storage")
        .when(c("is_solar_bus"), "solar")
        .when(c("is_ev_bus"), "ev")
        .otherwise("standard")
    )


def bus_group() -> Column:
    def c(n):
        return F.coalesce(F.col(n), F.lit(0)) == 1

    return F.when(c("is_ev_bus"), "ev").when(c("is_solar_bus"), "solar").when(c("is_storage_bus"), "storage").otherwise(
        "standard"
    )


def bus_registry(panel: DataFrame, nodes: DataFrame, default_kv: float = 4.16) -> DataFrame:
    buses = panel.select(*BUS).distinct()
    j = buses.join(nodes, BUS, "left")
    return j.select(
        *BUS,
        bus_type().alias("bus_type"),
        F.coalesce("x", F.lit(0.0)).alias("x"),
        F.coalesce("y", F.lit(0.0)).alias("y"),
        F.coalesce("kv_base", F.lit(default_kv)).alias("kv_base"),
        F.coalesce("load_kw", F.lit(0.0)).alias("base_load_kw"),
    )


def bus_groups(nodes: DataFrame) -> DataFrame:
    def names(flag):
        return F.sort_array(F.collect_list(F.when(F.col(flag) == 1, F.col("bus_name"))))

    return nodes.groupBy("feeder_id").agg(
        names("is_ev_bus").alias("ev_buses"),
        names("is_solar_bus").alias("solar_buses"),
        names("is_storage_bus").alias("storage_buses"),
    )


def group_profile(panel: DataFrame, nodes: DataFrame) -> DataFrame:
    flags = nodes.select(*BUS, "is_ev_bus", "is_solar_bus", "is_storage_bus")
    j = panel.join(flags, BUS, "left").withColumn("bus_group", bus_group())
    return j.groupBy("feeder_id", "bus_group", "hour").agg(
        F.avg("net_load_kw").alias("net_mean"), F.count_distinct("bus_name").alias("n_buses")
    )


def _quantile_column(df: DataFrame, keys: list[str], value: str, q: float, out: str) -> DataFrame:
    """Exact q-quantile of value per key by distributed selection (a feeder-hour group grows with
    the feeder's buses and days, so it is never held in one task). `df` is materialised."""
    return exact_quantiles(df, keys, value, (q,), materialized=True).select(*keys, F.col("value").alias(out))


def hourly_vulnerability(panel: DataFrame) -> DataFrame:
    """Heat-event against normal net load per feeder and hour of day (all 24 hours)."""
    net, heat = F.col("net_load_kw"), F.col("is_heatdome") == 1
    normal = F.col("is_heatdome") == 0
    # Read by the aggregates, the quantile selection and the hour grid: materialised once.
    panel = cut_lineage(panel.select("feeder_id", "hour", "net_load_kw", "is_heatdome"))
    agg = panel.groupBy("feeder_id", "hour").agg(
        F.avg(F.when(heat, net)).alias("heat_mean"),
        F.max(F.when(heat, net)).alias("heat_max"),
        F.avg(F.when(normal, net)).alias("normal_mean"),
        F.max(F.when(normal, net)).alias("normal_max"),
    )
    p95 = _quantile_column(panel.where(heat), ["feeder_id", "hour"], "net_load_kw", 0.95, "heat_p95")
    agg = agg.join(p95, ["feeder_id", "hour"], "left")
    hours = panel.select("feeder_id").distinct().select("feeder_id", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    j = hours.join(agg, ["feeder_id", "hour"], "left")
    z = F.lit(0.0)
    cols = {c: F.coalesce(F.col(c), z) for c in ("heat_mean", "heat_p95", "heat_max", "normal_mean", "normal_max")}
    j = j.withColumns(cols)
    nm = F.col("normal_mean")
    label = F.lit(None).cast("string")
    for lo, hi, name in reversed(HOUR_LABELS):
        label = F.when(F.col("hour").between(lo, hi), name).otherwise(label)
    return j.select(
        "feeder_id", "hour", "heat_mean", "heat_p95", "heat_max", "normal_mean", "normal_max",
        F.when(nm > 0, 100.0 * (F.col("heat_mean") - nm) / nm).otherwise(z).alias("uplift_pct"),
        label.alias("label"),
    )


def weather_load_sample(panel: DataFrame, buses: DataFrame | None = None, n: int = 1500,
                        hours: tuple[int, int] = (12, 20)) -> DataFrame:
    """Up to n afternoon and evening rows per chosen bus, chosen by a hash of the hour (stable)."""
    rows = panel.where(
        F.col("hour").between(*hours) & F.col("net_load_kw").isNotNull() & F.col("temp_f").isNotNull()
    ).select(*BUS, "ts", "temp_f", "net_load_kw")
    if buses is not None:
        rows = rows.join(buses.select(*BUS), BUS, "left_semi")
    w = Window.partitionBy(*BUS).orderBy(F.xxhash64("feeder_id", "bus_name", "ts"), "ts")
    return rows.withColumn("_k", F.row_number().over(w)).where(F.col("_k") <= n).drop("_k")


def daily_weather_load(panel: DataFrame) -> DataFrame:
    net = F.col("net_load_kw")
    return panel.groupBy("feeder_id", "date").agg(
        F.max("temp_f").alias("temp_max"),
        F.avg("temp_f").alias("temp_mean"),
        F.max(net).alias("bus_peak_kw"),
        F.sum(net).alias("load_sum_kwh"),
        F.max(F.when(F.col("is_heatdome") == 1, 1).otherwise(0)).alias("is_heat_day"),
    )


def daily_ramp(panel: DataFrame, p: PlanningParams = PlanningParams()) -> DataFrame:
    """Per bus and date: load at the evening hour minus load at the noon hour."""
    h12, h18 = p.ramp_hours
    at12 = F.col("hour") == h12
    at18 = F.col("hour") == h18
    agg = panel.where(at12 | at18).groupBy(*BUS, "date").agg(
        F.max(F.when(at12, F.col("net_load_kw"))).alias("load_12"),
        F.max(F.when(at18, F.col("net_load_kw"))).alias("load_18"),
        F.max(F.when(at18, F.col("is_heatdome"))).alias("is_heat_18"),
        F.max(F.when(at18, F.col("thermal_pct"))).alias("thermal_18"),
        F.max(F.when(at18, F.col("temp_f"))).alias("temp_18"),
    )
    return agg.where(F.col("load_12").isNotNull() | F.col("load_18").isNotNull()).select(
        *BUS, "date", "load_12", "load_18", (F.col("load_18") - F.col("load_12")).alias("ramp_kw"),
        "is_heat_18", "thermal_18", "temp_18",
    )


def ramp_summary(ramps: DataFrame) -> DataFrame:
    r = F.col("ramp_kw")
    agg = ramps.where(r.isNotNull()).groupBy(*BUS).agg(
        F.avg(r).alias("ramp_mean"),
        F.percentile(r, 0.95).alias("ramp_p95"),
        F.max(r).alias("ramp_max"),
        F.stddev_samp(r).alias("ramp_std"),
        F.coalesce(F.avg(F.when(F.col("is_heat_18") == 1, r)), F.lit(0.0)).alias("heat_ramp_mean"),
    )
    w = Window.partitionBy("feeder_id").orderBy(F.desc_nulls_last("ramp_p95"), F.asc("bus_name"))
    return agg.withColumn("rank", F.row_number().over(w).cast("int"))


def top_ramp_series(ramps: DataFrame, summary: DataFrame, k: int = 10) -> DataFrame:
    top = summary.where(F.col("rank") <= k).select(*BUS, "rank")
    return ramps.join(top, BUS).select(*BUS, "date", "rank", "ramp_kw")


def focus_window(panel: DataFrame, day: dt.date = PlanningParams().focus_day) -> DataFrame:
    start = dt.datetime.combine(day, dt.time())
    lo, hi = ts_lit(start - dt.timedelta(hours=24)), ts_lit(start + dt.timedelta(hours=24))
    t = F.col("ts")
    return panel.where((t >= lo) & (t < hi)).select(
        *BUS, "ts", F.when(t < ts_lit(start), "lookback").otherwise("horizon").alias("phase"),
        "net_load_kw", "thermal_pct", "temp_f", "is_heatdome",
    )


def focus_totals(window: DataFrame) -> DataFrame:
    return window.groupBy("feeder_id", "ts").agg(
        F.first("phase").alias("phase"),
        F.sum("net_load_kw").alias("net_sum_kw"),
        F.avg("thermal_pct").alias("thermal_mean"),
        F.max("thermal_pct").alias("thermal_max"),
        F.max("temp_f").alias("temp_max"),
        F.max("is_heatdome").alias("is_heatdome"),
    )


def peak_snapshot(panel: DataFrame, day: dt.date = PlanningParams().focus_day, hour: int = 18,
                  p: PlanningParams = PlanningParams()) -> DataFrame:
    at = ts_lit(dt.datetime.combine(day, dt.time(hour)))
    rows = panel.where((F.col("ts") == at) & F.col("thermal_pct").isNotNull())
    w = Window.partitionBy("feeder_id").orderBy(F.desc("thermal_pct"), F.asc("bus_name"))
    return rows.select(
        *BUS, F.row_number().over(w).cast("int").alias("rank"), "thermal_pct", "net_load_kw",
        tier(F.col("thermal_pct"), p).alias("tier"),
    )


def heat_event_daily(panel: DataFrame) -> DataFrame:
    return panel.where(F.col("is_heatdome") == 1).groupBy("feeder_id", "date").agg(
        F.max("temp_f").alias("temp_max"),
        F.max("net_load_kw").alias("bus_peak_kw"),
        F.avg("thermal_pct").alias("thermal_mean"),
        F.max("thermal_pct").alias("thermal_max"),
        F.count_distinct("ts").alias("heat_hours"),
    )


def evening_profile(panel: DataFrame, p: PlanningParams = PlanningParams(), noon: int = 12) -> DataFrame:
    lo, hi = p.evening_hours
    panel = cut_lineage(panel.select("feeder_id", "hour", "net_load_kw", "thermal_pct").where(
        F.col("hour").between(lo, hi) | (F.col("hour") == noon)
    ))
    evening = panel.where(F.col("hour").between(lo, hi))
    eve = evening.groupBy("feeder_id", "hour").agg(
        F.avg("net_load_kw").alias("net_mean"),
        F.avg("thermal_pct").alias("thermal_mean"),
    ).join(_quantile_column(evening, ["feeder_id", "hour"], "net_load_kw", 0.95, "net_p95"), ["feeder_id", "hour"], "left")
    noon_mean = panel.where(F.col("hour") == noon).groupBy("feeder_id").agg(F.avg("net_load_kw").alias("_noon"))
    return eve.join(noon_mean, "feeder_id", "left").select(
        "feeder_id", "hour", "net_mean", "net_p95", "thermal_mean",
        (F.col("net_mean") - F.col("_noon")).alias("rise_over_noon_kw"),
    )


def feeder_summary(panel: DataFrame, tiers: DataFrame, matrix: DataFrame) -> DataFrame:
    net = F.col("net_load_kw")
    base = panel.groupBy("feeder_id").agg(
        F.count_distinct("bus_name").alias("n_buses"),
        F.count_distinct(F.when(net.isNotNull(), F.col("ts"))).alias("n_hours"),
        F.count_distinct(F.when(F.col("is_heatdome") == 1, F.col("date"))).alias("n_heat_days"),
        F.max(net).alias("bus_peak_kw"),
        F.max("temp_f").alias("temp_max"),
    )
    peak_day = panel.where(net.isNotNull()).groupBy("feeder_id").agg(
        F.min_by(F.col("date"), F.struct(-net, F.col("date"))).alias("peak_day")
    )
    counts = tiers.groupBy("feeder_id", "tier").agg(F.count("*").alias("n")).groupBy("feeder_id").agg(
        F.map_from_entries(F.collect_list(F.struct("tier", "n"))).alias("tier_counts")
    )
    p1 = matrix.groupBy("feeder_id").agg(
        F.sort_array(F.collect_list(F.when(F.col("priority") == "P1", F.col("bus_name")))).alias("p1_buses")
    )
    return (
        base.join(peak_day, "feeder_id", "left")
        .join(counts, "feeder_id", "left")
        .join(p1, "feeder_id", "left")
        .select(
            "feeder_id", "n_buses", "n_hours", "n_heat_days", "peak_day", "bus_peak_kw", "temp_max",
            "tier_counts", F.coalesce("p1_buses", F.array().cast("array<string>")).alias("p1_buses"),
        )
    )


def distribution_profile(panel: DataFrame, cols: tuple[str, ...] = ("thermal_pct", "net_load_kw")) -> DataFrame:
    """Fleet-wide mean, exact p95 and p99, max and count of each column."""
    long = panel.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in cols])).alias("x")
    ).select("x.column_name", "x.v")
    long = cut_lineage(long.where(F.col("v").isNotNull() & ~F.isnan("v")))
    moments = long.groupBy("column_name").agg(
        F.avg("v").alias("mean"), F.max("v").alias("max"), F.count("v").alias("n")
    )
    qs = exact_quantiles(long, "column_name", "v", (0.95, 0.99), materialized=True)
    wide = qs.groupBy("column_name").agg(
        F.max(F.when(F.col("q") == 0.95, F.col("value"))).alias("p95"),
        F.max(F.when(F.col("q") == 0.99, F.col("value"))).alias("p99"),
    )
    return moments.join(wide, "column_name", "left").select("column_name", "mean", "p95", "p99", "max", "n")


def thermal_quantiles_approx(panel: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate per-feeder p95 and p99 of thermal loading (rank error about n/accuracy)."""
    agg = panel.groupBy("feeder_id").agg(
        F.percentile_approx("thermal_pct", [0.95, 0.99], accuracy).alias("_q"), F.count("thermal_pct").alias("n")
    )
    return agg.select("feeder_id", F.col("_q")[0].alias("p95"), F.col("_q")[1].alias("p99"), "n")


def panel_checks(panel_split: DataFrame) -> DataFrame:
    """Per feeder and split: counts, time range, heat hours and the summed-feeder peak."""
    keys = ["feeder_id", "split"]
    per_ts = panel_split.groupBy(*keys, "ts").agg(F.sum("net_load_kw").alias("_sum"))
    peak = per_ts.where(F.col("_sum").isNotNull()).groupBy(*keys).agg(
        F.max("_sum").alias("feeder_peak_kw"),
        F.min_by("ts", F.struct(-F.col("_sum"), F.col("ts"))).alias("feeder_peak_ts"),
    )
    base = panel_split.groupBy(*keys).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("bus_name").alias("n_buses"),
        F.count_distinct("ts").alias("n_hours"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count_distinct(F.when(F.col("is_heatdome") == 1, F.col("ts"))).alias("heat_hours"),
        F.count_if(F.col("net_load_kw").isNull()).alias("null_net_rows"),
    )
    return base.join(peak, keys, "left").select(
        *keys, "n_rows", "n_buses", "n_hours", "first_ts", "last_ts", "heat_hours", "feeder_peak_kw",
        "feeder_peak_ts", "null_net_rows",
    )


def coincident_peak(panel: DataFrame) -> DataFrame:
    """Per feeder and day: the peak of the load summed over buses (coincident peak) and its first
    hour, beside the sum of each bus's own daily peak; their ratio is the diversity factor that
    sizes a feeder head below the sum of its buses' peaks. Both sums combine partially before
    their shuffles, so a feeder with many buses spreads over tasks."""
    net = F.col("net_load_kw")
    per_hour = panel.groupBy("feeder_id", "date", "ts").agg(F.sum(net).alias("_sum")).where(F.col("_sum").isNotNull())
    feeder_day = per_hour.groupBy("feeder_id", "date").agg(
        F.max("_sum").alias("coincident_peak_kw"),
        F.min_by(F.hour("ts"), F.struct(-F.col("_sum"), F.col("ts"))).alias("peak_hour"),
    )
    bus_day = panel.groupBy("feeder_id", "bus_name", "date").agg(F.max(net).alias("_bus_peak"))
    buses = bus_day.groupBy("feeder_id", "date").agg(
        F.sum("_bus_peak").alias("sum_bus_peaks_kw"), F.count("_bus_peak").alias("n_buses")
    )
    peak = F.col("coincident_peak_kw")
    return feeder_day.join(buses, ["feeder_id", "date"], "left").select(
        "feeder_id", "date", "coincident_peak_kw", "peak_hour", "sum_bus_peaks_kw", "n_buses",
        F.when(peak > 0, F.col("sum_bus_peaks_kw") / peak).alias("diversity_factor"),
    )


def load_factor(panel: DataFrame, near_peak: float = 0.8) -> DataFrame:
    """Per bus: mean over peak net load (load factor) and the hours at or above `near_peak` of the
    peak. The peak is a window over the bus's own rows, which the following aggregate reuses
    (same partitioning), so the panel is shuffled once."""
    net = F.col("net_load_kw")
    rows = panel.where(net.isNotNull()).withColumn("_peak", F.max(net).over(Window.partitionBy(*BUS)))
    agg = rows.groupBy(*BUS).agg(
        F.avg(net).alias("mean_kw"), F.max(net).alias("peak_kw"), F.count("*").alias("n_hours"),
        F.count_if((F.col("_peak") > 0) & (net >= near_peak * F.col("_peak"))).alias("hours_near_peak"),
    )
    return agg.select(
        *BUS, "mean_kw", "peak_kw", F.when(F.col("peak_kw") > 0, F.col("mean_kw") / F.col("peak_kw")).alias("load_factor"),
        "hours_near_peak", "n_hours",
    )


def peak_contributors(panel: DataFrame) -> DataFrame:
    """Per feeder and day, every bus's load at the coincident peak hour (the first hour with the
    largest summed load) with its share of that peak and its rank. The peak hours (one row per
    feeder-day) select the panel rows by an equi-join on (feeder, hour); the ranking window
    holds one feeder-hour's buses."""
    net = F.col("net_load_kw")
    per_hour = panel.groupBy("feeder_id", "date", "ts").agg(F.sum(net).alias("_sum")).where(F.col("_sum").isNotNull())
    peaks = per_hour.groupBy("feeder_id", "date").agg(
        F.max("_sum").alias("coincident_peak_kw"), F.min_by("ts", F.struct(-F.col("_sum"), F.col("ts"))).alias("ts")
    )
    at_peak = panel.where(net.isNotNull()).select("feeder_id", "ts", "bus_name", net.alias("load_kw")).join(
        peaks, ["feeder_id", "ts"]
    )
    w = Window.partitionBy("feeder_id", "date").orderBy(F.desc("load_kw"), F.asc("bus_name"))
    peak = F.col("coincident_peak_kw")
    return at_peak.select(
        "feeder_id", "date", F.col("ts").alias("peak_ts"), "bus_name", "load_kw", "coincident_peak_kw",
        F.when(peak != 0, 100.0 * F.col("load_kw") / peak).alias("share_pct"),
        F.row_number().over(w).cast("int").alias("rank"),
    )
