"""Evaluation of long forecast tables, whichever model produced them.

A forecast row is (run_id, model, scenario, feeder_id, bus_name, origin, step, target,
split, actual, prediction, p10, p50, p90), the target hour being origin + step hours.
Error metrics are single aggregates with partial (map-side) combination; per-group
samples use a salted two-level top-k so no group is sorted whole in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridspark.functions.timeutil import add_hours, ts_lit
from gridspark.operators.planning import tier
from gridspark.session import cut_lineage

QUANTILES = (0.1, 0.5, 0.9)
ROW_KEY = ["run_id", "scenario", "feeder_id", "bus_name", "origin", "step", "target"]


def scored(fc: DataFrame) -> DataFrame:
    """Rows with a prediction, with the error e = actual - prediction."""
    return fc.where(F.col("prediction").isNotNull() & ~F.isnan("prediction")).withColumn(
        "e", F.col("actual") - F.col("prediction")
    )


def error_aggs(e: Column = None, actual: Column = None) -> list[Column]:
    e = F.col("e") if e is None else e
    a = F.col("actual") if actual is None else actual
    return [
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.sum(e * e).alias("_sse"),
        (F.var_pop(a) * F.count(a)).alias("_sst"),
        F.max(F.abs(e)).alias("_max_abs_e"),
        (100.0 * F.avg(F.abs(e) / (F.abs(a) + 1e-6))).alias("mape"),
        F.count("*").alias("n"),
    ]


def forecast_metrics(fc: DataFrame, by: tuple[str, ...] = ("run_id", "scenario", "target"), split: str = "test") -> DataFrame:
    """MAE, RMSE, R-squared (null when actuals are constant) and MAPE per group."""
    s = scored(fc).where(F.col("split") == split)
    agg = s.groupBy(*by).agg(*error_aggs())
    r2 = F.when(F.col("_sst") != 0, 1.0 - F.col("_sse") / F.col("_sst"))
    return agg.select(*by, "mae", "rmse", r2.alias("r2"), "mape", "n")


def bus_errors(fc: DataFrame, split: str = "test", scenario: str = "baseline") -> DataFrame:
    """Per-bus MAE, RMSE and R-squared, ranked worst first within run and target."""
    s = scored(fc).where((F.col("split") == split) & (F.col("scenario") == scenario))
    keys = ["run_id", "feeder_id", "bus_name", "target"]
    agg = s.groupBy(*keys).agg(*error_aggs())
    r2 = F.when(F.col("_sst") != 0, 1.0 - F.col("_sse") / F.col("_sst")).otherwise(
        F.when(F.col("_max_abs_e") == 0, 1.0).otherwise(0.0)
    )
    order = [F.desc("mae"), F.asc("bus_name"), F.asc("feeder_id")]
    return distributed_rank(agg.select(*keys, "mae", "rmse", r2.alias("r2")), ["run_id", "target"], order)


def quantile_rows(fc: DataFrame, split: str = "test", model: str = "quantile") -> DataFrame:
    return fc.where((F.col("model") == model) & (F.col("split") == split))


def pinball(q: float, e: Column) -> Column:
    return F.greatest((q - 1.0) * e, q * e)


def pinball_loss(fc: DataFrame) -> DataFrame:
    """Mean pinball loss per quantile and their mean, per target."""
    q = quantile_rows(fc).where(F.col("p10").isNotNull() & F.col("p50").isNotNull() & F.col("p90").isNotNull())
    a = F.col("actual")
    agg = q.groupBy("target").agg(
        F.avg(pinball(0.1, a - F.col("p10"))).alias("loss_p10"),
        F.avg(pinball(0.5, a - F.col("p50"))).alias("loss_p50"),
        F.avg(pinball(0.9, a - F.col("p90"))).alias("loss_p90"),
    )
    return agg.withColumn("loss_mean", (F.col("loss_p10") + F.col("loss_p50") + F.col("loss_p90")) / 3.0)


def interval_coverage(fc: DataFrame) -> DataFrame:
    """Share of actuals inside the closed P10-P90 band (a crossed band covers nothing)."""
    q = quantile_rows(fc).where(F.col("p10").isNotNull() & F.col("p90").isNotNull())
    inside = (F.col("p10") <= F.col("actual")) & (F.col("actual") <= F.col("p90"))
    return q.groupBy("target").agg(
        (100.0 * F.avg(inside.cast("double"))).alias("coverage_pct"), F.count("*").alias("n")
    )


def plausibility_penalties(fc: DataFrame, overload_factor: float = 3.0, spike_sd: float = 5.0,
                           sd_floor: float = 0.1, spike_weight: float = 0.5) -> DataFrame:
    """Audit of P50 forecasts: overload against the feeder mean, negative thermal, spikes."""
    q = quantile_rows(fc).where(F.col("p50").isNotNull())
    p = F.col("p50")
    across = Window.partitionBy("run_id", "scenario", "feeder_id", "origin", "step", "target")
    along = Window.partitionBy("run_id", "scenario", "feeder_id", "bus_name", "origin", "target")
    overload = F.greatest(p - overload_factor * F.abs(F.avg(p).over(across)), F.lit(0.0))
    negativity = F.when(F.col("target") == "thermal_pct", F.greatest(-p, F.lit(0.0))).otherwise(F.lit(0.0))
    sd = F.coalesce(F.stddev_samp(p).over(along), F.lit(0.0))
    spike = F.greatest(F.abs(p - F.avg(p).over(along)) - spike_sd * F.greatest(sd, F.lit(sd_floor)), F.lit(0.0))
    agg = q.select("target", overload.alias("o"), negativity.alias("ng"), spike.alias("s")).groupBy("target").agg(
        F.avg("o").alias("overload"), F.avg("ng").alias("negativity"), F.avg("s").alias("spike")
    )
    return agg.withColumn("penalty", F.col("overload") + F.col("negativity") + spike_weight * F.col("spike"))


def violation_rate(fc: DataFrame) -> DataFrame:
    q = quantile_rows(fc).where((F.col("target") == "thermal_pct") & F.col("p50").isNotNull())
    return q.agg(
        F.try_divide(100.0 * F.count_if(F.col("p50") < 0), F.count("*")).alias("violation_pct"), F.count("*").alias("n")
    )


def distributed_rank(df: DataFrame, group: list[str], order: list[Column], name: str = "rank",
                     parts: int | None = None) -> DataFrame:
    """row_number() within each group by `order` (a total order), without a group in one task.

    Rows are range-partitioned on (group, order), so every range holds consecutive ranks; a row's
    rank is its position inside its range plus the sizes of the group's earlier ranges. The
    counts per (range, group) are a table of at most parts x groups rows. The ranged rows are
    checkpointed so that the counts and the numbering see the same ranges."""
    n = parts or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *[F.col(g) for g in group], *order)
    tagged = cut_lineage(ranged.withColumn("_range", F.spark_partition_id()))
    counts = tagged.groupBy("_range", *group).agg(F.count("*").alias("_c"))
    before = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_range", *group, F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy("_range", *group).orderBy(*order)
    return (
        tagged.join(offsets, ["_range", *group])
        .withColumn(name, (F.row_number().over(inside) + F.col("_offset")).cast("int"))
        .select(*df.columns, name)
    )


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int, salts: int = 64) -> DataFrame:
    """The first k rows per group by `order`, in two levels: first within salted sub-groups,
    then within the group, so a large group is never sorted whole in one task."""
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(salts))
    inner = Window.partitionBy(*group, "_salt").orderBy(*order)
    outer = Window.partitionBy(*group).orderBy(*order)
    first = df.withColumn("_salt", salt).withColumn("_k", F.row_number().over(inner)).where(F.col("_k") <= k)
    return first.withColumn("_k", F.row_number().over(outer)).where(F.col("_k") <= k).drop("_salt", "_k")


def forecast_extract(fc: DataFrame, n: int = 5000, split: str = "test", scenario: str = "baseline") -> DataFrame:
    """Up to n actual/predicted pairs per run and target, chosen by a stable hash of the row key."""
    s = scored(fc).where((F.col("split") == split) & (F.col("scenario") == scenario)).select(
        "run_id", "target", "feeder_id", "bus_name", "origin", "step", "actual", "prediction"
    )
    h = F.xxhash64("run_id", "target", "feeder_id", "bus_name", "origin", "step")
    ranked = s.withColumn("_h", h)
    order = [F.col("_h"), F.col("feeder_id"), F.col("bus_name"), F.col("origin"), F.col("step")]
    return top_k_per_group(ranked, ["run_id", "target"], order, n).drop("_h")


def forecast_trace(fc: DataFrame, feeder_id: str, bus_name: str, origin: dt.datetime, target: str,
                   model: str = "quantile", scenario: str = "baseline") -> DataFrame:
    rows = fc.where(
        (F.col("model") == model) & (F.col("scenario") == scenario) & (F.col("feeder_id") == feeder_id)
        & (F.col("bus_name") == bus_name) & (F.col("origin") == ts_lit(origin)) & (F.col("target") == target)
    )
    return rows.select(
        "step", add_hours(F.col("origin"), F.col("step")).alias("target_ts"), "actual", "p10", "p50", "p90"
    ).orderBy("step")


def select_best_run(fc: DataFrame, split: str = "val", scenario: str = "baseline") -> DataFrame:
    """Run with the lowest validation mean squared error per target (smaller run_id on ties)."""
    s = scored(fc).where((F.col("split") == split) & (F.col("scenario") == scenario))
    loss = s.groupBy("run_id", "target").agg(F.avg(F.col("e") * F.col("e")).alias("val_mse"), F.min("model").alias("model"))
    best = loss.groupBy("target").agg(F.min_by(F.struct("run_id", "model", "val_mse"), F.struct("val_mse", "run_id")).alias("b"))
    return best.select("target", "b.run_id", "b.model", "b.val_mse")


def quantile_from_residuals(fc: DataFrame, model: str = "point", scenario: str = "baseline") -> DataFrame:
    """P10/P50/P90 for point forecasts: prediction plus validation residual quantiles per bus, step, target."""
    s = scored(fc).where((F.col("model") == model) & (F.col("scenario") == scenario))
    keys = ["feeder_id", "bus_name", "step", "target"]
    res = s.where(F.col("split") == "val").groupBy(*keys).agg(F.percentile("e", list(QUANTILES)).alias("_r"))
    test = s.where(F.col("split") == "test").join(res, keys, "left")
    return test.select(
        "feeder_id", "bus_name", "origin", "step", "target", "prediction",
        (F.col("prediction") + F.col("_r")[0]).alias("p10"),
        (F.col("prediction") + F.col("_r")[1]).alias("p50"),
        (F.col("prediction") + F.col("_r")[2]).alias("p90"),
    )


def persistence_forecast(hourly: DataFrame, start: dt.datetime, end: dt.datetime, lag_hours: int = 24) -> DataFrame:
    """Naive forecast repeating the load lag_hours before each target hour, for daily origins."""
    t = F.col("hour_ts")
    secs = (F.unix_micros(t.cast("timestamp")) / 1_000_000).cast("long")
    w = Window.partitionBy("feeder_id", "bus_name").orderBy(secs).rangeBetween(-lag_hours * 3600, -lag_hours * 3600)
    df = hourly.withColumn("prediction", F.max("load_kw").over(w)).where((t >= ts_lit(start)) & (t <= ts_lit(end)))
    return df.where(F.col("prediction").isNotNull()).select(
        "feeder_id",
        "bus_name",
        F.date_trunc("day", t).cast("timestamp_ntz").alias("origin"),
        F.hour(t).alias("step"),
        F.col("load_kw").alias("actual"),
        "prediction",
    )


def feeder_peak_error(fc: DataFrame, target: str = "net_load_kw") -> DataFrame:
    """Error of the feeder's peak per forecast origin: bus forecasts and actuals are summed per
    target hour over the feeder's buses (rows holding both), and the largest summed prediction
    is set against the largest summed actual, with the steps at which each peak falls.

    The per-hour sums combine partially before the shuffle, so a feeder with many buses is
    spread over tasks; the second aggregate sees at most 24 rows per origin."""
    s = scored(fc).where((F.col("target") == target) & F.col("actual").isNotNull() & ~F.isnan("actual"))
    keys = ["run_id", "model", "scenario", "split", "feeder_id", "origin"]
    per_step = s.groupBy(*keys, "step").agg(
        F.sum("actual").alias("a"), F.sum("prediction").alias("p"), F.count("*").alias("n")
    )

    def first_at_max(v: str) -> Column:
        return F.min_by(F.col("step"), F.struct(-F.col(v), F.col("step")))

    agg = per_step.groupBy(*keys).agg(
        F.max("a").alias("actual_peak_kw"),
        F.max("p").alias("predicted_peak_kw"),
        first_at_max("a").alias("actual_peak_step"),
        first_at_max("p").alias("predicted_peak_step"),
        F.count("*").alias("n_steps"),
        F.max("n").alias("n_buses"),
    )
    err = F.col("predicted_peak_kw") - F.col("actual_peak_kw")
    return agg.select(
        *keys, "actual_peak_kw", "predicted_peak_kw", err.alias("peak_error_kw"),
        F.when(F.col("actual_peak_kw") != 0, 100.0 * err / F.abs(F.col("actual_peak_kw"))).alias("peak_error_pct"),
        "actual_peak_step", "predicted_peak_step",
        (F.col("predicted_peak_step") - F.col("actual_peak_step")).alias("peak_step_shift"),
        "n_steps", "n_buses",
    )


def day_ahead_risk(fc: DataFrame) -> DataFrame:
    """Risk tiers of each bus's next day: sure by the low quantile, likely by the middle, possible by the high one.

    Crossed quantiles are put in order first; `missed` marks days whose actual peak reached a
    higher tier than the high quantile's."""
    names = ("p10", "p50", "p90")
    whole = [F.col(c).isNotNull() & ~F.isnan(c) for c in names]
    rows = fc.where((F.col("model") == "quantile") & (F.col("target") == "thermal_pct")).where(whole[0] & whole[1] & whole[2])
    band = F.array_sort(F.array(*names))
    rows = rows.withColumns({f"_{c}": band[i] for i, c in enumerate(names)})
    keys = ["run_id", "scenario", "feeder_id", "bus_name", "origin"]
    days = rows.groupBy(*keys).agg(
        F.count("*").alias("n_steps"),
        *[F.max(f"_{c}").alias(f"max_{c}") for c in names],
        F.max(F.when(~F.isnan("actual"), F.col("actual"))).alias("max_actual"),
        F.min_by("step", F.struct(-F.col("_p50"), "step")).alias("_peak_step"),
    )
    levels = F.array(*map(F.lit, ("NORMAL", "WATCH", "MONITOR", "DISPATCH")))
    tiers = {"tier_sure": "max_p10", "tier_likely": "max_p50", "tier_possible": "max_p90", "tier_actual": "max_actual"}
    return days.select(
        *keys, "n_steps", "max_p10", "max_p50", "max_p90", "max_actual",
        add_hours(F.col("origin"), F.col("_peak_step")).alias("peak_ts"), *[tier(F.col(c)).alias(t) for t, c in tiers.items()],
    ).withColumn("missed", F.array_position(levels, F.col("tier_actual")) > F.array_position(levels, F.col("tier_possible")))
