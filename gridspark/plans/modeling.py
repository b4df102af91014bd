"""Model-input, training, scoring and what-if jobs over the metered bus-hour panel."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.config import ScenarioParams, SplitParams, Span
from gridspark.functions.timeutil import add_hours
from gridspark.operators import estimation as est
from gridspark.operators import forecasting as fx
from gridspark.operators import graph, lookback
from gridspark.operators import scenarios as sc
from gridspark.operators import timeseries as ts_ops
from gridspark.operators.evaluation import forecast_metrics
from gridspark.plans import ingest
from gridspark.plans.estimation import ev_load as ev_load_job
from gridspark.plans.network import load_network
from gridspark.plans.panel import load_panel, site_hours
from gridspark.session import cut_lineage, run_folder, stored
from gridspark.sources import tables

POINT_TARGETS = ("net_load_kw", "thermal_pct")


def scenario_inputs(spark: SparkSession, root: str, span: Span = Span()) -> DataFrame:
    """The panel joined to site-hour multipliers (by site and hour) and lag features."""
    panel = load_panel(spark, root, span, keep_site=True)
    factors = est.heat_multiplier(
        est.load_multiplier(site_hours(spark, root, span), tables.load_shapes(spark, root))
    ).select("site_id", "ts", "load_mult", "temp_x_load_mult", "heat_scenario_mult")
    j = panel.join(factors, ["site_id", "ts"], "left")
    return ts_ops.lag_features(j, ["feeder_id", "bus_name"])


def apply_heat(spark: SparkSession, root: str, p: ScenarioParams = ScenarioParams()) -> DataFrame:
    df = sc.apply_heat(scenario_inputs(spark, root), p.heat_start, p.heat_end, p)
    return df.select(
        "feeder_id", "bus_name", "ts", "temp_f", "temp_lag1", "temp_lag24", "is_heatdome", "heat_scenario_mult",
        "temp_x_load_mult",
    )


def apply_ev_growth(spark: SparkSession, root: str, p: ScenarioParams = ScenarioParams()) -> DataFrame:
    panel = ts_ops.calendar_features(load_panel(spark, root).drop("hour"))
    ev = ev_load_job(spark, root).select("ts", "ev_charging_kw")
    return sc.apply_ev_growth(panel.join(ev, "ts", "left"), p).select(
        "feeder_id", "bus_name", "ts", "ev_charging_kw", "is_duck_curve_window"
    )


def fit_scaler(spark: SparkSession, root: str, split: SplitParams = SplitParams()) -> DataFrame:
    train = ts_ops.assign_split(load_panel(spark, root), "ts", split).where(F.col("split") == "train")
    return fx.fit_scaler(train, ("net_load_kw", "temp_f", "thermal_pct"))


def snapshots(spark: SparkSession, root: str) -> DataFrame:
    dense = ingest.densify_bus_load(spark, root)
    return fx.snapshots(dense, load_network(spark, root).buses)


def sliding_windows(spark: SparkSession, root: str) -> DataFrame:
    return fx.sliding_windows(ts_ops.assign_split(load_panel(spark, root)))


def propagate_neighbours(spark: SparkSession, root: str) -> DataFrame:
    return graph.propagate(ingest.densify_bus_load(spark, root), load_network(spark, root).edges)


def weighted_neighbours(spark: SparkSession, root: str) -> DataFrame:
    return graph.weighted_neighbours(ingest.densify_bus_load(spark, root), load_network(spark, root).edges)


def model_panel(spark: SparkSession, root: str, span: Span = Span(), split: SplitParams = SplitParams()) -> DataFrame:
    """Dense bus-hour model inputs: load, weather, heat, EV, calendar, neighbour load and split."""
    network = load_network(spark, root)
    base = stored(scenario_inputs(spark, root, span))
    ev = ev_load_job(spark, root, span).select("ts", F.col("ev_charging_kw").alias("_ev"))
    flags = network.nodes.select("feeder_id", "bus_name", "is_ev_bus")
    nbr = graph.propagate(
        base.select("feeder_id", "bus_name", F.col("ts").alias("hour_ts"), F.col("net_load_kw").alias("load_kw")),
        network.edges, hops=1,
    ).select("feeder_id", "bus_name", F.col("hour_ts").alias("ts"), F.col("hop1_kw").alias("nbr_kw"))
    df = (
        base.join(ev, "ts", "left")
        .join(flags, ["feeder_id", "bus_name"], "left")
        .join(nbr, ["feeder_id", "bus_name", "ts"], "left")
        .withColumn("ev_charging_kw", F.when(F.col("is_ev_bus") == 1, F.col("_ev")).otherwise(F.lit(0.0)))
    )
    df = ts_ops.calendar_features(df.drop("hour"))
    df = df.withColumn("is_duck_curve_window", F.col("is_evening"))
    return ts_ops.assign_split(df, "ts", split)


def _origins(spark: SparkSession, root: str) -> DataFrame:
    """One row per target, bus and origin with the day before of the bus and its neighbours, and the day ahead."""
    panel = cut_lineage(ts_ops.assign_split(load_panel(spark, root)).select("feeder_id", "bus_name", "ts", "split", *POINT_TARGETS))
    near = lookback.neighbour_means(panel, load_network(spark, root).edges, list(POINT_TARGETS))
    panel = cut_lineage(panel.join(near, ["feeder_id", "bus_name", "ts"], "left"))
    return reduce(DataFrame.unionByName, [lookback.origin_rows(panel, target) for target in POINT_TARGETS])


def train_point_forecaster(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Fit candidate forecasters of net load and thermal loading on the last day of each bus and its neighbours.

    Saves the one with the lowest validation error per target in `out_dir`, or in a folder of this run, and
    returns all candidates with their errors."""
    model = lookback.fit_lookback(cut_lineage(_origins(spark, root).where("split <> 'test'")))
    model.save(spark, out_dir or run_folder(spark, "point_forecaster"))
    rows = [(t, r, model.errors.get((t, r)), r == model.best(t)) for t in model.weights for r in model.weights[t]]
    return spark.createDataFrame(rows, "target string, ridge double, val_mae double, selected boolean")


def _fitted(spark: SparkSession, root: str, targets=POINT_TARGETS) -> tuple[DataFrame, fx.FittedForecaster]:
    """The hourly features of all buses and a forecaster fitted on them."""
    hours = fx.hourly_features(model_panel(spark, root)).select(
        *fx.BUS, "ts", "hour", "split", "temp_lag1", "temp_lag24", *fx.ORIGIN_FEATURES, *fx.HOUR_FEATURES, *POINT_TARGETS)
    hours = stored(hours)
    return hours, fx.fit_forecaster(hours, targets)


def batch_forecast(spark: SparkSession, root: str, model_dir: str | None = None) -> DataFrame:
    """The 24 hours after every test origin of each bus and target, in kW and percent, beside actuals.

    Scores with the forecaster saved in `model_dir`; without a folder, one is trained and saved in a new one first."""
    rows = cut_lineage(_origins(spark, root))
    if model_dir is None:
        model_dir = run_folder(spark, "point_forecaster")
        lookback.fit_lookback(rows).save(spark, model_dir)
    scored = lookback.LookbackForecaster.load(spark, model_dir).predict(rows.where("split = 'test'"))
    return scored.withColumn("target_ts", add_hours(F.col("origin"), F.col("step")))


def feature_importance(spark: SparkSession, root: str, target: str = "net_load_kw") -> DataFrame:
    """Rise in validation MSE when each input is replaced by its training mean."""
    _, fitted = _fitted(spark, root, (target,))
    base = fitted.val_mse(target)
    rows = [(c, mse, base, mse - base) for c in fx.FEATURES if (mse := fitted.val_mse(target, c)) is not None]
    return spark.createDataFrame(rows, "feature string, val_mse double, base_val_mse double, mse_rise double")


# The heat interval of scored scenarios lies in the test split, which no model has seen.
TEST_HEAT = ScenarioParams(heat_start=SplitParams().test_start, heat_end=Span().end)


def _scenarios(hours: DataFrame, p: ScenarioParams) -> dict[str, DataFrame]:
    """Baseline, heat and EV-growth features. No scenario changes the loads that the lagged features are made of."""
    evening = hours.withColumn("is_evening", F.col("is_duck_curve_window"))
    return {"baseline": hours, "heat": sc.apply_heat(hours, p.heat_start, p.heat_end, p), "ev": sc.apply_ev_growth(evening, p)}


def score_scenarios(spark: SparkSession, root: str, p: ScenarioParams = TEST_HEAT) -> DataFrame:
    """Forecasts of baseline and perturbed inputs by the same model and scaler, with MAE against
    the unchanged actuals per scenario and target."""
    hours, fitted = _fitted(spark, root)
    fc = fx.predict(fitted, _scenarios(hours, p), POINT_TARGETS).withColumns({"split": F.lit("test"), "run_id": F.lit(0).cast("long")})
    return forecast_metrics(fc, ("scenario", "target"))


def stress_test_run(spark: SparkSession, root: str, out_dir: str | None = None,
                    p: ScenarioParams = TEST_HEAT) -> DataFrame:
    """Score baseline, heat and EV inputs, then build profiles, per-bus summaries and alerts;
    with out_dir, write them as CSV with headers. Returns the per-bus summary."""
    hours, fitted = _fitted(spark, root)
    fc = fx.predict(fitted, _scenarios(hours, p), POINT_TARGETS).withColumns(
        {"model": F.lit("point"), "run_id": F.lit(0).cast("long"), "split": F.lit("test")}
    )
    summary = sc.scenario_summary(fc)
    if out_dir:
        alerts = sc.overload_alerts(summary, p.alert_threshold_pct)
        sc.scenario_profile(fc).orderBy("feeder_id", "scenario", "origin").write.mode("overwrite").option(
            "header", True).csv(os.path.join(out_dir, "profiles"))
        summary.orderBy("feeder_id", "bus_name", "scenario").write.mode("overwrite").option("header", True).csv(
            os.path.join(out_dir, "summary"))
        alerts.orderBy(F.desc("peak_thermal_pct"), "feeder_id", "bus_name").write.mode("overwrite").option(
            "header", True).csv(os.path.join(out_dir, "alerts"))
    return summary
