"""Jobs on usual weather, which stands in where a station was silent for days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.config import Span
from gridspark.operators import timeseries as ts_ops
from gridspark.operators.normals import fit_normals, normal_value
from gridspark.session import cut_lineage
from gridspark.sources import tables, weather

HIDDEN_DAYS = (10, 11, 12, 20, 21, 22)  # of every month; hidden to measure how well three-day gaps are filled


def weather_normals(spark: SparkSession, root: str, span: Span = Span()) -> DataFrame:
    """Temperature of every site and hour of the span: observed, else the site's usual one for season and hour of day.

    Each site's rows carry the error of usual values in hidden three-day gaps, learned without them, beside that of
    interpolation in time."""
    sites = tables.sites(spark, root).select("site_id").distinct()
    hourly = weather.ingest_weather(tables.weather_obs(spark, root), tables.sites(spark, root)).hourly
    known = hourly.select("site_id", F.col("hour_ts").alias("ts"), F.col("temp_f").alias("observed"), F.lit(True).alias("seen"))
    hidden = F.dayofmonth("ts").isin(*HIDDEN_DAYS)
    hours = cut_lineage(ts_ops.hourly_spine(sites, span, ts_col="ts").join(known, ["site_id", "ts"], "left").withColumns(
        {"left": F.when(~hidden, F.col("observed")), "hidden": F.when(hidden, F.col("observed"))}))
    normals = fit_normals(hours, "site_id", "ts", "observed")
    trial = fit_normals(hours, "site_id", "ts", "left").withColumnRenamed("weights", "trial")
    filled = ts_ops.interpolate_time(hours.select("site_id", "ts", "hidden", "left"), ["site_id"], "ts", "left")
    errors = filled.where("hidden IS NOT NULL").join(trial, "site_id").groupBy("site_id").agg(
        F.avg(F.abs(F.col("hidden") - normal_value(F.col("ts"), "trial"))).alias("holdout_mae_f"),
        F.avg(F.abs(F.col("hidden") - F.col("left"))).alias("interpolation_mae_f"))
    share = hours.groupBy("site_id").agg((F.count("seen") / F.lit(span.hours)).alias("share_observed"))
    normal = normal_value(F.col("ts"))
    return hours.join(normals, "site_id", "left").join(share, "site_id").join(errors, "site_id", "left").select(
        "site_id", "ts", F.coalesce("observed", normal).alias("temp_f"), normal.alias("normal_f"), F.col("seen").isNotNull().alias("is_observed"),
        "share_observed", "holdout_mae_f", "interpolation_mae_f")
