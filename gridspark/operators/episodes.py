"""Runs of consecutive hours per bus: gaps in the metered load and spells of overload."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridspark.functions.timeutil import add_hours
from gridspark.operators.planning import BUS, tier


def outages(hourly: DataFrame) -> DataFrame:
    """Runs of hours without a row between a bus's first and last row.

    `missing_kwh` sums the bus's usual load at the missing hours of day; `max_buses_out` is the
    largest number of the feeder's buses that miss one hour of the run at once."""
    before = F.lag("hour_ts").over(Window.partitionBy(*BUS).orderBy("hour_ts"))
    gaps = hourly.select(*BUS, add_hours(before, 1).alias("start_ts"), add_hours(F.col("hour_ts"), -1).alias("end_ts"))
    hours = F.explode(F.sequence("start_ts", "end_ts", F.expr("INTERVAL 1 HOUR")))
    dark = gaps.where("start_ts <= end_ts").select("*", hours.alias("ts")).withColumn("hour", F.hour("ts"))
    usual = hourly.groupBy(*BUS, F.hour("hour_ts").alias("hour")).agg(F.avg("load_kw").alias("usual_kw"))
    together = dark.groupBy("feeder_id", "ts").agg(F.count("*").alias("n_out"))
    return dark.join(usual, [*BUS, "hour"], "left").join(together, ["feeder_id", "ts"]).groupBy(*BUS, "start_ts", "end_ts").agg(
        F.count("*").alias("n_hours"),
        F.coalesce(F.sum("usual_kw"), F.lit(0.0)).alias("missing_kwh"),
        F.max("n_out").alias("max_buses_out"),
    )


def overload_episodes(thermal: DataFrame, threshold_pct: float = 10.0) -> DataFrame:
    """Unbroken runs of hours whose thermal loading reaches the threshold, with their peak and its tier."""
    hot = thermal.where(F.col("thermal_pct") >= threshold_pct)
    position = F.row_number().over(Window.partitionBy(*BUS).orderBy("hour_ts"))
    runs = hot.withColumn("_n", position).withColumn("_run", add_hours(F.col("hour_ts"), -F.col("_n")))
    return runs.groupBy(*BUS, "_run").agg(
        F.min("hour_ts").alias("start_ts"),
        F.max("hour_ts").alias("end_ts"),
        F.count("*").alias("n_hours"),
        F.max("thermal_pct").alias("peak_thermal_pct"),
        F.min_by("hour_ts", F.struct(-F.col("thermal_pct"), "hour_ts")).alias("peak_ts"),
    ).drop("_run").withColumn("tier", tier(F.col("peak_thermal_pct")))
