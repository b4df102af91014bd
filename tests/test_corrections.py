"""Edge cases of neighbour weighting, persistence, clean-up of values and tied quantiles."""

import datetime as dt

from pyspark.sql import functions as F

from gridspark.functions import quantiles
from gridspark.functions.timeutil import floor_hour
from gridspark.operators import evaluation

T0 = dt.datetime(2024, 3, 10, 2)


def test_persistence_uses_readings_before_the_span(spark):
    day = dt.timedelta(days=1)
    hourly = spark.createDataFrame([("f", "a", T0 - day, 3.0), ("f", "a", T0, 5.0)], "feeder_id string, bus_name string, hour_ts timestamp_ntz, load_kw double")
    assert [(r.actual, r.prediction) for r in evaluation.persistence_forecast(hourly, T0, T0).collect()] == [(5.0, 3.0)]


def test_hours_do_not_move_at_clock_changes(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2024-03-10 02:30:15.250001",)], "t string").select(floor_hour(F.col("t").cast("timestamp_ntz")).alias("t"))
        assert df.select(F.col("t").cast("string")).first()[0] == "2024-03-10 02:00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_tied_values_are_their_own_quantile(spark):
    df = spark.range(5000).select(F.lit("g").alias("g"), F.when(F.col("id") < 4900, 7.0).otherwise(F.col("id").cast("double")).alias("v"))
    got = {r.q: r.value for r in quantiles.exact_quantiles(df, ["g"], "v", (0.5, 1.0)).collect()}
    assert got == {0.5: 7.0, 1.0: 4999.0}
