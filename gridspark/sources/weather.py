"""Station weather reports: parsing, hourly resampling and site alignment."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridspark.functions.timeutil import floor_hour

# Temperature field: sign, four digits in tenths of a degree Celsius, comma, quality code.
TMP_PATTERN = r"^([+-])(\d{4}),(.*)$"
MISSING_DIGITS = "9999"


def parse_tmp(tmp: Column) -> tuple[Column, Column]:
    """(temp_c, quality) of a temperature field; the missing marker and bad text give null temp_c."""
    ok = tmp.rlike(TMP_PATTERN)
    sign = F.regexp_extract(tmp, TMP_PATTERN, 1)
    digits = F.regexp_extract(tmp, TMP_PATTERN, 2)
    value = digits.cast("double") / 10.0
    temp_c = F.when(ok & (digits != MISSING_DIGITS), F.when(sign == "-", -value).otherwise(value))
    quality = F.when(tmp.contains(","), F.regexp_extract(tmp, r",(.*)$", 1))
    return temp_c, quality


def to_fahrenheit(c: Column) -> Column:
    return c * 9.0 / 5.0 + 32.0


def read_weather_obs(weather_obs: DataFrame) -> DataFrame:
    """One parsed row per distinct report."""
    temp_c, quality = parse_tmp(F.col("tmp"))
    return weather_obs.dropDuplicates(["obs_id"]).select(
        "obs_id",
        "station_id",
        F.try_to_timestamp(F.col("obs_date"), F.lit("yyyy-MM-dd'T'HH:mm:ss")).cast("timestamp_ntz").alias("obs_ts"),
        "report_type",
        temp_c.alias("temp_c"),
        to_fahrenheit(temp_c).alias("temp_f"),
        quality.alias("quality"),
        "ghi_wm2",
    )


def resample_weather_hourly(parsed: DataFrame) -> DataFrame:
    """Hourly mean temperature per station from reports with a valid temperature."""
    valid = parsed.where(F.col("temp_c").isNotNull() & F.col("obs_ts").isNotNull())
    return valid.groupBy("station_id", floor_hour(F.col("obs_ts")).alias("hour_ts")).agg(
        F.avg("temp_c").alias("temp_c"), F.count_distinct("obs_id").alias("n_obs")
    )


@dataclass
class WeatherIngest:
    hourly: DataFrame
    quarantine: DataFrame


def ingest_weather(weather_obs: DataFrame, sites: DataFrame) -> WeatherIngest:
    """Hourly temperature and irradiance per site, plus the reports that do not parse."""
    parsed = read_weather_obs(weather_obs)
    bad = ~F.coalesce(F.col("tmp").rlike(TMP_PATTERN), F.lit(False)) | F.try_to_timestamp(
        F.col("obs_date"), F.lit("yyyy-MM-dd'T'HH:mm:ss")
    ).isNull()
    quarantine = weather_obs.dropDuplicates(["obs_id"]).where(bad)
    valid_temp = F.col("temp_c").isNotNull()
    per_station = (
        parsed.where(F.col("obs_ts").isNotNull())
        .groupBy("station_id", floor_hour(F.col("obs_ts")).alias("hour_ts"))
        .agg(
            F.avg(F.when(valid_temp, F.col("temp_c"))).alias("temp_c"),
            F.avg("ghi_wm2").alias("ghi_wm2"),
            F.count_if(valid_temp).alias("n_obs"),
        )
        .where(F.col("n_obs") > 0)
    )
    hourly = per_station.join(sites.select("site_id", "station_id"), "station_id").select(
        "site_id",
        "hour_ts",
        "temp_c",
        to_fahrenheit(F.col("temp_c")).alias("temp_f"),
        "ghi_wm2",
        "n_obs",
    )
    return WeatherIngest(hourly, quarantine)
