"""Readers of the landed raw tables of a table folder (one Parquet file or folder per table)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Key columns whose equal rows are copies of one landed row.
COPY_KEYS = {
    "circuit_text": ["feeder_id", "file_name", "line_no"],
    "load_shapes": ["profile", "hour"],
    "forecasts": ["run_id", "scenario", "feeder_id", "bus_name", "origin", "step", "target", "model", "split"],
}


def table_path(root: str, name: str) -> str:
    path = os.path.join(root, f"{name}.parquet")
    return path if os.path.exists(path) or "://" in root else os.path.join(root, name)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table; copies of the same landed row are read once where the key says so."""
    df = spark.read.parquet(table_path(root, name))
    keys = COPY_KEYS.get(name)
    if keys:
        df = df.dropDuplicates(keys)
    return df


def circuit_text(spark, root):
    return read_table(spark, root, "circuit_text")


def feeders(spark, root):
    return read_table(spark, root, "feeders")


def sites(spark, root):
    return read_table(spark, root, "sites")


def heat_events(spark, root):
    return read_table(spark, root, "heat_events")


def load_shapes(spark, root):
    return read_table(spark, root, "load_shapes")


def bus_roles(spark, root):
    return read_table(spark, root, "bus_roles")


def weather_obs(spark, root):
    return read_table(spark, root, "weather_obs")


def demand_pages(spark, root):
    return read_table(spark, root, "demand_pages")


def meter_readings(spark, root):
    return read_table(spark, root, "meter_readings")


def forecasts(spark, root):
    return read_table(spark, root, "forecasts")


def normalise_bus(col):
    """Bus names match circuit names after trimming and lower-casing."""
    return F.lower(F.regexp_replace(col, r"^\s+|\s+$", ""))
