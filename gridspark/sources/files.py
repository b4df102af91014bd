"""File sources and sinks: the panel as partitioned Parquet, topology and summary tables as CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NODE_SCHEMA = T.StructType(
    [
        T.StructField("feeder_id", T.StringType()),
        T.StructField("bus_id", T.IntegerType()),
        T.StructField("bus_name", T.StringType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("kv_base", T.DoubleType()),
        T.StructField("load_kw", T.DoubleType()),
        T.StructField("load_kvar", T.DoubleType()),
        T.StructField("is_substation", T.IntegerType()),
        T.StructField("is_reg_secondary", T.IntegerType()),
        T.StructField("is_solar_bus", T.IntegerType()),
        T.StructField("is_ev_bus", T.IntegerType()),
        T.StructField("is_storage_bus", T.IntegerType()),
        T.StructField("has_load", T.IntegerType()),
    ]
)

EDGE_SCHEMA = T.StructType(
    [
        T.StructField("feeder_id", T.StringType()),
        T.StructField("line_name", T.StringType()),
        T.StructField("direction", T.StringType()),
        T.StructField("from_bus", T.StringType()),
        T.StructField("to_bus", T.StringType()),
        T.StructField("from_idx", T.IntegerType()),
        T.StructField("to_idx", T.IntegerType()),
        T.StructField("length_mi", T.DoubleType()),
        T.StructField("phases", T.IntegerType()),
        T.StructField("r1", T.DoubleType()),
        T.StructField("x1", T.DoubleType()),
        T.StructField("z_mag", T.DoubleType()),
        T.StructField("z_total", T.DoubleType()),
        T.StructField("weight", T.DoubleType()),
        T.StructField("norm_amps", T.DoubleType()),
        T.StructField("is_switch", T.IntegerType()),
    ]
)


def write_panel(panel: DataFrame, path: str, fmt: str = "parquet", partition_by=("split", "year")) -> str:
    """Write a panel partitioned by split and year, so readers of one split prune the rest."""
    df = panel
    if "year" in partition_by and "year" not in df.columns:
        df = df.withColumn("year", F.year("ts"))
    writer = df.write.mode("overwrite").partitionBy(*[c for c in partition_by if c in df.columns])
    if fmt == "csv":
        writer = writer.option("header", True)
    writer.format(fmt).save(path)
    return path


def read_panel(spark: SparkSession, path: str, split: str | None = None) -> DataFrame:
    """Scan a written panel, keeping one split (a partition filter) and deriving date and hour."""
    df = spark.read.parquet(path)
    if split is not None:
        df = df.where(F.col("split") == split)
    return df.withColumns({"date": F.to_date("ts"), "hour": F.hour("ts")})


def write_table(df: DataFrame, path: str, order_by: list[str] | None = None) -> str:
    """A summary table as CSV with a header (ordered when asked)."""
    out = df.orderBy(*order_by) if order_by else df
    out.write.mode("overwrite").option("header", True).csv(path)
    return path


def write_topology(nodes: DataFrame, edges: DataFrame, path: str) -> tuple[str, str]:
    """Node and edge tables as CSV with headers."""
    n, e = f"{path}/nodes", f"{path}/edges"
    write_table(nodes.select(*NODE_SCHEMA.fieldNames()), n, ["feeder_id", "bus_id"])
    write_table(edges.select(*EDGE_SCHEMA.fieldNames()), e, ["feeder_id", "line_name", "direction"])
    return n, e


def read_topology(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Node and edge CSV tables with declared schemas (bus names stay text)."""
    reader = spark.read.option("header", True)
    return reader.schema(NODE_SCHEMA).csv(f"{path}/nodes"), reader.schema(EDGE_SCHEMA).csv(f"{path}/edges")
