"""Bulk ingest of circuit description records of many feeders.

The circuit text arrives as one row per text line (feeder_id, file_name, line_no, line).
Each parser keeps the records of one file kind, tokenises them with Column expressions
and resolves repeats by text order (file name, then line number), all per feeder, so
the work partitions by feeder and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.config import NetworkParams
from gridspark.functions.text import (
    FILE_KINDS,
    bus_of,
    clean_record,
    integer,
    keyword,
    number,
    object_name,
    tokens,
)


def records(circuit_text: DataFrame, kind: str) -> DataFrame:
    """Cleaned, non-empty, non-continuation records of one file kind."""
    rec = clean_record(F.col("line"))
    return (
        circuit_text.where(F.col("file_name").rlike(FILE_KINDS[kind]))
        .select("feeder_id", "file_name", "line_no", rec.alias("record"))
        .where((F.length("record") > 0) & ~F.col("record").startswith("~"))
    )


def _latest(df: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """Keep the record that comes last in text order (file name, then line number) per key."""
    order = F.struct("file_name", "line_no")
    rec = F.max_by(F.struct(*cols), order).alias("r")
    return df.groupBy(*keys).agg(rec).select(*keys, *[F.col(f"r.{c}").alias(c) for c in cols])


def read_bus_coords(circuit_text: DataFrame) -> DataFrame:
    """Bus coordinates: `bus x y` records; the later record of a bus wins."""
    t = tokens(F.col("record"))
    parsed = records(circuit_text, "coords").select(
        "feeder_id",
        "file_name",
        "line_no",
        F.size(t).alias("n"),
        F.lower(t[0]).alias("bus_name"),
        number(t[1]).alias("x"),
        number(t[2]).alias("y"),
    )
    valid = parsed.where((F.col("n") >= 3) & F.col("x").isNotNull() & F.col("y").isNotNull())
    return _latest(valid, ["feeder_id", "bus_name"], ["x", "y"])


def read_loads(circuit_text: DataFrame) -> DataFrame:
    """Load records with a bus; two loads on one bus stay two rows."""
    rec = F.col("record")
    name = object_name(rec, "load")
    bus1 = keyword(rec, "bus1")
    return (
        records(circuit_text, "loads")
        .select(
            "feeder_id",
            F.lower(name).alias("load_name"),
            bus_of(bus1).alias("bus_name"),
            F.coalesce(number(keyword(rec, "kw")), F.lit(0.0)).alias("kw"),
            F.coalesce(number(keyword(rec, "kvar")), F.lit(0.0)).alias("kvar"),
            F.coalesce(integer(keyword(rec, "phases")), F.lit(1)).alias("phases"),
            F.coalesce(integer(keyword(rec, "model")), F.lit(1)).alias("model"),
        )
        .where(F.col("load_name").isNotNull() & F.col("bus_name").isNotNull() & (F.col("bus_name") != ""))
    )


def read_line_codes(circuit_text: DataFrame, params: NetworkParams = NetworkParams()) -> DataFrame:
    """Line codes from their header record only; continuation matrices are ignored."""
    rec = F.col("record")
    parsed = records(circuit_text, "linecodes").select(
        "feeder_id",
        "file_name",
        "line_no",
        F.lower(object_name(rec, "linecode")).alias("code"),
        F.coalesce(number(keyword(rec, "r1")), F.lit(params.code_r1)).alias("r1"),
        F.coalesce(number(keyword(rec, "x1")), F.lit(params.code_x1)).alias("x1"),
        F.coalesce(number(keyword(rec, "r0")), F.lit(params.code_r0)).alias("r0"),
        F.coalesce(number(keyword(rec, "x0")), F.lit(params.code_x0)).alias("x0"),
    ).where(F.col("code").isNotNull())
    return _latest(parsed, ["feeder_id", "code"], ["r1", "x1", "r0", "x0"])


def read_lines(circuit_text: DataFrame, params: NetworkParams = NetworkParams()) -> DataFrame:
    """Line records with both ends; transformers, commands and half-defined lines are dropped."""
    rec = F.col("record")
    bus1 = keyword(rec, "bus1")
    bus2 = keyword(rec, "bus2")
    code = keyword(rec, "linecode")
    parsed = records(circuit_text, "master").select(
        "feeder_id",
        "file_name",
        "line_no",
        F.lower(object_name(rec, "line")).alias("line_name"),
        bus_of(bus1).alias("from_bus"),
        bus_of(bus2).alias("to_bus"),
        F.coalesce(number(keyword(rec, "length")), F.lit(params.line_length)).alias("length_mi"),
        F.coalesce(integer(keyword(rec, "phases")), F.lit(params.line_phases)).alias("phases"),
        F.coalesce(number(keyword(rec, "normamps")), F.lit(params.norm_amps)).alias("norm_amps"),
        F.when(code != "", F.lower(code)).alias("code"),
        number(keyword(rec, "r1")).alias("r1"),
        number(keyword(rec, "x1")).alias("x1"),
    )
    valid = parsed.where(
        F.col("line_name").isNotNull()
        & F.col("from_bus").isNotNull()
        & (F.col("from_bus") != "")
        & F.col("to_bus").isNotNull()
        & (F.col("to_bus") != "")
    )
    cols = ["from_bus", "to_bus", "length_mi", "phases", "norm_amps", "code", "r1", "x1"]
    return _latest(valid, ["feeder_id", "line_name"], cols)


def read_circuit_sources(circuit_text: DataFrame) -> DataFrame:
    """Substation bus per feeder: Bus1 of the first `New Circuit` record."""
    rec = F.col("record")
    parsed = records(circuit_text, "master").select(
        "feeder_id",
        "file_name",
        "line_no",
        bus_of(keyword(rec, "bus1")).alias("source_bus"),
        object_name(rec, "circuit").alias("circuit"),
    ).where(F.col("circuit").isNotNull() & F.col("source_bus").isNotNull())
    return parsed.groupBy("feeder_id").agg(
        F.min_by("source_bus", F.struct("file_name", "line_no")).alias("source_bus")
    )


def read_fixed_links(circuit_text: DataFrame) -> DataFrame:
    """What joins buses and never opens: transformers between their two buses, and sources (a is null) to theirs."""
    rec = F.col("record")
    pair = r"(?i)\sbuses=\[\s*([^\s,\]]+)[\s,]+([^\s,\]]+)"
    master = records(circuit_text, "master")
    transformers = master.where(object_name(rec, "transformer").isNotNull() & rec.rlike(pair)).select(
        "feeder_id", F.lit("transformer").alias("kind"), object_name(rec, "transformer").alias("name"),
        bus_of(F.regexp_extract(rec, pair, 1)).alias("a"), bus_of(F.regexp_extract(rec, pair, 2)).alias("b"),
    )
    sources = master.select(
        "feeder_id", F.lit("source").alias("kind"), object_name(rec, "circuit").alias("name"),
        F.lit(None).cast("string").alias("a"), bus_of(keyword(rec, "bus1")).alias("b"),
    ).where("name IS NOT NULL AND b <> ''")
    return transformers.unionByName(sources)
