"""Validation, deduplication and hourly roll-up of landed meter readings.

Readings are keyed by (meter_id, meter_ts). Resent rows repeat a reading_id; corrections
arrive later under a new reading_id; the row received last is the current one. All
grouping is by fine-grained keys, so a feeder holding a large share of the rows still
spreads over many tasks, and partial aggregation combines rows before each shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridspark.config import Span
from gridspark.functions.timeutil import floor_hour
from gridspark.sources.tables import normalise_bus

SENTINEL_KW = -9999.0
TASKS_PER_SPLIT = 8  # that share the buses metered in one split of the readings (128 MB at most)

CLEAN_COLUMNS = [
    "meter_id", "meter_ts", "feeder_id", "bus_name", "interval_min", "kw", "kvar", "quality", "received_at",
]


def kw_problem(kw: Column | None = None) -> Column:
    """Why a reading's kW is unusable, or null when it is usable."""
    kw = F.col("kw") if kw is None else kw
    return (
        F.when(kw.isNull(), "kw_missing")
        .when(F.isnan(kw), "kw_nan")
        .when(kw == SENTINEL_KW, "kw_sentinel")
    )


def usable_kw(kw: Column | None = None) -> Column:
    kw = F.col("kw") if kw is None else kw
    return kw.isNotNull() & ~F.isnan(kw) & (kw != SENTINEL_KW)


def _normalised(readings: DataFrame) -> DataFrame:
    return readings.withColumns(
        {"bus_name": normalise_bus(F.col("bus_name")), "quality": F.upper(F.col("quality"))}
    )


def current_readings(valid: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """One row per (meter_id, meter_ts): the one received last (larger reading_id on ties).

    `cols` narrows the carried columns (the winning row's values travel in one struct, which
    column pruning cannot narrow by itself)."""
    if cols is None:
        cols = [c for c in CLEAN_COLUMNS if c not in ("meter_id", "meter_ts")] + ["reading_id"]
    latest = valid.groupBy("meter_id", "meter_ts").agg(
        F.max_by(F.struct(*cols), F.struct("received_at", "reading_id")).alias("r")
    )
    out = latest.select("meter_id", "meter_ts", *[F.col(f"r.{c}").alias(c) for c in cols])
    return out.withColumn("is_corrected", F.col("quality") == "COR") if "quality" in cols else out


def bus_tasks(readings: DataFrame) -> int:
    """How many tasks should share the buses' hours, by the size of the landed readings."""
    return TASKS_PER_SPLIT * readings.rdd.getNumPartitions()


@dataclass
class MeterIngest:
    cleaned: DataFrame
    quarantine: DataFrame
    counts: DataFrame


def ingest_meter_readings(readings: DataFrame, feeders: DataFrame) -> MeterIngest:
    """Split readings into current valid rows and quarantined rows with a reason, with run counts."""
    known = feeders.select("feeder_id").distinct().withColumn("_known", F.lit(True))
    tagged = (
        _normalised(readings)
        .join(known, "feeder_id", "left")
        .withColumn(
            "reason",
            F.coalesce(kw_problem(), F.when(F.col("_known").isNull(), F.lit("unknown_feeder"))),
        )
        .drop("_known")
    )
    valid = tagged.where(F.col("reason").isNull()).drop("reason")
    quarantine = tagged.where(F.col("reason").isNotNull())
    cleaned = current_readings(valid)
    counts = tagged.agg(
        F.count("*").alias("rows_read"),
        F.count_distinct("reading_id").alias("distinct_readings"),
        F.count_if(F.col("reason").isNotNull()).alias("rows_quarantined"),
        F.count_distinct(F.when(F.col("reason").isNull(), F.struct("meter_id", "meter_ts"))).alias("rows_kept"),
        F.count_if(F.col("quality") == "COR").alias("rows_corrected"),
    ).withColumn("rows_repeated", F.col("rows_read") - F.col("distinct_readings"))
    return MeterIngest(cleaned, quarantine, counts)


def kept_readings(readings: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Current usable readings (no feeder check): usable kW, the latest received per interval."""
    return current_readings(_normalised(readings).where(usable_kw()), cols)


def hourly_bus_load(readings: DataFrame) -> DataFrame:
    """Hourly mean metered kW (and mean non-null kvar) per bus from current usable readings."""
    kept = kept_readings(readings, ["feeder_id", "bus_name", "kw", "kvar"])
    return kept.groupBy("feeder_id", "bus_name", floor_hour(F.col("meter_ts")).alias("hour_ts")).agg(
        F.avg("kw").alias("load_kw"),
        F.avg("kvar").alias("kvar"),
        F.count("*").alias("n_readings"),
    )


def meter_data_quality(readings: DataFrame, span: Span = Span()) -> DataFrame:
    """Per meter: expected, received, repeated, corrected, invalid and late intervals."""
    per_interval = readings.groupBy("meter_id", "interval_min").agg(F.count("*").alias("n"))
    main_interval = per_interval.groupBy("meter_id").agg(
        F.max_by("interval_min", F.struct("n", -F.col("interval_min"))).alias("interval_min")
    )
    late = F.col("received_at") > F.col("meter_ts") + F.expr("INTERVAL 24 HOURS")
    stats = readings.groupBy("meter_id").agg(
        F.min("feeder_id").alias("feeder_id"),
        F.count_distinct("meter_ts").alias("distinct_intervals"),
        (F.count("*") - F.count_distinct("reading_id")).alias("repeats"),
        F.count_if(F.upper("quality") == "COR").alias("corrections"),
        F.count_if(~usable_kw()).alias("invalid"),
        F.count_if(late).alias("late"),
    )
    expected = (F.lit(span.hours * 60) / F.col("interval_min")).cast("long")
    return stats.join(main_interval, "meter_id").select(
        "meter_id",
        "feeder_id",
        "interval_min",
        expected.alias("expected"),
        "distinct_intervals",
        "repeats",
        "corrections",
        "invalid",
        "late",
        (100.0 * F.col("distinct_intervals") / expected).alias("coverage_pct"),
    )
