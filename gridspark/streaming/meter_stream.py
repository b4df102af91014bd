"""Streaming hourly bus load from meter readings as they land, corrections included.

A reading counts once per (meter_id, meter_ts): the copy received last. Because a later
correction must replace a value already counted, and may move it to another bus, the operator
keeps, per meter and month, the current reading of each interval in Structured Streaming state
(`applyInPandasWithState`) and emits what the meter now adds to each bus in the hours that new
readings fall in; a bus that loses its readings gets a row without any.
State per meter-month is bounded by the intervals of one month; with shorter periods most of the time
goes to starting on the next group. On a stream with an
event-time watermark (the allowed lateness, longer than the month readings may arrive late)
a month's state is dropped once no reading can reach it any more, so the state store does not
grow with the stream's history. Output rows are updates keyed by meter, bus and hour; the
hourly load of a bus comes from the latest row per key.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from gridspark.functions.timeutil import floor_hour
from gridspark.sources.meters import usable_kw
from gridspark.sources.tables import normalise_bus

OUTPUT_SCHEMA = T.StructType(
    [
        T.StructField("meter_id", T.StringType()),
        T.StructField("feeder_id", T.StringType()),
        T.StructField("bus_name", T.StringType()),
        T.StructField("hour_ts", T.TimestampNTZType()),
        T.StructField("sum_kw", T.DoubleType()),
        T.StructField("n_readings", T.LongType()),
    ]
)

# A meter's month of readings, packed into one value: Spark hands it on as it is, where arrays are converted item by item.
STATE_SCHEMA = T.StructType([T.StructField("readings", T.BinaryType())])
READINGS = pa.schema(
    [("hour", pa.int32()), ("feeder_id", pa.string()), ("bus_name", pa.string()), ("meter_ts", pa.int64()), ("received_at", pa.int64()),
     ("reading_id", pa.int64()), ("kw", pa.float64())])
MONTH_HOURS = 31 * 24
BEFORE_ALL = -(2**63)  # stands for a missing time or number


def prepare(readings: DataFrame, *others: str) -> DataFrame:
    """Usable readings with normalised bus names, the month they count for, their hour in it and integer time columns,
    beside any other columns named."""
    number = lambda c: F.coalesce(c, F.lit(BEFORE_ALL))
    return readings.where(usable_kw()).select(
        "feeder_id",
        normalise_bus(F.col("bus_name")).alias("bus_name"),
        F.trunc("meter_ts", "month").alias("month"),
        F.coalesce((F.dayofmonth("meter_ts") - 1) * 24 + F.hour("meter_ts"), F.lit(0)).alias("hour"),
        "meter_id",
        number(F.unix_micros(F.col("meter_ts").cast("timestamp"))).alias("meter_ts"),
        number(F.unix_micros(F.col("received_at").cast("timestamp"))).alias("received_at"),
        number(F.col("reading_id")).alias("reading_id"),
        "kw",
        *others,
    )


def pack(rows: pd.DataFrame) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, READINGS, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(pa.RecordBatch.from_arrays([pa.array(rows[f.name], f.type, from_pandas=True) for f in READINGS], schema=READINGS))
    return sink.getvalue().to_pybytes()


def unpack(packed: bytes) -> pd.DataFrame:
    return pa.ipc.open_stream(packed).read_pandas(use_threads=False)


def fold_month(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState,
               lateness_ms: int | None = None) -> Iterator[pd.DataFrame]:
    """Merge new readings of one meter and month into its state and emit the sums of their hours per bus.

    With a lateness, the state expires when the watermark passes the month's end plus the
    lateness; an expired month has already emitted its final sums and emits nothing more."""
    if state.hasTimedOut:
        state.remove()
        return
    parts = [b[READINGS.names] for b in batches]
    changed = np.zeros(MONTH_HOURS, bool)
    for p in parts:
        changed[p["hour"].to_numpy()] = True
    if state.exists:
        parts.append(unpack(state.get[0]))
    rows = pd.concat(parts, ignore_index=True) if len(parts) > 1 else parts[0]
    meter_ts = rows["meter_ts"].to_numpy()
    order = np.lexsort((rows["reading_id"].to_numpy(), rows["received_at"].to_numpy(), meter_ts))
    current = order[np.append(meter_ts[order][1:] != meter_ts[order][:-1], True)]
    state.update((pack(rows.iloc[current]),))
    meter_id, month = key
    start = pd.Timestamp(month)
    if lateness_ms is not None:
        state.setTimeoutTimestamp((start + pd.offsets.MonthBegin()).value // 1_000_000 + lateness_ms)
    # Hours of a bus that only replaced readings fell in are emitted too, without any reading.
    (feeder, feeders), (bus, buses) = (pd.factorize(rows[c], use_na_sentinel=False) for c in ("feeder_id", "bus_name"))
    places, place = np.unique((feeder * len(buses) + bus) * MONTH_HOURS + rows["hour"].to_numpy(), return_inverse=True)
    sums = np.bincount(place[current], rows["kw"].to_numpy()[current], len(places))
    counts = np.bincount(place[current], minlength=len(places))
    emitted = changed[places % MONTH_HOURS]
    at = places[emitted] // MONTH_HOURS
    yield pd.DataFrame(
        {
            "meter_id": meter_id,
            "feeder_id": feeders.take(at // len(buses)),
            "bus_name": buses.take(at % len(buses)),
            "hour_ts": start + pd.to_timedelta(places[emitted] % MONTH_HOURS, unit="h"),
            "sum_kw": sums[emitted],
            "n_readings": counts[emitted],
        }
    )


def _milliseconds(interval: str) -> int:
    number, unit = interval.split()
    scale = {"day": 86_400_000, "hour": 3_600_000, "minute": 60_000, "second": 1_000}[unit.rstrip("s")]
    return int(float(number) * scale)


def hourly_load_updates(readings: DataFrame, lateness: str | None = None) -> DataFrame:
    """Streaming (or batch) DataFrame of updates: what each meter adds to a bus and hour after each change.

    On a stream, `lateness` ("<n> days|hours|minutes|seconds") sets the event-time watermark
    on the reading's hour; rows older than the watermark are dropped and expired months leave
    the state store. None, the default, counts readings however late they are and keeps every
    month's state for the life of the query."""
    if lateness is None or not readings.isStreaming:
        prepared = prepare(readings)
        fold, timeout = fold_month, GroupStateTimeout.NoTimeout
    else:
        timed = readings.withColumn("event_ts", floor_hour(F.col("meter_ts")).cast("timestamp")).withWatermark("event_ts", lateness)
        prepared = prepare(timed, "event_ts")
        fold, timeout = partial(fold_month, lateness_ms=_milliseconds(lateness)), GroupStateTimeout.EventTimeTimeout
    return prepared.groupBy("meter_id", "month").applyInPandasWithState(
        fold, OUTPUT_SCHEMA, STATE_SCHEMA, "update", timeout
    )


def hourly_load(updates: DataFrame) -> DataFrame:
    """Hourly mean load per bus from an update log (with a batch_id column)."""
    keys = ["feeder_id", "bus_name", "hour_ts"]
    latest = updates.groupBy("meter_id", *keys).agg(F.max_by(F.struct("sum_kw", "n_readings"), F.col("batch_id")).alias("r"))
    total = latest.where("r.n_readings > 0").groupBy(*keys).agg(F.sum("r.sum_kw").alias("kw"), F.sum("r.n_readings").alias("n_readings"))
    return total.select(*keys, (F.col("kw") / F.col("n_readings")).alias("load_kw"), "n_readings")
