"""Time helpers for zone-less hourly timestamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_hour(ts: Column) -> Column:
    """Floor a timestamp to its hour, keeping it zone-less: no clock change of the session's zone moves it."""
    t = ts.cast("timestamp_ntz")
    return t - F.make_dt_interval(F.lit(0), F.lit(0), F.minute(t), F.date_part(F.lit("SECOND"), t))


def ts_lit(value: dt.datetime) -> Column:
    return F.lit(value).cast("timestamp_ntz")


def hour_sequence(start: dt.datetime, end: dt.datetime) -> Column:
    """Array of every hour from start to end inclusive."""
    return F.sequence(ts_lit(start), ts_lit(end), F.expr("INTERVAL 1 HOUR"))


def add_hours(ts: Column, hours) -> Column:
    """ts plus a (possibly column-valued) number of hours."""
    h = hours if isinstance(hours, Column) else F.lit(hours)
    return ts + F.make_dt_interval(F.lit(0), h.cast("int"))


def weekday(ts: Column) -> Column:
    """Day of week with Monday 0 ... Sunday 6."""
    return F.weekday(ts)
