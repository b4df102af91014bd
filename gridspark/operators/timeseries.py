"""Hourly alignment and feature operators.

Series are keyed by an entity (a bus, a site or a region) and ordered by an hourly
timestamp. Windows are always partitioned by the entity key, so the work spreads over
entities and a sort within each partition orders the hours.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridspark.config import SplitParams, Span
from gridspark.functions.timeutil import hour_sequence, ts_lit

LAG_HOURS = (1, 24, 168)
TEMP_LAG_HOURS = (1, 24)


def hourly_spine(keys: DataFrame, span: Span = Span(), ts_col: str = "ts") -> DataFrame:
    """Every key row paired with every hour of the span, generated per row (no join)."""
    return keys.select("*", F.explode(hour_sequence(span.start, span.end)).alias(ts_col))


def event_hours(events: DataFrame, span: Span = Span()) -> DataFrame:
    """(site_id, ts, n_events): hours of the span covered by declared events, closed bounds."""
    first_hour = F.date_trunc("hour", F.col("start_ts") + F.expr("INTERVAL 3599999999 MICROSECONDS"))
    start = F.greatest(first_hour.cast("timestamp_ntz"), ts_lit(span.start))
    end = F.least(F.date_trunc("hour", F.col("end_ts")).cast("timestamp_ntz"), ts_lit(span.end))
    hours = (
        events.select("site_id", start.alias("_s"), end.alias("_e"))
        .where(F.col("_s") <= F.col("_e"))
        .select("site_id", F.explode(F.sequence("_s", "_e", F.expr("INTERVAL 1 HOUR"))).alias("ts"))
    )
    return hours.groupBy("site_id", "ts").agg(F.count("*").cast("int").alias("n_events"))


def tag_heat_events(sites: DataFrame, events: DataFrame, span: Span = Span()) -> DataFrame:
    """Per site and hour of the span: heat flag and the number of events covering the hour."""
    spine = hourly_spine(sites.select("site_id"), span)
    covered = event_hours(events, span)
    return spine.join(covered, ["site_id", "ts"], "left").select(
        "site_id",
        "ts",
        F.when(F.col("n_events") > 0, 1).otherwise(0).alias("is_heatdome"),
        F.coalesce("n_events", F.lit(0)).alias("n_events"),
    )


def _seconds(c: Column) -> Column:
    return F.unix_micros(c.cast("timestamp")) / 1e6


def interpolate_time(series: DataFrame, keys: list[str], ts: str, value: str) -> DataFrame:
    """Fill inner gaps linearly in time and the ends with the nearest known value.

    Adds `is_observed`. The previous and next known points come from running windows in
    ascending and descending order (both bounded by the current row).
    """
    point = F.when(F.col(value).isNotNull(), F.struct(F.col(ts).alias("t"), F.col(value).alias("v")))
    up = Window.partitionBy(*keys).orderBy(F.col(ts).asc()).rowsBetween(Window.unboundedPreceding, 0)
    down = Window.partitionBy(*keys).orderBy(F.col(ts).desc()).rowsBetween(Window.unboundedPreceding, 0)
    df = series.withColumn("_p", point).withColumns(
        {"_prev": F.last("_p", ignorenulls=True).over(up), "_next": F.last("_p", ignorenulls=True).over(down)}
    )
    prev_t, prev_v = F.col("_prev.t"), F.col("_prev.v")
    next_t, next_v = F.col("_next.t"), F.col("_next.v")
    span = _seconds(next_t) - _seconds(prev_t)
    frac = F.when(span > 0, (_seconds(F.col(ts)) - _seconds(prev_t)) / span).otherwise(F.lit(0.0))
    filled = (
        F.when(F.col(value).isNotNull(), F.col(value))
        .when(F.col("_prev").isNull(), next_v)
        .when(F.col("_next").isNull(), prev_v)
        .otherwise(prev_v + (next_v - prev_v) * frac)
    )
    return df.withColumn("is_observed", F.col(value).isNotNull()).withColumn(value, filled).drop("_p", "_prev", "_next")


def overlay_observed(spine: DataFrame, observed: DataFrame, fallback: DataFrame, keys: list[str], ts: str,
                     value: str) -> DataFrame:
    """The observed value at each spine row where there is one, else the caller's fallback (such as
    seasonal normals keyed the same way), with `is_observed` and each key's share of observed rows.

    All three inputs are keyed by (keys..., ts); the share is a window over one key's rows."""
    obs = observed.select(*keys, ts, F.col(value).alias("_obs"))
    fb = fallback.select(*keys, ts, F.col(value).alias("_fb"))
    j = spine.select(*keys, ts).join(obs, [*keys, ts], "left").join(fb, [*keys, ts], "left")
    seen = F.col("_obs").isNotNull()
    return j.select(
        *keys, ts, F.coalesce("_obs", "_fb").alias(value), seen.alias("is_observed"),
        F.avg(seen.cast("double")).over(Window.partitionBy(*keys)).alias("share_observed"),
    )


def peak_normalize(df: DataFrame, value: str, keys: list[str], out: str) -> DataFrame:
    """value divided by the key's largest value; null when that peak is null or 0."""
    peak = F.max(value).over(Window.partitionBy(*keys))
    return df.withColumn(out, F.when(peak != 0, F.col(value) / peak))


def calendar_features(df: DataFrame, ts: str = "ts") -> DataFrame:
    """Calendar parts, weekend and evening flags, and cyclic hour and month encodings."""
    t = F.col(ts)
    hour = F.hour(t)
    month = F.month(t)
    dow = F.weekday(t)
    two_pi = 2.0 * math.pi
    return df.withColumns(
        {
            "year": F.year(t),
            "month": month,
            "hour": hour,
            "day_of_week": dow,
            "is_weekend": (dow >= 5).cast("int"),
            "is_evening": hour.between(17, 21).cast("int"),
            "hour_sin": F.sin(two_pi * hour / 24.0),
            "hour_cos": F.cos(two_pi * hour / 24.0),
            "month_sin": F.sin(two_pi * month / 12.0),
            "month_cos": F.cos(two_pi * month / 12.0),
        }
    )


def lag_features(df: DataFrame, keys: list[str], ts: str = "ts", load: str = "net_load_kw", temp: str = "temp_f") -> DataFrame:
    """Load lagged 1, 24, 168 rows (the current value in the first k rows) and temperature lagged
    1, 24 rows (the series' first value in the first k rows). Rows must be a dense hourly series."""
    w = Window.partitionBy(*keys).orderBy(ts)
    first_w = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rn = F.row_number().over(w)
    cols: dict[str, Column] = {}
    for k in LAG_HOURS:
        cols[f"load_lag{k}"] = F.when(rn <= k, F.col(load)).otherwise(F.lag(load, k).over(w))
    first_temp = F.first(temp).over(first_w)
    for k in TEMP_LAG_HOURS:
        cols[f"temp_lag{k}"] = F.when(rn <= k, first_temp).otherwise(F.lag(temp, k).over(w))
    return df.withColumns(cols)


def rolling_stats(df: DataFrame, keys: list[str], ts: str = "ts", value: str = "net_load_kw", n: int = 168,
                  prefix: str = "load_roll7d") -> DataFrame:
    """Trailing mean and sample deviation over the last n rows including the current one.

    A sliding frame re-aggregates all n rows at every row. Instead the series is cut into blocks
    of n rows: each trailing window is the head of its own block up to the row (a running
    aggregate, updated once per row) plus the tail of the previous block from n - 1 rows back
    (a running aggregate in reverse order, read by a lag). The two parts are merged with the
    pairwise update of count, mean and sum of squared deviations, which stays exact to rounding
    and costs the same whatever n is. Null values are skipped, as a frame aggregate skips them."""
    v = F.col(value).cast("double")
    head = Window.partitionBy(*keys, "_blk").orderBy(F.col(ts).asc()).rowsBetween(Window.unboundedPreceding, 0)
    tail = Window.partitionBy(*keys, "_blk").orderBy(F.col(ts).desc()).rowsBetween(Window.unboundedPreceding, 0)
    # Sorted as the heads are, so that the lags below need no sort of their own.
    series = Window.partitionBy(*keys).orderBy("_blk", ts)
    out = df.withColumn("_rn", F.row_number().over(Window.partitionBy(*keys).orderBy(ts)) - 1).withColumn("_blk", F.floor(F.col("_rn") / n))
    out = out.withColumns({"_tn": F.count(v).over(tail), "_tm": F.avg(v).over(tail), "_tv": F.var_pop(v).over(tail)})
    out = out.withColumns({"_hn": F.count(v).over(head), "_hm": F.avg(v).over(head), "_hv": F.var_pop(v).over(head)})
    # The last row of a block spans exactly its own block: no tail part.
    with_tail = F.pmod(F.col("_rn"), F.lit(n)) < n - 1

    def back(c: str) -> Column:
        return F.when(with_tail, F.lag(c, n - 1).over(series))

    out = out.withColumns({"_pn": F.coalesce(back("_tn"), F.lit(0)), "_pm": back("_tm"), "_pv": back("_tv")})
    a_n, b_n = F.col("_hn").cast("double"), F.col("_pn").cast("double")
    a_m, b_m = F.coalesce(F.col("_hm"), F.lit(0.0)), F.coalesce(F.col("_pm"), F.lit(0.0))
    total = a_n + b_n
    m2 = (
        F.coalesce(F.col("_hv"), F.lit(0.0)) * a_n + F.coalesce(F.col("_pv"), F.lit(0.0)) * b_n
        + (b_m - a_m) * (b_m - a_m) * a_n * b_n / total
    )
    std = F.sqrt(F.greatest(m2, F.lit(0.0)) / (total - 1.0))
    return out.withColumns(
        {
            f"{prefix}_mean": F.when(total > 0, (a_n * a_m + b_n * b_m) / total),
            f"{prefix}_std": F.when(total == 1, F.lit(0.0)).when(total > 1, std),
        }
    ).drop("_rn", "_blk", "_hn", "_hm", "_hv", "_tn", "_tm", "_tv", "_pn", "_pm", "_pv")


def assign_split(df: DataFrame, ts: str = "ts", params: SplitParams = SplitParams()) -> DataFrame:
    """Chronological split label: train, then val, then test."""
    t = F.col(ts)
    return df.withColumn(
        "split",
        F.when(t < ts_lit(params.val_start), "train").when(t < ts_lit(params.test_start), "val").otherwise("test"),
    )


def densify(hourly: DataFrame, group: str, entity: str, ts: str, value: str, tasks: int | None = None) -> DataFrame:
    """All entities of a group times all hours at which any entity of the group has a row,
    filled forward then backward per entity.

    Hours are generated per entity from the group's first to last hour and kept where the
    group has data (a semi join on the full key), so no pairs are emitted by a join. `tasks`
    is the number of tasks that fill the entities' gaps; by default Spark chooses it.
    """
    group_hours = hourly.select(group, ts).distinct()
    bounds = group_hours.groupBy(group).agg(F.min(ts).alias("_lo"), F.max(ts).alias("_hi"))
    entities = hourly.select(group, entity).distinct().join(bounds, group)
    grid = entities.select(
        group, entity, F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 HOUR"))).alias(ts)
    ).join(group_hours, [group, ts], "left_semi")
    j = grid.join(hourly.select(group, entity, ts, value), [group, entity, ts], "left")
    if tasks:
        j = j.repartition(tasks, group, entity)
    up = Window.partitionBy(group, entity).orderBy(F.col(ts).asc()).rowsBetween(Window.unboundedPreceding, 0)
    down = Window.partitionBy(group, entity).orderBy(F.col(ts).desc()).rowsBetween(Window.unboundedPreceding, 0)
    fwd = F.last(value, ignorenulls=True).over(up)
    bwd = F.last(value, ignorenulls=True).over(down)
    return j.select(
        group, entity, ts, F.coalesce(F.col(value), fwd, bwd).alias(value), F.col(value).isNull().alias("is_filled")
    )
