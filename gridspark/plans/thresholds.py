"""Thermal tier thresholds of any period, renewed from stored daily summaries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from gridspark.operators.day_summaries import period_quantiles, summarise_days
from gridspark.plans.panel import PANEL_CTE, load_panel
from gridspark.session import run_folder

SUMMER = (dt.date(2024, 6, 1), dt.date(2024, 8, 31))
PERIODS = [(SUMMER[0], dt.date(2024, 6, 30)), (dt.date(2024, 7, 1), dt.date(2024, 7, 31)), (dt.date(2024, 8, 1), SUMMER[1]), SUMMER]


def store_day_summaries(panel: DataFrame, folder: str) -> None:
    """Write one summary of thermal loading per feeder and day. Rows are ordered by day, so that a period reads its own files."""
    summarise_days(panel, "feeder_id", "date", "thermal_pct").repartitionByRange("date", "feeder_id").sortWithinPartitions("date").write.parquet(folder)


def period_thresholds(spark: SparkSession, root: str, periods: list[tuple[dt.date, dt.date]] | None = None,
                      summary_dir: str | None = None) -> DataFrame:
    """P95, P99 and maximum of thermal loading per feeder and for the whole fleet, for each period.

    Planners set the loading tiers by these values and renew them for any season or week. Periods are
    answered from the summaries in `summary_dir` alone; without a folder, they are built in a new one first."""
    if summary_dir is None:
        summary_dir = run_folder(spark, "thermal_day_summaries")
        store_day_summaries(load_panel(spark, root), summary_dir)
    return period_quantiles(spark.read.parquet(summary_dir), periods or PERIODS, "feeder_id", "date", {"p95": 0.95, "p99": 0.99}).withColumnRenamed(
        "largest", "thermal_max")


# Reference SQL (DuckDB) of the exact parts: the counts and largest values of the default periods.
PERIOD_COUNTS_SQL = "WITH " + PANEL_CTE + """,
periods(first_date, last_date) AS (VALUES (DATE '2024-06-01', DATE '2024-06-30'), (DATE '2024-07-01', DATE '2024-07-31'),
  (DATE '2024-08-01', DATE '2024-08-31'), (DATE '2024-06-01', DATE '2024-08-31'))
SELECT coalesce(feeder_id, 'ALL') AS feeder_id, first_date, last_date, count(*) AS n, max(thermal_pct) AS thermal_max
FROM panel JOIN periods ON date BETWEEN first_date AND last_date WHERE thermal_pct IS NOT NULL
GROUP BY GROUPING SETS ((feeder_id, first_date, last_date), (first_date, last_date))
"""
