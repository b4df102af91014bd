"""Jobs on outages, heat response, load shapes and what feeders can still take."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridspark.operators import episodes, shapes
from gridspark.operators import resilience as rs
from gridspark.operators.network import bus_universe
from gridspark.plans import estimation, ingest
from gridspark.plans.network import load_network
from gridspark.plans.panel import PANEL_CTE, load_panel, rated_buses
from gridspark.session import cut_lineage
from gridspark.sources import circuit, tables


def outage_events(spark: SparkSession, root: str) -> DataFrame:
    return episodes.outages(ingest.hourly_bus_load(spark, root))


def heat_event_bus_response(spark: SparkSession, root: str) -> DataFrame:
    return rs.heat_response(load_panel(spark, root))


def load_shape_clusters(spark: SparkSession, root: str, k: int = 4) -> DataFrame:
    return shapes.cluster_profiles(shapes.daily_profile(ingest.hourly_bus_load(spark, root)), k)


def scenario_headroom(spark: SparkSession, root: str) -> DataFrame:
    network = load_network(spark, root)
    panel = estimation.estimated_panel(spark, root, network=network)
    buses = panel.select("feeder_id", "bus_name").distinct()
    return rs.scenario_headroom(panel, rated_buses(buses, network.ratings, tables.feeders(spark, root)))


def component_checks(spark: SparkSession, root: str) -> DataFrame:
    return rs.component_checks(
        load_network(spark, root).nodes, tables.feeders(spark, root), tables.sites(spark, root), estimation.ev_load(spark, root),
        estimation.storage_schedule(spark, root), ingest.interpolate_system_demand(spark, root),
    )


def line_outage_impact(spark: SparkSession, root: str) -> DataFrame:
    text = cut_lineage(tables.circuit_text(spark, root))
    lines = circuit.read_lines(text)
    buses = bus_universe(lines, circuit.read_loads(text), circuit.read_bus_coords(text))
    spans = cut_lineage(rs.circuit_spans(lines, circuit.read_fixed_links(text), buses))
    return rs.line_outage_impact(lines, spans, ingest.hourly_bus_load(spark, root), tables.feeders(spark, root))


# Reference SQL (DuckDB), on top of the panel's.
OUTAGE_EVENTS_SQL = "WITH " + PANEL_CTE + """,
g AS (SELECT feeder_id, bus_name, lag(hour_ts) OVER (PARTITION BY feeder_id, bus_name ORDER BY hour_ts) + INTERVAL 1 HOUR AS start_ts,
             hour_ts - INTERVAL 1 HOUR AS end_ts FROM hourly),
d AS (SELECT *, unnest(generate_series(start_ts, end_ts, INTERVAL 1 HOUR)) AS ts FROM g WHERE start_ts <= end_ts),
u AS (SELECT feeder_id, bus_name, hour(hour_ts) AS h, avg(load_kw) AS kw FROM hourly GROUP BY ALL),
o AS (SELECT feeder_id, ts, count(*) AS n FROM d GROUP BY ALL)
SELECT d.feeder_id, d.bus_name, start_ts, end_ts, count(*) AS n_hours, coalesce(sum(kw), 0.0) AS missing_kwh, max(n) AS max_buses_out
FROM d JOIN o ON o.feeder_id = d.feeder_id AND o.ts = d.ts
LEFT JOIN u ON u.feeder_id = d.feeder_id AND u.bus_name = d.bus_name AND u.h = hour(d.ts)
GROUP BY ALL
"""

HEAT_EVENT_BUS_RESPONSE_SQL = "WITH " + PANEL_CTE + """,
d AS (SELECT feeder_id, bus_name, date, isodow(date) >= 6 AS we, avg(net_load_kw) AS kw, avg(temp_f) AS t, max(is_heatdome) AS hot
      FROM panel GROUP BY ALL HAVING kw IS NOT NULL AND t IS NOT NULL),
p AS (SELECT h.feeder_id, h.bus_name, h.date, any_value(h.kw) AS hk, arg_min(n.kw, (round(abs(n.t - h.t), 9), n.date)) AS nk
      FROM d h JOIN d n USING (feeder_id, bus_name, we) WHERE h.hot = 1 AND n.hot = 0 GROUP BY ALL),
m AS (SELECT feeder_id, bus_name, count(hk) AS n_pairs, avg(hk) AS heat_mean_kw, avg(nk) AS normal_mean_kw,
             avg(hk) - avg(nk) AS response_kw
      FROM (SELECT DISTINCT feeder_id, bus_name FROM panel) LEFT JOIN p USING (feeder_id, bus_name) GROUP BY ALL),
r AS (SELECT *, CASE WHEN normal_mean_kw > 0 THEN 100 * response_kw / normal_mean_kw WHEN n_pairs > 0 THEN 0.0 END AS response_pct FROM m)
SELECT *, CAST(row_number() OVER (PARTITION BY feeder_id ORDER BY response_pct DESC NULLS LAST, bus_name) AS INTEGER) AS rank FROM r
"""
