"""Jobs over the feeder network: parse every feeder's circuit text and build its tables."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gridspark.config import NetworkParams
from gridspark.operators import network as net
from gridspark.session import cut_lineage
from gridspark.sources import circuit, tables


@dataclass
class Network:
    """Lazily planned network tables of a fleet."""

    coords: DataFrame
    loads: DataFrame
    codes: DataFrame
    lines: DataFrame
    sources: DataFrame
    buses: DataFrame
    base_load: DataFrame
    roles: DataFrame
    planner_roles: DataFrame
    resolved: DataFrame
    edges: DataFrame
    nodes: DataFrame
    ratings: DataFrame


def build_network(
    circuit_text: DataFrame, feeders: DataFrame, bus_roles: DataFrame, params: NetworkParams = NetworkParams()
) -> Network:
    # Every record kind and every derived table parses the same lines: read and de-duplicate
    # them once, not once per use.
    text = cut_lineage(circuit_text.select("feeder_id", "file_name", "line_no", "line"))
    coords = circuit.read_bus_coords(text)
    loads = circuit.read_loads(text)
    codes = circuit.read_line_codes(text, params)
    lines = circuit.read_lines(text, params)
    sources = circuit.read_circuit_sources(text)
    buses = net.bus_universe(lines, loads, coords)
    base = net.bus_base_load(loads, params)
    roles = net.assign_roles(base, params)
    planner = net.resolve_bus_roles(bus_roles)
    resolved = net.resolve_impedance(lines, codes, params)
    edges = net.build_edges(resolved, buses)
    nodes = net.build_nodes(buses, coords, base, roles, planner, feeders, sources, params)
    ratings = net.bus_ratings(buses, edges, feeders, params)
    return Network(coords, loads, codes, lines, sources, buses, base, roles, planner, resolved, edges, nodes, ratings)


def load_network(spark: SparkSession, root: str, params: NetworkParams = NetworkParams()) -> Network:
    return build_network(
        tables.circuit_text(spark, root), tables.feeders(spark, root), tables.bus_roles(spark, root), params
    )


def read_bus_coords(spark: SparkSession, root: str) -> DataFrame:
    return circuit.read_bus_coords(tables.circuit_text(spark, root))


def read_loads(spark: SparkSession, root: str) -> DataFrame:
    return circuit.read_loads(tables.circuit_text(spark, root))


def read_line_codes(spark: SparkSession, root: str) -> DataFrame:
    return circuit.read_line_codes(tables.circuit_text(spark, root))


def read_lines(spark: SparkSession, root: str) -> DataFrame:
    return circuit.read_lines(tables.circuit_text(spark, root))


def resolve_bus_roles(spark: SparkSession, root: str) -> DataFrame:
    return net.resolve_bus_roles(tables.bus_roles(spark, root))


def bus_universe(spark: SparkSession, root: str) -> DataFrame:
    return load_network(spark, root).buses


def bus_base_load(spark: SparkSession, root: str) -> DataFrame:
    return load_network(spark, root).base_load


def assign_roles(spark: SparkSession, root: str) -> DataFrame:
    return load_network(spark, root).roles


def resolve_impedance(spark: SparkSession, root: str) -> DataFrame:
    return load_network(spark, root).resolved.select(
        "feeder_id", "line_name", "r1", "x1", "is_switch", "impedance_defaulted"
    )


def build_edges(spark: SparkSession, root: str) -> DataFrame:
    return load_network(spark, root).edges


def build_nodes(spark: SparkSession, root: str) -> DataFrame:
    return load_network(spark, root).nodes


def bus_ratings(spark: SparkSession, root: str) -> DataFrame:
    return load_network(spark, root).ratings


def graph_features(spark: SparkSession, root: str) -> DataFrame:
    return net.graph_features(load_network(spark, root).nodes)


def edge_features(spark: SparkSession, root: str) -> DataFrame:
    return net.edge_features(load_network(spark, root).edges)


def graph_stats(spark: SparkSession, root: str) -> DataFrame:
    n = load_network(spark, root)
    return net.graph_stats(n.buses, n.lines, n.resolved, n.edges, n.nodes)


def write_network(network: Network, out_dir: str, mode: str = "overwrite") -> dict[str, str]:
    """Write the bus and line tables (with scaled graph features) as Parquet, partitioned by feeder."""
    nodes = net.scale_nodes(network.nodes).join(
        network.ratings.select("feeder_id", "bus_name", "amps", "rated_kw"), ["feeder_id", "bus_name"], "left"
    )
    edges = net.scale_edges(network.edges)
    paths = {"nodes": os.path.join(out_dir, "nodes"), "edges": os.path.join(out_dir, "edges")}
    nodes.write.mode(mode).partitionBy("feeder_id").parquet(paths["nodes"])
    edges.write.mode(mode).partitionBy("feeder_id").parquet(paths["edges"])
    return paths


def feeder_network_build(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Ingest every feeder's circuit text; with out_dir, also write the bus and line tables.

    Returns the node table with ratings and scaled features, one row per bus.
    """
    network = load_network(spark, root)
    if out_dir:
        write_network(network, out_dir)
    nodes = net.scale_nodes(network.nodes)
    feats = net.graph_features(network.nodes).select("feeder_id", "bus_name", "features")
    return (
        nodes.join(network.ratings.select("feeder_id", "bus_name", "amps", "rated_kw"), ["feeder_id", "bus_name"], "left")
        .join(feats, ["feeder_id", "bus_name"], "left")
    )


# Reference SQL (DuckDB) of the network tables, built from one shared chain of CTEs.
def _kw(key: str) -> str:
    return (
        f"CASE WHEN regexp_matches(r, '(?i)(^|\\s){key}=') "
        f"THEN regexp_extract(r, '(?i)(?:^|\\s){key}=(\\S*)', 1) END"
    )


def _int(text: str) -> str:
    return f"CAST(trunc(TRY_CAST({text} AS DOUBLE)) AS INTEGER)"


NETWORK_CTE = f"""
ct AS (SELECT DISTINCT ON (feeder_id, file_name, line_no) * FROM circuit_text),
rec AS (SELECT feeder_id, file_name, line_no,
          regexp_replace(regexp_replace(regexp_replace(line, '!.*$', ''), '[\\t\\r\\n]', ' ', 'g'), '^\\s+|\\s+$', '', 'g') AS r
        FROM ct),
recs AS (SELECT * FROM rec WHERE length(r) > 0 AND NOT starts_with(r, '~')),
coords AS (
  SELECT feeder_id, bus_name, x, y FROM (
    SELECT feeder_id, file_name, line_no, lower(t[1]) AS bus_name, TRY_CAST(t[2] AS DOUBLE) AS x,
           TRY_CAST(t[3] AS DOUBLE) AS y, len(t) AS n
    FROM (SELECT *, string_split_regex(r, '\\s+') AS t FROM recs
          WHERE regexp_matches(file_name, '(?i)^buscoords.*\\.dat$')))
  WHERE n >= 3 AND x IS NOT NULL AND y IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY feeder_id, bus_name ORDER BY file_name DESC, line_no DESC) = 1),
loads AS (
  SELECT * FROM (
    SELECT feeder_id,
      lower(CASE WHEN regexp_matches(r, '(?i)^new\\s+load\\.\\S') THEN regexp_extract(r, '(?i)^new\\s+load\\.(\\S+)', 1) END) AS load_name,
      lower(split_part({_kw('bus1')}, '.', 1)) AS bus_name,
      coalesce(TRY_CAST({_kw('kw')} AS DOUBLE), 0.0) AS kw,
      coalesce(TRY_CAST({_kw('kvar')} AS DOUBLE), 0.0) AS kvar,
      coalesce({_int(_kw('phases'))}, 1) AS phases,
      coalesce({_int(_kw('model'))}, 1) AS model
    FROM recs WHERE regexp_matches(file_name, '(?i)^loads.*\\.dss$'))
  WHERE load_name IS NOT NULL AND bus_name IS NOT NULL AND bus_name <> ''),
codes AS (
  SELECT feeder_id, code, r1, x1, r0, x0 FROM (
    SELECT feeder_id, file_name, line_no,
      lower(CASE WHEN regexp_matches(r, '(?i)^new\\s+linecode\\.\\S') THEN regexp_extract(r, '(?i)^new\\s+linecode\\.(\\S+)', 1) END) AS code,
      coalesce(TRY_CAST({_kw('r1')} AS DOUBLE), 0.1) AS r1, coalesce(TRY_CAST({_kw('x1')} AS DOUBLE), 0.1) AS x1,
      coalesce(TRY_CAST({_kw('r0')} AS DOUBLE), 0.2) AS r0, coalesce(TRY_CAST({_kw('x0')} AS DOUBLE), 0.2) AS x0
    FROM recs WHERE regexp_matches(file_name, '(?i)^linecodes.*\\.dss$'))
  WHERE code IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY feeder_id, code ORDER BY file_name DESC, line_no DESC) = 1),
master AS (SELECT * FROM recs WHERE regexp_matches(file_name, '(?i)^master.*\\.dss$')),
lines AS (
  SELECT feeder_id, line_name, from_bus, to_bus, length_mi, phases, norm_amps, code, r1, x1 FROM (
    SELECT feeder_id, file_name, line_no,
      lower(CASE WHEN regexp_matches(r, '(?i)^new\\s+line\\.\\S') THEN regexp_extract(r, '(?i)^new\\s+line\\.(\\S+)', 1) END) AS line_name,
      lower(split_part({_kw('bus1')}, '.', 1)) AS from_bus,
      lower(split_part({_kw('bus2')}, '.', 1)) AS to_bus,
      coalesce(TRY_CAST({_kw('length')} AS DOUBLE), 0.001) AS length_mi,
      coalesce({_int(_kw('phases'))}, 3) AS phases,
      coalesce(TRY_CAST({_kw('normamps')} AS DOUBLE), 400.0) AS norm_amps,
      CASE WHEN {_kw('linecode')} <> '' THEN lower({_kw('linecode')}) END AS code,
      TRY_CAST({_kw('r1')} AS DOUBLE) AS r1, TRY_CAST({_kw('x1')} AS DOUBLE) AS x1
    FROM master)
  WHERE line_name IS NOT NULL AND from_bus IS NOT NULL AND from_bus <> '' AND to_bus IS NOT NULL AND to_bus <> ''
  QUALIFY row_number() OVER (PARTITION BY feeder_id, line_name ORDER BY file_name DESC, line_no DESC) = 1),
sources AS (
  SELECT feeder_id, lower(split_part({_kw('bus1')}, '.', 1)) AS source_bus FROM master
  WHERE regexp_matches(r, '(?i)^new\\s+circuit\\.\\S') AND {_kw('bus1')} IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY feeder_id ORDER BY file_name, line_no) = 1),
universe AS (
  SELECT feeder_id, bus_name, CAST(row_number() OVER (PARTITION BY feeder_id ORDER BY bus_name) - 1 AS INTEGER) AS bus_id
  FROM (SELECT feeder_id, from_bus AS bus_name FROM lines UNION SELECT feeder_id, to_bus FROM lines
        UNION SELECT feeder_id, bus_name FROM loads UNION SELECT feeder_id, bus_name FROM coords)),
base AS (SELECT feeder_id, bus_name, sum(kw) * 3.0 AS load_kw, sum(kvar) * 3.0 AS load_kvar FROM loads GROUP BY ALL),
ranked AS (SELECT feeder_id, bus_name,
             CAST(row_number() OVER (PARTITION BY feeder_id ORDER BY load_kw DESC, bus_name) AS INTEGER) AS load_rank
           FROM base WHERE load_kw > 0),
roles AS (
  SELECT feeder_id, bus_name, load_rank,
    CASE WHEN load_rank <= 25 THEN 'heavy' WHEN load_rank <= 60 THEN 'medium' ELSE 'light' END AS band,
    CAST(load_rank BETWEEN 26 AND 42 AS INTEGER) AS is_solar_bus, CAST(load_rank BETWEEN 43 AND 50 AS INTEGER) AS is_ev_bus,
    CAST(load_rank BETWEEN 26 AND 30 AS INTEGER) AS is_storage_bus
  FROM ranked),
planner AS (
  SELECT feeder_id, bus_name, role, assigned_at FROM (
    SELECT feeder_id, lower(regexp_replace(bus_name, '^\\s+|\\s+$', '', 'g')) AS bus_name,
           lower(regexp_replace(role, '^\\s+|\\s+$', '', 'g')) AS role, assigned_at, role_id FROM bus_roles)
  QUALIFY row_number() OVER (PARTITION BY feeder_id, bus_name ORDER BY assigned_at DESC, role_id DESC) = 1),
planner_roles AS (SELECT * FROM planner WHERE role IN ('solar', 'ev', 'storage')),
resolved AS (
  SELECT l.feeder_id, l.line_name, l.from_bus, l.to_bus, l.length_mi, l.phases, l.norm_amps,
    CASE WHEN l.code IS NULL THEN coalesce(l.r1, 0.001) WHEN c.code IS NOT NULL THEN c.r1 ELSE 0.1 END AS r1,
    CASE WHEN l.code IS NULL THEN coalesce(l.x1, 0.001) WHEN c.code IS NOT NULL THEN c.x1 ELSE 0.1 END AS x1,
    l.code IS NOT NULL AND c.code IS NULL AS impedance_defaulted
  FROM lines l LEFT JOIN codes c ON l.feeder_id = c.feeder_id AND l.code = c.code),
edge_amps AS (
  SELECT feeder_id, bus_name, max(norm_amps) AS amps FROM (
    SELECT feeder_id, from_bus AS bus_name, norm_amps FROM resolved
    UNION ALL SELECT feeder_id, to_bus, norm_amps FROM resolved) GROUP BY ALL),
ratings AS (
  SELECT u.feeder_id, u.bus_name, coalesce(a.amps, 400.0) AS amps,
         coalesce(a.amps, 400.0) * coalesce(f.kv_base, 4.16) * sqrt(3.0) * 0.9 AS rated_kw
  FROM universe u LEFT JOIN edge_amps a USING (feeder_id, bus_name) LEFT JOIN feeders f USING (feeder_id)),
nodes AS (
  SELECT u.feeder_id, u.bus_name, u.bus_id, coalesce(c.x, 0.0) AS x, coalesce(c.y, 0.0) AS y,
    coalesce(f.kv_base, 4.16) AS kv_base, coalesce(b.load_kw, 0.0) AS load_kw, coalesce(b.load_kvar, 0.0) AS load_kvar,
    CAST(coalesce(u.bus_name = s.source_bus, false) AS INTEGER) AS is_substation,
    CAST(ends_with(u.bus_name, 'r') AS INTEGER) AS is_reg_secondary,
    CASE WHEN p.role IS NOT NULL THEN CAST(p.role = 'solar' AS INTEGER) ELSE coalesce(r.is_solar_bus, 0) END AS is_solar_bus,
    CASE WHEN p.role IS NOT NULL THEN CAST(p.role = 'ev' AS INTEGER) ELSE coalesce(r.is_ev_bus, 0) END AS is_ev_bus,
    CASE WHEN p.role IS NOT NULL THEN CAST(p.role = 'storage' AS INTEGER) ELSE coalesce(r.is_storage_bus, 0) END AS is_storage_bus,
    CASE WHEN b.bus_name IS NOT NULL THEN 1 ELSE 0 END AS has_load
  FROM universe u LEFT JOIN coords c USING (feeder_id, bus_name) LEFT JOIN base b USING (feeder_id, bus_name)
  LEFT JOIN roles r USING (feeder_id, bus_name) LEFT JOIN planner_roles p USING (feeder_id, bus_name)
  LEFT JOIN feeders f USING (feeder_id) LEFT JOIN sources s USING (feeder_id))
"""

READ_BUS_COORDS_SQL = "WITH " + NETWORK_CTE + "SELECT * FROM coords"
READ_LOADS_SQL = "WITH " + NETWORK_CTE + "SELECT * FROM loads"
READ_LINE_CODES_SQL = "WITH " + NETWORK_CTE + "SELECT * FROM codes"
READ_LINES_SQL = "WITH " + NETWORK_CTE + "SELECT * FROM lines"
RESOLVE_BUS_ROLES_SQL = "WITH " + NETWORK_CTE + "SELECT * FROM planner_roles"
BUS_UNIVERSE_SQL = "WITH " + NETWORK_CTE + "SELECT * FROM universe"
BUS_BASE_LOAD_SQL = "WITH " + NETWORK_CTE + "SELECT * FROM base"
ASSIGN_ROLES_SQL = "WITH " + NETWORK_CTE + "SELECT * FROM roles"
RESOLVE_IMPEDANCE_SQL = "WITH " + NETWORK_CTE + """
SELECT feeder_id, line_name, r1, x1, r1 <= 0.01 AND length_mi <= 0.01 AS is_switch, impedance_defaulted FROM resolved
"""
BUS_RATINGS_SQL = "WITH " + NETWORK_CTE + "SELECT * FROM ratings"
BUILD_NODES_SQL = "WITH " + NETWORK_CTE + "SELECT * FROM nodes"
GRAPH_STATS_SQL = "WITH " + NETWORK_CTE + """
SELECT u.feeder_id, u.n_buses, coalesce(l.n_lines, 0) AS n_lines, coalesce(2 * l.n_lines, 0) AS n_edges,
       coalesce(l.n_switches, 0) AS n_switches, coalesce(l.n_self_loops, 0) AS n_self_loops,
       n.n_load_buses, n.n_solar, n.n_ev, n.n_storage
FROM (SELECT feeder_id, count(*) AS n_buses FROM universe GROUP BY ALL) u
LEFT JOIN (SELECT feeder_id, count(*) AS n_lines, count(*) FILTER (WHERE r1 <= 0.01 AND length_mi <= 0.01) AS n_switches,
                  count(*) FILTER (WHERE from_bus = to_bus) AS n_self_loops FROM resolved GROUP BY ALL) l USING (feeder_id)
LEFT JOIN (SELECT feeder_id, CAST(sum(has_load) AS BIGINT) AS n_load_buses, CAST(sum(is_solar_bus) AS BIGINT) AS n_solar,
                  CAST(sum(is_ev_bus) AS BIGINT) AS n_ev, CAST(sum(is_storage_bus) AS BIGINT) AS n_storage
           FROM nodes GROUP BY ALL) n USING (feeder_id)
"""
