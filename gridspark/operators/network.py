"""Bus and line tables of many feeders, built from the parsed circuit records.

Every window and aggregate is keyed by feeder_id, so the fleet partitions by feeder;
no operator assumes a connected graph.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridspark.config import NetworkParams
from gridspark.sources.tables import normalise_bus

ROLE_NAMES = ("solar", "ev", "storage")


def bus_universe(lines: DataFrame, loads: DataFrame, coords: DataFrame) -> DataFrame:
    """Distinct buses per feeder with a 0-based id in ascending text order."""
    buses = (
        lines.select("feeder_id", F.col("from_bus").alias("bus_name"))
        .unionByName(lines.select("feeder_id", F.col("to_bus").alias("bus_name")))
        .unionByName(loads.select("feeder_id", "bus_name"))
        .unionByName(coords.select("feeder_id", "bus_name"))
        .distinct()
    )
    w = Window.partitionBy("feeder_id").orderBy("bus_name")
    return buses.withColumn("bus_id", (F.row_number().over(w) - 1).cast("int"))


def bus_base_load(loads: DataFrame, params: NetworkParams = NetworkParams()) -> DataFrame:
    """Summed kW and kvar of each bus's loads, times the load scale."""
    return loads.groupBy("feeder_id", "bus_name").agg(
        (F.sum("kw") * params.load_scale).alias("load_kw"),
        (F.sum("kvar") * params.load_scale).alias("load_kvar"),
    )


def assign_roles(base_load: DataFrame, params: NetworkParams = NetworkParams()) -> DataFrame:
    """Rank load buses by kW (descending, then name) and assign role flags by rank band."""
    w = Window.partitionBy("feeder_id").orderBy(F.desc("load_kw"), F.asc("bus_name"))
    rank = F.col("load_rank")
    s_lo, s_hi = params.solar_ranks
    e_lo, e_hi = params.ev_ranks
    solar = rank.between(s_lo, s_hi)
    return (
        base_load.where(F.col("load_kw") > 0)
        .withColumn("load_rank", F.row_number().over(w).cast("int"))
        .select(
            "feeder_id",
            "bus_name",
            "load_rank",
            F.when(rank <= params.heavy_max_rank, "heavy")
            .when(rank <= params.medium_max_rank, "medium")
            .otherwise("light")
            .alias("band"),
            solar.cast("int").alias("is_solar_bus"),
            rank.between(e_lo, e_hi).cast("int").alias("is_ev_bus"),
            (solar & (rank < s_lo + params.n_storage)).cast("int").alias("is_storage_bus"),
        )
    )


def resolve_bus_roles(bus_roles: DataFrame) -> DataFrame:
    """Current planner role per bus: the latest assignment wins; a withdrawn role gives no row."""
    clean = bus_roles.select(
        "feeder_id",
        normalise_bus(F.col("bus_name")).alias("bus_name"),
        F.lower(F.regexp_replace("role", r"^\s+|\s+$", "")).alias("role"),
        "assigned_at",
        "role_id",
    )
    latest = clean.groupBy("feeder_id", "bus_name").agg(
        F.max_by(F.struct("role", "assigned_at"), F.struct("assigned_at", "role_id")).alias("r")
    )
    return latest.select(
        "feeder_id", "bus_name", F.col("r.role").alias("role"), F.col("r.assigned_at").alias("assigned_at")
    ).where(F.col("role").isin(*ROLE_NAMES))


def resolve_impedance(
    lines: DataFrame, codes: DataFrame, params: NetworkParams = NetworkParams()
) -> DataFrame:
    """Positive-sequence impedance per line: a named code beats inline values."""
    c = codes.select(
        "feeder_id", "code", F.col("r1").alias("code_r1"), F.col("x1").alias("code_x1"), F.lit(True).alias("known")
    )
    j = lines.join(c, ["feeder_id", "code"], "left")
    has_code = F.col("code").isNotNull()
    known = F.col("known").isNotNull()
    unknown = F.lit(params.unknown_code_impedance)
    inline = F.lit(params.inline_impedance)
    r1 = F.when(has_code, F.when(known, F.col("code_r1")).otherwise(unknown)).otherwise(F.coalesce("r1", inline))
    x1 = F.when(has_code, F.when(known, F.col("code_x1")).otherwise(unknown)).otherwise(F.coalesce("x1", inline))
    out = j.select(
        "feeder_id",
        "line_name",
        "from_bus",
        "to_bus",
        "length_mi",
        "phases",
        "norm_amps",
        "code",
        r1.alias("r1"),
        x1.alias("x1"),
        (has_code & ~known).alias("impedance_defaulted"),
    )
    switch = (F.col("r1") <= params.switch_r1_max) & (F.col("length_mi") <= params.switch_length_max)
    return out.withColumn("is_switch", switch)


def build_edges(resolved: DataFrame, buses: DataFrame) -> DataFrame:
    """Forward and reverse edge rows of each line whose both ends are known buses."""
    ends_from = buses.select("feeder_id", F.col("bus_name").alias("from_bus"), F.col("bus_id").alias("from_id"))
    ends_to = buses.select("feeder_id", F.col("bus_name").alias("to_bus"), F.col("bus_id").alias("to_id"))
    j = resolved.join(ends_from, ["feeder_id", "from_bus"]).join(ends_to, ["feeder_id", "to_bus"])
    z_mag = F.sqrt(F.col("r1") * F.col("r1") + F.col("x1") * F.col("x1"))
    z_total = z_mag * F.greatest(F.col("length_mi"), F.lit(1e-6))
    j = j.withColumns({"z_mag": z_mag, "z_total": z_total}).withColumn("weight", 1.0 / (F.col("z_total") + 1e-6))
    both = F.array(
        F.struct(
            F.lit("forward").alias("direction"),
            F.col("from_bus").alias("a"),
            F.col("to_bus").alias("b"),
            F.col("from_id").alias("a_idx"),
            F.col("to_id").alias("b_idx"),
        ),
        F.struct(
            F.lit("reverse").alias("direction"),
            F.col("to_bus").alias("a"),
            F.col("from_bus").alias("b"),
            F.col("to_id").alias("a_idx"),
            F.col("from_id").alias("b_idx"),
        ),
    )
    return j.select("*", F.inline(both)).select(
        "feeder_id",
        "line_name",
        "direction",
        F.col("a").alias("from_bus"),
        F.col("b").alias("to_bus"),
        F.col("a_idx").alias("from_idx"),
        F.col("b_idx").alias("to_idx"),
        "length_mi",
        "phases",
        "r1",
        "x1",
        "z_mag",
        "z_total",
        "weight",
        "norm_amps",
        F.col("is_switch").cast("int").alias("is_switch"),
    )


def build_nodes(
    buses: DataFrame,
    coords: DataFrame,
    base_load: DataFrame,
    roles: DataFrame,
    planner_roles: DataFrame,
    feeders: DataFrame,
    sources: DataFrame,
    params: NetworkParams = NetworkParams(),
) -> DataFrame:
    """One node row per bus with coordinates, base load, kV and role flags.

    A planner's current role overrides the rank-band roles of that bus.
    """
    fr = feeders.select("feeder_id", "kv_base")
    pr = planner_roles.select("feeder_id", "bus_name", F.col("role").alias("planner_role"))
    j = (
        buses.join(coords, ["feeder_id", "bus_name"], "left")
        .join(base_load.withColumn("has_load", F.lit(1)), ["feeder_id", "bus_name"], "left")
        .join(roles.select("feeder_id", "bus_name", "is_solar_bus", "is_ev_bus", "is_storage_bus"),
              ["feeder_id", "bus_name"], "left")
        .join(pr, ["feeder_id", "bus_name"], "left")
        .join(fr, "feeder_id", "left")
        .join(sources, "feeder_id", "left")
    )
    planner = F.col("planner_role")

    def flag(name: str, role: str):
        return F.when(planner.isNotNull(), (planner == role).cast("int")).otherwise(F.coalesce(F.col(name), F.lit(0)))

    return j.select(
        "feeder_id",
        "bus_name",
        "bus_id",
        F.coalesce("x", F.lit(0.0)).alias("x"),
        F.coalesce("y", F.lit(0.0)).alias("y"),
        F.coalesce("kv_base", F.lit(params.default_kv_base)).alias("kv_base"),
        F.coalesce("load_kw", F.lit(0.0)).alias("load_kw"),
        F.coalesce("load_kvar", F.lit(0.0)).alias("load_kvar"),
        F.coalesce((F.col("bus_name") == F.col("source_bus")).cast("int"), F.lit(0)).alias("is_substation"),
        F.col("bus_name").endswith("r").cast("int").alias("is_reg_secondary"),
        flag("is_solar_bus", "solar").alias("is_solar_bus"),
        flag("is_ev_bus", "ev").alias("is_ev_bus"),
        flag("is_storage_bus", "storage").alias("is_storage_bus"),
        F.coalesce("has_load", F.lit(0)).alias("has_load"),
    )


def bus_ratings(
    buses: DataFrame, edges: DataFrame, feeders: DataFrame, params: NetworkParams = NetworkParams()
) -> DataFrame:
    """Rated kW per bus from the largest ampacity of the edges leaving it (default ampacity otherwise)."""
    amps = edges.groupBy("feeder_id", F.col("from_bus").alias("bus_name")).agg(F.max("norm_amps").alias("max_amps"))
    kv = feeders.select("feeder_id", "kv_base")
    j = buses.select("feeder_id", "bus_name").join(amps, ["feeder_id", "bus_name"], "left").join(kv, "feeder_id", "left")
    a = F.coalesce("max_amps", F.lit(params.norm_amps))
    kvb = F.coalesce("kv_base", F.lit(params.default_kv_base))
    return j.select(
        "feeder_id",
        "bus_name",
        a.alias("amps"),
        (a * kvb * F.lit(math.sqrt(3.0)) * F.lit(params.power_factor)).alias("rated_kw"),
    )


def line_ratings(lines: DataFrame, feeders: DataFrame, params: NetworkParams = NetworkParams()) -> DataFrame:
    """Rated kW of every bus that ends a line, from the largest ampacity of its lines.

    Equal to bus_ratings for those buses; buses on no line take the default ampacity, so
    callers coalesce to it. Needs only the line records, not the whole bus table."""
    ends = lines.select("feeder_id", F.col("from_bus").alias("bus_name"), "norm_amps").unionByName(
        lines.select("feeder_id", F.col("to_bus").alias("bus_name"), "norm_amps")
    )
    amps = ends.groupBy("feeder_id", "bus_name").agg(F.max("norm_amps").alias("amps"))
    kvb = F.coalesce("kv_base", F.lit(params.default_kv_base))
    return amps.join(feeders.select("feeder_id", "kv_base"), "feeder_id", "left").select(
        "feeder_id", "bus_name", "amps",
        (F.col("amps") * kvb * F.lit(math.sqrt(3.0)) * F.lit(params.power_factor)).alias("rated_kw"),
    )


def _scaled(col: str):
    peak = F.max(F.abs(F.col(col))).over(Window.partitionBy("feeder_id"))
    return F.when(peak == 0, F.lit(0.0)).otherwise(F.col(col) / peak)


NODE_FEATURES = (
    "x_norm", "y_norm", "kv_base", "load_kw_norm", "load_kvar_norm",
    "is_substation", "is_reg_secondary", "is_solar_bus", "is_ev_bus", "is_storage_bus", "has_load",
)

EDGE_FEATURES = (
    "r1_norm", "x1_norm", "z_total_norm", "weight_norm", "norm_amps_norm", "length_mi_norm", "phases", "is_switch",
)


def scale_nodes(nodes: DataFrame) -> DataFrame:
    """Nodes with x, y, load_kw, load_kvar divided by their largest absolute value in the feeder."""
    return nodes.withColumns({f"{c}_norm": _scaled(c) for c in ("x", "y", "load_kw", "load_kvar")})


def scale_edges(edges: DataFrame) -> DataFrame:
    cols = ("r1", "x1", "z_total", "weight", "norm_amps", "length_mi")
    return edges.withColumns({f"{c}_norm": _scaled(c) for c in cols})


def graph_features(nodes: DataFrame) -> DataFrame:
    """Scaled node feature vectors for graph models."""
    s = scale_nodes(nodes)
    feats = F.array(*[F.col(c).cast("double") for c in NODE_FEATURES])
    return s.select("feeder_id", "bus_name", "bus_id", feats.alias("features"))


def edge_features(edges: DataFrame) -> DataFrame:
    """Scaled edge feature vectors for graph models."""
    s = scale_edges(edges)
    feats = F.array(*[F.col(c).cast("double") for c in EDGE_FEATURES])
    return s.select("feeder_id", "line_name", "direction", feats.alias("features"))


def graph_stats(buses, lines, resolved, edges, nodes) -> DataFrame:
    """Per-feeder counts of buses, lines, edges, switches, self-loops and roles."""
    b = buses.groupBy("feeder_id").agg(F.count("*").alias("n_buses"))
    ln = lines.groupBy("feeder_id").agg(F.count("*").alias("n_lines"))
    sw = resolved.groupBy("feeder_id").agg(F.count_if("is_switch").alias("n_switches"))
    e = edges.groupBy("feeder_id").agg(
        F.count("*").alias("n_edges"),
        F.count_if((F.col("direction") == "forward") & (F.col("from_bus") == F.col("to_bus"))).alias("n_self_loops"),
    )
    n = nodes.groupBy("feeder_id").agg(
        F.sum("has_load").cast("long").alias("n_load_buses"),
        F.sum("is_solar_bus").cast("long").alias("n_solar"),
        F.sum("is_ev_bus").cast("long").alias("n_ev"),
        F.sum("is_storage_bus").cast("long").alias("n_storage"),
    )
    z = F.lit(0).cast("long")
    return (
        b.join(ln, "feeder_id", "left")
        .join(e, "feeder_id", "left")
        .join(sw, "feeder_id", "left")
        .join(n, "feeder_id", "left")
        .select(
            "feeder_id",
            "n_buses",
            F.coalesce("n_lines", z).alias("n_lines"),
            F.coalesce("n_edges", z).alias("n_edges"),
            F.coalesce("n_switches", z).alias("n_switches"),
            F.coalesce("n_self_loops", z).alias("n_self_loops"),
            F.coalesce("n_load_buses", z).alias("n_load_buses"),
            F.coalesce("n_solar", z).alias("n_solar"),
            F.coalesce("n_ev", z).alias("n_ev"),
            F.coalesce("n_storage", z).alias("n_storage"),
        )
    )
