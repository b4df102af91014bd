"""Sinks round-trip: a written panel reads back per split, topology CSV reads back typed."""

import os

from gridspark.operators import timeseries as ts_ops
from gridspark.plans.network import load_network
from gridspark.plans.panel import load_panel
from gridspark.sources import files

from .frames import differences


def test_panel_round_trip_by_split(spark, data_root, tmp_path):
    root = os.path.join(data_root, "sf0.001")
    panel = ts_ops.assign_split(load_panel(spark, root))
    path = files.write_panel(panel, str(tmp_path / "panel"))
    back = files.read_panel(spark, path, "test")
    cols = panel.columns
    got = back.select(*cols).toPandas()
    want = panel.where("split = 'test'").toPandas()
    assert len(want) > 0
    assert differences(got, want) == []
    plan = back._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "split" in plan


def test_topology_round_trip(spark, data_root, tmp_path):
    net = load_network(spark, os.path.join(data_root, "sf0.001"))
    files.write_topology(net.nodes, net.edges, str(tmp_path / "topo"))
    nodes, edges = files.read_topology(spark, str(tmp_path / "topo"))
    assert differences(nodes.toPandas(), net.nodes.select(*files.NODE_SCHEMA.fieldNames()).toPandas()) == []
    assert differences(edges.toPandas(), net.edges.select(*files.EDGE_SCHEMA.fieldNames()).toPandas()) == []
