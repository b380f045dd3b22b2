"""Connected components of a graph whose nodes are integer ids."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from floorcast.functions.sql import alias_agg_columns
from floorcast.llm.tasks import Columns, map_groups
from floorcast.operators.execution import materialize

EDGES_PER_BLOCK = 1_000_000


def _contract_block(block: pa.Table) -> Columns:
    """Replace a block's edges with one from each node to the smallest id in its local component."""
    endpoints = np.stack([block["node"].to_numpy(), block["root"].to_numpy()])
    nodes, endpoints = np.unique(endpoints, return_inverse=True)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
    is_child = nodes[roots] != nodes
    return {"node": nodes[is_child], "root": nodes[roots][is_child]}


def _add_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add the minimum id among each node and its neighbours, without collecting a hub's edges."""
    min_ids = edges.groupBy("node").agg(
        *alias_agg_columns(least="least(node, min(root))")
    )
    return edges.join(min_ids.hint("rebalance"), "node")


def _run_star_steps(edges: DataFrame) -> DataFrame:
    """Run one large-star step and one small-star step (Kiveris et al., 2014)."""
    symmetric = edges.union(edges.select("root", "node"))
    large_star = (
        _add_min_neighbour(symmetric)
        .filter("root > node")
        .selectExpr("root AS node", "least AS root")
    )
    node_expr = "if(root = least, node, root) AS node"
    return (
        _add_min_neighbour(materialize(large_star.distinct()))
        .selectExpr(node_expr, "least AS root")
        .distinct()
    )


def find_connected_components(
    edges: DataFrame, edges_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Return each non-root `node` with its `root`, the smallest id in its component.

    `edges` has two id columns. Each iteration contracts blocks of about `edges_per_block` edges
    within tasks, then redirects all edges towards smaller ids, until every component is a star.
    Chains converge in a logarithmic number of iterations, and no task processes more than one block
    of a component.
    """
    id_columns = ", ".join(edges.columns)
    edges = edges.selectExpr(
        f"greatest({id_columns}) AS node", f"least({id_columns}) AS root"
    )
    while True:
        edges = materialize(edges)
        num_blocks = max(1, -(-edges.count() // edges_per_block))
        bucketed = edges.selectExpr(
            "*", f"pmod(xxhash64(node, root), {num_blocks}) AS block"
        )
        edges = materialize(
            map_groups(bucketed, ["block"], _contract_block, "node long, root long")
        )
        if num_blocks == 1 or _is_star_forest(edges):
            return edges
        edges = _run_star_steps(edges)


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("posexplode(array(root, node)) AS (up, id)")
    violation_agg = alias_agg_columns(tangled="sum(up) > 0 AND count(*) > 1")
    return endpoints.groupBy("id").agg(*violation_agg).filter("tangled").count() == 0
