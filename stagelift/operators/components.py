"""Connected components and root finding for graphs of any depth.

Each iteration is materialized to shared storage, which truncates lineage and makes recovery from
executor loss cheap.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from stagelift.operators.skew import lookup_join
from stagelift.sources.scratch import discard, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component``, given a two-column DataFrame of undirected edges.

    The component id is one of its nodes. Nodes that have only self-loops are omitted.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). In each iteration, every
    node picks its lowest-ranked neighbour as leader, and edges are contracted onto those leaders.
    The graph shrinks by a constant factor per iteration regardless of topology, fully contracted
    components drop out, and the edge count never grows.
    """
    edges = materialize(_symmetrize_edges(edges), "edges")
    leader_stack: list[DataFrame] = []
    while not edges.isEmpty():
        leaders = materialize(_choose_leaders(edges, len(leader_stack)), "leaders")
        previous_edges = edges
        edges = materialize(_contract_edges(edges, leaders), "edges")
        discard(previous_edges)
        leader_stack.append(leaders)

    components = leader_stack.pop() if leader_stack else edges
    while leader_stack:
        # Unwind from the smallest graph so each join is only as large as that iteration's graph.
        components = _jump_pointers(leader_stack.pop(), components)
    return components.toDF("node", "component")


def find_roots(pointers: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``root``, given an acyclic DataFrame of (node, parent) pairs."""
    pointers = materialize(pointers.toDF("node", "leader"), "links")
    while (
        not pointers.select("leader")
        .distinct()
        .toDF("node")
        .join(pointers, "node")
        .isEmpty()
    ):
        previous_pointers = pointers
        pointers = materialize(_jump_pointers(pointers, pointers), "links")
        discard(previous_pointers)
    return pointers.toDF("node", "root")


def _jump_pointers(
    pointers: DataFrame, next_pointers: DataFrame, keys_like: DataFrame | None = None
) -> DataFrame:
    """Replace each node's leader with that leader's own leader in ``next_pointers``, if any."""
    joined_df = lookup_join(
        pointers,
        next_pointers.toDF("leader", "further"),
        ["leader"],
        keys_like=keys_like,
    )
    return joined_df.select("node", coalesce("further", "leader").alias("leader"))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    forward = struct("node", "neighbour")
    reverse = struct(col("neighbour").alias("node"), col("node").alias("neighbour"))
    non_loop_edges = edges.toDF("node", "neighbour").where("node != neighbour")
    return non_loop_edges.select(inline(array(forward, reverse))).distinct()


def _choose_leaders(edges: DataFrame, iteration: int) -> DataFrame:
    def build_rank_key(node_col: str) -> Column:
        # Rank by value first, so any star centred on its lowest node contracts in one iteration.
        rank = xxhash64(lit(iteration), node_col) if iteration else lit(0)
        return struct(rank.alias("rank"), col(node_col).alias("leader"))

    min_rank_node = F.min(least(build_rank_key("node"), build_rank_key("neighbour")))[
        "leader"
    ]
    leaders = edges.groupBy("node").agg(min_rank_node.alias("leader"))
    return _jump_pointers(leaders, leaders, keys_like=edges.toDF("node", "leader"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    canonical_edges = edges.where("node < neighbour")
    with_node_leader = lookup_join(canonical_edges, leaders, ["node"])
    with_both_leaders = lookup_join(
        with_node_leader,
        leaders.toDF("neighbour", "other"),
        ["neighbour"],
        keys_like=canonical_edges,
    )
    return _symmetrize_edges(with_both_leaders.select("leader", "other"))
