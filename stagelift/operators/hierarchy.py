"""Subtree totals for hierarchies that may be deep and contain cycles.

Uses pointer doubling: after ``k`` iterations, each node holds its ancestor ``2**k`` levels up and
the total of all nodes fewer than ``2**k`` levels below it. The state stays at one row per node,
whereas a closure table would grow quadratically with depth.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    isnotnull,
    least,
    struct,
)

from stagelift.operators.skew import lookup_join
from stagelift.sources.scratch import materialize


def compute_subtree_totals(
    nodes: DataFrame, key: str, parent_key: str, sum_columns: Sequence[str]
) -> DataFrame:
    """Sum each of ``sum_columns`` over every node and its descendants.

    ``key`` must be unique and non-null. A node with a null or unknown parent is a root. Each node
    counts once per subtree, so all nodes on a cycle have the same totals.
    """
    base_nodes = nodes.select(
        col(key).alias("_node"), col(parent_key).alias("_up"), *sum_columns
    )
    base_nodes = materialize(base_nodes, "hierarchy")
    state = base_nodes.withColumn("_lowest", col("_node"))
    ancestor_count = None
    while True:
        state = materialize(_apply_pointer_jump(state, sum_columns), "hierarchy")
        previous_count = ancestor_count
        ancestor_count, updated_count = state.agg(
            count_distinct("_up"), count_if("_lowered")
        ).first()
        # Once the ancestor set stops shrinking, it contains only nodes on cycles.
        if ancestor_count == 0 or (
            ancestor_count == previous_count and not updated_count
        ):
            break

    # Totals on a cycle double-count some nodes, so recompute them. Each cycle is identified by its
    # minimum node key, and every node leading into a cycle now points to a node on that cycle.
    cycle_ids = state.select(col("_node").alias("_up"), col("_lowest").alias("_cycle"))
    contributions = state.select("_node", "_up").join(base_nodes.drop("_up"), "_node")
    ancestor_totals = (
        contributions.groupBy("_up")
        .agg(*_sum_exprs(sum_columns))
        .join(cycle_ids, "_up")
    )
    cycle_totals = ancestor_totals.groupBy("_cycle").agg(
        struct(*_sum_exprs(sum_columns)).alias("_totals")
    )
    cycle_nodes = ancestor_totals.select(col("_up").alias("_node"), "_cycle")
    cycle_node_totals = lookup_join(
        cycle_nodes, cycle_totals, ["_cycle"], keys_like=cycle_ids
    )
    totals = coalesce("_totals", struct(*sum_columns)).alias("_totals")
    joined = state.join(cycle_node_totals, "_node", "left").select(
        col("_node").alias(key), totals
    )
    return joined.select(key, "_totals.*")


def _apply_pointer_jump(state: DataFrame, sum_columns: Sequence[str]) -> DataFrame:
    """Add each node's totals to its ancestor and double the distance of its ancestor pointer."""
    ancestors = state.select("_node", "_up", "_lowest").toDF(
        "_up", "_next_up", "_next_lowest"
    )
    advanced_nodes = lookup_join(state, ancestors, ["_up"]).select(
        "_node",
        col("_next_up").alias("_up"),
        least("_lowest", "_next_lowest").alias("_lowest"),
        (col("_next_lowest") < col("_lowest")).alias("_lowered"),
        *sum_columns,
    )
    contributions = state.select(col("_up").alias("_node"), *sum_columns)
    pointer_exprs = [F.max(name).alias(name) for name in ("_up", "_lowest", "_lowered")]
    combined = advanced_nodes.unionByName(contributions, allowMissingColumns=True)
    # Contributions to a null or unknown parent have no matching node row and are dropped.
    return (
        combined.groupBy("_node")
        .agg(*pointer_exprs, *_sum_exprs(sum_columns))
        .where(isnotnull("_lowest"))
    )


def _sum_exprs(columns: Sequence[str]) -> list[Column]:
    return [F.sum(name).alias(name) for name in columns]
