"""Hierarchy roll-ups where every node lists all of its ancestors (``parents``, root first).

A fact is credited to its own node and to every listed ancestor. Facts are summed per node
before the join (partial aggregation happens below the fan-out), so the explode touches one row
per node that has facts, not one per fact; a node holding a large share of the facts costs no
more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nodes_at_depth(nodes: DataFrame, depth: int, parents: str = "parents") -> DataFrame:
    """Nodes with exactly ``depth`` ancestors (roots have depth 0)."""
    return nodes.where(F.size(parents) == depth)


def join_dimension(facts: DataFrame, nodes: DataFrame, fact_key: str, node_key: str = "id") -> DataFrame:
    """Inner join of facts to their node; facts of unknown nodes drop out.

    Spark broadcasts the nodes when their measured size allows it, and splits a hot node's facts
    over several tasks when it does not.
    """
    joined = facts.join(nodes, facts[fact_key] == nodes[node_key], "inner")
    return joined.drop(nodes[node_key]) if fact_key != node_key else joined


def hierarchy_totals(
    facts: DataFrame,
    nodes: DataFrame,
    fact_node: str,
    amount: str,
    node_key: str = "id",
    parents: str = "parents",
) -> DataFrame:
    """``node_id, sales, total`` per node credited at least once.

    ``sales`` counts credited facts (null amounts included); ``total`` sums non-null amounts and
    is null when all are null. Totals keep the type of a plain sum of the amounts.
    """
    per_node = facts.where(F.col(fact_node).isNotNull()).groupBy(F.col(fact_node).alias("node")).agg(
        F.count(F.lit(1)).alias("sales"), F.sum(amount).alias("total")
    )
    dim = nodes.select(F.col(node_key).alias("node"), F.col(parents).alias("parents"))
    credited = per_node.join(dim, "node", "inner").select(
        F.explode(F.concat(F.array(F.col("node")), F.col("parents"))).alias("node_id"), "sales", "total"
    )
    total_type = per_node.schema["total"].dataType
    return credited.groupBy("node_id").agg(
        F.sum("sales").alias("sales"), F.sum("total").cast(total_type).alias("total")
    )


def hierarchy_report(nodes: DataFrame, totals: DataFrame, node_key: str = "id", extra: list[Column] | None = None) -> DataFrame:
    """Every node with its total (null when nothing was credited), ordered by id."""
    t = totals.select(F.col("node_id").alias(node_key), "total")
    return nodes.join(t, node_key, "left").select(node_key, *(extra or []), "total").orderBy(node_key)
