"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges``' first two columns; a component is its smallest node.

    Alternates large-star and small-star steps: every node hands its larger, then its smaller
    neighbours to the smallest one. Long chains halve in each round, so the rounds grow with the
    logarithm of the nodes, and they go on until nothing changes. Edges with a null end are ignored.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    a, b = edges.columns[:2]
    links = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(f"`{a}` is not null and `{b}` is not null")
    alone = links.where("u = v").select("u", "v")
    links = links.where("u != v").distinct().checkpoint()
    before = None
    while True:
        state = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if state == before or not state[0]:
            break
        before = state
        both = links.unionAll(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = small.unionAll(least.select("u", F.col("m").alias("v"))).distinct().checkpoint()
    roots = links.select(F.col("v").alias("u"), "v").unionAll(alone.join(links, "u", "left_anti"))
    return links.unionAll(roots).groupBy(F.col("u").alias("node")).agg(F.min("v").alias("component"))
