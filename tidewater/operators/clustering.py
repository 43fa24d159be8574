"""Density clustering (DBSCAN, Ester et al., KDD 1996) and model feature order.

Points are placed on a grid of cells of side ``eps / sqrt(2)``, so every two points of one cell
are neighbours. A cell holding at least ``min_points`` points is dense: all its points are core
and belong to one cluster, with no pairs formed inside it. Points of sparse cells are matched
against the 21 cells that can hold their neighbours, by an equi-join on the cell and the exact
distance test; a crowded cell next to a sparse one only meets the sparse cell's few points.
Neighbouring dense cells are linked by refining both into sub-squares until each pair of
sub-squares is surely within or surely beyond ``eps``. Clusters are connected components over
cells, found by label propagation with pointer jumping, checkpointed every round. A border point
takes the smallest label among its core neighbours; noise gets cluster 0.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.components import connected_components
from tidewater.session import ensure_checkpoint_dir

FEATURE_ORDER_KEY = "tidewater.feature_order"


# Offsets of the cells that can hold a neighbour when the cell side is eps / sqrt(2): the 5x5
# block without its corners (a corner cell is always more than eps away).
_NEAR = [(dx, dy) for dx in range(-2, 3) for dy in range(-2, 3) if abs(dx) + abs(dy) < 4]


def _cell_key(cx: Column, cy: Column) -> Column:
    return F.struct(cx.alias("x"), cy.alias("y"))


def _square_gap(a: Column, b: Column, side: float) -> tuple[Column, Column]:
    """(smallest, largest) distance along one axis between two grid squares of ``side``."""
    d = F.abs(a - b)
    return F.greatest(d - 1, F.lit(0)) * side, (d + 1) * side


def dense_pair_edges(dense: DataFrame, s: float, eps: float, levels: int = 6) -> DataFrame:
    """``(ka, kb)`` for neighbouring dense cells that hold two points within ``eps``.

    Every point of a dense cell is core, so two dense cells are linked when any pair of their
    points is close. Rather than pairing all points, both cells are refined into sub-squares
    level by level (side ``s / 2^k``): a pair of occupied sub-squares whose farthest points are
    within ``eps`` links the cells at once, a pair whose nearest points are farther is dropped,
    and only the undecided pairs are refined. Undecided pairs left after the last level are
    settled on their distinct coordinates. Each level works on occupied sub-squares, never on
    all points of a cell.
    """
    pts = dense.select("key", "cx", "cy", "x", "y")
    cells = pts.select("key", "cx", "cy").distinct()
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx, dy in _NEAR if (dx, dy) != (0, 0)])
    pairs = (
        cells.select(F.col("key").alias("ka"), "cx", "cy", F.explode(offsets).alias("o"))
        .select("ka", (F.col("cx") + F.col("o.dx")).alias("cx"), (F.col("cy") + F.col("o.dy")).alias("cy"))
        .join(cells.withColumnRenamed("key", "kb"), ["cx", "cy"])
        .where(F.col("ka") < F.col("kb"))
        .select("ka", "kb")
    )
    undecided = pairs.select("ka", "kb", F.col("ka").alias("pa"), F.col("kb").alias("pb")).checkpoint(eager=True)
    if undecided.limit(1).count() == 0:
        return pairs
    found = undecided.select("ka", "kb").limit(0)
    for k in range(1, levels + 1):
        t = s / (1 << k)
        sub = pts.select(
            "key",
            F.floor(F.col("x") / t).cast("long").alias("ux"),
            F.floor(F.col("y") / t).cast("long").alias("uy"),
        ).distinct()
        sub = sub.withColumn("u", _cell_key(F.col("ux"), F.col("uy"))).withColumn(
            "parent", _cell_key(F.shiftright("ux", 1), F.shiftright("uy", 1))
        )
        a = sub.select(F.col("key").alias("ka"), F.col("parent").alias("pa"), F.col("u").alias("ua"),
                       F.col("ux").alias("ax"), F.col("uy").alias("ay"))
        b = sub.select(F.col("key").alias("kb"), F.col("parent").alias("pb"), F.col("u").alias("ub"),
                       F.col("ux").alias("bx"), F.col("uy").alias("by"))
        children = undecided.join(a, ["ka", "pa"]).join(b, ["kb", "pb"])
        gx, sx = _square_gap(F.col("ax"), F.col("bx"), t)
        gy, sy = _square_gap(F.col("ay"), F.col("by"), t)
        near, far = gx * gx + gy * gy, sx * sx + sy * sy
        classified = children.select(
            "ka", "kb", F.col("ua").alias("pa"), F.col("ub").alias("pb"),
            F.when(far <= eps * eps, "link").when(near > eps * eps, "drop").otherwise("open").alias("state"),
        ).checkpoint(eager=True)
        found = found.unionByName(classified.where(F.col("state") == "link").select("ka", "kb")).distinct()
        undecided = (
            classified.where(F.col("state") == "open")
            .select("ka", "kb", "pa", "pb")
            .join(found, ["ka", "kb"], "left_anti")
        )
        if undecided.limit(1).count() == 0:
            return found
    t = s / (1 << levels)
    exact = pts.select(
        "key", _cell_key(F.floor(F.col("x") / t).cast("long"), F.floor(F.col("y") / t).cast("long")).alias("u"), "x", "y"
    ).distinct()
    ea = exact.select(F.col("key").alias("ka"), F.col("u").alias("pa"), F.col("x").alias("xa"), F.col("y").alias("ya"))
    eb = exact.select(F.col("key").alias("kb"), F.col("u").alias("pb"), F.col("x").alias("xb"), F.col("y").alias("yb"))
    close = (
        undecided.join(ea, ["ka", "pa"]).join(eb, ["kb", "pb"])
        .where((F.col("xa") - F.col("xb")) ** 2 + (F.col("ya") - F.col("yb")) ** 2 <= eps * eps)
        .select("ka", "kb")
        .distinct()
    )
    return found.unionByName(close).distinct()


def neighbour_evidence(pts: DataFrame, probes: DataFrame, s: float, eps: float, level: int = 3) -> DataFrame:
    """Neighbours of sparse-cell points: ``id, key, nid, nkey, ndense, cnt``.

    Against sparse cells, each neighbour is one row (``cnt`` 1). Against a dense cell, the
    probing point meets the cell's occupied sub-squares (side ``s / 2^level``) with their point
    counts: a sub-square wholly within ``eps`` adds its count in one row (``nid`` null), one
    wholly beyond adds nothing, and only points of the sub-squares cut by the ``eps`` circle are
    compared one by one. A crowded cell therefore costs a probing point its occupied sub-squares,
    not its points.
    """
    e2 = eps * eps
    t = s / (1 << level)
    d2 = (F.col("x") - F.col("nx")) ** 2 + (F.col("y") - F.col("ny")) ** 2
    sparse_others = pts.where(~F.col("dense")).select(
        F.col("id").alias("nid"), F.col("x").alias("nx"), F.col("y").alias("ny"), F.col("key").alias("nkey"), "cx", "cy"
    )
    point_hits = probes.join(sparse_others, ["cx", "cy"]).where(d2 <= e2).select(
        "id", "key", "nid", "nkey", F.lit(False).alias("ndense"), F.lit(1).cast("long").alias("cnt")
    )
    dense_pts = pts.where(F.col("dense")).select(
        F.col("id").alias("nid"), F.col("x").alias("nx"), F.col("y").alias("ny"), F.col("key").alias("nkey"), "cx", "cy",
        F.floor(F.col("x") / t).cast("long").alias("ux"), F.floor(F.col("y") / t).cast("long").alias("uy"),
    )
    squares = dense_pts.groupBy("cx", "cy", "nkey", "ux", "uy").agg(F.count(F.lit(1)).alias("n"))
    cand = probes.join(squares, ["cx", "cy"])
    lo_x, hi_x = F.col("ux") * t, (F.col("ux") + 1) * t
    lo_y, hi_y = F.col("uy") * t, (F.col("uy") + 1) * t
    near_x = F.greatest(lo_x - F.col("x"), F.col("x") - hi_x, F.lit(0.0))
    near_y = F.greatest(lo_y - F.col("y"), F.col("y") - hi_y, F.lit(0.0))
    far_x = F.greatest(F.abs(F.col("x") - lo_x), F.abs(F.col("x") - hi_x))
    far_y = F.greatest(F.abs(F.col("y") - lo_y), F.abs(F.col("y") - hi_y))
    cand = cand.withColumn("__near", near_x * near_x + near_y * near_y).withColumn("__far", far_x * far_x + far_y * far_y)
    whole = cand.where(F.col("__far") <= e2).select(
        "id", "key", F.lit(None).cast("long").alias("nid"), "nkey", F.lit(True).alias("ndense"), F.col("n").cast("long").alias("cnt")
    )
    cut = cand.where((F.col("__near") <= e2) & (F.col("__far") > e2)).select("id", "x", "y", "key", "nkey", "ux", "uy")
    cut_hits = cut.join(dense_pts.select("nid", "nx", "ny", "nkey", "ux", "uy"), ["nkey", "ux", "uy"]).where(d2 <= e2).select(
        "id", "key", "nid", "nkey", F.lit(True).alias("ndense"), F.lit(1).cast("long").alias("cnt")
    )
    return point_hits.unionByName(whole).unionByName(cut_hits)


def dbscan(points: DataFrame, eps: float, min_points: int) -> DataFrame:
    """``(id, x, y, cluster)`` for points ``(id, x, y)``; cluster 0 is noise.

    Cells have side ``eps / sqrt(2)``, so all points of one cell are neighbours of each other:
    a cell with at least ``min_points`` points is dense and all its points are core, and all core
    points of one cell belong to one cluster. Only points of sparse cells (fewer than
    ``min_points`` points) probe the 21 cells around them (``neighbour_evidence``), meeting
    crowded cells as counted sub-squares rather than as points. Dense cells are linked by
    ``dense_pair_edges``. Clusters are connected components over cells;
    cluster numbers are dense from 1 in the order of each cluster's smallest cell.
    """
    from tidewater.operators.sequence import with_sequence

    spark = points.sparkSession
    ensure_checkpoint_dir(spark)
    s = eps / math.sqrt(2.0)
    cx, cy = F.floor(F.col("x") / s).cast("long"), F.floor(F.col("y") / s).cast("long")
    pts = points.select("id", "x", "y", cx.alias("cx"), cy.alias("cy")).withColumn("key", _cell_key(F.col("cx"), F.col("cy")))
    sizes = pts.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    pts = pts.join(sizes, "key").withColumn("dense", F.col("n") >= min_points).checkpoint(eager=True)

    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx, dy in _NEAR])
    probes = pts.where(~F.col("dense")).select(
        "id", "x", "y", "key", F.explode(offsets).alias("o"), "cx", "cy"
    ).select("id", "x", "y", "key", (F.col("cx") + F.col("o.dx")).alias("cx"), (F.col("cy") + F.col("o.dy")).alias("cy"))
    evidence = neighbour_evidence(pts, probes, s, eps).checkpoint(eager=True)

    counts = evidence.groupBy("id").agg(F.sum("cnt").alias("neighbours"))
    core = pts.join(counts, "id", "left").where(
        F.col("dense") | (F.coalesce(F.col("neighbours"), F.lit(0)) >= min_points)
    ).select("id", "key").checkpoint(eager=True)

    flagged = evidence.join(
        core.select(F.col("id").alias("nid"), F.lit(True).alias("__core")), "nid", "left"
    ).withColumn("ncore", F.coalesce(F.col("__core"), F.col("ndense")))
    core_neighbours = flagged.where(F.col("ncore"))
    sparse_edges = (
        core_neighbours.join(core.select("id"), "id", "left_semi")
        .where(F.col("key") != F.col("nkey"))
        .select(F.col("key").alias("src"), F.col("nkey").alias("dst"))
    )
    dense_edges = dense_pair_edges(pts.where(F.col("dense")), s, eps).select(
        F.col("ka").alias("src"), F.col("kb").alias("dst")
    )
    nodes = core.select(F.col("key").alias("id")).distinct()
    alone = nodes.select(F.col("id").alias("src"), F.col("id").alias("dst"))
    comp = connected_components(sparse_edges.unionByName(dense_edges).unionByName(alone)).toDF("id", "label")
    numbers = with_sequence(comp.select("label").distinct(), ["label"], name="n", offset=1)
    cell_cluster = comp.join(numbers, "label").select(F.col("id").alias("key"), F.col("n").alias("cluster"))
    core_label = core.join(cell_cluster, "key").select("id", "cluster")
    border = (
        core_neighbours.join(core.select("id"), "id", "left_anti")
        .join(cell_cluster.withColumnRenamed("key", "nkey"), "nkey")
        .groupBy("id")
        .agg(F.min("cluster").alias("cluster"))
    )
    labels = core_label.unionByName(border)
    return points.join(labels, "id", "left").select(
        "id", "x", "y", F.coalesce(F.col("cluster"), F.lit(0)).cast("int").alias("cluster")
    )


def assemble_features(df: DataFrame, feature_order: Sequence[str], name: str = "features") -> DataFrame:
    """One ``array<double>`` per row in the saved feature order; the order rides in the metadata."""
    vec = F.array(*[F.col(f).cast("double") for f in feature_order])
    return df.select("*", vec.alias(name, metadata={FEATURE_ORDER_KEY: list(feature_order)}))


def save_feature_order(df: DataFrame, path: str, name: str = "features") -> None:
    df.write.mode("overwrite").parquet(path)


def load_feature_order(df: DataFrame, name: str = "features") -> list[str]:
    meta = df.schema[name].metadata.get(FEATURE_ORDER_KEY)
    if meta is None:
        raise ValueError(f"column {name!r} carries no feature order")
    return list(meta)
