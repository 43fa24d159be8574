"""Interleaving sources so that every stretch of the corpus has the target mix.

Each source is cut into pieces of half a block, and time runs in slots of one piece. The sources are the
leaves of a Huffman tree of their weights. Each inner node deals its slots to its two sides so that
either is always within half a slot of its share. Along any path these errors add up to less than two
slots, so each source stays within one block of its share at all times, however long the corpus is. The
slot of a piece follows from its number alone.
"""

from __future__ import annotations

import heapq
import json
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewater.session import table_path

#: Weights are whole numbers that add up to about this, so that slot numbers fit 64 bits.
_WHOLE = 1 << 31


def paths(weights: dict[str, float]) -> dict[str, list[tuple[int, int, int]]]:
    """For each source the nodes from its leaf to the root: the weight of the node and of its parent, and 1 if it is the first side."""
    total = sum(weights.values())
    waiting = [(max(1, round(w / total * _WHOLE)), i, i) for i, w in enumerate(weights.values())]
    heapq.heapify(waiting)
    parent: dict[int, tuple[int, int, int, int]] = {}
    node = len(waiting)
    while len(waiting) > 1:
        (a, _, x), (b, _, y) = heapq.heappop(waiting), heapq.heappop(waiting)
        parent[x], parent[y] = (node, a, a + b, 1), (node, b, a + b, 0)
        heapq.heappush(waiting, (a + b, node, node))
        node += 1
    out = {}
    for i, source in enumerate(weights):
        out[source] = []
        while i in parent:
            i, *step = parent[i]
            out[source].append(tuple(step))
    return out


def mix_order(docs: DataFrame, weights: dict[str, float] | None = None, block: int = 32, most_sources: int = 100_000) -> DataFrame:
    """A row ``(row, slot, number)`` for each of ``docs``: sorted by slot and number, they have the target mix.

    ``row`` holds the document, ``number`` its place in its source and ``slot`` when its piece of
    half a ``block`` of documents runs. ``weights`` gives the sources' target shares; without it all get the same.
    Sources it doesn't name get its smallest weight; null is a source of its own. Every row is kept,
    once, repeated rows too. When a source runs out, its slots stay empty and the others go on in
    proportion. Within a source the order is by a hash of id and text, so it doesn't follow the input.

    Sources are names of collections: their sizes and the tree are made on the driver,
    and more than ``most_sources`` are refused.
    """
    name = F.coalesce(F.concat(F.lit("s"), F.col("source").cast("string")), F.lit("null"))
    sizes = {r[0]: r[1] for r in docs.groupBy(name).count().limit(most_sources + 1).collect()}
    if len(sizes) > most_sources:
        raise ValueError(f"more than {most_sources} sources")
    given = {f"s{s}": w for s, w in (weights or {}).items() if w > 0}
    least = min(given.values(), default=1.0)
    steps = [
        {"source": s, "path": [{"own": own, "all": both, "first": first} for own, both, first in path]}
        for s, path in paths({s: given.get(s, least) for s in sizes}).items()
    ]
    schema = "array<struct<source:string,path:array<struct<own:bigint,all:bigint,first:int>>>>"
    plan = docs.sparkSession.range(1).select(F.inline(F.from_json(F.lit(json.dumps(steps)), schema)))

    # A dense number within each source, without sorting a whole source in one task: buckets of rows by
    # hash, each numbered on its own, after the rows of all earlier buckets.
    most = max(sizes.values(), default=1)
    buckets = 1 + most // max(1000, math.isqrt(most))
    key = F.xxhash64("doc_id", "text")
    placed = docs.select(F.struct("*").alias("row"), name.alias("source"), key.alias("key"), F.pmod(key, F.lit(buckets)).alias("bucket"))
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = docs.groupBy(name.alias("source"), F.pmod(key, F.lit(buckets)).alias("bucket")).count().select(
        "source", "bucket", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before")
    )
    within = F.row_number().over(Window.partitionBy("source", "bucket").orderBy("key"))
    numbered = placed.join(before, ["source", "bucket"]).select("row", "source", (F.col("before") + within - 1).alias("number"))
    # The first side has floor(n * own / all + 1/2) of a node's first n slots, the second side the others.
    slot = F.expr(f"aggregate(path, number div {max(1, block // 2)}, (i, x) -> (cast(2 * i + 1 as decimal(20)) * cast(x.all as decimal(12)) - x.first) div (2 * x.own))")
    return numbered.join(F.broadcast(plan), "source").select("row", slot.alias("slot"), "number")


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, block: int = 32) -> DataFrame:
    """All of ``docs``, sorted so that every stretch has the target mix of sources (see ``mix_order``)."""
    return mix_order(docs, weights, block).orderBy("slot", "number").select("row.*")


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each document is due in a corpus that gives every source the same share."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    return mix_order(docs).select("row.doc_id", "row.source", "slot", "number").orderBy("slot", "number")
