"""Each vector's nearest others by Euclidean distance, exact, without comparing all pairs.

Vectors are placed by their distance to the nearest of some pivots and packed into blocks, each a ring around
its pivot. By the triangle inequality no vector of a ring can be nearer to q than the difference between q's
own distance to the pivot and the ring's. A vector's ``k`` nearest within its own block give the first bound;
it then only meets the blocks whose ring may hold something nearer. Blocks meet in a Cartesian product of their stored
files, so vectors are never shuffled to each other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import scratch_path, ship_package

#: Pivots are at most this many vectors, drawn by a hash, and no more than there are full blocks. Lengths that
#: none of them has use the origin.
PIVOTS = 256

#: A block has at most so many vectors and, unless it is a single vector, so many numbers.
BLOCK_ROWS = 1024
BLOCK_VALUES = 1 << 20

#: Share of a distance that rounding may change.
SLACK = 1e-9

_BLOCK = "block long, width int, pivot int, near double, far double, ids binary, vectors binary"
_ASKING = "asking long, asking_width int, queries binary, wanted binary, reach binary, low array<double>, high array<double>"


def usable_vectors(df: DataFrame, id_column: str, vector: Column) -> DataFrame:
    """``id, vector`` without vectors that are null, empty or hold a null, NaN or infinite element."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = df.select(F.col(id_column).cast("long").alias("id"), vector.cast("array<double>").alias("vector"))
    return rows.where((F.size("vector") > 0) & F.forall("vector", finite))


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distances of each row of ``a`` to each of ``b``, with about half the digits right."""
    squares = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1)[None, :] - 2 * (a @ b.T)
    return np.sqrt(np.maximum(squares, 0))


class Pivots:
    """Some vectors of each length to measure others from."""

    def __init__(self, vectors: list[list[float]]):
        self.of = {w: np.array([v for v in vectors if len(v) == w]) for w in {len(v) for v in vectors}}

    def away(self, x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
        """Distance of each row to the pivot given for it, always summed in the same way."""
        return np.sqrt(((x - self.wide(x.shape[1])[pivots]) ** 2).sum(axis=1))

    def wide(self, width: int) -> np.ndarray:
        return self.of.get(width, np.zeros((1, width)))


def _place(batches, pivots: Pivots):
    """Each vector with its nearest pivot and the distance to it."""
    for batch in batches:
        width = batch.column("vector").value_lengths().to_numpy()
        nearest, away = np.zeros(len(width), np.int32), np.zeros(len(width))
        for w in np.unique(width):
            rows = np.flatnonzero(width == w)
            x = batch.column("vector").take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).reshape(-1, w)
            nearest[rows] = _distances(x, pivots.wide(w)).argmin(axis=1)
            away[rows] = pivots.away(x, nearest[rows])
        yield pa.record_batch([pa.array(width), pa.array(nearest), pa.array(away), batch.column("id"), batch.column("vector")], ["width", "pivot", "away", "id", "vector"])


def _pack(batches, block_rows: int):
    """Blocks of vectors that follow each other around one pivot."""
    from pyspark import TaskContext

    number, key, held = TaskContext.get().partitionId() << 32, None, []

    def block():
        nonlocal number
        number += 1
        away, ids, x = (np.concatenate(c) for c in zip(*held))
        return pa.record_batch({
            "block": [number], "width": pa.array([key[0]], pa.int32()), "pivot": pa.array([key[1]], pa.int32()),
            "near": [away[0]], "far": [away[-1]], "ids": [ids.tobytes()], "vectors": [x.tobytes()],
        })

    for batch in batches:
        width, pivot, away, ids = (batch.column(c).to_numpy() for c in ("width", "pivot", "away", "id"))
        edges = np.flatnonzero((np.diff(width) != 0) | (np.diff(pivot) != 0)) + 1
        for a, b in zip([0, *edges], [*edges, batch.num_rows]):
            if held and key != (width[a], pivot[a]):
                yield block()
                held = []
            key = width[a], pivot[a]
            most = int(min(block_rows, max(1, BLOCK_VALUES // width[a])))
            while a < b:
                to = min(b, a + most - sum(len(h[1]) for h in held))
                x = batch.column("vector").slice(a, to - a).flatten().to_numpy(zero_copy_only=False)
                held.append((away[a:to], ids[a:to], x))
                a = to
                if sum(len(h[1]) for h in held) == most:
                    yield block()
                    held = []
    if held:
        yield block()


def _reaches(batches, pivots: Pivots, k: int):
    """Each block with the distance that a new neighbour of each vector has to beat.

    ``low`` and ``high`` tell for each pivot between which distances from it such a neighbour can lie.
    """
    for batch in batches:
        for row in batch.to_pylist():
            x = np.frombuffer(row["vectors"]).reshape(-1, row["width"])
            reach = np.full(len(x), np.inf)
            if len(x) > k:
                d = _distances(x, x)
                np.fill_diagonal(d, np.inf)
                others = np.argpartition(d, k - 1, axis=1)[:, :k]
                reach = np.sqrt(np.max([((x - x[others[:, j]]) ** 2).sum(axis=1) for j in range(k)], axis=0))
            # Something at the same distance as the k-th found so far is no gain.
            some = np.flatnonzero(reach > 0)
            low, high = [], []
            for p in range(len(pivots.wide(row["width"]))):
                away = pivots.away(x[some], np.full(len(some), p))
                low.append(np.min(away * (1 - SLACK) - reach[some], initial=np.inf))
                high.append(np.max(away * (1 + SLACK) + reach[some], initial=-np.inf))
            yield pa.record_batch({
                "asking": [row["block"]], "asking_width": pa.array([row["width"]], pa.int32()), "queries": [row["ids"]],
                "wanted": [row["vectors"]], "reach": [reach.tobytes()], "low": [low], "high": [high],
            })


def _compare(batches, pivots: Pivots, k: int):
    """The up to ``k`` nearest for each vector of a block among the blocks that it meets one after the other."""
    asking, found = None, None

    def nearest():
        of, ids, d2 = found
        return pa.record_batch([pa.array(queries[of]), pa.array(ids), pa.array(d2)], ["vec_id", "neighbour_id", "d2"])

    for batch in batches:
        for at in range(batch.num_rows):
            row = {name: batch.column(name)[at].as_py() for name in ("asking", "block", "pivot", "near", "far", "ids", "vectors")}
            if row["asking"] != asking:
                if found:
                    yield nearest()
                asking, width = row["asking"], batch.column("asking_width")[at].as_py()
                queries, q, limit = (np.frombuffer(batch.column(c)[at].as_py(), t) for c, t in (("queries", np.int64), ("wanted", float), ("reach", float)))
                q, limit = q.reshape(-1, width), limit.copy()
                found = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
            x, ids = np.frombuffer(row["vectors"]).reshape(-1, width), np.frombuffer(row["ids"], np.int64)
            asks = np.arange(len(q))
            if row["block"] != asking:
                away = pivots.away(q, np.full(len(q), row["pivot"]))
                least = np.maximum(away - row["far"], row["near"] - away) - SLACK * (away + row["far"])
                asks = np.flatnonzero(np.maximum(least, 0) < limit)
            if not len(asks):
                continue
            # Rounding can move a distance by far less than this share of the vectors' lengths.
            squares, norms = (x * x).sum(axis=1), np.linalg.norm(q[asks], axis=1)
            within = limit[asks] + 1e-6 * (norms + np.sqrt(squares.max()))
            # a is within reach of b when 2ab - bb >= aa - reach * reach.
            close = np.column_stack((q[asks], np.ones(len(asks)))) @ np.column_stack((x, squares / -2)).T
            a, b = np.nonzero(~(close < ((norms * norms - within * within) / 2)[:, None]))
            a = asks[a]
            other = queries[a] != ids[b]
            a, b = a[other], b[other]
            if not len(a):
                continue
            d2 = [((q[a[i:i + 65536]] - x[b[i:i + 65536]]) ** 2).sum(axis=1) for i in range(0, len(a), 65536)]
            gains = np.zeros(len(q), bool)
            gains[a] = True
            old = gains[found[0]]
            of, ids, d2 = (np.concatenate(c) for c in ((found[0][old], a), (found[1][old], ids[b]), (found[2][old], *d2)))
            order = np.lexsort((ids, d2, of))
            of, ids, d2 = of[order], ids[order], d2[order]
            place = np.arange(len(of)) - np.searchsorted(of, of)
            found = tuple(np.concatenate((f[~old], new[place < k])) for f, new in zip(found, (of, ids, d2)))
            last = place == k - 1
            limit[of[last]] = np.minimum(limit[of[last]], np.sqrt(d2[last]))
    if found:
        yield nearest()


def nearest_vectors(vectors: DataFrame, k: int = 10, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``vec_id, rank, neighbour_id, d2`` of each vector's ``k`` nearest others, from rows of ``id, vector``.

    ``vectors`` are those of ``usable_vectors``, with different ids. Only vectors of one length are compared.
    ``d2`` is the squared distance; equal ones go by the smaller id among those found. The driver holds the pivots.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    wanted = min(PIVOTS, 1 + vectors.count() // block_rows)
    drawn = vectors.orderBy(F.xxhash64("id"), "id").limit(wanted).select("vector").collect()
    pivots = Pivots([r[0] for r in drawn])
    placed = vectors.mapInArrow(lambda b: _place(b, pivots), "width int, pivot int, away double, id long, vector array<double>")
    around = ["width", "pivot", "away", "id"]
    path = scratch_path(spark, "vector-blocks")
    placed.repartitionByRange(*around).sortWithinPartitions(*around).mapInArrow(lambda b: _pack(b, block_rows), _BLOCK).write.parquet(path)
    blocks = spark.read.parquet(path)
    asking = scratch_path(spark, "vector-reaches")
    blocks.mapInArrow(lambda b: _reaches(b, pivots, k), _ASKING).write.parquet(asking)
    bound = lambda side: F.get(side, F.col("pivot"))
    nearer = (bound("low") < F.col("far") * (1 + SLACK)) & (bound("high") > F.col("near") - F.col("far") * SLACK)
    # The hint keeps Spark from sending all vectors through the driver.
    met = spark.read.parquet(asking).crossJoin(blocks.hint("shuffle_replicate_nl")).where(
        (F.col("width") == F.col("asking_width")) & ((F.col("block") == F.col("asking")) | nearer)
    ).drop("low", "high")
    found = met.mapInArrow(lambda b: _compare(b, pivots, k), "vec_id long, neighbour_id long, d2 double")
    best = Window.partitionBy("vec_id").orderBy("d2", "neighbour_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("vec_id", "rank", "neighbour_id", "d2")
