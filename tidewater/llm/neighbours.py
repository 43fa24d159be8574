"""Nearest vectors by a blocked product of query and candidate matrices.

Vectors are grouped into blocks. Each pair of a query block and a candidate block is one tile: an int8
product gives every cosine within a known error, and only pairs that can still be among a query's
nearest are recomputed from the original vectors in double precision.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewater.session import ship_package, table_path

_BLOCK = "side string, part long, width int, ids binary, vectors binary"


def _blocks(vectors: DataFrame, side: str, rows: int) -> DataFrame:
    """Usable vectors packed by length into blocks of at most ``rows``, as they lie in their partitions."""

    def pack(batches):
        waiting: dict[int, list] = {}

        def block(width, held):
            ids, values = zip(*held)
            return pa.record_batch({
                "side": [side],
                "part": pa.array([int(ids[0][0])], pa.int64()),
                "width": pa.array([width], pa.int32()),
                "ids": [np.concatenate(ids).tobytes()],
                "vectors": [np.concatenate(values).tobytes()],
            })

        for batch in batches:
            ids, lists = batch.column(0).to_numpy(zero_copy_only=False), batch.column(1)
            lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
            for width in np.unique(lengths):
                rows_of = np.flatnonzero(lengths == width)
                values = lists.take(pa.array(rows_of)).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
                values = values.reshape(-1, int(width))
                for at in range(0, len(rows_of), rows):
                    held = waiting.setdefault(int(width), [])
                    held.append((ids[rows_of[at:at + rows]], values[at:at + rows]))
                    if sum(len(x) for x, _ in held) >= rows:
                        yield block(int(width), waiting.pop(int(width)))
        for width, held in waiting.items():
            yield block(width, held)

    return vectors.mapInArrow(pack, _BLOCK)


def _usable(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    v = F.col(vector_column)
    return vectors.where(F.col(id_column).isNotNull() & v.isNotNull()).where(F.forall(v, finite) & F.exists(v, lambda x: x != 0)).select(
        F.col(id_column).cast("long").alias("id"), v.cast("array<double>").alias("vector")
    )


def _quantised(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors in steps of 1/127 as float32 integers, and the length of what rounding changed."""
    unit = x / np.abs(x).max(axis=1, keepdims=True)
    unit /= np.sqrt((unit * unit).sum(axis=1, keepdims=True))
    steps = np.rint(unit * 127).astype(np.int8)
    return steps, np.sqrt(((unit - steps / 127.0) ** 2).sum(axis=1)) + 1e-9


def cosine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosines of the rows of ``a`` and ``b``, summed in the same order wherever a row lies."""
    return (a * b).sum(axis=1) / (np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1)))


def tile_nearest(query_ids, queries, ids, vectors, k: int) -> pd.DataFrame:
    """The ``k`` nearest different ids of one tile's candidates for each of its queries."""
    q, q_error = _quantised(queries)
    c, c_error = _quantised(vectors)
    # |q'c - Q'C| <= |q - Q| |c| + |Q| |c - C|, with |c| = 1 and |Q| <= 1 + |q - Q|
    near = (q.astype(np.float32) @ c.astype(np.float32).T) / (127.0 * 127.0)
    error = q_error[:, None] + (1 + q_error)[:, None] * c_error[None, :]
    low, high = near - error, near + error
    own = query_ids[:, None] == ids[None, :]
    low[own], high[own] = -np.inf, -np.inf
    by_id = np.argsort(ids, kind="stable")
    first = np.flatnonzero(np.diff(ids[by_id], prepend=ids[by_id[:1]] - 1))
    if len(first) < len(ids):  # rows that repeat an id count once, with the nearest of them
        low = np.maximum.reduceat(low[:, by_id], first, axis=1)
    kth = np.partition(low, -k, axis=1)[:, -k] if low.shape[1] > k else np.full(len(low), -2.0)
    row, column = np.nonzero(high >= np.maximum(kth, -2.0)[:, None])
    score = np.concatenate([np.zeros(0)] + [cosine(queries[row[i:i + 65536]], vectors[column[i:i + 65536]]) for i in range(0, len(row), 65536)])
    order = np.lexsort((ids[column], -score, row))
    row, column, score = row[order], column[order], score[order]
    if len(first) < len(ids):
        _, nearest_of_id = np.unique(np.stack([row, ids[column]]), axis=1, return_index=True)
        nearest_of_id.sort()
        row, column, score = row[nearest_of_id], column[nearest_of_id], score[nearest_of_id]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    kept = place < k
    return pd.DataFrame({"query_id": query_ids[row[kept]], "vec_id": ids[column[kept]], "score": score[kept]})


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, id_column: str = "vec_id", vector_column: str = "embedding", query_rows: int = 1024, rows: int = 4096) -> DataFrame:
    """Each query's ``k`` nearest other vectors by cosine: ``query_id, rank, vec_id, score``.

    Nearest first, ties to the smaller id; fewer than ``k`` if there are no more. Only vectors of the same
    length are compared. Vectors that are null, zero, or hold a null or non-finite component take no
    part, nor do rows without an id. A row has its own id never as a neighbour, so rows that repeat an
    id don't find each other; a repeated candidate is listed once.

    Candidate blocks are sent once to every query block, in proportion to the stated query set; a task
    holds one tile, and each query's tiles meet as ``k`` different ids each.
    """
    usable = _usable(vectors, id_column, vector_column)
    queries = _blocks(_usable(vectors.where(is_query), id_column, vector_column).repartition(F.col("id") % 64).coalesce(8), "query", query_rows)
    query_blocks = queries.select(F.col("part").alias("query_part"), "width", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"))
    candidates = _blocks(usable, "candidate", rows)
    tiles = candidates.join(query_blocks, "width")

    def multiply(batches):
        for batch in batches:
            for tile in batch.to_pylist():
                shape = (-1, tile["width"])
                found = tile_nearest(
                    np.frombuffer(tile["query_ids"], np.int64), np.frombuffer(tile["queries"]).reshape(shape),
                    np.frombuffer(tile["ids"], np.int64), np.frombuffer(tile["vectors"]).reshape(shape), k,
                )
                yield pa.RecordBatch.from_pandas(found, preserve_index=False)

    found = tiles.select("width", "ids", "vectors", "query_ids", "queries").mapInArrow(multiply, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    ship_package(spark)
    embeddings = spark.read.parquet(table_path(base_dir, "embeddings"))
    return nearest(embeddings, F.col("vec_id") % 50 == 0)
