"""Conversations as a trie of their turns: which share a beginning, how many, and what storing it once saves.

Conversations are sorted by their turns, so those with a common beginning lie together. Blocks of sorted
rows are worked on alone: the lengths that neighbours share (LCPs) go into a sparse table of range minima,
and for each shared beginning two binary searches over it find the first and last conversation that have it.
Only beginnings that reach a block's first or last row can go on in another block; those few are merged
afterwards. A block holds about ``block_turns`` turns, or one conversation if that is longer.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.arrays import text_bytes
from tidewater.operators.sequence import running_totals
from tidewater.session import scratch_path, ship_package, table_path

BLOCK_TURNS = 500_000

#: Bytes of the digest that stands for a turn.
TURN_BYTES = 16

_NODE = (
    "block long, at_edge boolean, node binary, parent binary, depth long, first long, last long, conv_id long, parent_conv_id long, "
    "n_convs long, n_children long, n_leaves long, saved_tokens long, last_bytes long, ends binary, ends_sha256 string"
)


class RangeMinima:
    """A sparse table: the minimum of every run of 2**k values."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while 2 ** len(self.levels) <= len(values):
            below, half = self.levels[-1], 2 ** (len(self.levels) - 1)
            self.levels.append(np.minimum(below[:-half], below[half:]))

    def least(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Minima over ``first`` to ``last``, both included."""
        level = np.frexp((last - first + 1).astype(np.float64))[1] - 1
        out = np.empty(len(first), self.levels[0].dtype)
        for k in np.unique(level):
            of = level == k
            out[of] = np.minimum(self.levels[k][first[of]], self.levels[k][last[of] + 1 - 2**k])
        return out

    def reach_right(self, start: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """The end (excluded) of the longest run from ``start`` on whose values are all at least ``bound``."""
        at = start.copy()
        for k in reversed(range(len(self.levels))):
            row = self.levels[k]
            fits = at < len(row)
            fits[fits] = row[at[fits]] >= bound[fits]
            at[fits] += 2**k
        return at

    def reach_left(self, end: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """The start of the longest run up to ``end`` (excluded) whose values are all at least ``bound``."""
        at = end.copy()
        for k in reversed(range(len(self.levels))):
            fits = at >= 2**k
            fits[fits] = self.levels[k][at[fits] - 2**k] >= bound[fits]
            at[fits] -= 2**k
        return at


def shared_lengths(turns: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many leading turns each row has in common with the row before it; 0 for the first row."""
    sizes = np.diff(offsets)
    both = np.minimum(sizes[1:], sizes[:-1])
    starts = np.concatenate(([0], np.cumsum(both)))
    step = np.arange(starts[-1]) - np.repeat(starts[:-1], both)
    differ = np.flatnonzero((turns[np.repeat(offsets[1:-1], both) + step] != turns[np.repeat(offsets[:-2], both) + step]).any(axis=1))
    first = np.searchsorted(differ, starts[:-1])
    found = np.append(differ, starts[-1])[first]
    return np.concatenate(([0], np.minimum(found - starts[:-1], both)))


def prefix_nodes(shared: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First row, last row and depth of every different beginning of the sorted rows, parents first.

    Beginnings of two or more rows come from the neighbours that share them, those of a single row from
    the turns that it shares with neither neighbour. The empty beginning holds all rows.
    """
    n = len(sizes)
    minima = RangeMinima(shared)
    after = np.append(shared[1:], 0)
    pair = np.flatnonzero(shared > 0)
    first = minima.reach_left(pair, shared[pair]) - 1
    last = minima.reach_right(pair, shared[pair]) - 1
    deepest = shared[pair]
    rows = np.arange(n)
    first, last, deepest = np.concatenate((first, rows)), np.concatenate((last, rows)), np.concatenate((deepest, sizes))
    _, one = np.unique(first * n + last, return_index=True)  # neighbours of one group find the same rows
    first, last, deepest = first[one], last[one], deepest[one]
    above = np.maximum(shared[first], after[last])
    many = np.maximum(deepest - above, 0)
    at = np.concatenate(([0], np.cumsum(many)))
    depth = np.repeat(above + 1, many) + np.arange(at[-1]) - np.repeat(at[:-1], many)
    first, last, depth = (np.concatenate(([top], x)) for top, x in ((0, np.repeat(first, many)), (n - 1, np.repeat(last, many)), (0, depth)))
    order = np.lexsort((depth, first))
    return first[order], last[order], depth[order]


def _beginnings(row: np.ndarray) -> list[bytes]:
    """A key for each number of leading turns of a row, from none to all."""
    running, keys = hashlib.sha256(), []
    for turn in [b"", *(t.tobytes() for t in row)]:
        running.update(turn)
        keys.append(running.digest()[:TURN_BYTES])
    return keys


def block_nodes(block: int, ids: np.ndarray, turns: np.ndarray, offsets: np.ndarray, text_sizes: np.ndarray) -> pa.RecordBatch:
    """The nodes of one block of sorted rows; those at its edges with what lies below them inside the block."""
    sizes, n = np.diff(offsets), len(ids)
    first, last, depth = prefix_nodes(shared_lengths(turns, offsets), sizes)
    k = np.arange(len(first))
    members = last - first + 1
    smallest = RangeMinima(ids).least(first, last)
    last_bytes = np.where(depth > 0, np.append(text_sizes, 0)[offsets[first] + np.maximum(depth, 1) - 1], 0)
    end = np.searchsorted(first, last, "right")  # a node's subtree is k .. end - 1
    by_depth = np.lexsort((first, depth))
    place = depth[by_depth] * n + first[by_depth]
    parent = by_depth[np.maximum(np.searchsorted(place, (depth - 1) * n + first, "right") - 1, 0)]
    edge = (first == 0) | (last == n - 1)
    children = np.bincount(parent[1:], minlength=len(k))
    totals = lambda x: np.concatenate(([0], np.cumsum(x)))
    own = (members - 1) * last_bytes
    inside = lambda x: (sums := totals(x))[end] - sums[k]
    leaves, saved = inside(end - k == 1), inside(own)
    # A node at the edge is finished by the merge: here it gets the sums of its finished children only.
    done = np.flatnonzero(~edge)
    of = parent[done]
    below = lambda x: np.bincount(of, minlength=len(k)) if x is None else _sums(of, x[done], len(k))
    children, leaves, saved = np.where(edge, below(None), children), np.where(edge, below(leaves), leaves), np.where(edge, below(saved), saved)

    # The rows that end at a node are the first of its rows, in ascending order of their ids.
    ending = np.searchsorted(place, sizes * n + np.arange(n), "right") - 1
    ending = by_depth[ending]
    starts = np.flatnonzero(np.diff(ending, prepend=-1))
    nothing = hashlib.sha256(b"").hexdigest()
    digests, ends = np.full(len(k), nothing, object), np.full(len(k), None, object)
    for a, b in zip(starts, np.append(starts[1:], n)):
        text, node = ",".join(map(str, ids[a:b].tolist())).encode(), ending[a]
        if edge[node]:
            ends[node] = text
        else:
            digests[node] = hashlib.sha256(text).hexdigest()

    keys = np.full(len(k), None, object)
    for row, of_row in ((0, first == 0), (n - 1, last == n - 1)):
        names = _beginnings(turns[offsets[row]:offsets[row + 1]])
        for node in np.flatnonzero(of_row):
            keys[node] = names[depth[node]]
    top = np.where((depth > 0) & edge[parent], keys[parent], None)
    return pa.record_batch({
        "block": np.full(len(k), block), "at_edge": edge, "node": pa.array(keys, pa.binary()), "parent": pa.array(top, pa.binary()),
        "depth": depth, "first": first, "last": last, "conv_id": smallest,
        "parent_conv_id": pa.array(smallest[parent], mask=depth == 0), "n_convs": members, "n_children": children, "n_leaves": leaves,
        "saved_tokens": saved, "last_bytes": last_bytes, "ends": pa.array(ends, pa.binary()), "ends_sha256": pa.array(digests, pa.string()),
    })


def _sums(at: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """Exact sums of 64-bit values by index."""
    out = np.zeros(n, np.int64)
    np.add.at(out, at, values)
    return out


def _nodes(batches, block_turns: int):
    """Nodes of sorted ``conv_id, turns, sizes`` rows, block by block."""
    from pyspark import TaskContext

    task, count = TaskContext.get().partitionId(), 0
    held, size = [], 0

    def block():
        nonlocal count
        table = pa.concat_batches(held)
        data, offsets = text_bytes(table.column("turns"))
        turns = np.frombuffer(data.tobytes(), "<u8").reshape(-1, TURN_BYTES // 8)
        text_sizes = table.column("sizes").flatten().to_numpy(zero_copy_only=False)
        count += 1
        return block_nodes((task << 32) + count, table.column("conv_id").to_numpy(), turns, offsets // TURN_BYTES, text_sizes)

    for batch in batches:
        weight = np.cumsum(np.diff(text_bytes(batch.column("turns"))[1]) // TURN_BYTES + 1)
        at = 0
        while at < batch.num_rows:
            before = weight[at - 1] if at else 0
            to = min(batch.num_rows, int(np.searchsorted(weight, before + block_turns - size)) + 1)
            held.append(batch.slice(at, to - at))
            size += int(weight[to - 1] - before)
            at = to
            if size >= block_turns:
                yield block()
                held, size = [], 0
    if held:
        yield block()


def _joined_ends(batches):
    """The digest of each node's ends, whose pieces follow each other in ``node, ends`` rows."""
    node, running = None, None
    for batch in batches:
        done = []
        for key, text in zip(batch.column("node").to_pylist(), batch.column("ends")):
            if key == node:
                running.update(b",")
            else:
                if node is not None:
                    done.append((node, running.hexdigest()))
                node, running = key, hashlib.sha256()
            running.update(text.as_buffer())
        if done:
            yield pa.record_batch([pa.array(x) for x in zip(*done)], ["node", "ends_sha256"])
    if node is not None:
        yield pa.record_batch([pa.array([node]), pa.array([running.hexdigest()])], ["node", "ends_sha256"])


def _merged_edges(edges: DataFrame) -> DataFrame:
    """The nodes that reach over blocks, each with the sums of its whole subtree."""
    spark = edges.sparkSession
    path = scratch_path(spark, "trie-edges")
    edges.groupBy("node").agg(
        F.first("parent", ignorenulls=True).alias("parent"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        F.min(F.struct("block", "first")).alias("start"), F.max(F.struct("block", "last")).alias("end"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")], F.first("last_bytes").alias("last_bytes"),
    ).write.parquet(path)
    merged = spark.read.parquet(path)
    below = merged.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("more"))
    above = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    known = merged.join(below, "node", "left").join(above, "parent", "left").withColumn("n_children", F.col("n_children") + F.coalesce("more", F.lit(0)))
    known = known.withColumn("leaves", F.col("n_leaves") + (F.col("n_children") == 0).cast("long"))
    known = known.withColumn("saved", F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("last_bytes"))
    # In the order of their first rows, a node's subtree lies between its own start and the end of its last row.
    place = lambda at, row, is_end, depth: F.struct(F.col(f"{at}.block").alias("block"), F.col(f"{at}.{row}").alias("row"), F.lit(is_end).alias("is_end"), depth.alias("depth"))
    zero = F.lit(0).cast("long")
    marks = known.select("node", place("start", "first", 0, F.col("depth")).alias("place"), "leaves", "saved").unionAll(
        known.select("node", place("end", "last", 1, zero).alias("place"), zero.alias("leaves"), zero.alias("saved"))
    )
    summed = running_totals(marks, ["place"], {"all_leaves": "leaves", "all_saved": "saved"})
    inside = lambda total, own: (F.max(total) - F.min(F.col(total) - F.col(own)))
    subtree = summed.groupBy("node").agg(inside("all_leaves", "leaves").alias("n_leaves"), inside("all_saved", "saved").alias("saved_tokens"))
    pieces = edges.where("ends is not null").select("node", "block", "ends").repartition("node").sortWithinPartitions("node", "block")
    digests = pieces.select("node", "ends").mapInArrow(_joined_ends, "node binary, ends_sha256 string")
    return known.drop("n_leaves", "saved_tokens").join(subtree, "node").join(digests, "node", "left").withColumn(
        "ends_sha256", F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest()))
    )


def prefix_trie(conversations: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """The trie of ``conv_id, turns`` rows, ``turns`` being an array of ``digest`` (16 bytes) and ``size`` structs.

    One row per different beginning of d turns, the empty one included: ``conv_id`` (the smallest that has it),
    ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (beginnings in its subtree that nothing
    goes on from), ``saved_tokens`` (bytes that its subtree saves by storing each shared turn once) and ``ends_sha256``
    (a digest of the ids that end there). Ids must be unique and not null; turns may be empty, not null. An empty
    table has no rows.
    """
    spark = conversations.sparkSession
    ship_package(spark)
    digests = F.array_join(F.transform("turns", lambda t: F.hex(t["digest"])), "")
    rows = conversations.select("conv_id", F.unhex(digests).alias("turns"), F.transform("turns", lambda t: t["size"].cast("long")).alias("sizes"))
    path = scratch_path(spark, "trie-nodes")
    rows.repartitionByRange("turns", "conv_id").sortWithinPartitions("turns", "conv_id").mapInArrow(lambda b: _nodes(b, block_turns), _NODE).write.partitionBy("at_edge").parquet(path)
    nodes = spark.read.schema(_NODE).parquet(path)
    merged_path = scratch_path(spark, "trie-merged")
    _merged_edges(nodes.where("at_edge")).write.parquet(merged_path)
    merged = spark.read.parquet(merged_path)
    done = nodes.where("not at_edge")
    above = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    return merged.select(columns).unionAll(done.where("parent is null").select(columns)).unionAll(
        done.where("parent is not null").drop("parent_conv_id").join(above, "parent").withColumnRenamed("above", "parent_conv_id").select(columns)
    )


def rebuilt_turns(turns: DataFrame, base: Column, shared: Column) -> DataFrame:
    """``conv_id, turns`` of conversations that begin with the first ``shared`` turns of conversation ``base``.

    A conversation's own turns follow after its first ``shared``. Turns are taken in order of ``turn``, null
    first; those with the same number go in the order of their digests. A null role or text is empty. A missing
    ``base`` gives no turns. Repeated rows are turns of their own.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    size = F.octet_length(text)
    digest = F.unhex(F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, 2 * TURN_BYTES))
    rows = turns.select("conv_id", base.alias("base"), shared.cast("int").alias("shared"), F.struct("turn", digest.alias("digest"), size.alias("size")).alias("t"))
    # Dealt by base, so that neither the grouping nor the join moves the turns again.
    own = rows.repartition("base").groupBy("base", "conv_id", "shared").agg(F.sort_array(F.collect_list("t")).alias("own"))
    first = own.where("conv_id = base").select("base", F.col("own").alias("head"))
    head = F.coalesce(F.slice("head", F.lit(1), F.col("shared")), F.array().cast("array<struct<turn:bigint,digest:binary,size:int>>"))
    rest = F.slice("own", F.col("shared") + 1, F.greatest(F.size("own"), F.lit(1)))
    return own.join(first, "base", "left").select("conv_id", F.concat(head, rest).alias("turns"))


def shared_beginnings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The trie of all conversations, each begun like the first of its five with a number of turns that its id gives."""
    turns = spark.read.parquet(table_path(base_dir, "conversations"))
    return prefix_trie(rebuilt_turns(turns, F.col("conv_id") - F.col("conv_id") % 5, F.crc32(F.col("conv_id").cast("string")) % 9))
