"""Near-duplicate documents by an LSH forest over MinHash signatures.

Each tree of the forest is one sorted order of the documents, by a slice of their signatures. Neighbours
in it share the longest prefixes, however dense or sparse their region is, so documents are compared with
their neighbours in every tree instead of with whole buckets. In a crowded region, such as a family of
texts on one template, linked documents can stand far apart. There, all documents of different groups that
begin alike in a tree are compared, block by block. Every link is confirmed on the full shingle sets.

The forest misses a few links in a million by chance. An exact search finds those: each set is cut into more
parts than two linked sets can differ in, so that linked sets have a part in common. Documents that share a
part and are still in different groups are compared.
"""

from __future__ import annotations

import functools
import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.arrays import LOWER, Fingerprints, mix, shingles, slices, text_bytes, words
from tidewater.operators.components import connected_components
from tidewater.session import scratch_path, ship_package, short_lived_shuffles, table_path

TREES, DEPTH = 16, 8
#: Neighbours share at least this many leading values of a tree's order.
LEAST_DEPTH = 4
#: How far apart in a tree's order two documents may be.
REACH = 8

#: Documents and shingles that a block of a crowded run has at most, about.
BLOCK_ROWS, BLOCK_SHINGLES = 1024, 1 << 20
#: Bits of a set's sketch. They tell most unlinked sets of up to about 2,500 shingles apart; longer ones are compared in full.
SKETCH = 1024
#: Into how many buckets the parts of a million texts go, about; each bucket meets in one task.
BUCKETS = 256
#: Shingles that more documents of a block pair hold are counted by matrix products, so many at a time.
FEW, COLUMNS = 16, 4096


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, ascending, and the n + 1 offsets of the texts."""
    data, offsets = text_bytes(column)
    data = LOWER[data]
    start, end, first = words(data, offsets)
    found, at = shingles(Fingerprints(data).of(start, end), first, size)
    row = np.repeat(np.arange(len(at) - 1), np.diff(at))
    order = np.lexsort((found, row))
    found, row = found[order], row[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (row[1:] != row[:-1])
    return found[new], np.searchsorted(row[new], np.arange(len(at)))


def signatures(found: np.ndarray, at: np.ndarray) -> np.ndarray:
    """16 bits of each of ``TREES * DEPTH`` minimum hashes; rows without shingles have zeros."""
    seeds = mix(np.arange(2 * TREES * DEPTH, dtype=np.uint64) + np.uint64(1 << 33))
    full = np.flatnonzero(np.diff(at))
    out = np.zeros((len(at) - 1, TREES * DEPTH), ">u2")
    if len(full):
        for k in range(TREES * DEPTH):
            least = np.minimum.reduceat(found * (seeds[2 * k] | np.uint64(1)) + seeds[2 * k + 1], at[full])
            out[full, k] = mix(least) >> np.uint64(48)
    return out


def _describe(size: int):
    def describe(batches):
        for batch in slices(batches):
            found, at = shingle_sets(batch.column("text"), size)
            total = np.concatenate(([np.uint64(0)], np.cumsum(mix(found ^ np.uint64(0x5DEECE66D)))))
            count = np.diff(at)
            node = mix((total[at[1:]] - total[at[:-1]]) + count.astype(np.uint64)).view(np.int64)
            signature = signatures(found, at)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "text_key": batch.column("text_key"), "node": node,
                "n_shingles": count.astype(np.int64), "signature": pa.array([x.tobytes() for x in signature], pa.binary()),
                "sketch": pa.array([x.tobytes() for x in sketches(found, at)], pa.binary()),
            })

    return describe


def _branches(batches):
    for batch in batches:
        node = batch.column("node").to_numpy()
        rows = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint8).reshape(len(node), TREES, 2 * DEPTH)
        for tree in range(TREES):
            yield pa.record_batch({
                "tree": np.full(len(node), tree, np.int32), "node": node,
                "branch": pa.array([x.tobytes() for x in rows[:, tree]], pa.binary()),
            })


def _runs(tree: np.ndarray, branch: np.ndarray) -> np.ndarray:
    """A number for each tree and first ``LEAST_DEPTH`` values of a branch."""
    prefix = np.ascontiguousarray(branch[:, :2 * LEAST_DEPTH]).view(np.uint64).ravel()
    return mix(prefix ^ mix(tree.astype(np.uint64))).view(np.int64)


def _neighbours(batches):
    """Pairs of rows at most ``REACH`` apart whose branches begin alike, and the rows at both ends of the partition.

    ``near`` marks the next row in the first trees; ``run`` is the number of a run that may go on beyond the reach.
    The end rows have a ``tree`` and ``branch`` and their node as ``a``; they have yet to meet the next partition's.
    """
    tree, node, branch = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros((0, 2 * DEPTH), np.uint8)
    missing = REACH

    def ends(rows: slice) -> pa.RecordBatch:
        n = len(node[rows])
        return pa.record_batch({
            "a": node[rows], "b": node[rows], "near": np.zeros(n, bool), "run": pa.nulls(n, pa.int64()),
            "tree": tree[rows], "branch": pa.array([x.tobytes() for x in branch[rows]], pa.binary()),
        })

    for batch in batches:
        old = len(node)
        tree = np.concatenate((tree, batch.column("tree").to_numpy()))
        node = np.concatenate((node, batch.column("node").to_numpy()))
        new = np.frombuffer(b"".join(batch.column("branch").to_pylist()), np.uint8).reshape(-1, 2 * DEPTH)
        branch = np.concatenate((branch, new))
        if missing and len(new):
            yield ends(slice(old, old + missing))
            missing = max(0, missing - len(new))
        run = _runs(tree, branch)
        for gap in range(1, REACH + 1):
            second = np.arange(max(old, gap), len(node))
            second = second[run[second] == run[second - gap]]
            a, b, n = node[second - gap], node[second], len(second)
            yield pa.record_batch({
                "a": np.minimum(a, b), "b": np.maximum(a, b), "near": (tree[second] < 3) & (gap == 1),
                "run": pa.array(run[second]) if gap == REACH else pa.nulls(n, pa.int64()),
                "tree": pa.nulls(n, pa.int32()), "branch": pa.nulls(n, pa.binary()),
            })
        tree, node, branch = tree[-REACH:], node[-REACH:], branch[-REACH:]
    yield ends(slice(None))


def _crowds(batches):
    """The number of each tree's run that a row is in."""
    for batch in batches:
        n = batch.num_rows
        branch = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint8).reshape(n * TREES, 2 * DEPTH)
        run = _runs(np.tile(np.arange(TREES), n), branch)
        yield pa.record_batch({
            "node": np.repeat(batch.column("node").to_numpy(), TREES),
            "n_shingles": np.repeat(batch.column("n_shingles").to_numpy(), TREES), "run": run,
        })


@functools.cache
def _cuts(least: int, differ: int) -> int:
    """Into how many parts to cut sets of ``least`` or more shingles, so that over ``differ`` of them are hardly ever empty.

    0 if no number does.
    """
    for parts in range(differ + 1, 2 * least + 1):
        empty = parts * np.exp(-least / parts)
        if empty + 2 * np.sqrt(empty) < parts - differ:
            return parts
    return 0


def common_parts(found: np.ndarray, at: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and hashes of parts of their sets; two different sets that are linked have a hash in common.

    Sets of similar size are cut alike, by hashes of their shingles, and each set also like the next smaller ones.
    Linked sets differ in fewer shingles than there are parts, so some parts are equal. A set with so many empty
    parts that all equal ones may be empty is cut once more in another way; so is then its partner. Where sets may
    differ too much for that, their lowest shingles are the parts: linked sets share one of them.
    """
    count = np.diff(at)
    rows, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    least = 1
    while least <= count.max(initial=0):
        above = 100 * least // percent + 1
        differ = (above - 1) * (100 - percent) // percent
        if not differ:
            least = above
            continue
        left = np.flatnonzero((count >= least) & (count * percent <= 100 * (above - 1)))
        parts = _cuts(least, differ)
        for way in itertools.count():
            if not len(left):
                break
            n = count[left]
            owner, rank = np.repeat(np.arange(len(left)), n), np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            shingle = found[np.repeat(at[left], n) + rank]
            salt = mix(np.array([(least << 20) + way], np.uint64))
            if not parts:
                low = rank <= (n * (100 - percent) // 100)[owner]
                rows.append(left[owner[low]])
                hashes.append(mix(shingle[low] ^ salt))
                break
            shingle = mix(shingle ^ salt)
            place = owner * parts + ((shingle >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
            total = np.zeros(len(left) * parts, np.uint64)
            np.add.at(total, place, mix(shingle))
            full = np.bincount(place, minlength=len(total)) > 0
            rows.append(left[np.flatnonzero(full) // parts])
            hashes.append(mix(total[full] ^ salt))
            left = left[full.reshape(-1, parts).sum(axis=1) <= differ]
        least = above
    return np.concatenate(rows), np.concatenate(hashes)


def sketches(found: np.ndarray, at: np.ndarray) -> np.ndarray:
    """``SKETCH`` bits of each set, each flipped by some shingles: sets differ in at least as many shingles as bits."""
    words = SKETCH // 64
    out = np.zeros((len(at) - 1) * words, np.uint64)
    place = np.repeat(np.arange(len(at) - 1), np.diff(at)) * words + (found >> np.uint64(6)).astype(np.int64) % words
    np.bitwise_xor.at(out, place, np.uint64(1) << (found & np.uint64(63)))
    return out.reshape(-1, words)


def _parts(size: int, percent: int, buckets: int):
    """Each bucket's parts of the texts, with 32 bits each of the part's hash, its text's node and its group."""
    def parts(batches):
        for batch in slices(batches):
            row, part = common_parts(*shingle_sets(batch.column("text"), size), percent)
            bucket = ((part >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            node, group = (batch.column(c).to_numpy().astype(np.uint32)[row] for c in ("node", "group"))
            code = np.stack((part.astype(np.uint32), node, group), axis=1)[order]
            filled, first = np.unique(bucket[order], return_index=True)
            yield pa.record_batch({"bucket": filled, "parts": pa.array([x.tobytes() for x in np.split(code, first[1:])][:len(filled)], pa.binary())})

    return parts


def _shared_parts(bucket: pa.Table) -> pa.Table:
    """The parts that texts of different groups have in common: ``run`` numbers a part, ``low`` has 32 bits of a text's node."""
    code = np.frombuffer(b"".join(bucket.column("parts").to_pylist()), np.uint32).reshape(-1, 3)
    part, node, group = code[np.argsort(code[:, 0])].T
    first = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1])))
    count = np.diff(np.append(first, len(part)))
    shared = np.repeat(np.minimum.reduceat(group, first) != np.maximum.reduceat(group, first), count)
    run = (bucket.column("bucket")[0].as_py() << 32) + part[shared].astype(np.int64)
    return pa.table({"run": run, "low": node[shared].astype(np.int64), "small": np.repeat(count <= BLOCK_ROWS, count)[shared]})


def _alike(percent: int):
    """Pairs of rows of one run, but different groups, that are linked as far as their sketches tell. Runs come in order."""
    def pairs(run, node, group, size, sketch):
        place = np.arange(len(run)) - np.searchsorted(run, run)
        second, gap = np.flatnonzero(place), 1
        found = [np.zeros((2, 0), np.int64)]
        while len(second):
            b = second[group[second] != group[second - gap]]
            a = b - gap
            differ = np.bitwise_count(sketch[a] ^ sketch[b]).sum(axis=1, dtype=np.int64)
            near = differ * (100 + percent) <= (size[a] + size[b]) * (100 - percent)
            found.append(np.sort((node[a[near]], node[b[near]]), axis=0))
            gap += 1
            second = second[place[second] >= gap]
        a, b = np.unique(np.concatenate(found, axis=1), axis=1)
        return pa.record_batch({"a": a, "b": b})

    def alike(batches):
        held = [np.zeros(0, np.int64)] * 4 + [np.zeros((0, SKETCH // 64), np.uint64)]
        for batch in batches:
            new = [batch.column(c).to_numpy() for c in ("run", "node", "group", "n_shingles")]
            new.append(np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint64).reshape(-1, SKETCH // 64))
            held = [np.concatenate(x) for x in zip(held, new)]
            whole = np.searchsorted(held[0], held[0][-1:])
            if whole.any():
                yield pairs(*[x[:whole[0]] for x in held])
                held = [x[whole[0]:] for x in held]
        yield pairs(*held)

    return alike


def _sets(size: int):
    """Each text's shingles."""
    def sets(batches):
        for batch in slices(batches):
            found, at = shingle_sets(batch.column("text"), size)
            yield pa.record_batch({
                "node": batch.column("node"), "n_shingles": np.diff(at).astype(np.int64),
                "shingles": pa.array([found[a:b].tobytes() for a, b in zip(at[:-1], at[1:])], pa.binary()),
            })

    return sets


def shared_shingles(found: np.ndarray, size: np.ndarray, split: int) -> np.ndarray:
    """How many shingles each of the first ``split`` sets shares with each later one.

    ``found`` has all sets one after the other. With ``split`` 0 all sets meet, and only pairs in order count.
    """
    n, end = len(size), split or len(size)
    row = np.repeat(np.arange(n), size)
    order = np.argsort(found, kind="stable")
    found, row = found[order], row[order]
    first = np.flatnonzero(np.concatenate(([True], found[1:] != found[:-1])))
    count = np.diff(np.append(first, len(found)))
    held = np.repeat(count, count)
    few, many = (held > 1) & (held <= FEW), held > FEW
    shingle, holder = found[few], row[few]
    cells = []
    for gap in range(1, FEW):
        a, b = holder[:-gap], holder[gap:]
        meet = (shingle[:-gap] == shingle[gap:]) & (a < end) & (b >= split)
        cells.append(a[meet] * (n - split) + b[meet] - split)
    shared = np.bincount(np.concatenate(cells), minlength=end * (n - split)).reshape(end, n - split)
    column, holder = np.repeat(np.arange((count > FEW).sum()), count[count > FEW]), row[many]
    for start in range(0, int((count > FEW).sum()), COLUMNS):
        a, b = np.searchsorted(column, (start, start + COLUMNS))
        x = np.zeros((n, column[b - 1] - start + 1), np.float32)
        x[holder[a:b], column[a:b] - start] = 1
        shared += (x[:end] @ x[split:].T).astype(np.int64)
    return shared if split else np.triu(shared, 1)


def _compare(percent: int):
    """The pairs of groups that a link between two blocks, or within one, joins."""
    def compare(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("second").combine_chunks()
        second = cell.column("second").to_numpy()
        group, size = cell.column("group").to_numpy(), cell.column("n_shingles").to_numpy()
        split = 0 if cell.column("i")[0] == cell.column("j")[0] else int((~second).sum())
        a = b = np.zeros(0, np.int64)
        if split < len(size) and (split or not second.any()):
            found = np.frombuffer(b"".join(cell.column("shingles").to_pylist()), np.uint64)
            shared = shared_shingles(found, size, split)
            union = size[:split or len(size), None] + size[None, split:] - shared
            a, b = np.nonzero((shared > 0) & (100 * shared >= percent * union))
            a, b = group[a], group[b + split]
        pairs = np.unique(np.stack((np.minimum(a, b), np.maximum(a, b)))[:, a != b], axis=1)
        return pa.table({"a": pairs[0], "b": pairs[1]})

    return compare


def _joined_groups(held: DataFrame, texts: DataFrame, most: int, size: int, percent: int, stored) -> DataFrame:
    """Pairs of groups with a link between two documents of one run of ``held(run, node, n_shingles, group)``.

    Runs of at most ``most`` documents are left out. The blocks of a run meet two by two, spread over tasks. Where
    one group has most of a long run, its own blocks don't meet each other.
    """
    weight = F.sum(1 / F.lit(BLOCK_ROWS) + F.col("n_shingles") / BLOCK_SHINGLES)
    per_group = held.groupBy("run", "group").agg(F.count("*").alias("n"), weight.alias("weight"))
    per_run = per_group.groupBy("run").agg(
        F.max(F.struct("weight", "group")).alias("main"), F.sum("weight").alias("weight"), F.count("*").alias("groups"), F.sum("n").alias("n")
    ).where((F.col("groups") > 1) & (F.col("n") > most))
    apart = (F.col("weight") > 1) & (2 * F.col("main.weight") > F.col("weight"))
    own = F.when(apart, F.col("main.weight")).otherwise(0.0)
    per_run = per_run.select(
        "run", F.when(apart, F.col("main.group")).alias("main"), F.ceil(own).alias("own_blocks"),
        F.greatest(F.ceil(F.col("weight") - own), F.lit(1)).alias("blocks"),
    )
    spread = lambda n: F.pmod(F.xxhash64("node"), F.col(n))
    in_main = F.coalesce(F.col("group") == F.col("main"), F.lit(False))
    placed = held.join(per_run, "run").withColumn("block", F.when(in_main, F.col("blocks") + spread("own_blocks")).otherwise(spread("blocks")))
    placed = stored(placed.drop("n_shingles"))
    sets = texts.join(placed.select("node").distinct(), "node", "left_semi").select("node", "text")
    sets = stored(sets.mapInArrow(_sets(size), "node long, n_shingles long, shingles binary"))
    met = F.when(in_main, F.col("blocks")).otherwise(F.col("blocks") + F.col("own_blocks")) - 1
    cells = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), met))).select(
        "run", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), (F.col("block") > F.col("other")).alias("second"), "node", "group"
    )
    cells = cells.join(sets, "node")
    return cells.groupBy("run", "i", "j").applyInArrow(_compare(percent), "a long, b long").distinct()


def _confirm(size: int, percent: int):
    def confirm(batches):
        for batch in slices(slices(batches, "text_a"), "text_b"):
            (x, at), (y, to) = shingle_sets(batch.column("text_a"), size), shingle_sets(batch.column("text_b"), size)
            linked = []
            for i in range(batch.num_rows):
                a, b = x[at[i]:at[i + 1]], y[to[i]:to[i + 1]]
                both = np.concatenate((a, b))
                both.sort()
                shared = int((both[1:] == both[:-1]).sum())
                linked.append(100 * shared >= percent * (len(both) - shared) and shared > 0)
            yield pa.record_batch([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return confirm


def _components(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``doc_id, text_key, n_shingles, component`` for each row; ``component`` is null for texts without words."""
    spark = docs.sparkSession
    ship_package(spark)
    folder = scratch_path(spark, "near-duplicates")

    number = itertools.count()

    def stored(df: DataFrame) -> DataFrame:
        path = f"{folder}/{next(number)}"
        with short_lived_shuffles(spark):
            df.write.parquet(path)
        return spark.read.parquet(path)

    text = docs.select(F.xxhash64("text").alias("text_key"), "text")
    described = stored(
        docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(
            _describe(size), "doc_id long, text_key long, node long, n_shingles long, signature binary, sketch binary"
        )
    )
    nodes = stored(described.where("n_shingles > 0").groupBy("node").agg(
        F.min("text_key").alias("text_key"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature"),
        F.first("sketch").alias("sketch"),
    ))
    order = nodes.select("node", "signature").mapInArrow(_branches, "tree int, node long, branch binary")
    order = order.repartitionByRange("tree", "branch", "node").sortWithinPartitions("tree", "branch", "node")
    schema = "a long, b long, near boolean, run long, tree int, branch binary"
    met = stored(order.mapInArrow(_neighbours, schema))
    # A few rows per partition, so that one task can let the ends of each meet those of the next.
    ends = met.where("tree is not null").select("tree", F.col("a").alias("node"), "branch").distinct().repartition(1)
    across = ends.sortWithinPartitions("tree", "branch", "node").mapInArrow(_neighbours, schema)
    met = met.unionAll(stored(across)).where("tree is null")
    pairs = stored(met.groupBy("a", "b").agg(F.max("near").alias("near")))
    texts = stored(text.join(nodes.select("node", "text_key"), "text_key").dropDuplicates(["node"]).select("node", "text"))

    def confirmed(chosen: DataFrame) -> DataFrame:
        with_a = chosen.select("a", "b").join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
        with_both = with_a.join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
        return with_both.select("a", "b", "text_a", "text_b").mapInArrow(_confirm(size, percent), "a long, b long")

    links = stored(confirmed(pairs.where("near")))
    groups = stored(connected_components(links))
    of = lambda side: groups.select(F.col("node").alias(side), F.col("component").alias(f"group_{side}"))

    def apart(chosen: DataFrame) -> DataFrame:
        return chosen.select("a", "b").join(of("a"), "a", "left").join(of("b"), "b", "left").where(
            F.coalesce("group_a", "a") != F.coalesce("group_b", "b")
        ).select("a", "b")

    links = links.unionAll(stored(confirmed(apart(pairs.where("not near")))))
    groups = nodes.select("node").join(connected_components(links), "node", "left")
    groups = stored(groups.select("node", F.coalesce("component", "node").alias("group")))

    def joined(linked: DataFrame) -> DataFrame:
        whole = connected_components(stored(linked))
        whole = whole.select(F.col("node").alias("group"), F.col("component").alias("whole"))
        return stored(groups.join(whole, "group", "left").select("node", F.coalesce("whole", "group").alias("group")))

    crowds = nodes.select("node", "n_shingles", "signature").mapInArrow(_crowds, "node long, n_shingles long, run long")
    runs = met.where("run is not null").select("run").distinct()
    held = stored(crowds.join(runs, "run", "left_semi").join(groups, "node"))
    groups = joined(_joined_groups(held, texts, REACH + 1, size, percent, stored))

    # Parts move as packed numbers, and only those in common become rows. Should two nodes end alike, both are looked at.
    buckets = BUCKETS * (1 + nodes.count() // 1_000_000)
    parts = texts.join(groups, "node").select("node", "group", "text").mapInArrow(_parts(size, percent, buckets), "bucket long, parts binary")
    shared = stored(parts.groupBy("bucket").applyInArrow(_shared_parts, "run long, low long, small boolean"))
    ending = nodes.select(F.col("node").bitwiseAND(F.lit(0xFFFFFFFF)).alias("low"), "node", "n_shingles")
    held = stored(shared.join(ending, "low").join(groups, "node").select("run", "small", "node", "n_shingles", "group"))
    small = held.where("small").join(nodes.select("node", "sketch"), "node").repartition("run").sortWithinPartitions("run")
    alike = stored(small.select("run", "node", "group", "n_shingles", "sketch").mapInArrow(_alike(percent), "a long, b long").distinct())
    of = lambda side: groups.select(F.col("node").alias(side), F.col("group").alias(f"group_{side}"))
    linked = confirmed(alike).join(of("a"), "a").join(of("b"), "b").select(F.col("group_a").alias("a"), F.col("group_b").alias("b"))
    groups = joined(linked.unionAll(_joined_groups(held.where("not small").drop("small"), texts, 1, size, percent, stored)))
    return described.drop("signature", "sketch").join(groups, "node", "left").select(
        "doc_id", "text_key", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("group")).alias("component")
    )


def near_duplicate_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """For each row of ``docs(doc_id, text)``: ``doc_id, text_key, n_shingles, component_id, kept``.

    Two documents are linked when their sets of ``size``-word shingles have at least ``percent`` percent
    of their union in common; ``component_id`` is the smallest doc_id that links reach, and ``kept`` marks
    it. Words are what white space separates, with A-Z in small letters. A text with fewer words is one
    shingle. Texts without words are linked with nothing, nor are null texts; a row without a doc_id
    is linked but never kept. Of rows that repeat a kept doc_id, each is marked.

    Equal sets are one node from the start, so copies cost a row each. Links next to each other in the
    first trees are confirmed first; of the others only those between different groups are left to do.
    """
    labelled = _components(docs, size, percent)
    least = labelled.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("smallest"))
    return labelled.join(least, "component", "left").select(
        "doc_id", "text_key", "n_shingles",
        F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("smallest")).alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))


def drop_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group: the one with the smallest doc_id, rows without one last.

    Of rows with that doc_id, the text with the smallest hash stays, and of rows that repeat both, the
    first by all columns. Texts without words are in no group; of them, too, a repeated row stays once.
    """
    rows = _components(docs, size, percent).groupBy("doc_id", "text_key").agg(F.count("*").alias("n"), F.first("component").alias("component"))
    place = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "text_key")
    best = rows.where("component is not null").groupBy("component").agg(F.min(place).alias("best"))
    # Only rows that don't simply stay are looked up: n is 0 for those to drop.
    marked = rows.join(best, "component", "left").select(
        F.col("doc_id").alias("marked_id"), F.col("text_key").alias("marked_key"),
        F.when(F.col("best").isNull() | (F.col("best") == place), F.col("n")).otherwise(0).alias("n"),
    ).where("n != 1")
    same = docs["doc_id"].eqNullSafe(marked["marked_id"]) & (F.xxhash64(docs["text"]) == marked["marked_key"])
    single = docs.join(marked, same, "left_anti")
    row = F.struct(*[docs[f"`{c}`"] for c in docs.columns])
    repeated = docs.join(marked.where("n > 1"), same).groupBy(marked["marked_id"], marked["marked_key"]).agg(F.min_by(row, F.to_json(row)).alias("row"))
    return single.unionAll(repeated.select("row.*"))


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 percent of their three-word shingles."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    return near_duplicate_groups(docs, size=3, percent=85).drop("text_key")
