"""Exact ranked search: for each query text the documents that score highest, found through ball trees.

Documents are vectors of term scores. Tasks pack them into blocks and build a tree of balls over each: a
centroid and the largest distance to it bound what any document below can score for a query. A query goes
down the best ball first and stops when no ball left can reach its ``k``-th best score; what it meets in the
leaves is scored in whole numbers. Long texts on different matters are about equally far from each other, so
a ball also has a radius for each term, which is what bounds a query that shares few terms with them.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.arrays import LOWER, Fingerprints, slices, text_bytes, words
from tidewater.session import scratch_path, ship_package, table_path

#: Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
BETWEEN_TERMS = np.ones(256, bool)
BETWEEN_TERMS[[*range(ord("0"), ord("9") + 1), *range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = False

#: Queries are searched for together until they hold this many characters.
QUERY_CHARACTERS = 1_000_000

#: Documents times different query terms in one tree, at four bytes each, and documents in a leaf.
BLOCK_CELLS = 8_000_000
LEAF_ROWS = 16


def terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A fingerprint for every term of a text column, and the n + 1 offsets of its rows."""
    data, offsets = text_bytes(texts)
    start, end, first = words(data, offsets, BETWEEN_TERMS)
    return Fingerprints(LOWER[data]).of(start, end), first


class Queries:
    """Query texts as counts of their different terms."""

    def __init__(self, ids: list, texts: list):
        term, offsets = terms(pa.array(texts, pa.large_string()))
        self.ids = ids
        self.vocabulary, index = np.unique(term, return_inverse=True)
        self.terms, self.counts = zip(*[np.unique(index[a:b], return_counts=True) for a, b in zip(offsets, offsets[1:])])


def _matches(batches, vocabulary: np.ndarray):
    """Of each document its number of terms, and which query terms it holds how often."""
    for batch in slices(batches):
        term, first = terms(batch.column("text"))
        row = np.repeat(np.arange(batch.num_rows), np.diff(first))
        at = np.minimum(np.searchsorted(vocabulary, term), max(0, len(vocabulary) - 1))
        known = vocabulary[at] == term if len(vocabulary) else np.zeros(len(term), bool)
        cell, often = np.unique(row[known] * len(vocabulary) + at[known], return_counts=True)
        edges = pa.array(np.searchsorted(cell, np.arange(batch.num_rows + 1) * len(vocabulary)).astype(np.int32))
        lists = lambda x: pa.ListArray.from_arrays(edges, pa.array(x.astype(np.int32)))
        held = lists(cell % max(1, len(vocabulary))), lists(often)
        yield pa.record_batch([batch.column("id"), pa.array(np.diff(first).astype(np.int64)), *held], ["id", "n_terms", "terms", "often"])


def _holders(batches, n: int):
    """How many of the task's documents hold each query term."""
    holders = np.zeros(n, np.int64)
    for batch in batches:
        holders += np.bincount(batch.column("terms").flatten().to_numpy(), minlength=n)
    yield pa.record_batch([pa.array(np.arange(n)), pa.array(holders)], ["term", "documents"])


class BallTree:
    """Documents in balls: node i has the children 2i + 1 and 2i + 2, and the rows ``first[i]`` to ``last[i]``.

    ``impact`` is what each document (row) scores for each term (column) before the term's weight. Any split
    gives right results; documents near each other under a few random projections are kept together, so that
    balls get small. ``order`` lists the rows of ``impact`` as the nodes have them.
    """

    def __init__(self, impact: np.ndarray, weights: np.ndarray):
        n_rows, n_terms = impact.shape
        row, term = np.nonzero(impact)
        value = impact[row, term] * weights[term].astype(np.float64)
        way = np.random.default_rng(1).standard_normal((n_terms, 8))
        near = np.stack([np.bincount(row, value * w[term], minlength=n_rows) for w in way.T], axis=1)
        depth = max(0, int(np.ceil(np.log2(max(1, n_rows) / LEAF_ROWS))))
        self.order, n = np.arange(n_rows), 2 ** (depth + 1) - 1
        self.first, self.last, self.leaves = np.zeros(n, int), np.full(n, n_rows), 2**depth - 1
        for i in range(self.leaves):
            a, b = self.first[i], self.last[i]
            here, middle = self.order[a:b], (b - a) // 2
            at = near[here]
            self.order[a:b] = here[np.argpartition(at[:, np.ptp(at, axis=0).argmax()], middle)]
            self.first[2 * i + 1:2 * i + 3], self.last[2 * i + 1:2 * i + 3] = (a, a + middle), (a + middle, b)
        place = np.empty(n_rows, int)
        place[self.order] = np.arange(n_rows)
        row, square = place[row], np.bincount(place[row], value * value, minlength=n_rows)
        self.centre, self.radius = np.zeros((n, n_terms)), np.zeros(n)
        leaf_of = np.searchsorted(self.first[self.leaves:], np.arange(n_rows), "right") - 1
        total = np.bincount(leaf_of[row] * n_terms + term, value, minlength=(n - self.leaves) * n_terms).reshape(-1, n_terms)
        for level in reversed(range(depth + 1)):
            nodes = slice(2**level - 1, 2 ** (level + 1) - 1)
            of = leaf_of >> (depth - level)
            centre = self.centre[nodes] = total / (self.last[nodes] - self.first[nodes])[:, None]
            away = square - 2 * np.bincount(row, value * centre[of[row], term], minlength=n_rows) + (centre * centre).sum(axis=1)[of]
            # What rounding can take from a difference of squares is far below a millionth of the longest vector.
            self.radius[nodes] = np.sqrt(np.maximum.reduceat(np.maximum(away, 0), self.first[nodes])) + 1e-6 * np.sqrt(square.max())
            total = total[::2] + total[1::2] if level else total
        #: Centre plus radius of each term alone, which is the most that any document of the node has.
        self.most = np.zeros((n, n_terms), impact.dtype)
        self.most[self.leaves:] = np.maximum.reduceat(impact[self.order], self.first[self.leaves:])
        for i in reversed(range(self.leaves)):
            self.most[i] = np.maximum(self.most[2 * i + 1], self.most[2 * i + 2])

    def bounds(self, held: np.ndarray, count: np.ndarray, factor: np.ndarray) -> np.ndarray:
        """For each node a score that none of its documents exceeds.

        A score is the product of a document's weighted vector and the query's counts: at most what the centre
        has, plus the radius times the counts' length; and at most what the terms' own radii allow. Bounds are
        raised by more than rounding can take from them.
        """
        ball = self.centre[:, held] @ count + self.radius * np.sqrt((count * count).sum())
        return np.minimum(ball, self.most[:, held] @ factor) * (1 + 1e-9) + 1


class Best:
    """The ``k`` highest scores of one query so far, equal ones by ascending id."""

    def __init__(self, k: int):
        self.k, self.scores, self.ids = k, np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def least(self) -> int:
        """The score that a document must reach to matter."""
        return max(1, int(self.scores[-1])) if len(self.scores) == self.k else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        high = scores >= self.least
        if high.any():
            scores, ids = np.concatenate((self.scores, scores[high])), np.concatenate((self.ids, ids[high]))
            order = np.lexsort((ids, -scores))[:self.k]
            self.scores, self.ids = scores[order], ids[order]


def search_block(ids: np.ndarray, impact: np.ndarray, weights: np.ndarray, queries: Queries, best: list[Best]) -> int:
    """Bring each query's ``best`` up to date with a block of documents; returns how many leaves were scored."""
    tree = BallTree(impact, weights)
    impact, ids, scored = impact[tree.order], ids[tree.order], 0
    for held, count, found in zip(queries.terms, queries.counts, best):
        if not len(held):
            continue
        factor = count * weights[held]
        bound = tree.bounds(held, count, factor)
        waiting = [(-bound[0], 0)]
        while waiting and -waiting[0][0] >= found.least:
            _, node = heapq.heappop(waiting)
            if node < tree.leaves:
                for child in (2 * node + 1, 2 * node + 2):
                    heapq.heappush(waiting, (-bound[child], child))
            else:
                rows = slice(tree.first[node], tree.last[node])
                found.add(impact[rows][:, held] @ factor, ids[rows])
                scored += 1
    return scored


def _search(batches, queries: Queries, weights: np.ndarray, documents: int, all_terms: int, k: int) -> Iterator[pa.RecordBatch]:
    """The ``k`` best documents of a task for each query."""
    best, held, rows = [Best(k) for _ in queries.ids], [], 0
    most = max(LEAF_ROWS, BLOCK_CELLS // max(1, len(weights)))

    def block():
        table = pa.concat_batches(held)
        often = table.column("often").flatten().to_numpy().astype(np.int64)
        sizes = table.column("terms").value_lengths().to_numpy()
        row = np.repeat(np.arange(len(sizes)), sizes)
        length = 75 + 25 * table.column("n_terms").to_numpy() * documents // all_terms
        impact = np.zeros((len(sizes), len(weights)), np.int32)
        impact[row, table.column("terms").flatten().to_numpy()] = 1_000_000_000 * often // (1000 * often + 12 * length[row])
        search_block(table.column("id").to_numpy(), impact, weights, queries, best)

    for batch in batches:
        at = 0
        while at < batch.num_rows:
            held.append(batch.slice(at, most - rows))
            at, rows = at + held[-1].num_rows, rows + held[-1].num_rows
            if rows == most:
                block()
                held, rows = [], 0
    if held:
        block()
    for query, found in enumerate(best):
        yield pa.record_batch([pa.array(np.full(len(found.ids), query)), pa.array(found.ids), pa.array(found.scores)], ["query", "doc_id", "score"])


def _query_blocks(items: DataFrame) -> Iterator[Queries]:
    ids, texts, size = [], [], 0
    for item, text in items.toLocalIterator():
        ids.append(item)
        texts.append(text)
        size += len(text)
        if size >= QUERY_CHARACTERS:
            yield Queries(ids, texts)
            ids, texts, size = [], [], 0
    if ids:
        yield Queries(ids, texts)


def best_matches(docs: DataFrame, items: DataFrame, k: int = 20, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", item_text: str = "text") -> DataFrame:
    """Each item's ``k`` documents with the highest scores above 0: ``item_id, rank, doc_id, score``.

    A term counts more the fewer documents hold it and the oftener it stands in a document, less so in a long
    one: with N documents that have terms, L terms in them, n in this one and df documents that hold the term,
    its weight is floor(1000 ln((2N + 2) / (2df + 1))), times 10^9 tf div (1000 tf + 12 (75 + 25nN div L)). An
    item's score adds this up over its terms, repeats included. Equal scores go by ascending id.

    Null and empty texts have no terms: such items get no rows, such documents are never found. Rows without
    an id take no part. Repeated items count once; an id with several texts is an item of all of them. Rows
    that repeat a document's id are documents of their own. Items are searched for in blocks of bounded size,
    each against all documents.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col(f"`{id_column}`").cast("long").alias("id"), F.col(f"`{text_column}`").alias("text")).where("id is not null")
    asked = items.select(F.col(f"`{item_column}`").cast("long").alias("item"), F.col(f"`{item_text}`").alias("text")).where("item is not null and text is not null")
    asked = asked.distinct().groupBy("item").agg(F.array_join(F.sort_array(F.collect_list("text")), "\n").alias("text"))
    out = scratch_path(spark, "matches")
    spark.createDataFrame([], "item long, doc_id long, score long").write.parquet(f"{out}/block=-1")
    for number, queries in enumerate(_query_blocks(asked)):
        n, path = len(queries.vocabulary), scratch_path(spark, "document-terms")
        vocabulary = queries.vocabulary
        texts.mapInArrow(lambda b, v=vocabulary: _matches(b, v), "id long, n_terms long, terms array<int>, often array<int>").write.parquet(path)
        stored = spark.read.parquet(path)
        documents, all_terms = stored.where("n_terms > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
        counted = stored.select("terms").mapInArrow(lambda b, n=n: _holders(b, n), "term long, documents long").groupBy("term").agg(F.sum("documents"))
        holders = np.zeros(n, np.int64)
        for term, held in counted.collect():
            holders[term] = held
        weights = np.floor(1000 * np.log((2 * documents + 2) / (2 * holders + 1))).astype(np.int64)
        search = lambda b, q=queries, w=weights, d=documents, a=all_terms: _search(b, q, w, d, a, k)
        found = stored.where(F.size("terms") > 0).mapInArrow(search, "query long, doc_id long, score long")
        item = F.expr(f"array({','.join(f'{i}L' for i in queries.ids)})")[F.col("query").cast("int")]
        found.select(item.alias("item"), "doc_id", "score").write.parquet(f"{out}/block={number}")
    best = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return (
        spark.read.parquet(out).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        .select(F.col("item").alias("item_id"), "rank", "doc_id", "score")
    )


def benchmark_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    read = lambda name: spark.read.parquet(table_path(base_dir, name))
    return best_matches(read("documents"), read("benchmark"))
