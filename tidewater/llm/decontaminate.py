"""Benchmark items inside documents, whole or edited.

However an item was edited, some run of its bytes is likely to stay as it was. Runs that a text shares
with an item are the places to look at: the 64 bytes of the item around a run are compared with the text
around it, many places at once, and an exact edit distance of the whole item decides about those that are alike.
"""

from __future__ import annotations

import math
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.arrays import LOWER, SPACE, mix, slices, text_bytes
from tidewater.session import ship_package, table_path

#: Capitals become small and white space becomes spaces; no byte is added or lost.
_PLAIN = np.where(SPACE, np.uint8(0x20), LOWER)


def edit_end(item: bytes, region: bytes) -> tuple[int, int]:
    """Least edits between ``item`` and any stretch of ``region``, and where the first such stretch ends.

    One bit per byte of the item, as integers of any length (Myers' column of differences).
    """
    n = len(item)
    at: dict[int, int] = defaultdict(int)
    for i, c in enumerate(item):
        at[c] |= 1 << i
    full, top = (1 << n) - 1, 1 << (n - 1)
    plus, minus, score, best = full, 0, n, (n, 0)
    for j, c in enumerate(region, 1):
        equal = at.get(c, 0)
        across = (((equal & plus) + plus) ^ plus) | equal | minus
        up, down = minus | (full & ~(across | plus)), plus & across
        score += bool(up & top) - bool(down & top)
        up, down = (up << 1) & full, (down << 1) & full
        changed = equal | minus
        plus, minus = down | (full & ~(changed | up)), up & changed
        if score < best[0]:
            best = (score, j)
    return best


@lru_cache(maxsize=None)
def run_length(size: int, edits: int, recall: float) -> int:
    """The longest run, up to 8 bytes, that ``edits`` random edits of ``size`` bytes leave somewhere with probability ``recall``."""
    for run in range(8, 3, -1):
        none = sum((-1) ** j * math.comb(edits + 1, j) * math.comb(size - j * run, edits) for j in range(min(edits + 1, size // run) + 1))
        if none <= (1 - recall) * math.comb(size, edits):
            return run
    return 3


def _runs(data: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` bytes from each place on as one number; the last places are filled up with zeros."""
    out = np.zeros(len(data), np.uint64)
    for k in range(min(size, len(data))):
        out[:len(data) - k] |= data[k:].astype(np.uint64) << np.uint64(8 * k)
    return out


class BenchmarkMatcher:
    """Finds the given items in texts.

    ``edits`` is the largest share of an item's bytes that may differ. Of items with that many random
    edits, a share of ``recall`` keeps a run that is looked up. Items shorter than ``shortest`` bytes are
    too short to tell a leak from common speech.
    """

    #: Bytes of an item that are compared around a run, and how far apart such pieces start.
    PIECE, STEP = 64, 32
    #: Places compared at once, so that their state stays in the cache, and places held at once.
    LANES, HELD = 8192, 1 << 20

    def __init__(self, items: dict[int, str], edits: float = 0.2, shortest: int = 48, recall: float = 0.999):
        self.edits = edits
        self.items = [(i, _PLAIN[np.frombuffer(t.encode(), np.uint8)]) for i, t in items.items() if t and len(t.encode()) >= shortest]
        self.data = np.concatenate([x for _, x in self.items] or [np.zeros(0, np.uint8)])
        sizes = np.array([len(x) for _, x in self.items], np.int64)
        self.offsets = np.concatenate(([0], np.cumsum(sizes)))
        pieces = 1 + -(-np.maximum(sizes - self.PIECE, 0) // self.STEP)
        self.first_piece = np.concatenate(([0], np.cumsum(pieces)))
        item = np.repeat(np.arange(len(sizes)), pieces)
        inside = (np.arange(len(item)) - self.first_piece[item]) * self.STEP
        self.piece_start = np.minimum(inside, np.maximum(sizes[item] - self.PIECE, 0))
        size = np.minimum(sizes[item], self.PIECE)
        self.piece_start -= self.PIECE - size
        # Bit i of [piece, byte % 32] tells whether byte i of the piece is like that; letters stay apart.
        # A shorter item has bytes before it that are like any.
        self.equal = np.zeros((len(item), 32), np.uint64)
        for i in range(self.PIECE):
            inside = self.piece_start + i
            has, free = np.flatnonzero(inside >= 0), np.flatnonzero(inside < 0)
            self.equal[has, self.data[self.offsets[item[has]] + inside[has]] & 31] |= np.uint64(1 << i)
            self.equal[free] |= np.uint64(1 << i)
        # Clustered edits leave some stretches of an item worse than the whole, so pieces may differ by half as much again.
        self.piece_edits = (1.5 * edits * size).astype(np.int64)
        run = np.array([8 if n > 400 else run_length(int(n), int(edits * n), recall) for n in sizes], np.int64)
        row = np.repeat(np.arange(len(sizes)), sizes)
        self.index = []
        for size in np.unique(run):
            at = np.flatnonzero((run[row] == size) & (np.arange(len(row)) + size <= self.offsets[row + 1]))
            known = _runs(self.data, int(size))[at]
            order = np.argsort(known, kind="stable")
            known, first = np.unique(known[order], return_index=True)
            seen = np.zeros(1 << max(16, int(len(known)).bit_length() + 3), bool)
            seen[self._slot(known, seen)] = True
            self.index.append((int(size), seen, known, np.append(first, len(order)), at[order]))

    @staticmethod
    def _slot(runs, seen):
        return (mix(runs) & np.uint64(len(seen) - 1)).astype(np.int64)

    def _shared(self, data, offsets):
        """Places in ``data`` and in the items where they share a run that doesn't go on to the left, in parts."""
        for size, seen, known, first, places in self.index:
            runs = _runs(data, size)
            at = np.flatnonzero(seen[self._slot(runs, seen)])
            found = np.minimum(np.searchsorted(known, runs[at]), len(known) - 1)
            row = np.searchsorted(offsets, at, "right") - 1
            fits = (known[found] == runs[at]) & (at + size <= offsets[row + 1])
            at, found, row = at[fits], found[fits], row[fits]
            many = first[found + 1] - first[found]
            total = np.cumsum(many)
            low = 0
            while low < len(at):
                high = max(low + 1, int(np.searchsorted(total, total[low] - many[low] + self.HELD, "right")))
                n = many[low:high]
                text = np.repeat(at[low:high], n)
                place = places[np.arange(n.sum()) + np.repeat(first[found[low:high]] - (np.cumsum(n) - n), n)]
                item = np.searchsorted(self.offsets, place, "right") - 1
                begins = (text == np.repeat(offsets[row[low:high]], n)) | (place == self.offsets[item])
                new = begins | (data[text - 1] != self.data[place - 1])
                yield np.repeat(row[low:high], n)[new], text[new], item[new], (place - self.offsets[item])[new], size
                low = high

    def _alike(self, padded, pad, text, item, inside, size):
        """Whether the piece of the item around each shared run is like the text around it (Myers' bit columns)."""
        nth = np.clip((inside + size // 2 - self.PIECE // 4) // self.STEP, 0, None)
        piece = np.minimum(self.first_piece[item] + nth, self.first_piece[item + 1] - 1)
        out = np.zeros(len(text), bool)
        equal = self.equal.ravel()
        for low in range(0, len(text), self.LANES):
            p = piece[low:low + self.LANES]
            limit, base = self.piece_edits[p], p * 32
            slack = int(limit.max())
            at = text[low:low + self.LANES] - inside[low:low + self.LANES] + self.piece_start[p] - slack + pad
            plus, minus = np.full(len(p), ~np.uint64(0)), np.zeros(len(p), np.uint64)
            score = np.full(len(p), self.PIECE)
            best = score.copy()
            across, changed, letter = np.empty_like(plus), np.empty_like(plus), np.empty_like(at)
            for step in range(self.PIECE + 2 * slack):
                np.add(base, padded[at], out=letter)
                same = equal[letter]
                at += 1
                np.bitwise_or(same, minus, out=changed)
                np.bitwise_and(same, plus, out=across)
                across += plus
                across ^= plus
                across |= same
                down = plus & across
                across |= plus
                np.invert(across, out=across)
                across |= minus  # now the bits that go up
                score -= across.view(np.int64) >> 63
                score += down.view(np.int64) >> 63
                across <<= 1
                down <<= 1
                np.bitwise_or(changed, across, out=plus)
                np.invert(plus, out=plus)
                plus |= down
                np.bitwise_and(across, changed, out=minus)
                if step >= self.PIECE - slack - 1:
                    np.minimum(best, score, out=best)
            out[low:low + self.LANES] = best <= limit
        return out

    def matches(self, column: pa.Array) -> list[list[dict]]:
        """For each text the items it holds: ``item_id``, ``edits`` and the bytes from ``start`` to ``end``."""
        found: list[list[dict]] = [[] for _ in range(len(column))]
        done = 0
        pad = int(max((len(x) for _, x in self.items), default=0) * (1 + self.edits)) + 2 * self.PIECE
        for part in slices([pa.record_batch([column], ["text"])]) if self.items else ():
            data, offsets = text_bytes(part.column("text"))
            data = _PLAIN[data]
            edge = np.zeros(pad + 2 * self.PIECE, np.uint8)
            padded = np.concatenate((edge[:pad], data & 31, edge))
            candidates = set()
            for row, text, item, inside, size in self._shared(data, offsets):
                alike = self._alike(padded, pad, text, item, inside, size)
                candidates.update(zip(row[alike].tolist(), item[alike].tolist(), (text - inside)[alike].tolist()))
            self._verify(data, offsets, candidates, found, done)
            done += part.num_rows
        return found

    def _verify(self, data, offsets, candidates, found, done):
        covered: dict[tuple[int, int], int] = {}
        waiting = sorted(candidates)
        at = 0
        while at < len(waiting):
            row, item, start = waiting[at]
            name, text = self.items[item]
            slack = int(self.edits * len(text))
            if start < covered.get((row, item), -1):
                at += 1
                continue
            # Places this close are the same passage, seen from several runs.
            while at < len(waiting) and waiting[at][:2] == (row, item) and waiting[at][2] <= start + slack:
                last = waiting[at][2]
                at += 1
            low, high = max(int(offsets[row]), start - slack), min(int(offsets[row + 1]), last + len(text) + slack)
            region, text = data[low:high].tobytes(), text.tobytes()
            exact = region.find(text)
            edits, end = (0, exact + len(text)) if exact >= 0 else edit_end(text, region)
            if edits <= slack:
                covered[row, item] = low + end
                base = int(offsets[row])
                found[done + row].append({"item_id": name, "edits": edits, "start": max(0, low + end - len(text) - base), "end": low + end - base})


_MATCHES = "array<struct<item_id:bigint,edits:int,start:bigint,end:bigint>>"


def benchmark_matches(text: Column, benchmark: DataFrame, part_bytes: int = 4 << 20) -> Column:
    """The items of ``benchmark(item_id, text)`` that a text holds; null and empty texts hold none.

    Items are sent to the tasks in parts of about ``part_bytes``, so no broadcast grows with the
    benchmark. ``start`` and ``end`` count UTF-8 bytes.
    """
    usable = benchmark.where("item_id is not null and length(text) > 0").select(F.col("item_id").cast("long").alias("item_id"), "text")
    total = usable.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = 1 + total // part_bytes

    def part(matcher):
        @F.arrow_udf(_MATCHES)
        def find(texts: pa.Array) -> pa.Array:
            kind = pa.list_(pa.struct([("item_id", pa.int64()), ("edits", pa.int32()), ("start", pa.int64()), ("end", pa.int64())]))
            return pa.array(matcher.matches(texts), kind)

        return find(text)

    found = []
    for k in range(parts):
        rows = usable.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == k).collect()
        found.append(part(BenchmarkMatcher({r.item_id: r.text for r in rows})))
    return F.concat(*found)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold a benchmark item."""
    ship_package(docs.sparkSession)
    return docs.where(F.size(benchmark_matches(F.col("text"), benchmark)) == 0)


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with its place and the number of edits."""
    ship_package(spark)
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    benchmark = spark.read.parquet(table_path(base_dir, "benchmark"))
    return docs.select("doc_id", F.inline(benchmark_matches(F.col("text"), benchmark)))
