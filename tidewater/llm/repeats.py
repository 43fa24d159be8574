"""Long strings that occur more than once in a corpus, removed to the byte.

Comparing all suffixes of a corpus would move many times its size, so suffixes meet only where a repeat is
possible. Every window of ``LENGTH`` bytes holds a mark, the least-hashed ``MARK`` bytes in it, and equal
windows hold equal marks at equal places. Windows around a mark form a block, and blocks of a mark
that occurs once can't repeat.

The other blocks are lined up on their marks and merged as Burrows-Wheeler transforms are: the interleave
of all blocks, sorted by what was read so far, is refined one column at a time from the last interleave and
the next column of bytes, and the length that neighbours have in common is carried along. Where it
reaches ``LENGTH``, a repeated interval has been found; no suffix is sorted anew.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.arrays import Fingerprints, slices, text_bytes
from tidewater.session import scratch_path, ship_package, table_path

LENGTH, MARK = 200, 100
_SPAN = LENGTH - MARK + 1
#: A mark with more different blocks than this is settled window by window instead of in one task.
MOST_BLOCKS = 5_000

_RUNS = "block long, first int, last int"


def marks(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For runs of windows with the same mark: first window, number of windows, and place of the mark."""
    least, place, width = hashes, np.arange(len(hashes), dtype=np.int32), 1
    while width < _SPAN:
        step = min(width, _SPAN - width)
        later = least[step:] < least[:-step]
        least, place = np.where(later, least[step:], least[:-step]), np.where(later, place[step:], place[:-step])
        width += step
    first = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
    return first, np.diff(first, append=len(place)), place[first]


def _blocks(batches):
    """Every block: hashes of its mark and bytes, and its start, mark's place and windows in one number."""
    seen: set[int] = set()
    for batch in slices(batches):
        data, offsets = text_bytes(batch.column("text"))
        prints, keys, out = Fingerprints(data), batch.column("text_key").to_pylist(), []
        hashes = prints.windows(MARK)
        for key, a, b in zip(keys, offsets[:-1], offsets[1:]):
            if b - a >= LENGTH and key not in seen:
                seen.add(key)
                first, windows, place = marks(hashes[a:b - MARK + 1])
                block = prints.of(a + first, a + first + windows - 1 + LENGTH)
                out.append((hashes[a + place], block, np.full(len(first), key), first << 14 | (place - first) << 7 | windows))
        if out:
            mark, block, key, at = map(np.concatenate, zip(*out))
            yield pa.record_batch({"mark": mark.view(np.int64), "block": block.view(np.int64), "text_key": key, "at": at})


def repeated_windows(group: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Which windows of ``LENGTH`` columns each row shares with another row of its group, by first column.

    ``rows`` holds bytes as int16, with -1 outside a block, and ``group`` ascends.
    """
    n, columns = rows.shape
    found = np.zeros((n, max(0, columns - LENGTH + 1)), bool)
    order = np.arange(n)
    common = np.zeros(n + 1, np.int32)  # with the row before it in the interleave; -1 between groups
    common[0] = common[n] = -1
    common[1:n][group[1:] != group[:-1]] = -1
    key = group.astype(np.int64) * 257
    for column in range(columns):
        symbol = rows[order, column]
        moved = np.argsort(key[order] + symbol + 1, kind="stable")
        # rows that stay neighbours have in common what all rows between them had, and one byte more
        old, new = moved[:-1], moved[1:]
        alike = (symbol[old] == symbol[new]) & (group[order[old]] == group[order[new]])
        fresh = np.where(group[order[old]] == group[order[new]], 0, -1).astype(np.int32)
        if alike.any():
            ends = np.stack([old[alike] + 1, new[alike] + 1], axis=1).ravel()
            fresh[alike] = np.minimum.reduceat(common, ends)[::2] + 1
        order = order[moved]
        common[1:n] = fresh
        if column >= LENGTH - 1:
            longest = np.maximum(common[:-1], common[1:])
            found[order[longest >= LENGTH], column - LENGTH + 1] = True
    return found & (rows[:, :found.shape[1]] >= 0) & (rows[:, LENGTH - 1:] >= 0)


def _merged(batches):
    """Repeated windows of whole groups of blocks; the last group of a batch waits for its end."""

    def runs(held: pa.Table):
        at, data = held.column("at").to_numpy(), held.column("bytes").to_pylist()
        windows, place = at & 127, at >> 7 & 127
        rows = np.full((len(at), 2 * LENGTH - MARK), -1, np.int16)
        for row, text, p in zip(rows, data, place):
            row[_SPAN - 1 - p:_SPAN - 1 - p + len(text)] = np.frombuffer(text, np.uint8)
        found = repeated_windows(np.unique(held.column("mark").to_numpy(), return_inverse=True)[1], rows)
        found = np.pad(found, ((0, 0), (1, 1)))
        row, first = np.nonzero(found[:, 1:] & ~found[:, :-1])
        last = np.nonzero(~found[:, 1:] & found[:, :-1])[1] - 1
        shift = (_SPAN - 1 - place)[row]
        return pa.record_batch({"block": held.column("block").to_numpy()[row], "first": (first - shift).astype(np.int32), "last": (last - shift).astype(np.int32)})

    waiting = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([waiting, table]) if waiting else table
        mark = table.column("mark").to_numpy()
        cut = int(np.searchsorted(mark, mark[-1])) if len(mark) else 0
        if cut:
            yield runs(table.slice(0, cut).combine_chunks())
        waiting = table.slice(cut)
    if waiting is not None and waiting.num_rows:
        yield runs(waiting.combine_chunks())


def _windows(batches):
    """Every window of a block, for marks with too many blocks for one task."""
    for batch in batches:
        data, offsets = text_bytes(batch.column("bytes"))
        windows = batch.column("at").to_numpy() & 127
        row = np.repeat(np.arange(len(windows)), windows)
        place = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
        start = offsets[row] + place
        yield pa.record_batch({
            "window": Fingerprints(data).of(start, start + LENGTH).view(np.int64),
            "block": batch.column("block").to_numpy()[row], "first": place.astype(np.int32),
        })


def _cut(batches):
    """What is left of each text without the bytes from ``starts`` to ``ends``."""
    for batch in batches:
        out = []
        for key, text, spans in zip(*(batch.column(c) for c in ("text_key", "text", "spans"))):
            data, at, removed, count, kept = text.as_py().encode(), 0, 0, 0, hashlib.sha256()
            for span in sorted((s["start"], s["end"]) for s in spans.as_py()):
                if span[0] > at or not count:
                    kept.update(data[at:span[0]])
                    count, removed, at = count + 1, removed + span[1] - span[0], span[1]
                elif span[1] > at:
                    removed, at = removed + span[1] - at, span[1]
            kept.update(data[at:])
            out.append((key.as_py(), removed, count, kept.hexdigest()))
        key, removed, count, digest = zip(*out) if out else ((), (), (), ())
        yield pa.record_batch({"text_key": pa.array(key, pa.int64()), "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(count, pa.int64()), "kept_sha256": pa.array(digest, pa.string())})


def _first_copies(batches):
    seen: set[int] = set()
    for batch in batches:
        new = []
        for key in batch.column("text_key").to_pylist():
            new.append(key not in seen)
            seen.add(key)
        yield batch.filter(pa.array(new, pa.bool_()))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """For each row of ``docs(doc_id, text)`` what is left without bytes that a repeated string covers.

    A string of ``LENGTH`` UTF-8 bytes repeats if it also starts anywhere else, in the same text or another.
    Returns ``doc_id, n_bytes, n_removed, n_spans, kept_sha256``; null texts are empty. Texts that occur
    more than once lose everything, if they are long enough, and take part in the search once a task.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = scratch_path(spark, "repeats")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    text = F.coalesce("text", F.lit(""))
    keyed = docs.select("doc_id", F.xxhash64(text).alias("text_key"), text.alias("text"))
    blocks = keyed.select("text_key", "text").mapInArrow(_blocks, "mark long, block long, text_key long, at long")
    repeated = blocks.groupBy("mark").count().where("count > 1").select("mark")
    blocks = stored(blocks.join(repeated, "mark"), "blocks")

    different = blocks.groupBy("mark", "block").agg(F.count("*").alias("copies"), F.min(F.struct("text_key", "at")).alias("one"))
    different = stored(different, "different")
    crowds = different.groupBy("mark").agg(F.count("*").alias("blocks")).where("blocks > 1")
    texts = keyed.select("text_key", "text").mapInArrow(_first_copies, "text_key long, text string")
    open_blocks = different.join(crowds, "mark").select("mark", "block", "blocks", "one.text_key", "one.at")
    start, windows = F.shiftright("at", 14), F.col("at").bitwiseAND(127)
    piece = F.col("text").cast("binary").substr((start + 1).cast("int"), (windows - 1 + LENGTH).cast("int"))
    open_blocks = stored(
        texts.join(open_blocks, "text_key").select("mark", "block", "blocks", "at", piece.alias("bytes")).dropDuplicates(["mark", "block"]), "open"
    )
    few = open_blocks.where(F.col("blocks") <= MOST_BLOCKS).select("mark", "block", "at", "bytes")
    merged = few.repartition("mark").sortWithinPartitions("mark", "block").mapInArrow(_merged, _RUNS)
    many = open_blocks.where(F.col("blocks") > MOST_BLOCKS).mapInArrow(_windows, "window long, block long, first int")
    shared = many.groupBy("window").count().where("count > 1").select("window")
    whole = different.where("copies > 1").select("block", F.lit(0).alias("first"), (F.col("one.at").bitwiseAND(127) - 1).cast("int").alias("last"))
    runs = merged.unionAll(many.join(shared, "window").select("block", "first", F.col("first").alias("last"))).unionAll(whole)

    copies = keyed.groupBy("text_key").count().where("count > 1").select("text_key", F.lit(True).alias("copied"))
    spans = blocks.join(runs, "block").select("text_key", F.struct((start + F.col("first")).alias("start"), (start + F.col("last") + LENGTH).alias("end")).alias("span"))
    spans = spans.join(copies, "text_key", "left_anti").groupBy("text_key").agg(F.collect_set("span").alias("spans"))
    cut = texts.join(spans, "text_key").mapInArrow(_cut, "text_key long, n_removed long, n_spans long, kept_sha256 string")
    size = F.octet_length("text").cast("long")
    gone = F.col("copied").isNotNull() & (F.col("n_bytes") >= LENGTH)
    return (
        keyed.select("doc_id", "text_key", size.alias("n_bytes"), F.sha2("text", 256).alias("whole"))
        .join(copies, "text_key", "left").join(cut, "text_key", "left")
        .select(
            "doc_id", "n_bytes",
            F.when(gone, F.col("n_bytes")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
            F.when(gone, 1).otherwise(F.coalesce("n_spans", F.lit(0))).cast("long").alias("n_spans"),
            F.when(gone, F.sha2(F.lit(""), 256)).otherwise(F.coalesce("kept_sha256", "whole")).alias("kept_sha256"),
        )
    )


def document_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur more than once."""
    return remove_repeats(spark.read.parquet(table_path(base_dir, "documents")))
