"""An interpolated modified Kneser-Ney bigram model, counted in Spark and scored from mapped files.

Words are 64-bit hashes. A bigram's key is the upper half of both hashes, so a context's bigrams lie
together when keys are sorted. Keys are split into buckets by range; each bucket is one sorted array with
its counts, in a file that scoring tasks map into memory instead of loading it.
"""

from __future__ import annotations

import functools
import uuid

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.arrays import LOWER, Fingerprints, slices, text_bytes, words
from tidewater.session import scratch_uri, ship_package, table_path

#: Stand for the beginning and the end of a text.
START, END = np.uint64(1), np.uint64(0xE4D << 52 | 1)
_HALF = np.uint64(32)
#: Text whose counts meet in one bucket, and keys that a counting task holds before it hands them on.
BUCKET_BYTES, HELD_KEYS = 32 << 20, 4_000_000

_PART = "table string, bucket int, keys binary, counts binary"
_BUCKET = _PART + ", file string, size long, sizes array<long>"


def token_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words and its end, A-Z in small letters, and the n + 1 offsets of the texts."""
    data, offsets = text_bytes(column)
    data = LOWER[data]
    start, end, first = words(data, offsets)
    return np.insert(Fingerprints(data).of(start, end), first[1:], END), first + np.arange(len(first))


def bigram_keys(token: np.ndarray, at: np.ndarray) -> np.ndarray:
    before = np.concatenate(([START], token[:-1]))
    before[at[:-1]] = START
    return (before >> _HALF << _HALF) | (token >> _HALF)


def _bucket(keys: np.ndarray, buckets: int) -> np.ndarray:
    return ((keys >> _HALF) * np.uint64(buckets)) >> _HALF


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, int)
    return keys[first], np.add.reduceat(counts[order], first) if len(keys) else counts


def _packed(values: np.ndarray) -> bytes:
    """Bytes of equal weight lie together, so the upper ones of ascending keys' gaps nearly vanish."""
    return zstandard.ZstdCompressor(level=1).compress(values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes())


def _unpacked(data: bytes) -> np.ndarray:
    plain = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    return np.ascontiguousarray(plain.reshape(8, -1).T).view("<u8").ravel()


def _parts(table: str, keys: np.ndarray, counts: np.ndarray, buckets: int):
    """One row for each bucket that ``keys``, which ascend, fall into."""
    edges = np.searchsorted(_bucket(keys, buckets), np.arange(buckets + 1, dtype=np.uint64))
    for b in np.flatnonzero(np.diff(edges)):
        own = slice(edges[b], edges[b + 1])
        gaps = np.diff(keys[own], prepend=np.uint64(0))
        yield {"table": table, "bucket": int(b), "keys": _packed(gaps), "counts": _packed(counts[own])}


def _count(buckets: int):
    def count(batches):
        held: dict[str, list[np.ndarray]] = {"word": [], "bigram": []}

        def handed_on():
            for table, arrays in held.items():
                if arrays:
                    keys = np.concatenate(arrays)
                    rows = list(_parts(table, *_summed(keys, np.ones(len(keys), np.int64)), buckets))
                    yield pa.RecordBatch.from_pylist(rows, pa.schema([("table", pa.string()), ("bucket", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary())]))
                arrays.clear()

        for batch in slices(batches):
            token, at = token_hashes(batch.column("text"))
            held["word"].append(token)
            held["bigram"].append(bigram_keys(token, at))
            if sum(map(len, held["word"])) >= HELD_KEYS:
                yield from handed_on()
        yield from handed_on()

    return count


def _merge(folder: str, buckets: int):
    """Joins all parts of a bucket's table, writes it, and hands on how many contexts each word follows."""

    def merge(group: pa.Table) -> pa.Table:
        table, bucket = group.column("table")[0].as_py(), group.column("bucket")[0].as_py()
        keys = np.concatenate([np.cumsum(_unpacked(x), dtype=np.uint64) for x in group.column("keys").to_pylist()])
        counts = np.concatenate([_unpacked(x).astype(np.int64) for x in group.column("counts").to_pylist()])
        keys, counts = _summed(keys, counts)
        fs, root = pafs.FileSystem.from_uri(folder)
        name = f"{table}-{bucket:06d}-{uuid.uuid4().hex[:12]}"
        arrays = [keys.astype("<u8"), counts.astype("<i8" if table == "word" else "<u4")]
        rows = []
        if table == "bigram":
            context = keys >> _HALF
            first = np.flatnonzero(np.concatenate(([True], context[1:] != context[:-1])))
            arrays += [context[first].astype("<u4"), np.add.reduceat(counts, first).astype("<i8")]
            arrays += [np.add.reduceat(x.astype(np.int64), first).astype("<u4") for x in (counts == 1, counts == 2, counts > 2)]
            follower, contexts = _summed((keys & np.uint64(0xFFFFFFFF)) << _HALF, np.ones(len(keys), np.int64))
            rows = [x | {"table": "follower", "file": None, "size": 0, "sizes": []} for x in _parts("follower", follower, contexts, buckets)]
        with fs.open_output_stream(f"{root}/{name}") as out:
            for array in arrays:
                out.write(array.tobytes())
        seen = [int((counts == k).sum()) for k in (1, 2, 3, 4)] + [int(counts.sum())]
        rows.append({"table": table, "bucket": bucket, "keys": None, "counts": None, "file": name, "size": len(keys), "sizes": [len(arrays[2]) if table == "bigram" else 0, *seen]})
        return pa.Table.from_pylist(rows, pa.schema([
            ("table", pa.string()), ("bucket", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary()),
            ("file", pa.string()), ("size", pa.int64()), ("sizes", pa.list_(pa.int64())),
        ]))

    return merge


def _discounts(seen: np.ndarray) -> np.ndarray:
    """What is taken off counts of 0, 1, 2 and more, from how many keys were seen once to four times."""
    n1, n2, n3, n4 = (float(x) for x in seen[:4])
    if not (n1 and n2 and n3):
        return np.array([0, 0.5, 0.75, 0.9])
    y = n1 / (n1 + 2 * n2)
    return np.array([0, *(min(max(k - (k + 1) * y * b / a, 0.1), k - 0.1) for k, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4)))])


class NgramModel:
    """Scores texts from the files that ``train_model`` wrote under ``folder``."""

    def __init__(self, folder: str, buckets: int, tables: dict[tuple[str, int], tuple[str, int, int]], seen: dict[str, np.ndarray]):
        self.folder, self.buckets, self.tables = folder, buckets, tables
        none = np.zeros(5)
        self.tokens = int(seen.get("word", none)[4])
        self.words = sum(size for (table, _), (_, size, _) in tables.items() if table == "word")
        self.discount = {t: _discounts(seen.get(t, none)) for t in ("bigram", "follower")}
        self.links = float(seen.get("follower", none)[4])
        types = sum(size for (table, _), (_, size, _) in tables.items() if table == "follower")
        once, twice = seen.get("follower", none)[:2]
        left = self.discount["follower"] @ np.array([0, once, twice, types - once - twice])
        self.unseen = (left / self.links if self.links else 1.0) / (self.words + 1)

    @functools.lru_cache(maxsize=4096)
    def _table(self, table: str, bucket: int) -> list[np.ndarray] | None:
        if (table, bucket) not in self.tables:
            return None
        name, size, contexts = self.tables[table, bucket]
        fs, root = pafs.FileSystem.from_uri(self.folder)
        path = f"{root}/{name}"
        if isinstance(fs, pafs.LocalFileSystem):
            data = pa.memory_map(path).read_buffer()
        else:
            data = fs.open_input_file(path).read_buffer()
        kinds = [("<u8", size), ("<i8" if table == "word" else "<u4", size)]
        kinds += [("<u4", contexts), ("<i8", contexts), *[("<u4", contexts)] * 3] if table == "bigram" else []
        out, at = [], 0
        for kind, n in kinds:
            out.append(np.frombuffer(data, kind, n, at))
            at += n * np.dtype(kind).itemsize
        return out

    def _look_up(self, table: str, keys: np.ndarray, columns: list[int], by: int = 0) -> list[np.ndarray]:
        """The given columns at ``keys``, which ascend; 0 where a key is missing."""
        out = [np.zeros(len(keys), np.int64) for _ in columns]
        bucket = _bucket(keys, self.buckets)
        edges = np.searchsorted(bucket, np.arange(self.buckets + 1, dtype=np.uint64))
        for b in np.flatnonzero(np.diff(edges)):
            held, own = self._table(table, int(b)), slice(edges[b], edges[b + 1])
            if held:
                wanted = keys[own] if by == 0 else (keys[own] >> _HALF).astype(np.uint32)
                place = np.minimum(np.searchsorted(held[by], wanted), len(held[by]) - 1)
                found = held[by][place] == wanted
                for x, column in zip(out, columns):
                    x[own] = np.where(found, held[column][place], 0)
        return out

    def scores(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """For each text: tokens, known tokens, and log10 by word frequency and by the model."""
        token, at = token_hashes(column)
        word, word_of = np.unique(token, return_inverse=True)
        (count,) = self._look_up("word", word, [1])
        (contexts,) = self._look_up("follower", word >> _HALF << _HALF, [1])
        base = np.log10((count + 0.5) / (self.tokens + 0.5 * (self.words + 1)))
        taken = self.discount["follower"][np.minimum(contexts, 3)]
        lower = (contexts - taken) / max(self.links, 1.0) + self.unseen
        key, key_of = np.unique(bigram_keys(token, at), return_inverse=True)
        (pair,) = self._look_up("bigram", key, [1])
        total, once, twice, more = self._look_up("bigram", key, [3, 4, 5, 6], by=2)
        d, total = self.discount["bigram"], np.maximum(total, 1)
        seen = (pair - d[np.minimum(pair, 3)]) / total
        left = np.where(once + twice + more > 0, (d[1] * once + d[2] * twice + d[3] * more) / total, 1.0)
        score = np.log10(seen[key_of] + left[key_of] * lower[word_of])
        return np.diff(at), *(np.add.reduceat(x, at[:-1]) for x in ((count > 0)[word_of].astype(np.int64), base[word_of], score))


def train_model(docs: DataFrame) -> NgramModel:
    """Count all words and bigrams of ``docs(text)``; null is an empty text.

    Counts are summed in each task first and shuffled as compressed sorted arrays. The driver gets one
    row per bucket of text. Words whose upper hash halves are equal share their bigrams.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = scratch_uri(spark, "ngrams")
    fs, root = pafs.FileSystem.from_uri(folder)
    fs.create_dir(root, recursive=True)
    buckets = 1 + int((docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BUCKET_BYTES)
    merge = _merge(folder, buckets)
    docs.select("text").mapInArrow(_count(buckets), _PART).groupBy("table", "bucket").applyInArrow(merge, _BUCKET).write.parquet(f"{folder}/counts")
    counted = spark.read.parquet(f"{folder}/counts")
    followers = counted.where("table = 'follower'").select("table", "bucket", "keys", "counts")
    followers.groupBy("table", "bucket").applyInArrow(merge, _BUCKET).write.parquet(f"{folder}/followers")
    done = counted.where("file is not null").unionAll(spark.read.parquet(f"{folder}/followers"))
    tables, seen = {}, {}
    for r in done.select("table", "bucket", "file", "size", "sizes").collect():
        tables[r.table, r.bucket] = (r.file, r.size, r.sizes[0])
        seen[r.table] = seen.get(r.table, np.zeros(5)) + np.array(r.sizes[1:], float)
    return NgramModel(folder, buckets, tables, seen)


def score_documents(docs: DataFrame, model: NgramModel) -> DataFrame:
    """``docs(doc_id, held_out, text)`` with token counts and log10 probabilities in place of the text."""

    def score(batches):
        for batch in slices(batches):
            if batch.num_rows:
                n, known, base, score = model.scores(batch.column("text"))
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id"), "held_out": batch.column("held_out"), "n_tokens": n, "n_known": known,
                    "train_tokens": np.full(len(n), model.tokens), "base_score": base, "score": score,
                })

    return docs.select("doc_id", "held_out", "text").mapInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )


def document_scores(spark: SparkSession, base_dir: str, folds: int = 5) -> DataFrame:
    """How likely each document is under a model of the corpus, one fold of it held out of the counts."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == 1, F.lit(False))
    model = train_model(docs.where(~held_out))
    return score_documents(docs.withColumn("held_out", held_out), model)
