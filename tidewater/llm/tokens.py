"""Token ids in binary files with near-minimal document boundaries.

A file holds the token ids of its documents in one array. Where each document ends is an ascending list
in Elias-Fano form: low bits as they are, high bits as gaps in unary, with the position of every 256th
one kept so that any boundary is found without decoding the rest. The documents' own ids are such a
list too if they ascend, nulls first.

Layout, little-endian: ``TWTOKENS``, then seven 64-bit integers (documents, token ids, bytes per token id,
documents without an id, smallest id, bytes of the first and of the second list), the two lists, and the
token ids. If the documents' ids don't ascend, the number of those without one is -1, and the second
list has 8 bytes per id, then a byte per id that is 0 for null.
"""

from __future__ import annotations

import os
import string
import struct
import uuid
import zlib
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewater.session import scratch_uri, ship_package, table_path

MAGIC = b"TWTOKENS"
_STEP = 256


class EliasFano:
    """An ascending list of non-negative integers in about 2 + log2(largest / count) bits each."""

    def __init__(self, count: int, low_bits: int, low: np.ndarray, high: np.ndarray, marks: np.ndarray):
        self.count, self.low_bits, self.low, self.high, self.marks = count, low_bits, low, high, marks

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.uint64)
        n = len(values)
        low_bits = max(0, int(int(values[-1]) // n).bit_length() - 1) if n else 0
        places = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        high = np.zeros(int(places[-1]) + 1 if n else 0, np.uint8)
        high[places] = 1
        low = (values[:, None] >> np.arange(low_bits, dtype=np.uint64)) & np.uint64(1)
        return cls(n, low_bits, np.packbits(low.astype(np.uint8).ravel(), bitorder="little"), np.packbits(high, bitorder="little"), places[::_STEP].astype(np.int64))

    def _lows(self, start: int, stop: int) -> np.ndarray:
        first, last = start * self.low_bits, stop * self.low_bits
        bits = np.unpackbits(self.low[first // 8:-(-last // 8)], bitorder="little")[first % 8:first % 8 + last - first]
        return bits.reshape(-1, self.low_bits).astype(np.uint64) @ (np.uint64(1) << np.arange(self.low_bits, dtype=np.uint64)) if self.low_bits else np.zeros(stop - start, np.uint64)

    def __getitem__(self, i: int) -> int:
        """The i-th value, from the nearest mark."""
        at, left = int(self.marks[i // _STEP]), i % _STEP
        byte, width = at // 8, 64
        while True:
            ones = np.flatnonzero(np.unpackbits(self.high[byte:byte + width], bitorder="little"))
            ones = ones[ones >= at - 8 * byte]
            if len(ones) > left:
                return ((8 * byte + int(ones[left]) - i) << self.low_bits) + int(self._lows(i, i + 1)[0])
            width *= 4

    def values(self) -> np.ndarray:
        places = np.flatnonzero(np.unpackbits(self.high, bitorder="little")) - np.arange(self.count)
        return (places.astype(np.uint64) << np.uint64(self.low_bits)) + self._lows(0, self.count)

    def to_bytes(self) -> bytes:
        head = struct.pack("<5q", self.count, self.low_bits, len(self.low), len(self.high), len(self.marks))
        return head + self.low.tobytes() + self.high.tobytes() + self.marks.astype("<i8").tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        count, low_bits, low, high, marks = struct.unpack_from("<5q", data)
        a, b = 40 + low, 40 + low + high
        return cls(count, low_bits, np.frombuffer(data[40:a], np.uint8), np.frombuffer(data[a:b], np.uint8), np.frombuffer(data[b:b + 8 * marks], "<i8"))


class TokenFile:
    """Documents' token ids, read from the bytes of one file."""

    def __init__(self, data: bytes):
        if data[:8] != MAGIC:
            raise ValueError("not a token file")
        self.documents, self.length, width, self.nameless, self.least, ends, names = struct.unpack_from("<7q", data, 8)
        at = 8 + 56
        self.ends = EliasFano.from_bytes(data[at:at + ends])
        self._names = data[at + ends:at + ends + names]
        self.ids = np.frombuffer(data, f"<u{width}", self.length, at + ends + names)

    def __getitem__(self, i: int) -> np.ndarray:
        return self.ids[self.ends[i - 1] if i else 0:self.ends[i]]

    def doc_ids(self) -> list[int | None]:
        if self.nameless < 0:
            known = np.frombuffer(self._names, np.uint8, self.documents, 8 * self.documents)
            return [int(x) if k else None for x, k in zip(np.frombuffer(self._names, "<i8", self.documents), known)]
        return [None] * self.nameless + [int(x) + self.least for x in EliasFano.from_bytes(self._names).values()]

    @staticmethod
    def pack(doc_ids: list[int | None], documents: list[np.ndarray]) -> bytes:
        """Token ids take two bytes each if all are below 65,536."""
        ids = np.concatenate(documents) if documents else np.zeros(0, np.uint32)
        width = 2 if not len(ids) or ids.max() < 1 << 16 else 4
        named = [x for x in doc_ids if x is not None]
        least = min(named, default=0)
        ends = EliasFano.of(np.cumsum([len(x) for x in documents], dtype=np.int64)).to_bytes()
        nameless = len(doc_ids) - len(named)
        if doc_ids[:nameless] == [None] * nameless and all(a <= b for a, b in pairwise(named)):
            names = EliasFano.of(np.array([x - least for x in named], np.uint64)).to_bytes()
        else:
            nameless, known = -1, np.array([x is not None for x in doc_ids], np.uint8)
            names = np.array([x or 0 for x in doc_ids], "<i8").tobytes() + known.tobytes()
        head = struct.pack("<7q", len(documents), len(ids), width, nameless, least, len(ends), len(names))
        return MAGIC + head + ends + names + ids.astype(f"<u{width}").tobytes()


#: Latin letters whose small form is one letter too.
_LETTERS = "".join(chr(c) for c in range(65, 256) if chr(c).isalpha() and chr(c) not in "\xaa\xb5\xba")
#: Signs that may close a word; an apostrophe may belong to it.
_SIGNS = "".join(c for c in string.punctuation if c != "'")


class _Made(dict):
    """Values made from their keys when first asked for; it starts anew when it holds ``most`` of them."""

    def __init__(self, make: Callable[[str], bytes], most: int):
        self.make, self.most = make, most

    def __missing__(self, key: str) -> bytes:
        if len(self) >= self.most:
            self.clear()
        value = self[key] = self.make(key)
        return value


class _Vocabulary:
    """Token ids of single words, as bytes.

    Words of plain letters go straight to the vocabulary's merges, without the normalising that can't
    change them; a probe on loading tells whether this vocabulary allows that. Those that differ in capitals or
    closing signs only are merged once.
    """

    def __init__(self, path: str, most_words: int):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self._tokenizer = Tokenizer.from_file(path)
        as_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        self._letters = {ord(c): as_bytes.pre_tokenize_str(c.lower())[0][0] for c in _LETTERS}
        self._signs, self._merged = _Made(self._whole, most_words), _Made(self._merge, most_words)
        probe = [_LETTERS[i:i + 9] for i in range(0, len(_LETTERS), 9)] + [w + n * c for c in _SIGNS for w in ("The", "\xe9") for n in (1, 2, 5)]
        plain = [self._word(w) for w in probe] == [self._whole(w) for w in probe]
        self.words = _Made(self._word if plain else self._whole, most_words)

    def forget(self) -> None:
        for made in (self.words, self._merged, self._signs):
            made.clear()

    def _whole(self, word: str) -> bytes:
        return array("I", self._tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def _merge(self, letters: str) -> bytes:
        return array("I", [t.id for t in self._tokenizer.model.tokenize(letters.translate(self._letters))]).tobytes()

    def _word(self, word: str) -> bytes:
        letters = word.rstrip(_SIGNS)
        if letters.strip(_LETTERS):
            return self._whole(word)
        ids = self._merged[letters.lower()]
        return ids + self._signs[word[len(letters):]] if len(letters) < len(word) else ids


#: A Python worker loads a vocabulary once.
_vocabulary = lru_cache(maxsize=1)(_Vocabulary)


class WordTokenizer:
    """A vocabulary whose tokens never cross a space: each different word is encoded once and remembered.

    ``end`` closes every text. At most twice ``most_words`` words are remembered.
    """

    def __init__(self, path: str, end: int, most_words: int = 300_000):
        self.path, self.end, self.most_words = path, array("I", [end]).tobytes(), most_words

    def forget(self) -> None:
        """Give back the memory of the remembered words."""
        _vocabulary(self.path, self.most_words).forget()

    def encode(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text and the closing one; null is an empty text."""
        ids = _vocabulary(self.path, self.most_words).words.__getitem__
        for text in texts:
            yield np.frombuffer(b"".join(map(ids, (text or "").replace("\n", " ").split(" "))) + self.end, np.uint32)


def write_token_files(docs: DataFrame, order: list[Column], tokenizer: WordTokenizer, folder: str, ids_per_file: int = 1 << 24) -> DataFrame:
    """Encode ``docs(doc_id, text)`` into files under ``folder``; returns ``(file, documents, ids, before)``.

    Documents lie in the given order across and within files, null texts as empty ones; ``before``
    counts the ids of all earlier files. Only files of finished tasks are listed: a task that is run
    again writes new files.
    """

    def write(batches):
        fs, root = pafs.FileSystem.from_uri(folder)
        partition, names, documents, size, number = TaskContext.get().partitionId(), [], [], 0, 0

        def flush():
            name = f"{partition:06d}-{number:04d}-{uuid.uuid4().hex[:12]}.ids"
            with fs.open_output_stream(f"{root}/{name}") as out:
                out.write(TokenFile.pack(names, documents))
            return pa.record_batch({"partition": pa.array([partition], pa.int64()), "number": pa.array([number], pa.int64()), "file": [f"{folder}/{name}"], "documents": pa.array([len(documents)], pa.int64()), "ids": pa.array([size], pa.int64())})

        for batch in batches:
            for name, ids in zip(batch.column(0).to_pylist(), tokenizer.encode(map(pa.StringScalar.as_py, batch.column(1)))):
                names.append(name)
                documents.append(ids)
                size += len(ids)
                if size >= ids_per_file:
                    yield flush()
                    names, documents, size, number = [], [], 0, number + 1
        tokenizer.forget()
        if documents:
            yield flush()

    fs, root = pafs.FileSystem.from_uri(folder)
    fs.create_dir(root, recursive=True)
    keys = [f"order_{i}" for i in range(len(order))]
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text"), *[c.alias(k) for c, k in zip(order, keys)])
    rows = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).select("doc_id", "text")
    rows.mapInArrow(write, "partition long, number long, file string, documents long, ids long").write.parquet(f"{folder}/manifest")
    earlier = Window.orderBy("partition", "number").rowsBetween(Window.unboundedPreceding, -1)
    return docs.sparkSession.read.parquet(f"{folder}/manifest").select("file", "documents", "ids", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("before"))


def read_token_files(files: DataFrame) -> DataFrame:
    """Every document of ``files(file, before)``: its id, where its ids start in all files, how many they are, and their CRC-32."""

    def read(batches):
        for batch in batches:
            for row in batch.to_pylist():
                fs, path = pafs.FileSystem.from_uri(row["file"])
                with fs.open_input_file(path) as source:
                    held = TokenFile(source.read())
                ends = held.ends.values().astype(np.int64)
                starts = np.concatenate(([0], ends[:-1])) if len(ends) else ends
                yield pa.record_batch({
                    "doc_id": pa.array(held.doc_ids(), pa.int64()),
                    "start": starts + row["before"],
                    "n_tokens": ends - starts,
                    "ids_crc32": pa.array([zlib.crc32(held.ids[a:b].astype("<u4")) for a, b in zip(starts, ends)], pa.int64()),
                })

    return files.repartition(max(1, files.count())).select("file", "before").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def default_tokenizer(folder: str | None = None) -> WordTokenizer:
    """The 49,408-token word vocabulary in ``folder`` (by default the one that TOKENIZER_DIR names)."""
    return WordTokenizer(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end=1)


def encode_documents(docs: DataFrame, order: list[Column], tokenizer: WordTokenizer | None = None) -> DataFrame:
    """Write ``docs`` as token files in a new shared folder and list what the files hold."""
    spark = docs.sparkSession
    ship_package(spark)
    return read_token_files(write_token_files(docs, order, tokenizer or default_tokenizer(), scratch_uri(spark, "tokens")))


def file_order(docs: DataFrame) -> tuple[DataFrame, list[Column]]:
    """``docs(doc_id, text)`` as read from Parquet, and columns that sort it as Spark wrote it."""
    part = F.regexp_extract("_file", r"part-(\d+)", 1).try_cast("long")
    placed = docs.select("doc_id", "text", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    return placed, [part, F.col("_file"), F.col("_row")]


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents as token files in ascending order of their ids."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    return encode_documents(docs, [F.col("doc_id")])
