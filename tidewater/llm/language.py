"""Language identification by compression.

Each language gets a zstandard raw-content dictionary of sample text. A text is compressed with every
dictionary; the language whose dictionary gives the fewest bytes is the one that predicts it best.
"""

from __future__ import annotations

import re
import string

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewater.session import ship_package, table_path

UNKNOWN = "und"
RESULT = "lang string, score double, accepted boolean"
_LOWER = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())
_ASCII_LETTER = re.compile("[A-Za-z]")


def language_samples(labelled: DataFrame, samples: int = 256, piece: int = 512) -> dict[str, bytes]:
    """Sample text of every language in ``labelled(lang, text)``.

    At most ``samples`` pieces of ``piece`` characters are read per language, chosen and cut by a hash
    of the text, so the driver holds at most ``samples * piece`` characters for each. A text that repeats is
    read once, so a language is learnt from all its texts when it has few. Rows without a language or a text
    teach nothing. The commonest language comes first.
    """
    known = labelled.select("lang", "text").where("lang is not null and length(text) > 0")
    key = F.xxhash64("text")
    counts = known.groupBy("lang").agg(F.count("*").alias("rows"), F.count_distinct(key).alias("n"))
    start = 1 + F.pmod(F.shiftright(key, 20), F.greatest(F.length("text") - piece, F.lit(1)))
    picked = (
        known.join(F.broadcast(counts), "lang")
        .where(F.pmod(key, F.lit(1 << 30)) * F.col("n") <= F.lit(2.0 * samples * (1 << 30)))
        .select("lang", key.alias("key"), F.expr("text").substr(start.cast("int"), F.lit(piece)).alias("piece"))
        .distinct()
        .withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("key", "piece")))
        .where(F.col("place") <= samples)
    )
    found: dict[str, list[str]] = {}
    for row in picked.join(F.broadcast(counts), "lang").orderBy(F.desc("rows"), "lang", "key", "piece").collect():
        found.setdefault(row.lang, []).append(row.piece)
    return {lang: "\n".join(pieces).encode() for lang, pieces in found.items()}


class CompressionClassifier:
    """Chooses the language whose dictionary compresses a text best.

    Texts are measured in chunks, each compressed on its own, so that long texts don't end up
    predicting themselves. ``score`` is the share of bytes that the best dictionary saves against the
    second best; a prediction is accepted when that is at least ``margin``. Of equals, the language that
    comes first in ``samples`` is chosen.
    """

    def __init__(self, samples: dict[str, bytes], margin: float = 0.01, chunk: int = 2048, level: int = 6):
        self.samples = {lang: text.translate(_LOWER) for lang, text in samples.items()}
        self.margin, self.chunk, self.level = margin, chunk, level
        self._compressors = None

    def __getstate__(self):
        return self.__dict__ | {"_compressors": None}

    def _sizes(self, data: bytes) -> list[int]:
        if self._compressors is None:
            self._compressors = []
            for text in self.samples.values():
                content = zstandard.ZstdCompressionDict(text, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                content.precompute_compress(level=self.level)
                self._compressors.append(zstandard.ZstdCompressor(dict_data=content, write_checksum=False, write_content_size=False))
        chunks = [data[i:i + self.chunk] for i in range(0, len(data), self.chunk)]
        return [sum(len(c.compress(x)) for x in chunks) for c in self._compressors]

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        if not text or not self.samples or not (_ASCII_LETTER.search(text) or any(map(str.isalpha, text))):
            return UNKNOWN, 0.0, False
        sizes = self._sizes(text.encode().translate(_LOWER))
        best = sizes.index(min(sizes))
        others = sizes[:best] + sizes[best + 1:]
        score = 1 - sizes[best] / min(others) if others else 1.0
        return list(self.samples)[best], score, score >= self.margin


def language(text: Column, classifier: CompressionClassifier) -> Column:
    """Language, score and acceptance of a text column. Null, empty and letterless texts are ``und``."""

    @F.arrow_udf(RESULT)
    def classify(texts: pa.Array) -> pa.Array:
        found = [classifier.predict(x.as_py()) for x in texts]
        lang, score, accepted = zip(*found) if found else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(accepted, pa.bool_())],
            ["lang", "score", "accepted"],
        )

    return classify(text)


def document_languages(spark: SparkSession, base_dir: str, folds: int = 5) -> DataFrame:
    """The predicted language of every document, one fold of them held out of the learning."""
    ship_package(spark)
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == 0, F.lit(False))
    classifier = CompressionClassifier(language_samples(docs.where(~held_out)))
    return docs.select("doc_id", held_out.alias("held_out"), language(F.col("text"), classifier).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted"
    )
