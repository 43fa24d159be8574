"""Toxicity scores learned from confirmed toxic examples and unlabelled text.

Labels confirm toxic texts; everything else is unlabelled and may hold toxic texts too. The classifier
minimises the non-negative positive-unlabelled risk: the loss of unlabelled texts as negatives, less
the part that the toxic share among them (the class prior) explains, never below zero.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.arrays import LOWER, Fingerprints, slices, text_bytes, words
from tidewater.session import scratch_path, ship_package, table_path

FEATURES = 1 << 18
#: Bytes of a word's beginning that are a feature of their own, so inflected and joined words count.
STEMS = (5, 6, 7, 8)
#: Capitals become small and ASCII signs become spaces, so that "Word!!" is "word".
_PLAIN = np.array([c if c > 127 or chr(c).isalnum() else 0x20 for c in LOWER], np.uint8)


def text_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed words and word beginnings of each text, and the n + 1 offsets of the texts."""
    data, offsets = text_bytes(column)
    data = _PLAIN[data]
    start, end, first = words(data, offsets)
    marks = Fingerprints(data)
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    hashes, rows = [marks.of(start, end)], [row]
    for size in STEMS:
        longer = end - start > size
        hashes.append(marks.of(start[longer], start[longer] + size) + np.uint64(size))
        rows.append(row[longer])
    feature = np.concatenate(hashes) % np.uint64(FEATURES)
    both = np.unique(np.concatenate(rows).astype(np.uint64) * np.uint64(FEATURES) + feature)
    return (both % np.uint64(FEATURES)).astype(np.int32), np.searchsorted(both, np.arange(len(column) + 1, dtype=np.uint64) * np.uint64(FEATURES))


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate(([0.0], np.cumsum(values)))[offsets])


class ToxicityClassifier:
    """A linear classifier over distinct hashed words, trained by the non-negative PU risk."""

    def __init__(self, prior: float):
        self.prior = min(max(prior, 1e-4), 0.9)
        self.weights = np.zeros(FEATURES, np.float32)
        self.bias = float(np.log(self.prior / (1 - self.prior)))

    def fit(self, names: np.ndarray, feature: np.ndarray, size: np.ndarray, n: int, steps: int = 150, rate: float = 0.1, decay: float = 1e-3) -> ToxicityClassifier:
        """Learn the weights of the features ``names`` from texts of which the first ``n`` are toxic.

        ``feature`` lists each text's features in turn, by their place in ``names``; ``size`` says how many it has.
        """
        m = len(size) - n
        if not n or not m:
            return self
        offsets = np.concatenate(([0], np.cumsum(size)))
        toxic = np.arange(n + m) < n
        share = np.where(toxic, self.prior / n, 1 / m)
        w, b = np.zeros(len(names)), self.bias
        mean, square = np.zeros(len(names) + 1), np.zeros(len(names) + 1)
        for step in range(1, steps + 1):
            p = 1 / (1 + np.exp(-np.clip(_sums(w[feature], offsets) + b, -30, 30)))
            as_negative = -np.log1p(-p + 1e-12) * share
            if as_negative[~toxic].sum() >= as_negative[toxic].sum():
                slope = np.where(toxic, -share, p * share)
            else:  # the risk of the negatives fell below zero: undo what overfits them
                slope = np.where(toxic, p * share, -p * share)
            grad = np.append(np.bincount(feature, np.repeat(slope, size), len(names)) + decay * w, slope.sum())
            mean = 0.9 * mean + 0.1 * grad
            square = 0.99 * square + 0.01 * grad**2
            move = rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
            w, b = w - move[:-1], b - move[-1]
        self.weights[names], self.bias = w, float(b)
        return self

    def scores(self, column: pa.Array) -> np.ndarray:
        out = [np.zeros(0)]
        for part in slices([pa.record_batch([column], ["text"])]):
            feature, offsets = text_features(part.column("text"))
            out.append(1 / (1 + np.exp(-np.clip(_sums(self.weights[feature].astype(float), offsets) + self.bias, -30, 30))))
        return np.concatenate(out)


def telling_features(counts: np.ndarray, texts: np.ndarray, contrast: float = 4.0) -> np.ndarray:
    """Features whose share of toxic texts differs from that of unlabelled ones by ``contrast`` standard errors.

    The others would fit single texts. ``counts`` has a row for the toxic and one for the unlabelled ``texts``.
    """
    common = (counts.sum(axis=0) + 1) / (texts.sum() + 2)
    share = counts / np.maximum(texts, 1)[:, None]
    error = np.sqrt(common * (1 - common) * (1 / np.maximum(texts, 1)).sum())
    return np.flatnonzero(np.abs(share[0] - share[1]) >= contrast * error)


def _features(batches):
    for batch in slices(batches):
        feature, offsets = text_features(batch.column("text"))
        yield pa.record_batch([batch.column("toxic"), pa.ListArray.from_arrays(offsets.astype(np.int32), feature)], ["toxic", "feature"])


def _feature_counts(batches):
    counts = np.zeros((2, FEATURES), np.int64)
    for batch in batches:
        toxic = np.repeat(batch.column("toxic").to_numpy(zero_copy_only=False), batch.column("feature").value_lengths().to_numpy())
        feature = batch.column("feature").flatten().to_numpy()
        for row, chosen in enumerate((toxic, ~toxic)):
            counts[row] += np.bincount(feature[chosen], minlength=FEATURES)
    used = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch([pa.array(used), pa.array(counts[0, used]), pa.array(counts[1, used])], ["feature", "toxic", "other"])


def learn_toxicity(docs: DataFrame, labels: DataFrame, positives: int = 8_000, unlabelled: int = 16_000) -> ToxicityClassifier:
    """Fit on ``docs(doc_id, text)``, of which ``labels(doc_id, toxic)`` confirm some as toxic.

    At most ``positives`` confirmed and ``unlabelled`` other texts are used, chosen by a hash of their
    ids. The class prior is the toxic share of all labelled rows. Labels that are null, or without a
    document, are ignored; without any toxic label every text scores the prior.

    The tasks count how often each feature occurs; only those that tell toxic texts from others are then sent to the
    driver, a small part of any text however long it is.
    """
    spark = docs.sparkSession
    known = labels.where("doc_id is not null and toxic is not null").select("doc_id", "toxic")
    counts = known.agg(F.count("*"), F.coalesce(F.sum((F.col("toxic") == 1).cast("long")), F.lit(0))).first()
    total = docs.count()
    order = F.xxhash64("doc_id")
    confirmed = known.where("toxic = 1").select("doc_id").distinct().orderBy(order, "doc_id").limit(positives)
    rate = min(1.0, 0.9 * unlabelled / max(total, 1))
    toxic = docs.join(F.broadcast(confirmed), "doc_id", "left_semi").limit(positives).select("text", F.lit(True).alias("toxic"))
    others = docs.where(F.pmod(order, F.lit(1_000_003)) < F.lit(int(rate * 1_000_003) + 1)).limit(unlabelled).select("text", F.lit(False).alias("toxic"))
    path = scratch_path(spark, "toxicity-sample")
    for part in (toxic, others):
        part.repartition(spark.sparkContext.defaultParallelism).mapInArrow(_features, "toxic boolean, feature array<int>").write.mode("append").parquet(path)
    sample = spark.read.parquet(path)
    texts = dict(map(tuple, sample.groupBy("toxic").count().collect()))
    texts = np.array([texts.get(True, 0), texts.get(False, 0)])
    found = sample.mapInArrow(_feature_counts, "feature long, toxic long, other long").groupBy("feature").agg(F.sum("toxic"), F.sum("other")).toArrow()
    often = np.zeros((2, FEATURES), np.int64)
    often[:, found.column(0).to_numpy()] = found.column(1).to_numpy(), found.column(2).to_numpy()
    names = telling_features(often, texts)

    def telling(batches):
        place = np.full(FEATURES, -1, np.int32)
        place[names] = np.arange(len(names))
        for batch in batches:
            feature = place[batch.column("feature").flatten().to_numpy()]
            row = np.repeat(np.arange(batch.num_rows), batch.column("feature").value_lengths().to_numpy())[feature >= 0]
            edges = np.searchsorted(row, np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.record_batch([batch.column("toxic"), pa.ListArray.from_arrays(edges, feature[feature >= 0])], ["toxic", "feature"])

    held = sample.mapInArrow(telling, "toxic boolean, feature array<int>").orderBy(F.desc("toxic")).toArrow().column("feature").combine_chunks()
    classifier = ToxicityClassifier(counts[1] / counts[0] if counts[0] else 0.01)
    return classifier.fit(names, held.flatten().to_numpy(), held.value_lengths().to_numpy(), int(texts[0]))


def toxicity(text: Column, classifier: ToxicityClassifier) -> Column:
    """Probability that a text is toxic. Null and empty texts get that of a text without known words."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(classifier.scores(texts), pa.float64())

    return score(text)


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """``docs`` without those that labels confirm as toxic, or whose probability learnt from them reaches ``threshold``.

    Null and empty texts, rows without an id and repeated rows are judged like all others, each on its own. All
    columns stay as they are.
    """
    ship_package(docs.sparkSession)
    confirmed = labels.where("toxic = 1").select("doc_id").distinct()
    classifier = learn_toxicity(docs.select("doc_id", "text"), labels)
    left = docs.join(confirmed, "doc_id", "left_anti").select(*[f"`{c}`" for c in docs.columns])
    return left.where(toxicity(F.col("text"), classifier) < threshold)


def document_toxicity(spark: SparkSession, base_dir: str, folds: int = 4, threshold: float = 0.3) -> DataFrame:
    """The toxicity score of every document, one fold of them held out of the learning."""
    ship_package(spark)
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    labels = spark.read.parquet(table_path(base_dir, "labels"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == 2, F.lit(False))
    classifier = learn_toxicity(docs.where(~held_out).select("doc_id", "text"), labels.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), toxicity(F.col("text"), classifier).alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )
