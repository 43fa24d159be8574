"""Free-text search over a stored index of words, best matches first (BM25, Robertson and Zaragoza, 2009).

The index has a row per word and document, range-partitioned and sorted by word, so a search reads only
the parts that hold its words, and a word of most documents spreads over many files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# How soon repeated words stop adding to a score, and how much long documents are held back.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def search_words(text: str | Column) -> Column:
    """The longest runs of letters, marks and digits of a text, in small letters; none for null."""
    text = F.col(text) if isinstance(text, str) else text
    return F.transform(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}\p{Nd}]+"), F.lit(0)), F.lower)


def write_search_index(docs: DataFrame, path: str, key: str = "doc_id", text: str = "text") -> None:
    """Store the words of ``docs`` with their counts, and the number and mean length of documents that have any."""
    found = docs.select(F.col(key).alias("doc"), search_words(text).alias("words")).where("size(words) > 0")
    counts = found.select("doc", F.size("words").alias("length"), F.explode("words").alias("word")).groupBy("word", "doc", "length").agg(
        F.count(F.lit(1)).alias("times")
    )
    counts.repartitionByRange("word", "doc").sortWithinPartitions("word", "doc").write.parquet(f"{path}/words")
    found.agg(F.count(F.lit(1)).alias("documents"), F.avg(F.size("words")).alias("mean_length")).write.parquet(f"{path}/totals")


def search(spark: SparkSession, path: str, searches: Sequence[str], k: int = 10) -> DataFrame:
    """``search, rank, doc, score``: the ``k`` best documents that hold any word of each search.

    A search without words finds nothing, and one given twice is answered once. Equal scores are ranked by document.
    """
    asked = spark.createDataFrame([(s,) for s in dict.fromkeys(searches)], "search string")
    asked = asked.select("search", F.explode(F.array_distinct(search_words("search"))).alias("word"))
    wanted = [r.word for r in asked.select("word").distinct().collect()]
    totals = spark.read.parquet(f"{path}/totals").first()
    held = spark.read.parquet(f"{path}/words").where(F.col("word").isin(wanted))
    n, f = F.col("n"), F.col("times")
    rarity = F.log(1 + (F.lit(totals.documents) - n + 0.5) / (n + 0.5))
    weights = held.groupBy("word").agg(F.count(F.lit(1)).alias("n")).select("word", rarity.alias("rarity"))
    longer = 1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / F.lit(totals.mean_length)
    part = F.col("rarity") * (SATURATION + 1) * f / (f + SATURATION * longer)
    scores = held.join(F.broadcast(asked.join(weights, "word")), "word").groupBy("search", "doc").agg(F.sum(part).alias("score"))
    rank = F.row_number().over(Window.partitionBy("search").orderBy(F.desc("score"), "doc"))
    return scores.select("search", rank.alias("rank"), "doc", "score").where(F.col("rank") <= k)
