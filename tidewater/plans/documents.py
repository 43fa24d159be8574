"""Text jobs over ``documents``: word counts and keyword line counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.text import count_lines_containing, lines, tokenize
from tidewater.operators.search import search, write_search_index
from tidewater.session import scratch_path
from tidewater.sources import files

# Keywords counted by default.
DEFAULT_KEYWORDS = ["the", "data", "license"]


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return files.table(spark, base_dir, "documents")


def document_lines(df: DataFrame) -> DataFrame:
    return df.select(F.explode(lines("text")).alias("line"))


def word_count(df: DataFrame, col: str) -> DataFrame:
    """Words of a text column split on single spaces, counted; partial counts per task first."""
    return (
        df.select(F.explode(tokenize(col)).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def document_word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return word_count(document_lines(documents(spark, base_dir)), "line")


def keyword_line_counts(spark: SparkSession, base_dir: str, keywords: list[str] | None = None) -> DataFrame:
    return count_lines_containing(document_lines(documents(spark, base_dir)), "line", keywords or DEFAULT_KEYWORDS)


def document_search(
    spark: SparkSession, base_dir: str, searches: Sequence[str] = ("worthless", "the license", "un des der"), k: int = 10
) -> DataFrame:
    """The ``k`` documents that answer each search best, from an index that is written first."""
    path = scratch_path(spark, "search-index")
    write_search_index(documents(spark, base_dir), path)
    return search(spark, path, searches, k).withColumnRenamed("doc", "doc_id")


_LINES = "(SELECT unnest(string_split(text, chr(10))) AS line FROM documents)"

# Reference SQL: word counts over all document lines.
DOCUMENT_WORD_COUNTS_SQL = (
    "SELECT word, count(*) AS count FROM (SELECT unnest(CASE WHEN regexp_full_match(line, ' +') THEN []::VARCHAR[] "
    f"ELSE string_split(rtrim(line, ' '), ' ') END) AS word FROM {_LINES}) GROUP BY word"
)

# Reference SQL: lines containing each default keyword.
KEYWORD_LINE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{k}' AS keyword, count(*) FILTER (WHERE contains(line, '{k}')) AS lines FROM {_LINES}"
    for k in DEFAULT_KEYWORDS
)
