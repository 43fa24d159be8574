"""Exact duplicates by a digest index that is kept between deliveries.

The index is a Parquet table of text digests, bucketed and sorted by digest, with one folder per
delivery. New texts are found by a sort-merge anti-join of a delivery's digests with those of all other
deliveries and then appended, so old texts are never read again. Each digest is one row on both sides of
that join, however often its text occurs.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import scratch_path, table_path
from tidewater.sources.files import path_exists


def normalised(text: Column) -> Column:
    """A text with every run of white space as one space; null as the empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _quoted(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def open_index(spark: SparkSession, path: str, buckets: int | None = None) -> str:
    """The name of the table over the index at ``path``, which is made there if there is none.

    A new index has ``buckets`` buckets, or as many as the session has shuffle partitions; deliveries of
    a session with that many partitions meet it without moving the index. Their number is kept beside it.
    """
    about = f"{path}/about"
    if not path_exists(spark, about):
        buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        spark.createDataFrame([(buckets,)], "buckets int").coalesce(1).write.parquet(about)
    buckets = spark.read.parquet(about).first()[0]
    name = "digest_index_" + hashlib.sha256(path.encode()).hexdigest()[:16]
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} (digest BINARY, keep_id BIGINT, delivery STRING) USING parquet "
        f"PARTITIONED BY (delivery) CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION {_quoted(path + '/entries')}"
    )
    if path_exists(spark, f"{path}/entries"):
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    return name


def add_digests(digests: DataFrame, path: str, delivery: str) -> DataFrame:
    """Add a delivery's ``digest`` and ``id`` rows to the index; returns its new digests and their ``keep_id``.

    ``keep_id`` is the smallest id with that digest in the delivery, null if all are null. A delivery that
    is added again, after a failure say, replaces its own entries and has the same result.
    """
    spark = digests.sparkSession
    name = open_index(spark, path)
    buckets = spark.read.parquet(f"{path}/about").first()[0]
    entries = spark.table(name)
    firsts = digests.groupBy("digest").agg(F.min("id").alias("keep_id"))
    fresh = firsts.join(entries.where(F.col("delivery") != delivery).select("digest").hint("merge"), "digest", "left_anti")
    # Written aside first: a table can't be replaced in part while it is read.
    aside = scratch_path(spark, "new-digests")
    fresh.write.parquet(aside)
    fresh = spark.read.parquet(aside)
    spark.sql(
        f"INSERT OVERWRITE TABLE {name} PARTITION (delivery = {_quoted(delivery)}) SELECT digest, keep_id FROM {{placed}}",
        placed=fresh.repartition(buckets, "digest"),
    )
    return fresh


def drop_copies(docs: DataFrame, path: str, delivery: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of a delivery whose text is new: neither in an earlier delivery nor in a row that stays.

    Texts are equal when they are once each run of white space is one space; null equals the empty text. Of
    equal texts one row stays, that with the smallest id (rows without an id last, and any one of rows
    with the same id). All columns are kept as they are, whatever their names; an empty table stays empty.
    """
    spark = docs.sparkSession
    stored = scratch_path(spark, "delivery")
    quoted = lambda c: F.col("`" + c.replace("`", "``") + "`")
    docs.select(
        F.struct(*[quoted(c) for c in docs.columns]).alias("row"),
        quoted(id_column).cast("long").alias("id"),
        F.unhex(F.sha2(normalised(quoted(text_column)), 256)).alias("digest"),
        F.monotonically_increasing_id().alias("place"),
    ).write.parquet(stored)
    rows = spark.read.parquet(stored)
    fresh = add_digests(rows.select("digest", "id"), path, delivery).select("digest")
    firsts = rows.groupBy("digest").agg(F.min(F.struct(F.col("id").isNull(), "id", "place")).alias("first"))
    stay = firsts.join(fresh, "digest", "left_semi").select(F.col("first.place").alias("place"))
    return rows.join(stay, "place", "left_semi").select("row.*")


def text_groups(docs: DataFrame, path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document with the group of documents that have its text: ``doc_id, keep_id, group_size, kept, text_sha256``.

    The documents go through the index at ``path`` in two deliveries, the smaller half of the ids first, so
    the row that stays is the one with the smallest id. ``kept`` marks it.
    """
    spark = docs.sparkSession
    stored = scratch_path(spark, "text-digests")
    digest = F.unhex(F.sha2(normalised(F.col(text_column)), 256)).alias("digest")
    docs.select(F.col(id_column).cast("long").alias("id"), digest).write.parquet(stored)
    rows = spark.read.parquet(stored)
    middle = rows.agg(F.percentile_approx("id", 0.5)).first()[0]
    older = F.coalesce(F.col("id") <= F.lit(middle).cast("long"), F.lit(False))
    for delivery, part in (("older", rows.where(older)), ("newer", rows.where(~older))):
        add_digests(part, path, delivery)
    sizes = rows.groupBy("digest").agg(F.count(F.lit(1)).alias("group_size"))
    groups = scratch_path(spark, "text-groups")
    sizes.join(spark.table(open_index(spark, path)).select("digest", "keep_id"), "digest").write.parquet(groups)
    # Read from storage, so that both sides are shuffled and Spark can split a text that many rows have.
    return rows.join(spark.read.parquet(groups), "digest").select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def document_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of equal texts of every document."""
    return text_groups(spark.read.parquet(table_path(base_dir, "documents")), scratch_path(spark, "digest-index"))
