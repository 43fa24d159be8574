"""Topic records: ``topic, partition, offset, key, value, timestamp``.

A message broker connector is not part of this build, so topics are tables with the broker's
record shape. ``write_topic`` projects any DataFrame to that shape and ``read_topic`` reads it;
``topic_stream`` reads a topic table as a stream, and the same code runs unchanged on Spark's
``kafka`` source, whose columns match. A redelivered record has the same (topic, partition,
offset) as the first delivery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.sources.files import path_exists

RECORD_KEY = ["topic", "partition", "offset"]

TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("key", T.StringType(), True),
        T.StructField("value", T.StringType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
    ]
)


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset): redeliveries collapse."""
    return records.dropDuplicates(RECORD_KEY)


def write_topic(df: DataFrame, path: str, topic: str, key: Column, value: Column, partitions: int | None = None) -> None:
    """Append rows to a topic table as keyed string records.

    A record's partition is a hash of its key, so one key's records stay in order in one
    partition. Offsets are unique and increasing (possibly gappy, as in a compacted topic):
    the table's next free offset plus a per-task increasing id, so no shuffle or window is needed.
    """
    spark = df.sparkSession
    n = partitions or spark.sparkContext.defaultParallelism
    base = 0
    if path_exists(spark, path):
        last = spark.read.parquet(path).agg(F.max("offset")).collect()[0][0]
        base = 0 if last is None else int(last) + 1
    out = df.select(
        F.lit(topic).alias("topic"),
        F.pmod(F.xxhash64(F.coalesce(key.cast("string"), F.lit(""))), F.lit(n)).cast("int").alias("partition"),
        (F.lit(base).cast("long") + F.monotonically_increasing_id()).alias("offset"),
        key.cast("string").alias("key"),
        value.cast("string").alias("value"),
        F.current_timestamp().alias("timestamp"),
    )
    out.write.mode("append").partitionBy("topic").parquet(path)


def read_topic(spark: SparkSession, path: str, topic: str | None = None) -> DataFrame:
    df = spark.read.schema(TOPIC_SCHEMA).parquet(path)
    if topic is not None:
        df = df.where(F.col("topic") == topic)
    return df.select(*[f.name for f in TOPIC_SCHEMA.fields])


def topic_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """A topic table read as a stream of records, from the earliest file on."""
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)
