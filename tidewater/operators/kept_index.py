"""A violation index that stays beside a folder of landed files and grows with it.

Each run indexes the files that have landed since the last one and leaves the rest alone. Looking rows up goes
through the index first, so files without a hit are never opened.
"""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators.integrity import any_invalid, layout_words
from tidewater.operators.paging import filter_by_ids
from tidewater.streaming.jobs import FILES_PER_TRIGGER, read_batches, write_batches


def update_index(spark: SparkSession, landed: str, index: str, schema: T.StructType, keys: Sequence[str], columns: Sequence[str]) -> None:
    """Add the Parquet files below ``landed`` that are new since the last run to the index at ``index``.

    The index has a row per line with an invalid cell among ``columns``: its file, its ``keys`` and its mask. Which
    files it covers is kept in its checkpoint, so a run without new files changes nothing.
    """
    rows = spark.readStream.schema(schema).option("maxFilesPerTrigger", FILES_PER_TRIGGER).option("recursiveFileLookup", True).parquet(landed)
    masks = rows.select(F.col("_metadata.file_path").alias("file"), *keys, *layout_words(rows, columns))
    write_batches(masks, f"{index}/entries", f"{index}/checkpoint", transform=lambda batch, _id: any_invalid(batch))


def indexed_rows(spark: SparkSession, index: str, schema: T.StructType, keys: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """The rows with an invalid cell in any of ``columns`` (default: all indexed ones), one per ``keys``.

    Only files in which the index has such a row are read; the driver holds their names.
    """
    hits = any_invalid(read_batches(spark, f"{index}/entries"), columns)
    files = [unquote(r[0]) for r in hits.select("file").distinct().toLocalIterator()]
    if not files:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(*files)
    return filter_by_ids(rows, hits.select(*keys), list(keys)).dropDuplicates(list(keys)).select(*schema.names)
