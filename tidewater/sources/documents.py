"""Searchable document export: one JSON document per row plus a field mapping from the schema.

The mapping follows the schema: integer and long columns are ``long``, timestamps ``date`` and all
other columns ``text``; only the listed fields are indexed, and each must exist. Documents are
newline-delimited JSON keyed by the id column, ready for a bulk indexer; nulls are absent fields.
Timestamps keep microseconds.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def field_mapping(schema: T.StructType, searchable: list[str]) -> dict:
    names = [f.name for f in schema.fields]
    unknown = [s for s in searchable if s not in names]
    if unknown:
        raise ValueError(f"searchable fields not in the schema: {unknown}")
    props = {}
    for f in schema.fields:
        if isinstance(f.dataType, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
            kind = "long"
        elif isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            kind = "date"
        else:
            kind = "text"
        props[f.name] = {"type": kind, "index": f.name in searchable}
    return {"properties": props}


def export_documents(df: DataFrame, path: str, id_col: str, searchable: list[str]) -> dict:
    """Write ``path/mapping`` (one JSON object) and ``path/documents`` (NDJSON keyed by id)."""
    spark = df.sparkSession
    mapping = field_mapping(df.schema, searchable)
    spark.createDataFrame([(json.dumps(mapping, sort_keys=True),)], "value string").coalesce(1).write.mode(
        "errorifexists"
    ).text(f"{path}/mapping")
    docs = df.select(
        F.col(id_col).cast("string").alias("_id"),
        F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"timestampFormat": TIMESTAMP_FORMAT}).alias("_source"),
    )
    docs.write.mode("errorifexists").json(f"{path}/documents")
    return mapping


def read_documents(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Documents read back into the given schema, one row per document."""
    raw = spark.read.schema("_id string, _source string").json(f"{path}/documents")
    parsed = raw.select(F.from_json("_source", schema, {"timestampFormat": TIMESTAMP_FORMAT}).alias("d"))
    return parsed.select("d.*")


def read_mapping(spark: SparkSession, path: str) -> dict:
    return json.loads(spark.read.text(f"{path}/mapping").first()["value"])
