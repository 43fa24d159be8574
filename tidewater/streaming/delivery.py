"""Delivery jobs: relay landed files, route messages, fan out to several sinks.

Each uses ``foreachBatch`` with output keyed by the batch id or by the source file, so a batch that
is retried after a failure rewrites the same output instead of delivering twice; the checkpoint
records which files and batches are done.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import file_uri, ship_package, stream_partitions

# The fixed schema of Spark's binary-file source.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def _copy_files(paths: DataFrame, source: str, target: str) -> None:
    """Copy files from below ``source`` to the same place below ``target``, piece by piece, in the tasks."""

    def copy(batches):
        import shutil

        import pyarrow as pa
        import pyarrow.fs as pafs

        source_fs, source_root = pafs.FileSystem.from_uri(source)
        target_fs, target_root = pafs.FileSystem.from_uri(target)
        for b in batches:
            names = [p.partition(f"{source_root}/")[2] for p in b.column("path").to_pylist()]
            for name in names:
                target_fs.create_dir(f"{target_root}/{name}".rpartition("/")[0], recursive=True)
                with source_fs.open_input_stream(f"{source_root}/{name}") as read:
                    with target_fs.open_output_stream(f"{target_root}/{name}") as write:
                        shutil.copyfileobj(read, write, 1 << 20)
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string())], names=["relayed"])

    ship_package(paths.sparkSession)
    paths.mapInArrow(copy, "relayed string").write.mode("overwrite").format("noop").save()


def relay_files(
    spark: SparkSession, source: str, target: str, checkpoint: str, pattern: str = "*", files_per_trigger: int = 1000
):
    """Poll ``source`` and pass each new file whose name matches, unchanged, to ``target`` exactly once.

    Files keep their place below the folder, so equal names in different subfolders stay apart.
    """
    stream = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("pathGlobFilter", pattern)
        .option("maxFilesPerTrigger", files_per_trigger)
        .load(source)
        .select("path")
    )
    source_uri, target_uri = file_uri(spark, source).rstrip("/"), file_uri(spark, target).rstrip("/")
    with stream_partitions(spark):
        query = (
            stream.writeStream.foreachBatch(lambda batch, _id: _copy_files(batch, source_uri, target_uri))
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    return query


def route(records: DataFrame, routes: DataFrame, key: str = "topic") -> DataFrame:
    """Messages joined to their destination in a route table."""
    return records.join(routes, key, "inner")
