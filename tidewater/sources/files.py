"""File sources and sinks: CSV, Parquet, Avro, text lines, folders and existing-target policies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.session import table_path

# Spark's built-in Avro file format, addressed by class name so no extra package is needed.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"

# What a reader takes an unquoted empty cell for. Nulls are written as unquoted empty cells and empty
# strings as "", and only a reader with a null marker of its own tells them apart.
CSV_NULL = "null-6f0c2b1e9d7a4c35b8e1f4a7d2c96053"


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One named Parquet table of a base folder."""
    return spark.read.parquet(table_path(base_dir, name))


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def all_string_schema(names: list[str]) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str | None = None,
    infer: bool = False,
    sep: str = ",",
    glob: str = "*",
) -> DataFrame:
    """Header CSV: all strings by default, so bad cells survive to be flagged.

    ``infer=True`` samples the files for types; an explicit ``schema`` wins over both. Of a folder only files
    whose name matches ``glob`` are read, each decompressed by its extension.
    """
    reader = (
        spark.read.option("header", True)
        .option("pathGlobFilter", glob)
        .option("sep", sep)
        .option("nullValue", CSV_NULL)
        .option("multiLine", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", infer).csv(path)


def write_csv(
    df: DataFrame, path: str, single_file: bool = False, mode: str = "errorifexists", compression: str = "none"
) -> str:
    """Header CSV that keeps empty strings apart from nulls; fails when the target exists."""
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode(mode)
        .option("header", True)
        .option("compression", compression)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return path


def csv_to_parquet(spark: SparkSession, src: str, dst: str, infer: bool = True) -> DataFrame:
    """Read a header CSV with inferred types and overwrite a Parquet table with it."""
    if src.rstrip("/") == dst.rstrip("/"):
        raise ValueError("source and target must differ")
    read_csv(spark, src, infer=infer).write.mode("overwrite").parquet(dst)
    return spark.read.parquet(dst)


def append_rows(df: DataFrame, path: str) -> None:
    """Append rows to a Parquet table, aligned by name to the stored schema when it exists."""
    spark = df.sparkSession
    if path_exists(spark, path):
        stored = spark.read.parquet(path).schema
        df = df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in stored.fields])
    df.write.mode("append").parquet(path)


def write_avro(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").format(AVRO_FORMAT).save(path)


def read_avro(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read.format(AVRO_FORMAT)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line, column ``value``; only a line feed ends a line."""
    return spark.read.text(path, lineSep="\n")


def write_lines(df: DataFrame, path: str, column: str | Column = "value", mode: str = "errorifexists") -> None:
    col = F.col(column) if isinstance(column, str) else column
    df.select(col.alias("value")).write.mode(mode).text(path, lineSep="\n")


def read_directory(spark: SparkSession, path: str, glob: str = "*") -> DataFrame:
    """Every file of a folder whose name matches ``glob``, with its name and size.

    Compressed files are decoded by extension through Hadoop codecs; one row per text line.
    """
    return (
        spark.read.option("pathGlobFilter", glob)
        .text(path)
        .select(
            F.col("_metadata.file_name").alias("file_name"),
            F.col("_metadata.file_size").alias("file_size"),
            "value",
        )
    )


# Names of plain and compressed CSV files.
CSV_FILES = "*.{csv,csv.gz,csv.bz2}"


def read_csv_folder(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The rows of every CSV file in a folder of mixed files, each with its ``file_name`` and stored ``file_size``.

    Plain, gzip and bzip2 files are read together; files of other types are skipped.
    """
    rows = read_csv(spark, path, schema=schema, glob=CSV_FILES)
    return rows.select(*[F.col(f"`{c}`") for c in rows.columns], "_metadata.file_name", "_metadata.file_size")


# Existing-target policies and the save mode each one uses.
WRITE_POLICIES = {
    "overwrite": "overwrite",
    "error": "errorifexists",
    "ignore": "ignore",
    "abort": "ignore",
    "append": "append",
}


def write_table(df: DataFrame, path: str, policy: str) -> bool:
    """Write a Parquet table under an existing-target policy.

    Returns True when the write went ahead. ``error`` raises when the target exists;
    ``ignore`` and ``abort`` leave an existing target untouched (``abort`` is the quiet stop).
    """
    if policy not in WRITE_POLICIES:
        raise ValueError(f"unknown policy {policy!r}; expected one of {sorted(WRITE_POLICIES)}")
    spark = df.sparkSession
    if policy in ("ignore", "abort") and path_exists(spark, path):
        return False
    df.write.mode(WRITE_POLICIES[policy]).parquet(path)
    return True


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def data_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the data files (not markers) in a written table folder."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isFile() and not name.startswith(("_", ".")):
            names.append(name)
    return sorted(names)


def compact(spark: SparkSession, src: str, dst: str, n_files: int) -> DataFrame | None:
    """Merge a Parquet table's part files into at most ``n_files`` files at ``dst``.

    The source is kept; the target is replaced. A missing source is a no-op (returns None). Each task
    copies its share straight from the stored files, which is far less to read than the same rows shuffled.
    """
    if src.rstrip("/") == dst.rstrip("/"):
        raise ValueError("source and target must differ")
    if not path_exists(spark, src):
        return None
    spark.read.parquet(src).coalesce(n_files).write.mode("overwrite").parquet(dst)
    return spark.read.parquet(dst)


def table_files(spark: SparkSession, base_dir: str, name: str) -> tuple[str, str]:
    """The folder that holds a table's files and the name pattern they match.

    The table may be one file or a folder of part files.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(base_dir, name))
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        return table_path(base_dir, name), "*"
    return base_dir, f"{name}.parquet"


def table_stream(spark: SparkSession, base_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """A named Parquet table of a base folder read as a file stream (new files become batches)."""
    reader = spark.readStream.schema(table(spark, base_dir, name).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    folder, pattern = table_files(spark, base_dir, name)
    return reader.option("pathGlobFilter", pattern).parquet(folder)
