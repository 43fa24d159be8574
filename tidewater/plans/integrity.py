"""Integrity jobs over ``wide_records``: a very wide extract read as strings, ``Id`` then T1..T150.

The violation index is built once per run and written sorted by id; every question about invalid
cells (which ids, which pairs, which page) is then answered from the index, reading only ``id``
and one mask word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.cells import day_value
from tidewater.operators import integrity as ix
from tidewater.operators import paging
from tidewater.operators.correlation import column_correlations
from tidewater.session import scratch_path
from tidewater.sources.files import table, write_csv

WIDE = "wide_records"
ID = "Id"
WIDE_COLUMNS = [ID] + [f"T{i}" for i in range(1, 151)]
_NUMBER = r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
_BIT63 = "(-9223372036854775808)"


def wide_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw table with every cell as a string (no type inference)."""
    df = table(spark, base_dir, WIDE)
    return df.select([F.col(f"`{c}`").cast("string").alias(c) for c in df.columns])


def build_index(spark: SparkSession, wide: DataFrame, path: str | None = None):
    """Encode, store sorted by id, and reload the index with its layout."""
    path = path or scratch_path(spark, "violation-index")
    ix.save_index(ix.encode_mask(wide, ID, wide.columns), path)
    return ix.load_index(spark, path)


def column_index(spark: SparkSession, base_dir: str, column: str):
    """An index of one column, for questions about it alone: the scan reads that column and the id."""
    return build_index(spark, wide_records(spark, base_dir).select(*dict.fromkeys([ID, column])))


def wide_column_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    """How closely each two columns of the wide extract follow each other, to find columns that repeat others.

    Only cells that are numbers as a whole count; markers, dates, codes and nulls are missing.
    """
    wide = wide_records(spark, base_dir)

    def number(name: str):
        value = F.when(F.col(name).rlike(_NUMBER), F.col(name).try_cast("double"))
        return F.when(F.abs(value) < float("inf"), value).alias(name)

    return column_correlations(wide.select(*[number(c) for c in WIDE_COLUMNS[1:]]), WIDE_COLUMNS[1:])


def wide_column_profile(spark: SparkSession, base_dir: str, marker: str = "not_valid") -> DataFrame:
    """Per column: null, invalid and valid cells, different valid cells, and the type that they all fit.

    The type is bigint, double (digits with optional point and exponent), date (MM/dd/yyyy) or string,
    whichever fits first. Equal cells are counted together before their texts are looked at, and each
    column's row is there even if the table has none.
    """
    wide = wide_records(spark, base_dir)
    names = spark.createDataFrame(list(enumerate(wide.columns)), "position int, column string")
    cells = wide.select(F.posexplode(F.array(*[F.col(f"`{c}`") for c in wide.columns])).alias("position", "cell"))
    cell, n = F.col("cell"), F.col("n")
    valid = cell != marker
    fits = {
        "bigint": cell.rlike(r"^-?[0-9]+\z") & cell.try_cast("bigint").isNotNull(),
        "double": cell.rlike(_NUMBER),
        "date": day_value(cell, "MM/dd/yyyy").isNotNull(),
    }
    counted = cells.groupBy("position", "cell").agg(F.count(F.lit(1)).alias("n")).groupBy("position").agg(
        F.sum(F.when(cell.isNull(), n)).alias("nulls"),
        F.sum(F.when(~valid, n)).alias("invalid"),
        F.sum(F.when(valid, n)).alias("valid"),
        F.count_if(valid).alias("distinct_values"),
        F.coalesce(*[F.when(F.bool_and(F.when(valid, ok)), F.lit(name)) for name, ok in fits.items()]).alias("type"),
    )
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("nulls", "invalid", "valid", "distinct_values")]
    return names.join(counted, "position", "left").select(
        "column", "position", *counts, F.coalesce("type", F.lit("string")).alias("type")
    )


def integrity_index_build(spark: SparkSession, base_dir: str) -> DataFrame:
    index, _ = build_index(spark, wide_records(spark, base_dir))
    return index


def ids_invalid_in_column(spark: SparkSession, base_dir: str, column: str = "T63") -> DataFrame:
    index, layout = column_index(spark, base_dir, column)
    return ix.ids_invalid_in(index, column, layout)


def invalid_rows_pages(spark: SparkSession, base_dir: str, column: str = "T63", size: int = 1000) -> DataFrame:
    index, layout = column_index(spark, base_dir, column)
    return paging.page_numbers(ix.ids_invalid_in(index, column, layout), "id", size)


def invalid_rows_page(
    spark: SparkSession, base_dir: str, column: str = "T63", start: int | None = None, size: int = 100
) -> DataFrame:
    """One page of full rows invalid in ``column``: page the index first, then fetch the rows."""
    wide = wide_records(spark, base_dir)
    index, layout = column_index(spark, base_dir, column)
    ids = paging.keyset_page(ix.ids_invalid_in(index, column, layout), "id", start, size)
    rows = wide.withColumn("__key", F.col(ID).cast("long"))
    page = paging.fetch_page(rows, ids.withColumnRenamed("id", "__key"), "__key")
    return page.orderBy("__key").select(*wide.columns)


def invalid_cell_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    index, layout = build_index(spark, wide_records(spark, base_dir))
    return ix.decode_pairs(index, layout)


def wide_mask_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per distinct violation mask of wide_records, with the names of the columns it flags.

    The index is grouped by its words (partial counts per task); names are decoded once per
    distinct mask after the aggregation, not per row.
    """
    index, layout = build_index(spark, wide_records(spark, base_dir))
    words = [f"mask_{k}" for k in range(len(layout))]
    counts = index.groupBy(*words).agg(F.count(F.lit(1)).alias("rows"))
    names = []
    for k, cols in enumerate(layout):
        for b, name in enumerate(cols):
            names.append(F.when(ix.bit_is_set(F.col(f"mask_{k}"), b), F.lit(name)))
    return counts.select(*words, F.array_compact(F.array(*names)).alias("columns"), "rows")


def wide_invalid_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    wide = wide_records(spark, base_dir)
    invalid = ix.invalid_columns(wide, wide.columns)
    return wide.select(F.col(ID).cast("long").alias("id"), invalid.alias("invalid")).select(
        "id", "invalid", F.size("invalid").alias("n_invalid")
    )


def invalid_counts_by_column(spark: SparkSession, base_dir: str) -> DataFrame:
    wide = wide_records(spark, base_dir)
    return ix.invalid_counts(wide, wide.columns)


def wide_csv_to_parquet(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land wide_records as header CSV, then convert it to Parquet with inferred types."""
    csv_dir = scratch_path(spark, "wide-csv")
    write_csv(wide_records(spark, base_dir), csv_dir)
    from tidewater.sources.files import csv_to_parquet

    return csv_to_parquet(spark, csv_dir, scratch_path(spark, "wide-parquet"), infer=True)


def wide_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store every non-null cell under its row key, then read the cells back."""
    from tidewater.operators.keyed import rows_to_cells, write_cells, read_cells

    wide = wide_records(spark, base_dir)
    cells = rows_to_cells(wide, ID, [c for c in wide.columns if c != ID])
    path = scratch_path(spark, "wide-cells")
    write_cells(cells, path)
    everything = read_cells(spark, path)
    first = everything.agg(F.min("id")).collect()[0][0]
    if first is not None:
        one = {r["name"]: r["value"] for r in read_cells(spark, path, row_key=first).collect()}
        by_name = read_cells(spark, path, row_key=first, names=sorted(one)[:3]).collect()
        if any(one[r["name"]] != r["value"] for r in by_name):
            raise ValueError(f"cells of row {first} read by name differ from the full row")
    return everything


def _word_sql(k: int) -> str:
    names = WIDE_COLUMNS[64 * k : 64 * k + 64]
    parts = []
    for b, name in enumerate(names):
        value = _BIT63 if b == 63 else str(1 << b)
        parts.append(f"(CASE WHEN \"{name}\" = 'not_valid' THEN {value}::BIGINT ELSE 0::BIGINT END)")
    return " | ".join(parts)


# Reference SQL: the index words straight from the cells, one row per row with an invalid cell.
INDEX_SQL = (
    "SELECT id, mask_0, mask_1, mask_2 FROM (SELECT CAST(\"Id\" AS BIGINT) AS id, "
    + ", ".join(f"({_word_sql(k)}) AS mask_{k}" for k in range(3))
    + " FROM wide_records) WHERE mask_0 <> 0 OR mask_1 <> 0 OR mask_2 <> 0"
)

# Reference SQL: ids invalid in T63, straight from the cells.
IDS_INVALID_IN_T63_SQL = (
    "SELECT CAST(\"Id\" AS BIGINT) AS id FROM wide_records WHERE \"T63\" = 'not_valid' ORDER BY id"
)

# Reference SQL: pages of 1,000 over the ids invalid in T63.
INVALID_ROWS_PAGES_SQL = (
    "SELECT id, CAST((row_number() OVER (ORDER BY id) - 1) // 1000 AS BIGINT) AS page FROM "
    "(SELECT CAST(\"Id\" AS BIGINT) AS id FROM wide_records WHERE \"T63\" = 'not_valid')"
)

# Reference SQL: one (column, id) pair per cell equal to the marker.
INVALID_CELL_PAIRS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", CAST(\"Id\" AS BIGINT) AS id FROM wide_records WHERE \"{c}\" = 'not_valid'"
    for c in WIDE_COLUMNS
)

# Reference SQL: invalid column names per row in table order, and their number.
WIDE_INVALID_COLUMNS_SQL = (
    "SELECT id, invalid, CAST(len(invalid) AS INTEGER) AS n_invalid FROM (SELECT CAST(\"Id\" AS BIGINT) AS id, "
    "list_filter(["
    + ", ".join(f"CASE WHEN \"{c}\" = 'not_valid' THEN '{c}' END" for c in WIDE_COLUMNS)
    + "], lambda x: x IS NOT NULL) AS invalid FROM wide_records)"
)

# Reference SQL: invalid cells per column, every column listed.
INVALID_COUNTS_BY_COLUMN_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", {i} AS position, CAST(count(*) FILTER (WHERE \"{c}\" = 'not_valid') AS BIGINT) AS invalid_rows FROM wide_records"
    for i, c in enumerate(WIDE_COLUMNS)
)

# Reference SQL: every non-null cell of T1..T150 under its row key.
WIDE_CELLS_SQL = " UNION ALL ".join(
    f"SELECT \"Id\" AS id, '{c}' AS name, \"{c}\" AS value FROM wide_records WHERE \"{c}\" IS NOT NULL"
    for c in WIDE_COLUMNS[1:]
)

# Reference SQL: the first 100 full rows invalid in T63, straight from the cells.
INVALID_ROWS_PAGE_SQL = (
    "SELECT * FROM wide_records WHERE \"T63\" = 'not_valid' ORDER BY CAST(\"Id\" AS BIGINT) LIMIT 100"
)

# Reference SQL: rows per distinct mask with the flagged column names.
WIDE_MASK_COUNTS_SQL = (
    "SELECT mask_0, mask_1, mask_2, columns, count(*) AS rows FROM (SELECT "
    + ", ".join(f"({_word_sql(k)}) AS mask_{k}" for k in range(3))
    + ", list_filter(["
    + ", ".join(f"CASE WHEN \"{c}\" = 'not_valid' THEN '{c}' END" for c in WIDE_COLUMNS)
    + "], lambda x: x IS NOT NULL) AS columns FROM wide_records) "
    "WHERE mask_0 <> 0 OR mask_1 <> 0 OR mask_2 <> 0 GROUP BY ALL"
)

# Reference SQL: counts and type of every column.
WIDE_COLUMN_PROFILE_SQL = (
    "WITH c AS (SELECT name, cell FROM wide_records UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))), "
    "v AS (SELECT *, CASE WHEN cell <> 'not_valid' THEN cell END AS ok FROM c) "
    "SELECT name AS column, CAST(p.column_index - 1 AS INTEGER) AS position, count(*) - count(cell) AS nulls, "
    "count(cell) - count(ok) AS invalid, count(ok) AS valid, count(DISTINCT ok) AS distinct_values, "
    "CASE WHEN bool_and(regexp_full_match(ok, '-?[0-9]+') AND TRY_CAST(ok AS BIGINT) IS NOT NULL) FILTER (ok IS NOT NULL) THEN 'bigint' "
    "WHEN bool_and(regexp_full_match(ok, '-?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?')) FILTER (ok IS NOT NULL) THEN 'double' "
    "WHEN bool_and(regexp_full_match(ok, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND try_strptime(ok, '%m/%d/%Y') IS NOT NULL) FILTER (ok IS NOT NULL) THEN 'date' "
    "ELSE 'string' END AS type FROM v JOIN duckdb_columns() p ON p.table_name = 'wide_records' AND p.column_name = v.name "
    "GROUP BY ALL"
)
