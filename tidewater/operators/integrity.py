"""Data-integrity operators: flag invalid cells of wide tables and keep them in bitmask indexes.

A table with ``n`` columns gets ``ceil(n / 64)`` long words. Column ``i`` (counted from 0 in table
order) is bit ``i % 64`` of word ``i // 64``. Words are combined with bitwise OR, never addition,
so a repeated rule can never carry into a neighbouring column. Bit 63 makes a word negative, so
tests are always ``word & bit != 0``, never ``> 0``.

The index is an ordinary Parquet table ``id, mask_0 .. mask_k`` holding only rows with at least
one set bit, sorted by id; each word's column names travel in the field metadata, so the layout is
reloaded with the index and no side file can drift from it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The text a bad cell holds.
INVALID_MARKER = "not_valid"

WORD_BITS = 64
LAYOUT_KEY = "tidewater.mask_layout"


def marker_rule(marker: str = INVALID_MARKER) -> Callable[[Column], Column]:
    """Rule: a cell is invalid when it equals ``marker`` exactly; null is valid."""

    def rule(c: Column) -> Column:
        return c == F.lit(marker)

    rule.marker = marker
    return rule


def _quote_name(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_text(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _marker_of(rules):
    """The marker text when every column uses the plain marker rule, else None."""
    return getattr(rules, "marker", None) if callable(rules) else None


def _balanced_sql(op: str, parts: list[str]) -> str:
    while len(parts) > 1:
        nxt = [f"({parts[i]} {op} {parts[i + 1]})" for i in range(0, len(parts) - 1, 2)]
        if len(parts) % 2:
            nxt.append(parts[-1])
        parts = nxt
    return parts[0]


def _bit_value(bit: int) -> int:
    """The signed 64-bit value of one bit (bit 63 is the sign bit)."""
    v = 1 << bit
    return v - (1 << 64) if bit == 63 else v


def _balanced(op: Callable[[Column, Column], Column], cols: list[Column]) -> Column:
    """Combine columns pairwise so a 1,900-column table gives a shallow expression tree."""
    while len(cols) > 1:
        nxt = [op(cols[i], cols[i + 1]) for i in range(0, len(cols) - 1, 2)]
        if len(cols) % 2:
            nxt.append(cols[-1])
        cols = nxt
    return cols[0]


def mask_layout(columns: Sequence[str]) -> list[list[str]]:
    """Column names per word: word k holds columns 64k .. 64k+63."""
    return [list(columns[i : i + WORD_BITS]) for i in range(0, len(columns), WORD_BITS)]


def _rule_for(rules, name: str):
    if callable(rules):
        return rules
    return rules.get(name)


def mask_words(df: DataFrame, columns: Sequence[str], rules=None) -> list[Column]:
    """One long Column per word; bit set where the column's rule fails.

    ``rules`` is one callable for all columns or a dict from column name to callable
    (columns without a rule are never flagged). A null rule result counts as valid.
    """
    rules = rules if rules is not None else marker_rule()
    marker = _marker_of(rules)
    if marker is not None:
        # One SQL expression per word: wide tables stay cheap to plan (no call per column).
        return [
            F.expr(
                _balanced_sql(
                    "|",
                    [
                        f"CASE WHEN {_quote_name(name)} = {_quote_text(marker)} THEN shiftleft(1L, {b}) ELSE 0L END"
                        for b, name in enumerate(names)
                    ],
                )
            ).alias(f"mask_{k}")
            for k, names in enumerate(mask_layout(columns))
        ]
    words = []
    for k, names in enumerate(mask_layout(columns)):
        parts = []
        for b, name in enumerate(names):
            rule = _rule_for(rules, name)
            if rule is None:
                continue
            parts.append(
                F.when(rule(F.col(f"`{name}`")), F.lit(_bit_value(b)).cast("long")).otherwise(
                    F.lit(0).cast("long")
                )
            )
        word = _balanced(lambda a, c: a.bitwiseOR(c), parts) if parts else F.lit(0).cast("long")
        words.append(word.alias(f"mask_{k}"))
    return words


def _with_layout(col: Column, k: int, names: list[str]) -> Column:
    return col.alias(
        f"mask_{k}", metadata={LAYOUT_KEY: {"word": k, "columns": names, "bits": list(range(len(names)))}}
    )


def layout_words(df: DataFrame, columns: Sequence[str], rules=None) -> list[Column]:
    """The mask words of ``columns``, each with its layout in the field metadata."""
    words = zip(mask_words(df, columns, rules), mask_layout(columns))
    return [_with_layout(word, k, names) for k, (word, names) in enumerate(words)]


def any_invalid(index: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Index rows with a set bit in any of ``columns``, by default in any at all."""
    if columns is None:
        return ids_with_violations(index)
    layout = index_layout(index)
    bits = [bit_is_set(F.col(f"mask_{k}"), b) for k, b in (locate(layout, c) for c in columns)]
    return index.where(_balanced(lambda a, c: a | c, bits))


def encode_mask(
    df: DataFrame,
    id_col: str,
    columns: Sequence[str] | None = None,
    rules=None,
    keep_clean: bool = False,
) -> DataFrame:
    """Violation bitmask per row: ``id, mask_0 .. mask_k`` with the layout in field metadata.

    ``columns`` defaults to all columns in table order (the id column included, as bit 0).
    Rows with no set bit are dropped unless ``keep_clean``. Everything is one ``select``.
    """
    columns = list(columns) if columns is not None else df.columns
    layout = mask_layout(columns)
    words = mask_words(df, columns, rules)
    masked = df.select(F.col(f"`{id_col}`").cast("long").alias("id"), *words)
    if not keep_clean:
        masked = masked.where(_balanced(lambda a, c: a | c, [F.col(f"mask_{k}") != 0 for k in range(len(layout))]))
    return masked.select(
        "id", *[_with_layout(F.col(f"mask_{k}"), k, names) for k, names in enumerate(layout)]
    )


def save_index(masks: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Store a mask index as Parquet sorted by id (range-partitioned, so row groups skip well)."""
    masks.repartitionByRange("id").sortWithinPartitions("id").write.mode(mode).parquet(path)


def load_index(spark: SparkSession, path: str) -> tuple[DataFrame, list[list[str]]]:
    """Reload a mask index and its layout from the field metadata."""
    index = spark.read.parquet(path)
    return index, index_layout(index)


def index_layout(index: DataFrame) -> list[list[str]]:
    words = []
    for field in index.schema.fields:
        meta = field.metadata.get(LAYOUT_KEY)
        if meta is not None:
            words.append((meta["word"], list(meta["columns"])))
    if not words:
        raise ValueError("the DataFrame carries no mask layout")
    return [names for _, names in sorted(words)]


def locate(layout: list[list[str]], column: str) -> tuple[int, int]:
    """(word, bit) of a column in a layout; a clear error for unknown names."""
    for k, names in enumerate(layout):
        if column in names:
            return k, names.index(column)
    raise KeyError(f"column {column!r} is not in the mask layout")


def bit_is_set(word: Column, bit: int) -> Column:
    return word.bitwiseAND(F.lit(_bit_value(bit)).cast("long")) != 0


def ids_invalid_in(index: DataFrame, column: str, layout: list[list[str]] | None = None) -> DataFrame:
    """Ids whose bit for ``column`` is set (the sign bit included), ascending."""
    layout = layout or index_layout(index)
    k, b = locate(layout, column)
    return index.where(bit_is_set(F.col(f"mask_{k}"), b)).select("id").orderBy("id")


def ids_with_violations(index: DataFrame) -> DataFrame:
    """Rows with any set bit in any word."""
    words = [c for c in index.columns if c.startswith("mask_")]
    return index.where(_balanced(lambda a, c: a | c, [F.col(w) != 0 for w in words]))


def decode_pairs(index: DataFrame, layout: list[list[str]] | None = None) -> DataFrame:
    """One ``(column, id)`` row per set bit: the long form of the index.

    Each row's set bits become an array of column names in one generated expression, exploded in
    the same projection; no per-column scan is repeated.
    """
    layout = layout or index_layout(index)
    names_set = [
        f"CASE WHEN (mask_{k} & shiftleft(1L, {b})) <> 0 THEN {_quote_text(name)} END"
        for k, names in enumerate(layout)
        for b, name in enumerate(names)
    ]
    names = F.expr(f"array_compact(array({', '.join(names_set)}))")
    return index.select(F.explode(names).alias("column"), F.col("id"))


def invalid_columns(df: DataFrame, columns: Sequence[str] | None = None, rules=None) -> Column:
    """Array of the failing column names in column order; an empty array for a clean row."""
    columns = list(columns) if columns is not None else df.columns
    rules = rules if rules is not None else marker_rule()
    marker = _marker_of(rules)
    if marker is not None and columns:
        cases = ", ".join(
            f"CASE WHEN {_quote_name(n)} = {_quote_text(marker)} THEN {_quote_text(n)} END" for n in columns
        )
        return F.expr(f"array_compact(array({cases}))")
    flagged = []
    for name in columns:
        rule = _rule_for(rules, name)
        if rule is not None:
            flagged.append(F.when(rule(F.col(f"`{name}`")), F.lit(name)))
    if not flagged:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*flagged))


def first_violation(rules: Sequence[tuple[str, Column]]) -> Column:
    """Name of the first failing rule in order, null when all pass."""
    return F.coalesce(*[F.when(cond, F.lit(name)) for name, cond in rules])


def mask_value(columns: Sequence[str], rules=None) -> Column:
    """A single long ``sum(2^i)`` over invalid columns; for tables of at most 63 columns."""
    if len(columns) > 63:
        raise ValueError("a single mask value holds at most 63 columns; use encode_mask")
    rules = rules if rules is not None else marker_rule()
    parts = []
    for i, name in enumerate(columns):
        rule = _rule_for(rules, name)
        if rule is not None:
            parts.append(F.when(rule(F.col(f"`{name}`")), F.lit(1 << i).cast("long")).otherwise(F.lit(0).cast("long")))
    return _balanced(lambda a, c: a.bitwiseOR(c), parts)


def invalid_counts(df: DataFrame, columns: Sequence[str] | None = None, rules=None) -> DataFrame:
    """Invalid cells per column, all columns listed (0 when none), in one aggregate pass.

    The counts are computed as one row of ``count_if`` per column, then unpivoted, so the scan and
    the partial aggregation happen once however wide the table is.
    """
    columns = list(columns) if columns is not None else df.columns
    rules = rules if rules is not None else marker_rule()
    marker = _marker_of(rules)
    if marker is not None:
        wide = df.selectExpr(
            *[f"count_if({_quote_name(name)} = {_quote_text(marker)}) AS c{i}" for i, name in enumerate(columns)]
        )
    else:
        aggs = []
        for i, name in enumerate(columns):
            rule = _rule_for(rules, name)
            cond = rule(F.col(f"`{name}`")) if rule is not None else F.lit(False)
            aggs.append(F.count_if(F.coalesce(cond, F.lit(False))).alias(f"c{i}"))
        wide = df.agg(*aggs)
    entries = ", ".join(
        f"named_struct('column', {_quote_text(name)}, 'position', {i}, 'invalid_rows', c{i})"
        for i, name in enumerate(columns)
    )
    return wide.select(F.expr(f"inline(array({entries}))"))
