"""Edit-feed lines: parse, classify and render.

A feed line looks like ``[[title]] flags url * user * (+bytes) summary``. The pattern below is
searched anywhere in the message with greedy groups (Java regex, as Spark uses); a line parses
only when it matches and its byte change is a 32-bit integer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The edit-line pattern: title, flags, url, user, signed byte change and summary.
EDIT_PATTERN = r"\[\[(.*)\]\]\s(.*)\s(.*)\s\*\s(.*)\s\*\s\(\+?(.\d*)\)\s(.*)"

# Flag letters and their meaning.
FLAG_NEW, FLAG_MINOR, FLAG_UNPATROLLED, FLAG_BOT = "N", "M", "!", "B"

# Title prefixes that set the edit type; anything else is an ordinary edit.
SPECIAL_PREFIX, TALK_PREFIX = "Special:", "Talk:"

# A byte change that Java's integer parser accepts: an optional sign and ASCII digits.
_INT_TEXT = r"^[+-]?[0-9]+\z"

_FIELDS = ["title", "flags", "diff_url", "user", "bytes_text", "summary"]


# Markers for the single-pass parse: the message is rewritten once into its six groups. A message
# that holds one of them itself is taken apart group by group instead.
_MATCHED = "\u0002"
_SEPARATOR = "\u0001"


def _rewrite(m: Column) -> Column:
    rewrite = _MATCHED + _SEPARATOR.join(f"${i}" for i in range(1, 7))
    return F.regexp_replace(m, r"^[\s\S]*?" + EDIT_PATTERN + r"[\s\S]*$", rewrite)


def _parsed(m: Column, rewritten: Column) -> Column:
    marked = m.contains(_MATCHED) | m.contains(_SEPARATOR)
    matched = F.when(marked, m.rlike(EDIT_PATTERN)).otherwise(rewritten.startswith(_MATCHED))
    parts = F.when(marked, F.array(*[F.regexp_extract(m, EDIT_PATTERN, i) for i in range(1, 7)])).otherwise(
        F.split(F.substring(rewritten, 2, 1 << 30), _SEPARATOR, -1)
    )
    groups = {name: F.get(parts, i) for i, name in enumerate(_FIELDS)}
    byte_diff = F.when(groups["bytes_text"].rlike(_INT_TEXT), groups["bytes_text"].try_cast("int"))
    parsed = F.struct(
        groups["title"].alias("title"),
        groups["flags"].alias("flags"),
        groups["diff_url"].alias("diff_url"),
        groups["user"].alias("user"),
        byte_diff.alias("byte_diff"),
        groups["summary"].alias("summary"),
    )
    ok = F.coalesce(matched, F.lit(False)) & (F.size(parts) == len(_FIELDS)) & byte_diff.isNotNull()
    return F.when(ok, parsed)


def parse_edit(message: str | Column) -> Column:
    """Struct of the parsed fields, or null when the message does not parse.

    The pattern runs once per evaluation: a replace anchored at the start with a lazy prefix finds
    the same leftmost match as a search, and rewrites the message into the six groups joined by a
    control character, so the backtracking cost is paid once instead of once per group.
    """
    m = F.col(message) if isinstance(message, str) else message
    return _parsed(m, _rewrite(m))


def parse_edits(df: DataFrame, message: str, keep: list[str | Column]) -> DataFrame:
    """The ``keep`` columns and the parsed fields of every message that parses; others dropped.

    The rewrite is projected once, and the parsed rows come out of a generator rather than a
    filter: a filter on the parsed value would be pushed below the projection and evaluate the
    pattern a second time.
    """
    staged = df.select(*keep, F.col(message).alias("__m"), _rewrite(F.col(message)).alias("__rw"))
    parsed = _parsed(F.col("__m"), F.col("__rw"))
    kept = [c for c in staged.columns if c not in ("__m", "__rw")]
    out = staged.select(
        *kept, F.explode(F.when(parsed.isNotNull(), F.array(parsed)).otherwise(F.array())).alias("__e")
    )
    return out.select(*kept, "__e.*")


def classify(flags: Column, title: Column) -> list[Column]:
    """Flag booleans and the edit type (SPECIAL, TALK or EDIT; exact, case-sensitive prefixes)."""
    return [
        flags.contains(FLAG_NEW).alias("is_new"),
        flags.contains(FLAG_MINOR).alias("is_minor"),
        flags.contains(FLAG_UNPATROLLED).alias("is_unpatrolled"),
        flags.contains(FLAG_BOT).alias("is_bot"),
        F.when(title.startswith(SPECIAL_PREFIX), F.lit("SPECIAL"))
        .when(title.startswith(TALK_PREFIX), F.lit("TALK"))
        .otherwise(F.lit("EDIT"))
        .alias("type"),
    ]


def display_line(
    is_new: Column, is_minor: Column, is_bot: Column, is_unpatrolled: Column,
    type_: Column, user: Column, summary: Column, title: Column, byte_diff: Column, url: Column,
) -> Column:
    """The feed's one-line display text; flag words in the order NEW, MINOR, BOT, unpatrolled."""
    words = F.concat(
        F.when(is_new, F.lit("NEW ")).otherwise(F.lit("")),
        F.when(is_minor, F.lit("MINOR ")).otherwise(F.lit("")),
        F.when(is_bot, F.lit("BOT ")).otherwise(F.lit("")),
        F.when(is_unpatrolled, F.lit("unpatrolled ")).otherwise(F.lit("")),
    )
    return F.concat(
        F.lit("["), words, type_, F.lit(" by "), user, F.lit("] SUMMARY:"), summary,
        F.lit(" TITLE: "), title, F.lit(", DIFF["), byte_diff.cast("string"), F.lit("]: "), url, F.lit(" "),
    )


def edit_json() -> Column:
    """The published JSON record of a parsed, classified edit (columns of ``parse_edit``/``classify``)."""
    return F.to_json(
        F.struct(
            F.col("type").alias("type"),
            F.col("title").alias("title"),
            F.col("user").alias("user"),
            F.col("diff_url").alias("diffUrl"),
            F.col("summary").alias("summary"),
            F.col("byte_diff").alias("byteDiff"),
            F.col("is_minor").alias("isMinor"),
            F.col("is_new").alias("isNew"),
            F.col("is_unpatrolled").alias("isUnpatrolled"),
            F.col("is_bot").alias("isBotEdit"),
        )
    )


EDIT_JSON_SCHEMA = (
    "type string, title string, user string, diffUrl string, summary string, byteDiff int, "
    "isMinor boolean, isNew boolean, isUnpatrolled boolean, isBotEdit boolean"
)
