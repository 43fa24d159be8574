"""Secrets in text: known token shapes, and literals assigned to names that sound secret.

Source and configuration lines are read as assignments of literals to names. A name assigned to
another name takes over that name's literal, so ``key = "..."`` followed by ``password = key`` reports
the literal of ``key``. A literal's score joins how secret its target name sounds with how random the
literal looks.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import ship_package, table_path

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "literal")

_ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")

_SEPARATOR = re.compile("[:=]")
_TEXT = r"""(?:"(?:\\.|[^"\\])*"|'(?:\\.|[^'\\])*')"""
#: A declared type, as in ``key: str = ``, ``key: &'static str = `` or ``key: Optional[str] = ``.
_TYPE = r"""&?(?:'\w+\s)?[A-Za-z_][\w.]*(?:<[^=\n]{0,80}>|\[[^=\n]{0,80}\])?[?!]?(?:\x20*\|\x20*[\w.\[\]]+)*"""
#: What starts a line that assigns to a name of its own, so it is no value of the line before.
_OTHER = r"""["']?[\w.-]+["']?[^\S\n]*(?::(?=[\s"'])|:=|=>|=[^\S\n]*[^\s=])"""
_PAIR = re.compile(
    rf"""(?<![\w.$-])["']?(?P<name>[A-Za-z_][\w.-]*+)["']?"""
    rf"""(?:\s*:\s*{_TYPE}(?:[^\S\n]+=(?![=>])|=(?=["']))|[^\S\n]+string[^\S\n]*=(?!=)|\s*(?::=|=>|=(?!=)|:(?![/:])))"""
    rf"""(?:[^\S\n]*+(?![\n(\\])|[^\S\n]*[(\\]?\s*+(?!{_OTHER}))"""
    rf"""(?P<value>(?:{_TEXT}|[^\s"',;(){{}}\[\]#]+)(?:\s*\+\s*(?:{_TEXT}|[A-Za-z_][\w.]*))*)"""
)
#: How a line ends whose value comes on the next one.
_OPEN = (":", "=", "=>", "=(", "= (", "=\\", "= \\", '" +', "' +")
_PART = re.compile(r""""((?:\\.|[^"\\])*)"|'((?:\\.|[^'\\])*)'|([^\s"'+]+)""")
_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_IDENTIFIER = re.compile(r"[A-Za-z_][A-Za-z_0-9.]*")
_PLACEHOLDER = re.compile(r"(?i)^(?:\$|<|\{|%|x+$|\*+$|your|example|changeme|none$|null$|true$|false$)")

#: How secret a word in a name sounds.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "pwd": 1.0, "passphrase": 1.0, "secret": 1.0, "token": 0.9,
    "credential": 0.9, "credentials": 0.9, "apikey": 0.9, "bearer": 0.8, "auth": 0.6, "key": 0.6, "private": 0.5,
}


def known_shapes(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every token with a known shape, leftmost and not overlapping within a kind."""
    found = [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)] if "AKIA" in text else []
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    if _SEPARATOR.search(text):
        small = text.lower()
        if any(word in small for word in _ASSIGN_WORDS):
            found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 12]
    return sorted(found)


def randomness(literal: str) -> float:
    """Shannon entropy of the characters, as a share of the 4.5 bits that random tokens reach."""
    n = len(literal)
    return min(1.0, -sum(c / n * math.log2(c / n) for c in Counter(literal).values()) / 4.5) if n else 0.0


def name_score(name: str) -> float:
    return max((SENSITIVE.get(word.lower(), 0.0) for word in _WORD.findall(name)), default=0.0)


def secret_literals(text: str, threshold: float = 0.5, shortest: int = 8) -> list[tuple[int, int, int]]:
    """(start, kind, end) of literals that reach a name which sounds secret, directly or through constants."""
    pairs, line_end = [], -1
    for separator in _SEPARATOR.finditer(text):
        if separator.start() < line_end:
            continue
        line_start = text.rfind("\n", 0, separator.start()) + 1
        line_end, more = line_start, True
        while more and line_end < len(text):
            next_end = text.find("\n", line_end + 1)
            next_end = len(text) if next_end < 0 else next_end
            line = text[line_end:next_end].rstrip()
            more, line_end = not line or line.endswith(_OPEN), next_end
        pairs += [(m["name"], m.start("value"), m["value"]) for m in _PAIR.finditer(text, line_start, line_end)]
    # Each assignment with its own literals and the earlier assignments whose values it takes over.
    assigned: list[tuple[list[tuple[int, str]], list[int]]] = []
    latest: dict[str, int] = {}
    sensitive = []
    for name, at, value in pairs:
        literals, taken = [], []
        for part in _PART.finditer(value):
            group = part.lastindex
            if group == 3 and _IDENTIFIER.fullmatch(part[3]) and part[3] in latest:
                taken.append(latest[part[3]])
            elif group:
                literals.append((at + part.start(group), part[group]))
        latest[name] = len(assigned)
        sounds = name_score(name)
        if sounds:
            sensitive.append((sounds, len(assigned)))
        assigned.append((literals, taken))
    found, seen = set(), set()
    # Most secret names first, so that the first visit of an assignment decides about its literals.
    for sounds, start in sorted(sensitive, reverse=True):
        waiting = [start]
        while waiting:
            node = waiting.pop()
            if node in seen:
                continue
            seen.add(node)
            literals, taken = assigned[node]
            waiting += taken
            found.update(
                (at, 3, at + len(literal))
                for at, literal in literals
                if len(literal) >= shortest and not _PLACEHOLDER.match(literal) and sounds * randomness(literal) >= threshold
            )
    return sorted(found)


def secret_spans(text: Column) -> Column:
    """``struct<known, spans>``: arrays of (start, kind, end), in code points with the end exclusive.

    ``known`` has the tokens with a known shape, ``spans`` those and the assigned literals, by start and
    then kind. Null and empty texts have none.
    """
    span = pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())])

    @F.arrow_udf("known array<struct<start:bigint,kind:int,end:bigint>>, spans array<struct<start:bigint,kind:int,end:bigint>>")
    def scan(texts: pa.Array) -> pa.Array:
        known, spans = [], []
        for value in texts:
            value = value.as_py() or ""
            shapes = known_shapes(value)
            known.append([dict(zip(("start", "kind", "end"), x)) for x in shapes])
            spans.append([dict(zip(("start", "kind", "end"), x)) for x in sorted(shapes + secret_literals(value))])
        return pa.StructArray.from_arrays([pa.array(known, pa.list_(span)), pa.array(spans, pa.list_(span))], ["known", "spans"])

    return scan(text)


def _joined(spans: str) -> Column:
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kinds[s["kind"]], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every secret found in each document: counts per known shape, and where all of them lie."""
    ship_package(spark)
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    count = lambda kind: F.size(F.filter("found.known", lambda s: s["kind"] == kind)).cast("long")
    return docs.select("doc_id", secret_spans(F.col("text")).alias("found")).select(
        "doc_id",
        count(0).alias("n_assign"),
        count(1).alias("n_access"),
        count(2).alias("n_hex"),
        F.sha2(_joined("found.known"), 256).alias("base_sha256"),
        _joined("found.spans").alias("spans"),
    )
