"""JSON held in text columns: single fields, typed records and flat maps."""

from __future__ import annotations

import json
import re
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tidewater.session import ship_package

# What stands between the keys and values of a JSON object.
_MARKS = re.compile(r"[ \t\n\r,:]*")


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def json_field(col: str | Column, path: str, type_: str = "string") -> Column:
    """One field by JSON path, as text or cast to ``type_`` (null when it does not fit)."""
    value = F.get_json_object(_c(col), path)
    return value if type_ == "string" else value.try_cast(type_)


def encode_json(cols: Sequence[str | Column]) -> Column:
    """A record as a JSON object text (null fields omitted)."""
    return F.to_json(F.struct(*[_c(c) for c in cols]))


def decode_json(col: str | Column, schema: str) -> Column:
    """JSON object text to a struct; fields of another JSON type or malformed text give nulls."""
    return F.from_json(_c(col), schema)


def json_to_map(col: str | Column) -> Column:
    """A flat JSON object to ``map<string,string>``; nested values keep their JSON text."""
    return F.from_json(_c(col), "map<string,string>")


def parse_vector(col: str | Column, sep: str = ",") -> Column:
    """Separated numbers in text to ``array<double>``."""
    return F.transform(F.split(F.trim(_c(col)), sep), lambda x: F.trim(x).try_cast("double"))


_INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def parse_object(col: str | Column) -> Column:
    """JSON text as a VARIANT when it is a complete JSON object, else null."""
    v = F.try_parse_json(_c(col))
    return F.when(F.schema_of_variant(v).startswith("OBJECT"), v)


def typed_field(obj: Column, name: str, kind: str) -> Column:
    """A top-level field of a parsed object, only when its JSON type matches ``kind``.

    ``kind`` is ``string``, ``boolean`` or an integer type (``int``, ``bigint``); an integer that
    does not fit the type, a field of another JSON type or a missing field gives null.
    """
    path = f"$.{name}"
    json_type = F.schema_of_variant(F.try_variant_get(obj, path, "variant"))
    if kind == "string":
        ok = json_type == "STRING"
    elif kind == "boolean":
        ok = json_type == "BOOLEAN"
    else:
        ok = json_type.isin(*_INTEGER_KINDS)
    return F.when(ok, F.try_variant_get(obj, path, kind))


def _object_fields(text: str | None) -> dict[str, str | None] | None:
    """The fields of a complete JSON object, values in their own spelling; None for any other text."""
    if text is None:
        return None

    def refuse(constant: str):
        raise ValueError(f"{constant} is not JSON")

    decoder = json.JSONDecoder(parse_constant=refuse)
    try:
        if not isinstance(decoder.decode(text), dict):
            return None
    except (ValueError, RecursionError):
        return None
    fields, at = {}, text.index("{") + 1
    while (at := _MARKS.match(text, at).end()) < len(text) and text[at] != "}":
        key, at = decoder.raw_decode(text, at)
        start = _MARKS.match(text, at).end()
        value, at = decoder.raw_decode(text, start)
        fields[key] = value if value is None or isinstance(value, str) else text[start:at]
    return fields


def object_fields(value: str | Column) -> Column:
    """A map from each top-level key of a JSON object to its value as text, null if the text is no object.

    Numbers and nested values keep the spelling they have in the text, which Spark's own JSON functions
    normalise (1.50 to 1.5); of a repeated key the last value counts.
    """
    spark = SparkSession.getActiveSession()
    if spark is not None:
        ship_package(spark)

    @F.pandas_udf("map<string,string>")
    def fields(texts: pd.Series) -> pd.Series:
        return texts.map(_object_fields)

    return fields(value)
