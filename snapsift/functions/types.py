"""Spark type names for merged JSON value schemas.

Variant schema aggregation merges the shapes of many JSON values into one
text such as ``OBJECT<a: BIGINT, b: ARRAY<VARIANT>>``.  This module renders
that text the way Spark's JSON reader names the type it would infer:
integers as ``bigint``, fractional numbers as ``double``, mixed kinds and
all-null values as ``string``, objects as ``struct<...>``.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_TOKEN = re.compile(r"\s*(`(?:[^`]|``)*`|[A-Za-z_][A-Za-z0-9_]*|\d+|[<>(),:])")


def _tokens(text: str) -> list[str]:
    out, pos = [], 0
    while pos < len(text):
        m = _TOKEN.match(text, pos)
        if not m:
            if text[pos:].strip() == "":
                break
            raise ValueError(f"cannot read type text at {text[pos:pos + 20]!r}")
        out.append(m.group(1))
        pos = m.end()
    return out


def _name(tok: str) -> str:
    return tok[1:-1].replace("``", "`") if tok.startswith("`") else tok


def _parse(toks: list[str], i: int) -> tuple[T.DataType, int]:
    head = toks[i].upper()
    i += 1
    if head == "ARRAY":
        elem, i = _parse(toks, i + 1)
        return T.ArrayType(elem), i + 1
    if head == "OBJECT":
        i += 1
        fields = []
        while toks[i] != ">":
            name = _name(toks[i])
            dtype, i = _parse(toks, i + 2)
            fields.append(T.StructField(name, dtype))
            if toks[i] == ",":
                i += 1
        return T.StructType(fields), i + 1
    if head == "DECIMAL":
        # Whole numbers are BIGINT; 2021.0 is a decimal, whose scale loses its trailing zeros.
        return T.DoubleType(), i + 5
    if head in ("BIGINT", "INT", "SMALLINT", "TINYINT", "LONG", "INTEGER"):
        return T.LongType(), i
    if head in ("DOUBLE", "FLOAT"):
        return T.DoubleType(), i
    if head == "BOOLEAN":
        return T.BooleanType(), i
    return T.StringType(), i


def spark_type_name(schema_text: str | None) -> str | None:
    """Spark's name for the JSON type described by a variant schema text."""
    if schema_text is None:
        return None
    dtype, _ = _parse(_tokens(schema_text), 0)
    return dtype.simpleString()


def member_names(schema_text: str | None) -> list[str]:
    """The members of the object type described by a variant schema text; other types have none."""
    dtype = _parse(_tokens(schema_text), 0)[0] if schema_text else None
    return dtype.names if isinstance(dtype, T.StructType) else []


@F.pandas_udf(T.StringType())
def _names(texts: pd.Series) -> pd.Series:
    return texts.map(spark_type_name, na_action="ignore")


def inferred_type(schema_text: Column) -> Column:
    return _names(schema_text)
