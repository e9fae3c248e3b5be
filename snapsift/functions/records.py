"""Parse raw JSON lines into columns with Spark's own JSON reader.

A line is *valid* when Spark's permissive JSON parser reads it as one object.
That parser accepts single-quoted strings and ignores text after the object,
and for a repeated key the last occurrence wins.  A *blank* line holds only
white space; it is neither valid nor corrupt.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_struct(fields: Iterable[str], variant_fields: Iterable[str] = ()) -> T.StructType:
    """A schema reading each named top-level field as JSON text (or as a variant)."""
    variant_fields = set(variant_fields)
    return T.StructType(
        [T.StructField(f, T.VariantType() if f in variant_fields else T.StringType()) for f in fields]
        + [T.StructField(CORRUPT, T.StringType())]
    )


def parse_fields(line: Column | str, fields: Iterable[str], variant_fields: Iterable[str] = ()) -> Column:
    """Parse a line into a struct of the named top-level fields.

    Scalars come back as their text, objects and arrays as JSON text; fields
    named in ``variant_fields`` come back as variants.  The struct is NULL for
    a blank line and carries ``_corrupt_record`` for a line that is not an
    object.
    """
    schema = text_struct(fields, variant_fields)
    return F.from_json(_col(line), schema, {"columnNameOfCorruptRecord": CORRUPT})


def members(line: Column | str) -> Column:
    """All top-level members of an object line, by key; the last of a repeated key counts."""
    # Reading a map keeps repeated keys; building one from entries applies the session's rule.
    return F.map_from_entries(F.map_entries(F.from_json(_col(line), "map<string,variant>")))


def is_object(parsed: Column) -> Column:
    """True when the parsed struct came from a JSON object."""
    return parsed.isNotNull() & parsed.getField(CORRUPT).isNull()


def is_blank(line: Column | str) -> Column:
    return F.regexp_like(_col(line), F.lit(r"^\s*$"))


def is_corrupt(line: Column | str, parsed: Column) -> Column:
    """Non-blank lines that do not parse as one object."""
    return ~is_blank(line) & ~is_object(parsed)


def json_int(text: Column) -> Column:
    """Integer value of a JSON number or numeric text; fraction truncated.

    Surrounding white space is ignored.  Anything else is NULL.
    """
    # Spark writes large fractional numbers with an exponent when it reads them as text.
    number = F.regexp_like(text, F.lit(r"^\s*[+-]?\d+(\.\d*)?([eE][+-]?\d+)?\s*$"))
    return F.when(number, text.try_cast("decimal(38,10)").try_cast("bigint"))


def value_kind(v: Column) -> Column:
    """JSON kind of a variant: array, boolean, integer, number, object, string or null."""
    s = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None))
        .when(F.is_variant_null(v), F.lit("null"))
        .when(s.startswith("OBJECT"), F.lit("object"))
        .when(s.startswith("ARRAY"), F.lit("array"))
        .when(s == "STRING", F.lit("string"))
        .when(s == "BOOLEAN", F.lit("boolean"))
        .when(s == "BIGINT", F.lit("integer"))
        .when(s.rlike(r"^DECIMAL\(\d+,0\)$"), F.lit("integer"))
        .otherwise(F.lit("number"))
    )


def text_only(v: Column) -> Column:
    """The text of a variant that is a string; NULL for values of other kinds."""
    return F.when(value_kind(v) == "string", F.try_variant_get(v, "$", "string"))


def folder_date(folder: Column | str) -> Column:
    """The date of an ``updated_date=YYYY-MM-DD`` folder name."""
    return F.to_date(F.regexp_extract(_col(folder), r"(\d{4}-\d{2}-\d{2})", 1), "yyyy-MM-dd")
