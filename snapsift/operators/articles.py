"""Cleaning of a document-store export of articles.

Export records wrap their values: ids as ``{"$oid": ...}``, dates as
``{"$date": ...}`` or ``{"date": ...}``, sometimes as plain or padded text,
sometimes as placeholders.  Fields whose shape varies from record to record
are read as variants, so each record is cleaned on its own shape and an id
never depends on which other records were read with it.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import iso_second_z, normalize_date, unwrap_date
from ..functions.records import members, value_kind
from .works import valid_lines

DATE_FIELDS = ("publication_date", "updated_date", "created_date", "updated", "created_at")
VARIANT_FIELDS = ("_id", *DATE_FIELDS, "processing_date", "article")
TEXT_FIELDS = ("id", "collection")


def article_records(article_lines: DataFrame, keep_line: bool = False) -> DataFrame:
    """Valid export lines with the wrapped fields as variants and the rest as text."""
    fields = [*TEXT_FIELDS, *VARIANT_FIELDS]
    keep = [c for c in ("file_name",) if c in article_lines.columns] + (["line"] if keep_line else [])
    return valid_lines(article_lines, fields, keep=keep, variant_fields=VARIANT_FIELDS)


def article_id(id_text: Column, raw_id: Column) -> Column:
    """Text id: a top-level ``id`` if present, else unwrapped from ``_id``.

    ``_id`` objects give their ``$oid``; text that is such an object gives the
    ``$oid`` inside it; integers give their digits; other text stays as it is.
    """
    kind = value_kind(raw_id)
    as_text = F.try_variant_get(raw_id, "$", "string")
    oid_obj = F.try_variant_get(raw_id, '$["$oid"]', "string")
    inner = F.try_parse_json(as_text)
    oid_in_text = F.when(value_kind(inner) == "object", F.try_variant_get(inner, '$["$oid"]', "string"))
    from_raw = (
        F.when(kind == "object", oid_obj)
        .when(kind == "string", F.coalesce(oid_in_text, as_text))
        .when(kind.isin("integer", "number", "boolean"), as_text)
        .when(kind == "array", F.to_json(raw_id))
    )
    return F.coalesce(id_text, from_raw)


def with_article_id(records: DataFrame) -> DataFrame:
    return records.withColumn("id", article_id(F.col("id"), F.col("_id")))


def normalized_dates(records: DataFrame) -> DataFrame:
    """The five date fields as UTC timestamps under the four strict ISO patterns."""
    return records.withColumns({f: normalize_date(F.col(f)) for f in DATE_FIELDS})


def wrapped_processing_date(v: Column) -> Column:
    """The processing date as whole-second UTC text ending in ``Z``; NULL without a valid instant."""
    return iso_second_z(normalize_date(v))


def article_text(v: Column) -> Column:
    """The payload as text: strings as they are, objects and arrays as JSON text."""
    kind = value_kind(v)
    return F.when(kind == "string", F.try_variant_get(v, "$", "string")).when(
        kind.isNotNull() & (kind != "null"), F.to_json(v)
    )


def clean_articles(article_lines: DataFrame, keep_line: bool = False) -> DataFrame:
    """Cleaned export records, one per line, with ``id`` derived and values normalized."""
    recs = with_article_id(article_records(article_lines, keep_line=keep_line))
    return recs.select(
        "line_id",
        *(["file_name"] if "file_name" in recs.columns else []),
        *(["line"] if keep_line else []),
        "id",
        "collection",
        *[normalize_date(F.col(f)).alias(f) for f in DATE_FIELDS],
        wrapped_processing_date(F.col("processing_date")).alias("processing_date"),
        article_text(F.col("article")).alias("article"),
    )


def one_per_id(cleaned: DataFrame, keep_null_id: bool = False) -> DataFrame:
    """One record per id, all values from the same record (the highest line id).

    ``max_by`` is a map-side-combinable aggregate, so an id exported many
    times is reduced before the shuffle.  Records without an id are dropped
    unless ``keep_null_id``, which keeps one of them so a keyed writer can
    refuse it.
    """
    cols = [c for c in cleaned.columns if c not in ("id", "line_id", "file_name")]
    payload = F.struct(*[F.col(c) for c in cols])
    if not keep_null_id:
        cleaned = cleaned.where(F.col("id").isNotNull())
    agg = cleaned.groupBy("id").agg(F.max_by(payload, F.col("line_id")).alias("_r"))
    return agg.select("id", *[F.col("_r").getField(c).alias(c) for c in cols])


def date_shape(v: Column) -> Column:
    """Shape of a raw date value."""
    kind = value_kind(v)
    has_dollar = F.try_variant_get(v, '$["$date"]', "variant").isNotNull()
    has_date = F.try_variant_get(v, "$.date", "variant").isNotNull()
    return (
        F.when(v.isNull(), F.lit("absent"))
        .when(kind == "null", F.lit("null"))
        .when((kind == "object") & has_dollar, F.lit("object_dollar_date"))
        .when((kind == "object") & has_date, F.lit("object_date"))
        .when(kind == "object", F.lit("object_other"))
        .when(kind == "string", F.lit("text"))
        .otherwise(F.lit("other"))
    )


def article_date_quality(article_lines: DataFrame) -> DataFrame:
    """Per date field and raw shape: values, values that normalize, values that fail."""
    recs = article_records(article_lines)
    fields = [*DATE_FIELDS, "processing_date"]
    items = F.array(
        *[
            F.struct(F.lit(f).alias("field"), date_shape(F.col(f)).alias("shape"),
                     normalize_date(F.col(f)).isNotNull().alias("ok"))
            for f in fields
        ]
    )
    flat = recs.select(F.inline(items))
    return flat.groupBy("field", "shape").agg(
        F.count(F.lit(1)).alias("n_values"),
        F.count(F.when(F.col("ok"), 1)).alias("n_parsed"),
        F.count(F.when(~F.col("ok"), 1)).alias("n_failed"),
    )


def article_collection_summary(article_lines: DataFrame) -> DataFrame:
    cleaned = clean_articles(article_lines).where(F.col("id").isNotNull())
    return cleaned.groupBy("collection").agg(
        F.count_distinct("id").alias("n_articles"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct(F.when(F.col("publication_date").isNotNull(), F.col("id"))).alias("n_dated"),
        F.min("publication_date").alias("min_publication_date"),
        F.max("publication_date").alias("max_publication_date"),
    )


def content_key(line: Column, drop: tuple[str, ...]) -> Column:
    """Order-insensitive fingerprint of a JSON object's value without the ``drop`` keys.

    The object is read as a map of variants, the keys dropped, and the rest
    re-read as one variant, whose objects keep their keys sorted; equal values
    give equal text whatever the key order or white space of the line.
    """
    m = members(line)
    kept = F.map_filter(m, lambda k, _: ~k.isin(*drop))
    return F.xxhash64(F.to_json(F.try_parse_json(F.to_json(kept))))


def article_reexports(article_lines: DataFrame) -> DataFrame:
    recs = with_article_id(article_records(article_lines, keep_line=True)).where(F.col("id").isNotNull())
    keyed = recs.withColumn("content", content_key(F.col("line"), ("_id",)))
    agg = keyed.groupBy("id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("content").alias("n_contents"),
        F.sort_array(F.collect_set("file_name")).alias("files"),
    )
    return agg.where(F.col("n_lines") >= 2)


def holds_value(text: str) -> bool:
    """Whether JSON text has a number, a boolean or a string with a character at any depth."""
    left = [json.loads(text)]
    while left:
        x = left.pop()
        if isinstance(x, (dict, list)):
            left.extend(x.values() if isinstance(x, dict) else x)
        elif x is not None and x != "":
            return True
    return False


@F.pandas_udf(T.BooleanType())
def _holds_value(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: t is not None and holds_value(t)).astype(bool)


def empty_value(v: Column) -> Column:
    """True for null, ``[]``, ``{}``, ``""`` and containers holding only empty values."""
    kind = value_kind(v)
    nested = kind.isin("array", "object")
    text = F.try_variant_get(v, "$", "string")
    return F.when(nested, ~_holds_value(F.when(nested, F.to_json(v)))).otherwise(
        v.isNull() | (kind == "null") | ((kind == "string") & (text == "")))


def field_fill(article_lines: DataFrame) -> DataFrame:
    """Every top-level field of the valid lines with how many lines hold a non-empty value (maybe 0)."""
    parsed = members("line")
    recs = valid_lines(article_lines, [], keep=["line"])
    flat = recs.select(F.explode(parsed).alias("field", "value"))
    return flat.groupBy("field").agg(F.count(F.when(~empty_value(F.col("value")), 1)).alias("n_lines"))


def infer_article_fields_pruned(article_lines: DataFrame) -> DataFrame:
    """Top-level fields holding a non-empty value somewhere, with how many lines hold one."""
    return field_fill(article_lines).where(F.col("n_lines") > 0)


__all__ = [
    "DATE_FIELDS",
    "article_collection_summary",
    "article_date_quality",
    "article_id",
    "article_records",
    "article_reexports",
    "article_text",
    "clean_articles",
    "content_key",
    "infer_article_fields_pruned",
    "normalized_dates",
    "one_per_id",
    "unwrap_date",
    "with_article_id",
    "wrapped_processing_date",
]
