"""Parsed and current views of a works snapshot held as raw lines.

A works snapshot delivers every version of a work in the update-date folder
where it changed, so the same id appears in several folders.  The *current*
table keeps, per id, the line with the latest folder date, then the latest
parsed ``updated_date`` (nulls first), then the highest ``line_id``.

The merge is an aggregate, not a window: ``max(struct(order..., payload))``
combines map-side, so a hot id is reduced before the shuffle instead of all
its versions landing in one task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import lenient_timestamp
from ..functions.records import folder_date, is_object, json_int, parse_fields
from ..functions.years import resolve_year

# Nested shapes of the work fields that queries unpack.
AUTHORSHIPS = T.ArrayType(
    T.StructType(
        [
            T.StructField("author_position", T.StringType()),
            T.StructField(
                "author",
                T.StructType([T.StructField("id", T.StringType()), T.StructField("display_name", T.StringType())]),
            ),
            T.StructField("institutions", T.ArrayType(T.StructType([T.StructField("id", T.StringType())]))),
        ]
    )
)
CONCEPTS = T.ArrayType(
    T.StructType([T.StructField("display_name", T.StringType()), T.StructField("score", T.StringType())])
)
ABSTRACT_INDEX = T.MapType(T.StringType(), T.ArrayType(T.LongType()))


def parse_json_field(text: Column, dtype: T.DataType) -> Column:
    """Parse a field held as JSON text into ``dtype``; NULL when the shape does not fit."""
    return F.from_json(text, dtype, {"mode": "PERMISSIVE"})


def valid_lines(
    lines: DataFrame, fields: Iterable[str], keep: Iterable[str] = (), variant_fields: Iterable[str] = ()
) -> DataFrame:
    """Valid JSON-object lines with the named top-level fields as text columns.

    ``keep`` names input columns carried along (for example ``line``).
    ``variant_fields`` are read as variants instead of text, keeping the JSON
    kind of their values.  A repeated key keeps its last value.  Adds
    ``folder_date`` when the input has a ``folder`` column.
    """
    fields = list(dict.fromkeys(fields))
    parsed = parse_fields("line", fields, variant_fields)
    base = [c for c in ("line_id", "folder", "part_name", "line_no", "entity") if c in lines.columns]
    carry = [c for c in keep if c not in base]
    # Exploding a one-element array keeps the validity filter from being pushed
    # below the parse, which would make Spark parse every line twice.
    out = lines.select(*base, *carry, F.explode(F.array(parsed)).alias("_p")).where(is_object(F.col("_p")))
    out = out.select(*base, *carry, *[F.col("_p").getField(f).alias(f) for f in fields])
    if "folder" in lines.columns:
        out = out.withColumn("folder_date", folder_date("folder"))
    return out


def _latest(valid: DataFrame, keys: list[str], payload: list[str]) -> DataFrame:
    order = F.struct(
        F.col("folder_date").alias("folder_date"),
        lenient_timestamp(F.col("updated_date")).alias("updated_ts"),
        F.col("line_id").alias("line_id"),
        *[F.col(c).alias(c) for c in payload],
    )
    agg = valid.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_versions"), F.max(order).alias("_w"))
    return agg.select(
        *keys,
        "n_versions",
        F.col("_w.folder_date").alias("folder_date"),
        F.col("_w.updated_ts").alias("updated_date"),
        F.col("_w.line_id").alias("line_id"),
        *[F.col("_w").getField(c).alias(c) for c in payload],
    )


def current_works(
    work_lines: DataFrame,
    fields: Iterable[str] = (),
    derived: dict[str, Column] | None = None,
    variant_fields: Iterable[str] = (),
    with_year: bool = True,
) -> DataFrame:
    """One row per work id: its winning line's fields, plus version bookkeeping.

    Columns: ``id``, ``n_versions``, ``folder_date``, ``updated_date``
    (timestamp), ``line_id``, ``pub_year`` (the split job's year rule applied
    to the winning line, unless ``with_year`` is false), then either each of ``fields`` as JSON text or, when
    ``derived`` is given, its columns.  Derived columns are computed from the
    parsed fields of every version before the merge, so the merge shuffles
    only the derived values rather than the raw fields.
    """
    fields = [f for f in dict.fromkeys(fields) if f not in ("id", "updated_date")]
    year = ["pub_year"] * with_year
    valid = valid_lines(work_lines, ["id", "updated_date", *fields], keep=["line"] * with_year, variant_fields=variant_fields)
    valid = valid.where(F.col("id").isNotNull())
    if with_year:
        valid = valid.withColumn("pub_year", resolve_year(F.col("line"))).drop("line")
    if derived:
        valid = valid.withColumns(derived)
        return _latest(valid, ["id"], [*year, *derived])
    return _latest(valid, ["id"], [*year, *fields])


def current_entities(
    entity_lines: DataFrame,
    fields: Iterable[str] = (),
    derived: dict[str, Column] | None = None,
    variant_fields: Iterable[str] = (),
) -> DataFrame:
    """One row per (entity, id) of the non-work snapshot entities, latest version winning.

    ``derived`` and ``variant_fields`` are those of :func:`current_works`.
    """
    fields = [f for f in dict.fromkeys(fields) if f not in ("id", "updated_date")]
    valid = valid_lines(entity_lines, ["id", "updated_date", *fields], variant_fields=variant_fields)
    valid = valid.where(F.col("id").isNotNull()).withColumns(derived or {})
    return _latest(valid, ["entity", "id"], [*(derived or fields)])


def current_lines(work_lines: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """The rows of ``work_lines`` that hold the current version of a work.

    With ``ids`` (column ``id``) only those works are looked up.  The versions are compared
    without their texts; whole lines only meet the ids of the winners.
    """
    winners = current_works(work_lines, with_year=False).select("id", "line_id")
    if ids is not None:
        winners = winners.join(ids, "id", "left_semi")
    return work_lines.join(winners.select("line_id"), "line_id", "left_semi")


def latest_work_versions(work_lines: DataFrame) -> DataFrame:
    """The merged current works table: id, n_versions, folder_date, updated_date, title."""
    cur = current_works(work_lines, ["title"], with_year=False)
    return cur.select("id", "n_versions", "folder_date", "updated_date", "title")


def latest_entity_versions(entity_lines: DataFrame) -> DataFrame:
    """The merged current table of each entity: works_count read as an integer."""
    cur = current_entities(entity_lines, ["display_name", "works_count"])
    return cur.select(
        "entity",
        "id",
        "n_versions",
        "folder_date",
        "display_name",
        json_int(F.col("works_count")).alias("works_count"),
    )


def authorships(text: Column) -> Column:
    return parse_json_field(text, AUTHORSHIPS)


def concepts(text: Column) -> Column:
    return parse_json_field(text, CONCEPTS)


def abstract_index(text: Column) -> Column:
    return parse_json_field(text, ABSTRACT_INDEX)
