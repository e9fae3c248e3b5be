"""Date parsing for snapshot documents and document-store exports.

Both parsers return instants independent of the session time zone: values
without a zone are read as UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lenient ISO shape: a bare year, or y-M-d, optionally followed by T or a
# space and H:m:s with up to six fraction digits and a zone Z, +-HH,
# +-HHMM or +-HH:MM.
_LENIENT = (
    r"^(\d{4})(?:-(\d{1,2})-(\d{1,2})"
    r"(?:[T ](\d{1,2}):(\d{1,2}):(\d{1,2})(\.\d{1,6})?(Z|[+-]\d{2}(?::?\d{2})?)?)?)?$"
)

# The four strict patterns of the article export, tried in this order.
ISO_FORMATS = (
    "yyyy-MM-dd'T'HH:mm:ss.SSSX",
    "yyyy-MM-dd'T'HH:mm:ssX",
    "yyyy-MM-dd'T'HH:mm:ss",
    "yyyy-MM-dd",
)

NULL_SENTINELS = ("", "null", "None")


def lenient_timestamp(text: Column) -> Column:
    """Parse ISO-like text leniently, in UTC; NULL for other shapes and impossible dates."""
    t = F.trim(text)

    def g(i: int, default: str) -> Column:
        part = F.regexp_extract(t, _LENIENT, i)
        return F.when(part != "", part).otherwise(F.lit(default))

    canonical = F.concat(
        g(1, ""), F.lit("-"), g(2, "1"), F.lit("-"), g(3, "1"),
        F.lit("T"), g(4, "0"), F.lit(":"), g(5, "0"), F.lit(":"), g(6, "0"),
        g(7, ""), g(8, "Z"),
    )
    return F.when(F.regexp_like(t, F.lit(_LENIENT)), canonical.try_cast("timestamp"))


def strict_timestamp(text: Column, formats=ISO_FORMATS) -> Column:
    """First of ``formats`` that matches the whole text; zone-less patterns read as UTC."""
    parsed = []
    for fmt in formats:
        if fmt.endswith("X"):
            parsed.append(F.try_to_timestamp(text, F.lit(fmt)))
        else:
            parsed.append(F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(fmt + "X")))
    return F.coalesce(*parsed)


def null_sentinels(text: Column, values=NULL_SENTINELS) -> Column:
    """Replace placeholder strings with NULL (exact, case-sensitive)."""
    return F.when(~text.isin(*values), text)


def unwrap_date(v: Column) -> Column:
    """Text of a wrapped date held as a variant.

    Member ``$date`` of an object when non-null, else member ``date``, else the
    value itself as text (objects as JSON text), trimmed.
    """
    dollar = F.try_variant_get(v, '$["$date"]', "string")
    plain = F.try_variant_get(v, "$.date", "string")
    own = F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string")).otherwise(F.to_json(v))
    is_obj = F.schema_of_variant(v).startswith("OBJECT")
    text = F.when(F.is_variant_null(v), F.lit(None)).when(
        is_obj, F.coalesce(dollar, plain, F.when(dollar.isNull() & plain.isNull(), own))
    ).otherwise(own)
    return F.trim(text)


def normalize_date(v: Column, formats=ISO_FORMATS) -> Column:
    """Unwrap, drop placeholders, then parse strictly."""
    return strict_timestamp(null_sentinels(unwrap_date(v)), formats)


def iso_second_z(ts: Column) -> Column:
    """An instant as ``yyyy-MM-ddTHH:mm:ssZ`` in UTC, whatever the session zone."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
