"""Publication-year rules of the year split."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from .records import json_int

#: Years that a split selects unless told otherwise.
DEFAULT_YEARS = tuple(range(2020, 2026))


def chosen_years(years: str | Iterable[int] | None = None) -> list[int]:
    """The years that a split selects, ascending.

    A text lists them with commas between; items other than whole numbers are passed over, so
    it may select none.  Nothing or an empty text stands for the default.
    """
    if not years and not isinstance(years, (list, tuple, set)):
        return list(DEFAULT_YEARS)
    if isinstance(years, str):
        years = (int(item) for item in re.findall(r"(?:^|,)\s*([+-]?\d+)\s*(?=,|$)", years))
    return sorted(set(years))


def json_year(line: Column, key: str = "publication_year") -> Column:
    """A top-level field of a raw line as an integer (first occurrence of the key)."""
    return json_int(F.get_json_object(line, f"$.{key}")).try_cast("int")


def resolve_year(line: Column) -> Column:
    """``publication_year`` if usable, else the first four characters of ``publication_date``."""
    date_text = F.get_json_object(line, "$.publication_date")
    return F.coalesce(json_year(line), F.substring(date_text, 1, 4).try_cast("int"))
