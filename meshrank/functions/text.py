"""Text column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def name_form(name: Column) -> Column:
    """A name folded for comparison: lower case, each run of white space (any
    Unicode space included) turned into one space, no leading or trailing space. Each letter is lowered by itself: İ gives i, and Σ gives σ
    also at a word's end."""
    return F.trim(F.regexp_replace(F.lower(F.translate(name, "İΣ", "iσ")), r"(?U)\s+", " "))


def tsv_field(value: Column) -> Column:
    """A value as one field of a tab-separated line: text unchanged except that tab,
    carriage return and line feed become a space; null becomes the empty string."""
    return F.coalesce(F.regexp_replace(value.cast("string"), r"[\t\r\n]", " "), F.lit(""))
