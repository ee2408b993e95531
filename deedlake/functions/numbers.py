"""Numeric parsing of extract texts: prices, areas and property counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from deedlake.functions.text import strip_text

# A plain decimal number with optional sign and exponent, ASCII digits only.
NUMERIC_PATTERN = r"^[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?$"


def finite(v: Column) -> Column:
    """``v`` when it is a finite number, else null (NaN compares above infinity in Spark)."""
    return F.when(F.abs(v) < F.lit(float("inf")), v)


def read_number(text: Column) -> Column:
    """Double value of a text that fully matches NUMERIC_PATTERN (may still be infinite)."""
    return F.when(text.rlike(NUMERIC_PATTERN), text.try_cast("double"))


def numeric_text(c: Column) -> Column:
    """A price or area text stripped of surrounding white space and of every ASCII comma."""
    return F.replace(strip_text(c), F.lit(","), F.lit(""))


def parse_number(text: Column) -> Column:
    """Double value of an already-trimmed text that fully matches NUMERIC_PATTERN and is finite."""
    return finite(read_number(text))


def clean_numeric(c: Column) -> Column:
    """Strip white space, drop every ASCII comma and read as a double; junk and non-finite give null.

    '1,250,000.50' -> 1250000.5, '1e3' -> 1000.0; 'NaN', 'inf', '12d' and Arabic-Indic digits -> null.
    """
    return parse_number(numeric_text(c))


def property_count_default(c: Column, default: int = 1) -> Column:
    """Property count as an int, truncated toward zero; null, junk or out-of-range give the default.

    Commas are not removed, so '1,000' is junk and gives the default.
    """
    return count_or_default(read_number(strip_text(c)), default)


def count_or_default(number: Column, default: int = 1) -> Column:
    """A parsed count truncated toward zero to an int; null or out of int range gives the default."""
    return F.coalesce(number.try_cast("int"), F.lit(default))
