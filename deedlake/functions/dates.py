"""Deal-date parsing and calendar keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from deedlake.functions.text import strip_text

# Accepted deal-date readings, tried in order: (whole-text shape, Spark datetime pattern).
# Years have four digits; month, day and time parts one or two.
DATE_FORMATS = [
    (r"^\d{4}/\d{1,2}/\d{1,2}$", "yyyy/M/d"),
    (r"^\d{1,2}/\d{1,2}/\d{4}$", "M/d/yyyy"),
    (r"^\d{4}-\d{1,2}-\d{1,2}$", "yyyy-M-d"),
    (r"^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}$", "yyyy-M-d H:m:s"),
]
# Dates outside this year range are treated as unreadable (Hijri years, spreadsheet serials).
MIN_YEAR = 1678
MAX_YEAR = 2261


def read_date(text: Column, formats=DATE_FORMATS) -> Column:
    """First reading of an already-stripped text that matches a format whole and is a real day."""
    return F.coalesce(*[
        F.when(text.rlike(shape), F.try_to_timestamp(text, F.lit(pattern)).cast("date"))
        for shape, pattern in formats
    ])


def in_year_range(d: Column) -> Column:
    """``d`` when its year lies in MIN_YEAR..MAX_YEAR, else null."""
    return F.when(F.year(d).between(MIN_YEAR, MAX_YEAR), d)


def parse_deal_date(c: Column, formats=DATE_FORMATS) -> Column:
    """First reading of the stripped text that matches a format whole and is a real calendar day,
    null when its year is outside MIN_YEAR..MAX_YEAR."""
    return in_year_range(read_date(strip_text(c), formats))


def calendar_keys(date_col: Column) -> dict[str, Column]:
    """year, quarter and year_quarter = year*100 + quarter (202301 is 2023's first quarter)."""
    year = F.year(date_col)
    quarter = F.quarter(date_col)
    return {
        "year": year.cast("int"),
        "quarter": quarter.cast("int"),
        "year_quarter": (year * 100 + quarter).cast("int"),
    }


def quarter_label(year: Column, quarter: Column) -> Column:
    """'2021-Q3' style label."""
    return F.format_string("%d-Q%d", year, quarter)
