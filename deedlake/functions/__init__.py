"""Column expressions used by the operators; all are native Spark expressions."""

from deedlake.functions.dates import calendar_keys, parse_deal_date, quarter_label
from deedlake.functions.measures import cagr, classify_property, price_per_m2, round_half_away
from deedlake.functions.numbers import clean_numeric, parse_number, property_count_default
from deedlake.functions.text import normalize_header, null_tokens, strip_text

__all__ = [
    "calendar_keys", "cagr", "classify_property", "clean_numeric", "normalize_header",
    "null_tokens", "parse_deal_date", "parse_number", "price_per_m2", "property_count_default",
    "quarter_label", "round_half_away", "strip_text",
]
