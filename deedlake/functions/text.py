"""Text cleaning expressions: null tokens and Unicode-aware stripping."""

from __future__ import annotations

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

from deedlake.schemas import NULL_TOKENS

# Unicode white space: ASCII controls \t \n \v \f \r, NEL and every space, line and paragraph
# separator (category Z). Format marks such as U+200F and U+FEFF are not white space.
WHITESPACE_CLASS = r"[\t\n\x0B\f\r\x{85}\p{Z}]"
BOM = "\ufeff"


_LITERALS: dict = {}


def literals(values: list[str]) -> list[Column]:
    """Literal columns for ``values``, built once per Spark context and reused by every plan."""
    sc = SparkContext._active_spark_context
    key = (sc.applicationId if sc is not None else None, tuple(values))
    if key not in _LITERALS:
        _LITERALS[key] = [F.lit(v) for v in values]
    return _LITERALS[key]


def null_tokens(c: Column) -> Column:
    """Null when the cell text is one of the missing-value tokens, else the text unchanged."""
    return F.when(~c.isin(*literals(NULL_TOKENS)), c)


# The same white space as single characters: \t \n \v \f \r, NEL, and the Unicode space, line and
# paragraph separators (category Z).
WHITESPACE_CHARS = (
    ["\t", "\n", "\x0b", "\x0c", "\r", "\x85", " ", "\xa0", "\u1680"]
    + [chr(cp) for cp in range(0x2000, 0x200B)]
    + ["\u2028", "\u2029", "\u202f", "\u205f", "\u3000"]
)


def strip_text(c: Column) -> Column:
    """Remove leading and trailing Unicode white space; inner white space and null are kept.

    One short call keeps the generated code of the cleaning stage small enough for the JVM to compile as a whole.
    """
    return F.btrim(c, literals(["".join(WHITESPACE_CHARS)])[0])


def normalize_header(c: Column) -> Column:
    """A header cell trimmed of surrounding white space, then with every byte-order mark removed."""
    return F.regexp_replace(strip_text(c), BOM, "")
