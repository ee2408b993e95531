"""Word rules and small helpers shared by the corpus operators."""

from __future__ import annotations

import string
import uuid
from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedlake.session import shared_path

# Words separated by white space (space, tab, line feed, vertical tab, form feed, carriage return).
SPACED_WORD = r"[^\x20\x09-\x0D]+"
# Everything between normalised words: ASCII characters that are neither digits nor lower-case letters.
WORD_BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def normal_words(text: Column) -> Column:
    """The normalised words of ``text`` in order; none for a null text."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), WORD_BREAK), "")


def word_count(text: Column) -> Column:
    """Number of words separated by white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(SPACED_WORD)), F.lit(0)).cast("long")


def stage(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the session's shared folder and read back.

    This cuts the lineage (a lost executor loses nothing), computes ``df`` once for all its uses and
    gives the planner the true size of small lookups.
    """
    spark = df.sparkSession
    path = shared_path(spark, "corpus-stages", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def drawn(df: DataFrame, rows: int, *key: str) -> DataFrame:
    """About ``rows`` rows of ``df`` (all, if it has no more; never over twice as many), drawn by a hash of ``key``."""
    total = df.count()
    if total <= rows:
        return df
    return df.where(F.shiftrightunsigned(F.xxhash64(*key), 33) < int((1 << 31) * rows / total)).limit(2 * rows)


def in_parts(texts: Iterable[str | None], chars: int) -> Iterator[list[str | None]]:
    """``texts`` in order, in lists that end once they hold ``chars`` characters."""
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text or "")
        if size >= chars:
            yield part
            part, size = [], 0
    if part:
        yield part
