"""Labels and measures of the staged table and the marts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from deedlake.schemas import CLASS_LABELS, OTHER_CLASS


def classify_property(c: Column) -> Column:
    """English class label for an exact Arabic class text; anything else, null included, is Other."""
    expr = None
    for ar, en in CLASS_LABELS.items():
        expr = F.when(c == ar, en) if expr is None else expr.when(c == ar, en)
    return expr.otherwise(OTHER_CLASS)


def price_per_m2(price: Column, area: Column) -> Column:
    """price / area when area is positive, else null."""
    return F.when(area > 0, price / area)


def round_half_away(x: Column, places: int) -> Column:
    """Round half away from zero to a number of decimal places, through a scaled whole-number round."""
    if places == 0:
        return F.round(x, 0)
    scale = F.lit(10.0 ** places)
    return F.round(x * scale, 0) / scale


def cagr(latest: Column, base: Column, span: Column) -> Column:
    """Compound annual growth (latest / base) ^ (1 / span) - 1; null when base is 0."""
    return F.pow(F.try_divide(latest.cast("double"), base.cast("double")), F.lit(1.0) / span) - F.lit(1.0)


# Sums of prices and areas add up decimals with 10 places, so they do not depend on the order of the
# rows. What a value has beyond that range or precision is added up apart, as doubles.
_SUMMED_TYPE = "decimal(28,10)"
_SUM_SCALE = 10 ** 10


def exact_sum(c: Column) -> Column:
    """Aggregate: the decimal part of the sum of ``c``; values out of decimal range count as 0."""
    return F.sum(F.coalesce(c.try_cast(_SUMMED_TYPE), F.lit(0).cast(_SUMMED_TYPE)))


def sum_beyond_exact(c: Column) -> Column:
    """Aggregate: what :func:`exact_sum` leaves out of the sum of ``c``; 0 for ordinary prices and areas."""
    return F.sum(c - F.coalesce(c.try_cast(_SUMMED_TYPE).cast("double"), F.lit(0.0)))


def total(c: Column) -> Column:
    """Aggregate: the sum of ``c`` as a double, of values of any size."""
    return exact_sum(c).cast("double") + sum_beyond_exact(c)


def total_of_counts(value: Column, rows: Column) -> Column:
    """Aggregate: the sum of values that occur ``rows`` times each; decimals are added exactly, as in :func:`total`."""
    exact = F.coalesce(value.try_cast(_SUMMED_TYPE) * rows.try_cast("decimal(9,0)"), F.lit(0))
    return F.sum(exact).cast("double") + F.sum(F.when(exact == 0, value * rows).otherwise(0.0))


def round_mean(exact: Column, beyond: Column, count: Column, places: int) -> Column:
    """The mean of a sum in its two parts, rounded half away from zero; exactly so for ordinary values."""
    return F.when(beyond == 0, round_ratio_half_away(exact, count, places)).otherwise(
        round_half_away((exact.cast("double") + beyond) / count, places))


def round_ratio_half_away(total: Column, count: Column, places: int) -> Column:
    """``total / count`` rounded half away from zero to ``places``, computed exactly.

    ``total`` is an exact decimal sum; the quotient is formed in whole numbers, so a mean that
    lies exactly on a rounding midpoint is always rounded away from zero.
    """
    n = (total * F.lit(_SUM_SCALE)).cast("decimal(38,0)")
    num = F.abs(n) * F.lit(2 * 10 ** places) + count.cast("decimal(38,0)") * F.lit(_SUM_SCALE)
    den = count.cast("decimal(38,0)") * F.lit(2 * _SUM_SCALE)
    q0 = F.floor(num / den)
    q = F.when(q0 * den > num, q0 - 1).when((q0 + 1) * den <= num, q0 + 1).otherwise(q0)
    return (F.signum(n) * q.cast("double")) / F.lit(10.0 ** places)
