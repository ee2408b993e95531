"""Exact group medians that never hold a group's values in one buffer.

``F.median`` keeps every distinct value of a group in one aggregation buffer, which cannot spill, and
one region holds about a third of all sales. Here every group, of any size, takes two passes:

1. One aggregate computes the group's other measures, the number of values, and from a mergeable
   sketch of bounded size two values that enclose the middle ranks (``percentile_approx``).
2. Each row meets the bounds of its group. Values below them are only counted and values above them
   are ignored; the few values inside are ranked, and those at the middle ranks averaged.

The bounds only limit which values are ranked, so the result is exact. Should they ever miss the
middle ranks, the job fails instead of returning a wrong median.

Where rows keep arriving, :func:`count_values` keeps how often each value occurs. Such counts add up over
deliveries, and :func:`medians_of_counts` takes exact medians from them, so earlier rows are not read again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deedlake.sources.steps import written

# Relative rank error of the sketch is at most 1 / ACCURACY; the bounds lie MARGIN such errors from the middle.
ACCURACY = 10_000
MARGIN = 4
# A group of more rows than this is large: its rows are dealt to PARTS parts when they meet their bounds.
LARGE_GROUP = 1_000_000
PARTS = 32
# Ranges of counted values for each factor of e between them. A task that counts them keeps all ranges of its groups.
RANGES = 100


def _renamed(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.withColumnsRenamed({k: f"_of_{k}" for k in keys})


def _same_group(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    """Equal keys, where null equals null; the keys of ``right`` have been renamed."""
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[f"_of_{k}"]) for k in keys])


def _at_rank(measure: int, rank: Column) -> Column:
    """Aggregate: the value of ``measure`` at ``rank``, among ranked values that may repeat."""
    hit = (F.col("_m") == measure) & (F.col("_last") >= rank) & (F.col("_last") - F.col("_rows") < rank)
    return F.max(F.when(hit, F.col("_value")))


def bounds_by_part(stats: DataFrame, keys: list[str], measures: int, large_group: int = LARGE_GROUP) -> DataFrame:
    """The bounds of each group, which its rows meet; those of a large group once for each of its parts.

    The planner broadcasts them if they are small. If not, the rows of large groups are dealt by group and part, so that
    no such group lands in one task. Large groups are few, however many groups there are, so the bounds stay about as
    many as the groups.
    """
    parts = F.when(F.array_max(F.array(*[F.col(f"_n{i}") for i in range(measures)])) > large_group, PARTS).otherwise(1)
    return _renamed(stats, keys).select(
        *[f"_of_{k}" for k in keys], *[f"_n{i}" for i in range(measures)], *[f"_q{i}" for i in range(measures)],
        F.explode(F.sequence(F.lit(0), parts - 1)).alias("_of_part"))


def aggregate_with_medians(df: DataFrame, keys: list[str], aggs: list[Column], medians: dict[str, Column],
                           accuracy: int = ACCURACY, large_group: int = LARGE_GROUP) -> DataFrame:
    """``groupBy(keys).agg(*aggs)`` plus an exact median column for each of ``medians``.

    Nulls are ignored, an even number of values averages the middle two, and a group without values
    has a null median. A null key is a group of its own.
    """
    measures = range(len(medians))
    values = df.withColumns({f"_v{i}": c.cast("double") for i, c in enumerate(medians.values())})
    around = [max(0.0, 0.5 - MARGIN / accuracy), min(1.0, 0.5 + MARGIN / accuracy)]
    stats = written(values.groupBy(*keys).agg(
        *aggs, *[F.count(f"_v{i}").alias(f"_n{i}") for i in measures],
        *[F.percentile_approx(f"_v{i}", around, accuracy).alias(f"_q{i}") for i in measures]), "group-statistics")

    bounds, columns = bounds_by_part(stats, keys, len(medians), large_group), [f"_v{i}" for i in measures]
    large = F.broadcast(bounds.where("_of_part = 1").select(*[f"_of_{k}" for k in keys], F.lit(PARTS).alias("_parts")))
    dealt = values.join(large, _same_group(values, large, keys), "left").select(
        *keys, *columns, F.pmod(F.xxhash64(*columns), F.coalesce("_parts", F.lit(1))).cast("int").alias("_part"))
    met = dealt.join(bounds, _same_group(dealt, bounds, keys) & (F.col("_part") == F.col("_of_part")))
    counted = met.select(
        *keys, *[f"_n{i}" for i in measures],
        *[F.when(F.col(f"_v{i}").between(F.col(f"_q{i}")[0], F.col(f"_q{i}")[1]), F.col(f"_v{i}")).alias(f"_c{i}") for i in measures],
        *[(F.col(f"_v{i}") < F.col(f"_q{i}")[0]).alias(f"_below{i}") for i in measures],
    ).groupBy(*keys, *[f"_c{i}" for i in measures]).agg(
        F.count("*").alias("_rows"), *[F.max(f"_n{i}").alias(f"_n{i}") for i in measures],
        *[F.count_if(f"_below{i}").alias(f"_below{i}") for i in measures])

    # A row for each measure and value inside; the count of those below comes first, without a value.
    ranked = counted.select(*keys, F.inline(F.array(*[F.struct(
        F.lit(i).alias("_m"), F.col(f"_n{i}").alias("_n"), F.col(f"_c{i}").alias("_value"),
        F.when(F.col(f"_c{i}").isNull(), F.col(f"_below{i}")).otherwise(F.col("_rows")).alias("_rows")) for i in measures])))
    rising = Window.partitionBy(*keys, "_m").orderBy(F.asc_nulls_first("_value")).rowsBetween(Window.unboundedPreceding, 0)
    ranked = ranked.withColumn("_last", F.sum("_rows").over(rising)).where("_value is not null")
    middle = _renamed(ranked.groupBy(*keys).agg(*[
        ((_at_rank(i, F.floor((F.col("_n") + 1) / 2)) + _at_rank(i, F.floor((F.col("_n") + 2) / 2))) / 2).alias(f"_median{i}")
        for i in measures]), keys)
    missed = F.raise_error(F.lit("the sketch's bounds missed the middle ranks of a group")).cast("double")
    return stats.join(middle, _same_group(stats, middle, keys), "left").select(
        *[c for c in stats.columns if c not in {f"_{x}{i}" for x in "nq" for i in measures}],
        *[F.when((F.col(f"_n{i}") > 0) & F.col(f"_median{i}").isNull(), missed).otherwise(F.col(f"_median{i}")).alias(name)
          for i, name in enumerate(medians)])


def count_values(df: DataFrame, keys: list[str], measures: dict[str, Column]) -> DataFrame:
    """How often each value of each measure occurs in a group: the keys, measure, value and rows. Nulls are not counted."""
    values = F.inline(F.array(*[F.struct(F.lit(name).alias("measure"), c.cast("double").alias("value")) for name, c in measures.items()]))
    return df.select(*keys, values).where("value is not null").groupBy(*keys, "measure", "value").agg(F.count("*").alias("rows"))


def medians_of_counts(counts: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
    """Exact medians of values counted by :func:`count_values`, a column for each measure; counts of several deliveries add up.

    The counts are first added up by ranges of values, which are few. Only those in the one or two ranges that hold
    the middle ranks are then added up by value and put in order, so most counts are never shuffled.
    """
    groups = [*keys, "measure"]
    value = F.col("value")
    ranged = counts.withColumn("range", F.floor(F.signum(value) * F.log1p(F.abs(value)) * RANGES))
    rising = Window.partitionBy(*groups).orderBy("range").rowsBetween(Window.unboundedPreceding, 0)
    ranges = ranged.groupBy(*groups, "range").agg(F.sum("rows").alias("rows")).select(
        *groups, "range", "rows", F.sum("rows").over(rising).alias("last"), F.sum("rows").over(Window.partitionBy(*groups)).alias("n"))
    lower, upper = F.floor((F.col("n") + 1) / 2), F.floor((F.col("n") + 2) / 2)
    before = F.col("last") - F.col("rows")
    middle = written(_renamed(ranges.where((before < upper) & (F.col("last") >= lower)).select(
        *groups, "range", before.alias("before"), "n"), [*groups, "range"]), "middle-ranges")
    inside = ranged.join(middle, _same_group(ranged, middle, [*groups, "range"])).groupBy(
        *groups, "range", "before", "n", "value").agg(F.sum("rows").alias("rows"))
    ordered = Window.partitionBy(*groups, "range").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    ranked = inside.withColumn("last", F.col("before") + F.sum("rows").over(ordered))

    def at(name: str, rank: Column) -> Column:
        return F.max(F.when((F.col("measure") == name) & (before < rank) & (F.col("last") >= rank), F.col("value")))

    return ranked.groupBy(*keys).agg(*[((at(m, lower) + at(m, upper)) / 2).alias(m) for m in measures])
