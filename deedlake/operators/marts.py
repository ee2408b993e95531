"""The staged sales table and the three marts: seasonal, growth and deal size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deedlake.functions.measures import (
    cagr,
    classify_property,
    exact_sum,
    price_per_m2,
    round_half_away,
    round_mean,
    sum_beyond_exact,
    total,
    total_of_counts,
)
from deedlake.operators.median import aggregate_with_medians, count_values, medians_of_counts
from deedlake.schemas import (
    CLASS_LABELS,
    CLEAN_COLUMNS,
    DEAL_SIZE_SCHEMA,
    GROWTH_SCHEMA,
    SEASONAL_SCHEMA,
)

SEASONAL_KEYS = ["year", "quarter", "region_en", "region_ar"]
CITY_KEYS = ["city", "region_en", "region_ar"]
DEAL_SIZE_KEYS = ["year_quarter", "year", "quarter", "region_en", "region_ar", "classification_ar"]

# Growth mart thresholds: minimum years between first and last year, minimum first-year sales.
MIN_SPAN = 2
MIN_BASE = 10


def _typed(df: DataFrame, schema) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def mart_order(mart: str) -> list[Column]:
    """Sort order of a mart's rows."""
    return {
        "seasonal_patterns": [F.col("region_en"), F.col("year"), F.col("quarter"), F.asc_nulls_last("region_ar")],
        "emerging_cities": [F.desc_nulls_last("transaction_cagr"), F.col("growth_rank")],
        "deal_size_trends": [F.col("year_quarter"), F.col("classification_ar"), F.col("region_en"), F.asc_nulls_last("region_ar")],
    }[mart]


def stage_sales(clean: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Valid dated sales with class labels and price per m², followed by the columns named in ``carried``.

    Keeps price > 0, area > 0 and a known year; the class match is exact and untrimmed.
    """
    valid = (F.col("price") > 0) & (F.col("area") > 0) & F.col("year").isNotNull()
    return clean.where(valid).select(
        *CLEAN_COLUMNS,
        classify_property(F.col("property_classification")).alias("classification_en"),
        F.col("property_classification").alias("classification_ar"),
        price_per_m2(F.col("price"), F.col("area")).alias("price_per_m2"),
        *carried,
    )


def seasonal_patterns(staged: DataFrame) -> DataFrame:
    """Per (year, quarter, region_en, region_ar): count, value, median price and price per m².

    All classes count; a null region_ar is its own group. Ordered by region_en, year, quarter.
    """
    agg = aggregate_with_medians(
        staged, SEASONAL_KEYS,
        [F.count(F.lit(1)).alias("transaction_count"),
         total(F.col("price")).alias("total_value")],
        {"median_price": F.col("price"), "median_price_per_m2": F.col("price_per_m2")},
    ).withColumn("avg_deal_value", F.col("total_value") / F.col("transaction_count"))
    return _typed(agg, SEASONAL_SCHEMA).orderBy(*mart_order("seasonal_patterns"))


def seasonal_counts(staged: DataFrame) -> DataFrame:
    """How often each price and price per m² occurs in each seasonal group. Counts of several deliveries add up."""
    return count_values(staged, SEASONAL_KEYS, {"median_price": F.col("price"), "median_price_per_m2": F.col("price_per_m2")})


def seasonal_patterns_of_counts(counts: DataFrame) -> DataFrame:
    """The seasonal mart of all sales that :func:`seasonal_counts` has counted."""
    prices = counts.where(F.col("measure") == "median_price")
    sums = prices.groupBy(*SEASONAL_KEYS).agg(
        F.sum("rows").alias("transaction_count"), total_of_counts(F.col("value"), F.col("rows")).alias("total_value"))
    medians = medians_of_counts(counts, SEASONAL_KEYS, ["median_price", "median_price_per_m2"]).withColumnsRenamed(
        {k: f"_of_{k}" for k in SEASONAL_KEYS})
    joined = sums.join(medians, [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in SEASONAL_KEYS])
    return _typed(joined.withColumn("avg_deal_value", F.col("total_value") / F.col("transaction_count")), SEASONAL_SCHEMA).orderBy(
        *mart_order("seasonal_patterns"))


def yearly_city_stats(staged: DataFrame) -> DataFrame:
    """Per (city, region_en, region_ar, year): sales count, value and median price and price per m²."""
    return aggregate_with_medians(
        staged, CITY_KEYS + ["year"],
        [F.count(F.lit(1)).alias("annual_transactions"),
         total(F.col("price")).alias("annual_value")],
        {"median_price": F.col("price"), "median_price_per_m2": F.col("price_per_m2")},
    ).select(
        *CITY_KEYS, F.col("year").cast("int").alias("year"),
        F.col("annual_transactions").cast("bigint").alias("annual_transactions"),
        "annual_value", "median_price", "median_price_per_m2",
    )


def monthly_price_index(staged: DataFrame) -> DataFrame:
    """Per (year, month, region_en, region_ar): sales count and median price per m²."""
    months = staged.withColumn("month", F.month("date_gregorian"))
    return aggregate_with_medians(
        months, ["year", "month", "region_en", "region_ar"], [F.count(F.lit(1)).alias("transaction_count")],
        {"median_price_per_m2": F.col("price_per_m2")})


def district_activity(staged: DataFrame) -> DataFrame:
    """Per (city, district, region_en, region_ar, year): sales count and median price.

    Names count as written; a null or empty district is a district of its own.
    """
    return aggregate_with_medians(
        staged, ["city", "district", "region_en", "region_ar", "year"], [F.count(F.lit(1)).alias("transaction_count")],
        {"median_price": F.col("price")})


def city_year_range(staged: DataFrame) -> DataFrame:
    """Per (city, region_en, region_ar): first and last year with sales and their distance."""
    return staged.groupBy(*CITY_KEYS).agg(
        F.min("year").alias("base_year"), F.max("year").alias("latest_year"),
    ).withColumn("year_span", (F.col("latest_year") - F.col("base_year")).cast("int"))


def emerging_cities(staged: DataFrame, min_span: int = MIN_SPAN, min_base: int = MIN_BASE) -> DataFrame:
    """Cities ranked by compound annual growth of sales between their first and last year.

    The first- and last-year figures are taken with min_by / max_by over the yearly rows, so the
    yearly table is aggregated once and never joined to itself. A city whose first year has fewer
    than ``min_base`` sales is excluded, not re-based. The global rank runs over one row per
    eligible city.
    """
    yearly = yearly_city_stats(staged.where(F.col("city").isNotNull()))
    ends = yearly.groupBy(*CITY_KEYS).agg(
        F.min("year").alias("base_year"),
        F.max("year").alias("latest_year"),
        F.min_by("annual_transactions", "year").alias("base_transactions"),
        F.max_by("annual_transactions", "year").alias("latest_transactions"),
        F.min_by("annual_value", "year").alias("base_value"),
        F.max_by("annual_value", "year").alias("latest_value"),
        F.max_by("median_price", "year").alias("latest_median_price"),
        F.max_by("median_price_per_m2", "year").alias("latest_median_price_per_m2"),
    ).withColumn("year_span", F.col("latest_year") - F.col("base_year"))
    eligible = ends.where((F.col("year_span") >= min_span) & (F.col("base_transactions") >= min_base))
    growth = eligible.withColumns({
        "_tc": cagr(F.col("latest_transactions"), F.col("base_transactions"), F.col("year_span")),
        "_vc": cagr(F.col("latest_value"), F.col("base_value"), F.col("year_span")),
    })
    rank_order = Window.orderBy(
        F.col("_tc").desc_nulls_last(), F.col("city").asc_nulls_last(),
        F.col("region_en").asc_nulls_last(), F.col("region_ar").asc_nulls_last())
    ranked = growth.withColumns({
        "growth_rank": F.row_number().over(rank_order),
        "transaction_cagr": round_half_away(F.col("_tc"), 4),
        "value_cagr": round_half_away(F.col("_vc"), 4),
    })
    return _typed(ranked, GROWTH_SCHEMA).orderBy(*mart_order("emerging_cities"))


def deal_size_trends(staged: DataFrame) -> DataFrame:
    """Per quarter, region and known class: count, medians and means of price, area and price per m².

    Only the four known classes (exact text) count. Price measures are rounded to 0 places and
    area measures to 1, half away from zero; sums and means are computed exactly (decimal sums),
    so a mean on a rounding midpoint always rounds the same way.
    """
    known = staged.where(F.col("property_classification").isin(list(CLASS_LABELS)))
    agg = aggregate_with_medians(
        known, DEAL_SIZE_KEYS,
        [F.count(F.lit(1)).alias("transaction_count"),
         exact_sum(F.col("price")).alias("_sum_price"), exact_sum(F.col("area")).alias("_sum_area"),
         sum_beyond_exact(F.col("price")).alias("_more_price"), sum_beyond_exact(F.col("area")).alias("_more_area")],
        {"_median_price": F.col("price"), "_median_area": F.col("area"),
         "_median_ppm2": F.col("price_per_m2")},
    )
    out = agg.select(
        *DEAL_SIZE_KEYS,
        classify_property(F.col("classification_ar")).alias("classification_en"),
        "transaction_count",
        round_half_away(F.col("_median_price"), 0).alias("median_price"),
        round_half_away(F.col("_median_area"), 1).alias("median_area"),
        round_half_away(F.col("_median_ppm2"), 0).alias("median_price_per_m2"),
        round_mean(F.col("_sum_price"), F.col("_more_price"), F.col("transaction_count"), 0).alias("avg_price"),
        round_mean(F.col("_sum_area"), F.col("_more_area"), F.col("transaction_count"), 1).alias("avg_area"),
        round_mean(F.col("_sum_price"), F.col("_more_price"), F.lit(1), 0).alias("total_value"),
    )
    return _typed(out, DEAL_SIZE_SCHEMA).orderBy(*mart_order("deal_size_trends"))


def deal_size_changes(staged: DataFrame) -> DataFrame:
    """Per known class and year: sales count, national medians, and their change from the year before.

    The medians weigh every sale alike. A change is null if the class has no sales in the year before.
    """
    known = staged.where(F.col("property_classification").isin(list(CLASS_LABELS)))
    measures = ["price", "area", "price_per_m2"]
    yearly = aggregate_with_medians(
        known, ["classification_en", "year"], [F.count(F.lit(1)).alias("transaction_count")],
        {f"median_{m}": F.col(m) for m in measures})
    by_year = Window.partitionBy("classification_en").orderBy("year")
    follows = F.lag("year").over(by_year) == F.col("year") - 1
    return yearly.select("*", *[
        F.when(follows, F.try_divide(F.col(f"median_{m}"), F.lag(f"median_{m}").over(by_year)) - 1).alias(f"{m}_change")
        for m in measures])


# Rank accuracy of the approximate medians: rank error at most n / APPROX_ACCURACY.
APPROX_ACCURACY = 10_000


def approx_seasonal_medians(staged: DataFrame, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Seasonal groups with exact counts and approximate medians of price and price per m².

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches across tasks, so
    no group's values are gathered in one place; each median is a value of the group whose rank
    is within n / accuracy of the middle.
    """
    return staged.groupBy(*SEASONAL_KEYS).agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.percentile_approx("price", 0.5, accuracy).alias("approx_median_price"),
        F.percentile_approx("price_per_m2", 0.5, accuracy).alias("approx_median_price_per_m2"),
    ).orderBy("region_en", "year", "quarter", F.col("region_ar").asc_nulls_last())
