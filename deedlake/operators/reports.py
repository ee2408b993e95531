"""Report tables over the marts: heatmap, seasonal averages, top cities, deal-size series,
headline figures, filter choices and region translation.

The marts are small (one row per region and quarter, city, or quarter, region and class), so
these are cheap; each is still a plain DataFrame plan, parameterised by the report's selections.
A selection of ``None`` keeps everything and an empty list keeps nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deedlake.functions.dates import quarter_label

LANGS = ("en", "ar")
TOP_N_DEFAULT = 15
TOP_N_RANGE = (5, 30)


def _check_lang(lang: str) -> str:
    if lang not in LANGS:
        raise ValueError(f"lang must be one of {LANGS}, got {lang!r}")
    return lang


def select_rows(df: DataFrame, column: str, values: Sequence | None) -> DataFrame:
    """Rows whose ``column`` is in ``values``; ``None`` keeps all, an empty list none."""
    if values is None:
        return df
    values = list(values)
    if not values:
        return df.where(F.lit(False))
    return df.where(F.col(column).isin(values))


def region_label(lang: str) -> Column:
    return F.col("region_en") if _check_lang(lang) == "en" else F.col("region_ar")


def seasonal_average(seasonal: DataFrame, regions: Sequence[str] | None = None,
                     years: Sequence[int] | None = None, lang: str = "en") -> DataFrame:
    """Mean transaction_count per (region label, quarter) over the years that have a row."""
    kept = select_rows(select_rows(seasonal, "region_en", regions), "year", years)
    return kept.groupBy(region_label(lang).alias("region"), F.col("quarter")).agg(
        F.avg("transaction_count").alias("avg_quarterly_transactions"))


def seasonal_heatmap(seasonal: DataFrame, regions: Sequence[str] | None = None,
                     years: Sequence[int] | None = None, lang: str = "en") -> DataFrame:
    """One row per region label with q1..q4 mean quarterly sales; 0.0 where a quarter has no row.

    Rows with a null label or quarter are left out. The four quarters are always present.
    """
    kept = select_rows(select_rows(seasonal, "region_en", regions), "year", years)
    label = region_label(lang)
    kept = kept.where(label.isNotNull() & F.col("quarter").isNotNull())
    return kept.groupBy(label.alias("region")).agg(*[
        F.coalesce(F.avg(F.when(F.col("quarter") == q, F.col("transaction_count"))), F.lit(0.0)).alias(f"q{q}")
        for q in (1, 2, 3, 4)
    ])


def top_emerging_cities(growth: DataFrame, city_labels: DataFrame, regions: Sequence[str] | None = None,
                        n: int = TOP_N_DEFAULT, lang: str = "en") -> DataFrame:
    """The ``n`` best-ranked cities within the selected regions, ranks not renumbered.

    city_display is the English label (falling back to the Arabic name) for 'en', the Arabic name
    for 'ar'; cagr_pct is the rounded transaction CAGR times 100.
    """
    lo, hi = TOP_N_RANGE
    if not lo <= n <= hi:
        raise ValueError(f"n must be between {lo} and {hi}, got {n}")
    _check_lang(lang)
    top = select_rows(growth, "region_en", regions).orderBy("growth_rank").limit(n)
    labels = city_labels.select(F.col("city_ar").alias("_cl_city"), F.col("city_en").alias("_cl_en"))
    joined = top.join(labels, F.col("city") == F.col("_cl_city"), "left")
    display = F.coalesce(F.col("_cl_en"), F.col("city")) if lang == "en" else F.col("city")
    return joined.select(
        "growth_rank", "city", display.alias("city_display"), region_label(lang).alias("region"),
        "transaction_cagr", (F.col("transaction_cagr") * 100).alias("cagr_pct"),
    ).orderBy("growth_rank")


def deal_size_series(deal_size: DataFrame, regions: Sequence[str] | None = None, lang: str = "en") -> DataFrame:
    """National quarterly series per class over the selected regions.

    Counts and values are summed; median_price and median_area are the plain median of the
    regional rows' rounded medians, each region weighing one (a median of medians). Each group
    holds at most one row per region, so the inline median is bounded.
    """
    _check_lang(lang)
    kept = select_rows(deal_size, "region_en", regions)
    keys = ["year_quarter", "year", "quarter", "classification_ar", "classification_en"]
    out = kept.groupBy(*keys).agg(
        F.sum("transaction_count").alias("transaction_count"),
        F.sum("total_value").alias("total_value"),
        F.median("median_price").alias("median_price"),
        F.median("median_area").alias("median_area"),
    )
    class_label = F.col("classification_en") if lang == "en" else F.col("classification_ar")
    return out.select(
        *keys, class_label.alias("class_label"),
        quarter_label(F.col("year"), F.col("quarter")).alias("q_label"),
        F.col("transaction_count").cast("bigint").alias("transaction_count"),
        "total_value", "median_price", "median_area",
    ).orderBy("year_quarter", "classification_ar")


def outperforming_quarters(seasonal: DataFrame) -> DataFrame:
    """Per region and quarter: in how many years it beat the year's average quarter, and by how much on average.

    Only quarters with sales enter a year's average, and every year weighs the same.
    """
    counts = seasonal.groupBy("region_en", "year", "quarter").agg(F.sum("transaction_count").alias("sales"))
    year = Window.partitionBy("region_en", "year")
    counts = counts.withColumns({"year_sales": F.sum("sales").over(year), "quarters": F.count("*").over(year)})
    return counts.groupBy("region_en", "quarter").agg(
        F.count("*").cast("int").alias("years_observed"),
        F.count_if(F.col("sales") * F.col("quarters") > F.col("year_sales")).cast("int").alias("years_above"),
        F.avg(F.col("sales") * F.col("quarters") / F.col("year_sales")).alias("seasonal_index"))


def region_decision_brief(seasonal: DataFrame, growth: DataFrame, deal_size: DataFrame,
                          classification: str = "Residential") -> DataFrame:
    """Per region: its quiet and busy quarter, its fastest-growing city, and the latest deal sizes of a class.

    Changes compare the latest quarter with the same quarter a year earlier.
    """
    average, quarter = F.col("avg_quarterly_transactions"), F.col("quarter")
    brief = seasonal_average(seasonal).groupBy(F.col("region").alias("region_en")).agg(
        F.min_by(quarter, F.struct(average, quarter)).alias("quiet_quarter"),
        F.max_by(quarter, F.struct(average, -quarter)).alias("busy_quarter"))
    cities = growth.groupBy("region_en").agg(
        F.min_by("city", "growth_rank").alias("top_city"), F.min_by("transaction_cagr", "growth_rank").alias("top_city_cagr"))
    series = deal_size.where(F.col("classification_en") == classification).groupBy("region_en", "year_quarter").agg(
        F.median("median_price").alias("price"), F.median("median_area").alias("area"))
    series = series.withColumn("latest", F.max("year_quarter").over(Window.partitionBy("region_en")))

    def years_ago(measure: str, years: int) -> Column:
        return F.max(F.when(F.col("year_quarter") == F.col("latest") - 100 * years, F.col(measure)))

    sizes = series.groupBy("region_en").agg(
        F.max("latest").alias("latest_year_quarter"),
        years_ago("price", 0).alias("median_price"), years_ago("area", 0).alias("median_area"),
        (F.try_divide(years_ago("price", 0), years_ago("price", 1)) - 1).alias("price_change"),
        (F.try_divide(years_ago("area", 0), years_ago("area", 1)) - 1).alias("area_change"))
    return brief.join(cities, "region_en", "left").join(sizes, "region_en", "left")


def market_kpis(seasonal: DataFrame, deal_size: DataFrame, growth: DataFrame) -> DataFrame:
    """One row: transactions, total_value_bn (four known classes), regions and ranked cities.

    The three marts are stacked and reduced in a single aggregate (no join).
    """
    s = seasonal.select(F.lit("s").alias("_k"), F.col("transaction_count").alias("_tc"),
                        F.lit(None).cast("double").alias("_tv"), F.col("region_en").alias("_r"),
                        F.lit(None).cast("string").alias("_c"))
    d = deal_size.select(F.lit("d").alias("_k"), F.lit(None).cast("bigint").alias("_tc"),
                         F.col("total_value").alias("_tv"), F.lit(None).cast("string").alias("_r"),
                         F.lit(None).cast("string").alias("_c"))
    g = growth.select(F.lit("g").alias("_k"), F.lit(None).cast("bigint").alias("_tc"),
                      F.lit(None).cast("double").alias("_tv"), F.lit(None).cast("string").alias("_r"),
                      F.col("city").alias("_c"))
    return s.unionByName(d).unionByName(g).agg(
        F.coalesce(F.sum("_tc"), F.lit(0)).cast("bigint").alias("transactions"),
        (F.coalesce(F.sum("_tv"), F.lit(0.0)) / F.lit(1e9)).alias("total_value_bn"),
        F.count_distinct("_r").alias("regions"),
        F.count_distinct("_c").alias("cities"),
    )


def filter_domains(seasonal: DataFrame) -> DataFrame:
    """The region and year choices: domain, value, position (regions in code-point order, years ascending)."""
    regions = seasonal.where(F.col("region_en").isNotNull()).select(
        F.lit("region").alias("domain"), F.col("region_en").alias("value"), F.col("region_en").alias("_o_s"),
        F.lit(None).cast("int").alias("_o_n")).distinct()
    years = seasonal.where(F.col("year").isNotNull()).select(
        F.lit("year").alias("domain"), F.col("year").cast("string").alias("value"),
        F.lit(None).cast("string").alias("_o_s"), F.col("year").alias("_o_n")).distinct()
    order = Window.partitionBy("domain").orderBy("_o_n", "_o_s")
    return regions.unionByName(years).select(
        "domain", "value", F.row_number().over(order).cast("int").alias("position")
    ).orderBy("domain", "position")


def translate_region(seasonal: DataFrame) -> DataFrame:
    """region_en -> the smallest non-null region_ar seen with it (null when only null appears)."""
    return seasonal.where(F.col("region_en").isNotNull()).groupBy("region_en").agg(
        F.min("region_ar").alias("region_ar"))


def translate_labels(df: DataFrame, column: str, pairs: DataFrame, to: str = "ar") -> DataFrame:
    """Translate region labels in ``column`` through the (region_en, region_ar) pairs.

    ``to='ar'`` maps English to Arabic, ``to='en'`` Arabic to English; a label found in no pair
    passes through unchanged.
    """
    src, dst = ("region_en", "region_ar") if to == "ar" else ("region_ar", "region_en")
    lookup = pairs.where(F.col(src).isNotNull()).groupBy(src).agg(F.min(dst).alias("_tl_dst"))
    lookup = lookup.withColumnRenamed(src, "_tl_src")
    return (df.join(lookup, F.col(column) == F.col("_tl_src"), "left")
            .withColumn(column, F.coalesce(F.col("_tl_dst"), F.col(column)))
            .drop("_tl_src", "_tl_dst"))
