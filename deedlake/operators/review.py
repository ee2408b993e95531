"""Reviews of the clean sales: what distorts the marts, and how complete recent quarters are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deedlake.functions.text import WHITESPACE_CLASS
from deedlake.operators.median import aggregate_with_medians
from deedlake.sources.steps import written

# Letters that writers use for one another, and the form that stands for both.
LETTER_VARIANTS = {"أ": "ا", "إ": "ا", "آ": "ا", "ة": "ه", "ى": "ي"}
# Marks that don't change a name: tatweel, the vowel marks U+064B to U+0652, and the direction marks.
IGNORED_MARKS = "".join(map(chr, [0x0640, *range(0x064B, 0x0653), 0x200E, 0x200F]))

# How many times above or below the median of similar sales a price per m² is implausible.
IMPLAUSIBLE_FACTOR = 100.0
PEER_KEYS = ["region_en", "classification_en", "year"]


def spelling_key(name: Column) -> Column:
    """``name`` without differences of spelling: letter variants, vowel and direction marks, and white space."""
    letters = F.translate(name, "".join(LETTER_VARIANTS) + IGNORED_MARKS, "".join(LETTER_VARIANTS.values()))
    return F.trim(F.regexp_replace(letters, f"{WHITESPACE_CLASS}+", " "))


def city_spellings(staged: DataFrame) -> DataFrame:
    """Spellings of each city that a region's sales write in more than one way, with their sales.

    ``main_city`` is the spelling with the most sales, ties to the first by code point. Sales are
    counted per spelling first, so the windows run over names, not sales.
    """
    names = staged.where("city is not null").groupBy("region_en", "city").agg(F.count("*").alias("transaction_count"))
    same_city = Window.partitionBy("region_en", "city_key")
    return names.withColumn("city_key", spelling_key(F.col("city"))).withColumns({
        "main_city": F.first("city").over(same_city.orderBy(F.desc("transaction_count"), "city")),
        "_spellings": F.count("*").over(same_city),
    }).where("_spellings > 1").select("region_en", "city_key", "city", "transaction_count", "main_city")


def implausible_prices(staged: DataFrame, factor: float = IMPLAUSIBLE_FACTOR) -> DataFrame:
    """Staged sales whose price per m² is ``factor`` times the median of their peers or more, or that far below it.

    Peers are all sales of the same region, class and year. ``staged`` also holds each sale's transaction_ref.
    """
    sales = written(staged.select("transaction_ref", "source_file", "region_en", "city", "classification_en", "year",
                                  "price", "area", "price_per_m2"), "priced-sales")
    peers = aggregate_with_medians(sales, PEER_KEYS, [F.count("*").alias("peer_count")], {"peer_median": F.col("price_per_m2")})
    ratio = F.try_divide("price_per_m2", "peer_median")
    return sales.join(peers, PEER_KEYS).withColumn("ratio", ratio).where((ratio >= factor) | (ratio <= 1 / factor)).select(
        *sales.columns, "peer_count", "peer_median", "ratio")


def quarter_completeness(clean: DataFrame, source_files: DataFrame) -> DataFrame:
    """How many of each quarter's sales were known after each day on which files with some of them landed.

    Sales of files that ``source_files`` doesn't list are left out. Sales are counted per file and quarter
    before anything is joined.
    """
    counts = clean.where("date_gregorian is not null").groupBy("source_file", "year_quarter").agg(F.count("*").alias("rows"))
    landed = source_files.select(F.col("file_name").alias("source_file"), F.to_date("landed_at").alias("landed_on"))
    days = counts.join(landed, "source_file").groupBy("year_quarter", "landed_on").agg(F.sum("rows").alias("new_sales"))
    quarter = Window.partitionBy("year_quarter")
    known = F.sum("new_sales").over(quarter.orderBy("landed_on").rowsBetween(Window.unboundedPreceding, 0))
    year, last_month = F.floor(F.col("year_quarter") / 100).cast("int"), F.col("year_quarter") % 100 * 3
    return days.select(
        "year_quarter", "landed_on",
        F.date_diff("landed_on", F.last_day(F.make_date(year, last_month, F.lit(1)))).alias("days_after_quarter"),
        "new_sales", known.alias("known_sales"), (known / F.sum("new_sales").over(quarter)).alias("known_share"))
