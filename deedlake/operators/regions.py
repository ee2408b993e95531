"""Region spelling lookup and canonical region names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedlake.functions.text import strip_text
from deedlake.schemas import UNKNOWN_REGION
from deedlake.sources.steps import written


class RegionMappingConflict(ValueError):
    """A region spelling or canonical name maps to more than one canonical pair."""


REGION_COLUMNS = ["canonical_ar", "canonical_en", "variant"]


def read_region_variants(spark: SparkSession, path: str) -> DataFrame:
    """The region spellings of a headed CSV file as three text columns, bound by name; repeats are kept."""
    return spark.read.csv(path, header=True, escape='"', multiLine=True, inferSchema=False).select(*REGION_COLUMNS)


def load_region_mapping(region_variants: DataFrame) -> DataFrame:
    """One row per distinct variant: variant, canonical_ar, canonical_en.

    Identical repeated lines collapse. A variant listed with two different canonical pairs fails the
    job; the error names every such variant. Values are used exactly as stored. The mapping is written
    once, so the planner knows its size when it chooses a join.
    """
    mapping = written(region_variants.select("variant", "canonical_ar", "canonical_en").distinct().coalesce(1), "region-mapping")
    _check_unique(mapping, "variant", "region spellings with several canonical names")
    return mapping


def _check_unique(df: DataFrame, column: str, problem: str) -> None:
    repeated = [r[0] for r in df.groupBy(column).count().where("count > 1").orderBy(column).collect()]
    if repeated:
        raise RegionMappingConflict(f"{problem}: {repeated}")


def canonicalize_region(df: DataFrame, mapping: DataFrame, region_col: str = "region_ar") -> DataFrame:
    """Replace ``region_col`` by its canonical Arabic name and add region_en.

    The stripped text is looked up as a variant; a miss keeps the original unstripped text and
    null stays null. region_en is the English name of the canonical Arabic name, else 'Unknown'; an
    Arabic name with several English ones fails the job and is named in the error.
    """
    variants = mapping.select(F.col("variant").alias("_rm_variant"), F.col("canonical_ar").alias("_rm_ar"))
    pairs = mapping.select(F.col("canonical_ar").alias("_rm_pair_ar"),
                           F.col("canonical_en").alias("_rm_pair_en")).distinct()
    _check_unique(pairs, "_rm_pair_ar", "Arabic region names with several English names")
    out = (
        df.withColumn("_rm_key", strip_text(F.col(region_col)))
        .join(variants, F.col("_rm_key") == F.col("_rm_variant"), "left")
        .withColumn(region_col, F.coalesce(F.col("_rm_ar"), F.col(region_col)))
        .join(pairs, F.col(region_col) == F.col("_rm_pair_ar"), "left")
        .withColumn("region_en", F.coalesce(F.col("_rm_pair_en"), F.lit(UNKNOWN_REGION)))
    )
    return out.drop("_rm_key", "_rm_variant", "_rm_ar", "_rm_pair_ar", "_rm_pair_en")


def region_lookup_table(region_texts: DataFrame, mapping: DataFrame, text_col: str = "region_text") -> DataFrame:
    """region_text, region_ar, region_en for each row of a frame of region texts."""
    df = region_texts.select(F.col(text_col).alias("region_text"), F.col(text_col).alias("region_ar"))
    return canonicalize_region(df, mapping).select("region_text", "region_ar", "region_en")

