"""Region lookup: canonical names, misses, nulls and conflicting spellings."""

import pytest

from deedlake.operators.regions import RegionMappingConflict, load_region_mapping, region_lookup_table

MAPPING = [("منطقة مكة المكرمة", "Makkah", "منطقة مكة المكرمة"), ("منطقة مكة المكرمة", "Makkah", "مكة المكرمه"),
           ("منطقة مكة المكرمة", "Makkah", "مكة المكرمه")]


def test_lookup(spark):
    mapping = load_region_mapping(spark.createDataFrame(MAPPING, "canonical_ar string, canonical_en string, variant string"))
    assert mapping.count() == 2
    texts = spark.createDataFrame([("  مكة المكرمه ",), (" X ",), (None,), ("مكة المكرمه‏",)], "region_text string")
    got = {r.region_text: (r.region_ar, r.region_en) for r in region_lookup_table(texts, mapping).collect()}
    assert got == {"  مكة المكرمه ": ("منطقة مكة المكرمة", "Makkah"), " X ": (" X ", "Unknown"),
                   None: (None, "Unknown"), "مكة المكرمه‏": ("مكة المكرمه‏", "Unknown")}


def test_conflict_fails_and_names_variant(spark):
    rows = MAPPING + [("منطقة الرياض", "Riyadh", "مكة المكرمه")]
    df = spark.createDataFrame(rows, "canonical_ar string, canonical_en string, variant string")
    with pytest.raises(RegionMappingConflict, match="مكة المكرمه"):
        load_region_mapping(df)


def test_two_english_names_load_but_do_not_translate(spark):
    rows = MAPPING + [("منطقة مكة المكرمة", "Mecca", "مكه")]
    mapping = load_region_mapping(spark.createDataFrame(rows, "canonical_ar string, canonical_en string, variant string"))
    assert mapping.count() == 3
    with pytest.raises(RegionMappingConflict, match="منطقة مكة المكرمة"):
        region_lookup_table(spark.createDataFrame([("x",)], "region_text string"), mapping)


def test_odd_tables_conflict(spark, odd_dir):
    from deedlake.sources.tables import ExtractTables
    with pytest.raises(RegionMappingConflict):
        load_region_mapping(ExtractTables(spark, odd_dir).region_variants)
