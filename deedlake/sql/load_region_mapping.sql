-- One row per distinct region spelling with its canonical names.
SELECT DISTINCT variant, canonical_ar, canonical_en FROM region_variants
