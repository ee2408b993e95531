-- Each distinct region text of the sales files with its canonical Arabic and English names.
WITH texts AS (SELECT DISTINCT region_ar AS region_text FROM ({scanned_sales_rows}) AS s),
mapping AS (SELECT DISTINCT variant, canonical_ar, canonical_en FROM region_variants),
pairs AS (SELECT DISTINCT canonical_ar, canonical_en FROM mapping),
mapped AS (
    SELECT t.region_text, coalesce(m.canonical_ar, t.region_text) AS region_ar
    FROM texts t LEFT JOIN mapping m ON m.variant = {strip:t.region_text}
)
SELECT mapped.region_text, mapped.region_ar, coalesce(p.canonical_en, 'Unknown') AS region_en
FROM mapped LEFT JOIN pairs p ON p.canonical_ar = mapped.region_ar
