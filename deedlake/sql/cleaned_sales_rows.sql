-- Every sales-file row cleaned: the 14 clean columns plus its transaction reference.
WITH scanned AS ({scanned_sales_rows}),
file_cols AS ({file_header_columns}),
bound AS (
    SELECT s.layout, s.source_file, s.transaction_ref,
           CASE WHEN f.cols IS NULL OR list_contains(f.cols, 'city_district') THEN true ELSE false END AS has_cd,
           CASE WHEN f.cols IS NULL OR list_contains(f.cols, 'region_ar') THEN s.region_ar END AS region_text,
           CASE WHEN f.cols IS NULL OR list_contains(f.cols, 'city_raw') THEN s.city_raw END AS city_raw,
           CASE WHEN f.cols IS NULL OR list_contains(f.cols, 'city_district') THEN s.city_district END AS city_district,
           CASE WHEN f.cols IS NULL OR list_contains(f.cols, 'district') THEN s.district END AS district,
           CASE WHEN f.cols IS NULL OR list_contains(f.cols, 'date_gregorian') THEN s.date_gregorian END AS date_text,
           CASE WHEN f.cols IS NULL OR list_contains(f.cols, 'property_classification') THEN s.property_classification END AS property_classification,
           CASE WHEN f.cols IS NULL OR list_contains(f.cols, 'property_type') THEN s.property_type END AS property_type,
           CASE WHEN f.cols IS NULL OR list_contains(f.cols, 'property_count') THEN s.property_count END AS count_text,
           CASE WHEN f.cols IS NULL OR list_contains(f.cols, 'price') THEN s.price END AS price_text,
           CASE WHEN f.cols IS NULL OR list_contains(f.cols, 'area') THEN s.area END AS area_text
    FROM scanned s LEFT JOIN file_cols f ON f.file_name = s.source_file
),
parsed AS (
    SELECT *,
           regexp_extract(city_district, '^[^/／]*') AS cd_before,
           {parse_date:date_text} AS date_gregorian
    FROM bound
),
mapping AS (SELECT DISTINCT variant, canonical_ar, canonical_en FROM region_variants),
pairs AS (SELECT DISTINCT canonical_ar, canonical_en FROM mapping),
cleaned AS (
    SELECT coalesce(m.canonical_ar, p.region_text) AS region_ar,
           CASE WHEN p.layout = 'standard' AND p.has_cd THEN {strip:p.cd_before}
                WHEN p.layout = 'standard' THEN p.city_raw
                ELSE {strip:p.city_raw} END AS city,
           CASE WHEN p.layout = 'standard' AND p.has_cd THEN
                    CASE WHEN length(p.city_district) > length(p.cd_before)
                         THEN {strip:substring(p.city_district, length(p.cd_before) + 2)} END
                WHEN p.layout = 'standard' THEN NULL
                ELSE {strip:p.district} END AS district,
           p.date_gregorian,
           p.property_classification, p.property_type,
           coalesce(TRY_CAST(trunc({parse_number:{strip:p.count_text}}) AS INTEGER), 1) AS property_count,
           {clean_numeric:p.area_text} AS area,
           {clean_numeric:p.price_text} AS price,
           p.source_file, p.transaction_ref
    FROM parsed p LEFT JOIN mapping m ON m.variant = {strip:p.region_text}
)
SELECT c.region_ar, coalesce(pr.canonical_en, 'Unknown') AS region_en, c.city, c.district,
       c.date_gregorian,
       CAST(year(c.date_gregorian) AS INTEGER) AS year,
       CAST(quarter(c.date_gregorian) AS INTEGER) AS quarter,
       CAST(year(c.date_gregorian) * 100 + quarter(c.date_gregorian) AS INTEGER) AS year_quarter,
       c.property_classification, c.property_type, c.property_count, c.area, c.price, c.source_file,
       c.transaction_ref
FROM cleaned c LEFT JOIN pairs pr ON pr.canonical_ar = c.region_ar
