-- Every row of a sales file (MOJ-Sales-*.csv) of both raw-row tables, bound by column name,
-- with null tokens turned to null.
SELECT source_file,
       CASE WHEN source_file LIKE '%2023-Q1%' THEN 'alternate' ELSE 'standard' END AS layout,
       {null_tokens:transaction_ref}, {null_tokens:region_ar}, {null_tokens:city_raw},
       {null_tokens:city_district}, {null_tokens:district}, {null_tokens:date_gregorian},
       {null_tokens:date_hijri}, {null_tokens:property_classification}, {null_tokens:property_type},
       {null_tokens:property_count}, {null_tokens:price}, {null_tokens:area}, {null_tokens:plat},
       {null_tokens:parcel}, {null_tokens:price_per_m2_original}
FROM (
    SELECT source_file, transaction_ref, region_text AS region_ar, city_raw, city_district,
           CAST(NULL AS VARCHAR) AS district, deal_date AS date_gregorian, deal_date_hijri AS date_hijri,
           property_classification, property_type, property_count, price, area,
           CAST(NULL AS VARCHAR) AS plat, CAST(NULL AS VARCHAR) AS parcel,
           CAST(NULL AS VARCHAR) AS price_per_m2_original
    FROM deed_rows
    UNION ALL
    SELECT source_file, transaction_ref, region_text, city_text, CAST(NULL AS VARCHAR), district_text,
           deal_date, CAST(NULL AS VARCHAR), property_classification, property_type, property_count,
           price_sar, area, plat_no, parcel_no, price_per_m2_source
    FROM deed_rows_alt
) AS raw_rows
WHERE source_file LIKE 'MOJ-Sales-%' AND source_file LIKE '%.csv'
