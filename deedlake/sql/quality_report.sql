-- The thirteen declared checks on the staged table and the three marts.
WITH s AS (SELECT * FROM staged_sales),
sp AS ({seasonal_patterns}),
ec AS ({emerging_cities}),
ds AS ({deal_size_trends}),
checks AS (
    SELECT 'stage_sales' AS model, 'region_en' AS column_name, 'not_null' AS test,
           (SELECT count(*) FROM s WHERE region_en IS NULL) AS failing_rows, 0 AS failing_values
    UNION ALL SELECT 'stage_sales', 'price', 'not_null', (SELECT count(*) FROM s WHERE price IS NULL), 0
    UNION ALL SELECT 'stage_sales', 'area', 'not_null', (SELECT count(*) FROM s WHERE area IS NULL), 0
    UNION ALL SELECT 'stage_sales', 'year', 'not_null', (SELECT count(*) FROM s WHERE year IS NULL), 0
    UNION ALL SELECT 'stage_sales', 'classification_en', 'not_null', (SELECT count(*) FROM s WHERE classification_en IS NULL), 0
    UNION ALL SELECT 'stage_sales', 'classification_en', 'accepted_values',
        (SELECT count(*) FROM s WHERE classification_en NOT IN ('Residential', 'Commercial', 'Agricultural', 'Industrial', 'Other')),
        (SELECT count(DISTINCT classification_en) FROM s WHERE classification_en NOT IN ('Residential', 'Commercial', 'Agricultural', 'Industrial', 'Other'))
    UNION ALL SELECT 'seasonal_patterns', 'quarter', 'not_null', (SELECT count(*) FROM sp WHERE quarter IS NULL), 0
    UNION ALL SELECT 'seasonal_patterns', 'region_en', 'not_null', (SELECT count(*) FROM sp WHERE region_en IS NULL), 0
    UNION ALL SELECT 'seasonal_patterns', 'quarter', 'accepted_values',
        (SELECT count(*) FROM sp WHERE quarter NOT IN (1, 2, 3, 4)),
        (SELECT count(DISTINCT quarter) FROM sp WHERE quarter NOT IN (1, 2, 3, 4))
    UNION ALL SELECT 'emerging_cities', 'city', 'not_null', (SELECT count(*) FROM ec WHERE city IS NULL), 0
    UNION ALL SELECT 'emerging_cities', 'transaction_cagr', 'not_null', (SELECT count(*) FROM ec WHERE transaction_cagr IS NULL), 0
    UNION ALL SELECT 'deal_size_trends', 'year_quarter', 'not_null', (SELECT count(*) FROM ds WHERE year_quarter IS NULL), 0
    UNION ALL SELECT 'deal_size_trends', 'classification_en', 'not_null', (SELECT count(*) FROM ds WHERE classification_en IS NULL), 0
)
SELECT model, column_name, test, CAST(failing_rows AS BIGINT) AS failing_rows,
       CAST(failing_values AS BIGINT) AS failing_values, failing_rows = 0 AS passed
FROM checks
