-- Region and year choices of the report filters, in display order.
WITH s AS ({seasonal_patterns})
SELECT 'region' AS domain, region_en AS value,
       CAST(row_number() OVER (ORDER BY region_en) AS INTEGER) AS position
FROM (SELECT DISTINCT region_en FROM s WHERE region_en IS NOT NULL) AS r
UNION ALL
SELECT 'year', CAST(year AS VARCHAR), CAST(row_number() OVER (ORDER BY year) AS INTEGER)
FROM (SELECT DISTINCT year FROM s WHERE year IS NOT NULL) AS y
