-- Rows, distinct regions and cities, and year range of the clean sales.
SELECT count(*) AS row_count, count(DISTINCT region_en) AS regions, count(DISTINCT city) AS cities,
       min(year) AS min_year, max(year) AS max_year
FROM clean_sales
