-- Per region: quiet and busy quarter, fastest-growing city, latest residential deal sizes and their yearly change.
WITH quarters AS (
    SELECT region_en, quarter, avg(transaction_count) AS activity FROM ({seasonal_patterns}) GROUP BY ALL
), sizes AS (
    SELECT region_en, year_quarter, median(median_price) AS median_price, median(median_area) AS median_area
    FROM ({deal_size_trends}) WHERE classification_en = 'Residential' GROUP BY ALL
), city AS (
    SELECT region_en, arg_min(city, growth_rank) AS top_city, arg_min(transaction_cagr, growth_rank) AS top_city_cagr
    FROM ({emerging_cities}) GROUP BY ALL
), calm AS (
    SELECT region_en, first(quarter ORDER BY activity, quarter) AS quiet_quarter,
           first(quarter ORDER BY activity DESC, quarter) AS busy_quarter
    FROM quarters GROUP BY ALL
)
SELECT calm.*, top_city, top_city_cagr, now.year_quarter AS latest_year_quarter, now.median_price, now.median_area,
       now.median_price / nullif(ago.median_price, 0) - 1 AS price_change,
       now.median_area / nullif(ago.median_area, 0) - 1 AS area_change
FROM calm LEFT JOIN city USING (region_en)
LEFT JOIN sizes AS now ON now.region_en = calm.region_en
    AND now.year_quarter = (SELECT max(s.year_quarter) FROM sizes AS s WHERE s.region_en = calm.region_en)
LEFT JOIN sizes AS ago ON ago.region_en = now.region_en AND ago.year_quarter = now.year_quarter - 100
