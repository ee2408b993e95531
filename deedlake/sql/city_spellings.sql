-- Cities that one region's sales spell in more than one way.
WITH spelling AS (
    SELECT region_en, {spelling_key:city} AS city_key, city, count(*) AS transaction_count
    FROM staged_sales WHERE city IS NOT NULL GROUP BY ALL
)
SELECT region_en, city_key, city, transaction_count,
       (SELECT o.city FROM spelling o WHERE o.region_en = s.region_en AND o.city_key = s.city_key
        ORDER BY o.transaction_count DESC, o.city LIMIT 1) AS main_city
FROM spelling s
WHERE EXISTS (SELECT 1 FROM spelling o WHERE o.region_en = s.region_en AND o.city_key = s.city_key AND o.city <> s.city)
