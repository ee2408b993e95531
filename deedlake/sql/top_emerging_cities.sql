-- The 15 best-ranked cities with English display names.
SELECT g.growth_rank, g.city, coalesce(l.city_en, g.city) AS city_display, g.region_en AS region,
       g.transaction_cagr, g.transaction_cagr * 100 AS cagr_pct
FROM (SELECT * FROM ({emerging_cities}) AS e ORDER BY growth_rank LIMIT 15) AS g
LEFT JOIN city_labels l ON l.city_ar = g.city
