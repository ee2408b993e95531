-- National medians per property class and year, and their change from the calendar year before.
WITH yearly AS (
    SELECT classification_en, year, count(*) AS transaction_count, median(price) AS median_price,
           median(area) AS median_area, median(price_per_m2) AS median_price_per_m2
    FROM staged_sales WHERE classification_en <> 'Other' GROUP BY ALL
)
SELECT y.*, y.median_price / b.median_price - 1 AS price_change, y.median_area / b.median_area - 1 AS area_change,
       y.median_price_per_m2 / b.median_price_per_m2 - 1 AS price_per_m2_change
FROM yearly AS y LEFT JOIN yearly AS b ON b.classification_en = y.classification_en AND b.year = y.year - 1
