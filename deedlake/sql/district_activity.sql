-- Yearly sales count and exact median price per district.
SELECT city, district, region_en, region_ar, year, count(*) AS transaction_count, median(price) AS median_price
FROM staged_sales
GROUP BY ALL
