-- Sales count and exact median price per square metre per region and month.
SELECT year, CAST(month(date_gregorian) AS INTEGER) AS month, region_en, region_ar,
       count(*) AS transaction_count, median(price_per_m2) AS median_price_per_m2
FROM staged_sales
GROUP BY ALL
