-- Yearly sales count, value and exact medians per city and region.
SELECT city, region_en, region_ar, year,
       count(*) AS annual_transactions,
       {exact_sum:price} AS annual_value,
       median(price) AS median_price,
       median(price_per_m2) AS median_price_per_m2
FROM staged_sales
GROUP BY city, region_en, region_ar, year
