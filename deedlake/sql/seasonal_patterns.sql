-- Sales count, value and exact medians per year, quarter and region.
SELECT year, quarter, region_en, region_ar,
       count(*) AS transaction_count,
       {exact_sum:price} AS total_value,
       median(price) AS median_price,
       median(price_per_m2) AS median_price_per_m2,
       {exact_sum:price} / count(*) AS avg_deal_value
FROM staged_sales
GROUP BY year, quarter, region_en, region_ar
