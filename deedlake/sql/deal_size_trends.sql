-- Deal-size measures per quarter, region and known property class, rounded half away from zero;
-- sums and means are exact (decimal sums, whole-number quotients).
SELECT year_quarter, year, quarter, region_en, region_ar, classification_ar,
       {class_label:classification_ar} AS classification_en,
       count(*) AS transaction_count,
       round(median(price), 0) + 0.0 AS median_price,
       round(median(area) * 10, 0) / 10 + 0.0 AS median_area,
       round(median(price_per_m2), 0) + 0.0 AS median_price_per_m2,
       {exact_mean_0:price} AS avg_price,
       {exact_mean_1:area} AS avg_area,
       {exact_total_0:price} AS total_value
FROM staged_sales
WHERE classification_en <> 'Other'
GROUP BY year_quarter, year, quarter, region_en, region_ar, classification_ar
