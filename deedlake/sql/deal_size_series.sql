-- National quarterly deal-size series per class: sums and medians of the regional medians.
SELECT year_quarter, year, quarter, classification_ar, classification_en,
       classification_en AS class_label,
       CAST(year AS VARCHAR) || '-Q' || CAST(quarter AS VARCHAR) AS q_label,
       CAST(sum(transaction_count) AS BIGINT) AS transaction_count,
       sum(total_value) AS total_value,
       median(median_price) AS median_price,
       median(median_area) AS median_area
FROM ({deal_size_trends}) AS d
GROUP BY year_quarter, year, quarter, classification_ar, classification_en
