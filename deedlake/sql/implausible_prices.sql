-- Sales whose price per square metre is far from the median of their region, class and year.
WITH priced AS (
    SELECT *, {class_label:property_classification} AS classification_en, price / area AS price_per_m2
    FROM ({cleaned_sales_rows}) AS cleaned_rows WHERE price > 0 AND area > 0 AND year IS NOT NULL
),
compared AS (
    SELECT *, count(*) OVER peers AS peer_count, median(price_per_m2) OVER peers AS peer_median
    FROM priced WINDOW peers AS (PARTITION BY region_en, classification_en, year)
)
SELECT transaction_ref, source_file, region_en, city, classification_en, year, price, area, price_per_m2,
       peer_count, peer_median, price_per_m2 / peer_median AS ratio
FROM compared
WHERE price_per_m2 / peer_median >= {factor} OR price_per_m2 / peer_median <= 1.0 / {factor}
