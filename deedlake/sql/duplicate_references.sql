-- References shared by several clean sales, with the files and values they span.
WITH sale AS (
    SELECT transaction_ref, source_file, (region_ar, region_en, city, district, date_gregorian, year, quarter, year_quarter,
           property_classification, property_type, property_count, area, price) AS sale_values
    FROM ({cleaned_sales_rows}) AS cleaned_rows WHERE price > 0 AND area > 0 AND transaction_ref IS NOT NULL
)
SELECT transaction_ref, count(*) AS row_count, count(DISTINCT source_file) AS file_count,
       count(DISTINCT sale_values) AS value_count, count(*) - count(DISTINCT (source_file, sale_values)) AS repeated_rows
FROM sale GROUP BY transaction_ref HAVING count(*) > 1
