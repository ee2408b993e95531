-- Clean sales in which equal lines with one transaction reference count once.
WITH referenced AS (SELECT * FROM ({cleaned_sales_rows}) AS cleaned_rows WHERE price > 0 AND area > 0)
SELECT * EXCLUDE (transaction_ref) FROM (SELECT DISTINCT * FROM referenced WHERE transaction_ref IS NOT NULL) AS lines
UNION ALL
SELECT * EXCLUDE (transaction_ref) FROM referenced WHERE transaction_ref IS NULL
