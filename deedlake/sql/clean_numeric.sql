-- Each distinct price and area text of the sales files with its parsed value.
SELECT source_column, text, {clean_numeric:text} AS value
FROM (
    SELECT DISTINCT 'price' AS source_column, price AS text FROM ({scanned_sales_rows}) AS a
    UNION
    SELECT DISTINCT 'area', area FROM ({scanned_sales_rows}) AS b
) AS texts
