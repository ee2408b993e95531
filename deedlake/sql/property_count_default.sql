-- Each distinct property-count text with its integer count (default 1).
SELECT property_count_text,
       coalesce(TRY_CAST(trunc({parse_number:{strip:property_count_text}}) AS INTEGER), 1) AS property_count
FROM (SELECT DISTINCT property_count AS property_count_text FROM ({scanned_sales_rows}) AS s) AS texts
