-- The staged sales.
SELECT * FROM staged_sales
