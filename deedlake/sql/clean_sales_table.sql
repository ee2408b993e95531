-- The clean sales: rows with a positive price and area.
SELECT * FROM clean_sales
