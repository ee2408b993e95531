-- Cleaned rows with a missing, zero or negative price or area.
SELECT * FROM conformed_sales WHERE NOT coalesce(price > 0 AND area > 0, false)
