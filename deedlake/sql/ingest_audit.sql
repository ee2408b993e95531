-- Rows read, rejected and kept.
SELECT count(*) AS rows_read,
       count(*) FILTER (WHERE NOT coalesce(price > 0 AND area > 0, false)) AS rows_rejected,
       count(*) FILTER (WHERE coalesce(price > 0 AND area > 0, false)) AS rows_kept
FROM conformed_sales
