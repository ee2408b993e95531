-- Mean quarterly sales per English region label, all regions and years.
SELECT region_en AS region,
       coalesce(avg(transaction_count) FILTER (WHERE quarter = 1), 0.0) AS q1,
       coalesce(avg(transaction_count) FILTER (WHERE quarter = 2), 0.0) AS q2,
       coalesce(avg(transaction_count) FILTER (WHERE quarter = 3), 0.0) AS q3,
       coalesce(avg(transaction_count) FILTER (WHERE quarter = 4), 0.0) AS q4
FROM ({seasonal_patterns}) AS s
WHERE region_en IS NOT NULL AND quarter IS NOT NULL
GROUP BY region_en
