-- Mean quarterly sales per English region label and quarter.
SELECT region_en AS region, quarter, avg(transaction_count) AS avg_quarterly_transactions
FROM ({seasonal_patterns}) AS s
GROUP BY region_en, quarter
