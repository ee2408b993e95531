-- Headline figures of the market report.
SELECT (SELECT CAST(sum(transaction_count) AS BIGINT) FROM ({seasonal_patterns}) AS a) AS transactions,
       (SELECT sum(total_value) / 1e9 FROM ({deal_size_trends}) AS b) AS total_value_bn,
       (SELECT count(DISTINCT region_en) FROM ({seasonal_patterns}) AS c) AS regions,
       (SELECT count(DISTINCT city) FROM ({emerging_cities}) AS d) AS cities
