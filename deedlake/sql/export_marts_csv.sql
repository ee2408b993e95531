-- Row count and header of each exported mart.
SELECT 'seasonal_patterns' AS mart, (SELECT count(*) FROM ({seasonal_patterns}) AS a) AS data_rows,
       ['year', 'quarter', 'region_en', 'region_ar', 'transaction_count', 'total_value', 'median_price',
        'median_price_per_m2', 'avg_deal_value'] AS header
UNION ALL
SELECT 'emerging_cities', (SELECT count(*) FROM ({emerging_cities}) AS b),
       ['city', 'region_en', 'region_ar', 'base_year', 'latest_year', 'year_span', 'base_transactions',
        'latest_transactions', 'base_value', 'latest_value', 'latest_median_price',
        'latest_median_price_per_m2', 'transaction_cagr', 'value_cagr', 'growth_rank']
UNION ALL
SELECT 'deal_size_trends', (SELECT count(*) FROM ({deal_size_trends}) AS c),
       ['year_quarter', 'year', 'quarter', 'region_en', 'region_ar', 'classification_ar',
        'classification_en', 'transaction_count', 'median_price', 'median_area', 'median_price_per_m2',
        'avg_price', 'avg_area', 'total_value']
