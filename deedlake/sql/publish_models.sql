-- Row counts of the published relations.
SELECT 'stg_moj_sales' AS relation, (SELECT count(*) FROM staged_sales) AS row_count
UNION ALL SELECT 'fct_seasonal_patterns', (SELECT count(*) FROM ({seasonal_patterns}) AS a)
UNION ALL SELECT 'fct_emerging_cities', (SELECT count(*) FROM ({emerging_cities}) AS b)
UNION ALL SELECT 'fct_deal_size_trends', (SELECT count(*) FROM ({deal_size_trends}) AS c)
